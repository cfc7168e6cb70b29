"""Reconcile publication exports from two bibliographic databases on Spark.

An institution exports its papers from a primary database that names the
corresponding author (WoS) and from a secondary database that indexes more
widely but rarely names one (Dimensions). The library conforms both exports to
one schema, filters them by document type, removes repeated titles with the
primary source winning, decides which papers have a corresponding author at the
institution (read from the primary export, inferred from author affiliations in
the secondary one) and flags likely non-articles. Every step is a lazy
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so Catalyst plans
the whole job and nothing passes through the Spark driver.
"""

from pubrecon.plans.reconcile import Result, curate_primary, reconcile, summarize, supplement_secondary

__all__ = ["Result", "curate_primary", "reconcile", "summarize", "supplement_secondary"]
