"""A small hand-made set of export tables whose reconciliation was worked out by hand.

All rows are made up for the tests. One institution with one WoS file (export 1) and
one Dimensions file (export 2); ``row_num`` is the row's position in its file.
"""

from __future__ import annotations

import datetime
import os

from pubrecon.schema import EXPORT_FILES_SCHEMA, INSTITUTIONS_SCHEMA, PRIMARY_COLUMNS, PRIMARY_SCHEMA, SECONDARY_RAW_SCHEMA

INST = 7
HOME = "Lakeshore State University"

INSTITUTION = (
    INST,
    "Lakeshore State University",
    "Harbor City",
    "MI",
    ["@lakeshore.example", "@harborlab.example"],
    ["Lakeshore State Univ", "Harbor City, MI"],
    [HOME],
    "Harbor Laboratory",
)

# row_num, title, type, doi, email, reprint
WOS = [
    (1, "Soil Carbon Dynamics", "Article", "10.1/A", "a@lakeshore.example", None),
    (2, "Soil Carbon Dynamics", "Article; Early Access", "10.1/B", None, None),
    (3, "A History of Maize", "Book Review", "10.1/C", "a@lakeshore.example", None),
    (4, "Prairie Atlas", "Book Review; Early Access", "10.1/D", None, "Roe, R, LAKESHORE STATE UNIV, USA"),
    (5, "Editorial: New Directions", "Editorial Material", "10.1/E", None, None),
    (6, "Rare-Earth Magnets", "Review", "10.1/F", "b@HARBORLAB.EXAMPLE", None),
    (7, "Graph Coloring", "Article", None, "c@cs.lakeshore.example", "Poe, P, Univ Elsewhere"),
    (8, "Retractable Roofs", "Article; Data Paper", "10.1/G", None, "Field Station, Harbor City, MI 49000"),
    (9, "Untyped Record", None, "10.1/H", None, None),
    (10, "RareEarth magnets", "Article", "10.1/F", None, None),
]

# row_num, title, type, doi, affiliations
DIM = [
    (1, "Soil carbon dynamics (reprint)", "Article", "10.1/a", f"Doe, J ({HOME})"),
    (2, "Soil Carbon Dynamics", "Article", "10.1/b", f"Doe, J ({HOME})"),
    (3, "Editorial: New Directions", "Article", "10.1/e", f"Doe, J ({HOME}); Roe, R ({HOME})"),
    (4, "Wind Turbines", "Article", "10.1/J", f"Doe, J ({HOME}); Poe, P (Univ Elsewhere)"),
    (5, "Wind Turbines", "Article", "10.1/k", f"Doe, J ({HOME})"),
    (6, "Corn Genomics", "Preprint", "10.1/l", f"Doe, J ({HOME})"),
    (7, "No Identifier", "Article", None, f"Doe, J (Harbor Laboratory; {HOME})"),
    (8, "Rare‐Earth_ Magnets", "Article", "10.1/m", "Poe, P (Univ Elsewhere)"),
    (9, "Response to Smith", "Article", "10.1/n", "Maize Consortium"),
    (10, "Titelbild: Katalyse", "Article", "10.1/o", f"Doe, J ({HOME} (LSU))"),
    (11, "Rare–Earth Magnets", "Article", "10.1/p", "Doe, J (lakeshore state university)"),
    (12, "Mixed Credits", "Article", "10.1/q", f"Doe, J ({HOME}); Poe, P"),
    (13, "Empty Brackets", "Article", "10.1/r", f"Doe, J (); Roe, R ({HOME})"),
]

EXPECTED_STATUS = {
    ("WoS", 1): "matched",
    ("WoS", 4): "matched",
    ("WoS", 6): "matched",
    ("WoS", 7): "not_matched",
    ("WoS", 8): "matched",
    ("Dimensions", 3): "inferred",
    ("Dimensions", 4): "unknown",
    ("Dimensions", 7): "inferred",
    ("Dimensions", 9): "inferred",
    ("Dimensions", 10): "unknown",
    ("Dimensions", 11): "unknown",
    ("Dimensions", 12): "inferred",
    ("Dimensions", 13): "unknown",
}
EXPECTED_SUSPICIOUS = {("WoS", 8), ("Dimensions", 3)}
EXPECTED_COUNTS = dict(
    matched=4, not_matched=2, known_dois=5, new_records=10, combined=13, suspicious=2, inferred=4, unresolved=4
)


def wos_row(export_id, row_num, title, doc_type, doi, email, reprint, **more):
    values = dict.fromkeys(PRIMARY_COLUMNS)
    values.update(article_title=title, document_type=doc_type, doi=doi, email_addresses=email, reprint_addresses=reprint)
    values["wos_id"] = f"WOS:{export_id:06d}{row_num:09d}"
    values.update(more)
    return (export_id, row_num, *[values[c] for c in PRIMARY_COLUMNS])


def dim_row(export_id, row_num, title, doc_type, doi, affiliations, **more):
    values = dict.fromkeys(f.name for f in SECONDARY_RAW_SCHEMA.fields[2:])
    values.update(title=title, publication_type=doc_type, doi=doi, authors_affiliations=affiliations)
    values["dimensions_url"] = f"https://app.example/details/{export_id}-{row_num}"
    values.update(more)
    return (export_id, row_num, *[values[f.name] for f in SECONDARY_RAW_SCHEMA.fields[2:]])


def write_tables(spark, root: str, wos=None, dim=None, files=None, institutions=None) -> str:
    """Write the golden tables (or the given rows) under ``root`` as Parquet; returns ``root``."""
    t0 = datetime.datetime(2022, 3, 1, 12, 0)
    wos = wos if wos is not None else [wos_row(1, *r) for r in WOS]
    dim = dim if dim is not None else [dim_row(2, *r) for r in DIM]
    files = files if files is not None else [
        (1, INST, "WoS", "savedrecs.xlsx", "savedrecs", None, "OG=Lakeshore", 2018, 2021, t0),
        (2, INST, "Dimensions", "Dimensions.xlsx", "Sheet1", "About the data: made up", "Lakeshore", 2018, 2021, t0),
    ]
    institutions = institutions if institutions is not None else [INSTITUTION]
    spark.createDataFrame(wos, PRIMARY_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "wos_records.parquet"))
    spark.createDataFrame(dim, SECONDARY_RAW_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "dim_records.parquet"))
    spark.createDataFrame(files, EXPORT_FILES_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "export_files.parquet"))
    spark.createDataFrame(institutions, INSTITUTIONS_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(root, "institutions.parquet")
    )
    return root
