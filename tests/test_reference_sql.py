"""Every job with a DuckDB reference statement returns the same rows and columns."""

import pytest

from pubrecon.plans.jobs import JOBS
from pubrecon.plans.reference_sql import reference_names, reference_sql
from tests.oracle import duck, rows


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = JOBS[name](spark, root)
    rel = duck(root).sql(reference_sql(name))
    assert df.columns == rel.columns
    assert rows(df.collect()) == rows(rel.fetchall())
