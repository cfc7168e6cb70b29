"""Physical plans of the pipeline: no Python in the hot path, no single-partition step, pruned scans."""

import pytest

from pubrecon.plans import publications as pub

PIPELINE = [
    pub.curated_rows,
    pub.supplement_dimensions_records,
    pub.combined_rows,
    pub.reconcile_summary,
    pub.manual_review_queue,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PIPELINE, ids=lambda j: j.__name__)
def test_pipeline_plans_stay_in_the_jvm_and_distributed(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan


def test_title_windows_limit_before_the_shuffle(spark, data_dir):
    plan = _plan(pub.combined_rows(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 6


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(pub.known_wos_dois(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "wos_records" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema")[1]
        assert "doi" in read
        for unused in ["author_full_names", "issn", "journal_abbreviation", "open_access"]:
            assert unused not in read
