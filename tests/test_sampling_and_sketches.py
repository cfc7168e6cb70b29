"""Seeded review samples, distinct-DOI estimates and heavy-hitter journals."""

from pubrecon.plans.publications import manual_review_queue
from pubrecon.plans.reviews import review_sample


def test_review_sample_sizes_membership_and_seed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    keys = ["institution_id", "database", "export_id", "row_num", "reason"]
    queue = manual_review_queue(spark, root)
    k = 5
    sample = review_sample(spark, root, k=k, seed=3)
    sizes = {(r.institution_id, r.reason): r["count"] for r in queue.groupBy("institution_id", "reason").count().collect()}
    got = {(r.institution_id, r.reason): r["count"] for r in sample.groupBy("institution_id", "reason").count().collect()}
    assert got == {g: min(k, n) for g, n in sizes.items()}
    assert sample.join(queue, keys, "left_anti").count() == 0
    assert sample.dropDuplicates(keys).count() == sample.count()
    again = review_sample(spark, root, k=k, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))
    other = review_sample(spark, root, k=k, seed=4)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, sample.collect()))
