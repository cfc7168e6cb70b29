"""Learned scores, checked on held-out labels."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pubrecon.plans import learning


def test_article_scores_rank_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = learning.labelled_combined(spark, root)
    scored = learning.non_article_scores(rows, F.col("label_id") % 2 == 0)
    held = scored.filter((F.col("label_id") % 2 == 1) & F.col("is_research_article").isNotNull())
    held = held.withColumn("label", F.col("is_research_article").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_article", labelCol="label").evaluate(held)
    assert auc >= 0.8
    out = learning.non_article_classifier(spark, f"{data_dir}/sf0.01")
    assert out.filter((F.col("p_article") < 0) | (F.col("p_article") > 1)).count() == 0


def test_ca_predictor_beats_chance_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from pubrecon.sources.tables import Tables

    rows = learning.ca_model_input(learning.ca_training_rows(spark, root), Tables(spark, root).institutions)
    fold = F.xxhash64("export_id", "row_num") % 2 == 0
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=learning.AUTHOR_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipe.fit(rows.filter(fold))
    held = model.transform(rows.filter(~fold)).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(held)
    assert auc >= 0.7
