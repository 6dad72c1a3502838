import numpy as np
from pyspark.sql import functions as F

from crease.llm.quality_classifier import document_quality, score_quality, train_network, train_quality_model, word_vectors


def test_held_out_accuracy_and_calibration(spark, mid_dir):
    scored = document_quality(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.93
    assert scored.score[scored.quality == 0].mean() < 0.3
    assert np.abs(scored.score - scored.quality).mean() < 0.15


def test_word_vectors_do_not_depend_on_layout(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    assert np.allclose(word_vectors(docs.coalesce(1)), word_vectors(docs.repartition(70)))


def test_temperature_softens_noisy_labels():
    draw = np.random.default_rng(0)
    x = draw.standard_normal((400, 69)).astype(np.float32)
    model = train_network(np.zeros((1, 1)), x, draw.integers(0, 2, 400).astype(float))
    assert model.temperature > 2


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "good words here"), (3, "good words here"), (None, "### $$$"), (5, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash")).withColumn("quality", F.lit(3))
    labels = spark.createDataFrame([(3, 1), (5, 0), (1, None), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scored = score_quality(docs, train_quality_model(docs, known))
        assert scored.columns == [*docs.columns, "score"]
        scores = [r.score for r in scored.collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels)).count() == 0
