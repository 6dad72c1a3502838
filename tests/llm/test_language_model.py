import numpy as np
from pyspark.sql import functions as F

from crease.llm.language_model import ByteGRU, document_languages, identify_languages, train_language_model


def test_gradients_match_differences():
    model = ByteGRU.initial(["a", "b", "c"], units=4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    draw = np.random.default_rng(1)
    text, language = draw.integers(97, 100, (5, 7)), draw.integers(0, 3, 5)
    text[0, 5:] = 256

    def loss():
        found = -model.log_probabilities(model.states(text).astype(np.float64))[:, np.arange(5), language]
        return found[text.T != 256].mean()

    grads = model.gradients(text, language)
    for name, place in (("state", (0, 1, 2)), ("state", (1, 3, 9)), ("input", (0, 98, 10)), ("input", (1, 97, 1)), ("out", (5, 1)), ("bias", (2,))):
        before, step = model.weights[name][place], 1e-2
        model.weights[name][place] = before + step
        high = loss()
        model.weights[name][place] = before - step
        slope = (high - loss()) / (2 * step)
        model.weights[name][place] = before
        assert abs(slope - grads[name][place]) < 1e-4


def test_held_out_accuracy(spark, mid_dir):
    found = document_languages(spark, mid_dir).filter("held_out").join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id")
    right = found.filter("n_chars > 20").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "the cat and the dog", "en"), (4, "der Hund und die Katze", "de"), (None, "ж", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = train_language_model(docs)
    found = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect()]
    assert found[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "de")]
    assert found[5][1] in ("en", "de")
    assert {r.lang_pred for r in identify_languages(docs, train_language_model(docs.limit(0))).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0
