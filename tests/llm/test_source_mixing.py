import math
from collections import Counter

from pyspark.sql import functions as F

from crease.llm import source_mixing
from crease.llm.source_mixing import mix_sources, poisson_copies


def quantile(rate, u):
    k, p = 0, math.exp(-rate)
    below = p
    while u >= below:
        k += 1
        p *= rate / k
        below += p
    return k


def test_poisson_quantile(spark):
    cases = [(r, u) for r in (0.05, 0.7, 1.0, 3.5, 60.0) for u in (0.0, 0.3, 0.5, 0.951, 0.999999)]
    rows = spark.createDataFrame(cases, "rate double, u double").withColumn("k", poisson_copies(F.col("rate"), F.col("u"))).collect()
    assert all(r.k == quantile(r.rate, r.u) for r in rows)
    large = spark.createDataFrame([(5000.0, 0.5), (0.0, 0.9)], "rate double, u double")
    assert [r[0] for r in large.select(poisson_copies(F.col("rate"), F.col("u"))).collect()] == [5000, 0]


def corpus(spark):
    rows = spark.range(30_000).withColumnRenamed("id", "doc_id")
    source = F.expr("case when doc_id % 3 > 0 then 'hot' when doc_id % 6 = 0 then 'small' end")
    return rows.withColumn("source", source).withColumn("text", F.repeat(F.lit("x"), 10))


def test_reaches_target_weights(spark):
    mixed = mix_sources(corpus(spark), weights={"hot": 1, "small": 3}, epochs=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"hot", "small"}
    assert abs(counts["hot"] / 15_000 - 1) < 0.05
    assert abs(counts["small"] / 45_000 - 1) < 0.05


def test_same_draw_for_any_layout_and_join(spark, monkeypatch):
    docs = corpus(spark)
    first = Counter((r.doc_id, r.copy) for r in mix_sources(docs).select("doc_id", "copy").collect())
    monkeypatch.setattr(source_mixing, "SOURCES_AT_ONCE", 0)
    assert first == Counter((r.doc_id, r.copy) for r in mix_sources(docs.repartition(7)).select("doc_id", "copy").collect())
    assert {r[0] for r in mix_sources(docs).select("source").distinct().collect()} == {"hot", "small", None}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "", "a")], "doc_id long, text string, source string")
    out = mix_sources(docs.withColumn("size", F.lit(1)).withColumn("target", F.lit(2)), epochs=5.0)
    assert out.columns == ["doc_id", "text", "source", "size", "target", "copy"]
    assert out.filter("doc_id = 1").count() % 2 == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_draw_by_their_text(spark):
    docs = corpus(spark).limit(2000).withColumn("text", F.concat(F.lit("t"), "doc_id")).withColumn("doc_id", F.lit(None).cast("long"))
    mixed = mix_sources(docs, epochs=1.0)
    copies = Counter(r["count"] for r in mixed.groupBy("text").count().collect())
    assert {1, 2, 3} <= set(copies) and abs(mixed.count() / 2000 - 1) < 0.1


def test_copies_match_a_plain_draw(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.select("doc_id", "source", F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1)).alias("n"), F.xxhash64(F.lit(17), "doc_id").alias("hash")).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.n
    wanted = {s: n**0.7 for s, n in sizes.items()}
    rate = {s: wanted[s] / sum(wanted.values()) * sum(sizes.values()) / n for s, n in sizes.items()}
    expected = {r.doc_id: quantile(rate[r.source], ((r.hash % 2**64) >> 11) / 2**53) for r in rows}
    found = {r.doc_id: r["count"] for r in mix_sources(docs).groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in expected.items() if n}
