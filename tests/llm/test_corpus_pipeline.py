from corpus_pipeline import STAGES, drop_benchmark_passages, keep_one_of_each_class, run


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, small_dir)
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns, name
        assert len(kept) == len(set(kept)) and set(kept) < ids, name
        ids = set(kept)
    assert len(ids) > 100
    assert STAGES[2][1](spark, docs, small_dir).count() == len(ids)


def test_whole_run(spark, small_dir):
    records = run(spark, small_dir).orderBy("start").collect()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(records, records[1:]))
    assert len(records) > 100


def test_odd_documents(spark, odd_dir):
    docs = spark.createDataFrame([(None, None, None, None, None)] * 2 + [(1, "", "en", None, 0)], "doc_id long, text string, lang string, source string, n_chars long")
    for part in (docs, docs.limit(0)):
        for _, stage in STAGES:
            part = stage(spark, part, odd_dir)
        assert part.count() <= 30


def test_rows_without_an_id_of_their_own(spark, small_dir):
    leak = max((r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect() if r.text), key=len)
    texts = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(3)]  # made-up texts
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[1]), (5, texts[2]), (5, leak), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_class(spark, docs, small_dir)
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3], rows[4]} and kept.count() == 4
    assert {tuple(r) for r in drop_benchmark_passages(spark, docs, small_dir).collect()} == set(rows[:4])
