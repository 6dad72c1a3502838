import re

from crease.llm.repeated_passages import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window):
    """The same removal, comparing all windows one by one."""
    first, out = {}, {}
    texts = {i: WORDS.findall(t or "") for i, t in rows}
    for i in sorted(texts):
        for s in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][s : s + window]), (i, s))
    for i, words in texts.items():
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] != (i, s):
                gone.update(range(s, s + window))
        out[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()}


def test_matches_plain_comparison(spark):
    passage = "ein Satz über das Wetter, der in vielen Texten steht"
    rows = [
        (5, f"a b c {passage} d e f"), (1, f"{passage}\n\n{passage} x"), (9, None), (3, ""), (4, " \t "), (-7, "a a a a a a a a a"),
        (12, f"start {passage}"), (2, f"{passage} tail word"), (8, "a b c d e f"), (10, "no break a\x1fb " * 4),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(remove_repeated_passages(docs, window=4)) == plain(rows, 4)


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(remove_repeated_passages(docs.repartition(5))) == plain(rows, 20)


def test_repeated_ids_null_ids_and_clashing_columns(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0)], "doc_id long, text string, bucket long")
    got = sorted(((r.doc_id or 0), r.n_removed) for r in remove_repeated_passages(docs, window=3).collect())
    assert got == [(0, 0), (1, 5), (1, 5)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
