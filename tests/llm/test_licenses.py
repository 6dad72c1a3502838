import re

from pyspark.sql import functions as F

from crease.llm.licenses import TEMPLATES, document_licenses, find_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    """Places of the short statements, looked for at every word."""
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    places = [i for i, _ in found] or [None]
    return len(words), len(found), min(places), max(places), ",".join(sorted({x for _, x in found}))


def test_statements_and_texts(spark):
    permission = next(t.text for t in TEMPLATES if t.share < 1)
    edited = permission.replace("free of charge", "free of any charge").replace("sublicense, and/or", "sublicense or")
    rows = [
        (1, "Released under the MIT License. Under THE mit-license!"), (2, None), (3, ""), (4, "cc by nc cc by nc"), (5, "the mit license"),
        (6, f"x y z {edited} tail"), (7, permission[:120]), (1, "Apache License, Version 2.0"), (None, "cc by"), (8, "gnu general public license version 3"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    found = find_licenses(docs).collect()
    got = sorted((r.doc_id or 0, r.n_words, [(s.label, s.word) for s in r.spans if s.stated]) for r in found)
    assert len(got) == len(rows)
    assert got[1][2] == [("apache-2", 0)]
    assert got[2][2] == [("mit", 1), ("mit", 5)]
    labels = {r.doc_id: {s.label for s in r.spans} for r in found if r.doc_id and r.doc_id > 1}
    assert labels == {2: set(), 3: set(), 4: {"cc-by-nc"}, 5: set(), 6: {"mit"}, 7: set(), 8: {"gpl-3"}}
    assert find_licenses(docs.limit(0)).count() == 0


def test_whole_table(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:6] for r in document_licenses(spark, mid_dir).collect()}
    assert got == {i: plain(t) for i, t in texts.items()}
