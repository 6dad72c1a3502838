import hashlib
import re

from pyspark.sql import functions as F

from crease.llm.secrets import RULES, SecretRule, candidates, document_secrets, find_secrets, trigram_index, trigram_query

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = (
    ("assign", re.compile(f"(?i:{ASSIGN})", re.ASCII), lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
)
# All credentials below are made up for these tests.
TEXTS = [
    None, "", "token = abc secret:token=abcdef12", "é😀 Password: 'hunter-22' AKIA" + "Q" * 16, "AKIA" + "Q" * 15, "0123456789abcdef01234567" * 2 + "g" + "a" * 23,
    "api_key=" + "0123456789abcdef" * 2, 'secret= "token" : abcdefgh', "APIKEY=XYZXYZ;passwd:'______'", "nothing here", "token=" * 50,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9 + " xoxb-12345678901", "a" * 100_000,
]


def plain(text):
    """Every expression run on every text."""
    spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, e, holds) in enumerate(BASE) for m in e.finditer(text or "") if holds(m)]
    return [s for *_, s in sorted(spans)]


def test_made_up_texts(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3])], "doc_id long, text string").withColumn("key", F.lit("clash")).withColumn("rules", F.lit(1))
    rows = find_secrets(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.order < 3] == plain(TEXTS[r.doc_id]), TEXTS[r.doc_id]
    assert {s.kind for r in rows for s in r.spans if r.doc_id == 11} == {"private_key", "code_host", "chat_host"}
    assert find_secrets(docs.limit(0)).count() == 0


def test_whole_table(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_assign + r.n_access + r.n_hex, r.base_sha256) for r in document_secrets(spark, mid_dir).collect()}
    assert got == {i: (len(p := plain(t)), hashlib.sha256(",".join(p).encode()).hexdigest()) for i, t in texts.items()}


def test_trigram_queries():
    assert trigram_query("abcd|xyz+") == []
    assert trigram_query("(abcd|Wxyz)[0-9]+") == [["abc", "bcd"], ["wxy", "xyz"]]
    assert trigram_query("ab[0-9]+") == []
    assert trigram_query("x*abc") == [["abc"]]
    queries = {rule.kind: trigram_query(rule.pattern) for rule in RULES}
    assert queries["hex"] == []
    assert queries["access"] == [["aki", "kia"]]
    assert ["ass", "pas", "ssw", "swd"] in queries["assign"]


def test_postings_are_intersected(spark):
    texts = spark.createDataFrame([(1, "xabcdx"), (2, "ABC bcd"), (3, "abc"), (4, "wxy"), (5, "")], "key long, text string")
    index = trigram_index(texts, ["abc", "bcd", "wxy"])
    assert sorted(map(tuple, index.collect())) == [("abc", 1), ("abc", 2), ("abc", 3), ("bcd", 1), ("bcd", 2), ("wxy", 4)]
    found = candidates(index, [[["abc", "bcd"]], [], [["wxy"], ["abc"]]])
    assert {r.key: r.rules for r in found.collect()} == {1: [0, 2], 2: [0, 2], 3: [2], 4: [2]}


def test_rules_without_trigrams(spark):
    docs = spark.createDataFrame([(1, "a1 b2"), (None, "c3"), (None, None)], "doc_id long, text string")
    rows = find_secrets(docs, (SecretRule("short", "[a-z][0-9]"),)).collect()
    assert sorted(len(r.spans) for r in rows) == [0, 1, 2]
