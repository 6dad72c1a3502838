import re
from collections import Counter

from pyspark.sql import functions as F

from crease.llm.rule_ledger import POLICIES, RULES, ablation, document_rules, passes, policy_mask, rule_ledger

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORDS.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measurements(spark):
    texts = [None, "", "\n\n", " a\n a\na \n a", "a b c d e f g h " * 3, "été ### été\r\nété ### été\r\n", "x" * 50_000 + " y|z", "one\n" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rule_ledger(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (4,)], "failures long")
    assert policy_mask("base") == 3
    assert ledger.filter(passes("base")).count() == 2
    got = {r.rule: (r.n_failed, r.n_only_this_rule) for r in ablation(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_passages": (2, 1)}


def test_keeps_good_documents_and_rejects_junk(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = rule_ledger(docs).filter("n_words >= 20").select("doc_id", passes("2025-1").alias("kept")).join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97
    assert share[0] < 0.1
    assert set(POLICIES["base"]) <= set(POLICIES["2025-1"])


def test_every_document_is_judged_from_the_ledger(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = document_rules(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    alone = Counter(r.rejected_only_by for r in rows)
    for r in rows:
        measured = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured
        assert r.base_failed == (measured[0] < 20 or 100 * measured[4] > 30 * measured[0])
        assert r.kept == (r.failures == 0) and not (r.kept and r.base_failed)
        single = [rule.name for rule in RULES if r.failures == 1 << rule.bit]
        assert r.rejected_only_by == (single[0] if single else None)
        assert r.n_rejected_only_by == (alone[r.rejected_only_by] if single else None)
