import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.llm.spelling_variants import near_words, spelling_variants


def edits(word, letters):
    """All texts that one inserted, deleted or replaced letter makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def brute_force(texts):
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = {word: k for word, k in Counter(run.translate(lower) for run in runs).items() if len(word) >= 7 and k > 1}
    letters = set("".join(n))
    near = {word: edits(word, letters) & n.keys() for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_all_near_words_are_found(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(7, 9))) for _ in range(1200)} | {"a" * 7, "a" * 8, "a" * 40, "a" * 41}
    counted = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in near_words(counted).collect()]
    assert sorted(got) == sorted((w, other) for w in words for other in edits(w, "abcé") & words)


def test_chains_ties_and_odd_rows(spark):
    chain = {"bowlings": 2, "bowlingsx": 20, "bowlingsxy": 200, "bowlingsxyz": 2000, "battting": 5, "batting": 50, "bbatting": 50, "wickét": 9, "WICKÉTS": 3, "wickÉts": 1}
    texts = [f"{word}, " * n for word, n in chain.items()] + [None, "", "short words only", "Stumping1stumping\nSTUMPING", "x" * 3_000_000]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = rows_of(spelling_variants(docs))
    assert got == brute_force(texts)
    assert ("bowlings", "bowlingsx", "bowlingsxyz", 2, 1, 20) in got
    assert spelling_variants(docs.limit(0)).collect() == []


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, table):
    docs = spark.read.parquet(f"{request.getfixturevalue(table)}/documents.parquet").withColumn("root", F.lit(0))
    assert rows_of(spelling_variants(docs)) == brute_force(r.text for r in docs.collect())
