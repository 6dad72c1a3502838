import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crease.llm.near_duplicates import connected, near_duplicate_classes, signatures
from crease.llm.words import blocks


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def classes(rows, similarity=0.8):
    """All pairs compared, joined into classes by their smallest id."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def result(df):
    return {r.doc_id: r.class_id for r in df.collect()}


def near_copies(seed, n):
    """Made-up texts: some are copies with a few words changed."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        if texts and draw.random() < 0.6:
            words = draw.choice(texts).split()
            for _ in range(draw.choice([0, 1, 2, 12])):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        else:
            words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([150, 400]))]
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_matches_comparison_of_all_pairs(spark):
    rows = near_copies(3, 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(near_duplicate_classes(docs)) == classes(rows)


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(1, None), (2, ""), (3, "a b"), (4, "a  b"), (5, "a c"), (7, text), (7, text), (6, text), (None, text + " seven"), (8, "x " * 30_000), (9, "x " * 30_001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("clash"))
    assert result(near_duplicate_classes(docs)) == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6, None: None, 8: 8, 9: 8}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_bodies_are_near_duplicates(spark):
    rows = []
    for i in range(6):  # made-up texts, each with a copy that holds the body several times
        words = " ".join(f"t{i}w{j}" for j in range(300))
        rows += [(2 * i, words), (2 * i + 1, " ".join([words] * (3 + i)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicate_classes(docs)) == {i: i - i % 2 for i, _ in rows}


def test_large_group_of_loose_copies(spark):
    draw = random.Random(5)
    rows = []
    for i in range(600):  # made-up copies of one text, few of which are close to each other
        words = [f"w{j}" for j in range(300)]
        for at in draw.sample(range(300), 5):
            words[at] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicate_classes(docs)) == classes(rows)


def test_signature_agreement_is_the_similarity():
    base = [f"w{i}" for i in range(600)]
    texts = [" ".join(base), " ".join(base[:500]), " ".join(base[:8])]
    found = np.concatenate([signatures(b) for b in blocks(pa.array(texts))])
    assert abs((found[0] == found[1]).mean() - 496 / 596) < 0.12
    assert (found[0] == found[2]).mean() < 0.1
    assert (found < 2**64 - 1).all()


def test_connected_chain(spark, tmp_path):
    count = iter(range(1000))

    def stored(df):
        df.write.parquet(path := f"{tmp_path}/{next(count)}")
        return spark.read.parquet(path)

    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {r.id: r.label for r in connected(chain, stored).collect()} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_exact_copies_and_clean_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert result(near_duplicate_classes(spark.read.parquet(f"{small_dir}/documents.parquet"))) == classes(rows)
