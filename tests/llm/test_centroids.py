import hashlib
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from crease.llm.centroids import cluster_vectors, dot_products, embedding_clusters, to_planes


def brute_force(rows, clusters, rounds, scale):
    """Cluster numbers and distances by plain sums over Python's whole numbers."""
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        for i, v in kept:
            yield (i, v, *min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids)))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _, number in assign():
            members[number].append(v)
        for number, vectors in members.items():
            centroids[number] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = list(assign())
    inertia = defaultdict(int)
    for _, _, distance, number in found:
        inertia[number] += distance
    texts = [",".join(map(str, c)) for c in centroids]
    return sorted(
        ((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(texts[n].encode()).hexdigest()) for i, _, d, n in found), key=str
    )


def test_dot_products_from_planes():
    numbers = np.random.default_rng(3).integers(-900, 900, (40, 64))
    planes = to_planes(numbers, 11)
    assert (dot_products(planes[:, None], planes[None]) == numbers @ numbers.T).all()


def test_whole_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.select("vec_id", "embedding").collect()]
    got = sorted((tuple(r) for r in embedding_clusters(spark, small_dir).collect()), key=str)
    assert got == brute_force(rows, 16, 3, 64)


def test_odd_rows(spark):
    line = [float(i % 5) for i in range(64)]
    rows = [
        (1, line), (2, line), (2, line), (None, [x + 0.5 for x in line]), (3, None), (4, []), (5, line[:63]), (6, [None, *line[1:]]),
        (7, [math.nan, *line[1:]]), (8, [math.inf, *line[1:]]), (9, [-3.01] * 64), (10, [2000.25] * 64),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash")).withColumn("id", F.lit(0))
    got = cluster_vectors(table, clusters=3).withColumn("centroid", F.sha2(F.array_join("centroid", ","), 256))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 3, 3, 64)
    assert {r.cluster for r in cluster_vectors(table, clusters=50).collect()} <= set(range(6))
    assert cluster_vectors(table.limit(0)).collect() == []
    huge = spark.createDataFrame([(1, [1e30] * 64), (2, line)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in cluster_vectors(huge).collect()] == [2]
