"""Centroid clustering of embeddings with exact whole-number arithmetic on bit planes.

Each component becomes the whole number ``floor(scale * x)``. A vector of 64 components is
kept as bit planes: one 64-bit number holds the same binary digit of all components, the
highest plane counting negative (two's complement). The dot product of two vectors is then
a weighted sum of ``popcount(plane & plane)`` over all pairs of planes, so distances, ties
and means are exact and don't depend on how rows are dealt to tasks.

* Every round reads the stored planes once. Tasks send a count and 64 sums for each
  centroid; only these reach the driver.
* Vectors that are null, of another length, or hold a null or non-finite component are left
  out. So are vectors with a component beyond ``LARGEST``, whose squared distances need not fit 64 bits.
* Rows that repeat an id each count and are returned. Rows without an id start a cluster only
  if no others are left. Fewer vectors than clusters give fewer clusters, an empty table none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import work_dir

COMPONENTS = 64
LARGEST = 2**27


def plane_weights(n_planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(n_planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def to_planes(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """Bit planes ``(rows, n_planes)`` of whole numbers ``(rows, 64)``."""
    digits = (vectors[:, None, :] >> np.arange(n_planes)[None, :, None]) & 1
    return np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of all vectors, component by component."""
    digits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ digits.sum(axis=0, dtype=np.int64)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as planes; the arrays' leading axes are broadcast."""
    weights = plane_weights(left.shape[-1])
    total = np.int64(0)
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            total = total + a * b * np.bitwise_count(left[..., i] & right[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of ties) and the squared distance to it."""
    distances = dot_products(centroids, centroids) - 2 * dot_products(planes[:, None], centroids[None])
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster] + dot_products(planes, planes)


def whole_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``whole``, the usable vectors as whole numbers."""
    numbers = F.col(vector_column).cast("array<double>")
    usable = (F.size(numbers) == COMPONENTS) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x * scale) <= LARGEST))
    return vectors.filter(usable).select(
        F.col(id_column).cast("long").alias("id"), F.transform(numbers, lambda x: F.floor(x * scale).cast("long")).alias("whole")
    )


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _stored_planes(whole: DataFrame, n_planes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = to_planes(_rows(batch.column(1), COMPONENTS), n_planes).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, planes.size + 1, n_planes, dtype=np.int32), planes.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "planes"])

    path = work_dir(whole.sparkSession, "vector-planes")
    whole.mapInArrow(run, "id long, planes array<long>").write.parquet(path)
    return whole.sparkSession.read.parquet(path)


def _cluster_sums(stored: DataFrame, centroids: np.ndarray) -> list:
    """For every cluster that has vectors: its number, how many, and their sum in each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = _rows(batch.column(0), centroids.shape[1]).view(np.uint64)
            if len(planes):
                cluster, _ = nearest(planes, centroids)
                found = np.unique(cluster)
                sums = [component_sums(planes[cluster == c]).tolist() for c in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.bincount(cluster)[found]), pa.array(sums, pa.list_(pa.int64()))], ["cluster", "n", "sums"]
                )

    parts = stored.select("planes").mapInArrow(run, "cluster long, n long, sums array<long>")
    total = [F.sum(F.col("sums")[i]) for i in range(COMPONENTS)]
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect()


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The cluster of every usable vector after some rounds of reassignment.

    The first centroids are the vectors whose ids have the smallest hashes under ``seed``. A
    round assigns all vectors, then moves each centroid to the rounded-down mean of its
    vectors; one without vectors stays. Returns the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid`` (its components).
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale, id_column, vector_column)
    widest = whole.agg(F.max(F.array_max(F.transform("whole", F.abs)))).first()[0] or 0
    n_planes = int(widest).bit_length() + 1
    stored = _stored_planes(whole, n_planes)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = stored.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.array([row.planes for row in starts], np.int64).reshape(-1, n_planes).view(np.uint64)
    components = np.array([component_sums(c[None]) for c in centroids], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds):
        for cluster, n, sums in _cluster_sums(stored, centroids):
            components[cluster] = [total // n for total in sums]
        centroids = to_planes(components, n_planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_rows(batch.column(1), n_planes).view(np.uint64), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    path = work_dir(spark, "vector-clusters")
    stored.mapInArrow(assign, "id long, cluster int, distance long").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), components[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", *about.columns[1:])


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 16 clusters; the digest is of the final centroid's components."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
