"""Text quality from random-indexing word vectors and a small calibrated network.

Every word bucket has a fixed random index vector with a few plus and minus ones. Its
word vector is the sum of the index vectors of all neighbours that it has in the whole
corpus. A document is the mean of its words' vectors and of their index vectors, and the
lengths of both means, which grow when few words are used over and over. A network of two
layers turns this into a probability, and a temperature, set on labelled rows that
training leaves out, makes it an honest one.

Words and runs of marks count as separate words, in their case as written. Buckets bound
the size of the model. Co-occurrences are counted over all documents; the network learns
from at most about ``SAMPLE`` labelled rows. Texts without words have means of zero and
get a score like any other. Rows without a label are not learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import Block, blocks, pack, unpack

BUCKETS = 1 << 14
DIMENSIONS = 32
REACH = 2
SAMPLE = 20_000
HIDDEN = 24
EPOCHS = 40
_FAN_IN = 64
_PARTS = 16
_draw = np.random.default_rng(7)
_PLACES = _draw.integers(0, DIMENSIONS, (BUCKETS, 2))
_SIGNS = _draw.choice([-1.0, 1.0], (BUCKETS, 2))
_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)


def _index_vectors() -> np.ndarray:
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for i in (0, 1):
        np.add.at(vectors, (np.arange(BUCKETS), _PLACES[:, i]), _SIGNS[:, i].astype(np.float32))
    return vectors


def _words(texts: pa.Array) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Blocks with the bucket and document row of every word and run of marks.

    Bucket 0 stands for "the same again" after an equal word.
    """
    for b in blocks(texts, cuts=lambda raw: np.flatnonzero(_LETTER[raw[1:]] != _LETTER[raw[:-1]]) + 1):
        bucket = 1 + (b.codes % np.uint64(BUCKETS - 1)).astype(np.int64)
        bucket[1:][b.codes[1:] == b.codes[:-1]] = 0
        yield b, bucket, np.repeat(np.arange(len(b.bounds) - 1), b.n_words())


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each word bucket, from all neighbours in the column ``text``.

    Tasks send their sums in parts, which are added up in groups of bounded size.
    """
    size = BUCKETS // _PARTS * DIMENSIONS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for _, bucket, row in _words(batch.column(0)):
                for step in range(1, REACH + 1):
                    near = row[step:] == row[:-step]
                    left, right = bucket[:-step][near], bucket[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for i in (0, 1):
                            sums += np.bincount(word * DIMENSIONS + _PLACES[other, i], _SIGNS[other, i], len(sums))
        if sums.any():
            task = TaskContext.get().partitionId()
            rows = [(task, part, pack(s.astype(np.int64))) for part, s in enumerate(np.split(sums, _PARTS))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["task", "part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size, np.int64)
        for packed in table.column("sums"):
            total += unpack(packed.as_py(), size, np.int64)
        return pa.table([table.column("task")[:1], table.column("part")[:1], pa.array([pack(total)])], ["task", "part", "sums"])

    schema = "task long, part long, sums binary"
    sums = docs.select(F.col("text")).mapInArrow(count, schema)
    left = docs.rdd.getNumPartitions()
    while left > 1:
        left = math.ceil(left / _FAN_IN)
        sums = sums.withColumn("task", F.expr(f"task div {_FAN_IN}")).groupBy("task", "part").applyInArrow(add, schema)
    vectors = np.zeros((_PARTS, size), np.float32)
    for r in sums.collect():
        vectors[r.part] += unpack(r.sums, size, np.int64)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _features(texts: pa.Array, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    both = np.hstack([vectors, _index_vectors()])
    for b, bucket, _ in _words(texts):
        n = b.n_words()
        means = np.zeros((len(n), both.shape[1]), np.float32)
        if len(bucket):
            means[n > 0] = np.add.reduceat(both[bucket], b.first[:-1][n > 0]) / n[n > 0, None]
        lengths = [np.linalg.norm(half, axis=1) for half in np.hsplit(means, 2)]
        yield b.rows, np.column_stack([means, *lengths, np.log1p(n) / 10, *(x * np.sqrt(n) / 10 for x in lengths)]).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors and the network that scores their means."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum((x - self.centre) / self.spread @ first + first_bias, 0) @ second + second_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit both layers with Adam, then the temperature on every tenth row."""
    draw = np.random.default_rng(seed)
    width = 2 * DIMENSIONS + 5
    if not len(x):
        return QualityModel(vectors, np.zeros(width), np.ones(width), [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    held = np.arange(len(x)) % 10 == 9
    layers = [draw.standard_normal((width, HIDDEN)) * width**-0.5, np.zeros(HIDDEN), draw.standard_normal(HIDDEN) * HIDDEN**-0.5, np.zeros(1)]
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-3, layers)
    own, label = (x[~held] - model.centre) / model.spread, y[~held]
    first, second, turn = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    steps = EPOCHS * max(10, len(own) // 128)
    for turn in range(1, steps + 1):
        some = draw.integers(0, len(own), 128)
        hidden = np.maximum(own[some] @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - label[some]) / len(some)
        back = np.outer(error, layers[2]) * (hidden > 0)
        for i, grad in enumerate((own[some].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
            first[i] += 0.1 * (grad - first[i])
            second[i] += 0.01 * (grad**2 - second[i])
            change = first[i] / (1 - 0.9**turn) / (np.sqrt(second[i] / (1 - 0.99**turn)) + 1e-8)
            layers[i] -= 0.01 * (1 - turn / (steps + 1)) * change
    if held.any():
        logits, sign = model.logits(x[held]), np.where(y[held] == 1, 1, -1)
        model.temperature = float(min(np.geomspace(0.25, 16, 49), key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Word vectors from all ``docs``; the network from those with a 0 or 1 in ``labels.quality``."""
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    vectors = word_vectors(own)
    known = labels.filter("quality in (0, 1)").select(F.col(id_column).alias("label_id"), F.col("quality").cast("int").alias("quality"))
    share = SAMPLE / max(known.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("label_id", F.lit("sample")), 11) / F.lit(2.0**53)
    chosen = own.join(F.broadcast(known.filter(draw < share).limit(2 * SAMPLE)), F.col("id") == F.col("label_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _features(batch.column(0), vectors):
                some = [batch.column(i)[rows.start : rows.stop] for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([*some, pa.array([v.tobytes() for v in x], pa.binary())], ["id", "quality", "x"])

    id_type = own.schema["id"].dataType.simpleString()
    rows = chosen.select("text", "id", "quality").mapInArrow(run, f"id {id_type}, quality int, x binary").collect()
    rows.sort(key=lambda r: r.id)
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows]).reshape(len(rows), 2 * DIMENSIONS + 5)
    return train_network(vectors, x, np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability that a document is of good quality."""
    kept = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _features(batch.column(1), model.vectors):
                score = pa.array(model.probabilities(x).astype(np.float64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start : rows.stop], score], ["row", "score"])

    scored = kept.mapInArrow(run, f"row {kept.schema['row'].dataType.simpleString()}, score double")
    return scored.select(*(F.col("row").getField(c).alias(c) for c in docs.columns), F.col("score").alias(score_column))


def training_rows(labels: DataFrame) -> DataFrame:
    """The two thirds of the labelled rows, by a checksum of the id, that models learn from."""
    return labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a third of the labelled ones is kept from training."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, training_rows(labels)))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
