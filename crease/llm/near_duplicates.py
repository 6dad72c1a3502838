"""Classes of near-duplicate documents from weighted dart signatures.

Every five-word shingle owns a strip as wide as its weight (one plus the logarithm of its
count). Hashes throw darts into the strips, one per unit of area on average; the same
shingle meets the same darts in every document. A document looks only at darts below a
height that leaves it a few per signature coordinate, whatever its length, and keeps the
lowest dart of each coordinate. Two documents agree in a coordinate with a probability
equal to their weighted Jaccard similarity. A document that repeats shingles gets a second
signature with all weights one, so that it also meets texts that hold the same shingles less often.

Signatures are cut into bands, and documents that share a band are candidates. The
candidates of a band are first compared with its most central member, then what isn't close
to it with the next one. A few such turns connect most of a large group. Then all members of a
band that aren't connected yet are compared with each other, in tiles of bounded size. Links are
checked on the whole shingle sets. Classes are the connected parts.

Exact copies are joined first by the hash of their words, and only one of them takes part in
the rest, so a large group of copies costs one row each. A document of fewer than five words
is one shingle. Texts without words (null, empty) are alone. Rows that repeat an id count as
one document; a null id counts as an id of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import Block, blocks, mix
from crease.session import work_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
COORDINATES = BANDS * ROWS
#: Darts per document: enough that few coordinates stay empty at first.
DARTS = COORDINATES * (math.log(COORDINATES) + 2)
#: Turns of comparing with central members; they only save work for the tiles.
TURNS = 3
#: Members on each side of a tile, on average.
TILE = 128
_NO_ID = -(2**63)
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_FRACTION = np.float64(2.0**-53)
_CELLS_AT_ONCE = 1 << 18
_COLUMNS_AT_ONCE = 1 << 13


def _hash(x: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    return mix(x + (np.atleast_1d(n).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _throw(row: np.ndarray, code: np.ndarray, weight: np.ndarray, height: np.ndarray, lowest: np.ndarray) -> None:
    """Lower ``lowest[row, coordinate]`` to the darts that hit each shingle's strip below ``height``.

    Strip and height are cut into unit cells with a Poisson number of darts each. A dart's
    height, as a number with 40 binary places, also identifies it.
    """
    wide, high = np.ceil(weight).astype(np.int64), np.ceil(height).astype(np.int64)
    cells = wide * high
    edges = np.searchsorted(np.cumsum(cells), np.arange(0, cells.sum(), _CELLS_AT_ONCE), side="left")
    for low, end in zip(edges, np.append(edges[1:], len(cells))):
        own = np.repeat(np.arange(low, end), cells[low:end])
        cell = np.arange(len(own)) - np.repeat(np.cumsum(cells[low:end]) - cells[low:end], cells[low:end])
        column, level = cell // high[own], cell % high[own]
        seed = _hash(_hash(code[own], column), level)
        darts = np.searchsorted(_POISSON, (seed >> np.uint64(11)) * _FRACTION, side="right")
        own, column, level, seed = (np.repeat(x, darts) for x in (own, column, level, seed))
        turn = np.arange(len(own)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = _hash(seed, turn)
        across = column + (_hash(dart, 1) >> np.uint64(11)) * _FRACTION
        at = (level.astype(np.uint64) << np.uint64(40)) | (dart >> np.uint64(24))
        hit = (across <= weight[own]) & (at <= (height[own] * 2.0**40).astype(np.uint64))
        coordinate = (_hash(dart, 2)[hit] % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(lowest.reshape(-1), row[own[hit]] * COORDINATES + coordinate, at[hit])


def _shingles(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document row, code and count of each distinct shingle; a short text is one shingle."""
    at, code = b.windows(SHINGLE)
    row = b.documents(at)
    n = b.n_words()
    for size in range(1, SHINGLE):
        if (n == size).any():
            at, short = b.windows(size)
            own = b.documents(at)
            row, code = np.append(row, own[n[own] == size]), np.append(code, short[n[own] == size])
    _, first, counts = np.unique(mix(code ^ mix(row.astype(np.uint64))), return_index=True, return_counts=True)
    return row[first], code[first], counts


def signatures(b: Block, found: tuple | None = None) -> np.ndarray:
    """A row of coordinates for each document of a block; all ones where it has no words.

    ``found`` are the block's shingles, if they are known already.
    """
    row, code, counts = found or _shingles(b)
    return _lowest_darts(row, code, 1 + np.log(counts), len(b.bounds) - 1)


def equal_signatures(b: Block, found: tuple) -> np.ndarray:
    """Signatures with every weight set to one, of the documents that repeat a shingle; all ones for others.

    Without repeated shingles both signatures are the same.
    """
    row, code, counts = found
    n = len(b.bounds) - 1
    own = (np.bincount(row, weights=counts > 1, minlength=n) > 0)[row]
    return _lowest_darts(row[own], code[own], np.ones(own.sum()), n)


def _lowest_darts(row: np.ndarray, code: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    total = np.bincount(row, weights=weight, minlength=n)
    lowest = np.full((len(total), COORDINATES), 2**64 - 1, np.uint64)
    height = DARTS / np.maximum(total, 1)
    while len(row):
        _throw(row, code, weight, height[row], lowest)
        empty = (lowest == 2**64 - 1).any(axis=1)
        row, code, weight = row[empty[row]], code[empty[row]], weight[empty[row]]
        height *= 2
    return lowest


def _sketches(own: DataFrame) -> DataFrame:
    """Per document: two hashes of its words and the band keys of its signatures; nulls where it has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1)):
                found = _shingles(b)
                coordinates = np.stack([signatures(b, found), equal_signatures(b, found)], axis=1)
                key = np.zeros((*coordinates.shape[:2], BANDS), np.uint64)
                for i in range(ROWS):
                    key = _hash(key ^ coordinates[:, :, i::ROWS], np.arange(BANDS))
                some = b.n_words() > 0
                filled = coordinates[:, :, 0] < 2**64 - 1
                sums = np.zeros((2, len(b.codes) + 1), np.uint64)
                place = np.arange(len(b.codes)) - np.repeat(b.first[:-1], b.n_words())
                np.cumsum(_hash(b.codes, place), out=sums[0, 1:])
                np.cumsum(_hash(b.codes ^ np.uint64(0x5BD1E995), place), out=sums[1, 1:])
                text = [pa.array(np.diff(s[b.first]).view(np.int64), mask=~some) for s in sums]
                offsets = pa.array(np.append(0, np.cumsum(filled.sum(axis=1) * BANDS)).astype(np.int32))
                bands = pa.ListArray.from_arrays(offsets, pa.array(key[filled].reshape(-1).view(np.int64)))
                ids = batch.column(0)[b.rows.start : b.rows.stop]
                yield pa.RecordBatch.from_arrays([ids, *text, bands], ["id", "text_1", "text_2", "bands"])

    return own.mapInArrow(run, "id long, text_1 long, text_2 long, bands array<long>")


def _shingle_sets(own: DataFrame) -> DataFrame:
    """Per document its distinct shingles, as 32-bit codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1)):
                row, code, _ = _shingles(b)
                order = np.argsort(row, kind="stable")
                offsets = np.searchsorted(row[order], np.arange(len(b.bounds))).astype(np.int32)
                values = (code[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_arrays([batch.column(0)[b.rows.start : b.rows.stop], sets], ["id", "shingles"])

    return own.mapInArrow(run, "id long, shingles array<int>")


class _Store:
    """Writes steps as tables in the shared work folder and reads them back, which cuts lineage."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.n = spark, work_dir(spark, "near-duplicates"), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.root}/{self.n}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def connected(links: DataFrame, stored) -> DataFrame:
    """The smallest id that each linked id (columns a and b) is connected with.

    Each turn takes the smallest label among the neighbours, then that label's own label,
    so labels travel twice as far with every turn.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")))
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        lower = stored(labels.join(near, F.col("id") == F.col("a")).select("id", F.least("label", "near").alias("next"), "label"))
        onward = lower.select(F.col("id").alias("next"), F.col("next").alias("onward"))
        moved = stored(lower.join(onward, "next").select("id", F.least("next", "onward").alias("label"), (F.least("next", "onward") < F.col("label")).alias("moved")))
        labels = moved.select("id", "label")
        if moved.filter("moved").isEmpty():
            return labels


def _common(n: int, owner: np.ndarray, codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many codes each left set shares with each right one, of ``n`` sets; ``owner`` is the set that holds a code."""
    _, column, counts = np.unique(codes, return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        own = np.flatnonzero((column >= low) & (column < low + _COLUMNS_AT_ONCE))
        holds = np.zeros((n, min(_COLUMNS_AT_ONCE, int(shared.sum()) - low)), np.float32)
        holds[owner[own], column[own] - low] = 1
        common += holds[left] @ holds[right].T
    return common


def unconnected_links(members: DataFrame, labels: DataFrame | None, sets: DataFrame, similarity: float, stored) -> DataFrame:
    """Links between members of a band (columns id and band) that have different labels.

    All such pairs are compared; a tile gives one link for each pair of labels. Members with a
    band's most frequent label are compared with the rest only.
    """
    label = F.col("id")
    if labels is not None:
        members, label = members.join(labels, "id", "left"), F.coalesce("label", "id")
    placed = stored(members.select("id", "band", label.alias("label")))
    counts = placed.groupBy("band", "label").agg(F.count("*").alias("n"))
    bands = counts.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
    bands = bands.filter("n > most").select("band", "main", F.ceil((F.col("n") - F.col("most")) / TILE).alias("downs"), F.ceil(F.col("n") / TILE).alias("acrosses"))
    own = placed.join(stored(bands), "band").withColumn("rest", F.col("label") != F.col("main"))
    own = own.withColumn("own_down", F.pmod(F.xxhash64("id", F.lit(1)), "downs")).withColumn("own_across", F.pmod(F.xxhash64("id", F.lit(2)), "acrosses"))
    # Each member is on the right of one tile per row of tiles; the rest are on the left of one per column as well.
    right = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("downs") - 1),
        lambda i: F.struct(i.alias("down"), F.col("own_across").alias("across"), (F.col("rest") & (i == F.col("own_down"))).alias("left"), F.lit(True).alias("right")),
    )
    left = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("acrosses") - 1), lambda j: F.col("rest") & (j != F.col("own_across"))),
        lambda j: F.struct(F.col("own_down").alias("down"), j.alias("across"), F.lit(True).alias("left"), F.lit(False).alias("right")),
    )
    tiles = stored(own.select("id", "band", "label", F.explode(F.concat(right, left)).alias("tile")).select("id", "band", "label", "tile.*"))

    def compare(tile: pa.Table) -> pa.Table:
        ids, label = tile["id"].to_numpy(), tile["label"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = pc.list_value_length(shingles).to_numpy()
        left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
        if not len(left) or not len(right):
            return tile.select(["id", "label"]).slice(0, 0).rename_columns(["a", "b"])
        common = _common(len(ids), np.repeat(np.arange(len(ids)), sizes), shingles.flatten().to_numpy(), left, right).astype(np.float64)
        close = common >= similarity * (sizes[left][:, None] + sizes[right] - common)
        i, j = np.nonzero(close & (label[left][:, None] != label[right]))
        i, j = left[i], right[j]
        _, first = np.unique(np.stack([label[i], label[j]]), axis=1, return_index=True)
        return pa.table({"a": ids[i[first]], "b": ids[j[first]]})

    return stored(tiles.join(sets, "id").groupBy("band", "down", "across").applyInArrow(compare, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document id: ``copy_of``, the first exact copy, and ``class_id``, the first id of its class."""
    stored = _Store(docs.sparkSession)
    own = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(_sketches(own))
    firsts = stored(sketches.filter("text_1 is not null").groupBy("text_1", "text_2").agg(F.min("id").alias("copy_of")))
    copies = stored(sketches.select("id", "text_1", "text_2").join(firsts, ["text_1", "text_2"]).select("id", "copy_of"))
    single = sketches.join(firsts.select(F.col("copy_of").alias("id")), "id", "left_semi")

    banded = stored(single.select("id", F.explode("bands").alias("band")).distinct())
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(banded.join(stored(shared), "band"))
    central = stored(members.groupBy("id").agg(F.sum("size").alias("mates")))
    sets = stored(_shingle_sets(own.join(central, "id", "left_semi")).dropDuplicates(["id"]))

    waiting = stored(members.select("id", "band").join(central, "id"))
    links = None
    for _ in range(TURNS):
        pivots = waiting.groupBy("band").agg(F.max_by("id", F.struct("mates", F.xxhash64("id"))).alias("pivot"))
        against = stored(waiting.join(stored(pivots), "band").filter("id <> pivot"))
        pairs = against.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
        common = F.size(F.array_intersect("left", "right"))
        judged = pairs.join(left, "a").join(right, "b").withColumn("common", common)
        close = stored(judged.filter(F.col("common") >= F.lit(similarity) * (F.size("left") + F.size("right") - F.col("common"))).select("a", "b"))
        if close.isEmpty():
            break
        links = close if links is None else links.union(close)
        found = (F.col("id") == F.col("a")) & (F.col("pivot") == F.col("b"))
        waiting = stored(against.join(close, found, "left_anti").select("id", "band", "mates"))

    labels = None if links is None else connected(links, stored)
    # A band of two has had its only pair compared.
    more = unconnected_links(members.filter("size > 2").select("id", "band"), labels, sets, similarity, stored)
    if not more.isEmpty():
        labels = connected(more if links is None else links.union(more), stored)

    ids = own.select("id").distinct().join(copies.dropDuplicates(["id"]), "id", "left").withColumn("copy_of", F.coalesce("copy_of", "id"))
    if labels is not None:
        ids = ids.join(labels.select(F.col("id").alias("copy_of"), "label"), "copy_of", "left")
    else:
        ids = ids.withColumn("label", F.col("copy_of"))

    def restored(column):
        return F.when(column != _NO_ID, column)

    return ids.select(restored(F.col("id")).alias(id_column), restored(F.col("copy_of")).alias("copy_of"), restored(F.coalesce("label", "copy_of")).alias("class_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
