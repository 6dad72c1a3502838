"""Find benchmark passages in a training corpus through a positional inverted index.

:func:`build_index` stores, for each shard of documents, the places of every word:
one row a shard, with the shard's words in order and their gap-coded positions.
:func:`search` looks up every window of the benchmark in each shard. It begins with
the places of the window's rarest word there, shifts them by the word's offset and
intersects them with the places of the next rarest, until all words agree (an exact
match). Places where most of the words stand within a few words of where they should
are reported as near matches.

Shards hold a fixed amount of text (or one longer document). The benchmark is sent to
the tasks in blocks of bounded size, however large it is. Null and empty texts have no
words and match nothing; repeated rows are reported each; a null item id counts as "".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import FOLDED, blocks, codes_of, pack, unpack
from crease.session import work_dir

WINDOW = 10
SLACK = 3
ITEM_BYTES = 2 << 20
SHARD_BYTES = 2 << 20


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the index of all documents to ``path`` and read it back."""
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for b in blocks(batch.column(1), FOLDED, SHARD_BYTES):
                order = np.argsort(b.codes, kind="stable").astype(np.int32)
                sorted_codes = b.codes[order]
                heads = np.flatnonzero(np.concatenate([[True], sorted_codes[1:] != sorted_codes[:-1]])[: len(order)])
                row = {
                    "shard": shard, "ids": batch.column(0)[b.rows.start : b.rows.stop], "first": b.first.tolist(), "n_terms": len(heads),
                    "terms": pack(sorted_codes[heads]), "counts": pack(np.diff(np.append(heads, len(order))).astype(np.int32)),
                    "gaps": pack(np.diff(order, prepend=np.int32(0))),
                }
                yield pa.RecordBatch.from_arrays([pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], kinds[n]) for n, v in row.items()], list(row))
                shard += 1

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = {"shard": pa.int64(), "ids": pa.list_(to_arrow_type(own.schema["id"].dataType)), "first": pa.list_(pa.int64()), "n_terms": pa.int64()}
    kinds |= dict.fromkeys(("terms", "counts", "gaps"), pa.binary())
    id_type = own.schema["id"].dataType.simpleString()
    schema = f"shard long, ids array<{id_type}>, first array<long>, n_terms long, terms binary, counts binary, gaps binary"
    own.mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class _Windows:
    """All windows of some benchmark items: word codes, offsets that exist, and the item of each."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.items = [item for item, _ in items]
        codes, lengths, owner = [], [], []
        for number, (_, text) in enumerate(items):
            words = codes_of(text, FOLDED)
            for at in range(max(1, len(words) - size + 1) if len(words) else 0):
                window = words[at : at + size]
                codes.append(np.pad(window, (0, size - len(window))))
                lengths.append(len(window))
                owner.append(number)
        self.codes = np.array(codes, np.uint64).reshape(-1, size)
        self.lengths, self.owner = np.array(lengths, np.int64), np.array(owner, np.int64)


def _look_up(row: dict, windows: _Windows, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Window numbers and start words of the exact and then of the near matches in a shard."""
    counts = unpack(row["counts"], row["n_terms"], np.int32).astype(np.int64)
    terms = unpack(row["terms"], row["n_terms"], np.uint64)
    places = np.cumsum(unpack(row["gaps"], int(counts.sum()), np.int32), dtype=np.int64)
    begins = np.cumsum(counts) - counts
    posted = (np.repeat(np.arange(len(terms)), counts) << 40) | places  # in order, so that one search finds a word at a place
    first = np.array(row["first"])
    size = windows.codes.shape[1]
    slot = np.minimum(np.searchsorted(terms, windows.codes), len(terms) - 1)
    used = np.arange(size) < windows.lengths[:, None]
    there = used & (terms[slot] == windows.codes)
    frequency = np.where(there, counts[slot], np.where(used, 0, 2**40))

    def candidates(among: np.ndarray, rank: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word = order[among, rank]
        n = frequency[among, word]
        at = np.repeat(begins[slot[among, word]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(among, n), places[at] - np.repeat(word, n)

    def inside(which: np.ndarray, start: np.ndarray) -> np.ndarray:
        doc = np.searchsorted(first, start, "right")
        return (start >= 0) & (start + windows.lengths[which] <= first[np.minimum(doc, len(first) - 1)])

    rarest_first = np.argsort(frequency, axis=1, kind="stable")
    complete = np.flatnonzero((there == used).all(axis=1))
    which, start = candidates(complete, 0, rarest_first)
    keep = inside(which, start)
    which, start = which[keep], start[keep]
    for rank in range(1, size):
        word = rarest_first[which, rank]
        key = (slot[which, word] << 40) | (start + word)
        found = posted[np.minimum(np.searchsorted(posted, key), len(posted) - 1)] == key
        keep = found | (word >= windows.lengths[which])
        which, start = which[keep], start[keep]
    yield which, start, True

    # One of the three rarest words that are there must be in place; all but two words must be near theirs.
    full = np.flatnonzero((windows.lengths == size) & (there.sum(axis=1) >= size - 2))
    known = np.argsort(np.where(there, frequency, 2**41), axis=1, kind="stable")
    near_which, near_start = (np.concatenate(x) for x in zip(*(candidates(full, rank, known) for rank in range(min(3, size)))))
    missed = np.zeros(len(near_which), np.int64)
    for rank in range(size):
        word = known[near_which, rank]
        low = (slot[near_which, word] << 40) | np.maximum(near_start + word - slack, 0)
        next_place = posted[np.minimum(np.searchsorted(posted, low), len(posted) - 1)]
        missed += ~there[near_which, word] | (next_place < low) | (next_place > low + 2 * slack)
        keep = missed <= 2
        near_which, near_start, missed = near_which[keep], near_start[keep], missed[keep]
    keep = inside(near_which, near_start)
    near_which, near_start = near_which[keep], near_start[keep]
    exact = np.isin(near_which << 40 | near_start, which << 40 | start)
    yield near_which[~exact], near_start[~exact], False


def search(index: DataFrame, items: list[tuple[str, str]], window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Places of the items' windows: shard, row in it, item, first word, end and whether exact.

    Overlapping places of one item in one document come as one span. ``items`` are
    pairs of id and text; they are sent to every task, so pass a bounded number.
    """
    windows = _Windows(items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                row = batch.slice(shard, 1).to_pylist()[0]
                if not row["n_terms"] or not len(windows.owner):
                    continue
                for which, start, exact in _look_up(row, windows, slack):
                    doc = np.searchsorted(row["first"], start, "right") - 1
                    item, stop = windows.owner[which], start + windows.lengths[which]
                    order = np.lexsort((start, item, doc))
                    doc, item, start, stop = doc[order], item[order], start[order], stop[order]
                    reach = np.maximum.accumulate(np.append(-1, stop[:-1]))[: len(stop)]
                    new = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(item) != 0)])[: len(doc)] | (start > reach)
                    heads = np.flatnonzero(new)
                    ends = np.maximum.reduceat(stop, heads) if len(heads) else stop
                    base = np.array(row["first"])[doc[heads]]
                    columns = [np.full(len(heads), row["shard"]), doc[heads], start[heads] - base, ends - base, np.full(len(heads), exact)]
                    names = pa.array([windows.items[i] for i in item[heads]], pa.string())
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), names], ["shard", "row", "start", "stop", "exact", "item"])

    return index.select("shard", "first", "n_terms", "terms", "counts", "gaps").mapInArrow(run, "shard long, row long, start long, stop long, exact boolean, item string")


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items with words, in blocks of about ``ITEM_BYTES`` of text."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // ITEM_BYTES
    for i in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).distinct().collect()]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found exactly or nearly."""
    index = build_index(docs, work_dir(docs.sparkSession, "positional-index"), id_column, text_column)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hits = None
    for block in _item_blocks(items):
        found = search(index, block, window)
        hits = found if hits is None else hits.union(found)
    joined_length = """aggregate(array_sort(collect_list(if(exact, struct(start, stop), null))),
        struct(0L as n, 0L as reach),
        (a, s) -> struct(a.n + greatest(s.stop - greatest(s.start, a.reach), 0L) as n, greatest(a.reach, s.stop) as reach), a -> a.n)"""
    by_document = hits.groupBy("shard", "row").agg(
        F.expr(joined_length).alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item")))).alias("near_items"),
    )
    rows = index.select("shard", "first", F.posexplode("ids").alias("row", "id"))
    rows = rows.select("shard", F.col("row").cast("long").alias("row"), "id", F.expr("first[row + 1] - first[row]").alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(by_document, ["shard", "row"], "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all documents for ten-word windows of all benchmark items."""
    found = benchmark_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items",
    )
