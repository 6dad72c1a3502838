"""Remove word passages that already occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark deals the
hashes into buckets and counts them there; each window whose hash was seen at an
earlier place is a repeat, and overlapping repeats make up the removed intervals.

* A task first keeps only the earliest place of each window in a few megabytes of its
  own rows, so a passage that every document shares reaches its bucket once for each
  such block, not once per document. Later places are already known to be repeats and travel as intervals.
* Hashes travel packed, about ten bytes a window. Buckets hold a fixed amount of
  text, so their number follows the size of the corpus.
* Ids should be unique. Rows that repeat an id (null is one id, before all others)
  stand at the same place: neither is earlier, and what is found in one goes from all.
* Null and empty texts have no words. Other input columns play no part.

Hashes have 64 bits: among n windows about n*n / 2**65 pairs agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import Block, blocks, covered, pack, unpack

WINDOW = 20
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 61
TASK_BYTES = 2 << 20
_NO_ID = -(2**63)
_BLOB = "bucket long, n long, codes binary, ids binary, starts binary, lengths binary"


def _prime_from(n: int) -> int:
    """The first prime number from n on, so that ids with a common factor spread evenly."""
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _blob(bucket: int, ids: np.ndarray, starts: np.ndarray, codes: np.ndarray | None = None, lengths: np.ndarray | None = None) -> tuple:
    steps = np.diff(ids, prepend=np.int64(0))
    return (
        int(bucket), len(ids), None if codes is None else pack(codes), pack(steps), pack(starts.astype(np.int32)),
        None if lengths is None else pack(lengths.astype(np.int32)),
    )


def _record_batch(blobs: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    names = ["bucket", "n", "codes", "ids", "starts", "lengths"]
    return pa.RecordBatch.from_arrays([pa.array([b[i] for b in blobs], k) for i, k in enumerate(kinds)], names)


def _places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(row["ids"], row["n"], np.int64)), unpack(row["starts"], row["n"], np.int32)


def _runs(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that begin at consecutive words of a document; the input is in order."""
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(starts) > 1)]))
    return ids[opens], starts[opens], np.diff(np.append(np.arange(len(ids))[opens], len(ids)))


def _split(keys: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of each key's entries, in their order."""
    order = np.argsort(keys, kind="stable")
    bounds = np.searchsorted(keys[order], np.arange(n + 1)) if n < len(keys) else None
    if bounds is None:
        present = np.unique(keys)
        for key, part in zip(present, np.split(order, np.searchsorted(keys[order], present[1:]))):
            yield int(key), part
    else:
        for key in np.flatnonzero(np.diff(bounds)):
            yield int(key), order[bounds[key] : bounds[key + 1]]


def repeated_windows(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Packed places of all repeated windows, keyed by the bucket of their document."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for b in blocks(batch.column(1), block_bytes=TASK_BYTES):
                if len(b.codes) >= window:
                    yield from places(b, ids[b.rows])

    def places(b: Block, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        at, code = b.windows(window)
        if len(code):
            row = b.documents(at)
            own, start = ids[row], (at - b.first[row]).astype(np.int32)
            order = np.argsort(code, kind="stable")
            new = np.concatenate([[True], code[order][1:] != code[order][:-1]])
            head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            later = np.zeros(len(code), bool)
            later[order] = (own[head] != own[order]) | (start[head] != start[order])
            first = np.zeros(len(code), bool)
            first[order[new]] = True
            blobs = []
            sent = np.flatnonzero(first)
            for bucket, part in _split((code[sent] % np.uint64(buckets)).astype(np.int64), buckets):
                part = sent[part]
                blobs.append(_blob(bucket, own[part], start[part], codes=code[part] // np.uint64(buckets)))
            if later.any():
                known = _runs(own[later], start[later])
                blobs.append(_blob(int(code[0] % np.uint64(buckets)), known[0], known[1], lengths=known[2]))
            yield _record_batch(blobs)

    def repeats(table: pa.Table) -> pa.Table:
        sent, known = [], []
        for row in table.to_pylist():
            if row["codes"] is None:
                known.append((*_places(row), unpack(row["lengths"], row["n"], np.int32)))
            else:
                sent.append((*_places(row), unpack(row["codes"], row["n"], np.uint64)))
        if sent:
            ids, starts, codes = (np.concatenate(x) for x in zip(*sent))
            del sent
            order = np.argsort(codes)
            same = codes[order][1:] == codes[order][:-1]
            shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            shared = shared[np.lexsort((starts[shared], ids[shared], codes[shared]))]
            new = np.concatenate([[True], codes[shared][1:] != codes[shared][:-1]])[: len(shared)]
            head = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
            shared = shared[(ids[head] != ids[shared]) | (starts[head] != starts[shared])]
            shared = shared[np.lexsort((starts[shared], ids[shared]))]
            known.append((ids[shared], starts[shared], np.ones(len(shared), np.int32)))
        blobs = []
        if known:
            ids, starts, lengths = (np.concatenate(x) for x in zip(*known))
            for bucket, part in _split(ids % buckets, buckets):
                part = part[np.lexsort((starts[part], ids[part]))]
                blobs.append(_blob(bucket, ids[part], starts[part], lengths=lengths[part]))
        return pa.Table.from_batches([_record_batch(blobs)])

    return docs.mapInArrow(hashes, _BLOB).groupBy("bucket").applyInArrow(repeats, _BLOB)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with ``kept``: its words outside all repeated windows, joined by one space.

    Returns the id, ``n_words``, ``n_removed`` and ``kept``; rows that repeat an id stay rows.
    """
    own = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).cast("string").alias("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = _prime_from(max(LEAST_BUCKETS, size // BUCKET_BYTES))

    def cut(texts: pa.Table, places: pa.Table) -> pa.Table:
        found = [(*_places(row), unpack(row["lengths"], row["n"], np.int32)) for row in places.to_pylist()]
        if found:
            ids, starts, lengths = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(ids, kind="stable")
            ids, starts, lengths = ids[order], starts[order], lengths[order]
        out: dict[str, list] = {"id": [], "n_words": [], "n_removed": [], "kept": []}
        for batch in texts.to_batches(max_chunksize=64):
            for own_id, text in zip(batch.column("id").to_pylist(), pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()):
                words = text.split()
                low, high = (np.searchsorted(ids, own_id), np.searchsorted(ids, own_id, "right")) if found else (0, 0)
                removed = 0
                kept = words
                if high > low:
                    count = lengths[low:high]
                    at = np.repeat(starts[low:high] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    gone = covered(len(words), at[at + window <= len(words)], window)
                    removed = int(gone.sum())
                    kept = compress(words, (~gone).tolist())
                for name, value in zip(out, (own_id, len(words), removed, b" ".join(kept))):
                    out[name].append(value)
        arrays = [pa.array(out["id"], pa.int64()), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept"], pa.binary()).cast(pa.string())]
        return pa.table(arrays, list(out))

    in_bucket = F.pmod(F.col("id"), F.lit(buckets))
    found = repeated_windows(own, window, buckets)
    joined = own.withColumn("bucket", in_bucket).groupBy("bucket").cogroup(found.groupBy("bucket"))
    kept = joined.applyInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return kept.withColumn("id", F.when(F.col("id") != _NO_ID, F.col("id"))).withColumnRenamed("id", id_column)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 20-word passages from all documents; the digest is of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
