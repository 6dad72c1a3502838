"""Pack documents into training sequences of bounded length, online and in bounded space.

Each task reads its documents once and keeps a fixed number of open sequences. A document goes
into the open sequence where it leaves the least room. If it fits nowhere and no further
sequence may be opened, the fullest one is filled with the document's head and sent off, and
the rest is placed anew. At the end a task merges its open sequences until at most one is
part full; those of all tasks are then merged with each other in small groups.

* A document is cut only where it is longer than a sequence or fills one up. Gaps shorter than
  ``least_cut`` tokens stay, so that no scraps of text arise; all other sequences but the
  last of each group are full.
* Null and empty texts consist of the end id. Rows that repeat an id are packed one by one, a
  null id stays null, and other columns play no part.
* The sequences of the first pass are stored before they are merged, and a task that is run
  again packs the same rows in the same way.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.byte_pieces import token_ids
from crease.session import work_dir

END_ID = 1
LENGTH = 2048
OPEN_SEQUENCES = 64
LEAST_CUT = 8
MERGED_TOGETHER = 512
_PIECE = pa.struct([(name, pa.int64()) for name in ("id", "start", "length", "offset", "doc_tokens")])
_SCHEMA = pa.schema([("sequence_id", pa.int64()), ("open", pa.bool_()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE))])
_SPARK_SCHEMA = (
    "sequence_id long, open boolean, ids binary, pieces array<struct<id: long, start: long, length: long, offset: long, doc_tokens: long>>"
)


class Piece:
    """Some consecutive tokens of a document."""

    __slots__ = ("id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int):
        self.id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.id, self.start, self.ids[:at], self.doc_tokens), Piece(self.id, self.start + at, self.ids[at:], self.doc_tokens)


class Sequence:
    """Pieces that stand one after another in at most ``room`` tokens."""

    __slots__ = ("number", "room", "pieces")

    def __init__(self, number: int, room: int):
        self.number, self.room, self.pieces = number, room, []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)

    def row(self, still_open: bool = False) -> tuple:
        offset, pieces = 0, []
        for p in self.pieces:
            pieces.append((p.id, p.start, len(p.ids), offset, p.doc_tokens))
            offset += len(p.ids)
        return self.number, still_open, np.concatenate([p.ids for p in self.pieces]).astype("<u4").tobytes(), pieces


class Packer:
    """Places pieces one by one; methods yield the sequences that are complete."""

    def __init__(self, first_number: int, length: int, open_sequences: int, least_cut: int):
        self.next_number, self.length, self.limit, self.least_cut = first_number, length, open_sequences, least_cut
        self.open: list[Sequence] = []  # fullest first

    def _new(self) -> Sequence:
        self.next_number += 1
        return Sequence(self.next_number - 1, self.length)

    def place(self, piece: Piece) -> Iterator[Sequence]:
        while len(piece.ids) >= self.length:
            head, piece = piece.cut(self.length)
            full = self._new()
            full.add(head)
            yield full
        while len(piece.ids):
            at = bisect_left(self.open, len(piece.ids), key=lambda s: s.room)
            if at < len(self.open) or len(self.open) < self.limit:
                chosen = self.open.pop(at) if at < len(self.open) else self._new()
                chosen.add(piece)
                if chosen.room:
                    insort(self.open, chosen, key=lambda s: s.room)
                else:
                    yield chosen
                return
            fullest = self.open.pop(0)
            if fullest.room >= self.least_cut:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest

    def finish(self) -> Iterator[Sequence]:
        """Merge the open sequences; afterwards at most one is left in ``open``."""
        yield from merge(self.open, self.least_cut)


def merge(sequences: list[Sequence], least_cut: int) -> Iterator[Sequence]:
    """Fill the fullest sequences with the pieces of the emptiest, and leave at most one in the list."""
    sequences.sort(key=lambda s: s.room)
    while len(sequences) > 1:
        fullest, emptiest = sequences[0], sequences[-1]
        while emptiest.pieces and fullest.room >= least_cut:
            piece = emptiest.pieces.pop()
            emptiest.room += len(piece.ids)
            if len(piece.ids) > fullest.room:
                piece, rest = piece.cut(fullest.room)
                emptiest.add(rest)
            fullest.add(piece)
        if not emptiest.pieces:
            sequences.pop()
        if fullest.room < least_cut:
            yield sequences.pop(0)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def _sequence(row: dict, length: int) -> Sequence:
    ids, sequence = np.frombuffer(row["ids"], "<u4"), Sequence(row["sequence_id"], length)
    for p in row["pieces"]:
        sequence.add(Piece(p["id"], p["start"], ids[p["offset"] : p["offset"] + p["length"]], p["doc_tokens"]))
    return sequence


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES, least_cut: int = LEAST_CUT,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """All documents in sequences of at most ``length`` tokens, each document closed by ``end_id``.

    Returns a row for each sequence: ``sequence_id``, its token ids as little-endian 32-bit
    numbers without padding, and ``pieces`` with the document, the first token within the
    document, the length, the offset in the sequence and the document's number of tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows = Packer(TaskContext.get().partitionId() << 32, length, open_sequences, least_cut), []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), tokenizer)):
                for done in packer.place(Piece(doc_id, 0, np.append(ids, np.uint32(end_id)), len(ids) + 1)):
                    rows.append(done.row())
                    if len(rows) == 1024:
                        yield _batch(rows)
                        rows = []
        rows += [done.row() for done in packer.finish()]
        rows += [left.row(still_open=True) for left in packer.open]
        if rows:
            yield _batch(rows)

    def merge_group(table: pa.Table) -> pa.Table:
        left = [_sequence(row, length) for row in table.select(_SCHEMA.names).sort_by("sequence_id").to_pylist()]
        rows = [done.row() for done in merge(left, least_cut)]
        return pa.Table.from_batches([_batch(rows + [last.row() for last in left])])

    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    path = work_dir(docs.sparkSession, "packed")
    own.mapInArrow(pack, _SPARK_SCHEMA).write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.schema(_SPARK_SCHEMA).parquet(path)
    group = F.shiftright("sequence_id", 32) / MERGED_TOGETHER
    merged = stored.filter("open").groupBy(F.floor(group)).applyInArrow(merge_group, _SPARK_SCHEMA)
    return stored.filter("not open").unionByName(merged).drop("open")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands; the checksum is taken from the packed ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)

    def described(p):
        own_ids = F.substring(F.col("ids"), (p.offset * 4 + 1).cast("int"), (p.length * 4).cast("int"))
        return F.struct(p.id.alias("doc_id"), p.start.alias("start"), p.length.alias("length"), F.crc32(own_ids).alias("ids_crc32"), p.doc_tokens.alias("doc_tokens"), "sequence_id", p.offset.alias("offset"))

    return sequences.select(F.explode(F.transform("pieces", described)).alias("piece")).select("piece.*")
