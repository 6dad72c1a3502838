"""Token ids of a corpus as checksummed binary records with an offset index.

A shard file is a row of records, each framed as

* 8 bytes: length of the payload, little-endian
* 4 bytes: masked CRC-32 of these 8 bytes
* the payload: the document id as a signed 64-bit number, then its token ids
* 4 bytes: masked CRC-32 of the payload

A checksum is masked by rotating it 15 bits to the right and adding 0xA282EAD8, so that
files which hold checksums themselves are checked safely. Ids take two bytes each when
the vocabulary allows it, else four. The index is a Parquet table beside the shards with
each record's file, offset, length and number of tokens, for reads in any order.

Shards and index go to shared storage. A task that is run again writes new files, and only
those named in the index count, so a lost executor leaves no half-written record in use.

Null and empty texts give a record with the end id alone. Rows that repeat an id each get a
record. A null id is stored as the smallest 64-bit number, and sorts first.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.words import FOLDED, PLAIN, blocks
from crease.session import work_dir

END_ID = 2
SHARD_BYTES = 64 << 20
PARTITION_BYTES = 32 << 20
_NO_ID = -(2**63)
_KNOWN_PIECES = 4_000_000
LOWERED = (PLAIN[0], FOLDED[1])
_PIECE_KIND = np.array([1 if chr(b).isalpha() else 2 if 0x20 < b < 0x7F and chr(b) not in "'0123456789" else 0 for b in range(128)] + [0] * 128)
_LENGTH, _SUM = struct.Struct("<Q"), struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _SUM.pack(masked_crc(length)), payload, _SUM.pack(masked_crc(payload))))


def unframe(stream) -> bytes | None:
    """The next record's payload, or None at the end. Damage raises ``ValueError``."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or _SUM.unpack(head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = _LENGTH.unpack(head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or _SUM.unpack(body[size:])[0] != masked_crc(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


class PieceEncoder:
    """Encodes texts piece by piece, for tokenizers that drop white space and case and never join words.

    A piece is a word without the punctuation around it. Cuts are made only where any such
    tokenizer has to cut too: between a Latin letter and ASCII punctuation other than the
    apostrophe. Each distinct piece goes through the tokenizer once; its ids are then
    copied to wherever it occurs.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [str(t).encode() for t in tokenizer.get_added_tokens_decoder().values()]
        suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.codes, self.begins, self.sizes, self.ids = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int32))

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        """Add new pieces. Many of ASCII letters are encoded as one text, and told apart by their ends.

        Other letters are encoded by themselves: normalising can turn one into a letter and a
        mark, which splits the word.
        """
        plain = np.array([p.isascii() and p.isalpha() for p in pieces]) & self.ends.any()
        words, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        texts = [" ".join(pieces[i] for i in words[at : at + 500]) for at in range(0, len(words), 500)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int32)
        stops = np.flatnonzero(self.ends[ids]) + 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)]
        sizes = np.append(np.diff(stops, prepend=0), np.fromiter(map(len, each), np.int64)).astype(np.int64)
        if len(sizes) != len(pieces):
            raise ValueError("the tokenizer splits words differently than assumed; encode whole texts instead")
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(each), np.int32)])
        every = np.append(self.codes, codes[np.append(words, others)])
        order = np.argsort(every)
        self.codes, self.begins, self.sizes = every[order], np.append(self.begins, begins)[order], np.append(self.sizes, sizes)[order]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for b in blocks(texts, LOWERED, cuts=self._cuts):
            codes, first, which = np.unique(b.codes, return_index=True, return_inverse=True)
            if len(self.codes) > _KNOWN_PIECES:
                self._forget()
            new = np.flatnonzero(~np.isin(codes, self.codes, assume_unique=True))
            if len(new):
                raw, at = b.raw.tobytes(), first[new]
                self._learn(codes[new], [raw[s:e].decode() for s, e in zip(b.starts[at].tolist(), b.ends[at].tolist())])
            slot = np.searchsorted(self.codes, codes)[which]
            sizes = self.sizes[slot]
            total = np.concatenate([[0], np.cumsum(sizes)])
            every = self.ids[np.repeat(self.begins[slot] - total[:-1], sizes) + np.arange(total[-1])]
            yield from np.split(every, total[b.first[1:-1]])

    def _cuts(self, raw: np.ndarray) -> np.ndarray:
        kind = _PIECE_KIND[raw]
        letter, mark = kind == 1, kind == 2
        # The second byte of U+00C0 to U+024F, which are letters but for the two signs at D7 and F7.
        latin = (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xC9)
        latin &= ~((raw[:-1] == 0xC3) & ((raw[1:] == 0x97) | (raw[1:] == 0xB7)))
        after = letter.copy()
        # U+0130 (C4 B0) ends in a combining dot once it is lower case, which joins the punctuation after it.
        after[1:] |= latin & ~((raw[:-1] == 0xC4) & (raw[1:] == 0xB0))
        before = letter.copy()
        before[:-1] |= latin
        inner = np.flatnonzero((after[:-1] & mark[1:]) | (mark[:-1] & before[1:])) + 1
        text = raw.tobytes()
        for token in self.special:  # these are whole, whatever they are made of
            at = text.find(token)
            while at >= 0:
                inner = inner[(inner <= at) | (inner >= at + len(token))]
                at = text.find(token, at + 1)
        return inner


_encoders: dict[str, PieceEncoder] = {}


def encode_texts(texts: pa.Array, tokenizer: str, words_apart: bool) -> Iterator[np.ndarray]:
    """Token ids of each text, without special tokens of the tokenizer's own; null is empty."""
    if tokenizer not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        _encoders[tokenizer] = PieceEncoder(Tokenizer.from_str(tokenizer))
    encoder = _encoders[tokenizer]
    if words_apart:
        yield from encoder.encode(texts)
    else:
        for text in texts:
            yield np.array(encoder.tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids, np.int64)


def write_records(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, words_apart: bool = False, ordered: bool = True,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize all texts into shards under ``path``; returns the offset index, stored there too.

    With ``ordered`` the records follow the document ids over all shards; else each
    partition keeps the order it has. Set ``words_apart`` only for tokenizers whose tokens
    never depend on neighbouring words.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    width = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id) < 2**16 else "<u4"
    own = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).cast("string").alias("text"))
    if ordered:
        size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
        own = own.repartitionByRange(partitions, "id").sortWithinPartitions("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(f"{folder}/shards", recursive=True)
        part, turn, out = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            places = []
            ids = batch.column(0).to_pylist()
            for own_id, tokens in zip(ids, encode_texts(batch.column(1), tokenizer, words_apart)):
                if out is None or out.tell() >= SHARD_BYTES:
                    if out:
                        out.close()
                        turn += 1
                    name = f"part-{part:06d}-{turn:04d}-{uuid.uuid4().hex}.records"
                    out = store.open_output_stream(f"{folder}/shards/{name}")
                record = frame(struct.pack("<q", own_id) + np.append(tokens, end_id).astype(width).tobytes())
                places.append((own_id, (part << 20) + turn, name, out.tell(), len(record), len(tokens) + 1))
                out.write(record)
            columns = [pa.array(c) for c in zip(*places)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["id", "shard", "file", "offset", "length", "n_tokens"])
        if out:
            out.close()

    index = own.mapInArrow(run, "id long, shard long, file string, offset long, length long, n_tokens long")
    index.withColumn("width", F.lit(width)).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """All records, each shard read from end to end by one task.

    ``start`` is the number of ids in all records before; shards follow one another.
    """
    shards = index.groupBy("shard", "file", "width").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("file", "width", F.coalesce(before, F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{folder}/shards/{row['file']}", buffer_size=1 << 20) as stream:
                    start, out = row["start"], []
                    while (payload := unframe(stream)) is not None:
                        ids = np.frombuffer(payload, row["width"], offset=8)
                        own_id = struct.unpack_from("<q", payload)[0]
                        out.append((own_id if own_id != _NO_ID else None, start, len(ids), ids.astype("<u4").tobytes()))
                        start += len(ids)
                        if len(out) == 256:
                            yield _as_batch(out)
                            out = []
                    if out:
                        yield _as_batch(out)

    tasks = max(1, shards.count())
    return shards.repartition(tasks).mapInArrow(run, "id long, start long, n_tokens long, ids binary")


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "start", "n_tokens", "ids"])


def read_record(path: str, file: str, offset: int, length: int, width: str) -> tuple[int, np.ndarray]:
    """One record by its index entry: the document id and its token ids."""
    store, folder = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{folder}/shards/{file}") as source:
        payload = unframe(pa.BufferReader(source.read_at(length, offset)))
    return struct.unpack_from("<q", payload)[0], np.frombuffer(payload, width, offset=8)


def token_summary(records: DataFrame) -> DataFrame:
    """Each record's document, start, length and the CRC-32 of its ids as 32-bit numbers."""
    return records.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records in the order of their ids and read the files back."""
    path = work_dir(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_records(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer, words_apart=True)
    return token_summary(read_records(index, path))
