import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.byte_pieces import parts_of, token_ids
from crease.llm.packing import LEAST_CUT, pack_documents, packed_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "It's the end... isn't it?! (No.)", None, "", " \n ", "Ångström été ΣΑΣ…. x—. 12,5%!!", "<|endoftext|>. a<|endoftext|>! b  ", " nbsp　 wide. 日本語. ",
    "WORD### word$$$ word'll 'quoted' we've5", "tab\t\tand\r\n\r\nlines  ", "a<|end <|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def unpacked(sequences, length):
    """Each document's ids, put together from its pieces; checks offsets and lengths on the way."""
    found = defaultdict(dict)
    for row in sequences:
        ids, end = np.frombuffer(row.ids, "<u4"), 0
        assert 0 < len(ids) <= length
        for p in row.pieces:
            assert p.offset == end
            end += p.length
            found[p.id, p.doc_tokens][p.start] = ids[p.offset : end].tolist()
        assert end == len(ids)
    out = {}
    for (doc_id, n), parts in found.items():
        whole = [i for start in sorted(parts) for i in parts[start]]
        assert len(whole) == n
        out[doc_id] = whole
    return out


def test_pieces_encode_as_whole_texts(tokenizer):
    import pyarrow as pa

    got = [ids.tolist() for ids in token_ids(pa.array(TEXTS), tokenizer.to_str())]
    assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    long = " ".join(t for t in TEXTS if t) * 20
    parts = parts_of(long, 100)
    assert len(parts) > 10 and "".join(parts) == long
    assert [i for part in parts for i in tokenizer.encode(part).ids] == tokenizer.encode(long).ids


def test_round_trip_with_odd_rows(spark, tokenizer):
    rows = [*enumerate(TEXTS), (None, "no id"), (100, "long text " * 300_000), *((200 + i, "some words " * i) for i in range(90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).withColumn("id", F.lit(1)).repartition(3)
    sequences = pack_documents(docs, FILE, length=256, open_sequences=4).collect()
    assert unpacked(sequences, 256) == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in rows}
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    assert sum(len(s.ids) // 4 <= 256 - LEAST_CUT for s in sequences) <= 1


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert pack_documents(docs.limit(0), FILE).collect() == []
    (row,) = pack_documents(docs, FILE).collect()
    assert [(p.id, p.start, p.length, p.offset) for p in row.pieces] in ([(1, 0, 3, 0), (1, 0, 3, 3)],)


def test_whole_table(spark, small_dir, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    tokens = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}
    seen, sequences = defaultdict(int), defaultdict(list)
    for row in packed_pieces(spark, small_dir).collect():
        own = tokens[row.doc_id]
        ids = np.array(own[row.start : row.start + row.length], "<u4")
        assert (len(ids), zlib.crc32(ids.tobytes()), len(own)) == (row.length, row.ids_crc32, row.doc_tokens)
        seen[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert seen == {i: len(ids) for i, ids in tokens.items()}
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= 1.01 * sum(seen.values()) / 2048 + 1
