import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.token_records import END_ID, encode_texts, frame, read_record, read_records, token_summary, tokenized_documents, unframe, write_records

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def expected(rows, encode):
    out, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = encode(text)
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


TEXTS = [
    "It's the end... isn't it?! (No.)", None, "", " \n ", "Ångström été ΣΑΣ…. x—. 12,5%!!", "<|endoftext|>. a<|EndOfText|>! b", " nbsp wide. 日本語. ", "WORD### word$$$ word",
]


@pytest.mark.parametrize("words_apart", [True, False])
def test_round_trip(spark, tmp_path, encode, words_apart):
    rows = [*enumerate(TEXTS), (None, "no id"), (100, "long " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")).repartition(3)
    index = write_records(docs, str(tmp_path), FILE, words_apart=words_apart)
    got = [tuple(r) for r in token_summary(read_records(index, str(tmp_path))).orderBy("start").collect()]
    assert got == expected(rows, encode)
    entry = index.filter("id = 4").first()
    own_id, ids = read_record(str(tmp_path), entry.file, entry.offset, entry.length, entry.width)
    assert (own_id, ids.tolist()) == (4, encode(TEXTS[4]))


def test_words_that_normalising_splits(encode):
    texts = ["İstanbul", "হ\u09df", "\u095eसल", "plain İstanbul হ\u09df \u095eसल words", "A.İ. (İ) İ's", None]
    with open(FILE, encoding="utf-8") as f:
        got = [ids.tolist() for ids in encode_texts(pa.array(texts), f.read(), words_apart=True)]
    assert got == [encode(text)[:-1] for text in texts]


def test_empty_table_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    for name, part, n in (("none", docs.limit(0), 0), ("two", docs, 2)):
        assert read_records(write_records(part, f"{tmp_path}/{name}", FILE), f"{tmp_path}/{name}").count() == n


def test_damage_is_found():
    record = frame(b"payload")
    assert unframe(io.BytesIO(record)) == b"payload"
    for at in (3, 9, 14, len(record) - 1):
        with pytest.raises(ValueError, match="damaged"):
            unframe(io.BytesIO(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]))
    with pytest.raises(ValueError, match="damaged"):
        unframe(io.BytesIO(record[:-1]))


def test_whole_table(spark, small_dir, encode):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = [tuple(r) for r in tokenized_documents(spark, small_dir).orderBy("start").collect()]
    assert got == expected(rows, encode)
