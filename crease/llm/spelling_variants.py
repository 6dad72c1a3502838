"""Group the spelling variants of a corpus's words by PartEnum signatures.

Two words are near if one inserted, deleted or replaced letter turns one into the other. The
letters of a word, each with the number of its occurrence, are a binary vector: a deleted
letter changes one entry, a replaced one changes two. The entries are dealt to ``PARTS`` parts.
Leaving out one part (for a deletion) or two (for a replacement) in every way gives signatures
of which near words share at least one, so an equality join finds all pairs; each is then verified.

* One edit also leaves the first or the last half of a word alone. Signatures exist once with each half,
  which keeps groups of anagrams and of alike words small, however many words there are.
* Words are counted in each task before they are shuffled. From then on the work follows the
  vocabulary, not the corpus, and a word has a bounded number of near ones.
* Null and empty texts have no words. Repeated rows count as often as they occur. Other columns play no part.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.words import mix
from crease.session import work_dir

LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10
PARTS = 4
_COUNTED_AT_ONCE = 400_000
_LETTER_CODES = np.random.default_rng(7).integers(1, 2**63, (256, 32), dtype=np.uint64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared work folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters (up to U+00FF) with so many letters, A-Z taken as a-z."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in pc.fill_null(batch.column(0), "").cast(pa.binary()):
                counts.update(map(itemgetter(0), pattern.finditer(text.as_py().lower().decode())))  # bytes.lower() changes only A-Z
                if len(counts) > _COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def part_codes(words: list[str]) -> np.ndarray:
    """A code for the letters of each word in each part; sums of codes stand for unions of parts."""
    codes = np.zeros((len(words), PARTS), np.uint64)
    for row, word in enumerate(words):
        for letter, n in Counter(word).items():
            for occurrence in range(n):
                codes[row, (ord(letter) + occurrence) % PARTS] += _LETTER_CODES[ord(letter) % 256, occurrence % 32]
    return codes


def half_codes(words: list[str], size_change: int, edits_length: bool) -> np.ndarray:
    """Codes of the first and of the last letters of each word, one of which an edit leaves alone.

    ``size_change`` leads from the word's own size to that of the longer word of the pair.
    """
    codes = np.zeros((2, len(words)), np.uint64)
    for column, word in enumerate(words):
        size = len(word) + size_change
        first = (size - edits_length) // 2
        codes[:, column] = zlib.crc32(word[:first].encode(), size), zlib.crc32(word[first - size :].encode(), size) + (1 << 32)
    return codes


def signatures(words: DataFrame, longer: bool) -> DataFrame:
    """``signature``, ``word`` and ``n``: near words of equal length share one, and so do a longer and a shorter one.

    A word has one set of signatures as the longer of two and one as the shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            parts = part_codes(own)
            for left_out, size_change in ((2, 0), (1, 0 if longer else 1)):
                halves = half_codes(own, size_change, edits_length=left_out == 1)
                for chosen in combinations(range(PARTS), left_out):
                    rest = np.delete(parts, chosen, axis=1).sum(axis=1, dtype=np.uint64) + np.uint64(sum(1 << part for part in chosen))
                    for half in halves:
                        signature = pa.array(mix(mix(rest) + half).view(np.int64))
                        yield pa.RecordBatch.from_arrays([signature, *batch.columns], ["signature", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "signature long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs that one edit of a letter tells apart, in both directions."""
    longer, shorter = signatures(words, longer=True).alias("a"), signatures(words, longer=False).alias("b")
    met = longer.join(shorter, F.expr("a.signature = b.signature AND a.word != b.word AND levenshtein(a.word, b.word, 1) = 1"))
    one_way = F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    other_way = F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n"))
    return met.select(F.explode(F.array(one_way, other_way)).alias("pair")).select("pair.*").dropDuplicates(["word", "near"])


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the last word that the forms lead to.

    A form occurs at least ``FORM_RATIO`` times as often as its word, so the largest count bounds the
    length of a chain. Each turn doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = int(math.log(max(most, 1), FORM_RATIO)) + 1
    for turn in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("from"), F.col("root").alias("to"))
        roots = stored(roots.join(further, F.col("root") == F.col("from"), "left").select("word", F.coalesce("to", "root").alias("root")), f"word-roots-{turn}")
    return roots


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, text_column: str = "text") -> DataFrame:
    """All words of a corpus with their usual spelling.

    ``form`` is the near word that occurs most often (of equals the first in code-point order), if it
    occurs at least ``FORM_RATIO`` times as often as the word; ``root`` is where the forms end,
    or the word itself. ``n``, ``n_near`` and ``form_n`` count the word, its near words and the form.
    """
    counted = stored(word_counts(docs, least_letters, text_column).filter(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = (-F.col("best.n")) >= FORM_RATIO * F.col("n")
    words = stored(
        counted.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = follow_forms(words.filter("form IS NOT NULL"), counted.agg(F.max("n")).first()[0] or 0)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
