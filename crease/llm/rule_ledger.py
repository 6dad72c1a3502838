"""Quality rules as a ledger of failure bits that any policy can be applied to later.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit per failed rule, so a new policy, or the question what a policy would do without
one of its rules, needs a bitwise pass over the ledger and never the texts again.

Null texts count as empty. Repeated rows each get their own ledger row; other columns
of the input play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import blocks, covered, mix
from crease.session import work_dir

REPEAT_WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_LETTER = _UPPER | ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A)) | (np.arange(256) >= 0xC0)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_distinct_words"]


@dataclass(frozen=True)
class Rule:
    """A named bit and the SQL condition over the measurements under which a document fails."""

    bit: int
    name: str
    fails_if: str


#: Bits are never reused; a changed rule gets a new one.
RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbol_heavy", "10 * n_symbols > n_words"),
    Rule(3, "shouting", "2 * n_upper > n_letters"),
    Rule(4, "repeated_lines", "n_lines >= 8 and 100 * n_dup_lines > 30 * n_lines"),
    Rule(5, "few_letters", "2 * n_letters < word_chars"),
    Rule(6, "odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule(7, "few_distinct_words", "n_distinct_words * n_distinct_words < 4 * n_words and n_words >= 20"),
)
#: Policy versions: the names of the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "2025-1": tuple(rule.name for rule in RULES),
}
CURRENT_POLICY = "2025-1"


def _measure(texts: pa.Array) -> Iterator[tuple[slice, list[np.ndarray]]]:
    for b in blocks(texts):
        docs, n = len(b.bounds) - 1, len(b.codes)
        row, words, code = b.lines()
        row, code = row[words > 0], code[words > 0]
        n_lines = np.bincount(row, minlength=docs)
        distinct = np.unique(mix(code + row.astype(np.uint64)), return_index=True)[1]
        at, window = b.windows(REPEAT_WINDOW)
        own = b.documents(at)
        key = mix(window + own.astype(np.uint64))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(at) else np.zeros(0, bool)
        repeated = np.concatenate([[0], np.cumsum(covered(n, at[order[twice]], REPEAT_WINDOW))])
        word_row = np.repeat(np.arange(docs), b.n_words())
        vocabulary = np.unique(mix(b.codes + word_row.astype(np.uint64)), return_index=True)[1]
        nonspace = ~np.isin(b.raw, [0x20, *range(0x09, 0x0E)]) & ((b.raw & 0xC0) != 0x80)
        yield b.rows, [
            b.n_words(),
            b.count(nonspace),
            b.count(_SYMBOLS[b.raw]),
            n_lines,
            n_lines - np.bincount(row[distinct], minlength=docs),
            np.diff(repeated[b.first]),
            b.count(_UPPER[b.raw]),
            b.count(_LETTER[b.raw]),
            np.bincount(word_row[vocabulary], minlength=docs),
        ]


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with every measurement that rules refer to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, columns in _measure(batch.column(1)):
                ids = batch.column(0)[rows.start : rows.stop]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], ["id", *MEASURES])

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {kept.schema['id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    return kept.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, **columns: str) -> DataFrame:
    """Measurements of each document and ``failures``, with the bit of every rule that it fails."""
    measured = measure(docs, **columns)
    bits = [F.when(F.expr(r.fails_if), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules of one policy version."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in POLICIES[policy])


def passes(policy: str, rules: tuple[Rule, ...] = RULES):
    """Whether a ledger row has none of the policy's failures."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablation(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by its failure bits, so at most one row for each
    combination that occurs is looked at per rule.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    own = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if r.name in POLICIES[policy]))
    each = patterns.select("failed", "count", F.explode(own).alias("r")).select("failed", "count", "r.rule", "r.bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
    )


def stored_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger, written to the shared work folder and read back. Policies and ablations then never touch the texts."""
    path = work_dir(ledger.sparkSession, "rule-ledger")
    ledger.write.parquet(path)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(path)


def rejected_only_by(policy: str, rules: tuple[Rule, ...] = RULES):
    """The name of the rule without which the policy would keep a document; NULL if there is no such rule."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)))
    return F.coalesce(*(F.when(failed == 1 << r.bit, F.lit(r.name)) for r in rules if r.name in POLICIES[policy]))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the ledger of all documents and apply the base policy and the current one to it.

    A document that a single rule rejects names it in ``rejected_only_by``, with the number of documents
    that would be kept without this rule.
    """
    ledger = stored_ledger(rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [m for m in MEASURES if m not in base]
    alone = ablation(ledger, CURRENT_POLICY).select(F.col("rule").alias("rejected_only_by"), F.col("n_only_this_rule").alias("n_rejected_only_by"))
    judged = ledger.select(
        "doc_id", *base, (~passes("base")).alias("base_failed"), passes(CURRENT_POLICY).alias("kept"), "failures", *rest,
        rejected_only_by(CURRENT_POLICY).alias("rejected_only_by"),
    )
    return judged.join(F.broadcast(alone), "rejected_only_by", "left").select(*judged.columns, "n_rejected_only_by")  # one row for each rule
