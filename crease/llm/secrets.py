"""Find secrets in texts with regular expressions behind a trigram index.

For each rule a Boolean query over trigrams is derived from its expression: every text that
matches must hold all trigrams of at least one of the alternatives. An inverted index
lists the documents of each trigram that some rule asks for. The lists are intersected by
document, and a rule is run only on the texts that its query leaves. A rule without mandatory
trigrams is run on every text.

* All of it is column expressions, joins and aggregates, so no text leaves the JVM.
* The index is stored and can be kept. It is dealt by document when lists are intersected, so a trigram
  that every document holds makes no large group.
* Documents are known by a hash of id and text. Rows that repeat both have the same spans, and rows whose hashes
  agree by chance only get more rules to run.

Null and empty texts have no spans. Every input row gives one result row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import work_dir


@dataclass(frozen=True)
class SecretRule:
    """An expression and what its matches must satisfy.

    Matches are taken leftmost first and don't overlap; those whose group ``group`` is
    shorter than ``least`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_host", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_MOST_STRINGS = 64
_SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def _strings(parsed) -> tuple[list[str], list[list[str]]]:
    """What a sequence of parsed parts can be as a whole (or nothing), and literal runs it must hold.

    The first value is the set of exact strings, empty if there are too many. The second
    lists sets of strings, of each of which one must occur.
    """
    exact, musts, open_run = [""], [], True

    def close():
        nonlocal exact
        if open_run and exact != [""]:
            musts.append(exact)
        exact = [""]

    whole = True
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            options = [chr(value)]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value) and len(value) <= 8:
            options = [chr(v) for _, v in value]
        elif name == "SUBPATTERN":
            options, inner = _strings(value[-1])
            if not options:
                close()
                whole = False
                musts += inner
                continue
        elif name == "BRANCH":
            parts = [_strings(branch) for branch in value[1]]
            options = [s for strings, _ in parts for s in strings] if all(strings for strings, _ in parts) else []
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _strings(value[2])[0]
            options = ["", *inner] if inner else []
        else:
            options = []
            if name == "MAX_REPEAT" and value[0] >= 1:
                close()
                whole = False
                musts += _strings(value[2])[1]
                continue
        joined = [a + b for a, b in product(exact, options)]
        if options and len(joined) <= _MOST_STRINGS:
            exact = joined
        else:
            close()
            whole = False
            exact = options if options and len(options) <= _MOST_STRINGS else [""]
    if whole:
        return exact, [exact]
    close()
    return [], musts


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams that must all occur; empty if there is no such condition.

    Of all strings that a match must hold, the set whose shortest member is longest is used.
    """
    _, musts = _strings(re._parser.parse(pattern))
    best = max(musts, key=lambda strings: min(map(len, strings)), default=[""])
    if min(map(len, best)) < 3:
        return []
    found = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in best}
    return sorted(sorted(grams) for grams in found if not any(other < grams for other in found))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """The matches as structs of start, order, kind and end, counted in characters.

    The text between matches gives their places.
    """
    whole = F.lit(f"({rule.pattern})")
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, whole, F.lit(1)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, whole, F.lit(rule.group + 1)), F.length).alias("judged"),
    )
    none = F.expr(f"named_struct('at', 0, 'found', cast(array() as {_SPANS}))")

    def step(a, m):
        start = a["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))  # nothing follows the last gap
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        found = F.when(m["judged"] >= rule.least, F.concat(a["found"], span)).otherwise(a["found"])
        return F.struct(end.alias("at"), found.cast(_SPANS).alias("found"))

    return F.aggregate(matches, none, step, lambda a: a["found"])


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row of ``trigram`` and ``key`` for each of the trigrams that a lower-case text holds."""
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in trigrams)))
    path = work_dir(texts.sparkSession, "trigram-index")
    texts.select(F.lower("text").alias("lowered"), "key").select(F.explode(held).alias("trigram"), "key").write.parquet(path)
    return texts.sparkSession.read.schema("trigram string, key long").parquet(path)


def candidates(index: DataFrame, queries: list[list[list[str]]]) -> DataFrame:
    """``key`` and ``rules`` of the documents in which the trigrams of some query meet; rules are numbers of queries."""
    passes = [
        F.when(F.exists(F.array(*(F.array(*map(F.lit, grams)) for grams in query)), lambda grams: F.size(F.array_except(grams, F.col("held"))) == 0), F.lit(number))
        for number, query in enumerate(queries)
        if query
    ]
    met = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    return met.select("key", F.array_compact(F.array(*passes)).alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id and ``spans``: start, order, kind and end of every secret, in that order."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({g for query in queries for grams in query for g in grams})
    own = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    own = own.withColumn("key", F.xxhash64("id", "text"))
    if trigrams:
        own = own.join(candidates(trigram_index(own, trigrams), queries), "key", "left")

    spans = []
    for order, (rule, query) in enumerate(zip(rules, queries)):
        open_to = F.array_contains("rules", order) if query else F.lit(True)
        hit = open_to & F.col("text").rlike(rule.pattern)
        spans.append(F.when(hit, _spans(F.col("text"), rule, order)).otherwise(F.expr(f"cast(array() as {_SPANS})")))
    return own.select(F.col("id").alias(id_column), F.array_sort(F.concat(*spans)).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look for all kinds of secrets in every document; the digest is of the three basic kinds."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    basic = [rule.kind for rule in RULES[:3]]

    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["order"] == order)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [count(order).alias(f"n_{kind}") for order, kind in enumerate(basic)]
    base = F.filter("spans", lambda s: s["order"] < len(basic))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
