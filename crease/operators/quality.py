"""Named data-quality rules ("expectations") with drop and fail actions.

A rule is a SQL boolean expression with a name. A row *breaks* a rule when
the expression is false or NULL.

* :func:`expect_or_drop` / :func:`expect_all_or_drop` remove breaking rows.
  A :class:`QualityLog` counts what each rule removes, in one aggregate that
  reads just the columns of the rules.
* :func:`expect_or_fail` counts violations with one aggregate job *before*
  anything is written and raises :class:`ExpectationFailed`. It sees every
  input row, including rows a drop rule would remove.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(RuntimeError):
    """A fail rule was broken; nothing downstream may be written."""

    def __init__(self, rule: str, violations: int, dataset: str | None = None):
        self.rule = rule
        self.violations = violations
        self.dataset = dataset
        where = f" on {dataset}" if dataset else ""
        super().__init__(f"expectation {rule!r} failed{where}: {violations} violating row(s)")


def holds(condition: str | Column) -> Column:
    """True when the row keeps the rule; NULL counts as breaking it."""
    col = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(col, F.lit(False))


@dataclass
class QualityLog:
    """Per-dataset, per-rule counts of rows that broke drop rules."""

    _watched: list[tuple[str, DataFrame, dict[str, str | Column]]] = field(default_factory=list)

    def observe(self, df: DataFrame, dataset: str, rules: Mapping[str, str | Column]) -> DataFrame:
        """Remember ``df`` so that :meth:`counts` can count what breaks ``rules``; returns it unchanged."""
        self._watched.append((dataset, df, dict(rules)))
        return df

    def counts(self) -> dict[str, dict[str, int]]:
        """Counts by dataset and rule; ``__rows__`` is the number of input rows.

        One aggregate per dataset reads just the columns of its rules. It counts
        every row, also when nothing is left after the rules.
        """
        out: dict[str, dict[str, int]] = {}
        for dataset, df, rules in self._watched:
            got = violation_counts(df, {**rules, "__kept__": F.lit(False)})
            got["__rows__"] = got.pop("__kept__")
            bucket = out.setdefault(dataset, {})
            for key, value in got.items():
                bucket[key] = bucket.get(key, 0) + int(value)
        return out


def expect_all_or_drop(
    df: DataFrame,
    rules: Mapping[str, str | Column],
    log: QualityLog | None = None,
    dataset: str = "dataset",
) -> DataFrame:
    """Keep rows that keep every rule; count violations per rule in ``log``.

    A row breaking two rules counts once for each.
    """
    if log is not None:
        df = log.observe(df, dataset, rules)
    # A WHERE clause already drops rows whose condition is NULL, so the raw
    # predicates are used: they reach the Parquet scan as pushed filters.
    keep = None
    for cond in rules.values():
        col = F.expr(cond) if isinstance(cond, str) else cond
        keep = col if keep is None else keep & col
    return df if keep is None else df.where(keep)


def expect_or_drop(
    df: DataFrame,
    name: str,
    condition: str | Column,
    log: QualityLog | None = None,
    dataset: str = "dataset",
) -> DataFrame:
    """Keep rows that keep one named rule. Stacking calls drops the union of violators."""
    return expect_all_or_drop(df, {name: condition}, log=log, dataset=dataset)


def violation_counts(df: DataFrame, rules: Mapping[str, str | Column]) -> dict[str, int]:
    """Count rows breaking each rule in a single aggregate job."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(~holds(cond)).alias(name) for name, cond in rules.items()]).first()
    return {name: int(row[name]) for name in rules}


def rule_report(
    df: DataFrame, table_name: str, fail: Mapping[str, str | Column], drop: Mapping[str, str | Column]
) -> DataFrame:
    """One row per rule: the rows that break it, out of all rows, and the rows that keep every rule.

    All rules are counted in one pass; an empty table gives zeros, and broken
    fail rules are reported without raising.
    """
    rules = {**fail, **drop}
    keeps_all = F.lit(True)
    for condition in rules.values():
        keeps_all = keeps_all & holds(condition)
    failed = [F.count_if(~holds(condition)).alias(f"r{i}") for i, condition in enumerate(rules.values())]
    counts = df.agg(F.count(F.lit(1)).alias("checked"), F.count_if(keeps_all).alias("passing"), *failed)
    lines = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("rule"),
            F.lit("fail" if name in fail else "drop").alias("action"),
            F.col("checked").alias("rows_checked"),
            F.col(f"r{i}").alias("rows_failed"),
            F.col("passing").alias("rows_passing_all"),
        )
        for i, name in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*lines)))


def expect_all_or_fail(
    df: DataFrame, rules: Mapping[str, str | Column], dataset: str | None = None
) -> DataFrame:
    """Raise :class:`ExpectationFailed` if any row breaks any rule; else return ``df`` unchanged."""
    for name, count in violation_counts(df, rules).items():
        if count:
            raise ExpectationFailed(name, count, dataset)
    return df


def expect_or_fail(
    df: DataFrame, name: str, condition: str | Column, dataset: str | None = None
) -> DataFrame:
    """Raise :class:`ExpectationFailed` if any row breaks the rule; else return ``df`` unchanged."""
    return expect_all_or_fail(df, {name: condition}, dataset)
