"""Row rules as column predicates, and the split into accepted and rejected rows.

A rule is a name and a *failure* condition. As in SQL checks, a condition that
evaluates to null passes; only ``required`` rules reject nulls. Every row gets
the sorted names of the rules it fails, so a whole table is checked in one
projection instead of one row at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column


def failed_rules(rules: list[Rule]) -> Column:
    """Sorted distinct names of the rules that fail for the row (empty when none)."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = [F.when(rule.fails, F.lit(rule.name)) for rule in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def check(df: DataFrame, rules: list[Rule], column: str = "failed_rules") -> DataFrame:
    return df.withColumn(column, failed_rules(rules))


def split(df: DataFrame, column: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by whether ``column`` is empty."""
    empty = F.size(F.col(column)) == 0
    return df.where(empty), df.where(~empty)


class RuleViolation(ValueError):
    """Raised by fail-fast checks on the first rejected row."""


def fail_fast(df: DataFrame, column: str = "failed_rules") -> DataFrame:
    """Raise :class:`RuleViolation` if any row fails a rule; otherwise return ``df``."""
    bad = df.where(F.size(F.col(column)) > 0).limit(1).collect()
    if bad:
        raise RuleViolation(f"row fails {bad[0][column]}: {bad[0].asDict()}")
    return df


def required(columns: list[str] | tuple[str, ...], name: str = "required") -> list[Rule]:
    return [Rule(name, F.col(c).isNull()) for c in columns]


def max_length(limits: dict[str, int], name: str = "length") -> list[Rule]:
    return [Rule(name, F.char_length(F.col(c)) > n) for c, n in limits.items()]
