"""Named data quality rules, evaluated in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr, struct

from tamis.sources.tables import create_small_dataframe

_log = logging.getLogger(__name__)

# SQLSTATE classes for data exceptions (22) and errors raised explicitly by an expression (P0).
_VALUE_ERROR_STATES = ("22", "P0")


@dataclass(frozen=True)
class Rule:
    """A rule's name and the aggregate expression that counts its failing rows."""

    name: str
    failures: Column


def _parse_condition(condition: Column | str) -> Column:
    return expr(condition) if isinstance(condition, str) else condition


def require(name: str, condition: Column | str) -> Rule:
    """Create a rule that fails for every row where the condition is false or null."""
    return Rule(name, count("*") - count_if(_parse_condition(condition)))


def forbid(name: str, condition: Column | str) -> Rule:
    """Create a rule that fails for every row where the condition is true."""
    return Rule(name, count_if(_parse_condition(condition)))


def unique(name: str, *columns: str) -> Rule:
    """Create a uniqueness rule that fails for every duplicate after a key's first row."""
    return Rule(name, count("*") - count_distinct(struct(*columns)))


def _count_failures(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[int, list[int | None]]:
    """Count the rows and each rule's failures, bisecting to isolate rules that raise an error."""
    try:
        n_rows, *failure_counts = df.agg(
            count("*"), *(rule.failures for rule in rules)
        ).first()
        return n_rows, failure_counts
    except PySparkException as error:
        is_value_error = (error.getSqlState() or "").startswith(_VALUE_ERROR_STATES)
        if not rules or not (is_value_error or isinstance(error, AnalysisException)):
            raise
        if len(rules) == 1:
            _log.warning(
                "rule %s cannot be evaluated: %s", rules[0].name, error.getCondition()
            )
            return _count_failures(df, [])[0], [None]
    mid = len(rules) // 2
    n_rows, left_counts = _count_failures(df, rules[:mid])
    return n_rows, left_counts + _count_failures(df, rules[mid:])[1]


def build_rule_report(
    spark: SparkSession, n_rows: int, failure_counts: Iterable[tuple[str, int | None]]
) -> DataFrame:
    """Build the validation report from (rule name, failure count) pairs."""
    rows = [
        (name, n_rows, n_failed, n_failed == 0) for name, n_failed in failure_counts
    ]
    schema = "rule_name string, n_rows bigint, n_failed bigint, passed boolean"
    return create_small_dataframe(spark, rows, schema)


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules and return one row per rule with ``n_rows``, ``n_failed`` and ``passed``.

    A rule that cannot be resolved against the schema, or that raises an error on a value, does not
    abort validation. It is reported as not passed, with a null failure count.
    """
    n_rows, failure_counts = _count_failures(df, rules)
    return build_rule_report(
        df.sparkSession, n_rows, zip((rule.name for rule in rules), failure_counts)
    )
