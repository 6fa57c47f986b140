"""URL allowlist and blocklist filtering, implemented as a sort-merge range join.

Reversing a host's labels maps it and all its subdomains to one key interval, and any two intervals
are nested or disjoint. URLs and rules are range-partitioned by key and sorted together; a single
sweep per range tracks the active intervals on a stack. Neither side is broadcast.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    substring,
    translate,
    xxhash64,
)

from tamis.llm.corpus import get_shuffle_partitions, sanitize_text
from tamis.llm.words import as_strings

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The keys sampled per range, and the length they are truncated to, when choosing range boundaries.
# These affect only partition balance, never a verdict.
_SAMPLED_KEYS, _LIMIT_LENGTH = 32, 200


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _reverse_host(host: Column, suffix: str) -> Column:
    """``www.example.com`` as ``com/example/www``; no host of a URL holds a slash."""
    return concat(array_join(reverse(split(host, r"\.")), "/"), lit(suffix))


def _build_url_keys(pages: DataFrame) -> DataFrame:
    """Build URL sort keys, salted with a row hash so that a skewed host can span many ranges."""
    url = sanitize_text("url")
    parsed_urls = pages.select(
        col("page_id").cast("bigint"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    salt = F.hex(xxhash64("page_id", "path"))
    return parsed_urls.withColumn("key", concat(_reverse_host(col("host"), "/?"), salt))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build the interval [``key``, ``end``) of each valid rule; '0' sorts right after '/'."""
    host = _ascii_lower(col("host"))
    is_valid = col("verdict").isin(*VERDICTS) & (host != "") & ~host.contains("/")
    return rules.filter(is_valid).select(
        host.alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
        _reverse_host(host, "/").alias("key"),
        _reverse_host(host, "0").alias("end"),
    )


def _compute_range_boundaries(urls: DataFrame, n_ranges: int) -> list[str]:
    sample = urls.select("key").orderBy(xxhash64("key")).limit(n_ranges * _SAMPLED_KEYS)
    keys = sorted(
        row[0] for row in sample.select(substring("key", 1, _LIMIT_LENGTH)).collect()
    )
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


class _ActiveRuleStack:
    """Stack of the rules whose interval contains the current key, least specific host first."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, str, dict[int, dict[str, str]]]] = []

    def advance(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, host, {}))
        verdicts_by_path = self._stack[-1][2].setdefault(len(path), {})
        if verdicts_by_path.get(path) != "block":
            verdicts_by_path[path] = verdict

    def judge(self, path: str, default: str) -> tuple[str | None, str]:
        rule, verdict = None, default
        for _, host, rules_by_length in self._stack:
            for length, verdicts_by_path in rules_by_length.items():
                prefix = path[:length]
                if prefix in verdicts_by_path and len(host) + length >= len(rule or ""):
                    rule = host + prefix
                    verdict = verdicts_by_path[prefix]
        return rule, verdict


def _sweep_partition(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    current_range = None
    active_rules = _ActiveRuleStack()
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            as_strings(batch[name])
            for name in ("range", "key", "host", "path", "verdict")
        )
        for range_id, key, host, path, verdict in zip(*columns):
            if range_id != current_range:
                current_range = range_id
                active_rules = _ActiveRuleStack()
            active_rules.advance(key)
            if verdict is None:
                rule, verdict = active_rules.judge(path, default)
                rules.append(rule)
                verdicts.append(verdict)
            else:
                active_rules.add(key, host, path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls_with_rule = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls_with_rule.append_column("verdict", pa.array(verdicts, pa.string()))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, then the longer
    host, then 'block'. Unmatched URLs get a null rule and the ``default`` verdict.

    The host is parsed after the first ``://``, with A-Z lowercased. A URL that is null or lacks
    ``://`` has an empty host and path. Duplicate rows and null ids are evaluated normally. A null
    rule path is treated as empty; rules with an invalid host or verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    urls = _build_url_keys(pages)
    boundaries = _compute_range_boundaries(urls, get_shuffle_partitions(pages))

    @arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in as_strings(keys)], pa.int32()
        )

    intervals = _build_rule_intervals(rules).withColumns(
        {"first": get_range_id("key"), "last": get_range_id("end")}
    )
    replicated_rules = intervals.withColumn("range", explode(sequence("first", "last")))
    combined = urls.withColumn("range", get_range_id("key")).unionByName(
        replicated_rules.drop("first", "last", "end"), allowMissingColumns=True
    )
    ordered = combined.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("range", "key")
    return ordered.mapInArrow(
        lambda batches: _sweep_partition(batches, default),
        "page_id bigint, host string, path string, rule string, verdict string",
    )
