"""Credential detection and masking using only Spark built-in functions.

A trigram index selects the candidate documents for each rule, and only those are scanned with its
regular expression. Rules without required trigrams fall back to scanning every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tamis.llm import trigrams
from tamis.llm.corpus import row_key, sanitize_text
from tamis.operators.lookup import broadcast_if_small


class Rule(NamedTuple):
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    Matches whose ``group`` has fewer than ``min_length`` characters are then dropped. The pattern
    must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}KEY-----)?",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("code_host_token", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = "array<struct<start: bigint, rule: int, end: bigint, kind: string>>"


def _extract_matches(rule: Rule, rule_idx: int, is_candidate: Column) -> Column:
    """Extract the rule's matches from candidate rows; return null for all other rows."""
    matches = regexp_extract_all("text", lit(rule.pattern), lit(0))
    return when(is_candidate, matches).alias(f"matches_{rule_idx}")


def _measure_matches(
    rule: Rule, rule_idx: int, length_fn: Callable[[Column], Column]
) -> Column:
    """Return each match's length, gap from the previous one and whether it meets ``min_length``."""
    matches = col(f"matches_{rule_idx}")
    parts = arrays_zip(
        matches.alias("match"),
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), lit(rule.group)).alias("value"),
    )

    def build_match_struct(part: Column, ordinal: Column) -> Column:
        return struct(
            lit(rule_idx).alias("rule"),
            lit(rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            length_fn(part["gap"]).alias("gap"),
            length_fn(part["match"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("counts"),
        )

    return when(size(matches) > 0, transform(parts, build_match_struct)).otherwise(
        array()
    )


def _find_spans_by_row(
    docs: DataFrame, rules: Sequence[Rule], length_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``key`` and sorted ``spans``, in ``length_fn`` units, per distinct matching row."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be at least one rule, and one rule per kind")
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    index = trigrams.build_inverted_index(
        texts, set().union(*(q.trigrams() for q in indexed.values()))
    )
    candidates, _ = broadcast_if_small(trigrams.find_candidates(index, indexed))

    def is_candidate(kind: str) -> Column:
        return array_contains("names", kind) if kind in indexed else lit(True)

    scanned = texts.join(candidates, "key", "left").select(
        "key",
        "text",
        *(
            _extract_matches(rule, i, is_candidate(rule.kind))
            for i, rule in enumerate(rules)
        ),
    )
    match_info = concat(
        *(_measure_matches(rule, i, length_fn) for i, rule in enumerate(rules))
    )
    matches = (
        scanned.select("key", inline(match_info)).filter(isnotnull("length")).distinct()
    )
    running_window = Window.partitionBy("key", "rule").orderBy("ordinal")
    with_end = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    span = struct((col("end") - col("length")).alias("start"), "rule", "end", "kind")
    spans = sort_array(collect_list(span))
    return with_end.filter("counts").groupBy("key").agg(spans.alias("spans"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (start, rule, end, kind) of its secrets.

    Spans are zero-based, end-exclusive code point ranges, sorted by start and then by rule index.
    Spans from different rules may overlap. Null and empty texts have no spans. Duplicate rows and
    rows with null ids are scanned normally, and empty input produces an empty result.
    """
    keyed = docs.select("doc_id", row_key().alias("key"))
    spans = coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    return keyed.join(_find_spans_by_row(docs, rules, F.length), "key", "left").select(
        "doc_id", spans
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous byte range covered by ``spans`` with a single mask.

    With starts and ends sorted independently, the text between an end and the next start lies
    outside all spans. Slicing bytes costs only the slice's length, whereas slicing by code point
    would rescan the string each time.
    """
    zero = array(lit(0).cast("bigint"))
    length = array(octet_length(text).cast("bigint"))
    gaps = arrays_zip(
        concat(zero, sort_array(spans["end"])).alias("start"),
        concat(spans["start"], length).alias("end"),
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap.end > gap.start) | (i == 0) | (i == size(spans))
    )

    def slice_unmasked(data: Column) -> Column:
        return transform(
            unmasked, lambda gap: data.substr(gap.start + 1, gap.end - gap.start)
        )

    # Bind the bytes to a lambda variable so the cast is evaluated once for all slices.
    segments = transform(array(text.cast("binary")), slice_unmasked)[0]
    return array_join(segments.cast("array<string>"), mask)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent secrets share one mask, and ``length_column`` is set to the masked
    text's length. Rows without secrets, including those with null text, are unchanged.
    """
    secrets, _ = broadcast_if_small(_find_spans_by_row(docs, rules, octet_length))
    keyed = docs.select(struct("*").alias("row"), row_key().alias("key"))
    masked = _mask_spans(sanitize_text("row.text"), col("spans"), mask)
    joined = keyed.join(secrets, "key", "left").withColumn(
        "new", when(isnotnull("spans"), masked)
    )
    updated_row = col("row").withField("text", coalesce("new", "row.text"))
    if length_column in docs.columns:
        length = coalesce(F.length("new"), col("row")[length_column])
        updated_row = updated_row.withField(length_column, length)
    return joined.select(updated_row.alias("row")).select("row.*")
