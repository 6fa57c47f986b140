"""Regex prefiltering: derive the trigrams a match requires and look them up in an inverted index.

Based on Russ Cox's "Regular Expression Matching with a Trigram Index". Trigrams are compared in
lower case, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    lower,
    size,
    when,
)

# A subpattern that can match more strings than this is treated as unknown.
_MAX_EXACT_STRINGS = 16

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Nested classes and escapes that Python parses differently from Java, which runs the patterns.
_JAVA_ONLY_PATTERN = re.compile(r"&&|\[[^\]]*\[|\\[v0]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR over trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, text_trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies the query."""
        conditions = [
            (
                array_contains(text_trigrams, term)
                if isinstance(term, str)
                else term.holds(text_trigrams)
            )
            for term in self.terms
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in distinct else TrigramQuery(False, distinct)


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(strings)
    )


def _strings_within_limit(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= _MAX_EXACT_STRINGS else None


def _union(alternatives: Sequence[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _strings_within_limit(set().union(*alternatives))
    )


def _concat_string_sets(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None:
        return None
    return _strings_within_limit({head + tail for head in heads for tail in tails})


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_string_sets, (_expand_item(*item) for item in items), {""})


def _expand_item(opcode: object, value: object) -> set[str] | None:
    """Return the lowercased strings that a pattern item can match, or None if unknown."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE and value[1] < 128:
        return _strings_within_limit(
            {chr(code).lower() for code in range(value[0], value[1] + 1)}
        )
    if opcode is syntax.IN:
        return _union([_expand_item(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _union([_expand_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= 3:
        min_repeats, max_repeats, body = value
        return _union(
            [_expand_sequence([*body] * n) for n in range(min_repeats, max_repeats + 1)]
        )
    return {""} if opcode is syntax.AT else None


def _build_item_query(opcode: object, value: object) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _any_of(map(_build_sequence_query, value[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _build_sequence_query(value[-1])
    return MATCH_ALL


def _build_sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of items into small string sets and require one string from each set."""
    clauses, run_strings = [], {""}
    for opcode, value in items:
        item_strings = _expand_item(opcode, value)
        if extended := _concat_string_sets(run_strings, item_strings):
            run_strings = extended
            continue
        clauses.append(_query_from_strings(run_strings))
        run_strings = item_strings or {""}
        if item_strings is None:
            clauses.append(_build_item_query(opcode, value))
    return _all_of([*clauses, _query_from_strings(run_strings)])


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_inverted_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Index ``texts`` (key, text) on the given trigrams, returning (trigram, key) rows."""
    lowered = texts.select("key", lower("text").alias("lowered"))
    matches = [
        when(col("lowered").contains(gram), lit(gram)) for gram in sorted(trigrams)
    ]
    trigram = explode(array(*matches).cast("array<string>"))
    return lowered.select(trigram.alias("trigram"), "key").filter(isnotnull("trigram"))


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each indexed ``key`` that satisfies any query, with the matching query ``names``."""
    trigrams_by_key = index.groupBy("key").agg(collect_set("trigram").alias("present"))
    names = [
        when(query.holds(col("present")), lit(name)) for name, query in queries.items()
    ]
    matched_names = array_compact(array(*names).cast("array<string>"))
    return trigrams_by_key.select("key", matched_names.alias("names")).filter(
        size("names") > 0
    )
