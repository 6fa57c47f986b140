"""Test the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamis.llm.secret_scan import RULES, Rule, find_secrets, mask_secrets
from tamis.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    build_inverted_index,
    build_trigram_query,
)
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_text
from tests.support import assert_rows, physical_plan

ACCESS_KEY = "AKIA" + "MADEUP0" * 3
HEX_KEY = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "token",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "=",
        " : ",
        '"',
    ),
    *(
        " ",
        "\n",
        "😀",
        "é",
        "short",
        "long-enough.value",
        "AKIA",
        "AKIA" + "A" * 15,
        ACCESS_KEY,
    ),
    *("a" * 23, HEX_KEY, "ghp_" + "X" * 36, "ftp://made:up@host", "eyJA.eyJA.A"),
    "-----BEGIN PRIVATE KEY-----\nTUFERSBVUA==\n-----END PRIVATE KEY-----",
    "eyJNQURFIFVQ.eyJNQURFIFVQ.TUFERSBVUA",
]


def reference_scan(text):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def reference_mask(text):
    covered = {
        i for start, _, end, _ in reference_scan(text) for i in range(start, end)
    }
    chars = (
        c if i not in covered else "#" * (i - 1 not in covered)
        for i, c in enumerate(text)
    )
    return "".join(chars)


def matches_query(query, text):
    matches = (
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(matches) if query.needs_all else any(matches)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14)))) for n in range(1500)
    ]
    trailing_secret = f"{make_text(50_000, 'long')} token={HEX_KEY}"
    many_secrets = f"é {HEX_KEY} " * 500
    return [
        *random_rows,
        *EDGE_CASE_ROWS,
        (-1, trailing_secret),
        (-2, many_secrets),
        (-2, many_secrets),
        (-2, HEX_KEY),
        (None, HEX_KEY),
    ]


def test_spans_match_full_scan(spark, rows, any_size):
    result = find_secrets(documents(spark, rows)).collect()
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in result]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, reference_scan(text)) for doc_id, text in rows), key=str
    )
    assert {span[3] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_rejected_match_still_consumes_input(spark):
    texts = [(1, "token=token : abcdefgh"), (2, "😀 Secret' = 'abcdef'")]
    spans_df = find_secrets(documents(spark, texts)).select(
        "doc_id", "spans.start", "spans.end"
    )
    assert_rows(spans_df, [(1, [], []), (2, [2], [19])])


def test_masks_exactly_the_matched_spans(spark, rows):
    docs_df = documents(spark, rows)
    masked_df = mask_secrets(docs_df, mask="#")
    assert (
        masked_df.dtypes == docs_df.dtypes
        and masked_df.where("key != 'extra'").isEmpty()
    )
    expected = [(doc_id, text and reference_mask(text)) for doc_id, text in rows]
    assert_rows(masked_df.select("doc_id", "text"), expected)


def test_handles_empty_input_and_rules_without_trigrams(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).isEmpty() and mask_secrets(empty_df).isEmpty()
    spans_df = find_secrets(
        documents(spark, [(1, "pin 1234")]), [Rule("pin", r"\p{N}{4}")]
    )
    assert spans_df.first().spans == [(4, 0, 8, "pin")]


def test_plan_has_no_python_udfs(spark, capsys):
    plan = physical_plan(find_secrets(documents(spark, [(1, HEX_KEY)])), capsys)
    assert not re.search("Python|Pandas|Arrow", plan)


def test_candidates_require_all_trigrams_of_one_alternative(spark):
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in RULES}
    assert queries.pop("hex") == MATCH_ALL and MATCH_ALL not in queries.values()
    rows = [(1, "a TOKEN"), (2, "tok ken"), (3, "Slovakia api_key"), (4, "nothing")]
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    index = build_inverted_index(
        create_small_dataframe(spark, rows, "key int, text string"), query_trigrams
    )
    assert_rows(
        find_candidates(index, queries), [(1, ["assign"]), (3, ["assign", "access"])]
    )


PATTERNS = [
    *(rule.pattern for rule in RULES),
    r"ab(cd|e)?f[gh]{2}i+jkl",
    r"(abc|x)(defg)+[^q]hij.klm",
    r"(?:abcd)*ef|ghij{0,5}",
    r"a[b-d][e-g][h-j]kl\bm?",
]


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
@settings(deadline=None, database=None, max_examples=25)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    matches = st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)
    assert matches_query(build_trigram_query(pattern), data.draw(matches).lower())


def test_masks_long_log_with_secret_on_every_line(spark):
    # The digests are fake test values.
    lines = [(f"é😀 {i}: ", f"{i:032x}") for i in range(60_000)]
    docs_df = documents(
        spark, [(1, "\n".join(prefix + digest for prefix, digest in lines))]
    )
    masked = mask_secrets(docs_df, mask="*").first().text
    assert masked.split("\n") == [f"{prefix}*" for prefix, _ in lines]
