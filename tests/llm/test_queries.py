"""Tests for corpus queries on the shared tables against SQL, other libraries and held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest

from tamis.llm import __main__ as command_line
from tamis.llm import queries
from tests.llm.test_byte_bpe import REFERENCE_ENCODER
from tests.llm.test_token_records import TOKENIZER_PATH, make_reference_encoder
from tests.support import assert_matches_sql, assert_rows, data_folder, read_pandas


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus():
    return str(data_folder("sf0.01"))


@pytest.fixture(scope="module")
def docs(corpus):
    return (
        read_pandas(corpus, "documents")
        .set_index("doc_id")
        .sort_index()
        .fillna({"text": ""})
    )


def collect_by_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    "name", ["url_verdicts", "nearest_embeddings", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus), queries.get_reference_sql(name), corpus
    )


def test_secret_detection_matches_reference_regexes(spark, corpus, docs):
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in docs.text.items():
        spans = [
            (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
            for rule_index, (rule_name, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        spans_csv = ",".join(span for *_, span in sorted(spans))
        expected.append(
            (doc_id, *map(spans_csv.count, rules), sha256(spans_csv), spans_csv)
        )
    assert_rows(queries.document_secrets(spark, corpus), expected)
    assert any(row[-1] for row in expected)


def test_language_id_accuracy_on_held_out_documents(spark, corpus, docs):
    result_pdf = collect_by_id(queries.document_languages(spark, corpus))
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index
    ]
    assert (result_pdf.lang_pred == docs.lang)[result_pdf.held_out].mean() >= 0.98


def test_quality_recall_per_class_on_held_out_documents(spark, corpus, docs):
    result_pdf = collect_by_id(queries.document_quality(spark, corpus))
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.index
    ]
    eval_pdf = read_pandas(corpus, "labels").join(
        result_pdf[result_pdf.held_out], "doc_id", "inner"
    )
    assert (
        (eval_pdf.predicted == eval_pdf.quality).groupby(eval_pdf.quality).mean() >= 0.9
    ).all()


def test_flags_documents_containing_benchmark_items(spark, corpus, docs):
    items = read_pandas(corpus, "benchmark").text
    has_item = docs.text.map(lambda text: any(item in text for item in items))
    is_flagged = collect_by_id(queries.benchmark_overlaps(spark, corpus)).contaminated
    assert (
        has_item.any()
        and is_flagged[has_item].all()
        and is_flagged[~has_item].mean() < 0.005
    )


def test_page_texts_match_article_content(spark, corpus):
    expected = []
    for page_id, url, page in read_pandas(corpus, "pages").itertuples(index=False):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", re.sub("</?b>", "", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, corpus), expected)


def test_token_records_match_reference_encoder(spark, corpus, docs):
    encode = make_reference_encoder(TOKENIZER_PATH)
    offset = 0
    expected = []
    for doc_id, text in docs.text.items():
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_record_export(spark, corpus), expected)


def test_token_round_trip(spark, corpus, docs):
    ids = docs.text.map(REFERENCE_ENCODER.encode_ordinary)
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(" ".join(map(str, ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in docs.text.items()
    ]
    assert_rows(queries.token_round_trip(spark, corpus), expected)


def test_cli_writes_query_results_and_token_record_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    path_args = ["--input", str(data_folder()), "--output", str(tmp_path)]
    command_line.main(["page_texts", "token_record_export", *path_args])
    assert len(read_pandas(tmp_path, "page_texts")) == len(
        read_pandas(data_folder(), "pages")
    )
    assert list(tmp_path.glob("token_records/records/part-*.bin"))
