"""Queries that run each corpus operator with production settings on a folder of raw tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tamis.llm import byte_bpe
from tamis.llm.corpus import read_corpus_table, resolve_tokenizer_path
from tamis.llm.decontamination import find_contamination
from tamis.llm.html_extraction import extract_main_text
from tamis.llm.jaccard_join import jaccard_components
from tamis.llm.language_id import fit_language_filters, identify_languages
from tamis.llm.quality import QualityModel, fit_quality_model, score_quality
from tamis.llm.secret_scan import BASE_RULES, find_secrets
from tamis.llm.token_records import read_token_records, write_token_records
from tamis.llm.url_filter import apply_url_rules
from tamis.llm.vector_search import to_fixed_point, search_top_k
from tamis.sources.tables import Output, create_small_dataframe

# Host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (files("tamis.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return equal_null(crc32(col("doc_id").cast("string")) % n_folds, lit(fold))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, defaulting to allow."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus_table(spark, source, "pages"), rules)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 matches by inner product for each embedding whose id is divisible by 100.

    Components are quantised to multiples of 1/1024, so scores and ties are platform-independent.
    """
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding"), 1024).alias("vector")
    )
    return search_top_k(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, plus base-rule counts and digest."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, source, "documents")
    return jaccard_components(docs, width=4, threshold=0.85)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def fit_corpus_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the classifier on the corpus's quality labels, holding out one third."""
    labels = read_corpus_table(spark, source, "labels").filter(~in_fold(1, 3))
    docs = read_corpus_table(spark, source, "documents")
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, source, "documents")
    return score_quality(docs, fit_corpus_quality_model(spark, source)).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents containing benchmark text and list the word spans as ``item:start:end``."""
    docs = read_corpus_table(spark, source, "documents")
    benchmark = read_corpus_table(spark, source, "benchmark")
    spans = transform(
        "passages", lambda p: concat_ws(":", p["item_id"], p["start"], p["end"])
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size(array_distinct("passages.item_id")).cast("bigint").alias("n_items"),
        array_join(spans, ",").alias("passages"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, source, "pages"))


def token_record_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token records, read them back, and checksum each document."""
    folder = Output(spark, output).path("token_records")
    docs = read_corpus_table(spark, source, "documents")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_records(docs, folder, tokenizer_path, END_OF_DOCUMENT)
    return read_token_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests of the ids and decoded text."""
    ranks_path = resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return digests of both results."""
    docs = read_corpus_table(spark, source, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("token_ids")


QUERIES = (
    url_verdicts,
    page_texts,
    document_languages,
    document_quality,
    near_duplicate_groups,
    benchmark_overlaps,
    document_secrets,
    token_round_trip,
    token_record_export,
    nearest_embeddings,
)
