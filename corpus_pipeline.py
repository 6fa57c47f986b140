"""Pipeline that converts raw documents into training-ready token ids.

Filters out low-quality documents, near-duplicates and benchmark-contaminated documents, then
redacts secrets and tokenizes the text. Each stage is written to Parquet and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamis.llm.corpus import read_corpus_table
from tamis.llm.decontamination import drop_contaminated
from tamis.llm.jaccard_join import drop_near_duplicates
from tamis.llm.quality import drop_low_quality
from tamis.llm.queries import fit_corpus_quality_model, encode_with_digests
from tamis.llm.secret_scan import mask_secrets
from tamis.sources.tables import Output


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard similarity >= 0.8), keeping the smallest id.

    Duplicate rows are reduced to one. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for modified texts. No rows are dropped."""
    return mask_secrets(docs, length_column="n_chars")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and compute round-trip digests. Null text yields no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a table named after it to ``output`` (default: the cluster's shared folder).
    """
    store = Output(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.publish(name, stage(spark, docs, sf_dir))
    return docs
