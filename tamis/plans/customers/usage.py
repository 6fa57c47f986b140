"""The usage feature space: six standardised columns used to compare customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log10

from tamis.functions.columns import all_of
from tamis.functions.numeric import is_finite
from tamis.operators.clustering.points import Points, standardise_points
from tamis.operators.models.pca import fit_principal_axes
from tamis.sources.tables import read_table

KEY = "id_client"
LABEL = "segment_reel"
AMOUNT = "montant_moyen_fcfa"
USAGE_COLUMNS = (
    "nb_transactions_mois",
    AMOUNT,
    "part_montant_recu",
    "part_paiement_marchand",
    "anciennete_mois",
    "age",
)


def is_usable() -> Column:
    """Return whether all six usage features are finite and the customer is active; never null."""
    return coalesce(
        all_of(map(is_finite, USAGE_COLUMNS)) & (col(AMOUNT) > 0), lit(False)
    )


def usage_features() -> dict[str, Column]:
    """Return the usage feature expressions, with the skewed amount log-transformed."""
    return {
        name: log10(name) if name == AMOUNT else col(name) for name in USAGE_COLUMNS
    }


def load_usable_customers(spark: SparkSession, source: str) -> DataFrame:
    """Load the raw customer rows that pass ``is_usable``."""
    return read_table(spark, source, "clients_mobile").filter(is_usable())


def load_usage_points(
    spark: SparkSession,
    source: str,
    keep: Sequence[str] = (),
    subsets: Mapping[str, Column] | None = None,
) -> Points:
    """Load the usable customers as standardised points for clustering."""
    return standardise_points(
        load_usable_customers(spark, source), KEY, usage_features(), keep, subsets
    )


def customer_pca_axes(spark: SparkSession, source: str) -> DataFrame:
    """Run PCA on the usage features and report the components, loadings and number to retain."""
    return fit_principal_axes(
        load_usable_customers(spark, source), usage_features()
    ).table(spark)


def customer_pca_scores(spark: SparkSession, source: str) -> DataFrame:
    """Project every usable customer onto the principal components of the usage features."""
    customers_df = load_usable_customers(spark, source)
    return fit_principal_axes(customers_df, usage_features()).project(customers_df, KEY)
