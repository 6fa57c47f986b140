"""Extracts of the customer table that can be shared with analysts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tamis.functions.draws import DEFAULT_SEED
from tamis.operators.privacy import pseudonymise
from tamis.operators.sampling import draw_sample
from tamis.plans.customers.usage import AMOUNT, KEY
from tamis.sources.tables import read_table

SECRET_ENV_VAR = "TAMIS_PSEUDONYM_SECRET"


def customer_seeded_sample(
    spark: SparkSession, source: str, size: int = 300, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible random sample of customers without replacement, in random order."""
    customers_df = read_table(spark, source, "clients_mobile")
    return draw_sample(
        customers_df.select(KEY, "nb_transactions_mois", AMOUNT), KEY, size, seed
    )


def customer_pseudonymise(
    spark: SparkSession, source: str, secret: str | None = None
) -> DataFrame:
    """Replace the customer ID with a deterministic pseudonym keyed by a secret.

    If ``secret`` is not passed, it is read from the environment variable TAMIS_PSEUDONYM_SECRET.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_ENV_VAR}")
    return pseudonymise(read_table(spark, source, "clients_mobile"), KEY, secret)
