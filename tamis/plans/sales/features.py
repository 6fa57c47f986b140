"""Transaction-level feature engineering for sales models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    dayofyear,
    month,
    quarter,
    when,
    year,
)

from tamis.functions.dates import cyclical_encode
from tamis.functions.draws import DEFAULT_SEED
from tamis.functions.numeric import bucketize
from tamis.operators.features.encoding import with_target_encoding
from tamis.operators.sampling import FOLDS, TEST_SHARE, split_by_key
from tamis.plans.sales.cleaning import MOBILE_PAYMENTS
from tamis.plans.sales.store import load_sales
from tamis.sources.checkpoints import materialise

# Minimum amounts (inclusive) for medium and large baskets.
MEDIUM_BASKET, LARGE_BASKET = 2_000, 20_000


def sale_derived_features(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Add calendar features, a cyclical month encoding and basket size buckets to every sale.

    A null amount gives a null ``tranche``, but falls into the last ``taille_panier`` bucket.
    """
    date = col("date_vente")
    amount = col("montant")
    month_sin, month_cos = cyclical_encode(month(date), 12)
    basket_size = when(amount < MEDIUM_BASKET, "petit").when(
        amount < LARGE_BASKET, "moyen"
    )
    bin_edges = (0, MEDIUM_BASKET, LARGE_BASKET, math.inf)
    return load_sales(
        spark, source, store, "id_transaction", "date_vente", "montant"
    ).withColumns(
        {
            "year_no": year(date),
            "quarter_no": quarter(date),
            "month_no": month(date),
            "day_of_year": dayofyear(date),
            "day_name": date_format(date, "EEEE"),
            "month_sin": month_sin,
            "month_cos": month_cos,
            "taille_panier": basket_size.otherwise("grand"),
            "tranche": bucketize(
                amount, bin_edges, ("<2k", "2k-20k", ">=20k"), right=False
            ),
        }
    )


def sales_leak_free_split(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    key: str = "id_transaction",
    time: str = "date_vente",
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign time-based and random train/test splits, grouped by ``key`` to prevent leakage."""
    sales = load_sales(spark, source, store, key, time, "montant")
    split_df = split_by_key(sales, key, time, test_share, seed)
    return split_df.withColumnRenamed("cutoff", "cutoff_date")


def shop_target_encoding(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add frequency and out-of-fold target encodings of the shop; the target is mobile payment."""
    sales = load_sales(
        spark, source, store, "id_transaction", "boutique", "mode_paiement"
    )
    target = col("mode_paiement").isin(*MOBILE_PAYMENTS).cast("int")
    labelled_df = materialise(
        sales.select("id_transaction", "boutique", target.alias("target"))
    )
    encoded_df = with_target_encoding(
        labelled_df, "id_transaction", "boutique", "target", folds, seed
    )
    return encoded_df.withColumnsRenamed(
        {"frequency": "shop_frequency", "target_rate": "shop_target_rate"}
    )
