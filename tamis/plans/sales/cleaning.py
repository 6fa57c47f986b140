"""Transform the raw point-of-sale (POS) export into a typed, deduplicated, imputed sales table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tamis.functions.aggregates import sum_or_zero
from tamis.functions.columns import stack
from tamis.functions.dates import parse_date
from tamis.functions.numeric import normalize_double, nan_to_null
from tamis.functions.text import extract_number, is_full_match, normalise_name
from tamis.operators.duplicates import count_duplicates, distinct_rows
from tamis.operators.imputation.simple import with_group_median
from tamis.operators.lookup import with_membership_flag, summarise
from tamis.operators.validation import Rule, forbid, require, unique
from tamis.sources.checkpoints import materialise

# POS export conventions: date formats, region synonyms, the maximum valid quantity and the
# payment methods.
DATE_FORMATS = ("y-m-d", "d/m/y", "d-m-y")
REGION_SYNONYMS = {"St-Orvel": "Saint-Orvel"}
MAX_QUANTITY = 50
CASH = "Espèces"
CARD = "Carte"
UNKNOWN_PAYMENT = "Inconnu"
MOBILE_PAYMENTS = ("Mobile Azuli", "Mobile Torvo")

SALES_COLUMNS = (
    "id_transaction",
    "date_vente",
    "region",
    "boutique",
    "produit",
    "categorie",
    "prix_unitaire",
    "quantite",
    "mode_paiement",
    "quantite_imputee",
    "montant",
)
_IMPUTED_COLUMNS = {"quantite", "quantite_imputee", "montant"}
_IMPUTATION_INPUTS = {"produit", "prix_unitaire", "quantite"}


def drop_ingestion_metadata(raw: DataFrame) -> DataFrame:
    """Drop the ingestion time and normalise quantities, so that resent sales compare equal."""
    return raw.drop("recu_le").withColumn("quantite", normalize_double("quantite"))


def with_clean_region(df: DataFrame, column: str = "region") -> DataFrame:
    """Normalise a column of region names and map synonyms to their canonical name."""
    normalised_df = df.withColumn(column, normalise_name(column))
    return normalised_df.replace(REGION_SYNONYMS, subset=[column])


def with_types(rows: DataFrame) -> DataFrame:
    """Apply row-level parsing and cleaning to a batch or stream. Quantities are left unchanged."""
    cleaned_columns = {
        "date_vente": parse_date("date_vente", DATE_FORMATS),
        "prix_unitaire": extract_number("prix_unitaire"),
        "mode_paiement": coalesce("mode_paiement", lit(UNKNOWN_PAYMENT)),
    }
    return with_clean_region(rows.withColumns(cleaned_columns))


def valid_quantity() -> Column:
    """Return the quantity if it is within the valid range, otherwise null."""
    quantity = col("quantite")
    return when((quantity > 0) & (quantity <= MAX_QUANTITY), quantity)


def with_amounts(typed_df: DataFrame) -> DataFrame:
    """Impute invalid and missing quantities with the product median, and compute sale amounts.

    The input is scanned twice, so it should be materialised. Only the medians are joined.
    """
    validated_quantity = valid_quantity()
    quantity = coalesce(validated_quantity, "_median")
    derived_columns = {
        "quantite": quantity.cast("bigint"),
        "quantite_imputee": validated_quantity.isNull(),
        "montant": col("prix_unitaire") * quantity,
    }
    sales = with_group_median(typed_df, validated_quantity, ["produit"], "_median")
    return sales.withColumns(derived_columns).drop("_median")


def clean_sales(raw: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate and clean the raw sales. Pass ``columns`` to compute only those columns."""
    columns = columns or SALES_COLUMNS
    sales = with_types(distinct_rows(drop_ingestion_metadata(raw)))
    if _IMPUTED_COLUMNS.intersection(columns):
        required_columns = _IMPUTATION_INPUTS.union(columns)
        typed_df = sales.select(
            *(name for name in sales.columns if name in required_columns)
        )
        sales = with_amounts(materialise(typed_df))
    return sales.select(*columns)


def clean_sales_for_audit(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Clean the sales and add the audit columns ``copies``, ``was_invalid`` and ``listed``."""
    return with_audit_columns(
        materialise(with_types(count_duplicates(drop_ingestion_metadata(raw)))), regions
    )


def with_audit_columns(typed_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add amounts and audit flags to materialised, deduplicated, typed rows with ``copies``."""
    was_invalid = isnotnull("quantite") & valid_quantity().isNull()
    sales = with_amounts(typed_df.withColumn("was_invalid", was_invalid))
    return with_membership_flag(sales, "region", regions.select("region"), "listed")


def cleaning_log_aggregates() -> dict[str, Column]:
    """Return aggregates over ``clean_sales_for_audit`` that count the rows each step affected."""
    return {
        "rows_read": sum_or_zero("copies"),
        "duplicates_removed": sum_or_zero("copies") - count("*"),
        "prices_unparsed": count_if(isnull("prix_unitaire")),
        "dates_unparsed": count_if(isnull("date_vente")),
        "regions_unlisted": count_if(isnotnull("region") & ~col("listed")),
        "quantities_invalid": count_if("was_invalid"),
        "quantities_imputed": count_if("quantite_imputee"),
        "quantities_unfilled": count_if(isnull("quantite")),
        "rows_kept": count("*"),
    }


def explode_cleaning_counts() -> Column:
    """Return a generator column that unpivots ``cleaning_log_aggregates`` to one row per step."""
    rows = [
        (step, step_no, col(step))
        for step_no, step in enumerate(cleaning_log_aggregates(), start=1)
    ]
    return stack(rows, "step", "step_no", "n_rows")


def build_cleaning_log(audit_df: DataFrame) -> DataFrame:
    """Count the rows each cleaning step affected, in one pass over ``clean_sales_for_audit``."""
    return summarise(audit_df, **cleaning_log_aggregates()).select(
        explode_cleaning_counts()
    )


def raw_rules() -> list[Rule]:
    """Return validation rules for the raw export. Requires ``listed`` to flag official regions."""
    quantity = nan_to_null("quantite")
    return [
        unique("id_unique", "id_transaction"),
        require("region_listed", "listed"),
        forbid("quantity_positive", quantity <= 0),
        forbid("quantity_at_most_50", quantity > MAX_QUANTITY),
        forbid(
            "price_numeric", ~is_full_match("prix_unitaire", r"-?[0-9]+(\.[0-9]+)?")
        ),
    ]


def clean_rules() -> list[Rule]:
    """Return validation rules for the output of ``clean_sales_for_audit``."""
    return [
        unique("id_unique", "id_transaction"),
        require("region_listed", "listed"),
        require("quantity_in_range", col("quantite").between(1, MAX_QUANTITY)),
        require("price_positive", "prix_unitaire > 0"),
        require("date_converted", "date_vente IS NOT NULL"),
    ]
