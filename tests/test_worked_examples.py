"""Test each report against hand-calculated results on a small synthetic dataset.

The expected values are independent of the reference SQL, so they can catch bugs present in both
the PySpark code and the SQL.
"""

from datetime import date
from math import log, log10, nan, sqrt

import pytest

from tamis.catalog import get_jobs, get_reference_queries
from tests.awkward import APRIL, make_household, sale
from tests.support import assert_rows, write_tables

VAL = "Valdoré"
TIE = "Tiémora"
ORVEL = "Saint-Orvel"
INCOME = "revenu_mensuel_fcfa"
SPENDING = "depenses_mensuelles_fcfa"
HOURS = "heures_etude_semaine"
COURSEWORK = "note_controle_continu"


def make_date(month: int, day: int, year: int = 2025) -> date:
    return date(year, month, day)


# The sale amounts are 1000, 2100 (imputed with the median quantity of 3), 2400, null, and 500.
TABLES = {
    "ventes": [
        sale(1, shop="A"),
        sale(1, shop="A", received=APRIL),
        sale(
            2,
            shop="A",
            day="12/2/2025",
            region=" valdoré",
            price="700 F",
            quantity=None,
            payment="Mobile Azuli",
        ),
        sale(
            3,
            shop="B",
            day="2025-4-1",
            region="St-Orvel",
            price="600",
            quantity=4,
            payment=None,
        ),
        sale(
            4,
            shop="A",
            day="01-04-2025",
            product="Thé",
            category="Café",
            quantity=-1,
            payment="Carte",
        ),
        sale(5, shop="A", day="2025-04-02", product="Sel", price="50", quantity=10),
    ],
    "regions_ref": [(VAL, "Ouest", 1), (TIE, "Est", 2)],
    "stocks": [(1, "A", "Savon", 3), (2, "A", "Savon", 2), (3, "C", "Sel", None)],
    "menages": [
        make_household(1, size=2, age=30, income=100, spending=100),
        make_household(
            2,
            size=25,
            income=1000,
            spending=100,
            education="Secondaire",
            internet="Oui",
        ),
        make_household(
            3,
            region=TIE,
            area="Urbain",
            size=4,
            income=1e4,
            spending=1000,
            internet="Oui",
        ),
        make_household(4, size=99, age=nan, income=None, spending=-99, internet="NSP"),
    ],
    "meteo": [
        *[("S", make_date(12, 30, 2023), 20, 50, 3, 1)] * 2,
        ("S", make_date(12, 31, 2023), -99, nan, 0, 2),
        ("S", make_date(1, 2, 2024), 26, 80, None, 3),
        ("S", make_date(1, 3, 2024), 28, 80, 1, 30),
    ],
    "etudiants": [
        ("E1", "Droit", "F", 1, "Oui", 8, 7, "Non"),
        ("E2", "Droit", "F", 2, "Oui", 12, 9, "Non"),
        ("E3", "Droit", "M", 3, "Oui", 10, 11, "Oui"),
    ],
    "clients_mobile": [],
}

# Sum of squared deviations of the incomes 100, 1000 and 10000 from their mean of 3700.
SUM_OF_SQUARES = 3600**2 + 2700**2 + 6300**2


def make_case(job_name, *expected_rows, where="true", columns="*", **options):
    return pytest.param(
        job_name, options, where, columns.split(), expected_rows, id=job_name
    )


SALES_CASES = [
    make_case(
        "till_export_clean",
        (
            "X0002",
            make_date(2, 12),
            VAL,
            "A",
            "Savon",
            "Bazar",
            700.0,
            3,
            "Mobile Azuli",
            True,
            2100.0,
        ),
        (
            "X0003",
            make_date(4, 1),
            ORVEL,
            "B",
            "Savon",
            "Bazar",
            600.0,
            4,
            "Inconnu",
            False,
            2400.0,
        ),
        where="montant > 1000",
    ),
    make_case(
        "till_cleaning_journal",
        *enumerate([6, 1, 0, 0, 1, 1, 2, 1, 5], start=1),
        columns="step_no n_rows",
    ),
    make_case(
        "till_validation_rules",
        *[
            ("raw", rule, 1)
            for rule in ("id_unique", "quantity_positive", "price_numeric")
        ],
        ("raw", "region_listed", 2),
        *[("clean", rule, 1) for rule in ("region_listed", "quantity_in_range")],
        where="NOT passed",
        columns="stage rule_name n_failed",
    ),
    make_case(
        "till_monthly_upsert", sale(1, shop="A", received=APRIL), where="quantite = 2"
    ),
    make_case("repeated_transactions", ("X0001", 2, 1, "")),
    make_case("invalid_quantity_values", (-1.0, "not_positive", 1, 1)),
    make_case(
        "value_shape_census",
        ("date_vente", "9999-99-99", 3, 50.0),
        *[
            ("date_vente", shape, 1, 100 / 6)
            for shape in ("99/9/9999", "9999-9-9", "99-99-9999")
        ],
        where="column_name = 'date_vente'",
    ),
    make_case(
        "regional_sales_summary",
        (VAL, "both", "Ouest", 1, 4, 3600.0, 1200.0, 1000.0, 1),
        (ORVEL, "sales_only", None, None, 1, 2400.0, 2400.0, 2400.0, 1),
        (TIE, "list_only", "Est", 2, *[None] * 5),
    ),
    make_case(
        "category_payment_pivot",
        ("Bazar", False, 1500.0, 2100.0, None, None, 2400.0, None, 6000.0),
        ("Café", False, None, None, None, 0.0, None, None, 0.0),
        ("Total", True, 1500.0, 2100.0, None, 0.0, 2400.0, None, 6000.0),
    ),
    make_case(
        "category_revenue_share",
        ("Bazar", 4, 6000.0, 1550.0, 100.0, "6,000"),
        ("Café", 1, 0.0, None, 0.0, "0"),
    ),
    make_case(
        "daily_revenue_smoothing",
        (make_date(2, 12), 2100.0, None, None),
        (make_date(2, 13), 0.0, 3100 / 7, None),
        (make_date(2, 25), 0.0, 0.0, 3100 / 30),
        where="month(jour) = 2 AND day(jour) IN (12, 13, 25)",
    ),
    make_case(
        "weekly_revenue_record",
        (make_date(2, 16), 3100.0, None, None, True),
        (make_date(2, 23), 0.0, -100.0, None, False),
        (make_date(4, 6), 2900.0, None, 725.0, False),
        where="month(week_end) != 3",
    ),
    make_case(
        "monthly_revenue_trend",
        (VAL, "Bazar", make_date(2, 28), 2, 3100.0, None, None, None, 3100.0, 3100.0),
        (
            VAL,
            "Bazar",
            make_date(3, 31),
            0,
            0.0,
            3100.0,
            -3100.0,
            -100.0,
            3100.0,
            1550.0,
        ),
        (VAL, "Bazar", make_date(4, 30), 1, 500.0, 0.0, 500.0, None, 3600.0, 1200.0),
        where=f"region = '{VAL}' AND categorie = 'Bazar'",
    ),
    make_case(
        "payment_mix_progress",
        (VAL, make_date(2, 28), 2, 50.0, 50.0, 0.0, 0.0, 0.0, None),
        (VAL, make_date(4, 30), 2, 50.0, 0.0, 50.0, 0.0, 0.0, None),
        (ORVEL, make_date(4, 30), 1, 0.0, 0.0, 0.0, 100.0, 0.0, None),
    ),
    make_case(
        "quarterly_revenue_table",
        (VAL, 3100.0, 500.0, None, None),
        (ORVEL, None, 2400.0, None, None),
    ),
    make_case(
        "quarterly_revenue_reshape",
        *[(VAL, 1, 3100.0), (VAL, 2, 500.0), (VAL, 3, None), (VAL, 4, None)],
        where=f"region = '{VAL}'",
    ),
    make_case(
        "join_safety_report",
        ("regions_ref", 5, 2, 1, 0, "many_to_one", 1, 1, 4, 5, 5, 6),
        ("stocks", 5, 3, 1, 1, "many_to_many", 3, 1, 4, 7, 5, 8),
    ),
    make_case(
        "major_product_sales",
        *[(amount, 5500.0) for amount in (1000.0, 2100.0, 2400.0)],
        columns="montant product_revenue",
        threshold=500,
    ),
    make_case(
        "sale_derived_features",
        (2, 91, "Tuesday", -0.5, "grand", None),
        (1, 43, "Wednesday", 0.5, "moyen", "2k-20k"),
        where="id_transaction IN ('X0002', 'X0004')",
        columns="quarter_no day_of_year day_name month_cos taille_panier tranche",
    ),
    make_case(
        "sale_group_comparison",
        ("X0002", VAL, "Savon", 700.0, 2100.0, 2100 / 3600, 100.0, 7 / 6, 1.0),
        where="id_transaction = 'X0002'",
    ),
    make_case(
        "sales_date_numbering",
        *enumerate([1000.0, 3100.0, 5500.0, 5500.0, 6000.0]),
        columns="row_no running_revenue",
    ),
    make_case(
        "shop_league_table",
        ("A", 4, 3600.0, 1200.0, 1, 1, 2, 2),
        ("B", 1, 2400.0, 2400.0, 2, 2, 1, 1),
    ),
    make_case(
        "shop_half_year_comparison",
        ("A", 4, 3600.0, None, None, None),
        ("B", 1, 2400.0, None, None, None),
    ),
    make_case(
        "shop_price_forward_fill",
        *[
            (make_date(2, 10), 500.0, 0),
            (make_date(2, 11), 500.0, 1),
            (make_date(2, 12), 700.0, 0),
        ],
        where="boutique = 'A' AND produit = 'Savon'",
        columns="jour price days_carried",
    ),
    make_case(
        "shop_product_totals",
        ("shop", "A", None, 15, 3600.0),
        ("product", None, "Savon", 9, 5500.0),
        ("all", None, None, 19, 6000.0),
        where="revenue > 3100",
    ),
    make_case(
        "stock_valuation",
        ("A", "Savon", "both", 600.0, 5, 3000.0),
        ("B", "Savon", "price_only", 600.0, None, None),
        ("C", "Sel", "stock_only", None, None, None),
        where="produit = 'Savon' OR boutique = 'C'",
    ),
    make_case("stream_quantity_total", (6, 5, 18.0)),
    make_case(
        "stream_daily_takings",
        *[(make_date(2, 10), VAL, 1, 1, 1000.0), (make_date(2, 12), VAL, 1, 0, 0.0)],
        where="month(date_vente) = 2",
    ),
]

HOUSEHOLD_CASES = [
    make_case(
        "household_clean",
        (
            "X0004",
            VAL,
            "Rural",
            None,
            None,
            "H",
            "Primaire",
            None,
            None,
            "Oui",
            None,
            "Oui",
        ),
        where="id_menage = 'X0004'",
    ),
    make_case(
        "category_frequencies",
        *[("Oui", 2, 0.5, 3, 1), ("NSP", 1, 0.25, 3, 2), ("Non", 1, 0.25, 3, 3)],
        where="column_name = 'acces_internet'",
        columns="level n share n_levels frequency_rank",
    ),
    make_case(
        "education_internet_crosstab",
        ("Rural", "Primaire", "Non", 1, 1.0, 0.5),
        ("Rural", "Primaire", "Oui", 0, 0.0, 0.5),
        ("Urbain", "Primaire", "Oui", 1, 1.0, 1.0),
        where="education_chef = 'Primaire'",
    ),
    make_case(
        "household_category_encoding",
        *[("X0002", [0], [1], 3), ("X0003", [1], [0], 2)],
        where="id_menage IN ('X0002', 'X0003')",
    ),
    make_case(
        "household_correlation_matrix",
        (INCOME, SPENDING, 3, 6300 * 900 / sqrt(SUM_OF_SQUARES * 540_000), sqrt(3) / 2),
        where=f"column_a = '{INCOME}' AND column_b = '{SPENDING}'",
    ),
    make_case(
        "household_derived_features",
        ("X0003", 9000.0, 2500.0, 0.1, 0.9, log(1e4), log(1000), "30-44", 1, 0),
        ("X0004", *[None] * 7, 0, 1),
        where="id_menage > 'X0002'",
    ),
    make_case(
        "household_missing_patterns",
        ("", 0, 3, 75.0),
        (f"taille_menage,age_chef,{INCOME},{SPENDING},acces_internet", 5, 1, 25.0),
    ),
    make_case(
        "household_simple_impute",
        ("X0004", 100.0, 4.0, 40.0, "Primaire", True, True, True, False),
        where="income_missing",
    ),
    make_case("household_text_filter", ("X0002", VAL, 25, 1000.0, True)),
    make_case(
        "income_box_statistics",
        ("Secondaire", "Rural", 1, *[3.0] * 5, 0, 0),
        where="education_chef = 'Secondaire'",
    ),
    make_case(
        "income_distribution_by_group",
        (3, 3700.0, sqrt(SUM_OF_SQUARES / 2), 550.0, 1000.0, 4950.0, 900.0, None),
        where="factor = 'all'",
        columns="n mean sd q1 median iqr mad excess_kurtosis",
    ),
    make_case(
        "income_ecdf", (100.0, 1, 1, 1 / 3), (1000.0, 1, 2, 2 / 3), (1e4, 1, 3, 1.0)
    ),
    make_case(
        "income_histograms",
        ("sturges", 0, 3, 100.0, 3400.0, 2, 2 / 9900),
        ("sturges", 2, 3, 6700.0, 1e4, 1, 1 / 9900),
        where="bin_rule = 'sturges'",
    ),
    make_case(
        "income_outlier_flags",
        ("X0001", 100.0, False, False, -1 / 1.4826, False, 118.0),
        ("X0003", 1e4, False, False, 10 / 1.4826, True, 9820.0),
        where="income != 1000",
    ),
    make_case(
        "income_scalers",
        (
            "X0003",
            1e4,
            6300 / sqrt(SUM_OF_SQUARES / 3),
            6300 / sqrt(SUM_OF_SQUARES / 2),
            1.0,
            9000 / 4950,
        ),
        where="income > 1000",
    ),
    make_case(
        "income_spending_hexbin",
        *[(0, 0, 2.0, 2.0, 1), (36, 0, 2 + 36 / 35, 2.0, 1), (70, 40, 4.0, 3.0, 1)],
    ),
    make_case(
        "living_standard_terciles",
        *[(50.0, "moyen"), (40.0, "bas"), (2500.0, "élevé"), (None, None)],
        columns="revenu_par_tete niveau_vie",
    ),
    make_case(
        "nonresponse_rates",
        *[("all", 4, 1, 25.0), ("Rural", 3, 1, 100 / 3), ("Urbain", 1, 0, 0.0)],
        where="factor IN ('all', 'milieu')",
        columns="level n n_missing pct_missing",
    ),
    make_case(
        "nonresponse_sensitivity",
        *[("deletion", 3, 3700.0, 1000.0), ("mean", 4, 3700.0, 2350.0)],
        *[("median", 4, 3025.0, 1000.0), ("group_median", 4, 2800.0, 550.0)],
        where="factor = 'all'",
        columns="method n mean median",
    ),
    make_case(
        "internet_income_confounding",
        ("milieu", "Rural", 1, 1, log10(10), 1.5, 1.0, False),
        ("milieu", "Urbain", 1, 0, None, 1.5, 1.0, False),
        where="factor = 'milieu'",
    ),
]

OTHER_CASES = [
    make_case(
        "weather_audit",
        ("S", make_date(12, 30, 2023), make_date(1, 3, 2024), 4, 1, 1, 0, 1, 1, 0, 1),
    ),
    make_case(
        "station_calendar_gaps", ("S", make_date(1, 1, 2024), make_date(1, 1, 2024), 1)
    ),
    make_case(
        "weather_clean",
        ("S", make_date(12, 31, 2023), 22.0, 60.0, 0.0, 2.0, True),
        ("S", make_date(1, 1, 2024), 24.0, 70.0, None, None, True),
        where="temp_imputee",
    ),
    make_case(
        "station_climate_profile", ("S", 12, 2, 20.0, 1.5), ("S", 1, 2, 27.0, 0.5)
    ),
    make_case(
        "station_wind_outliers",
        *[
            ("S", make_date(1, 3, 2024), 30.0, True, True, 1),
            ("S", make_date(1, 2, 2024), 3.0, False, False, 2),
        ],
        strongest=2,
    ),
    make_case(
        "station_month_sheet",
        *[(None, None, 20.0, -99.0), (None, 26.0, None, None)],
        where="measure = 'temp_moy_c'",
        columns="day_01 day_02 day_30 day_31",
    ),
    make_case(
        "station_past_features",
        ("S", make_date(12, 31, 2023), None, False, 20.0, None, None, 1),
        ("S", make_date(1, 3, 2024), 28.0, False, 26.0, None, None, 4),
        where="temp_yesterday IS NOT NULL",
    ),
    make_case(
        "numeric_column_summary",
        ("etudiants", COURSEWORK, 3, 10.0, 2.0, 8.0, 9.0, 10.0, 11.0, 12.0),
        where=f"column_name = '{COURSEWORK}'",
    ),
    make_case(
        "text_column_summary",
        ("etudiants", "sexe", 3, 2, "F", 2),
        where="column_name = 'sexe'",
    ),
    make_case(
        "admission_score_metrics",
        ("Oui", 1, 1, 1, 0, 0.5, 1.0, 2 / 3, 2 / 3, 2 / 3, 0.5),
        ("Non", 2, 1, 0, 1, 1.0, 0.5, 2 / 3, 2 / 3, 2 / 3, 0.5),
    ),
    make_case(
        "student_pair_trend_lines",
        ("Droit", "Oui", HOURS, COURSEWORK, 3, 2.0, 10.0, 1.0, 8.0, 0.5),
        where=f"y_column = '{COURSEWORK}'",
    ),
]

CASES = [*SALES_CASES, *HOUSEHOLD_CASES, *OTHER_CASES]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize(("name", "options", "where", "columns", "rows"), CASES)
def test_report_matches_worked_example(
    spark, folder, name, options, where, columns, rows
):
    assert_rows(
        get_jobs()[name](spark, folder, **options).filter(where).select(columns), rows
    )


def test_every_reference_query_has_worked_example():
    # The dashboard example requires two runs, so it is covered in the sales job tests.
    assert get_reference_queries().keys() - {case.id for case in CASES} == {
        "sales_dashboard_refresh"
    }
