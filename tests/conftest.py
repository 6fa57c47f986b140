from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tamis.catalog import get_reference_queries
from tamis.operators import partitioning
from tamis.plans.sales import till_export_clean
from tamis.session import build_session
from tamis.sources import checkpoints
from tests.awkward import write_edge_case_tables
from tests.support import run_sql, treat_data_as_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tamis-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest shared dataset, extended with edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="session")
def store(
    spark: SparkSession, source: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Directory containing the cleaned sales data from ``source``."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    till_export_clean(spark, source, store_dir)
    return store_dir


@pytest.fixture(scope="session")
def clean_sales(source: str) -> pd.DataFrame:
    return run_sql(get_reference_queries()["till_export_clean"], source).to_pandas()


@pytest.fixture(scope="session")
def clean_households(source: str) -> pd.DataFrame:
    """Cleaned households indexed by ID, with short aliases for the numeric columns."""
    column_aliases = {
        "taille_menage": "persons",
        "age_chef": "age",
        "revenu_mensuel_fcfa": "income",
        "depenses_mensuelles_fcfa": "spending",
    }
    households_pdf = run_sql(
        get_reference_queries()["household_clean"], source
    ).to_pandas()
    return (
        households_pdf.rename(columns=column_aliases)
        .set_index("id_menage")
        .sort_index()
    )


@pytest.fixture
def large(monkeypatch: pytest.MonkeyPatch) -> None:
    treat_data_as_large(monkeypatch)


@pytest.fixture
def tiny_tasks(monkeypatch: pytest.MonkeyPatch) -> int:
    """Lower the target row count per task and return the new value."""
    monkeypatch.setattr(checkpoints, "SMALL_ROWS", 1000)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 200)
    return partitioning.TASK_ROWS


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large")
