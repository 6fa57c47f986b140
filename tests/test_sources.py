"""Test imports against line-by-line reference parsers, and exports with round trips."""

import json
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tamis.plans.households import (
    household_clean,
    household_format_export,
    survey_csv_import,
)
from tamis.plans.households.exchange import FIELD_DIALECT
from tamis.plans.sales.imports import import_till_csv
from tamis.plans.weather import station_json_flatten, weather_clean
from tamis.session import using_settings
from tamis.sources.checkpoints import checkpoint, materialise, get_checkpoint_folder
from tamis.sources.delimited import Dialect, import_files, read_csv, read_files
from tamis.sources.tables import read_table
from tests.support import assert_rows, read_pandas

HEADER = "id;region;revenu;date_enquete;taille"


def parse_line(line: str) -> tuple:
    fields = [field.strip(" ") for field in line.split(";")]
    record_id, region, income, day, size = (
        None if x in ("", "NSP", "ND", "-") else x for x in fields
    )
    size = None if size == "99" else size
    stripped_income = re.sub("[ \xa0]", "", income or "")
    try:
        date_match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", day or "")
        parsed_day = date_match and date(*map(int, date_match.groups()[::-1]))
    except ValueError:
        parsed_day = None
    parsed = (
        (
            float(stripped_income.replace(",", "."))
            if re.fullmatch("-?[0-9]+(,[0-9]+)?", stripped_income)
            else None
        ),
        parsed_day,
        int(size) if re.fullmatch("[0-9]{1,9}", size or "") else None,
    )
    error_count = sum(
        raw is not None and value is None
        for raw, value in zip((income, day, size), parsed)
    )
    return record_id, region, *parsed, error_count


def test_survey_csv_import_matches_reference_parser(spark, source, tmp_path):
    expected = []
    reject_counts = {"no_header": 0, "field_count": 0}
    for file in read_pandas(source, "fichiers_enquete").itertuples():
        try:
            lines = re.split("\r?\n", file.contenu.decode("utf-8-sig"))
        except UnicodeDecodeError:
            lines = re.split("\r?\n", file.contenu.decode("latin-1"))
        if HEADER not in lines:
            reject_counts["no_header"] += 1
            continue
        for line_number, line in list(enumerate(lines, start=1))[lines.index(HEADER) :]:
            if line.count(";") != 4:
                reject_counts["field_count"] += bool(line.strip())
            elif line != HEADER:
                expected.append((file.id_fichier, line_number, *parse_line(line)))
    survey_csv_import(spark, source, str(tmp_path))
    assert_rows(survey_csv_import(spark, source, str(tmp_path)), expected)
    assert (
        dict(read_pandas(tmp_path, "survey_csv_import_journal").values) == reject_counts
    )


def test_import_files_supports_custom_dialect(spark, tmp_path):
    (tmp_path / "prices.txt").write_text("Title\nitem|price\ntea|1'250.5\nrice|?\n")
    dialect = Dialect(separator="|", grouping_marks="'", missing_in={"price": ["?"]})
    columns = {"item": "string", "price": "double"}
    imported = import_files(
        read_files(spark, str(tmp_path)), "path", "content", columns, dialect
    )
    assert_rows(
        imported.rows.drop("path"), [(3, "tea", 1250.5, 0), (4, "rice", None, 0)]
    )


def test_read_csv_parses_locale_specific_formats(spark, tmp_path):
    text = (
        'ville;note;revenu\n"Tiémora; nord";x;1 280,5\nValdoré;y;NSP\nFanziré;z;peu\n'
    )
    (tmp_path / "incomes.csv").write_text(text, encoding="latin-1")
    columns = {"revenu": "double", "ville": "string"}
    actual_df = read_csv(
        spark, str(tmp_path), columns, FIELD_DIALECT, "ISO-8859-1"
    ).rows
    assert_rows(
        actual_df,
        [(1280.5, "Tiémora; nord", 0), (None, "Valdoré", 0), (None, "Fanziré", 1)],
    )


def test_till_csv_import_handles_multiple_input_splits(spark, tmp_path):
    header = "id_transaction;date_vente;region;produit;prix_unitaire;quantite"
    # The second preamble line has as many fields as a data row.
    # The last lines of "other order.csv" are intentionally malformed.
    files = {
        "large.csv": [
            header,
            *(f"T{n};9/3/2025; é ;p;1 350,5 F;2,5" for n in range(3000)),
        ],
        "other order.csv": [
            "note;" + ";".join(header.split(";")[::-1]),
            'x;1,0E7;offert;"a;""b""";ND;2025-02-30;U1',
            ';;-;"";NSP;;U2',
            *("", "cut;short", "1;2;3;4;5;6;7;8"),
        ],
        "no prices.csv": ["id_transaction", "V1"],
        "titles only.csv": [],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        text = "\r\n".join(["Réseau", "a;b;c;d;e;f", *lines])
        (tmp_path / "in" / name).write_text(text, encoding="latin-1")
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        import_till_csv(spark, str(tmp_path / "in"), str(tmp_path))
        actual_df = import_till_csv(spark, str(tmp_path / "in"), str(tmp_path))
    expected = [
        (f"T{n}", date(2025, 3, 9), " é ", "p", 1350.5, 2.5, 0) for n in range(3000)
    ]
    expected += [("U1", None, None, 'a;"b"', None, 1e7, 2), ("U2", *[None] * 5, 0)]
    assert_rows(actual_df, expected)
    assert len(list((tmp_path / "till_csv_import").glob("part-*"))) > 4
    journal = dict(read_pandas(tmp_path, "till_csv_import_journal").values)
    assert journal == {"field_count": 2, "missing_column": 1}


def extract_leaf(value: object, path: str, *allowed_types: type) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return allowed_types[0](value) if type(value) in allowed_types else None


def strict_json(body: str | None) -> object:
    try:
        return json.loads(body or "", parse_constant=int)
    except ValueError:
        return None


def test_flattened_api_responses_match_reference_parser(spark, source, tmp_path):
    responses = read_pandas(source, "reponses_api").drop_duplicates()
    parsed = dict(zip(responses.id_reponse, map(strict_json, responses.corps)))
    arrays = {key: value for key, value in parsed.items() if isinstance(value, list)}
    numeric_paths = ("station.coord.lat", "station.coord.lon", "mesures.temp")
    expected = [
        (
            key,
            index,
            extract_leaf(record, "id", int),
            extract_leaf(record, "station.nom", str),
            *(extract_leaf(record, path, float, int) for path in numeric_paths),
        )
        for key, records in arrays.items()
        for index, record in enumerate(records)
    ]
    assert_rows(station_json_flatten(spark, source, str(tmp_path)), expected)
    rejects = read_pandas(tmp_path, "station_json_flatten_rejects")
    assert sorted(rejects.id_reponse) == sorted(parsed.keys() - arrays.keys())


def test_households_round_trip_in_every_export_format(
    spark, source, clean_households, tmp_path
):
    report = household_format_export(spark, source, str(tmp_path))
    income = clean_households.income
    sizes = {
        name: sum(
            path.stat().st_size
            for path in (tmp_path / f"households_{name}").glob("part-*")
        )
        for name in ("csv", "json", "parquet")
    }
    expected_stats = (len(income), income.isna().sum(), income.sum(), 0)
    assert_rows(report, [(name, *expected_stats, size) for name, size in sizes.items()])
    assert "Supérieur" in next((tmp_path / "households_json").glob("part-*")).read_text(
        "utf-8"
    )


def test_cleaning_jobs_write_audit_metrics(spark, source, clean_households, tmp_path):
    household_clean(spark, source, str(tmp_path))
    journal = dict(read_pandas(tmp_path, "household_clean_journal").values)
    raw_non_null_count = read_pandas(source, "menages").taille_menage.count()
    assert (
        journal["taille_menage_voided"]
        == raw_non_null_count - clean_households.persons.count()
        > 0
    )

    daily_weather = weather_clean(spark, source, str(tmp_path)).toPandas()
    assert dict(read_pandas(tmp_path, "weather_clean_journal").values) == {
        "days": len(daily_weather),
        "temperatures_flagged": daily_weather.temp_imputee.sum(),
        "temperatures_still_missing": daily_weather.temp_moy_c.isna().sum(),
    }


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ventes.parquet"):
        read_table(spark, str(tmp_path), "ventes")


@pytest.mark.parametrize(
    ("keep", "pattern"), [(checkpoint, "*/rdd-*"), (materialise, "scratch-*")]
)
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep, pattern):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob(pattern))
    stored_df = keep(spark.range(5))
    assert set(checkpoint_dir.glob(pattern)) - existing_paths
    assert stored_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
