"""Test splits, feature engineering and supervised models using reference fits and holdout metrics."""

import hmac
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tamis.operators.features.encoding import fit_one_hot_encodings
from tamis.operators.features.power import fit_yeo_johnson
from tamis.operators.features.selection import fit_feature_selection, select_features
from tamis.operators.sampling import draw_sample, stratified_split
from tamis.plans import customers, households, profiles, students
from tamis.plans.customers.extracts import SECRET_ENV_VAR
from tamis.sources.tables import read_table, create_small_dataframe
from tests import brute
from tests.support import (
    assert_rows,
    physical_plan,
    read_pandas,
    collect_rows,
    write_tables,
)


def test_splits_are_exact_and_independent_of_row_order(spark, source):
    split_df = students.student_stratified_split(spark, source)
    for _, rows in split_df.toPandas().groupby("admis"):
        assert rows.is_test.sum() == math.ceil(len(rows) / 4) == rows.fold.isna().sum()
        assert np.ptp(rows.fold.value_counts()[list(range(5))]) <= 1
    shuffled_df = split_df.select("id_etudiant", "admis").repartition(7)
    assert_rows(
        stratified_split(shuffled_df, "id_etudiant", ["admis"]), collect_rows(split_df)
    )


def test_sampling_is_deterministic_and_without_replacement(spark, source):
    sample = sorted(
        collect_rows(
            customers.customer_seeded_sample(spark, source).select(
                "draw_no", "id_client"
            )
        )
    )
    draw_numbers, customer_ids = zip(*sample)
    assert draw_numbers == tuple(range(1, 301))
    assert len(set(customer_ids)) == 300 and list(customer_ids) != sorted(customer_ids)
    customers_df = (
        read_table(spark, source, "clients_mobile").select("id_client").repartition(5)
    )
    shuffled = sorted(collect_rows(draw_sample(customers_df, "id_client", 10**6)))
    assert shuffled[:300] == sample and len(shuffled) == customers_df.count()


# Dummy secrets used only in this test.
@pytest.mark.parametrize("secret", ["made-up secret", "made-up and long " * 8])
def test_pseudonyms_match_hmac_sha256(spark, source, secret, capsys):
    result = customers.customer_pseudonymise(spark, source, secret)
    ids = read_pandas(source, "clients_mobile").id_client
    expected = [
        (hmac.digest(secret.encode(), id_.encode(), "sha256").hex(),) for id_ in ids
    ]
    assert_rows(result.select("pseudonym"), expected)
    assert "id_client" not in result.columns and "36" * 8 not in physical_plan(
        result, capsys
    )


def test_pseudonymisation_requires_secret(spark, source, monkeypatch):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=SECRET_ENV_VAR):
        customers.customer_pseudonymise(spark, source)


def test_fitted_one_hot_encoding_applies_to_new_rows(spark):
    (encoding,) = fit_one_hot_encodings(
        create_small_dataframe(spark, ["b", "a", "c", [None]], "x string"), ["x"]
    )
    assert encoding.names == ["x=b", "x=c", "x is null"]
    encoded_df = create_small_dataframe(
        spark, ["a", "c", "z", [None]], "x string"
    ).select(encoding.vector)
    assert [row[0] for row in encoded_df.collect()] == [
        [0, 0, 0],
        [0, 1, 0],
        [0, 0, 0],
        [0, 0, 1],
    ]


def test_fitted_feature_selection_applies_to_new_rows(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i % 2, (rng.normal(size=6) + [0, 3 * (i % 2), 0, 0, i % 2, 0]).tolist())
        for i in range(200)
    ]
    indices = fit_feature_selection(
        create_small_dataframe(spark, rows, "y int, x array<double>"), "x", "y", keep=2
    )
    new_df = create_small_dataframe(spark, [([9.0, 8.0, 7.0],)], "x array<double>")
    assert indices == [1, 4]
    assert new_df.select(select_features("x", indices)).first()[0] == [8.0, None]


def test_feature_selection_before_cv_inflates_accuracy_on_noise(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=(100, 2000))
    rows = [(i, values.tolist(), i % 2) for i, values in enumerate(noise)]
    source = write_tables(
        tmp_path, embeddings=[*rows, (-1, [math.nan], 0), (-2, None, 1)]
    )
    result = (
        profiles.selection_leakage_check(spark, source).toPandas().set_index("protocol")
    )
    assert set(result.n) == {101}
    assert result.accuracy_mean["selected_before_folds"] > 0.75
    assert result.accuracy_mean["selected_inside_folds"] == pytest.approx(0.5, abs=0.17)


@pytest.mark.parametrize("shift", [0.0, -4.0, -100.0])
def test_yeo_johnson_handles_any_sign_and_applies_to_new_rows(spark, shift):
    x = (
        np.random.default_rng(0).gamma(4, 2 if shift > -50 else 8, 500).clip(max=99)
        + shift
    )
    model = fit_yeo_johnson(create_small_dataframe(spark, zip(x), "x double"), "x")
    assert model.exponent == pytest.approx(brute.yeo_johnson_exponent(x), abs=1e-5)
    x_new = np.array([-30.0, -0.5, 0.0, 0.5, 70.0])
    transformed = brute.yeo_johnson(x, model.exponent)
    expected = (
        brute.yeo_johnson(x_new, model.exponent) - transformed.mean()
    ) / transformed.std()
    result = create_small_dataframe(spark, zip([*x_new, None]), "x double").select(
        model.apply("x")
    )
    assert_rows(result, zip([*expected, None]), tolerance=1e-7)


def test_income_power_transform(spark, source):
    rows = households.income_power_transform(spark, source).toPandas()
    assert rows.exponent[0] == pytest.approx(
        brute.yeo_johnson_exponent(rows.income.values), abs=1e-5
    )
    transformed = brute.yeo_johnson(rows.income.values, rows.exponent[0])
    assert rows.transformed.values == pytest.approx(
        (transformed - transformed.mean()) / transformed.std(), abs=1e-8
    )


@pytest.fixture(scope="module")
def mark_model(source) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    numeric_cols = ["note_controle_continu", "heures_etude_semaine"]
    rows = read_pandas(source, "etudiants").replace(np.inf, np.nan)
    rows = rows.dropna(subset=[*numeric_cols, "note_examen", "tutorat"]).sort_values(
        "id_etudiant"
    )
    x = brute.design_matrix(
        [rows[name] for name in numeric_cols], rows[["tutorat", "filiere"]]
    )
    return rows, x, brute.least_squares(x, rows.note_examen)


def test_regression_table(spark, source, mark_model):
    rows, x, weights = mark_model
    terms = ["intercept", "note_controle_continu", "heures_etude_semaine"]
    terms += [
        f"{name}={level}"
        for name in ("tutorat", "filiere")
        for level in sorted(set(rows[name]))[1:]
    ]
    residuals = rows.note_examen - x @ weights
    dof = len(x) - len(terms)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (residuals**2).sum() / dof)
    r2 = 1 - residuals.var() / rows.note_examen.var()
    t_critical = brute.t_critical(dof)
    model_stats = (len(x), r2, 1 - (1 - r2) * (len(x) - 1) / dof)
    expected = [
        (
            term,
            coef,
            se,
            coef / se,
            brute.t_two_sided(coef / se, dof),
            coef - t_critical * se,
            coef + t_critical * se,
            *model_stats,
        )
        for term, coef, se in zip(terms, weights, std_errors)
    ]
    assert_rows(students.exam_mark_regression(spark, source), expected, 1e-7, floor=0)


def test_residual_diagnostics(spark, source, mark_model, tmp_path):
    rows, x, weights = mark_model
    residuals = rows.note_examen - x @ weights
    n = len(rows)
    ranks = residuals.round(11).rank(method="first").astype(int)
    probs = [
        1 - 0.5 ** (1 / n),
        *((np.arange(2, n) - 0.3175) / (n + 0.365)),
        0.5 ** (1 / n),
    ]
    scores = [NormalDist().inv_cdf(probs[rank - 1]) for rank in ranks]
    result = students.exam_residual_diagnostics(spark, source, str(tmp_path))
    assert_rows(result, zip(rows.id_etudiant, x @ weights, residuals, ranks, scores))
    line = read_pandas(tmp_path, "exam_residual_line").iloc[0]
    assert [line.slope, line.intercept] == pytest.approx(
        np.polyfit(scores, residuals, 1), abs=1e-9
    )


def test_residual_bins(spark, source, mark_model):
    rows, x, weights = mark_model
    bins = (rows.note_examen - x @ weights).groupby(np.floor(x @ weights))
    expected = [
        (edge, len(group), *group.quantile([0.25, 0.5, 0.75])) for edge, group in bins
    ]
    result = students.exam_residual_bins(spark, source)
    assert_rows(result.select("fitted_from", "n", "q1", "median", "q3"), expected)


def test_rank_deficient_regression_returns_null_estimates(spark, tmp_path):
    rows = [
        (f"E{i}", "Droit", "F", 0.1 * i, "Oui", 0.3 * i, i * i % 7.0, "Oui")
        for i in range(9)
    ]
    source = write_tables(tmp_path, etudiants=rows)
    assert {
        row[1:] for row in students.exam_mark_regression(spark, source).collect()
    } == {(*[None] * 6, 9, None, None)}
    assert students.exam_residual_diagnostics(spark, source).isEmpty()


def test_income_holdout(spark, source, clean_households):
    result = (
        households.income_regression_holdout(spark, source)
        .toPandas()
        .set_index("id_menage")
    )
    rows = clean_households.loc[result.index]
    is_test = result.is_test
    assert len(rows) == clean_households.income.count() and is_test.sum() == math.ceil(
        len(rows) / 4
    )
    numeric = [
        rows[name].fillna(rows[name][~is_test].median()) for name in ("persons", "age")
    ]
    categorical = rows[["milieu", "region", "education_chef", "acces_internet"]].fillna(
        "?"
    )
    x = brute.design_matrix(numeric, categorical)
    y = np.log(rows.income)
    seen_in_train = categorical.apply(lambda levels: levels.isin(levels[~is_test])).all(
        axis=1
    )
    expected = x[seen_in_train] @ brute.least_squares(x[~is_test], y[~is_test])
    assert result.predicted_log[seen_in_train].values == pytest.approx(expected)
    r2 = 1 - ((y - result.predicted_log)[is_test] ** 2).mean() / y[is_test].var(ddof=0)
    assert result.test_r2.values == pytest.approx(r2)
    assert result.test_mae.values == pytest.approx(
        (rows.income - result.predicted_income)[is_test].abs().mean()
    )


def prepare_features(rows: pd.DataFrame, is_train: pd.Series) -> np.ndarray:
    """Build the mobile-money feature matrix, fitting all preprocessing on training rows only."""

    def standardize(values: np.ndarray) -> np.ndarray:
        return (values - values[is_train].mean()) / values[is_train].std()

    def impute_mode(name: str) -> pd.Series:
        return rows[name].fillna(rows[name][is_train].mode()[0])

    columns = []
    for name in ("persons", "age", "income", "spending"):
        values = rows[name].fillna(rows[name][is_train].median()).to_numpy()
        columns.append(
            standardize(
                brute.yeo_johnson(values, brute.yeo_johnson_exponent(values[is_train]))
            )
        )
        if rows[name][is_train].hasnans:
            columns.append(standardize(rows[name].isna().to_numpy(float)))
    education_order = ["Aucun", "Coranique", "Primaire", "Secondaire", "Supérieur"]
    columns.append(
        standardize(impute_mode("education_chef").map(education_order.index).to_numpy())
    )
    for name in (
        "region",
        "milieu",
        "sexe_chef",
        "acces_electricite",
        "acces_internet",
    ):
        levels = sorted(set(impute_mode(name)[is_train]))
        columns += [impute_mode(name) == level for level in levels[len(levels) == 2 :]]
    return np.column_stack(columns).astype(float)


def test_mobile_money_model(spark, source, clean_households, tmp_path):
    scores_df = households.mobile_money_model(spark, source, str(tmp_path))
    result = scores_df.toPandas().set_index("id_menage")
    is_train = result.subset == "train"
    test_rows = result[result.subset == "test"]
    assert (result.subset == "unlabelled").equals(result.label.isna())
    assert (
        test_rows.label.value_counts() - result.label.value_counts() / 4
    ).abs().max() < 1
    x = prepare_features(clean_households.loc[result.index], is_train)
    expected = brute.logistic(x[is_train], result.label[is_train].values)(x)
    assert result.probability.values == pytest.approx(expected, abs=1e-5)
    report = read_pandas(tmp_path, "mobile_money_accuracy").iloc[0]
    assert report.accuracy == pytest.approx(
        (test_rows.label == test_rows.predicted).mean()
    )
    assert report.baseline_accuracy == pytest.approx(
        (test_rows.label == result.label[is_train].mode()[0]).mean()
    )
    coefficients = read_pandas(tmp_path, "mobile_money_coefficients").coefficient
    assert len(coefficients) == x.shape[1] and coefficients.is_monotonic_increasing


def test_grid_search_refits_pipeline_in_each_fold(
    spark, source, clean_households, tmp_path
):
    rows = clean_households.dropna(subset="utilise_mobile_money")
    y = (rows.utilise_mobile_money == "Oui").to_numpy(int)
    labels_df = create_small_dataframe(
        spark, zip(rows.index, y), "id string, label int"
    )
    split = (
        stratified_split(labels_df, "id", ["label"], test_share=0)
        .toPandas()
        .set_index("id")
    )
    folds = [
        (prepare_features(rows, mask), mask.values)
        for mask in (split.fold[rows.index] != fold for fold in range(5))
    ]
    result = households.mobile_money_grid_search(spark, source, str(tmp_path)).collect()
    assert [row for row in result if row.chosen] == [
        max(result, key=lambda row: row.auc_mean)
    ]
    for row in result:
        scores = [
            brute.auc(brute.logistic(x[train], y[train], row.c)(x[~train]), y[~train])
            for x, train in folds
        ]
        expected = [len(y), *scores, np.mean(scores), np.std(scores)]
        actual = [row.n, *row.fold_aucs, row.auc_mean, row.auc_sd]
        assert actual == pytest.approx(expected, abs=5e-4)
    assert (tmp_path / "mobile_money_tuned" / "_SUCCESS").exists()


def test_admission_models(spark, source, tmp_path):
    result = students.admission_model_comparison(
        spark, source, str(tmp_path)
    ).toPandas()
    cv_means = result.pivot(index="metric", columns="model", values="cv_mean")
    assert cv_means.baseline.roc_auc == 0.5 and cv_means.logistic.roc_auc > 0.7
    assert cv_means.forest.values == pytest.approx(cv_means.logistic.values, abs=0.06)

    raw = (
        read_pandas(source, "etudiants")
        .replace(np.inf, np.nan)
        .drop(columns="note_examen")
    )
    rows = raw[raw.admis.isin(["Oui", "Non"])].dropna().set_index("id_etudiant")
    y = (rows.pop("admis") == "Oui").to_numpy(int)
    split_df = stratified_split(
        create_small_dataframe(spark, zip(rows.index, y), "id string, y int"),
        "id",
        ["y"],
    )
    is_test = split_df.toPandas().set_index("id").is_test[rows.index].values
    numeric = rows.select_dtypes(float)
    standardized = (numeric - numeric[~is_test].mean()) / numeric[~is_test].std(ddof=0)
    x = np.column_stack(
        [
            standardized,
            pd.get_dummies(rows.filiere),
            rows.tutorat == "Oui",
            rows.sexe == "M",
        ]
    )
    scores = brute.logistic(x[~is_test], y[~is_test])(x[is_test])
    metrics = result.dropna().set_index("metric")
    assert set(metrics.model) == {"logistic"} and set(result.n) == {len(rows)}
    assert metrics.test_score["roc_auc"] == pytest.approx(brute.auc(scores, y[is_test]))
    assert metrics.test_score["accuracy"] == pytest.approx(
        np.mean((scores > 0.5) == y[is_test])
    )
    assert read_pandas(tmp_path, "admission_test_report").support.sum() == is_test.sum()
