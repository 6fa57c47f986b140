"""Check imputation against row-by-row reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tamis.plans import households
from tests import brute
from tests.awkward import make_household
from tests.support import assert_rows, read_pandas, write_tables

FACTORS = ["milieu", "education_chef", "acces_internet"]


def knn_impute_incomes(df: pd.DataFrame) -> list[tuple]:
    features = pd.DataFrame({"a": np.log(df.spending), "b": df.persons})
    donors = df.dropna(subset=["income", "spending", "persons"])
    estimates = []
    for household_id, query in features[df.income.isna()].iterrows():
        distances = np.sqrt(
            ((features.loc[donors.index] - query) ** 2).sum(axis=1)
        ).round(9)
        neighbours = (
            distances.sort_values(kind="stable").index[:10]
            if query.notna().any()
            else donors.index
        )
        estimate = np.exp(np.log(donors.income[neighbours]).mean())
        estimates.append(
            (household_id, estimate, len(neighbours) if query.notna().any() else 0)
        )
    return estimates


def test_knn_imputation_uses_global_nearest_neighbours(
    spark, source, clean_households, any_size
):
    assert_rows(
        households.income_knn_impute(spark, source),
        knn_impute_incomes(clean_households),
    )


@pytest.mark.parametrize(("incomes", "estimate"), [([], None), ([100.0, 400.0], 200.0)])
def test_knn_imputation_with_few_donors(spark, tmp_path, incomes, estimate):
    rows = [
        make_household(i, income=income) for i, income in enumerate([None, *incomes])
    ]
    actual = households.income_knn_impute(spark, write_tables(tmp_path, menages=rows))
    assert_rows(actual, [("X0000", estimate, len(incomes))])


def test_chained_regression_imputation(spark, source, clean_households):
    df = clean_households
    observed = pd.DataFrame(
        {"n": df.persons, "s": np.log(df.spending), "i": np.log(df.income)}
    )
    missing = observed.isna()
    values = observed.fillna(observed.mean())
    for name in missing.sum().sort_values(kind="stable").index.tolist() * 10:
        x = brute.design_matrix(
            [values[other] for other in values if other != name], df[FACTORS]
        )
        coefficients = brute.least_squares(
            x[~missing[name]], values[name][~missing[name]]
        )
        values.loc[missing[name], name] = x[missing[name]] @ coefficients
    # The only "Nomade" household has no observed income, so its prediction is underdetermined.
    identifiable = df.milieu != "Nomade"
    expected = pd.concat(
        [np.exp(values.i), np.exp(values.s), values.n, missing.sum(axis=1)], axis=1
    )
    actual = (
        households.household_chained_impute(spark, source)
        .toPandas()
        .set_index("id_menage")
    )
    assert_rows(
        actual.loc[df.index[identifiable]].itertuples(),
        expected[identifiable].itertuples(),
        1e-7,
    )
    assert actual.notna().all(axis=None)
    assert actual.income[df.income.dropna().index].equals(df.income.dropna())


def test_multiple_imputation(spark, source, clean_households, tmp_path):
    pooled = households.income_multiple_imputation(spark, source, str(tmp_path))
    stored = (
        read_pandas(tmp_path, "completed_incomes").set_index("id_menage").sort_index()
    )
    completed = stored.filter(like="income_")
    income = clean_households.income
    observed = income.notna()
    log_incomes = np.log(completed)
    assert completed[observed].eq(income[observed], axis=0).all(axis=None)

    means = log_incomes.mean()
    within_var = log_incomes.var() / len(log_incomes)
    pooled_stats = (means.mean(), means.var(), within_var.mean() + 1.2 * means.var())
    imputations = enumerate(zip(means, within_var), start=1)
    assert_rows(
        pooled,
        [
            (i, len(log_incomes), (~observed).sum(), *stats, *pooled_stats)
            for i, stats in imputations
        ],
        1e-6,
        0,
    )

    x = brute.design_matrix([], clean_households[FACTORS])
    fitted = x @ brute.least_squares(x[observed], np.log(income[observed]))
    residuals = log_incomes.sub(fitted, axis=0).to_numpy()
    assert residuals[~observed].mean() == pytest.approx(0, abs=0.15)
    assert residuals[~observed].std() == pytest.approx(
        residuals[observed].std(), rel=0.15
    )


def test_benchmark_estimates_use_only_unmasked_rows(
    spark, source, clean_households, tmp_path
):
    actual = households.imputation_benchmark(spark, source, str(tmp_path)).toPandas()
    comparison = read_pandas(tmp_path, "imputation_comparison").set_index(
        ["scenario", "method"]
    )
    complete = clean_households.dropna(subset=["income", "spending", "persons"])
    x = brute.design_matrix(
        [np.log(complete.spending), complete.persons], complete[FACTORS]
    )
    for scenario, missing_rates in {"mcar": [0.2, 0.2], "mar": [0.1, 0.35]}.items():
        trial = (
            actual[actual.scenario == scenario]
            .set_index("id_menage")
            .loc[complete.index]
        )
        masked = trial.hidden
        observed = complete.assign(income=complete.income.mask(masked))
        group_medians = observed.groupby(["milieu", "education_chef"]).income.transform(
            "median"
        )
        expected = {
            "mean": observed.income.mean(),
            "median": observed.income.median(),
            "group_median": group_medians[masked],
            "knn": [estimate for _, estimate, _ in knn_impute_incomes(observed)],
            "chained": np.exp(
                x[masked]
                @ brute.least_squares(x[~masked], np.log(complete.income[~masked]))
            ),
        }
        assert masked.groupby(complete.milieu).mean().tolist() == pytest.approx(
            missing_rates, abs=0.08
        )
        assert trial[~masked].filter(like="by_").isna().all(axis=None)
        for method, estimates in expected.items():
            np.testing.assert_allclose(
                trial[f"by_{method}"][masked], estimates, rtol=1e-8
            )
            mae = (complete.income[masked] - estimates).abs().mean()
            assert comparison.mae_hidden[scenario, method] == pytest.approx(mae)
        assert comparison.sd[scenario, "deletion"] == pytest.approx(
            observed.income.std()
        )
        assert comparison["mean"][scenario, "truth"] == pytest.approx(
            complete.income.mean()
        )
