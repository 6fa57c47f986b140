"""Check confidence intervals and hypothesis tests against their textbook definitions."""

import math
from itertools import combinations, product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tamis.operators.inference.counts import two_by_two_tests
from tamis.operators.inference.multiplicity import adjust_p_values
from tamis.operators.inference.normality import shapiro_wilk
from tamis.plans import households, profiles, students
from tamis.plans.households.inequality import OUTCOMES, HOUSEHOLD_FACTORS
from tamis.sources.tables import create_small_dataframe
from tests import brute
from tests.support import assert_rows, read_pandas

Z = NormalDist().inv_cdf(0.975)
TOLERANCES = {"tolerance": 1e-7, "floor": 1e-13}


@pytest.fixture(scope="module")
def results(source) -> pd.DataFrame:
    column_mapping = {
        "heures_etude_semaine": "hours",
        "note_controle_continu": "coursework",
        "note_examen": "mark",
    }
    return (
        read_pandas(source, "etudiants")
        .rename(columns=column_mapping)
        .replace(np.inf, np.nan)
    )


@pytest.fixture(scope="module")
def marks(results) -> pd.DataFrame:
    return results.dropna(subset="mark")


def overall_and_by_programme(df: pd.DataFrame) -> list[tuple[str, str, pd.DataFrame]]:
    return [
        ("all", "all", df),
        *(("filiere", *group) for group in df.groupby("filiere")),
    ]


def test_confidence_intervals(spark, source, results):
    expected = []
    for *key, df in overall_and_by_programme(results):
        x = df.mark.dropna()
        passed = df.admis[df.admis.isin(["Oui", "Non"])] == "Oui"
        mean_stats = [x.mean() if len(x) else None, None, None, None]
        rate_stats = [None] * 5
        if len(x) > 1:
            margin = brute.t_critical(len(x) - 1) * x.sem()
            mean_stats[1:] = x.sem(), x.mean() - margin, x.mean() + margin
        if n := len(passed):
            p = passed.mean()
            wilson = sorted(np.roots([1 + Z**2 / n, -2 * p - Z**2 / n, p * p]))
            wald = np.clip(p + np.array([-Z, Z]) * math.sqrt(p * (1 - p) / n), 0, 1)
            rate_stats = [p, *wilson, *wald]
        expected.append((*key, len(x), *mean_stats, len(passed), *rate_stats))
    assert_rows(
        students.programme_confidence_intervals(spark, source), expected, **TOLERANCES
    )


def test_two_sample_t_tests(spark, source, marks):
    expected = []
    for factor, levels in {"tutorat": ["Oui", "Non"], "sexe": ["F", "M"]}.items():
        df = marks[marks[factor].isin(levels)]
        a, b = (df.mark[df[factor] == level] for level in levels)
        diff, (t, dof, p) = a.mean() - b.mean(), brute.welch_t_test(a, b)
        margin = brute.t_critical(dof) * diff / t
        pooled_sd = math.sqrt(brute.anova(df.mark, df[factor])[1] / (len(df) - 2))
        student_t = diff / pooled_sd / math.sqrt(1 / len(a) + 1 / len(b))
        abs_deviations = (df.mark - df.groupby(factor).mark.transform("median")).abs()
        expected.append(
            (
                factor,
                len(a),
                len(b),
                diff,
                t,
                dof,
                p,
                diff - margin,
                diff + margin,
                student_t,
            )
            + (brute.t_two_sided(student_t, len(df) - 2), diff / pooled_sd)
            + brute.anova(abs_deviations, df[factor])[3:]
        )
    assert_rows(students.two_group_mean_tests(spark, source), expected, **TOLERANCES)


def test_mann_whitney_u(spark, source, marks, clean_households, any_size):
    by_tutoring = marks.groupby("tutorat").mark
    by_area = clean_households.groupby("milieu").income
    samples = {
        "mark_by_tutoring": (
            by_tutoring.get_group("Oui"),
            by_tutoring.get_group("Non"),
        ),
        "income_by_area": (
            by_area.get_group("Urbain").dropna(),
            by_area.get_group("Rural").dropna(),
        ),
    }
    expected = []
    for name, (a, b) in samples.items():
        n, n_pairs = len(a) + len(b), len(a) * len(b)
        u = np.sum(1 + np.sign(a.values[:, None] - b.values)) / 2
        variance = (
            n_pairs / 12 * (n + 1 - brute.tie_term(pd.concat([a, b])) / (n * (n - 1)))
        )
        z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(variance)
        expected.append((name, len(a), len(b), u, z, brute.normal_two_sided(z)))
    assert_rows(students.two_group_rank_tests(spark, source), expected, **TOLERANCES)


def test_paired_t_and_wilcoxon_signed_rank(spark, source, results):
    diffs = (results.mark - results.coursework).dropna().round(6)
    nonzero_diffs = diffs[diffs != 0]
    n = len(nonzero_diffs)
    ranks = nonzero_diffs.abs().rank()
    t = diffs.mean() / diffs.sem()
    w_plus = ranks[nonzero_diffs > 0].sum()
    w_minus = ranks[nonzero_diffs < 0].sum()
    variance = n * (n + 1) * (2 * n + 1) / 24 - brute.tie_term(nonzero_diffs.abs()) / 48
    z = (w_plus - n * (n + 1) / 4) / math.sqrt(variance)
    paired_t_stats = (
        len(diffs),
        diffs.mean(),
        diffs.mean() / diffs.std(),
        t,
        brute.t_two_sided(t, len(diffs) - 1),
    )
    wilcoxon_stats = (n, w_plus, w_minus, z, brute.normal_two_sided(z))
    assert_rows(
        students.paired_mark_tests(spark, source),
        [paired_t_stats + wilcoxon_stats],
        **TOLERANCES,
    )


def test_anova_and_kruskal_wallis(spark, source, marks):
    stats = (
        *brute.anova(marks.mark, marks.filiere),
        *brute.kruskal_wallis(marks.mark, marks.filiere),
    )
    expected = [(len(marks), marks.filiere.nunique(), *stats)]
    assert_rows(students.programme_anova_kruskal(spark, source), expected, **TOLERANCES)


def test_pairwise_welch_tests(spark, source, marks):
    pairs = combinations(marks.groupby("filiere").mark, 2)
    tests = [
        (x, y, a.mean() - b.mean(), *brute.welch_t_test(a, b))
        for (x, a), (y, b) in pairs
    ]
    adjusted_p = brute.adjusted([test[-1] for test in tests])
    expected = [
        (*t, *p, p[1] is not None and p[1] < 0.05) for t, p in zip(tests, adjusted_p)
    ]
    assert_rows(students.programme_welch_pairs(spark, source), expected, **TOLERANCES)


def test_tukey_hsd_matches_simulated_studentised_ranges(spark, source, marks):
    groups = marks.groupby("filiere").mark
    rng = np.random.default_rng(0)
    k = groups.ngroups
    dof = len(marks) - groups.ngroups
    scales = np.sqrt(rng.chisquare(dof, 500_000) / dof)
    ranges = np.ptp(rng.normal(size=(500_000, k)), axis=1) / scales
    mean_square = brute.anova(marks.mark, marks.filiere)[1] / dof
    rows = students.programme_tukey_pairs(spark, source).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(groups.groups, 2))
    for row in rows:
        a = groups.get_group(row.filiere_a)
        b = groups.get_group(row.filiere_b)
        diff = b.mean() - a.mean()
        se = math.sqrt(mean_square / 2 * (1 / len(a) + 1 / len(b)))
        assert (row.difference, row.q_stat) == pytest.approx((diff, abs(diff) / se))
        assert row.p_adjusted == pytest.approx(np.mean(ranges > row.q_stat), abs=0.003)
        assert np.mean(ranges > (row.ci_high - diff) / se) == pytest.approx(
            0.05, abs=0.002
        )
        assert row.significant == (not row.ci_low <= 0 <= row.ci_high)


def test_pairwise_dunn_tests(spark, source, clean_households):
    observed = clean_households.dropna(subset="income")
    n, tests = len(observed), []
    variance = n * (n + 1) / 12 - brute.tie_term(observed.income) / (12 * (n - 1))
    for (x, a), (y, b) in combinations(
        observed.income.rank().groupby(observed.region), 2
    ):
        z = (a.mean() - b.mean()) / math.sqrt(variance * (1 / len(a) + 1 / len(b)))
        tests.append(
            (x, y, len(a), len(b), a.mean(), b.mean(), z, brute.normal_two_sided(z))
        )
    expected = [
        (*test, p[1]) for test, p in zip(tests, brute.adjusted([t[-1] for t in tests]))
    ]
    assert_rows(
        households.regional_income_dunn_pairs(spark, source), expected, **TOLERANCES
    )


def test_tied_p_values_get_equal_adjustments(spark, any_size):
    p_values = [0.01, 0.04, 0.01, None, 0.03, 0.9, 0.04, 0.0, 0.01, 0.011]
    df = create_small_dataframe(spark, enumerate(p_values), "no int, p double")
    expected = [
        (*test, *p) for test, p in zip(enumerate(p_values), brute.adjusted(p_values))
    ]
    assert_rows(adjust_p_values(df, "p"), expected)


def test_access_factor_chi_square_tests(spark, source, clean_households):
    tests = []
    for outcome, factor in product(OUTCOMES, HOUSEHOLD_FACTORS):
        table = pd.crosstab(
            clean_households[factor], clean_households[outcome]
        ).to_numpy()
        tests.append((outcome, factor, table.sum(), *brute.chi_square(table)))
    adjusted_p = brute.adjusted([test[5] for test in tests])
    expected = [(*test, test[-1] >= 5, p[1]) for test, p in zip(tests, adjusted_p)]
    assert_rows(households.access_factor_tests(spark, source), expected, **TOLERANCES)


def test_tutoring_admission_contingency_tests(spark, source, results):
    answered = results[results[["tutorat", "admis"]].isin(["Oui", "Non"]).all(axis=1)]
    expected = []
    for *key, df in overall_and_by_programme(answered):
        answers = product(["Oui", "Non"], repeat=2)
        a, b, c, d = (
            int(((df.tutorat == x) & (df.admis == y)).sum()) for x, y in answers
        )
        nonzero_margins = min(a + b, c + d, a + c, b + d) > 0
        chi2 = (
            brute.chi_square(np.array([[a, b], [c, d]]))[1:4]
            if nonzero_margins
            else (None,) * 3
        )
        odds_ratio = a * d / (b * c) if b * c else None
        expected.append(
            (*key, a, b, c, d, odds_ratio, brute.fisher_exact(a, b, c, d), *chi2)
        )
    assert_rows(
        students.tutoring_admission_tests(spark, source), expected, **TOLERANCES
    )


def test_fisher_is_exact_for_large_imbalanced_and_symmetric_tables(spark):
    tables = [
        (1500, 1400, 1300, 1600),
        (0, 900, 40, 3),
        (30, 20, 20, 30),
        (1, 0, 0, 1),
        (2, 10**7, 9, 10**7),
    ]
    df = create_small_dataframe(spark, tables, "a bigint, b bigint, c bigint, d bigint")
    actual = two_by_two_tests(df, list("abcd"), list("abcd")).select(
        *"abcd", "fisher_p"
    )
    assert_rows(
        actual,
        [(*table, brute.fisher_exact(*table)) for table in tables],
        1e-7,
        floor=0,
    )


def test_correlations(spark, source, results):
    df = results[["hours", "mark"]].dropna()
    n, expected = len(df), []
    for method, values in (("pearson", df), ("spearman", df.rank())):
        r = values.corr().iloc[0, 1]
        expected.append(
            (
                method,
                n,
                r,
                brute.t_two_sided(r * math.sqrt((n - 2) / (1 - r * r)), n - 2),
            )
        )
    x, y = (np.sign(column[:, None] - column) for column in df.to_numpy().T)
    pair_term = np.sum(x * x) * np.sum(y * y)
    triple_term = np.prod([np.sum(s.sum(axis=1) ** 2) - np.sum(s * s) for s in (x, y)])
    sd = math.sqrt(
        triple_term / (n * (n - 1) * (n - 2)) + pair_term / (2 * n * (n - 1))
    )
    kendall_s = np.sum(x * y) / 2
    expected.append(
        (
            "kendall",
            n,
            2 * kendall_s / math.sqrt(pair_term),
            brute.normal_two_sided(kendall_s / sd),
        )
    )
    assert_rows(
        students.study_hours_correlation_tests(spark, source), expected, 1e-7, floor=0
    )


def test_shapiro_wilk_matches_published_examples(spark):
    samples = {
        "weights": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "mileages": [
            *(21.0, 21.0, 22.8, 21.4, 18.7, 18.1, 14.3, 24.4, 22.8, 19.2, 17.8),
            *(16.4, 17.3, 15.2, 10.4, 10.4, 14.7, 32.4, 30.4, 33.9, 21.5, 15.5),
            *(15.2, 13.3, 19.2, 27.3, 26.0, 30.4, 15.8, 19.7, 15.0, 21.4),
        ],
        "three": [1, 2, 4],
        "two": [1, 2],
        "one": [1],
        "equal": [0.1] * 7,
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    expected = [
        ("weights", 11, 0.78881, 0.006704, True),
        ("mileages", 32, 0.94756, 0.12288, True),
        ("three", 3, 0.96429, 0.63689, True),
        ("two", 2, None, None, False),
        ("one", 1, None, None, False),
        ("equal", 7, None, None, True),
    ]
    assert_rows(
        shapiro_wilk(
            create_small_dataframe(spark, rows, "g string, x double"), "x", ["g"]
        ),
        expected,
        floor=1e-5,
    )


def test_exam_normality(spark, source, marks):
    rows = students.exam_normality_test(spark, source).where("n > 5").collect()
    assert {row.tutorat for row in rows} == {"Oui", "Non"}
    for row in rows:
        x = marks.mark[marks.tutorat == row.tutorat]
        assert (row.n, row.w) == pytest.approx((len(x), brute.shapiro_w(x)), rel=1e-10)


def bootstrap_medians(values: pd.Series, seed: int) -> np.ndarray:
    return np.median(
        np.random.default_rng(seed).choice(values, (20_000, len(values))), axis=1
    )


def test_median_difference_ci_matches_full_resampling(spark, source, clean_households):
    incomes = clean_households.dropna(subset="income").groupby("milieu").income
    urban = incomes.get_group("Urbain")
    rural = incomes.get_group("Rural")
    diffs = bootstrap_medians(urban, 1) - bootstrap_medians(rural, 2)
    row = households.median_gap_bootstrap(spark, source).first()
    assert row[:4] == (len(urban), len(rural), urban.median() - rural.median(), 5000)
    assert np.quantile(diffs, 0.014) <= row.ci_low <= np.quantile(diffs, 0.036)
    assert np.quantile(diffs, 0.964) <= row.ci_high <= np.quantile(diffs, 0.986)


def test_bca_intervals_match_full_resampling(spark, source, results):
    actual = {
        row[:2]: row
        for row in students.study_hours_bca_bootstrap(spark, source).collect()
    }
    groups = overall_and_by_programme(results.dropna(subset="hours"))
    normal = NormalDist()
    assert len(actual) == len(groups)
    for factor, level, df in groups:
        x, row, medians = (
            df.hours,
            actual[factor, level],
            bootstrap_medians(df.hours, 3),
        )
        assert (row.n, row.median) == (len(x), x.median())
        if x.nunique() == 1:
            assert row.ci_low == row.ci_high == x.median()
            continue
        bias = normal.inv_cdf((1 + np.sign(x.median() - medians).mean()) / 2)
        jackknife = np.array([x.drop(index).median() for index in x.index])
        influence = jackknife.mean() - jackknife
        acceleration = (
            np.sum(influence**3) / (6 * np.sum(influence**2) ** 1.5)
            if np.ptp(jackknife)
            else 0.0
        )
        for bound, z in ((row.ci_low, -Z), (row.ci_high, Z)):
            alpha = normal.cdf(bias + (bias + z) / (1 - acceleration * (bias + z)))
            low, high = np.quantile(
                medians, np.clip([alpha - 0.02, alpha + 0.02], 0, 1)
            )
            assert low - 1e-9 <= bound <= high + 1e-9


def test_spending_rate_ci_matches_full_resampling(spark, source, clean_households):
    areas = clean_households.dropna(subset=["income", "spending"]).groupby("milieu")
    actual = households.spending_rate_bootstrap(spark, source).collect()
    assert len(actual) == areas.ngroups
    for row in actual:
        spending, income = (
            areas.get_group(row.milieu)[["spending", "income"]].to_numpy().T
        )
        indices = np.random.default_rng(0).integers(
            len(spending), size=(20_000, len(spending))
        )
        rates = spending[indices].sum(axis=1) / income[indices].sum(axis=1)
        assert (row.n, row.spending_rate) == pytest.approx(
            (len(spending), spending.sum() / income.sum())
        )
        bounds = np.quantile(rates, [0.025, 0.975])
        assert [row.ci_low, row.ci_high] == pytest.approx(bounds, abs=0.3 * rates.std())


def test_anova_feature_selection(spark, source):
    labelled = read_pandas(source, "embeddings").dropna()
    matrix = pd.DataFrame(map(list, labelled.embedding), labelled.index, dtype=float)
    tests = []
    for feature, column in matrix.replace(np.inf, np.nan).items():
        observed = column.dropna()
        tests.append(
            (
                feature,
                len(observed),
                *brute.anova(observed, labelled.label[observed.index])[3:],
            )
        )
    tests.sort(key=lambda test: (test[2] is None, -(test[2] or 0)))
    expected = [(*test, rank, rank <= 20) for rank, test in enumerate(tests, start=1)]
    assert_rows(profiles.best_features_by_anova(spark, source), expected, **TOLERANCES)


def test_kernel_density_estimates(spark, source, clean_households):
    curves = (
        households.income_density_curves(spark, source)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curves.milieu) == {"Urbain", "Rural"}
    for area, curve in curves.groupby("milieu"):
        x = np.log10(clean_households.income[clean_households.milieu == area].dropna())
        grid = np.linspace(x.min(), x.max(), 100)
        bandwidth = x.std() * len(x) ** -0.2
        kernels = np.exp(-(((grid[:, None] - x.values) / bandwidth) ** 2) / 2)
        density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert curve.log_income.values == pytest.approx(grid)
        assert curve.density.values == pytest.approx(
            density, abs=0.0005 * density.max()
        )
        stats = curve[["bandwidth", "q1", "median", "q3"]].iloc[0].tolist()
        assert stats == pytest.approx([bandwidth, *x.quantile([0.25, 0.5, 0.75])])
