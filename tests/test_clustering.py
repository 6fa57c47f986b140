"""Test PCA and clustering against brute-force computations on the full dataset."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tamis.operators import spatial
from tamis.operators.clustering import density, kmeans, mixture, seeding
from tamis.operators.clustering.selection import evaluate_cluster_counts
from tamis.plans import customers, households
from tamis.plans.customers.usage import AMOUNT, USAGE_COLUMNS, load_usage_points
from tests import brute
from tests.support import assert_rows, data_folder, read_pandas, write_tables


def usable_customers(source) -> pd.DataFrame:
    pdf = read_pandas(source, "clients_mobile").set_index("id_client").sort_index()
    return pdf[np.isfinite(pdf[list(USAGE_COLUMNS)]).all(axis=1) & (pdf[AMOUNT] > 0)]


def standardize(values: pd.DataFrame) -> np.ndarray:
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()


def build_usage_features(pdf: pd.DataFrame) -> np.ndarray:
    return standardize(
        pdf[list(USAGE_COLUMNS)].assign(**{AMOUNT: np.log10(pdf[AMOUNT])})
    )


def collect_by_id(df, reference_pdf: pd.DataFrame) -> pd.DataFrame:
    return df.toPandas().set_index(reference_pdf.index.name).loc[reference_pdf.index]


@pytest.fixture(scope="module")
def usable(source) -> pd.DataFrame:
    return usable_customers(source)


@pytest.fixture(scope="module")
def x(usable) -> np.ndarray:
    return build_usage_features(usable)


@pytest.fixture(scope="module", autouse=True)
def small_summary():
    """Initialise clustering from far fewer points than rows, as happens on large tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(seeding, "POINTS_PER_SCAN", 50)
        yield


@pytest.fixture(scope="module")
def segmentation(spark, source) -> pd.DataFrame:
    return (
        customers.customer_segmentation(spark, source).toPandas().set_index("id_client")
    )


@pytest.fixture(scope="module")
def segments(segmentation, usable) -> np.ndarray:
    return segmentation.segment[usable.index].to_numpy(int)


def test_pca_matches_eigendecomposition(spark, source, usable, x):
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(x.T))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(6)]
    )
    explained_pcts = 100 * variances / variances.sum()
    expected = [
        (
            axis + 1,
            name,
            variance,
            pct,
            cumulative_pct,
            variance > 1,
            cumulative_pct - pct < 80,
            loading,
            loading * variance**0.5,
        )
        for axis, (variance, pct, cumulative_pct) in enumerate(
            zip(variances, explained_pcts, explained_pcts.cumsum())
        )
        for name, loading in zip(USAGE_COLUMNS, eigenvectors[:, axis])
    ]
    assert_rows(customers.customer_pca_axes(spark, source), expected)
    assert_rows(
        customers.customer_pca_scores(spark, source),
        zip(usable.index, *(x @ eigenvectors).T),
    )


def assert_good_kmeans(x: np.ndarray, labels: np.ndarray, slack: float) -> None:
    sizes = np.bincount(labels)
    assert list(sizes) == sorted(sizes, reverse=True)
    nearest = brute.pairwise_distances(x, brute.cluster_means(x, labels)).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.995
    assert brute.inertia(x, labels) <= (1 + slack) * brute.inertia(
        x, brute.kmeans(x, len(sizes))
    )


def test_segments_are_converged_and_near_optimal(segmentation, segments, usable, x):
    assert_good_kmeans(x, segments, slack=0.02)
    distances = np.linalg.norm(x - brute.cluster_means(x, segments)[segments], axis=1)
    assert segmentation.distance[usable.index].values == pytest.approx(distances)
    excluded = segmentation.drop(usable.index)
    assert len(excluded) and not excluded.usable.any() and excluded.segment.isna().all()


def test_segment_profiles_match_segmentation(spark, source, segments, usable):
    groups = usable[list(USAGE_COLUMNS)].groupby(segments)
    expected = [
        (segment, len(group), 100 * len(group) / len(usable), *group.median())
        for segment, group in groups
    ]
    assert_rows(customers.segment_portraits(spark, source), expected)


def test_segment_label_agreement_matches_reference(spark, source, segments, usable):
    has_label = usable.segment_reel.notna()
    labels = usable.segment_reel[has_label].to_numpy()
    predicted = segments[has_label]
    contingency = pd.crosstab(labels, predicted)
    ari = brute.adjusted_rand(labels, predicted)
    expected = [
        (
            label,
            segment,
            n,
            contingency.loc[label].sum(),
            contingency[segment].sum(),
            ari,
        )
        for (label, segment), n in contingency.stack().items()
    ]
    assert_rows(customers.segment_label_agreement(spark, source), expected)


def test_stability_metrics_are_consistent_with_centroids(spark, source, segments, x):
    runs = customers.segment_stability(spark, source).collect()
    assert len(runs) == 6
    for run in runs:
        distances = brute.pairwise_distances(x, np.reshape(run.centres, (4, 6)))
        assert run.n_fitted == pytest.approx(
            len(x) * (1 if run.variation == "seed" else 0.8), rel=0.07
        )
        assert run.inertia == pytest.approx(np.sum(distances.min(axis=1) ** 2))
        assert run.inertia <= 1.05 * brute.inertia(x, segments)
        assert run.adjusted_rand == pytest.approx(
            brute.adjusted_rand(distances.argmin(axis=1), segments)
        )


def test_selects_cluster_count_with_best_silhouette(spark, source, x):
    rows = customers.segment_count_selection(spark, source).collect()
    assert [row.k for row in rows] == list(range(2, 9))
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        labels = brute.kmeans(x, row.k)
        assert row.inertia == pytest.approx(brute.inertia(x, labels), rel=0.05)
        if row.k <= 4:
            assert row.silhouette == pytest.approx(
                brute.silhouette(x, labels), abs=0.02
            )


@pytest.mark.parametrize("trouble", ["none", "a third are equal", "a few are remote"])
def test_silhouette_estimates_are_robust_to_duplicates_and_outliers(
    spark, tmp_path, trouble
):
    pdf = read_pandas(data_folder("sf0.01"), "clients_mobile").head(3000)
    if trouble == "a third are equal":
        pdf.loc[::3, list(USAGE_COLUMNS)] = [12.0, 8000.0, 0.4, 0.2, 24.0, 35.0]
    elif trouble == "a few are remote":
        pdf.loc[[5, 6], "nb_transactions_mois"] = [1e6, 3e5]
        pdf.loc[7:12, "age"] = 9999.0
    source = write_tables(tmp_path, clients_mobile=pdf.itertuples(index=False))
    x = build_usage_features(usable_customers(source))
    evaluation = evaluate_cluster_counts(load_usage_points(spark, source), range(2, 9))
    for clustering, estimate in zip(evaluation.clusterings, evaluation.silhouettes):
        exact = brute.silhouette(
            x, brute.pairwise_distances(x, clustering.centres).argmin(axis=1)
        )
        assert estimate == pytest.approx(exact, abs=0.02)


def test_summary_varies_by_seed_and_accounts_for_every_row(spark, source, x):
    sample_specs = [seeding.SampleSpec(1), seeding.SampleSpec(2)]
    first, second = seeding.summarise_points(
        load_usage_points(spark, source), sample_specs, 4
    ).values()
    assert len(np.unique(np.vstack([first.anchors, second.anchors]), axis=0)) > 220
    for _, weights, means, variances in (first, second):
        assert weights.sum() == len(x) and weights @ means == pytest.approx(
            x.sum(axis=0), abs=1e-6
        )
        assert weights @ (variances + np.sum(means**2, axis=1)) == pytest.approx(
            np.sum(x**2)
        )


def test_reports_non_convergence_at_iteration_limit(
    spark, source, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 0)
    monkeypatch.setattr(mixture, "MAX_STEPS", 1)
    customers.customer_gaussian_mixture(spark, source, str(tmp_path))
    assert not read_pandas(tmp_path, "customer_mixture_components").converged.any()
    assert caplog.text.count("has not converged") == 2


def test_household_segmentation_matches_reference(
    spark, source, clean_households, tmp_path
):
    pdf = clean_households
    numeric_features = pd.concat(
        [np.log(pdf.income), np.log(pdf.spending), pdf.persons, pdf.age], axis=1
    )
    x = standardize(
        numeric_features.fillna(numeric_features.median()).join(
            pdf.iloc[:, -3:].eq("Oui").astype(float)
        )
    )
    result = collect_by_id(
        households.household_segmentation(spark, source, str(tmp_path)), pdf
    )
    assert_good_kmeans(x, result.segment.values, slack=0.05)
    assert result.silhouette.values == pytest.approx(
        brute.silhouette(x, result.segment.values), abs=0.02
    )
    scores_by_k = read_pandas(tmp_path, "household_segment_counts").set_index("k")
    assert set(result.k) == {scores_by_k.silhouette.idxmax()} and len(scores_by_k) == 5
    profiles = read_pandas(tmp_path, "household_segment_portraits").sort_values(
        "segment"
    )
    assert (
        profiles.median_income.tolist()
        == pdf.income.groupby(result.segment).median().tolist()
    )


def test_ward_cuts_are_nested_and_merge_closest_clusters(
    spark, source, usable, x, tmp_path
):
    result = customers.customer_ward_hierarchy(spark, source, str(tmp_path)).toPandas()
    cuts = {
        k: group.set_index("id_client").loc[usable.index]
        for k, group in result.groupby("k")
    }
    assert list(cuts) == list(range(2, 9))
    for k, cut in cuts.items():
        labels = cut.segment.values
        merges = [
            np.where(labels == a, b, labels) for a, b in combinations(range(k), 2)
        ]
        best_merge = min(merges, key=lambda merged: brute.inertia(x, merged))
        inertia_increase = brute.inertia(x, best_merge) - brute.inertia(x, labels)
        assert cut.merge_height.values == pytest.approx(np.sqrt(2 * inertia_increase))
        assert k == 2 or brute.adjusted_rand(
            best_merge, cuts[k - 1].segment.values
        ) == pytest.approx(1)
        assert pd.Series(np.bincount(labels)).is_monotonic_decreasing
    assert brute.inertia(x, cuts[8].segment.values) <= 1.3 * brute.inertia(
        x, brute.kmeans(x, 8)
    )
    assert read_pandas(tmp_path, "customer_ward_merges")["size"].max() == len(x)


def test_ward_label_agreement_covers_every_cut(spark, source, segments, usable):
    labels = usable.segment_reel.dropna()
    kmeans_ari = brute.adjusted_rand(
        labels.values, segments[usable.segment_reel.notna()]
    )
    expected = []
    for k, cut in (
        customers.customer_ward_hierarchy(spark, source).toPandas().groupby("k")
    ):
        predicted = cut.set_index("id_client").segment[labels.index]
        ari_scores = brute.adjusted_rand(labels.values, predicted.values), (
            kmeans_ari if k == 4 else None
        )
        cells = pd.crosstab(labels, predicted).stack().items()
        expected += [
            (k, label, segment, n, *ari_scores) for (label, segment), n in cells
        ]
    assert_rows(customers.ward_label_agreement(spark, source), expected)


def mixture_log_density(x: np.ndarray, responsibilities: np.ndarray) -> np.ndarray:
    density = 0.0
    for weights in responsibilities.T:
        deviations = x - np.average(x, axis=0, weights=weights)
        covariance = np.cov(x.T, aweights=weights, ddof=0) + 1e-6 * np.eye(6)
        exponent = (
            np.sum(deviations @ np.linalg.inv(covariance) * deviations, axis=1) / 2
        )
        scale = np.sqrt(np.linalg.det(2 * np.pi * covariance))
        density += weights.mean() * np.exp(-exponent) / scale
    return np.log(density)


def test_gaussian_mixture_converges(spark, source, segments, usable, x, tmp_path):
    result = collect_by_id(
        customers.customer_gaussian_mixture(spark, source, str(tmp_path)), usable
    )
    responsibilities = np.array(result.memberships.tolist())
    mean_log_density = result.log_density.mean()
    assert responsibilities.sum(axis=1) == pytest.approx(1)
    assert list(result.component) == list(responsibilities.argmax(axis=1))
    assert mean_log_density == pytest.approx(
        mixture_log_density(x, responsibilities).mean(), abs=0.001
    )
    assert mean_log_density >= mixture_log_density(x, np.eye(4)[segments]).mean() - 0.01
    components = read_pandas(tmp_path, "customer_mixture_components")
    weights = components.groupby("component").weight.first()
    assert weights.is_monotonic_decreasing
    assert weights.values == pytest.approx(responsibilities.mean(axis=0), abs=0.005)


def test_dbscan_defaults_label_some_points_as_noise(spark, source, usable, x):
    result = collect_by_id(customers.customer_density_clusters(spark, source), usable)
    expected = brute.dbscan(
        usable.index, x, result.radius.iloc[0], result.min_points.iloc[0]
    )
    assert_rows(result[["role", "cluster_id"]].itertuples(), expected)
    assert 0.005 <= (result.role == "noise").mean() <= 0.3


@pytest.mark.parametrize("shape", ["grid", "uniform", "hot point"])
def test_dbscan_noise_fraction_stays_in_range_on_uniform_data(spark, tmp_path, shape):
    points = np.random.default_rng(0).integers(0, 50, (3000, 2))
    if shape == "grid":
        points = np.argwhere(np.ones((60, 50)))
    elif shape == "hot point":
        points[::3] = 25
    rows = [
        (f"C{i:04d}", 5, 100, 0.5, 0.5, *point, None)
        for i, point in enumerate(points.tolist())
    ]
    source = write_tables(tmp_path, clients_mobile=rows)
    usable = usable_customers(source)
    result = collect_by_id(customers.customer_density_clusters(spark, source), usable)
    radius = result.radius.iloc[0]
    min_points = result.min_points.iloc[0]
    assert 0.005 <= (result.role == "noise").mean() <= 0.3 and min_points >= 5
    expected = brute.dbscan(
        usable.index, build_usage_features(usable), radius, min_points
    )
    assert_rows(result[["role", "cluster_id"]].itertuples(), expected)


def test_dbscan_is_exact_across_many_cells(spark, source, usable, x, large):
    result_df = customers.customer_density_clusters(
        spark, source, radius=0.8, min_points=5
    )
    expected = brute.dbscan(usable.index, x, 0.8, 5)
    assert len({cluster for *_, cluster in expected}) > 4
    assert_rows(result_df.drop("radius", "min_points"), expected)


def test_dbscan_links_dense_blobs_exactly_with_sampling_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spatial, "CELL_ROWS", 64)
    monkeypatch.setattr(density, "SCOUT_SHARE", 0.0)
    # The first two blobs connect only through their outermost points; the third is isolated.
    rng = np.random.default_rng(0)
    blobs = [centre + 0.02 * rng.random((300, 6)) for centre in (5.0, 5.068, 5.2)]
    points = np.vstack([*blobs, 4 + 2 * rng.random((200, 6))])
    rows = [(f"C{i:04d}", *point, None) for i, point in enumerate(points)]
    source = write_tables(tmp_path, clients_mobile=rows)
    usable = usable_customers(source)
    x = build_usage_features(usable)
    radius = 1.002 * brute.pairwise_distances(x[:300], x[300:600]).min()
    expected = brute.dbscan(usable.index, x, radius, 5)
    assert {cluster for *_, cluster in expected} == {"C0000", "C0600", None}
    result_df = customers.customer_density_clusters(spark, source, radius, min_points=5)
    assert_rows(result_df.drop("radius", "min_points"), expected)


def test_embedding_preserves_more_neighbours_than_2d_pca(spark):
    source = str(data_folder("sf0.01"))
    usable = usable_customers(source)
    result_df = customers.customer_neighbour_map(spark, source)
    x = build_usage_features(usable)
    embedding = collect_by_id(result_df, usable)[["map_x", "map_y"]].to_numpy()

    def find_neighbours(points: np.ndarray) -> np.ndarray:
        return brute.pairwise_distances(points[:300], points).argsort(axis=1)[:, 1:31]

    def neighbour_recall(points: np.ndarray) -> float:
        return np.mean(
            [
                np.isin(a, b).mean()
                for a, b in zip(find_neighbours(x), find_neighbours(points))
            ]
        )

    assert neighbour_recall(embedding) > 1.5 * neighbour_recall(
        x @ np.linalg.eigh(np.cov(x.T))[1][:, -2:]
    )
    assert len(np.unique(embedding, axis=0)) > 0.99 * len(x)
    embedded_df = result_df.dropna(subset=["map_x", "map_y"])
    assert embedded_df.count() == len(read_pandas(source, "clients_mobile"))


def test_forest_accuracy_is_comparable_to_nearest_centroid(spark, source, usable, x):
    result = collect_by_id(customers.segment_label_forest(spark, source), usable)
    is_train, is_test = (result.subset.values == name for name in ("train", "test"))
    labels = result.segment_reel.to_numpy()
    centroids = brute.cluster_means(x[is_train], labels[is_train])
    baseline = np.unique(labels[is_train])[
        brute.pairwise_distances(x[is_test], centroids).argmin(axis=1)
    ]
    accuracy = np.mean(result.predicted.values[is_test] == labels[is_test])
    assert accuracy >= np.mean(baseline == labels[is_test]) - 0.05
    assert result.confidence.between(0.2, 1).all()


def test_forest_detects_rare_class_in_imbalanced_data(spark, tmp_path):
    points = 1 + np.random.default_rng(0).random((24_000, 6))
    labels = np.where(points[:, 0] > 1.5, "heavy", "light").astype(object)
    points[:16] += 2
    labels[:16] = "rare"
    rows = [(f"C{i:05d}", *point, labels[i]) for i, point in enumerate(points.tolist())]
    result_df = customers.segment_label_forest(
        spark, write_tables(tmp_path, clients_mobile=rows)
    )
    rare = result_df.where("segment_reel = 'rare' OR predicted = 'rare'").toPandas()
    assert (
        len(rare) == 16
        and set(rare.predicted) == {"rare"}
        and rare.confidence.min() > 0.8
    )


def test_segment_count_is_capped_by_distinct_points(spark, tmp_path):
    ages = {"C1": 30.0, "C2": 20.0, "C3": 20.0, "C4": 30.0, "C5": 60.0}
    rows = [
        (customer_id, 5.0, 100.0, 0.5, 0.5, 12.0, age, None)
        for customer_id, age in ages.items()
    ]
    source = write_tables(tmp_path, clients_mobile=rows)
    expected = list(zip(ages, [0, 1, 1, 0, 2]))
    assert_rows(
        customers.customer_segmentation(spark, source).select("id_client", "segment"),
        expected,
    )
    finest_cut_df = customers.customer_ward_hierarchy(spark, source).where("k > 2")
    assert_rows(finest_cut_df.select("id_client", "segment"), expected)
    assert [
        row.k for row in customers.segment_count_selection(spark, source).collect()
    ] == [2]
