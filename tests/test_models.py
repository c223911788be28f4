from itertools import product

import numpy as np
import pytest

from coverlake.operators.credibility import credibility_weighted_mean
from coverlake.operators.forest import ForestSettings, fit_forest
from coverlake.operators.kmeans import KMeansSettings, fit_kmeans
from coverlake.operators.linear import fit_linear
from coverlake.operators.scaling import Scaler
from tests.brute_force import (
    fit_least_squares,
    best_kmeans_inertia,
    r2,
    inertia,
    z_scores,
)
from tests.support import row_multiset, make_df


def matrix_to_df(matrix, columns):
    return make_df(
        ", ".join(f"{name} DOUBLE" for name in columns),
        np.asarray(matrix, dtype=float).tolist(),
    )


def test_constant_column_scales_to_zero():
    df = matrix_to_df([[0.1, n] for n in range(21)], "ab").repartition(4)
    scaled = np.array(df.withColumns(Scaler.fit(df, ["a", "b"]).z_scores()).collect())
    assert not scaled[:, 0].any()
    assert (scaled[:, 1].mean(), scaled[:, 1].std()) == pytest.approx((0, 1))


@pytest.mark.parametrize("size", [1, 3, 200])
def test_fit_linear_returns_min_norm_solution_for_rank_deficient_features(size):
    a, b, noise = np.random.default_rng(size).normal(size=(3, size))
    x = np.column_stack([a + 1e6, b, 2 * b, np.full(size, 0.1)])
    y = 3 * a - b + noise
    model = fit_linear(
        matrix_to_df(np.column_stack([x, y]), "abcdy"), list("abcd"), "y"
    )
    slopes, intercept, _ = fit_least_squares(x, y)
    assert list(model.coefficients().values()) == pytest.approx(
        [*slopes, intercept], abs=1e-7
    )


def test_sample_weights_are_equivalent_to_repeated_rows():
    weighted_model = fit_linear(
        matrix_to_df([[0, 0, 1], [1, 3, 3], [2, 1, 1]], "xyw"), ["x"], "y", weight="w"
    )
    repeated_rows_model = fit_linear(
        matrix_to_df([[0, 0], *[[1, 3]] * 3, [2, 1]], "xy"), ["x"], "y"
    )
    assert weighted_model.coefficients() == pytest.approx(
        repeated_rows_model.coefficients()
    )


def test_forest_fits_nonlinear_target_regardless_of_row_order_and_partitioning():
    x = np.random.default_rng(0).uniform(-2, 2, (1200, 2)).round(2)
    data = np.column_stack([x, np.ones(len(x)), x[:, 0] ** 2])
    train_df = matrix_to_df(data[:900], "abcy")
    test_df = matrix_to_df(data[900:], "abcy")
    settings = ForestSettings(trees=30)
    forest = fit_forest(train_df, list("abc"), "y", settings)
    predictions = np.array(forest.predict(test_df, "p").select("y", "p").collect())
    assert sum(subforest.getNumTrees for subforest in forest.groves) == 30
    assert r2(*predictions.T) > 0.97
    importances = forest.importances()
    assert (
        importances["a"] > 0.95
        and importances["c"] == 0
        and sum(importances.values()) == pytest.approx(1)
    )

    retrained_forest = fit_forest(
        matrix_to_df(data[899::-1], "abcy").repartition(3), list("abc"), "y", settings
    )
    assert row_multiset(retrained_forest.predict(test_df, "p")) == row_multiset(
        forest.predict(test_df, "p")
    )


def test_forest_is_deterministic_across_partition_counts(spark):
    def fit_and_predict(num_partitions):
        df = spark.range(0, 45_000, numPartitions=num_partitions).selectExpr(
            "id % 1009 / 7 AS a", "id % 53 / 3 AS b"
        )
        df = df.selectExpr("*", "sin(a / 20) + b / 10 AS y")
        forest = fit_forest(df, ["a", "b"], "y", ForestSettings(trees=4))
        return row_multiset(forest.predict(df.filter("b < 1"), "p"))

    assert fit_and_predict(2) == fit_and_predict(7)


@pytest.mark.parametrize(
    "data", [[[1, 10.1]], [[n, 10.1] for n in range(40)], [[1, 10.1], [1, 10.1]]]
)
def test_forest_predicts_constant_target_exactly(data):
    df = matrix_to_df(data, "xy")
    forest = fit_forest(df, ["x"], "y", ForestSettings(trees=30))
    assert set(row_multiset(forest.predict(df, "p"), "p")) == {10.1}
    assert forest.importances() == {"x": 0.0}


def test_forest_is_not_biased_toward_zero_on_tiny_dataset():
    df = matrix_to_df([[1, 100], [1, 102]], "xy")
    (prediction,) = row_multiset(fit_forest(df, ["x"], "y").predict(df, "p"), "p")
    assert prediction == pytest.approx(101, abs=0.3)


def test_fit_returns_no_model_for_empty_input():
    empty_df = matrix_to_df([], "xy")
    assert fit_linear(empty_df, ["x"], "y") is None
    assert fit_forest(empty_df, ["x"], "y") is None
    assert fit_kmeans(empty_df, ["x"], [2]) == {}


def test_kmeans_matches_brute_force_optimum_on_small_input():
    points = np.random.default_rng(2).normal(size=(8, 2))
    models_by_k = fit_kmeans(matrix_to_df(points, "ab"), ["a", "b"], [2, 3])
    for k in (2, 3):
        min_inertia = min(
            inertia(z_scores(points), np.array(labels))
            for labels in product(range(k), repeat=8)
        )
        assert models_by_k[k].inertia == pytest.approx(min_inertia)


def test_kmeans_caps_k_at_distinct_point_count():
    models_by_k = fit_kmeans(
        matrix_to_df([[0.1, 5]] * 6 + [[0.3, 5]] * 2, "ab"), ["a", "b"], [4]
    )
    assert (
        list(models_by_k) == [2]
        and models_by_k[2].points == 8
        and models_by_k[2].inertia == pytest.approx(0)
    )


def test_kmeans_uses_all_points_when_initialized_from_sample(many_tasks):
    rng = np.random.default_rng(3)
    true_labels = np.repeat([0, 1, 2], 200)
    points = np.array([[0, 0], [9, 0], [0, 9]])[true_labels] + rng.normal(size=(600, 2))
    # A third of all rows are duplicates of a single point.
    points = np.vstack([points, [[9.0, 9.0]] * 300])
    true_labels = np.append(true_labels, [3] * 300)
    df = matrix_to_df(np.column_stack([points, true_labels]), ["a", "b", "planted"])
    model = fit_kmeans(df, ["a", "b"], [4], KMeansSettings(starts=2))[4]
    assert sorted(
        row_multiset(model.assign(df, "found"), "planted", "found").values()
    ) == [200, 200, 200, 300]
    assert model.inertia == pytest.approx(inertia(z_scores(points), true_labels))


@pytest.mark.parametrize(
    ("seed", "extreme"), [(1, 12), (2, 12), (3, 12), (4, 5), (5, 2)]
)
def test_kmeans_finds_small_outlier_cluster(seed, extreme):
    rng = np.random.default_rng(seed)
    feature_columns = list("abcdefghij")
    points = 15 + 4 * rng.normal(size=(7400, 1)) + rng.normal(size=(7400, 10))
    points[:extreme] = rng.uniform(90, 100, (extreme, 10))
    df = matrix_to_df(points, feature_columns)
    model = fit_kmeans(df, feature_columns, [4], KMeansSettings(tolerance=1e-4))[4]
    assignments = np.array(model.assign(df, "cluster").collect())
    scaled = z_scores(assignments[:, :-1])
    labels = assignments[:, -1]
    assert inertia(scaled, labels) <= 1.05 * best_kmeans_inertia(scaled, 4)
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.mean(
            ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        # Within-group variance is 6.5 and between-group variance is 35 / 6, so the credibility factor for n = 3 is 35 / 48.
        ([[3, 5, 7], [6, 12, 9], []], [133 / 24, 203 / 24, 7]),
        ([[1, 9], [2, 9]], [5.25, 5.25]),
        ([[1, 1], [4, 4], []], [1, 4, 2.5]),
        ([[1], [4]], [2.5, 2.5]),
        ([[]], [0]),
    ],
)
def test_credibility_weighting_depends_on_between_group_variance(values, expected):
    stats_df = matrix_to_df(
        [[len(group), sum(group), sum(np.square(group))] for group in values], "nsq"
    )
    assert [
        mean
        for (mean,) in stats_df.select(
            credibility_weighted_mean(stats_df, *"nsq")
        ).collect()
    ] == pytest.approx(expected)
