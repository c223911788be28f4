from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.operators.forest import ForestSettings
from coverlake.plans.study import fairness, features, queries, sql, study, tiers
from coverlake.plans.study.experiment import Experiment, ModelSettings
from coverlake.schemas import Table
from coverlake.schemas.inputs import (
    PLACES_TRACT,
    PREDICTORS,
    PROTECTED_ATTRIBUTES,
    SVI_TRACT,
    TARGETS,
)
from coverlake.sources.inputs import InputTables
from coverlake.sources.store import TableStore
from tests import brute_force
from tests.examples import make_measurement, make_clustered_feeds
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_df,
    query,
    make_table_df,
)

X = list(PREDICTORS)


@pytest.fixture(scope="module")
def usable(rough_folder):
    return query(rough_folder, sql.USABLE_ROWS).to_pandas()


@pytest.fixture(scope="module")
def all_features(rough_folder):
    return query(rough_folder, sql.TRACT_FEATURES).to_pandas()


@pytest.fixture(scope="module")
def linear(usable):
    train = usable[usable.split == "train"]
    return brute_force.fit_least_squares(train[X].to_numpy(), train.diabetes.to_numpy())


@pytest.fixture(scope="module")
def report(spark, rough_folder, tmp_path_factory):
    """Run the full study once and return a function that loads a report, or the exported ``tiers``, by name."""
    output_dir = tmp_path_factory.mktemp("study")
    tiers_df = study.run_study(
        InputTables.in_folder(spark, rough_folder), str(output_dir)
    )
    return lambda name: (
        tiers_df
        if name == "tiers"
        else TableStore(spark, f"{output_dir}/reports").read(Table(name))
    )


@pytest.fixture(scope="module")
def study_counties(all_features, report):
    tracts_with_county = all_features[
        (all_features.county_fips != "") & (all_features.county_name != "")
    ]
    means = (
        tracts_with_county.groupby(tiers.STUDY_COUNTY_KEY)[[*X, *TARGETS]]
        .mean()
        .dropna(subset=X)
    )
    exported_tiers = (
        report("tiers").toPandas().set_index(tiers.STUDY_COUNTY_KEY).sort_index()
    )
    assert exported_tiers.index.equals(means.index)
    return means.assign(risk_tier=exported_tiers.risk_tier)


def assert_valid_tiers(areas, min_nearest_fraction=1.0):
    points = brute_force.z_scores(areas[X].to_numpy())
    labels = areas.risk_tier.to_numpy()
    in_nearest_cluster = (
        brute_force.assign_clusters(points, brute_force.cluster_means(points, labels))
        + 1
        == labels
    )
    assert (
        set(labels) == {1, 2, 3, 4}
        and in_nearest_cluster.mean() >= min_nearest_fraction
    )
    assert brute_force.inertia(
        points, labels
    ) <= 1.05 * brute_force.best_kmeans_inertia(points, 4)
    assert areas.groupby("risk_tier").diabetes.mean().is_monotonic_increasing


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (queries.pivot_measures, sql.PIVOT_MEASURES),
        (queries.tract_features, sql.TRACT_FEATURES),
        (queries.holdout_split, sql.HOLDOUT_SPLIT),
        (queries.dataset_counts, sql.DATASET_COUNTS),
        (queries.describe_target, sql.DESCRIBE_TARGET),
        (queries.target_histogram, sql.TARGET_HISTOGRAM),
        (queries.predictor_correlations, sql.PREDICTOR_CORRELATIONS),
        (queries.county_means, sql.COUNTY_MEANS),
        (queries.standardize_predictors, sql.STANDARDIZE_PREDICTORS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_data_preparation_matches_sql(spark, rough_folder, run, expected):
    assert assert_matches_sql(run(spark, rough_folder), rough_folder, expected)


def test_pivot_selects_min_value_of_earliest_year_including_boundary_values():
    max_value = "999999999.99999"
    places = [
        make_measurement("t1", None, measure_year=2021),
        make_measurement("t1", 1, measure_year=None),
        make_measurement("t1", 2, measure_year=-999),
        make_measurement("t1", 9.7, measure_year=2022),
        make_measurement("t1", 9.5, measure_year=2022, measure_id="Diabetes"),
        make_measurement("t1", 3, measure_year=2023),
        make_measurement("low", f"-{max_value}", measure_year=-32768),
        make_measurement("high", max_value, measure_year=None),
        make_measurement("other measure", 5, measure_id="DIABETES "),
        make_measurement("suppressed", -999),
    ]
    pivoted = dict(
        features.pivot_measures(
            make_table_df(PLACES_TRACT, places), ["diabetes"]
        ).collect()
    )
    assert pivoted == {
        "t1": 9.5,
        "low": -float(max_value),
        "high": float(max_value),
        "other measure": None,
    }


def test_coefficients_match_numpy(spark, rough_folder, linear):
    slopes, intercept, _ = linear
    actual = queries.linear_coefficients(spark, rough_folder).collect()
    assert dict(actual) == pytest.approx(
        {**dict(zip(X, slopes)), "intercept": intercept}
    )
    assert actual == sorted(actual, key=lambda row: row.coefficient)


def test_cross_validation_matches_numpy(spark, rough_folder, usable, many_tasks):
    x = usable[X].to_numpy()
    y = usable.diabetes.to_numpy()
    folds = np.array_split(np.arange(len(y)), 5)
    models = [
        brute_force.fit_least_squares(np.delete(x, fold, axis=0), np.delete(y, fold))[2]
        for fold in folds
    ]
    scores = [
        brute_force.r2(y[fold], predict(x[fold]))
        for fold, predict in zip(folds, models)
    ]
    expected = [
        (n + 1, len(folds[n]), scores[n], np.mean(scores), np.std(scores))
        for n in range(5)
    ]
    assert np.array(
        queries.cross_validate(spark, rough_folder).collect()
    ) == pytest.approx(np.array(expected))


def test_insufficient_rows_produce_no_folds_or_models():
    rows = [(f"t{n}", float(n), float(n)) for n in range(4)]
    schema = "tract_fips STRING, x DOUBLE, diabetes DOUBLE"
    assert Experiment(make_df(schema, rows), ["x"]).cross_validation().isEmpty()
    experiment = Experiment(make_df(schema, rows[:1]), ["x"])
    assert experiment.metrics().first() == (0, 1, None, None, None, None)
    assert (
        experiment.coefficients().isEmpty()
        and experiment.residuals().isEmpty()
        and experiment.importances().isEmpty()
    )


def test_model_training_is_deterministic_across_runs(
    spark, rough_folder, usable, linear, report
):
    train = usable[usable.split == "train"]
    test = usable[usable.split == "test"]
    residuals = queries.forest_residuals(spark, rough_folder)
    assert row_multiset(residuals) == row_multiset(report("forest_residuals"))
    residuals = residuals.toPandas()
    assert sorted(residuals.tract_fips) == sorted(test.tract_fips)
    assert residuals.predicted.between(train.diabetes.min(), train.diabetes.max()).all()

    metrics = queries.regression_metrics(spark, rough_folder).first()
    linear_predictions = linear[2](test[X].to_numpy())
    linear_scores = (
        brute_force.r2(test.diabetes, linear_predictions),
        (test.diabetes - linear_predictions).abs().mean(),
    )
    forest_scores = (
        brute_force.r2(residuals.actual, residuals.predicted),
        residuals.residual.abs().mean(),
    )
    assert tuple(metrics) == pytest.approx(
        (len(train), len(test), *linear_scores, *forest_scores)
    )
    assert metrics.forest_r2 > metrics.linear_r2 - 0.1

    scored = queries.score_tracts(spark, rough_folder).toPandas()
    assert scored.actual.notna().sum() == len(usable) < len(scored)
    holdout = scored[scored.tract_fips.isin(test.tract_fips)]
    assert sorted(holdout.forest_predicted) == sorted(residuals.predicted)
    assert sorted(holdout.linear_predicted) == pytest.approx(sorted(linear_predictions))


def test_protected_attributes_and_holdout_labels_do_not_leak_into_training():
    feeds = make_clustered_feeds()
    settings = ModelSettings(forest=ForestSettings(trees=10))
    svi_df = make_table_df(SVI_TRACT, feeds["svi_tract"])
    places_df = make_table_df(PLACES_TRACT, feeds["places_tract"])
    baseline = Experiment(
        features.build_tract_features(svi_df, places_df), settings=settings
    )
    leakage_columns = {name: F.col("diabetes") for name in PROTECTED_ATTRIBUTES}
    leakage_columns["diabetes"] = F.when(baseline.is_test, 99.0).otherwise(
        F.col("diabetes")
    )
    perturbed = Experiment(
        baseline.features.withColumns(leakage_columns), settings=settings
    )
    assert row_multiset(
        perturbed.residuals(), "tract_fips", "predicted"
    ) == row_multiset(baseline.residuals(), "tract_fips", "predicted")
    assert perturbed.linear.coefficients() == pytest.approx(
        baseline.linear.coefficients()
    )


def test_importances_of_allowed_predictors_are_normalized_and_ranked(
    spark, rough_folder, report
):
    actual = queries.feature_importances(spark, rough_folder)
    assert row_multiset(actual) == row_multiset(report("feature_importances"))
    actual = actual.toPandas()
    assert sorted(actual.predictor) == sorted(
        X
    ) and actual.importance.sum() == pytest.approx(1)
    assert (
        actual.importance.is_monotonic_decreasing
        and list(actual.is_top_driver) == [True] * 5 + [False] * 5
    )


def test_importances_approximately_match_fully_grown_trees(usable, report):
    train = usable[usable.split == "train"]
    expected = brute_force.forest_importances(
        train[X].to_numpy(), train.diabetes.to_numpy()
    )
    actual = dict(
        report("feature_importances").select("predictor", "importance").collect()
    )
    assert [actual[name] for name in X] == pytest.approx(expected, abs=0.1)


def test_each_forest_uses_its_complete_cases_and_approaches_least_squares_r2(
    all_features, report
):
    cases = [(row, X, row.target) for row in report("multi_target_scores").collect()]
    for row in report("fairness_ablation").collect():
        cases.append((row, list(study.FEATURE_SETS[row.feature_set]), "diabetes"))
    assert sorted(len(columns) for _, columns, _ in cases) == [8, *[10] * 8, 12, 14]
    for row, columns, target in cases:
        complete_cases = all_features.dropna(subset=[*columns, target])
        x = complete_cases[columns].to_numpy()
        y = complete_cases[target].to_numpy()
        assert row.tracts == len(complete_cases) and row.test_rows == pytest.approx(
            len(complete_cases) / 4, rel=0.1
        )
        assert (
            row.r2 > brute_force.r2(y, brute_force.fit_least_squares(x, y)[2](x)) - 0.2
        )


def test_fairness_group_counts_and_means_match_test_split(spark, rough_folder, usable):
    actual = queries.residual_fairness(spark, rough_folder).toPandas()
    test = usable[usable.split == "test"]
    for factor in PROTECTED_ATTRIBUTES:
        z = (test[factor] - test[factor].mean()) / test[factor].std(ddof=0)
        groups = {
            "low": test[z < -0.5],
            "typical": test[z.abs() <= 0.5],
            "high": test[z > 0.5],
        }
        expected = {
            name: (len(rows), pytest.approx(rows.diabetes.mean()))
            for name, rows in groups.items()
        }
        factor_rows = actual[actual.factor == factor]
        assert {
            row.share: (row.test_rows, row.mean_actual)
            for row in factor_rows.itertuples()
        } == expected


def test_group_residuals_reveal_bias_from_omitted_protected_attribute():
    x, minority, noise = np.random.default_rng(0).uniform(0, 10, (3, 600))
    tracts = [
        (
            f"t{n}",
            *map(float, (x[n], x[n] + minority[n], minority[n], noise[n])),
            1.0,
            None,
        )
        for n in range(600)
    ]
    numeric_schema = ", ".join(
        f"{name} DOUBLE" for name in ("x", "diabetes", *PROTECTED_ATTRIBUTES)
    )
    features_df = make_df(f"tract_fips STRING, {numeric_schema}", tracts)
    experiment = Experiment(
        features_df, ["x"], settings=ModelSettings(forest=ForestSettings(trees=25))
    )
    bias = {
        row[:2]: row.mean_residual
        for row in fairness.summarize_residuals_by_group(experiment).collect()
    }
    assert (
        bias["ep_minrty", "low"] < -2
        and bias["ep_minrty", "high"] > 2
        and abs(bias["ep_limeng", "high"]) < 1
    )
    assert [key for key in bias if key[0] in ("ep_disabl", "ep_sngpnt")] == [
        ("ep_disabl", "typical")
    ]


def test_study_writes_descriptive_reports(rough_folder, report):
    assert_matches_sql(report("dataset_counts"), rough_folder, sql.DATASET_COUNTS)
    assert_matches_sql(report("describe_target"), rough_folder, sql.DESCRIBE_TARGET)
    assert_matches_sql(report("target_histogram"), rough_folder, sql.TARGET_HISTOGRAM)
    expected_counts = {
        "regression_metrics": 1,
        "cross_validate": 5,
        "linear_coefficients": 11,
    }
    assert {name: report(name).count() for name in expected_counts} == expected_counts


def test_published_tiers_are_near_optimal_with_exact_means(spark, rough_folder, usable):
    published = (
        queries.county_risk_tiers(spark, rough_folder)
        .toPandas()
        .set_index("county_fips")
        .sort_index()
    )
    by_county = usable.groupby("county_fips")
    assert list(published.index) == list(by_county.size().index)
    assert_valid_tiers(
        by_county[[*X, "diabetes"]].mean().assign(risk_tier=published.risk_tier)
    )
    for fips, rows in by_county:
        for target in TARGETS:
            values = [Fraction(str(value)) for value in rows[target].dropna()]
            assert published.at[fips, target] == (
                round(sum(values) / len(values), 2) if values else None
            )

    expected_summary = [
        (
            tier,
            len(rates),
            (sum(rates) / len(rates)).quantize(Decimal("0.01"), "ROUND_HALF_UP"),
        )
        for tier, rates in published.groupby("risk_tier").diabetes
    ]
    assert queries.tier_summary(spark, rough_folder).collect() == expected_summary


def test_tier_reports_match_exported_tiers(spark, rough_folder, study_counties, report):
    assert_valid_tiers(study_counties)
    by_tier = study_counties.groupby("risk_tier")
    means = (
        by_tier[["diabetes", "obesity", "bphigh", "ep_pov150", "ep_uninsur"]]
        .mean()
        .round(2)
    )
    profile_df = queries.tier_profile(spark, rough_folder)
    assert row_multiset(profile_df) == row_multiset(report("tier_profile"))
    assert np.array(profile_df.collect()) == pytest.approx(
        np.column_stack([means.index, by_tier.size(), means])
    )

    highest_tier = (
        queries.highest_tier_counties(spark, rough_folder)
        .toPandas()
        .sort_values("list_position")
    )
    assert set(zip(highest_tier.county_fips, highest_tier.county_name)) == set(
        by_tier.get_group(4).index
    )
    assert list(highest_tier.list_position) == list(
        range(1, report("highest_tier_counties").count() + 1)
    )
    assert highest_tier.diabetes.fillna(-1).is_monotonic_decreasing


def test_county_tier_positions_include_tier_min_and_max(
    spark, rough_folder, study_counties, report
):
    for positions_df in (
        queries.county_tier_positions(spark, rough_folder),
        report("county_tier_positions"),
    ):
        actual = positions_df.toPandas().set_index(tiers.STUDY_COUNTY_KEY)
        diabetes_by_tier = study_counties.groupby("risk_tier").diabetes
        expected = study_counties[["risk_tier", "ep_pov150", "diabetes"]]
        expected = expected.assign(
            low=diabetes_by_tier.transform("min"),
            high=diabetes_by_tier.transform("max"),
        )
        assert actual.sort_index().to_numpy() == pytest.approx(
            expected.sort_index().to_numpy(), nan_ok=True
        )


def test_prevention_markets_rank_conditions_by_excess_cases(spark, rough_folder):
    actual = queries.prevention_markets(spark, rough_folder).toPandas()
    inputs = InputTables.in_folder(spark, rough_folder)
    tracts = features.build_tract_features(
        inputs[SVI_TRACT], inputs[PLACES_TRACT], "left"
    ).toPandas()
    tracts = tracts.dropna(subset=["tract_fips", "county_fips", *X]).query(
        "total_pop > 0"
    )
    assert set(actual.target) == set(TARGETS)
    for target, rows in actual.sort_values("county_fips").groupby("target"):
        sums = tracts.assign(
            cases=tracts[target] * tracts.total_pop,
            known=tracts[target].notna() * tracts.total_pop,
        )
        sums = (
            sums.assign(n=1)
            .groupby("county_fips")[["n", "total_pop", "cases", "known"]]
            .sum()
        )
        assert (
            rows[["tracts", "population"]].to_numpy().tolist()
            == sums[["n", "total_pop"]].to_numpy().tolist()
        )
        assert list(rows.measured_pct) == pytest.approx(
            list(sums.cases / sums.known), nan_ok=True
        )
        mean_pct = np.average(rows.predicted_pct, weights=rows.population)
        assert list(rows.excess_cases) == pytest.approx(
            list(rows.population * (rows.predicted_pct - mean_pct) / 100)
        )
        errors = [
            (abs(rows.measured_pct - pred) * rows.population).sum()
            for pred in (rows.predicted_pct, mean_pct)
        ]
        assert errors[0] < errors[1]
    for _, rows in actual.sort_values("priority").groupby("county_fips"):
        assert (
            list(rows.priority) == list(range(1, 8))
            and rows.excess_cases.is_monotonic_decreasing
        )


def test_elbow_scan_inertia_is_near_optimal_for_every_k(
    spark, rough_folder, study_counties
):
    points = brute_force.z_scores(study_counties[X].to_numpy())
    scan_rows = queries.elbow_scan(spark, rough_folder).collect()
    assert [row[:2] for row in scan_rows] == [(k, len(points)) for k in range(2, 9)]
    for row in scan_rows:
        assert row.inertia == pytest.approx(
            brute_force.best_kmeans_inertia(points, row.k), rel=0.05
        )


def test_tract_tiers_are_near_optimal(spark, rough_folder, usable):
    actual = queries.cluster_tracts(spark, rough_folder).toPandas()
    points = brute_force.z_scores(usable[X].to_numpy())
    assert sorted(actual.tract_fips) == sorted(usable.tract_fips)
    assert actual.squared_distance.sum() == pytest.approx(
        brute_force.best_kmeans_inertia(points, 4), rel=0.01
    )
    assert actual.groupby("risk_tier").diabetes.mean().is_monotonic_increasing


def test_clustering_recovers_synthetic_tiers_regardless_of_protected_and_constant_columns():
    feeds = make_clustered_feeds()
    svi = [
        {**row, "ep_crowd": 0.1, **dict.fromkeys(PROTECTED_ATTRIBUTES)}
        for n, row in enumerate(feeds["svi_tract"])
        if n % 5
    ]
    features_df = features.build_tract_features(
        make_table_df(SVI_TRACT, svi),
        make_table_df(PLACES_TRACT, feeds["places_tract"]),
    )
    tiers_df = tiers.CountyPoints.for_publishing(features_df.drop("ep_noint")).tiered()
    assert dict(tiers_df.select("county_fips", "risk_tier").collect()) == {
        f"36{n:03d}": n % 4 + 1 for n in range(12)
    }


def test_tiers_are_ordered_by_diabetes_then_key_with_nulls_last():
    areas = [
        ("b", 0.0, 11.0),
        ("c", 10.0, 8.0),
        ("a", 20.0, None),
        ("a2", 30.0, 11.0),
        ("z", 31.0, None),
    ]
    actual = tiers.assign_tiers(
        make_df("key STRING, x DOUBLE, diabetes DOUBLE", areas), ["x"], ["key"]
    ).collect()
    assert {row.key: row.risk_tier for row in actual} == {
        "c": 1,
        "a2": 2,
        "z": 2,
        "b": 3,
        "a": 4,
    }
    assert sum(row.squared_distance for row in actual) == pytest.approx(
        0.5 / np.var([0, 10, 20, 30, 31])
    )
