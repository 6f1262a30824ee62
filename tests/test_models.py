"""Tests comparing models with NumPy references and checking accuracy on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, sqrt

from epimart.datasets import CASES, INDICATORS, VACCINATIONS
from epimart.models import imputation, mortality, peer_groups, principal_components
from epimart.models.forecast import forecast_next_week
from epimart.operators.kmeans import ConvergenceError, kmeans
from epimart.queries import models
from epimart.queries.statements import load_sql
from epimart.sources.tables import read_dataset
from tests.builders import make_dataset_df
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_country_maxima(data_dir, dataset, columns):
    path = f"{data_dir}/{dataset.name}.parquet"
    columns = list(columns)
    pdf = pd.read_parquet(path, columns=[dataset.name_column, *columns])
    countries = pdf.groupby(pdf[dataset.name_column].str.upper())[columns].max()
    return countries.drop("", errors="ignore")


def make_indicators_df(spark, columns, points):
    rows = [
        dict(zip(columns, p, strict=True), location=f"C{i}")
        for i, p in enumerate(points)
    ]
    return make_dataset_df(spark, INDICATORS, rows)


def least_squares(features, target):
    design_matrix = np.column_stack([np.ones(len(target)), features])
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    return coefficients, target - design_matrix @ coefficients


def test_regression_matches_numpy(spark, data_dir):
    countries = compute_country_maxima(
        data_dir, INDICATORS, [mortality.TARGET, *mortality.INDICATOR_FEATURES]
    )
    coverage = compute_country_maxima(
        data_dir, VACCINATIONS, mortality.VACCINATION_FEATURES
    )
    countries = countries.join(coverage).dropna()
    target = countries.pop(mortality.TARGET)
    coefficients, residuals = least_squares(countries, target)

    fit = models.mortality_regression(spark, data_dir).toPandas()
    assert list(fit.term) == ["intercept", *countries.columns]
    assert list(fit.coefficient) == pytest.approx(coefficients, rel=1e-8)
    assert set(fit.n_countries) == {len(countries)}
    assert fit.r_squared[0] == pytest.approx(1 - residuals.var() / target.var())


@pytest.mark.parametrize(
    "flaw", ["too few", "constant", "collinear", "constant target"]
)
def test_regression_returns_null_for_undefined_statistics(spark, flaw):
    points = np.random.default_rng(1).random((4 if flaw == "too few" else 12, 5))
    if flaw == "constant":
        points[:, 2] = 0.1
    elif flaw == "collinear":
        points[:, 2] = 3 * points[:, 1] - points[:, 3] + 7
    elif flaw == "constant target":
        points[:, 0] = 0.1
    columns = [mortality.TARGET, *mortality.INDICATOR_FEATURES]
    indicators = make_indicators_df(spark, columns, points[:, :4])
    vaccination_rows = [
        {"country": f"c{i}", "people_vaccinated_per_hundred": p[4]}
        for i, p in enumerate(points)
    ]
    fit = mortality.fit_mortality(
        indicators, make_dataset_df(spark, VACCINATIONS, vaccination_rows)
    ).collect()
    assert {(row.n_countries, row.r_squared) for row in fit} == {(len(points), None)}
    expected = (
        pytest.approx([0.1, 0, 0, 0, 0]) if flaw == "constant target" else [None] * 5
    )
    assert [row.coefficient for row in fit] == expected


def test_pca_matches_numpy_svd(spark, data_dir):
    countries = compute_country_maxima(
        data_dir, INDICATORS, principal_components.FEATURES
    ).dropna()
    _, singular_values, components = np.linalg.svd(
        (countries - countries.mean()) / countries.std(ddof=0)
    )
    actual = models.indicator_components(spark, data_dir).collect()
    assert len(actual) == 18
    for row in actual:
        loadings = components[row.component - 1]
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        assert row.loading == pytest.approx(
            loadings[countries.columns.get_loc(row.feature)]
        )
        variance = singular_values[row.component - 1] ** 2 / len(countries)
        assert row.variance_share == pytest.approx(variance / 6)


def test_pca_is_empty_for_three_countries_or_constant_feature(spark):
    points = np.random.default_rng(2).random((9, 6))
    for degenerate_points in (
        points[:3],
        np.column_stack([points[:, :5], np.full(9, 0.1)]),
    ):
        indicators = make_indicators_df(
            spark, principal_components.FEATURES, degenerate_points
        )
        assert principal_components.principal_components(indicators).collect() == []


def best_split_cost(points):
    rng, costs = np.random.default_rng(5), []
    for _ in range(60):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clusters(clusters, countries):
    clusters = clusters.toPandas().set_index("country")
    assert sorted(clusters.index) == sorted(countries.index)
    labels, distances = clusters.loc[countries.index].to_numpy().T
    points = ((countries - countries.mean()) / countries.std(ddof=0)).to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), labels.astype(int)]
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels) >= 0.98
    assert (distances**2).sum() <= 1.05 * best_split_cost(points)


def test_peer_groups_have_near_optimal_kmeans_cost(spark, data_dir):
    countries = compute_country_maxima(
        data_dir, INDICATORS, peer_groups.FEATURES
    ).dropna()
    assert_good_clusters(models.country_clusters(spark, data_dir), countries)


def test_peer_groups_handle_heavy_tails_and_are_independent_of_partitioning(
    spark, configure
):
    points = np.random.default_rng(3).lognormal(sigma=1.5, size=(1500, 5))
    indicators = make_indicators_df(spark, peer_groups.FEATURES, points)
    clusters = peer_groups.assign_peer_groups(indicators)
    assert_good_clusters(
        clusters, pd.DataFrame(points, [f"C{i}" for i in range(len(points))])
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_clusters = peer_groups.assign_peer_groups(indicators.repartition(3))
    assert_same_rows(repartitioned_clusters.collect(), clusters.collect())


def test_kmeans_raises_when_not_converged(spark):
    points = spark.range(500).select("id", sqrt("id").alias("x"))
    with pytest.raises(ConvergenceError, match="after 2 iterations"):
        kmeans(points, "id", ["x"], k=4, iterations=2)


@pytest.mark.parametrize(
    ("levels", "n_clusters"), [([0, 1, 2, 10**6], 4), ([1, 1, 2], 2), ([7], 1)], ids=str
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, levels, n_clusters):
    indicators = make_indicators_df(
        spark, peer_groups.FEATURES, [[x, 1, 1, 1, 1] for x in levels * 3]
    )
    clusters = peer_groups.assign_peer_groups(indicators).collect()
    assert {row.cluster_no for row in clusters} == set(range(n_clusters))
    assert max(row.distance for row in clusters) == pytest.approx(0, abs=1e-9)


def test_imputation_held_out_rmse_is_close_to_in_sample_rmse(spark, data_dir):
    columns = [*imputation.ATTRIBUTES, "human_development_index"]
    countries = compute_country_maxima(data_dir, INDICATORS, columns).dropna(
        subset=columns[:-1]
    )
    estimates = (
        models.impute_development_index(spark, data_dir).toPandas().set_index("country")
    )
    assert estimates.reported.sort_index().equals(countries.human_development_index)
    assert estimates.predicted.between(0, 1).all()
    labeled_pdf = countries.dropna()
    _, residuals = least_squares(
        labeled_pdf[columns[:-1]], labeled_pdf.human_development_index
    )
    rmse = np.sqrt(((estimates.predicted - estimates.reported) ** 2).mean())
    assert rmse <= 1.3 * np.sqrt((residuals**2).mean())


def predict_development_indexes(spark, points):
    indicators = make_indicators_df(
        spark, [*imputation.ATTRIBUTES, "human_development_index"], points
    )
    return dict(
        imputation.estimate_development_index(indicators).drop("reported").collect()
    )


@pytest.mark.parametrize("others_alike", [False, True])
def test_imputation_has_no_target_leakage(spark, others_alike):
    points = np.random.default_rng(4).uniform(0.3, 0.7, (12, 4))
    if others_alike:
        points[1:, :3] = 0.5
    before = predict_development_indexes(spark, points)
    points[0, 3] = 0.99
    after = predict_development_indexes(spark, points)
    assert after["C0"] == pytest.approx(before["C0"], abs=1e-9)
    # C0's index does affect the other countries' predictions, unless their features are
    # all identical, in which case it adds no information about them.
    assert (after["C1"] == pytest.approx(before["C1"], abs=1e-9)) == others_alike


def test_imputation_requires_at_least_ten_reported_indexes(spark):
    points = np.random.default_rng(4).random((11, 4))
    points[10, 3] = np.nan
    assert None not in predict_development_indexes(spark, points).values()
    assert set(predict_development_indexes(spark, points[1:]).values()) == {None}


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    log_cases = np.log1p(
        models.case_forecast(spark, data_dir).toPandas().set_index("country")
    ).dropna()
    assert len(log_cases) >= 50
    naive_error = (log_cases.last_week - log_cases.actual).abs().mean()
    assert (log_cases.forecast - log_cases.actual).abs().mean() < 0.85 * naive_error


def test_forecast_reports_both_weekly_totals_and_is_finite(spark, awkward_dir):
    weekly_totals_sql = f"""
        SELECT country, max(n) FILTER (is_past) AS last_week, max(n) FILTER (NOT is_past) AS actual
        FROM (
            SELECT country, report_day <= '2021-03-28' AS is_past,
                greatest(sum(dailyconfirmed), 0)::BIGINT AS n
            FROM ({load_sql("dated_cases")})
            WHERE report_day BETWEEN '2021-03-22' AND '2021-04-04'
            GROUP BY 1, 2
        )
        GROUP BY country
        HAVING bool_or(is_past)
    """
    forecast = models.case_forecast(spark, awkward_dir)
    assert_matches_sql(forecast.drop("forecast"), weekly_totals_sql, awkward_dir)
    early_forecast = forecast_next_week(
        read_dataset(spark, awkward_dir, CASES), date(2021, 1, 8)
    )
    assert all(
        0 <= row.forecast < float("inf")
        for row in forecast.union(early_forecast).collect()
    )


def test_forecast_ignores_reports_after_as_of_date(spark, medium_dir):
    cases_df = read_dataset(spark, medium_dir, CASES)
    as_of = models.FORECAST_AS_OF
    history_df = cases_df.where(col("dateofrecord") <= as_of.isoformat())
    forecasts = [
        forecast_next_week(df, as_of).drop("actual") for df in (cases_df, history_df)
    ]
    assert_same_rows(*(forecast.collect() for forecast in forecasts))


def test_forecast_without_history_extrapolates_daily_rate_to_full_week(spark):
    days = [date(2021, 3, 28) - timedelta(days_ago) for days_ago in range(3)]
    rows = [
        {"country_name": "A", "dateofrecord": str(day), "dailyconfirmed": 10}
        for day in days
    ]
    forecast = forecast_next_week(make_dataset_df(spark, CASES, rows), days[0])
    assert_same_rows(forecast.collect(), [("A", 30, None, 70.0)])


def test_forecast_converges_smoothly_to_threefold_growth_with_more_data(spark):
    as_of = date(2021, 3, 28)

    def forecast_growth_ratio(n_countries):
        rows = [
            {
                "country_name": f"C{country_id}",
                "dateofrecord": str(as_of - timedelta(days_ago)),
                "dailyconfirmed": 8100 // 3 ** (days_ago // 7),
            }
            for country_id in range(n_countries)
            for days_ago in range(35)
        ]
        first_row = forecast_next_week(
            make_dataset_df(spark, CASES, rows), as_of
        ).first()
        return first_row.forecast / first_row.last_week

    ratio_1, ratio_7, ratio_8, ratio_100 = map(forecast_growth_ratio, (1, 7, 8, 100))
    assert 1 < ratio_1 < 3.5
    assert ratio_7 == pytest.approx(ratio_8, rel=0.01)
    assert ratio_100 == pytest.approx(3, rel=0.01)
