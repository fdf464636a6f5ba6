"""Test the models against brute-force solutions, simple baselines and holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.models import recommendations
from forecourt.models.demand import backtest_demand, seasonal_factors
from forecourt.models.price_index import price_index
from forecourt.models.prices import fit_prices
from forecourt.models.segments import segment_dealers
from forecourt.queries import models
from forecourt.queries.common_sql import (
    ABOVE_WATERMARK,
    CATEGORY,
    CALENDAR_DATE,
    UNIT_PRICE,
    UP_TO_WATERMARK,
)
from forecourt.queries.dataset import SOURCE, Dataset
from tests.support import to_multiset, run_sql, make_sale, sales, write_dataset

SAMPLES = ["sf0.001", "sf0.01", "sf0.1"]


@pytest.fixture
def folder(request, datasets, awkward) -> str:
    return awkward if request.param == "awkward" else str(datasets / request.param)


def parametrize_datasets(*names: str):
    return pytest.mark.parametrize("folder", names, indirect=True)


def load_valid_sales(folder: str, condition: str = "true") -> pd.DataFrame:
    """Load source sales with a non-null model ID and positive units, adding derived columns."""
    sql = f"""
        SELECT *, year(day) * 12 + month(day) - 1 AS month FROM (
            SELECT *, {CATEGORY} AS category, {UNIT_PRICE} AS price, {CALENDAR_DATE} AS day,
                   {UP_TO_WATERMARK} AS is_past, {ABOVE_WATERMARK} AS is_new
            FROM car_sales_source WHERE model_id IS NOT NULL AND units_sold > 0)
        WHERE {condition}"""
    return run_sql(folder, sql).to_pandas()


def make_sale_in_month(month: int, **overrides) -> dict:
    """Build a sale dated ``month`` months after January 2021."""
    return make_sale(
        date_id=f"DT{2021 + month // 12}{month % 12 + 1:02}01", **overrides
    )


def price_errors(spark, train_rows: list[dict], test_rows: list[dict]) -> list[float]:
    """Return median relative errors of the prediction and median-price baseline for one car model."""
    result = (
        fit_prices(sales(spark, *train_rows))
        .predict(sales(spark, *test_rows))
        .toPandas()
    )
    predictions = (
        result.predicted_revenue,
        np.median([row["revenue"] for row in train_rows]),
    )
    return [
        (prediction / result.revenue - 1).abs().median() for prediction in predictions
    ]


def test_price_index_handles_thousands_of_sparse_months(spark):
    levels = {month: 100 + month % 7 for month in range(0, 12_000, 3)}
    rows = [
        make_sale_in_month(month, model_id=f"M{model}", revenue=level * model)
        for month, level in levels.items()
        for model in (range(1, 6) if month < 48 else [month % 5 + 1])
    ]
    actual = [
        row.price_index for row in sorted(price_index(sales(spark, *rows)).collect())
    ]
    assert actual == pytest.approx(list(levels.values()), rel=1e-9)


@parametrize_datasets("sf0.001", "awkward")
def test_price_index_matches_least_squares_solution(spark, folder):
    rows = load_valid_sales(folder, "revenue > 0 AND day IS NOT NULL")
    month_dummies = pd.get_dummies(rows.month)
    design_matrix = np.hstack(
        [month_dummies.to_numpy()[:, 1:], pd.get_dummies(rows.model_id)]
    ).astype(float)
    month_effects = np.linalg.lstsq(design_matrix, np.log(rows.price))[0][
        : month_dummies.shape[1] - 1
    ]

    result = sorted(models.mix_adjusted_price_index(spark, folder).collect())
    assert [row.sale_rows for row in result] == month_dummies.sum().tolist()
    expected = [100, *(100 * np.exp(month_effects))]
    assert [row.price_index for row in result] == pytest.approx(expected, rel=1e-9)


def test_price_index_links_months_by_shared_models_and_ignores_model_price_levels(
    spark,
):
    sales_data = [
        ("A", 1, 100),
        ("A", 2, 110),
        ("B", 2, 5000),
        ("B", 4, 10000),
        ("C", 3, 7),
        ("C", 5, 9),
    ]
    rows = [
        make_sale(model_id=m, date_id=f"DT20240{month}01", revenue=r)
        for m, month, r in sales_data
    ]
    actual = [
        row.price_index for row in sorted(price_index(sales(spark, *rows)).collect())
    ]
    assert actual == [100, pytest.approx(110), None, pytest.approx(220), None]


def prediction_errors(spark, folder: str) -> tuple[float, float]:
    """Return post-watermark median relative errors of the prediction and per-model median baseline."""
    rows = load_valid_sales(folder)
    train_rows = rows[rows.is_past & (rows.revenue > 0)]
    result = models.unit_price_model(spark, folder).toPandas()
    assert len(result) == rows.is_new.sum()
    assert np.isfinite(np.log(result.predicted_revenue)).all()

    test_rows = result[result.revenue > 0]
    medians = train_rows.groupby("model_id").price.median()
    median_price = test_rows.model_id.map(medians).fillna(train_rows.price.median())
    error, baseline_error = (
        (prediction / test_rows.revenue - 1).abs().median()
        for prediction in (
            test_rows.predicted_revenue,
            median_price * test_rows.units_sold,
        )
    )
    return error, baseline_error


@parametrize_datasets(*SAMPLES)
def test_predicted_revenue_beats_median_price_baseline(spark, folder):
    error, baseline_error = prediction_errors(spark, folder)
    assert error < 0.75 * baseline_error


def test_predictions_are_no_worse_than_baseline_with_skewed_dates(
    spark, datasets, tmp_path
):
    rows = run_sql(datasets / "sf0.01", "FROM car_sales_source").to_pylist()
    rows[::3] = [row | {"date_id": "DT20240815"} for row in rows[::3]]
    folder = write_dataset(
        tmp_path, car_sales_source=rows, load_watermark=[("DT20240630",)]
    )
    error, baseline_error = prediction_errors(spark, folder)
    assert error <= baseline_error


def test_one_time_price_increase_is_not_extrapolated(spark):
    noise = np.random.default_rng(0).normal(1, 0.01, (48, 40))
    rows = [
        make_sale_in_month(
            month, revenue=round(factor * (12_000 if month >= 12 else 10_000))
        )
        for month, factors in enumerate(noise)
        for factor in factors
    ]
    error, baseline_error = price_errors(spark, rows[:-240], rows[-240:])
    assert error <= baseline_error


def test_price_model_learns_steep_trend_and_dealer_markup(spark):
    rows = [
        make_sale_in_month(
            month, dealer_id=dealer, revenue=round(10_000 * markup * 1.05**month)
        )
        for month in range(48)
        for dealer, markup in [("D1", 1), ("D2", 1), ("dear", 3)] * 8
    ]
    high_markup_rows = [row for row in rows[-48:] if row["dealer_id"] == "dear"]
    assert price_errors(spark, rows[:-48], high_markup_rows)[0] < 0.05


def test_predictions_handle_unseen_values_and_ignore_revenue_above_watermark(
    spark, tmp_path
):
    new_rows = [
        make_sale(units_sold=3),
        make_sale(model_id="Van-2"),
        make_sale(model_id="Cab-1", dealer_id=None),
    ]
    source_rows = [make_sale(revenue=100), make_sale(model_id="Bus-1", revenue=400)]
    for date_id in ("DT9", "DT99991231"):
        source_rows += [
            row | {"date_id": date_id, "revenue": 10**9} for row in new_rows
        ]
    folder = write_dataset(
        tmp_path, car_sales_source=source_rows, load_watermark=[("DT20240101",)]
    )
    predicted = F.round("predicted_revenue", 6)
    result_df = models.unit_price_model(spark, folder).select("model_id", predicted)
    assert to_multiset(result_df) == {
        ("Van-1", 300): 2,
        ("Van-2", 250): 2,
        ("Cab-1", 250): 2,
    }


def test_predictions_are_finite_with_outliers_and_null_without_training_data(
    spark, awkward
):
    predicted = models.unit_price_model(spark, awkward).toPandas().predicted_revenue
    assert np.isfinite(np.log(predicted)).all()
    untrained_model = fit_prices(sales(spark, make_sale(revenue=0)))
    assert to_multiset(
        untrained_model.predict(sales(spark, make_sale())), "predicted_revenue"
    ) == {None: 1}


@parametrize_datasets(*SAMPLES, "awkward")
def test_forecast_error_is_within_tolerance_of_prior_year_average_baseline(
    spark, folder
):
    rows = load_valid_sales(folder, "day IS NOT NULL")
    start = rows.month.max() - 5
    monthly_units = rows.groupby(["category", "month"]).units_sold.sum()
    prior_year_units = (
        rows[rows.month.between(start - 12, start - 1)]
        .groupby("category")
        .units_sold.sum()
    )

    result = models.category_demand_forecast(spark, folder).toPandas()
    months = result.calendar_year * 12 + result.calendar_month - 1
    keys = list(zip(result.model_category, months, strict=True))
    known_categories = sorted(set(rows[rows.month < start].category))
    assert sorted(keys) == [
        (category, start + step) for category in known_categories for step in range(6)
    ]
    assert result.actual_units.tolist() == [monthly_units.get(key, 0) for key in keys]
    assert (result.forecast_units >= 0).all()
    baseline = result.model_category.map(prior_year_units).fillna(0) / 12
    error, baseline_error = (
        (forecast - result.actual_units).abs().sum()
        for forecast in (result.forecast_units, baseline)
    )
    assert error <= 1.1 * baseline_error


def test_holdout_months_do_not_leak_into_forecast(spark, datasets):
    sales_df = Dataset(spark, str(datasets / "sf0.01")).read(SOURCE)
    inflated_units = F.col("units_sold") * F.when(
        F.col("date_id") >= "DT20240701", 9
    ).otherwise(1)
    original_df = backtest_demand(sales_df)
    inflated_df = backtest_demand(sales_df.withColumn("units_sold", inflated_units))
    assert to_multiset(original_df.drop("actual_units")) == to_multiset(
        inflated_df.drop("actual_units")
    )


def test_forecast_ignores_single_outlier_order(spark):
    months = [
        f"DT{year}{month:02}01" for year in (2023, 2024) for month in range(1, 13)
    ]
    regular_sales = [make_sale(date_id=date_id, units_sold=12) for date_id in months]
    result_df = backtest_demand(
        sales(spark, *regular_sales, make_sale(date_id=months[12], units_sold=10**6))
    )
    assert to_multiset(result_df, "actual_units", "forecast_units") == {(12, 12): 6}


def test_forecast_reflects_sustained_growth(spark):
    units = [10] * 30 + [95, 105] * 9
    result_df = backtest_demand(
        sales(
            spark, *(make_sale_in_month(m, units_sold=u) for m, u in enumerate(units))
        )
    )
    assert to_multiset(result_df, "actual_units", "forecast_units") == {
        (95, 100): 3,
        (105, 100): 3,
    }


def test_forecast_applies_seasonality_confirmed_by_backtest(spark):
    rows = [
        make_sale_in_month(month, units_sold=150 if month % 2 else 50)
        for month in range(48)
    ]
    result_df = backtest_demand(sales(spark, *rows))
    assert to_multiset(result_df, "actual_units", "forecast_units") == {
        (50, 50): 3,
        (150, 150): 3,
    }


def test_seasonal_factors_use_seventh_year_of_history():
    seasonal_units = {month: 150 if month % 2 else 50 for month in range(96)}
    assert seasonal_factors(seasonal_units | {12: 120}, start=96, horizon=2)[0] > 0.55


def test_seasonal_factors_are_neutral_unless_pattern_repeats():
    seasonal_units = {month: 150 if month % 2 else 50 for month in range(48)}
    assert seasonal_factors(seasonal_units, start=48, horizon=2) == [0.5, 1.5]
    irregular_units = {
        month: 150 if (month + month // 12) % 2 else 50 for month in range(36)
    }
    assert seasonal_factors(irregular_units, start=36, horizon=2) == [1, 1]
    assert seasonal_factors({}, start=0, horizon=2) == [1, 1]


@parametrize_datasets("sf0.001", "sf0.1", "awkward")
def test_segments_converge_and_are_no_worse_than_leading_category_baseline(
    spark, folder
):
    rows = load_valid_sales(folder, "dealer_id IS NOT NULL")
    units = rows.pivot_table(
        "units_sold", "dealer_id", "category", aggfunc="sum", fill_value=0
    )
    profiles = units.div(units.sum(axis=1), axis=0)
    leading_category = units.idxmax(axis=1)
    result = (
        models.dealer_segments(spark, folder)
        .toPandas()
        .set_index("dealer_id")
        .sort_index()
    )
    assert result.units_sold.to_dict() == units.sum(axis=1).to_dict()
    assert result.leading_category.to_dict() == leading_category.to_dict()
    assert set(result.segment) <= set(range(6))

    def inertia(labels: pd.Series) -> float:
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    top_categories = leading_category.value_counts().sort_index().nlargest(5).index
    assert (
        inertia(result.segment)
        <= inertia(
            leading_category.where(leading_category.isin(top_categories), "-others")
        )
        + 1e-12
    )
    centroids = profiles.groupby(result.segment).mean()
    distances = centroids.T.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1)
    )
    assert (distances.idxmin(axis=1) == result.segment).mean() >= 0.95


def test_segmentation_runs_until_convergence(spark):
    shares = np.arange(1, 40) ** 2 // 2
    sales_data = [
        (f"D{n:02}", model, units)
        for n, s in enumerate(shares)
        for model, units in (("A", s), ("B", 1000 - s))
    ]
    sales_df = sales(
        spark,
        *(make_sale(dealer_id=d, model_id=m, units_sold=u) for d, m, u in sales_data),
    )
    segments = np.array(
        [
            row.segment
            for row in sorted(segment_dealers(sales_df, 2, tolerance=0).collect())
        ]
    )
    centroids = [shares[segments == label].mean() for label in range(2)]
    assert abs(shares[:, None] - centroids).argmin(axis=1).tolist() == segments.tolist()
    assert (segments == segments[-1]).sum() > (shares >= 500).sum()


def test_dealers_with_the_same_mix_share_a_segment(spark):
    sales_data = [
        ("small", "A", 1),
        ("small", "B", 2),
        ("large", "B", 20),
        ("large", "A", 10),
    ]
    sales_data.append(("other", "C", 1))
    sales_df = sales(
        spark,
        *(make_sale(dealer_id=d, model_id=m, units_sold=u) for d, m, u in sales_data),
    )
    segments = dict(segment_dealers(sales_df).select("dealer_id", "segment").collect())
    assert segments["small"] == segments["large"] != segments["other"]


@parametrize_datasets("sf0.01", "sf0.1")
def test_recommendation_precision_beats_popularity_baseline(spark, folder):
    rows = load_valid_sales(folder, "dealer_id IS NOT NULL")
    train_rows = rows[rows.is_past]
    holdout_pairs = set(
        zip(rows[rows.is_new].dealer_id, rows[rows.is_new].model_id, strict=True)
    )
    dealer_counts = train_rows.groupby("model_id").dealer_id.nunique()
    popular_models = dealer_counts.sort_values(ascending=False, kind="stable").index
    baseline_pairs = {
        (dealer, model)
        for dealer, sold_models in train_rows.groupby("dealer_id").model_id
        for model in popular_models[~popular_models.isin(sold_models)][:5]
    }
    recommended_pairs = set(
        to_multiset(
            models.dealer_model_recommendations(spark, folder), "dealer_id", "model_id"
        )
    )
    assert len(recommended_pairs) == len(baseline_pairs)
    assert len(recommended_pairs & holdout_pairs) > 1.2 * len(
        baseline_pairs & holdout_pairs
    )


@parametrize_datasets("sf0.001", "awkward")
def test_recommendations_from_pruned_candidates_match_exhaustive_scoring(spark, folder):
    train_rows = load_valid_sales(folder, "dealer_id IS NOT NULL AND is_past")
    train_rows["day"] = pd.to_datetime(train_rows.day)
    latest_sales = train_rows.groupby(
        ["dealer_id", "category", "model_id"], as_index=False
    ).day.max()
    recency_weights = 0.5 ** (
        (latest_sales.day.max() - latest_sales.day).dt.days
        / recommendations.HALF_LIFE_DAYS
    )
    latest_sales["votes"] = (
        np.fmax(recency_weights, recommendations.DECAYED_VOTE_WEIGHT) * 1e6
    ).round()
    catalogue = latest_sales.groupby(
        ["category", "model_id"], as_index=False
    ).votes.sum()
    category_share = catalogue.votes / catalogue.groupby("category").votes.transform(
        "sum"
    )
    market_prior = (
        recommendations.PRIOR_MODELS * catalogue.votes / catalogue.votes.sum()
    )

    expected = []
    for dealer, dealer_sales in latest_sales.groupby("dealer_id"):
        affinity = catalogue.category.map(dealer_sales.category.value_counts()).fillna(
            0
        )
        scored = catalogue.assign(score=affinity * category_share + market_prior)
        candidates = scored[~scored.model_id.isin(dealer_sales.model_id)]
        top_models = candidates.sort_values(
            ["score", "model_id"], ascending=[False, True]
        ).model_id[:5]
        expected += [(dealer, rank, model) for rank, model in enumerate(top_models, 1)]
    assert (
        sorted(
            to_multiset(models.dealer_model_recommendations(spark, folder)).elements()
        )
        == expected
    )
