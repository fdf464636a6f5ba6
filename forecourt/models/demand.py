"""Forecast monthly demand for each model category.

The baseline forecast is a category's trailing 12-month average. Two adjustments are available, each
applied only if it clearly improves accuracy in backtests: replacing the average with the median,
which is robust to outliers such as fleet orders, and multiplying by a seasonal factor.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.dates import calendar_date, month_number, year_and_month
from forecourt.functions.sales import model_category
from forecourt.functions.values import sum_or_zero
from forecourt.operators.frames import create_local_df, max_value
from forecourt.schemas import DOUBLE, INT, build_schema
from forecourt.sources.scratch import materialize

MONTHS_PER_YEAR = 12


def backtest_demand(
    sales: DataFrame, horizon: int = 6, min_gain: float = 0.1
) -> DataFrame:
    """Return forecasts and actuals for the last ``horizon`` months (at most 12).

    Forecasts use only earlier months. An adjustment is applied if it reduces the absolute error of
    earlier forecasts by more than the fraction ``min_gain``.
    """
    if not 1 <= horizon <= MONTHS_PER_YEAR:
        raise ValueError(f"the horizon must be 1 to {MONTHS_PER_YEAR} months")
    month, origin = F.col("month"), F.col("origin")
    monthly = materialize(_aggregate_monthly_units(sales)).filter(month.isNotNull())
    start = (max_value(monthly, "month") or 0) - horizon + 1
    train_df = monthly.filter(month < start)
    market_units = dict(train_df.groupBy(month).agg(F.sum("units")).collect())

    backtest_windows = _build_backtest_windows(train_df, horizon).filter(
        origin.between(min(market_units, default=0) + MONTHS_PER_YEAR, start - 1)
    )
    level_col, is_seasonal = _select_best_method(
        backtest_windows, seasonal_ratios(market_units, start, horizon), start, min_gain
    )
    factors = (
        seasonal_factors(market_units, start, horizon)
        if is_seasonal
        else [1.0] * horizon
    )
    forecast_structs = [
        F.struct(
            F.lit(start + step).alias("month"),
            F.coalesce(F.col("actuals")[step], F.lit(0)).alias("actual_units"),
            F.coalesce(F.col(level_col) * factor, F.lit(0.0)).alias("forecast_units"),
        )
        for step, factor in enumerate(factors)
    ]
    return (
        train_df.select("model_category")
        .distinct()
        .join(
            _build_backtest_windows(monthly, horizon).filter(origin == start),
            "model_category",
            "left",
        )
        .select("model_category", F.inline(F.array(*forecast_structs)))
        .select(
            "model_category", *year_and_month("month"), "actual_units", "forecast_units"
        )
    )


def seasonal_ratios(
    units: Mapping[int, float], start: int, horizon: int
) -> dict[int, np.ndarray]:
    """Return, per prior year, each forecast month's ratio to the surrounding 12-month average.

    ``units`` holds market-wide totals, since individual categories are too noisy to estimate
    seasonality. A centred window avoids mistaking growth, which may not persist, for seasonality.
    """
    ratios = {}
    lookback = (MONTHS_PER_YEAR - horizon) // 2
    for origin in range(
        start - MONTHS_PER_YEAR,
        min(units, default=start) + lookback - 1,
        -MONTHS_PER_YEAR,
    ):
        if total := sum(
            units.get(origin - lookback + step, 0) for step in range(MONTHS_PER_YEAR)
        ):
            season_units = [units.get(origin + step, 0) for step in range(horizon)]
            ratios[origin] = np.array(season_units, float) * MONTHS_PER_YEAR / total
    return ratios


def seasonal_factors(
    units: Mapping[int, float], start: int, horizon: int
) -> list[float]:
    """Average the ``seasonal_ratios`` and shrink them towards 1 based on between-year variance."""
    ratios = list(seasonal_ratios(units, start, horizon).values())
    if len(ratios) < 2:
        return [1.0] * horizon
    deviation = np.mean(ratios, axis=0) - 1
    signal = np.sum(deviation**2)
    noise = np.sum(np.var(ratios, axis=0, ddof=1)) / len(ratios)
    shrinkage_factor = 1 - noise / signal if signal > noise else 0.0
    return (1 + shrinkage_factor * deviation).tolist()


def _select_best_method(
    windows: DataFrame, ratios: dict[int, np.ndarray], start: int, min_gain: float
) -> tuple[str, bool]:
    """Return the level column to use (average or median) and whether to apply seasonality.

    Seasonality is evaluated with leave-one-year-out cross-validation.
    """
    total = sum(ratios.values())
    num_others = len(ratios) - 1
    cv_factors = [
        (origin, ((total - held_out) / num_others).tolist())
        for origin, held_out in ratios.items()
        if num_others
    ]
    schema = build_schema(origin=INT, factors=ArrayType(DOUBLE))
    factor = F.col("factors")[F.col("step")]

    def total_abs_error(forecast: Column) -> Column:
        return sum_or_zero(F.abs(forecast - F.col("actual")))

    def is_better(candidate: Column, baseline: Column) -> Column:
        return total_abs_error(candidate) < (1 - min_gain) * total_abs_error(
            F.when(candidate.isNotNull(), baseline)
        )

    average = F.col("average")
    median = F.col("median")
    use_median, *is_seasonal = (
        windows.join(
            create_local_df(windows.sparkSession, cv_factors, schema), "origin", "left"
        )
        .select("*", F.posexplode("actuals").alias("step", "actual"))
        .filter(F.col("origin") + F.col("step") < start)
        .agg(
            is_better(median, average),
            is_better(average * factor, average),
            is_better(median * factor, median),
        )
        .first()
    )
    return "median" if use_median else "average", is_seasonal[use_median]


def _build_backtest_windows(monthly: DataFrame, horizon: int) -> DataFrame:
    """Build one backtest window per category and forecast ``origin``.

    Each holds the trailing 12-month average and median, and the ``actuals`` over the horizon.
    """
    month = F.col("month")
    units_by_step = F.map_from_entries(
        F.collect_list(F.struct(month - F.col("origin"), "units"))
    )

    def get_units(steps: range) -> list[Column]:
        return [F.coalesce(F.col("units")[step], F.lit(0)) for step in steps]

    sorted_units = F.sort_array(F.array(*get_units(range(-MONTHS_PER_YEAR, 0))))
    return (
        monthly.withColumn(
            "origin",
            F.explode(F.sequence(month - horizon + 1, month + MONTHS_PER_YEAR)),
        )
        .groupBy("model_category", "origin")
        .agg(units_by_step.alias("units"))
        .select(
            "model_category",
            "origin",
            (sum(get_units(range(-MONTHS_PER_YEAR, 0))) / MONTHS_PER_YEAR).alias(
                "average"
            ),
            (
                (
                    sorted_units[MONTHS_PER_YEAR // 2 - 1]
                    + sorted_units[MONTHS_PER_YEAR // 2]
                )
                / 2
            ).alias("median"),
            F.array(*get_units(range(horizon))).alias("actuals"),
        )
    )


def _aggregate_monthly_units(sales: DataFrame) -> DataFrame:
    """Sum ``units`` by category and month number.

    Pre-aggregating by date id avoids parsing the date of every sale.
    """
    return (
        sales.filter(F.isnotnull("model_id") & (F.col("units_sold") > 0))
        .groupBy(model_category().alias("model_category"), "date_id")
        .agg(F.sum("units_sold").alias("units"))
        .groupBy("model_category", month_number(calendar_date()).alias("month"))
        .agg(F.sum("units").alias("units"))
    )
