"""Compute a monthly price index adjusted for the mix of models sold.

Uses time-product-dummy regression: ln(price) = model effect + month effect. Eliminating the model
effects leaves one linear equation per month, solved with the conjugate gradient method. The solver
is matrix-free: the model-month aggregates stay on the executors, and each iteration sends and
collects only one value per month.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.dates import calendar_date, month_number, year_and_month
from forecourt.functions.sales import has_valid_price, revenue_per_unit
from forecourt.functions.values import nested_literal
from forecourt.operators.components import connected_components
from forecourt.operators.frames import max_value
from forecourt.schemas import DOUBLE
from forecourt.sources.scratch import materialize

BASE_INDEX = 100.0


def price_index(sales: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Compute each month's price index, using the earliest month as the base.

    The index is null for months not connected to the base through shared models. The solver stops
    once every month's preconditioned residual is within ``tolerance``.
    """
    model_months = materialize(_aggregate_model_months(sales))
    row_count = F.col("rows")
    components = connected_components(model_months.select("month", "first_month"))
    months = materialize(
        model_months.groupBy("month")
        .agg(
            F.sum(row_count).alias("sale_rows"),
            F.sum(row_count * (1 - F.col("share"))).alias("diagonal"),
            F.sum("excess").alias("excess"),
        )
        .join(components.withColumnRenamed("node", "month"), "month", "left")
    )
    base_month = months.agg(F.min("month")).first()[0] or 0
    offset = F.col("month") - base_month
    num_months = (max_value(months, "month") or 0) - base_month + 1
    equations = (
        months.filter(F.col("root") == base_month)
        .select(offset, "diagonal", "excess")
        .toArrow()
    )
    diagonal, excess = (
        np.bincount(equations[0], equations[name], num_months)
        for name in ("diagonal", "excess")
    )

    cell = F.struct(offset.alias("place"), row_count, "share")
    models = materialize(
        model_months.groupBy("model_id").agg(F.collect_list(cell).alias("cells"))
    )
    effects = _solve_conjugate_gradient(
        partial(_predict_excess, models), diagonal, excess, tolerance
    )
    index = F.when(
        F.coalesce("root", "month") == base_month,
        BASE_INDEX * F.exp(_array_literal(effects)[offset]),
    )
    return months.select(
        *year_and_month("month"), "sale_rows", index.alias("price_index")
    )


def _aggregate_model_months(sales: DataFrame) -> DataFrame:
    """Count ``rows`` by model and month, with their ``share`` of the model's total.

    ``excess`` is the sum of their log-price deviations from the model's mean log price.
    """
    model_window = Window.partitionBy("model_id")
    share = F.col("rows") / F.sum("rows").over(model_window)
    return (
        sales.filter(F.isnotnull("model_id") & has_valid_price())
        .withColumn("day", calendar_date())
        .groupBy("model_id", month_number(F.col("day")).alias("month"))
        .agg(
            F.count("day").alias("rows"),
            F.sum(F.ln(revenue_per_unit())).alias("log_sum"),
        )
        .filter(F.col("rows") > 0)
        .withColumns(
            {
                "share": share,
                "excess": F.col("log_sum")
                - share * F.sum("log_sum").over(model_window),
                "first_month": F.min("month").over(model_window),
            }
        )
    )


def _predict_excess(models: DataFrame, effects: np.ndarray) -> np.ndarray:
    """Return each month's ``excess`` as implied by the given month ``effects``."""
    effects_col = _array_literal(effects)
    mean_effect = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell.share * effects_col[cell.place],
    )
    excess = F.sum(F.col("rows") * (effects_col[F.col("place")] - F.col("mean")))
    model_months = models.withColumn("mean", mean_effect).select(
        "mean", F.inline("cells")
    )
    return np.bincount(
        *model_months.groupBy("place").agg(excess).toArrow().columns, len(effects)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, fixing ``x`` at 0 wherever ``diagonal`` is 0."""
    inv_diag = np.divide(1, diagonal, out=np.zeros(len(diagonal)), where=diagonal > 0)
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = inv_diag * rhs
    while np.abs(inv_diag * residual).max(initial=0) > tolerance:
        product = matvec(direction)
        norm_sq = residual @ (inv_diag * residual)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            inv_diag * residual + residual @ (inv_diag * residual) / norm_sq * direction
        )
    return solution


def _array_literal(values: np.ndarray) -> Column:
    return nested_literal(values.tolist(), ArrayType(DOUBLE))
