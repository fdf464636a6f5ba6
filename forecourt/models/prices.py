"""Predict the revenue of a sale from historical sales.

The baseline prediction is the model's exact median price. It is corrected by one factor each for
month, model, dealer and order size. Each factor is the median residual after applying the others,
so the fit uses every sale and is robust to outliers, yet still captures a dealer who consistently
charges triple. The correction weight is tuned on the last months of the training data; if the
correction does not help there, the baseline is used.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_date, month_number
from forecourt.functions.sales import has_valid_price, model_category, revenue_per_unit
from forecourt.operators.joins import lookup_join, lookup_join_all
from forecourt.operators.medians import exact_medians
from forecourt.sources.scratch import materialize

# Refit the month effect after the model effect, since its first estimate is biased by model mix.
FITTING_ORDER = ("month", "model_id", "month", "model_id", "dealer_id", "order_size")
# Pseudocounts that shrink factors estimated from few sales towards 1.
PRIOR_SALES = {"dealer_id": 8, "order_size": 8}
# Candidate fractions of the trend's slope retained from one month to the next.
DAMPING_FACTORS = (0.0, 0.5, 0.8, 0.9, 0.98)
# Maximum fraction of sales dated after the month from which the trend is extrapolated.
OUTLIER_FRACTION = 0.02
CORRECTION_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


@dataclass(frozen=True)
class Trend:
    """A damped log-price trend: the level in the last training month and its monthly slope."""

    month: int
    level: float
    rise: float
    damping: float

    @classmethod
    def fit(
        cls,
        months: np.ndarray,
        levels: np.ndarray,
        counts: np.ndarray,
        holdout_start: int,
    ) -> Trend:
        """Fit a weighted linear trend, tuning damping and time decay on the holdout months."""

        def fit_line(mask: np.ndarray, decay: float, damping: float) -> Trend:
            last_month = _estimate_last_month(months[mask], counts[mask])
            offsets = months[mask] - last_month
            weights = counts[mask] * decay ** abs(months[mask] - last_month)
            centre, level = (
                np.average(x, weights=weights) for x in (offsets, levels[mask])
            )
            sum_squares = weights @ (offsets - centre) ** 2 + 1
            slope = (
                weights @ ((offsets - centre) * (levels[mask] - level)) / sum_squares
            )
            return cls(
                last_month,
                float(level - slope * centre * (damping > 0)),
                float(slope),
                damping,
            )

        def holdout_error(params: tuple[float, float]) -> float:
            trend = fit_line(months < holdout_start, *params)
            predicted = trend.level + trend.rise_after(
                np.maximum(months - trend.month, 0)
            )
            return (counts * abs(levels - predicted))[months >= holdout_start].sum()

        param_grid = [
            (decay, damping)
            for damping in DAMPING_FACTORS
            for decay in (0.5, 0.8, 0.95)
        ]
        best_params = (
            min(param_grid, key=holdout_error)
            if months.min() < holdout_start
            else param_grid[0]
        )
        return fit_line(np.ones(len(months), bool), *best_params)

    def rise_after(self, months: Column | np.ndarray) -> Column | np.ndarray:
        return (
            self.rise * self.damping * (1 - self.damping**months) / (1 - self.damping)
        )


@dataclass(frozen=True)
class PriceModel:
    """Baseline prices, per-factor log ``effects`` and the correction weight (``trust``)."""

    model_prices: DataFrame
    overall_price: float | None
    category_prices: DataFrame
    effects: dict[str, DataFrame]
    trend: Trend
    trust: float

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_revenue``. The predicted price is null only without training data."""
        predicted = F.col("units_sold") * _corrected_price(self.trust)
        return self.appraise(_with_features(sales)).select(
            *sales.columns, predicted.alias("predicted_revenue")
        )

    def appraise(self, sales: DataFrame) -> DataFrame:
        """Add the baseline price (``plain``) and its log ``correction``.

        Unseen models start from the overall median and are corrected towards their category price.
        """
        lookups = [
            (self.model_prices, "model_id"),
            (self.category_prices, "model_category"),
        ]
        joined_df = lookup_join_all(
            sales, lookups + [(df, name) for name, df in self.effects.items()]
        )
        baseline = F.coalesce("median", F.lit(self.overall_price))
        months_ahead = F.col("month") - self.trend.month
        trend_effect = F.when(
            months_ahead > 0, self.trend.level + self.trend.rise_after(months_ahead)
        )
        category_effect = F.ln(
            F.coalesce("median", "category_price", baseline) / baseline
        )
        joined_df = joined_df.withColumn(
            "month_effect", F.coalesce(trend_effect, "month_effect")
        )
        return joined_df.withColumns(
            {
                "plain": baseline,
                "correction": category_effect + _total_effect(self.effects),
            }
        )


def fit_prices(
    sales: DataFrame,
    holdout_months: int = 6,
    min_gain: float = 0.05,
    retained_gain: float = 0.8,
) -> PriceModel:
    """Fit a price model on sales with a model id and positive revenue and units.

    The last ``holdout_months`` are held out for validation. The correction is applied only if it
    reduces their median error by more than the fraction ``min_gain``. Future sales may differ from
    the holdout, so the smallest weight that achieves ``retained_gain`` of the best gain is chosen.
    """
    valid_sales = materialize(
        _with_features(
            sales.filter(F.isnotnull("model_id") & has_valid_price())
        ).select(
            "model_category",
            *sorted(set(FITTING_ORDER)),
            revenue_per_unit().alias("paid"),
        )
    )
    monthly_counts = valid_sales.dropna(subset="month").groupBy("month").count()
    counts = np.array(monthly_counts.collect()).reshape(-1, 2)
    holdout_start = _estimate_last_month(*counts.T) - holdout_months + 1
    model = _fit(valid_sales, holdout_start)
    if not (counts[:, 0] < holdout_start).any():
        return model

    is_holdout = F.coalesce(F.col("month") >= holdout_start, F.lit(False))
    backtest_model = _fit(
        valid_sales.filter(~is_holdout), holdout_start - holdout_months
    )
    error_cols = (
        F.abs(_corrected_price(weight) / F.col("paid") - 1)
        for weight in CORRECTION_WEIGHTS
    )
    errors = (
        backtest_model.appraise(valid_sales.filter(is_holdout))
        .agg(*map(_approx_median, error_cols))
        .first()
    )
    gains = errors[0] - np.array(errors)
    if gains.max() <= min_gain * errors[0]:
        return model
    return replace(
        model, trust=CORRECTION_WEIGHTS[np.argmax(gains >= retained_gain * gains.max())]
    )


def _fit(sales: DataFrame, holdout_start: int) -> PriceModel:
    # Prefix model keys with "#" to reserve the empty key for the overall median, so that a single
    # call computes both the per-model and overall medians.
    keys = F.explode(F.array(F.concat(F.lit("#"), "model_id"), F.lit("")))
    medians = materialize(exact_medians(sales.withColumn("key", keys), "key", "paid"))
    overall_row = medians.filter(F.col("key") == "").first()
    model_prices = medians.filter(F.col("key") != "").select(
        F.substr("key", F.lit(2)).alias("model_id"), "median"
    )
    by_category = model_prices.groupBy(model_category().alias("model_category"))
    category_prices = by_category.agg(
        F.exp(F.avg(F.ln("median"))).alias("category_price")
    )

    deviation = F.ln(F.col("paid") / F.col("median"))
    effects = _fit_effects(
        materialize(
            lookup_join(sales, model_prices, "model_id").withColumn(
                "deviation", deviation
            )
        )
    )
    levels = np.array(effects["month"].dropna().collect()).reshape(-1, 3)
    trend = (
        Trend.fit(*levels.T, holdout_start) if len(levels) else Trend(0, 0.0, 0.0, 0.0)
    )
    effects = {name: df.drop("sales") for name, df in effects.items()}
    return PriceModel(
        model_prices,
        overall_row and overall_row.median,
        category_prices,
        effects,
        trend,
        trust=0.0,
    )


def _fit_effects(sales: DataFrame) -> dict[str, DataFrame]:
    """Run median polish and return the effect and sale count for each level of each factor."""
    effects: dict[str, DataFrame] = {}
    sale_count = F.count("*")
    for factor in FITTING_ORDER:
        other_effects = {
            name: df.drop("sales") for name, df in effects.items() if name != factor
        }
        median_residual = _approx_median(
            F.col("deviation") - _total_effect(other_effects)
        )
        effect = (
            median_residual * sale_count / (sale_count + PRIOR_SALES.get(factor, 0))
        )
        effects[factor] = materialize(
            lookup_join_all(sales, [(df, name) for name, df in other_effects.items()])
            .groupBy(factor)
            .agg(effect.alias(f"{factor}_effect"), sale_count.alias("sales"))
        )
    return effects


def _estimate_last_month(months: np.ndarray, counts: np.ndarray) -> int:
    """Estimate the last month of sales, ignoring date outliers such as mistyped years."""
    order = np.argsort(months)
    meets_threshold = np.cumsum(counts[order]) >= (1 - OUTLIER_FRACTION) * counts.sum()
    return int(months[order][meets_threshold.argmax()]) if len(months) else 0


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "month": month_number(calendar_date()),
            "model_category": model_category(),
            "order_size": F.floor(F.log2("units_sold")),
        }
    )


def _total_effect(effects: dict[str, DataFrame]) -> Column:
    return sum(
        (F.coalesce(f"{name}_effect", F.lit(0.0)) for name in effects), F.lit(0.0)
    )


def _corrected_price(weight: float) -> Column:
    return F.col("plain") * F.exp(weight * F.col("correction"))


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, accuracy=1000)
