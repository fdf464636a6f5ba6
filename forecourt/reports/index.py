"""Registry of reports that can be run by name against a live warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.reports import categories, cohorts, dealers, sales
from forecourt.warehouse import Warehouse

_SILVER_REPORTS = {
    "branch_year_report": sales.branch_years,
    "unit_price_outliers": sales.price_outliers,
    "approx_unit_price_quantiles": sales.price_bands,
}
_STAR_REPORTS = {
    "star_sales_rollup": categories.sales_rollup,
    "category_rolling_sales": categories.rolling_sales,
    "price_volume_bridge": categories.price_volume_bridge,
    "dealer_monthly_growth": dealers.monthly_growth,
    "top_models_per_dealer": dealers.top_models,
    "category_market_share": dealers.market_shares,
    "branch_revenue_pareto": dealers.branch_pareto,
    "branch_cohort_retention": cohorts.branch_cohorts,
}
REPORTS = sorted(_SILVER_REPORTS | _STAR_REPORTS)


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one of ``REPORTS`` against the current tables without modifying them."""
    if name in _SILVER_REPORTS:
        return _SILVER_REPORTS[name](warehouse.silver.read())
    return _STAR_REPORTS[name](warehouse.read_star())
