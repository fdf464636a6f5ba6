"""DuckDB reference SQL for the silver queries."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    ABOVE_WATERMARK,
    CALENDAR_DATE,
    DERIVED_COLUMNS,
    PERIOD,
    SALE_COLUMNS_SQL,
)
from forecourt.queries.ingest_sql import INCREMENTAL_INGEST

SILVER_BUILD = f"SELECT {SALE_COLUMNS_SQL}, {DERIVED_COLUMNS} FROM car_sales_bronze"

SILVER_CATALOG_QUERY = f"""
SELECT moment, sale_year, model_category, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold, max(revenue_per_unit) AS max_revenue_per_unit
FROM (SELECT *, {DERIVED_COLUMNS}, unnest(if(is_new, ['after'], ['before', 'after'])) AS moment
      FROM ({INCREMENTAL_INGEST}))
GROUP BY ALL"""

SILVER_CLEAN = f"""
SELECT {SALE_COLUMNS_SQL}, {DERIVED_COLUMNS}, count(*) AS copies, CASE
    WHEN '' IN (coalesce(branch_id, ''), coalesce(dealer_id, ''), coalesce(model_id, ''))
        THEN 'missing_id'
    WHEN {CALENDAR_DATE} IS NULL THEN 'bad_date'
    WHEN revenue IS NULL OR coalesce(units_sold, 0) = 0 THEN 'bad_figures' END AS reject_reason
FROM car_sales_bronze GROUP BY {SALE_COLUMNS_SQL}"""

SILVER_SLICE_REFRESH = f"""
WITH fresh AS (FROM car_sales_source WHERE {ABOVE_WATERMARK})
SELECT {SALE_COLUMNS_SQL}, {DERIVED_COLUMNS}, false AS is_refreshed
FROM car_sales_bronze ANTI JOIN fresh USING (date_id)
UNION ALL
SELECT {SALE_COLUMNS_SQL}, {DERIVED_COLUMNS}, true FROM fresh"""

MONTHLY_SALES_REFRESH = f"""
SELECT {PERIOD} AS period, model_category, count(*) AS sale_rows,
       coalesce(sum(revenue), 0)::BIGINT AS revenue,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM ({SILVER_SLICE_REFRESH}) GROUP BY ALL"""
