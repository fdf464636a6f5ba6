"""DuckDB reference SQL for the ingest queries."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    ABOVE_WATERMARK,
    SALE_COLUMNS_SQL,
    UP_TO_WATERMARK,
    WATERMARK,
)

_NEW_WATERMARK = f"greatest({WATERMARK}, (SELECT max(date_id) FROM car_sales_source))"

SQL_SOURCE_SLICE_READ = (
    f"SELECT {SALE_COLUMNS_SQL} FROM car_sales_source WHERE {ABOVE_WATERMARK}"
)

BRONZE_WITHOUT_LEFTOVERS = f"""
SELECT {SALE_COLUMNS_SQL} FROM car_sales_bronze WHERE {UP_TO_WATERMARK} UNION ALL {SQL_SOURCE_SLICE_READ}"""

INCREMENTAL_INGEST = f"""
SELECT *, {_NEW_WATERMARK} AS last_load FROM (
    SELECT {SALE_COLUMNS_SQL}, false AS is_new FROM car_sales_bronze
    UNION ALL
    SELECT *, true FROM ({SQL_SOURCE_SLICE_READ}))"""

INCREMENTAL_INGEST_RESTART = f"""
SELECT *, {_NEW_WATERMARK} AS last_load FROM ({BRONZE_WITHOUT_LEFTOVERS})"""

WATERMARK_BACKFILL = """
WITH runs AS (
    SELECT date_id, revenue, ((dense_rank() OVER (ORDER BY date_id) - 1) // 365 + 1)::INT AS run_no
    FROM car_sales_source WHERE date_id IS NOT NULL)
SELECT run_no, lag(max(date_id)) OVER (ORDER BY run_no) AS watermark_before,
       max(date_id) AS watermark_after, count(*) AS row_count, sum(revenue)::BIGINT AS revenue
FROM runs GROUP BY run_no"""

WATERMARK_STATUS = f"""
SELECT {WATERMARK} AS last_load, max(date_id) AS max_date,
       count(*) FILTER ({ABOVE_WATERMARK}) AS pending_rows,
       count(*) FILTER ({UP_TO_WATERMARK}) AS covered_rows,
       count(*) FILTER (date_id IS NULL) AS undated_rows,
       count(DISTINCT date_id) FILTER ({ABOVE_WATERMARK}) AS pending_dates,
       (SELECT count(*) FROM car_sales_bronze WHERE {ABOVE_WATERMARK}) AS leftover_rows
FROM car_sales_source"""
