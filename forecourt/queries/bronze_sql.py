"""DuckDB reference SQL for the bronze queries."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    PERIOD,
    SALE_COLUMNS_SQL,
    UP_TO_WATERMARK,
    WATERMARK,
    same,
)
from forecourt.schemas import ID_COLUMNS

BRONZE_SLICE_AUDIT = f"""
SELECT loaded_at, count(*) AS row_count, min(date_id) AS min_date_id, max(date_id) AS max_date_id,
       count(*) FILTER (loaded_at > first_copy) AS recopied_rows,
       coalesce(min(date_id) <= max(max(date_id)) OVER (
           ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false
       ) AS overlaps_earlier,
       coalesce(max(date_id) > {WATERMARK}, true) AS is_unfinished
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY {SALE_COLUMNS_SQL}) AS first_copy FROM car_sales_bronze)
GROUP BY loaded_at"""

LATE_ROWS_MISSED = f"""
WITH missing AS (
    SELECT *, count(*) AS missing_copies FROM (
        SELECT {SALE_COLUMNS_SQL} FROM car_sales_source WHERE date_id IS NULL OR {UP_TO_WATERMARK}
        EXCEPT ALL
        SELECT {SALE_COLUMNS_SQL} FROM car_sales_bronze)
    GROUP BY ALL)
SELECT *, CASE
    WHEN date_id IS NULL THEN 'undated'
    WHEN EXISTS (FROM car_sales_bronze b WHERE {same("b", "missing", ID_COLUMNS)}) THEN 'differs'
    ELSE 'late' END AS cause
FROM missing"""

BRONZE_COMPACTION = f"""
SELECT {PERIOD} AS period, count(*) AS row_count,
       count(DISTINCT loaded_at) AS slice_count, sum(revenue)::BIGINT AS revenue,
       sum(units_sold)::BIGINT AS units_sold
FROM car_sales_bronze GROUP BY ALL"""

BRONZE_RETRY_REPAIR = f"""
SELECT {SALE_COLUMNS_SQL}, loaded_at
FROM (SELECT *, count(*) OVER (PARTITION BY {SALE_COLUMNS_SQL}, loaded_at) AS copies FROM car_sales_bronze)
QUALIFY rank() OVER (PARTITION BY {SALE_COLUMNS_SQL} ORDER BY copies DESC, loaded_at) = 1"""

BRONZE_RESYNC = f"""
WITH s AS (SELECT {SALE_COLUMNS_SQL} FROM car_sales_source WHERE {UP_TO_WATERMARK}),
b AS (SELECT {SALE_COLUMNS_SQL} FROM car_sales_bronze WHERE {UP_TO_WATERMARK}),
drifted AS (SELECT date_id FROM ((FROM s EXCEPT ALL FROM b) UNION ALL (FROM b EXCEPT ALL FROM s)))
SELECT {SALE_COLUMNS_SQL}, false AS is_recopied FROM car_sales_bronze ANTI JOIN drifted USING (date_id)
UNION ALL
SELECT {SALE_COLUMNS_SQL}, true FROM s SEMI JOIN drifted USING (date_id)"""
