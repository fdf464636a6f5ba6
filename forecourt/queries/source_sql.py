"""DuckDB reference SQL for the source profiling queries."""

from __future__ import annotations

from forecourt.queries.common_sql import CALENDAR_DATE
from forecourt.schemas import ID_COLUMNS, SALE, STRING

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(*) FILTER (v::VARCHAR = '') AS empty_count, count(DISTINCT v) AS distinct_count,
           min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
           {"max(length(v))" if field.dataType == STRING else "NULL"}::INT AS max_length
    FROM (SELECT {field.name} AS v FROM car_sales_source)""" for field in SALE)

DATE_ID_AUDIT = f"""
WITH dated AS (
    SELECT *, {CALENDAR_DATE} AS d, sale_day IS NULL OR sale_month IS NULL OR sale_year IS NULL AS incomplete
    FROM car_sales_source)
SELECT date_id, d AS calendar_date, count(*) AS row_count,
       count(*) FILTER (incomplete) AS incomplete_rows,
       if(d IS NULL, NULL, count(*) FILTER (
           NOT incomplete AND (sale_day <> day(d) OR sale_month <> month(d) OR sale_year <> year(d))
       )) AS mismatch_rows
FROM dated GROUP BY date_id, d"""

APPROX_HEAVY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS id_value, count(*) AS estimated_rows,
           (SELECT count(*) FROM car_sales_source) AS total_rows
    FROM car_sales_source WHERE {name} IS NOT NULL GROUP BY {name}
    HAVING count(*) * 100 >= (SELECT count(*) FROM car_sales_source)"""
    for name in ID_COLUMNS
)
