"""DuckDB reference SQL for the dimension queries."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    CALENDAR_DATE,
    SILVER,
    surrogate_key_sql,
    max_key_sql,
    max_used_key_sql,
    latest_members,
)
from forecourt.schemas import BRANCH, DEALER, DIMENSIONS, MODEL, SALE_DATE, Dimension


def merged_dimension(
    d: Dimension, table: str, sales: str, key_offset: str | None = None
) -> str:
    """Build SQL for the result of upserting ``sales`` into ``table``, with ``previous_key``."""
    columns_sql = ", ".join(d.member_columns)
    attribute = d.attribute
    attribute_sql = (
        f"if(latest.{d.id} IS NULL, old.{attribute}, latest.{attribute}) AS {attribute},"
        if attribute
        else ""
    )
    return f"""
    SELECT {d.key}, old.{d.id}, {attribute_sql} {d.key} AS previous_key
    FROM {table} old LEFT JOIN ({latest_members(sales, d)}) latest ON old.{d.id} = latest.{d.id}
    UNION ALL
    SELECT {surrogate_key_sql(d.member_columns, key_offset or max_key_sql(table, d.key))}, {columns_sql}, NULL
    FROM (SELECT DISTINCT {columns_sql} FROM {sales}) ANTI JOIN {table} USING ({d.id})"""


def loaded_dimensions(sales: str) -> str:
    """Build ``dim_*`` CTEs for the upserted dimensions, without reusing keys in stored facts."""
    return ", ".join(
        f"{d.table} AS ({merged_dimension(d, f'stored_{d.table}', sales, max_used_key_sql(d))})"
        for d in DIMENSIONS
    )


DIM_BRANCH_UPSERT = merged_dimension(BRANCH, "stored_dim_branch", SILVER)
DIM_DEALER_UPSERT = merged_dimension(DEALER, "stored_dim_dealer", SILVER)
DIM_MODEL_UPSERT = merged_dimension(MODEL, "stored_dim_model", SILVER)
DIM_DATE_UPSERT = merged_dimension(SALE_DATE, "stored_dim_date", SILVER)

DIMENSIONS_INITIAL_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{d.name}' AS dimension, {d.id} AS member_id,
           {d.attribute or "NULL"} AS member_attribute,
           {surrogate_key_sql(d.member_columns)} AS surrogate_key
    FROM (SELECT DISTINCT {", ".join(d.member_columns)} FROM {SILVER})"""
    for d in DIMENSIONS
)

CALENDAR_DIMENSION = f"""
WITH known AS (
    SELECT {CALENDAR_DATE} AS d
    FROM (SELECT date_id FROM car_sales_source UNION SELECT date_id FROM stored_dim_date)),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM known)
SELECT coalesce(old.dim_date_key, row_number() OVER (ORDER BY d)
                + {max_key_sql("stored_dim_date", "dim_date_key")}) AS dim_date_key,
       strftime(d, 'DT%Y%m%d') AS date_id, d AS calendar_date, year(d)::INT AS calendar_year,
       quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month,
       day(d)::INT AS day_of_month, isodow(d)::INT AS iso_weekday, old.dim_date_key AS previous_key
FROM days LEFT JOIN stored_dim_date old ON old.date_id = strftime(d, 'DT%Y%m%d')"""

DIMENSION_CHANGE_PREVIEW = " UNION ALL ".join(f"""
    SELECT '{d.name}' AS dimension, {d.id} AS member_id, CASE
        WHEN count({d.key}) = 0 THEN 'new'
        WHEN sold IS NULL THEN 'absent'
        WHEN bool_or(old_attribute IS DISTINCT FROM new_attribute) THEN 'changed'
        ELSE 'unchanged' END AS change_type,
        new_attribute, min({d.key}) AS stored_key, coalesce(sold, 0) AS sale_rows
    FROM (SELECT {d.id}, {d.attribute or "NULL"}::VARCHAR AS new_attribute
          FROM ({latest_members(SILVER, d)}))
    JOIN (SELECT {d.id}, count(*) AS sold FROM car_sales_bronze GROUP BY ALL) USING ({d.id})
    FULL JOIN (SELECT {d.id}, {d.key}, {d.attribute or "NULL"}::VARCHAR AS old_attribute
               FROM stored_{d.table} WHERE {d.id} IS NOT NULL) USING ({d.id})
    GROUP BY member_id, new_attribute, sold""" for d in DIMENSIONS)

MEMBER_NAME_CONFLICTS = " UNION ALL ".join(f"""(
    SELECT '{d.name}' AS dimension, {d.id} AS member_id, {d.attribute} AS member_name,
           count(*) OVER (PARTITION BY {d.id}) AS name_count, count(*) AS sale_rows,
           min(date_id) AS first_date_id, max(date_id) AS last_date_id
    FROM car_sales_bronze WHERE {d.id} IS NOT NULL GROUP BY {d.id}, {d.attribute}
    QUALIFY name_count > 1)""" for d in (BRANCH, DEALER))

DIMENSION_VERSION_READ = f"""
WITH first_merge AS ({DIM_DEALER_UPSERT}),
dated AS (FROM car_sales_source WHERE date_id IS NOT NULL),
second_merge AS ({merged_dimension(DEALER, "first_merge", "dated")}),
versions AS (
    SELECT 0 AS table_version, dim_dealer_key, dealer_id, dealer_name FROM stored_dim_dealer
    UNION ALL SELECT 1, dim_dealer_key, dealer_id, dealer_name FROM first_merge
    UNION ALL SELECT 2, dim_dealer_key, dealer_id, dealer_name FROM second_merge)
SELECT *, min(table_version) OVER (PARTITION BY dim_dealer_key) AS first_version FROM versions"""
