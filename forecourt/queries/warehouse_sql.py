"""Expected results of the end-to-end warehouse loads, in DuckDB SQL."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    ABOVE_WATERMARK,
    CATEGORY,
    DERIVED_COLUMNS,
    SALE_COLUMNS_SQL,
    STORED_STAR,
    UP_TO_WATERMARK,
    facts_of,
    latest_members,
    merged_facts,
)
from forecourt.queries.deliveries_sql import VALID_FILE_RECORDS
from forecourt.queries.dimensions_sql import loaded_dimensions
from forecourt.queries.ingest_sql import BRONZE_WITHOUT_LEFTOVERS, INCREMENTAL_INGEST
from forecourt.queries.star_sql import MEMBERS_AND_MEASURES, refreshed_star
from forecourt.schemas import BRANCH, DEALER, DIMENSIONS, ID_COLUMNS, Dimension

_IDS = ", ".join(ID_COLUMNS)


def _initial_load(source: str) -> str:
    return f"""
    WITH silver AS (SELECT *, {DERIVED_COLUMNS} FROM {source} WHERE date_id IS NOT NULL)
    SELECT {MEMBERS_AND_MEASURES}
    FROM (SELECT * EXCLUDE (branch_name, dealer_name) FROM silver)
    LEFT JOIN (SELECT DISTINCT branch_id, branch_name FROM silver) USING (branch_id)
    LEFT JOIN (SELECT DISTINCT dealer_id, dealer_name FROM silver) USING (dealer_id)"""


def _incremental_load(bronze_sql: str) -> str:
    """Build a WITH clause with a CTE for each table after an incremental load."""
    return f"""
    WITH bronze AS ({bronze_sql}),
    silver AS (SELECT {SALE_COLUMNS_SQL}, {DERIVED_COLUMNS} FROM bronze),
    {loaded_dimensions("silver")},
    fact_sales AS ({merged_facts(facts_of("silver", prefix=""))})"""


def _name_joins(d: Dimension) -> str:
    """Build joins that add a member's current name and name as of the sale date to ``sales``."""
    attribute = d.attribute
    return f"""
    LEFT JOIN (SELECT {d.id}, {attribute} FROM ({latest_members("sales", d)})) USING ({d.id})
    LEFT JOIN (
        SELECT {d.id}, date_id, last(max({attribute}) IGNORE NULLS)
               OVER (PARTITION BY {d.id} ORDER BY date_id) AS {attribute}_then
        FROM sales GROUP BY {d.id}, date_id) USING ({d.id}, date_id)"""


WAREHOUSE_FIRST_RUN = _initial_load("car_sales_source")

WAREHOUSE_FROM_FILES = f"""
SELECT date_id, count(*) AS fact_rows, sum(revenue)::BIGINT AS revenue
FROM ({_initial_load(f"({VALID_FILE_RECORDS})")}) GROUP BY ALL"""

WAREHOUSE_INCREMENTAL_RUN = f"""{_incremental_load(INCREMENTAL_INGEST)}
SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold
FROM fact_sales {" ".join(f"LEFT JOIN {d.table} USING ({d.key})" for d in DIMENSIONS)}"""

WAREHOUSE_SLICE_LOADS = refreshed_star(
    f"(SELECT *, {DERIVED_COLUMNS} FROM car_sales_source WHERE date_id IS NOT NULL)"
)

WAREHOUSE_RESTART = _incremental_load(BRONZE_WITHOUT_LEFTOVERS) + " UNION ALL ".join(
    f"\nSELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("bronze", "silver", *(d.table for d in DIMENSIONS), "fact_sales")
)

_BRONZE_LOAD = _incremental_load("FROM car_sales_bronze")

_TABLES_BEFORE_STAGE = {
    "silver": "(FROM silver LIMIT 0)",
    **{d.table: f"stored_{d.table}" for d in DIMENSIONS},
    "fact_sales": "stored_fact",
}

WAREHOUSE_SINGLE_STAGES = _BRONZE_LOAD + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{table}' AS table_name, count(*) AS row_count,
           {"NULL" if table.startswith("dim_") else "sum(revenue)"}::BIGINT AS revenue
    FROM {table if table_index <= stage_index else initial_table}"""
    for stage_index, stage in enumerate(_TABLES_BEFORE_STAGE)
    for table_index, (table, initial_table) in enumerate(_TABLES_BEFORE_STAGE.items())
)

WAREHOUSE_WIDE_HISTORY_LOAD = f"""
WITH sales AS ({BRONZE_WITHOUT_LEFTOVERS})
SELECT {_IDS}, branch_name, branch_name_then, dealer_name, dealer_name_then,
       {CATEGORY} AS model_category, revenue, units_sold, {ABOVE_WATERMARK} AS is_new
FROM (SELECT * EXCLUDE (branch_name, dealer_name) FROM sales)
{_name_joins(BRANCH)} {_name_joins(DEALER)}"""

WAREHOUSE_ADOPT_CATALOG = _BRONZE_LOAD + " UNION ALL ".join(
    f"""
    SELECT '{d.table}' AS table_name, {d.id} AS member_id, {d.key} AS surrogate_key, previous_key,
           count(outcome) AS fact_rows
    FROM {d.table} LEFT JOIN fact_sales USING ({d.key}) GROUP BY ALL"""
    for d in DIMENSIONS
)

WAREHOUSE_RESTATEMENT = f"""
WITH facts AS (
    SELECT {_IDS}, revenue, units_sold, true AS was, NOT {UP_TO_WATERMARK} AS stays FROM {STORED_STAR}
    UNION ALL
    SELECT {_IDS}, revenue, units_sold, false, true FROM car_sales_source WHERE {UP_TO_WATERMARK})
SELECT {_IDS}, count(*) FILTER (was) AS facts_before, count(*) FILTER (stays) AS facts_after,
       coalesce(sum(revenue) FILTER (was), 0)::BIGINT AS revenue_before,
       coalesce(sum(revenue) FILTER (stays), 0)::BIGINT AS revenue_after,
       coalesce(sum(units_sold) FILTER (was), 0)::BIGINT AS units_before,
       coalesce(sum(units_sold) FILTER (stays), 0)::BIGINT AS units_after
FROM facts GROUP BY ALL"""
