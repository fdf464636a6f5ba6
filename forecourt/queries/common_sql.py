"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from forecourt.operators.keys import BUCKET_HEX_DIGITS, NUM_KEY_BUCKETS
from forecourt.schemas import DIMENSIONS, FACT_KEYS, SALE_COLUMNS, Dimension

SALE_COLUMNS_SQL = ", ".join(SALE_COLUMNS)
FACT_KEYS_SQL = ", ".join(FACT_KEYS)

CATEGORY = "string_split(model_id, '-')[1]"
UNIT_PRICE = "revenue / nullif(units_sold, 0)"
DERIVED_COLUMNS = f"{CATEGORY} AS model_category, {UNIT_PRICE} AS revenue_per_unit"

CALENDAR_DATE = """CASE WHEN regexp_full_match(date_id, 'DT[0-9]{8}') AND date_id NOT LIKE 'DT0000%'
    THEN try_strptime(date_id, 'DT%Y%m%d')::DATE END"""
PERIOD = f"coalesce(left(({CALENDAR_DATE})::VARCHAR, 7), 'other')"

WATERMARK = "(SELECT max(last_load) FROM load_watermark)"
ABOVE_WATERMARK = f"coalesce(date_id > {WATERMARK}, date_id IS NOT NULL)"
UP_TO_WATERMARK = f"coalesce(date_id <= {WATERMARK}, false)"

SILVER = f"(SELECT *, {DERIVED_COLUMNS} FROM car_sales_bronze)"

STORED_STAR = """stored_fact
LEFT JOIN stored_dim_branch USING (dim_branch_key)
LEFT JOIN stored_dim_dealer USING (dim_dealer_key)
LEFT JOIN stored_dim_model USING (dim_model_key)
LEFT JOIN stored_dim_date USING (dim_date_key)"""


def same(left: str, right: str, columns: Sequence[str] = SALE_COLUMNS) -> str:
    """Build a null-safe equality condition on ``columns`` between two table aliases."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def facts_of(sales: str, prefix: str = "stored_") -> str:
    """Build a query with one fact per sale and combination of matching ``<prefix>dim_*`` rows."""
    return f"""
    SELECT {FACT_KEYS_SQL}, revenue, units_sold, {UNIT_PRICE} AS revenue_per_unit
    FROM {sales}
    LEFT JOIN {prefix}dim_branch USING (branch_id)
    LEFT JOIN {prefix}dim_dealer USING (dealer_id)
    LEFT JOIN {prefix}dim_model USING (model_id)
    LEFT JOIN {prefix}dim_date USING (date_id)"""


BRONZE_FACTS = facts_of("car_sales_bronze")


def with_min_keys(sales: str, prefix: str = "stored_") -> str:
    """Build SQL joining ``sales`` to the lowest key per id in each ``<prefix>dim_*`` table."""
    return sales + "".join(f"""
        LEFT JOIN (SELECT {d.id}, min({d.key}) AS {d.key} FROM {prefix}{d.table} GROUP BY ALL)
        USING ({d.id})""" for d in DIMENSIONS)


def merged_facts(incoming_sql: str) -> str:
    """Build a query for the result of upserting the ``incoming_sql`` rows into ``stored_fact``."""
    return f"""
    WITH incoming AS ({incoming_sql}),
    offers AS (
        SELECT {FACT_KEYS_SQL}, count(*) AS variants, max(revenue) AS new_revenue,
               max(units_sold) AS new_units, max(revenue_per_unit) AS new_price
        FROM (SELECT DISTINCT * FROM incoming) GROUP BY ALL)
    SELECT {FACT_KEYS_SQL},
           if(variants = 1, new_revenue, revenue) AS revenue,
           if(variants = 1, new_units, units_sold) AS units_sold,
           if(variants = 1, new_price, revenue_per_unit) AS revenue_per_unit,
           CASE WHEN variants = 1 THEN 'matched' WHEN variants > 1 THEN 'conflict'
                ELSE 'untouched' END AS outcome
    FROM stored_fact LEFT JOIN offers USING ({FACT_KEYS_SQL})
    UNION ALL
    SELECT *, 'inserted' FROM incoming ANTI JOIN stored_fact USING ({FACT_KEYS_SQL})"""


def latest_members(sales: str, dimension: Dimension) -> str:
    """Build a query for the attribute and ``last_date_id`` of each non-null id's latest sale."""
    member_columns = ", ".join(dimension.member_columns)
    return f"""
    SELECT {member_columns}, date_id AS last_date_id FROM {sales} WHERE {dimension.id} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {dimension.id}
        ORDER BY date_id DESC, {dimension.member_columns[-1]} DESC NULLS LAST) = 1"""


def max_key_sql(table: str, key: str) -> str:
    """Build a subquery for a table's maximum key, with a lower bound of 0."""
    return f"(SELECT greatest(max({key}), 0) FROM {table})"


def max_used_key_sql(dimension: Dimension) -> str:
    """Build an expression for the maximum key across the stored dimension and fact tables."""
    tables = (f"stored_{dimension.table}", "stored_fact")
    return (
        f"greatest({', '.join(max_key_sql(table, dimension.key) for table in tables)})"
    )


def surrogate_key_sql(key_columns: Sequence[str], offset: str = "0") -> str:
    """Build an expression that derives a surrogate key above ``offset`` from ``key_columns``."""
    bucket = f"('0x' || md5(concat_ws('|', {', '.join(key_columns)}))[:{BUCKET_HEX_DIGITS}])::BIGINT"
    order_by = ", ".join(f"{name} NULLS FIRST" for name in key_columns)
    row_index = f"(row_number() OVER (PARTITION BY {bucket} ORDER BY {order_by}) - 1)"
    return f"{row_index} * {NUM_KEY_BUCKETS} + {bucket} + 1 + {offset}"
