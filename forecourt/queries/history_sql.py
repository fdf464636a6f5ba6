"""DuckDB reference SQL for the history queries."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    UNIT_PRICE,
    UP_TO_WATERMARK,
    surrogate_key_sql,
    max_key_sql,
)
from forecourt.queries.ingest_sql import BRONZE_WITHOUT_LEFTOVERS
from forecourt.schemas import BRANCH, BRANCH_OWNERSHIP, DEALER, Dimension


def _daily_names(sales: str, d: Dimension) -> str:
    return f"""
    SELECT {d.id}, date_id, max({d.attribute}) AS name FROM {sales}
    WHERE {d.id} IS NOT NULL AND {d.attribute} IS NOT NULL AND date_id IS NOT NULL GROUP BY ALL"""


def _versions(sales: str, d: Dimension) -> str:
    window_spec = f"(PARTITION BY {d.id} ORDER BY date_id)"
    return f"""
    SELECT {d.id}, row_number() OVER {window_spec}::INT AS version_no, name AS {d.attribute},
           date_id AS valid_from, lead(date_id) OVER {window_spec} AS valid_to
    FROM (FROM ({_daily_names(sales, d)})
          QUALIFY name IS DISTINCT FROM lag(name) OVER {window_spec})"""


DEALER_NAME_HISTORY = f"""
SELECT *, valid_to IS NULL AS is_current FROM ({_versions("car_sales_source", DEALER)})"""

BRANCH_OWNERSHIP_HISTORY = f"""
SELECT *, valid_to IS NULL AS is_current FROM ({_versions("car_sales_source", BRANCH_OWNERSHIP)})"""

_IDENTITY = ("branch_id", "valid_from")

_BRONZE_HISTORY = f"""
SELECT branch_id, valid_from, branch_name AS old_name, valid_to AS old_valid_to,
       {surrogate_key_sql(_IDENTITY)} AS version_key
FROM ({_versions(f"(FROM car_sales_bronze WHERE {UP_TO_WATERMARK})", BRANCH)})"""

BRANCH_HISTORY_MERGE = f"""
WITH earlier AS ({_BRONZE_HISTORY}),
at_once AS ({_versions(f"({BRONZE_WITHOUT_LEFTOVERS})", BRANCH)})
SELECT version_key, branch_id, branch_name, valid_from, valid_to,
       if(valid_to IS DISTINCT FROM old_valid_to, 'closed', 'kept') AS outcome
FROM at_once JOIN earlier USING (branch_id, valid_from)
UNION ALL
SELECT {surrogate_key_sql(_IDENTITY, max_key_sql("earlier", "version_key"))},
       branch_id, branch_name, valid_from, valid_to, 'inserted'
FROM at_once ANTI JOIN earlier USING (branch_id, valid_from)"""

BRANCH_HISTORY_RESYNC = f"""
WITH earlier AS ({_BRONZE_HISTORY}),
anew AS ({_versions(f"(FROM car_sales_source WHERE {UP_TO_WATERMARK})", BRANCH)})
SELECT version_key, branch_id, branch_name, valid_from, valid_to,
       if(branch_name = old_name AND valid_to IS NOT DISTINCT FROM old_valid_to,
          'kept', 'corrected') AS outcome
FROM anew JOIN earlier USING (branch_id, valid_from)
UNION ALL
SELECT {surrogate_key_sql(_IDENTITY, max_key_sql("earlier", "version_key"))},
       branch_id, branch_name, valid_from, valid_to, 'inserted'
FROM anew ANTI JOIN earlier USING (branch_id, valid_from)"""

SALES_WITH_NAMES_AS_OF = f"""
WITH names AS ({_daily_names("car_sales_bronze", DEALER)}),
in_force AS (
    SELECT dealer_id, sold.date_id, arg_max(name, names.date_id) AS name_then
    FROM (SELECT DISTINCT dealer_id, date_id FROM car_sales_source) sold
    JOIN names USING (dealer_id)
    WHERE names.date_id <= sold.date_id GROUP BY ALL),
latest AS (SELECT dealer_id, arg_max(name, date_id) AS name_now FROM names GROUP BY ALL)
SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold, name_then, name_now
FROM car_sales_source
LEFT JOIN in_force USING (dealer_id, date_id)
LEFT JOIN latest USING (dealer_id)"""


def _as_of_version_join(d: Dimension) -> str:
    key_sql = surrogate_key_sql((d.id, "valid_from"))
    return f"""
    LEFT JOIN (SELECT *, {key_sql} AS version_key FROM ({_versions("car_sales_bronze", d)})) {d.name}
    ON {d.name}.{d.id} = sale.{d.id} AND date_id >= {d.name}.valid_from
       AND coalesce(date_id < {d.name}.valid_to, true)"""


FACT_HISTORY_KEYS = f"""
SELECT branch.version_key AS branch_version_key, dealer.version_key AS dealer_version_key,
       model_id, date_id, revenue, units_sold, {UNIT_PRICE} AS revenue_per_unit
FROM car_sales_bronze sale {_as_of_version_join(BRANCH)} {_as_of_version_join(DEALER)}"""
