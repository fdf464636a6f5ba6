"""Expected results of the star schema queries, in DuckDB SQL."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    FACT_KEYS_SQL,
    SILVER,
    STORED_STAR,
    max_used_key_sql,
    latest_members,
)
from forecourt.schemas import (
    BRANCH,
    DEALER,
    DIMENSIONS,
    FACT,
    FACT_KEYS,
    MEASURES,
    MEMBER_COLUMNS,
)

MEMBERS_AND_MEASURES = ", ".join((*MEMBER_COLUMNS, *MEASURES))

_GOLD_TABLES = [(d.table, f"stored_{d.table}", d.schema) for d in DIMENSIONS]
_GOLD_TABLES.append(("fact_sales", "stored_fact", FACT))

CATALOG_SETUP = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count
    FROM {stored_table}"""
    for name, stored_table, schema in _GOLD_TABLES
    for field in schema
)


def refreshed_star(silver: str) -> str:
    """Build SQL that returns one row per ``silver`` sale with the latest branch and dealer names."""
    return f"""
    SELECT {MEMBERS_AND_MEASURES}
    FROM (SELECT * EXCLUDE (branch_name, dealer_name) FROM {silver})
    LEFT JOIN ({latest_members(silver, BRANCH)}) USING (branch_id)
    LEFT JOIN ({latest_members(silver, DEALER)}) USING (dealer_id)"""


STAR_FULL_REFRESH = refreshed_star(SILVER)

STAR_INTEGRITY_CHECK = " UNION ALL ".join(f"""
    SELECT '{d.name}' AS dimension,
           (SELECT count(*) FROM stored_{d.table}) AS member_rows,
           (SELECT count(*) FROM stored_{d.table} WHERE {d.id} IS NULL) AS null_id_rows,
           (SELECT count({d.id})
            FROM (SELECT {d.id} FROM stored_{d.table} GROUP BY ALL HAVING count(*) > 1)
           ) AS repeated_ids,
           (SELECT count(*) FROM stored_{d.table} ANTI JOIN stored_fact USING ({d.key})
           ) AS unused_rows,
           count(*) - count({d.key}) AS null_key_facts,
           count({d.key}) AS orphan_facts,
           coalesce(sum(revenue), 0)::BIGINT AS unassigned_revenue
    FROM stored_fact ANTI JOIN stored_{d.table} USING ({d.key})""" for d in DIMENSIONS)

_LAYER_TOTALS = ", ".join(
    f"coalesce({aggregate} FILTER (layer = '{layer}'), 0)::BIGINT AS {layer}_{metric}"
    for metric, aggregate in (("rows", "count(*)"), ("revenue", "sum(revenue)"))
    for layer in ("source", "bronze", "fact")
)

LAYER_RECONCILIATION = f"""
WITH layers AS (
    SELECT 'source' AS layer, date_id, revenue FROM car_sales_source
    UNION ALL SELECT 'bronze', date_id, revenue FROM car_sales_bronze
    UNION ALL SELECT 'fact', date_id, revenue FROM {STORED_STAR})
SELECT *, CASE WHEN (bronze_rows, bronze_revenue) <> (source_rows, source_revenue) THEN 'bronze'
               WHEN (fact_rows, fact_revenue) <> (bronze_rows, bronze_revenue) THEN 'fact'
          END AS first_mismatch
FROM (SELECT date_id, {_LAYER_TOTALS} FROM layers GROUP BY date_id)"""

DIMENSION_DEDUPE_REKEY = f"""
SELECT coalesce(branch, dim_branch_key) AS dim_branch_key,
       coalesce(dealer, dim_dealer_key) AS dim_dealer_key,
       dim_date_key, dim_model_key, {", ".join(MEASURES)},
       coalesce(branch <> dim_branch_key OR dealer <> dim_dealer_key, false) AS is_rekeyed
FROM stored_fact""" + "".join(
    f"""
    LEFT JOIN (SELECT {d.key}, min({d.key}) OVER (PARTITION BY {d.id}) AS {d.name}
               FROM stored_{d.table} WHERE {d.id} IS NOT NULL) USING ({d.key})"""
    for d in (BRANCH, DEALER)
)

_KEY_EXISTS = {
    d.key: f"{d.key} IN (SELECT {d.key} FROM stored_{d.table})" for d in DIMENSIONS
}
_UNKNOWN_MEMBER_KEYS = {
    d.key: f"""coalesce((SELECT min({d.key}) FROM stored_{d.table} WHERE {d.id} IS NULL),
                        {max_used_key_sql(d)} + 1)"""
    for d in DIMENSIONS
}

FACT_UNKNOWN_MEMBERS = f"""
SELECT {", ".join(f"if({_KEY_EXISTS[key]}, {key}, {_UNKNOWN_MEMBER_KEYS[key]}) AS {key}" for key in FACT_KEYS)},
       {", ".join(MEASURES)}, ({" AND ".join(_KEY_EXISTS.values())}) IS NOT TRUE AS is_rekeyed
FROM stored_fact"""

ONE_BIG_TABLE = f"SELECT {FACT_KEYS_SQL}, {MEMBERS_AND_MEASURES} FROM {STORED_STAR}"

ONE_BIG_TABLE_REFRESH = f"""
WITH named AS (
    SELECT wide.*, if(b.branch_id IS NULL, wide.branch_name, b.branch_name) AS new_branch_name,
           if(d.dealer_id IS NULL, wide.dealer_name, d.dealer_name) AS new_dealer_name
    FROM (SELECT {MEMBERS_AND_MEASURES} FROM {STORED_STAR}) wide
    LEFT JOIN ({latest_members("car_sales_bronze", BRANCH)}) b ON wide.branch_id = b.branch_id
    LEFT JOIN ({latest_members("car_sales_bronze", DEALER)}) d ON wide.dealer_id = d.dealer_id)
SELECT * EXCLUDE (new_branch_name, new_dealer_name)
         REPLACE (new_branch_name AS branch_name, new_dealer_name AS dealer_name),
       named.branch_name IS DISTINCT FROM new_branch_name
           OR named.dealer_name IS DISTINCT FROM new_dealer_name AS is_updated
FROM named"""
