"""DuckDB reference SQL for the fact queries."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    BRONZE_FACTS,
    FACT_KEYS_SQL,
    UNIT_PRICE,
    merged_facts,
    same,
    with_min_keys,
)
from forecourt.schemas import FACT_KEYS

FACT_INITIAL_LOAD = BRONZE_FACTS

FACT_MERGE = merged_facts(BRONZE_FACTS)

FACT_MERGE_SET_ASIDE = f"""
FROM ({BRONZE_FACTS}) SEMI JOIN (FROM ({FACT_MERGE}) WHERE outcome = 'conflict') USING ({FACT_KEYS_SQL})"""

FACT_VERSION_CHANGES = f"""
SELECT {FACT_KEYS_SQL}, revenue, units_sold, count(*) FILTER (version = 0) AS copies_before,
       count(*) FILTER (version = 1) AS copies_after
FROM (SELECT *, 0 AS version FROM stored_fact
      UNION ALL BY NAME SELECT *, 1 AS version FROM ({FACT_MERGE}))
GROUP BY ALL HAVING copies_before <> copies_after"""

FACT_MERGE_CONFLICTS = f"""
SELECT {FACT_KEYS_SQL}, candidate_rows, stored_rows, distinct_figures
FROM (SELECT {FACT_KEYS_SQL}, count(*) AS candidate_rows,
             count(DISTINCT [revenue, units_sold]) AS distinct_figures
      FROM ({BRONZE_FACTS}) GROUP BY ALL)
JOIN (SELECT {FACT_KEYS_SQL}, count(*) AS stored_rows FROM stored_fact GROUP BY ALL) USING ({FACT_KEYS_SQL})
WHERE candidate_rows > 1"""

FACT_GRAIN_SYNC = f"""
WITH summed AS (
    SELECT {FACT_KEYS_SQL}, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM {with_min_keys("car_sales_bronze")} GROUP BY ALL),
old AS (
    SELECT {FACT_KEYS_SQL}, count(*) AS old_rows, first(revenue) AS old_revenue,
           first(units_sold) AS old_units
    FROM stored_fact GROUP BY ALL)
SELECT summed.*, {UNIT_PRICE} AS revenue_per_unit, CASE
    WHEN old_rows IS NULL THEN 'inserted'
    WHEN old_rows = 1 AND revenue IS NOT DISTINCT FROM old_revenue
         AND units_sold IS NOT DISTINCT FROM old_units THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM summed LEFT JOIN old ON {same("summed", "old", FACT_KEYS)}
UNION ALL
SELECT {FACT_KEYS_SQL}, NULL, NULL, NULL, 'deleted'
FROM old ANTI JOIN summed ON {same("summed", "old", FACT_KEYS)}"""
