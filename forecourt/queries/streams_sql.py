"""Expected results of the streaming queries after all input is processed, in DuckDB SQL."""

from __future__ import annotations

from forecourt.queries.common_sql import (
    CATEGORY,
    CALENDAR_DATE,
    DERIVED_COLUMNS,
    FACT_KEYS_SQL,
    UNIT_PRICE,
    SALE_COLUMNS_SQL,
    SILVER,
    surrogate_key_sql,
    max_key_sql,
    latest_members,
    with_min_keys,
)
from forecourt.queries.deliveries_sql import VALID_RECORDS
from forecourt.queries.dimensions_sql import loaded_dimensions
from forecourt.schemas import DEALER

STREAM_CSV_INGEST = VALID_RECORDS

STREAM_BRONZE_TO_SILVER = (
    f"SELECT {SALE_COLUMNS_SQL}, {DERIVED_COLUMNS}, loaded_at FROM car_sales_bronze"
)

STREAM_RETRY_DEDUPE = f"SELECT DISTINCT {SALE_COLUMNS_SQL} FROM car_sales_bronze"

STREAM_DEALER_UPSERT = f"""
WITH latest AS ({latest_members("car_sales_bronze", DEALER)})
SELECT dim_dealer_key, dealer_id,
       if(last_date_id IS NULL, old.dealer_name, latest.dealer_name) AS dealer_name,
       last_date_id, dim_dealer_key AS previous_key
FROM stored_dim_dealer old LEFT JOIN latest USING (dealer_id)
UNION ALL
SELECT {surrogate_key_sql([DEALER.id], max_key_sql("stored_dim_dealer", DEALER.key))}, *, NULL
FROM latest ANTI JOIN stored_dim_dealer USING (dealer_id)"""


def _streamed_facts(prefix: str) -> str:
    return f"""
    WITH keyed AS (
        SELECT {FACT_KEYS_SQL}, revenue, units_sold, {UNIT_PRICE} AS revenue_per_unit, loaded_at
        FROM {with_min_keys("car_sales_bronze", prefix)}),
    winners AS (
        FROM keyed WHERE COLUMNS('_key$') IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {FACT_KEYS_SQL}
            ORDER BY loaded_at DESC, revenue DESC NULLS LAST, units_sold DESC NULLS LAST) = 1)
    FROM winners UNION ALL BY NAME FROM stored_fact ANTI JOIN winners USING ({FACT_KEYS_SQL})"""


STREAM_FACT_UPSERT = _streamed_facts(prefix="stored_")

STREAM_PARKED_REPLAY = (
    f"WITH {loaded_dimensions(SILVER)} FROM ({_streamed_facts(prefix='')})"
)

STREAM_WEEKLY_CATEGORY_SALES = f"""
SELECT date_trunc('week', {CALENDAR_DATE})::DATE AS week_start, {CATEGORY} AS model_category,
       count(*) AS sale_rows, sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM car_sales_bronze WHERE {CALENDAR_DATE} IS NOT NULL GROUP BY ALL"""
