"""DuckDB reference SQL for the model queries that have a single correct result."""

from __future__ import annotations

DEALER_IDENTITY_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id, trim(regexp_replace(
        translate(dealer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ' +', ' ', 'g'), ' ') AS name
    FROM car_sales_source WHERE dealer_id IS NOT NULL),
reach(dealer_id, reached) AS (
    SELECT dealer_id, dealer_id FROM names
    UNION
    SELECT reach.dealer_id, other.dealer_id
    FROM reach JOIN names own ON own.dealer_id = reached
    JOIN names other ON other.name = own.name AND own.name <> '')
SELECT dealer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach GROUP BY ALL"""
