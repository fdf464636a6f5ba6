"""DuckDB reference SQL for the business reports."""

from __future__ import annotations

from forecourt.queries.common_sql import CALENDAR_DATE, UNIT_PRICE, STORED_STAR

_FACTS = f"(SELECT *, {CALENDAR_DATE} AS d FROM {STORED_STAR})"

BRANCH_YEAR_REPORT = f"""
SELECT sale_year, branch_name, sum({UNIT_PRICE}) AS total_unit, count(*) AS row_count
FROM car_sales_bronze GROUP BY ALL ORDER BY sale_year NULLS FIRST, total_unit DESC NULLS LAST"""

UNIT_PRICE_OUTLIERS = f"""
SELECT *, if(revenue_per_unit > model_median, 'high', 'low') AS direction FROM (
    SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold,
           {UNIT_PRICE} AS revenue_per_unit,
           median({UNIT_PRICE}) OVER (PARTITION BY model_id) AS model_median
    FROM car_sales_bronze WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
    QUALIFY count(*) OVER (PARTITION BY model_id) >= 3)
WHERE revenue_per_unit > 3 * model_median OR revenue_per_unit < model_median / 3"""

STAR_SALES_ROLLUP = f"""
SELECT (3 - bit_count(grouping(calendar_year, calendar_quarter, model_category)))::INT AS depth,
       calendar_year, calendar_quarter, model_category, count(*) AS fact_rows,
       sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
       count(DISTINCT model_id) AS models
FROM (SELECT *, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter FROM {_FACTS})
GROUP BY ROLLUP (calendar_year, calendar_quarter, model_category)"""

CATEGORY_ROLLING_SALES = f"""
WITH sold AS (FROM {_FACTS} WHERE model_category IS NOT NULL AND d IS NOT NULL),
days AS (
    SELECT model_category, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
    FROM sold GROUP BY model_category),
daily AS (
    SELECT model_category, d AS calendar_date, coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM days LEFT JOIN sold USING (model_category, d) GROUP BY ALL)
SELECT *, sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS revenue_7d,
       sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS revenue_28d
FROM daily WINDOW by_day AS (PARTITION BY model_category ORDER BY calendar_date)"""

PRICE_VOLUME_BRIDGE = f"""
WITH years AS (
    SELECT model_category, year(d)::INT AS calendar_year, model_id, sum(revenue) AS r1,
           sum(units_sold) AS u1
    FROM {_FACTS} WHERE revenue > 0 AND units_sold > 0 AND model_id IS NOT NULL
                        AND model_category IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
years_before AS (
    SELECT model_category, calendar_year + 1 AS calendar_year, model_id, r1 AS r0, u1 AS u0
    FROM years)
SELECT model_category, calendar_year, (sum(r1) - sum(r0))::BIGINT AS revenue_change,
       coalesce(sum((r1 / u1 - r0 / u0) * u1), 0) AS price_effect,
       coalesce(sum((u1 - u0) * r0 / u0), 0) AS volume_effect,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0)::BIGINT AS new_model_revenue,
       coalesce(sum(r0) FILTER (r1 IS NULL), 0)::BIGINT AS dropped_model_revenue
FROM years FULL JOIN years_before USING (model_category, calendar_year, model_id)
GROUP BY ALL HAVING count(r1) > 0 AND count(r0) > 0"""

DEALER_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT dealer_id, date_trunc('month', d) AS m, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM {_FACTS} WHERE dealer_id IS NOT NULL AND d IS NOT NULL GROUP BY ALL)
SELECT now.dealer_id, year(now.m)::INT AS calendar_year, month(now.m)::INT AS calendar_month,
       now.revenue,
       sum(now.revenue) OVER (PARTITION BY now.dealer_id, year(now.m) ORDER BY now.m)::BIGINT
           AS revenue_ytd,
       (now.revenue - m1.revenue) / m1.revenue AS growth_month,
       (now.revenue - m12.revenue) / m12.revenue AS growth_year
FROM months now
LEFT JOIN (FROM months WHERE revenue > 0) m1
    ON m1.dealer_id = now.dealer_id AND m1.m = now.m - INTERVAL 1 MONTH
LEFT JOIN (FROM months WHERE revenue > 0) m12
    ON m12.dealer_id = now.dealer_id AND m12.m = now.m - INTERVAL 1 YEAR"""

TOP_MODELS_PER_DEALER = f"""
WITH sold AS (
    SELECT dealer_id, model_id, coalesce(sum(revenue), 0)::BIGINT AS revenue,
           coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM {_FACTS} WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL)
SELECT dealer_id, row_number() OVER (dealer ORDER BY revenue DESC, model_id)::INT AS model_rank,
       model_id, revenue, units_sold,
       if(sum(revenue) OVER dealer > 0, revenue / sum(revenue) OVER dealer, NULL) AS revenue_share
FROM sold WINDOW dealer AS (PARTITION BY dealer_id) QUALIFY model_rank <= 3"""

CATEGORY_MARKET_SHARE = f"""
WITH sold AS (
    SELECT year(d)::INT AS calendar_year, model_category, dealer_id,
           sum(units_sold)::BIGINT AS units_sold
    FROM {_FACTS} WHERE units_sold > 0 AND dealer_id IS NOT NULL AND model_category IS NOT NULL
                        AND d IS NOT NULL GROUP BY ALL)
SELECT *, units_sold / sum(units_sold) OVER market AS market_share,
       rank() OVER (market ORDER BY units_sold DESC) AS dealer_rank
FROM sold WINDOW market AS (PARTITION BY calendar_year, model_category)"""

BRANCH_REVENUE_PARETO = f"""
WITH branches AS (
    SELECT branch_id, sum(revenue)::BIGINT AS revenue FROM {_FACTS} WHERE branch_id IS NOT NULL
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER best_first AS branch_rank, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS everything
    FROM branches WHERE revenue > 0 WINDOW best_first AS (ORDER BY revenue DESC, branch_id))
SELECT branch_id, revenue, branch_rank, so_far / everything AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

BRANCH_COHORT_RETENTION = f"""
WITH sold AS (
    SELECT *, min(date_trunc('quarter', d)) OVER (PARTITION BY branch_id) AS cohort FROM {_FACTS}
    WHERE units_sold > 0 AND branch_id IS NOT NULL AND d IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT branch_id) AS cohort_branches FROM sold GROUP BY ALL)
SELECT year(cohort)::INT AS cohort_year, quarter(cohort)::INT AS cohort_quarter,
       date_diff('quarter', cohort, d)::INT AS quarters_since, cohort_branches,
       count(DISTINCT branch_id) AS active_branches, active_branches / cohort_branches AS retention,
       coalesce(sum(revenue), 0)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM sold JOIN sizes USING (cohort) GROUP BY 1, 2, 3, 4"""
