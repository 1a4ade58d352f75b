"""Reference SQL (DuckDB dialect) for the metric-view queries with fixed outputs.

Built from the reference SQL of the sales fact and of the histories; ratios are
doubles computed as 100.0 * a / b (NULL when b is 0), as the views do.
"""

from __future__ import annotations

from aislehouse.plans.history_sql import (
    CUSTOMER_HISTORY_SQL,
    SITE_HISTORY_SQL,
    STAFF_HISTORY_SQL,
    WEB_ORDER_STATUS_HISTORY_SQL,
)
from aislehouse.plans.sales_sql import SALES_FACT_SQL


def _ratio(a: str, b: str, scale: str = "") -> str:
    num = f"{scale}CAST({a} AS DOUBLE)" if scale else f"CAST({a} AS DOUBLE)"
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE {num} / CAST({b} AS DOUBLE) END)"


def _money(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(28,2))"


_WEST = "('CA','OR','WA','NV','ID','MT','WY','UT','CO','AK','HI')"

_CURRENT = f"""
, current_customers AS (SELECT customer_id FROM ({CUSTOMER_HISTORY_SQL}) WHERE __END_AT IS NULL)
, current_sites AS (SELECT location_id, state FROM ({SITE_HISTORY_SQL}) WHERE __END_AT IS NULL)
, current_staff AS (SELECT user_id FROM ({STAFF_HISTORY_SQL}) WHERE __END_AT IS NULL)
"""

OMNICHANNEL_PERFORMANCE_SQL = (
    SALES_FACT_SQL
    + _CURRENT
    + f"""
, both_channels AS (
    SELECT customer_id FROM sales_fact WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(DISTINCT channel_key) > 1
)
, scoped AS (
    SELECT s.*, s.customer_id IN (SELECT customer_id FROM both_channels) AS is_both
    FROM sales_fact s
    JOIN current_customers c ON s.customer_id = c.customer_id
    JOIN current_sites l ON s.location_id = l.location_id
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel_key,
    {_money("sum(total_amount)")} AS total_revenue,
    {_money("sum(total_amount) FILTER (WHERE channel_key = 1)")} AS pos_revenue,
    {_money("sum(total_amount) FILTER (WHERE channel_key = 2)")} AS ecom_revenue,
    count(DISTINCT customer_id) FILTER (WHERE is_both) AS cross_channel_customers,
    {_ratio("count(DISTINCT customer_id) FILTER (WHERE is_both)", "count(DISTINCT customer_id)", "100.0 * ")}
        AS cross_channel_pct,
    {_money("sum(total_amount) FILTER (WHERE is_both)")} AS omnichannel_revenue,
    {_ratio("coalesce(sum(total_amount) FILTER (WHERE is_both), 0)", "sum(total_amount)", "100.0 * ")}
        AS omnichannel_revenue_pct,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT transaction_id) AS transactions
FROM scoped GROUP BY 1, 2
"""
)

STORE_NETWORK_SQL = (
    SALES_FACT_SQL
    + _CURRENT
    + f"""
, scoped AS (
    SELECT s.*, l.state FROM sales_fact s
    JOIN current_sites l ON s.location_id = l.location_id
    JOIN current_staff e ON s.employee_id = e.user_id
)
SELECT location_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
    {_money("sum(total_amount)")} AS store_revenue,
    {_money("sum(gross_profit)")} AS gross_profit,
    count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT employee_id) AS employees,
    {_ratio("sum(total_amount)", "count(DISTINCT employee_id)")} AS revenue_per_employee,
    {_ratio("sum(total_amount)", "count(DISTINCT employee_id) * count(DISTINCT CAST(order_date AS DATE))")}
        AS productivity_index,
    {_ratio("sum(total_amount)", "count(DISTINCT transaction_id)")} AS avg_transaction_value,
    CAST(sum(quantity) AS BIGINT) AS units,
    {_ratio("sum(gross_profit)", "sum(total_amount)", "100.0 * ")} AS gross_margin_pct,
    {_money(f"sum(total_amount) FILTER (WHERE state IN {_WEST})")} AS west_revenue
FROM scoped GROUP BY 1, 2
"""
)

ECOMMERCE_FULFILLMENT_METRICS_SQL = f"""
WITH orders AS (SELECT * FROM ({WEB_ORDER_STATUS_HISTORY_SQL}) WHERE __END_AT IS NULL),
customers AS (SELECT customer_id FROM ({CUSTOMER_HISTORY_SQL}) WHERE __END_AT IS NULL),
timed AS (
    SELECT o.*,
        CASE WHEN status IN ('shipped', 'completed') AND floor(epoch(updated_at)) >= floor(epoch(order_date))
             THEN (floor(epoch(updated_at)) - floor(epoch(order_date))) / 3600.0 END AS hours_to_ship
    FROM orders o JOIN customers c ON o.customer_id = c.customer_id
),
fact AS (
    SELECT *,
        CASE WHEN status = 'completed'
             THEN datediff('day', CAST(order_date AS DATE), CAST(updated_at AS DATE)) END AS days_to_complete,
        hours_to_ship <= 24 AS same_day, hours_to_ship <= 48 AS next_day,
        status = 'completed' AND fulfillment_status = 'delivered' AS is_successful,
        CASE WHEN estimated_delivery_date IS NULL THEN NULL
             WHEN status = 'completed' THEN actual_delivery_date <= estimated_delivery_date
             WHEN estimated_delivery_date < DATE '2024-12-31' THEN FALSE END AS on_time
    FROM timed
)
SELECT fulfillment_location_id, status, CAST(date_trunc('month', order_date) AS DATE) AS month,
    count(DISTINCT order_id) AS orders,
    CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_value,
    {_ratio("sum(total_amount)", "count(DISTINCT order_id)")} AS avg_order_value,
    avg(hours_to_ship) AS avg_hours_to_ship,
    avg(days_to_complete) AS avg_days_to_complete,
    count(*) FILTER (WHERE same_day) AS same_day_count,
    {_ratio("count(*) FILTER (WHERE same_day)", "count(DISTINCT order_id)", "100.0 * ")} AS same_day_pct,
    count(*) FILTER (WHERE next_day) AS next_day_count,
    {_ratio("count(*) FILTER (WHERE next_day)", "count(DISTINCT order_id)", "100.0 * ")} AS next_day_pct,
    count(*) FILTER (WHERE is_successful) AS successful,
    {_ratio("count(*) FILTER (WHERE is_successful)", "count(DISTINCT order_id)", "100.0 * ")} AS success_pct,
    count(*) FILTER (WHERE on_time) AS on_time_count,
    {_ratio("count(*) FILTER (WHERE on_time)", "count(on_time)", "100.0 * ")} AS on_time_pct
FROM fact GROUP BY 1, 2, 3
"""
