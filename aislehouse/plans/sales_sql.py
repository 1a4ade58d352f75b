"""Reference SQL (DuckDB dialect) for the sales fact and the reports over it.

These state, independently of the DataFrame code, what the sales jobs return;
the tests run them in DuckDB over the same Parquet tables and compare. Money
is computed in integer cents so that rounding is half away from zero, as
Spark's decimal ``round`` does (DuckDB's decimal division yields doubles).
"""

from __future__ import annotations

# Product columns (after the key) compared as text to break ties within one extract. Ties beyond the
# latest update and the name are left open by the rules (and absent from the tables), so any fixed order fits.
_PRODUCT_TEXT = [
    "sku", "upc", "name", "brand_id", "category_id", "uom_id", "open_food_facts_code", "quantity",
    "packaging", "nutrition_data", "base_cost", "base_price", "reorder_quantity", "shelf_life_days",
    "status", "created_at", "updated_at", "last_update_dttm", "_source_file_path",
]
# Web order header columns in feed order: tracked ones first, then untracked (updated_at, path).
_ORDER_TRACKED = [
    "order_number", "customer_id", "order_date", "delivery_address_id", "shipping_method", "payment_method_id",
    "currency", "subtotal", "tax_amount", "shipping_amount", "discount_amount", "total_amount",
    "fulfillment_status", "fulfillment_location_id", "estimated_delivery_date", "actual_delivery_date",
    "tracking_number", "carrier_id", "status", "created_at",
]
_ORDER_UNTRACKED = ["updated_at", "_source_file_path"]


def _text_desc(columns: list[str]) -> str:
    return ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in columns)


def round_div_cents(num: str, den: str) -> str:
    """round(num / den, 2) half away from zero, for num and den in cents, as DECIMAL(18,2)."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign(({num}) * ({den})) * floor((2 * abs({num}) + abs({den})) / (2 * abs({den}))) AS BIGINT) END)"
    )


SALES_FACT_SQL = f"""
WITH extracts AS (
    SELECT *,
        CASE WHEN _source_file_path LIKE '%HIST\\_%' ESCAPE '\\' THEN DATE '2000-01-01'
             ELSE TRY_CAST(regexp_extract(_source_file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) END AS version
    FROM product_extracts WHERE product_id IS NOT NULL
),
product_latest AS (
    SELECT product_id, base_cost, name FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY version DESC, updated_at DESC NULLS LAST, name DESC NULLS LAST, {_text_desc(_PRODUCT_TEXT)}
        ) AS rn
        FROM extracts WHERE version IS NOT NULL
    ) WHERE rn = 1
),
till AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY txn_id ORDER BY last_update_dttm DESC, _source_file_path DESC
        ) AS rn
        FROM till_txns WHERE txn_id IS NOT NULL
    ) WHERE rn = 1
),
till_paid AS (
    SELECT *, (
        SELECT p.method_id FROM (SELECT unnest(payments) AS p)
        ORDER BY p.amount DESC NULLS LAST, p.payment_id ASC NULLS LAST LIMIT 1
    ) AS payment_method_id
    FROM till
),
pos AS (
    SELECT 1 AS channel_key, t.txn_id AS transaction_id, l.txn_line_id AS line_id,
        t.txn_datetime AS order_date, l.product_id, t.customer_id, t.store_id AS location_id,
        t.cashier_user_id AS employee_id, t.payment_method_id, l.qty AS quantity,
        CAST(l.line_total * 100 AS BIGINT) AS total_c, CAST(l.line_discount * 100 AS BIGINT) AS discount_c,
        CAST(t.total_tax * 100 AS BIGINT) AS htax_c, CAST(t.total_net * 100 AS BIGINT) AS hnet_c,
        NULL::BIGINT AS tax_c, FALSE AS is_cancelled
    FROM (SELECT *, unnest(transaction_lines) AS l FROM till_paid) t
),
headers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY last_update_dttm DESC, {_text_desc(_ORDER_TRACKED + _ORDER_UNTRACKED)}
        ) AS rn
        FROM web_order_changes WHERE order_id IS NOT NULL AND last_update_dttm IS NOT NULL
    ) WHERE rn = 1
),
web_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY _source_file_path) AS rn
        FROM web_order_lines WHERE line_id IS NOT NULL
    ) WHERE rn = 1
),
web AS (
    SELECT 2 AS channel_key, l.order_id AS transaction_id, l.line_id, h.order_date, l.product_id,
        h.customer_id, h.fulfillment_location_id AS location_id, NULL::BIGINT AS employee_id,
        h.payment_method_id, l.qty AS quantity,
        CAST(l.line_total * 100 AS BIGINT) AS total_c, CAST(l.discount_amount * 100 AS BIGINT) AS discount_c,
        NULL::BIGINT AS htax_c, NULL::BIGINT AS hnet_c, CAST(l.tax_amount * 100 AS BIGINT) AS tax_c,
        l.cancelled_qty > 0 AS is_cancelled
    FROM web_lines l JOIN headers h ON l.order_id = h.order_id
),
lines AS (
    SELECT * FROM pos UNION ALL SELECT * FROM web
),
costed AS (
    SELECT l.*, CAST(l.quantity * p.base_cost * 100 AS BIGINT) AS cost_c
    FROM lines l LEFT JOIN product_latest p ON l.product_id = p.product_id
),
sales_fact AS (
    SELECT channel_key, transaction_id, line_id, order_date, product_id, customer_id, location_id,
        employee_id, payment_method_id, quantity,
        CAST(total_c / 100 AS DECIMAL(18,2)) AS total_amount,
        CAST(discount_c / 100 AS DECIMAL(18,2)) AS discount_amount,
        CAST((CASE WHEN channel_key = 1 THEN total_c - discount_c ELSE total_c - discount_c - tax_c END) / 100
             AS DECIMAL(18,2)) AS subtotal,
        CAST((CASE WHEN channel_key = 1 THEN {round_div_cents("(total_c - discount_c) * htax_c", "hnet_c")}
                   ELSE tax_c END) / 100 AS DECIMAL(18,2)) AS tax_amount,
        CAST(cost_c / 100 AS DECIMAL(18,2)) AS cost_amount,
        CAST((total_c - cost_c) / 100 AS DECIMAL(18,2)) AS gross_profit,
        CAST({round_div_cents("(total_c - cost_c) * 10000", "total_c")} / 100 AS DECIMAL(18,2)) AS margin_pct,
        is_cancelled,
        total_c,
        (total_c - cost_c) AS profit_c,
        {round_div_cents("(total_c - cost_c) * 10000", "total_c")} AS margin_c
    FROM costed
)
"""

SALES_BY_MONTH_CHANNEL_SQL = (
    SALES_FACT_SQL
    + f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    CASE channel_key WHEN 1 THEN 'POS' WHEN 2 THEN 'ECOM' END AS channel_name,
    count(DISTINCT transaction_id) AS transactions,
    CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
    CAST(sum(gross_profit) AS DECIMAL(28,2)) AS profit,
    CAST({round_div_cents("sum(margin_c)", "count(margin_c)")} / 100 AS DECIMAL(18,2)) AS avg_margin_pct
FROM sales_fact
WHERE year(order_date) >= 2023
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""
)

SALES_BY_CHANNEL_SQL = (
    SALES_FACT_SQL
    + f"""
SELECT channel_key, count(*) AS lines, count(DISTINCT transaction_id) AS transactions,
    CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
    CAST(sum(cost_amount) AS DECIMAL(28,2)) AS cost,
    CAST(sum(gross_profit) AS DECIMAL(28,2)) AS profit,
    CAST({round_div_cents("sum(margin_c)", "count(margin_c)")} / 100 AS DECIMAL(18,2)) AS avg_margin_pct
FROM sales_fact GROUP BY channel_key
"""
)

DAILY_REVENUE_SQL = (
    SALES_FACT_SQL
    + """
SELECT CAST(order_date AS DATE) AS full_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
    count(*) AS lines
FROM sales_fact WHERE year(order_date) = 2024 GROUP BY 1
"""
)

AUDIT_SALES_COUNTS_SQL = (
    SALES_FACT_SQL
    + """
SELECT 'all' AS scope, count(*) AS lines, count(DISTINCT (channel_key, transaction_id)) AS transactions,
    count(DISTINCT customer_id) AS customers
FROM sales_fact
UNION ALL
SELECT CAST(channel_key AS VARCHAR), count(*), count(DISTINCT (channel_key, transaction_id)),
    count(DISTINCT customer_id)
FROM sales_fact GROUP BY channel_key
"""
)

CUSTOMER_RETENTION_SQL = (
    SALES_FACT_SQL
    + """
, per_customer AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month,
        count(DISTINCT transaction_id) AS purchases
    FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT first_month, count(*) AS new_customers, count(*) FILTER (WHERE purchases > 1) AS repeat_customers,
    100.0 * count(*) FILTER (WHERE purchases > 1) / count(*) AS repeat_pct
FROM per_customer GROUP BY first_month
"""
)

BASKET_METRICS_SQL = (
    SALES_FACT_SQL
    + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel_key,
    CAST(sum(total_amount + discount_amount) AS DECIMAL(28,2)) AS gross_sales,
    CAST(sum(total_amount) AS DECIMAL(28,2)) AS net_sales,
    CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount,
    CAST(sum(quantity) AS DOUBLE) / count(DISTINCT transaction_id) AS units_per_transaction,
    CASE WHEN sum(total_amount + discount_amount) = 0 THEN NULL
         ELSE 100.0 * CAST(sum(discount_amount) AS DOUBLE) / CAST(sum(total_amount + discount_amount) AS DOUBLE) END
        AS discount_rate
FROM sales_fact GROUP BY 1, 2
"""
)

ORDER_FILL_RATE_SQL = """
WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY _source_file_path) AS rn
        FROM web_order_lines WHERE line_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(date_trunc('month', last_update_dttm) AS DATE) AS month, CAST(sum(qty) AS BIGINT) AS ordered,
    CAST(sum(shipped_qty) AS BIGINT) AS shipped,
    CASE WHEN sum(qty) = 0 THEN NULL ELSE 100.0 * sum(shipped_qty) / sum(qty) END AS fill_rate
FROM lines GROUP BY 1
"""

AUDIT_TIME_ORDER_SQL = """
SELECT count(*) AS checked, count(*) FILTER (WHERE updated_at < order_date) AS violations
FROM (SELECT DISTINCT * FROM web_order_changes) WHERE status IN ('shipped', 'completed')
"""

TRAILING_7DAY_CUSTOMERS_SQL = (
    SALES_FACT_SQL
    + """
, days AS (
    SELECT CAST(range AS DATE) AS day
    FROM range((SELECT min(CAST(order_date AS DATE)) FROM sales_fact),
               (SELECT max(CAST(order_date AS DATE)) FROM sales_fact) + INTERVAL 1 DAY, INTERVAL 1 DAY)
)
SELECT d.day, count(DISTINCT s.customer_id) AS customers_7d,
    CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS revenue_7d
FROM days d LEFT JOIN sales_fact s
    ON CAST(s.order_date AS DATE) BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.day
"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = (
    SALES_FACT_SQL
    + f"""
, top AS (
    SELECT product_id, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
        CAST(sum(gross_profit) AS DECIMAL(28,2)) AS profit, sum(total_c) AS revenue_c, sum(profit_c) AS profit_sum_c
    FROM sales_fact WHERE product_id IS NOT NULL GROUP BY product_id
    ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
)
SELECT t.product_id, p.name AS product_name, t.revenue, t.units, t.profit,
    CAST({round_div_cents("t.profit_sum_c * 10000", "t.revenue_c")} / 100 AS DECIMAL(18,2)) AS margin_pct
FROM top t LEFT JOIN product_latest p ON t.product_id = p.product_id
"""
)

BUILD_SALES_FACT_SQL = (
    SALES_FACT_SQL
    + """
SELECT channel_key, transaction_id, line_id, order_date, product_id, customer_id, location_id, employee_id,
    payment_method_id, quantity, total_amount, discount_amount, subtotal, tax_amount, cost_amount, gross_profit,
    margin_pct, is_cancelled
FROM sales_fact
"""
)
