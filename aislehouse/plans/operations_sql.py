"""Reference SQL (DuckDB dialect) for sales reconciliation, stock return, payables, addresses and perfect orders.

Stock values are averaged here by cutting every version at each month's borders.
"""

from __future__ import annotations

from aislehouse.plans.history_sql import BUILD_INVENTORY_FACT_SQL
from aislehouse.plans.sales_sql import BUILD_SALES_FACT_SQL

RECONCILE_SALES_TOTALS_SQL = """
WITH tills AS (
    SELECT DISTINCT ON (txn_id) * FROM till_txns ORDER BY txn_id, last_update_dttm DESC, _source_file_path
),
headers AS (
    SELECT DISTINCT ON (order_id) order_id, subtotal + tax_amount AS header_amount
    FROM web_order_changes ORDER BY order_id, last_update_dttm DESC
),
line_sums AS (
    SELECT order_id, sum(line_total) AS lines_amount
    FROM (SELECT DISTINCT ON (line_id) * FROM web_order_lines) GROUP BY order_id
),
amounts AS (
    SELECT 1 AS channel_key, txn_id AS transaction_id, total_net AS header_amount,
        coalesce(list_sum([coalesce(l.line_total, 0) FOR l IN transaction_lines]), 0) AS lines_amount,
        coalesce(list_sum([coalesce(p.amount, 0) FOR p IN payments]), 0) - (total_net + total_tax) AS paid_gap
    FROM tills
    UNION ALL
    SELECT 2, coalesce(h.order_id, l.order_id), header_amount, coalesce(lines_amount, 0), NULL
    FROM headers h FULL JOIN line_sums l ON h.order_id = l.order_id
)
SELECT channel_key, transaction_id, CAST(header_amount AS DECIMAL(18,2)) AS header_amount,
    CAST(lines_amount AS DECIMAL(18,2)) AS lines_amount,
    CAST(lines_amount - header_amount AS DECIMAL(18,2)) AS lines_gap, CAST(paid_gap AS DECIMAL(18,2)) AS paid_gap
FROM amounts
WHERE header_amount IS NULL OR round(abs(lines_amount - header_amount), 2) > 0.01 OR round(abs(paid_gap), 2) > 0.01
"""

INVENTORY_RETURN_SQL = f"""
WITH versions AS (
    SELECT store_id, coalesce(cost_value, 0) AS cost_value, effective_from AS start,
        least(coalesce(effective_to, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS stop
    FROM ({BUILD_INVENTORY_FACT_SQL})
),
months AS (
    SELECT CAST(m AS TIMESTAMP) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
    FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(m)
),
stock AS (
    SELECT store_id, CAST(month AS DATE) AS month, date_diff('day', month, month_end) AS days,
        sum(CAST(cost_value AS DOUBLE) * date_diff('microsecond', greatest(start, month), least(stop, month_end))
            / date_diff('microsecond', month, month_end)) AS avg_stock_value,
        CAST(coalesce(sum(cost_value) FILTER (stop >= month_end), 0) AS DECIMAL(28,2)) AS closing_stock_value
    FROM versions JOIN months ON start < month_end AND stop > month
    GROUP BY ALL
),
sold AS (
    SELECT location_id AS store_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
        sum(total_amount) AS revenue, sum(cost_amount) AS cogs, sum(gross_profit) AS gross_profit
    FROM ({BUILD_SALES_FACT_SQL}) WHERE order_date < TIMESTAMP '2025-01-01' GROUP BY ALL
),
joined AS (
    SELECT store_id, month, days, avg_stock_value, closing_stock_value,
        CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(cogs, 0) AS DECIMAL(28,2)) AS cogs,
        CAST(coalesce(gross_profit, 0) AS DECIMAL(28,2)) AS gross_profit
    FROM stock LEFT JOIN sold USING (store_id, month)
)
SELECT store_id, month, avg_stock_value, closing_stock_value, revenue, cogs, gross_profit,
    CAST(cogs AS DOUBLE) / nullif(avg_stock_value, 0) AS turnover,
    days * avg_stock_value / nullif(CAST(cogs AS DOUBLE), 0) AS days_outstanding,
    100 * CAST(gross_profit AS DOUBLE) / nullif(avg_stock_value, 0) AS gmroi,
    CAST(closing_stock_value AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS stock_to_sales
FROM joined
"""

PAYABLES_SCHEDULE_SQL = """
WITH docs AS (
    SELECT DISTINCT ON (po_id) CAST(body->>'po_id' AS BIGINT) AS po_id, CAST(body->>'vendor_id' AS BIGINT) AS vendor_id,
        body->>'currency' AS currency, body
    FROM (SELECT * FROM supply_docs WHERE feed = 'purchase_order' AND json_valid(body) AND json_type(body) = 'OBJECT')
    WHERE body->>'po_id' IS NOT NULL AND body->>'last_update_dttm' IS NOT NULL
    ORDER BY po_id, CAST(body->>'last_update_dttm' AS TIMESTAMP) DESC, doc_path DESC, landed_at DESC
),
prices AS (
    SELECT po_id, CAST(line->>'po_line_id' AS BIGINT) AS po_line_id,
        CASE WHEN json_type(line->'unit_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(line->>'unit_price' AS DECIMAL(10,2)) END AS unit_price,
        coalesce(TRY_CAST(line->>'tax_rate' AS DECIMAL(5,2)), 0) AS tax_rate
    FROM (SELECT po_id, unnest(CAST(json_extract(body, '$.lines') AS JSON[])) AS line FROM docs)
),
grns AS (
    SELECT po_id, vendor_id, currency, unnest(CAST(json_extract(body, '$.receipts') AS JSON[])) AS grn FROM docs
),
received AS (
    SELECT po_id, vendor_id, currency, CAST(grn->>'grn_id' AS BIGINT) AS grn_id,
        CAST(grn->>'receipt_date' AS DATE) AS receipt_date, unnest(CAST(json_extract(grn, '$.lines') AS JSON[])) AS line
    FROM grns
),
terms AS (
    SELECT DISTINCT ON (payment_terms_id) payment_terms_id, days FROM small_masters
    WHERE payment_terms_id IS NOT NULL ORDER BY payment_terms_id, last_update_dttm DESC
),
vendors AS (
    SELECT DISTINCT ON (vendor_id) vendor_id, s.name, days FROM suppliers s LEFT JOIN terms USING (payment_terms_id)
    ORDER BY vendor_id, s.last_update_dttm DESC
),
priced AS (
    SELECT r.vendor_id, currency, r.grn_id, v.name, receipt_date + CAST(v.days AS INTEGER) AS due_date,
        -- Whole ten-thousandths of a cent, halves rounded away from zero.
        CAST((CAST(line->>'received_qty' AS BIGINT) - CAST(line->>'rejected_qty' AS BIGINT))
            * CAST(unit_price * 100 AS BIGINT) * CAST(10000 + tax_rate * 100 AS BIGINT) AS BIGINT) AS parts
    FROM received r
    LEFT JOIN prices p ON p.po_id = r.po_id AND p.po_line_id = CAST(line->>'po_line_id' AS BIGINT)
    LEFT JOIN vendors v ON v.vendor_id = r.vendor_id
)
SELECT vendor_id, currency, due_date, max(name) AS supplier_name, count(DISTINCT grn_id) AS receipts,
    CAST(sum(sign(parts) * ((abs(parts) + 5000) // 10000)) / 100 AS DECIMAL(28,2)) AS amount,
    count(*) FILTER (parts IS NULL) AS unpriced_lines
FROM priced GROUP BY vendor_id, currency, due_date
"""

CUSTOMER_SHIPPING_ADDRESS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (address_id) * FROM customer_addresses ORDER BY address_id, last_update_dttm DESC
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
        row_number() OVER (PARTITION BY customer_id ORDER BY last_update_dttm DESC, address_id) AS rank
    FROM latest WHERE is_default_shipping
)
SELECT c.customer_id, address_id AS default_address_id, line1 AS address_line1, line2 AS address_line2, city, state,
    postcode, country, line1 || ', ' || city || ', ' || state || ', ' || postcode AS full_address,
    coalesce(n, 0) AS default_addresses
FROM (SELECT DISTINCT customer_id FROM shopper_changes WHERE customer_id IS NOT NULL) c
LEFT JOIN ranked r ON r.customer_id = c.customer_id AND rank = 1
"""

PERFECT_ORDERS_SQL = """
WITH orders AS (
    SELECT DISTINCT ON (order_id) order_id, coalesce(estimated_delivery_date, CAST(order_date AS DATE)
        + CASE shipping_method WHEN 'standard' THEN 5 WHEN 'express' THEN 2 WHEN 'overnight' THEN 1 ELSE 7 END) AS promised
    FROM web_order_changes ORDER BY order_id, last_update_dttm DESC
),
arrived AS (
    SELECT * FROM (SELECT DISTINCT ON (shipment_id) * FROM shipment_changes ORDER BY shipment_id, last_update_dttm DESC)
    WHERE status = 'delivered'
),
delivered AS (
    SELECT order_line_id, sum(qty) AS qty, max(actual_delivery_date) AS delivery
    FROM (SELECT DISTINCT ON (shipment_line_id) * FROM shipment_lines) JOIN arrived USING (shipment_id)
    GROUP BY order_line_id
),
lines AS (
    SELECT order_id, l.qty - coalesce(l.cancelled_qty, 0) AS due, coalesce(d.qty, 0) AS got, delivery
    FROM (SELECT DISTINCT ON (line_id) * FROM web_order_lines) l LEFT JOIN delivered d ON order_line_id = line_id
),
totals AS (
    SELECT order_id, sum(due) AS due, sum(got) AS got, count(*) FILTER (got < due) AS short,
        count(*) FILTER (due > 0) AS wanted, max(delivery) AS last_delivery
    FROM lines GROUP BY order_id
),
flags AS (
    SELECT o.order_id, CAST(coalesce(due, 0) AS BIGINT) AS due_qty, CAST(coalesce(got, 0) AS BIGINT) AS delivered_qty,
        coalesce(short, 0) AS short_lines, CAST(last_delivery AS DATE) AS last_delivery,
        coalesce(wanted > 0 AND short = 0, FALSE) AS is_complete,
        coalesce(CAST(last_delivery AS DATE) <= CAST(promised AS DATE), FALSE) AS is_on_time
    FROM orders o LEFT JOIN totals t ON t.order_id = o.order_id
)
SELECT *, is_complete AND is_on_time AS is_perfect FROM flags
"""
