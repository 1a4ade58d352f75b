"""Reference SQL (DuckDB dialect) for the purchase and transfer facts built from landed documents.

Documents are parsed with DuckDB's JSON functions; a value of the wrong type
(a price with a decimal comma) reads as NULL. A document is one landing (path
and landing time); each order's current document has the greatest
``last_update_dttm``, ties broken by path then landing time.
"""

from __future__ import annotations

from aislehouse.plans.sales_sql import round_div_cents

_PRODUCT_COST = r"""
extracts AS (
    SELECT *,
        CASE WHEN _source_file_path LIKE '%HIST\_%' ESCAPE '\' THEN DATE '2000-01-01'
             ELSE TRY_CAST(regexp_extract(_source_file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS version
    FROM product_extracts WHERE product_id IS NOT NULL
),
product AS (
    SELECT product_id, arg_max_null(base_cost, (version, updated_at, name)) AS base_cost
    FROM extracts WHERE version IS NOT NULL GROUP BY product_id
)"""

_DOCS = """
docs AS (
    SELECT DISTINCT ON (doc_path, landed_at) doc_path, landed_at, feed, body
    FROM supply_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)"""

BUILD_PURCHASE_FACT_SQL = f"""
WITH {_PRODUCT_COST.strip()},
{_DOCS.strip()},
headers AS (
    SELECT doc_path, landed_at,
        TRY_CAST(body->>'po_id' AS BIGINT) AS po_id, TRY_CAST(body->>'vendor_id' AS BIGINT) AS vendor_id,
        TRY_CAST(body->>'order_date' AS DATE) AS order_date, TRY_CAST(body->>'expected_date' AS DATE) AS expected_date,
        body->>'status' AS status, TRY_CAST(body->>'last_update_dttm' AS TIMESTAMP) AS last_update_dttm, body
    FROM docs WHERE feed = 'purchase_order'
),
current_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY po_id ORDER BY last_update_dttm DESC, doc_path DESC, landed_at DESC
        ) AS rn
        FROM headers WHERE po_id IS NOT NULL AND last_update_dttm IS NOT NULL
    ) WHERE rn = 1
),
lines AS (
    SELECT h.*, unnest(CAST(json_extract(h.body, '$.lines') AS JSON[])) AS line FROM current_docs h
),
typed AS (
    SELECT TRY_CAST(line->>'po_line_id' AS BIGINT) AS po_line_id, po_id, vendor_id,
        TRY_CAST(line->>'product_id' AS BIGINT) AS product_id, TRY_CAST(line->>'ordered_qty' AS BIGINT) AS ordered_qty,
        CASE WHEN json_type(line->'unit_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN TRY_CAST(line->>'unit_price' AS DECIMAL(10,2)) END AS unit_price,
        TRY_CAST(line->>'tax_rate' AS DECIMAL(5,2)) AS tax_rate, order_date, expected_date, status
    FROM lines
),
costed AS (
    SELECT t.*, p.base_cost, CAST(round(t.ordered_qty * t.unit_price, 2) AS DECIMAL(18,2)) AS subtotal
    FROM typed t LEFT JOIN product p ON t.product_id = p.product_id
),
taxed AS (
    SELECT *, CAST({round_div_cents("CAST(subtotal * 100 AS BIGINT) * CAST(coalesce(tax_rate, 0) * 100 AS BIGINT)", "10000")}
        / 100 AS DECIMAL(18,2)) AS tax_amount
    FROM costed
)
SELECT po_line_id, po_id, vendor_id, product_id, ordered_qty, unit_price, subtotal, tax_amount,
    CAST(subtotal + tax_amount AS DECIMAL(18,2)) AS total_amount,
    CAST(unit_price - base_cost AS DECIMAL(18,2)) AS unit_variance,
    CAST((unit_price - base_cost) * ordered_qty AS DECIMAL(18,2)) AS total_variance,
    CAST(datediff('day', order_date, expected_date) AS INTEGER) AS expected_lead_days,
    status AS header_status, status = 'received' AS is_received
FROM taxed
"""

BUILD_TRANSFER_FACT_SQL = f"""
WITH {_PRODUCT_COST.strip()},
{_DOCS.strip()},
headers AS (
    SELECT doc_path, landed_at,
        TRY_CAST(body->>'transfer_id' AS BIGINT) AS transfer_id,
        TRY_CAST(body->>'source_location_id' AS BIGINT) AS source_location_id,
        TRY_CAST(body->>'dest_location_id' AS BIGINT) AS dest_location_id,
        TRY_CAST(body->>'created_at' AS TIMESTAMP) AS created_at, TRY_CAST(body->>'shipped_at' AS TIMESTAMP) AS shipped_at,
        TRY_CAST(body->>'received_at' AS TIMESTAMP) AS received_at, body->>'status' AS status,
        TRY_CAST(body->>'last_update_dttm' AS TIMESTAMP) AS last_update_dttm, body
    FROM docs WHERE feed = 'transfer'
),
current_docs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transfer_id ORDER BY last_update_dttm DESC, doc_path DESC, landed_at DESC
        ) AS rn
        FROM headers WHERE transfer_id IS NOT NULL AND last_update_dttm IS NOT NULL
    ) WHERE rn = 1
),
lines AS (
    SELECT h.*, unnest(CAST(json_extract(h.body, '$.lines') AS JSON[])) AS line FROM current_docs h
),
spans AS (
    SELECT TRY_CAST(line->>'transfer_line_id' AS BIGINT) AS transfer_line_id, transfer_id, source_location_id,
        dest_location_id, TRY_CAST(line->>'product_id' AS BIGINT) AS product_id,
        TRY_CAST(line->>'qty' AS BIGINT) AS qty, status, received_at,
        CAST(round((floor(epoch(shipped_at)) - floor(epoch(created_at))) / 86400.0, 2) AS DECIMAL(18,2)) AS c2s,
        CAST(round((floor(epoch(received_at)) - floor(epoch(shipped_at))) / 86400.0, 2) AS DECIMAL(18,2)) AS s2r,
        CAST(round((floor(epoch(received_at)) - floor(epoch(created_at))) / 86400.0, 2) AS DECIMAL(18,2)) AS total
    FROM lines
)
SELECT transfer_line_id, transfer_id, source_location_id, dest_location_id, s.product_id, qty, status,
    CAST(qty * p.base_cost AS DECIMAL(18,2)) AS value_at_cost,
    c2s AS created_to_shipped_days, s2r AS shipped_to_received_days, total AS total_cycle_days,
    CASE WHEN received_at IS NOT NULL THEN total <= 2 ELSE FALSE END AS on_time,
    status = 'delivered' AS is_completed, received_at IS NOT NULL AS is_received
FROM spans s LEFT JOIN product p ON s.product_id = p.product_id
"""
