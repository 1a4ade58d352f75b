"""Reference SQL (DuckDB dialect) for the type-2 histories and the reports built on them.

Each history is written the direct way a single machine would compute it:
rank rows per (key, sequence) to break ties, flag a row that differs from its
predecessor, number versions with a running sum, and bound each version by the
next one's start. The tests run these in DuckDB over the same tables and compare
them with the Spark jobs, which reach the same result with a distributed plan.
"""

from __future__ import annotations

# Feed columns in table order, with the key and the columns that never open a version.
_FEEDS = {
    "shopper_changes": (
        ["customer_id"],
        ["customer_id", "external_ref", "first_name", "last_name", "email", "phone", "dob", "segment", "status",
         "created_at", "updated_at", "last_update_dttm", "_source_file_path"],
        ["created_at", "updated_at", "last_update_dttm", "_source_file_path"],
    ),
    "sites": (
        ["location_id"],
        ["location_id", "location_type", "name", "address_line1", "address_line2", "city", "state", "zip_code",
         "country", "status", "last_update_dttm", "_source_file_path"],
        ["last_update_dttm", "_source_file_path"],
    ),
    "staff": (
        ["user_id"],
        ["user_id", "store_id", "username", "first_name", "last_name", "email", "role", "status", "created_at",
         "updated_at", "last_update_dttm", "_source_file_path"],
        ["created_at", "updated_at", "last_update_dttm", "_source_file_path"],
    ),
    "pay_methods": (
        ["method_id"],
        ["method_id", "code", "name", "is_active", "last_update_dttm", "_source_file_path"],
        ["last_update_dttm", "_source_file_path"],
    ),
    "shelf_stock": (
        ["store_inventory_id"],
        ["store_inventory_id", "store_id", "product_id", "on_hand_qty", "reserved_qty", "safety_stock_qty",
         "reorder_point", "last_update_dttm", "_source_file_path"],
        ["last_update_dttm", "_source_file_path"],
    ),
    "web_order_changes": (
        ["order_id"],
        ["order_id", "order_number", "customer_id", "order_date", "delivery_address_id", "shipping_method",
         "payment_method_id", "currency", "subtotal", "tax_amount", "shipping_amount", "discount_amount",
         "total_amount", "fulfillment_status", "fulfillment_location_id", "estimated_delivery_date",
         "actual_delivery_date", "tracking_number", "carrier_id", "status", "created_at", "updated_at",
         "last_update_dttm", "_source_file_path"],
        ["updated_at", "last_update_dttm", "_source_file_path"],
    ),
    "shipment_changes": (
        ["shipment_id"],
        ["shipment_id", "order_id", "fulfillment_location_id", "carrier_id", "tracking_number", "status",
         "ship_date", "expected_delivery_date", "actual_delivery_date", "created_at", "updated_at",
         "last_update_dttm", "_source_file_path"],
        ["updated_at", "last_update_dttm", "_source_file_path"],
    ),
}
SEQ = "last_update_dttm"


def _text(c: str) -> str:
    # Spark writes fractional seconds without trailing zeros; so does DuckDB's VARCHAR cast.
    return f"CAST({c} AS VARCHAR)"


def history_sql(feed: str, columns: list[str]) -> str:
    """SELECT of the feed's type-2 history, with the given output columns."""
    keys, cols, untracked = _FEEDS[feed]
    tracked = [c for c in cols if c not in keys and c not in untracked]
    loose = [c for c in untracked if c != SEQ]
    key_list = ", ".join(keys)
    ties = ", ".join(f"{_text(c)} DESC NULLS LAST" for c in tracked + loose)
    row_t = ", ".join(tracked)
    first_t = ", ".join(f"arg_min_null({c}, {SEQ}) AS {c}" for c in tracked)
    last_u = ", ".join(f"arg_max_null({c}, {SEQ}) AS {c}" for c in untracked if c != SEQ)
    return f"""
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {key_list}, {SEQ} ORDER BY {ties}) AS tie_rank
        FROM {feed} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)} AND {SEQ} IS NOT NULL
    ) WHERE tie_rank = 1
),
flagged AS (
    SELECT *, CASE WHEN lag(ROW({row_t})) OVER w IS NULL
                     OR lag(ROW({row_t})) OVER w IS DISTINCT FROM ROW({row_t}) THEN 1 ELSE 0 END AS opens
    FROM kept WINDOW w AS (PARTITION BY {key_list} ORDER BY {SEQ})
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY {key_list} ORDER BY {SEQ} ROWS UNBOUNDED PRECEDING) AS version
    FROM flagged
),
versions AS (
    SELECT {key_list}, version, min({SEQ}) AS __START_AT, max({SEQ}) AS {SEQ},
        {first_t}{", " + last_u if last_u else ""}
    FROM numbered GROUP BY {key_list}, version
),
history AS (
    SELECT *, lead(__START_AT) OVER (PARTITION BY {key_list} ORDER BY __START_AT) AS __END_AT FROM versions
)
SELECT {", ".join(columns)} FROM history
"""


def _cols(*names: str) -> list[str]:
    return list(names)


CUSTOMER_HISTORY_SQL = history_sql(
    "shopper_changes",
    _cols("customer_id", "external_ref", "first_name", "last_name", "email", "phone", "dob", "segment", "status",
          "created_at", "updated_at", "__START_AT", "__END_AT"),
)
SITE_HISTORY_SQL = history_sql(
    "sites",
    _cols("location_id", "location_type", "name", "address_line1", "address_line2", "city", "state", "zip_code",
          "country", "status", "__START_AT", "__END_AT"),
)
STAFF_HISTORY_SQL = history_sql(
    "staff",
    _cols("user_id", "store_id", "username", "first_name", "last_name", "email", "role", "status", "updated_at",
          "__START_AT", "__END_AT"),
)
PAY_METHOD_HISTORY_SQL = history_sql(
    "pay_methods", _cols("method_id", "code", "name", "is_active", "__START_AT", "__END_AT")
)
STOCK_LEVEL_HISTORY_SQL = history_sql(
    "shelf_stock",
    _cols("store_inventory_id", "store_id", "product_id", "on_hand_qty", "reserved_qty", "safety_stock_qty",
          "reorder_point", "__START_AT", "__END_AT"),
)
WEB_ORDER_STATUS_HISTORY_SQL = history_sql(
    "web_order_changes",
    _cols("order_id", "customer_id", "order_date", "status", "fulfillment_status", "fulfillment_location_id",
          "estimated_delivery_date", "actual_delivery_date", "total_amount", "updated_at", "__START_AT", "__END_AT"),
)
SHIPMENT_STATUS_HISTORY_SQL = history_sql(
    "shipment_changes",
    _cols("shipment_id", "order_id", "fulfillment_location_id", "carrier_id", "status", "ship_date",
          "expected_delivery_date", "actual_delivery_date", "updated_at", "__START_AT", "__END_AT"),
)

_ORDER_HISTORY = history_sql(
    "web_order_changes",
    _cols("order_id", "customer_id", "order_date", "status", "fulfillment_status", "fulfillment_location_id",
          "estimated_delivery_date", "actual_delivery_date", "total_amount", "updated_at", "__START_AT",
          "__END_AT"),
)

# Fulfillment fact over the current order versions (as of 2024-12-31).
_FULFILLMENT = f"""
WITH orders AS ({_ORDER_HISTORY}),
cur AS (SELECT * FROM orders WHERE __END_AT IS NULL),
f AS (
    SELECT *,
        CASE WHEN status IN ('shipped', 'completed') AND floor(epoch(updated_at)) >= floor(epoch(order_date))
             THEN (floor(epoch(updated_at)) - floor(epoch(order_date))) / 3600.0 END AS hours_to_ship
    FROM cur
),
fact AS (
    SELECT order_id, total_amount, status, fulfillment_status, hours_to_ship,
        hours_to_ship <= 24 AS same_day,
        status = 'completed' AND fulfillment_status = 'delivered' AS is_successful
    FROM f
)
"""

FULFILLMENT_BY_STATUS_SQL = (
    _FULFILLMENT
    + """
SELECT status, fulfillment_status, count(*) AS orders, avg(hours_to_ship) AS avg_hours,
    CAST(sum(total_amount) AS DECIMAL(28,2)) AS value
FROM fact GROUP BY status, fulfillment_status
"""
)

SEGMENT_MIGRATION_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
moves AS (
    SELECT customer_id,
        max(CASE WHEN prev IS NOT NULL AND segment IS DISTINCT FROM prev_segment THEN 1 ELSE 0 END) AS moved
    FROM (
        SELECT customer_id, segment,
            lag(__START_AT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS prev,
            lag(segment) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS prev_segment
        FROM h
    ) GROUP BY customer_id
)
SELECT count(*) AS customers, CAST(sum(moved) AS BIGINT) AS migrated, 100.0 * sum(moved) / count(*) AS migration_pct
FROM moves
"""

_STOCK_HISTORY = history_sql(
    "shelf_stock",
    _cols("store_inventory_id", "store_id", "product_id", "on_hand_qty", "reserved_qty", "safety_stock_qty",
          "reorder_point", "__START_AT", "__END_AT"),
)

# Inventory fact: every stock version valued at the product's latest dated extract row.
_INVENTORY = f"""
WITH stock AS ({_STOCK_HISTORY}),
extracts AS (
    SELECT *,
        CASE WHEN _source_file_path LIKE '%HIST\\_%' ESCAPE '\\' THEN DATE '2000-01-01'
             ELSE TRY_CAST(regexp_extract(_source_file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) END AS version
    FROM product_extracts WHERE product_id IS NOT NULL
),
product AS (
    SELECT product_id, arg_max_null(base_cost, (version, updated_at, name)) AS base_cost
    FROM extracts WHERE version IS NOT NULL GROUP BY product_id
),
inventory AS (
    SELECT s.*, CAST(s.on_hand_qty * p.base_cost AS DECIMAL(18,2)) AS cost_value,
        CASE WHEN s.on_hand_qty = 0 THEN 'Out of Stock'
             WHEN s.on_hand_qty <= s.reorder_point THEN 'Reorder Needed'
             WHEN s.on_hand_qty <= s.safety_stock_qty THEN 'Below Safety Stock'
             ELSE 'In Stock' END AS stock_status,
        s.__END_AT IS NULL AS is_current
    FROM stock s LEFT JOIN product p ON s.product_id = p.product_id
)
"""

INVENTORY_SUMMARY_SQL = (
    _INVENTORY
    + """
SELECT count(*) AS all_records, count(*) FILTER (WHERE is_current) AS current_records,
    CAST(sum(on_hand_qty) FILTER (WHERE is_current) AS BIGINT) AS current_units,
    CAST(sum(cost_value) FILTER (WHERE is_current) AS DECIMAL(28,2)) AS current_value
FROM inventory
"""
)

INVENTORY_BY_STATUS_SQL = (
    _INVENTORY
    + """
SELECT stock_status, count(*) AS records, CAST(sum(on_hand_qty) AS BIGINT) AS units,
    CAST(sum(cost_value) AS DECIMAL(28,2)) AS value
FROM inventory WHERE is_current GROUP BY stock_status
"""
)

AUDIT_DUPLICATE_KEYS_SQL = """
SELECT 'shelf_stock' AS table_name, count(*) AS rows, count(*) - count(DISTINCT store_inventory_id) AS duplicates
FROM shelf_stock
UNION ALL SELECT 'shopper_changes', count(*), count(*) - count(DISTINCT customer_id) FROM shopper_changes
UNION ALL SELECT 'web_order_lines', count(*), count(*) - count(DISTINCT line_id) FROM web_order_lines
UNION ALL SELECT 'shipment_lines', count(*), count(*) - count(DISTINCT shipment_line_id) FROM shipment_lines
UNION ALL SELECT 'till_txns', count(*), count(*) - count(DISTINCT txn_id) FROM till_txns
"""

DIM_PAYMENT_METHOD_SQL = f"""
WITH h AS ({PAY_METHOD_HISTORY_SQL})
SELECT method_id, code, name AS payment_method_name,
    CASE WHEN upper(trim(code)) = 'CASH' THEN 'Cash'
         WHEN upper(trim(code)) IN ('CREDIT', 'DEBIT') THEN 'Card'
         WHEN upper(trim(code)) IN ('MOBILE', 'DIGITAL_WALLET', 'PAYPAL', 'APPLE_PAY', 'GOOGLE_PAY') THEN 'Digital Wallet'
         WHEN upper(trim(code)) IN ('CHECK', 'CHEQUE') THEN 'Check'
         WHEN upper(trim(code)) = 'GIFT_CARD' THEN 'Gift Card'
         ELSE 'Other' END AS payment_type_category,
    is_active, __START_AT AS effective_from, __END_AT AS effective_to, __END_AT IS NULL AS is_current
FROM h
"""

DIM_LOCATION_SQL = f"""
WITH h AS ({SITE_HISTORY_SQL})
SELECT location_id, name AS location_name, lower(location_type) AS location_type, city, state, country,
    CASE WHEN state IN ('CA','OR','WA','NV','ID','MT','WY','UT','CO','AK','HI') THEN 'West'
         WHEN state IN ('TX','AZ','NM','OK') THEN 'Southwest'
         WHEN state IN ('IL','IN','MI','OH','WI','MN','IA','MO','ND','SD','NE','KS') THEN 'Midwest'
         WHEN state IN ('NY','NJ','PA','MA','CT','RI','VT','NH','ME') THEN 'Northeast'
         WHEN state IN ('FL','GA','NC','SC','VA','WV','MD','DE','DC','KY','TN','AL','MS','AR','LA') THEN 'Southeast'
         ELSE 'Other' END AS region,
    CASE WHEN state IN ('CA','OR','WA') THEN 'Pacific'
         WHEN state IN ('AZ','NM','NV','UT','CO') THEN 'Mountain'
         WHEN state IN ('TX','OK','AR','LA') THEN 'South Central'
         WHEN state IN ('IL','IN','MI','OH','WI') THEN 'Great Lakes'
         WHEN state IN ('MN','IA','MO','ND','SD','NE','KS') THEN 'Plains'
         WHEN state IN ('NY','PA','NJ') THEN 'Mid-Atlantic'
         WHEN state IN ('MA','CT','RI','VT','NH','ME') THEN 'New England'
         WHEN state IN ('FL','GA','NC','SC','VA','WV','MD','DE','DC') THEN 'Atlantic South'
         WHEN state IN ('KY','TN','AL','MS') THEN 'Deep South'
         ELSE 'Other' END AS sub_region,
    __START_AT AS effective_from, __END_AT AS effective_to, __END_AT IS NULL AS is_current
FROM h
"""

_SHIPMENT_HISTORY = history_sql(
    "shipment_changes",
    _cols("shipment_id", "order_id", "fulfillment_location_id", "carrier_id", "status", "ship_date",
          "expected_delivery_date", "actual_delivery_date", "__START_AT", "__END_AT"),
)

# Shipment fact: each shipment line once, with its shipment's current version and product cost.
_SHIPMENTS = f"""
WITH ships AS (SELECT * FROM ({_SHIPMENT_HISTORY}) WHERE __END_AT IS NULL),
lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_line_id ORDER BY _source_file_path) AS rn
        FROM shipment_lines WHERE shipment_line_id IS NOT NULL
    ) WHERE rn = 1
),
extracts AS (
    SELECT *,
        CASE WHEN _source_file_path LIKE '%HIST\\_%' ESCAPE '\\' THEN DATE '2000-01-01'
             ELSE TRY_CAST(regexp_extract(_source_file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) END AS version
    FROM product_extracts WHERE product_id IS NOT NULL
),
product AS (
    SELECT product_id, arg_max_null(base_cost, (version, updated_at, name)) AS base_cost
    FROM extracts WHERE version IS NOT NULL GROUP BY product_id
),
fact AS (
    SELECT l.shipment_id, s.order_id, s.carrier_id, s.status, l.qty,
        CAST(l.qty * p.base_cost AS DECIMAL(18,2)) AS value_at_cost,
        datediff('day', s.ship_date, s.actual_delivery_date) AS actual_transit_days,
        datediff('day', s.ship_date, s.actual_delivery_date) - datediff('day', s.ship_date, s.expected_delivery_date)
            AS variance_days,
        s.status = 'delivered' AS is_delivered,
        CASE WHEN s.status <> 'delivered' THEN NULL WHEN s.expected_delivery_date IS NULL THEN FALSE
             ELSE s.actual_delivery_date <= s.expected_delivery_date END AS on_time,
        coalesce(s.status = 'delivered' AND s.expected_delivery_date IS NOT NULL
                 AND s.actual_delivery_date > s.expected_delivery_date, FALSE) AS is_late
    FROM lines l JOIN ships s ON l.shipment_id = s.shipment_id
    LEFT JOIN product p ON l.product_id = p.product_id
)
"""

SHIPMENT_SUMMARY_SQL = (
    _SHIPMENTS
    + """
SELECT count(DISTINCT shipment_id) AS shipments, count(*) AS lines, count(DISTINCT order_id) AS orders,
    CAST(sum(qty) AS BIGINT) AS units, CAST(sum(value_at_cost) AS DECIMAL(28,2)) AS value,
    avg(actual_transit_days) AS avg_transit_days,
    CASE WHEN count(*) FILTER (WHERE is_delivered) = 0 THEN NULL
         ELSE 100.0 * count(*) FILTER (WHERE on_time) / count(*) FILTER (WHERE is_delivered) END AS on_time_pct
FROM fact
"""
)

CARRIER_PERFORMANCE_SQL = (
    _SHIPMENTS
    + """
SELECT carrier_id, count(DISTINCT shipment_id) AS shipments, count(*) AS lines,
    avg(actual_transit_days) AS avg_transit_days, avg(variance_days) AS avg_variance_days,
    count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE is_late) AS late
FROM fact GROUP BY carrier_id
"""
)

SHIPMENTS_BY_STATUS_SQL = (
    _SHIPMENTS
    + """
SELECT status, count(DISTINCT shipment_id) AS shipments, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units,
    CAST(sum(value_at_cost) AS DECIMAL(28,2)) AS value
FROM fact GROUP BY status
"""
)

_SITES_CURRENT = f"SELECT * FROM ({SITE_HISTORY_SQL}) WHERE __END_AT IS NULL"

BUILD_INVENTORY_FACT_SQL = f"""
WITH stock AS ({_STOCK_HISTORY}),
extracts AS (
    SELECT *,
        CASE WHEN _source_file_path LIKE '%HIST\\_%' ESCAPE '\\' THEN DATE '2000-01-01'
             ELSE TRY_CAST(regexp_extract(_source_file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) END AS version
    FROM product_extracts WHERE product_id IS NOT NULL
),
product AS (
    SELECT product_id, arg_max_null(base_cost, (version, updated_at, name)) AS base_cost,
        arg_max_null(base_price, (version, updated_at, name)) AS base_price
    FROM extracts WHERE version IS NOT NULL GROUP BY product_id
),
sites AS ({_SITES_CURRENT}),
valued AS (
    SELECT s.*, p.base_cost, p.base_price, lower(t.location_type) AS location_type,
        coalesce(s.on_hand_qty, 0) - coalesce(s.reserved_qty, 0) AS available_qty,
        CAST(s.on_hand_qty * p.base_cost AS DECIMAL(18,2)) AS cost_value,
        CAST(s.on_hand_qty * p.base_price AS DECIMAL(18,2)) AS retail_value
    FROM stock s LEFT JOIN product p ON s.product_id = p.product_id
    LEFT JOIN sites t ON s.store_id = t.location_id
)
SELECT store_inventory_id, store_id, product_id, location_type, on_hand_qty, available_qty, cost_value,
    retail_value, CAST(available_qty * base_cost AS DECIMAL(18,2)) AS available_value,
    CAST(retail_value - cost_value AS DECIMAL(18,2)) AS potential_profit,
    CASE WHEN on_hand_qty = 0 THEN 'Out of Stock'
         WHEN on_hand_qty <= reorder_point THEN 'Reorder Needed'
         WHEN on_hand_qty <= safety_stock_qty THEN 'Below Safety Stock'
         ELSE 'In Stock' END AS stock_status,
    __START_AT AS effective_from, __END_AT AS effective_to, __END_AT IS NULL AS is_current
FROM valued
"""

BUILD_FULFILLMENT_FACT_SQL = f"""
WITH orders AS (SELECT * FROM ({WEB_ORDER_STATUS_HISTORY_SQL}) WHERE __END_AT IS NULL),
timed AS (
    SELECT *,
        CASE WHEN status IN ('shipped', 'completed') AND floor(epoch(updated_at)) >= floor(epoch(order_date))
             THEN (floor(epoch(updated_at)) - floor(epoch(order_date))) / 3600.0 END AS hours_to_ship
    FROM orders
)
SELECT order_id, customer_id, order_date, fulfillment_location_id, status, fulfillment_status, total_amount,
    hours_to_ship,
    CASE WHEN status = 'completed'
         THEN CAST(datediff('day', CAST(order_date AS DATE), CAST(updated_at AS DATE)) AS INTEGER) END
        AS days_to_complete,
    status IN ('shipped', 'completed') AS is_shipped,
    hours_to_ship <= 24 AS same_day, hours_to_ship <= 48 AS next_day,
    status = 'completed' AND fulfillment_status = 'delivered' AS is_successful,
    CASE WHEN estimated_delivery_date IS NULL THEN NULL
         WHEN status = 'completed' THEN actual_delivery_date <= estimated_delivery_date
         WHEN estimated_delivery_date < DATE '2024-12-31' THEN FALSE END AS on_time
FROM timed
"""

BUILD_SHIPMENT_FACT_SQL = (
    _SHIPMENTS.replace(
        "SELECT l.shipment_id, s.order_id, s.carrier_id, s.status, l.qty,",
        "SELECT l.shipment_line_id, l.shipment_id, s.order_id, s.fulfillment_location_id, s.carrier_id, "
        "l.product_id, l.qty, s.status,",
    ).replace(
        "        datediff('day', s.ship_date, s.actual_delivery_date) AS actual_transit_days,",
        "        CAST(datediff('day', s.ship_date, s.actual_delivery_date) AS INTEGER) AS actual_transit_days,\n"
        "        CAST(datediff('day', s.ship_date, s.expected_delivery_date) AS INTEGER) AS expected_transit_days,",
    ).replace(
        "            AS variance_days,",
        "            AS variance_days, s.status IN ('in_transit', 'out_for_delivery') AS is_in_transit,",
    )
    + """
SELECT shipment_line_id, shipment_id, order_id, fulfillment_location_id, carrier_id, product_id, qty, status,
    value_at_cost, actual_transit_days, expected_transit_days, CAST(variance_days AS INTEGER) AS variance_days,
    is_delivered, is_in_transit, on_time, is_late
FROM fact
"""
)
