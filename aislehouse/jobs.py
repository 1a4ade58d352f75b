"""Runnable jobs: each takes a session and the folder holding the landed feeds.

These are the entry points a scheduler or a notebook calls. Each returns a
DataFrame; jobs whose purpose is to store a table write it under the
session's shared storage root and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.functions.columns import month_start
from aislehouse.operators.changes import change_feed as derive_changes
from aislehouse.operators.extract_merge import ExtractHistory
from aislehouse.operators.expectations import Rule, violations
from aislehouse.operators.standardize import with_row_key
from aislehouse.operators.milestones import accumulating_snapshot
from aislehouse.plans import addresses as AD
from aislehouse.plans import audits as A
from aislehouse.plans import baskets as B
from aislehouse.plans import categories as C
from aislehouse.plans import dimensions as D
from aislehouse.plans import facts as FX
from aislehouse.plans import histories as H
from aislehouse.plans import metrics as M
from aislehouse.plans import orders as O
from aislehouse.plans import payables as P
from aislehouse.plans import reconciliation as RC
from aislehouse.plans import reports as RP
from aislehouse.plans import sales as S
from aislehouse.plans import sales_reports as SR
from aislehouse.plans import stock_return as ST
from aislehouse.plans import warehouse_load as WL
from aislehouse.sources import documents as DOC
from aislehouse.sources.feeds import Feeds
from aislehouse.sources.tables import write_table


def feeds(spark: SparkSession, root: str) -> Feeds:
    """The landed feeds under ``root``, opened lazily."""
    return Feeds(spark, root)


# ---------------------------------------------------------------- histories

CUSTOMER_HISTORY_COLUMNS = [
    "customer_id", "external_ref", "first_name", "last_name", "email", "phone", "dob", "segment",
    "status", "created_at", "updated_at", "__START_AT", "__END_AT",
]
SITE_HISTORY_COLUMNS = [
    "location_id", "location_type", "name", "address_line1", "address_line2", "city", "state",
    "zip_code", "country", "status", "__START_AT", "__END_AT",
]
STAFF_HISTORY_COLUMNS = [
    "user_id", "store_id", "username", "first_name", "last_name", "email", "role", "status",
    "updated_at", "__START_AT", "__END_AT",
]
PAY_METHOD_HISTORY_COLUMNS = ["method_id", "code", "name", "is_active", "__START_AT", "__END_AT"]
STOCK_HISTORY_COLUMNS = [
    "store_inventory_id", "store_id", "product_id", "on_hand_qty", "reserved_qty",
    "safety_stock_qty", "reorder_point", "__START_AT", "__END_AT",
]
ORDER_HISTORY_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "fulfillment_status", "fulfillment_location_id",
    "estimated_delivery_date", "actual_delivery_date", "total_amount", "updated_at", "__START_AT", "__END_AT",
]
SHIPMENT_HISTORY_COLUMNS = [
    "shipment_id", "order_id", "fulfillment_location_id", "carrier_id", "status", "ship_date",
    "expected_delivery_date", "actual_delivery_date", "updated_at", "__START_AT", "__END_AT",
]
PRODUCT_HISTORY_COLUMNS = [
    "product_id", "sku", "name", "brand_id", "category_id", "base_cost", "base_price", "status",
    "nutrition_data", "created_at", "__START_AT", "__END_AT",
]


def _stored(df: DataFrame, name: str, root: str, partition_by=()) -> DataFrame:
    """Stores a result as the table ``name`` built from ``root``, replacing the previous build."""
    from aislehouse.session import table_location

    return write_table(df, name, partition_by, path=table_location(df.sparkSession, name, root))


def _history_job(history: DataFrame, name: str, columns: list[str], root: str) -> DataFrame:
    return _stored(history.select(*columns), name, root)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer feed as type-2 history; audit-only changes open no version."""
    history = H.customer_history(feeds(spark, root))
    return _history_job(history, "customer_history", CUSTOMER_HISTORY_COLUMNS, root)


def site_history(spark: SparkSession, root: str) -> DataFrame:
    """Location feed as type-2 history."""
    history = H.site_history(feeds(spark, root))
    return _history_job(history, "site_history", SITE_HISTORY_COLUMNS, root)


def staff_history(spark: SparkSession, root: str) -> DataFrame:
    """User feed as type-2 history."""
    history = H.staff_history(feeds(spark, root))
    return _history_job(history, "staff_history", STAFF_HISTORY_COLUMNS, root)


def pay_method_history(spark: SparkSession, root: str) -> DataFrame:
    """Payment method feed as type-2 history."""
    history = H.pay_method_history(feeds(spark, root))
    return _history_job(history, "pay_method_history", PAY_METHOD_HISTORY_COLUMNS, root)


def stock_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Store stock positions as type-2 history, batch over the whole feed."""
    history = H.stock_level_history(feeds(spark, root))
    return _history_job(history, "stock_level_history", STOCK_HISTORY_COLUMNS, root)


def web_order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Web order headers as type-2 status history."""
    history = H.web_order_status_history(feeds(spark, root))
    return _history_job(history, "web_order_status_history", ORDER_HISTORY_COLUMNS, root)


def shipment_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Web shipment headers as type-2 status history."""
    history = H.shipment_status_history(feeds(spark, root))
    return _history_job(history, "shipment_status_history", SHIPMENT_HISTORY_COLUMNS, root)


def product_history_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Product history by comparing consecutive full extracts."""
    history = H.product_history(feeds(spark, root))
    return _history_job(history, "product_history", PRODUCT_HISTORY_COLUMNS, root)


# ---------------------------------------------------------------- sales

def build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Unified sales fact, stored partitioned by order month."""
    sales = S.sales_fact(feeds(spark, root)).withColumn("order_month", month_start("order_date"))
    return _stored(sales, "sales_fact", root, partition_by=["order_month"]).select(*S.SALES_COLUMNS)


def sales_by_month_channel(spark: SparkSession, root: str, from_year: int = 2023) -> DataFrame:
    """Flagship report: transactions, units, revenue, profit and mean margin by year, month and channel."""
    return SR.sales_by_month_channel(S.sales_fact(feeds(spark, root)), from_year)


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Lines, transactions, units, revenue, cost, profit and mean line margin per sales channel."""
    return SR.sales_by_channel(S.sales_fact(feeds(spark, root)))


def sales_line_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with its calendar date, channel name and current product name."""
    f = feeds(spark, root)
    return SR.sales_line_detail(S.sales_fact(f), H.product_latest(f))


def daily_revenue(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Revenue and line count per calendar day of one year."""
    return SR.daily_revenue(S.sales_fact(feeds(spark, root)), year)


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best-selling products by revenue, with units, profit and margin."""
    f = feeds(spark, root)
    return SR.top_products_by_revenue(S.sales_fact(f), H.product_latest(f), k)


def segment_analysis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customers, transactions and revenue per customer segment and age band, current customers only."""
    f = feeds(spark, root)
    return SR.segment_analysis(S.sales_fact(f), D.dim_customer(f, as_of, current_only=True))


def location_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines and revenue per current site, with its name and region."""
    f = feeds(spark, root)
    return SR.location_performance(S.sales_fact(f), D.dim_location(f, current_only=True))


def sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per channel, its share of the month and growth on the prior month and year."""
    return SR.sales_growth(S.sales_fact(feeds(spark, root)))


def basket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net sales, discount, units per transaction and discount rate per month and channel."""
    return SR.basket_metrics(S.sales_fact(feeds(spark, root)))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """New customers per first-purchase month and the share who bought more than once."""
    return SR.customer_retention(S.sales_fact(feeds(spark, root)))


def trailing_7day_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and revenue over the seven days ending on each calendar day."""
    return SR.trailing_7day_customers(S.sales_fact(feeds(spark, root)))


def sales_growth_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, channel share and growth per week, quarter and year."""
    return SR.sales_growth_by_period(S.sales_fact(feeds(spark, root)))


def customer_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One stored profile per customer: purchases, value and activity over both channels."""
    f = feeds(spark, root)
    profiles = SR.customer_profile(S.sales_fact(f), H.current_customers(f), as_of)
    return _stored(profiles, "customer_profile", root)


def sales_at_valid_versions(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with the product cost, customer segment and site status in force when sold, stored."""
    f = feeds(spark, root)
    lines = SR.sales_at_valid_versions(S.sales_fact(f), H.product_history(f), H.customer_history(f), H.site_history(f))
    return _stored(lines, "sales_at_valid_versions", root)


def replenishment_needs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Products each store runs short of, with units on the way and days of supply."""
    f = feeds(spark, root)
    return RP.replenishment_needs(FX.inventory_fact(f), FX.transfer_fact(f), S.sales_fact(f), as_of)


# ---------------------------------------------------------------- dimensions

def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Every product version with unit margin, margin percent, nutrition flag and validity."""
    return D.dim_product(feeds(spark, root)).drop("uom_id", "status")


def dim_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every customer version with full name, age band and tenure as of a date."""
    return D.dim_customer(feeds(spark, root), as_of).drop("status", "dob", "created_at")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Every site version with region and sub-region from its state code."""
    return D.dim_location(feeds(spark, root)).drop("address_line1", "zip_code", "status")


def dim_employee(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every staff version with department, current store name and tenure."""
    return D.dim_employee(feeds(spark, root), as_of).drop("status")


def dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Every payment method version with its payment category."""
    return D.dim_payment_method(feeds(spark, root))


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Current warehouse sites with address and region."""
    return D.dim_warehouse(feeds(spark, root)).drop("address_line1", "zip_code")


def dim_brand(spark: SparkSession, root: str) -> DataFrame:
    """Every brand version with its name, status and validity."""
    return D.dim_brand(feeds(spark, root))


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Every category version with its parent's name, level label and validity."""
    return D.dim_category(feeds(spark, root))


def dim_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Every carrier version with its name, contact, status and validity."""
    return D.dim_carrier(feeds(spark, root))


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier version with its payment terms and validity."""
    return D.dim_supplier(feeds(spark, root))


# ---------------------------------------------------------------- other facts

INVENTORY_COLUMNS = [
    "store_inventory_id", "store_id", "product_id", "location_type", "on_hand_qty", "available_qty",
    "cost_value", "retail_value", "available_value", "potential_profit", "stock_status",
    "effective_from", "effective_to", "is_current",
]
FULFILLMENT_COLUMNS = [
    "order_id", "customer_id", "order_date", "fulfillment_location_id", "status", "fulfillment_status",
    "total_amount", "hours_to_ship", "days_to_complete", "is_shipped", "same_day", "next_day",
    "is_successful", "on_time",
]
SHIPMENT_COLUMNS = [
    "shipment_line_id", "shipment_id", "order_id", "fulfillment_location_id", "carrier_id", "product_id",
    "qty", "status", "value_at_cost", "actual_transit_days", "expected_transit_days", "variance_days",
    "is_delivered", "is_in_transit", "on_time", "is_late",
]
TRANSFER_COLUMNS = [
    "transfer_line_id", "transfer_id", "source_location_id", "dest_location_id", "product_id", "qty",
    "status", "value_at_cost", "created_to_shipped_days", "shipped_to_received_days", "total_cycle_days",
    "on_time", "is_completed", "is_received",
]
PURCHASE_COLUMNS = [
    "po_line_id", "po_id", "vendor_id", "product_id", "ordered_qty", "unit_price", "subtotal",
    "tax_amount", "total_amount", "unit_variance", "total_variance", "expected_lead_days",
    "header_status", "is_received",
]


def build_inventory_fact(spark: SparkSession, root: str) -> DataFrame:
    """Inventory fact: one row per store stock version with values and stock status."""
    return FX.inventory_fact(feeds(spark, root)).select(*INVENTORY_COLUMNS)


def build_fulfillment_fact(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fulfillment fact: one row per web order at its current version."""
    return FX.fulfillment_fact(feeds(spark, root), as_of).select(*FULFILLMENT_COLUMNS)


def build_shipment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Shipment fact: one row per web shipment line with its current header."""
    return FX.shipment_fact(feeds(spark, root)).select(*SHIPMENT_COLUMNS)


def build_transfer_fact(spark: SparkSession, root: str) -> DataFrame:
    """Transfer fact: one row per line of each transfer's current document."""
    return FX.transfer_fact(feeds(spark, root)).select(*TRANSFER_COLUMNS)


def build_purchase_fact(spark: SparkSession, root: str) -> DataFrame:
    """Purchase fact: one row per line of each purchase order's current document."""
    return FX.purchase_fact(feeds(spark, root)).select(*PURCHASE_COLUMNS)


# ---------------------------------------------------------------- inventory reports

def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """All and current stock records, current units and current stock value."""
    return RP.inventory_summary(FX.inventory_fact(feeds(spark, root)))


def inventory_by_location_type(spark: SparkSession, root: str) -> DataFrame:
    """Current stock locations, products, units and value per location type."""
    return RP.inventory_by_location_type(FX.inventory_fact(feeds(spark, root)))


def inventory_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Current stock records, units and value per stock status."""
    return RP.inventory_by_status(FX.inventory_fact(feeds(spark, root)))


def inventory_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products with the highest current stock value, with potential profit."""
    return RP.inventory_top_products(FX.inventory_fact(feeds(spark, root)), k)


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock and low-stock positions, units, value and in-stock share per store."""
    return RP.inventory_health(FX.inventory_fact(feeds(spark, root)))


def inventory_efficiency(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stock turnover, days of supply and stockout rate per store."""
    f = feeds(spark, root)
    return RP.inventory_efficiency(FX.inventory_fact(f), S.sales_fact(f), as_of)


# ---------------------------------------------------------------- fulfillment reports

def fulfillment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, successful orders and rate, mean hours to ship, same-day orders and value."""
    return RP.fulfillment_summary(FX.fulfillment_fact(feeds(spark, root)))


def fulfillment_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Orders, mean hours to ship, same-day share and revenue per fulfilling site."""
    f = feeds(spark, root)
    return RP.fulfillment_by_warehouse(FX.fulfillment_fact(f), D.dim_warehouse(f))


def fulfillment_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders, mean hours to ship and value per order status and fulfillment status."""
    return RP.fulfillment_by_status(FX.fulfillment_fact(feeds(spark, root)))


def fulfillment_daily_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Orders, mean hours to ship and same-day orders per day of the last 30 days."""
    return RP.fulfillment_daily_trend(FX.fulfillment_fact(feeds(spark, root), as_of), as_of)


def fulfillment_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, completions, on-time rate and mean delivery days per order month."""
    return RP.fulfillment_by_month(O.order_milestones(H.web_order_status_history(feeds(spark, root))))


# ---------------------------------------------------------------- shipment reports

def shipment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, lines, orders, units, value, mean transit days and on-time share."""
    return RP.shipment_summary(FX.shipment_fact(feeds(spark, root)))


def carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean transit and variance days, on-time and late lines per carrier."""
    return RP.carrier_performance(FX.shipment_fact(feeds(spark, root)))


def shipments_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, units, mean transit days and on-time share per shipping site."""
    return RP.shipments_by_warehouse(FX.shipment_fact(feeds(spark, root)))


def shipments_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, lines, units and value per current shipment status."""
    return RP.shipments_by_status(FX.shipment_fact(feeds(spark, root)))


def multi_warehouse_orders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Orders shipped from the most sites, among those shipped from more than one."""
    return RP.multi_warehouse_orders(FX.shipment_fact(feeds(spark, root)), k)


def shipments_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products with the most units shipped."""
    return RP.shipments_top_products(FX.shipment_fact(feeds(spark, root)), k)


# ---------------------------------------------------------------- transfer reports

def transfer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transfer orders, lines, units, value, mean cycle days and on-time share."""
    return RP.transfer_summary(FX.transfer_fact(feeds(spark, root)))


def transfers_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Transfers, units, mean cycle days and value per source warehouse."""
    return RP.transfers_by_source(FX.transfer_fact(feeds(spark, root)))


def transfers_by_destination(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The busiest transfer destinations with units, mean cycle days and on-time lines."""
    return RP.transfers_by_destination(FX.transfer_fact(feeds(spark, root)), k)


def transfers_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Transfer orders, lines, units and value per status."""
    return RP.transfers_by_status(FX.transfer_fact(feeds(spark, root)))


def transfers_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products with the most units transferred."""
    return RP.transfers_top_products(FX.transfer_fact(feeds(spark, root)), k)


def transfer_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First time each transfer status was reached, from the transfer documents."""
    headers = DOC.supply_tables(feeds(spark, root).supply_docs, discover=False)["transfer_headers"]
    return accumulating_snapshot(
        headers,
        ["transfer_id", "source_location_id", "dest_location_id"],
        "status",
        ["pending", "shipped", "delivered"],
        "last_update_dttm",
        carry=["created_at", "shipped_at", "received_at"],
        current_order=F.col("last_update_dttm"),
    ).select(
        "transfer_id", "source_location_id", "dest_location_id", "created_at", "shipped_at", "received_at",
        "pending_date", "shipped_date", "delivered_date", "current_status",
    )


# ---------------------------------------------------------------- purchase reports

def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders, lines, units, value and mean expected lead days."""
    return RP.purchase_summary(FX.purchase_fact(feeds(spark, root)))


def purchases_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, spend and mean lead days per vendor."""
    return RP.purchases_by_supplier(FX.purchase_fact(feeds(spark, root)))


def purchases_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders, lines, units and value per header status."""
    return RP.purchases_by_status(FX.purchase_fact(feeds(spark, root)))


def purchases_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products with the highest purchase spend, with mean unit price."""
    return RP.purchases_top_products(FX.purchase_fact(feeds(spark, root)), k)


def purchase_cost_variance(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines, value and mean unit variance from base cost in five bands."""
    return RP.purchase_cost_variance(FX.purchase_fact(feeds(spark, root)))


def supplier_concentration(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Share of purchase spend with the largest vendors."""
    return RP.supplier_concentration(FX.purchase_fact(feeds(spark, root)), k)


def purchase_receipt_match(spark: SparkSession, root: str) -> DataFrame:
    """Received, rejected and outstanding quantity, fill rate and lateness per purchase line."""
    f = feeds(spark, root)
    tables = FX.supply_tables(f)
    return RP.purchase_receipt_match(FX.purchase_fact(f, tables), tables["receipt_lines"], tables["receipt_headers"])


def purchase_order_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First time each purchase order status was reached, from the purchase-order documents."""
    headers = DOC.supply_tables(feeds(spark, root).supply_docs, discover=False)["purchase_order_headers"]
    return accumulating_snapshot(
        headers,
        ["po_id"],
        "status",
        ["pending", "received"],
        "last_update_dttm",
        carry=["currency", "order_date", "expected_date"],
        current_order=F.col("last_update_dttm"),
    ).select("po_id", "currency", "order_date", "expected_date", "pending_date", "received_date", "current_status")


# ---------------------------------------------------------------- milestones and order analyses

def web_order_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Accumulating snapshot of web orders, replaced on each refresh."""
    snapshot = O.web_order_milestones(H.web_order_status_history(feeds(spark, root)))
    return _stored(snapshot, "web_order_milestones", root)


def shipment_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Accumulating snapshot of web shipments, replaced on each refresh."""
    snapshot = O.shipment_milestones(H.shipment_status_history(feeds(spark, root)))
    return _stored(snapshot, "shipment_milestones", root)


def order_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Hours to allocation and to shipping, days to delivery, completion and on-time per order."""
    return O.order_milestones(H.web_order_status_history(feeds(spark, root)))


def repair_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Missing delivery estimates filled from the shipping method, with the real ship date."""
    f = feeds(spark, root)
    return O.repair_order_dates(H.current_orders(f), f.shipment_changes)


def order_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Shipped over ordered quantity per month of the line's last update."""
    return RP.order_fill_rate(feeds(spark, root).web_order_lines)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers whose segment changed between consecutive versions."""
    return O.segment_migration(H.customer_history(feeds(spark, root)))


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete rows derived from the customer history."""
    history = H.customer_history(feeds(spark, root))
    return derive_changes(history, ["customer_id"], ["segment", "email", "status"], ["segment", "email"])


def resolve_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines stamped with the row hash key of their product's current version."""
    f = feeds(spark, root)
    # The key hashes the source row the current version was built from.
    products = H.product_history(f).where(F.col("__END_AT").isNull()).drop("__START_AT", "__END_AT")
    keyed = with_row_key(products, "product_row_key").select(
        "product_id", "product_row_key"
    )
    return S.sales_fact(f).join(keyed, "product_id", "left").select(
        "channel_key", "line_id", "product_id", "product_row_key"
    )


def add_missing_members(spark: SparkSession, root: str) -> DataFrame:
    """Current product members plus placeholders for product ids that sales use but history lacks."""
    f = feeds(spark, root)
    history = H.product_history(f)
    real = H.current_products(f).select("product_id", "name", F.lit(False).alias("is_placeholder"))
    used = S.sales_fact(f).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    missing = used.join(history.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", F.lit("Unknown").alias("name"), F.lit(True).alias("is_placeholder")
    )
    return real.unionByName(missing)


# ---------------------------------------------------------------- audits

def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows and rows beyond distinct natural keys per feed."""
    f = feeds(spark, root)
    return A.duplicate_keys(
        {
            "shelf_stock": (f.shelf_stock, "store_inventory_id"),
            "shopper_changes": (f.shopper_changes, "customer_id"),
            "web_order_lines": (f.web_order_lines, "line_id"),
            "shipment_lines": (f.shipment_lines, "shipment_line_id"),
            "till_txns": (f.till_txns, "txn_id"),
        }
    )


def audit_dimension_versions(spark: SparkSession, root: str) -> DataFrame:
    """Total, current and historical versions and distinct ids per history."""
    f = feeds(spark, root)
    return A.dimension_versions(
        {
            "customer": (H.customer_history(f), "customer_id"),
            "site": (H.site_history(f), "location_id"),
            "staff": (H.staff_history(f), "user_id"),
            "pay_method": (H.pay_method_history(f), "method_id"),
            "product": (H.product_history(f), "product_id"),
        }
    )


def audit_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines breaking basic rules, one count per rule."""
    f = feeds(spark, root)
    return A.rule_violations(S.sales_fact(f), H.product_history(f))


def audit_join_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines matched and unmatched against calendar, product and site history."""
    f = feeds(spark, root)
    return A.join_integrity(S.sales_fact(f), D.dim_date(spark), H.product_history(f), H.site_history(f))


def audit_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales keys found in each dimension, with the match percentage."""
    f = feeds(spark, root)
    return A.key_coverage(
        S.sales_fact(f),
        {
            "customer": ("customer_id", H.customer_history(f), "customer_id"),
            "product": ("product_id", H.product_history(f), "product_id"),
            "location": ("location_id", H.site_history(f), "location_id"),
        },
    )


def audit_time_order(spark: SparkSession, root: str) -> DataFrame:
    """Shipped or completed order versions stamped before their order time."""
    return A.time_order(feeds(spark, root).web_order_changes)


def audit_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Filled values and filled share per column of the customer feed."""
    return A.completeness(feeds(spark, root).shopper_changes)


def audit_sales_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines, transactions and customers in total and per channel."""
    sales = S.sales_fact(feeds(spark, root))
    scoped = sales.select(
        F.explode(F.array(F.lit("all"), F.col("channel_key").cast("string"))).alias("scope"),
        "channel_key",
        "transaction_id",
        "customer_id",
    )
    return scoped.groupBy("scope").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("channel_key", "transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def dimension_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current members per region, employee role and payment category."""
    f = feeds(spark, root)
    loc = D.dim_location(f, current_only=True).groupBy(F.col("region").alias("value")).agg(
        F.count_distinct("location_id").alias("members")
    ).select(F.lit("location").alias("dimension"), "value", "members")
    emp = D.dim_employee(f, current_only=True).groupBy(F.col("employee_role").alias("value")).agg(
        F.count_distinct("user_id").alias("members")
    ).select(F.lit("employee").alias("dimension"), "value", "members")
    pay = D.dim_payment_method(f, current_only=True).where("is_active").groupBy(
        F.col("payment_type_category").alias("value")
    ).agg(F.count_distinct("method_id").alias("members")).select(
        F.lit("payment").alias("dimension"), "value", "members"
    )
    return loc.unionByName(emp).unionByName(pay)


# Rules checked before a customer load: fail rules stop it, warn rules are reported.
def customer_rules() -> list[Rule]:
    """Fail and warn rules checked before a customer load."""
    email = F.col("email")
    at = F.instr(email, "@")
    one_at = (F.size(F.split(email, "@")) == 2) & (at > 1) & (at < F.length(email))

    def filled(c):
        return F.col(c).isNotNull() & (F.length(F.trim(F.col(c))) > 0)

    return [
        Rule("valid_customer_id", F.col("customer_id").isNotNull(), "fail"),
        Rule("valid_customer_name", filled("first_name") & filled("last_name"), "fail"),
        Rule("valid_email", email.isNotNull() & one_at, "fail"),
        Rule("valid_phone_format", F.col("phone").isNull() | (F.length("phone") >= 7), "warn"),
        Rule(
            "valid_segment",
            F.col("segment").isNull() | F.col("segment").isin("budget", "premium", "family", "convenience"),
            "warn",
        ),
        Rule("valid_dob", F.col("dob").isNull() | (F.col("dob") <= F.col("created_at")), "warn"),
    ]


def validate_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    """Count rule violations of the customer feed; load the history only when no fail rule is violated."""
    changes = feeds(spark, root).shopper_changes
    counts = violations(changes, customer_rules())
    rows = counts.collect()
    failing = {r["rule"]: r["violations"] for r in rows if r["severity"] == "fail" and r["violations"] > 0}
    if not failing:
        _stored(H.customer_history(feeds(spark, root)), "customer_history_loaded", root)
    return spark.createDataFrame(rows, counts.schema)


# ---------------------------------------------------------------- metric views

def _sales_view(spark: SparkSession, root: str, name: str, as_of=None) -> M.MetricView:
    return M.sales_view(feeds(spark, root), name, as_of)


def _metric_view(spark: SparkSession, root: str, name: str, as_of=None) -> M.MetricView:
    """Any of the ten metric views, over the fact that it measures."""
    f = feeds(spark, root)
    if name == "mv_supply_chain":
        return M.mv_supply_chain(M.transfer_star(f, FX.transfer_fact(f)))
    if name == "mv_ecommerce_fulfillment":
        return M.mv_ecommerce_fulfillment(M.fulfillment_star(f, FX.fulfillment_fact(f, as_of), as_of))
    return M.sales_view(f, name, as_of)


def omnichannel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue split, cross-channel customers and their revenue share per month and channel."""
    view = _sales_view(spark, root, "mv_omnichannel_performance")
    return view.query(
        ["Transaction Month", "Channel Key"],
        [
            "Total Revenue", "POS Revenue", "E-commerce Revenue", "Cross-Channel Customer Count",
            "Cross-Channel Customer Percentage", "Omnichannel Customer Revenue", "Omnichannel Revenue Percentage",
            "Unique Customers", "Transaction Count",
        ],
        rename={
            "Transaction Month": "month", "Channel Key": "channel_key", "E-commerce Revenue": "ecom_revenue",
            "Cross-Channel Customer Count": "cross_channel_customers",
            "Cross-Channel Customer Percentage": "cross_channel_pct",
            "Omnichannel Customer Revenue": "omnichannel_revenue",
            "Omnichannel Revenue Percentage": "omnichannel_revenue_pct", "Transaction Count": "transactions",
        },
    )


def store_network(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, transactions, employees and productivity per store and month."""
    view = _sales_view(spark, root, "mv_store_network")
    return view.query(
        ["Store ID", "Transaction Month"],
        [
            "Store Revenue", "Store Gross Profit", "Store Transaction Count", "Store Employee Count",
            "Revenue per Employee", "Store Productivity Index", "Average Transaction Value", "Units Sold",
            "Gross Margin Percentage", "West Region Revenue",
        ],
        rename={
            "Store ID": "location_id", "Transaction Month": "month", "Store Gross Profit": "gross_profit",
            "Store Transaction Count": "transactions", "Store Employee Count": "employees",
            "Store Productivity Index": "productivity_index", "Units Sold": "units",
            "Average Transaction Value": "avg_transaction_value",
            "Gross Margin Percentage": "gross_margin_pct", "West Region Revenue": "west_revenue",
        },
    )


def supply_chain_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Transfer orders, units, value, cycle time, on-time and fill rates per warehouse and month."""
    view = _metric_view(spark, root, "mv_supply_chain")
    return view.query(
        ["Source Location ID", "Transfer Month"],
        [
            "Total Transfer Orders", "Total Transfer Lines", "Total Units Transferred", "Transfer Value",
            "Average Cycle Time Days", "On-Time Transfer Count", "On-Time Transfer Percentage",
            "Transfer Fill Rate", "Warehouse Transfer Efficiency", "Average Units per Transfer",
            "Transfer Cost per Unit",
        ],
        rename={
            "Source Location ID": "source_location_id", "Transfer Month": "month",
            "Total Transfer Orders": "transfer_orders", "Total Transfer Lines": "transfer_lines",
            "Total Units Transferred": "units", "Average Cycle Time Days": "avg_cycle_days",
            "On-Time Transfer Count": "on_time_count", "On-Time Transfer Percentage": "on_time_pct",
            "Transfer Fill Rate": "fill_rate", "Warehouse Transfer Efficiency": "efficiency",
            "Average Units per Transfer": "units_per_transfer", "Transfer Cost per Unit": "cost_per_unit",
        },
    )


def ecommerce_fulfillment_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order, ship-time, same-day, success and on-time measures per site, status and month."""
    view = _metric_view(spark, root, "mv_ecommerce_fulfillment", as_of)
    return view.query(
        ["Fulfillment Location ID", "Order Status", "Order Month"],
        [
            "Total Orders", "Total Order Value", "Average Order Value", "Order to Ship Hours",
            "Order to Completion Days", "Same Day Fulfillment Count", "Same Day Fulfillment Capability",
            "Next Day Fulfillment Count", "Next Day Fulfillment Percentage", "Successfully Fulfilled Orders",
            "Warehouse Fulfillment Success Rate", "On Time Delivery Count", "On Time Delivery Rate",
        ],
        rename={
            "Fulfillment Location ID": "fulfillment_location_id", "Order Status": "status", "Order Month": "month",
            "Total Orders": "orders", "Total Order Value": "order_value", "Average Order Value": "avg_order_value",
            "Order to Ship Hours": "avg_hours_to_ship",
            "Order to Completion Days": "avg_days_to_complete", "Same Day Fulfillment Count": "same_day_count",
            "Same Day Fulfillment Capability": "same_day_pct", "Next Day Fulfillment Count": "next_day_count",
            "Next Day Fulfillment Percentage": "next_day_pct", "Successfully Fulfilled Orders": "successful",
            "Warehouse Fulfillment Success Rate": "success_pct", "On Time Delivery Count": "on_time_count",
            "On Time Delivery Rate": "on_time_pct",
        },
    )


def customer_segmentation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All seventeen segmentation measures by segment, age band, tenure band, channel and month."""
    return _sales_view(spark, root, "mv_customer_segmentation", as_of).query(
        ["Customer Segment", "Customer Age Group", "Customer Tenure Group", "Channel Preference", "Transaction Month"]
    )


def payment_innovation(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen payment-mix measures by method, category, channel, segment, month and size bucket."""
    return _sales_view(spark, root, "mv_payment_innovation").query(
        ["Payment Method", "Payment Type Category", "Sales Channel", "Customer Segment", "Transaction Month",
         "Transaction Size Bucket"]
    )


def strategic_kpis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All fifteen strategic measures by segment, channel, region and year."""
    return _sales_view(spark, root, "mv_strategic_kpis", as_of).query(
        ["Customer Segment", "Sales Channel", "Region", "Transaction Year"]
    )


def profitability(spark: SparkSession, root: str) -> DataFrame:
    """All nineteen profitability measures by channel, segment, product category, store and month."""
    return _sales_view(spark, root, "mv_profitability").query(
        ["Sales Channel", "Customer Segment", "Product Category", "Store Location", "Transaction Month"]
    )


def revenue_quality(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All seventeen revenue-quality measures by store, segment and channel."""
    return _sales_view(spark, root, "mv_revenue_quality", as_of).query(
        ["Store Location", "Customer Segment", "Sales Channel"]
    )


def financial_planning(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All nineteen planning measures by month, quarter, fiscal year, channel, region and segment."""
    return _sales_view(spark, root, "mv_financial_planning", as_of).query(
        ["Transaction Month", "Transaction Quarter", "Fiscal Year", "Channel", "Geography", "Customer Segment"]
    )


def metric_query(
    spark: SparkSession,
    root: str,
    view: str = "mv_profitability",
    dimensions: list[str] | None = None,
    measures: list[str] | None = None,
    where=None,
    as_of=None,
) -> DataFrame:
    """Evaluate named measures of any metric view at any grain and filter."""
    dims = ["Sales Channel", "Transaction Year"] if dimensions is None else dimensions
    return _metric_view(spark, root, view, as_of).query(dims, measures, where)


# ---------------------------------------------------------------- documents and publishing

def publish_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Register gold dimensions and facts as temporary views; return the list of published names."""
    from aislehouse.plans.catalog import publish

    return publish(feeds(spark, root))


# ---------------------------------------------------------------- ingestion (streaming)

def _table_folder(spark: SparkSession, name: str, root: str) -> str:
    """Where a job keeps its tables and progress for one landing folder, so that its next run continues there."""
    from aislehouse.session import table_location

    return table_location(spark, name, root)


def _feed_files(root: str, feed: str) -> str:
    """A pattern for a feed's files, whether it landed as one file or as a folder of them."""
    return f"{root.rstrip('/')}/{feed}.parque[t]"


BRONZE_DROP = ["_processing_timestamp"]
TILL_LINE_COLUMNS = [
    "txn_id", "txn_line_id", "line_number", "product_id", "qty", "unit_price", "line_discount", "line_total",
    "_source_file_path",
]
PO_LINE_COLUMNS = [
    "doc_path", "po_id", "po_line_id", "product_id", "ordered_qty", "uom_id", "unit_price", "tax_rate",
    "due_date", "status", "_rescued_data",
]


def ingest_parquet_feeds(
    spark: SparkSession, root: str, feed: str = "shelf_stock", bronze: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Raw-to-bronze streaming load of one landed Parquet feed; returns the bronze rows."""
    from aislehouse.streaming.ingest import ingest_parquet_feed

    base = _table_folder(spark, f"bronze_{feed}", root)
    table = ingest_parquet_feed(
        spark, _feed_files(root, feed), bronze or f"{base}/table", checkpoint or f"{base}/_checkpoint"
    )
    return table.drop(*BRONZE_DROP)


def ingest_till_documents(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Streams landed till documents into header, line and payment tables; returns the line table."""
    from aislehouse.streaming.ingest import ingest_till_documents as run

    base = _table_folder(spark, "till_documents", root)
    target, checkpoint = target or f"{base}/tables", checkpoint or f"{base}/_checkpoint"
    tables = run(spark, _feed_files(root, "till_txns"), target, checkpoint, max_files=max_files)
    return tables["till_lines"].select(*TILL_LINE_COLUMNS)


def ingest_supply_documents(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Streams landed supply documents into eight tables and a quarantine; returns purchase-order lines."""
    from aislehouse.streaming.ingest import ingest_supply_documents as run

    base = _table_folder(spark, "supply_documents", root)
    target, checkpoint = target or f"{base}/tables", checkpoint or f"{base}/_checkpoint"
    tables = run(spark, _feed_files(root, "supply_docs"), target, checkpoint, max_files=max_files)
    return tables["purchase_order_lines"].select(*PO_LINE_COLUMNS)


# ---------------------------------------------------------------- landing bookkeeping

def arrival_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with feed, business date and bytes."""
    from aislehouse.sources import arrivals

    f = feeds(spark, root)
    return arrivals.arrival_manifest(f.supply_docs, f.till_txns)


def pending_arrivals(spark: SparkSession, root: str, ledger: DataFrame | None = None, date=None) -> DataFrame:
    """Files of the next business date to load, after the ledger's latest loaded date."""
    from aislehouse.sources import arrivals

    f = feeds(spark, root)
    return arrivals.pending_arrivals(arrivals.arrival_manifest(f.supply_docs, f.till_txns), ledger, date)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    from aislehouse.sources import arrivals

    f = feeds(spark, root)
    return arrivals.load_ledger(arrivals.arrival_manifest(f.supply_docs, f.till_txns, keep_errors=True))


def load_ledger(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Ledger rows per business date, appended to the ledger table (no date twice)."""
    from aislehouse.sources import arrivals

    return arrivals.append_ledger(_ledger(spark, root), ledger_path or _table_folder(spark, "load_ledger", root))


def load_history(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The latest ledger rows with their size in megabytes."""
    from aislehouse.sources import arrivals

    return arrivals.load_history(_ledger(spark, root), k)


def load_progress(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the load ledger."""
    from aislehouse.sources import arrivals

    return arrivals.load_progress(_ledger(spark, root))


# ---------------------------------------------------------------- listings and calendar audit

def dimension_listing(spark: SparkSession, root: str) -> DataFrame:
    """Current sites ordered by type, region and name, with their store or warehouse details."""
    return (
        D.dim_location(feeds(spark, root), current_only=True)
        .select("location_id", "location_name", "location_type", "region", "sub_region", "city", "state", "status")
        .orderBy("location_type", "region", "location_name", "location_id")
    )


def audit_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension's rows, first and last day and years, and how many sales days it misses."""
    sales_days = S.sales_fact(feeds(spark, root)).select(F.to_date("order_date").alias("full_date")).dropna().distinct()
    return calendar_audit(D.dim_date(spark), sales_days)


def calendar_audit(calendar: DataFrame, sales_days: DataFrame) -> DataFrame:
    """Size and span of a calendar, and the sales days that it lacks (both with ``full_date``)."""
    missing = sales_days.join(calendar, "full_date", "left_anti").agg(F.count(F.lit(1)).alias("missing_days"))
    summary = calendar.agg(
        F.count(F.lit(1)).alias("days"),
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
        F.count_distinct(F.year("full_date")).alias("years"),
    )
    return summary.select("*", missing.scalar().alias("missing_days"))


# ---------------------------------------------------------------- supplier and payment analyses

def supplier_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Promised against actual receipt lead time, lateness and on-time share per vendor."""
    f = feeds(spark, root)
    tables = FX.supply_tables(f)
    purchases = FX.purchase_fact(f, tables)
    matched = RP.purchase_receipt_match(purchases, tables["receipt_lines"], tables["receipt_headers"])
    return RP.supplier_lead_time(purchases, matched)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and transactions per payment category, channel and month."""
    f = feeds(spark, root)
    return SR.payment_method_mix(S.sales_fact(f), D.dim_payment_method(f, current_only=True))


def stockout_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Days each store position spent at zero on hand, up to ``as_of``."""
    return RP.stockout_days(H.stock_level_history(feeds(spark, root)), as_of)


def daily_warehouse_load(spark: SparkSession, root: str, most_days: int | None = None) -> DataFrame:
    """Load all landed days that aren't loaded yet into the stored warehouse; rows and amounts of its gold tables.

    The warehouse lies under the session's storage folder, one for each landing
    folder. A run that stopped is taken up where it stopped.
    """
    load = WL.WarehouseLoad(spark, root, _table_folder(spark, "warehouse", root))
    load.run(most_days)
    return load.summary()


def category_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, profit and units of every category with all that lies below it."""
    f = feeds(spark, root)
    return C.category_sales_rollup(f, S.sales_fact(f))


def bought_together(spark: SparkSession, root: str, min_baskets: int = 2) -> DataFrame:
    """Pairs of products bought in the same basket, with support, confidence both ways and lift."""
    return B.bought_together(S.sales_fact(feeds(spark, root)), min_baskets)


def reconcile_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Till transactions and web orders whose header totals disagree with their lines or payments."""
    f = feeds(spark, root)
    headers = H.current_orders(f, ["order_id", "subtotal", "tax_amount"])
    return RC.reconcile_sales_totals(f.till_txns, headers, f.web_order_lines)


def inventory_return(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly return on the money tied up in each store's stock."""
    f = feeds(spark, root)
    return ST.inventory_return(FX.inventory_fact(f), S.sales_fact(f), as_of)


def payables_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Amounts owed per vendor, currency and due date for accepted goods."""
    f = feeds(spark, root)
    return P.payables_schedule(FX.supply_tables(f), D.current_vendor_terms(f))


def customer_shipping_address(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's current default shipping address."""
    f = feeds(spark, root)
    return AD.customer_shipping_address(f.shopper_changes, H.current_addresses(f))


def perfect_orders(spark: SparkSession, root: str) -> DataFrame:
    """Which web orders arrived complete and on time."""
    f = feeds(spark, root)
    promised = O.repair_order_dates(H.current_orders(f), f.shipment_changes)
    return O.perfect_orders(promised, f.web_order_lines, H.current_shipments(f), f.shipment_lines)


def merge_product_extracts(spark: SparkSession, root: str, most_extracts: int | None = None) -> DataFrame:
    """Take new full product extracts into the stored product history; what each extract did to it."""
    f = feeds(spark, root)
    folder = _table_folder(spark, "product_extract_history", root)
    history = ExtractHistory(f.spark, folder, ["product_id"], H.PRODUCT_UNTRACKED, H.PRODUCT_PREFER)
    history.take_in(f.product_extracts, most_extracts)
    return history.report()
