"""Gold facts other than sales: inventory, fulfillment, shipments, transfers, purchases.

Every fact keeps its stated grain: lines join their header's current version
only, and product values use the product's row in the latest dated extract
containing it (one row per product), so no join multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import MONEY
from aislehouse.operators.history import END, START, latest_rows
from aislehouse.plans import histories as H
from aislehouse.plans.dimensions import as_of_date
from aislehouse.sources import documents as DOC
from aislehouse.sources.feeds import Feeds


def _product_values(feeds: Feeds) -> DataFrame:
    return H.product_latest(feeds).select("product_id", "base_cost", "base_price", F.col("name").alias("product_name"))


def inventory_fact(feeds: Feeds) -> DataFrame:
    """One row per store stock version with available quantity, values and stock status.

    Status, first match: nothing on hand → Out of Stock; on hand at or below
    the reorder point → Reorder Needed; at or below safety stock → Below
    Safety Stock; else In Stock. A NULL threshold never matches.
    """
    stock = H.stock_level_history(feeds)
    sites = H.current_sites(feeds).select(
        F.col("location_id").alias("store_id"), F.lower("location_type").alias("location_type")
    )
    on_hand = F.col("on_hand_qty")
    available = (F.coalesce(on_hand, F.lit(0)) - F.coalesce(F.col("reserved_qty"), F.lit(0))).cast("bigint")
    cost_value = F.round(on_hand * F.col("base_cost"), 2).cast(MONEY)
    retail_value = F.round(on_hand * F.col("base_price"), 2).cast(MONEY)
    status = (
        F.when(on_hand == 0, "Out of Stock")
        .when(on_hand <= F.col("reorder_point"), "Reorder Needed")
        .when(on_hand <= F.col("safety_stock_qty"), "Below Safety Stock")
        .otherwise("In Stock")
    )
    return (
        stock.join(_product_values(feeds), "product_id", "left")
        .join(sites, "store_id", "left")
        .select(
            "store_inventory_id",
            "store_id",
            "product_id",
            "location_type",
            "on_hand_qty",
            "reserved_qty",
            "safety_stock_qty",
            "reorder_point",
            available.alias("available_qty"),
            cost_value.alias("cost_value"),
            retail_value.alias("retail_value"),
            F.round(available * F.col("base_cost"), 2).cast(MONEY).alias("available_value"),
            (retail_value - cost_value).cast(MONEY).alias("potential_profit"),
            status.alias("stock_status"),
            F.col(START).alias("effective_from"),
            F.col(END).alias("effective_to"),
            F.col(END).isNull().alias("is_current"),
        )
    )


def fulfillment_fact(feeds: Feeds, as_of=None) -> DataFrame:
    """One row per web order at its current version with ship and delivery measures.

    Ship time is the current version's update time, so it is measured only for
    shipped or completed orders with a non-negative gap.
    """
    today = as_of_date(as_of)
    orders = H.current_orders(feeds)
    status = F.col("status")
    shipped = status.isin("shipped", "completed")
    gap = F.unix_timestamp("updated_at") - F.unix_timestamp("order_date")
    hours = F.when(shipped & (gap >= 0), gap / 3600.0)
    estimate = F.col("estimated_delivery_date")
    on_time = (
        F.when(estimate.isNull(), F.lit(None).cast("boolean"))
        .when(status == "completed", F.col("actual_delivery_date") <= estimate)
        .when(estimate < today, F.lit(False))
    )
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "fulfillment_location_id",
        "status",
        "fulfillment_status",
        "shipping_method",
        "estimated_delivery_date",
        "actual_delivery_date",
        "total_amount",
        hours.alias("hours_to_ship"),
        F.when(status == "completed", F.datediff(F.to_date("updated_at"), F.to_date("order_date"))).alias(
            "days_to_complete"
        ),
        shipped.alias("is_shipped"),
        F.when(hours.isNotNull(), hours <= 24).alias("same_day"),
        F.when(hours.isNotNull(), hours <= 48).alias("next_day"),
        ((status == "completed") & (F.col("fulfillment_status") == "delivered")).alias("is_successful"),
        on_time.alias("on_time"),
    )


def shipment_fact(feeds: Feeds) -> DataFrame:
    """One row per web shipment line joined to its shipment's current version."""
    lines = feeds.shipment_lines.dropDuplicates(["shipment_line_id"]).select(
        "shipment_line_id", "shipment_id", "order_line_id", "product_id", "qty"
    )
    ships = H.current_shipments(feeds).select(
        "shipment_id",
        "order_id",
        "fulfillment_location_id",
        "carrier_id",
        "status",
        "ship_date",
        "expected_delivery_date",
        "actual_delivery_date",
    )
    status = F.col("status")
    delivered = status == "delivered"
    actual = F.datediff("actual_delivery_date", "ship_date")
    expected = F.datediff("expected_delivery_date", "ship_date")
    has_estimate = F.col("expected_delivery_date").isNotNull()
    late = delivered & has_estimate & (F.col("actual_delivery_date") > F.col("expected_delivery_date"))
    on_time = (
        F.when(~delivered, F.lit(None).cast("boolean"))
        .when(~has_estimate, F.lit(False))
        .otherwise(F.col("actual_delivery_date") <= F.col("expected_delivery_date"))
    )
    return (
        lines.join(ships, "shipment_id")
        .join(_product_values(feeds).select("product_id", "base_cost"), "product_id", "left")
        .select(
            "shipment_line_id",
            "shipment_id",
            "order_id",
            "order_line_id",
            "fulfillment_location_id",
            "carrier_id",
            "product_id",
            "qty",
            "status",
            "ship_date",
            F.round(F.col("qty") * F.col("base_cost"), 2).cast(MONEY).alias("value_at_cost"),
            F.lit(None).cast("double").alias("hours_to_in_transit"),
            actual.alias("actual_transit_days"),
            expected.alias("expected_transit_days"),
            (actual - expected).alias("variance_days"),
            delivered.alias("is_delivered"),
            status.isin("in_transit", "out_for_delivery").alias("is_in_transit"),
            on_time.alias("on_time"),
            F.coalesce(late, F.lit(False)).alias("is_late"),
        )
    )


def supply_tables(feeds: Feeds) -> dict[str, DataFrame]:
    """Flattened supply documents with their declared fields (all that the facts use)."""
    return DOC.supply_tables(feeds.supply_docs, discover=False)


def _current_documents(headers: DataFrame, key: str) -> DataFrame:
    """Each id's current document: the greatest ``last_update_dttm``."""
    return latest_rows(headers, [key], "last_update_dttm", ["doc_path", "landed_at"])


def transfer_fact(feeds: Feeds, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per line of each transfer's current document, with cycle spans in days."""
    tables = tables or supply_tables(feeds)
    headers = _current_documents(tables["transfer_headers"], "transfer_id").drop("_rescued_data")
    lines = tables["transfer_lines"].select(
        "doc_path", "landed_at", "transfer_id", "transfer_line_id", "product_id", "qty"
    )

    def days(a: str, b: str):
        return F.round((F.unix_timestamp(F.col(b)) - F.unix_timestamp(F.col(a))) / 86400.0, 2).cast(MONEY)

    total = days("created_at", "received_at")
    return (
        lines.join(headers, ["doc_path", "landed_at", "transfer_id"])
        .join(_product_values(feeds).select("product_id", "base_cost"), "product_id", "left")
        .select(
            "transfer_line_id",
            "transfer_id",
            "source_location_id",
            "dest_location_id",
            "product_id",
            "qty",
            "status",
            "created_at",
            "shipped_at",
            "received_at",
            F.round(F.col("qty") * F.col("base_cost"), 2).cast(MONEY).alias("value_at_cost"),
            days("created_at", "shipped_at").alias("created_to_shipped_days"),
            days("shipped_at", "received_at").alias("shipped_to_received_days"),
            total.alias("total_cycle_days"),
            F.when(F.col("received_at").isNotNull(), total <= 2).otherwise(F.lit(False)).alias("on_time"),
            (F.col("status") == "delivered").alias("is_completed"),
            F.col("received_at").isNotNull().alias("is_received"),
        )
    )


def purchase_fact(feeds: Feeds, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per line of each purchase order's current document."""
    tables = tables or supply_tables(feeds)
    headers = _current_documents(tables["purchase_order_headers"], "po_id").select(
        "doc_path", "landed_at", "po_id", "vendor_id", "order_date", "expected_date",
        F.col("status").alias("header_status"),
    )
    lines = tables["purchase_order_lines"].select(
        "doc_path", "landed_at", "po_id", "po_line_id", "product_id", "ordered_qty", "unit_price", "tax_rate"
    )
    subtotal = F.round(F.col("ordered_qty") * F.col("unit_price"), 2).cast(MONEY)
    tax = F.round(F.col("subtotal") * F.coalesce(F.col("tax_rate"), F.lit(0)) / 100, 2).cast(MONEY)
    unit_variance = (F.col("unit_price") - F.col("base_cost")).cast(MONEY)
    return (
        lines.join(headers, ["doc_path", "landed_at", "po_id"])
        .join(_product_values(feeds).select("product_id", "base_cost"), "product_id", "left")
        .withColumn("subtotal", subtotal)
        .withColumn("tax_amount", tax)
        .withColumn("unit_variance", unit_variance)
        .select(
            "po_line_id",
            "po_id",
            "vendor_id",
            "product_id",
            "ordered_qty",
            "unit_price",
            "subtotal",
            "tax_amount",
            (F.col("subtotal") + F.col("tax_amount")).cast(MONEY).alias("total_amount"),
            "unit_variance",
            F.round(F.col("unit_variance") * F.col("ordered_qty"), 2).cast(MONEY).alias("total_variance"),
            F.datediff("expected_date", "order_date").alias("expected_lead_days"),
            "header_status",
            (F.col("header_status") == "received").alias("is_received"),
            "order_date",
            "expected_date",
            "doc_path",
            "landed_at",
        )
    )
