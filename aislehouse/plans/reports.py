"""Reports over the inventory, fulfillment, shipment, transfer and purchase facts.

Top-k reports order by their measure with the id as tie-breaker, so the
result is deterministic; Spark plans ``orderBy().limit(k)`` as a per-task
top-k followed by a merge of k rows per task, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.functions.columns import MONEY, TOTAL, count_if, decimal_pct, month_start, pct, safe_div
from aislehouse.plans.dimensions import as_of_date

# ---------------------------------------------------------------- inventory


def _current(inventory: DataFrame) -> DataFrame:
    return inventory.where("is_current")


def inventory_summary(inventory: DataFrame) -> DataFrame:
    cur = F.col("is_current")
    return inventory.agg(
        F.count(F.lit(1)).alias("all_records"),
        count_if(cur).alias("current_records"),
        F.sum(F.when(cur, F.col("on_hand_qty"))).cast("bigint").alias("current_units"),
        F.sum(F.when(cur, F.col("cost_value"))).cast(TOTAL).alias("current_value"),
    )


def inventory_by_location_type(inventory: DataFrame) -> DataFrame:
    return _current(inventory).groupBy("location_type").agg(
        F.count_distinct("store_id").alias("locations"),
        F.count_distinct("product_id").alias("products"),
        F.sum("on_hand_qty").cast("bigint").alias("units"),
        F.sum("cost_value").cast(TOTAL).alias("value"),
    )


def inventory_by_status(inventory: DataFrame) -> DataFrame:
    return _current(inventory).groupBy("stock_status").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("on_hand_qty").cast("bigint").alias("units"),
        F.sum("cost_value").cast(TOTAL).alias("value"),
    )


def inventory_top_products(inventory: DataFrame, k: int = 10) -> DataFrame:
    return (
        _current(inventory)
        .groupBy("product_id")
        .agg(
            F.sum("on_hand_qty").cast("bigint").alias("units"),
            F.sum("cost_value").cast(TOTAL).alias("value"),
            F.sum("potential_profit").cast(TOTAL).alias("potential_profit"),
        )
        .orderBy(F.col("value").desc_nulls_last(), "product_id")
        .limit(k)
    )


def inventory_health(inventory: DataFrame) -> DataFrame:
    """Out-of-stock and low-stock positions per store, judged on available quantity."""
    avail = F.col("available_qty")
    return (
        _current(inventory)
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            count_if(avail <= 0).alias("out_of_stock"),
            count_if((avail > 0) & (avail <= F.col("reorder_point"))).alias("low_stock"),
            F.sum(avail).cast("bigint").alias("units"),
            F.sum("cost_value").cast(TOTAL).alias("value"),
        )
        .withColumn("in_stock_pct", pct(F.col("positions") - F.col("out_of_stock"), "positions"))
    )


def inventory_efficiency(inventory: DataFrame, sales: DataFrame, as_of=None) -> DataFrame:
    """Turnover, days of supply and stockout rate per store from current stock and last-365-day cost of sales."""
    today = as_of_date(as_of)
    day = F.to_date("order_date")
    cogs = (
        sales.where((day > F.date_sub(today, 365)) & (day <= today))
        .groupBy(F.col("location_id"))
        .agg(F.sum("cost_amount").alias("cogs_365"))
    )
    stock = (
        _current(inventory)
        .groupBy(F.col("store_id").alias("location_id"))
        .agg(
            F.sum("cost_value").alias("stock_value"),
            F.count(F.lit(1)).alias("__rows"),
            count_if(F.col("on_hand_qty") == 0).alias("__empty"),
        )
    )
    turnover = safe_div("cogs_365", "stock_value")
    return (
        stock.join(cogs, "location_id", "left")
        .withColumn("turnover", turnover)
        .select(
            "location_id",
            F.col("cogs_365").cast(TOTAL).alias("cogs_365"),
            F.col("stock_value").cast(TOTAL).alias("stock_value"),
            "turnover",
            safe_div(F.lit(365.0), "turnover").alias("days_of_supply"),
            pct("__empty", "__rows").alias("stockout_rate"),
        )
    )


def replenishment_needs(inventory: DataFrame, transfers: DataFrame, sales: DataFrame, as_of=None) -> DataFrame:
    """Store products with a position that isn't well stocked: stock, units on the way and days of supply.

    Positions, transfers and the last 365 days of sales are each summed per
    store and product before they meet.
    """
    today, day = as_of_date(as_of), F.to_date("order_date")
    pair = ["store_id", "product_id"]
    short = (
        _current(inventory)
        .groupBy(*pair)
        .agg(
            count_if(F.col("stock_status") != "In Stock").alias("short_positions"),
            F.sum("on_hand_qty").cast("bigint").alias("on_hand"),
            F.sum("available_qty").cast("bigint").alias("available"),
        )
        .where("short_positions > 0")
    )
    coming = (
        transfers.where("NOT is_received")
        .groupBy(F.col("dest_location_id").alias("store_id"), "product_id")
        .agg(F.sum("qty").cast("bigint").alias("__coming"))
    )
    sold = (
        sales.where((day > F.date_sub(today, 365)) & (day <= today) & ~F.coalesce("is_cancelled", F.lit(False)))
        .groupBy(F.col("location_id").alias("store_id"), "product_id")
        .agg((F.sum("quantity") / 365.0).alias("__daily"))
    )
    daily = F.coalesce(F.col("__daily").cast("double"), F.lit(0.0))
    return short.join(coming, pair, "left").join(sold, pair, "left").select(
        *pair,
        "short_positions",
        "on_hand",
        "available",
        F.coalesce("__coming", F.lit(0)).cast("bigint").alias("on_the_way"),
        daily.alias("daily_sales"),
        F.when(daily > 0, safe_div("on_hand", daily)).alias("days_of_supply"),
    )


# ---------------------------------------------------------------- fulfillment


def fulfillment_summary(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("is_successful")).alias("successful"),
        decimal_pct(count_if(F.col("is_successful")), F.count(F.lit(1))).alias("success_rate"),
        F.round(F.avg("hours_to_ship"), 2).cast(MONEY).alias("avg_hours_to_ship"),
        count_if(F.col("same_day")).alias("same_day"),
        F.sum("total_amount").cast(TOTAL).alias("order_value"),
    )


def fulfillment_by_warehouse(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    per_site = orders.groupBy("fulfillment_location_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("hours_to_ship").alias("avg_hours"),
        count_if(F.col("same_day")).alias("__same_day"),
        F.sum("total_amount").cast(TOTAL).alias("revenue"),
    )
    names = warehouses.select(F.col("location_id").alias("fulfillment_location_id"), "warehouse_name")
    return per_site.join(names, "fulfillment_location_id", "left").select(
        "fulfillment_location_id",
        "warehouse_name",
        "orders",
        "avg_hours",
        pct("__same_day", "orders").alias("same_day_pct"),
        "revenue",
    )


def fulfillment_by_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("status", "fulfillment_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("hours_to_ship").alias("avg_hours"),
        F.sum("total_amount").cast(TOTAL).alias("value"),
    )


def fulfillment_daily_trend(orders: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    today = as_of_date(as_of)
    day = F.to_date("order_date")
    return (
        orders.where((day >= F.date_sub(today, days)) & (day <= today))
        .groupBy(day.alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("hours_to_ship").alias("avg_hours"),
            count_if(F.col("same_day")).alias("same_day"),
        )
    )


def fulfillment_by_month(milestones: DataFrame) -> DataFrame:
    return milestones.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("is_completed")).alias("completed"),
        pct(count_if(F.col("on_time")), F.count("on_time")).alias("on_time_rate"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
        F.avg("hours_to_allocate").alias("avg_hours_to_allocate"),
    )


# ---------------------------------------------------------------- shipments


def shipment_summary(shipments: DataFrame) -> DataFrame:
    return shipments.agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("value_at_cost").cast(TOTAL).alias("value"),
        F.avg("actual_transit_days").alias("avg_transit_days"),
        pct(count_if(F.col("on_time")), count_if(F.col("is_delivered"))).alias("on_time_pct"),
    )


def carrier_performance(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("carrier_id").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.count(F.lit(1)).alias("lines"),
        F.avg("actual_transit_days").alias("avg_transit_days"),
        F.avg("variance_days").alias("avg_variance_days"),
        count_if(F.col("on_time")).alias("on_time"),
        count_if(F.col("is_late")).alias("late"),
    )


def shipments_by_warehouse(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("fulfillment_location_id").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.sum("qty").cast("bigint").alias("units"),
        F.avg("actual_transit_days").alias("avg_transit_days"),
        pct(count_if(F.col("on_time")), count_if(F.col("is_delivered"))).alias("on_time_pct"),
    )


def shipments_by_status(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("status").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("value_at_cost").cast(TOTAL).alias("value"),
    )


def multi_warehouse_orders(shipments: DataFrame, k: int = 20) -> DataFrame:
    return (
        shipments.groupBy("order_id")
        .agg(
            F.count_distinct("fulfillment_location_id").alias("sites"),
            F.count_distinct("shipment_id").alias("shipments"),
            F.sum("qty").cast("bigint").alias("units"),
        )
        .where(F.col("sites") > 1)
        .orderBy(F.col("sites").desc(), F.col("units").desc_nulls_last(), "order_id")
        .limit(k)
    )


def shipments_top_products(shipments: DataFrame, k: int = 10) -> DataFrame:
    return (
        shipments.groupBy("product_id")
        .agg(F.sum("qty").cast("bigint").alias("units"), F.count_distinct("shipment_id").alias("shipments"))
        .orderBy(F.col("units").desc_nulls_last(), "product_id")
        .limit(k)
    )


# ---------------------------------------------------------------- transfers


def transfer_summary(transfers: DataFrame) -> DataFrame:
    return transfers.agg(
        F.count_distinct("transfer_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("value_at_cost").cast(TOTAL).alias("value"),
        F.avg("total_cycle_days").cast("double").alias("avg_cycle_days"),
        pct(count_if(F.col("on_time")), count_if(F.col("is_received"))).alias("on_time_pct"),
    )


def transfers_by_source(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("source_location_id").agg(
        F.count_distinct("transfer_id").alias("transfers"),
        F.sum("qty").cast("bigint").alias("units"),
        F.avg("total_cycle_days").cast("double").alias("avg_cycle_days"),
        F.sum("value_at_cost").cast(TOTAL).alias("value"),
    )


def transfers_by_destination(transfers: DataFrame, k: int = 10) -> DataFrame:
    return (
        transfers.groupBy("dest_location_id")
        .agg(
            F.count_distinct("transfer_id").alias("transfers"),
            F.sum("qty").cast("bigint").alias("units"),
            F.avg("total_cycle_days").cast("double").alias("avg_cycle_days"),
            count_if(F.col("on_time")).alias("on_time"),
        )
        .orderBy(F.col("transfers").desc(), "dest_location_id")
        .limit(k)
    )


def transfers_by_status(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("status").agg(
        F.count_distinct("transfer_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum("value_at_cost").cast(TOTAL).alias("value"),
    )


def transfers_top_products(transfers: DataFrame, k: int = 10) -> DataFrame:
    return (
        transfers.groupBy("product_id")
        .agg(F.sum("qty").cast("bigint").alias("units"), F.count_distinct("transfer_id").alias("transfers"))
        .orderBy(F.col("units").desc_nulls_last(), "product_id")
        .limit(k)
    )


# ---------------------------------------------------------------- purchases


def purchase_summary(purchases: DataFrame) -> DataFrame:
    return purchases.agg(
        F.count_distinct("po_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("ordered_qty").cast("bigint").alias("units"),
        F.sum("total_amount").cast(TOTAL).alias("value"),
        F.avg("expected_lead_days").alias("avg_lead_days"),
    )


def purchases_by_supplier(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("vendor_id").agg(
        F.count_distinct("po_id").alias("orders"),
        F.sum("ordered_qty").cast("bigint").alias("units"),
        F.sum("total_amount").cast(TOTAL).alias("spend"),
        F.avg("expected_lead_days").alias("avg_lead_days"),
    )


def purchases_by_status(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("header_status").agg(
        F.count_distinct("po_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("ordered_qty").cast("bigint").alias("units"),
        F.sum("total_amount").cast(TOTAL).alias("value"),
    )


def purchases_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    return (
        purchases.groupBy("product_id")
        .agg(
            F.sum("total_amount").cast(TOTAL).alias("spend"),
            F.sum("ordered_qty").cast("bigint").alias("units"),
            F.avg("unit_price").cast("double").alias("avg_unit_price"),
        )
        .orderBy(F.col("spend").desc_nulls_last(), "product_id")
        .limit(k)
    )


def purchase_cost_variance(purchases: DataFrame) -> DataFrame:
    v = F.col("unit_variance")
    band = (
        F.when(v < -0.5, "large_under")
        .when(v < 0, "under")
        .when(v == 0, "zero")
        .when(v <= 0.5, "over")
        .otherwise("large_over")
    )
    return (
        purchases.where(v.isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_amount").cast(TOTAL).alias("value"),
            F.avg(v).cast("double").alias("avg_variance"),
        )
    )


def supplier_concentration(purchases: DataFrame, k: int = 10) -> DataFrame:
    spend = purchases.groupBy("vendor_id").agg(F.sum("total_amount").alias("spend"))
    top = spend.orderBy(F.col("spend").desc_nulls_last(), "vendor_id").limit(k)
    # The top-k rows and all rows side by side in one union, summed in one aggregate.
    both = top.select(F.col("spend").alias("top"), F.lit(None).alias("all")).unionByName(
        spend.select(F.lit(None).alias("top"), F.col("spend").alias("all"))
    )
    return both.agg(F.sum("top").alias("top"), F.sum("all").alias("total")).select(
        F.col("top").cast(TOTAL).alias("top10_spend"),
        F.col("total").cast(TOTAL).alias("total_spend"),
        pct("top", "total").alias("top10_pct"),
    )


def purchase_receipt_match(purchases: DataFrame, receipt_lines: DataFrame, receipt_headers: DataFrame) -> DataFrame:
    """Received, rejected and outstanding quantity and true lead time per purchase line.

    Receipts are those of the line's current document; they are aggregated per
    line before the join, so the join is one-to-one.
    """
    document = ["doc_path", "landed_at"]
    dated = receipt_lines.join(
        receipt_headers.select(*document, "grn_id", "receipt_date"), [*document, "grn_id"], "left"
    )
    per_line = dated.groupBy(*document, "po_line_id").agg(
        F.sum("received_qty").alias("__received"),
        F.sum("rejected_qty").alias("__rejected"),
        F.max("receipt_date").alias("__last_receipt"),
        F.count(F.lit(1)).alias("__receipts"),
    )
    received = F.coalesce(F.col("__received"), F.lit(0)).cast("bigint")
    late = F.datediff("__last_receipt", "expected_date")
    return purchases.join(per_line, [*document, "po_line_id"], "left").select(
        "po_line_id",
        received.alias("received_qty"),
        F.coalesce(F.col("__rejected"), F.lit(0)).cast("bigint").alias("rejected_qty"),
        F.greatest(F.col("ordered_qty") - received, F.lit(0)).cast("bigint").alias("outstanding_qty"),
        pct(received, "ordered_qty").alias("fill_rate"),
        F.datediff("__last_receipt", "order_date").alias("lead_days"),
        late.alias("days_late"),
        F.when(F.col("__last_receipt").isNotNull(), late <= 0).alias("on_time"),
    )


def order_fill_rate(order_lines: DataFrame) -> DataFrame:
    """Shipped over ordered quantity per month of the line's last update."""
    lines = order_lines.dropDuplicates(["line_id"])
    return (
        lines.groupBy(month_start("last_update_dttm").alias("month"))
        .agg(F.sum("qty").cast("bigint").alias("ordered"), F.sum("shipped_qty").cast("bigint").alias("shipped"))
        .withColumn("fill_rate", pct("shipped", "ordered"))
    )


def supplier_lead_time(purchases: DataFrame, matched: DataFrame) -> DataFrame:
    """Promised against actual receipt lead time per vendor.

    ``matched`` is the per-line receipt match (received quantity, lead and
    lateness days). Lines without receipts count in the promised figures only.
    """
    lines = purchases.select("po_line_id", "po_id", "vendor_id", "expected_lead_days").join(
        matched.select("po_line_id", "lead_days", "days_late", "on_time"), "po_line_id", "left"
    )
    return lines.groupBy("vendor_id").agg(
        F.count_distinct("po_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.avg("expected_lead_days").alias("promised_lead_days"),
        F.avg("lead_days").alias("actual_lead_days"),
        F.avg("days_late").alias("avg_days_late"),
        F.count("on_time").alias("received_lines"),
        pct(count_if(F.col("on_time")), F.count("on_time")).alias("on_time_pct"),
    )


def stockout_days(stock_history: DataFrame, as_of=None) -> DataFrame:
    """Days each store position spent with nothing on hand, from its stock level history.

    Versions count up to ``as_of`` only. Each one with zero on hand adds its
    span; such versions in a row are one stockout.
    """
    today = as_of_date(as_of).cast("timestamp")
    start = F.col("__START_AT").cast("timestamp")
    end = F.least(F.coalesce(F.col("__END_AT").cast("timestamp"), today), today)
    seconds = F.greatest((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000.0, F.lit(0.0))
    empty = F.col("on_hand_qty") == 0
    before = F.lag(empty).over(Window.partitionBy("store_inventory_id").orderBy("__START_AT"))
    seen = stock_history.where(start <= today).withColumn("_begins", empty & ~F.coalesce(before, F.lit(False)))
    return seen.groupBy("store_inventory_id", "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        count_if(F.col("_begins")).alias("stockouts"),
        F.round(F.coalesce(F.sum(F.when(empty, seconds)), F.lit(0)) / 86400.0, 2).alias("stockout_days"),
    )
