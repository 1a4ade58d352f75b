"""Order-level analyses over the web order and customer histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import count_if, pct
from aislehouse.operators.changes import previous_versions
from aislehouse.operators.history import END, START
from aislehouse.operators.milestones import accumulating_snapshot

# Days added to the order date when a delivery estimate is missing, by shipping method.
ESTIMATE_DAYS = {"standard": 5, "express": 2, "overnight": 1}
ESTIMATE_DAYS_OTHER = 7


def web_order_milestones(order_history: DataFrame) -> DataFrame:
    """First time each fulfillment milestone was reached, with current status and carried columns."""
    return accumulating_snapshot(
        order_history,
        ["order_id", "customer_id"],
        "fulfillment_status",
        ["out_for_delivery", "delivered"],
        "updated_at",
        carry=["order_date", "total_amount", "estimated_delivery_date", "actual_delivery_date"],
    )


def shipment_milestones(shipment_history: DataFrame) -> DataFrame:
    """First time each shipment status was reached, with current status and carried columns."""
    return accumulating_snapshot(
        shipment_history,
        ["shipment_id", "order_id", "fulfillment_location_id"],
        "status",
        ["in_transit", "out_for_delivery", "delivered"],
        "updated_at",
        carry=["carrier_id", "ship_date", "expected_delivery_date", "actual_delivery_date"],
    )


def order_milestones(order_history: DataFrame) -> DataFrame:
    """Whole hours to allocation and to shipping, days to delivery, completion and on-time.

    Milestone times are the versions' ``__START_AT`` (when the status change
    was recorded), not the drifting update time.
    """
    firsts = order_history.groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col(START))).alias(f"{s}_at") for s in ("allocated", "shipped", "completed")],
        F.max_by(
            F.struct("order_date", "estimated_delivery_date", "actual_delivery_date"),
            F.when(F.col(END).isNull(), F.col(START)),
        ).alias("__open"),
    )

    def hours(a, b):
        return F.floor((F.unix_timestamp(F.col(b)) - F.unix_timestamp(F.col(a))) / 3600).cast("bigint")

    actual = F.col("__open.actual_delivery_date")
    estimate = F.col("__open.estimated_delivery_date")
    return firsts.select(
        "order_id",
        F.col("__open.order_date").alias("order_date"),
        "allocated_at",
        "shipped_at",
        "completed_at",
        hours("__open.order_date", "allocated_at").alias("hours_to_allocate"),
        hours("allocated_at", "shipped_at").alias("hours_allocate_to_ship"),
        F.datediff(actual, F.to_date("__open.order_date")).alias("days_to_delivery"),
        F.col("completed_at").isNotNull().alias("is_completed"),
        F.when(estimate.isNotNull() & actual.isNotNull(), actual <= estimate).alias("on_time"),
    )


def repair_order_dates(current_orders: DataFrame, shipment_changes: DataFrame) -> DataFrame:
    """Fill a missing delivery estimate from the shipping method; take the real ship date from shipments.

    ``current_orders`` holds each order at its current version.
    """
    orders = current_orders
    method = F.col("shipping_method")
    add = F.lit(ESTIMATE_DAYS_OTHER)
    for name, days in reversed(list(ESTIMATE_DAYS.items())):
        add = F.when(method == name, F.lit(days)).otherwise(add)
    ships = shipment_changes.groupBy("order_id").agg(F.min("ship_date").alias("ship_date"))
    estimate = F.col("estimated_delivery_date")
    return orders.join(ships, "order_id", "left").select(
        "order_id",
        "shipping_method",
        F.coalesce(estimate, F.date_add(F.to_date("order_date"), add)).alias("estimated_delivery_date"),
        estimate.isNull().alias("estimate_filled"),
        "ship_date",
    )


def perfect_orders(
    orders: DataFrame, order_lines: DataFrame, shipments: DataFrame, shipment_lines: DataFrame
) -> DataFrame:
    """Which web orders arrived complete and on time, by what their shipments delivered.

    ``orders`` has each order's promised ``estimated_delivery_date``; ``shipments`` holds
    each shipment at its current version. Cancelled quantities aren't due. A surplus
    on one line never makes up for another line. Repeated lines count once.
    """
    arrived = shipments.where("status = 'delivered'").select("shipment_id", "actual_delivery_date")
    delivered = (
        shipment_lines.select("shipment_line_id", "shipment_id", "order_line_id", "qty")
        .dropDuplicates(["shipment_line_id"])
        .join(arrived, "shipment_id")
        .groupBy(F.col("order_line_id").alias("line_id"))
        .agg(F.sum("qty").alias("delivered"), F.max(F.to_date("actual_delivery_date")).alias("delivery"))
    )
    due = F.coalesce("qty", F.lit(0)) - F.coalesce("cancelled_qty", F.lit(0))
    per_order = (
        order_lines.select("line_id", "order_id", due.alias("due"))
        .dropDuplicates(["line_id"])
        .join(delivered, "line_id", "left")
        .withColumn("delivered", F.coalesce("delivered", F.lit(0)))
        .groupBy("order_id")
        .agg(
            F.sum("due").alias("due_qty"),
            F.sum("delivered").alias("delivered_qty"),
            count_if(F.col("delivered") < F.col("due")).alias("short_lines"),
            count_if(F.col("due") > 0).alias("__due_lines"),
            F.max("delivery").alias("last_delivery"),
        )
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("due_qty", "delivered_qty", "short_lines", "__due_lines")}
    on_time = F.col("last_delivery") <= F.to_date("estimated_delivery_date")
    return (
        orders.select("order_id", "estimated_delivery_date")
        .join(per_order, "order_id", "left")
        .withColumns(counts)
        .withColumn("is_complete", (F.col("__due_lines") > 0) & (F.col("short_lines") == 0))
        .withColumn("is_on_time", F.coalesce(on_time, F.lit(False)))
        .withColumn("is_perfect", F.col("is_complete") & F.col("is_on_time"))
        .select(
            "order_id", "due_qty", "delivered_qty", "short_lines", "last_delivery",
            "is_complete", "is_on_time", "is_perfect",
        )
    )


def segment_migration(customer_history: DataFrame) -> DataFrame:
    """Share of customers whose segment changed between two consecutive versions."""
    paired = previous_versions(customer_history, ["customer_id"], ["segment"])
    changed = F.col("__has_prev") & ~F.col("segment").eqNullSafe(F.col("old_segment"))
    per_customer = paired.groupBy("customer_id").agg(F.max(changed.cast("int")).alias("__moved"))
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"), F.sum("__moved").cast("bigint").alias("migrated")
    ).withColumn("migration_pct", pct("migrated", "customers"))
