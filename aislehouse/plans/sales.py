"""The unified sales fact: till lines and web order lines in one 18-column fact.

Till (channel 1): each transaction once (a re-sent document repeats it under
a new path), one row per line. The payment method is that of the largest
payment (ties: lowest payment id), chosen inside the row without exploding
payments, so a split payment never repeats the lines. Tax is the line's share
of the header tax, in proportion to the subtotal over the header's net.

Web (channel 2): each order line once, joined to its order's current header
only (not every header version), so no line is counted twice. Tax is the
line's own; cancelled when any quantity was cancelled.

Both: cost is quantity × the product's base cost in the latest dated extract
containing it, so a cost change restates past margins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import MONEY
from aislehouse.plans import histories as H
from aislehouse.sources.feeds import Feeds

POS, ECOM = 1, 2

SALES_COLUMNS = [
    "channel_key",
    "transaction_id",
    "line_id",
    "order_date",
    "product_id",
    "customer_id",
    "location_id",
    "employee_id",
    "payment_method_id",
    "quantity",
    "total_amount",
    "discount_amount",
    "subtotal",
    "tax_amount",
    "cost_amount",
    "gross_profit",
    "margin_pct",
    "is_cancelled",
]


def till_transactions(feeds: Feeds) -> DataFrame:
    """Each till transaction once: the latest landed copy."""
    t = feeds.till_txns
    # Copies under different paths carry the same transaction; keep the
    # latest update and, among equals, the greatest path. One partial
    # aggregate over the columns the fact uses, so a re-sent store's copies
    # combine map-side.
    used = [
        "store_id", "cashier_user_id", "txn_datetime", "customer_id", "total_tax", "total_net",
        "transaction_lines", "payments",
    ]
    latest = F.struct(F.col("last_update_dttm"), F.col("_source_file_path"))
    picked = t.groupBy("txn_id").agg(F.max_by(F.struct(*used), latest).alias("__row"))
    return picked.select("txn_id", "__row.*")


def pos_sales_lines(feeds: Feeds) -> DataFrame:
    t = till_transactions(feeds)
    largest_payment = F.array_max(
        F.transform(
            "payments",
            lambda p: F.named_struct(
                F.lit("a"), p["amount"], F.lit("i"), -p["payment_id"], F.lit("m"), p["method_id"]
            ),
        )
    )["m"]
    lines = t.select(
        "txn_id",
        "store_id",
        "cashier_user_id",
        "txn_datetime",
        "customer_id",
        "total_tax",
        "total_net",
        largest_payment.alias("payment_method_id"),
        F.explode("transaction_lines").alias("l"),
    )
    total = F.col("l.line_total").cast(MONEY)
    discount = F.col("l.line_discount").cast(MONEY)
    subtotal = (total - discount).cast(MONEY)
    tax = F.round(F.try_divide(subtotal * F.col("total_tax"), F.col("total_net")), 2).cast(MONEY)
    return lines.select(
        F.lit(POS).alias("channel_key"),
        F.col("txn_id").alias("transaction_id"),
        F.col("l.txn_line_id").alias("line_id"),
        F.col("txn_datetime").alias("order_date"),
        F.col("l.product_id").alias("product_id"),
        "customer_id",
        F.col("store_id").alias("location_id"),
        F.col("cashier_user_id").alias("employee_id"),
        "payment_method_id",
        F.col("l.qty").alias("quantity"),
        total.alias("total_amount"),
        discount.alias("discount_amount"),
        subtotal.alias("subtotal"),
        tax.alias("tax_amount"),
        F.lit(False).alias("is_cancelled"),
    )


def current_order_headers(feeds: Feeds) -> DataFrame:
    """Each web order's header at its greatest ``last_update_dttm``."""
    return H.current_orders(
        feeds, ["order_id", "order_date", "customer_id", "payment_method_id", "fulfillment_location_id"]
    )


def web_sales_lines(feeds: Feeds) -> DataFrame:
    # Rows with one line id are copies, so any one of them is the line.
    lines = feeds.web_order_lines.select(
        "line_id", "order_id", "product_id", "qty", "line_total", "discount_amount", "tax_amount", "cancelled_qty"
    ).dropDuplicates(["line_id"])
    headers = current_order_headers(feeds)
    total = F.col("line_total").cast(MONEY)
    discount = F.col("discount_amount").cast(MONEY)
    tax = F.col("tax_amount").cast(MONEY)
    return lines.join(headers, "order_id").select(
        F.lit(ECOM).alias("channel_key"),
        F.col("order_id").alias("transaction_id"),
        "line_id",
        "order_date",
        "product_id",
        "customer_id",
        F.col("fulfillment_location_id").alias("location_id"),
        F.lit(None).cast("bigint").alias("employee_id"),
        "payment_method_id",
        F.col("qty").alias("quantity"),
        total.alias("total_amount"),
        discount.alias("discount_amount"),
        (total - discount - tax).cast(MONEY).alias("subtotal"),
        tax.alias("tax_amount"),
        (F.col("cancelled_qty") > 0).alias("is_cancelled"),
    )


def with_product_cost(lines: DataFrame, feeds: Feeds) -> DataFrame:
    """Cost, profit and margin from the product's current base cost."""
    cost = H.product_latest(feeds).select("product_id", "base_cost")
    cost_amount = F.round(F.col("quantity") * F.col("base_cost"), 2).cast(MONEY)
    profit = (F.col("total_amount") - F.col("cost_amount")).cast(MONEY)
    return (
        lines.join(cost, "product_id", "left")
        .withColumn("cost_amount", cost_amount)
        .withColumn("gross_profit", profit)
        .withColumn(
            "margin_pct",
            F.round(F.try_divide(F.col("gross_profit") * 100, F.col("total_amount")), 2).cast(MONEY),
        )
        .select(*SALES_COLUMNS)
    )


def sales_fact(feeds: Feeds) -> DataFrame:
    """Lazy unified sales fact (both channels)."""
    lines = pos_sales_lines(feeds).unionByName(web_sales_lines(feeds))
    return with_product_cost(lines, feeds)
