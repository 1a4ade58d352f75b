"""Sales documents whose header totals disagree with their lines or payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import MONEY
from aislehouse.plans.sales import ECOM, POS

TOLERANCE = "0.01"


def _array_sum(array: str, field: str) -> Column:
    """Sum of one field over an array of structs; a null or empty array, and null fields, add nothing."""
    zero = F.lit(0).cast(MONEY)
    total = F.aggregate(array, zero, lambda s, x: (s + F.coalesce(x[field], zero)).cast(MONEY))
    return F.coalesce(total, zero)


def till_gaps(transactions: DataFrame) -> DataFrame:
    """Amounts of each till transaction's header, lines and payments.

    A transaction that landed several times counts once: its latest update, of
    equal ones that with the smallest path. Lines and payments are summed inside
    their row, so only amounts are shuffled.
    """
    newest_first = F.struct(
        F.coalesce(-F.unix_micros("last_update_dttm"), F.lit(2**63 - 1)).alias("age"), F.col("_source_file_path")
    )
    amounts = F.struct(
        F.col("total_net").cast(MONEY).alias("header_amount"),
        _array_sum("transaction_lines", "line_total").alias("lines_amount"),
        (_array_sum("payments", "amount") - (F.col("total_net") + F.col("total_tax"))).cast(MONEY).alias("paid_gap"),
    )
    once = transactions.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(F.min_by(amounts, newest_first).alias("a"))
    return once.select(F.lit(POS).alias("channel_key"), F.col("txn_id").alias("transaction_id"), "a.*")


def web_gaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Amounts of each web order's header and lines, also where one of the two is missing.

    ``orders`` has one current header per order. Lines that landed several times count once.
    """
    per_order = (
        lines.select("line_id", "order_id", "line_total")
        .dropDuplicates(["line_id"])
        .groupBy("order_id")
        .agg(F.sum("line_total").cast(MONEY).alias("lines_amount"))
    )
    headers = orders.select("order_id", (F.col("subtotal") + F.col("tax_amount")).cast(MONEY).alias("header_amount"))
    return headers.join(per_order, "order_id", "full").select(
        F.lit(ECOM).alias("channel_key"),
        F.col("order_id").alias("transaction_id"),
        "header_amount",
        F.coalesce("lines_amount", F.lit(0).cast(MONEY)).alias("lines_amount"),
        F.lit(None).cast(MONEY).alias("paid_gap"),
    )


def reconcile_sales_totals(transactions: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Till transactions and web orders that don't add up, with what is missing or too much.

    ``lines_gap`` is what the lines hold above the header, ``paid_gap`` what was
    paid above the amount due (tills only). Documents without a header amount are
    always reported, balanced ones never.
    """
    limit = F.lit(TOLERANCE).cast(MONEY)
    gaps = (
        till_gaps(transactions)
        .unionByName(web_gaps(orders, order_lines))
        .withColumn("lines_gap", (F.col("lines_amount") - F.col("header_amount")).cast(MONEY))
    )
    off = F.col("header_amount").isNull() | (F.abs("lines_gap") > limit) | (F.abs("paid_gap") > limit)
    return gaps.where(off).select(
        "channel_key", "transaction_id", "header_amount", "lines_amount", "lines_gap", "paid_gap"
    )
