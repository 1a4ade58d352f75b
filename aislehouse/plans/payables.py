"""What is owed to vendors for the goods received, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import TOTAL, count_if
from aislehouse.operators.history import latest_rows

DOCUMENT = ["doc_path", "landed_at"]


def payables_schedule(tables: dict[str, DataFrame], vendors: DataFrame) -> DataFrame:
    """Amounts due per vendor, currency and day, from receipts priced by their own purchase order.

    ``tables`` are the flattened supply documents; only the latest document of each
    order counts. ``vendors`` has one row per ``vendor_id`` with ``supplier_name`` and
    ``payment_terms_days``. A receipt line owes its accepted quantity at the order
    line's price with tax. Lines without a readable price are counted instead.
    A receipt without known vendor terms has a null due date.
    """
    orders = latest_rows(tables["purchase_order_headers"], ["po_id"], "last_update_dttm", DOCUMENT).select(
        *DOCUMENT, "po_id", "vendor_id", "currency"
    )
    receipts = tables["receipt_headers"].select(*DOCUMENT, "po_id", "grn_id", "receipt_date")
    # A line that a document repeats is one line.
    prices = tables["purchase_order_lines"].groupBy(*DOCUMENT, "po_id", "po_line_id").agg(
        F.max(F.struct("unit_price", "tax_rate")).alias("price")
    )
    received = tables["receipt_lines"].select(
        *DOCUMENT,
        "po_id",
        "grn_id",
        "po_line_id",
        (F.coalesce("received_qty", F.lit(0)) - F.coalesce("rejected_qty", F.lit(0))).alias("accepted"),
    )
    with_tax = F.lit(100) + F.coalesce("price.tax_rate", F.lit(0))
    amount = F.round(F.col("accepted").cast("decimal(12,0)") * F.col("price.unit_price") * with_tax / 100, 2).cast(TOTAL)
    return (
        received.join(orders, [*DOCUMENT, "po_id"])
        .join(prices, [*DOCUMENT, "po_id", "po_line_id"], "left")
        .join(receipts, [*DOCUMENT, "po_id", "grn_id"], "left")
        .join(vendors, "vendor_id", "left")
        .withColumn("amount", amount)
        .withColumn("due_date", F.date_add("receipt_date", F.col("payment_terms_days").cast("int")))
        .groupBy("vendor_id", "currency", "due_date")
        .agg(
            F.max("supplier_name").alias("supplier_name"),
            F.count_distinct("grn_id").alias("receipts"),
            F.sum("amount").cast(TOTAL).alias("amount"),
            count_if(F.col("amount").isNull()).alias("unpriced_lines"),
        )
    )
