"""Where to ship to: each customer's default address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = {
    "address_line1": "line1",
    "address_line2": "line2",
    "city": "city",
    "state": "state",
    "postcode": "postcode",
    "country": "country",
}


def customer_shipping_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer with the current default shipping address, or nulls without one.

    ``addresses`` has one current row per ``address_id``, which says whose address it
    is and whether it is the default. Of several defaults the one updated last is
    taken, of equal ones that with the lowest id; ``default_addresses`` counts them.
    """
    newest = F.struct("last_update_dttm", -F.col("address_id"))
    values = F.struct(F.col("address_id").alias("default_address_id"), *[F.col(c).alias(name) for name, c in PARTS.items()])
    defaults = (
        addresses.where("is_default_shipping AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.max_by(values, newest).alias("a"), F.count(F.lit(1)).alias("default_addresses"))
    )
    line = F.concat_ws(", ", "a.address_line1", "a.city", "a.state", "a.postcode")
    return (
        customers.select("customer_id")
        .where("customer_id IS NOT NULL")
        .distinct()
        .join(defaults, "customer_id", "left")
        .select(
            "customer_id",
            "a.*",
            F.when(F.col("a").isNotNull(), line).alias("full_address"),
            F.coalesce("default_addresses", F.lit(0)).cast("bigint").alias("default_addresses"),
        )
    )
