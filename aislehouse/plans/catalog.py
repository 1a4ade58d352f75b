"""Publishing gold objects by name so SQL users can query them with ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aislehouse.plans import dimensions as D
from aislehouse.plans import facts as FX
from aislehouse.plans.sales import sales_fact
from aislehouse.sources.feeds import Feeds


def gold_frames(feeds: Feeds) -> dict[str, DataFrame]:
    """All gold dimensions and facts."""
    spark = feeds.spark
    documents = FX.supply_tables(feeds)
    return {
        "dim_date": D.dim_date(spark),
        "dim_sales_channel": D.dim_sales_channel(spark),
        "dim_product": D.dim_product(feeds),
        "dim_customer": D.dim_customer(feeds),
        "dim_location": D.dim_location(feeds),
        "dim_employee": D.dim_employee(feeds),
        "dim_payment_method": D.dim_payment_method(feeds),
        "dim_warehouse": D.dim_warehouse(feeds),
        "dim_brand": D.dim_brand(feeds),
        "dim_category": D.dim_category(feeds),
        "dim_carrier": D.dim_carrier(feeds),
        "dim_supplier": D.dim_supplier(feeds),
        "fact_sales": sales_fact(feeds),
        "fact_inventory": FX.inventory_fact(feeds),
        "fact_fulfillment": FX.fulfillment_fact(feeds),
        "fact_shipment": FX.shipment_fact(feeds),
        "fact_transfer": FX.transfer_fact(feeds, documents),
        "fact_purchase": FX.purchase_fact(feeds, documents),
    }


def publish(feeds: Feeds, frames: dict[str, DataFrame] | None = None) -> DataFrame:
    """Registers each frame as a temporary view; returns each view's name and row count,
    read back through ``spark.sql`` over the published names.

    Views are lazy: a SQL query over them is planned by Catalyst together with
    the view's own plan, so filters and column pruning still reach the scans.
    """
    frames = frames if frames is not None else gold_frames(feeds)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    spark = feeds.spark
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, {len(df.columns)} AS columns, COUNT(*) AS row_count FROM {name}")
        for name, df in frames.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
