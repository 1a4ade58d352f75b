"""Stored gold tables: build the facts once per load, then run reports on them.

Every job in :mod:`aislehouse.jobs` can start from the raw feeds, which is
what a single report needs. A team refreshing many reports builds the gold
facts once after each load (``build_gold``) and points the report functions
of :mod:`aislehouse.plans.sales_reports` and :mod:`aislehouse.plans.reports`
at the stored tables (``load_gold``). The sales fact is stored partitioned by
order month, so reports that filter on dates read only the months they need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislehouse.functions.columns import month_start
from aislehouse.plans import facts as FX
from aislehouse.plans.sales import SALES_COLUMNS, sales_fact
from aislehouse.session import table_location
from aislehouse.sources.feeds import Feeds
from aislehouse.sources.tables import write_table

MONTH = "order_month"


def _sales(feeds: Feeds) -> DataFrame:
    return sales_fact(feeds).withColumn(MONTH, month_start("order_date"))


# Gold facts: how each is built and how it is partitioned when stored.
GOLD: dict[str, tuple[Callable[[Feeds], DataFrame], list[str]]] = {
    "fact_sales": (_sales, [MONTH]),
    "fact_inventory": (FX.inventory_fact, []),
    "fact_fulfillment": (FX.fulfillment_fact, []),
    "fact_shipments": (FX.shipment_fact, []),
    "fact_transfers": (FX.transfer_fact, []),
    "fact_purchases": (FX.purchase_fact, []),
}


def build_gold(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Builds and stores the gold facts from the feeds under ``root``; returns the stored tables."""
    feeds = Feeds(spark, root)
    out = {}
    for name in names or list(GOLD):
        build, partition_by = GOLD[name]
        out[name] = write_table(build(feeds), name, partition_by, path=table_location(spark, name, root))
    return out


def load_gold(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The stored gold facts built from ``root`` (run :func:`build_gold` first)."""
    return {name: spark.read.parquet(table_location(spark, name, root)) for name in names or list(GOLD)}


def sales_columns(stored_sales: DataFrame) -> DataFrame:
    """The stored sales fact with the fact's own columns (the month partition column dropped)."""
    return stored_sales.select(*SALES_COLUMNS)

