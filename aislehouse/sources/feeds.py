"""Reading the landed feeds.

Each feed is one Parquet table named after the feed under a root folder.
Zone-less timestamps are cast to session-zone timestamps as they are read, so
every downstream job sees one timestamp type with unchanged wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from aislehouse.session import configure

# The retailer's landed feeds.
FEEDS = (
    "sites",
    "staff",
    "pay_methods",
    "product_extracts",
    "shopper_changes",
    "till_txns",
    "web_order_changes",
    "web_order_lines",
    "shipment_changes",
    "shipment_lines",
    "shelf_stock",
    "supply_docs",
    "categories",
    "suppliers",
    "small_masters",
    "customer_addresses",
)


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Cast every top-level zone-less timestamp column to TIMESTAMP.

    Nested fields keep their type; they are cast where they are flattened.
    """
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Feeds:
    """Lazily opened feeds under one root folder.

    Each table is read once per instance and shared by the plans built from
    it; nothing is cached in memory, so Catalyst still prunes columns and
    pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        #: Stored histories by their names, which are read instead of being built from the feeds again.
        self.histories: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEEDS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            raw = self.spark.read.parquet(feed_path(self.root, name))
            self._frames[name] = normalize_timestamps(raw)
        return self._frames[name]

    def put(self, name: str, rows: DataFrame) -> None:
        """Use these rows as a feed, in place of those under the root folder."""
        self._frames[name] = rows
