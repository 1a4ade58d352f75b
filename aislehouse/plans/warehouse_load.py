"""Loading the whole warehouse by landing day, in runs that may stop anywhere.

A run takes the landed days that no earlier run has loaded, and goes through
three stages: it adds their rows to the cleaned feeds, stores the histories, and
stores the gold tables. Each stage writes to new folders and then commits, with
one row for each day in the ledger. Only committed folders are ever read, so
what a stopped run left behind counts for nothing, and the next run goes on
with the stage that wasn't committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.plans import dimensions as D
from aislehouse.plans import facts as FX
from aislehouse.plans import histories as H
from aislehouse.plans.sales import sales_fact
from aislehouse.sources.documents import quarantine
from aislehouse.sources.feeds import FEEDS, Feeds
from aislehouse.sources.tables import write_table

CLEANED, HISTORIES, GOLD = "cleaned", "histories", "gold"
LEDGER = "stage string, run string, number long, load_day string"
LOAD_DAY = "_load_day"
#: The day of rows whose path names none; it sorts before all others.
UNDATED = "0000-00-00"

HISTORY_TABLES: dict[str, Callable[[Feeds], DataFrame]] = {
    "customer_history": H.customer_history,
    "site_history": H.site_history,
    "staff_history": H.staff_history,
    "pay_method_history": H.pay_method_history,
    "product_history": H.product_history,
    "stock_level_history": H.stock_level_history,
    "web_order_history": H.web_order_status_history,
    "shipment_history": H.shipment_status_history,
}
#: How each gold table is built, and the column that its rows' amounts are in.
GOLD_TABLES: dict[str, tuple[Callable[[Feeds], DataFrame], str | None]] = {
    "dim_product": (D.dim_product, None),
    "dim_customer": (D.dim_customer, None),
    "dim_location": (D.dim_location, None),
    "dim_employee": (D.dim_employee, None),
    "dim_payment_method": (D.dim_payment_method, None),
    "dim_warehouse": (D.dim_warehouse, None),
    "dim_brand": (D.dim_brand, None),
    "dim_category": (D.dim_category, None),
    "dim_carrier": (D.dim_carrier, None),
    "dim_supplier": (D.dim_supplier, None),
    "fact_sales": (sales_fact, "total_amount"),
    "fact_inventory": (FX.inventory_fact, "cost_value"),
    "fact_fulfillment": (FX.fulfillment_fact, "total_amount"),
    "fact_transfer": (FX.transfer_fact, "value_at_cost"),
    "fact_purchase": (FX.purchase_fact, "total_amount"),
    "fact_shipment": (FX.shipment_fact, "value_at_cost"),
}


def landing_day(path: str) -> Column:
    """The first real yyyy-MM-dd in a path, or the day before all others."""
    found = F.regexp_extract_all(F.col(path), F.lit(r"(\d{4}-\d{2}-\d{2})"), 1)
    real = F.filter(found, lambda day: day.try_cast("date").isNotNull())
    return F.coalesce(F.get(real, 0), F.lit(UNDATED))


class WarehouseLoad:
    """A warehouse stored under ``target`` and loaded from the feeds under ``landing``."""

    def __init__(self, spark: SparkSession, landing: str, target: str) -> None:
        self.landed = Feeds(spark, landing)
        self.spark, self.target = self.landed.spark, target.rstrip("/")

    def ledger(self) -> DataFrame:
        """What each run has committed: a row for every stage and day."""
        try:
            return self.spark.read.schema(LEDGER).parquet(f"{self.target}/ledger")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER)

    def _committed(self, stage: str) -> list[tuple[int, str]]:
        """The stage's runs in order."""
        rows = self.ledger().where(F.col("stage") == stage).select("number", "run").distinct()
        return sorted((row.number, row.run) for row in rows.collect())

    def _days(self, stage: str) -> set[str]:
        return {row.load_day for row in self.ledger().where(F.col("stage") == stage).select("load_day").distinct().collect()}

    def _commit(self, stage: str, run: str, days: set[str]) -> None:
        number = len(self._committed(stage)) + 1
        rows = self.spark.createDataFrame([(stage, run, number, day) for day in sorted(days)], LEDGER)
        # One file, so that a run is committed as a whole or not at all.
        rows.coalesce(1).write.mode("append").parquet(f"{self.target}/ledger")

    def _landed(self, feed: str) -> DataFrame:
        path = "doc_path" if feed == "supply_docs" else "_source_file_path"
        return self.landed.table(feed).withColumn(LOAD_DAY, landing_day(path))

    def landed_days(self) -> set[str]:
        """All days on which any feed landed; at most as many as the calendar has."""
        days = self._landed(FEEDS[0]).select(LOAD_DAY)
        for feed in FEEDS[1:]:
            days = days.unionByName(self._landed(feed).select(LOAD_DAY))
        return {row[LOAD_DAY] for row in days.distinct().collect()}

    def cleaned(self) -> Feeds:
        """The cleaned feeds as far as they are committed, with the columns of all runs."""
        runs = [run for _, run in self._committed(CLEANED)]
        feeds = Feeds(self.spark, self.target)
        for feed in FEEDS:
            folders = [f"{self.target}/{CLEANED}/{feed}/{run}" for run in runs]
            rows = self.spark.read.option("mergeSchema", "true").parquet(*folders)
            feeds.put(feed, rows.drop(LOAD_DAY))
        return feeds

    def _clean(self, days: set[str]) -> None:
        run = uuid.uuid4().hex
        # At most as many rows as the calendar has days.
        wanted = F.broadcast(self.spark.createDataFrame([(day,) for day in sorted(days)], f"{LOAD_DAY} string"))
        for feed in FEEDS:
            arrived = self._landed(feed).join(wanted, LOAD_DAY, "left_semi")
            write_table(arrived, feed, path=f"{self.target}/{CLEANED}/{feed}/{run}")
        unreadable = quarantine(self._landed("supply_docs").join(wanted, LOAD_DAY, "left_semi"))
        write_table(unreadable, "quarantine", path=f"{self.target}/quarantine/{run}")
        self._commit(CLEANED, run, days)

    def _store(self, stage: str, tables: dict[str, Callable[[Feeds], DataFrame]]) -> None:
        """Build a stage's tables from the cleaned feeds, unless they hold all cleaned days already."""
        days = self._days(CLEANED)
        if days == self._days(stage):
            return
        feeds, run = self.cleaned(), uuid.uuid4().hex
        if stage == GOLD:
            # Those of the same days: the stage before has just been committed for all cleaned ones.
            feeds.histories = {HISTORY_TABLES[name].__name__: rows for name, rows in self.tables(HISTORIES).items()}
        for name, build in tables.items():
            write_table(build(feeds), name, path=f"{self.target}/{stage}/{run}/{name}")
        self._commit(stage, run, days)

    def run(self, most_days: int | None = None) -> None:
        """Load the days that aren't loaded yet, the earliest ``most_days`` of them if given."""
        waiting = sorted(self.landed_days() - self._days(CLEANED))[:most_days]
        if waiting:
            self._clean(set(waiting))
        self._store(HISTORIES, HISTORY_TABLES)
        self._store(GOLD, {name: build for name, (build, _) in GOLD_TABLES.items()})

    def tables(self, stage: str) -> dict[str, DataFrame]:
        """The stored histories or gold tables, as of the last committed run."""
        folder = f"{self.target}/{stage}/{self._committed(stage)[-1][1]}"
        return {name: self.spark.read.parquet(f"{folder}/{name}") for name in (HISTORY_TABLES if stage == HISTORIES else GOLD_TABLES)}

    def summary(self) -> DataFrame:
        """Rows of each gold table, and for facts the sum of their amounts."""
        parts = []
        for name, rows in self.tables(GOLD).items():
            amount = GOLD_TABLES[name][1]
            total = (F.sum(amount) if amount else F.lit(None)).cast("decimal(38,2)")
            parts.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), total.alias("amount")))
        both = parts[0]
        for part in parts[1:]:
            both = both.unionByName(part)
        return both
