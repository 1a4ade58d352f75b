"""Landing bookkeeping: what arrived, what to load next, and a ledger of loads.

Landed paths look like ``landing/<system>/<feed>/...``. The business date is
the first real calendar date written as ``yyyy-MM-dd`` in one of three places
after the feed: a folder named by the date (``feed/DATE/name``), a file-name
prefix (``feed/DATE_name``) or a whole file name (``feed/DATE.ext``). Paths
with no such date, or inside a folder whose name starts with a dot or an
underscore, are left out.

Everything is a DataFrame job: the manifest is a grouped scan of the landed
paths, the next date is a scalar subquery evaluated once by Spark, and the
ledger is one aggregate per business date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.sources.documents import is_parseable

# A date at the start of a path segment, followed by a sub-folder, a file-name
# separator or a file extension.
DATE_IN_PATH = r"(?:^|/)(\d{4}-\d{2}-\d{2})(?=/|_[^/]*$|\.[^/]*$)"
# A folder (not the file name) whose name starts with a dot or an underscore.
HIDDEN_FOLDER = r"(?:^|/)[._][^/]*/"
MANIFEST_COLUMNS = ["path", "feed", "business_date", "bytes"]


def business_date(path: F.Column) -> F.Column:
    """First real calendar date in the allowed positions after the feed segment."""
    after_feed = F.regexp_replace(path, r"^[^/]*/[^/]*/[^/]*/", "")
    found = F.regexp_extract_all(after_feed, F.lit(DATE_IN_PATH), 1)
    real = F.filter(F.transform(found, lambda d: d.try_cast("date")), lambda d: d.isNotNull())
    return F.get(real, 0)


def landed_paths(docs: DataFrame, till: DataFrame) -> DataFrame:
    """Distinct landed paths with their body bytes (NULL where no body is kept)."""
    # Repeated rows of one landing (same path and landing time) are one file.
    landed = docs.dropDuplicates(["doc_path", "landed_at", "body"])
    doc_paths = landed.groupBy(F.col("doc_path").alias("path")).agg(
        F.sum(F.octet_length("body")).cast("bigint").alias("bytes"),
        F.count_if(~is_parseable(F.col("body"))).alias("__errors"),
    )
    till_paths = till.select(F.col("_source_file_path").alias("path")).distinct().select(
        "path", F.lit(None).cast("bigint").alias("bytes"), F.lit(0).cast("bigint").alias("__errors")
    )
    return doc_paths.unionByName(till_paths).groupBy("path").agg(
        F.sum("bytes").alias("bytes"), F.sum("__errors").alias("__errors")
    )


def arrival_manifest(docs: DataFrame, till: DataFrame, keep_errors: bool = False) -> DataFrame:
    """One row per landed path with feed, business date and bytes."""
    path = F.col("path")
    out = (
        landed_paths(docs, till)
        .withColumn("feed", F.get(F.split(path, "/"), 2))
        .withColumn("business_date", business_date(path))
        .where(F.col("business_date").isNotNull() & ~path.rlike(HIDDEN_FOLDER))
    )
    return out.select(*MANIFEST_COLUMNS, *(["__errors"] if keep_errors else []))


def pending_arrivals(manifest: DataFrame, ledger: DataFrame | None = None, date: dt.date | str | None = None) -> DataFrame:
    """Manifest rows of the next business date to load.

    Without a named date the target is the smallest date after the ledger's
    latest loaded date (any date when the ledger is empty). The ledger's
    latest date and the target are scalar subqueries: Spark computes each
    once, and nothing is collected to the driver.
    """
    if date is not None:
        return manifest.where(F.col("business_date") == F.lit(date).cast("date")).select(*MANIFEST_COLUMNS)
    d = F.col("business_date")
    candidates = manifest
    if ledger is not None:
        loaded = ledger.agg(F.max("business_date")).scalar()
        candidates = manifest.where(loaded.isNull() | (d > loaded))
    target = candidates.agg(F.min("business_date")).scalar()
    return manifest.where(d == target).select(*MANIFEST_COLUMNS)


def load_ledger(manifest_with_errors: DataFrame) -> DataFrame:
    """One ledger row per business date: feeds found, files, bytes, parse errors and status."""
    per_date = manifest_with_errors.groupBy("business_date").agg(
        F.count_distinct("feed").alias("feeds_found"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("__errors") > 0).alias("errors"),
    )
    status = (
        F.when(F.col("errors") == 0, "success")
        .when(F.col("errors") < F.col("files"), "partial")
        .otherwise("failed")
    )
    return per_date.withColumn("status", status)


def append_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Appends ledger rows for dates not yet recorded at ``path``; returns the whole ledger.

    Re-running a load therefore adds no date twice.
    """
    spark = ledger.sparkSession
    try:
        existing = spark.read.parquet(path)
        new_rows = ledger.join(existing.select("business_date"), "business_date", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        new_rows = ledger
    new_rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*ledger.columns)


def load_history(ledger: DataFrame, k: int = 50) -> DataFrame:
    """The latest k ledger rows with their size in megabytes."""
    return (
        ledger.orderBy(F.col("business_date").desc())
        .limit(k)
        .select(
            "business_date",
            "files",
            F.round(F.col("bytes").cast("decimal(38,0)") / F.lit(1048576), 2).cast("decimal(18,2)").alias("megabytes"),
            "status",
        )
    )


def load_progress(ledger: DataFrame) -> DataFrame:
    """Date range, totals, mean feeds found and runs per status, in one aggregate."""
    return ledger.agg(
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
        F.sum("files").cast("bigint").alias("total_files"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.avg("feeds_found").cast("double").alias("avg_feeds"),
        F.count_if(F.col("status") == "success").alias("success_runs"),
        F.count_if(F.col("status") == "partial").alias("partial_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
    )
