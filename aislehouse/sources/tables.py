"""Writing and re-reading stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aislehouse.session import new_table_path


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Store a result as Parquet and return the stored table.

    Reading the stored copy back cuts the lineage, so later stages and
    retried tasks start from the written files rather than recomputing the
    whole plan. Each call writes to a fresh location unless one is given.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    if partition_by:
        # Rows of one partition value go to few writers (adaptive execution still
        # splits an oversized value and merges small ones), so each partition
        # folder gets a few right-sized files rather than one per task.
        df = df.hint("rebalance", *partition_by)
    # The whole table is replaced, whatever the session's partition-overwrite mode.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    stored = spark.read.parquet(target)
    return stored.select(*[c for c in df.columns])


def refresh_materialized(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored batch result at ``path`` with a fresh computation."""
    return write_table(df, path.rsplit("/", 1)[-1], path=path)
