"""Table maintenance: compacting a table of many small files into fewer large ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total size and number of the data files under a table path, from the file listing."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("length")
    )
    row = files.agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files")).first()
    return int(row["bytes"] or 0), int(row["files"])


def compact_table(spark: SparkSession, source: str, target: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrites the table at ``source`` into ``target`` as fewer files of about ``target_bytes``.

    The same multiset of rows is written (copies kept). The file count is the
    input size over the target size, rounded down and at least one, so each
    output file holds at least about the target size. Rows are spread by
    round-robin repartitioning, so no output file gets a skewed share.
    Only the file listing's size and count reach the driver.
    """
    total, files = input_bytes(spark, source)
    n = max(1, min(files - 1 if files > 1 else 1, math.floor(total / max(target_bytes, 1))))
    rows = spark.read.parquet(source)
    rows.repartition(n).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
