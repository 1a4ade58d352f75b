"""Type-2 history maintained across incremental runs, with late rows placed by sequence.

Bronze, the raw change rows, stays the source of truth. A run:

1. appends the rows of each micro-batch to bronze, partitioned by a hash bucket
   of the key (and by batch id, so a replayed batch replaces its own rows);
2. once caught up, collects the set of buckets that got rows since the last
   rebuild (at most ``buckets`` small ints);
3. rebuilds the history of exactly those buckets from bronze (partition
   pruning reads only them) and replaces those history partitions with
   dynamic partition overwrite;
4. notes the last batch that the history holds beside the checkpoint's own
   files, so that a run that stopped before is made up for by the next.

So a run rebuilds a bucket once, however many micro-batches bring rows for it.

A late row can split or shift versions already written; recomputing its
key's bucket from all of bronze places it by sequence, so after every run the
history equals a batch build over all rows consumed so far, and a rerun over
the same input changes nothing. The overwrite is per partition, not atomic
across partitions, so one writer runs at a time and readers read after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.operators.history import scd2
from aislehouse.sources.feeds import normalize_timestamps
from aislehouse.streaming.ingest import BATCH, batch_schema, file_stream, run_available

BUCKET = "_key_bucket"
DEFAULT_BUCKETS = 64
#: The folder under a checkpoint that says which batches the history holds.
REBUILT = "rebuilt"


def key_bucket(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _last_rebuilt(spark: SparkSession, notes: str) -> int:
    """The last batch that the history holds, -1 before the first rebuild."""
    try:
        return spark.read.schema(f"{BATCH} bigint").parquet(notes).agg(F.coalesce(F.max(BATCH), F.lit(-1))).head()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1


def _rebuild(
    spark: SparkSession,
    bronze: str,
    history: str,
    notes: str,
    keys: Sequence[str],
    sequence_by: str,
    untracked: Sequence[str],
    buckets: int,
) -> None:
    """Rebuilds the history of all buckets with rows that it doesn't hold yet."""
    rows = spark.read.parquet(bronze)
    new = rows.where(F.col(BATCH) > _last_rebuilt(spark, notes)).groupBy(BUCKET).agg(F.max(BATCH)).collect()
    if not new:
        return
    affected = rows.where(F.col(BUCKET).isin([bucket for bucket, _ in new])).drop(BUCKET, BATCH)
    rebuilt = scd2(affected, keys, sequence_by, untracked).withColumn(BUCKET, key_bucket(keys, buckets))
    (
        rebuilt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(history)
    )
    last = max(batch for _, batch in new)
    spark.range(last, last + 1, numPartitions=1).select(F.col("id").alias(BATCH)).write.mode("append").parquet(notes)


def maintain_history(
    spark: SparkSession,
    folder: str,
    bronze: str,
    history: str,
    checkpoint: str,
    keys: Sequence[str],
    sequence_by: str,
    untracked: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Runs the incremental history job until caught up; returns the history table."""
    schema = batch_schema(spark, folder, glob)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = normalize_timestamps(batch).withColumn(BUCKET, key_bucket(keys, buckets))
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, BATCH)
            .parquet(bronze)
        )

    query = (
        file_stream(spark, folder, schema, glob, max_files)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    _rebuild(spark, bronze, history, f"{checkpoint}/{REBUILT}", keys, sequence_by, untracked, buckets)
    return spark.read.parquet(history).drop(BUCKET)
