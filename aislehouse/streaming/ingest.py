"""Incremental ingestion with Structured Streaming.

Every job reads landed files as a stream (each run picks up only files it has
not seen, tracked in its checkpoint), applies stateless per-row
transformations, and writes with ``trigger(availableNow=True)``: a run
processes everything landed so far in one or more micro-batches and stops.
A stopped or failed run restarts from its checkpoint.

Jobs with several output tables write them inside ``foreachBatch``. Each
micro-batch lands in its own ``_batch_id`` partition, written with dynamic
partition overwrite, so a replayed batch (after a failure between the write
and the checkpoint commit) replaces its own output and never duplicates it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislehouse.operators.standardize import PROCESSED_AT, RESCUE, ensure_rescue_column, to_bronze
from aislehouse.sources import documents as DOC
from aislehouse.sources.feeds import normalize_timestamps

log = logging.getLogger(__name__)

BATCH = "_batch_id"
#: Files count as new however old they are: copies and backfills keep the times of their sources.
ANY_AGE = {"maxFileAge": "36500d"}


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    glob: str | None = None,
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the files under ``folder`` (optionally matching ``glob``), oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true").options(**ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def batch_schema(spark: SparkSession, folder: str, glob: str | None = None) -> StructType:
    """Schema of the files landed so far (a stream's schema is fixed when it starts)."""
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder).schema


def run_available(query) -> list[dict]:
    """Waits for an availableNow query to finish; returns its progress reports."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return list(query.recentProgress)


def write_tables(tables: dict[str, DataFrame], target: str, batch_id: int) -> None:
    """Writes each table of one micro-batch into its ``_batch_id`` partition, replacing a replay."""
    for name, df in tables.items():
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(f"{target}/{name}")
        )


def read_table(spark: SparkSession, target: str, name: str, empty: DataFrame | None = None) -> DataFrame:
    """A table written by :func:`write_tables`, with schemas of all batches merged.

    A table no batch has written rows to yet reads as ``empty`` (same columns, no rows).
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(f"{target}/{name}").drop(BATCH)
    except Exception:
        if empty is None:
            raise
        return empty


def run_to_tables(
    stream: DataFrame,
    split: Callable[[DataFrame], dict[str, DataFrame]],
    target: str,
    checkpoint: str,
) -> list[dict]:
    """Runs a stream until caught up, writing every table ``split`` derives from each micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_tables(split(batch), target, batch_id)
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    return run_available(query)


# ---------------------------------------------------------------- parquet feeds


def ingest_parquet_feed(
    spark: SparkSession, folder: str, bronze: str, checkpoint: str, glob: str | None = None
) -> DataFrame:
    """Raw-to-bronze load of a Parquet feed; returns the bronze table.

    Adds ``_rescued_data`` when absent, warns with the count of rows that have
    rescued values (no row is dropped), casts zone-less timestamps, prepends a
    64-bit row key and stamps the processing time. The file sink's log and the
    checkpoint make every landed row appear exactly once across reruns.
    """
    schema = batch_schema(spark, folder, glob)
    stream = ensure_rescue_column(file_stream(spark, folder, schema, glob))
    checked = stream.observe("rescue_check", F.count_if(F.col(RESCUE).isNotNull()).alias("rescued"))
    query = (
        to_bronze(checked)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze)
    )
    progress = run_available(query)
    rescued = sum(
        int(p["observedMetrics"]["rescue_check"]["rescued"])
        for p in progress
        if p.get("observedMetrics", {}).get("rescue_check") is not None
    )
    if rescued:
        log.warning("%d rows of %s carry rescued values", rescued, folder)
    return spark.read.option("mergeSchema", "true").parquet(bronze)


# ---------------------------------------------------------------- till documents


def till_tables(txns: DataFrame) -> dict[str, DataFrame]:
    """Header, line and payment tables of till transactions, each with lineage.

    Children carry the parent's ``txn_id`` (their own copy is dropped) and
    ``_source_file_path``; empty or NULL arrays give no child rows; the
    payment details struct is kept and also spread into columns.
    """
    txns = normalize_timestamps(txns)
    stamped = F.current_timestamp().alias(PROCESSED_AT)
    headers = txns.drop("transaction_lines", "payments").withColumn(PROCESSED_AT, F.current_timestamp())
    lines = txns.select("txn_id", "_source_file_path", F.explode("transaction_lines").alias("l")).select(
        "txn_id",
        F.col("l").dropFields("txn_id").alias("l"),
        "_source_file_path",
    )
    lines = lines.select(
        "txn_id", "l.*", "_source_file_path", stamped
    ).withColumn("last_update_dttm", F.col("last_update_dttm").cast("timestamp"))
    payments = txns.select("txn_id", "_source_file_path", F.explode("payments").alias("p")).select(
        "txn_id",
        F.col("p").dropFields("txn_id").alias("p"),
        "_source_file_path",
    )
    payments = payments.select(
        "txn_id",
        "p.*",
        F.col("p.payment_details.card_brand").alias("card_brand"),
        F.col("p.payment_details.last4").alias("last4"),
        F.col("p.payment_details.wallet").alias("wallet"),
        F.col("p.payment_details.entry_mode").alias("entry_mode"),
        "_source_file_path",
        stamped,
    ).withColumns(
        {
            "captured_at": F.col("captured_at").cast("timestamp"),
            "last_update_dttm": F.col("last_update_dttm").cast("timestamp"),
        }
    )
    return {"till_headers": headers, "till_lines": lines, "till_payments": payments}


def ingest_till_documents(
    spark: SparkSession, folder: str, target: str, checkpoint: str, glob: str | None = None, max_files: int | None = None
) -> dict[str, DataFrame]:
    """Flattens landed till documents into header, line and payment tables, incrementally."""
    schema = batch_schema(spark, folder, glob)
    run_to_tables(file_stream(spark, folder, schema, glob, max_files), till_tables, target, checkpoint)
    empty = till_tables(spark.createDataFrame([], schema))
    return {name: read_table(spark, target, name, df) for name, df in empty.items()}


# ---------------------------------------------------------------- supply documents


QUARANTINE = "quarantined_documents"


def ingest_supply_documents(
    spark: SparkSession, folder: str, target: str, checkpoint: str, glob: str | None = None, max_files: int | None = None
) -> dict[str, DataFrame]:
    """Parses landed purchase-order and transfer documents into eight tables plus a quarantine.

    The document schema (declared fields plus any field seen so far) is
    inferred from the landed documents before each run; tables written by
    earlier runs are read with merged schemas, so a field that first appears
    later is a column that is NULL for earlier documents.
    """
    landed = spark.read.option("recursiveFileLookup", "true")
    if glob:
        landed = landed.option("pathGlobFilter", glob)
    docs_so_far = landed.parquet(folder)
    schemas = {feed: DOC.infer_schema(docs_so_far, feed) for feed in DOC.FEED_LEVELS}

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        out = {QUARANTINE: DOC.quarantine(batch)}
        for schema in schemas.values():
            out.update(DOC.flatten(batch, schema))
        return out

    stream = file_stream(spark, folder, docs_so_far.schema, glob, max_files)
    run_to_tables(stream, split, target, checkpoint)
    empty = split(spark.createDataFrame([], docs_so_far.schema))
    return {name: read_table(spark, target, name, df) for name, df in empty.items()}


# ---------------------------------------------------------------- transactional facts


def append_transactional_fact(
    spark: SparkSession, folder: str, target: str, checkpoint: str, spec: dict[str, str], glob: str | None = None
) -> DataFrame:
    """Appends every landed row of an event feed once, casting the listed columns.

    Transactional facts keep every row, repeats included: no deduplication,
    no history; the checkpoint makes each landed file count once.
    """
    from aislehouse.operators.standardize import cast_columns

    schema = batch_schema(spark, folder, glob)
    rows = cast_columns(normalize_timestamps(file_stream(spark, folder, schema, glob)), spec)
    query = (
        rows.withColumn(PROCESSED_AT, F.current_timestamp())
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    run_available(query)
    return spark.read.parquet(target)
