"""Ingestion of landed CSV files and whole-file JSON documents.

CSV: every file is read by its own header, whatever order its columns have. A
column keeps the type that the target table already has; the types of columns
that first appear are inferred from the files that bring them. A value
that does not fit its column's type is set to NULL with its raw text kept in
``_rescued_data`` as a JSON object. Files are read as text and cast with
``try_cast`` so that misfits are rescued field by field rather than losing
the whole line. A run caps the files per micro-batch (100 by default).

JSON documents: each landed file becomes one row holding its path and its
whole text, ready for :mod:`aislehouse.sources.documents`.

Both write through a checkpoint with ``trigger(availableNow=True)``, so a
rerun picks up only new files.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aislehouse.operators.standardize import PROCESSED_AT, RESCUE, SOURCE_NAME, SOURCE_PATH, with_lineage
from aislehouse.streaming.ingest import ANY_AGE, BATCH, file_stream, read_table, run_available, write_tables

DEFAULT_MAX_FILES = 100
#: JSON documents a micro-batch: tasks hold one at a time, and every micro-batch looks through all landed files.
DOCUMENTS_A_BATCH = 20_000
#: Headers that are read at the same time.
HEADER_READERS = 8
#: The table of loaded CSV rows under a target folder.
ROWS = "rows"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _table_schema(spark: SparkSession, path: str) -> StructType | None:
    """The columns of a table so far; None before its first rows."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).drop(BATCH).schema
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def evolve_schema(known: StructType | None, arriving: StructType) -> StructType:
    """Known columns keep their types; columns seen for the first time are appended."""
    if known is None:
        return arriving
    bookkeeping = {RESCUE, SOURCE_NAME, PROCESSED_AT}
    kept = [f for f in known.fields if f.name not in bookkeeping]
    names = {f.name for f in kept}
    extra = [f for f in arriving.fields if f.name not in names]
    return StructType(kept + extra)


def rescue_columns(text: DataFrame, schema: StructType) -> DataFrame:
    """Casts text columns to ``schema``; values that do not fit go to ``_rescued_data``."""
    cols: list[Column] = []
    rescued: list[Column] = []
    for f in schema.fields:
        if f.name not in text.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            cols.append(raw.alias(f.name))
            continue
        cast = raw.try_cast(f.dataType)
        cols.append(cast.alias(f.name))
        rescued.extend([F.lit(f.name), F.when(raw.isNotNull() & cast.isNull(), raw)])
    others = [F.col(f"`{c}`") for c in text.columns if c not in set(schema.names)]
    if rescued:
        kept = F.map_filter(F.create_map(*rescued), lambda k, v: v.isNotNull())
        rescue = F.when(F.size(kept) > 0, F.to_json(kept))
    else:
        rescue = F.lit(None).cast("string")
    return text.select(*cols, *others, rescue.alias(RESCUE))


def _by_header(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], list[str]]]:
    """Files with the same first line together: its column names, and the files. Empty files are left out."""

    def names(path: str) -> tuple[str, ...]:
        return tuple(spark.read.option("header", "true").csv(path).columns)

    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for path, header in zip(paths, readers.map(names, paths)):
            groups.setdefault(header, []).append(path)
    return [(list(header), files) for header, files in groups.items() if header]


def infer_types(text: DataFrame, columns: list[str]) -> StructType:
    """The narrowest type that fits every value of each text column; text if none does or all are null."""

    def tests(value: Column) -> dict[str, Column]:
        like = value.rlike
        return {
            "integer": value.try_cast("int").isNotNull(),
            "long": value.try_cast("bigint").isNotNull(),
            "double": like(r"^\s*[-+.0-9eE]+\s*$") & value.try_cast("double").isNotNull(),
            "boolean": F.lower(F.trim(value)).isin("true", "false"),
            "date": like(r"^\d{4}-\d{2}-\d{2}$") & value.try_cast("date").isNotNull(),
            "timestamp": like(r"^\d{4}-\d{2}-\d{2}") & value.try_cast("timestamp").isNotNull(),
        }

    if not columns:
        return StructType([])
    # A null value makes its test null, which the aggregate skips.
    fits = [
        F.coalesce(*[F.when(F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), fit)), kind) for kind, fit in tests(F.col(f"`{c}`")).items()], F.lit("string"))
        for c in columns
    ]
    found = text.agg(*[fit.alias(str(i)) for i, fit in enumerate(fits)]).head()
    schema = StructType()
    for name, kind in zip(columns, found):
        schema.add(name, kind)
    return schema


def read_csv_files(spark: SparkSession, paths: list[str], known: StructType | None = None) -> DataFrame | None:
    """CSV files, each read by its own header, with lineage and rescued values; None if all are empty.

    Files may order their columns differently or lack some of them. Columns of
    ``known`` keep their types, those of others are inferred from the given files.
    Names that only differ in case are one column.
    """
    spelled = {name.lower(): name for name in (known.names if known else [])}
    settled = set(spelled.values())
    groups = []
    for header, files in _by_header(spark, paths):
        columns = [StructField(spelled.setdefault(name.lower(), name), StringType()) for name in header]
        reader = spark.read.option("header", "true").option("recursiveFileLookup", "true")
        groups.append(reader.schema(StructType(columns)).csv(files))
    if not groups:
        return None
    new = [name for name in spelled.values() if name not in settled]
    text = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    schema = evolve_schema(known, infer_types(text, new))

    def typed(group: DataFrame) -> DataFrame:
        # Where files don't name a path themselves, their own one is taken.
        fields = [f for f in schema if f.name != SOURCE_PATH or SOURCE_PATH in group.columns]
        return with_lineage(rescue_columns(group, StructType(fields)))

    return reduce(DataFrame.unionByName, [typed(group) for group in groups])


def ingest_csv_feed(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    glob: str = "*.csv",
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Loads unseen CSV files into ``target`` with types, lineage and rescued values.

    The stream only lists new files; each batch of at most ``max_files`` then reads
    them by their own headers. Columns that the table lacks are added to it.
    """
    files = file_stream(spark, folder, FILE_SCHEMA, glob, max_files, "binaryFile").select("path")

    def load(batch: DataFrame, batch_id: int) -> None:
        # Names that hold pattern characters stand for themselves.
        paths = sorted(re.sub(r"([\[\]{}*?\\])", r"\\\1", row.path) for row in batch.collect())
        rows = read_csv_files(spark, paths, _table_schema(spark, f"{target}/{ROWS}"))
        if rows is not None:
            write_tables({ROWS: rows}, target, batch_id)

    query = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(query)
    return read_table(spark, target, ROWS)


def ingest_json_documents(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    glob: str = "*.json",
    max_files: int = DOCUMENTS_A_BATCH,
    feed: Column | None = None,
) -> DataFrame:
    """Loads each unseen JSON file as one row: its path, feed, landing time and whole text.

    ``feed`` names the document's feed (for example from its path); NULL when not given.
    """
    stream = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .options(**ANY_AGE)
        .text(folder, wholetext=True)
    )
    docs = with_lineage(stream).select(
        F.col(SOURCE_PATH).alias("doc_path"),
        F.col(SOURCE_NAME).alias("file_name"),
        (feed if feed is not None else F.lit(None).cast("string")).alias("feed"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
    query = (
        docs.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    run_available(query)
    return spark.read.parquet(target)
