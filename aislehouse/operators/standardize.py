"""Raw-to-bronze standardization: lineage, timestamp casts, casts by spec, row keys,
field removal and the rescued-data check.

All are column expressions, usable on batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislehouse.sources.feeds import normalize_timestamps

RESCUE = "_rescued_data"
PROCESSED_AT = "_processing_timestamp"
SOURCE_PATH = "_source_file_path"
SOURCE_NAME = "_source_file_name"


def with_lineage(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Adds the source file path and name (from the file metadata) and the processing time."""
    meta = F.col("_metadata")
    cols = {SOURCE_NAME: meta["file_name"], PROCESSED_AT: processed_at if processed_at is not None else F.current_timestamp()}
    if SOURCE_PATH not in df.columns:
        cols[SOURCE_PATH] = meta["file_path"]
    return df.withColumns(cols)


def with_processing_time(df: DataFrame) -> DataFrame:
    return df.withColumn(PROCESSED_AT, F.current_timestamp())


def cast_columns(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Casts the listed columns; the others pass through unchanged."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in spec.items() if c in df.columns})


def rename_and_cast(df: DataFrame, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Renames a column while casting it: ``{old: (new, type)}``."""
    out = df
    for old, (new, type_) in spec.items():
        out = out.withColumn(new, F.col(old).cast(type_))
        if new != old:
            out = out.drop(old)
    return out


def drop_fields(df: DataFrame, names: Sequence[str], struct: str | None = None) -> DataFrame:
    """Drops top-level columns, or fields of one struct column."""
    if struct is None:
        return df.drop(*names)
    present = [n for n in names if n in df.schema[struct].dataType.names] if isinstance(df.schema[struct].dataType, StructType) else []
    return df.withColumn(struct, F.col(struct).dropFields(*present)) if present else df


def row_key(columns: Sequence[str]) -> Column:
    """64-bit hash of the columns in order, sensitive to which ones are NULL.

    ``xxhash64`` skips NULL inputs, so (NULL, 'a') and ('a', NULL) would hash
    alike; hashing the NULL pattern first keeps them apart.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.array(*[c.isNull() for c in cols]), *cols)


def with_row_key(df: DataFrame, name: str = "row_key", exclude: Sequence[str] = (SOURCE_PATH, PROCESSED_AT)) -> DataFrame:
    """Prepends a row hash over every column except lineage and processing time."""
    cols = [c for c in df.columns if c not in set(exclude) and c != RESCUE]
    return df.select(row_key(cols).alias(name), *df.columns)


def ensure_rescue_column(df: DataFrame) -> DataFrame:
    """Every raw table carries ``_rescued_data``, NULL when nothing was rescued."""
    return df if RESCUE in df.columns else df.withColumn(RESCUE, F.lit(None).cast("string"))


def to_bronze(df: DataFrame, key_name: str | None = "row_key") -> DataFrame:
    """Timestamps cast, optional row key, rescue column dropped, processing time restamped."""
    out = normalize_timestamps(ensure_rescue_column(df))
    if key_name:
        out = with_row_key(out, key_name)
    return with_processing_time(out.drop(RESCUE))
