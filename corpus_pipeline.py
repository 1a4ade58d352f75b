"""From raw documents to encoded training text, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the
folder of tables. ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.llm import queries
from aislehouse.llm.line_dedup import drop_shared_lines
from aislehouse.llm.mixing import mix
from aislehouse.llm.near_duplicates import near_duplicates
from aislehouse.llm.toxicity import score_toxicity
from aislehouse.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic."""
    scored = score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share only where they come first; documents with nothing else go.

    Of many equal documents the first one stays whole.
    """
    lines = drop_shared_lines(docs, least_docs=10, keep_first=True)
    left = lines.where((F.col("n_dropped") == 0) | (F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, directly or over others."""
    copies = near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some of them repeatedly, in training order."""
    return mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as vocabulary pieces, and check that they decode to the same text."""
    return queries.encoded_and_checked(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
