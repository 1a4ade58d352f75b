"""Corpus jobs over a folder of tables, each with its production parameters.

Every job takes a session and the folder, reads whole tables and returns a row
for each document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.llm.exact_duplicates import exact_duplicates
from aislehouse.llm.html_text import extract_text
from aislehouse.llm.importance import resample
from aislehouse.llm.languages import fit_languages, identify_language
from aislehouse.llm.line_dedup import drop_shared_lines
from aislehouse.llm.mixing import mix_plan
from aislehouse.llm.near_duplicates import near_duplicates
from aislehouse.llm.neighbours import nearest
from aislehouse.llm.sentencepiece_codec import PieceCodec, encode_texts, load_codec
from aislehouse.llm.token_alignment import align_tokens, count_links
from aislehouse.llm.token_files import read_token_files, write_token_files
from aislehouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from aislehouse.llm.word_tokens import encode_words

#: From this score on a document counts as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The part that a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: counts of lines and a checksum of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, least_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def piece_codec() -> PieceCodec:
    """The public vocabulary that the corpus is encoded with."""
    return load_codec(_tokenizer("piece_bpe_32k.model"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to its exact text."""
    return encoded_and_checked(_table(spark, folder, "documents").select("doc_id", "text"))


def encoded_and_checked(docs: DataFrame) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    encoded = encode_texts(docs.select("doc_id", "text"), piece_codec(), check=True)
    return encoded.select("doc_id", "n_pieces", "piece_ids", "restored")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_plan(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, directly or over others."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A model learned from two thirds of the labelled documents; the rest can test it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").where(_fold(3) != 1)
    return fit_toxicity(docs.join(_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_spans",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(5) != 0))
    found = identify_language(docs.select("doc_id", "text"), model, reject=False)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as stored in binary files: where they start, how many they are, and their checksum."""
    docs = _table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end=0))


def word_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as word-level tokens: how many, and checksums of the ids and of the text that they decode to."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    return encode_words(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of the documents that is drawn by it."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, least_words=20)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the whole corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256"))
    return count_links(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
