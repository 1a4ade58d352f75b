"""Encoding texts with a tokenizer that drops white space, one distinct word at a time, and decoding them.

The texts that a task reads are split into words. Each distinct word is encoded
once, and its ids are joined back at the word's positions. Decoding joins every
id to its piece in the vocabulary.
"""

from __future__ import annotations

import json
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aislehouse.llm.batches import map_texts
from aislehouse.llm.parts import PartTable, ahead_of_marks, column, joined, words, worker_table

SLICE = 4 << 20
#: Words encoded in one call, which bounds the memory.
CALL = 10_000


def _word_table(tokenizer_file: str) -> PartTable:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(distinct: list[str]) -> pa.Table:
        ids = [x.ids for some in batched(distinct, CALL) for x in tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
        return pa.table({"ids": pa.array(ids, pa.list_(pa.int32()))})

    table = PartTable(ahead_of_marks, encode)

    def encode_whole(distinct: list[str]) -> pa.Table:
        rows, first = table(pa.array(distinct, pa.string()))
        return pa.table({"ids": joined(column(rows, "ids"), first)})

    return PartTable(words, encode_whole)


def encode_words(docs: DataFrame, tokenizer_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of each text, and ``n_tokens``; columns of these names are replaced, all others stay.

    The ids are those that the tokenizer gives the whole text. That holds for
    one that drops white space and never joins what it separates. A null or
    empty text has no ids. With ``decode``, ``decoded`` has what the ids decode to.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(tokenizer_file) if decode else None)

    def compute(texts: pa.StringArray) -> list:
        rows, first = worker_table(f"words {tokenizer_file}", lambda: _word_table(tokenizer_file))(texts)
        ids = joined(column(rows, "ids"), first)
        return [ids, pc.list_value_length(ids).cast(pa.int64()), *([decoded(sent.value, ids)] if decode else [])]

    columns = "ids array<int>, n_tokens long" + ", decoded string" * decode
    return map_texts(docs, text, columns, compute, limit=SLICE, arrow=True)


def load_pieces(tokenizer_file: str) -> pa.Array:
    """Every id's piece, from a tokenizer file; ids without one have an empty piece."""
    with open(tokenizer_file, encoding="utf-8") as source:
        stored = json.load(source)
    pieces = stored["model"]["vocab"] | {token["content"]: token["id"] for token in stored["added_tokens"]}
    table = [""] * (max(pieces.values(), default=-1) + 1)
    for piece, i in pieces.items():
        table[i] = piece
    return pa.array(table, pa.string())


def decoded(pieces: pa.StringArray, ids: pa.ListArray) -> pa.StringArray:
    """Join every id to its piece, and a list's pieces by spaces; null or no ids give an empty text."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    bounds = pa.array(np.cumsum([0, *sizes]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, pieces.take(ids.flatten())), " ")


def decode_words(docs: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Set ``text`` to what the ids decode to: their pieces with spaces between."""
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(tokenizer_file))
    return map_texts(docs, ids, f"{text} string", lambda lists: [decoded(sent.value, lists)], limit=SLICE, arrow=True)
