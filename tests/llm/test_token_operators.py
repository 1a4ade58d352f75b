"""Word tokens, token alignment and importance resampling against plain versions, over texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aislehouse.llm.byte_tokens import ByteTokenizer
from aislehouse.llm.importance import hashed_runs, resample
from aislehouse.llm.parts import PartTable, spaced_parts
from aislehouse.llm.token_alignment import _part_aligner, align_tokens, count_links
from aislehouse.llm.word_tokens import decode_words, encode_words

ODD = [
    "Hello, WORLD 12<|endoftext|>it's  ñ  é ́x",
    None,
    "",
    " ",
    " \n a",
    "  a",
    "a \n\n  b\n",
    "x\x00y \x85 z\x1cq \x1c  w",
    "a ▁ b",
    "日本語 テスト　a b 😀",
    "<s> </s> <0x0A> <unk> <|startoftext|>",
    "Σίσυφος ΟΔΟΣ İstanbul",
    "a" * 3000,
    "again and again, again and again",
    "word.%%% don't! stop\ufdd0.here (x)y é!",
    "ends in a space ",
]
FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with ids that repeat or are null, and columns named like those that the operators use."""
    rows = [(i, text, "x", "y", "z") for i, text in enumerate(ODD)] + [(1, "again  ", "x", "y", "z"), (None, "again zz", "x", "y", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, rare_words string, row string, n_tokens string").repartition(3).cache()


def test_word_tokens_are_those_of_whole_texts(docs):
    from tokenizers import Tokenizer

    name = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(name)
    encoded = encode_words(docs, name, decode=True).withColumnRenamed("text", "original")
    rows = decode_words(encoded, name).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = tokenizer.encode(row.original or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.rare_words) == (ids, len(ids), "x")
        assert row.text == row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_byte_tokens_of_parts_are_those_of_whole_texts():
    from tokenizers import Tokenizer

    name = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    for text in filter(None, ODD):
        assert ByteTokenizer(name).encode(spaced_parts(pa.array([text]), led=False).flatten().to_pylist()).values.to_pylist() == tokenizer.encode(text).ids


class PlainAlignment:
    """Aligns whole texts by comparing the offsets of all pairs of tokens."""

    def __init__(self) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def __call__(self, text):
        """The ids with the offset of each one's end, or none if the pieces don't restore the text."""
        a, b = self.a.encode(f" {text or ''}"), self.b.encode(text or "")
        raw = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [self.b.id_to_piece(i)]]
        if not text or b"".join(raw) != f" {text}".encode():
            return [], []
        return list(zip(a.ids, np.cumsum([len(t) for t in a.tokens]).tolist())), list(zip(b, np.cumsum([*map(len, raw)]).tolist()))


@pytest.mark.parametrize("sent_pairs", [0, 3, 1000])
def test_aligned_tokens_match_comparing_all_ends(docs, sent_pairs):
    plain = PlainAlignment()
    names = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = count_links(align_tokens(docs, *names), sent_pairs).collect()
    tokens = {row.text: plain(row.text) for row in found}
    links = {text: [(i, j) for i, x in a for j, y in b if x == y] for text, (a, b) in tokens.items()}
    counts = collections.Counter(link for row in found for link in links[row.text])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(found) == docs.count()
    for row in found:
        (a, b), own = tokens[row.text], links[row.text]
        groups, start = [], 0
        for end in sorted({x for _, x in a} & {y for _, y in b}):
            groups.append("|".join(",".join(str(i) for i, x in side if start < x <= end) for side in (a, b)))
            start = end
        assert (row.n_a, row.n_b, row.n_groups, row.groups, row.n_links) == (len(a), len(b), len(own), ";".join(groups), len(own))
        assert row.n_best == sum(counts[link] == most[link[1]] for link in own)
        assert (row.count_sum, row.row) == (sum(counts[link] for link in own), "y")


def test_aligned_parts_are_forgotten_after_a_task():
    table = PartTable(lambda texts: spaced_parts(texts, led=True), lambda parts: pa.table({"size": pa.array([len(p) for p in parts], pa.int64())}))
    before = table(pa.array(["a bc a"]))[0].to_pydict()
    assert before == {"size": [2, 3, 2]} and len(table.known) == 2
    table.forget()
    assert (table.known, table.rows.num_rows, table.left) == ({}, 0, table.room)
    assert table(pa.array(["a bc a"]))[0].to_pydict() == before


def test_aligner_remembers_little_of_many_different_words():
    table = _part_aligner(*(os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    for start in range(0, 240_000, 20_000):
        table(pa.array([" ".join(map(str, range(start, start + 20_000)))]))
    assert table.rows.nbytes + sys.getsizeof(table.known) + sum(map(sys.getsizeof, table.known)) < 24 << 20


def _features(text, most):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs], len(words)


@pytest.mark.parametrize("most", [1, 2, 4])
def test_buckets_of_word_runs(most):
    texts = [*ODD, "z" * 300 + " q " + "日本" * 100 + " a", "one"]
    buckets, first, n_words = hashed_runs(texts, most)
    for i, text in enumerate(texts):
        expected, words = _features(text, most)
        assert (sorted(buckets[first[i] : first[i + 1]].tolist()), n_words[i]) == (sorted(expected), words)


def test_documents_like_the_target_are_drawn(spark, docs):
    target = spark.createDataFrame([("again and again",), (None,)], "text string")
    given = [(row.doc_id, row.text) for row in docs.collect()]
    features = [_features(text, 2)[0] for _, text in given]
    corpus = collections.Counter(b for found in features for b in found)
    wanted = collections.Counter(_features("again and again", 2)[0])
    sizes = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    expected = []
    for (i, text), found in zip(given, features):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in found)
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log(chance)))
        expected.append((i, len(found), weight, score, _features(text, 1)[1]))
    able = sorted((x for x in expected if x[3] is not None and x[4] >= 2), key=lambda x: (-x[3], x[0]))
    ranks = {x[:4]: n for n, x in enumerate(able[: len(able) // 2], 1)}
    found = resample(docs, target, percent=50, least_words=2, most_words=2, seed=7).collect()
    assert {tuple(row) for row in found} == {(*x[:4], ranks.get(x[:4])) for x in expected}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    byte_file, piece_file, word_file = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
    assert decode_words(encode_words(none, word_file), word_file).count() == 0
    assert count_links(align_tokens(none, byte_file, piece_file)).count() == 0
    assert resample(none, none).count() == 0
