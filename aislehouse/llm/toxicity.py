"""Toxic spans and document scores from a linear-chain conditional random field.

The chain has two states for each word, clean and toxic. A word's evidence is
the sum of the weights of its hashed features: the whole word, its first bytes
and its last ones, so that inflected forms share what was learned. Labels exist
for documents only; the words to learn from get theirs from features that stand
out in toxic documents. Forward-backward marginals give each word its
probability of being toxic, and a document the largest of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.batches import map_texts, sampled
from aislehouse.llm.hashing import ALPHANUMERIC, HashedTexts, mix64
from aislehouse.llm.shingles import shingle_sets

#: Learned features are kept in a table of this many places, each marked with the feature that owns it.
PLACE_BITS = 20
PREFIXES = (4, 5, 6)
SUFFIX = 4
#: The most labelled documents of each class that a model is fitted on.
MOST_DOCS = 1500
#: Characters of text that are hashed at once while fitting, which bounds the driver's memory.
AT_ONCE = 500_000
#: Words of a training window, and passes over all of them.
WINDOW = 128
PASSES = 60
STRONGEST = 30.0
#: How many times likelier a telling feature makes a document to be toxic.
LEAST_ODDS = 4
WORD = regex.compile(r"(?:[^\x00-\x7f]|[0-9A-Za-z])+")


def _features(words: HashedTexts) -> np.ndarray:
    """A row of hashes for each kind of feature, a column for each word."""
    starts, stops = words.starts, words.stops
    spans = [(starts, stops)]
    spans += [(starts, np.minimum(starts + n, stops)) for n in PREFIXES]
    spans += [(np.maximum(stops - SUFFIX, starts), stops)]
    with np.errstate(over="ignore"):
        return np.stack([mix64(words.spans(a, b) + np.uint64(k)) for k, (a, b) in enumerate(spans)])


def _place(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature's place in the table, and the mark of its owner."""
    return (features >> np.uint64(64 - PLACE_BITS)).astype(np.int64), features.astype(np.uint32)


class Chains:
    """Sequences of different lengths laid out step by step, so that one array operation advances them all."""

    def __init__(self, lengths: np.ndarray) -> None:
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths, kind="stable")
        step = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        rank = np.empty(len(lengths), np.int64)
        rank[longest_first] = np.arange(len(lengths))
        self.active = np.bincount(step) if len(step) else np.zeros(0, np.int64)
        self.at = np.cumsum(self.active) - self.active
        self.place = self.at[step] + np.repeat(rank, lengths) if len(step) else step

    def odds(self, evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each item: its evidence as odds, the forward odds up to it, and the backward odds after it."""
        own = np.empty(len(evidence))
        own[self.place] = np.exp(np.clip(evidence, -STRONGEST, STRONGEST))
        (stay, enter), (leave, remain) = np.exp(moves).tolist()
        forward, backward = own.copy(), np.ones(len(own))
        steps = list(zip(self.at.tolist(), self.active.tolist()))
        for (a, _), (b, n) in zip(steps, steps[1:]):
            before = forward[a : a + n]
            forward[b : b + n] *= (enter + remain * before) / (stay + leave * before)
        for (a, _), (b, n) in zip(steps[-2::-1], steps[:0:-1]):
            after = own[b : b + n] * backward[b : b + n]
            backward[a : a + n] = (leave + remain * after) / (stay + enter * after)
        return own[self.place], forward[self.place], backward[self.place]


@dataclass
class ToxicityModel:
    """Feature weights, the log weights of moving between the states (from, to), and what makes a document toxic."""

    owners: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def marginals(self, texts: list[str | None]) -> tuple[np.ndarray, HashedTexts]:
        """The probability of each word in a batch of texts to be toxic."""
        words = HashedTexts(texts, ALPHANUMERIC)
        evidence = np.zeros(len(words.starts), np.float32)
        for row in _features(words):
            place, mark = _place(row)
            evidence += np.where(self.owners[place] == mark, self.weights[place], 0)
        _, forward, backward = Chains(np.diff(words.first)).odds(evidence, self.moves)
        both = forward * backward
        return both / (1 + both), words

    def scores(self, marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each document to be toxic; 0 without words."""
        evidence = _document_evidence(marginals, first)
        return np.where(np.diff(first) > 0, 1 / (1 + np.exp(-np.clip(evidence @ self.document, -30, 30))), 0.0)


def _document_evidence(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each document: one, its most toxic word, its expected toxic words, and its length."""
    evidence = np.zeros((len(first) - 1, 4))
    full = np.diff(first) > 0
    if full.any():
        starts = first[:-1][full]
        most = np.clip(np.maximum.reduceat(marginals, starts), 1e-3, 1 - 1e-3)
        expected = np.add.reduceat(marginals, starts)
        evidence[full] = np.stack(
            [np.ones(len(starts)), np.log(most / (1 - most)), np.log1p(expected), np.log(np.diff(first)[full])], axis=1
        )
    return evidence


def _logistic(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (labels - chance) - 0.1 * weights
        bend = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _parts(texts: list[str]) -> list[list[str]]:
    """Runs of texts with about ``AT_ONCE`` characters each; a longer text is a run of its own."""
    run = np.cumsum([len(text) for text in texts]) // AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]


def _unlike(texts: list[str]) -> list[int]:
    """Positions of texts that share no least shingle with an earlier one, so that copies count once."""
    seen: set[int] = set()
    kept = []
    sets = (found for part in _parts(texts) for found in shingle_sets(part))
    for i, shingles in enumerate(sets):
        with np.errstate(over="ignore"):
            least = {int((shingles * np.uint64(m)).min()) for m in (1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)} if len(shingles) else {0}
        if not least & seen:
            kept.append(i)
        seen |= least
    return kept


def _telling(features: np.ndarray, kinds: int, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which of the features, numbered up to ``kinds``, stand out in toxic documents far beyond chance."""
    found = np.unique((features * len(toxic) + doc).ravel())
    in_toxic = np.bincount(found // len(toxic), toxic[found % len(toxic)], kinds)
    in_all = np.bincount(found // len(toxic), minlength=kinds)
    base, share = toxic.mean(), in_toxic / np.maximum(in_all, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nan_to_num(share * np.log(share / base)) + np.nan_to_num(
            (1 - share) * np.log((1 - share) / (1 - base))
        )
    far = in_all * surprise > np.log(100 * max(np.count_nonzero(in_all > 4), 1))
    return far & (share * (1 - base) > LEAST_ODDS * base * (1 - share))


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the model on labelled texts; without toxic ones it scores everything low."""
    kept = _unlike(texts)
    texts, labels = [texts[i] for i in kept], np.array([toxic[i] for i in kept], bool)
    parts = _parts(texts)
    hashed, counts = [], []
    for part in parts:
        words = HashedTexts(part, ALPHANUMERIC)
        hashed.append(_features(words))
        counts.append(np.diff(words.first))
    lengths = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(kept)), lengths)
    model = ToxicityModel(
        np.zeros(1 << PLACE_BITS, np.uint32),
        np.zeros(1 << PLACE_BITS, np.float32),
        np.array([[0.0, -4.0], [0.0, -2.0]]),
        np.array([0.0, 1.0, 0.0, 0.0]),
    )
    if not labels.any() or labels.all():
        return model
    hashed = np.concatenate(hashed, axis=1)
    whole_words = hashed[0].copy()
    known, features = np.unique(hashed, return_inverse=True)
    del hashed
    telling = _telling(features, len(known), doc, labels)
    tagged = telling[features].any(axis=0) & labels[doc]
    # Only telling features carry weight: a word that was never seen is then like any clean one.
    known, features = known[telling], np.where(telling, np.cumsum(telling) - 1, telling.sum())[features]
    # A toxic document without a telling word says nothing about its words.
    usable = ~labels | (np.bincount(doc, tagged, len(kept)) > 0)
    used = usable[doc]
    _, example, word = np.unique(whole_words[used], return_index=True, return_inverse=True)
    features, tagged = features[:, used][:, example], tagged[used].astype(float)
    cut = [min(WINDOW, n - a) for n in lengths[usable].tolist() for a in range(0, n, WINDOW)]
    chains, starts = Chains(np.array(cut, np.int64)), np.cumsum([0] + cut[:-1])
    inner = np.setdiff1d(np.arange(1, len(tagged)), starts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tagged[inner - 1].astype(int), tagged[inner].astype(int)), 1)
    weights, moves = np.zeros(len(known) + 1), model.moves
    squares, move_squares = np.full(len(known) + 1, 1e-2), np.full((2, 2), 1e-2)
    for _ in range(PASSES):
        own, forward, backward = chains.odds(weights[features].sum(axis=0)[word], moves)
        both = forward * backward
        miss = np.bincount(word, tagged - both / (1 + both), len(example))
        slope = sum(np.bincount(row, miss, len(weights)) for row in features) - 1e-2 * weights
        slope[-1] = 0
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        after, before = (own * backward)[inner], forward[inner - 1]
        (stay, enter), (leave, remain) = np.exp(moves)
        pairs = np.stack([np.full(len(inner), stay), enter * after, leave * before, remain * before * after])
        slope = seen - (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2) - 1e-2 * moves
        move_squares += slope**2
        moves = moves + 0.5 * slope / np.sqrt(move_squares)
    by_weight = np.argsort(np.abs(weights[:-1]), kind="stable")
    place, mark = _place(known[by_weight])
    model.owners[place], model.weights[place], model.moves = mark, weights[by_weight], moves
    evidence = []
    for part in parts:
        marginals, words = model.marginals(part)
        evidence.append(_document_evidence(marginals, words.first))
    model.document = _logistic(np.concatenate(evidence), labels)
    return model


def fit_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit on labelled documents, on at most about ``MOST_DOCS`` of each class, chosen by a hash of the id."""
    rows = labelled.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic")
    ).where("id IS NOT NULL AND text IS NOT NULL AND toxic IS NOT NULL")
    drawn = [
        row for part in (rows.where("toxic"), rows.where("NOT toxic")) for row in sampled(part, "id", MOST_DOCS).collect()
    ]
    drawn.sort(key=lambda row: row["id"])
    return fit([row["text"] for row in drawn], [int(row["toxic"]) for row in drawn])


def _spans(text: str, probable: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of toxic words."""
    spans: list[dict[str, int]] = []
    last = -2
    for i, word in enumerate(WORD.finditer(text)):
        if probable[i]:
            if last == i - 1:
                spans[-1]["stop"] = word.end()
            else:
                spans.append({"start": word.start(), "stop": word.end()})
            last = i
    return spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_spans``, the character offsets of toxic runs of words.

    A null text or one without words scores 0 and has no spans. Columns of
    these names are replaced, all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.owners, model.weights, model.moves, model.document))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def compute(texts: list[str | None]) -> list:
        model = ToxicityModel(*sent.value)
        marginals, words = model.marginals(texts)
        scores, toxic = model.scores(marginals, words.first), marginals >= 0.5
        spans = [
            _spans(text, toxic[a:b]) if toxic[a:b].any() else []
            for text, a, b in zip(texts, words.first[:-1].tolist(), words.first[1:].tolist())
        ]
        return [scores, pa.array(spans, kind)]

    return map_texts(docs, text, "toxicity double, toxic_spans array<struct<start:int,stop:int>>", compute)
