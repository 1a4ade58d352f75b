"""Language of texts from averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.batches import map_texts
from aislehouse.llm.hashing import mix64

LENGTHS = (2, 3, 4)
TABLE_BITS = 16
DIMENSIONS = 16
#: A model is fitted on about this many labelled documents, the same number for each language that has enough of
#: them, but never on fewer than ``LEAST_DOCS`` for each. One in five of them only calibrates it.
MOST_DOCS = 3000
LEAST_DOCS = 100
#: Bytes of a training piece: texts are learned in pieces, so that short ones are known too.
PIECE = 400
PASSES = 2
BATCH = 64
#: Share of right answers among the predictions that calibrated rejection lets through.
WANTED_ACCURACY = 0.99
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all hashed subwords (2 to 4 bytes of lower-cased letters, word ends as spaces), and of their texts."""
    raw = [f" {(t or '').lower()} ".encode("utf-8", "surrogatepass") for t in texts]
    data = _FOLD[np.frombuffer(b"".join(raw), np.uint8)]
    owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    space = data == 32
    numbers, owners = [], []
    code = data.astype(np.uint64)
    inner = np.zeros(len(data), bool)
    for n in range(2, max(LENGTHS) + 1):
        last = len(data) - n + 1
        if last <= 0:
            break
        code = code[:last] * np.uint64(256) + data[n - 1 :]
        inner = inner[:last] | space[n - 2 : n - 2 + last] if n > 2 else inner[:last]
        good = ~inner & (owner[:last] == owner[n - 1 :]) & ~(space[:last] & space[n - 1 :] & (n == 2))
        numbers.append((mix64(code[good] + np.uint64(n << 40)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
        owners.append(owner[:last][good])
    return np.concatenate(numbers), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Each subword's share of every language's logit, with what turns logits into calibrated scores."""

    languages: list[str]
    table: np.ndarray
    offset: np.ndarray
    sharpness: float
    least_score: float

    def logits(self, texts: list[str | None]) -> np.ndarray:
        number, owner = subwords(texts)
        counts = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        sums = [np.bincount(owner, column[number], len(texts)) for column in self.table]
        return np.stack(sums, axis=1) / counts[:, None] + self.offset

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's number and its score for each text."""
        chances = _softmax(self.sharpness * self.logits(texts))
        return chances.argmax(axis=1), chances.max(axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(texts: list[str], langs: list[str]) -> LanguageModel:
    """Learn embeddings and softmax by stochastic gradient descent, then calibrate on texts kept apart."""
    languages = sorted(set(langs))
    target = np.searchsorted(languages, langs)
    random = np.random.default_rng(0)
    apart = random.random(len(texts)) < 0.2
    # A language whose texts would all be kept apart is learned from them instead.
    apart &= np.isin(target, target[~apart])
    pieces, wanted = [], []
    for text, kind, aside in zip(texts, target.tolist(), apart.tolist()):
        if not aside:
            cut = [text[a : a + PIECE] for a in range(0, len(text), PIECE)]
            pieces += cut
            wanted += [kind] * len(cut)
    wanted = np.array(wanted, np.int64)
    # Every language is drawn equally often, however few texts it has.
    by_language = np.argsort(wanted, kind="stable")
    held = np.bincount(wanted, minlength=len(languages))
    first = np.cumsum(held) - held
    taught = np.flatnonzero(held)
    vectors = random.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS, len(languages)), np.float32)
    softmax += random.normal(0, 0.1, softmax.shape)
    offset = np.zeros(len(languages))
    steps = PASSES * -(-len(pieces) // BATCH)
    for step in range(steps):
        rate = 1.0 * (1 - step / steps)
        drawn = taught[random.integers(len(taught), size=BATCH)]
        chosen = by_language[first[drawn] + random.integers(held[drawn])]
        number, owner = subwords([pieces[i] for i in chosen])
        # Subwords are averaged: each one's part in its text's vector is one over their number.
        part = 1 / np.maximum(np.bincount(owner, minlength=BATCH), 1)
        mean = np.stack([np.bincount(owner, column, BATCH) for column in vectors[number].T], axis=1) * part[:, None]
        miss = _softmax(mean @ softmax + offset)
        miss[np.arange(BATCH), wanted[chosen]] -= 1
        pull = (miss @ softmax.T * part[:, None])[owner]
        softmax -= rate * (mean.T @ miss) / BATCH
        offset -= rate * miss.sum(axis=0) / BATCH
        np.add.at(vectors, number, (-20 * rate * pull).astype(np.float32))
    model = LanguageModel(languages, np.ascontiguousarray((vectors @ softmax).T), offset, 1.0, 0.0)
    if apart.any():
        aside, right = [texts[i] for i in np.flatnonzero(apart)], target[apart]
        logits = model.logits(aside)
        losses = {
            s: -np.log(_softmax(s * logits)[np.arange(len(right)), right] + 1e-9).mean() for s in (0.25, 0.5, 1, 2, 4, 8)
        }
        model.sharpness = min(losses, key=losses.get)
        chances = _softmax(model.sharpness * logits)
        best_first = np.argsort(-chances.max(axis=1), kind="stable")
        accuracy = np.cumsum((chances.argmax(axis=1) == right)[best_first]) / np.arange(1, len(right) + 1)
        good = np.flatnonzero(accuracy >= WANTED_ACCURACY)
        model.least_score = float(chances.max(axis=1)[best_first[good[-1]]]) if len(good) else 1.0
    return model


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on documents whose language is known, chosen by a hash of the id.

    Each language gives up to about ``MOST_DOCS`` over the number of languages, or
    ``LEAST_DOCS`` if that is more; one with fewer documents gives all of them.
    Without any labelled text the model knows no language, and every text is ``und``.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    most = max(MOST_DOCS // max(len(counts), 1), LEAST_DOCS)
    # The share of each larger language, out of 2**32.
    shares = [F.lit(x) for kind, n in counts.items() if n > most for x in (kind, int(most / n * (1 << 32)))]
    if shares:
        share = F.coalesce(F.element_at(F.create_map(*shares), F.col("lang")), F.lit(1 << 32))
        rows = rows.where(F.pmod(F.xxhash64(F.lit(7), F.col("id")), F.lit(1 << 32)) < share)
    drawn = sorted(rows.collect(), key=lambda row: row["id"])
    if not drawn:
        return LanguageModel([], np.zeros((0, 1 << TABLE_BITS), np.float32), np.zeros(0), 1.0, 1.0)
    return fit([row["text"] for row in drawn], [row["lang"] for row in drawn])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", reject: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``; columns of these names are replaced, all others stay.

    A null text or one without letters is ``und`` with score 0. With ``reject``
    so is a text whose score is below the calibrated limit, with its score kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def compute(texts: list[str | None]) -> list:
        known = LanguageModel(*sent.value)
        if not known.languages:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        kinds, scores = known.predict(texts)
        letters = np.array([bool(t and _LETTER.search(t)) for t in texts])
        sure = letters & (scores >= known.least_score) if reject else letters
        names = [known.languages[k] if s else UNKNOWN for k, s in zip(kinds.tolist(), sure.tolist())]
        return [names, np.where(letters, scores, 0.0)]

    return map_texts(docs, text, "lang_pred string, score double", compute)
