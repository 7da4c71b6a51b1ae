"""Toxicity of documents whose insults may be written to evade filters.

Letters are replaced by look-alikes ("1d10t"), repeated ("idiooot") or spaced out
("i d i o t").  Each such stretch becomes a lattice of possible readings, and the
Viterbi path under a letter model of the whole corpus restores it.  Restored
texts are scored by the beginnings of their words: those that labelled toxic
documents have much more often than others are found by counting, and a
logistic regression weighs them.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.llm.labelled import fold, keep_texts, sample_labelled
from recontab.llm.storage import stored, table
from recontab.llm.words import ALPHANUMERIC, text_bytes, text_words

# What a character may stand for besides itself.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SKIP, LAST, REPEAT = -6.0, -3.0, -2.0  # log chances that a sign, one at the end, or a repeated letter is noise
REMEMBERED = 4_000_000  # characters of decoded stretches that a task keeps for their next use

_SIGNS = "0-9@$!|+("
_NOISY = re.compile(
    rf"(?<![a-z{_SIGNS}])(?:[a-z]++[{_SIGNS}]|[{_SIGNS}]++[a-z])[a-z{_SIGNS}]*+"  # look-alikes in a word
    rf"|(?<![^\W_])(?<![^\W_]['’])(?:[a-z{_SIGNS}][ .*_-]){{2,}}[a-z{_SIGNS}](?![^\W_])"  # spaced letters and look-alikes
    r"|(?<![a-z])[a-z]*?([a-z])\1\1[a-z]*+", re.I)  # repeated letters

_A_LETTER = re.compile("[a-z]", re.I)

SYMBOLS = 28  # a word's edge, a to z, any other letter
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[128:] = 27
for _k in range(26):
    _SYMBOL[[ord("a") + _k, ord("A") + _k]] = _k + 1

_LETTER = (_SYMBOL > 0) & (_SYMBOL < 27)
_SIGN = np.isin(np.arange(256), [ord(c) for c in READINGS] + list(range(48, 58)))
_GAP = np.isin(np.arange(256), [ord(c) for c in " .*_-"])

BEGINNINGS = (3, 4, 5, 6, 7, 8)  # bytes of a word's beginning; whole words count too
FEATURES = 512
LEAST = 3  # toxic documents that a feature must occur in


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log chances of each letter after two others, from all texts (text)."""

    def count(batches):
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for words in text_words(batch.column(0), ALPHANUMERIC):
                s = _SYMBOL[words.data]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.full(SYMBOLS**3, 0.1)
    for r in texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r["gram"]] += r["n"]  # at most SYMBOLS^3 rows
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    counts[0, 0, 1:] = counts[:, 0, 1:].sum(0)  # a word's first letter, whatever was before the edge
    return np.log(counts / counts.sum(2, keepdims=True))


def decode(noisy: str, model: list) -> str:
    """The likeliest reading of a stretch: one Viterbi pass over its lattice.

    Words may end at any sign that is no digit.  A path is its last letter and the
    path before it, so the time grows with the length of the stretch."""
    paths = {(0, 0): (0.0, None)}
    before, end = "", len(noisy.rstrip("".join(READINGS)))
    for place, sign in enumerate(noisy.lower()):
        letter = "a" <= sign <= "z"
        readings = sign if letter else READINGS.get(sign, "")
        edge = None if sign.isalnum() or place >= end else LAST if readings else 0.0
        found: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (chance, path) in paths.items():
            for r in readings:
                c = ord(r) - 96
                now = chance + model[a][b][c]
                if now > found.get((b, c), (-math.inf,))[0]:
                    found[b, c] = now, (path, r)
            if edge is not None:
                now = chance + model[a][b][0] + edge
                if now > found.get((b, 0), (-math.inf,))[0]:
                    found[b, 0] = now, (path, " ")
            if sign == before or not readings or not sign.isalnum():
                now = chance + (REPEAT if sign == before else LAST if place >= end else SKIP)
                if now > found.get((a, b), (-math.inf,))[0]:
                    found[a, b] = now, path
        paths, before = found, sign
    path = max(((chance + model[a][b][0], path) for (a, b), (chance, path) in paths.items()), key=lambda x: x[0])[1]
    text = []
    while path:
        path, r = path
        text.append(r)
    return "".join(reversed(text))


@dataclass
class Restorer:
    """Restores texts, with each distinct stretch decoded once per task."""
    model: list
    known: dict[str, str] = field(default_factory=dict)
    held: int = 0  # characters of the known stretches

    def _one(self, match: re.Match) -> str:
        noisy = match[0]
        if not _A_LETTER.search(noisy):
            return noisy  # spaced numbers
        if noisy not in self.known:
            if len(self.known) > 200_000 or self.held > REMEMBERED:
                self.known.clear()
                self.held = 0
            self.known[noisy] = decode(noisy, self.model)
            self.held += len(noisy)
        return self.known[noisy]

    def __call__(self, text: str | None) -> str:
        return _NOISY.sub(self._one, text or "")


def _word_features(texts: pa.Array):
    """(text numbers, hashes) of the distinct features of each chunk of texts."""
    for words in text_words(texts, ALPHANUMERIC):
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        whole = np.arange(len(text))
        parts = [(whole, words.hashes ^ np.uint64(1)), *(words.prefixes(n) for n in BEGINNINGS)]
        yield words.first_text, np.concatenate([text[w] for w, _ in parts]), np.concatenate([h for _, h in parts])


@dataclass
class Scorer:
    """A logistic regression on the presence of some word beginnings."""
    hashes: np.ndarray  # sorted
    weights: np.ndarray
    shift: float

    def __post_init__(self):
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes >> np.uint64(44)] = True

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a text's number and a feature's."""
        pairs = [np.zeros(0, np.int64)]
        for first, text, hashes in _word_features(texts):
            near = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
            at = np.searchsorted(self.hashes, hashes[near]).clip(max=max(0, len(self.hashes) - 1))
            near, at = (x[self.hashes[at] == hashes[near]] for x in (near, at)) if len(self.hashes) else (near, at)
            pairs.append((text[near] + first) * FEATURES + at)
        return np.divmod(np.unique(np.concatenate(pairs)), FEATURES)

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = self.present(texts)
        total = np.bincount(text, self.weights[feature], len(texts)) + self.shift
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def _noisy_texts(texts: pa.Array) -> np.ndarray:
    """Which texts may have stretches to restore: letters next to signs, three
    equal letters in a row, or letters and signs that stand alone in a row."""
    noisy = np.zeros(len(texts), bool)
    for first, data, edges in text_bytes(texts):
        symbol, letter, sign, gap = _SYMBOL[data], _LETTER[data], _SIGN[data], _GAP[data]
        found = np.zeros(len(data), bool)
        found[1:] = letter[1:] & sign[:-1] | sign[1:] & letter[:-1]
        found[2:] |= letter[2:] & (symbol[2:] == symbol[1:-1]) & (symbol[1:-1] == symbol[:-2])
        alone = letter | sign
        found[4:] |= (alone[:-4] & gap[1:-3] & alone[2:-2] & gap[3:-1] & alone[4:]
                      & (letter[:-4] | letter[2:-2] | letter[4:]))
        noisy[first + np.searchsorted(edges, np.flatnonzero(found), "right") - 1] = True
    return noisy


def _restored(texts: pa.Array, restore: Restorer) -> pa.Array:
    texts = texts.cast(pa.large_string()).fill_null("")
    noisy = pa.array(_noisy_texts(texts))
    fixed = pa.array([restore(t) for t in texts.filter(noisy).to_pylist()], pa.large_string())
    return pc.replace_with_mask(texts, noisy, fixed)


def restore_texts(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, text) with noisy stretches restored.  A null text is an empty one."""
    readable = model.tolist()

    def run(batches):
        restore = Restorer(readable)
        for batch in batches:
            yield pa.record_batch([batch.column(0), _restored(batch.column(1), restore).cast(pa.string())], ["doc_id", "text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string")


def train(documents: DataFrame, labels: DataFrame, model: np.ndarray, usable: Column | None = None) -> Scorer:
    """Fit a scorer to a bounded sample of the labelled documents for which
    ``usable`` (default: all) holds.  Without any, every text scores 0.5."""
    readable = model.tolist()

    def restore(batches):
        fix = Restorer(readable)
        for batch in batches:
            yield pa.record_batch([_restored(batch.column(0), fix).cast(pa.string()), batch.column(1).cast(pa.int32())],
                                  ["text", "y"])

    def count(batches):
        for batch in batches:
            y = batch.column(1).to_numpy()
            for first, text, hashes in _word_features(batch.column(0)):
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                found, at = np.unique(hashes[new], return_inverse=True)
                yield pa.record_batch([
                    pa.array(found.view(np.int64)), pa.array(np.bincount(at, y[text[new] + first], len(found)).astype(int)),
                    pa.array(np.bincount(at, minlength=len(found)))], ["hash", "toxic", "n"])

    sample = stored(sample_labelled(documents, labels, "toxic", F.lit(True) if usable is None else usable)
                    .mapInArrow(restore, "text string, y int"), "toxicity-sample")
    size, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (size - toxic + 1))
    chosen = (sample.mapInArrow(count, "hash long, toxic long, n long").groupBy("hash")
              .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where((F.col("toxic") >= LEAST) & (odds > 1))
              .orderBy(F.desc(F.col("toxic") * odds), "hash").limit(FEATURES).collect())
    hashes = np.sort(np.array([r["hash"] for r in chosen], np.int64).view(np.uint64))
    scorer = Scorer(hashes, np.zeros(len(hashes)), 0.0)

    def describe(batches):
        for batch in batches:
            text, feature = scorer.present(batch.column(0))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int64())),
                                   batch.column(1)], ["features", "y"])

    rows = sample.mapInArrow(describe, "features array<long>, y int").collect()
    x = np.zeros((len(rows), len(hashes) + 1), np.float32)
    x[:, -1] = 1
    for k, r in enumerate(rows):
        x[k, r["features"]] = 1
    weights = _regress(x, np.array([r["y"] for r in rows], np.float32)) if rows else np.zeros(len(hashes) + 1)
    scorer.weights, scorer.shift = weights[:-1], float(weights[-1])
    return scorer


def _regress(x: np.ndarray, y: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression with a small penalty on large weights."""
    w = np.zeros(x.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = (y - p) @ x / len(y) - 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def score(documents: DataFrame, model: np.ndarray, scorer: Scorer) -> DataFrame:
    """(doc_id, score) of documents (doc_id, text), scored on the restored texts.

    A null text is an empty one.  Repeated rows are each scored, other columns are not
    read, and an empty table gives an empty result."""
    readable = model.tolist()

    def run(batches):
        restore = Restorer(readable)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(scorer.score(_restored(batch.column(1), restore)))],
                                  ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def harmless_documents(documents: DataFrame, model: np.ndarray, scorer: Scorer) -> DataFrame:
    """The rows of ``documents`` whose ``text`` scores 0.5 or less, with all columns."""
    readable = model.tolist()
    return keep_texts(documents, lambda texts: scorer.score(_restored(texts, Restorer(readable))) <= 0.5)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, learned without the fifth of the ids that is held out."""
    documents = table(spark, base, "documents", "doc_id", "text")
    model = letter_model(documents.select("text"))
    scorer = train(documents, table(spark, base, "labels", "doc_id", "toxic"), model, fold("doc_id", 5) != 0)
    return score(documents, model, scorer).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
