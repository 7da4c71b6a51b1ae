"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are shares of character classes, word
repetition and length, cut into quantile bins, for the line itself and for its
two neighbours.  Training gives all lines of a document its label.  The marginal
chance that a line is good comes from the forward-backward recursion.  Weighted
by the lines' lengths it gives the document's quality, which a logistic curve
turns into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.llm.labelled import calibrate, fold, keep_texts, sample_labelled
from recontab.llm.storage import table
from recontab.llm.words import SPACED, text_words

BINS = 8
CHAIN = 64  # lines of one training chain; longer documents make several
STEPS = 150

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:!?'\"()-",
            "#$%&*+/<=>@[\\]^_`{|}~")
_CLASS = np.full(256, len(_CLASSES), np.uint8)  # the last class is bytes of non-ASCII characters
_CLASS[:128] = 3
for _k, _letters in enumerate(_CLASSES):
    _CLASS[list(_letters.encode())] = _k
FEATURES = len(_CLASSES) + 1 + 6


@dataclass
class Lines:
    """Lines of some documents: document k has lines bounds[k] to bounds[k + 1]."""
    bounds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def describe_lines(texts: pa.Array):
    """The lines of each chunk of texts.  A text always has a line, if an empty one."""
    for words in text_words(texts, SPACED):
        data, edges = words.data, words.edges
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.sort(np.concatenate([edges[:-1], breaks]))  # a break at a text's end opens an empty line
        bounds = np.searchsorted(breaks, edges, "right") + np.arange(len(edges))
        stops = np.append(starts[1:], len(data))
        size = stops - starts
        line_of_byte = np.repeat(np.arange(len(starts)), size)
        counts = np.bincount(line_of_byte * 8 + _CLASS[data], minlength=8 * len(starts)).reshape(-1, 8)[:, :7]
        line = np.searchsorted(starts, words.starts, "right") - 1
        n = np.bincount(line, minlength=len(starts))
        again = np.zeros(len(line), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
        keys = np.sort((line.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(starts))
        letters = np.bincount(line, words.stops - words.starts + 1, len(starts))
        some, size1 = np.maximum(n, 1), np.maximum(size, 1)
        extra = [np.log1p(size), np.log1p(n), np.bincount(line, again, len(starts)) / some, distinct / some,
                 letters / some, counts[:, 1] / np.maximum(counts[:, 0] + counts[:, 1], 1)]
        yield Lines(bounds, np.column_stack([counts / size1[:, None], *extra]).astype(np.float32), size1.astype(float))


@dataclass
class Field:
    """Weights of the random field: per feature bin for a line and for its
    neighbours, and for each pair of states of adjoining lines."""
    cuts: np.ndarray
    own: np.ndarray
    near: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Each feature's bin as an index into the flat weights."""
        return np.stack([np.searchsorted(c, f) + k * BINS for k, (c, f) in enumerate(zip(self.cuts, features.T))], 1)

    def evidence(self, lines: Lines) -> np.ndarray:
        """The log odds of each document's length-weighted share of good lines."""
        bins = self.bins(lines.features)
        good, *_ = marginals(self.potentials(bins, lines.bounds), lines.bounds, self.moves)
        share = np.add.reduceat(good * lines.weights, lines.bounds[:-1]) / np.add.reduceat(lines.weights, lines.bounds[:-1])
        share = share.clip(1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def potentials(self, bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.own[bins].sum(1) + _beside(self.near[bins].sum(1), bounds)

    def score(self, lines: Lines) -> np.ndarray:
        slope, shift = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.evidence(lines) + shift, -30, 30)))


def _beside(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Half the sum of the neighbouring lines' values within each document."""
    out = np.zeros(len(values))
    inner = np.ones(len(values), bool)
    inner[bounds[:-1]] = False  # lines with one before them
    out[inner] += values[:-1][inner[1:]] / 2
    out[:-1][inner[1:]] += values[1:][inner[1:]] / 2
    return out


def marginals(good: np.ndarray, bounds: np.ndarray, moves: np.ndarray):
    """(chance that each line is good, chances of both states of each line and
    the one before) by the forward-backward recursion, for all chains at once."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]) - 1, "right") if len(lengths) else []
    state = np.zeros((len(good), 2))
    state[:, 1] = good
    forward, backward = state.copy(), np.zeros_like(state)
    for t in range(1, len(active)):
        now = firsts[:active[t]] + t
        before = forward[now - 1]
        forward[now] += np.logaddexp(before[:, :1] + moves[0], before[:, 1:] + moves[1])
    for t in range(len(active) - 1, 0, -1):
        now = firsts[:active[t]] + t
        after = backward[now] + state[now]
        backward[now - 1] = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), bool)
    inner[bounds[:-1]] = False
    inner = np.flatnonzero(inner)
    pairs = np.exp(forward[inner - 1][:, :, None] + moves + (state + backward)[inner][:, None, :] - total[inner][:, None, None])
    return np.exp(both[:, 1] - total), pairs, inner


def fit(documents: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray) -> Field:
    """Fit the field to documents (features, weights of their lines) and labels."""
    features = np.concatenate([f for f, _ in documents])
    cuts = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    field = Field(cuts, np.zeros(FEATURES * BINS), np.zeros(FEATURES * BINS), np.zeros((2, 2)))
    lengths = np.array([len(f) for f, _ in documents])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    chains = np.unique(np.concatenate([bounds, *(np.arange(a, b, CHAIN) for a, b in zip(bounds, bounds[1:]))]))
    bins, label = field.bins(features), np.repeat(y, lengths)
    share = np.repeat(1 / lengths, lengths)  # each document counts once, however long
    weights = np.zeros(2 * FEATURES * BINS + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        field.own, field.near, field.moves = weights[:FEATURES * BINS], weights[FEATURES * BINS:-4], weights[-4:].reshape(2, 2)
        good, pairs, inner = marginals(field.potentials(bins, chains), chains, field.moves)
        missing = (label - good) * share
        seen = np.zeros_like(pairs)
        seen[np.arange(len(inner)), label[inner], label[inner]] = 1
        flat = lambda v: np.bincount(bins.ravel(), np.repeat(v, FEATURES), FEATURES * BINS)
        slope = np.concatenate([flat(missing), flat(_beside(missing, chains)),
                                ((seen - pairs) * share[inner][:, None, None]).sum(0).ravel()]) / len(y) - 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    field.own, field.near, field.moves = weights[:FEATURES * BINS], weights[FEATURES * BINS:-4], weights[-4:].reshape(2, 2)
    field.curve = calibrate(field.evidence(Lines(bounds, features, np.concatenate([w for _, w in documents]))), y)
    return field


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> Field | None:
    """A field fitted on a bounded sample of the labelled documents for which
    ``usable`` (default: all) holds, or None if there are none."""

    def run(batches):
        for batch in batches:
            at = 0
            for lines in describe_lines(batch.column(0)):
                spans = list(zip(lines.bounds, lines.bounds[1:]))
                yield pa.record_batch([
                    pa.array([lines.features[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([lines.weights[a:b].tobytes() for a, b in spans], pa.binary()),
                    batch.column(1).slice(at, len(spans)).cast(pa.int32())], ["features", "weights", "y"])
                at += len(spans)

    rows = sample_labelled(documents, labels, "quality", F.lit(True) if usable is None else usable).mapInArrow(
        run, "features binary, weights binary, y int").collect()
    if not rows:
        return None
    return fit([(np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES), np.frombuffer(r["weights"]))
                for r in rows], np.array([r["y"] for r in rows]))


def score_texts(texts: pa.Array, field: Field | None) -> np.ndarray:
    scores = [field.score(lines) for lines in describe_lines(texts)] if field else []
    return np.concatenate(scores) if scores else np.full(len(texts), 0.5)


def score(documents: DataFrame, field: Field | None) -> DataFrame:
    """(doc_id, score) of documents (doc_id, text).  Null and empty texts have one
    empty line.  Without a trained field every score is 0.5.  Repeated rows are each scored,
    other columns are not read, and an empty table gives an empty result."""

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(score_texts(batch.column(1), field))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, field: Field | None) -> DataFrame:
    """The rows of ``documents`` whose ``text`` scores 0.5 or more, with all columns."""
    return keep_texts(documents, lambda texts: score_texts(texts, field) >= 0.5)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality, learned without the third of the ids that is held out."""
    documents = table(spark, base, "documents", "doc_id", "text")
    field = train(documents, table(spark, base, "labels", "doc_id", "quality"), fold("doc_id", 3) != 1)
    return score(documents, field).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
