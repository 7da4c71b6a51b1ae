"""What the classifiers of documents share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 6_000  # labelled documents that a classifier is fitted on


def fold(doc_id: str, folds: int) -> Column:
    """The fold of each document: the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_labelled(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    limit: int = SAMPLE) -> DataFrame:
    """(text, y) of at most ``limit`` documents with a known label for which
    ``usable`` holds, chosen by a hash of their ids.  Repeated labels count once."""
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("y")).orderBy(F.xxhash64("doc_id")).limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")


def keep_texts(documents: DataFrame, choose: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``documents`` that ``choose`` says to keep from their ``text``."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(choose(batch.column(text)), pa.bool_()))

    text = documents.columns.index("text")
    return documents.mapInArrow(run, documents.schema)


def calibrate(evidence: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(slope, shift) of the logistic curve that best turns evidence into labels."""
    x = np.stack([evidence, np.ones(len(y))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])
