"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression fitted with FTRL-proximal: every coordinate has its own
learning rate, and the L1 term keeps all but the telling features at exactly zero, so the
weights sent to the workers are small however many features the texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwarden.llm.text import WordHashes, alnum_words, combine, values

SLOT_BITS = 20


@dataclass(frozen=True)
class FtrlSettings:
    """``rate``, ``smoothing``, ``l1`` and ``l2`` are the alpha, beta, lambda-1 and lambda-2 of FTRL-proximal."""

    rate: float = 3.0
    smoothing: float = 1.0
    l1: float = 5.0
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the slots that are not zero, and the intercept."""

    intercept: float = 0.0
    slots: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS)
        table[self.slots] = self.weights
        return table


def feature_slots(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Slots of a text's words, word pairs and pairs with one word between them (repeats included)."""
    words = hashes.of(alnum_words(text))
    parts = [combine(words, words), combine(words[:-1], words[1:], 1), combine(words[:-2], words[2:], 2)]
    return (np.concatenate(parts) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def fit_ftrl(rows: list[np.ndarray], labels: list[int], settings: FtrlSettings) -> ToxicityModel:
    """Fit on slots present in each row; the intercept is learned without L1."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    z0 = n0 = 0.0
    s = settings

    def weights(z, n, l1):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((s.smoothing + np.sqrt(n)) / s.rate + s.l2)

    for _ in range(s.epochs):
        for slots, label in zip(rows, labels, strict=True):
            w, w0 = weights(z[slots], n[slots], s.l1), weights(z0, n0, 0.0)
            error = 1 / (1 + np.exp(-np.clip(w0 + w.sum(), -35, 35))) - label
            root = np.sqrt(n[slots] + error**2)
            z[slots] += error - (root - np.sqrt(n[slots])) / s.rate * w
            n[slots] += error**2
            z0 += error - (np.sqrt(n0 + error**2) - np.sqrt(n0)) / s.rate * w0
            n0 += error**2
    final = weights(z, n, s.l1)
    used = np.flatnonzero(final)
    return ToxicityModel(float(weights(z0, n0, 0.0)), used, final[used])


def train(labelled: DataFrame, settings: FtrlSettings | None = None) -> ToxicityModel:
    """Fit the model in one task on ``labelled`` (text string, label int).

    The caller bounds the number of rows, as ``labelled_sample`` does.  Rows are visited in the
    order of their text's hash, so the model does not depend on how they are stored.  Null texts
    count as empty, rows without a label are left out; without rows every score is one half.
    """
    settings = settings or FtrlSettings()

    def fit(batches):
        hashes, found = WordHashes(), []
        for batch in batches:
            texts, labels, order = map(values, batch.columns)
            found += zip(order, labels, (np.unique(feature_slots(t, hashes)) for t in texts), strict=True)
        found.sort(key=lambda row: row[:2])
        model = fit_ftrl([slots for _, _, slots in found], [label for _, label, _ in found], settings)
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array([-1, *model.slots.tolist()], pa.int64()),
            "weight": pa.array([model.intercept, *model.weights.tolist()], pa.float64()),
        })

    rows = labelled.where("label is not null").select(
        F.col("text").cast("binary"), F.col("label").cast("int"), F.xxhash64("text")
    )
    table = rows.repartition(1).mapInArrow(fit, "slot long, weight double").toArrow()
    if not table.num_rows:
        return ToxicityModel()
    slots, weights = (column.to_numpy() for column in table.columns)
    return ToxicityModel(float(weights[slots < 0][0]), slots[slots >= 0], weights[slots >= 0])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents, drawn by the hash of ``doc_id``.

    ``labels`` has doc_id and label; of several labels for a document the largest counts.
    """
    drawn = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (double, 0 to 1) that a text is toxic; null and empty texts get the base rate."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, hashes = model.dense(), WordHashes()

        def margin(text):
            slots = feature_slots(text, hashes)
            return table[np.unique(slots[table[slots] != 0])].sum()

        for batch in batches:
            margins = np.fromiter(map(margin, values(batch)), np.float64, len(batch))
            yield pa.array(1 / (1 + np.exp(-np.clip(margins + model.intercept, -35, 35))))

    return score(text.cast("binary"))
