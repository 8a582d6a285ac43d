"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The weights are learnt by follow-the-regularised-leader (FTRL-proximal) updates: every
coordinate has its own learning rate, and the L1 term keeps all but the telling features at
zero. What remains is a few thousand weights, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.text_arrays import MIX_1, MIX_2, add_columns, blocks, mixed, word_hashes

#: Labelled rows that training takes at most, those with the smallest hash of their id.
TRAINING_ROWS = 8_000
FEATURE_BITS = 20
EPOCHS = 4
#: Learning rate and its offset, L1 and L2 strength.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 1.0


@dataclass(frozen=True)
class Weights:
    """Non-zero weights by feature, ascending, and the bias."""

    features: np.ndarray
    values: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts: the text's row and the feature, for each place.

    Features are single words, neighbouring pairs, and pairs with one word between them.
    """
    one, first = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    kinds = [(row, one)]
    for gap, factor in ((1, MIX_1), (2, MIX_2)):
        same = row[gap:] == row[:-gap]
        kinds.append((row[gap:][same], mixed(one[:-gap][same] * factor + one[gap:][same])))
    return tuple(np.concatenate(x) for x in ([r for r, _ in kinds], [h >> np.uint64(64 - FEATURE_BITS) for _, h in kinds]))


def distinct_features(texts: pa.Array) -> list[np.ndarray]:
    """For each text its features, each once."""
    row, feature = features(texts)
    pairs = np.unique((row.astype(np.uint64) << np.uint64(FEATURE_BITS)) | feature)
    at = np.searchsorted(pairs >> np.uint64(FEATURE_BITS), np.arange(1, len(texts)))
    return np.split((pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), at)


def train_ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> Weights:
    """FTRL-proximal logistic regression over binary features; rows are (features, label).

    Both labels weigh the same in total, so that one half is the natural threshold.
    """
    bias = 1 << FEATURE_BITS
    ones = sum(label for _, label in rows)
    weight = (len(rows) / 2 / max(1, len(rows) - ones), len(rows) / 2 / max(1, ones))
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        strength = np.where(i == bias, 0.0, L1)
        return np.where(np.abs(z[i]) <= strength, 0.0, (np.sign(z[i]) * strength - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(epochs):
        for own, label in rows:
            i = np.append(own, bias)
            w = weights(i)
            gradient = weight[label] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
            rate = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA
            z[i] += gradient - rate * w
            n[i] += gradient**2
    w = weights(np.arange(bias + 1))
    kept = np.flatnonzero(w[:bias])
    return Weights(kept.astype(np.uint64), w[kept], float(w[bias]))


def scores(texts: pa.Array, weights: Weights) -> np.ndarray:
    """The probability of label 1 for each text; an empty or null text gets that of the bias."""
    total = np.full(len(texts), weights.bias)
    if len(weights.features):
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[weights.features] = weights.values
        row, feature = features(texts)
        told = np.flatnonzero(dense[feature])
        pairs = np.unique((row[told].astype(np.uint64) << np.uint64(FEATURE_BITS)) | feature[told])
        found = pairs & np.uint64((1 << FEATURE_BITS) - 1)
        np.add.at(total, (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), dense[found])
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Weights:
    """Learn from up to ``max_rows`` labelled documents; rows without text or label teach nothing.

    Only the sampled ids are sent to the tasks that read the texts, and one task sees the
    sampled rows' features, so that neither grows with the corpus. Without any labelled row
    every score is one half.
    """
    sample = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            own = pa.array(distinct_features(batch["text"]), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"].cast(pa.int32()), own], ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(own.values.to_numpy(), label.as_py()) for b in batches for own, label in zip(b["features"], b["toxic"], strict=True)]
        if rows:
            w = train_ftrl(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.features.astype(np.int64)]), pa.array([w.values]), pa.array([w.bias])], ["features", "weights", "bias"]
            )

    learnt = (
        texts.mapInArrow(read, "doc_id long, toxic int, features array<int>")
        .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "toxic")
        .mapInArrow(learn, "features array<long>, weights array<double>, bias double").collect()
    )
    if not learnt:
        return Weights(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return Weights(np.array(learnt[0].features, np.uint64), np.array(learnt[0].weights), learnt[0].bias)


def score_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, the score of the whole text (replaced if there)."""
    return add_columns(docs, {"toxicity": "double"}, lambda texts: [scores(texts, weights)])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: one in five by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    weights = learn_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
