"""Quality classifier: a linear support vector machine on naive-Bayes-weighted n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text import BYTE_CODE, blocks, read_table, text_bytes

FEATURE_BITS = 18
TRAINING_ROWS = 6000
KEEP_SCORE = 0.3


def features(data: np.ndarray) -> np.ndarray:
    """The distinct n-gram indicators of a text: runs of one, two and three bytes, hashed to 2**FEATURE_BITS."""
    code = BYTE_CODE[data]
    shift = np.uint64(64 - FEATURE_BITS)
    present = np.zeros(1 << FEATURE_BITS, bool)
    for n in range(1, min(3, len(code)) + 1):
        grams = code[: len(code) - n + 1].copy()
        for i in range(1, n):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + code[i : len(code) - n + 1 + i]
        present[((grams * np.uint64(0xD6E8FEB86659FD93)) >> shift).astype(np.int64)] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class Model:
    """Weight of every indicator (log-count ratio times support-vector weight), bias, and the map of margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(1, len(found))) + self.bias)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each indicator is in good than in poor texts, as a smoothed log ratio."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for found, y in zip(rows, good):
        counts[int(y), found] += 1
    counts /= np.array([[(~good).sum() + 2], [good.sum() + 2]])
    return np.log(counts[1] / counts[0])


def dual_descent(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Fit the hinge loss by dual coordinate descent; both classes weigh the same in total."""
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    y = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * len(y) / (2 * good.sum()), cost * len(y) / (2 * (~good).sum()))
    values = [ratios[f] / np.sqrt(max(1, len(f))) for f in rows]
    norms = np.array([v @ v + 1 for v in values])
    alpha, order = np.zeros(len(y)), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            slack = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights * ratios, bias


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Train on four fifths of the rows and map margins to probabilities on the rest.

    With one class only, every text gets that class's share of the labels (0.5 without labels).
    """
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(good)) % 5 == 4
    if not 0 < good[~held].sum() < (~held).sum():
        held[:] = False
    train = np.flatnonzero(~held)
    chosen = [rows[i] for i in train]
    model = Model(*dual_descent(chosen, good[train], log_count_ratios(chosen, good[train])), 1.0, 0.0)
    rest = np.flatnonzero(held) if held.any() else train
    x, y = np.array([model.margin(rows[i]) for i in rest]), good[rest].astype(float)
    # Smoothed targets keep the fit finite when the classes are separated.
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    ab = np.array([1.0, 0.0])
    design = np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ ab, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 1e-3
        ab = ab - np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * (ab - [1.0, 0.0]))
    return Model(model.weights, model.bias, float(max(ab[0], 1e-3)), float(ab[1]))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """(features, good) of at most ``limit`` labelled documents, picked by a hash of their ids.

    The limit also bounds what is broadcast and what reaches the driver.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("labelled"))
        .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("labelled"), "labelled").limit(limit)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(b.data) for b in blocks(batch.column(0), 0)]
            yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1), batch.column(2)], ["features", "quality", "id"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    return joined.select(text_bytes(), F.col("quality").cast("int"), F.col("labelled")).mapInArrow(run, "features binary, quality int, id long")


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Model:
    """Fit the classifier on a bounded sample of labelled documents."""
    rows = sorted(training_rows(docs, labels, limit).collect(), key=lambda r: (r.id, bytes(r.features)))
    return fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.quality == 1 for r in rows], bool))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is of good quality.

    Null texts count as empty. Neither labels nor columns other than the text are inputs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value.score(features(b.data)) for b in blocks(batch.column(1), 0)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0):
    """Whether a document's labels are kept from training: a fixed fold by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents whose quality score is at least KEEP_SCORE, all columns unchanged; a row without a doc_id stays."""
    poor = scores(docs, train(docs, labels)).where(F.col("score") < KEEP_SCORE).select(F.col("doc_id").alias("poor_id"))
    return docs.join(poor, docs.doc_id == poor.poor_id, "left_anti")
