"""Toxicity: a support vector machine on gapped subsequences, which also sees insults with characters put in or left out.

Two strings are alike by the three-symbol subsequences they share, each counted less the more
symbols it skips (the subsequence kernel). The machine works on the kernel values between a
stretch of text and a set of landmark stretches (the Nystrom approximation). As it is linear in
them, the landmarks fold into one weight for each subsequence, and a text of any length is
scored by adding up weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.quality_classifier import held_out
from brewlake.llm.text import blocks, read_table, text_bytes

# Training reads at most this many labelled documents, and none of more bytes than the second limit.
TRAINING_ROWS = 4000
TRAINING_BYTES = 16_384
TOXIC_SCORE = 0.5

# A subsequence is three symbols within SPAN; a stretch is WINDOW symbols long.
SPAN, WINDOW, DECAY = 5, 12, 0.7
GAPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]
SYMBOL_BITS = 6
SUBSEQUENCES = 1 << (3 * SYMBOL_BITS)
LANDMARKS, ROUNDS, PARTS, STRONGEST = 256, 5, 3, 4
FLOOR = -5.0

# Letters without case are 1 to 26 and anything else in ASCII is 27, a break. Of other characters the
# last byte counts, without the bit that tells capital from small in accented Latin letters; 0 is skipped.
BREAK = 27
SYMBOL = np.full(256, BREAK, np.int32)
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:192] = 28 + (np.arange(128, 192) & 31)
SYMBOL[192:] = 0


def symbols(data: np.ndarray) -> np.ndarray:
    """A text's bytes as symbols; a run of breaks is one break."""
    found = SYMBOL[data]
    found = found[found > 0]
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:] == BREAK) & (found[:-1] == BREAK)
    return found[~again]


def subsequences(found: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each way to skip symbols: its weight, and the subsequence that starts at each position."""
    n = len(found)
    for i, j in GAPS:
        if n > j:
            yield DECAY ** (j - 2), (found[: n - j] << 2 * SYMBOL_BITS) | (found[i : n - j + i] << SYMBOL_BITS) | found[j:]


def profile(stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct subsequences of a stretch and their weighted counts: the kernel is the product of two profiles."""
    parts = list(subsequences(stretch))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0)
    keys, place = np.unique(np.concatenate([k for _, k in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([np.full(len(k), w) for w, k in parts]))


def strongest(found: np.ndarray, weights: np.ndarray) -> list[tuple[float, int]]:
    """Value and start of the most toxic stretches, at most STRONGEST, none overlapping."""
    total = np.zeros(len(found) + WINDOW + 1)
    for weight, keys in subsequences(found):
        total[1 : len(keys) + 1] += weight * weights[keys]
    np.cumsum(total, out=total)
    values = total[WINDOW:] - total[:-WINDOW]
    best = []
    while len(best) < STRONGEST and values[at := int(values.argmax())] > -np.inf:
        best.append((float(values[at]), at))
        values[max(0, at - WINDOW + 1) : at + WINDOW] = -np.inf
    return best


def separate(x: np.ndarray, y: np.ndarray, passes: int = 10) -> np.ndarray:
    """A linear machine for rows ``x`` and classes ``y`` (1 or -1) that weigh the same in total, by dual coordinate descent."""
    limit = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    w, alpha, norms, order = np.zeros(x.shape[1]), np.zeros(len(y)), (x * x).sum(1), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / norms[i], 0.0), limit[i])
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


def machine(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Fit the machine on labelled stretches; returns the weight of every subsequence."""
    order = np.random.default_rng(0)
    chosen = [toxic[i] for i in order.permutation(len(toxic))[: 3 * LANDMARKS // 4]]
    chosen += [clean[i] for i in order.permutation(len(clean))[: LANDMARKS - len(chosen)]]
    marks = [profile(s) for s in chosen]
    known = np.unique(np.concatenate([k for k, _ in marks]))
    columns = np.zeros((len(known) + 1, len(marks)))
    for i, (keys, counts) in enumerate(marks):
        columns[np.searchsorted(known, keys), i] = counts / max(1e-9, np.sqrt(counts @ counts))
    values, vectors = np.linalg.eigh(columns.T @ columns)
    use = values > 1e-4 * values.max()
    whiten = vectors[:, use] / np.sqrt(values[use])

    rows, norms = [], []
    for keys, counts in map(profile, toxic + clean):
        at = np.searchsorted(known, keys)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != keys)] = len(known)
        rows.append(counts @ columns[at])
        norms.append(np.sqrt(counts @ counts))
    scale = max(1e-9, float(np.median(norms)))
    x = np.column_stack([np.array(rows) @ whiten / scale, np.ones(len(rows))])
    w = separate(x, np.repeat([1.0, -1.0], [len(toxic), len(clean)]))
    weights = np.zeros(SUBSEQUENCES, np.float32)
    weights[known] = columns[:-1] @ (whiten @ w[:-1]) / scale
    return weights


def log_odds(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much likelier each subsequence occurs in toxic than in clean texts: where to look first."""
    counts = np.zeros((2, SUBSEQUENCES), np.float32)
    for found, y in zip(texts, toxic):
        counts[int(y), np.unique(np.concatenate([k for _, k in subsequences(found)] or [np.zeros(0, np.int64)]))] += 1
    odds = np.log((counts[1] + 1) / (toxic.sum() + 2)) - np.log((counts[0] + 1) / ((~toxic).sum() + 2))
    return np.where(counts.sum(0) > 0, np.clip(odds, -2, 4), 0).astype(np.float32)


def examples(texts: list[np.ndarray], toxic: np.ndarray, part: np.ndarray, weights: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Toxic and clean stretches: four fifths of the strongest of toxic texts, and the strongest of clean texts against them."""
    found: dict[bool, list] = {True: [], False: []}
    for text, y, k in zip(texts, toxic, part):
        best = strongest(text, weights[k])[: STRONGEST if y else 2]
        found[bool(y)] += [(value, text[at : at + WINDOW + SPAN - 1]) for value, at in best]
    for stretches in found.values():
        stretches.sort(key=lambda s: -s[0])
    bad = found[True][: max(1, len(found[True]) * 4 // 5)]
    return [s for _, s in bad], [s for _, s in found[False][: 4 * len(bad)]]


def learnt(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Weights from labelled texts. A label says that some stretch is toxic, not which one.

    So each round picks the most toxic stretches by the weights of the last round and fits the
    machine to them. The texts are in PARTS, and the weights that pick in one part are learnt
    from the others; a machine that picks in its own texts would only confirm what it remembers.
    """
    part = np.empty(len(toxic), int)
    for y in (True, False):
        part[toxic == y] = np.arange((toxic == y).sum()) % PARTS
    others = [np.flatnonzero(part != k) for k in range(PARTS)]
    weights = [log_odds([texts[i] for i in o], toxic[o]) for o in others]
    for _ in range(ROUNDS - 1):
        weights = [machine(*examples([texts[i] for i in o], toxic[o], part[o], weights)) for o in others]
    return machine(*examples(texts, toxic, part, weights))


@dataclass
class Model:
    """Weight of every subsequence, and how the values of the strongest stretches become a probability."""

    weights: np.ndarray
    mix: np.ndarray

    def summary(self, found: np.ndarray) -> np.ndarray:
        values = [max(FLOOR, v) for v, _ in strongest(found, self.weights)]
        return np.array([*values, *[FLOOR] * (STRONGEST - len(values)), 1.0])

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.summary(found) @ self.mix, -30, 30))))


def fit(texts: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Fit weights on three quarters of the texts, and the map to probabilities on the rest.

    With too few texts of one class (two in each part of the training, one in the rest), every
    text gets the share of toxic labels (0.5 without labels).
    """
    rest = np.arange(len(toxic)) % 4 == 3
    if min(toxic[rest].sum(), (~toxic[rest]).sum()) < 1 or min(toxic[~rest].sum(), (~toxic[~rest]).sum()) < 2 * PARTS:
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return Model(np.zeros(SUBSEQUENCES, np.float32), np.array([0.0] * STRONGEST + [np.log(share / (1 - share))]))
    model = Model(learnt([texts[i] for i in np.flatnonzero(~rest)], toxic[~rest]), np.zeros(STRONGEST + 1))
    x, y = np.array([model.summary(texts[i]) for i in np.flatnonzero(rest)]), toxic[rest].astype(float)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ model.mix, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(model.mix)) * 0.1
        model.mix = model.mix - np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * model.mix)
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``limit`` labelled documents, picked by a hash of their ids, without those of over TRAINING_BYTES.

    Both limits together bound what reaches the driver. Labels other than 0 and 1 don't count; of
    several labels for one document the greater counts, and of several texts the first in byte order.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(F.max("toxic").alias("toxic"))
    chosen = known.withColumn("draw", F.xxhash64("labelled")).orderBy("draw", "labelled").limit(limit)
    texts = docs.select("doc_id", text_bytes().alias("data")).where(F.octet_length("data") <= TRAINING_BYTES)
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).groupBy("draw", "labelled", "toxic").agg(F.min("data").alias("data"))
    rows = sorted(found.collect(), key=lambda r: (r.draw, r.labelled))
    return fit([symbols(np.frombuffer(r.data, np.uint8)) for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is toxic.

    Null texts count as empty, repeated rows are scored each, an empty table gives an empty one, and
    columns other than doc_id and text are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value.score(symbols(b.data)) for b in blocks(batch.column(1), 0)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and class of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
