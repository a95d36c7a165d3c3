"""Rule-based quality filter whose cutoffs are proven on labelled documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import BYTE_BASE, BYTE_CODE, Block, blocks, mixed, range_hashes, read_table, text_bytes, words_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

# The share of its kind that each rule limits: a document with a larger value is rejected.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their row, and which of those are not the first."""
    keys = mixed(hashes ^ mixed(row.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, again


def counts_of(block: Block) -> list[np.ndarray]:
    """The COUNTS of every row of a block."""
    words, rows = words_of(block), len(block)
    data = block.data
    n_words = np.bincount(words.row, minlength=rows)
    total = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.bincount(words.row, total[words.ends] - total[words.starts], rows).astype(np.int64)

    ends = np.unique(np.concatenate([np.flatnonzero(data == 10), block.offsets[1:]]))
    starts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, block.offsets[:-1]]))
    starts = starts[starts < len(data)]
    # A row's end is the next row's start, so only an empty line ends where it starts.
    ends = ends[np.searchsorted(ends, starts + (data[starts] != 10))]
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    line_row = np.searchsorted(block.offsets, starts, "right") - 1
    again = repeated(line_row, range_hashes(BYTE_CODE[data], starts, ends, BYTE_BASE))[1]

    first, hashes = words.windows(3)
    twice = first[repeated(words.row[first], hashes)[0]]
    covered = np.zeros(len(words.row), bool)
    for i in range(3):
        covered[twice + i] = True
    return [
        n_words, chars, block.per_row(SYMBOLS[data]), np.bincount(line_row[again], minlength=rows),
        np.bincount(words.row[covered], minlength=rows), block.per_row((data >= 65) & (data <= 90)),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, COUNTS) of every row: whole texts, a null text counting as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                part = batch.slice(block.first, len(block))
                values = [pa.array(x.astype(np.int64)) for x in counts_of(block)]
                yield pa.record_batch([part.column(0), part.column(1), *values], ["doc_id", "lang", *COUNTS])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    schema = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in COUNTS)])
    return docs.select(F.col("doc_id").cast("long"), lang.alias("lang"), text_bytes()).mapInArrow(run, schema)


def allowed_errors(n: int, risk: float, level: float) -> int:
    """The most false rejections among ``n`` good documents that still prove a rate of at most ``risk``; -1 if none do.

    The exact one-sided binomial bound is at most ``risk`` when so few errors would be seen with
    a probability of at most ``level`` at that rate. Terms over 40 deviations below the mean are zero.
    """
    low = max(0, int(n * risk - 40 * math.sqrt(n * risk) - 1))
    errors = np.arange(low, int(n * risk) + 2)
    first = math.lgamma(n + 1) - math.lgamma(low + 1) - math.lgamma(n - low + 1) + low * math.log(risk) + (n - low) * math.log1p(-risk)
    steps = np.log(np.maximum(n - errors[:-1], 1e-300) / (errors[:-1] + 1)) + math.log(risk / (1 - risk))
    seen = np.cumsum(np.exp(first + np.concatenate([[0.0], np.cumsum(steps)])))
    return low + int(np.searchsorted(seen, level, "right")) - 1


def cutoffs(counts: DataFrame, labels: DataFrame, risk: float = 0.01, confidence: float = 0.95, grid: int = 1000) -> DataFrame:
    """The strictest proven cutoff of every rule in every stratum: (stratum, rule, cutoff).

    A stratum is a language. For each rule the candidates are ``grid`` fixed steps of the value;
    a candidate is proven when the exact binomial bound on its false rejections among the
    labelled good documents is at most ``risk``. Candidates are tested from the loosest down and
    testing stops at the first failure, so a rule needs no correction over its candidates;
    the confidence is shared (Bonferroni) among all rules of all strata. A rule without proof
    has no row. Only counts per step reach the driver, never documents.
    """
    good = counts.join(labels.where("quality = 1").select(F.col("doc_id").alias("labelled")).distinct(), F.col("doc_id") == F.col("labelled"))
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.expr(v).alias("value")) for r, v in RULES.items()]))
    # Word length is a number of characters, the others are shares: both are cut in steps of 1/grid of their range.
    scaled = F.when(F.col("v.rule") == "word_length", F.col("v.value") / 50).otherwise(F.col("v.value"))
    steps = good.select(F.coalesce("lang", F.lit("")).alias("stratum"), values.alias("v")).select(
        "stratum", "v.rule", F.least(F.ceil(scaled * grid), F.lit(grid)).alias("step")
    )
    rows = steps.groupBy("stratum", "rule", "step").count().collect()
    found, histograms = [], defaultdict(lambda: np.zeros(grid + 1, np.int64))
    for r in rows:
        histograms[r.stratum, r.rule][max(0, r.step)] += r["count"]
    hypotheses = len(histograms)
    for (stratum, rule), at in sorted(histograms.items(), key=lambda item: item[0]):
        above = at.sum() - np.cumsum(at)
        allowed = allowed_errors(int(at.sum()), risk, (1 - confidence) / hypotheses)
        proven = np.flatnonzero(above > allowed)
        step = int(proven[-1]) + 1 if len(proven) else 0
        if allowed >= 0 and step < grid:
            found.append((stratum, rule, step / grid * (50 if rule == "word_length" else 1)))
    return counts.sparkSession.createDataFrame(found, "stratum string, rule string, cutoff double")


def judged(docs: DataFrame, labels: DataFrame, risk: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """Counts and verdict of every document: COUNTS, base_failed, kept.

    ``base_failed``: under 50 words, or over half the words lie in repeated three-word runs.
    Otherwise a document is kept unless it exceeds a proven cutoff of its language; with
    ``confidence``, all cutoffs together falsely reject at most ``risk`` per rule and language.
    A null language is a stratum of its own; without labels nothing is proven and only the
    base rules reject. Null labels and labels of absent documents are ignored.
    """
    counts = saved(text_counts(docs), "counts")
    rules = cutoffs(counts, labels, risk, confidence).collect()
    exceeded = F.lit(False)
    for r in rules:
        exceeded = exceeded | ((F.coalesce("lang", F.lit("")) == r.stratum) & (F.expr(RULES[r.rule]) > r.cutoff))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & ~exceeded)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the keep decision for every document of the corpus."""
    found = judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept")
