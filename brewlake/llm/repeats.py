"""Repeated passages of a fixed length: what both substring operators share.

A text is a row of units, either words or bytes, and a window is ``length`` of them. The
least of a window's short shingles is its anchor. Equal windows have equal anchors at the
same place, so only windows with one anchor need to be compared. Consecutive windows with the
same anchor form a run, whose text is rarely twice as long as a window; runs with equal text
are compared once. A run whose anchor occurs nowhere else is unique and is never looked at
again. If all runs of an anchor are equal, they are settled. Only where runs of one anchor
differ, at the edges of repeated passages, are their texts fetched and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import BYTE_BASE, BYTE_CODE, Block, blocks, range_hashes, text_bytes, words_of

# An anchor with more different runs than this is resolved by a distributed count of single windows.
GROUP_LIMIT = 20_000
LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words or bytes, with anchors of ``shingle`` of them."""

    length: int
    shingle: int
    words: bool

    def units(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every unit of a block, and where each row's units start."""
        if not self.words:
            return BYTE_CODE[block.data], block.offsets
        words = words_of(block)
        return words.hashes, np.searchsorted(words.row, np.arange(len(block) + 1))

    def runs(self, block: Block) -> dict[str, np.ndarray]:
        """All runs of a block: anchor, text hash, row, first window, windows, and place of the anchor in the run."""
        codes, offsets = self.units(block)
        n, width = len(codes), self.length - self.shingle + 1
        sizes = np.diff(offsets)
        if n < self.length:
            return dict.fromkeys(("anchor", "run", "row", "first", "n", "at"), np.zeros(0, np.int64))
        starts = np.arange(n - self.shingle + 1)
        shingles = range_hashes(codes, starts, starts + self.shingle, BYTE_BASE)
        least = (shingles & ~LOW) | starts.astype(np.uint64)
        size = 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
        row = np.repeat(np.arange(len(sizes)), np.maximum(0, sizes - self.length + 1))
        before = np.cumsum(np.concatenate([[0], np.maximum(0, sizes - self.length + 1)]))
        windows = np.arange(len(row)) - before[row] + offsets[row]
        place = (least[windows] & LOW).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])])) if len(row) else np.zeros(0, np.int64)
        count = np.diff(np.concatenate([new, [len(row)]]))
        first, at = windows[new], place[new]
        text = range_hashes(codes, first, first + count - 1 + self.length, BYTE_BASE)
        return {"anchor": shingles[at].view(np.int64), "run": text.view(np.int64), "row": row[new], "first": first - offsets[row[new]], "n": count, "at": at - first}


def all_runs(docs: DataFrame, windows: Windows) -> DataFrame:
    """(anchor, run, doc_id, first, n, at) of every run of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = windows.runs(block)
                ids = batch.column(0).take(pa.array(found["row"] + block.first))
                yield pa.record_batch(
                    [pa.array(found["anchor"]), pa.array(found["run"]), ids, *(pa.array(found[c].astype(np.int32)) for c in ("first", "n", "at"))],
                    ["anchor", "run", "doc_id", "first", "n", "at"],
                )

    return docs.mapInArrow(run, "anchor long, run long, doc_id long, first int, n int, at int")


def run_texts(docs: DataFrame, wanted: DataFrame, windows: Windows) -> DataFrame:
    """The text of each wanted run: its units, as bytes (for words their 64-bit hashes)."""
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "run", "first", "n", "at", "copies")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 0):
                requests = batch.column(2)[block.first].values
                columns = {name: requests.field(name) for name in ("anchor", "run", "first", "n", "at", "copies")}
                units = windows.units(block)[0] if windows.words else block.data
                texts = [units[a : a + n - 1 + windows.length].tobytes() for a, n in zip(columns["first"].to_pylist(), columns["n"].to_pylist())]
                ids = pa.array(np.full(len(texts), batch.column(0)[block.first].as_py()))
                yield pa.record_batch([columns["anchor"], columns["run"], ids, columns["n"], columns["at"], columns["copies"], pa.array(texts, pa.binary())], ["anchor", "run", "least", "n", "at", "copies", "text"])

    joined = docs.join(per_doc, "doc_id").select("doc_id", "text", "wanted")
    return joined.mapInArrow(run, "anchor long, run long, least long, n int, at int, copies long, text binary")


def counted_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """Compare the single windows of runs whose anchor has too many of them for one task, by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint64 if windows.words else np.uint8)
                starts = np.arange(batch.column("n")[i].as_py())
                hashes = range_hashes(data if windows.words else BYTE_CODE[data], starts, starts + windows.length, BYTE_BASE)
                row = batch.slice(i, 1)
                repeat = pa.array(np.zeros(len(starts), np.int64))
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(starts.astype(np.int32)), *(row.column(c).take(repeat) for c in ("anchor", "run", "least", "copies"))], ["window", "skip", "anchor", "run", "least", "copies"])

    single = saved(texts.mapInArrow(run, "window long, skip int, anchor long, run long, least long, copies long"), "windows")
    totals = single.groupBy("window").agg(F.min("least").alias("least"), F.sum("copies").alias("copies")).where("copies > 1")
    return single.select("window", "skip", "anchor", "run").join(totals, "window").select("anchor", "run", "skip", F.lit(1).alias("n"), "least")


def repeated_spans(docs: DataFrame, windows: Windows, resolve: Callable[[DataFrame], DataFrame], earlier_only: bool) -> DataFrame:
    """Covered stretches of every text: (doc_id, spans), each span [from, to) in units.

    A window counts if the same text also starts anywhere else or, with ``earlier_only``, in a
    document with a smaller doc_id. ``resolve`` compares runs of one anchor: it takes their
    texts and returns (anchor, run, skip, n, least) for each stretch of repeated windows.
    ``docs`` has the columns doc_id and text (bytes); rows without a doc_id are not compared.
    """
    runs = saved(all_runs(docs.where("doc_id is not null"), windows), "runs")
    distinct = saved(
        runs.groupBy("anchor", "run").agg(F.min(F.struct("doc_id", "first", "n", "at")).alias("one"), F.count("*").alias("copies")).select("anchor", "run", "one.*", "copies"),
        "distinct_runs",
    )
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1")
    shared = saved(distinct.join(anchors, "anchor"), "shared_runs")
    settled = shared.where("kinds = 1").select("anchor", "run", F.lit(0).alias("skip"), "n", F.col("doc_id").alias("least"))
    texts = saved(run_texts(docs, shared.where("kinds > 1"), windows), "run_texts")
    crowded = shared.where(F.col("kinds") > GROUP_LIMIT).select("anchor").distinct()
    found = settled.union(resolve(texts.join(crowded, "anchor", "left_anti")))
    if not crowded.isEmpty():
        found = found.union(counted_windows(texts.join(crowded, "anchor", "left_semi"), windows))
    start = F.col("first") + F.col("skip")
    found = runs.drop("n", "at").join(found, ["anchor", "run"])
    if earlier_only:
        found = found.where("least < doc_id")
    spans = found.select("doc_id", F.struct(start.alias("a"), (start + F.col("n") - 1 + windows.length).alias("b")).alias("span"))
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame, words: bool) -> DataFrame:
    """Cut the spans out: (doc_id, kept, n_units, n_removed, n_spans), ``kept`` being the bytes left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_buffer().to_pybytes()
                units = text.split() if words else text
                cut = np.zeros(len(units) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(cut, np.minimum(spans.values.field("a").to_numpy(), len(units)), 1)
                    np.add.at(cut, np.minimum(spans.values.field("b").to_numpy(), len(units)), -1)
                gone = np.cumsum(cut)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                ends = [0, *edges.tolist(), len(units)]
                parts = [units[a:b] for a, b in zip(ends[::2], ends[1::2])]
                kept = b" ".join(w for part in parts for w in part) if words else b"".join(parts)
                rows.append((kept, len(units), int(gone.sum()), len(edges) // 2))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([batch.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["doc_id", "kept", "n_units", "n_removed", "n_spans"])

    joined = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, kept binary, n_units long, n_removed long, n_spans long")


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """The two columns that the functions above take."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
