"""Benchmark decontamination: which documents contain test items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text import blocks, read_table, text_bytes, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SKETCH = 32
ITEMS_PER_PASS = 20_000
FILTER_BITS = 22


def shingles(words: list[bytes], n: int) -> set[bytes]:
    """The distinct runs of ``n`` words."""
    return {b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)}


class ItemIndex:
    """MinHash sketches of test items, in partitions by size.

    Items of fewer than five words form a partition for each length, whose single shingle is
    the whole item; longer items are partitioned by powers of two of their shingle count. A
    partition is looked up only for documents that can hold enough of its shingles. A sketch
    holds the item's smallest hash under each of SKETCH hash functions. A document contains
    about the same share of the sketch as of the item's shingles, however long it is, so one
    scan of the document's shingles against the sketches finds the candidates: any item with at
    least one sketched shingle present. An item with a share s present is missed with a
    probability of about (1 - s) ** SKETCH, below 1e-22 at 0.8.
    """

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items: dict[int, tuple[int, int, set[bytes]]] = {}
        parts: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for at, (item_id, text) in enumerate(items):
            words = text.lower().split()
            if not words:
                continue
            n = min(SHINGLE_WORDS, len(words))
            own = shingles(words, n)
            self.items[at] = (item_id, n, own)
            block = next(blocks(pa.array([text], pa.binary())))
            hashes = np.unique(words_of(block, fold_case=True).windows(n)[1])
            part = n if n < SHINGLE_WORDS else SHINGLE_WORDS + len(own).bit_length()
            seeds = np.random.default_rng(7).integers(1, 1 << 62, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
            parts[part].append((at, np.unique(hashes[np.argmin(hashes[None, :] * seeds[:, None], axis=1)])))
        self.parts = []
        for part, sketches in sorted(parts.items()):
            keys = np.concatenate([s for _, s in sketches])
            owner = np.concatenate([np.full(len(s), at) for at, s in sketches])
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[keys & np.uint64(len(present) - 1)] = True
            n = min(part, SHINGLE_WORDS)
            least = 1 if n < SHINGLE_WORDS else max(1, int(CONTAINMENT * (1 << (part - SHINGLE_WORDS - 1))))
            self.parts.append((n, least, keys[order], owner[order], present))

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(row, item_id, containment, item's shingles) of every contained item."""
        for block in blocks(column):
            words = words_of(block, fold_case=True)
            sizes = np.bincount(words.row, minlength=len(block))
            windows = {n: words.windows(n) for n in {part[0] for part in self.parts}}
            found: set[tuple[int, int]] = set()
            for n, least, keys, owner, present in self.parts:
                first, hashes = windows[n]
                hit = np.flatnonzero(present[hashes & np.uint64(len(present) - 1)])
                hit = hit[sizes[words.row[first[hit]]] - n + 1 >= least]
                low, high = np.searchsorted(keys, hashes[hit]), np.searchsorted(keys, hashes[hit], "right")
                for row, a, b in {*zip(words.row[first[hit]][low < high].tolist(), low[low < high].tolist(), high[low < high].tolist())}:
                    found.update((row, int(at)) for at in owner[a:b])
            texts: dict[int, list[bytes]] = {}
            row_shingles: dict[tuple[int, int], set[bytes]] = {}
            for row, at in sorted(found):
                item_id, n, own = self.items[at]
                if row not in texts:
                    row_shingles.clear()
                    texts = {row: block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().lower().split()}
                if (row, n) not in row_shingles:
                    row_shingles[row, n] = shingles(texts[row], n)
                share = len(own & row_shingles[row, n]) / len(own)
                if share >= CONTAINMENT:
                    yield block.first + row, item_id, share, len(own)


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document that contains a test item: (doc_id, item_id, containment, item_shingles).

    A document contains an item when it holds at least 0.8 of the item's distinct shingles of
    five lower-cased words, compared as text; an item of fewer words counts as one shingle of
    its own length. Every document is compared with every item. The items are the fixed query
    set: they are sent to all tasks in passes of ITEMS_PER_PASS, one scan of the documents
    each. Null, empty and wordless texts match nothing; repeated items are reported once for
    each item_id; empty tables give no rows; further columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    schema = "doc_id long, item_id long, containment double, item_shingles long"
    passes = []
    pending: list[tuple[int, bytes]] = []

    def scan(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(index.value.matches(batch.column(1)))
                ids = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.record_batch(
                    [ids, pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int64())],
                    ["doc_id", "item_id", "containment", "item_shingles"],
                )

        return texts.mapInArrow(run, schema)

    chosen = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), text_bytes().alias("text")).distinct()
    for row in chosen.toLocalIterator():
        pending.append((row.item_id, bytes(row.text)))
        if len(pending) == ITEMS_PER_PASS:
            passes.append(scan(context.broadcast(ItemIndex(pending))))
            pending = []
    if pending or not passes:
        passes.append(scan(context.broadcast(ItemIndex(pending))))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain items of the benchmark, with the share of the item found."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that contain no test item, all columns unchanged; a row without a doc_id stays."""
    found = contained_items(docs, items).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs.doc_id == found.found_id, "left_anti")
