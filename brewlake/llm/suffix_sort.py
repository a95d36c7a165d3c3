"""Repeated strings of bytes, found by a merge sort that remembers common prefixes."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.repeats import Windows, id_and_bytes, repeated_spans, without_spans
from brewlake.llm.text import BYTE_BASE, BYTE_CODE, mixed, powers, read_table

STRING_BYTES = 400
RUN_BYTES = 16 << 20
PARTS = 1024


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of two strings that share ``known`` bytes at least."""
    end, step = min(len(a), len(b)), 64
    while known < end and a[known : known + step] == b[known : known + step]:
        known, step = known + step, step * 2
    if known >= end:
        return end
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return min(known, end)


def front_coded(items: list[tuple[bytes, tuple]]) -> bytes:
    """A sorted run: each string as the length it shares with the one before and the rest."""
    items.sort(key=lambda item: item[0])
    coded, before = [], b""
    for text, value in items:
        shared = common_prefix(before, text, 0)
        coded.append((shared, text[shared:], value))
        before = text
    return pickle.dumps(coded, protocol=5)


def read_run(data: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    """(length shared with the string before, string, value) of a front-coded run."""
    text = b""
    for shared, rest, value in pickle.loads(data):
        text = text[:shared] + rest
        yield shared, text, value


def merged(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs with a loser tree; yields the same triples in overall order.

    Every string waits with the length it shares with the last string put out. Of two waiting
    strings the one that shares more comes first without a look at either; only at equal lengths
    are bytes compared, from there on. No byte of a known common prefix is compared again.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (-1, b"", None, -1)

    def head(i: int) -> tuple:
        item = next(runs[i], None) if i < len(runs) else None
        return end if item is None else (*item, i)

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser's length becomes the one it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        shared = common_prefix(a[1], b[1], a[0])
        if a[1][shared : shared + 1] > b[1][shared : shared + 1]:
            a, b = b, a
        return a, (shared, *b[1:])

    losers: list[tuple] = [end] * size
    level = [(0, *x[1:]) if x is not end else end for x in map(head, range(size))]
    while len(level) > 1:
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        level = [p[0] for p in played]
        losers[half : 2 * half] = [p[1] for p in played]
    winner = level[0]
    while winner[0] >= 0:
        yield winner[:3]
        node = (winner[3] + size) // 2
        winner = head(winner[3])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeats_of(group: list[tuple[int, bytes, tuple]], length: int) -> list[tuple[int, int, int, int, int]]:
    """Stretches of repeated windows among runs of one anchor, sorted by their text from the anchor on.

    Two windows that start ``o`` bytes before the anchor are equal if the texts share length - o
    bytes after it, which the sort has told, and the last o bytes before it.
    """
    ahead = np.array([g[0] - 8 for g in group])
    at = np.array([g[2][2] for g in group])
    n = np.array([g[2][3] for g in group])
    out = np.arange(at.min() - (n - 1)[at.argmin()] if len(group) == 1 else (at - n + 1).min(), at.max() + 1)
    ahead[0] = -1
    same = np.maximum.accumulate(np.where(ahead[:, None] < length - out[None, :], np.arange(len(group))[:, None], 0), axis=0)
    behind = np.zeros((len(group), len(out)), np.uint64)
    for i, (_, _, value) in enumerate(group):
        codes = BYTE_CODE[np.frombuffer(value[5], np.uint8)[::-1]]
        total = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers(BYTE_BASE, len(codes) + 1)[0][: len(codes)])])
        behind[i] = total[np.minimum(out, len(codes))]
    present = (out[None, :] <= at[:, None]) & (out[None, :] > (at - n)[:, None])
    keys = mixed(behind + mixed((same * (length + 1) + out[None, :]).astype(np.uint64)))
    _, where, counts = np.unique(keys[present], return_inverse=True, return_counts=True)
    twice = np.zeros(present.shape, bool)
    twice[present] = counts[where] > 1
    twice |= present & np.array([g[2][4] > 1 for g in group])[:, None]
    found = []
    for i, (_, _, value) in enumerate(group):
        # Windows in order are distances from the anchor in falling order.
        marks = np.concatenate([[False], twice[i, ::-1], [False]])
        edges = np.flatnonzero(marks[1:] != marks[:-1])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            found.append((value[0], value[1], int(value[2] - out[-1] + a), b - a, -1))
    return found


def resolve_by_sorting(texts: DataFrame, length: int) -> DataFrame:
    """Sort the runs' texts from their anchors on, and compare neighbours by what they share."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = defaultdict(list)
        held = 0

        def emit() -> pa.RecordBatch:
            keys = sorted(parts)
            return pa.record_batch([pa.array(keys, pa.int32()), pa.array([front_coded(parts[k]) for k in keys], pa.binary())], ["part", "data"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "run", "at", "n", "copies", "text")]
            for anchor, run, at, n, copies, text in zip(*columns):
                key = anchor.to_bytes(8, "big", signed=True)
                parts[anchor % PARTS].append((key + text[at:], (anchor, run, at, n, copies, text[:at])))
                held += len(text)
            if held > RUN_BYTES:
                yield emit()
                parts.clear()
                held = 0
        yield emit()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups(runs: list[bytes]) -> Iterator[list]:
            group: list = []
            for item in merged([read_run(r) for r in runs]):
                if item[0] < 8 and group:
                    yield group
                    group = []
                group.append(item)
            if group:
                yield group

        def parts() -> Iterator[list[bytes]]:
            held, now = [], None
            for batch in batches:
                for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if part != now and held:
                        yield held
                        held = []
                    now = part
                    held.append(data)
            if held:
                yield held

        for runs in parts():
            found = [span for group in groups(runs) for span in repeats_of(group, length)]
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "run", "skip", "n", "least"])

    runs = texts.mapInArrow(sort, "part int, data binary").repartition("part").sortWithinPartitions("part")
    return runs.mapInArrow(merge, "anchor long, run long, skip int, n int, least long")


def without_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Remove every string that occurs twice: (doc_id, kept, n_units, n_removed, n_spans).

    A byte goes if it lies in any ``length`` bytes that also start anywhere else, in the same
    document or another; all texts are judged as they came, and no string crosses documents.
    ``kept`` has the bytes left, which may cut a character in two. Null, empty and short texts
    lose nothing; a text without a doc_id is kept whole and compared with no other; rows that
    repeat a doc_id must repeat its text; other columns are ignored.
    """
    texts = id_and_bytes(docs)
    # Short anchors are common phrases, whose groups grow with the corpus though their texts share little else.
    anchor = max(min(16, length), length // 4)
    spans = repeated_spans(texts, Windows(length, anchor, False), lambda t: resolve_by_sorting(t, length), earlier_only=False)
    return without_spans(texts, spans, words=False)


def strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes repeated strings take, in how many stretches, and a digest of what is left."""
    found = without_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
