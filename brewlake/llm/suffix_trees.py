"""Repeated passages of words, found with suffix trees that each fit in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.repeats import Windows, id_and_bytes, repeated_spans, without_spans
from brewlake.llm.text import read_table

PASSAGE_WORDS = 50
TREE_WORDS = 1_000_000


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` words below the root under which each suffix lies.

    The tree grows level by level: the node of a suffix at twice a depth follows from its node
    there and the node of the suffix that starts so much later. Suffixes below one node share
    their first ``depth`` words.
    """
    node, reached = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while reached < depth:
        step = min(reached, depth - reached)
        node = np.unique(node[: len(node) - step] * (len(words) + 1) + node[step:], return_inverse=True)[1].astype(np.int64)
        reached += step
    return node[suffixes]


def repeats_in(tree: list[pa.RecordBatch], depth: int) -> pa.RecordBatch:
    """Stretches of windows that lie below a deep node with another suffix, and the node's least doc_id."""
    table = pa.Table.from_batches(tree).combine_chunks()
    n, least, copies = (table.column(c).to_numpy() for c in ("n", "least", "copies"))
    words = np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint64)
    run = np.repeat(np.arange(len(n)), n)
    skip = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    begin = np.cumsum(n + depth - 1) - (n + depth - 1)
    node = deep_nodes(words, begin[run] + skip, depth)
    first = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, node, least[run])
    leaves = np.bincount(node, copies[run])[node]
    first = np.where(leaves > 1, first[node], -1)
    new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (first[1:] != first[:-1])]))
    size = np.diff(np.concatenate([new, [len(run)]]))
    useful = leaves[new] > 1
    new, size = new[useful], size[useful]
    ids = [pa.array(table.column(c).to_numpy()[run[new]]) for c in ("anchor", "run")]
    return pa.record_batch([*ids, pa.array(skip[new].astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(first[new])], ["anchor", "run", "skip", "n", "least"])


def resolve_by_trees(texts: DataFrame, depth: int) -> DataFrame:
    """Build one suffix tree after another over runs with whole groups of anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            # The rows come in order of their anchors: a tree ends where an anchor does.
            anchors = batch.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if held > TREE_WORDS and tree and (last or anchors[0] != tree[-1].column("anchor")[-1].as_py()):
                if last:
                    tree.append(batch.slice(0, last))
                yield repeats_in(tree, depth)
                tree, held = [], 0
                batch = batch.slice(last)
            if len(batch):
                tree.append(batch)
                held += int(np.sum(batch.column("n").to_numpy() + depth - 1))
        if tree:
            yield repeats_in(tree, depth)

    ordered = texts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor long, run long, skip int, n int, least long")


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove passages that an earlier document has: (doc_id, kept, n_units, n_removed, n_spans).

    A word goes if it lies in any ``length`` consecutive words that also start in a document with
    a smaller doc_id; all texts are judged as they came. The suffixes are partitioned by the least
    eight-word shingle of their first ``length`` words; where one shingle has too many, by all of
    these words. ``kept`` has the words left, joined by single spaces. Null, empty and short texts
    lose nothing; a text without a doc_id neither loses words nor counts as earlier; rows that
    repeat a doc_id must repeat its text; other columns are ignored.
    """
    texts = id_and_bytes(docs)
    spans = repeated_spans(texts, Windows(length, min(8, length), True), lambda t: resolve_by_trees(t, length), earlier_only=True)
    return without_spans(texts, spans, words=True)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeated passages take and a digest of what is left."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
