"""Packing documents into training sequences, related documents next to each other."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import BLOCK_BYTES, Block, blocks, read_table, text_bytes, words_of

LENGTH = 2048
END_ID = 1
BUCKET_BITS = 18
AXES, TREE_DEPTH = 1024, 8
SAMPLE_ROWS = 4096
ROWS_AT_ONCE, POSTINGS_AT_ONCE, TERMS_AT_ONCE = 1024, 1 << 16, 128
PART_BYTES, MOST_PARTS = 16 << 20, 20_000
SHARD_BYTES = 20 << 20
K1, B = 1.2, 0.75

# The public split pattern of the byte-level vocabulary and its one special token. Possessive
# matches give the same pieces in less time. Where no two white space characters meet, so does the pattern without lookahead.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
SPLIT = WORDS + r"|\s++$|\s+(?!\S)|\s"
SINGLE_SPACES_SPLIT = WORDS.replace("++", "+") + r"|\s+"
TWO_SPACES = re.compile(r"\s\s")
SPECIAL = {"<|endoftext|>": 50256}
# Runs of white space that are too long for the matcher of the split pattern.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file's content."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=table, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, however long its runs of white space.

    The split pattern makes a run one piece, but for its last character if a word follows. Long runs are
    cut out by this rule and encoded without the pattern.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        at_end = run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end())
        ids += encoding.encode(text[start : run.start()], allowed_special="all")
        start = run.end() if at_end else run.end() - 1
        ids += encoding._encode_single_piece(text[run.start() : start])
    return ids + encoding.encode(text[start:], allowed_special="all")


class Tokenizer:
    """Gives the ids of whole texts, by the faster pattern where it applies."""

    def __init__(self, ranks: bytes):
        self.any_text, self.single_spaces = tokenizer(ranks), tokenizer(ranks, SINGLE_SPACES_SPLIT)

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text and END_ID."""
        ids = token_ids(self.any_text, text) if TWO_SPACES.search(text) else self.single_spaces.encode_to_numpy(text, allowed_special="all")
        return np.append(np.asarray(ids, "<u4"), np.array(END_ID, "<u4"))


def bucket(words: np.ndarray) -> np.ndarray:
    """The bucket in which documents with a word are counted."""
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def terms_of(block: Block) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and bucket of the distinct words of each row, and the number of all words."""
    words = words_of(block, fold_case=True)
    keys = np.sort((words.row << BUCKET_BITS) | bucket(words.hashes))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1), len(words.row)


def rarity(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """The BM25 weight of words that so many of ``n_docs`` documents have."""
    return np.log1p((n_docs - frequencies + 0.5) / (frequencies + 0.5))


def vectors(row: np.ndarray, term: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """Each row's words as a vector of length 1: every bucket adds its weight to one of AXES axes, up or down."""
    signed = np.where(term & 1, weights[term], -weights[term])
    found = np.bincount(row * AXES + (term >> 1) % AXES, signed, rows * AXES).reshape(rows, AXES).astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def widest_cut(values: np.ndarray) -> float:
    """The value that cuts two or more values into the two parts whose means differ most, larger parts counting more."""
    values = np.sort(values)
    n = np.arange(1, len(values))
    below = np.cumsum(values - values.mean())[:-1]
    return float(values[np.argmax(below * below / (n * (len(values) - n)))])


@dataclass
class TopicTree:
    """Puts documents with similar words next to each other on a line from 0 to 1.

    Every node cuts a sample of documents in two along the direction in which they differ most. The
    leaves lie side by side, each as wide as its share of the sample, so every stretch of the
    line gets its share of the documents, also where many of them are equal.
    """

    weights: np.ndarray
    directions: np.ndarray
    cuts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> TopicTree:
        """Fit the tree to documents given as the buckets of their words."""
        row, term = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate([np.zeros(0, np.int64), *texts])
        weights = rarity(np.bincount(term, minlength=1 << BUCKET_BITS), len(texts)).astype(np.float32)
        sample, nodes = vectors(row, term, weights, len(texts)), 1 << TREE_DEPTH
        tree = cls(weights, np.zeros((nodes, AXES), np.float32), np.zeros(nodes, np.float32), np.ones(nodes))
        at = np.ones(len(sample), np.int64)
        for node in range(1, nodes):
            own = np.flatnonzero(at == node)
            if len(own) > 1:
                spread = sample[own] - sample[own].mean(0)
                direction = spread[np.argmax((spread * spread).sum(1))]
                for _ in range(15):
                    direction = spread.T @ (spread @ direction)
                    direction /= max(float(np.linalg.norm(direction)), 1e-9)
                tree.directions[node], tree.cuts[node] = direction, widest_cut(sample[own] @ direction)
            at[own] = tree.below(sample[own], at[own])
        if len(at):
            tree.ends = np.cumsum(np.bincount(at - nodes, minlength=nodes)) / len(at)
        return tree

    def below(self, found: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The child of node ``at`` to which each vector belongs."""
        return 2 * at + (np.einsum("ij,ij->i", found, self.directions[at]) > self.cuts[at])

    def places(self, row: np.ndarray, term: np.ndarray, rows: int, random: np.random.Generator) -> np.ndarray:
        """Where each row of a block lies on the line: anywhere within its leaf."""
        at = np.ones(rows, np.int64)
        # A block may have very many short rows, whose vectors are large.
        for first in range(0, rows, ROWS_AT_ONCE):
            own = slice(first, min(rows, first + ROWS_AT_ONCE))
            begin, end = np.searchsorted(row, (own.start, own.stop))
            found = vectors(row[begin:end] - first, term[begin:end], self.weights, own.stop - first)
            for _ in range(TREE_DEPTH):
                at[own] = self.below(found, at[own])
        leaf = at - len(self.ends)
        start = np.append(0.0, self.ends)[leaf]
        return start + random.random(rows) * (self.ends[leaf] - start)


def by_topic(docs: DataFrame) -> tuple[DataFrame, np.ndarray, int, float]:
    """All rows (doc_id, text) with similar documents next to each other, and the corpus's term statistics.

    A tree fitted to about SAMPLE_ROWS documents gives every document its place; the places are
    written to a table first, so a task that runs again finds the same ones. The same pass counts
    how many documents have the words of each bucket. Returns the rows, these counts, the number
    of documents and their mean length in words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    n_docs, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()

    def words_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                row, term, _ = terms_of(block)
                texts = np.split(term.astype(np.int32), np.searchsorted(row, np.arange(1, len(block))))
                yield pa.record_batch([pa.array([t.tobytes() for t in texts], pa.binary())], ["terms"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, n_docs))) < SAMPLE_ROWS).select("text")
    tree = TopicTree.of([np.frombuffer(r.terms, np.int32) for r in sample.mapInArrow(words_only, "terms binary").collect()])
    shared = docs.sparkSession.sparkContext.broadcast(tree)
    names = ["place", "doc_id", "text", "term", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, random = np.zeros((1 << BUCKET_BITS) + 1, np.int64), np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            places = [np.zeros(0)]
            # Small blocks stay in the processor's cache.
            for block in blocks(batch.column(1), BLOCK_BYTES // 16):
                row, term, n_words = terms_of(block)
                np.add.at(total, term, 1)
                total[-1] += n_words
                places.append(shared.value.places(row, term, len(block), random))
            none = pa.nulls(len(batch), pa.int64())
            yield pa.record_batch([pa.array(np.concatenate(places)), batch.column(0), batch.column(1), none, none], names)
        found = np.flatnonzero(total)
        none = [pa.nulls(len(found), t) for t in (pa.float64(), pa.int64(), pa.binary())]
        yield pa.record_batch([*none, pa.array(found), pa.array(total[found])], names)

    placed = saved(docs.mapInArrow(run, "place double, doc_id long, text binary, term long, n long"), "places")
    sums = placed.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    total[sums["term"].to_numpy()] = sums["n"].to_numpy()
    parts = min(MOST_PARTS, size // PART_BYTES + 1)
    part = F.least(F.floor(F.col("place") * parts), F.lit(parts - 1)).cast("int")
    rows = placed.where("term is null").select("place", "doc_id", "text", part.alias("part"))
    rows = rows.repartitionById(parts, "part").sortWithinPartitions("place").select("doc_id", "text")
    return rows, total[:-1], n_docs, float(total[-1] / max(1, n_docs))


class Index:
    """A BM25 inverted index over one shard of documents.

    Words are told apart by their hashes, less the few bits that number the shard's documents.
    Postings of words that over a sixteenth of the shard has are kept as whole rows of weights,
    which are faster to add up.
    """

    def __init__(self, column: pa.Array, idf: np.ndarray, mean_length: float):
        self.size, bits = len(column), np.uint64(len(column).bit_length())
        length, keys, counts = np.zeros(self.size, np.int64), [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        for block in blocks(column, BLOCK_BYTES // 4):
            found = words_of(block, fold_case=True)
            length[block.first : block.first + len(block)] = np.bincount(found.row, minlength=len(block))
            key, n = np.unique((found.hashes >> bits << bits) | (found.row + block.first).astype(np.uint64), return_counts=True)
            keys.append(key)
            counts.append(n.astype(np.int32))
        key, count = np.concatenate(keys), np.concatenate(counts)
        del keys, counts
        order = np.argsort(key)
        key, count = key[order], count[order]
        del order
        row = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        key >>= bits
        key <<= bits
        self.posting_first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else np.zeros(1, np.int64)
        n = np.diff(self.posting_first)
        self.posting_row, self.posting_weight = row, np.empty(len(row), np.float32)
        for first in range(0, len(row), POSTINGS_AT_ONCE):
            own = slice(first, first + POSTINGS_AT_ONCE)
            longer = K1 * (1 - B + B * length[row[own]] / max(1.0, mean_length))
            self.posting_weight[own] = idf[bucket(key[own])] * count[own] * (K1 + 1) / (count[own] + longer)
        del key, count
        common = np.flatnonzero(n > max(1, self.size // 16))
        self.whole_row = np.full(len(n), -1)
        self.whole_row[common] = np.arange(len(common))
        self.whole, self.kept = np.zeros((len(common), self.size), np.float32), np.arange(self.size)
        for whole, first, end in zip(self.whole, self.posting_first[common], self.posting_first[common + 1]):
            whole[row[first:end]] = self.posting_weight[first:end]
        term = np.repeat(np.arange(len(n), dtype=np.int32), n)
        # What a seed looks up: its terms that other documents have too.
        shared = np.flatnonzero(np.repeat(n > 1, n))
        order = shared[np.argsort(row[shared], kind="stable")]
        self.terms, self.first = term[order], np.searchsorted(row[order], np.arange(self.size + 1))

    def scores(self, row: int) -> np.ndarray:
        """The BM25 score of every kept document of the shard for all terms of ``row``."""
        own = self.terms[self.first[row] : self.first[row + 1]]
        at = self.whole_row[own]
        common, total = np.zeros(len(self.kept), np.float32), np.zeros(self.size, np.float32)
        for k in at[at >= 0]:
            common += self.whole[k]
        total[self.kept] = common
        rare = own[at < 0]
        # A few terms at a time stay in the processor's cache.
        for some in np.split(rare, range(TERMS_AT_ONCE, len(rare), TERMS_AT_ONCE)):
            first, n = self.posting_first[some], self.posting_first[some + 1] - self.posting_first[some]
            part = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(total, self.posting_row[part], self.posting_weight[part])
        return total

    def keep(self, rows: np.ndarray) -> None:
        """Keep the postings of the marked documents only; the others then score 0, but can still be looked up."""
        kept = rows[self.posting_row]
        self.posting_first = np.append(0, np.cumsum(kept))[self.posting_first]
        self.posting_row, self.posting_weight = self.posting_row[kept], self.posting_weight[kept]
        kept = rows[self.kept]
        self.whole, self.kept = self.whole.compress(kept, 1), self.kept[kept]


class Packer:
    """Fills one window after another and remembers where the open one stands."""

    def __init__(self, part: int, length: int):
        self.sequence, self.length = part << 32, length
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Cut a document over the open window and as many new ones as it needs."""
        start = 0
        while start < len(ids):
            n = min(len(ids) - start, self.length - self.filled)
            self.open.append((doc_id, start, n, ids[start : start + n], len(ids), self.filled))
            start, self.filled = start + n, self.filled + n
            if self.filled == self.length:
                yield from self.close(self.length)

    def close(self, size: int) -> Iterator[tuple]:
        """Emit the first ``size`` tokens of the open window as a sequence; the rest stays open."""
        rest = []
        for doc_id, start, n, ids, total, offset in self.open:
            here = min(n, max(0, size - offset))
            if here:
                yield doc_id, start, here, ids[:here].tobytes(), total, self.sequence, offset
            if here < n:
                rest.append((doc_id, start + here, n - here, ids[here:], total, offset + here - size))
        self.open, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            yield from self.close(1 << (self.filled.bit_length() - 1))


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*pieces)) if pieces else [()] * len(NAMES)
    return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(NAMES, columns)], NAMES)


def packed(docs: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row for each piece of a document.

    A document is the ids of its whole text and then END_ID; a null text counts as empty. Documents
    with similar words are first brought together from the whole corpus; they then form shards of
    bounded size, each with its own inverted index. Term statistics cover the whole corpus. The document at the start of a window is its seed:
    its best unused neighbours by BM25 follow until the window is full, and the document cut
    there starts the next one. No document crosses machines, and an open window is carried on
    from shard to shard, so only the last tokens of a partition form shorter sequences, whose
    lengths are powers of two. Ties go to the earlier row. Pieces have the columns doc_id,
    start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    Repeated rows are packed each; an empty table gives no rows; other columns are ignored.
    """
    rows, frequencies, n_docs, mean_length = by_topic(docs)
    idf = rarity(frequencies, n_docs)
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), idf, mean_length))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in batches:
            for shard in blocks(batch.column(1), SHARD_BYTES):
                yield batch.column(0).slice(shard.first, len(shard)), batch.column(1).slice(shard.first, len(shard))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, idf, mean_length = shared.value
        encoding = Tokenizer(ranks)
        packer = Packer(TaskContext.get().partitionId(), length)
        for doc_ids, texts in shards(batches):
            index, ids = Index(texts, idf, mean_length), doc_ids.to_pylist()
            unused, oldest, seed = np.ones(len(ids), bool), 0, None
            pieces: list[tuple] = []
            row, window = 0, -1
            for left in range(len(ids) - 1, -1, -1):
                unused[row] = False
                pieces += packer.add(ids[row], encoding.ids(texts[row].as_buffer().to_pybytes().decode("utf-8", "replace")))
                if packer.sequence != window:
                    if 5 * left < 4 * len(index.kept):
                        index.keep(unused)
                    window, seed = packer.sequence, index.scores(row)
                while oldest < len(ids) and not unused[oldest]:
                    oldest += 1
                best = int(np.argmax(np.where(unused, seed, -1.0)))
                row = best if packer.filled and seed[best] > 0 else oldest
                if len(pieces) >= 4096:
                    yield piece_batch(pieces)
                    pieces = []
            yield piece_batch(pieces)
        yield piece_batch(list(packer.finish()))

    return rows.mapInArrow(run, SCHEMA)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents, with a CRC-32 in place of their ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default TOKENIZER_DIR names it.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(docs, ranks).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
