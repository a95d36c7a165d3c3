"""A gated recurrent language model over words, trained and applied with numpy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import blocks, read_table, text_bytes, words_of
from brewlake.session import work_dir

MOST_CLASSES, LEAST_COUNT = 256, 5
MOST_STACKED = 16
HIDDEN = 32
KNOWN_WORDS = 1 << 17
STREAMS, STEPS = 256, 32
TEXTS_AT_ONCE = 2048
ROUND_TOKENS = 2_000_000
LEAST_UPDATES = 300
END = np.uint64(0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in place of ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def chosen(states: np.ndarray, weights: np.ndarray, targets: np.ndarray, slopes: bool, shifted: bool = False) -> tuple[np.ndarray, ...]:
    """ln P of each target under a softmax, or under one for each row of a stack.

    With ``slopes``, also returns the gradients of the states and of the weights. Only where
    exponentials leave the range of a float are the numbers ``shifted`` first, which takes longer.
    """
    x = states @ weights
    if shifted:
        x -= x.max(-1, keepdims=True)
    table = x.reshape(-1, x.shape[-1])
    at = np.arange(len(table)), targets.ravel()
    log = table[at]
    with np.errstate(over="ignore"):
        np.exp(table, out=table)
    size = table @ np.ones(table.shape[1], table.dtype)
    if not shifted and not 1e-30 < size.min() <= size.max() < 1e30:
        return chosen(states, weights, targets, slopes, True)
    total = (log - np.log(size)).reshape(targets.shape)
    if not slopes:
        return (total,)
    table[at] -= size
    share = (-1 / size).reshape(*targets.shape, 1)
    return total, share * (x @ weights.swapaxes(-1, -2)), (share * states).swapaxes(-1, -2) @ x


SQUARE_AXES = (1, 0, 0, 1)


def mean_squares(x: np.ndarray, axis: int) -> np.ndarray:
    """The mean of the squares along one of the last two axes, which is kept."""
    return np.expand_dims(np.einsum("...ij,...ij->...i" if axis == x.ndim - 1 else "...ij,...ij->...j", x, x) / x.shape[axis], axis)


@dataclass
class Network:
    """A GRU with a class-factored softmax.

    Words 0 to classes * members - 1 are predicted one by one, in two steps: the class
    (word // members), then the word within it. Number classes * members stands for all rarer
    words and is a class of its own.
    """

    inputs: np.ndarray  # (words, 3 hidden): what each word adds to the update and reset gates and to the new state
    inner: np.ndarray  # (hidden, 3 hidden)
    to_class: np.ndarray  # (hidden + 1, classes + 1); the last row is the bias
    to_word: np.ndarray  # (classes, hidden + 1, members)

    @classmethod
    def start(cls, counts: np.ndarray, members: int, hidden: int, seed: int = 0) -> Network:
        """Random state weights; the biases give each word its share of ``counts``."""
        random, classes = np.random.default_rng(seed), (len(counts) - 1) // members
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        share = (counts + 0.5).astype(np.float64)
        by_class = share[:-1].reshape(classes, members)
        to_class, to_word = 0.1 * draw(hidden + 1, classes + 1), 0.1 * draw(classes, hidden + 1, members)
        to_class[-1] = np.log(np.append(by_class.sum(1), share[-1]) / share.sum())
        to_word[:, -1] = np.log(by_class / by_class.sum(1, keepdims=True))
        return cls(draw(len(counts), 3 * hidden), draw(hidden, 3 * hidden), to_class, to_word)

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after ``words``, and what the way back needs."""
        h = state.shape[1]
        x, u = self.inputs.take(words, 0), state @ self.inner
        # Arrays of their own are faster to work with than columns of a wider one.
        update, reset = (sigmoid(x[:, at : at + h] + u[:, at : at + h]) for at in (0, h))
        inner_new = u[:, 2 * h :].copy()
        new = np.tanh(x[:, 2 * h :] + reset * inner_new)
        return new + update * (state - new), update, reset, new, inner_new

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray, gradient: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """ln P of each target after its state; with ``gradient``, fills it, if all zeros, and returns the states' gradient."""
        classes, _, members = self.to_word.shape
        order = np.argsort((targets // members).astype(np.uint16), kind="stable")
        targets = targets[order]
        of = targets // members
        own = np.ones((len(states), states.shape[1] + 1), states.dtype)
        own[:, :-1] = states.take(order, 0)
        total, back = np.zeros(len(own), states.dtype), None if gradient is None else np.zeros_like(own)

        def add(at: slice, weights: np.ndarray, picked: np.ndarray, slope: np.ndarray | None) -> None:
            logs, *slopes = chosen(own[at], weights, picked[at], gradient is not None)
            total[at] += logs
            if slopes:
                back[at] += slopes[0]
                slope += slopes[1]

        ends = np.searchsorted(of, np.arange(classes + 1))
        word = targets % members
        # A few rows at a time stay in the processor's cache.
        for first in range(0, len(own), 512):
            add(slice(first, first + 512), self.to_class, of, gradient and gradient.to_class)
        n = np.diff(ends)
        for k in np.flatnonzero(n > MOST_STACKED):
            add(slice(ends[k], ends[k + 1]), self.to_word[k], word, gradient and gradient.to_word[k])
        # Most classes have few targets. Those with about as many are worked out together, as a stack.
        most = MOST_STACKED
        while most:
            stacked = np.flatnonzero((n > most // 2) & (n <= most))
            filled = np.arange(most) < n[stacked, None]
            at = np.where(filled, ends[stacked, None] + np.arange(most), 0)
            if len(stacked):
                logs, *slopes = chosen(own[at] * filled[:, :, None], self.to_word[stacked], word[at], gradient is not None)
                total[at[filled]] += logs[filled]
                if slopes:
                    back[at[filled]] += slopes[0][filled]
                    gradient.to_word[stacked] = slopes[1]
            most //= 2
        logs = np.empty_like(total)
        logs[order] = total
        if gradient is None:
            return logs, None
        slopes = np.empty_like(states)
        slopes[order] = back[:, :-1]
        return logs, slopes

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.inner, self.to_class, self.to_word]

    def window_gradient(self, words: np.ndarray, targets: np.ndarray, state: np.ndarray, end: int) -> tuple[float, Network, np.ndarray]:
        """Log-likelihood of a window (steps, streams), its gradient, and the state to carry on.

        The gradient stops at the start of the window; the state does not. Behind an end
        every document starts from a state of zeros.
        """
        gradient = Network(*(np.zeros_like(p) for p in self.parts()))
        states, kept = [], []
        for x in words:
            before = state * (x != end)[:, None]
            state, *rest = self.step(x, before)
            states.append(state)
            kept.append((before, *rest))
        total, back = self.log_likelihood(np.concatenate(states), targets.ravel(), gradient)
        back, later, h = back.reshape(len(words), *state.shape), np.zeros_like(state), state.shape[1]
        errors = np.empty((*words.shape, 3 * h), state.dtype)
        inner = np.empty_like(errors)
        for t in range(len(words) - 1, -1, -1):
            before, update, reset, new, inner_new = kept[t]
            error = back[t] + later
            kept_error = error * update
            a_new = (error - kept_error) * (1 - new * new)
            inner[t, :, :h] = kept_error * (before - new) * (1 - update)
            through = a_new * reset
            inner[t, :, h : 2 * h] = through * inner_new * (1 - reset)
            inner[t, :, 2 * h :] = through
            errors[t, :, 2 * h :] = a_new
            later = (kept_error + inner[t] @ self.inner.T) * (words[t] != end)[:, None]
        errors[:, :, : 2 * h] = inner[:, :, : 2 * h]
        gradient.inner += np.concatenate([k[0] for k in kept]).T @ inner.reshape(-1, 3 * h)
        order, errors = np.argsort(words, axis=None, kind="stable"), errors.reshape(-1, 3 * h)
        seen, first, n = np.unique(words.ravel()[order], return_index=True, return_counts=True)
        once = n == 1
        gradient.inputs[seen[once]] = errors[order[first[once]]]
        if not once.all():
            repeated = n[~once]
            gradient.inputs[seen[~once]] = np.add.reduceat(errors[order[np.repeat(~once, n)]], np.cumsum(repeated) - repeated)
        return float(total.sum()), gradient, state

    def no_squares(self) -> list[np.ndarray]:
        """What ``fit`` starts from: one sum of squared gradients for each word put in and for each output of the other parts."""
        return [np.zeros_like(p.sum(axis, keepdims=True)) for p, axis in zip(self.parts(), SQUARE_AXES)]

    def fit(self, text: np.ndarray, end: int, squares: list[np.ndarray], passes: int = 1, rate: float = 0.1) -> None:
        """Truncated backpropagation through time over a row of documents, cut into parallel streams (Adagrad).

        Every token is a target once in each pass. ``squares`` is carried on from call to call.
        """
        streams = max(1, min(STREAMS, len(text) // (4 * STEPS)))
        width, longer = divmod(len(text), streams)
        starts = np.arange(streams) * width + np.minimum(np.arange(streams), longer)
        windows = [(first, min(first + STEPS, width), streams) for first in range(0, width, STEPS)] + [(width, width + 1, longer)] * (longer > 0)
        before = np.append(end, text[:-1])
        for first, last, n in windows * passes:
            if first == 0:
                state = np.zeros((streams, self.inner.shape[0]), np.float32)
            at = starts[:n] + np.arange(first, last)[:, None]
            seen, words = np.unique(before[at], return_inverse=True)
            known_end = int(np.searchsorted(seen, end)) if end in seen else -1
            part = Network(self.inputs[seen], self.inner, self.to_class, self.to_word)
            _, gradient, state = part.window_gradient(words.reshape(at.shape), text[at], state[:n], known_end)
            for p, g, s, axis, rows in zip(self.parts(), gradient.parts(), squares, SQUARE_AXES, (seen, ..., ..., ...)):
                s[rows] += mean_squares(g, axis)
                g *= rate / (np.sqrt(s[rows]) + 1e-6)
                p[rows] += g

    def scores(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """ln P of every whole text. The longest come first, so that the texts still running are always the first rows."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        total = np.zeros(len(texts))
        for first in range(0, len(order), TEXTS_AT_ONCE):
            group = order[first : first + TEXTS_AT_ONCE]
            size, flat = sizes[group], np.concatenate([texts[i] for i in group])
            begin = np.cumsum(size) - size
            state, word = np.zeros((len(group), self.inner.shape[0]), np.float32), np.full(len(group), end)
            for start in range(0, int(size[0]), STEPS):
                states, targets, rows = [], [], []
                for t in range(start, min(start + STEPS, int(size[0]))):
                    n = int(np.searchsorted(-size, -t))
                    state = self.step(word[:n], state[:n])[0]
                    word = flat[begin[:n] + t]
                    states.append(state)
                    targets.append(word)
                    rows.append(np.arange(n))
                logs = self.log_likelihood(np.concatenate(states), np.concatenate(targets))[0]
                total[group] += np.bincount(np.concatenate(rows), logs, len(group))
        return total


def held_out(folds: int = 7, fold: int = 2):
    """Whether a document is kept from training: a fixed fold by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts: each word's hash, and END once for every text. Tasks add up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def emit() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint64), return_counts=True)
            held.clear()
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for block in blocks(batch.column(1)):
                held += [words_of(block, fold_case=True).hashes, np.full(len(block), END)]
                if sum(map(len, held)) > 2_000_000:
                    yield emit()
        yield emit()

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, limit: int = KNOWN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most ``limit`` words, the most frequent first.

    The least count that keeps within the limit comes from a histogram, so nothing is sorted in one task.
    """
    step = F.floor(16 * F.log2("n"))
    least, total = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r.step):
        total += row["count"]
        if total > limit:
            break
        least = row.step
    rows = counts.where(step >= least).collect() if least is not None else []
    rows.sort(key=lambda r: (-r.n, r.word))
    return np.array([r.word for r in rows], np.int64).view(np.uint64), np.array([r.n for r in rows], np.int64)


@dataclass
class Vocabulary:
    """Common words in order of their hashes, with count and number in the network.

    The network has as many classes as words in a class. Both grow with the words that occur
    LEAST_COUNT times or more, up to MOST_CLASSES; ``rest`` stands for all rarer words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    members: int
    end: int

    @property
    def rest(self) -> int:
        return self.members**2

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> Vocabulary:
        members = min(MOST_CLASSES, max(1, math.isqrt(max(0, int(np.sum(counts >= LEAST_COUNT)) - 1)) + 1))
        rest = members**2
        order = np.argsort(hashes)
        numbers = np.minimum(np.arange(len(hashes)), rest)
        ends = np.flatnonzero(hashes == END)
        return cls(hashes[order], counts[order], numbers[order], members, int(numbers[ends[0]]) if len(ends) else rest)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of every word; words that are not common have count 0."""
        if not len(self.hashes):
            return np.full(len(words), self.rest), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        found = self.hashes[at] == words
        return np.where(found, self.numbers[at], self.rest), np.where(found, self.counts[at], 0)


def tokens(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and the word hashes of each text, END last, block by block."""
    for block in blocks(column):
        words = words_of(block, fold_case=True)
        ends = np.searchsorted(words.row, np.arange(len(block) + 1))
        yield block.first, [np.append(words.hashes[a:b], END) for a, b in zip(ends[:-1], ends[1:])]


PIECES = "part long, first long, weights binary, changes binary, squares binary"


def piece(part: int, first: int, weights: np.ndarray, changes: np.ndarray, squares: np.ndarray) -> pa.RecordBatch:
    """Some rows of one part of a network: their weights, their changes in half precision and their squares."""
    values = (x.astype(t).tobytes() for x, t in ((weights, np.float32), (changes, np.float16), (squares, np.float32)))
    return pa.record_batch([pa.array([part]), pa.array([first]), *(pa.array([x], pa.binary()) for x in values)], [field.split()[0] for field in PIECES.split(", ")])


def rows_of(weights: bytes, changes: bytes, squares: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``piece`` was made of."""
    weights = np.frombuffer(weights, np.float32)
    return weights, np.frombuffer(changes, np.float16).astype(np.float32).reshape(len(weights), -1), np.frombuffer(squares, np.float32).reshape(len(weights), -1)


def averaged(pieces: DataFrame) -> DataFrame:
    """The weighted average of equal pieces, row by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for part, first, *values in zip(*(c.to_pylist() for c in batch.columns)):
                weights, *means = rows_of(*values)
                sums = [weights, *(x * weights[:, None] for x in means)]
                total[part, first] = [a + b for a, b in zip(total[part, first], sums)] if (part, first) in total else sums
        for (part, first), (weights, *sums) in total.items():
            yield piece(part, first, weights, *(x / np.maximum(weights, 1)[:, None] for x in sums))

    return pieces.repartition("part", "first").mapInArrow(run, PIECES)


def trained(texts: DataFrame, vocabulary: Vocabulary, n: int) -> Network:
    """Fit the network on all ``n`` tokens of the training documents, in rounds.

    The documents are dealt evenly over the rounds and, within a round, over the cores. Each
    task fits a copy of the network on its own documents. Between rounds the copies are
    averaged, every word and class by the tokens that each task had of it. The number of
    rounds follows the tokens, so copies never drift apart for longer than ROUND_TOKENS.
    Few documents are gone through several times.
    """
    counts = np.zeros(vocabulary.rest + 1)
    np.add.at(counts, vocabulary.numbers, vocabulary.counts)
    counts[-1] = n - counts[:-1].sum()
    network = Network.start(counts, vocabulary.members, HIDDEN)
    if not n:
        return network
    context, end = texts.sparkSession.sparkContext, vocabulary.end
    tasks = max(1, min(context.defaultParallelism, n // (LEAST_UPDATES * STREAMS)))
    rounds = -(-n // (tasks * ROUND_TOKENS))
    passes = max(1, round(LEAST_UPDATES * min(STREAMS * STEPS, n / tasks / 4) / (n / tasks)))
    words = context.broadcast(vocabulary)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in tokens(batch.column(1)):
                yield pa.record_batch([pa.array([words.value.look_up(r)[0].astype(np.int32).tobytes() for r in rows], pa.binary())], ["numbers"])

    path = work_dir(texts.sparkSession, "numbers")
    dealt = texts.mapInArrow(numbered, "numbers binary").repartition(rounds * tasks)
    dealt.withColumn("round", F.spark_partition_id() % rounds).write.partitionBy("round").parquet(path)
    squares = network.no_squares()
    for k in range(rounds):
        shared = context.broadcast((network, squares))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            text = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(x.as_buffer(), np.int32) for batch in batches for x in batch.column(0))])
            if not len(text):
                return
            network, squares = deepcopy(shared.value)
            network.fit(text, end, squares, passes)
            classes, _, members = network.to_word.shape
            of_word = np.bincount(np.append(end, text[:-1]), minlength=len(network.inputs))
            of_class = np.bincount(text // members, minlength=classes + 1)[:-1]
            for part, (p, old, s, weights) in enumerate(zip(network.parts(), shared.value[0].parts(), squares, (of_word, [len(text)], [len(text)], of_class))):
                weights = np.array(weights)
                changes, s = (p - old).reshape(len(weights), -1), s.reshape(len(weights), -1)
                step = max(1, (1 << 18) // changes.shape[1])
                for first in range(0, len(weights), step):
                    yield piece(part, first, *(x[first : first + step] for x in (weights, changes, s)))

        numbers = texts.sparkSession.read.schema("numbers binary").parquet(f"{path}/round={k}").coalesce(tasks)
        for row in averaged(numbers.mapInArrow(run, PIECES)).collect():
            weights, changes, found = rows_of(row.weights, row.changes, row.squares)
            p, s = (x[row.part].reshape(-1, y.shape[1]) for x, y in ((network.parts(), changes), (squares, found)))
            seen = np.flatnonzero(weights)
            p[row.first + seen] += changes[seen]
            s[row.first + seen] = found[seen]
        shared.destroy()
    return network


def document_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a word-count model and under the network.

    Words are lower-cased (A-Z), and every text ends with one end token. All training documents
    are counted. ``base_score`` adds up log10((c + 1) / (N + V + 1)) for counts c, N tokens and V
    different ones. ``score`` is the network's: the class and word of the most frequent words
    follow from all words before, and the rest class is shared out by the same smoothed counts.
    Common words are known to every task; the others meet their counts in a join. Returns
    doc_id, n_tokens, n_known, train_tokens, base_score and score, one row for each row of
    ``docs``, also where a doc_id is null or repeated. Null texts count as empty; with no
    training documents every token is unknown.
    """
    texts = lambda df: df.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    counts = saved(word_counts(texts(training)), "word_counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    hashes, common = common_words(counts)
    vocabulary = Vocabulary.of(hashes, common)
    network = trained(texts(training), vocabulary, n)
    own = common[: vocabulary.rest]
    all_base, all_rest = n + v + 1, n - int(own.sum()) + v - len(own) + 1
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network))
    names = ["row", "doc_id", "word", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value

        def scored(first: int, ids: list, rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(r) for r in rows])
            row, words = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows)
            numbers, c = vocabulary.look_up(words)
            known = c > 0
            logs = np.log10(c + 1.0)
            add = lambda values, where: np.bincount(row[where], values[where], len(rows))
            score = network.scores(np.split(numbers, np.cumsum(sizes)[:-1]), vocabulary.end) / np.log(10)
            rest = numbers == vocabulary.rest
            score += add(logs - np.log10(all_rest), rest)
            base = add(logs, known) - sizes * np.log10(all_base)
            at = np.arange(first, first + len(rows))
            yield pa.record_batch([pa.array(at), pa.array(ids, pa.int64()), pa.nulls(len(ids), pa.int64()), pa.array(sizes), pa.array(add(known.astype(float), known).astype(np.int64)), pa.array(base), pa.array(score)], names)
            rare = ~known
            m = int(rare.sum())
            yield pa.record_batch([pa.array(at[row[rare]]), pa.nulls(m, pa.int64()), pa.array(words[rare].view(np.int64)), *(pa.nulls(m, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)

        ids: list = []
        rows: list[np.ndarray] = []
        held, number = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, found in tokens(batch.column(1)):
                ids += batch.column(0).slice(first, len(found)).to_pylist()
                rows += found
                held += sum(map(len, found))
                if held > 1_500_000:
                    yield from scored(number, ids, rows)
                    number += len(rows)
                    ids, rows, held = [], [], 0
        if rows:
            yield from scored(number, ids, rows)

    found = saved(texts(docs).mapInArrow(run, "row long, doc_id long, word long, n_tokens long, n_known long, base_score double, score double"), "scores")
    rare = found.where("word is not null").select("row", "word").join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    return found.where("word is null").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return document_scores(docs, docs.where(~held_out())).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
