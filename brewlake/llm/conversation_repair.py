"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A conversation is valid if its roles are nothing, or perhaps a system message and then user and
assistant in turn, ending with the assistant. Rows can be kept (free), given the role that fits
(2), deleted (3) or put in with an empty text (2). Blank and repeated rows must go; keeping a
truncated one costs 1 more.

Conversations have few patterns of roles and faults. These patterns are compressed by Re-Pair, which
replaces the commonest pair of neighbours by a new symbol, again and again. Every symbol has
one min-plus matrix: the cheapest edits from each state of the role grammar to each other, so a
pattern is settled once, from few matrices, for all conversations that share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.tables import saved

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Turns of a conversation that are handled together; longer conversations are split.
TURNS = 4096
# A pair of symbols gets a rule if it occurs this often.
LEAST_USES = 8

# Patterns whose matrices a task remembers, in bytes.
KNOWN_BYTES = 1 << 22

# States of the role grammar: nothing yet, after the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INITIALS = "sua"
# A row's symbol: 0 if it must go, else 1 + 2 * (place in INITIALS, or 3) + (1 if truncated).
SYMBOLS = 9


class Rope:
    """A string of edits, joined from two parts without copying them."""

    __slots__ = ("left", "right", "known")

    def __init__(self, left: Rope | None = None, right: Rope | None = None, text: str | None = None):
        self.left, self.right, self.known = left, right, text

    def text(self) -> str:
        if self.known is None:
            parts, stack = [], [self]
            while stack:
                rope = stack.pop()
                if rope.known is None:
                    stack += [rope.right, rope.left]
                else:
                    parts.append(rope.known)
            self.known = "".join(parts)
        return self.known


# (from, to) -> cost and edits of the cheapest way.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def cheaper(found: Matrix, way: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper of two ways; of equal ones, the first in ASCII order.

    Ways of equal cost over the same rows never start with one another, as they differ in more than
    insertions at the end. So the order stays the same whatever comes before and after.
    """
    known = found.get(way)
    if known is None or cost < known[0] or (cost == known[0] and edits.text() < known[1].text()):
        found[way] = (cost, edits)


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``."""
    found: Matrix = {}
    for (i, k), (cost, edits) in a.items():
        for j in STATES:
            if (k, j) in b:
                more, rest = b[k, j]
                cheaper(found, (i, j), cost + more, Rope(edits, rest))
    return found


def insertions() -> Matrix:
    """The cheapest insertions, none included, between each two states."""
    found: Matrix = {(i, i): (0, Rope(text="")) for i in STATES}
    for role in "ua":
        for i, j in NEXT[role].items():
            cheaper(found, (i, j), INSERT_COST, Rope(text=INSERT))
    return product(found, found)


INSERTIONS = insertions()


def row_matrix(symbol: int) -> Matrix:
    """The ways through one row, with insertions before it."""
    found: Matrix = {(i, i): (DELETE_COST, Rope(text=DELETE)) for i in STATES}
    if symbol:
        role, truncated = divmod(symbol - 1, 2)
        for i, j in (NEXT[INITIALS[role]] if role < 3 else {}).items():
            cheaper(found, (i, j), truncated * TRUNCATED_COST, Rope(text=KEEP))
        for i, j in [*NEXT["u"].items(), *NEXT["a"].items()]:
            cheaper(found, (i, j), REROLE_COST + truncated * TRUNCATED_COST, Rope(text=REROLE))
    return product(INSERTIONS, found)


ROWS = [row_matrix(symbol) for symbol in range(SYMBOLS)]


def grammar(patterns: list[bytes]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules, of which number i makes symbol SYMBOLS + i, and the patterns written with them."""
    end = -1
    text = np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.int64), end) for p in patterns])
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = SYMBOLS + len(rules)
        pairs = np.where((text[:-1] == end) | (text[1:] == end), end, text[:-1] * size + text[1:])
        kinds, uses = np.unique(pairs[pairs != end], return_counts=True)
        if not len(kinds) or uses.max() < LEAST_USES:
            break
        chosen = int(kinds[uses.argmax()])
        at = np.flatnonzero(pairs == chosen)
        # In a run of one symbol every second pair counts, from the run's start.
        starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        at = at[(np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))) % 2 == 0]
        rules.append(divmod(chosen, size))
        text[at] = size
        text = np.delete(text, at + 1)
    return rules, [part[part != end] for part in np.split(text, np.flatnonzero(text == end) + 1)[:-1]]


def settled(patterns: list[bytes]) -> dict[bytes, Matrix]:
    """The matrix of each pattern, from those of the rules, each made once from the two below it."""
    rules, written = grammar(patterns)
    known = list(ROWS)
    for a, b in rules:
        known.append(product(known[a], known[b]))
    found = {}
    for pattern, symbols in zip(patterns, written):
        matrix = known[symbols[0]]
        for symbol in symbols[1:]:
            matrix = product(matrix, known[symbol])
        found[pattern] = matrix
    return found


def described(rows: DataFrame) -> DataFrame:
    """Each row with the part of its conversation, a hash of role and text for order and equality, and its faults."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.floor(F.col("turn") / TURNS).cast("long").alias("part"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("same"), role.alias("role"), text.alias("text"), (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"),
    )


PART_SCHEMA = (
    "conv_id long, part long, blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long, "
    "first_role int, last_role int, ways array<int>, costs array<int>, edits array<string>"
)


def integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values, 0 where null, and which are null."""
    return column.fill_null(0).to_numpy(zero_copy_only=False), column.is_null().to_numpy(zero_copy_only=False)


def changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before; nulls are equal."""
    values, null = integers(column)
    return (values[1:] != values[:-1]) | (null[1:] != null[:-1])


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (conv_id, part, turn, same, initial, blank, truncated, later) to one row of PART_SCHEMA for each part."""
    known: dict[bytes, Matrix] = {}
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True

    def summed(table: pa.RecordBatch) -> pa.RecordBatch:
        new = np.append(True, changes(table.column(0)) | changes(table.column(1)))
        starts = np.flatnonzero(new)
        turn, no_turn = integers(table.column(2))
        other_turn = np.append(True, changes(table.column(2))) | new
        again = ~np.append(True, changes(table.column(3))) & ~other_turn
        initial, blank, truncated, later = (table.column(i).to_numpy(zero_copy_only=False) for i in range(4, 8))
        duplicate = (later | again) & ~blank
        truncated = truncated & ~blank & ~duplicate
        symbols = np.where(blank | duplicate, 0, 1 + 2 * initial + truncated).astype(np.uint8)
        illegal = np.append(False, ~legal[initial[:-1], initial[1:]]) & ~new
        total = lambda marks: np.add.reduceat(marks.astype(np.int64), starts)
        ends = np.append(starts[1:], len(new))
        patterns = [symbols[a:b].tobytes() for a, b in zip(starts, ends)]
        unknown = sorted(set(patterns) - known.keys())
        if unknown:
            known.update(settled(unknown))
        found = [known[p] for p in patterns]
        turns = [pa.array(turn[at], mask=no_turn[at]) for at in (starts, ends - 1)]
        columns = [
            table.column(0).take(pa.array(starts)), table.column(1).take(pa.array(starts)),
            *(pa.array(total(marks)) for marks in (blank, duplicate, truncated, illegal, other_turn & ~no_turn)), *turns,
            pa.array(initial[starts].astype(np.int32)), pa.array(initial[ends - 1].astype(np.int32)),
            pa.array([[i * 4 + j for i, j in m] for m in found], pa.list_(pa.int32())),
            pa.array([[cost for cost, _ in m.values()] for m in found], pa.list_(pa.int32())),
            pa.array([[edits.text() for _, edits in m.values()] for m in found], pa.list_(pa.string())),
        ]
        if sum(map(len, known)) > KNOWN_BYTES:
            known.clear()
        return pa.record_batch(columns, [c.split()[0] for c in PART_SCHEMA.split(", ")])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        # The last part of a batch may go on in the next one.
        if batch.num_rows:
            new = np.flatnonzero(changes(batch.column(0)) | changes(batch.column(1)))
            last = int(new[-1]) + 1 if len(new) else 0
            same = not held or not (changes(pa.concat_arrays([held[-1].column(0)[-1:], batch.column(0)[:1]])) | changes(pa.concat_arrays([held[-1].column(1)[-1:], batch.column(1)[:1]])))[0]
            if last or not same:
                yield summed(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0])
                held = []
            held.append(batch.slice(last))
    if held:
        yield summed(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


PLAN_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "parts array<struct<part: long, start: int, length: int, state: int>>"
)


def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of PART_SCHEMA, sorted by conversation and part, to one row of PLAN_SCHEMA for each conversation."""

    def plan(parts: list[dict]) -> dict:
        # State -> cost, edits, and where each part begins: offset and state.
        ways = {START: (0, "", [])}
        for part in parts:
            after: dict[int, tuple] = {}
            for way, cost, edits in zip(part["ways"], part["costs"], part["edits"]):
                i, j = divmod(way, 4)
                if i in ways:
                    new = (ways[i][0] + cost, ways[i][1] + edits, [*ways[i][2], (len(ways[i][1]), i)])
                    after[j] = min(after.get(j, new), new)
            ways = after
        ends = [(ways[i][0] + cost, ways[i][1] + edits.text(), ways[i][2]) for (i, j), (cost, edits) in INSERTIONS.items() if i in ways and j in (START, ASSISTANT)]
        cost, audit, begins = min(ends)
        stops = [*(start for start, _ in begins[1:]), len(audit)]
        turns = [p[c] for p in parts for c in ("first_turn", "last_turn") if p[c] is not None]
        borders = zip(parts, parts[1:])
        return {
            "conv_id": parts[0]["conv_id"],
            "gaps": max(turns) - min(turns) + 1 - sum(p["turns"] for p in parts) if turns else 0,
            **{c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated")},
            "illegal": sum(p["illegal"] for p in parts) + sum((a["last_role"], b["first_role"]) not in ((0, 1), (1, 2), (2, 1)) for a, b in borders),
            "cost": cost, "audit": audit,
            "parts": [{"part": p["part"], "start": start, "length": stop - start, "state": state} for p, (start, state), stop in zip(parts, begins, stops)],
        }

    struct = pa.struct([("part", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("state", pa.int32())])
    schema = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("parts", pa.list_(struct))])
    held: list[dict] = []
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if held and held[0]["conv_id"] != part["conv_id"]:
                done.append(plan(held))
                held = []
            held.append(part)
        yield pa.RecordBatch.from_pylist(done, schema)
    if held:
        yield pa.RecordBatch.from_pylist([plan(held)], schema)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it, as PLAN_SCHEMA.

    Rows are taken by turn, nulls first, and within one turn in the order of a hash of role and text.
    ``gaps`` counts missing turns, ``illegal`` neighbours whose roles don't follow one another. A row
    has one fault at most: blank, else duplicate (role and text seen earlier), else truncated (no
    full stop, ! or ? at its end). ``audit`` holds the initials of the edits; of equally cheap ones
    the first in ASCII order. Null roles and texts count as empty, rows without a conv_id are one
    conversation, an empty table gives an empty one, and other columns are not read.

    Only hashes and marks are sorted here, no texts. A conversation is split by TURNS turns.
    """
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))), F.lit(0))
    rows = described(conversations).select("conv_id", "part", "turn", "same", F.when(initial == 0, 3).otherwise(initial - 1).cast("int").alias("initial"), "blank", "truncated")
    rows = saved(rows, "conversation_rows")
    # The earliest turn of every text that a conversation has twice; a turn that is null comes first.
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    twice = rows.groupBy(F.col("conv_id").alias("c"), F.col("same").alias("s")).agg(F.min(turn).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(twice, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("same") == F.col("s")), "left")
    marked = marked.select(*rows.columns, F.coalesce(turn > F.col("first"), F.lit(False)).alias("later"))
    parts = marked.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "same").mapInArrow(summaries, PART_SCHEMA)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(plans, PLAN_SCHEMA)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int, str, str] | tuple[dict, None, None, None]]:
    """Go through sorted rows, each plan before the texts it is for; yields (plan, place in the audit, role, text) of
    every row of the repaired conversation, and (plan, None, None, None) at the end of each plan."""
    plan: dict = {}
    at = state = 0

    def inserted():
        nonlocal at, state
        while plan["audit"][at : at + 1] == INSERT:
            state = ASSISTANT if state == USER else USER
            at += 1
            yield plan, plan["start"] + at - 1, "assistant" if state == ASSISTANT else "user", ""

    for batch in batches:
        names = batch.schema.names
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            row = dict(zip(names, values))
            if row["audit"] is not None:
                if plan:
                    yield from inserted()
                    yield plan, None, None, None
                plan, at, state = row, 0, row["state"]
                continue
            yield from inserted()
            edit = plan["audit"][at]
            at += 1
            if edit != DELETE:
                role = row["role"]
                if edit == REROLE:
                    role = "assistant" if state == USER else "user"
                state = NEXT[role[0]][state]
                yield plan, plan["start"] + at - 1, role, row["text"]
    if plan:
        yield from inserted()
        yield plan, None, None, None


def with_texts(conversations: DataFrame, plan_rows: DataFrame, *keys: str) -> DataFrame:
    """The texts brought together by ``keys``, in order, behind the plans for them."""
    texts = described(conversations).select("conv_id", "part", "turn", "same", "role", "text")
    both = plan_rows.unionByName(texts, allowMissingColumns=True)
    return both.repartition(*keys).sortWithinPartitions(*keys, F.col("audit").isNull(), *(["part"] if "part" not in keys else []), "turn", "same")


def repaired(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, edit, role, text), valid when read in the order of ``place``.

    See ``repair_plans`` for what is repaired and how odd rows count.
    """
    plan = repair_plans(conversations).select("conv_id", "audit", F.inline("parts"))
    plan = plan.select("conv_id", "part", "start", "state", F.substring("audit", F.col("start") + 1, F.col("length")).alias("audit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        names = ["conv_id", "place", "edit", "role", "text"]
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *((c, pa.string()) for c in names[2:])])
        for plan, place, role, text in edited(batches):
            if place is not None:
                rows.append((plan["conv_id"], place, plan["audit"][place - plan["start"]], role, text))
            if len(rows) >= 1000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    return with_texts(conversations, plan, "conv_id", "part").mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The plan of every conversation in ``ids`` and the SHA-256 of its repaired rows, ``role:text`` joined by newlines.

    A conversation without rows has zeros, no edits and the digest of the empty text. A digest needs
    all rows in order, so a conversation's texts stream through one task, which holds a batch at a time.
    """
    plan = repair_plans(conversations).select("conv_id", *REPORT, F.lit(0).alias("start"), F.lit(START).alias("state"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, first, rows = hashlib.sha256(), True, []
        schema = pa.schema([*((c, pa.int64()) for c in ["conv_id", *REPORT[:-1]]), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for plan, place, role, text in edited(batches):
            if place is not None:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
                continue
            rows.append({**{c: plan[c] for c in ["conv_id", *REPORT]}, "repaired_sha256": digest.hexdigest()})
            digest, first = hashlib.sha256(), True
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    counts = ", ".join(f"{c} long" for c in ["conv_id", *REPORT[:-1]])
    found = with_texts(conversations, plan, "conv_id").mapInArrow(run, f"{counts}, audit string, repaired_sha256 string")
    wanted = ids.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    none = F.lit(hashlib.sha256().hexdigest())
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in REPORT[:-1]),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", none).alias("repaired_sha256"),
    )
