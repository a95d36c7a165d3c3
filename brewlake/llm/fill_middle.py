"""Fill-in-the-middle training texts: cut a document in three and move the middle to the end.

The cuts are drawn as ranks among a text's units (a word with the spaces before it, or the spaces at
the end). An indexable skip list leads from a rank to its place in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text import IS_SPACE, blocks, read_table, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Per cent of the texts that are cut, and of those, with the suffix before the prefix.
CUT_SHARE, SUFFIX_FIRST_SHARE = 50, 80
# Links of a lane that one link of the lane above spans.
SPAN = 8


class SkipList:
    """The units of a text in order, with express lanes above them.

    Every link holds what it passes over: its width in units, in code points and in bytes. A list
    that is built once needs no drawn heights, so each lane links every SPAN-th node of the lane below.
    """

    def __init__(self, text: np.ndarray):
        ends = ~IS_SPACE[text]
        ends[:-1] &= IS_SPACE[text[1:]]
        ends[-1:] = True
        starts = np.concatenate([[0], np.flatnonzero(ends) + 1]).astype(np.int64)
        self.units = len(starts) - 1
        if not self.units:
            self.lanes = []
            return
        code_points = np.add.reduceat((text & 0xC0) != 0x80, starts[:-1], dtype=np.int64)
        self.lanes = [np.stack([np.ones(self.units, np.int64), code_points, np.diff(starts)], 1)]
        while len(self.lanes[-1]) > SPAN:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), SPAN)))

    def place(self, rank: int) -> tuple[int, int]:
        """Code points and bytes before the unit of a rank, from the top lane down by the widths passed."""
        units = code_points = size = link = 0
        for lane in reversed(self.lanes):
            link *= SPAN
            while link < len(lane) and units + (width := lane[link].tolist())[0] <= rank:
                units, code_points, size = units + width[0], code_points + width[1], size + width[2]
                link += 1
        return code_points, size


def rearranged(text: np.ndarray, draws: str, cut_share: int, suffix_first_share: int) -> tuple[bytes, int, str, int | None, int | None]:
    """New text, units, form, and code points of prefix and middle, by the first four numbers in a hex digest."""
    first, second, cut, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    units, whole = SkipList(text), text.tobytes()
    marked = any(mark.encode() in whole for mark in (PREFIX, SUFFIX, MIDDLE))
    if not whole or marked or cut % 100 >= cut_share:
        return whole, units.units, "plain", None, None
    (a_chars, a), (b_chars, b) = (units.place(rank) for rank in sorted((first % (units.units + 1), second % (units.units + 1))))
    prefix, suffix, middle = PREFIX.encode() + whole[:a], SUFFIX.encode() + whole[b:], MIDDLE.encode() + whole[a:b]
    if order % 100 < suffix_first_share:
        return suffix + prefix + middle, units.units, "spm", a_chars, b_chars - a_chars
    return prefix + suffix + middle, units.units, "psm", a_chars, b_chars - a_chars


def with_middle_last(docs: DataFrame, seed: int = 42, cut_share: int = CUT_SHARE, suffix_first_share: int = SUFFIX_FIRST_SHARE) -> DataFrame:
    """(doc_id, text, form, n, prefix_chars, middle_chars) of every row, the text rearranged.

    ``form`` is psm or spm by the order of prefix, suffix and middle, or plain where the text is left
    as it is: texts that are empty or hold a mark, and those not drawn. ``n`` counts units. Draws
    depend on the seed and doc_id alone, so repeated rows come out alike; rows without a doc_id share
    one draw. A null text counts as empty, an empty table gives an empty one, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"]
        types = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            draws = batch.column(2).to_pylist()
            for block in blocks(batch.column(1)):
                cuts = zip(block.offsets[:-1], block.offsets[1:])
                rows = [rearranged(block.data[a:b], draws[block.first + i], cut_share, suffix_first_share) for i, (a, b) in enumerate(cuts)]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.record_batch([batch.column(0).slice(block.first, len(block)), *columns], names)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"), F.sha2(key.cast("binary"), 256))
    done = rows.mapInArrow(run, "doc_id long, text binary, n long, form string, prefix_chars long, middle_chars long")
    return done.withColumn("text", F.col("text").cast("string"))


def restored(text: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix, suffix = F.when(form == "psm", part[1]).otherwise(part[2]), F.when(form == "psm", part[2]).otherwise(part[1])
    return F.when(form == "plain", text).otherwise(F.concat(prefix, part[3], suffix))


def middle_last_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, form and cuts of every document, with digests of the rearranged and of the restored text."""
    rows = with_middle_last(read_table(spark, data_dir, "documents"))
    text, form = F.col("text"), F.col("form")
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(text.cast("binary"), 256).alias("output_sha256"), F.sha2(restored(text, form).cast("binary"), 256).alias("restored_sha256"),
    )
