"""Near-duplicate documents by SimHash, found through a grid over segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import components, saved
from brewlake.llm.text import read_table, text_bytes

SHINGLE_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half the shingle hashes.

    Shingles are ``shingle_words`` consecutive lower-cased words, repeats included; a shorter
    text is one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs (a, b, bits) of the distinct fingerprints ``fp`` that differ in 1 to ``max_bits`` bits.

    A fingerprint is cut into 32 segments of two bits, and each segment is replaced by its
    number of ones. The Manhattan distance of two such points never exceeds the number of
    differing bits. The 32 axes form groups; when the whole distance is at most ``max_bits``,
    some group of axes has at most its share of it. Each group is a grid: a point looks up its
    own cell and the cells one step up on any axis, which finds every pair at most one step
    apart from one of its two sides. Pairs found are verified on the bits themselves.
    """
    groups = 2 if max_bits <= 3 else 2 ** int(np.ceil(np.log2((max_bits + 1) / 2)))
    if groups > 8:
        raise ValueError("max_bits must be at most 15")
    width = 64 // groups
    low, next_bit = F.lit(0x5555555555555555), F.shiftrightunsigned("fp", 1)
    one = F.col("fp").bitwiseXOR(next_bit).bitwiseAND(low)
    two = F.shiftleft(F.col("fp").bitwiseAND(next_bit).bitwiseAND(low), 1)
    counts = one.bitwiseOR(two)
    # The two-bit counts (0 to 2) of a group side by side are the number of its cell.
    cells = F.array(*[
        F.struct(F.lit(g).alias("grid"), F.shiftrightunsigned("counts", g * width).bitwiseAND(F.lit((1 << width) - 1)).alias("cell"))
        for g in range(groups)
    ])
    points = prints.select("fp", counts.alias("counts")).select("fp", F.explode(cells).alias("c")).select("fp", "c.*")
    steps = ", ".join(f"if((cell & {2 << i}L) = 0, cell + {1 << i}L, null)" for i in range(0, width, 2))
    above = points.select(F.col("fp").alias("other"), "grid", F.explode(F.expr(f"array(cell, {steps})")).alias("cell")).where("cell is not null")
    bits = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    return (
        points.join(above, ["grid", "cell"])
        .where((bits <= max_bits) & (F.col("fp") != F.col("other")))
        .select(F.least("fp", "other").alias("a"), F.greatest("fp", "other").alias("b"), bits.alias("bits"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest doc_id reachable over links. Equal fingerprints are one
    point of the grid, so thousands of copies cost one lookup. Null, empty and wordless texts
    have fingerprint zero and are linked like any other; a row without a doc_id gets the component
    of equal fingerprints, but links no others; an empty table gives no rows; further columns of
    ``docs`` are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")), "distinct")
    pairs = close_pairs(distinct, max_bits)
    first = distinct.select(F.col("fp"), F.col("first_id"))
    links = pairs.join(first.toDF("a", "id_a"), "a").join(first.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    joined = components(links).toDF("first_id", "component")
    classes = distinct.join(joined, "first_id", "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate component, all columns unchanged.

    Rows that repeat a kept doc_id stay with it. Rows without a doc_id cannot be told apart and all stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")
