"""Bronze history in which single orders are found without reading most of it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..schema import BRONZE_COLUMNS
from ..session import WRITE_SETTINGS, settings
from .lake import BRONZE_PARTITION, BRONZE_STORED_SCHEMA

LOOKUP_COLUMN = "order_id"
ROW_GROUP_BYTES = 32 << 20
# Rows of a page, the least that a lookup reads.
PAGE_ROWS = 2000
# Ids of one list that the file reader looks up one by one; of a longer list it only uses the range.
LIST_LENGTH = 10


def write_searchable(orders: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write bronze rows by event date, every file sorted by order id and with Bloom filters for it.

    A lookup then passes over each row group whose filter or range excludes the id, and within the
    others over the pages that can't hold it. New rows can be appended at any time.
    """
    dated = orders.select(*BRONZE_COLUMNS).withColumn(BRONZE_PARTITION, utc_date("event_ts"))
    with settings(orders.sparkSession, WRITE_SETTINGS):
        (
            dated.hint("rebalance", BRONZE_PARTITION)
            .sortWithinPartitions(BRONZE_PARTITION, LOOKUP_COLUMN)
            .write.mode("append")
            .option(f"parquet.bloom.filter.enabled#{LOOKUP_COLUMN}", "true")
            .option("parquet.block.size", row_group_bytes)
            .option("parquet.page.row.count.limit", PAGE_ROWS)
            .partitionBy(BRONZE_PARTITION)
            .parquet(path)
        )


def find_orders(spark: SparkSession, path: str, ids: Iterable[str | None]) -> DataFrame:
    """Every bronze row with one of the given order ids, unchanged and as often as it is there.

    Ids match exactly. A null, a repeated id and one that occurs nowhere add no row.
    """
    wanted = sorted({i for i in ids if i is not None})
    lists = [F.col(LOOKUP_COLUMN).isin(wanted[i : i + LIST_LENGTH]) for i in range(0, len(wanted), LIST_LENGTH)]
    while len(lists) > 1:
        # Joined in pairs, so that many lists make no deep expression.
        lists = [reduce(or_, lists[i : i + 2]) for i in range(0, len(lists), 2)]
    rows = spark.read.schema(BRONZE_STORED_SCHEMA).parquet(path)
    return rows.where(lists[0] if lists else F.lit(False)).select(*BRONZE_COLUMNS)
