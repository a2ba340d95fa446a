"""Reproducible shuffle of a corpus into equally filled shards.

Rows get global numbers in key order.  A keyed Feistel network, walked in
cycles until it lands below the row count, permutes those numbers, so a row's
shard and slot follow from its number, the row count and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import arrow_column
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """A bijection of 0..total-1, applied to ``numbers``.

    The network works on the smallest even number of bits that holds ``total``
    (at most four times as many values), and values that land outside the range
    go through it again."""
    half = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = [(seed * 1_000_003 + r * 7_919 + 1) % (1 << 63) for r in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(outside):
            x = out[outside]
            left, right = x >> shift, x & mask
            for key in keys:
                left, right = right, left ^ (_mix(right, key) & mask)
            out[outside] = (left << shift) | right
            outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def shard_and_slot(number: int, total: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """Where the row with this global number lies."""
    position = int(permute(np.array([number]), total, seed)[0])
    return position % shards, position // shards


def number_rows(rows: DataFrame, keys: list[str], folder: str) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``row_number`` from 0 in the order of ``keys``, and
    the row count.

    Each range partition numbers its own rows; only one count per partition is
    gathered to place the partitions one after another.  The sorted rows are
    written below ``folder`` first, so that a rerun task cannot shift a boundary."""
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
         .withColumn("part_no", F.spark_partition_id())
         .withColumn("part_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
         .write.parquet(folder))
    placed = rows.sparkSession.read.parquet(folder)
    sizes = placed.groupBy("part_no").agg(F.count("*").alias("n"))
    before = Window.orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = (placed.join(F.broadcast(starts), "part_no")
                .withColumn("row_number", F.col("start") + F.col("part_pos"))
                .drop("part_no", "part_pos", "start"))
    return numbered, placed.count()


def shard_rows(rows: DataFrame, keys: list[str], folder: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and gapless ``slot`` columns.

    Shard sizes differ by one row at most.  Rows whose keys are null or repeated
    are numbered like any others; an empty table gives an empty result.  ``rows``
    should be narrow: join the texts by key when writing the shards."""
    numbered, total = number_rows(rows, keys, folder)

    def position(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), total, seed))

    at = numbered.withColumn("position", arrow_column(position, "long", F.col("row_number")))
    return (at.withColumn("shard", (F.col("position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("position") / shards).cast("long"))
            .drop("position"))


def run_shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shuffled shards, with the size and checksum of
    its text.  ``grown_shard`` is null: a new shard count moves rows everywhere."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    narrow = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_rows(narrow, ["doc_id", "text_crc32", "size"], run_folder(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "row_number")
