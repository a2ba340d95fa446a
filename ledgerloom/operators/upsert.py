"""Upserts keyed on a business key, their replay over many loads, and undo.

Plain Parquet tables have no MERGE, so an upsert is a rewrite: target rows
whose key is not in the batch, plus the batch.  Only the batch keys are
shuffled against the target (a left anti join).  A batch with a repeated or missing key
is refused.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(batch: DataFrame, keys: list[str]) -> DataFrame:
    """The batch; running it fails if a key is NULL or comes twice."""
    missing = reduce(or_, [F.col(c).isNull() for c in keys])
    repeated = F.count("*").over(Window.partitionBy(*keys)) > 1
    fault = F.raise_error(F.lit(f"a batch needs one row per key ({', '.join(keys)})"))
    return batch.withColumn("_fault", F.when(missing | repeated, fault)).filter(F.col("_fault").isNull()).drop("_fault")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows not touched by the batch, plus every batch row.  Writing or reading the
    result fails if a batch key is NULL or comes twice."""
    batch = one_row_per_key(batch, keys)
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def before_images(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The target rows a batch is about to replace."""
    return target.join(batch.select(*keys), keys, "left_semi")


def undo_batch(after: DataFrame, before_rows: DataFrame, batch_keys: DataFrame,
               keys: list[str]) -> DataFrame:
    """Roll a batch back: drop every key it touched, restore the before-images.

    Keys the batch inserted have no before-image and disappear; keys it
    replaced get their prior row back.
    """
    return after.join(batch_keys.select(*keys), keys, "left_anti").unionByName(before_rows)


def latest_per_key(clean: DataFrame, key: str, load_col: str = "load_date") -> DataFrame:
    """One row per key: the row of its latest load (``clean`` has one row per
    key and load).  Equivalent to upserting every load in date order."""
    w = Window.partitionBy(key).orderBy(F.col(load_col).desc())
    return (clean.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))
