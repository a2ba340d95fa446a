"""Hard negatives for training embedding models, from exact inner products.

The components of a vector are whole numbers.  For every eight dimensions of an anchor, the
sums of all 256 subsets are worked out once.  A candidate keeps its components as bit planes:
one byte says which of eight dimensions have a certain bit set, and so points to the sum that
this bit adds.  Shifting and adding these sums gives the full inner product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import arrow_column
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

# Components are rounded down after this factor.
SCALE = 256
# Anchors and candidates that one task compares at a time.
ANCHORS, CANDIDATES = 2048, 65_536
# Anchors and candidates scored in one step, so that the sums stay in the processor's cache.
ANCHOR_STEP, CANDIDATE_STEP = 64, 4096

PAIR = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def pack_planes(codes: np.ndarray, planes: int) -> np.ndarray:
    """(rows, planes, groups) bytes of whole numbers below 2^(planes-1) in size, in two's
    complement, from the highest bit down; bit d of a byte belongs to dimension d of its group."""
    rows, dims = codes.shape
    padded = np.zeros((rows, -(-dims // 8) * 8), np.int64)
    padded[:, :dims] = codes
    bits = np.stack([(padded >> p) & 1 for p in range(planes - 1, -1, -1)], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for every eight dimensions the sums of all their subsets."""
    rows, dims = anchors.shape
    groups = -(-dims // 8)
    padded = np.zeros((rows, groups * 8), anchors.dtype)
    padded[:, :dims] = anchors
    sums = np.zeros((groups, 256, rows), anchors.dtype)
    for group in range(groups):
        for bit in range(8):
            sums[group, 1 << bit:2 << bit] = sums[group, :1 << bit] + padded[:, group * 8 + bit]
    return sums


def score(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(candidates, anchors) exact inner products."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(sums.shape[0]):
            part = sums[group].take(planes[:, plane, group], axis=0)
            # The highest bit of a two's complement number counts as negative.
            total = total - part if plane == 0 else np.add(total, part, out=total)
    return total


def unpack(column: pa.ChunkedArray, dtype: type, *shape: int) -> np.ndarray:
    """Binary values of equal length as one array with a row for each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def best_in_cell(anchors: pa.Table, rows: pa.Table, planes: int, dims: int, k: int, positives: bool) -> pa.Table:
    """The ``k`` best rows for each anchor, or for each of its positives, in one cell."""
    at = np.lexsort((rows["label"].to_numpy(), rows["id"].to_numpy()))
    # Of repeated ids the first row counts.  Rows in the order of their ids settle ties.
    ids, first = np.unique(rows["id"].to_numpy()[at], return_index=True)
    at = at[first]
    labels, packed = rows["label"].to_numpy()[at], unpack(rows["planes"], np.uint8, planes, -1)[at]
    # Inner products need the bits of both factors and of the number of dimensions.
    kind = np.int32 if 2 * planes + dims.bit_length() <= 32 else np.int64
    n, out = len(ids), []
    for start in range(0, len(anchors), ANCHOR_STEP):
        some = anchors.slice(start, ANCHOR_STEP)
        sums = subset_sums(unpack(some["codes"], np.int64, -1).astype(kind))
        keys = np.empty((len(some), n), np.int64)
        for low in range(0, n, CANDIDATE_STEP):
            keys[:, low:low + CANDIDATE_STEP] = score(sums, packed[low:low + CANDIDATE_STEP]).T
        # One number orders by score and then by smaller id.
        keys = keys * n + np.arange(n - 1, -1, -1)
        for i, (anchor, label, found) in enumerate(zip(some["id"].to_pylist(), some["label"].to_pylist(), some["positives"].to_pylist())):
            usable = (labels == label) & (ids != anchor) if positives else labels != label
            order = np.sort(keys[i, usable])
            for positive in [{"id": anchor, "score": 0}] if positives else found:
                p = positive["score"]
                end = len(order) if positives else np.searchsorted(order, (90 * p // 100 + 1) * n)
                best = order[max(end - k, 0):end][::-1]
                if not positives:
                    best = best[100 * (best // n) >= 30 * p]
                out.append((np.full(len(best), anchor), np.full(len(best), positive["id"]), np.full(len(best), p), ids[n - 1 - best % n], best // n))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 5
    return pa.table(columns, names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])


def best_rows(anchors: DataFrame, rows: DataFrame, groups: int, slices: int, k: int, positives: bool, planes: int, dims: int) -> DataFrame:
    """The ``k`` best rows of all for every anchor or positive.  Every group of anchors meets
    every slice of the rows in a task of its own, which keeps the best of that slice."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.withColumn("g", part(groups)).withColumn("s", each(slices)).groupBy("g", "s")
    right = rows.withColumn("s", part(slices)).withColumn("g", each(groups)).groupBy("g", "s")
    compare = partial(best_in_cell, planes=planes, dims=dims, k=k, positives=positives)
    found = left.cogroup(right).applyInArrow(lambda a, b: compare(a, b), PAIR)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, folder: str, n_positives: int = 5, n_negatives: int = 10) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (id, label, vector).

    An anchor's positives are the rows of its label with the highest inner products.  Its
    negatives for a positive are the best rows of other labels that score between 30% and 90%
    of the positive, both included; ties go to smaller ids.

    Rows with a null id, label, vector or component, or a component that is not finite, take
    no part.  A shorter vector counts as if zeros followed.  Of rows with the same id one
    counts.  An empty table gives an empty result."""
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    n, dims, largest = usable.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()
    dims, planes = max(dims or 0, 1), int(np.ceil((largest or 0) * SCALE)).bit_length() + 1
    if 2 * planes + dims.bit_length() > 63 - CANDIDATES.bit_length():
        raise ValueError(f"components up to {largest} are too large for exact scores in 64 bits")

    def codes(vector: pa.Array) -> np.ndarray:
        size = np.diff(vector.offsets.to_numpy())
        out = np.zeros((len(vector), dims), np.int64)
        out[np.arange(dims) < size[:, None]] = np.floor(vector.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        return out

    as_binary = lambda values: pa.array([row.tobytes() for row in values], pa.binary())
    packed = arrow_column(lambda vector: as_binary(pack_planes(codes(vector), planes)), "binary", F.col("vector"))
    whole = arrow_column(lambda vector: as_binary(codes(vector)), "binary", F.col("vector"))
    usable.select("id", "label", packed.alias("planes")).write.parquet(f"{folder}/rows")
    (usable.filter(is_anchor).dropDuplicates(["id"]).select("id", "label", whole.alias("codes")).write.parquet(f"{folder}/anchors"))
    rows, anchors = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/anchors")
    # Small tables are cut finer, so that every core gets a share.
    slices = max(-(-n // CANDIDATES), min(spark.sparkContext.defaultParallelism, -(-n // CANDIDATE_STEP)), 1)
    grid = dict(groups=anchors.count() // ANCHORS + 1, slices=slices, planes=planes, dims=dims)
    no_positives = F.array().cast("array<struct<id:long,score:long>>").alias("positives")
    best_rows(anchors.select("*", no_positives), rows, k=n_positives, positives=True, **grid).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    found = best_rows(anchors.join(positives, "id"), rows, k=n_negatives, positives=False, **grid)
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def run_mine_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings.  Every seventh row gets the next
    label, which puts rows with close vectors under different labels."""
    rows = read_table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(vectors, F.col("id") % 100 == 0, run_folder(spark, "hard-negatives"))
