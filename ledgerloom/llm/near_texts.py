"""Near-duplicate texts: Jaccard similarity of five-word shingles, by MinHash with
Bayesian pruning.

Texts that share a band of their MinHash signature form candidate groups.  Inside a
group, signatures are compared a few values at a time; a pair is dropped as soon as
its posterior probability of reaching the threshold falls below a tolerance.  The
similarity of every remaining pair is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import arrow_column
from ledgerloom.llm.near_vectors import spanning_links
from ledgerloom.operators.components import connected_components
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

SHINGLE_WORDS = 5
#: A pair at similarity 0.8 shares none of the bands with probability 5e-5.
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES
#: Signature values compared before each look at the posterior.
STEP = 25
TOLERANCE = 1e-6
#: Texts of one side of a comparison; larger groups are compared block by block.
BLOCK = 512

_numbers = np.random.default_rng(20240607)
_FACTORS = _numbers.integers(0, 1 << 31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _numbers.integers(0, 1 << 32, VALUES, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five lower-cased words.  A shorter
    text is one shingle; a text without words has none."""
    words = (text or "").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = min(SHINGLE_WORDS, len(hashes))
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set of shingles."""
    low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), 8192):
        part = (hashes[start:start + 8192] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0))
    return low


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


@lru_cache(maxsize=None)
def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest matches among ``compared`` values that keep a pair.

    With a uniform prior, the posterior probability of a similarity of at least t after
    m matches of n is the chance of at most m successes in n + 1 trials at t."""
    below = 0.0
    for matches in range(compared + 1):
        below += comb(compared + 1, matches) * threshold ** matches * (1 - threshold) ** (compared + 1 - matches)
        if below >= tolerance:
            return matches
    return compared


def surviving_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of signatures that pass every look at the posterior."""
    matches = np.zeros((len(x), len(y)), np.uint8)
    for k in range(STEP):
        matches += x[:, k, None] == y[None, :, k]
    i, j = np.nonzero(matches >= least_matches(STEP, threshold))
    found = matches[i, j].astype(np.int64)
    for done in range(STEP, VALUES, STEP):
        keep = np.zeros(len(i), bool)
        for at in range(0, len(i), 100_000):
            part = slice(at, at + 100_000)
            found[part] += (x[i[part], done:done + STEP] == y[j[part], done:done + STEP]).sum(axis=1)
        keep = found >= least_matches(done + STEP, threshold)
        i, j, found = i[keep], j[keep], found[keep]
    return i, j


def similar_pairs(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the pairs (i, j), those whose sets have at least this Jaccard similarity.

    Pairs that hang together are verified at once: the product of their incidence
    matrix with itself counts the common shingles of all of them."""
    if not len(i):
        return
    root = spanning_links(iter([(i, j)]), len(sets))
    order = np.argsort(root[i], kind="stable")
    sizes = np.array([len(s) for s in sets])
    for part in np.split(order, np.flatnonzero(np.diff(root[i][order])) + 1):
        a, b = i[part], j[part]
        nodes = np.unique(np.concatenate((a, b)))
        at_a, at_b = np.searchsorted(nodes, a), np.searchsorted(nodes, b)
        _, ids, counts = np.unique(np.concatenate([sets[n] for n in nodes]), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(nodes)), sizes[nodes])
        shared = counts > 1
        ids, owner = (np.cumsum(shared) - 1)[ids[shared[ids]]], owner[shared[ids]]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            own = (ids >= start) & (ids < start + 4096)
            matrix = np.zeros((len(nodes), 4096), np.float32)
            matrix[owner[own], ids[own] - start] = 1
            common += matrix @ matrix.T
        both = common[at_a, at_b].astype(np.int64)
        # Compared as whole numbers of thousandths, so that exactly 0.8 counts.
        reached = 1000 * both >= round(1000 * threshold) * (sizes[a] + sizes[b] - both)
        yield a[reached], b[reached]


def _compare(threshold: float):
    """Rows (task, left, right, block, node, copies, text), sorted by task, to links."""

    def finish(own: dict[int, tuple]) -> pa.RecordBatch:
        rows = list(own.values())
        same = rows[0][1] == rows[0][2]
        rows.sort(key=lambda r: (r[3] != r[1], r[4]))
        offset = 0 if same else sum(r[3] == r[1] for r in rows)
        sets = [shingles(r[6]) for r in rows]
        signed = np.array([signature(s) for s in sets])
        i, j = surviving_pairs(signed if same else signed[:offset], signed[offset:], threshold)
        j = j + offset
        if same:
            i, j = i[i < j], j[i < j]
        copies, links = np.array([r[5] for r in rows]), np.zeros(len(rows), np.int64)

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in similar_pairs(sets, i, j, threshold):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                yield a, b

        root, node, used = spanning_links(counted(), len(rows)), np.array([r[4] for r in rows]), links > 0
        return pa.record_batch({"node": pa.array(node[used], pa.int64()), "links": pa.array(links[used], pa.int64()),
                                "other": pa.array(node[root[used]], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own = None, {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if own and row[0] != task:
                    yield finish(own)
                    own = {}
                task = row[0]
                own[row[4]] = row
        if own:
            yield finish(own)

    return run


def group_near_texts(rows: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                     threshold: float = 0.8, block: int = BLOCK) -> DataFrame:
    """Per input row: its key, ``class_id`` (the smallest key reachable by links),
    ``n_links`` (other rows whose text is at least this similar), ``kept`` (whether the
    row stands for its class) and ``text_sha256``.

    Equal texts are compared once and count as linked.  Null texts and texts without a
    word link with nothing and are classes of their own.  Rows may repeat or lack keys;
    a class without any key has a null ``class_id``.  An empty table gives an empty
    result.  Intermediate tables are written below ``folder``."""
    spark = rows.sparkSession

    def bands(texts: pa.Array) -> pa.Array:
        sets = map(shingles, texts.to_pylist())
        return pa.array([band_keys(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64()))

    docs = rows.select(F.col(key).alias("id"), F.col(text).alias("text"),
                       F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"))
    docs.withColumn("bands", arrow_column(bands, "array<long>", F.col("text"))).drop("text").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    (signed.where(F.col("bands").isNotNull()).groupBy("digest")
     .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    keys = distinct.select("node", F.explode("bands").alias("band"))
    lowest = keys.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("n")).where(F.col("n") > 1)
    candidates = connected_components(
        keys.join(lowest, "band").select(F.col("node").alias("a"), F.col("low").alias("b")), f"{folder}/candidates")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = (candidates.join(sizes, "component").join(distinct.select("node", "digest", "first", "copies"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    # Every block meets every other once: a text goes to as many tasks as there are blocks.
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    texts = docs.join(placed.select("node", F.col("digest").alias("_digest"), "first"),
                      (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("first"))).select("node", "text")
    left, right = F.least("block", "other"), F.greatest("block", "other")
    work = (meets.join(texts, "node")
            .select(F.xxhash64("component", left, right).alias("task"), left.alias("left"), right.alias("right"),
                    "block", "node", "copies", "text")
            .repartition("task").sortWithinPartitions("task"))
    work.mapInArrow(_compare(threshold), "node long, links long, other long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")), f"{folder}/classes")
    classes = (distinct.select("node", "digest", "first", "copies")
               .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    # The text with the smallest key stands for its class; texts without keys come last.
    lead = F.struct(F.col("first").isNull().alias("keyless"), "first", "digest")
    smallest = classes.groupBy("component").agg(F.min(lead).alias("lead"))
    found = classes.join(smallest, "component").select(
        "digest", "first", F.col("lead.first").alias("class_id"), (F.col("digest") == F.col("lead.digest")).alias("leads"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = F.col("bands").isNotNull()
    return signed.join(found, "digest", "left").select(
        F.col("id").alias(key), F.when(worded, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (~worded | (F.col("leads") & F.col("id").eqNullSafe(F.col("first")))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def run_group_near_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return group_near_texts(read_table(spark, sf_dir, "documents"), run_folder(spark, "near-texts"))
