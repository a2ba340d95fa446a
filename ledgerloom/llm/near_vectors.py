"""Near-duplicate search among embeddings by an epsilon grid order join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart.  Within each label, vectors are
sorted by their grid cells of that width along the leading principal directions and
cut into sequence intervals.  Intervals are joined recursively: a pair is split or
compared only if the boxes around its two intervals come within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import arrow_column
from ledgerloom.operators.components import connected_components
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

#: Principal directions used for cells and boxes.
DIRECTIONS = 6
#: Vectors of one interval; a task compares two intervals at a time.
INTERVAL = 2048
#: Intervals are halved inside a task down to this many vectors.
LEAF = 128


def unit_vector(vector: list[float | None] | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, empty, zero or
    holds a null or non-finite component."""
    if not vector or None in vector:
        return None
    v = np.array(vector, np.float64)
    top = np.abs(v).max()
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top
    return v / np.sqrt(v @ v)


def principal_directions(vectors: DataFrame, directions: int) -> np.ndarray:
    """Leading eigenvectors of the second moments of ``unit`` (packed doubles)."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            by_size: dict[int, list[bytes]] = {}
            for data in batch.column(0).to_pylist():
                by_size.setdefault(len(data) // 8, []).append(data)
            for size, rows in by_size.items():
                x = np.frombuffer(b"".join(rows)).reshape(-1, size)
                total[size] = total.get(size, 0) + x.T @ x
        for size, m in total.items():
            yield pa.record_batch({"size": pa.array([size] * size, pa.int32()), "row": pa.array(range(size), pa.int32()),
                                   "m": pa.array(m.tolist(), pa.list_(pa.float64()))})

    # Summing per matrix entry keeps the rows of many tasks out of any one group.
    entries = (vectors.select("unit").mapInArrow(moments, "size int, row int, m array<double>")
               .select("size", "row", F.posexplode("m").alias("column", "m"))
               .groupBy("size", "row", "column").agg(F.sum("m").alias("m")).toPandas())
    found = {}
    for size, own in entries.groupby("size"):
        m = np.zeros((size, size))
        m[own["row"], own["column"]] = own["m"]
        found[int(size)] = np.linalg.eigh(m)[1][:, ::-1][:, :directions]
    return found


def join_intervals(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float,
                   same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs with at least this cosine, block by block.

    ``px`` and ``py`` hold the coordinates along the principal directions.  Projection
    never lengthens a distance, so boxes further apart than epsilon hold no pair.  If
    ``same``, both sides are one interval and each pair comes once."""
    reach = 2 - 2 * cosine + 1e-9
    pending = [(0, len(x), 0, len(y))]
    while pending:
        a, b, c, d = pending.pop()
        gap = np.maximum(0, np.maximum(px[a:b].min(axis=0) - py[c:d].max(axis=0), py[c:d].min(axis=0) - px[a:b].max(axis=0)))
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) > LEAF:
            left = [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > 1 else [(a, b)]
            right = [(c, (c + d) // 2), ((c + d) // 2, d)] if d - c > 1 else [(c, d)]
            pending += [(*i, *j) for i in left for j in right if not same or i[0] <= j[0]]
            continue
        i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
        i, j = i + a, j + c
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            yield i, j


def spanning_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """From all pairs among n nodes: the tree each node hangs in, as its smallest node."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            if (low == high).all():
                break
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    return root


def link_near_vectors(rows: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding",
                      label: str = "label", cosine: float = 0.93, interval: int = INTERVAL) -> DataFrame:
    """Per input row: its key, ``n_links`` (other rows of its label with at least this
    cosine), ``component_id`` (smallest key reachable by links) and ``kept``.

    Rows with a null label, and vectors that :func:`unit_vector` rejects, link with
    nothing, nor do rows without a key.  Vectors of different lengths never link.  Equal vectors are compared
    once and counted as often as they occur.  Keys are whole numbers; rows that repeat one
    are rows of their own.  An empty table gives an empty result."""
    spark = rows.sparkSession

    def unit(vectors: pa.Array) -> pa.Array:
        return pa.array([None if (v := unit_vector(x)) is None else v.tobytes() for x in vectors.to_pylist()], pa.binary())

    (rows.select(F.col(key).alias("id"), F.col(label).alias("label"), arrow_column(unit, "binary", F.col(vector)).alias("unit"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/units"))
    everything = spark.read.parquet(f"{folder}/units")
    units = everything.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("unit").isNotNull())
    distinct = units.groupBy("label", "unit").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    axes = spark.sparkContext.broadcast(principal_directions(units, DIRECTIONS))
    width = max((2 - 2 * cosine) ** 0.5, 1e-3)

    def cells(packed: pa.Array) -> pa.Array:
        at = [np.frombuffer(p) for p in packed.to_pylist()]
        return pa.array([np.floor(v @ axes.value[len(v)] / width).astype(np.int32).tolist() for v in at], pa.list_(pa.int32()))

    ordered = (distinct.withColumn("cells", arrow_column(cells, "array<int>", F.col("unit")))
               .withColumn("size", F.octet_length("unit")).repartitionByRange("label", "size", "cells", "rep")
               .sortWithinPartitions("label", "size", "cells", "rep")
               .withColumn("at", F.monotonically_increasing_id()))
    # Positions within a sorted partition, cut into intervals that hold one label each.
    block = F.concat_ws("-", F.col("label").cast("string"), F.col("size").cast("string"),
                        F.floor(F.col("at") / interval).cast("string"))
    ordered.withColumn("block", F.xxhash64(block, "label", "size")).write.parquet(f"{folder}/ordered")
    sequence = spark.read.parquet(f"{folder}/ordered")

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                v = np.frombuffer(data)
                p = v @ axes.value[len(v)]
                low, high = found.get(name, (p, p))
                found[name] = [np.minimum(low, p), np.maximum(high, p)]
        yield pa.record_batch({"block": pa.array(list(found), pa.int64()),
                               "low": pa.array([f[0].tolist() for f in found.values()], pa.list_(pa.float64())),
                               "high": pa.array([f[1].tolist() for f in found.values()], pa.list_(pa.float64()))})

    kinds = sequence.groupBy("block").agg(F.first("label").alias("label"), F.first("size").alias("size"))
    spans = sequence.select("block", "unit").mapInArrow(boxes, "block long, low array<double>, high array<double>")
    limits = [f(F.get(F.col(side), F.lit(k))).alias(f"{side}_{k}") for side, f in (("low", F.min), ("high", F.max)) for k in range(DIRECTIONS)]
    spans = spans.groupBy("block").agg(*limits).join(kinds, "block")
    # An interval meets those that share a cell with it along the first direction.
    first = F.sequence(F.floor(F.col("low_0") / width), F.floor(F.col("high_0") / width + 1))
    spread = spans.withColumn("cell", F.explode(first))
    other = spread.select(*[F.col(c).alias(f"other_{c}") for c in spread.columns])
    gap = lambda k: F.greatest(F.lit(0.0), F.col(f"low_{k}") - F.col(f"other_high_{k}"), F.col(f"other_low_{k}") - F.col(f"high_{k}"))
    distance = sum((F.coalesce(gap(k) * gap(k), F.lit(0.0)) for k in range(DIRECTIONS)), F.lit(0.0))
    near = spread.join(other, (F.col("label") == F.col("other_label")) & (F.col("size") == F.col("other_size"))
                       & (F.col("cell") == F.col("other_cell")) & (F.col("block") <= F.col("other_block"))
                       & (distance <= 2 - 2 * cosine + 1e-9)).select(F.col("block").alias("x"), F.col("other_block").alias("y")).distinct()
    sides = near.select(F.xxhash64("x", "y").alias("pair"), "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    work = sides.join(sequence.select("block", "at", "unit", "rep", "copies"), "block").repartition("pair").sortWithinPartitions("pair", "at")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one pair of intervals follow each other; only that pair is held."""
        def finish(own: list[tuple]) -> pa.RecordBatch:
            x_name, y_name = own[0][1], own[0][2]
            x, y = ([r for r in own if r[3] == name] for name in (x_name, y_name))
            offset = 0 if x_name == y_name else len(x)
            nodes = x if x_name == y_name else x + y
            unit = np.frombuffer(b"".join(r[5] for r in nodes)).reshape(len(nodes), -1)
            at = unit @ axes.value[unit.shape[1]]
            copies, links = np.array([r[7] for r in nodes]), np.zeros(len(nodes), np.int64)

            def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for i, j in join_intervals(unit[:len(x)], unit[offset:], at[:len(x)], at[offset:], cosine, x_name == y_name):
                    np.add.at(links, i, copies[j + offset])
                    np.add.at(links, j + offset, copies[i])
                    yield i, j + offset

            root = spanning_links(counted(), len(nodes))
            rep = np.array([r[6] for r in nodes])
            used = links > 0
            return pa.record_batch({"rep": pa.array(rep[used]), "links": pa.array(links[used]), "other": pa.array(rep[root[used]])})

        own: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if own and own[0][0] != row[0]:
                    yield finish(own)
                    own = []
                own.append(row)
        if own:
            yield finish(own)

    (work.select("pair", "x", "y", "block", "at", "unit", "rep", "copies")
     .mapInArrow(compare, "rep long, links long, other long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    joined = connected_components(links.select(F.col("rep").alias("a"), F.col("other").alias("b")), f"{folder}/components")
    groups = (sequence.select("rep", "label", "unit", "copies")
              .join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
              .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
              .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    members = units.join(groups, ["label", "unit"]).select("row", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return everything.select("id", "row").join(members, "row", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"), (F.col("id") == component).alias("kept"))


def run_link_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of 0.93 or more."""
    return link_near_vectors(read_table(spark, sf_dir, "embeddings"), run_folder(spark, "near-vectors"))
