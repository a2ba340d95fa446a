"""Helpers shared by the text operators: Arrow column functions, a bounded
cache, and a bounded sample of rows for fitting a model."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arrow_column(fn: Callable, return_type: str, *columns: Column) -> Column:
    """A column computed by ``fn`` from whole Arrow arrays of ``columns``.

    Other columns of the row never travel to Python.  The function counts as
    nondeterministic so that the optimiser evaluates it once per row, even when
    a later filter and projection both use the result."""
    kinds = {name: pa.Array for name in inspect.signature(fn).parameters}
    fn.__annotations__ = {**kinds, "return": pa.Array}
    return F.arrow_udf(fn, return_type).asNondeterministic()(*columns)


def binary_array(values: Iterable[bytes]) -> pa.Array:
    """An Arrow array of ``values``, taken one at a time: a batch of long texts is held
    once, not as a list and again as an array."""
    data, ends = bytearray(), [0]
    for value in values:
        data += value
        ends.append(len(data))
    offsets = pa.array(ends, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(data)])


class BoundedCache(dict):
    """Maps a short piece of text to ``compute(piece)``.

    Frequent pieces are computed once.  The cache empties itself at ``limit``
    entries and never keeps pieces over ``longest`` characters, so its memory
    stays bounded whatever the corpus holds."""

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, piece):
        value = self.compute(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value


def bounded_sample(rows: DataFrame, key: str, limit: int, group: str | None = None) -> DataFrame:
    """About ``limit`` rows, or all if there are fewer, chosen by a hash of ``key``:
    the same rows on every run, spread over the whole table.

    With ``group``, a column of few distinct values, each of its values gets an equal part
    of the limit, so that rare ones are not lost among frequent ones."""
    counted = rows.groupBy(group).count().collect() if group else [(None, rows.count())]
    # 62 bits tell rows apart in tables of any size.
    chance = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(17)), 2)
    share = lambda n: F.lit(min(1 << 62, (limit << 62) // (len(counted) * n)) if n else 0)
    if sum(n for _, n in counted) <= limit:
        return rows
    if group is None:
        return rows.where(chance < share(counted[0][1]))
    return rows.where(reduce(or_, [F.col(group).eqNullSafe(F.lit(value)) & (chance < share(n)) for value, n in counted]))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key's decimal text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def keep_rows(rows: DataFrame, kept: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose key and text digest (``text_sha256``) are in ``kept``, each pair
    once even if the row repeats.  A null text counts as empty."""
    at, digest, copy = (free_name(rows, name) for name in ("_key", "_digest", "_copy"))
    known = F.coalesce(F.col(key), F.lit(-(1 << 63))).alias(at)
    wanted = kept.select(known, F.col("text_sha256").alias(digest)).distinct()
    keyed = rows.withColumns({at: known, digest: F.sha2(F.coalesce(F.col(text), F.lit("")), 256)})
    same = Window.partitionBy(at, digest).orderBy(at)
    return (keyed.join(wanted, [at, digest]).withColumn(copy, F.row_number().over(same))
            .where(F.col(copy) == 1).select(*rows.columns))
