"""Lookup tables joined onto large inputs.

A lookup is broadcast only after its size has been measured against a bound.  Beyond the
bound both sides are shuffled, with the rows of frequent keys spread over many tasks.
Lookup keys must be unique, otherwise a left join would multiply input rows: a key that
comes with differing rows is set aside and matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.text import strip_ws

# Rows above which a lookup is not broadcast.  Code tables hold hundreds of rows;
# a few hundred thousand narrow rows still fit comfortably in every executor.
MAX_BROADCAST_ROWS = 200_000


# A key is frequent from this share of the input rows on, so there are at most 200 of them.
FREQUENT_SHARE = 0.005
# Tasks that the rows of a frequent key are spread over.
SPREAD = 64


@dataclass
class PreparedLookup:
    frame: DataFrame
    keys: list[str]
    rows: int
    broadcast: bool


def checked_broadcast(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within bounds."""
    return F.broadcast(df) if rows <= max_rows else df


def _trimmed_distinct(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    cols = []
    for name in keys + payload:
        field = df.schema[name]
        c = strip_ws(name) if isinstance(field.dataType, T.StringType) else F.col(name)
        cols.append(c.alias(name))
    return df.select(*cols).distinct()


def split_lookup(df: DataFrame, keys: list[str], payload: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(clean, conflicts)``: text is trimmed and equal rows count once; all rows of a key
    that then has differing rows are conflicts."""
    rows = F.collect_set(F.struct(*[F.struct(c).alias(c) for c in payload]))
    grouped = _trimmed_distinct(df, keys, payload).groupBy(*keys).agg(rows.alias("_rows"))
    fields = lambda row: [F.col(f"{row}.{c}.{c}").alias(c) for c in payload]
    clean = grouped.filter(F.size("_rows") == 1).select(*keys, F.col("_rows")[0].alias("_row")).select(*keys, *fields("_row"))
    conflicts = grouped.filter(F.size("_rows") > 1).select(*keys, F.explode("_rows").alias("_row")).select(*keys, *fields("_row"))
    return clean, conflicts


def prepare_lookups(specs: list[tuple[DataFrame, list[str], list[str]]], max_rows: int = MAX_BROADCAST_ROWS,
                    quarantine: Callable[[DataFrame], None] | None = None) -> list[PreparedLookup]:
    """Trim and deduplicate several lookups and measure them in one small job; those
    within ``max_rows`` are marked for broadcast.

    Keys with differing rows match nothing.  If there are any, ``quarantine`` gets their
    rows as (lookup_keys, row), the row as JSON."""
    split = [(*split_lookup(df, keys, payload), keys) for df, keys, payload in specs]
    count = lambda df, i, kind: df.agg(F.lit(i).alias("i"), F.lit(kind).alias("kind"), F.count("*").alias("n"))
    parts = [count(df, i, kind) for i, (clean, conflicts, _) in enumerate(split)
             for kind, df in (("clean", clean), ("conflict", conflicts))]
    rows = {(r["i"], r["kind"]): r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}
    if quarantine is not None and any(n for (_, kind), n in rows.items() if kind == "conflict"):
        quarantine(reduce(DataFrame.unionByName, [
            conflicts.select(F.lit(",".join(keys)).alias("lookup_keys"), F.to_json(F.struct("*")).alias("row"))
            for _, conflicts, keys in split]))
    return [PreparedLookup(checked_broadcast(clean, rows[i, "clean"], max_rows), keys, rows[i, "clean"],
                           rows[i, "clean"] <= max_rows) for i, (clean, _, keys) in enumerate(split)]


def prepare_lookup(df: DataFrame, keys: list[str], payload: list[str],
                   max_rows: int = MAX_BROADCAST_ROWS) -> PreparedLookup:
    """One lookup prepared as by ``prepare_lookups``."""
    return prepare_lookups([(df, keys, payload)], max_rows)[0]


def left_lookup(df: DataFrame, lookup: PreparedLookup) -> DataFrame:
    """Left-join the lookup on its key names; unmatched rows get NULL payload."""
    if lookup.broadcast:
        return df.join(lookup.frame, on=lookup.keys, how="left")
    return salted_lookup(df, lookup.frame, lookup.keys)


def frequent_keys(df: DataFrame, keys: list[str], share: float = FREQUENT_SHARE) -> list[int]:
    """Hashes of the keys that hold at least ``share`` of the rows, at most 1/share.

    A frequent-items sketch finds them in one pass without shuffling the keys.  It tracks
    many more keys than can be frequent, so none of these is missed."""
    complete = reduce(and_, [F.col(c).isNotNull() for c in keys])
    tracked = int(20 / share)
    found = (df.select(F.when(complete, F.xxhash64(*keys)).alias("key"))
             .agg(F.expr(f"approx_top_k(key, {int(1 / share)}, {tracked})").alias("top"), F.count("*").alias("n")).first())
    return [item["item"] for item in found["top"] or [] if item["item"] is not None and item["count"] >= share * found["n"]]


def salted_lookup(df: DataFrame, lookup: DataFrame, keys: list[str], share: float = FREQUENT_SHARE,
                  spread: int = SPREAD) -> DataFrame:
    """Left join to a lookup too large to broadcast, on keys of which some are frequent.

    Rows of frequent keys get a number below ``spread`` from their own content and meet a
    copy of the lookup row with that number, so many tasks share them.  Rows without a key
    match nothing and are spread likewise.  All other keys are joined as usual."""
    lookup = lookup.withColumns({c: F.col(c).cast(df.schema[c].dataType) for c in keys})
    frequent = F.xxhash64(*keys).isin(frequent_keys(df, keys, share))
    incomplete = reduce(or_, [F.col(c).isNull() for c in keys])
    number = F.pmod(F.xxhash64(*df.columns), F.lit(spread)).cast("int")
    numbers = F.when(frequent, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted = df.withColumn("_salt", F.when(frequent | incomplete, number).otherwise(0))
    return salted.join(lookup.withColumn("_salt", F.explode(numbers)), [*keys, "_salt"], "left").drop("_salt")
