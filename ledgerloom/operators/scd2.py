"""Type-2 slowly changing dimensions.

Two ways to maintain a dimension with validity ranges ``[dt_start, dt_end)``:

* ``scd2_history`` rebuilds the whole history from every staging load in one
  pass.  All windows are partitioned by the business key, so the plan has a
  single shuffle; each key's window holds one row per load it appears in.
* ``scd2_merge`` applies one more load to an existing dimension: a full outer
  join of the active versions with the snapshot, emitting one or two versions
  per key.  Closed versions are passed through without a shuffle.

Both treat NULL attributes as equal to NULL (so a NULL age does not count as a
change), and both give the same result for the same loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import END_OF_TIME

VALIDITY = ["dt_start", "dt_end", "fl_active"]


def _vals(tracked: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in tracked])


def split_load_conflicts(rows: DataFrame, key: str, tracked: list[str],
                         load_col: str = "load_date") -> tuple[DataFrame, DataFrame]:
    """Split derived staging rows into clean and conflicting rows.

    Within one load, equal derived rows count once; a key with two differing
    derived rows in a load is a conflict, and all its rows of that load go to
    the quarantine.  Returns ``(clean, conflicts)``: ``clean`` has one row per
    (key, load).  The input is hash-partitioned once by the key; every later
    window on the key (here and in ``scd2_history``) reuses that partitioning.
    """
    w_load = Window.partitionBy(key, load_col)
    vals = _vals(tracked)
    marked = (rows.repartition(key)
              .withColumn("_lo", F.min(vals).over(w_load))
              .withColumn("_hi", F.max(vals).over(w_load))
              .withColumn("_conflict", ~F.col("_lo").eqNullSafe(F.col("_hi"))))
    clean = (marked.filter(~F.col("_conflict"))
             .withColumn("_rn", F.row_number().over(w_load.orderBy(*tracked)))
             .filter(F.col("_rn") == 1)
             .select(key, *tracked, load_col))
    conflicts = marked.filter(F.col("_conflict")).drop("_lo", "_hi", "_conflict")
    return clean, conflicts


def load_dates(rows: DataFrame, load_col: str = "load_date") -> list[dt.date]:
    """Distinct load dates, ascending (a short list: one entry per load)."""
    return sorted(r[0] for r in rows.select(load_col).distinct().collect() if r[0] is not None)


def _next_load_table(loads: DataFrame, load_col: str) -> DataFrame:
    """Every load date with its number and the date of the load after it."""
    order = Window.orderBy(load_col)
    return (loads.select(load_col).where(F.col(load_col).isNotNull()).distinct()
            .withColumn("_idx", F.row_number().over(order)).withColumn("_next_load", F.lead(load_col).over(order)))


def scd2_history(clean: DataFrame, key: str, tracked: list[str], load_col: str = "load_date",
                 on_missing: str = "keep", loads: DataFrame | None = None) -> DataFrame:
    """Replay every load of ``clean`` (one row per key and load) in date order.

    A key opens a version at its first load and at every load whose tracked
    values differ from the version before.  With ``on_missing="keep"`` a key
    absent from a load keeps its active version; with ``"close"`` the first
    load it is absent from closes the version, and a later return opens a new
    one.  Open versions end on 9999-12-31 with ``fl_active = 1``.  ``loads``
    has the date of every load (default: the loads present in ``clean``); a load whose
    rows were all quarantined still closes absent keys.
    """
    if on_missing not in ("keep", "close"):
        raise ValueError("on_missing must be 'keep' or 'close'")
    w = Window.partitionBy(key).orderBy(load_col)
    vals = _vals(tracked)
    changed = ~vals.eqNullSafe(F.lag(vals).over(w))
    if on_missing == "close":
        clean = clean.join(_next_load_table(clean if loads is None else loads, load_col), load_col)
        gap = (F.col("_idx") - F.lag("_idx").over(w)) > 1
        starts = clean.withColumn("_start", changed | F.coalesce(gap, F.lit(False)))
        end_if_last = F.col("_next_load")
    else:
        starts = clean.withColumn("_start", changed)
        end_if_last = F.lead(load_col).over(w)
    ends = (starts.withColumn("_end", F.coalesce(F.lead("_start").over(w), F.lit(True)))
            .withColumn("_end_date", F.when(F.col("_end"), end_if_last)))
    bounds = ends.filter(F.col("_start") | F.col("_end"))
    version_end = F.when(F.col("_end"), F.col("_end_date")).otherwise(F.lead("_end_date").over(w))
    return (bounds.withColumn("_version_end", version_end)
            .filter(F.col("_start"))
            .select(key, *tracked, F.col(load_col).alias("dt_start"),
                    F.coalesce("_version_end", F.lit(END_OF_TIME).cast("date")).alias("dt_end"),
                    F.when(F.col("_version_end").isNull(), 1).otherwise(0).alias("fl_active")))


def scd2_initial(snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """First load of a dimension: every snapshot row (one per key) opens a
    version from ``as_of`` to 9999-12-31.  A projection, no shuffle."""
    return snapshot.withColumns({"dt_start": F.lit(as_of).cast("date"),
                                 "dt_end": F.lit(END_OF_TIME).cast("date"),
                                 "fl_active": F.lit(1)})


def detect_changes(current: DataFrame, snapshot: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Class every key of the active versions and of the snapshot as ``new``,
    ``changed``, ``unchanged`` or ``missing`` (active but absent from the
    snapshot); NULL attributes compare equal.  One full outer join."""
    a = current.select(key, F.struct(*tracked).alias("_a"))
    s = snapshot.select(key, F.struct(*tracked).alias("_s"))
    change = (F.when(F.col("_a").isNull(), "new").when(F.col("_s").isNull(), "missing")
              .when(F.col("_a").eqNullSafe(F.col("_s")), "unchanged").otherwise("changed"))
    return a.join(s, key, "full_outer").select(key, change.alias("change"))


def latest_applied(dim: DataFrame):
    """The latest load date a dimension reflects: its newest start or close."""
    closed_on = F.when(F.col("fl_active") == 0, F.col("dt_end"))
    return dim.agg(F.max(F.greatest("dt_start", closed_on))).first()[0]


def scd2_merge(dim: DataFrame, snapshot: DataFrame, key: str, tracked: list[str],
               as_of: dt.date, on_missing: str = "keep", applied: dt.date | None = None) -> DataFrame:
    """Apply one clean snapshot (one row per key) loaded on ``as_of``.

    New keys open a version; changed keys close the active version at
    ``as_of`` and open a new one, except that a version opened on ``as_of``
    itself is replaced in place (a same-day rerun).  Absent keys stay or, with
    ``on_missing="close"``, are closed.  A date earlier than the latest one
    applied is refused.  ``applied`` is that date as recorded by the caller; without it the
    newest version tells, which misses later loads that changed nothing.
    """
    latest = applied or latest_applied(dim)
    if latest is not None and as_of < latest:
        raise ValueError(f"load date {as_of} is earlier than the latest applied load {latest}")
    day = F.lit(as_of).cast("date")
    open_end = F.lit(END_OF_TIME).cast("date")
    history = dim.filter(F.col("fl_active") == 0)
    active = dim.filter(F.col("fl_active") == 1).select(
        key, *[F.col(c).alias(f"_a_{c}") for c in tracked + ["dt_start"]], F.lit(True).alias("_in_dim"))
    snap = snapshot.select(key, *[F.col(c).alias(f"_s_{c}") for c in tracked],
                           F.lit(True).alias("_in_snap"))
    joined = active.join(snap, key, "full_outer")

    def version(prefix: str, start: Column, end: Column, flag_active: int) -> Column:
        return F.struct(F.col(key).alias(key), *[F.col(f"{prefix}{c}").alias(c) for c in tracked],
                        start.alias("dt_start"), end.alias("dt_end"), F.lit(flag_active).alias("fl_active"))

    kept = version("_a_", F.col("_a_dt_start"), open_end, 1)
    closed = version("_a_", F.col("_a_dt_start"), day, 0)
    opened = version("_s_", day, open_end, 1)
    in_dim, in_snap = F.col("_in_dim").isNotNull(), F.col("_in_snap").isNotNull()
    same = _vals([f"_a_{c}" for c in tracked]).eqNullSafe(_vals([f"_s_{c}" for c in tracked]))
    absent = F.array(closed) if on_missing == "close" else F.array(kept)
    versions = (F.when(in_dim & ~in_snap, absent)
                .when(~in_dim & in_snap, F.array(opened))
                .when(same, F.array(kept))
                .when(F.col("_a_dt_start") == day, F.array(opened))
                .otherwise(F.array(closed, opened)))
    merged = joined.select(F.inline(versions))
    return history.unionByName(merged)


def as_of_view(dim: DataFrame, on: dt.date) -> DataFrame:
    """Versions valid on ``on``: ``dt_start <= on < dt_end``."""
    day = F.lit(on).cast("date")
    return dim.filter((F.col("dt_start") <= day) & (day < F.col("dt_end")))
