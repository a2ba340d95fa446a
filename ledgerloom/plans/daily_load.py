"""Daily loads of the star schema.

A daily run merges one staging snapshot into the dimensions and the fact that earlier
runs left, hands the rows it wrote over as files, and merges those files into a second
warehouse.  Every target notes the loads applied to it, so a stopped run can be repeated
and a load older than the latest applied one is refused.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.scd2 import detect_changes, load_dates, scd2_initial, scd2_merge
from ledgerloom.operators.upsert import merge_upsert
from ledgerloom.plans import star
from ledgerloom.session import run_concurrently, run_folder
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Target:
    """A table of the star schema: the staging table it is loaded from, how staging rows
    split into clean and rejected ones, its key and the columns it tracks."""
    name: str
    staging: str
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    key: str
    tracked: list[str]
    versioned: bool = True

    @property
    def row_key(self) -> list[str]:
        return [self.key, "dt_start"] if self.versioned else [self.key]


DIMENSIONS = [Target("dim_customer", "stg_customer", star.customer_split, *star.CUSTOMER),
              Target("dim_account", "stg_account", star.account_split, *star.ACCOUNT),
              Target("dim_cards", "stg_cards", star.cards_split, *star.CARDS)]
FACT = Target("fact_transactions", "stg_transactions", star.fact_split, *star.FACT, versioned=False)

REPORT_SCHEMA = ("load_date date, table_name string, n_new bigint, n_changed bigint, n_unchanged bigint, "
                 "n_absent bigint, n_rows bigint")


def apply_load(target: Target, staging: DataFrame, day: dt.date, warehouse: Warehouse, handoff: str) -> tuple:
    """Merge the rows that ``staging`` has for ``day`` into the target and write the rows
    this added or altered to ``handoff``.  Returns the report row of the run.

    Rejected rows go to ``<target>_quarantine/<day>``.  Repeating the latest load leaves
    the target as it is; an earlier one raises ValueError."""
    name, key, tracked = target.name, target.key, target.tracked
    latest = max(warehouse.notes(name), default="")
    if day.isoformat() < latest:
        raise ValueError(f"load date {day} is earlier than the latest load {latest} applied to {name}")
    clean, rejected = target.split(staging.filter(F.col("load_date") == F.lit(day)))
    _, batch = run_concurrently([lambda: warehouse.overwrite(rejected, f"{name}_quarantine/{day}"),
                                 lambda: warehouse.overwrite(clean.select(key, *tracked), f"{name}_load")])
    if warehouse.exists(name):
        current = warehouse.read(name)
    else:
        current = (scd2_initial(batch, day) if target.versioned else batch).filter(F.lit(False))
    before = star.active(current) if target.versioned else current
    merged = scd2_merge(current, batch, key, tracked, day, applied=day) if target.versioned else merge_upsert(current, batch, [key])
    written = Observation()
    changes, after = run_concurrently([
        lambda: dict(detect_changes(before, batch, key, tracked).groupBy("change").count().collect()),
        lambda: warehouse.overwrite(merged.observe(written, F.count("*").alias("rows")), name, notes=[day.isoformat()])])
    touched = after.filter((F.col("dt_start") == F.lit(day)) | (F.col("dt_end") == F.lit(day))) if target.versioned else batch
    write_parquet(touched, f"{handoff}/{name}")
    return day, name, *(changes.get(c, 0) for c in ("new", "changed", "unchanged", "missing")), written.get["rows"]


def merge_handoff(target: Target, day: dt.date, copy: Warehouse, handoff: str) -> None:
    """Merge the handed-over rows of one target into the second warehouse."""
    rows = copy.spark.read.parquet(f"{handoff}/{target.name}")
    current = copy.read(target.name) if copy.exists(target.name) else rows.filter(F.lit(False))
    copy.overwrite(merge_upsert(current, rows, target.row_key), target.name, notes=[day.isoformat()])


def daily_run(staging: dict[str, DataFrame], day: dt.date, warehouse: Warehouse, copy: Warehouse,
              folder: str) -> list[tuple]:
    """Apply the load of ``day`` to all targets, dimensions before the fact, then hand it
    over to ``copy`` in the same order."""
    handoff = f"{folder}/{day}/{uuid.uuid4().hex}"
    load = lambda target: apply_load(target, staging[target.staging], day, warehouse, handoff)
    report = run_concurrently([lambda t=t: load(t) for t in DIMENSIONS])
    # The fact is loaded while the dimensions are handed over.
    fact, *_ = run_concurrently([lambda: load(FACT), *[lambda t=t: merge_handoff(t, day, copy, handoff) for t in DIMENSIONS]])
    merge_handoff(FACT, day, copy, handoff)
    return [*report, fact]


def star_daily_load(staging: dict[str, DataFrame], warehouse: Warehouse, copy: Warehouse, folder: str) -> DataFrame:
    """Run every load date of the staging tables that ``copy`` does not have yet, in order.
    Returns per run and target the new, changed, unchanged and absent keys and the rows
    the target has afterwards."""
    days = sorted(set().union(*(load_dates(table) for table in staging.values())))
    done = set(copy.notes(FACT.name))
    report = [row for day in days if day.isoformat() not in done
              for row in daily_run(staging, day, warehouse, copy, folder)]
    return warehouse.spark.createDataFrame(report, REPORT_SCHEMA)


def run_star_daily_load(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "star-daily")
    staging = {t.staging: read_table(spark, base, t.staging) for t in [*DIMENSIONS, FACT]}
    return star_daily_load(staging, Warehouse(spark, f"{folder}/star"), Warehouse(spark, f"{folder}/copy"),
                           f"{folder}/handoff")
