"""The transaction fact stored in ranges of transaction ids.

A daily load brings new ids, which lie close together, and corrects a few older rows.  It
therefore touches few ranges, and only these are written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.parts import read_parts, write_parts
from ledgerloom.operators.scd2 import load_dates
from ledgerloom.plans import star
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

RANGE = "id_range"
# Ranges that the ids of a first load are divided into.
FIRST_RANGES = 16


def range_width(stg_transactions: DataFrame, ranges: int = FIRST_RANGES) -> int:
    """The width at which the ids of the table fill about ``ranges`` ranges."""
    low, high = stg_transactions.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    return 1 if low is None else max(1, (high - low) // ranges)


def apply_range_load(warehouse: Warehouse, stg_transactions: DataFrame, day: dt.date, width: int,
                     table: str = "fact_transactions") -> int:
    """Merge the load of ``day`` into the stored fact and return how many rows it added or
    changed.  ``dt_changed`` tells the load that last did so.

    Rows sent again with the same values change nothing, and a range without changes is not
    written.  ``<table>_parts`` lists the ranges each load rewrote, and
    ``<table>_quarantine/<day>`` the rows that contradict each other.  A load older than the
    latest one applied raises ValueError.  ``width`` must stay the same for a table."""
    key, tracked = star.FACT
    applied = warehouse.notes(f"{table}_parts")
    if applied and day.isoformat() < max(applied):
        raise ValueError(f"load date {day} is earlier than the latest applied load {max(applied)}")
    clean, conflicts = star.fact_split(stg_transactions.filter(F.col("load_date") == F.lit(day)))
    warehouse.overwrite(conflicts, f"{table}_quarantine/{day}")
    changed = clean.select(key, *tracked, F.col("load_date").alias("dt_changed"),
                           F.floor(F.col(key) / F.lit(width)).alias(RANGE))
    stored = read_parts(warehouse, table, RANGE) if warehouse.exists(f"{table}_parts") else None
    if stored is not None:
        old = stored.select(RANGE, key, F.struct(*tracked).alias("_old"))
        same = F.struct(*tracked).eqNullSafe(F.col("_old"))
        changed = changed.join(old, [RANGE, key], "left").filter(F.col("_old").isNull() | ~same).drop("_old")
    changed = warehouse.overwrite(changed, f"{table}_changes/{day}")
    rows = changed
    if stored is not None:
        kept = stored.join(changed.select(RANGE).distinct(), RANGE, "left_semi").join(changed, [RANGE, key], "left_anti")
        rows = kept.unionByName(changed)
    write_parts(warehouse, table, rows, RANGE, changed, day.isoformat())
    return changed.count()


def fact_range_upsert(warehouse: Warehouse, stg_transactions: DataFrame, width: int,
                      table: str = "fact_transactions") -> DataFrame:
    """Apply every load not applied yet, in date order; returns the fact."""
    done = set(warehouse.notes(f"{table}_parts"))
    for day in load_dates(stg_transactions):
        if day.isoformat() not in done:
            apply_range_load(warehouse, stg_transactions, day, width, table)
    return read_parts(warehouse, table, RANGE).select(star.FACT[0], *star.FACT[1], "dt_changed")


def run_fact_range_upsert(spark: SparkSession, base: str) -> DataFrame:
    stg = read_table(spark, base, "stg_transactions")
    return fact_range_upsert(Warehouse(spark, run_folder(spark, "fact_ranges")), stg, range_width(stg))


#: The same fact as SQL: the row of the latest clean load, dated by the load that brought its values.
FACT_RANGE_UPSERT_SQL = f"""
WITH c AS (SELECT *, row(id_car, id_account, id_customer, va_amount, fl_reversal) AS v
           FROM {star.clean_rows_sql(star.FACT_ROWS_SQL, 'id_trx')}),
s AS (SELECT *, row_number() OVER w = 1 OR lag(v) OVER w IS DISTINCT FROM v AS starts,
             row_number() OVER (PARTITION BY id_trx ORDER BY load_date DESC) AS from_last
      FROM c WINDOW w AS (PARTITION BY id_trx ORDER BY load_date)),
d AS (SELECT id_trx, max(load_date) FILTER (WHERE starts) AS dt_changed FROM s GROUP BY id_trx)
SELECT id_trx, id_car, id_account, id_customer, va_amount, fl_reversal, dt_changed
FROM s JOIN d USING (id_trx) WHERE from_last = 1"""
