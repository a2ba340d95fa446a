"""Tables kept in parts, of which a load rewrites only those it changes.

Each write adds new folders for the parts it replaces and then records, in one committed
log, which write every part was last replaced by.  Readers take each part from that write.
Nothing is deleted or overwritten, so a job that stops halfway leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.warehouse import Warehouse

WRITE = "_write"


def part_log(warehouse: Warehouse, table: str) -> DataFrame:
    """The parts that each write replaced, with the load it belongs to."""
    return warehouse.read(f"{table}_parts")


def read_parts(warehouse: Warehouse, table: str, part: str) -> DataFrame:
    """The current rows of every part.  The log has a row per part and write, so the
    planner sends it to the scan, which then opens the current folders only."""
    current = part_log(warehouse, table).groupBy(part).agg(F.max(WRITE).alias(WRITE))
    return warehouse.read(table).join(current, [part, WRITE], "left_semi").drop(WRITE)


def write_parts(warehouse: Warehouse, table: str, rows: DataFrame, part: str, replaced: DataFrame, load: str) -> None:
    """Replace the parts named in ``replaced`` by the rows given for them, and note the
    load, also if it replaces none."""
    log = f"{table}_parts"
    # The leading number makes later writes sort after earlier ones.
    write = f"w{len(warehouse.notes(log)):08d}-{uuid.uuid4().hex[:8]}"
    warehouse.append(rows.withColumn(WRITE, F.lit(write)).repartition(part), table, partition_by=[WRITE, part])
    entries = replaced.select(part).distinct().withColumns({WRITE: F.lit(write), "load": F.lit(load)})
    if warehouse.exists(log):
        entries = warehouse.read(log).unionByName(entries)
    warehouse.overwrite(entries.coalesce(1), log, notes=[load])
