"""The type-2 customer dimension kept up to date from a stream of staging rows.

Rows of one load may come in several batches, and an older load after a newer one, so the
history of a customer can only be settled from all rows seen of that customer.  These rows
are kept beside the dimension.  Both are divided into parts by customer; a batch rebuilds
the parts of the customers it brings new rows for and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.parts import read_parts, write_parts
from ledgerloom.operators.scd2 import VALIDITY, scd2_history, split_load_conflicts
from ledgerloom.plans import star
from ledgerloom.session import run_folder
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.feed_stream import read_feed_stream, table_glob

PART = "part"
# Parts of the dimension: each should hold a few million customers at most.
PARTS = 32
DIMENSION, QUARANTINE, SEEN = "dim_customer", "dim_customer_quarantine", "stg_customer_seen"


def apply_batch(warehouse: Warehouse, stg_customer: DataFrame, batch: str, parts: int = PARTS) -> None:
    """Merge staging rows of any loads into the dimension.

    Rows that were seen before change nothing, so a batch may be applied again.  The rows
    seen are recorded last: if the job stops earlier, the repeated batch rebuilds the same
    parts.  ``parts`` must stay the same for a warehouse."""
    key, tracked = star.CUSTOMER
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART)
    rows = star.customer_rows(stg_customer).select(part, key, *tracked, "load_date").distinct()
    seen = read_parts(warehouse, SEEN, PART).select(*rows.columns) if warehouse.exists(f"{SEEN}_parts") else None
    new = warehouse.overwrite(rows if seen is None else rows.subtract(seen), "stg_customer_new")
    if new.isEmpty():
        return
    known = new if seen is None else new.unionByName(seen.join(new.select(PART).distinct(), PART, "left_semi"))
    clean, conflicts = split_load_conflicts(known.drop(PART), key, tracked)
    write_parts(warehouse, DIMENSION, scd2_history(clean, key, tracked).select(part, "*"), PART, new, batch)
    write_parts(warehouse, QUARANTINE, conflicts.select(part, "*"), PART, new, batch)
    write_parts(warehouse, SEEN, known, PART, new, batch)


def read_dimension(warehouse: Warehouse) -> DataFrame:
    key, tracked = star.CUSTOMER
    return read_parts(warehouse, DIMENSION, PART).select(key, *tracked, *VALIDITY)


def stream_customers(spark: SparkSession, source: str, schema: T.StructType, warehouse: Warehouse, checkpoint: str,
                     max_files_per_trigger: int | None = None, parts: int = PARTS) -> None:
    """Apply every staging file available at ``source`` that ``checkpoint`` has not recorded yet."""
    rows = read_feed_stream(spark, source, schema, max_files_per_trigger)
    query = (rows.writeStream.foreachBatch(lambda batch, number: apply_batch(warehouse, batch, f"batch {number}", parts))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_dim_customer_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "customer_stream")
    source = table_glob(base, "stg_customer")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    stream_customers(spark, source, spark.read.parquet(source).schema, warehouse, f"{folder}/checkpoint")
    return read_dimension(warehouse)
