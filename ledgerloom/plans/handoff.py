"""File hand-offs: user uploads in, dimension CSV and star-schema Parquet out,
and the day-by-day feed staging append.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans import star
from ledgerloom.plans.feed import stage_card_feed
from ledgerloom.session import run_folder
from ledgerloom.sources.files import (read_delimited, read_delimited_text, read_parquet_tree,
                                      write_delimited, write_parquet)
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse, read_if_present

# Uploaded user files: ';'-separated, four text fields bound by position.
USER_FILE_COLUMNS = ["Username", "Identifier", "First_name", "Last_name"]
USER_FILE_SEPARATOR = ";"


def parse_users(raw_users: DataFrame) -> DataFrame:
    """User-table columns from the four text fields: the identifier as an
    integer (surrounding spaces ignored, NULL if not an integer)."""
    return raw_users.select(F.trim("Identifier").try_cast("int").alias("id_user"),
                            F.col("Username").alias("co_user"), F.col("First_name").alias("te_name"),
                            F.col("Last_name").alias("te_surname"))


def ingest_users(spark: SparkSession, path: str, warehouse: Warehouse, table: str = "tb_user") -> DataFrame:
    """Read every uploaded file below ``path`` with the declared schema
    (headers and empty lines skipped) and overwrite the user table."""
    users = parse_users(read_delimited(spark, path, USER_FILE_COLUMNS, USER_FILE_SEPARATOR, header=True))
    return warehouse.overwrite(users, table)


def export_dim_customer_csv(dim: DataFrame, path: str) -> DataFrame:
    """Write the customer dimension as CSV files with a header and read them
    back as text: what the receiving system will see."""
    write_delimited(dim, path)
    return read_delimited_text(dim.sparkSession, path)


def run_export_dim_customer_csv(spark: SparkSession, base: str) -> DataFrame:
    dim = star.dim_customer(read_table(spark, base, "stg_customer"))
    return export_dim_customer_csv(dim, f"{run_folder(spark, 'export_dim_customer')}/dim_customer_csv")


# Sub-folder of the hand-off tree per target.
HANDOFF_FOLDERS = {
    "dim_customer": "dimensions/customer/dim_customer",
    "dim_account": "dimensions/account/dim_account",
    "dim_cards": "dimensions/cards/dim_cards",
    "fact_transactions": "facts/transactions/fact_transactions",
}


def star_targets(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "dim_customer": star.dim_customer(read_table(spark, base, "stg_customer")),
        "dim_account": star.dim_account(read_table(spark, base, "stg_account")),
        "dim_cards": star.dim_cards(read_table(spark, base, "stg_cards")),
        "fact_transactions": star.fact_transactions(read_table(spark, base, "stg_transactions")),
    }


def write_handoff(targets: dict[str, DataFrame], folder: str) -> None:
    for name, df in targets.items():
        write_parquet(df, f"{folder}/{HANDOFF_FOLDERS[name]}")


def read_handoff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per target, reading the whole hand-off tree recursively once and
    telling targets apart by the folder each file sits in."""
    names = "|".join(HANDOFF_FOLDERS)
    files = read_parquet_tree(spark, folder).select(F.col("_metadata.file_path").alias("path"))
    counts = (files.select(F.regexp_extract("path", f"/({names})/", 1).alias("table_name"))
              .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows")))
    targets = spark.createDataFrame([(name,) for name in HANDOFF_FOLDERS], "table_name string")
    return targets.join(counts, "table_name", "left").select("table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def read_handoff_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_tree(spark, f"{folder}/{HANDOFF_FOLDERS[name]}")


def run_star_parquet_handoff(spark: SparkSession, base: str) -> DataFrame:
    folder = f"{run_folder(spark, 'star_handoff')}/handoff"
    write_handoff(star_targets(spark, base), folder)
    return read_handoff_counts(spark, folder)


# Days of the default extract period staged one at a time.
FIRST_DAY = dt.date(2025, 3, 1)
LAST_DAY = dt.date(2025, 3, 21)
# Columns the daily staging table is read back with.
DAILY_COLUMNS = ["data_app", "ac_co_nr", "ac_intrl_id", "id_car", "co_car", "jo_pstd_am", "tc_updt_ts", "tr_dt"]


def stage_days(raw: DataFrame, days: list[dt.date], folder: str) -> str:
    """Stage the given days, each from midnight to midnight, in one pass over the raw
    feed, and commit them.

    The rows go to the run's own folder, split by day; the run is committed by
    writing its day-log records only after the rows are complete.  Readers take
    the latest committed run of each day, so a rerun of a day replaces its
    earlier rows without deleting them, a run that died before committing is
    never read, and concurrent runs never share an output folder."""
    spark = raw.sparkSession
    run_id = f"r{uuid.uuid4().hex}"
    lo, hi = f"{min(days)} 00:00:00", f"{max(days) + dt.timedelta(days=1)} 00:00:00"
    staged = stage_card_feed(raw, lo, hi, hi_inclusive=False).withColumn("load_day", F.to_date("tc_updt_ts"))
    write_parquet(staged.filter(F.col("load_day").isin(days)), f"{folder}/stg_card_feed_daily/run_id={run_id}",
                  partition_by=["load_day"])
    log = spark.createDataFrame([(day,) for day in days], "load_day date").withColumn("completed_at", F.current_timestamp())
    write_parquet(log, f"{folder}/stg_card_feed_days/run_id={run_id}")
    return run_id


def read_daily_staging(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """The staging table as committed: per day, the rows of its latest run.  With the
    ``schema`` of a staged row, a table whose days are all empty can be read too."""
    log = spark.read.parquet(f"{folder}/stg_card_feed_days")
    latest = log.groupBy("load_day").agg(F.max_by("run_id", "completed_at").alias("run_id"))
    fields = T.StructType([*schema]).add("run_id", "string").add("load_day", "date") if schema else None
    table = (spark.read.schema(fields) if fields else spark.read).parquet(f"{folder}/stg_card_feed_daily")
    return table.join(latest, ["load_day", "run_id"], "left_semi")


def completed_days(spark: SparkSession, folder: str) -> list[dt.date]:
    log = read_if_present(lambda: spark.read.parquet(f"{folder}/stg_card_feed_days"))
    return [] if log is None else sorted(r[0] for r in log.select("load_day").distinct().collect())


def card_feed_daily_append(raw: DataFrame, folder: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                           rerun: dt.date | None = dt.date(2025, 3, 10)) -> DataFrame:
    """Stage every day of the period not yet completed, then run ``rerun``
    again as after a stop; return the committed staging table.  A backfill of
    many days reads the raw feed once."""
    spark = raw.sparkSession
    done = set(completed_days(spark, folder))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    pending = [day for day in days if day not in done]
    if pending:
        stage_days(raw, pending, folder)
    if rerun is not None:
        stage_days(raw, [rerun], folder)
    return read_daily_staging(spark, folder, stage_card_feed(raw).schema).select(*DAILY_COLUMNS)


def run_card_feed_daily_append(spark: SparkSession, base: str) -> DataFrame:
    return card_feed_daily_append(read_table(spark, base, "raw_card_feed"), run_folder(spark, "daily_append"))


# --------------------------------------------------------------------------- DuckDB cross-checks

EXPORT_DIM_CUSTOMER_CSV_SQL = f"""
SELECT CAST(id_customer AS VARCHAR) AS id_customer, te_full_name, CAST(nu_age AS VARCHAR) AS nu_age,
       strftime(dt_start, '%Y-%m-%d') AS dt_start, strftime(dt_end, '%Y-%m-%d') AS dt_end,
       CAST(fl_active AS VARCHAR) AS fl_active
FROM ({star.DIM_CUSTOMER_HISTORY_SQL})"""

STAR_PARQUET_HANDOFF_SQL = f"""
SELECT table_name, n_rows FROM ({star.LOAD_STAR_SCHEMA_SQL})"""


def _daily_sql() -> str:
    from ledgerloom.plans.feed import staged_feed_sql
    window = ">= TIMESTAMP '2025-03-01 00:00:00' AND try_strptime(trim(tc_updt_ts, ' ' || chr(9)), " \
             "'%Y-%m-%d-%H.%M.%S.%f') < TIMESTAMP '2025-03-22 00:00:00'"
    return f"SELECT {', '.join(DAILY_COLUMNS)} FROM ({staged_feed_sql(window)})"


CARD_FEED_DAILY_APPEND_SQL = _daily_sql()
