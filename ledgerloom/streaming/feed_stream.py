"""Card feed as a stream.

Staging is stateless, so each micro-batch is the batch staging of its rows;
the file sink records committed batches in its metadata log and the source
records consumed files in the checkpoint, so a stopped and restarted stream
neither loses nor repeats rows.  The completeness monitor keeps its running
counts in the state store of a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.quality import COMPLETENESS, status_of
from ledgerloom.functions.dates import parse_stamp
from ledgerloom.plans.feed import STAGED_FEED_SQL, feed_window, stage_card_feed, stage_rows
from ledgerloom.session import run_folder

STREAM_COLUMNS = ["ac_co_nr", "ac_intrl_id", "id_car", "co_car", "jo_pstd_am", "tc_updt_ts"]
# Time after which a staged row may be forgotten; longer than the extract window.
RESEND_LIMIT = "30 days"
# Completeness rules of the feed monitor: rule name and checked raw column.
MONITOR_RULES = [("card_number_complete", "jo_pstg_id"), ("posted_amount_complete", "jo_pstd_am"),
                 ("transaction_date_complete", "tr_dt")]


def table_glob(base: str, name: str) -> str:
    """A path pattern matching a table's Parquet data whether it is stored as
    one file or as a folder of files (stream sources need a pattern or folder)."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_feed_stream(spark: SparkSession, source: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stage_feed_stream(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stage every available raw file and append the staged rows to ``sink``;
    returns when all input available at start has been processed."""
    staged = stage_card_feed(read_feed_stream(spark, source, schema, max_files_per_trigger))
    query = (staged.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()


def without_resent_rows(raw: DataFrame, limit: str = RESEND_LIMIT) -> DataFrame:
    """Staged rows of a stream of raw rows, each raw row once.

    A row is sent again if it equals an earlier one in every raw column.  The state holds a
    digest and the update stamp of each staged row, never its card number, until the stamp
    is older than the newest one by more than ``limit``; rows that arrive later than that
    are left out.  Update stamps outside the extract window do not move that limit."""
    kept = feed_window(raw)
    digest = F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("_digest")
    staged = stage_rows(kept.withColumns({"_digest": digest, "_stamp": parse_stamp("tc_updt_ts")}), keep=["_digest", "_stamp"])
    return staged.withWatermark("_stamp", limit).dropDuplicates(["_digest", "_stamp"]).drop("_digest", "_stamp")


def stage_unique_feed_stream(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, limit: str = RESEND_LIMIT) -> None:
    """Like ``stage_feed_stream``, but rows that the source sends again are dropped, also
    when the stream was stopped and started again in between."""
    staged = without_resent_rows(read_feed_stream(spark, source, schema, max_files_per_trigger), limit)
    query = (staged.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()


def run_feed_stream_unique(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "feed_stream_unique")
    source = table_glob(base, "raw_card_feed")
    stage_unique_feed_stream(spark, source, spark.read.parquet(source).schema, f"{folder}/staged", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/staged").select(*STREAM_COLUMNS, "tr_dt")


def run_card_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "feed_stream")
    schema = spark.read.parquet(f"{base.rstrip('/')}/raw_card_feed.parquet").schema
    stage_feed_stream(spark, table_glob(base, "raw_card_feed"), schema, f"{folder}/staged", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/staged").select(*STREAM_COLUMNS)


def monitor_counts(raw: DataFrame) -> DataFrame:
    """Running totals: all rows and NULLs per monitored column (one state row)."""
    return raw.agg(F.count(F.lit(1)).alias("total_count"),
                   *[F.count_if(F.col(c).isNull()).alias(rule) for rule, c in MONITOR_RULES])


def monitor_results(counts: DataFrame) -> DataFrame:
    """Turn the totals row into one completeness result per rule."""
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                               F.col(rule).alias("failed_count")) for rule, c in MONITOR_RULES])
    rows = counts.select("total_count", F.inline(pairs))
    return rows.select("rule", F.lit(COMPLETENESS).alias("dimension"), "column_name",
                       status_of(F.col("failed_count")).alias("status"), "failed_count", "total_count")


def monitor_feed_stream(spark: SparkSession, source: str, schema: T.StructType, results: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Update the completeness results after every micro-batch; the running
    counts live in the checkpointed state of the streaming aggregation."""
    counts = monitor_counts(read_feed_stream(spark, source, schema, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Append-only: each batch adds its totals; readers take the newest batch.
        monitor_results(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(results)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_dq_feed_stream_monitor(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "feed_monitor")
    schema = spark.read.parquet(f"{base.rstrip('/')}/raw_card_feed.parquet").schema
    monitor_feed_stream(spark, table_glob(base, "raw_card_feed"), schema, f"{folder}/results",
                        f"{folder}/checkpoint")
    return latest_results(spark, f"{folder}/results")


def latest_results(spark: SparkSession, results: str) -> DataFrame:
    """The monitor's results after its newest micro-batch, one row per rule: a batch
    replayed after a stop has written the same totals twice."""
    table = spark.read.parquet(results)
    return table.filter(F.col("batch_id") == table.select(F.max("batch_id")).scalar()).drop("batch_id").dropDuplicates(["rule"])


# --------------------------------------------------------------------------- DuckDB cross-checks

DQ_FEED_STREAM_MONITOR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, 'completeness' AS dimension, '{c}' AS column_name, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'passed' ELSE 'failed' END AS status, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failed_count, count(*) AS total_count FROM raw_card_feed"
    for rule, c in MONITOR_RULES)

CARD_FEED_STREAM_SQL = f"SELECT {', '.join(STREAM_COLUMNS)} FROM ({STAGED_FEED_SQL})"

_DISTINCT_FEED_SQL = STAGED_FEED_SQL.replace("FROM raw_card_feed", "FROM (SELECT DISTINCT * FROM raw_card_feed)")
FEED_STREAM_UNIQUE_SQL = f"SELECT {', '.join(STREAM_COLUMNS)}, tr_dt FROM ({_DISTINCT_FEED_SQL})"
