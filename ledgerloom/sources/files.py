"""Delimited files and Parquet trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect for hand-off files: RFC 4180 quoting (a quote inside a value is
# doubled), header line, NULL as an empty field, '' as a quoted empty value,
# and values kept exactly as stored (Spark trims on write unless told not to).
HANDOFF_CSV = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                   header: bool = False) -> DataFrame:
    """Lines of the text files below ``path``, split at every ``sep`` and bound to
    ``columns`` by position, all as text.

    With ``header`` the first line of each file is skipped, whatever it says.  Empty lines
    are skipped too.  Field text is kept as it is: empty fields stay empty and spaces stay.
    Missing fields are NULL, further fields are dropped."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if header:
        # A file is read in blocks, and only the one at its start holds the first line, as
        # the row with the smallest number of its task and file.
        row = F.monotonically_increasing_id()
        lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), row.alias("row"))
        first = lines.groupBy("file").agg(F.min(F.when(F.col("at") == 0, F.col("row"))).alias("first"))
        lines = lines.join(first, "file").filter(F.col("row") != F.col("first"))
    fields = F.split("value", f"\\Q{sep}\\E", -1)
    return (lines.filter(F.col("value") != "")
            .select(*[F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(columns)]))


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated files with a header line, quoted where needed."""
    df.write.mode(mode).options(**HANDOFF_CSV).csv(path)


# Marker no value holds; reading with it as the NULL text makes an unquoted
# empty field NULL while a quoted empty field stays ''.
NO_VALUE = "\u0000"


def read_delimited_text(spark: SparkSession, path: str) -> DataFrame:
    """Hand-off CSV read back with its header, every column as text: an empty
    field is NULL, a quoted empty value is ''."""
    return spark.read.options(**{**HANDOFF_CSV, "nullValue": NO_VALUE, "emptyValue": "", "multiLine": "true"}).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files anywhere below ``path``, nested folders included."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)
