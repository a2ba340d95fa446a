"""Relational databases over JDBC: partitioned reads, pushed-down extracts and
appends.

A JDBC read without partitioning runs in one task; give a numeric column and
bounds so Spark splits the read into ``num_partitions`` range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip.
FETCH_SIZE = 10_000


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, fetch_size: int = FETCH_SIZE) -> DataFrame:
    """A database table or a parenthesised subquery (``(SELECT ...) q``)."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def feed_extract_query(table: str, lo: str, hi: str) -> str:
    """Subquery selecting the feed rows whose trimmed update stamp lies in
    [lo, hi], run inside the source database so only the window travels.
    Stamps are compared as text in their fixed-width ``yyyy-MM-dd-HH.mm.ss``
    layout, which orders like time."""
    lo_text = lo.replace(" ", "-").replace(":", ".")
    hi_text = hi.replace(" ", "-").replace(":", ".")
    stamp = "TRIM(REPLACE(tc_updt_ts, '\t', ' '))"
    return f"(SELECT * FROM {table} WHERE {stamp} >= '{lo_text}' AND {stamp} <= '{hi_text}.999999') feed_window"


def extract_feed(spark: SparkSession, url: str, table: str, lo: str, hi: str,
                 properties: dict | None = None, **partitioning) -> DataFrame:
    """Extract the feed window from the source database (the window filter
    runs in the database; staging applies the exact parse afterwards)."""
    return read_jdbc(spark, url, feed_extract_query(table, lo, hi), properties, **partitioning)
