"""Named input tables stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All rows and columns of table ``name`` under ``base``.

    Reading is lazy: Catalyst prunes columns and pushes filters into the scan of
    whatever the caller finally selects.
    """
    return spark.read.parquet(table_path(base, name))
