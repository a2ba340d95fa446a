"""Column profiles of the input tables, the basis for choosing quality rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import read_table

PROFILED = ["stg_customer", "stg_account", "stg_acc_cust", "stg_cards", "stg_transactions", "stg_trx_dates",
            "raw_card_feed"]


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, blank texts, distinct values (an
    estimate with a relative error of about 1%) and text lengths in characters.

    One aggregate over one scan; no value is shown, as some columns hold card numbers."""

    def profile(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        length = F.char_length(value) if text else F.lit(None).cast("int")
        blank = F.btrim(value, F.lit(" \t")) == "" if text else F.lit(False)
        # A sketch is one binary buffer per column.  It skips empty text, hence the prefix.
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), 14)
        return F.struct(F.lit(field.name).alias("column_name"), F.count_if(value.isNull()).alias("n_null"),
                        F.count_if(blank).alias("n_blank"), F.hll_sketch_estimate(sketch).alias("n_distinct"),
                        F.min(length).alias("min_length"), F.max(length).alias("max_length"))

    found = table.agg(F.count("*").alias("n_rows"), F.array(*map(profile, table.schema)).alias("columns"))
    return (found.select(F.lit(name).alias("table_name"), "n_rows", F.inline("columns"))
            .select("table_name", "column_name", "n_rows", "n_null", "n_blank", "n_distinct", "min_length", "max_length"))


def run_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every staging table and of the raw card feed."""
    return reduce(DataFrame.unionByName, [profile_columns(read_table(spark, base, name), name) for name in PROFILED])
