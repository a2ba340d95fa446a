"""Table changes as DataFrame rewrites.

Plain Parquet tables have no UPDATE, DELETE or constraints, so each statement
becomes a transformation whose result is written as the table's new version.
Conditions follow SQL: a row whose condition is unknown (NULL) is neither
updated nor deleted, and passes a CHECK constraint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def insert_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """``INSERT ... VALUES``: the table's rows plus literal rows, typed by the
    table's schema."""
    return df.unionByName(df.sparkSession.createDataFrame(rows, df.schema))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``: one projection, no shuffle."""
    hit = _true(cond)
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE ... WHERE``: keeps rows whose condition is false or unknown."""
    return df.filter(~_true(cond))


def check_flag(cond: Column) -> Column:
    """A CHECK constraint passes unless its condition is false."""
    return F.coalesce(cond, F.lit(True))


def enforce_check(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows under a CHECK constraint."""
    ok = check_flag(cond)
    return df.filter(ok), df.filter(~ok)


def enforce_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest row by its other columns.  The choice is
    repeatable whatever the partitioning, and the aggregate combines map-side,
    so a key with many rows never reaches one task whole."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def fill_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Missing values take a default: NULLs in existing columns are filled and
    absent columns are added with the default."""
    filled = [F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c) for c in df.columns]
    added = [v.alias(c) for c, v in defaults.items() if c not in df.columns]
    return df.select(*filled, *added)


def computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.withColumn(name, expr)


def derive_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add or replace columns from Spark SQL expressions, in one projection."""
    return df.withColumns({name: F.expr(text) for name, text in expressions.items()})
