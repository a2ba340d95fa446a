"""Table lifecycle, views and row-level statements over the staging tables.

Each statement job writes the changed table as a new version in a warehouse
folder and returns it read back; the staging input is never modified.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import table_ops as ops
from ledgerloom.plans.star import dim_customer
from ledgerloom.plans.staging_checks import AGE_MAX, AGE_MIN
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Columns of the customer dimension table, as DDL.
DIM_CUSTOMER_DDL = ("id_customer BIGINT, te_full_name STRING, nu_age INT, dt_start DATE, dt_end DATE, "
                    "fl_active INT")
# Literal account rows added by the insert example.
NEW_ACCOUNTS = [
    (1, "ACCT000000001", dt.date(2025, 3, 20), dt.date(2025, 3, 21)),
    (2, "CORP000000002", dt.date(2025, 3, 21), dt.date(2025, 3, 21)),
    (3, None, None, dt.date(2025, 3, 21)),
]
# Run date standing in for today when defaults are filled.
RUN_DATE = dt.date(2025, 3, 21)

LIFECYCLE_SCHEMA = "step string, table_exists boolean, n_rows bigint"


def _stg(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def table_lifecycle(spark: SparkSession, stg_customer: DataFrame, location: str) -> DataFrame:
    """Create a managed customer-dimension table in a database stored at
    ``location``, fill it with the first load, truncate it and drop it,
    recording after each step whether it exists and how many rows it holds."""
    db = f"lifecycle_{uuid.uuid4().hex[:10]}"
    table = f"{db}.dim_customer"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")
    steps = []
    try:
        spark.sql(f"CREATE TABLE {table} ({DIM_CUSTOMER_DDL}) USING parquet")
        steps.append(("create", spark.catalog.tableExists(table), spark.table(table).count()))
        first = stg_customer.agg(F.min("load_date")).first()[0]
        first_load = dim_customer(stg_customer.filter(F.col("load_date") == F.lit(first)))
        first_load.select(*spark.table(table).columns).write.insertInto(table)
        steps.append(("insert", spark.catalog.tableExists(table), spark.table(table).count()))
        spark.sql(f"TRUNCATE TABLE {table}")
        steps.append(("truncate", spark.catalog.tableExists(table), spark.table(table).count()))
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        steps.append(("drop", spark.catalog.tableExists(table), None))
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    return spark.createDataFrame(steps, LIFECYCLE_SCHEMA)


def run_table_lifecycle(spark, base):
    return table_lifecycle(spark, _stg(spark, base, "stg_customer"), run_folder(spark, "lifecycle"))


def customer_names_view(spark: SparkSession, stg_customer: DataFrame) -> DataFrame:
    """Define a view over the latest load, read it, drop it.  The returned
    DataFrame keeps the plan the view resolved to, so it stays valid."""
    suffix = uuid.uuid4().hex[:10]
    base_view, view = f"stg_customer_{suffix}", f"customer_names_{suffix}"
    stg_customer.createOrReplaceTempView(base_view)
    try:
        spark.sql(f"CREATE TEMPORARY VIEW {view} AS SELECT customer_id, name, surname FROM {base_view} "
                  f"WHERE load_date = (SELECT max(load_date) FROM {base_view})")
        rows = spark.sql(f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        spark.catalog.dropTempView(base_view)
    return rows


def run_customer_names_view(spark, base):
    return customer_names_view(spark, _stg(spark, base, "stg_customer"))


def _rewrite(spark: SparkSession, job: str, table: str, df: DataFrame) -> DataFrame:
    return Warehouse(spark, run_folder(spark, job)).overwrite(df, table)


def run_insert_accounts(spark, base):
    return _rewrite(spark, "insert_accounts", "stg_account",
                    ops.insert_rows(_stg(spark, base, "stg_account"), NEW_ACCOUNTS))


def nullify_invalid_ages(stg_customer: DataFrame) -> DataFrame:
    age = F.col("age")
    return ops.update_where(stg_customer, (age < AGE_MIN) | (age > AGE_MAX), {"age": F.lit(None).cast("int")})


def run_nullify_invalid_ages(spark, base):
    return _rewrite(spark, "nullify_ages", "stg_customer", nullify_invalid_ages(_stg(spark, base, "stg_customer")))


def delete_zero_amounts(stg_transactions: DataFrame) -> DataFrame:
    return ops.delete_where(stg_transactions, F.col("amount") == 0)


def run_delete_zero_amounts(spark, base):
    return _rewrite(spark, "delete_zero", "stg_transactions",
                    delete_zero_amounts(_stg(spark, base, "stg_transactions")))


def dedupe_customer_loads(stg_customer: DataFrame) -> DataFrame:
    return ops.enforce_unique(stg_customer, ["customer_id", "load_date"]).select(
        "customer_id", "load_date", "name", "surname", "age")


def run_dedupe_customer_loads(spark, base):
    return dedupe_customer_loads(_stg(spark, base, "stg_customer"))


def transaction_amount_check(spark: SparkSession, stg_transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split rows under CHECK (amount > 0): accepted rows to the table,
    rejects apart; return every row with its ``accepted`` flag."""
    accepted, rejected = ops.enforce_check(stg_transactions, F.col("amount") > 0)
    kept = warehouse.overwrite(accepted, "stg_transactions")
    rejects = warehouse.overwrite(rejected, "stg_transactions_rejected")
    return kept.withColumn("accepted", F.lit(True)).unionByName(rejects.withColumn("accepted", F.lit(False)))


def run_transaction_amount_check(spark, base):
    warehouse = Warehouse(spark, run_folder(spark, "amount_check"))
    return transaction_amount_check(spark, _stg(spark, base, "stg_transactions"), warehouse)


def fill_creation_dates(stg_account: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    return ops.fill_defaults(stg_account, {"creation_date": F.lit(run_date).cast("date")})


def run_fill_creation_dates(spark, base):
    return fill_creation_dates(_stg(spark, base, "stg_account"))


# --------------------------------------------------------------------------- DuckDB cross-checks

INSERT_ACCOUNTS_SQL = """
SELECT * FROM stg_account UNION ALL
SELECT * FROM (VALUES (1::BIGINT, 'ACCT000000001', DATE '2025-03-20', DATE '2025-03-21'),
                      (2::BIGINT, 'CORP000000002', DATE '2025-03-21', DATE '2025-03-21'),
                      (3::BIGINT, NULL, NULL, DATE '2025-03-21'))"""
NULLIFY_INVALID_AGES_SQL = ("SELECT customer_id, name, surname, CASE WHEN age < 1 OR age > 119 THEN NULL ELSE age END "
                            "AS age, load_date FROM stg_customer")
DELETE_ZERO_AMOUNTS_SQL = "SELECT * FROM stg_transactions WHERE amount IS NULL OR amount <> 0"
TRANSACTION_AMOUNT_CHECK_SQL = "SELECT *, coalesce(amount > 0, true) AS accepted FROM stg_transactions"
FILL_CREATION_DATES_SQL = ("SELECT account_id, account_code, coalesce(creation_date, DATE '2025-03-21') AS "
                           "creation_date, load_date FROM stg_account")
CUSTOMER_NAMES_VIEW_SQL = ("SELECT customer_id, name, surname FROM stg_customer "
                           "WHERE load_date = (SELECT max(load_date) FROM stg_customer)")
TABLE_LIFECYCLE_SQL = """
WITH first AS (SELECT * FROM stg_customer WHERE load_date = (SELECT min(load_date) FROM stg_customer)),
d AS (SELECT DISTINCT customer_id, concat_ws(' ', name, surname) AS te_full_name, age FROM first),
k AS (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1)
SELECT * FROM (VALUES ('create', true, 0::BIGINT), ('truncate', true, 0::BIGINT), ('drop', false, NULL::BIGINT))
       AS t(step, table_exists, n_rows)
UNION ALL SELECT 'insert', true, count(*) FROM k"""
