"""Synthetic customer stand-in and the fan-out of the customer load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import quality as q
from ledgerloom.operators.distribute import OutputRule, distribute
from ledgerloom.operators.generate import ColumnRule, generate_columns
from ledgerloom.operators.scd2 import split_load_conflicts
from ledgerloom.plans.staging_checks import customer_rules, latest_load
from ledgerloom.session import run_folder
from ledgerloom.sources.files import write_parquet
from ledgerloom.sources.tables import read_table

# Column rules of the synthetic customer table.
CUSTOMER_DATA_RULES = {
    "full_name": ColumnRule("full_name"),
    "email": ColumnRule("email"),
    "age": ColumnRule("int", 18, 120),
    "registration_date": ColumnRule("date", dt.date(2020, 1, 1), dt.date(2024, 12, 31)),
}
SEED = 7
# Column rules of the standalone customer table: unique ids in 1000..9999, so
# at most 9,000 rows.
CUSTOMER_TABLE_RULES = {"customer_id": ColumnRule("unique_int", 1000, 9999), **CUSTOMER_DATA_RULES}


def generate_customer_data(stg_customer: DataFrame, seed: int = SEED) -> DataFrame:
    """One synthetic row per distinct staged customer id; only the id comes
    from staging."""
    ids = stg_customer.select("customer_id").distinct()
    return generate_columns(ids, "customer_id", CUSTOMER_DATA_RULES, seed)


def run_generate_customer_data(spark: SparkSession, base: str) -> DataFrame:
    return generate_customer_data(read_table(spark, base, "stg_customer"))


def customer_outputs(stg_acc_cust: DataFrame) -> list[OutputRule]:
    holders = latest_load(stg_acc_cust).filter(F.col("account_id").isNotNull()).select(
        "customer_id", "account_id").distinct()
    return [
        OutputRule("names", "customers-names", ["customer_id", "name", "surname"],
                   {"te_full_name": "concat_ws(' ', name, surname)"}),
        OutputRule("ages", "customers-ages", ["customer_id", "age"],
                   {"age_band": "CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN 'under 30' "
                                "WHEN age < 60 THEN '30-59' ELSE '60+' END"},
                   write_format="csv", write_options={"header": "true"}, naming_convention="export"),
        OutputRule("holdings", "customers-accounts", ["customer_id", "load_date"],
                   external_data=holders, join_on=["customer_id"], join_how="inner",
                   partition_by=["load_date"]),
    ]


def distribute_outputs(stg_customer: DataFrame, stg_acc_cust: DataFrame, folder: str) -> DataFrame:
    """Validate the latest customer load (one row per customer id, ids present), then
    fan it out to the configured outputs.  Rows without an id and rows that contradict
    each other about a customer are written to ``rejected`` instead."""
    latest = latest_load(stg_customer)
    gate = {r["rule"]: r["status"] for r in q.run_suite(latest, customer_rules()[:2]).collect()}
    validated = latest
    if any(status != "passed" for status in gate.values()):
        tracked = [c for c in latest.columns if c not in ("customer_id", "load_date")]
        validated, conflicts = split_load_conflicts(latest.filter(F.col("customer_id").isNotNull()), "customer_id", tracked)
        rejected = conflicts.select(*latest.columns).unionByName(latest.filter(F.col("customer_id").isNull()))
        write_parquet(rejected, f"{folder}/rejected")
    return distribute(validated, customer_outputs(stg_acc_cust), folder)


def run_distribute_outputs(spark: SparkSession, base: str) -> DataFrame:
    return distribute_outputs(read_table(spark, base, "stg_customer"), read_table(spark, base, "stg_acc_cust"),
                              run_folder(spark, "distribute"))
