"""Staging loads split into clean rows and rejected rows with the rules each one breaks.

The rules are those of the staging validation, applied to single rows.  Rows equal in all
columns count once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.cards import card_token, mask_pan_fixed
from ledgerloom.functions.text import strip_ws
from ledgerloom.operators.quality import Rule, complete, join_present
from ledgerloom.plans.staging_checks import STAGING_TABLES, age_range_rule, created_rule, expiry_rule
from ledgerloom.session import run_concurrently, run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TableRules:
    """Rules of one staging table: conditions on single rows, columns that no other row of
    the load may share a value of, and references as (column, parent table)."""
    rows: tuple[Rule, ...] = ()
    unique: tuple[tuple[str, str], ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()


def table_rules() -> dict[str, TableRules]:
    return {
        "stg_customer": TableRules((complete("customer_name_complete", "name"), complete("customer_surname_complete", "surname"),
                                    age_range_rule()), (("customer_pk", "customer_id"),)),
        "stg_account": TableRules((complete("account_code_complete", "account_code"), complete("account_created_complete", "creation_date"),
                                   created_rule()), (("account_pk", "account_id"), ("account_code_unique", "account_code"))),
        "stg_acc_cust": TableRules(references=(("acc_cust_customer_fk", "customer_id", "stg_customer"),
                                               ("acc_cust_account_fk", "account_id", "stg_account"))),
        "stg_cards": TableRules((complete("card_pan_complete", "pan"), expiry_rule()), (("card_pan_unique", "pan"),),
                                (("card_account_fk", "account_id", "stg_account"), ("card_customer_fk", "customer_id", "stg_customer"))),
        "stg_transactions": TableRules((complete("transaction_amount_complete", "amount"),), (("transaction_pk", "transaction_id"),),
                                       (("transaction_card_fk", "pan", "stg_cards"), ("transaction_account_fk", "account_id", "stg_account"),
                                        ("transaction_customer_fk", "customer_id", "stg_customer"))),
    }


def compared(column: str) -> Column:
    """Card numbers compare without padding, all other values as they are."""
    return strip_ws(column) if column == "pan" else F.col(column)


def broken_rules(name: str, tables: dict[str, DataFrame], rules: TableRules) -> DataFrame:
    """The distinct rows of a staging table with ``rules``, the names of the rules each row
    breaks, sorted and joined by commas.

    Shared values and parents are looked up in tables with one row per value, so a frequent
    value never multiplies rows; rows without a value are not looked up."""
    rows = tables[name].distinct()
    broken = [F.when(F.col(r.columns[0]).isNull() if r.kind == "complete" else r.fails, F.lit(r.name)) for r in rules.rows]
    for rule, column in rules.unique:
        shared = (rows.groupBy("load_date", compared(column).alias("_value")).agg(F.count("*").alias("n"))
                  .filter(F.col("_value").isNotNull() & (F.col("n") > 1)).select("load_date", "_value", F.lit(True).alias(f"_{rule}")))
        rows = join_present(rows.withColumn("_value", compared(column)), shared, ["load_date", "_value"], ["_value"]).drop("_value")
        broken.append(F.when(F.col(f"_{rule}"), F.lit(rule)))
    for rule, column, parent in rules.references:
        parents = tables[parent].select("load_date", compared(column).alias("_value")).distinct().withColumn(f"_{rule}", F.lit(True))
        rows = join_present(rows.withColumn("_value", compared(column)), parents, ["load_date", "_value"], ["_value"]).drop("_value")
        broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{rule}").isNull(), F.lit(rule)))
    return rows.select(*tables[name].columns, F.array_join(F.array_sort(F.array_compact(F.array(*broken))), ",").alias("rules"))


def split_staging(tables: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write ``<table>_split`` for every staging table, clean rows below ``clean=true`` and
    rejected rows with their rules below ``clean=false``, in one pass each.  Returns the
    rows per table, load and combination of broken rules ('' for clean rows).

    The written tables hold tokens and masks instead of card numbers."""
    def split(name: str, rules: TableRules) -> DataFrame:
        rows = broken_rules(name, tables, rules).withColumn("clean", F.col("rules") == "")
        if "pan" in rows.columns:
            rows = rows.withColumns({"id_car": card_token("pan"), "co_car": mask_pan_fixed("pan")}).drop("pan")
        written = warehouse.overwrite(rows, f"{name}_split", partition_by=["clean"])
        return written.groupBy(F.lit(name).alias("table_name"), "load_date", "rules").agg(F.count("*").alias("n_rows"))

    return reduce(DataFrame.unionByName, run_concurrently([lambda n=n, r=r: split(n, r) for n, r in table_rules().items()]))


def run_staging_split(spark: SparkSession, base: str) -> DataFrame:
    return split_staging({n: read_table(spark, base, n) for n in STAGING_TABLES}, Warehouse(spark, run_folder(spark, "staging_split")))


# --------------------------------------------------------------------------- DuckDB cross-check

_PAN = "trim(pan, ' ' || chr(9))"
_CONDITIONS = {
    "stg_customer": {"customer_name_complete": "name IS NULL", "customer_surname_complete": "surname IS NULL",
                     "customer_age_range": "age NOT BETWEEN 1 AND 119"},
    "stg_account": {"account_code_complete": "account_code IS NULL", "account_created_complete": "creation_date IS NULL",
                    "account_created_before_load": "creation_date > load_date"},
    "stg_acc_cust": {}, "stg_cards": {"card_pan_complete": "pan IS NULL", "card_expiry_after_load": "expiration_date <= load_date"},
    "stg_transactions": {"transaction_amount_complete": "amount IS NULL"},
}
_UNIQUE = {"stg_customer": {"customer_pk": "customer_id"}, "stg_account": {"account_pk": "account_id", "account_code_unique": "account_code"},
           "stg_acc_cust": {}, "stg_cards": {"card_pan_unique": _PAN}, "stg_transactions": {"transaction_pk": "transaction_id"}}
_PARENTS = {"stg_acc_cust": {"acc_cust_customer_fk": ("customer_id", "stg_customer"), "acc_cust_account_fk": ("account_id", "stg_account")},
            "stg_cards": {"card_account_fk": ("account_id", "stg_account"), "card_customer_fk": ("customer_id", "stg_customer")},
            "stg_transactions": {"transaction_card_fk": (_PAN, "stg_cards"), "transaction_account_fk": ("account_id", "stg_account"),
                                 "transaction_customer_fk": ("customer_id", "stg_customer")}}


def _split_sql(table: str) -> str:
    tests = dict(_CONDITIONS[table])
    tests |= {rule: f"{c} IS NOT NULL AND count(*) OVER (PARTITION BY load_date, {c}) > 1" for rule, c in _UNIQUE[table].items()}
    tests |= {rule: f"{c} IS NOT NULL AND (load_date, {c}) NOT IN (SELECT (load_date, {c}) FROM {parent} WHERE {c} IS NOT NULL)"
              for rule, (c, parent) in _PARENTS.get(table, {}).items()}
    flags = ", ".join(f"CASE WHEN {test} THEN '{rule}' END" for rule, test in sorted(tests.items()))
    return (f"SELECT '{table}' AS table_name, load_date, rules, count(*) AS n_rows FROM "
            f"(SELECT load_date, concat_ws(',', {flags}) AS rules FROM (SELECT DISTINCT * FROM {table})) GROUP BY load_date, rules")


STAGING_SPLIT_SQL = "\nUNION ALL\n".join(_split_sql(t) for t in _CONDITIONS)
