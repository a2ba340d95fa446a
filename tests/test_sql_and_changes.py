"""Plain SQL queries and table-change jobs against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import plain_sql, star, table_changes
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


SQL_QUERIES = ["sql_customers_in_countries", "sql_orders_not_status", "sql_orders_with_customers",
               "sql_products_with_category", "sql_customers_per_country", "sql_order_totals_by_year",
               "sql_employee_by_id", "sql_all_employees", "sql_customer_names", "sql_distinct_supplier_countries",
               "sql_count_products", "sql_average_price", "sql_orders_since", "sql_products_above_price",
               "sql_employees_in_department", "customer_full_name_strict", "sale_total_price"]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_plain_query(spark, medium, con, name):
    df = getattr(plain_sql, f"run_{name}")(spark, medium)
    assert_same(df, con, getattr(plain_sql, f"{name.upper()}_SQL"))


def test_employee_id_is_bound_not_spliced(spark, medium):
    customer = read_table(spark, medium, "customer")
    # A bound value is compared as one literal: it either fails to convert or
    # matches nothing; it can never widen the filter.
    try:
        n = plain_sql.employee_by_id(spark, customer, "42 OR 1=1").count()
    except Exception as err:
        assert "CAST_INVALID_INPUT" in str(err)
    else:
        assert n == 0


@pytest.mark.parametrize("name", ["insert_accounts", "nullify_invalid_ages", "delete_zero_amounts",
                                  "transaction_amount_check", "fill_creation_dates", "customer_names_view"])
def test_statement(spark, medium, con, name):
    df = getattr(table_changes, f"run_{name}")(spark, medium)
    assert_same(df, con, getattr(table_changes, f"{name.upper()}_SQL"))


def test_view_is_gone_after_the_job(spark, medium):
    before = {t.name for t in spark.catalog.listTables()}
    table_changes.run_customer_names_view(spark, medium).count()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_dedupe_survivor_is_repeatable(spark, medium):
    stg = read_table(spark, medium, "stg_customer")
    a = table_changes.dedupe_customer_loads(stg)
    b = table_changes.dedupe_customer_loads(stg.repartition(7, "name"))
    rows_a, rows_b = set(a.collect()), set(b.collect())
    assert rows_a == rows_b
    assert a.count() == stg.select("customer_id", "load_date").distinct().count()
    inputs = set(stg.select("customer_id", "load_date", "name", "surname", "age").collect())
    assert rows_a <= inputs


def test_table_lifecycle(spark, medium):
    rows = {r["step"]: r for r in table_changes.run_table_lifecycle(spark, medium).collect()}
    stg = read_table(spark, medium, "stg_customer")
    first = stg.agg(F.min("load_date")).first()[0]
    n_first = star.dim_customer(stg.filter(F.col("load_date") == F.lit(first))).count()
    assert [(rows[s]["table_exists"], rows[s]["n_rows"]) for s in ("create", "insert", "truncate", "drop")] == \
        [(True, 0), (True, n_first), (True, 0), (False, None)]
