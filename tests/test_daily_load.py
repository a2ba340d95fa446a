"""Daily star loads, named policies, version links, customer groups and column profiles.
Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import daily_load, profiles, staging_checks, star, star_links
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse
from tests.compare import assert_same, duck

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 11)
SCHEMAS = {
    "stg_customer": "customer_id long, name string, surname string, age int, load_date date",
    "stg_account": "account_id long, account_code string, creation_date date, load_date date",
    "stg_acc_cust": "customer_id long, account_id long, load_date date",
    "stg_cards": "pan string, account_id long, customer_id long, expiration_date date, load_date date",
    "stg_transactions": "transaction_id long, pan string, account_id long, customer_id long, amount decimal(15,2), load_date date",
}


def staging(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def test_report_of_daily_runs(spark, tmp_path):
    trx = lambda key, amount, day: (key, "4000000000000002", 1, 1, Decimal(amount), day)
    tables = staging(
        spark,
        stg_customer=[(1, "Ann", "Lee", 30, D1), (2, "Bob", "Ray", 40, D1), (4, "Di", "Poe", 20, D1),
                      (1, "Ann", "Lee", 31, D2), (3, "Cy", "Fox", 50, D2), (4, "Di", "Poe", 20, D2), (4, "Di", "Poe", 21, D2)],
        stg_transactions=[trx(1, "5.00", D1), trx(2, "6.00", D1), trx(1, "5.00", D2), trx(2, "7.00", D2), trx(3, "8.00", D2)])
    del tables["stg_acc_cust"]
    first, copy = (Warehouse(spark, str(tmp_path / name)) for name in ("first", "copy"))
    report = daily_load.star_daily_load(tables, first, copy, str(tmp_path / "files")).collect()
    found = {(r["load_date"], r["table_name"]): tuple(r)[2:] for r in report}
    assert len(report) == 8 and found[D1, "dim_account"] == found[D2, "dim_cards"] == (0, 0, 0, 0, 0)
    assert found[D1, "dim_customer"] == (3, 0, 0, 0, 3) and found[D2, "dim_customer"] == (1, 1, 0, 2, 5)
    assert found[D1, "fact_transactions"] == (2, 0, 0, 0, 2) and found[D2, "fact_transactions"] == (1, 1, 1, 0, 3)
    assert first.read(f"dim_customer_quarantine/{D2}").count() == 2


def test_daily_runs_equal_the_rebuild(spark, small, tmp_path):
    tables = {t.staging: read_table(spark, small, t.staging) for t in [*daily_load.DIMENSIONS, daily_load.FACT]}
    first, copy = (Warehouse(spark, str(tmp_path / name)) for name in ("first", "copy"))
    folder = str(tmp_path / "files")
    daily_load.star_daily_load(tables, first, copy, folder)
    rebuilt = {"dim_customer": star.dim_customer(tables["stg_customer"]), "dim_account": star.dim_account(tables["stg_account"]),
               "dim_cards": star.dim_cards(tables["stg_cards"]), "fact_transactions": star.fact_transactions(tables["stg_transactions"])}
    expected = {name: sorted(map(str, rows.collect())) for name, rows in rebuilt.items()}
    content = lambda warehouse: {name: sorted(map(str, warehouse.read(name).select(*rebuilt[name].columns).collect())) for name in rebuilt}
    assert content(first) == content(copy) == expected
    days = sorted(first.notes("dim_customer"))
    repeated = daily_load.daily_run(tables, dt.date.fromisoformat(days[-1]), first, copy, folder)
    assert content(first) == content(copy) == expected and all(row[2] == row[3] == 0 for row in repeated)
    with pytest.raises(ValueError, match="earlier"):
        daily_load.daily_run(tables, dt.date.fromisoformat(days[0]), first, copy, folder)


def test_policies_halt_in_their_own_way(spark, tmp_path):
    good = dict(stg_customer=[(1, "Ann", "Lee", 30, D2)], stg_account=[(1, "CORP000000001", D1, D2)],
                stg_cards=[(" 4000000000000002", 1, 1, dt.date(2030, 1, 1), D2)])
    bad = dict(stg_customer=[(1, None, "Lee", 130, D2)], stg_account=[(1, "CORP000000001", None, D2)], stg_cards=good["stg_cards"])
    clean, halted = (Warehouse(spark, str(tmp_path / name)) for name in ("clean", "halted"))
    assert {r["status"] for r in staging_checks.dq_named_policies(staging(spark, **good), clean).collect()} == {"passed"}
    assert "pan" not in clean.read("stg_cards_published").columns and clean.exists("stg_acc_cust_published")
    found = staging_checks.dq_named_policies(staging(spark, **bad), halted).orderBy("policy", "rule_no").collect()
    assert [(r["status"], r["failed_count"], r["halted"]) for r in found] == [
        ("failed", 1, True), ("not_run", None, True), ("not_run", None, True),
        ("passed", 0, False), ("passed", 0, False), ("passed", 0, False),
        ("failed", 1, True), ("failed", 1, True), ("passed", 0, True)]
    assert not halted.exists("stg_customer_published")


def test_versions_behind_each_transaction(spark, medium):
    found = star_links.run_fact_dimension_versions(spark, medium)
    assert_same(found, duck(medium), star_links.FACT_DIMENSION_VERSIONS_SQL)
    assert found.filter(F.col("dt_card").isNotNull()).count() > 0


def test_customers_linked_through_chains(spark, tmp_path):
    holders = [(5, 10), (4, 10), (4, 10), (4, 11), (2, 11), (7, 12), (8, None), (9, None), (None, 12)]
    rows = spark.createDataFrame([(c, a, D2) for c, a in holders] + [(7, 10, D1)], SCHEMAS["stg_acc_cust"])
    found = {tuple(r) for r in star_links.linked_customers(rows, str(tmp_path / "links")).collect()}
    assert found == {(2, 2, 3), (4, 2, 3), (5, 2, 3), (7, 7, 1), (8, 8, 1), (9, 9, 1)}
    assert star_links.linked_customers(rows.limit(0), str(tmp_path / "none")).count() == 0


def test_column_profile(spark):
    rows = spark.createDataFrame([(1, "a"), (1, " \t"), (None, ""), (2, None), (3, "e\u0301 ")], "n int, `a.b` string")
    found = [tuple(r) for r in profiles.profile_columns(rows, "t").collect()]
    assert found == [("t", "n", 5, 1, 0, 3, None, None), ("t", "a.b", 5, 1, 2, 4, 0, 3)]
    assert [tuple(r)[2:] for r in profiles.profile_columns(rows.limit(0), "t").collect()] == [(0, 0, 0, 0, None, None)] * 2
