"""Late loads, unreadable logs, rejected rows and clear card numbers, on rows made up for
the tests with their expected results written out."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerloom.operators.scd2 import scd2_merge
from ledgerloom.operators.upsert import merge_upsert
from ledgerloom.plans import feed, handoff, star, staging_checks, synthetic
from ledgerloom.sources.files import read_delimited_text, write_delimited
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 11), dt.date(2025, 3, 21)
TRX = "transaction_id long, pan string, account_id long, customer_id long, amount decimal(15,2), load_date date"
CUSTOMERS = "customer_id long, name string, surname string, age int, load_date date"


def test_unreadable_log_is_an_error(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite(spark.range(5), "t")
    log = tmp_path / "t" / "_versions"
    for name in os.listdir(log):
        if name.endswith(".json"):
            (log / name).write_bytes(b"broken")
            (log / f".{name}.crc").write_bytes(b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x00")
    with pytest.raises(Exception):
        Warehouse(spark, str(tmp_path)).append(spark.range(2), "t")
    assert not Warehouse(spark, str(tmp_path)).exists("absent")


def test_late_fact_load_is_refused(spark, tmp_path):
    row = lambda amount, day: spark.createDataFrame([(1, "4000000000000002", 1, 1, Decimal(amount), day)], TRX)
    warehouse = Warehouse(spark, str(tmp_path))
    star.upsert_fact_loads(warehouse, row("10.00", D3))
    with pytest.raises(ValueError, match="earlier"):
        star.upsert_fact_loads(warehouse, row("5.00", D2))
    assert warehouse.read("fact_transactions").first()["va_amount"] == Decimal("10.00")


def test_contradicting_customers_are_set_aside(spark, tmp_path):
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", 30, D1), (1, "Ann", "Lee", 31, D1), (2, "Bob", "Ray", 40, D1), (2, "Bob", "Ray", 40, D1),
         (None, "Cy", "Fox", 50, D1)], CUSTOMERS)
    holders = spark.createDataFrame([(2, 7, D1)], "customer_id long, account_id long, load_date date")
    found = {r["rule_name"]: r["n_rows"] for r in synthetic.distribute_outputs(customers, holders, str(tmp_path)).collect()}
    assert found == {"names": 1, "ages": 1, "holdings": 1}
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert sorted((r["customer_id"] or 0, r["age"]) for r in rejected) == [(0, 50), (1, 30), (1, 31)]


def test_quarantine_holds_no_clear_card_number(spark, medium):
    raw = feed.read_raw_feed(spark, medium)
    numbers = {r[0].strip() for r in raw.select("jo_pstg_id").distinct().collect() if r[0] and r[0].strip()}
    rows = feed.quarantine_rejects(feed.feed_window(raw)).collect()
    assert rows and not any(str(v).strip() in numbers for r in rows for v in r)


def test_card_numbers_compare_trimmed(spark, medium):
    tables = {n: read_table(spark, medium, n).limit(0) for n in ("stg_customer", "stg_account", "stg_acc_cust", "stg_transactions")}
    cards = spark.createDataFrame([("4000000000000002", 1, 1, D3, D1), (" 4000000000000002\t", 1, 1, D3, D1)],
                                  "pan string, account_id long, customer_id long, expiration_date date, load_date date")
    found = staging_checks.validate_staging(stg_cards=cards, **tables).filter("rule = 'card_pan_unique'").first()
    assert (found["failed_count"], found["total_count"]) == (1, 2)


def test_line_breaks_survive_csv(spark, tmp_path):
    write_delimited(spark.createDataFrame([(1, "Ann\nLee"), (2, 'B, "x"')], "id int, name string"), str(tmp_path / "out"))
    back = read_delimited_text(spark, str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in back) == [("1", "Ann\nLee"), ("2", 'B, "x"')]


def test_empty_target_is_counted(spark, tmp_path):
    targets = {name: spark.range(n) for n, name in enumerate(handoff.HANDOFF_FOLDERS)}
    handoff.write_handoff(targets, str(tmp_path))
    counts = {r[0]: r[1] for r in handoff.read_handoff_counts(spark, str(tmp_path)).collect()}
    assert counts == {name: n for n, name in enumerate(handoff.HANDOFF_FOLDERS)}


def test_load_changes_by_hand(spark):
    rows = spark.createDataFrame(
        [(1, "a", 1, D1), (1, "a", 2, D2), (2, "b", None, D1), (2, "b", None, D2), (2, "b", None, D2), (3, "c", 1, D1),
         (4, "d", 1, D2), (5, "e", 1, D2), (5, "e", 2, D2)], "id long, name string, age int, load_date date")
    found = {r["id"]: (r["change"], r["changed_columns"]) for r in star.load_changes("x", rows, "id", ["name", "age"]).collect()}
    assert found == {"1": ("changed", ["age"]), "2": ("unchanged", []), "3": ("missing", []), "4": ("new", []), "5": ("conflict", [])}


def test_month_comes_from_the_latest_unambiguous_date(spark):
    dates = spark.createDataFrame([(1, D1, D1), (1, D2, D2), (1, D3, D2), (2, None, D1), (3, dt.date(2025, 4, 2), D3)],
                                  "transaction_id long, transaction_date date, load_date date")
    fact = spark.createDataFrame([(1, Decimal("5.00"), 0), (2, Decimal("-1.00"), 1), (3, None, 0)],
                                 "id_trx long, va_amount decimal(15,2), fl_reversal int")
    found = star.fact_spend_by_month(fact, star.transaction_dates(dates)).collect()
    assert {(r["id_aamm"], r["n_trx"], r["n_reversal"], r["va_net"]) for r in found} == {
        (2503, 1, 0, Decimal("5.00")), (None, 1, 1, Decimal("-1.00")), (2504, 1, 0, None)}


def test_balances_add_up_per_account(spark):
    staged = spark.createDataFrame([(Decimal(1), day, amount and Decimal(amount))
                                     for day, amount in ((D1, "5.00"), (D2, "-2.00"), (None, "1.00"), (D2, None))],
                                   "ac_intrl_id decimal(13,0), sn_cyc_bgn_dt date, jo_pstd_am decimal(15,2)")
    found = {r["dt_cycle"]: (r["n_mov"], r["va_net"], r["va_balance"]) for r in feed.account_cycle_balances(staged).collect()}
    assert found == {None: (1, 1, 1), D1: (1, 5, 6), D2: (2, -2, 4)}


def test_merge_refuses_repeated_and_missing_keys(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v string")
    assert sorted(map(tuple, merge_upsert(rows((1, "a"), (2, "b")), rows((2, "c"), (3, "d")), ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    for batch in (rows((2, "c"), (2, "c")), rows((None, "c"))):
        with pytest.raises(Exception, match="one row per key"):
            merge_upsert(rows((1, "a")), batch, ["k"]).collect()


def test_merge_knows_loads_that_changed_nothing(spark):
    version = (1, "a", D1, dt.date(9999, 12, 31), 1)
    dim = spark.createDataFrame([version], "id long, name string, dt_start date, dt_end date, fl_active int")
    snapshot = spark.createDataFrame([(1, "b")], "id long, name string")
    with pytest.raises(ValueError, match="earlier"):
        scd2_merge(dim, snapshot, "id", ["name"], D2, applied=D3)
