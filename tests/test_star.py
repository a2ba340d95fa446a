"""Type-2 dimensions, the transaction fact and star reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.scd2 import scd2_history, scd2_merge, split_load_conflicts
from ledgerloom.plans import star
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.fixture(scope="module")
def stg(spark, medium):
    return {n: read_table(spark, medium, n) for n in
            ("stg_customer", "stg_account", "stg_acc_cust", "stg_cards", "stg_transactions")}


def test_dim_customer_history(stg, con):
    assert_same(star.dim_customer(stg["stg_customer"]), con, star.DIM_CUSTOMER_HISTORY_SQL)


def test_dim_customer_close_missing(stg, con):
    assert_same(star.dim_customer(stg["stg_customer"], on_missing="close"), con,
                star.DIM_CUSTOMER_CLOSE_MISSING_SQL)


def test_dim_account_history(stg, con):
    assert_same(star.dim_account(stg["stg_account"]), con, star.DIM_ACCOUNT_HISTORY_SQL)


def test_dim_cards_history(stg, con):
    dim = star.dim_cards(stg["stg_cards"])
    assert "pan" not in dim.columns
    assert_same(dim, con, star.DIM_CARDS_HISTORY_SQL)


def test_fact(stg, con):
    assert_same(star.fact_transactions(stg["stg_transactions"]), con, star.FACT_TRANSACTIONS_SQL)


def test_fact_upsert_job_equals_replay(spark, medium, con):
    assert_same(star.run_fact_transactions_load(spark, medium), con, star.FACT_TRANSACTIONS_SQL)


def test_undo_last_load(spark, medium, con):
    assert_same(star.run_undo_last_fact_load(spark, medium), con, star.FACT_WITHOUT_LAST_LOAD_SQL)


def test_restart_same_load_changes_nothing(stg, con):
    assert_same(star.restart_same_load(stg["stg_customer"]), con, star.DIM_CUSTOMER_HISTORY_SQL)


def test_reports(spark, medium, con):
    assert_same(star.run_reversal_rate_by_account(spark, medium), con, star.REVERSAL_RATE_BY_ACCOUNT_SQL)
    assert_same(star.run_star_spend_by_customer(spark, medium), con, star.STAR_SPEND_BY_CUSTOMER_SQL)
    assert_same(star.run_account_holders(spark, medium), con, star.ACCOUNT_HOLDERS_SQL)
    assert_same(star.run_dim_customer_as_of(spark, medium), con, star.DIM_CUSTOMER_AS_OF_SQL)
    assert_same(star.run_customer_changes_per_load(spark, medium), con, star.CUSTOMER_CHANGES_PER_LOAD_SQL)
    assert_same(star.run_star_fact_orphans(spark, medium), con, star.STAR_FACT_ORPHANS_SQL)


D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 11), dt.date(2025, 3, 21)
SCHEMA = "id bigint, name string, age int, load_date date"
# Hand-made snapshots: unchanged, changed, NULL-unchanged, NULL-to-value,
# missing in a middle load, and a key with two differing rows in one load.
ROWS = [
    (1, "a", 30, D1), (1, "a", 30, D2), (1, "a", 30, D3),
    (2, "b", 30, D1), (2, "b", 31, D2), (2, "b", 31, D3),
    (3, "c", None, D1), (3, "c", None, D2),
    (4, "d", None, D1), (4, "d", 31, D2),
    (5, "e", 40, D1), (5, "e", 40, D3),
    (6, "f", 50, D2), (6, "f", 51, D2), (6, "f", 50, D2),
    (7, "g", 20, D1), (7, "g", 20, D1),
]


def _versions(df):
    rows = [tuple(r) for r in df.select("id", "name", "age", "dt_start", "dt_end", "fl_active").collect()]
    return sorted(rows, key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))


def _iterative(spark, rows_df, on_missing):
    clean, _ = split_load_conflicts(rows_df, "id", ["name", "age"])
    dim = spark.createDataFrame([], "id bigint, name string, age int, dt_start date, dt_end date, fl_active int")
    for day in (D1, D2, D3):
        snap = clean.filter(F.col("load_date") == F.lit(day)).select("id", "name", "age")
        dim = scd2_merge(dim, snap, "id", ["name", "age"], day, on_missing=on_missing)
    return dim


@pytest.mark.parametrize("on_missing", ["keep", "close"])
def test_replay_equals_iterative_merges(spark, on_missing):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    clean, conflicts = split_load_conflicts(rows, "id", ["name", "age"])
    assert sorted(r["id"] for r in conflicts.collect()) == [6, 6, 6]
    replay = scd2_history(clean, "id", ["name", "age"], on_missing=on_missing,
                          loads=spark.createDataFrame([(D1,), (D2,), (D3,)], "load_date date"))
    assert _versions(replay) == _versions(_iterative(spark, rows, on_missing))


def test_scd2_laws_and_cases(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    clean, _ = split_load_conflicts(rows, "id", ["name", "age"])
    v = _versions(scd2_history(clean, "id", ["name", "age"]))
    end = dt.date(9999, 12, 31)
    assert [x for x in v if x[0] == 1] == [(1, "a", 30, D1, end, 1)]
    assert [x for x in v if x[0] == 2] == [(2, "b", 30, D1, D2, 0), (2, "b", 31, D2, end, 1)]
    assert [x for x in v if x[0] == 3] == [(3, "c", None, D1, end, 1)]
    assert [x for x in v if x[0] == 4] == [(4, "d", None, D1, D2, 0), (4, "d", 31, D2, end, 1)]
    assert [x for x in v if x[0] == 5] == [(5, "e", 40, D1, end, 1)]
    assert [x for x in v if x[0] == 6] == []
    assert [x for x in v if x[0] == 7] == [(7, "g", 20, D1, end, 1)]
    closed = _versions(scd2_history(clean, "id", ["name", "age"], on_missing="close", loads=spark.createDataFrame([(D1,), (D2,), (D3,)], "load_date date")))
    assert [x for x in closed if x[0] == 5] == [(5, "e", 40, D1, D2, 0), (5, "e", 40, D3, end, 1)]
    assert [x for x in closed if x[0] == 3] == [(3, "c", None, D1, D3, 0)]


def test_merge_refuses_earlier_date_and_replaces_same_day(spark):
    dim = spark.createDataFrame([(1, "a", 30, D2, dt.date(9999, 12, 31), 1)],
                                "id bigint, name string, age int, dt_start date, dt_end date, fl_active int")
    snap = spark.createDataFrame([(1, "a", 31)], "id bigint, name string, age int")
    with pytest.raises(ValueError):
        scd2_merge(dim, snap, "id", ["name", "age"], D1)
    same_day = _versions(scd2_merge(dim, snap, "id", ["name", "age"], D2))
    assert same_day == [(1, "a", 31, D2, dt.date(9999, 12, 31), 1)]


def test_card_reports(spark, medium, con):
    assert_same(star.run_card_renewals_per_load(spark, medium), con, star.CARD_RENEWALS_PER_LOAD_SQL)
    assert_same(star.run_expired_active_cards(spark, medium), con, star.EXPIRED_ACTIVE_CARDS_SQL)


def test_fact_upsert_resumes_without_reapplying(spark, medium, tmp_path):
    from ledgerloom.sources.warehouse import Warehouse
    stg = read_table(spark, medium, "stg_transactions")
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first_two = stg.filter(F.col("load_date") < F.lit(dt.date(2025, 3, 21)))
    star.upsert_fact_loads(warehouse, first_two)
    assert len(warehouse.notes("fact_transactions")) == 2
    resumed = Warehouse(spark, str(tmp_path / "wh"))
    out = star.upsert_fact_loads(resumed, stg)
    assert len(resumed.notes("fact_transactions")) == 3
    assert sorted(out.collect()) == sorted(star.fact_transactions(stg).collect())
