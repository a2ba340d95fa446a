"""Invariants: SCD2 laws on generated snapshots, upsert idempotence, undo,
no clear card number in any protected output, no Python in the plans."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators.scd2 import detect_changes, scd2_history, scd2_merge, split_load_conflicts
from ledgerloom.operators.table_ops import derive_columns
from ledgerloom.operators.upsert import before_images, merge_upsert, undo_batch
from ledgerloom.plans import feed, staging_checks, star
from ledgerloom.sources.tables import read_table

DATES = [dt.date(2025, 3, 1), dt.date(2025, 3, 11), dt.date(2025, 3, 21)]
SCHEMA = "id bigint, v string, load_date date"
rows_strategy = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", None]), st.sampled_from(DATES)),
                         max_size=25)


def _laws(dim_rows):
    by_key = {}
    for r in dim_rows:
        by_key.setdefault(r["id"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["dt_start"])
        assert sum(r["fl_active"] for r in versions) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a["dt_end"] <= b["dt_start"] and a["fl_active"] == 0


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(rows_strategy, st.sampled_from(["keep", "close"]))
def test_scd2_laws_on_generated_snapshots(spark, rows, on_missing):
    df = spark.createDataFrame(rows, SCHEMA)
    clean, _ = split_load_conflicts(df, "id", ["v"])
    dim = scd2_history(clean, "id", ["v"], on_missing=on_missing, loads=spark.createDataFrame([(d,) for d in DATES], "load_date date"))
    collected = dim.collect()
    _laws(collected)
    if on_missing == "keep":
        chained = {}
        for r in collected:
            chained.setdefault(r["id"], []).append(r)
        for versions in chained.values():
            versions.sort(key=lambda r: r["dt_start"])
            assert all(a["dt_end"] == b["dt_start"] for a, b in zip(versions, versions[1:]))
    last = clean.filter(F.col("load_date") == F.lit(DATES[-1])).select("id", "v")
    again = scd2_merge(dim, last, "id", ["v"], DATES[-1], on_missing=on_missing)
    def key(r):
        return tuple((x is not None, x if x is not None else "") for x in r)
    assert sorted(map(tuple, again.collect()), key=key) == sorted(map(tuple, collected), key=key)


def test_detect_changes(spark):
    current = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "id bigint, v string")
    snap = spark.createDataFrame([(1, "a"), (2, None), (3, "x"), (5, "e")], "id bigint, v string")
    got = {r["id"]: r["change"] for r in detect_changes(current, snap, "id", ["v"]).collect()}
    assert got == {1: "unchanged", 2: "unchanged", 3: "changed", 4: "missing", 5: "new"}


def test_upsert_idempotent_and_undo_restores(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    batch = spark.createDataFrame([(2, "B"), (4, "D")], "k bigint, v string")
    once = merge_upsert(target, batch, ["k"])
    twice = merge_upsert(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    undone = undo_batch(once, before_images(target, batch, ["k"]), batch, ["k"])
    assert sorted(undone.collect()) == sorted(target.collect())


def test_derive_columns(spark):
    df = spark.createDataFrame([(2, 3)], "q int, p int")
    assert derive_columns(df, {"total": "q * p"}).first()["total"] == 6


def test_no_clear_card_number_in_protected_outputs(spark, medium):
    pans = set()
    for table, col in (("stg_cards", "pan"), ("stg_transactions", "pan"), ("raw_card_feed", "jo_pstg_id")):
        pans |= {r[0].strip(" \t") for r in read_table(spark, medium, table).select(col).collect() if r[0]}
    pans = {p for p in pans if len(p) > 10}
    raw = read_table(spark, medium, "raw_card_feed")
    outputs = [star.dim_cards(read_table(spark, medium, "stg_cards")),
               star.fact_transactions(read_table(spark, medium, "stg_transactions")),
               feed.stage_card_feed(raw),
               feed.card_movements(feed.stage_card_feed(raw, extra_columns=feed.MOVEMENT_RAW_COLUMNS),
                                   **feed.load_lookups(spark, medium))]
    for df in outputs:
        strings = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
        for row in df.select(*strings).collect():
            assert not (set(v for v in row if v) & pans)


@pytest.mark.parametrize("module,name", [
    (feed, n) for n in ("monthly_spend_by_company", "card_movement_flags", "top_merchants_by_spend",
                        "approx_distinct_cards_by_country", "amount_quantiles_by_company")] + [
    (star, n) for n in ("star_spend_by_customer", "star_fact_orphans", "account_holders",
                        "dim_customer_close_missing")] + [
    (staging_checks, n) for n in ("dq_suite", "dq_foreign_key")])
def test_plans_stay_in_the_jvm(spark, small, module, name):
    plan = getattr(module, f"run_{name}")(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_initial_load_is_narrow_and_equals_replay(spark):
    from ledgerloom.operators.scd2 import scd2_initial
    snap = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string")
    first = scd2_initial(snap, DATES[0])
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    rows = snap.withColumn("load_date", F.lit(DATES[0]).cast("date"))
    replay = scd2_history(split_load_conflicts(rows, "id", ["v"])[0], "id", ["v"])

    def key(r):
        return tuple((x is not None, x if x is not None else "") for x in r)
    assert sorted(map(tuple, first.collect()), key=key) == sorted(map(tuple, replay.collect()), key=key)
