"""Loads that rewrite only what changed, summaries of loads, salted lookups and streams.
Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import frequent_keys, salted_lookup
from ledgerloom.operators.parts import part_log, read_parts
from ledgerloom.plans import load_summaries, range_load, star, star_links
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import customer_stream, feed_stream
from tests.compare import assert_same, duck, rows_of_duck

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 11), dt.date(2025, 3, 21)
TRX = "transaction_id long, pan string, account_id long, customer_id long, amount decimal(15,2), load_date date"


def trx(spark, *rows):
    return spark.createDataFrame([(i, "4000000000000002", 1, 1, Decimal(a), d) for i, a, d in rows], TRX)


def test_only_changed_ranges_are_rewritten(spark, tmp_path):
    first = [(5, "1.00", D1), (15, "2.00", D1), (25, "3.00", D1)]
    second = [(5, "1.00", D2), (15, "9.00", D2), (16, "4.00", D2), (25, "1.00", D2), (25, "2.00", D2)]
    warehouse = Warehouse(spark, str(tmp_path))
    fact = range_load.fact_range_upsert(warehouse, trx(spark, *first, *second), width=10)
    assert {(r["id_trx"], r["va_amount"], r["dt_changed"]) for r in fact.collect()} == {
        (5, Decimal("1.00"), D1), (15, Decimal("9.00"), D2), (16, Decimal("4.00"), D2), (25, Decimal("3.00"), D1)}
    written = lambda: sorted((r["load"], r["id_range"]) for r in part_log(warehouse, "fact_transactions").collect())
    assert written() == [(str(D1), 0), (str(D1), 1), (str(D1), 2), (str(D2), 1)]
    assert warehouse.read(f"fact_transactions_quarantine/{D2}").count() == 2
    again = Warehouse(spark, str(tmp_path))
    assert range_load.apply_range_load(again, trx(spark, *first, *second), D2, width=10) == 0 and len(written()) == 4
    with pytest.raises(ValueError, match="earlier"):
        range_load.apply_range_load(again, trx(spark, *first), D1, width=10)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_range_loads_equal_the_rebuild(spark, scale, request):
    folder = request.getfixturevalue(scale)
    found = range_load.run_fact_range_upsert(spark, folder)
    assert_same(found, duck(folder), range_load.FACT_RANGE_UPSERT_SQL)
    assert_same(found.drop("dt_changed"), duck(folder), star.FACT_TRANSACTIONS_SQL)


def test_an_unfinished_write_is_not_seen(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    range_load.fact_range_upsert(warehouse, trx(spark, (1, "1.00", D1)), width=10)
    stray = warehouse.read("fact_transactions").withColumns({"_write": F.lit("w99999999-stopped"), "va_amount": F.lit(0).cast("decimal(15,2)")})
    warehouse.append(stray, "fact_transactions", partition_by=["_write", "id_range"])
    assert [r["va_amount"] for r in read_parts(warehouse, "fact_transactions", "id_range").collect()] == [Decimal("1.00")]


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_overlap_is_close_to_the_exact_one(spark, scale, request):
    folder = request.getfixturevalue(scale)
    exact = {r[:3]: r[3] for r in rows_of_duck(duck(folder), load_summaries.EXACT_OVERLAP_SQL)}
    found = {tuple(r)[:3]: r["n_common"] for r in load_summaries.run_load_overlap(spark, folder).collect()}
    either = lambda e, a, b: exact[e, a, a] + exact[e, b, b] - exact[e, a, b]
    assert set(found) == set(exact) and all(abs(n - exact[pair]) <= 0.05 * either(*pair) for pair, n in found.items())


def test_overlap_of_large_loads(spark, tmp_path):
    rows = spark.range(200_000).select(F.lit(D1).alias("load_date"), F.col("id").alias("key")).union(
        spark.range(100_000, 400_000).select(F.lit(D2), "id"))
    found = {tuple(r)[1:3]: r["n_common"] for r in load_summaries.load_overlap({"x": rows}, Warehouse(spark, str(tmp_path))).collect()}
    assert abs(found[D1, D1] - 200_000) < 10_000 and abs(found[D1, D2] - 100_000) < 20_000


def test_summarised_loads_are_not_read_again(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    before = load_summaries.amount_drift_per_load(trx(spark, (1, "1.00", D1), (2, "2.00", D1), (3, "2.00", D2)), warehouse).collect()
    assert [(r["load_date"], r["prev_date"], r["n_rows"], r["n_prev"]) for r in before] == [(D2, D1, 1, 2)]
    assert before[0]["gap"] == pytest.approx(0.5, abs=0.01)
    # The older loads are gone from staging; their summaries still serve.
    after = load_summaries.amount_drift_per_load(trx(spark, (9, "5.00", D3)), warehouse).orderBy("load_date").collect()
    assert after[0] == before[0] and after[1]["prev_date"] == D2 and after[1]["gap"] == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_drift_is_close_to_the_exact_one(spark, scale, request):
    folder = request.getfixturevalue(scale)
    exact = {r[:4]: float(r[4]) for r in rows_of_duck(duck(folder), load_summaries.EXACT_DRIFT_SQL)}
    found = {tuple(r)[:4]: r["gap"] for r in load_summaries.run_amount_drift_per_load(spark, folder).collect()}
    assert set(found) == set(exact) and all(abs(found[k] - exact[k]) <= 0.01 for k in exact)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_movement_holders(spark, scale, request):
    folder = request.getfixturevalue(scale)
    assert_same(star_links.run_skewed_lookup(spark, folder), duck(folder), star_links.MOVEMENT_HOLDERS_SQL)


def test_no_task_gets_a_whole_frequent_key(spark):
    # Half of the rows have one key, a quarter none.
    rows = spark.range(20_000).select("id", F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END").alias("k"))
    lookup = spark.range(10_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    assert len(frequent_keys(rows, ["k"])) == 1
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = salted_lookup(rows, lookup, ["k"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["id"] for r in found) == list(range(20_000))
    assert all(r["v"] == (2 * r["k"] if r["k"] is not None and r["k"] < 10_000 else None) for r in found)
    for key in (7, None):
        tasks = [r["task"] for r in found if r["k"] == key]
        assert max(tasks.count(t) for t in set(tasks)) < len(tasks) / 3


def write_in_files(df, folder, n):
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=5)):
        part.coalesce(1).write.parquet(f"{folder}/{i}")
    return f"{folder}/*"


def test_resent_rows_are_dropped_after_a_restart(spark, medium, tmp_path):
    raw = read_table(spark, medium, "raw_card_feed").limit(3000).cache()
    files = write_in_files(raw, str(tmp_path / "raw"), 2)
    run = lambda: feed_stream.stage_unique_feed_stream(spark, files, raw.schema, str(tmp_path / "out"), str(tmp_path / "state"), 1)
    run()
    raw.coalesce(1).write.parquet(str(tmp_path / "raw" / "9"))  # the source sends everything again
    run()
    names = [*feed_stream.STREAM_COLUMNS, "tr_dt"]
    found = spark.read.parquet(str(tmp_path / "out")).select(*names)
    expected = feed_stream.stage_card_feed(raw.distinct()).select(*names)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()
    pans = {r[0].strip().encode() for r in raw.select("jo_pstg_id").distinct().collect() if r[0] and len(r[0].strip()) > 12}
    state = b"".join(open(f, "rb").read() for f in glob.glob(str(tmp_path / "state" / "**"), recursive=True) if os.path.isfile(f))
    assert not any(pan in state for pan in pans)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_unique_feed(spark, scale, request):
    folder = request.getfixturevalue(scale)
    assert_same(feed_stream.run_feed_stream_unique(spark, folder), duck(folder), feed_stream.FEED_STREAM_UNIQUE_SQL)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_streamed_customers_equal_the_rebuild(spark, scale, request, tmp_path):
    folder = request.getfixturevalue(scale)
    stg = read_table(spark, folder, "stg_customer")
    # Loads are mixed in every file, so older loads come after newer ones.
    files = write_in_files(stg, str(tmp_path / "stg"), 3)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    customer_stream.stream_customers(spark, files, stg.schema, warehouse, str(tmp_path / "state"), 1, parts=4)
    found = customer_stream.read_dimension(warehouse)
    assert_same(found, duck(folder), star.DIM_CUSTOMER_HISTORY_SQL)
    writes = part_log(warehouse, "dim_customer").count()
    customer_stream.apply_batch(warehouse, stg, "repeated", parts=4)
    assert part_log(warehouse, "dim_customer").count() == writes
    quarantined = read_parts(warehouse, "dim_customer_quarantine", "part")
    assert quarantined.count() == star.customer_split(stg.distinct())[1].distinct().count()


def test_stream_touches_only_parts_with_new_rows(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "customer_id long, name string, surname string, age int, load_date date")
    warehouse = Warehouse(spark, str(tmp_path))
    customer_stream.apply_batch(warehouse, rows(*[(i, "Ann", "Lee", 30, D2) for i in range(20)]), "a", parts=8)
    customer_stream.apply_batch(warehouse, rows((3, "Ann", "Lee", 29, D1), (4, "Ann", "Lee", 31, D2)), "b", parts=8)
    log = part_log(warehouse, "dim_customer")
    assert log.filter("load = 'b'").count() <= 2 < log.filter("load = 'a'").count()
    found = {tuple(r) for r in customer_stream.read_dimension(warehouse).filter("id_customer IN (3, 4)").collect()}
    end = dt.date(9999, 12, 31)
    assert found == {(3, "Ann Lee", 29, D1, D2, 0), (3, "Ann Lee", 30, D2, end, 1)}
