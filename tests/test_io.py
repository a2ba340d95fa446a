"""Hand-offs, XML mappings, synthetic data, fan-out and streaming."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import feed, handoff, star, synthetic
from ledgerloom.sources.files import read_delimited
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import feed_stream as fs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


def test_union_card_tokens(spark, medium, con):
    assert_same(feed.run_union_card_tokens(spark, medium), con, feed.UNION_CARD_TOKENS_SQL)


def test_export_csv_round_trip(spark, medium, con):
    assert_same(handoff.run_export_dim_customer_csv(spark, medium), con, handoff.EXPORT_DIM_CUSTOMER_CSV_SQL)


def test_export_csv_keeps_empty_null_and_quotes(spark, tmp_path):
    # Made-up names with a comma, a quote and an empty value.
    dim = spark.createDataFrame(
        [(1, "Rossi, Anna", 30, dt.date(2025, 3, 1), dt.date(9999, 12, 31), 1),
         (2, 'Say "hi"', None, dt.date(2025, 3, 1), dt.date(9999, 12, 31), 1),
         (3, "", 40, dt.date(2025, 3, 1), dt.date(2025, 3, 11), 0)],
        "id_customer bigint, te_full_name string, nu_age int, dt_start date, dt_end date, fl_active int")
    back = {r["id_customer"]: r for r in handoff.export_dim_customer_csv(dim, str(tmp_path / "csv")).collect()}
    assert back["1"]["te_full_name"] == "Rossi, Anna"
    assert back["2"]["te_full_name"] == 'Say "hi"' and back["2"]["nu_age"] is None
    assert back["3"]["te_full_name"] == "" and back["3"]["dt_end"] == "2025-03-11"
    text = "".join(open(os.path.join(tmp_path / "csv", f)).read() for f in os.listdir(tmp_path / "csv")
                   if f.endswith(".csv"))
    assert '"Say ""hi"""' in text


def test_parquet_handoff_round_trip(spark, medium, con, tmp_path):
    folder = str(tmp_path / "handoff")
    targets = handoff.star_targets(spark, medium)
    handoff.write_handoff(targets, folder)
    assert_same(handoff.read_handoff_counts(spark, folder), con, handoff.STAR_PARQUET_HANDOFF_SQL)
    for name, df in targets.items():
        back = handoff.read_handoff_table(spark, folder, name)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_daily_append_equals_one_window(spark, medium, con):
    assert_same(handoff.run_card_feed_daily_append(spark, medium), con, handoff.CARD_FEED_DAILY_APPEND_SQL)


def test_read_delimited_positions(spark, tmp_path):
    # Made-up upload: header, padded fields, missing and extra fields, a quote.
    path = tmp_path / "users.csv"
    path.write_text("Username; Identifier;First name;Last name\nann;  12 ;Ann ;Lee\nbob;x1;Bob\n"
                    'cy;7;C"y;D;extra\n\n   \ndi;8;;E\n')
    rows = handoff.parse_users(read_delimited(
        spark, str(tmp_path), handoff.USER_FILE_COLUMNS, header=True)).collect()
    assert [tuple(r) for r in rows] == [(12, "ann", "Ann ", "Lee"), (None, "bob", "Bob", None),
                                        (7, "cy", 'C"y', "D"), (None, "   ", None, None), (8, "di", "", "E")]


def test_only_the_first_line_of_each_file_is_skipped(spark, tmp_path):
    # Made-up uploads: differing headers, one of them repeated as a user, a blank one, and a file read in several blocks.
    (tmp_path / "a").write_text("Login;Number\nann;1\nLogin;Number\n")
    (tmp_path / "b").write_text("\nbob;2\n")
    (tmp_path / "c").write_text("Login;Number\n" + "".join(f"u{i};{i}\n" for i in range(500)))
    (tmp_path / "d").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        found = sorted(r[0] for r in read_delimited(spark, str(tmp_path), ["name", "number"], header=True).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == sorted(["ann", "Login", "bob", *(f"u{i}" for i in range(500))])


MALFORMED = '<POWERMART><REPOSITORY NAME="R"><FOLDER NAME="F"><SOURCE NAME="S"><SOURCEFIELD NAME="a"'


def test_generated_customers_follow_rules_and_ignore_partitioning(spark, medium):
    stg = read_table(spark, medium, "stg_customer")
    a = synthetic.generate_customer_data(stg)
    b = synthetic.generate_customer_data(stg.repartition(5, "name"))
    assert set(a.collect()) == set(b.collect())
    assert a.count() == stg.select("customer_id").distinct().count()
    for r in a.collect():
        assert re.fullmatch(r"[A-Za-z ]{5,100}", r["full_name"])
        assert re.fullmatch(r"[^@\s]+@[^@\s]+\.[A-Za-z]{2,}", r["email"])
        assert 18 <= r["age"] <= 120
        assert dt.date(2020, 1, 1) <= r["registration_date"] <= dt.date(2024, 12, 31)


def test_distribute_outputs(spark, medium, tmp_path):
    out = {r["rule_name"]: r for r in synthetic.distribute_outputs(
        read_table(spark, medium, "stg_customer"), read_table(spark, medium, "stg_acc_cust"),
        str(tmp_path / "out")).collect()}
    assert set(out) == {"names", "ages", "holdings"}
    assert out["ages"]["output_name"] == "export-ages" and out["names"]["n_rows"] > 0


def test_stream_restart_neither_loses_nor_repeats(spark, medium, tmp_path):
    raw = read_table(spark, medium, "raw_card_feed")
    landing = str(tmp_path / "landing")
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts[:2]):
        part.write.mode("overwrite").parquet(f"{landing}/batch={i}")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    fs.stage_feed_stream(spark, f"{landing}/*", raw.schema, sink, cp, max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        part.write.mode("overwrite").parquet(f"{landing}/batch={i}")
    fs.stage_feed_stream(spark, f"{landing}/*", raw.schema, sink, cp, max_files_per_trigger=1)
    got = spark.read.parquet(sink)
    want = feed.stage_card_feed(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_monitor(spark, medium, con):
    assert_same(fs.run_dq_feed_stream_monitor(spark, medium), con, fs.DQ_FEED_STREAM_MONITOR_SQL)


def test_daily_staging_ignores_uncommitted_runs_and_skips_done_days(spark, medium, tmp_path):
    raw = read_table(spark, medium, "raw_card_feed")
    folder = str(tmp_path / "daily")
    day = dt.date(2025, 3, 5)
    handoff.stage_days(raw, [day], folder)
    first = handoff.read_daily_staging(spark, folder).count()
    # Rows of a run that died before committing: written, never logged.
    orphan = feed.stage_card_feed(raw, "2025-03-05 00:00:00", "2025-03-06 00:00:00", hi_inclusive=False)
    orphan.write.parquet(f"{folder}/stg_card_feed_daily/run_id=rcrashed/load_day={day}")
    assert handoff.read_daily_staging(spark, folder).count() == first
    handoff.stage_days(raw, [day], folder)
    assert handoff.read_daily_staging(spark, folder).count() == first
    assert handoff.completed_days(spark, folder) == [day]


def test_generate_table_unique_ids_and_bounds(spark):
    from ledgerloom.operators.generate import generate_table
    rows = generate_table(spark, 9000, synthetic.CUSTOMER_TABLE_RULES, seed=7).collect()
    ids = [r["customer_id"] for r in rows]
    assert len(set(ids)) == 9000 and min(ids) == 1000 and max(ids) == 9999
    again = generate_table(spark, 9000, synthetic.CUSTOMER_TABLE_RULES, seed=7)
    assert set(again.collect()) == set(rows)
    with pytest.raises(ValueError):
        generate_table(spark, 9001, synthetic.CUSTOMER_TABLE_RULES, seed=7)
