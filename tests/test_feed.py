"""Card-feed staging, keys, enrichment and reports against DuckDB SQL."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import left_lookup, prepare_lookups
from ledgerloom.plans import feed
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.fixture(scope="module")
def raw(spark, medium):
    return read_table(spark, medium, "raw_card_feed")


@pytest.fixture(scope="module")
def lookups(spark, medium):
    return feed.load_lookups(spark, medium)


def test_staged_rows_match_sql(raw, con):
    staged = feed.stage_card_feed(raw)
    assert staged.columns == feed.STAGED_COLUMNS
    cols = [c for c in feed.STAGED_COLUMNS if c != "co_hashed_pan"]
    assert_same(staged, con, feed.STAGED_FEED_SQL, cols)


def test_staged_digest_is_sha512_of_trimmed_number(raw):
    sample = (feed.feed_window(raw).filter(F.col("jo_pstg_id").isNotNull())
              .select("jo_pstg_id", feed._staged_column("co_hashed_pan"), feed._staged_column("co_car"))
              .limit(200).collect())
    assert sample
    for pan, digest, masked in sample:
        p = pan.strip(" \t")
        if p:
            assert digest == hashlib.sha512(p.encode()).hexdigest()
            assert p not in (masked or "") or len(p) <= 10
        else:
            assert digest is None


def test_staged_schema_types(raw):
    types = dict((f.name, f.dataType.simpleString()) for f in feed.stage_card_feed(raw).schema)
    assert types["ac_intrl_id"] == "decimal(13,0)"
    assert types["jo_pstg_seq_nr"] == "decimal(5,0)"
    assert types["jo_pstd_am"] == "decimal(15,2)"
    assert types["sn_cyc_bgn_dt"] == "timestamp"
    assert types["tc_updt_ts"] == "timestamp"


def test_staging_plan_has_no_shuffle_or_python(raw):
    plan = feed.stage_card_feed(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_movement_keys(raw, con):
    assert_same(feed.movement_keys(feed.stage_card_feed(raw)), con, feed.MOVEMENT_KEYS_SQL)


def test_movement_id_collisions(raw, con):
    assert_same(feed.movement_id_collisions(feed.stage_card_feed(raw)), con,
                feed.MOVEMENT_ID_COLLISIONS_SQL)


def test_feed_rejects(raw, con):
    assert_same(feed.feed_rejects(raw), con, feed.FEED_REJECTS_SQL)


def test_feed_rejects_job_quarantines_rows(spark, medium, con):
    assert_same(feed.run_feed_rejects(spark, medium), con, feed.FEED_REJECTS_SQL)


def test_monthly_spend(raw, con):
    assert_same(feed.monthly_spend_by_company(feed.stage_card_feed(raw)), con,
                feed.MONTHLY_SPEND_BY_COMPANY_SQL)


def test_card_daily_activity(raw, con):
    assert_same(feed.card_daily_activity(feed.stage_card_feed(raw)), con, feed.CARD_DAILY_ACTIVITY_SQL)


def test_top_merchants(raw, con):
    assert_same(feed.top_merchants_by_spend(raw), con, feed.TOP_MERCHANTS_BY_SPEND_SQL)


def test_late_rows(raw, con):
    assert_same(feed.late_feed_rows_by_company(raw), con, feed.LATE_FEED_ROWS_BY_COMPANY_SQL)


def test_approx_distinct_cards_within_five_percent(raw, con):
    got = {r["country"]: r["approx_cards"] for r in feed.approx_distinct_cards_by_country(raw).collect()}
    want = dict(con.execute(feed.EXACT_DISTINCT_CARDS_BY_COUNTRY_SQL).fetchall())
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact


def test_amount_quantiles_ranks(raw, con):
    got = feed.amount_quantiles_by_company(feed.stage_card_feed(raw)).collect()
    sql = f"WITH s AS ({feed.STAGED_FEED_SQL}) SELECT ac_co_nr, list(jo_pstd_am ORDER BY jo_pstd_am) " \
          "FROM s WHERE jo_pstd_am IS NOT NULL GROUP BY 1"
    samples = dict(con.execute(sql).fetchall())
    assert {r["ac_co_nr"] for r in got} == samples.keys()
    for r in got:
        values = samples[r["ac_co_nr"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_card_movement_flags(raw, lookups, con):
    flags = feed.card_movement_flags(feed.stage_card_feed(raw), **lookups)
    assert_same(flags, con, feed.CARD_MOVEMENT_FLAGS_SQL)
    plan = flags._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_domestic_share(raw, lookups, con):
    flags = feed.card_movement_flags(feed.stage_card_feed(raw), **lookups)
    assert_same(feed.domestic_share_by_company(flags), con, feed.DOMESTIC_SHARE_BY_COMPANY_SQL)


def test_cash_by_code(raw, lookups, con):
    flags = feed.card_movement_flags(feed.stage_card_feed(raw), **lookups)
    assert_same(feed.cash_movements_by_txn_code(flags), con, feed.CASH_MOVEMENTS_BY_TXN_CODE_SQL)


def test_lookup_key_with_differing_rows_matches_nothing(spark):
    rows = spark.createDataFrame([(k,) for k in ("1", "2", "3", None)], "k string")
    lookup = spark.createDataFrame([("1", "a"), (" 1", "a "), ("2", "b"), ("2", "c"), ("2", None), (None, "d")], "k string, v string")
    aside = []
    prepared, = prepare_lookups([(lookup, ["k"], ["v"])], quarantine=lambda df: aside.extend(df.collect()))
    assert {tuple(r) for r in left_lookup(rows, prepared).collect()} == {("1", "a"), ("2", None), ("3", None), (None, None)}
    assert {r["row"] for r in aside} == {'{"k":"2","v":"b"}', '{"k":"2","v":"c"}', '{"k":"2"}'}


def test_card_movements_has_61_columns_and_no_clear_number(raw, lookups):
    wide = feed.stage_card_feed(raw, extra_columns=feed.MOVEMENT_RAW_COLUMNS)
    moves = feed.card_movements(wide, **lookups)
    assert len(moves.columns) == 61
    assert moves.count() == feed.stage_card_feed(raw).count()
    pans = {r[0].strip(" \t") for r in raw.select("jo_pstg_id").filter("jo_pstg_id is not null").collect()}
    for r in moves.select("co_car").distinct().collect():
        assert r[0] not in pans or len(r[0]) <= 10


def test_mask_and_parse_edge_cases(spark):
    from ledgerloom.functions.cards import mask_pan, mask_pan_fixed
    from ledgerloom.functions.dates import parse_day
    df = spark.createDataFrame(
        [("1234567890123456",), ("123456789012345",), ("1234567890",), ("  ",), (None,), ("\t2025-3-1 ",)],
        "v string")
    rows = df.select(mask_pan("v"), mask_pan_fixed("v"), parse_day("v")).collect()
    assert rows[0][0] == "123456******3456" and rows[0][1] == "123456XXXXXX3456"
    assert rows[1][0] == "123456*****2345" and rows[1][1] == "123456XXXXXX345"
    assert rows[2][0] == "1234567890"
    assert rows[3][0] is None and rows[4][0] is None
    assert str(rows[5][2]) == "2025-03-01 00:00:00"


def test_spend_by_merchant_category(spark, medium, con):
    assert_same(feed.run_spend_by_merchant_category(spark, medium), con, feed.SPEND_BY_MERCHANT_CATEGORY_SQL)


def test_card_spend_by_circuit(spark, medium, con):
    assert_same(feed.run_card_spend_by_circuit(spark, medium), con, feed.CARD_SPEND_BY_CIRCUIT_SQL)


def test_movement_table_written_partitioned_keeps_types(spark, medium):
    moves = feed.run_card_movements(spark, medium)
    assert [c for c, _ in feed.MOVEMENT_COLUMNS] == moves.columns
    assert moves.schema["id_aamm"].dataType.simpleString() == "decimal(4,0)"
    assert moves.schema["va_spe_rif"].dataType.simpleString() == "decimal(15,2)"
