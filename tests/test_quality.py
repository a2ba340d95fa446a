"""Data-quality rules, controls, summary, gate and staging validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import quality as q
from ledgerloom.plans import staging_checks as sc
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.mark.parametrize("name", ["dq_completeness", "dq_uniqueness", "dq_range", "dq_length", "dq_pattern",
                                  "dq_dates", "dq_primary_key", "dq_foreign_key", "dq_suite",
                                  "dq_suite_controls", "dq_summary", "validate_staging"])
def test_check_matches_sql(spark, medium, con, name):
    df = getattr(sc, f"run_{name}")(spark, medium)
    assert_same(df, con, getattr(sc, f"{name.upper()}_SQL"))


def test_gate(spark, medium, con, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    out = sc.dq_gate(read_table(spark, medium, "stg_customer"), read_table(spark, medium, "dq_controls"),
                     warehouse)
    assert_same(out, con, sc.DQ_GATE_SQL)
    passed = out.select(F.first("gate_passed")).first()[0]
    assert warehouse.exists("stg_customer_published") == passed


# Demo frame: ids 1-5, two NULL ages.
DEMO = [(1, "a", 25), (2, "b", None), (3, "c", 30), (4, "d", 35), (5, "e", None)]


def test_demo_suite_and_summary(spark):
    df = spark.createDataFrame(DEMO, "id bigint, name string, age bigint")
    rules = [q.complete("age_complete", "age"), q.unique("id_unique", "id"), q.in_range("age_range", "age", 20, 40)]
    res = {r["rule"]: r for r in q.run_suite(df, rules).collect()}
    assert res["age_complete"]["failed_count"] == 2 and res["age_complete"]["status"] == "failed"
    assert res["id_unique"]["status"] == "passed" and res["age_range"]["status"] == "passed"
    summary = q.summarize_results(q.run_suite(df, rules), 0.2).first()
    assert (summary["passed"], summary["failed"]) == (2, 1)
    assert abs(summary["failure_rate"] - 1 / 3) < 1e-12 and summary["block_execution"] is True


def test_missing_column_is_an_error_before_any_job(spark):
    df = spark.createDataFrame([(1, "a", 100)], "id bigint, name string, salary bigint")
    with pytest.raises(q.MissingColumnError):
        q.run_suite(df, [q.complete("age_complete", "age")])


def test_summary_threshold_and_empty(spark):
    res = spark.createDataFrame([("a", "passed"), ("b", "passed"), ("c", "failed"), ("d", "failed")],
                                "rule string, status string")
    assert q.summarize_results(res, 0.2).first()["block_execution"] is True
    assert q.summarize_results(res, 0.5).first()["block_execution"] is False
    with pytest.raises(Exception):
        q.summarize_results(res.limit(0), 0.1).collect()


def test_uniqueness_null_semantics_and_empty_table(spark):
    df = spark.createDataFrame([(None,), (1,), (1,)], "x int")
    assert q.run_suite(df, [q.unique("u", "x")]).first()["failed_count"] == 1
    two_nulls = spark.createDataFrame([(None,), (None,)], "x int")
    assert q.run_suite(two_nulls, [q.unique("u", "x")]).first()["failed_count"] == 1
    empty = spark.createDataFrame([], "x int")
    row = q.run_suite(empty, [q.unique("u", "x"), q.complete("c", "x")]).collect()
    assert all(r["status"] == "passed" and r["total_count"] == 0 for r in row)


def test_pattern_rejects_final_newline(spark):
    df = spark.createDataFrame([("CORP123456789",), ("CORP123456789\n",), (" ACCT123456789",), (None,)], "c string")
    assert q.run_suite(df, [q.matches("p", "c", sc.ACCOUNT_CODE_PATTERN)]).first()["failed_count"] == 2


def test_controls(spark):
    rules = [q.complete(n, "x") for n in ("a", "b", "c", "d", "e")]
    controls = spark.createDataFrame(
        [("a", "Y", "BLOCKING"), ("b", " y", "BLOCKING"), ("c", "s", "blocking"), ("d", None, "BLOCKING"),
         ("zz", "Y", "BLOCKING")], "control_id string, flg_enable_control string, control_results string")
    got = {r.name: (r.enabled, r.blocking) for r in q.apply_controls(rules, controls)}
    assert got == {"a": (True, True), "b": (False, False), "c": (True, False), "d": (False, False),
                   "e": (True, False)}
    more = spark.createDataFrame([("a", "y", None), ("c", "N", "BLOCKING"), ("e", "S", None), ("e", "y", "BLOCKING")], controls.schema)
    got = {r.name: (r.enabled, r.blocking) for r in q.apply_controls(rules, controls.unionByName(more))}
    assert got == {"a": (True, True), "b": (False, False), "c": (False, False), "d": (False, False), "e": (True, True)}
    unrelated_dup = controls.unionByName(controls.filter("control_id = 'zz'"))
    assert len(q.apply_controls(rules, unrelated_dup)) == 5


def test_gate_blocks_and_writes_nothing(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    rules = [q.Rule("x_unique", "uniqueness", ("x",), "unique", blocking=True),
             q.complete("x_complete", "x")]
    warehouse = Warehouse(spark, str(tmp_path / "gate"))
    out = q.quality_gate(df, rules, q.Policy(), lambda d: warehouse.overwrite(d, "published")).collect()
    assert [r["rule"] for r in out] == ["x_unique"] and out[0]["gate_passed"] is False
    assert not warehouse.exists("published")


def test_catalog_rules(spark, medium):
    stg = read_table(spark, medium, "stg_customer")
    res = {r["rule"]: r for r in sc.dq_suite_catalog(stg).collect()}
    assert set(res) == {s["name"] for s in sc.CATALOG_RULES}
    assert res["customer_adult_age"]["failed_count"] >= res["customer_age_range"]["failed_count"]
    with pytest.raises(q.UnknownCatalogEntry):
        sc.dq_suite_catalog(stg, [{"name": "x", "reference": "nope", "column": "age"}])


def test_learned_strategy_runs_enabled_rules(spark, medium):
    out = sc.run_dq_learned_strategy(spark, medium).collect()
    assert out and sorted(r["run_order"] for r in out) == list(range(1, len(out) + 1))


def test_row_rules_share_one_scan(spark, medium):
    stg = read_table(spark, medium, "stg_customer")
    rules = sc.customer_rules() + [q.length_between("surname_length", "surname", 2, 40)]
    plan = q.run_suite(stg, rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
