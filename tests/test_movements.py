"""Every column of the movement table, the files of the customer outputs, the order in which
learned checks run, and references that are mostly missing.  All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import hashlib
from decimal import Decimal

from ledgerloom.operators import quality as q
from ledgerloom.plans import feed, staging_checks, synthetic

LOAD = dt.date(2025, 3, 1)
RAW_MOVEMENT = {
    "data_app": "APP", "company_groups": "G1", "ambiente": "PROD  ", "pool": "P1", "company": " 0412", "ac_grp_intrl_id": "77",
    "ac_intrl_id": "0000050000010", "tx_cyc_bgn_dt": "2025-03-08", "tx_gu_eff_dt": "2025-3-9", "jo_pstg_seq_nr": "12",
    "jo_intrl_seq_nr": "34", "jo_pstg_cd": "P ", "jo_pstg_id": " 9900110000000454\t", "jo_db_cr_in": "D", "gu_pstg_dt": "2025-03-10",
    "jo_srce_cd": "POS", "jo_catg_cd": "06", "jo_lvl_3_cd": "L3", "jo_lvl_4_cd": "L4", "jo_lvl_5_cd": "L5", "jo_pstd_am": "16.23",
    "jo_avail_rv_am": "1.00", "jo_prt_on_sn_in": "  ", "tc_updt_ts": "2025-03-11-07.26.18.098886",
    "tc_crt_ts": "2025-03-11-07.26.18.098886 ", "jo_ucs_txn_cd": "0042", "pos_em_de22": "812", "tr_dt": "2025-03-07",
    "tr_mrch_cntry_cd": "380", "co_rrn_orig": "165", "jo_txn_orig_am": "17.50", "jo_txn_curr_cd": "EUR", "co_sicc": "4111",
    "au_a_dt": "2025-03-06", "au_seq_nr": "313341", "nm_loc_acc": "Kiosk ", "tx_mrch_zip_cd": "35046", "ds_txn_desc_da": "PAY",
    "fl_internet": "N", "fl_cless": "Y", "fl_chip": "N", "trk_token": "73"}


def test_every_column_of_a_movement(spark):
    table = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    raw = table([tuple(RAW_MOVEMENT.values())], RAW_MOVEMENT)
    row, = feed.card_movements(
        feed.stage_card_feed(raw, extra_columns=feed.MOVEMENT_RAW_COLUMNS),
        table([("0042", "0412", "Y", " ", "CG")], ["jo_ucs_txn_cd", "ac_co_nr", "fl_cash", "fl_reversal", "co_cmpy"]),
        spark.createDataFrame([("CG", 5, "Group")], "co_cmpy string, id_cmpy long, te_cmpy string"),
        table([("0412", "M")], ["ac_co_nr", "co_cir1"])).collect()
    found, midnight = row.asDict(), lambda day: dt.datetime(2025, 3, day)
    assert isinstance(found.pop("dt_ins"), dt.datetime)
    expected = {
        "id_cmpy": 5, "dt_ini_ciclo": midnight(8), "dt_mov": midnight(7), "co_post_code": "P", "co_car": "990011******0454",
        "id_car": hashlib.md5(b"9900110000000454").hexdigest(), "co_hashed_pan": hashlib.sha512(b"9900110000000454").hexdigest(),
        "dt_ctbz": midnight(10), "co_tx_lev3": "L3", "co_tx_lev4": "L4", "co_tx_lev5": "L5", "va_spe_rif": Decimal("16.23"),
        "fl_statement": "N", "co_tx_code": "0042", "co_rrn_orig": "165", "va_spe_ori": Decimal("17.50"), "co_div_rif": "EUR",
        "co_sicc": "4111", "dt_auth": midnight(6), "co_pseqnum": "313341", "nm_loc_acc": "Kiosk", "co_naz_sp": "380", "co_zip": "35046",
        "te_txn_desc_ec": "PAY", "co_trx_token": "73", "fl_mov_internet": "N", "fl_cless": "Y", "fl_chip": "N", "co_mc_de22": "812",
        "co_vi_pos_entry_mode": None, "id_mov": "041250000010202503082025030912342025-03-11-07.26.18", "co_db_provenienza": "CAM",
        "id_cir": "M", "fl_cash": "Y", "fl_domestic": "Y", "id_tp_ope": 1, "id_tecnologia": 1, "id_aamm": 2503}
    not_in_feed = {
        "co_usage_code", "chbk_ref_nbr", "co_acquirer", "co_autorizz", "co_ese_acc", "fl_mov_ric", "co_div_ori", "fl_dcc", "va_int_fee",
        "co_arn", "co_tp_mercato", "co_trx_token_requestor_id", "nm_nome_acc", "fl_dig_pan_cir", "fl_cp_cnp", "fl_moto", "fl_nfc",
        "co_tp_ecom_sicu", "id_auth_mov", "id_msg", "co_tp_mov_chip", "co_en"}
    assert found == expected | dict.fromkeys(not_in_feed) and len(found) == 60


def test_files_of_the_customer_outputs(spark, tmp_path):
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", 29, LOAD), (2, "Bob", None, 60, LOAD), (3, "Cy", "Fox", None, LOAD), (1, "Old", "Name", 28, dt.date(2025, 2, 1))],
        "customer_id long, name string, surname string, age int, load_date date")
    holders = spark.createDataFrame([(1, 10, LOAD), (1, 11, LOAD), (1, 11, LOAD), (2, None, LOAD), (9, 12, LOAD)],
                                    "customer_id long, account_id long, load_date date")
    report = {r["rule_name"]: (r["output_name"], r["format"], r["n_rows"]) for r in
              synthetic.distribute_outputs(customers, holders, str(tmp_path)).collect()}
    assert report == {"names": ("customers-names", "parquet", 3), "ages": ("export-ages", "csv", 3),
                      "holdings": ("customers-accounts", "parquet", 2)}
    rows = lambda name, *columns: {tuple(r) for r in spark.read.parquet(f"{tmp_path}/{name}").select(*columns).collect()}
    assert rows("customers-names", "customer_id", "name", "surname", "te_full_name") == {
        (1, "Ann", "Lee", "Ann Lee"), (2, "Bob", None, "Bob"), (3, "Cy", "Fox", "Cy Fox")}
    assert rows("customers-accounts", "customer_id", "account_id", "load_date") == {(1, 10, LOAD), (1, 11, LOAD)}
    lines = [line for path in glob.glob(f"{tmp_path}/export-ages/*.csv") for line in csv.reader(open(path, encoding="utf-8"))]
    assert {tuple(line) for line in lines} == {
        ("customer_id", "age", "age_band"), ("1", "29", "under 30"), ("2", "60", "60+"), ("3", "", "unknown")}


def test_rules_that_failed_before_run_first(spark):
    loads = [dt.date(2025, month, 1) for month in (1, 2, 3)]
    # Surnames are missing in both earlier loads, an age is implausible in one of them.
    rows = [(1, "Ann", None, 30, loads[0]), (1, "Ann", None, 999, loads[1]), (1, "Ann", "Lee", 30, loads[2]), (2, "Bob", "Ray", 999, loads[2])]
    customers = spark.createDataFrame(rows, "customer_id long, name string, surname string, age int, load_date date")
    controls = spark.createDataFrame([], "control_id string, flg_enable_control string, control_results string")
    found = sorted(staging_checks.dq_learned_strategy(customers, controls).collect(), key=lambda r: r["run_order"])
    rates = [r["predicted_failure_rate"] for r in found]
    by_rule = {r["column_name"]: (r["predicted_failure_rate"], r["status"], r["failed_count"], r["total_count"]) for r in found}
    assert rates == sorted(rates, reverse=True) and by_rule["age"] == (0.5, "failed", 1, 2)


def test_missing_references_are_spread_and_match_nothing(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id < 10, id, NULL) AS ref")
    keys = spark.createDataFrame([(3, True), (None, True)], "ref long, hit boolean")
    joined = q.join_present(rows, keys.hint("merge"), ["ref"], ["ref"])
    assert sorted(joined.columns) == ["hit", "id", "ref"] and joined.count() == 1000
    assert [r["id"] for r in joined.filter("hit").collect()] == [3]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = q.join_present(rows, keys.hint("merge"), ["ref"], ["ref"]).selectExpr("spark_partition_id() AS p").groupBy("p").count()
        assert max(r["count"] for r in sizes.collect()) < 300
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
