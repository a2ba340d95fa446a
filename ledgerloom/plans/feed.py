"""Card-transaction feed: staging, enrichment, movement table and feed reports.

The raw feed arrives as padded text.  Staging keeps the never-updated rows of an
extract window, replaces the clear card number by a token, a digest and a mask,
and types the columns.  Enrichment left-joins three small code tables and
derives flags; the movement table is the wide target of the feed.

Every step here is a projection or a filter over the scan (no shuffle) until a
report groups the rows.  Lookups are broadcast after a size check, and reports
aggregate with map-side partial aggregation, so a card or company that carries a
large share of the rows is collapsed before any shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cards import card_digest, card_token, mask_pan
from ledgerloom.functions.dates import (ID_STAMP_FORMAT, parse_day, parse_stamp, period_key,
                                        ts_literal)
from ledgerloom.functions.text import blank_to_null, default_blank, flag, strip_ws
from ledgerloom.operators.lookups import left_lookup, prepare_lookups
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.session import run_folder

LOG = logging.getLogger(__name__)

# Default extract window, inclusive at both ends.
WINDOW_LO = "2025-03-01 00:00:00"
WINDOW_HI = "2025-03-21 23:59:59"

# Raw text columns converted to decimals during staging, with their types.
DECIMAL_COLUMNS = {
    "ac_grp_intrl_id": "decimal(13,0)",
    "ac_intrl_id": "decimal(13,0)",
    "jo_pstg_seq_nr": "decimal(5,0)",
    "jo_intrl_seq_nr": "decimal(5,0)",
    "jo_pstd_am": "decimal(15,2)",
    "jo_avail_rv_am": "decimal(15,2)",
}
# Raw business-date columns parsed during staging, with their staged names.
DATE_COLUMNS = {
    "tx_cyc_bgn_dt": "sn_cyc_bgn_dt",
    "tx_gu_eff_dt": "gu_eff_dt",
    "gu_pstg_dt": "gu_pstg_dt",
    "tr_dt": "tr_dt",
}
# Converted raw columns whose failures are counted and quarantined.
CONVERTED_COLUMNS = [
    "ac_grp_intrl_id", "ac_intrl_id", "jo_pstg_seq_nr", "jo_intrl_seq_nr", "jo_pstd_am",
    "jo_avail_rv_am", "tx_cyc_bgn_dt", "tx_gu_eff_dt", "gu_pstg_dt", "tr_dt",
]
# Staged column order.
STAGED_COLUMNS = [
    "data_app", "company_groups", "enviroment", "pool", "ac_co_nr", "ac_grp_intrl_id",
    "ac_intrl_id", "sn_cyc_bgn_dt", "gu_eff_dt", "jo_pstg_seq_nr", "jo_intrl_seq_nr",
    "jo_pstg_cd", "id_car", "co_hashed_pan", "co_car", "jo_db_cr_in", "gu_pstg_dt",
    "jo_srce_cd", "jo_catg_cd", "jo_lvl_3_cd", "jo_lvl_4_cd", "jo_lvl_5_cd", "jo_pstd_am",
    "jo_avail_rv_am", "jo_prt_on_sn_in", "tc_updt_ts", "jo_ucs_txn_cd", "pos_em_de22",
    "tr_dt", "tr_mrch_cntry_cd",
]
# Staged columns renamed from a different raw column.
RENAMED = {"enviroment": "ambiente", "ac_co_nr": "company"}

# Merchant country code of domestic movements.
DOMESTIC_COUNTRY = "380"
# Source tag stamped on every movement.
SOURCE_TAG = "CAM"


# --------------------------------------------------------------------------- staging

def read_raw_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_card_feed")


def _converted(raw_name: str) -> Column:
    """The staged value of a converted raw column."""
    if raw_name in DECIMAL_COLUMNS:
        return strip_ws(raw_name).try_cast(DECIMAL_COLUMNS[raw_name])
    return parse_day(raw_name)


def _staged_column(name: str) -> Column:
    raw_of_date = {v: k for k, v in DATE_COLUMNS.items()}
    if name in DECIMAL_COLUMNS:
        return _converted(name).alias(name)
    if name in raw_of_date:
        return _converted(raw_of_date[name]).alias(name)
    if name == "id_car":
        return card_token("jo_pstg_id").alias(name)
    if name == "co_hashed_pan":
        return card_digest("jo_pstg_id").alias(name)
    if name == "co_car":
        return mask_pan("jo_pstg_id").alias(name)
    if name == "jo_prt_on_sn_in":
        return default_blank(name, "N").alias(name)
    if name == "tc_updt_ts":
        return parse_stamp(name).alias(name)
    return strip_ws(RENAMED.get(name, name)).alias(name)


def feed_window(raw: DataFrame, lo: str = WINDOW_LO, hi: str = WINDOW_HI,
                hi_inclusive: bool = True) -> DataFrame:
    """Rows whose update stamp lies in [lo, hi] (or [lo, hi)) and that were never
    updated: trimmed update and create stamps are equal as text."""
    ts = parse_stamp("tc_updt_ts")
    upper = ts <= ts_literal(hi) if hi_inclusive else ts < ts_literal(hi)
    return raw.filter((ts >= ts_literal(lo)) & upper
                      & (strip_ws("tc_updt_ts") == strip_ws("tc_crt_ts")))


def stage_rows(kept: DataFrame, extra_columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Project already-windowed raw rows to the staged layout.

    The clear card number is not carried; ``extra_columns`` are raw columns
    passed through stripped (the movement table needs some of them), ``keep`` names
    columns passed through as they are.
    """
    cols = [_staged_column(c) for c in STAGED_COLUMNS]
    cols += [strip_ws(c).alias(c) for c in (extra_columns or [])] + (keep or [])
    return kept.select(*cols)


def stage_card_feed(raw: DataFrame, lo: str = WINDOW_LO, hi: str = WINDOW_HI,
                    hi_inclusive: bool = True, extra_columns: list[str] | None = None) -> DataFrame:
    """Stage one extract window of the raw feed: window and never-updated filter,
    card tokenisation and masking, trimming, typing and renaming.  Narrow: the
    plan is one scan and one projection, with no shuffle."""
    return stage_rows(feed_window(raw, lo, hi, hi_inclusive), extra_columns)


def append_staged(staged: DataFrame, warehouse: Warehouse, table: str = "stg_card_feed") -> DataFrame:
    """Append staged rows to the staging table; refuses frames with a clear
    number.  The appended row count is observed during the write itself and
    logged, so no second job recounts the rows."""
    if "jo_pstg_id" in staged.columns:
        raise ValueError("staged rows must not carry the clear card number")
    observed = Observation("staged_rows")
    out = warehouse.append(staged.observe(observed, F.count(F.lit(1)).alias("rows")), table)
    LOG.info("appended %s staged rows to %s", observed.get["rows"], table)
    return out


def run_stage_card_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stage the default window, append it to a fresh staging table, return it."""
    staged = stage_card_feed(read_raw_feed(spark, base))
    warehouse = Warehouse(spark, run_folder(spark, "stage_card_feed"))
    return append_staged(staged, warehouse)


# --------------------------------------------------------------------------- rejects

def reject_flags(kept: DataFrame) -> list[Column]:
    """Per converted column: the raw value is non-blank but converts to NULL."""
    return [(blank_to_null(c).isNotNull() & _converted(c).isNull()) for c in CONVERTED_COLUMNS]


def quarantine_rejects(kept: DataFrame) -> DataFrame:
    """Raw rows with a failed conversion, one row per failing column.  Token and mask
    stand in for the clear card number."""
    names = F.array(*[F.when(f, F.lit(c)) for f, c in zip(reject_flags(kept), CONVERTED_COLUMNS)])
    failing = F.filter(names, lambda x: x.isNotNull())
    return (kept.withColumn("failing", failing)
            .filter(F.size("failing") > 0)
            .select(F.explode("failing").alias("column_name"), card_token("jo_pstg_id").alias("id_car"),
                    mask_pan("jo_pstg_id").alias("co_car"), *[c for c in kept.columns if c != "jo_pstg_id"]))


def feed_rejects(raw: DataFrame) -> DataFrame:
    """Count, per converted column, the kept rows whose value could not be
    converted; one aggregate over the scan, zero counts included."""
    kept = feed_window(raw)
    counts = kept.agg(*[F.count_if(f).alias(c) for f, c in zip(reject_flags(kept), CONVERTED_COLUMNS)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rejected"))
                      for c in CONVERTED_COLUMNS])
    return counts.select(F.inline(pairs))


def run_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rejected raw rows with their failing column, then count them."""
    raw = read_raw_feed(spark, base)
    warehouse = Warehouse(spark, run_folder(spark, "feed_rejects"))
    quarantined = warehouse.overwrite(quarantine_rejects(feed_window(raw)), "feed_quarantine")
    counts = quarantined.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(c,) for c in CONVERTED_COLUMNS], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rejected")))


def account_cycle_balances(staged: DataFrame) -> DataFrame:
    """Movements, net amount and running balance per account and statement cycle.  Rows
    without a cycle date come first, so every balance of the account includes them."""
    amount = F.coalesce("jo_pstd_am", F.lit(0))
    cycles = (staged.filter(F.col("ac_intrl_id").isNotNull())
              .groupBy("ac_intrl_id", F.to_date("sn_cyc_bgn_dt").alias("dt_cycle"))
              .agg(F.count("*").alias("n_mov"), F.sum(amount).cast("decimal(25,2)").alias("va_net")))
    so_far = Window.partitionBy("ac_intrl_id").orderBy(F.asc_nulls_first("dt_cycle")).rowsBetween(Window.unboundedPreceding, 0)
    return cycles.withColumn("va_balance", F.sum("va_net").over(so_far).cast("decimal(25,2)"))


def run_account_cycle_balances(spark: SparkSession, base: str) -> DataFrame:
    return account_cycle_balances(stage_card_feed(read_raw_feed(spark, base)))


# --------------------------------------------------------------------------- keys

def movement_id(staged: DataFrame) -> Column:
    """Company, account, two yyyyMMdd dates, two sequence numbers and the
    19-character update stamp, concatenated without separator; NULL if any
    part is NULL."""
    return F.concat(
        F.col("ac_co_nr"),
        F.col("ac_intrl_id").cast("string"),
        F.date_format("sn_cyc_bgn_dt", "yyyyMMdd"),
        F.date_format("gu_eff_dt", "yyyyMMdd"),
        F.col("jo_pstg_seq_nr").cast("string"),
        F.col("jo_intrl_seq_nr").cast("string"),
        F.date_format("tc_updt_ts", ID_STAMP_FORMAT),
    )


def movement_keys(staged: DataFrame) -> DataFrame:
    return staged.select("id_car", movement_id(staged).alias("id_mov"),
                         period_key("tr_dt").alias("id_aamm"))


def run_movement_keys(spark: SparkSession, base: str) -> DataFrame:
    return movement_keys(stage_card_feed(read_raw_feed(spark, base)))


def movement_id_collisions(staged: DataFrame) -> DataFrame:
    """Movement identifiers carried by two or more staged rows."""
    return (staged.select(movement_id(staged).alias("id_mov"))
            .filter(F.col("id_mov").isNotNull())
            .groupBy("id_mov").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") >= 2))


def run_movement_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    return movement_id_collisions(stage_card_feed(read_raw_feed(spark, base)))


# --------------------------------------------------------------------------- feed reports

def exact_sum(c: str) -> Column:
    """Exact decimal sum widened to decimal(25,2); NULLs skipped."""
    return F.sum(c).cast("decimal(25,2)")


def monthly_spend_by_company(staged: DataFrame) -> DataFrame:
    return (staged.select("ac_co_nr", "id_car", "jo_pstd_am", period_key("tr_dt").alias("id_aamm"))
            .groupBy("ac_co_nr", "id_aamm")
            .agg(F.count(F.lit(1)).alias("n_mov"), exact_sum("jo_pstd_am").alias("va_spend"),
                 F.count_distinct("id_car").alias("n_cards")))


def run_monthly_spend_by_company(spark: SparkSession, base: str) -> DataFrame:
    return monthly_spend_by_company(stage_card_feed(read_raw_feed(spark, base)))


def card_daily_activity(staged: DataFrame) -> DataFrame:
    return (staged.filter(F.col("id_car").isNotNull())
            .groupBy("id_car", F.to_date("tr_dt").alias("tr_day"))
            .agg(F.count(F.lit(1)).alias("n_mov"), exact_sum("jo_pstd_am").alias("va_spend")))


def run_card_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    return card_daily_activity(stage_card_feed(read_raw_feed(spark, base)))


def top_merchants_by_spend(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the largest posted spend in the extract window;
    ties broken by merchant name in code-point order.  The top-n is planned as
    a bounded take-ordered, so no task ever holds more than ``n`` rows."""
    per_merchant = (feed_window(raw)
                    .select(blank_to_null("nm_loc_acc").alias("merchant"),
                            _converted("jo_pstd_am").alias("amount"))
                    .filter(F.col("merchant").isNotNull() & F.col("amount").isNotNull())
                    .groupBy("merchant").agg(exact_sum("amount").alias("va_spend")))
    order = [F.col("va_spend").desc(), F.col("merchant").asc()]
    top = per_merchant.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "merchant", "va_spend")


def run_top_merchants_by_spend(spark: SparkSession, base: str) -> DataFrame:
    return top_merchants_by_spend(read_raw_feed(spark, base))


def late_feed_rows_by_company(raw: DataFrame, days: int = 7) -> DataFrame:
    """Rows whose update stamp falls more than ``days`` days after the
    transaction date, per company, over the whole feed."""
    late = F.datediff(F.to_date(parse_stamp("tc_updt_ts")), F.to_date(parse_day("tr_dt"))) > days
    return (raw.groupBy(F.trim("company").alias("company"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")))


def run_late_feed_rows_by_company(spark: SparkSession, base: str) -> DataFrame:
    return late_feed_rows_by_company(read_raw_feed(spark, base))


# HyperLogLog++ relative standard deviation for distinct-card estimates: 1%
# keeps a 5% error bound five standard deviations away.
DISTINCT_CARDS_RSD = 0.01


def approx_distinct_cards_by_country(raw: DataFrame) -> DataFrame:
    """Estimated distinct cards per merchant country.  HyperLogLog sketches are
    merged map-side, so a country with most of the rows costs one sketch per
    partition, not one row per card."""
    return (raw.groupBy(blank_to_null("tr_mrch_cntry_cd").alias("country"))
            .agg(F.approx_count_distinct(blank_to_null("jo_pstg_id"), DISTINCT_CARDS_RSD)
                 .cast("double").alias("approx_cards")))


def run_approx_distinct_cards_by_country(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_cards_by_country(read_raw_feed(spark, base))


# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def amount_quantiles_by_company(staged: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of posted amounts per company,
    from mergeable quantile sketches (no per-company sort)."""
    q = F.percentile_approx("jo_pstd_am", [0.5, 0.95], QUANTILE_ACCURACY)
    return (staged.filter(F.col("jo_pstd_am").isNotNull())
            .groupBy("ac_co_nr")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("ac_co_nr", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def run_amount_quantiles_by_company(spark: SparkSession, base: str) -> DataFrame:
    return amount_quantiles_by_company(stage_card_feed(read_raw_feed(spark, base)))


# --------------------------------------------------------------------------- enrichment

def load_lookups(spark: SparkSession, base: str) -> dict:
    return {
        "txn_code": read_table(spark, base, "txn_code_lookup"),
        "company_group": read_table(spark, base, "company_group_lookup"),
        "company_owner": read_table(spark, base, "company_owner_lookup"),
    }


# Lookup keys and payload columns, in the order they are joined.
LOOKUP_SPECS = [
    ("txn_code", ["jo_ucs_txn_cd", "ac_co_nr"], ["fl_cash", "fl_reversal", "co_cmpy"]),
    ("company_group", ["co_cmpy"], ["id_cmpy"]),
    ("company_owner", ["ac_co_nr"], ["co_cir1"]),
]


def enrich(staged: DataFrame, txn_code: DataFrame, company_group: DataFrame,
           company_owner: DataFrame) -> DataFrame:
    """Left-join the three lookups in order: transaction code per company gives
    the cash and reversal flags and the company group; the group gives its id;
    the company gives its card circuit.  All three are measured in one small job and
    broadcast when small, so the feed is never shuffled.

    A lookup key with differing rows matches nothing; its rows go to ``lookup_quarantine``
    in a fresh folder."""
    spark = staged.sparkSession
    frames = {"txn_code": txn_code, "company_group": company_group, "company_owner": company_owner}
    prepared = prepare_lookups(
        [(frames[name], keys, payload) for name, keys, payload in LOOKUP_SPECS],
        quarantine=lambda rows: Warehouse(spark, run_folder(spark, "lookups")).overwrite(rows, "lookup_quarantine"))
    out = staged
    for lookup in prepared:
        out = left_lookup(out, lookup)
    return out


def movement_flags() -> list[Column]:
    """Derived flags, circuit-routed entry modes and the source tag."""
    return [
        F.col("co_cir1").alias("id_cir"),
        default_blank("fl_cash", "N").alias("fl_cash"),
        default_blank("fl_reversal", "N").alias("fl_reversal"),
        F.when(F.col("co_cir1") == "M", F.col("pos_em_de22")).alias("co_mc_de22"),
        F.when(F.col("co_cir1") == "V", F.col("pos_em_de22")).alias("co_vi_pos_entry_mode"),
        flag(F.col("tr_mrch_cntry_cd") == DOMESTIC_COUNTRY, "Y", "N").alias("fl_domestic"),
        F.lit(SOURCE_TAG).alias("co_db_provenienza"),
    ]


def card_movement_flags(staged: DataFrame, txn_code: DataFrame, company_group: DataFrame,
                        company_owner: DataFrame) -> DataFrame:
    enriched = enrich(staged, txn_code, company_group, company_owner)
    return enriched.select("id_car", "ac_co_nr", "jo_ucs_txn_cd", "id_cmpy", *movement_flags())


def run_card_movement_flags(spark: SparkSession, base: str) -> DataFrame:
    staged = stage_card_feed(read_raw_feed(spark, base))
    return card_movement_flags(staged, **load_lookups(spark, base))


def domestic_share_by_company(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("ac_co_nr")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("fl_domestic") == "Y").alias("n_domestic"))
            .withColumn("domestic_share", F.col("n_domestic") / F.col("n_rows")))


def run_domestic_share_by_company(spark: SparkSession, base: str) -> DataFrame:
    return domestic_share_by_company(run_card_movement_flags(spark, base))


def cash_movements_by_txn_code(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("jo_ucs_txn_cd")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("fl_cash") == "Y").alias("n_cash"),
                 F.count_if(F.col("fl_reversal") == "Y").alias("n_reversal")))


def run_cash_movements_by_txn_code(spark: SparkSession, base: str) -> DataFrame:
    return cash_movements_by_txn_code(run_card_movement_flags(spark, base))


def card_spend_by_circuit(staged: DataFrame, txn_code: DataFrame, company_group: DataFrame,
                          company_owner: DataFrame) -> DataFrame:
    """Movements and posted spend per card circuit (from the company owner
    lookup; NULL when the company has none) and year-month."""
    enriched = enrich(staged, txn_code, company_group, company_owner)
    return (enriched.groupBy(F.col("co_cir1").alias("id_cir"), period_key("tr_dt").alias("id_aamm"))
            .agg(F.count(F.lit(1)).alias("n_mov"), exact_sum("jo_pstd_am").alias("va_spend")))


def run_card_spend_by_circuit(spark: SparkSession, base: str) -> DataFrame:
    return card_spend_by_circuit(stage_card_feed(read_raw_feed(spark, base)), **load_lookups(spark, base))


# --------------------------------------------------------------------------- movement table

# Raw columns the movement table takes beyond the staged ones.
MOVEMENT_RAW_COLUMNS = [
    "co_rrn_orig", "jo_txn_orig_am", "jo_txn_curr_cd", "co_sicc", "au_a_dt", "au_seq_nr",
    "nm_loc_acc", "tx_mrch_zip_cd", "ds_txn_desc_da", "fl_internet", "fl_cless", "fl_chip",
    "trk_token",
]

# Target columns of the movement table, in order, each with its source: a staged
# or raw column name, or None where the feed carries no such field (typed NULL).
MOVEMENT_COLUMNS = [
    ("id_cmpy", "id_cmpy"), ("dt_ini_ciclo", "sn_cyc_bgn_dt"), ("dt_mov", "tr_dt"),
    ("co_post_code", "jo_pstg_cd"), ("co_car", "co_car"), ("id_car", "id_car"),
    ("co_hashed_pan", "co_hashed_pan"), ("dt_ctbz", "gu_pstg_dt"), ("co_tx_lev3", "jo_lvl_3_cd"),
    ("co_tx_lev4", "jo_lvl_4_cd"), ("co_tx_lev5", "jo_lvl_5_cd"), ("va_spe_rif", "jo_pstd_am"),
    ("fl_statement", "jo_prt_on_sn_in"), ("co_tx_code", "jo_ucs_txn_cd"), ("dt_ins", "load_ts"),
    ("co_rrn_orig", "co_rrn_orig"), ("va_spe_ori", "jo_txn_orig_am"), ("co_div_rif", "jo_txn_curr_cd"),
    ("co_sicc", "co_sicc"), ("dt_auth", "au_a_dt"), ("co_pseqnum", "au_seq_nr"),
    ("co_usage_code", None), ("chbk_ref_nbr", None), ("co_acquirer", None), ("co_autorizz", None),
    ("co_ese_acc", None), ("fl_mov_ric", None), ("nm_loc_acc", "nm_loc_acc"),
    ("co_naz_sp", "tr_mrch_cntry_cd"), ("co_zip", "tx_mrch_zip_cd"), ("te_txn_desc_ec", "ds_txn_desc_da"),
    ("co_div_ori", None), ("fl_dcc", None), ("va_int_fee", None), ("co_arn", None),
    ("co_tp_mercato", None), ("co_trx_token_requestor_id", None), ("nm_nome_acc", None),
    ("co_trx_token", "trk_token"), ("fl_mov_internet", "fl_internet"), ("fl_dig_pan_cir", None),
    ("fl_cp_cnp", None), ("fl_moto", None), ("fl_nfc", None), ("co_tp_ecom_sicu", None),
    ("id_auth_mov", None), ("id_msg", None), ("fl_cless", "fl_cless"), ("fl_chip", "fl_chip"),
    ("co_mc_de22", "co_mc_de22"), ("co_vi_pos_entry_mode", "co_vi_pos_entry_mode"),
    ("co_tp_mov_chip", None), ("id_mov", "id_mov"), ("co_db_provenienza", "co_db_provenienza"),
    ("id_cir", "id_cir"), ("fl_cash", "fl_cash"), ("fl_domestic", "fl_domestic"),
    ("id_tp_ope", None), ("co_en", None), ("id_tecnologia", None), ("id_aamm", "id_aamm"),
]
# Constant columns of the movement table.
MOVEMENT_CONSTANTS = {"id_tp_ope": (1, "decimal(2,0)"), "id_tecnologia": (1, "decimal(2,0)")}
# Typed conversions of raw pass-through columns.
MOVEMENT_CASTS = {"jo_txn_orig_am": "decimal(15,2)", "va_int_fee": "decimal(15,2)"}


def card_movements(staged_wide: DataFrame, txn_code: DataFrame, company_group: DataFrame,
                   company_owner: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """The 61-column movement table from staged rows that carry the raw
    pass-through columns (``stage_card_feed(..., extra_columns=MOVEMENT_RAW_COLUMNS)``)."""
    enriched = enrich(staged_wide, txn_code, company_group, company_owner)
    carried = [c for c in enriched.columns if c not in ("fl_cash", "fl_reversal", "co_cir1")]
    derived = enriched.select(
        *carried, *movement_flags(), movement_id(enriched).alias("id_mov"),
        period_key("tr_dt").alias("id_aamm"),
        (load_ts if load_ts is not None else F.current_timestamp()).alias("load_ts"))
    cols = []
    for target, source in MOVEMENT_COLUMNS:
        if target in MOVEMENT_CONSTANTS:
            value, dtype = MOVEMENT_CONSTANTS[target]
            cols.append(F.lit(value).cast(dtype).alias(target))
        elif source is None:
            cols.append(F.lit(None).cast(MOVEMENT_CASTS.get(target, "string")).alias(target))
        elif source == "au_a_dt":
            cols.append(parse_day(source).alias(target))
        elif source in MOVEMENT_CASTS:
            cols.append(F.col(source).try_cast(MOVEMENT_CASTS[source]).alias(target))
        else:
            cols.append(F.col(source).alias(target))
    return derived.select(*cols)


def run_card_movements(spark: SparkSession, base: str) -> DataFrame:
    """Build the movement table and append it, partitioned by year-month, to a
    fresh movement table; return the rows read back."""
    staged = stage_card_feed(read_raw_feed(spark, base),
                             extra_columns=MOVEMENT_RAW_COLUMNS)
    movements = card_movements(staged, **load_lookups(spark, base))
    warehouse = Warehouse(spark, run_folder(spark, "card_movements"))
    observed = Observation("movement_rows")
    out = warehouse.append(movements.observe(observed, F.count(F.lit(1)).alias("rows")), "card_movements",
                           partition_by=["id_aamm"])
    LOG.info("loaded %s movements", observed.get["rows"])
    return out


# --------------------------------------------------------------------------- merchant categories

def spend_by_merchant_category(staged_wide: DataFrame) -> DataFrame:
    """Movements, posted spend and distinct cards per merchant category code
    and year-month, from staged rows carrying ``co_sicc``."""
    return (staged_wide.select(blank_to_null("co_sicc").alias("co_sicc"), period_key("tr_dt").alias("id_aamm"),
                               "id_car", "jo_pstd_am")
            .groupBy("co_sicc", "id_aamm")
            .agg(F.count(F.lit(1)).alias("n_mov"), exact_sum("jo_pstd_am").alias("va_spend"),
                 F.count_distinct("id_car").alias("n_cards")))


def run_spend_by_merchant_category(spark: SparkSession, base: str) -> DataFrame:
    return spend_by_merchant_category(stage_card_feed(read_raw_feed(spark, base), extra_columns=["co_sicc"]))


# --------------------------------------------------------------------------- card tokens

def union_card_tokens(stg_cards: DataFrame, stg_transactions: DataFrame, staged: DataFrame) -> DataFrame:
    """Card tokens of staged cards, staged transactions and the staged feed,
    concatenated by column name with duplicates kept (no shuffle)."""
    cards = stg_cards.select(F.lit("cards").alias("source"), card_token("pan").alias("id_car"))
    trx = stg_transactions.select(F.lit("transactions").alias("source"), card_token("pan").alias("id_car"))
    feed_tokens = staged.select(F.lit("feed").alias("source"), "id_car")
    return cards.unionByName(trx).unionByName(feed_tokens)


def run_union_card_tokens(spark: SparkSession, base: str) -> DataFrame:
    return union_card_tokens(read_table(spark, base, "stg_cards"), read_table(spark, base, "stg_transactions"),
                             stage_card_feed(read_raw_feed(spark, base)))


# --------------------------------------------------------------------------- DuckDB cross-checks
# SQL over the raw tables, registered as views under their own names, that
# states what the feed queries return.  Tests compare the Spark results with it.

def _t(c: str) -> str:
    return f"trim({c}, ' ' || chr(9))"


def staged_feed_sql(window: str = "BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-21 23:59:59'") -> str:
    """Staging as DuckDB SQL, for a window condition on the parsed update stamp."""
    return f"""
SELECT {_t('data_app')} AS data_app, {_t('company_groups')} AS company_groups,
       {_t('ambiente')} AS enviroment, {_t('pool')} AS pool, {_t('company')} AS ac_co_nr,
       try_cast({_t('ac_grp_intrl_id')} AS DECIMAL(13,0)) AS ac_grp_intrl_id,
       try_cast({_t('ac_intrl_id')} AS DECIMAL(13,0)) AS ac_intrl_id,
       try_strptime({_t('tx_cyc_bgn_dt')}, '%Y-%m-%d') AS sn_cyc_bgn_dt,
       try_strptime({_t('tx_gu_eff_dt')}, '%Y-%m-%d') AS gu_eff_dt,
       try_cast({_t('jo_pstg_seq_nr')} AS DECIMAL(5,0)) AS jo_pstg_seq_nr,
       try_cast({_t('jo_intrl_seq_nr')} AS DECIMAL(5,0)) AS jo_intrl_seq_nr,
       {_t('jo_pstg_cd')} AS jo_pstg_cd,
       md5(nullif({_t('jo_pstg_id')}, '')) AS id_car,
       CASE WHEN length(nullif({_t('jo_pstg_id')}, '')) > 10
            THEN substr({_t('jo_pstg_id')}, 1, 6) || repeat('*', length({_t('jo_pstg_id')}) - 10)
                 || right({_t('jo_pstg_id')}, 4)
            ELSE nullif({_t('jo_pstg_id')}, '') END AS co_car,
       {_t('jo_db_cr_in')} AS jo_db_cr_in,
       try_strptime({_t('gu_pstg_dt')}, '%Y-%m-%d') AS gu_pstg_dt,
       {_t('jo_srce_cd')} AS jo_srce_cd, {_t('jo_catg_cd')} AS jo_catg_cd,
       {_t('jo_lvl_3_cd')} AS jo_lvl_3_cd, {_t('jo_lvl_4_cd')} AS jo_lvl_4_cd,
       {_t('jo_lvl_5_cd')} AS jo_lvl_5_cd,
       try_cast({_t('jo_pstd_am')} AS DECIMAL(15,2)) AS jo_pstd_am,
       try_cast({_t('jo_avail_rv_am')} AS DECIMAL(15,2)) AS jo_avail_rv_am,
       coalesce(nullif({_t('jo_prt_on_sn_in')}, ''), 'N') AS jo_prt_on_sn_in,
       try_strptime({_t('tc_updt_ts')}, '%Y-%m-%d-%H.%M.%S.%f') AS tc_updt_ts,
       {_t('jo_ucs_txn_cd')} AS jo_ucs_txn_cd, {_t('pos_em_de22')} AS pos_em_de22,
       try_strptime({_t('tr_dt')}, '%Y-%m-%d') AS tr_dt,
       {_t('tr_mrch_cntry_cd')} AS tr_mrch_cntry_cd
FROM raw_card_feed
WHERE try_strptime({_t('tc_updt_ts')}, '%Y-%m-%d-%H.%M.%S.%f') {window}
  AND {_t('tc_updt_ts')} = {_t('tc_crt_ts')}
"""


STAGED_FEED_SQL = staged_feed_sql()


_ID_MOV_SQL = ("ac_co_nr || CAST(ac_intrl_id AS VARCHAR) || strftime(sn_cyc_bgn_dt, '%Y%m%d')"
               " || strftime(gu_eff_dt, '%Y%m%d') || CAST(jo_pstg_seq_nr AS VARCHAR)"
               " || CAST(jo_intrl_seq_nr AS VARCHAR) || strftime(tc_updt_ts, '%Y-%m-%d-%H.%M.%S')")
_ID_AAMM_SQL = "CAST(strftime(tr_dt, '%y%m') AS DECIMAL(4,0))"

MOVEMENT_KEYS_SQL = f"""
WITH staged AS ({STAGED_FEED_SQL})
SELECT id_car, {_ID_MOV_SQL} AS id_mov, {_ID_AAMM_SQL} AS id_aamm FROM staged
"""

MOVEMENT_ID_COLLISIONS_SQL = f"""
WITH staged AS ({STAGED_FEED_SQL}), k AS (SELECT {_ID_MOV_SQL} AS id_mov FROM staged)
SELECT id_mov, count(*) AS n_rows FROM k WHERE id_mov IS NOT NULL GROUP BY id_mov HAVING count(*) >= 2
"""

FEED_REJECTS_SQL = "WITH kept AS (SELECT * FROM raw_card_feed WHERE try_strptime(" + _t("tc_updt_ts") + \
    ", '%Y-%m-%d-%H.%M.%S.%f') BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-21 23:59:59'" \
    " AND " + _t("tc_updt_ts") + " = " + _t("tc_crt_ts") + ")\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE nullif({_t(c)}, '') IS NOT NULL AND "
        + (f"try_cast({_t(c)} AS {DECIMAL_COLUMNS[c].upper()}) IS NULL"
           if c in DECIMAL_COLUMNS else f"try_strptime({_t(c)}, '%Y-%m-%d') IS NULL")
        + ") AS n_rejected FROM kept" for c in CONVERTED_COLUMNS)

MONTHLY_SPEND_BY_COMPANY_SQL = f"""
WITH staged AS ({STAGED_FEED_SQL})
SELECT ac_co_nr, {_ID_AAMM_SQL} AS id_aamm, count(*) AS n_mov,
       CAST(sum(jo_pstd_am) AS DECIMAL(25,2)) AS va_spend, count(DISTINCT id_car) AS n_cards
FROM staged GROUP BY ALL
"""

CARD_DAILY_ACTIVITY_SQL = f"""
WITH staged AS ({STAGED_FEED_SQL})
SELECT id_car, CAST(tr_dt AS DATE) AS tr_day, count(*) AS n_mov,
       CAST(sum(jo_pstd_am) AS DECIMAL(25,2)) AS va_spend
FROM staged WHERE id_car IS NOT NULL GROUP BY ALL
"""

TOP_MERCHANTS_BY_SPEND_SQL = f"""
WITH kept AS (SELECT nullif({_t('nm_loc_acc')}, '') AS merchant,
                     try_cast({_t('jo_pstd_am')} AS DECIMAL(15,2)) AS amount
              FROM raw_card_feed
              WHERE try_strptime({_t('tc_updt_ts')}, '%Y-%m-%d-%H.%M.%S.%f')
                    BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-21 23:59:59'
                AND {_t('tc_updt_ts')} = {_t('tc_crt_ts')}),
     m AS (SELECT merchant, CAST(sum(amount) AS DECIMAL(25,2)) AS va_spend FROM kept
           WHERE merchant IS NOT NULL AND amount IS NOT NULL GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY va_spend DESC, merchant ASC) AS INTEGER) AS rank,
       merchant, va_spend
FROM m ORDER BY va_spend DESC, merchant ASC LIMIT 10
"""

LATE_FEED_ROWS_BY_COMPANY_SQL = f"""
SELECT trim(company) AS company, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(try_strptime({_t('tc_updt_ts')}, '%Y-%m-%d-%H.%M.%S.%f') AS DATE)
                              - CAST(try_strptime({_t('tr_dt')}, '%Y-%m-%d') AS DATE) > 7) AS n_late
FROM raw_card_feed GROUP BY 1
"""

CARD_MOVEMENT_FLAGS_SQL = f"""
WITH staged AS ({STAGED_FEED_SQL}),
     codes AS (SELECT DISTINCT {_t('jo_ucs_txn_cd')} AS jo_ucs_txn_cd, {_t('ac_co_nr')} AS ac_co_nr,
                      {_t('fl_cash')} AS fl_cash, {_t('fl_reversal')} AS fl_reversal,
                      {_t('co_cmpy')} AS co_cmpy FROM txn_code_lookup),
     txn AS (SELECT * FROM codes QUALIFY count(*) OVER (PARTITION BY jo_ucs_txn_cd, ac_co_nr) = 1),
     grp AS (SELECT DISTINCT {_t('co_cmpy')} AS co_cmpy, id_cmpy FROM company_group_lookup),
     own AS (SELECT DISTINCT {_t('ac_co_nr')} AS ac_co_nr, {_t('co_cir1')} AS co_cir1
             FROM company_owner_lookup)
SELECT s.id_car, s.ac_co_nr, s.jo_ucs_txn_cd, grp.id_cmpy, own.co_cir1 AS id_cir,
       coalesce(nullif(txn.fl_cash, ''), 'N') AS fl_cash,
       coalesce(nullif(txn.fl_reversal, ''), 'N') AS fl_reversal,
       CASE WHEN own.co_cir1 = 'M' THEN s.pos_em_de22 END AS co_mc_de22,
       CASE WHEN own.co_cir1 = 'V' THEN s.pos_em_de22 END AS co_vi_pos_entry_mode,
       CASE WHEN s.tr_mrch_cntry_cd = '380' THEN 'Y' ELSE 'N' END AS fl_domestic,
       'CAM' AS co_db_provenienza
FROM staged s
LEFT JOIN txn ON s.jo_ucs_txn_cd = txn.jo_ucs_txn_cd AND s.ac_co_nr = txn.ac_co_nr
LEFT JOIN grp ON txn.co_cmpy = grp.co_cmpy
LEFT JOIN own ON s.ac_co_nr = own.ac_co_nr
"""

DOMESTIC_SHARE_BY_COMPANY_SQL = f"""
WITH f AS ({CARD_MOVEMENT_FLAGS_SQL})
SELECT ac_co_nr, count(*) AS n_rows, count(*) FILTER (WHERE fl_domestic = 'Y') AS n_domestic,
       CAST(count(*) FILTER (WHERE fl_domestic = 'Y') AS DOUBLE) / count(*) AS domestic_share
FROM f GROUP BY ac_co_nr
"""

CASH_MOVEMENTS_BY_TXN_CODE_SQL = f"""
WITH f AS ({CARD_MOVEMENT_FLAGS_SQL})
SELECT jo_ucs_txn_cd, count(*) AS n_rows, count(*) FILTER (WHERE fl_cash = 'Y') AS n_cash,
       count(*) FILTER (WHERE fl_reversal = 'Y') AS n_reversal
FROM f GROUP BY jo_ucs_txn_cd
"""

# Exact distinct counts; the Spark estimate must lie within 5% of them.
EXACT_DISTINCT_CARDS_BY_COUNTRY_SQL = f"""
SELECT nullif({_t('tr_mrch_cntry_cd')}, '') AS country,
       CAST(count(DISTINCT nullif({_t('jo_pstg_id')}, '')) AS DOUBLE) AS approx_cards
FROM raw_card_feed GROUP BY 1
"""

UNION_CARD_TOKENS_SQL = f"""
SELECT 'cards' AS source, md5(nullif({_t('pan')}, '')) AS id_car FROM stg_cards
UNION ALL SELECT 'transactions', md5(nullif({_t('pan')}, '')) FROM stg_transactions
UNION ALL SELECT 'feed', id_car FROM ({STAGED_FEED_SQL})"""

SPEND_BY_MERCHANT_CATEGORY_SQL = f"""
WITH k AS (SELECT nullif({_t('co_sicc')}, '') AS co_sicc,
                  CAST(strftime(try_strptime({_t('tr_dt')}, '%Y-%m-%d'), '%y%m') AS DECIMAL(4,0)) AS id_aamm,
                  md5(nullif({_t('jo_pstg_id')}, '')) AS id_car,
                  try_cast({_t('jo_pstd_am')} AS DECIMAL(15,2)) AS jo_pstd_am
           FROM raw_card_feed
           WHERE try_strptime({_t('tc_updt_ts')}, '%Y-%m-%d-%H.%M.%S.%f')
                 BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-21 23:59:59'
             AND {_t('tc_updt_ts')} = {_t('tc_crt_ts')})
SELECT co_sicc, id_aamm, count(*) AS n_mov, CAST(sum(jo_pstd_am) AS DECIMAL(25,2)) AS va_spend,
       count(DISTINCT id_car) AS n_cards
FROM k GROUP BY ALL"""

CARD_SPEND_BY_CIRCUIT_SQL = f"""
WITH staged AS ({STAGED_FEED_SQL}),
     own AS (SELECT DISTINCT {_t('ac_co_nr')} AS ac_co_nr, {_t('co_cir1')} AS co_cir1 FROM company_owner_lookup)
SELECT own.co_cir1 AS id_cir, {_ID_AAMM_SQL} AS id_aamm, count(*) AS n_mov,
       CAST(sum(jo_pstd_am) AS DECIMAL(25,2)) AS va_spend
FROM staged s LEFT JOIN own ON s.ac_co_nr = own.ac_co_nr GROUP BY ALL"""
