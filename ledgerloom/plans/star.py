"""Card-payments star schema: three type-2 dimensions, the transaction fact and
the reports over them.

Staging holds one snapshot per load date.  Each dimension derives its rows from
its staging table, quarantines keys with conflicting rows in a load, and keeps
history with ``[dt_start, dt_end)`` validity.  The fact keeps the latest clean
row per transaction id.  No output or written table holds a clear card number:
cards are keyed by an MD5 token and shown masked.

Reports that join the fact to the dimensions first aggregate the fact on the
join keys.  One card carries a large share of all transactions; pre-aggregating
collapses its rows map-side, so no join or final aggregate task sees them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cards import card_token, mask_pan_fixed
from ledgerloom.functions.text import full_name
from ledgerloom.operators.quality import join_present
from ledgerloom.operators.scd2 import (as_of_view, load_dates, scd2_history, scd2_merge,
                                       split_load_conflicts)
from ledgerloom.operators.upsert import (before_images, latest_per_key, merge_upsert,
                                         undo_batch)
from ledgerloom.session import run_concurrently, run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

CUSTOMER = ("id_customer", ["te_full_name", "nu_age"])
ACCOUNT = ("id_account", ["co_account", "dt_creation", "fl_enterprise"])
CARDS = ("id_car", ["co_car", "id_account", "id_customer", "dt_exp_date"])
FACT = ("id_trx", ["id_car", "id_account", "id_customer", "va_amount", "fl_reversal"])
# Prefix of enterprise account codes.
ENTERPRISE_PREFIX = "CORP"
# Default point-in-time date of the customer view.
AS_OF_DATE = dt.date(2025, 3, 15)


# --------------------------------------------------------------------------- derived rows

def customer_rows(stg_customer: DataFrame) -> DataFrame:
    return stg_customer.select(F.col("customer_id").alias("id_customer"),
                               full_name("name", "surname").alias("te_full_name"),
                               F.col("age").alias("nu_age"), "load_date")


def account_rows(stg_account: DataFrame) -> DataFrame:
    enterprise = F.when(F.col("account_code").startswith(ENTERPRISE_PREFIX), 1).otherwise(0)
    return stg_account.select(F.col("account_id").alias("id_account"),
                              F.col("account_code").alias("co_account"),
                              F.col("creation_date").alias("dt_creation"),
                              enterprise.alias("fl_enterprise"), "load_date")


def card_rows(stg_cards: DataFrame) -> DataFrame:
    """Card rows keyed by token; rows without a card number keep a NULL token
    (they are quarantined by ``cards_split``).  The clear number is dropped."""
    return stg_cards.select(card_token("pan").alias("id_car"), mask_pan_fixed("pan").alias("co_car"),
                            F.col("account_id").alias("id_account"),
                            F.col("customer_id").alias("id_customer"),
                            F.col("expiration_date").alias("dt_exp_date"), "load_date")


def fact_rows(stg_transactions: DataFrame) -> DataFrame:
    reversal = F.when(F.col("amount") < 0, 1).otherwise(0)
    return stg_transactions.select(F.col("transaction_id").alias("id_trx"),
                                   card_token("pan").alias("id_car"),
                                   F.col("account_id").alias("id_account"),
                                   F.col("customer_id").alias("id_customer"),
                                   F.col("amount").alias("va_amount"),
                                   reversal.alias("fl_reversal"), "load_date")


# --------------------------------------------------------------------------- dimensions

def customer_split(stg_customer: DataFrame):
    key, tracked = CUSTOMER
    return split_load_conflicts(customer_rows(stg_customer), key, tracked)


def account_split(stg_account: DataFrame):
    key, tracked = ACCOUNT
    return split_load_conflicts(account_rows(stg_account), key, tracked)


def cards_split(stg_cards: DataFrame):
    """(clean, quarantine): rows without a card number are quarantined along
    with conflicting rows."""
    key, tracked = CARDS
    rows = card_rows(stg_cards)
    clean, conflicts = split_load_conflicts(rows.filter(F.col("id_car").isNotNull()), key, tracked)
    missing = rows.filter(F.col("id_car").isNull())
    return clean, conflicts.unionByName(missing)


def fact_split(stg_transactions: DataFrame):
    key, tracked = FACT
    return split_load_conflicts(fact_rows(stg_transactions), key, tracked)


def dim_customer(stg_customer: DataFrame, on_missing: str = "keep") -> DataFrame:
    key, tracked = CUSTOMER
    clean, _ = customer_split(stg_customer)
    return scd2_history(clean, key, tracked, on_missing=on_missing, loads=stg_customer)


def dim_account(stg_account: DataFrame) -> DataFrame:
    key, tracked = ACCOUNT
    return scd2_history(account_split(stg_account)[0], key, tracked)


def dim_cards(stg_cards: DataFrame) -> DataFrame:
    key, tracked = CARDS
    return scd2_history(cards_split(stg_cards)[0], key, tracked)


def fact_transactions(stg_transactions: DataFrame) -> DataFrame:
    """The fact after upserting every load in date order: per transaction id,
    the row of its latest load without conflicting rows."""
    key, tracked = FACT
    return latest_per_key(fact_split(stg_transactions)[0], key).select(key, *tracked)


def active(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("fl_active") == 1)


# --------------------------------------------------------------------------- jobs writing targets

def _stg(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def write_dimension(warehouse: Warehouse, name: str, dim: DataFrame, quarantine: DataFrame) -> DataFrame:
    warehouse.overwrite(quarantine, f"{name}_quarantine")
    return warehouse.overwrite(dim, name)


def run_dim_customer_history(spark: SparkSession, base: str) -> DataFrame:
    stg = _stg(spark, base, "stg_customer")
    warehouse = Warehouse(spark, run_folder(spark, "dim_customer"))
    return write_dimension(warehouse, "dim_customer", dim_customer(stg), customer_split(stg)[1])


def run_dim_account_history(spark: SparkSession, base: str) -> DataFrame:
    stg = _stg(spark, base, "stg_account")
    warehouse = Warehouse(spark, run_folder(spark, "dim_account"))
    return write_dimension(warehouse, "dim_account", dim_account(stg), account_split(stg)[1])


def run_dim_cards_history(spark: SparkSession, base: str) -> DataFrame:
    stg = _stg(spark, base, "stg_cards")
    warehouse = Warehouse(spark, run_folder(spark, "dim_cards"))
    return write_dimension(warehouse, "dim_cards", dim_cards(stg), cards_split(stg)[1])


def run_dim_customer_close_missing(spark: SparkSession, base: str) -> DataFrame:
    return dim_customer(_stg(spark, base, "stg_customer"), on_missing="close")


def upsert_fact_loads(warehouse: Warehouse, stg_transactions: DataFrame,
                      table: str = "fact_transactions") -> DataFrame:
    """Apply the staging loads not yet in the fact table as one upsert on ``id_trx``.

    Only those loads are read.  The latest clean row per transaction wins, as if the
    loads were applied one by one; the new version of the fact notes their dates.  A load
    older than the latest applied one is refused, as it would replace newer rows."""
    key, tracked = FACT
    done = set(warehouse.notes(table))
    pending = [d for d in load_dates(stg_transactions) if d.isoformat() not in done]
    if not pending:
        return warehouse.read(table)
    if done and pending[0].isoformat() < max(done):
        raise ValueError(f"load date {pending[0]} is earlier than the latest applied load {max(done)}")
    # Every pending load is newer than all applied ones.
    clean, conflicts = fact_split(stg_transactions.filter(F.col("load_date") >= F.lit(pending[0])))
    quarantine = f"{table}_quarantine"
    if warehouse.exists(quarantine):
        earlier = warehouse.read(quarantine).filter(F.col("load_date") < F.lit(pending[0]))
        conflicts = earlier.unionByName(conflicts)
    warehouse.overwrite(conflicts, quarantine)
    rows = latest_per_key(clean, key).select(key, *tracked)
    if warehouse.exists(table):
        rows = merge_upsert(warehouse.read(table), rows, [key])
    return warehouse.overwrite(rows, table, notes=[day.isoformat() for day in pending])


def run_fact_transactions_load(spark: SparkSession, base: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "fact_transactions"))
    return upsert_fact_loads(warehouse, _stg(spark, base, "stg_transactions"))


def undo_last_load(stg_transactions: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the fact, keeping before-images of the rows the latest load
    touches, then roll that load back."""
    key, tracked = FACT
    clean, _ = fact_split(stg_transactions)
    last = load_dates(stg_transactions)[-1]
    prior = latest_per_key(clean.filter(F.col("load_date") < F.lit(last)), key).select(key, *tracked)
    batch = clean.filter(F.col("load_date") == F.lit(last)).select(key, *tracked)
    before = before_images(prior, batch, [key])
    if warehouse is not None:
        before, after = run_concurrently([
            lambda: warehouse.overwrite(before_images(prior, batch, [key]), "fact_before_images"),
            lambda: warehouse.overwrite(merge_upsert(prior, batch, [key]), "fact_transactions")])
        return warehouse.overwrite(undo_batch(after, before, batch, [key]), "fact_transactions_undone")
    return undo_batch(merge_upsert(prior, batch, [key]), before, batch, [key])


def run_undo_last_fact_load(spark: SparkSession, base: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "undo_fact"))
    return undo_last_load(_stg(spark, base, "stg_transactions"), warehouse)


def restart_same_load(stg_customer: DataFrame) -> DataFrame:
    """Apply every load, then the latest load again as a restarted run would."""
    key, tracked = CUSTOMER
    clean, _ = customer_split(stg_customer)
    dim = scd2_history(clean, key, tracked)
    last = load_dates(stg_customer)[-1]
    snapshot = clean.filter(F.col("load_date") == F.lit(last)).select(key, *tracked)
    return scd2_merge(dim, snapshot, key, tracked, last, applied=last)


def run_star_restart_same_load(spark: SparkSession, base: str) -> DataFrame:
    return restart_same_load(_stg(spark, base, "stg_customer"))


# --------------------------------------------------------------------------- reports

def customer_changes_per_load(dim: DataFrame) -> DataFrame:
    first = F.min("dt_start").over(Window.partitionBy("id_customer"))
    return (dim.withColumn("_first", first).groupBy("dt_start")
            .agg(F.count_if(F.col("dt_start") == F.col("_first")).alias("n_new"),
                 F.count_if(F.col("dt_start") > F.col("_first")).alias("n_changed")))


def run_customer_changes_per_load(spark: SparkSession, base: str) -> DataFrame:
    return customer_changes_per_load(dim_customer(_stg(spark, base, "stg_customer")))


def run_dim_customer_as_of(spark: SparkSession, base: str, on: dt.date = AS_OF_DATE) -> DataFrame:
    dim = dim_customer(_stg(spark, base, "stg_customer"))
    return as_of_view(dim, on).select("id_customer", "te_full_name", "nu_age", "dt_start")


def reversal_rate_by_account(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("id_account")
            .agg(F.count(F.lit(1)).alias("n_trx"), F.count_if(F.col("fl_reversal") == 1).alias("n_reversal"))
            .withColumn("reversal_rate", F.col("n_reversal") / F.col("n_trx")))


def run_reversal_rate_by_account(spark: SparkSession, base: str) -> DataFrame:
    return reversal_rate_by_account(fact_transactions(_stg(spark, base, "stg_transactions")))


def star_spend_by_customer(fact: DataFrame, customers: DataFrame, accounts: DataFrame,
                           cards: DataFrame) -> DataFrame:
    """Transactions, reversals and net amount per customer, masked card and
    enterprise flag, over active dimension versions (inner joins)."""
    partial = (fact.groupBy("id_customer", "id_account", "id_car")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fl_reversal") == 1).alias("r"),
                    F.sum("va_amount").alias("s")))
    cust = active(customers).select("id_customer", "te_full_name")
    acct = active(accounts).select("id_account", "fl_enterprise")
    card = active(cards).select("id_car", "co_car")
    joined = partial.join(cust, "id_customer").join(acct, "id_account").join(card, "id_car")
    # te_full_name depends on id_customer alone (one active version per
    # customer), so grouping on it keeps the groups and a hash aggregate.
    return (joined.groupBy("id_customer", "te_full_name", "co_car", "fl_enterprise")
            .agg(F.sum("n").alias("n_trx"), F.sum("r").alias("n_reversal"),
                 F.sum("s").cast("decimal(25,2)").alias("va_net"))
            .select("id_customer", "te_full_name", "co_car", "fl_enterprise", "n_trx", "n_reversal",
                    "va_net"))


def star_inputs(spark: SparkSession, base: str) -> dict:
    return {
        "fact": fact_transactions(_stg(spark, base, "stg_transactions")),
        "customers": dim_customer(_stg(spark, base, "stg_customer")),
        "accounts": dim_account(_stg(spark, base, "stg_account")),
        "cards": dim_cards(_stg(spark, base, "stg_cards")),
    }


def run_star_spend_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return star_spend_by_customer(**star_inputs(spark, base))


def account_holders(stg_acc_cust: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    last = stg_acc_cust.select(F.max("load_date")).scalar()
    pairs = (stg_acc_cust.filter((F.col("load_date") == last) & F.col("account_id").isNotNull())
             .select(F.col("customer_id").alias("id_customer"), F.col("account_id").alias("id_account"))
             .distinct())
    cust = active(customers).select("id_customer", "te_full_name")
    acct = active(accounts).select("id_account", "co_account", "fl_enterprise")
    return (pairs.join(cust, "id_customer").join(acct, "id_account")
            .select("id_customer", "te_full_name", "id_account", "co_account", "fl_enterprise"))


def run_account_holders(spark: SparkSession, base: str) -> DataFrame:
    return account_holders(_stg(spark, base, "stg_acc_cust"), dim_customer(_stg(spark, base, "stg_customer")),
                           dim_account(_stg(spark, base, "stg_account")))


def star_fact_orphans(fact: DataFrame, customers: DataFrame, accounts: DataFrame,
                      cards: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL reference has no active dimension row.  The
    fact is first reduced to one row per distinct reference triple, which is
    left-joined to each dimension's active keys; one aggregate counts all."""
    refs = fact.groupBy("id_car", "id_account", "id_customer").agg(F.count(F.lit(1)).alias("n"))
    checks = [("fact_card_fk", "id_car", cards), ("fact_account_fk", "id_account", accounts),
              ("fact_customer_fk", "id_customer", customers)]
    joined = refs
    for rule, col, dim in checks:
        keys = active(dim).select(col).distinct().withColumn(f"_hit_{col}", F.lit(True))
        joined = join_present(joined, keys, [col], [col])
    counts = joined.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_count"),
                        *[F.coalesce(F.sum(F.when(F.col(col).isNotNull() & F.col(f"_hit_{col}").isNull(),
                                                  F.col("n")).otherwise(0)), F.lit(0)).alias(rule)
                          for rule, col, _ in checks])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("failed_count"))
                     for rule, _, _ in checks])
    return (counts.select("total_count", F.inline(rows))
            .select("rule", F.when(F.col("failed_count") == 0, "passed").otherwise("failed").alias("status"),
                    "failed_count", F.col("total_count").cast("bigint").alias("total_count")))


def run_star_fact_orphans(spark: SparkSession, base: str) -> DataFrame:
    return star_fact_orphans(**star_inputs(spark, base))


def card_renewals_per_load(cards: DataFrame) -> DataFrame:
    """Per load date: new cards, renewed cards (a version whose expiry differs
    from the card's previous version) and other card changes."""
    w = Window.partitionBy("id_car").orderBy("dt_start")
    prev_exp = F.lag("dt_exp_date").over(w)
    first = F.lag("dt_start").over(w).isNull()
    marked = cards.select("dt_start", first.alias("_first"),
                          (~first & ~F.col("dt_exp_date").eqNullSafe(prev_exp)).alias("_renewed"))
    return (marked.groupBy("dt_start")
            .agg(F.count_if("_first").alias("n_new_cards"), F.count_if("_renewed").alias("n_renewed"),
                 F.count_if(~F.col("_first") & ~F.col("_renewed")).alias("n_other_changes")))


def run_card_renewals_per_load(spark: SparkSession, base: str) -> DataFrame:
    return card_renewals_per_load(dim_cards(_stg(spark, base, "stg_cards")))


def expired_active_cards(cards: DataFrame, stg_cards: DataFrame) -> DataFrame:
    """Per account: active card versions, and those whose expiry date lies
    before the latest load date (cards the issuer should have renewed)."""
    last = stg_cards.select(F.max("load_date")).scalar()
    return (active(cards).groupBy("id_account")
            .agg(F.count(F.lit(1)).alias("n_active_cards"),
                 F.count_if(F.col("dt_exp_date") < last).alias("n_expired")))


def run_expired_active_cards(spark: SparkSession, base: str) -> DataFrame:
    stg = _stg(spark, base, "stg_cards")
    return expired_active_cards(dim_cards(stg), stg)


def load_changes(entity: str, rows: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """How each key of ``rows`` changed from the load before the latest one to the
    latest: new, missing, changed (with the names of the changed columns), unchanged, or
    in conflict if a load holds differing rows for it.  One aggregate, no join."""
    days = [r[0] for r in rows.select("load_date").distinct().orderBy(F.desc("load_date")).limit(2).collect()]
    last, before = (days + [None, None])[:2]
    vals = F.struct(*tracked)
    of = lambda day: F.when(F.col("load_date") == F.lit(day), vals)
    found = (rows.filter(F.col(key).isNotNull() & F.col("load_date").isin([d for d in days])).groupBy(key)
             .agg(F.min(of(last)).alias("new"), F.max(of(last)).alias("new_high"),
                  F.min(of(before)).alias("old"), F.max(of(before)).alias("old_high")))
    conflict = ~F.col("new").eqNullSafe(F.col("new_high")) | ~F.col("old").eqNullSafe(F.col("old_high"))
    change = (F.when(conflict, "conflict").when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing")
              .when(F.col("new").eqNullSafe(F.col("old")), "unchanged").otherwise("changed"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c))
                                        for c in sorted(tracked)]))
    return found.select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("id"), change.alias("change"),
                        F.when(change == "changed", differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def run_load_changes(spark: SparkSession, base: str) -> DataFrame:
    """New, changed, unchanged and missing customers, accounts and cards between the two
    latest loads of each staging table."""
    return (load_changes("customer", customer_rows(_stg(spark, base, "stg_customer")), *CUSTOMER)
            .unionByName(load_changes("account", account_rows(_stg(spark, base, "stg_account")), *ACCOUNT))
            .unionByName(load_changes("card", card_rows(_stg(spark, base, "stg_cards")), *CARDS)))


def transaction_dates(stg_trx_dates: DataFrame) -> DataFrame:
    """One date per transaction: from the latest load that gives it exactly one."""
    day = F.col("transaction_date")
    per_load = (stg_trx_dates.filter(day.isNotNull()).groupBy("transaction_id", "load_date")
                .agg(F.min(day).alias("dt_trx"), F.max(day).alias("high")).filter(F.col("dt_trx") == F.col("high")))
    return per_load.groupBy(F.col("transaction_id").alias("id_trx")).agg(F.max_by("dt_trx", "load_date").alias("dt_trx"))


def fact_spend_by_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Transactions, reversals and exact net amount per month (yyMM) of the fact;
    transactions without a date form one group."""
    month = F.date_format("dt_trx", "yyMM").cast("decimal(4,0)")
    return (fact.join(dates, "id_trx", "left").groupBy(month.alias("id_aamm"))
            .agg(F.count("*").alias("n_trx"), F.count_if(F.col("fl_reversal") == 1).alias("n_reversal"),
                 F.sum("va_amount").cast("decimal(25,2)").alias("va_net")))


def run_fact_spend_by_month(spark: SparkSession, base: str) -> DataFrame:
    return fact_spend_by_month(fact_transactions(_stg(spark, base, "stg_transactions")),
                               transaction_dates(_stg(spark, base, "stg_trx_dates")))


# --------------------------------------------------------------------------- whole load

TARGETS = ["dim_customer", "dim_account", "dim_cards", "fact_transactions"]


def load_star_schema(spark: SparkSession, base: str, warehouse: Warehouse) -> DataFrame:
    """Validate staging (results recorded, not blocking), load the three
    dimensions, then the fact; write targets and quarantines; report sizes.

    Every target is rebuilt from all staging loads, so a rerun after a stop
    writes the same tables."""
    from ledgerloom.plans.staging_checks import validate_staging
    tables = {n: _stg(spark, base, n) for n in
              ("stg_customer", "stg_account", "stg_acc_cust", "stg_cards", "stg_transactions")}
    warehouse.overwrite(validate_staging(**tables), "staging_validation")
    # The three dimensions are independent: submit their jobs together so small
    # stages share the cluster.  The fact starts only once all three are written.
    dims = [
        ("dim_customer", dim_customer(tables["stg_customer"]), customer_split(tables["stg_customer"])[1]),
        ("dim_account", dim_account(tables["stg_account"]), account_split(tables["stg_account"])[1]),
        ("dim_cards", dim_cards(tables["stg_cards"]), cards_split(tables["stg_cards"])[1]),
    ]
    run_concurrently([lambda d=d: write_dimension(warehouse, *d) for d in dims])
    run_concurrently([
        lambda: warehouse.overwrite(fact_split(tables["stg_transactions"])[1], "fact_transactions_quarantine"),
        lambda: warehouse.overwrite(fact_transactions(tables["stg_transactions"]), "fact_transactions"),
    ])
    return target_sizes(warehouse)



def target_sizes(warehouse: Warehouse) -> DataFrame:
    parts = []
    for name in TARGETS:
        df = warehouse.read(name)
        n_active = F.count_if(F.col("fl_active") == 1) if "fl_active" in df.columns else F.count(F.lit(1))
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                            n_active.alias("n_active")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_load_star_schema(spark: SparkSession, base: str) -> DataFrame:
    return load_star_schema(spark, base, Warehouse(spark, run_folder(spark, "star")))


# --------------------------------------------------------------------------- DuckDB cross-checks
# SQL over the staging tables that states what the star queries return.

CUSTOMER_ROWS_SQL = ("SELECT customer_id AS id_customer, concat_ws(' ', name, surname) AS te_full_name, "
                     "age AS nu_age, load_date FROM stg_customer")
ACCOUNT_ROWS_SQL = ("SELECT account_id AS id_account, account_code AS co_account, creation_date AS dt_creation, "
                    "CASE WHEN starts_with(account_code, 'CORP') THEN 1 ELSE 0 END AS fl_enterprise, load_date "
                    "FROM stg_account")
_P = "nullif(trim(pan, ' ' || chr(9)), '')"
CARD_ROWS_SQL = (f"SELECT md5({_P}) AS id_car, substr({_P}, 1, 6) || 'XXXXXX' || substr({_P}, 13, 4) AS co_car, "
                 "account_id AS id_account, customer_id AS id_customer, expiration_date AS dt_exp_date, load_date "
                 f"FROM stg_cards WHERE {_P} IS NOT NULL")
FACT_ROWS_SQL = (f"SELECT transaction_id AS id_trx, md5({_P}) AS id_car, account_id AS id_account, "
                 "customer_id AS id_customer, amount AS va_amount, "
                 "CASE WHEN amount < 0 THEN 1 ELSE 0 END AS fl_reversal, load_date FROM stg_transactions")


def clean_rows_sql(rows_sql: str, key: str) -> str:
    return (f"(SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY {key}, load_date) AS n "
            f"FROM (SELECT DISTINCT * FROM ({rows_sql}))) WHERE n = 1)")


def history_sql(rows_sql: str, key: str, tracked: list[str], close_missing: bool = False) -> str:
    """Type-2 history over all loads as window SQL."""
    w = f"(PARTITION BY {key} ORDER BY load_date)"
    change = " OR ".join(f"lag({c}) OVER {w} IS DISTINCT FROM {c}" for c in tracked)
    cols = ", ".join(tracked)
    clean = clean_rows_sql(rows_sql, key)
    if not close_missing:
        return f"""
WITH c AS {clean},
s AS (SELECT *, (lag(load_date) OVER {w} IS NULL OR {change}) AS is_start FROM c),
v AS (SELECT * FROM s WHERE is_start)
SELECT {key}, {cols}, load_date AS dt_start,
       coalesce(lead(load_date) OVER {w}, DATE '9999-12-31') AS dt_end,
       CASE WHEN lead(load_date) OVER {w} IS NULL THEN 1 ELSE 0 END AS fl_active
FROM v"""
    return f"""
WITH loads AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS idx,
                      lead(load_date) OVER (ORDER BY load_date) AS next_load
               FROM (SELECT DISTINCT load_date FROM ({rows_sql}))),
c AS (SELECT * FROM {clean} JOIN loads USING (load_date)),
s AS (SELECT *, (lag(idx) OVER {w} IS NULL OR idx - lag(idx) OVER {w} > 1 OR {change}) AS is_start FROM c),
e AS (SELECT *, coalesce(lead(is_start) OVER {w}, true) AS is_end FROM s),
b AS (SELECT *, CASE WHEN is_end THEN next_load END AS end_date FROM e WHERE is_start OR is_end),
f AS (SELECT *, CASE WHEN is_end THEN end_date ELSE lead(end_date) OVER {w} END AS vend FROM b)
SELECT {key}, {cols}, load_date AS dt_start, coalesce(vend, DATE '9999-12-31') AS dt_end,
       CASE WHEN vend IS NULL THEN 1 ELSE 0 END AS fl_active
FROM f WHERE is_start"""


DIM_CUSTOMER_HISTORY_SQL = history_sql(CUSTOMER_ROWS_SQL, *CUSTOMER)
DIM_CUSTOMER_CLOSE_MISSING_SQL = history_sql(CUSTOMER_ROWS_SQL, *CUSTOMER, close_missing=True)
DIM_ACCOUNT_HISTORY_SQL = history_sql(ACCOUNT_ROWS_SQL, *ACCOUNT)
DIM_CARDS_HISTORY_SQL = history_sql(CARD_ROWS_SQL, *CARDS)


def fact_sql(before_last_load: bool = False) -> str:
    clean = clean_rows_sql(FACT_ROWS_SQL, "id_trx")
    cut = "WHERE load_date < (SELECT max(load_date) FROM stg_transactions)" if before_last_load else ""
    return f"""
SELECT id_trx, id_car, id_account, id_customer, va_amount, fl_reversal FROM (
  SELECT *, row_number() OVER (PARTITION BY id_trx ORDER BY load_date DESC) AS rn
  FROM (SELECT * FROM {clean} {cut})) WHERE rn = 1"""


FACT_TRANSACTIONS_SQL = fact_sql()
FACT_WITHOUT_LAST_LOAD_SQL = fact_sql(before_last_load=True)

REVERSAL_RATE_BY_ACCOUNT_SQL = f"""
SELECT id_account, count(*) AS n_trx, count(*) FILTER (WHERE fl_reversal = 1) AS n_reversal,
       CAST(count(*) FILTER (WHERE fl_reversal = 1) AS DOUBLE) / count(*) AS reversal_rate
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY id_account"""

STAR_SPEND_BY_CUSTOMER_SQL = f"""
WITH f AS ({FACT_TRANSACTIONS_SQL}),
c AS (SELECT * FROM ({DIM_CUSTOMER_HISTORY_SQL}) WHERE fl_active = 1),
a AS (SELECT * FROM ({DIM_ACCOUNT_HISTORY_SQL}) WHERE fl_active = 1),
k AS (SELECT * FROM ({DIM_CARDS_HISTORY_SQL}) WHERE fl_active = 1)
SELECT f.id_customer, any_value(c.te_full_name) AS te_full_name, k.co_car, a.fl_enterprise,
       count(*) AS n_trx, count(*) FILTER (WHERE f.fl_reversal = 1) AS n_reversal,
       CAST(sum(f.va_amount) AS DECIMAL(25,2)) AS va_net
FROM f JOIN c ON f.id_customer = c.id_customer JOIN a ON f.id_account = a.id_account
       JOIN k ON f.id_car = k.id_car
GROUP BY f.id_customer, k.co_car, a.fl_enterprise"""

ACCOUNT_HOLDERS_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, account_id FROM stg_acc_cust
           WHERE load_date = (SELECT max(load_date) FROM stg_acc_cust) AND account_id IS NOT NULL),
c AS (SELECT * FROM ({DIM_CUSTOMER_HISTORY_SQL}) WHERE fl_active = 1),
a AS (SELECT * FROM ({DIM_ACCOUNT_HISTORY_SQL}) WHERE fl_active = 1)
SELECT c.id_customer, c.te_full_name, a.id_account, a.co_account, a.fl_enterprise
FROM p JOIN c ON p.customer_id = c.id_customer JOIN a ON p.account_id = a.id_account"""

DIM_CUSTOMER_AS_OF_SQL = f"""
SELECT id_customer, te_full_name, nu_age, dt_start FROM ({DIM_CUSTOMER_HISTORY_SQL})
WHERE dt_start <= DATE '2025-03-15' AND DATE '2025-03-15' < dt_end"""

CUSTOMER_CHANGES_PER_LOAD_SQL = f"""
SELECT dt_start, count(*) FILTER (WHERE dt_start = first_start) AS n_new,
       count(*) FILTER (WHERE dt_start > first_start) AS n_changed
FROM (SELECT *, min(dt_start) OVER (PARTITION BY id_customer) AS first_start
      FROM ({DIM_CUSTOMER_HISTORY_SQL})) GROUP BY dt_start"""

STAR_FACT_ORPHANS_SQL = f"""
WITH f AS ({FACT_TRANSACTIONS_SQL}),
c AS (SELECT id_customer FROM ({DIM_CUSTOMER_HISTORY_SQL}) WHERE fl_active = 1),
a AS (SELECT id_account FROM ({DIM_ACCOUNT_HISTORY_SQL}) WHERE fl_active = 1),
k AS (SELECT id_car FROM ({DIM_CARDS_HISTORY_SQL}) WHERE fl_active = 1),
r AS (SELECT 'fact_card_fk' AS rule,
             count(*) FILTER (WHERE id_car IS NOT NULL AND id_car NOT IN (SELECT id_car FROM k)) AS failed_count
      FROM f
      UNION ALL
      SELECT 'fact_account_fk', count(*) FILTER (WHERE id_account IS NOT NULL
                                                 AND id_account NOT IN (SELECT id_account FROM a)) FROM f
      UNION ALL
      SELECT 'fact_customer_fk', count(*) FILTER (WHERE id_customer IS NOT NULL
                                                  AND id_customer NOT IN (SELECT id_customer FROM c)) FROM f)
SELECT rule, CASE WHEN failed_count = 0 THEN 'passed' ELSE 'failed' END AS status, failed_count,
       (SELECT count(*) FROM f) AS total_count
FROM r"""

LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_customer' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE fl_active = 1) AS n_active
FROM ({DIM_CUSTOMER_HISTORY_SQL})
UNION ALL SELECT 'dim_account', count(*), count(*) FILTER (WHERE fl_active = 1) FROM ({DIM_ACCOUNT_HISTORY_SQL})
UNION ALL SELECT 'dim_cards', count(*), count(*) FILTER (WHERE fl_active = 1) FROM ({DIM_CARDS_HISTORY_SQL})
UNION ALL SELECT 'fact_transactions', count(*), count(*) FROM ({FACT_TRANSACTIONS_SQL})"""

CARD_RENEWALS_PER_LOAD_SQL = f"""
WITH v AS (SELECT *, lag(dt_start) OVER w IS NULL AS is_first,
                  lag(dt_start) OVER w IS NOT NULL AND lag(dt_exp_date) OVER w IS DISTINCT FROM dt_exp_date AS renewed
           FROM ({DIM_CARDS_HISTORY_SQL}) WINDOW w AS (PARTITION BY id_car ORDER BY dt_start))
SELECT dt_start, count(*) FILTER (WHERE is_first) AS n_new_cards, count(*) FILTER (WHERE renewed) AS n_renewed,
       count(*) FILTER (WHERE NOT is_first AND NOT renewed) AS n_other_changes
FROM v GROUP BY dt_start"""

EXPIRED_ACTIVE_CARDS_SQL = f"""
SELECT id_account, count(*) AS n_active_cards,
       count(*) FILTER (WHERE dt_exp_date < (SELECT max(load_date) FROM stg_cards)) AS n_expired
FROM ({DIM_CARDS_HISTORY_SQL}) WHERE fl_active = 1 GROUP BY id_account"""
