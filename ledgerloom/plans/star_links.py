"""Links across the star schema: the dimension versions behind each transaction, the
account and holder behind each feed movement, and customers connected by jointly held
accounts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.lookups import salted_lookup
from ledgerloom.plans import feed, star
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table


def fact_dimension_versions(fact: DataFrame, dates: DataFrame, customers: DataFrame, accounts: DataFrame,
                            cards: DataFrame) -> DataFrame:
    """Per fact row its date and the start of the customer, account and card version valid
    on that date; NULL where the date, the reference or such a version is missing.

    Versions are looked up once per distinct combination of references and date.  The
    result joins back on all of them, which spreads a busy card over its dates."""
    references = ["id_customer", "id_account", "id_car", "dt_trx"]
    dated = fact.select("id_trx", "id_customer", "id_account", "id_car").join(dates, "id_trx", "left")
    found = dated.select(*references).filter(F.col("dt_trx").isNotNull()).distinct()
    for key, start, dim in (("id_customer", "dt_customer", customers), ("id_account", "dt_account", accounts),
                            ("id_car", "dt_card", cards)):
        versions = dim.select(F.col(key).alias("_key"), F.col("dt_start").alias(start), F.col("dt_end").alias("_end"))
        valid = (F.col(key) == F.col("_key")) & (F.col(start) <= F.col("dt_trx")) & (F.col("dt_trx") < F.col("_end"))
        found = found.join(versions, valid, "left").drop("_key", "_end")
    found = found.withColumnsRenamed({c: f"_{c}" for c in references})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in references])
    return dated.join(found, same, "left").select("id_trx", "dt_trx", "dt_customer", "dt_account", "dt_card")


def run_fact_dimension_versions(spark: SparkSession, base: str) -> DataFrame:
    dates = star.transaction_dates(read_table(spark, base, "stg_trx_dates"))
    return fact_dimension_versions(dates=dates, **star.star_inputs(spark, base))


#: The same versions as SQL over the staging tables.
FACT_DIMENSION_VERSIONS_SQL = f"""
WITH per_load AS (
    SELECT transaction_id, load_date, min(transaction_date) AS day FROM stg_trx_dates
    WHERE transaction_date IS NOT NULL GROUP BY transaction_id, load_date
    HAVING min(transaction_date) = max(transaction_date)),
dates AS (SELECT transaction_id AS id_trx, arg_max(day, load_date) AS dt_trx FROM per_load GROUP BY transaction_id)
SELECT f.id_trx, d.dt_trx, u.dt_start AS dt_customer, a.dt_start AS dt_account, c.dt_start AS dt_card
FROM ({star.FACT_TRANSACTIONS_SQL}) f
LEFT JOIN dates d ON d.id_trx = f.id_trx
LEFT JOIN ({star.DIM_CUSTOMER_HISTORY_SQL}) u
    ON u.id_customer = f.id_customer AND d.dt_trx >= u.dt_start AND d.dt_trx < u.dt_end
LEFT JOIN ({star.DIM_ACCOUNT_HISTORY_SQL}) a
    ON a.id_account = f.id_account AND d.dt_trx >= a.dt_start AND d.dt_trx < a.dt_end
LEFT JOIN ({star.DIM_CARDS_HISTORY_SQL}) c
    ON c.id_car = f.id_car AND d.dt_trx >= c.dt_start AND d.dt_trx < c.dt_end"""


def movement_holders(staged: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Every staged feed row with the account and holder of its active card.

    Cards are joined to their holders first, so the feed is joined once, on the card.  A
    few cards carry much of the feed; their rows are spread over many tasks."""
    holders = star.active(customers).select("id_customer", "te_full_name")
    owned = star.active(cards).select("id_car", "id_account", "id_customer").join(holders, "id_customer", "left")
    rows = staged.select("id_car", "co_car", "ac_intrl_id", "tr_dt", "jo_pstd_am", "tc_updt_ts", "jo_intrl_seq_nr")
    return (salted_lookup(rows, owned, ["id_car"])
            .select("id_car", "co_car", "ac_intrl_id", "tr_dt", "jo_pstd_am", "id_account", "id_customer", "te_full_name"))


def run_skewed_lookup(spark: SparkSession, base: str) -> DataFrame:
    return movement_holders(feed.stage_card_feed(feed.read_raw_feed(spark, base)), star.dim_cards(read_table(spark, base, "stg_cards")),
                            star.dim_customer(read_table(spark, base, "stg_customer")))


MOVEMENT_HOLDERS_SQL = f"""
SELECT f.id_car, f.co_car, f.ac_intrl_id, f.tr_dt, f.jo_pstd_am, k.id_account, k.id_customer, c.te_full_name
FROM ({feed.STAGED_FEED_SQL}) f
LEFT JOIN ({star.DIM_CARDS_HISTORY_SQL}) k ON k.fl_active = 1 AND k.id_car = f.id_car
LEFT JOIN ({star.DIM_CUSTOMER_HISTORY_SQL}) c ON c.fl_active = 1 AND c.id_customer = k.id_customer"""


def linked_customers(stg_acc_cust: DataFrame, folder: str) -> DataFrame:
    """Groups of customers connected, directly or through others, by accounts they hold
    together in the latest load.  A group is named by its smallest customer id; a customer
    without links is a group of one, and rows without a customer are left out.

    Each holder is linked to the account's first holder only, never to all others."""
    last = stg_acc_cust.select(F.max("load_date")).scalar()
    held = (stg_acc_cust.filter((F.col("load_date") == last) & F.col("customer_id").isNotNull())
            .select("customer_id", "account_id").distinct())
    first = held.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("customer_id").alias("b"))
    groups = connected_components(held.join(first, "account_id").select(F.col("customer_id").alias("a"), "b"), folder)
    members = (held.select(F.col("customer_id").alias("id_customer")).distinct()
               .join(groups.withColumnRenamed("node", "id_customer"), "id_customer", "left")
               .select("id_customer", F.coalesce("component", "id_customer").alias("id_group")))
    sizes = members.groupBy("id_group").agg(F.count("*").alias("n_customers"))
    return members.join(sizes, "id_group").select("id_customer", "id_group", "n_customers")


def run_linked_customers(spark: SparkSession, base: str) -> DataFrame:
    return linked_customers(read_table(spark, base, "stg_acc_cust"), run_folder(spark, "linked-customers"))
