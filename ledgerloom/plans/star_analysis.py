"""Analyses of the transaction fact: spend at every level of customer, account and card,
account totals split among holders, and reversals matched to the charges they take back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans import star
from ledgerloom.sources.tables import read_table

LEVELS = {"customer": ("id_customer", "te_full_name"), "account": ("id_account", "co_account"),
          "card": ("id_car", "co_car")}


def star_spend_rollup(fact: DataFrame, customers: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions, reversals and net amount by customer, account and card, by every
    combination of these, and over all.  An id is NULL where the row sums over it.

    Only fact rows with an active customer, account and card count, so each level adds up
    to the row over all.  The fact is summed per combination of ids before the joins; one
    grouping then gives all eight levels.  An id and its name are grouped as one value, so
    equal names of different ids stay apart."""
    rows = (fact.groupBy("id_customer", "id_account", "id_car")
            .agg(F.count("*").alias("n"), F.count_if(F.col("fl_reversal") == 1).alias("r"), F.sum("va_amount").alias("s")))
    for dim, (level, (key, name)) in zip((customers, accounts, cards), LEVELS.items()):
        rows = rows.join(star.active(dim).select(key, F.struct(key, name).alias(level)), key)
    sums = rows.cube(*LEVELS).agg(F.sum("n").alias("n_trx"), F.sum("r").alias("n_reversal"),
                                  F.sum("s").cast("decimal(25,2)").alias("va_net"))
    ids, names = zip(*[(f"{level}.{key}", f"{level}.{name}") for level, (key, name) in LEVELS.items()])
    return sums.select(*ids, *names, "n_trx", "n_reversal", "va_net")


def run_star_spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    return star_spend_rollup(**star.star_inputs(spark, base))


def joint_account_shares(fact: DataFrame, stg_acc_cust: DataFrame) -> DataFrame:
    """The net amount of every account of the fact, split among the account's holders in
    the latest load.

    Holders get equal shares in whole cents; the cents left over go one each to the
    holders with the smallest ids, so the shares add up to the amount exactly.  An account
    without holders, and the fact rows without an account, give one row with no customer."""
    last = stg_acc_cust.select(F.max("load_date")).scalar()
    by_id, account = Window.partitionBy("id_account").orderBy("id_customer"), Window.partitionBy("id_account")
    holders = (stg_acc_cust.filter((F.col("load_date") == last) & F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
               .select(F.col("account_id").alias("id_account"), F.col("customer_id").alias("id_customer")).distinct()
               .withColumns({"number": F.row_number().over(by_id), "holders": F.count("*").over(account)}))
    totals = fact.groupBy("id_account").agg(F.sum(F.coalesce("va_amount", F.lit(0))).cast("decimal(25,2)").alias("total"))
    n = F.coalesce("holders", F.lit(0))
    cents = (F.abs("total") * 100).cast("decimal(27,0)")
    parts = F.greatest(n, F.lit(1)).cast("decimal(10,0)")
    left_over = cents % parts
    share = ((cents - left_over) / parts).cast("decimal(27,0)") + F.when(F.col("number") <= left_over, 1).otherwise(0)
    signed = share * F.when(F.col("total") < 0, -1).otherwise(1)
    return (totals.join(holders, "id_account", "left")
            .select("id_account", "id_customer", n.cast("bigint").alias("n_holders"),
                    (signed.cast("decimal(27,0)") / 100).cast("decimal(25,2)").alias("va_share")))


def run_joint_account_shares(spark: SparkSession, base: str) -> DataFrame:
    return joint_account_shares(star.fact_transactions(read_table(spark, base, "stg_transactions")),
                                read_table(spark, base, "stg_acc_cust"))


def reversal_matches(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each reversal (negative amount) with the charge it takes back: the earliest charge
    of the same card and amount before it that no other reversal has taken, if any.
    Within a day charges come before reversals, then smaller ids first.

    As the first charge in is the first one taken, only counts are needed to pair rows: a
    day's reversals first find the charges left from earlier days.  The running counts are
    taken over one row per card, amount and day, so a busy card is spread over its days."""
    group = ["id_car", "size"]
    rows = (fact.join(dates, "id_trx", "left")
            .select("id_trx", "id_car", "va_amount", "dt_trx", F.abs("va_amount").alias("size"),
                    (F.col("va_amount") < 0).alias("back")).filter(F.col("va_amount") != 0))
    usable = F.col("id_car").isNotNull() & F.col("dt_trx").isNotNull()
    daily = (rows.filter(usable).groupBy(*group, "dt_trx")
             .agg(F.count_if(~F.col("back")).alias("charges"), F.count_if("back").alias("reversals")))
    days = Window.partitionBy(*group).orderBy("dt_trx")
    daily = daily.withColumns({"c": F.sum("charges").over(days), "r": F.sum("reversals").over(days)})
    # Reversals that found no charge so far: the largest surplus there ever was.
    daily = daily.withColumn("unmatched", F.greatest(F.max(F.col("r") - F.col("c")).over(days), F.lit(0)))
    before = F.coalesce(F.lag("unmatched").over(days), F.lit(0))
    daily = daily.select(*group, "dt_trx", (F.col("c") - F.col("charges")).alias("charges_before"),
                         (F.col("r") - F.col("reversals") - before).alias("taken_before"),
                         (F.col("reversals") - F.col("unmatched") + before).alias("matched"))
    in_day = F.row_number().over(Window.partitionBy(*group, "dt_trx", "back").orderBy("id_trx"))
    numbered = rows.filter(usable).withColumn("number", in_day).join(daily, [*group, "dt_trx"])
    charges = numbered.filter(~F.col("back")).select(
        *group, (F.col("charges_before") + F.col("number")).alias("turn"), F.col("id_trx").alias("id_charge"),
        F.col("dt_trx").alias("dt_charge"))
    turn = F.when(F.col("number") <= F.col("matched"), F.col("taken_before") + F.col("number"))
    reversals = numbered.filter("back").withColumn("turn", turn)
    paired = reversals.filter(F.col("turn").isNotNull()).join(charges, [*group, "turn"])
    alone = reversals.filter(F.col("turn").isNull()).unionByName(rows.filter(F.col("back") & ~usable), allowMissingColumns=True)
    return (paired.unionByName(alone, allowMissingColumns=True)
            .select("id_trx", "id_car", "va_amount", "dt_trx", "id_charge", "dt_charge"))


def with_reversal_load(stg_transactions: DataFrame, stg_trx_dates: DataFrame,
                       stg_reversals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The transactions and their dates with the separately delivered reversals added."""
    return (stg_transactions.unionByName(stg_reversals.select(*stg_transactions.columns)),
            stg_trx_dates.unionByName(stg_reversals.select(*stg_trx_dates.columns)))


def run_reversal_matches(spark: SparkSession, base: str) -> DataFrame:
    transactions, dates = with_reversal_load(*[read_table(spark, base, n) for n in
                                               ("stg_transactions", "stg_trx_dates", "stg_reversals")])
    return reversal_matches(star.fact_transactions(transactions), star.transaction_dates(dates))


# --------------------------------------------------------------------------- DuckDB cross-checks

STAR_SPEND_ROLLUP_SQL = f"""
WITH j AS (
  SELECT f.id_customer, f.id_account, f.id_car, c.te_full_name, a.co_account, k.co_car, f.fl_reversal, f.va_amount
  FROM ({star.FACT_TRANSACTIONS_SQL}) f
  JOIN ({star.DIM_CUSTOMER_HISTORY_SQL}) c ON c.fl_active = 1 AND c.id_customer = f.id_customer
  JOIN ({star.DIM_ACCOUNT_HISTORY_SQL}) a ON a.fl_active = 1 AND a.id_account = f.id_account
  JOIN ({star.DIM_CARDS_HISTORY_SQL}) k ON k.fl_active = 1 AND k.id_car = f.id_car)
SELECT id_customer, id_account, id_car,
       CASE WHEN id_customer IS NOT NULL THEN any_value(te_full_name) END AS te_full_name,
       CASE WHEN id_account IS NOT NULL THEN min(co_account) END AS co_account,
       CASE WHEN id_car IS NOT NULL THEN any_value(co_car) END AS co_car,
       count(*) AS n_trx, count(*) FILTER (WHERE fl_reversal = 1) AS n_reversal,
       CAST(sum(va_amount) AS DECIMAL(25,2)) AS va_net
FROM j GROUP BY CUBE (id_customer, id_account, id_car)"""

JOINT_ACCOUNT_SHARES_SQL = f"""
WITH h AS (SELECT DISTINCT account_id, customer_id FROM stg_acc_cust
           WHERE load_date = (SELECT max(load_date) FROM stg_acc_cust) AND account_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY customer_id) AS number,
             count(*) OVER (PARTITION BY account_id) AS holders FROM h),
t AS (SELECT id_account, CAST(100 * sum(coalesce(va_amount, 0)) AS HUGEINT) AS cents
      FROM ({star.FACT_TRANSACTIONS_SQL}) GROUP BY id_account)
SELECT id_account, customer_id AS id_customer, coalesce(holders, 0) AS n_holders,
       CAST(sign(cents) * (abs(cents) // coalesce(holders, 1)
            + CASE WHEN number <= abs(cents) % coalesce(holders, 1) THEN 1 ELSE 0 END) AS DECIMAL(25,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS va_share
FROM t LEFT JOIN n ON n.account_id = t.id_account"""
