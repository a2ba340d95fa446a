"""Comparisons of staging loads from small stored summaries.

Each load is summarised once, when it is new.  Comparing any two loads afterwards reads
only the summaries, however large the loads were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.cards import card_token
from ledgerloom.session import run_concurrently, run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Base-2 logarithm of the keys a sketch samples: 16,384 keys give a standard error of 0.8%
# of the keys in both loads; sets with fewer keys are counted exactly.
SKETCH_SIZE = 14
# Points a load's distribution is stored at, and the accuracy they are computed with.  Each
# share is then off by at most 0.0006, and the gap between two loads by 0.0012.
POINTS, ACCURACY = 1000, 20_000


def summarise_new_loads(rows: DataFrame, summary: list[Column], warehouse: Warehouse, table: str) -> DataFrame:
    """Add one summary row for every load of ``rows`` that ``table`` does not have yet.

    Only those loads are read.  All summaries merge before the shuffle, so a load costs one
    small row per task."""
    if warehouse.exists(table):
        # One date per load.
        done = [r[0] for r in warehouse.read(table).select("load_date").collect()]
        rows = rows.filter(~F.col("load_date").isin(done))
    new = rows.filter(F.col("load_date").isNotNull()).groupBy("load_date").agg(*summary)
    return warehouse.append(new.coalesce(1), table)


def entity_keys(stg_customer: DataFrame, stg_account: DataFrame, stg_cards: DataFrame,
                stg_transactions: DataFrame) -> dict[str, DataFrame]:
    """Load date and key of every entity; cards are known by their token."""
    return {"customer": stg_customer.select("load_date", F.col("customer_id").alias("key")),
            "account": stg_account.select("load_date", F.col("account_id").alias("key")),
            "card": stg_cards.select("load_date", card_token("pan").alias("key")),
            "transaction": stg_transactions.select("load_date", F.col("transaction_id").alias("key"))}


def load_overlap(keys: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Estimated number of distinct keys that two loads of an entity have in common, for
    every pair of loads and each load with itself."""
    def summarise(entity: str) -> DataFrame:
        return summarise_new_loads(keys[entity], [F.theta_sketch_agg("key", F.lit(SKETCH_SIZE)).alias("keys")],
                                   warehouse, f"{entity}_keys")

    stored = run_concurrently([lambda e=e: summarise(e).withColumn("entity", F.lit(e)) for e in keys])
    loads = reduce(DataFrame.unionByName, stored)
    others = loads.select("entity", F.col("load_date").alias("other_date"), F.col("keys").alias("other_keys"))
    common = F.theta_sketch_estimate(F.theta_intersection("keys", "other_keys"))
    return (loads.join(others, "entity").filter(F.col("load_date") <= F.col("other_date"))
            .select("entity", "load_date", "other_date", common.alias("n_common")))


def run_load_overlap(spark: SparkSession, base: str) -> DataFrame:
    tables = [read_table(spark, base, n) for n in ("stg_customer", "stg_account", "stg_cards", "stg_transactions")]
    return load_overlap(entity_keys(*tables), Warehouse(spark, run_folder(spark, "load-keys")))


def amount_drift_per_load(stg_transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The largest difference between the shares of amounts up to any value in a load and
    in the load before it (0: equal distributions, 1: no amounts in common)."""
    shares = [(i - 0.5) / POINTS for i in range(1, POINTS + 1)]
    loads = summarise_new_loads(
        stg_transactions.filter(F.col("amount").isNotNull()),
        [F.count("*").alias("n_rows"), F.percentile_approx("amount", shares, ACCURACY).alias("points")],
        warehouse, "amount_points")
    by_date = Window.orderBy("load_date")  # one row per load
    before = lambda c: F.lag(c).over(by_date)
    pairs = (loads.select("load_date", "n_rows", "points", before("load_date").alias("prev_date"),
                          before("n_rows").alias("n_prev"), before("points").alias("prev_points"))
             .filter(F.col("prev_date").isNotNull()))
    # Each point is a step of 1/POINTS: up for this load, down for the one before.
    steps = lambda points, step: F.transform(points, lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))
    head = ["load_date", "prev_date", "n_rows", "n_prev"]
    walked = (pairs.select(*head, F.explode(F.concat(steps("points", 1), steps("prev_points", -1))).alias("s"))
              .groupBy(*head, "s.x").agg(F.sum("s.step").alias("step"))
              .withColumn("height", F.sum("step").over(Window.partitionBy("load_date").orderBy("x"))))
    return walked.groupBy(*head).agg((F.max(F.abs("height")) / POINTS).alias("gap"))


def run_amount_drift_per_load(spark: SparkSession, base: str) -> DataFrame:
    return amount_drift_per_load(read_table(spark, base, "stg_transactions"),
                                 Warehouse(spark, run_folder(spark, "amount-points")))


# --------------------------------------------------------------------------- DuckDB cross-checks
# Exact values; the estimates must lie within their stated errors.

EXACT_OVERLAP_SQL = """
WITH k AS (
  SELECT DISTINCT 'customer' AS entity, load_date, CAST(customer_id AS VARCHAR) AS key FROM stg_customer
  UNION SELECT 'account', load_date, CAST(account_id AS VARCHAR) FROM stg_account
  UNION SELECT 'card', load_date, nullif(trim(pan, ' ' || chr(9)), '') FROM stg_cards
  UNION SELECT 'transaction', load_date, CAST(transaction_id AS VARCHAR) FROM stg_transactions),
d AS (SELECT DISTINCT entity, load_date FROM k)
SELECT entity, a.load_date, b.load_date AS other_date,
       (SELECT count(*) FROM k x JOIN k y USING (entity, key)
        WHERE x.entity = a.entity AND x.load_date = a.load_date AND y.load_date = b.load_date) AS n_common
FROM d a JOIN d b USING (entity) WHERE a.load_date <= b.load_date"""

EXACT_DRIFT_SQL = """
WITH t AS (SELECT load_date, amount, count(*) AS n FROM stg_transactions WHERE amount IS NOT NULL GROUP BY ALL),
d AS (SELECT load_date, sum(n) AS n_rows, lag(load_date) OVER (ORDER BY load_date) AS prev_date,
             lag(sum(n)) OVER (ORDER BY load_date) AS n_prev FROM t GROUP BY load_date),
x AS (SELECT d.*, amount, n / n_rows AS step FROM d JOIN t USING (load_date)
      UNION ALL SELECT d.*, amount, -n / n_prev FROM d JOIN t ON t.load_date = d.prev_date),
s AS (SELECT load_date, prev_date, n_rows, n_prev, amount, sum(step) AS step FROM x WHERE prev_date IS NOT NULL GROUP BY ALL),
h AS (SELECT *, sum(step) OVER (PARTITION BY load_date ORDER BY amount) AS height FROM s)
SELECT load_date, prev_date, n_rows, n_prev, max(abs(height)) AS gap FROM h GROUP BY ALL"""
