"""Data-quality checks over the staging tables, the customer rule suite, its
control table, summary, gate, rule catalog and learned ordering.

Each check job reads only the columns its rules name; all row-level rules on a
table share one aggregate, and foreign keys use pre-aggregated anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.cards import card_token, mask_pan_fixed
from ledgerloom.functions.text import strip_ws
from ledgerloom.operators import quality as q
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Valid ages, inclusive.
AGE_MIN, AGE_MAX = 1, 119
# Valid surname lengths in characters, inclusive.
SURNAME_MIN, SURNAME_MAX = 2, 40
# Account codes: CORP or ACCT and nine ASCII digits, nothing else (\z: no final newline).
ACCOUNT_CODE_PATTERN = r"^(CORP|ACCT)[0-9]{9}\z"
# Failure-rate threshold above which a summary blocks execution.
BLOCK_THRESHOLD = 0.1


def _stg(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def latest_load(df: DataFrame) -> DataFrame:
    """Rows of the table's latest load date.  The date is a scalar subquery,
    evaluated once; on a table partitioned by load date the filter prunes
    every other partition."""
    return df.filter(F.col("load_date") == df.select(F.max("load_date")).scalar())


# --------------------------------------------------------------------------- single checks

def dq_completeness(stg_customer: DataFrame) -> DataFrame:
    cols = ["customer_id", "name", "surname", "age"]
    return q.run_suite(stg_customer, [q.complete(f"{c}_complete", c) for c in cols])


def dq_uniqueness(stg_account: DataFrame) -> DataFrame:
    return q.run_suite(latest_load(stg_account), [q.unique("account_id_unique", "account_id"),
                                                  q.unique("account_code_unique", "account_code")])


def age_range_rule() -> q.Rule:
    return q.in_range("customer_age_range", "age", AGE_MIN, AGE_MAX)


def dq_range(stg_customer: DataFrame) -> DataFrame:
    return q.run_suite(stg_customer, [age_range_rule()])


def dq_length(stg_customer: DataFrame) -> DataFrame:
    return q.run_suite(stg_customer, [q.length_between("surname_length", "surname", SURNAME_MIN, SURNAME_MAX)])


def dq_pattern(stg_account: DataFrame) -> DataFrame:
    return q.run_suite(stg_account, [q.matches("account_code_pattern", "account_code", ACCOUNT_CODE_PATTERN)])


def created_rule() -> q.Rule:
    return q.holds("account_created_before_load", "creation_date", F.col("creation_date") <= F.col("load_date"))


def expiry_rule() -> q.Rule:
    return q.holds("card_expiry_after_load", "expiration_date", F.col("expiration_date") > F.col("load_date"))


def dq_dates(stg_account: DataFrame, stg_cards: DataFrame) -> DataFrame:
    return q.run_suite(stg_account, [created_rule()]).unionByName(q.run_suite(stg_cards, [expiry_rule()]))


def dq_primary_key(stg_customer: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    return (q.run_suite(stg_customer, [q.primary_key("customer_pk", "customer_id", "load_date")])
            .unionByName(q.run_suite(stg_transactions,
                                     [q.primary_key("transaction_pk", "transaction_id", "load_date")])))


def dq_foreign_key(stg_cards: DataFrame, stg_account: DataFrame, stg_acc_cust: DataFrame,
                   stg_customer: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    same_load = (F.col("load_date"), F.col("load_date"))
    card_account = q.orphan_counts(stg_cards, stg_account, [(F.col("account_id"), F.col("account_id")), same_load])
    holder = q.orphan_counts(stg_acc_cust, stg_customer, [(F.col("customer_id"), F.col("customer_id")), same_load])
    trx_card = q.orphan_counts(stg_transactions, stg_cards, [(strip_ws("pan"), strip_ws("pan"))])
    return (q.foreign_key_result("card_account_fk", "account_id", card_account)
            .unionByName(q.foreign_key_result("acc_cust_customer_fk", "customer_id", holder))
            .unionByName(q.foreign_key_result("transaction_card_fk", "pan", trx_card)))


def run_dq_completeness(spark, base):
    return dq_completeness(_stg(spark, base, "stg_customer"))


def run_dq_uniqueness(spark, base):
    return dq_uniqueness(_stg(spark, base, "stg_account"))


def run_dq_range(spark, base):
    return dq_range(_stg(spark, base, "stg_customer"))


def run_dq_length(spark, base):
    return dq_length(_stg(spark, base, "stg_customer"))


def run_dq_pattern(spark, base):
    return dq_pattern(_stg(spark, base, "stg_account"))


def run_dq_dates(spark, base):
    return dq_dates(_stg(spark, base, "stg_account"), _stg(spark, base, "stg_cards"))


def run_dq_primary_key(spark, base):
    return dq_primary_key(_stg(spark, base, "stg_customer"), _stg(spark, base, "stg_transactions"))


def run_dq_foreign_key(spark, base):
    return dq_foreign_key(*[_stg(spark, base, n) for n in
                            ("stg_cards", "stg_account", "stg_acc_cust", "stg_customer", "stg_transactions")])


# --------------------------------------------------------------------------- customer suite

def customer_rules() -> list[q.Rule]:
    return [q.complete("customer_id_complete", "customer_id"),
            q.unique("customer_id_unique", "customer_id"),
            q.complete("customer_name_complete", "name"),
            age_range_rule()]


def dq_suite(stg_customer: DataFrame) -> DataFrame:
    return q.run_suite(latest_load(stg_customer), customer_rules())


def dq_suite_controls(stg_customer: DataFrame, controls: DataFrame) -> DataFrame:
    return q.run_controlled_suite(latest_load(stg_customer), customer_rules(), controls)


def run_dq_suite(spark, base):
    return dq_suite(_stg(spark, base, "stg_customer"))


def run_dq_suite_controls(spark, base):
    return dq_suite_controls(_stg(spark, base, "stg_customer"), _stg(spark, base, "dq_controls"))


def run_dq_summary(spark, base):
    return q.summarize_results(run_dq_suite_controls(spark, base), BLOCK_THRESHOLD)


def dq_gate(stg_customer: DataFrame, controls: DataFrame, warehouse: Warehouse,
            policy: q.Policy | None = None) -> DataFrame:
    """Gate the latest customer load; publish it to ``stg_customer_published``
    only when no blocking rule fails."""
    rules = q.apply_controls(customer_rules(), controls)
    return q.quality_gate(latest_load(stg_customer), rules, policy or q.Policy(),
                          lambda df: warehouse.overwrite(df, "stg_customer_published"))


def run_dq_gate(spark, base):
    warehouse = Warehouse(spark, run_folder(spark, "dq_gate"))
    return dq_gate(_stg(spark, base, "stg_customer"), _stg(spark, base, "dq_controls"), warehouse)


# Rule catalog: shared definitions that rules inherit by name.
RULE_CATALOG = {
    "not_null": {"check": "complete", "dimension": "completeness"},
    "distinct_values": {"check": "unique", "dimension": "uniqueness"},
    "plausible_age": {"check": "range", "dimension": "validity", "min_value": AGE_MIN, "max_value": AGE_MAX},
    "name_length": {"check": "length", "dimension": "validity", "min_length": SURNAME_MIN,
                    "max_length": SURNAME_MAX},
}
# Customer rules that inherit from the catalog; a rule's own fields win.
CATALOG_RULES = [
    {"name": "customer_id_complete", "reference": "not_null", "column": "customer_id"},
    {"name": "customer_id_unique", "reference": "distinct_values", "columns": ["customer_id"]},
    {"name": "customer_name_complete", "reference": "not_null", "column": "name"},
    {"name": "customer_age_range", "reference": "plausible_age", "column": "age"},
    {"name": "customer_adult_age", "reference": "plausible_age", "column": "age", "min_value": 18},
    {"name": "surname_length", "reference": "name_length", "column": "surname"},
]


def dq_suite_catalog(stg_customer: DataFrame, specs: list[dict] | None = None,
                     catalog: dict | None = None) -> DataFrame:
    rules = q.rules_from_catalog(specs or CATALOG_RULES, catalog or RULE_CATALOG)
    return q.run_suite(latest_load(stg_customer), rules)


def run_dq_suite_catalog(spark, base):
    return dq_suite_catalog(_stg(spark, base, "stg_customer"))


def dq_learned_strategy(stg_customer: DataFrame, controls: DataFrame) -> DataFrame:
    """Run the customer suite on the latest load, ordering rules by how often
    they failed on the earlier loads (computed here, per load, in one
    grouped aggregate)."""
    rules = q.apply_controls(customer_rules(), controls)
    last = stg_customer.agg(F.max("load_date")).first()[0]
    earlier = stg_customer.filter(F.col("load_date") < F.lit(last))
    history = q.run_suite(earlier, rules, by=["load_date"])
    return q.run_learned(stg_customer.filter(F.col("load_date") == F.lit(last)), history, rules)


def run_dq_learned_strategy(spark, base):
    return dq_learned_strategy(_stg(spark, base, "stg_customer"), _stg(spark, base, "dq_controls"))


# --------------------------------------------------------------------------- staging validation

def validate_staging(stg_customer: DataFrame, stg_account: DataFrame, stg_acc_cust: DataFrame,
                     stg_cards: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """The catalog's business rules over all five staging tables, each load
    date checked alone; references match parents of the same load date."""
    by = ["load_date"]
    suites = [
        q.run_suite(stg_customer, [q.primary_key("customer_pk", "customer_id"),
                                   q.complete("customer_name_complete", "name"),
                                   q.complete("customer_surname_complete", "surname"),
                                   age_range_rule()], by),
        q.run_suite(stg_account, [q.primary_key("account_pk", "account_id"),
                                  q.complete("account_code_complete", "account_code"),
                                  q.complete("account_created_complete", "creation_date"),
                                  q.unique("account_code_unique", "account_code"),
                                  created_rule()], by),
        q.run_suite(stg_cards.withColumn("pan", strip_ws("pan")), [q.complete("card_pan_complete", "pan"), q.unique("card_pan_unique", "pan"),
                                expiry_rule()], by),
        q.run_suite(stg_transactions, [q.primary_key("transaction_pk", "transaction_id"),
                                       q.complete("transaction_amount_complete", "amount")], by),
    ]
    col = F.col
    # Foreign keys grouped by child table: each child is scanned once.
    fks = {
        "acc_cust": (stg_acc_cust, [("acc_cust_customer_fk", stg_customer, col("customer_id"), col("customer_id")),
                                    ("acc_cust_account_fk", stg_account, col("account_id"), col("account_id"))]),
        "cards": (stg_cards, [("card_account_fk", stg_account, col("account_id"), col("account_id")),
                              ("card_customer_fk", stg_customer, col("customer_id"), col("customer_id"))]),
        "transactions": (stg_transactions, [
            ("transaction_card_fk", stg_cards, strip_ws("pan"), strip_ws("pan")),
            ("transaction_account_fk", stg_account, col("account_id"), col("account_id")),
            ("transaction_customer_fk", stg_customer, col("customer_id"), col("customer_id"))]),
    }
    parts = [s.select("rule", "load_date", "status", "failed_count", "total_count") for s in suites]
    for child, checks in fks.values():
        counts = q.orphan_counts_many(child, checks, by)
        parts.append(counts.select("rule", "load_date", q.status_of(F.col("failed_count")).alias("status"),
                                   "failed_count", "total_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


STAGING_TABLES = ("stg_customer", "stg_account", "stg_acc_cust", "stg_cards", "stg_transactions")


def run_validate_staging(spark, base):
    """Validate staging and write the results table; return it read back."""
    results = validate_staging(*[_stg(spark, base, n) for n in STAGING_TABLES])
    return Warehouse(spark, run_folder(spark, "staging_validation")).overwrite(results, "staging_validation")


POLICIES = [
    q.Policy("cards", rules=("card_pan_complete", "card_account_fk", "card_expiry_after_load")),
    q.Policy("accounts", rules=("account_created_complete", "account_created_before_load", "account_pk")),
    q.Policy("customers", stop_on_first_failure=False, execute_all_then_halt=True,
             rules=("customer_age_range", "customer_name_complete", "customer_pk")),
]


def dq_named_policies(tables: dict[str, DataFrame], warehouse: Warehouse,
                      policies: list[q.Policy] | None = None) -> DataFrame:
    """Judge the newest load of the staging tables by several policies and publish it, as
    ``<table>_published``, only if none of them halts.

    The rules share one aggregate per table, which costs less than running them one by
    one.  Published tables carry card tokens and masks instead of card numbers."""
    spark = warehouse.spark
    newest = max((day for t in tables.values() if (day := t.agg(F.max("load_date")).first()[0])), default=None)
    load = {name: t.filter(F.col("load_date") == F.lit(newest)) for name, t in tables.items()}
    accounts, cards = load["stg_account"], load["stg_cards"].withColumn("pan", strip_ws("pan"))
    orphans = q.orphan_counts(cards, accounts, [(F.col("account_id"), F.col("account_id"))])
    results = [
        q.run_suite(cards, [q.complete("card_pan_complete", "pan"), expiry_rule()]),
        q.foreign_key_result("card_account_fk", "account_id", orphans),
        q.run_suite(accounts, [q.complete("account_created_complete", "creation_date"), created_rule(),
                               q.primary_key("account_pk", "account_id")]),
        q.run_suite(load["stg_customer"], [age_range_rule(), q.complete("customer_name_complete", "name"),
                                           q.primary_key("customer_pk", "customer_id")]),
    ]
    failures = {r["rule"]: r["failed_count"] for r in reduce(DataFrame.unionByName, results).collect()}
    rows = q.judge_policies(failures, policies or POLICIES)
    if not any(halted for *_, halted in rows):
        for name, table in load.items():
            if "pan" in table.columns:
                table = table.withColumns({"id_car": card_token("pan"), "co_car": mask_pan_fixed("pan")}).drop("pan")
            warehouse.overwrite(table, f"{name}_published")
    return spark.createDataFrame(rows, q.POLICY_SCHEMA)


def run_dq_named_policies(spark, base):
    return dq_named_policies({n: _stg(spark, base, n) for n in STAGING_TABLES},
                             Warehouse(spark, run_folder(spark, "dq_policies")))


# --------------------------------------------------------------------------- DuckDB cross-checks

def _result_sql(rule: str, dimension: str, column: str, failed: str, source: str) -> str:
    return (f"SELECT '{rule}' AS rule, '{dimension}' AS dimension, '{column}' AS column_name, "
            f"CASE WHEN ({failed}) = 0 THEN 'passed' ELSE 'failed' END AS status, "
            f"CAST({failed} AS BIGINT) AS failed_count, count(*) AS total_count FROM {source}")


_LATEST = "(SELECT * FROM {t} WHERE load_date = (SELECT max(load_date) FROM {t}))"

DQ_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    _result_sql(f"{c}_complete", "completeness", c, f"count(*) FILTER (WHERE {c} IS NULL)", "stg_customer")
    for c in ("customer_id", "name", "surname", "age"))

DQ_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    _result_sql(f"{c}_unique", "uniqueness", c, f"count(*) - count(DISTINCT ROW({c}))",
                _LATEST.format(t="stg_account"))
    for c in ("account_id", "account_code"))

DQ_RANGE_SQL = _result_sql("customer_age_range", "validity", "age",
                           "count(*) FILTER (WHERE age < 1 OR age > 119)", "stg_customer")

DQ_LENGTH_SQL = _result_sql("surname_length", "validity", "surname",
                            "count(*) FILTER (WHERE length(surname) < 2 OR length(surname) > 40)", "stg_customer")

DQ_PATTERN_SQL = _result_sql("account_code_pattern", "validity", "account_code",
                             "count(*) FILTER (WHERE NOT regexp_full_match(account_code, '(CORP|ACCT)[0-9]{9}'))",
                             "stg_account")

DQ_DATES_SQL = (_result_sql("account_created_before_load", "validity", "creation_date",
                            "count(*) FILTER (WHERE creation_date > load_date)", "stg_account")
                + "\nUNION ALL\n"
                + _result_sql("card_expiry_after_load", "validity", "expiration_date",
                              "count(*) FILTER (WHERE expiration_date <= load_date)", "stg_cards"))

DQ_PRIMARY_KEY_SQL = (
    _result_sql("customer_pk", "uniqueness", "customer_id,load_date",
                "count(*) FILTER (WHERE customer_id IS NULL OR load_date IS NULL) + count(*) "
                "- count(DISTINCT ROW(customer_id, load_date))", "stg_customer")
    + "\nUNION ALL\n"
    + _result_sql("transaction_pk", "uniqueness", "transaction_id,load_date",
                  "count(*) FILTER (WHERE transaction_id IS NULL OR load_date IS NULL) + count(*) "
                  "- count(DISTINCT ROW(transaction_id, load_date))", "stg_transactions"))

_TP = "trim(pan, ' ' || chr(9))"
DQ_FOREIGN_KEY_SQL = (
    _result_sql("card_account_fk", "consistency", "account_id",
                "count(*) FILTER (WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_account a "
                "WHERE a.account_id = c.account_id AND a.load_date = c.load_date))", "stg_cards c")
    + "\nUNION ALL\n"
    + _result_sql("acc_cust_customer_fk", "consistency", "customer_id",
                  "count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customer s "
                  "WHERE s.customer_id = h.customer_id AND s.load_date = h.load_date))", "stg_acc_cust h")
    + "\nUNION ALL\n"
    + _result_sql("transaction_card_fk", "consistency", "pan",
                  f"count(*) FILTER (WHERE pan IS NOT NULL AND {_TP} NOT IN "
                  f"(SELECT {_TP} FROM stg_cards WHERE pan IS NOT NULL))", "stg_transactions"))

_SUITE_SOURCE = _LATEST.format(t="stg_customer")
DQ_SUITE_SQL = "\nUNION ALL\n".join([
    _result_sql("customer_id_complete", "completeness", "customer_id",
                "count(*) FILTER (WHERE customer_id IS NULL)", _SUITE_SOURCE),
    _result_sql("customer_id_unique", "uniqueness", "customer_id",
                "count(*) - count(DISTINCT ROW(customer_id))", _SUITE_SOURCE),
    _result_sql("customer_name_complete", "completeness", "name",
                "count(*) FILTER (WHERE name IS NULL)", _SUITE_SOURCE),
    _result_sql("customer_age_range", "validity", "age",
                "count(*) FILTER (WHERE age < 1 OR age > 119)", _SUITE_SOURCE),
])

DQ_SUITE_CONTROLS_SQL = f"""
WITH r AS ({DQ_SUITE_SQL}),
c AS (SELECT control_id, bool_and(coalesce(lower(flg_enable_control) IN ('y', 's'), false)) AS enabled,
             bool_or(coalesce(control_results = 'BLOCKING', false)) AS blk FROM dq_controls
      WHERE control_id IN ('customer_id_complete', 'customer_id_unique', 'customer_name_complete',
                           'customer_age_range') GROUP BY control_id)
SELECT r.*, coalesce(c.enabled AND c.blk, false) AS blocking
FROM r LEFT JOIN c ON r.rule = c.control_id
WHERE c.control_id IS NULL OR coalesce(c.enabled, false)"""

DQ_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'passed') AS passed, count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_rate,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) > 0.1 AS block_execution
FROM ({DQ_SUITE_CONTROLS_SQL})"""

DQ_GATE_SQL = f"""
WITH r AS ({DQ_SUITE_CONTROLS_SQL}),
g AS (SELECT NOT bool_or(blocking AND status = 'failed') AS ok FROM r)
SELECT rule, blocking, status, failed_count, total_count, (SELECT coalesce(ok, true) FROM g) AS gate_passed
FROM r WHERE blocking OR (SELECT coalesce(ok, true) FROM g)"""


def _per_load(rule: str, failed: str, table: str) -> str:
    return (f"SELECT '{rule}' AS rule, load_date, CASE WHEN ({failed}) = 0 THEN 'passed' ELSE 'failed' END "
            f"AS status, CAST({failed} AS BIGINT) AS failed_count, count(*) AS total_count "
            f"FROM {table} GROUP BY load_date")


def _fk(rule: str, table: str, col: str, parent: str, pcol: str, trim: bool = False) -> str:
    c, p = (f"trim(t.{col}, ' ' || chr(9))", f"trim(p.{pcol}, ' ' || chr(9))") if trim else \
        (f"t.{col}", f"p.{pcol}")
    failed = (f"count(*) FILTER (WHERE t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
              f"WHERE {p} = {c} AND p.load_date = t.load_date))")
    return (f"SELECT '{rule}' AS rule, load_date, CASE WHEN ({failed}) = 0 THEN 'passed' ELSE 'failed' END "
            f"AS status, CAST({failed} AS BIGINT) AS failed_count, count(*) AS total_count "
            f"FROM {table} t GROUP BY load_date")


VALIDATE_STAGING_SQL = "\nUNION ALL\n".join([
    _per_load("customer_pk", "count(*) FILTER (WHERE customer_id IS NULL) + count(*) - count(DISTINCT ROW(customer_id))",
              "stg_customer"),
    _per_load("customer_name_complete", "count(*) FILTER (WHERE name IS NULL)", "stg_customer"),
    _per_load("customer_surname_complete", "count(*) FILTER (WHERE surname IS NULL)", "stg_customer"),
    _per_load("customer_age_range", "count(*) FILTER (WHERE age < 1 OR age > 119)", "stg_customer"),
    _per_load("account_pk", "count(*) FILTER (WHERE account_id IS NULL) + count(*) - count(DISTINCT ROW(account_id))",
              "stg_account"),
    _per_load("account_code_complete", "count(*) FILTER (WHERE account_code IS NULL)", "stg_account"),
    _per_load("account_created_complete", "count(*) FILTER (WHERE creation_date IS NULL)", "stg_account"),
    _per_load("account_code_unique", "count(*) - count(DISTINCT ROW(account_code))", "stg_account"),
    _per_load("account_created_before_load", "count(*) FILTER (WHERE creation_date > load_date)", "stg_account"),
    _per_load("card_pan_complete", "count(*) FILTER (WHERE pan IS NULL)", "stg_cards"),
    _per_load("card_pan_unique", "count(*) - count(DISTINCT ROW(trim(pan, ' ' || chr(9))))", "stg_cards"),
    _per_load("card_expiry_after_load", "count(*) FILTER (WHERE expiration_date <= load_date)", "stg_cards"),
    _per_load("transaction_pk", "count(*) FILTER (WHERE transaction_id IS NULL) + count(*) "
              "- count(DISTINCT ROW(transaction_id))", "stg_transactions"),
    _per_load("transaction_amount_complete", "count(*) FILTER (WHERE amount IS NULL)", "stg_transactions"),
    _fk("acc_cust_customer_fk", "stg_acc_cust", "customer_id", "stg_customer", "customer_id"),
    _fk("acc_cust_account_fk", "stg_acc_cust", "account_id", "stg_account", "account_id"),
    _fk("card_account_fk", "stg_cards", "account_id", "stg_account", "account_id"),
    _fk("card_customer_fk", "stg_cards", "customer_id", "stg_customer", "customer_id"),
    _fk("transaction_card_fk", "stg_transactions", "pan", "stg_cards", "pan", trim=True),
    _fk("transaction_account_fk", "stg_transactions", "account_id", "stg_account", "account_id"),
    _fk("transaction_customer_fk", "stg_transactions", "customer_id", "stg_customer", "customer_id"),
])
