"""Rule-driven data quality.

A rule names a check on one or more columns.  ``run_suite`` evaluates every
rule of a suite in a single aggregate over one scan (per group when ``by`` is
given) and turns the aggregate row into one result row per rule with
``inline``: ``(rule, dimension, column_name, status, failed_count,
total_count)``.  ``status`` is ``passed`` exactly when ``failed_count`` is 0, so
an empty table passes.

Row checks count rows whose failure predicate is true; a NULL predicate counts
as passing, which is how NULL values pass range, length, pattern and date
rules.  Uniqueness counts rows minus distinct value tuples, where a NULL is one
value.  Foreign keys are checked with anti joins after the child's references
have been pre-aggregated, so a hot reference value costs one row per partition
rather than one row per child row in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
VALIDITY = "validity"
CONSISTENCY = "consistency"

RESULT_COLUMNS = ["rule", "dimension", "column_name", "status", "failed_count", "total_count"]
RESULT_SCHEMA = ("rule string, dimension string, column_name string, status string, "
                 "failed_count bigint, total_count bigint")


class MissingColumnError(ValueError):
    """A rule names a column the checked table does not have."""


@dataclass
class Rule:
    """One check.  ``kind`` is one of complete, unique, primary_key or row;
    row rules carry ``fails``, a predicate true on failing rows."""
    name: str
    dimension: str
    columns: tuple[str, ...]
    kind: str
    fails: Any = None
    enabled: bool = True
    blocking: bool = False
    params: dict = field(default_factory=dict)

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def complete(name: str, column: str) -> Rule:
    """No NULLs; blank text counts as present."""
    return Rule(name, COMPLETENESS, (column,), "complete")


def unique(name: str, *columns: str) -> Rule:
    """Rows minus distinct value tuples; one NULL passes, two fail once."""
    return Rule(name, UNIQUENESS, tuple(columns), "unique")


def primary_key(name: str, *columns: str) -> Rule:
    """Rows with a NULL key part plus rows minus distinct key tuples."""
    return Rule(name, UNIQUENESS, tuple(columns), "primary_key")


def in_range(name: str, column: str, lo, hi) -> Rule:
    """Inclusive bounds; NULL passes."""
    return Rule(name, VALIDITY, (column,), "row", ~F.col(column).between(lo, hi),
                params={"min_value": lo, "max_value": hi})


def length_between(name: str, column: str, lo: int, hi: int) -> Rule:
    """Length in characters (Unicode code points), untrimmed; NULL passes."""
    return Rule(name, VALIDITY, (column,), "row", ~F.char_length(column).between(lo, hi),
                params={"min_length": lo, "max_length": hi})


def matches(name: str, column: str, regex: str) -> Rule:
    """The value must match ``regex`` (a Java pattern; anchor it with ``^`` and
    ``\\z`` to match the whole value); NULL passes."""
    return Rule(name, VALIDITY, (column,), "row", ~F.col(column).rlike(regex), params={"pattern": regex})


def holds(name: str, column: str, condition: Column, dimension: str = VALIDITY) -> Rule:
    """Rows where ``condition`` is false fail; NULL passes."""
    return Rule(name, dimension, (column,), "row", ~condition)


def check_columns(df: DataFrame, rules: list[Rule]) -> None:
    """Raise before any job runs if a rule names a missing column."""
    for rule in rules:
        missing = [c for c in rule.columns if c not in df.columns]
        if missing:
            raise MissingColumnError(f"rule {rule.name!r} names missing column(s) {missing}")


def failed_count(rule: Rule) -> Column:
    if rule.kind == "complete":
        return F.count_if(F.col(rule.columns[0]).isNull())
    distinct = F.count_distinct(F.struct(*rule.columns))
    if rule.kind == "unique":
        return F.count(F.lit(1)) - distinct
    if rule.kind == "primary_key":
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rule.columns])
        return F.count_if(any_null) + F.count(F.lit(1)) - distinct
    if rule.kind == "row":
        return F.count_if(rule.fails)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def status_of(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("passed")).otherwise(F.lit("failed"))


def run_suite(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """Evaluate all rules in one aggregate; one result row per rule (and group)."""
    check_columns(df, rules)
    by = by or []
    if not rules:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [failed_count(r).cast("bigint").alias(f"_f{i}") for i, r in enumerate(rules)]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.dimension).alias("dimension"),
                               F.lit(r.column_name).alias("column_name"),
                               F.col(f"_f{i}").alias("failed_count"))
                      for i, r in enumerate(rules)])
    out = grouped.select(*by, "_total", F.inline(pairs))
    return out.select(*by, "rule", "dimension", "column_name",
                      status_of(F.col("failed_count")).alias("status"), "failed_count",
                      F.col("_total").alias("total_count"))


def join_present(rows: DataFrame, keys: DataFrame, on: list[str], refs: list[str]) -> DataFrame:
    """Left join of ``rows`` to ``keys`` that spreads rows with a NULL reference over all
    tasks: they match nothing and would otherwise meet in one.  ``rows`` is read once."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in refs])
    salted = rows.withColumn("_salt", F.when(present, F.lit(0).cast("long")).otherwise(F.xxhash64(*rows.columns)))
    # Always 0, but no literal, which the optimizer would take out of the join keys.
    zero = F.xxhash64(*on) % 1
    return salted.join(keys.withColumn("_salt", zero), [*on, "_salt"], "left").drop("_salt")


def orphan_counts(child: DataFrame, parent: DataFrame, refs: list[tuple[Column, Column]],
                  by: list[str] | None = None) -> DataFrame:
    """Child rows (per ``by`` group) whose non-NULL reference matches no parent.

    ``refs`` pairs a child expression with the parent expression it must
    match.  Child references are first counted per distinct value (map-side,
    so a hot value is one row per partition), then left-joined to the distinct
    parent keys; one aggregate then yields the orphan and total counts.
    """
    by = by or []
    keys = [f"_k{i}" for i in range(len(refs))]
    counted = (child.select(*by, *[c.alias(k) for (c, _), k in zip(refs, keys)])
               .groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n")))
    parents = (parent.select(*by, *[p.alias(k) for (_, p), k in zip(refs, keys)]).distinct()
               .withColumn("_hit", F.lit(True)))
    # One row per value, so NULLs gather nowhere and the join keeps the partitioning.
    joined = counted.join(parents, by + keys, "left")
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    orphan = present & F.col("_hit").isNull()
    aggs = [F.coalesce(F.sum(F.when(orphan, F.col("_n")).otherwise(0)), F.lit(0)).cast("bigint").alias("failed_count"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_count")]
    return joined.groupBy(*by).agg(*aggs) if by else joined.agg(*aggs)


def orphan_counts_many(child: DataFrame, checks: list[tuple[str, DataFrame, Column, Column]],
                       by: list[str] | None = None) -> DataFrame:
    """Several single-column references of one child table, checked off one
    scan: the child is counted once per distinct combination of all its
    references, and each check sums that reduced table per reference before it
    left-joins it to its parent's distinct keys, so no value, NULL or frequent,
    fills a task.  Returns (rule, by..., failed_count, total_count)."""
    by = by or []
    keys = [f"_k{i}" for i in range(len(checks))]
    counted = (child.select(*by, *[c.alias(k) for (_, _, c, _), k in zip(checks, keys)])
               .groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n")))
    parts = []
    for (rule, parent, _, p), k in zip(checks, keys):
        parents = parent.select(*by, p.alias(k)).distinct().withColumn("_hit", F.lit(True))
        joined = counted.groupBy(*by, k).agg(F.sum("_n").alias("_n")).join(parents, by + [k], "left")
        orphan = F.col(k).isNotNull() & F.col("_hit").isNull()
        aggs = [F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n")).otherwise(0)), F.lit(0)).cast("bigint")
                .alias("failed_count"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_count")]
        parts.append(joined.groupBy(*by).agg(*aggs) if by else joined.agg(*aggs))
    return reduce(lambda a, b: a.unionByName(b), parts)


def foreign_key_result(rule: str, column_name: str, counts: DataFrame,
                       by: list[str] | None = None, dimension: str = CONSISTENCY) -> DataFrame:
    by = by or []
    return counts.select(*by, F.lit(rule).alias("rule"), F.lit(dimension).alias("dimension"),
                         F.lit(column_name).alias("column_name"),
                         status_of(F.col("failed_count")).alias("status"), "failed_count", "total_count")


# --------------------------------------------------------------------------- controls

def apply_controls(rules: list[Rule], controls: DataFrame) -> list[Rule]:
    """Switch rules on or off and mark them blocking from a control table.

    A row matches a rule when ``control_id`` equals its name exactly.  A matched
    rule is enabled only if ``flg_enable_control`` lower-cased (untrimmed) is
    ``y`` or ``s``; it is blocking only if enabled and ``control_results`` is
    exactly ``BLOCKING``.  Unmatched rules keep their settings; controls naming
    no rule are ignored.  Of several rows for one rule, all must enable it and any
    can mark it blocking.  One row per matched rule reaches the driver.
    """
    enabled = F.coalesce(F.lower("flg_enable_control").isin("y", "s"), F.lit(False))
    blocking = F.coalesce(F.col("control_results") == "BLOCKING", F.lit(False))
    rows = (controls.filter(F.col("control_id").isin([r.name for r in rules])).groupBy("control_id")
            .agg(F.every(enabled).alias("on"), F.some(blocking).alias("blk")).collect())
    found = {r["control_id"]: (r["on"], r["on"] and r["blk"]) for r in rows}
    switched = {r.name: found.get(r.name, (r.enabled, r.blocking)) for r in rules}
    return [replace(r, enabled=switched[r.name][0], blocking=switched[r.name][1]) for r in rules]


def with_blocking(results: DataFrame, rules: list[Rule]) -> DataFrame:
    blocking = [r.name for r in rules if r.blocking]
    return results.withColumn("blocking", F.col("rule").isin(blocking) if blocking else F.lit(False))


def run_controlled_suite(df: DataFrame, rules: list[Rule], controls: DataFrame) -> DataFrame:
    """Run the enabled rules under a control table; adds ``blocking``."""
    resolved = apply_controls(rules, controls)
    enabled = [r for r in resolved if r.enabled]
    return with_blocking(run_suite(df, enabled), enabled)


# --------------------------------------------------------------------------- summary and gate

def summarize_results(results: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Passed and failed checks, the failure rate over checks (not rows) and
    whether it is strictly above ``threshold``.  No results is an error."""
    agg = results.agg(F.count_if(F.col("status") == "passed").alias("passed"),
                      F.count_if(F.col("status") == "failed").alias("failed"))
    n = F.col("passed") + F.col("failed")
    rate = F.when(n == 0, F.raise_error(F.lit("no check results to summarize"))) \
        .otherwise(F.col("failed") / n).cast("double")
    return agg.select("passed", "failed", rate.alias("failure_rate"),
                      (rate > F.lit(threshold)).alias("block_execution"))


@dataclass
class Policy:
    """How a gate reacts to blocking failures.  With ``stop_on_first_failure``
    the non-blocking rules do not run once a blocking rule fails; with
    ``execute_all_then_halt`` every rule runs, and the write is still halted.
    ``rules`` names the rules of a policy that is judged by ``judge_policies``."""
    name: str = "BLOCKING"
    stop_on_first_failure: bool = True
    execute_all_then_halt: bool = False
    rules: tuple[str, ...] = ()


POLICY_SCHEMA = "policy string, rule string, rule_no int, status string, failed_count bigint, halted boolean"


def judge_policies(failures: dict[str, int], policies: list[Policy]) -> list[tuple]:
    """One row per policy and rule from the failed rows per rule.  Each policy is judged
    alone and halts if one of its rules failed; unless it executes all, the rules after
    its first failure count as not run."""
    rows = []
    for policy in policies:
        counts = [failures[rule] for rule in policy.rules]
        first = next((i for i, n in enumerate(counts) if n), len(counts))
        ran = len(counts) if policy.execute_all_then_halt else first + 1
        for i, (rule, n) in enumerate(zip(policy.rules, counts)):
            status = "not_run" if i >= ran else "failed" if n else "passed"
            rows.append((policy.name, rule, i + 1, status, n if i < ran else None, first < len(counts)))
    return rows


GATE_SCHEMA = ("rule string, blocking boolean, status string, failed_count bigint, "
               "total_count bigint, gate_passed boolean")


def quality_gate(df: DataFrame, rules: list[Rule], policy: Policy, publish) -> DataFrame:
    """Run blocking rules first; publish (``publish(df)``) only if none fails.

    The blocking phase is one aggregate; its result rows (one per rule) are
    collected to decide.  The second phase runs the remaining rules unless the
    policy stops on the first failure.  Returns one row per rule that ran.
    """
    check_columns(df, rules)
    enabled = [r for r in rules if r.enabled]
    blocking = [r for r in enabled if r.blocking]
    others = [r for r in enabled if not r.blocking]
    first = run_suite(df, blocking).collect() if blocking else []
    gate_ok = all(r["status"] == "passed" for r in first)
    ran = [(r, True) for r in first]
    if gate_ok or policy.execute_all_then_halt or not policy.stop_on_first_failure:
        ran += [(r, False) for r in (run_suite(df, others).collect() if others else [])]
    if gate_ok:
        publish(df)
    rows = [(r["rule"], blk, r["status"], r["failed_count"], r["total_count"], gate_ok) for r, blk in ran]
    return df.sparkSession.createDataFrame(rows, GATE_SCHEMA)


# --------------------------------------------------------------------------- catalog

class UnknownCatalogEntry(KeyError):
    """A rule refers to a catalog entry that does not exist."""


RULE_BUILDERS = {
    "complete": lambda name, spec: complete(name, spec["column"]),
    "unique": lambda name, spec: unique(name, *spec.get("columns", [spec.get("column")])),
    "primary_key": lambda name, spec: primary_key(name, *spec["columns"]),
    "range": lambda name, spec: in_range(name, spec["column"], spec["min_value"], spec["max_value"]),
    "length": lambda name, spec: length_between(name, spec["column"], spec["min_length"], spec["max_length"]),
    "pattern": lambda name, spec: matches(name, spec["column"], spec["pattern"]),
}


def rules_from_catalog(specs: list[dict], catalog: dict[str, dict]) -> list[Rule]:
    """Build rules whose fields inherit from a catalog entry.

    Each spec may name an entry in ``reference``; the entry's fields are the
    defaults and the spec's own fields win (a shallow merge).  An unknown entry
    raises before any data is read.
    """
    rules = []
    for spec in specs:
        merged = dict(spec)
        ref = spec.get("reference")
        if ref is not None:
            if ref not in catalog:
                raise UnknownCatalogEntry(f"rule {spec['name']!r} refers to unknown catalog entry {ref!r}")
            merged = {**catalog[ref], **spec}
        rule = RULE_BUILDERS[merged["check"]](merged["name"], merged)
        if "dimension" in merged:
            rule = replace(rule, dimension=merged["dimension"])
        rules.append(replace(rule, enabled=merged.get("enabled", True),
                             blocking=merged.get("blocking", False)))
    return rules


# --------------------------------------------------------------------------- learned order

def learned_order(history: DataFrame, rules: list[Rule]) -> list[tuple[Rule, float]]:
    """Order rules by their past failure rate, blocking rules first.

    ``history`` holds earlier results (``rule``, ``status``, one row per rule
    and run); the rate is failed runs over runs, 0 for rules never seen.  The
    aggregate has one row per rule, so only that reaches the driver.
    """
    rates = {r["rule"]: r["rate"] for r in history.groupBy("rule").agg(
        (F.count_if(F.col("status") == "failed") / F.count(F.lit(1))).alias("rate")).collect()}
    scored = [(r, float(rates.get(r.name, 0.0) or 0.0)) for r in rules]
    return sorted(scored, key=lambda x: (not x[0].blocking, -x[1], x[0].name))


LEARNED_SCHEMA = ("run_order int, rule string, dimension string, column_name string, "
                  "predicted_failure_rate double, blocking boolean, status string, "
                  "failed_count bigint, total_count bigint")


def run_learned(df: DataFrame, history: DataFrame, rules: list[Rule], likely: float = 0.5) -> DataFrame:
    """Run rules in two passes chosen from past results: rules likely to fail
    (past rate >= ``likely``) and blocking rules first, in one aggregate; stop if
    a blocking rule fails; otherwise the rest in a second aggregate."""
    check_columns(df, rules)
    ordered = learned_order(history, [r for r in rules if r.enabled])
    first = [(r, p) for r, p in ordered if r.blocking or p >= likely]
    rest = [(r, p) for r, p in ordered if not (r.blocking or p >= likely)]
    order = {r.name: i + 1 for i, (r, _) in enumerate(ordered)}
    results = {x["rule"]: x for x in run_suite(df, [r for r, _ in first]).collect()} if first else {}
    stop = any(results[r.name]["status"] == "failed" for r, _ in first if r.blocking)
    if rest and not stop:
        results.update({x["rule"]: x for x in run_suite(df, [r for r, _ in rest]).collect()})
    rows = [(order[r.name], r.name, r.dimension, r.column_name, p, r.blocking,
             results[r.name]["status"], results[r.name]["failed_count"], results[r.name]["total_count"])
            for r, p in ordered if r.name in results]
    return df.sparkSession.createDataFrame(rows, LEARNED_SCHEMA)
