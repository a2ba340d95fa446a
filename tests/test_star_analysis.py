"""Spend by every combination of customer, account and card, account shares, and reversals
matched to charges.  Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerloom.plans import star, star_analysis
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same, duck

DAY = dt.date(2025, 3, 1)
FACT = "id_trx long, id_car string, id_account long, id_customer long, va_amount decimal(15,2), fl_reversal int"


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_rollup_matches_sql_and_adds_up(spark, scale, request):
    folder = request.getfixturevalue(scale)
    found = star_analysis.run_star_spend_rollup(spark, folder).collect()
    assert_same(spark.createDataFrame(found, star_analysis.run_star_spend_rollup(spark, folder).schema), duck(folder),
                star_analysis.STAR_SPEND_ROLLUP_SQL)
    keys = ("id_customer", "id_account", "id_car")
    levels = {}
    for row in found:
        sums = levels.setdefault(tuple(row[k] is not None for k in keys), [0, 0, Decimal(0)])
        for i, name in enumerate(("n_trx", "n_reversal", "va_net")):
            sums[i] += row[name] or 0
    assert len(levels) == 8 and all(sums == levels[False, False, False] for sums in levels.values())


def test_rollup_of_nothing_is_empty(spark, medium):
    inputs = star.star_inputs(spark, medium)
    assert star_analysis.star_spend_rollup(**{**inputs, "fact": inputs["fact"].limit(0)}).count() == 0


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_shares_match_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    assert_same(star_analysis.run_joint_account_shares(spark, folder), duck(folder), star_analysis.JOINT_ACCOUNT_SHARES_SQL)


def test_shares_by_hand(spark):
    rows = [(1, 1, "10.00"), (2, 1, "0.01"), (3, 2, "-0.05"), (4, 3, "7.00"), (5, None, "1.00"), (6, None, None), (7, 4, "0.00")]
    fact = spark.createDataFrame([(i, None, a, None, v and Decimal(v), 0) for i, a, v in rows], FACT)
    held = [(9, 1), (8, 1), (7, 1), (7, 1), (5, 2), (6, 2), (5, 4), (1, 99), (4, None)]
    holders = spark.createDataFrame([(c, a, DAY) for c, a in held] + [(1, 3, DAY - dt.timedelta(days=9))],
                                    "customer_id long, account_id long, load_date date")
    found = {(r[0], r[1]): (r[2], r[3]) for r in star_analysis.joint_account_shares(fact, holders).collect()}
    assert found == {(1, 7): (3, Decimal("3.34")), (1, 8): (3, Decimal("3.34")), (1, 9): (3, Decimal("3.33")),
                     (2, 5): (2, Decimal("-0.03")), (2, 6): (2, Decimal("-0.02")), (3, None): (0, Decimal("7.00")),
                     (None, None): (0, Decimal("1.00")), (4, 5): (1, Decimal("0.00"))}


def match_one_by_one(rows):
    """Walks through the rows in order and keeps a list of charges not taken yet."""
    found, open_charges = {}, {}
    usable = [r for r in rows if r[1] is not None and r[3] is not None]
    for key, card, amount, day in sorted(usable, key=lambda r: (r[3], r[2] < 0, r[0])):
        waiting = open_charges.setdefault((card, abs(amount)), [])
        if amount > 0:
            waiting.append((key, day))
        elif amount < 0:
            found[key] = waiting.pop(0) if waiting else (None, None)
    return found | {r[0]: (None, None) for r in rows if r not in usable and r[2] < 0}


def matched(fact, dates):
    return {r["id_trx"]: (r["id_charge"], r["dt_charge"]) for r in star_analysis.reversal_matches(fact, dates).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_reversals_match_as_one_by_one(spark, seed):
    draw = random.Random(seed)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), Decimal(draw.choice([5, -5, -5, 5, 7, -7, 0])),
             draw.choice([DAY + dt.timedelta(days=draw.randrange(6)), None] if i % 9 == 0 else [DAY + dt.timedelta(days=draw.randrange(6))]))
            for i in draw.sample(range(10_000), 400)]
    fact = spark.createDataFrame([(i, card, 1, 1, amount, int(amount < 0)) for i, card, amount, _ in rows], FACT)
    dates = spark.createDataFrame([(i, day) for i, _, _, day in rows if day], "id_trx long, dt_trx date")
    assert matched(fact, dates) == match_one_by_one(rows)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_reversals_of_the_tables(spark, scale, request):
    folder = request.getfixturevalue(scale)
    transactions, dates = star_analysis.with_reversal_load(
        *[read_table(spark, folder, n) for n in ("stg_transactions", "stg_trx_dates", "stg_reversals")])
    dated = star.fact_transactions(transactions).join(star.transaction_dates(dates), "id_trx", "left")
    rows = [tuple(r) for r in dated.filter("va_amount IS NOT NULL").select("id_trx", "id_car", "va_amount", "dt_trx").collect()]
    found = star_analysis.run_reversal_matches(spark, folder).collect()
    assert {r["id_trx"]: (r["id_charge"], r["dt_charge"]) for r in found} == match_one_by_one(rows)
    taken = [r["id_charge"] for r in found if r["id_charge"] is not None]
    assert len(taken) == len(set(taken)) and (taken or scale == "odd")
