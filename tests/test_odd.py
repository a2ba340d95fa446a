"""The jobs on the small tables with NULLs, repeated rows and repeated keys,
against the same SQL as the regular tables."""

from __future__ import annotations

import pytest

from ledgerloom.plans import feed, handoff, plain_sql, staging_checks, star, table_changes
from tests.compare import assert_same, duck

CASES = [
    (feed, "movement_keys"), (feed, "movement_id_collisions"), (feed, "feed_rejects"),
    (feed, "monthly_spend_by_company"), (feed, "card_daily_activity"), (feed, "top_merchants_by_spend"),
    (feed, "late_feed_rows_by_company"), (feed, "union_card_tokens"), (feed, "spend_by_merchant_category"),
    (feed, "card_movement_flags"), (feed, "domestic_share_by_company"), (feed, "cash_movements_by_txn_code"),
    (feed, "card_spend_by_circuit"), (star, "dim_customer_history"), (star, "dim_account_history"), (star, "dim_cards_history"),
    (star, "dim_customer_close_missing"), (star, "star_spend_by_customer"), (star, "account_holders"),
    (star, "star_fact_orphans"), (star, "undo_last_fact_load"), (star, "load_star_schema"),
    (staging_checks, "dq_suite_controls"), (staging_checks, "dq_gate"), (staging_checks, "validate_staging"),
    (staging_checks, "dq_foreign_key"), (staging_checks, "dq_primary_key"),
    (plain_sql, "sql_customers_per_country"), (plain_sql, "sql_order_totals_by_year"),
    (plain_sql, "sql_customer_names"), (plain_sql, "sale_total_price"),
    (table_changes, "nullify_invalid_ages"), (table_changes, "transaction_amount_check"),
    (handoff, "export_dim_customer_csv"),
]
# Jobs whose result SQL is stored under another name.
SQL_NAME = {"dim_customer_history": "DIM_CUSTOMER_HISTORY_SQL", "dim_account_history": "DIM_ACCOUNT_HISTORY_SQL",
            "dim_cards_history": "DIM_CARDS_HISTORY_SQL", "dim_customer_close_missing": "DIM_CUSTOMER_CLOSE_MISSING_SQL",
            "undo_last_fact_load": "FACT_WITHOUT_LAST_LOAD_SQL"}


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_tables(spark, odd, con, module, name):
    df = getattr(module, f"run_{name}")(spark, odd)
    assert_same(df, con, getattr(module, SQL_NAME.get(name, f"{name.upper()}_SQL")))
