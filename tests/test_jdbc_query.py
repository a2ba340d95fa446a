"""The window extract pushed into the source database (query text only; no
database is involved)."""

from __future__ import annotations

from ledgerloom.sources.jdbc import feed_extract_query


def test_window_extract_query_bounds_the_update_stamp():
    q = feed_extract_query("raw_card_feed", "2025-03-01 00:00:00", "2025-03-21 23:59:59")
    assert q.startswith("(SELECT * FROM raw_card_feed WHERE")
    assert "TRIM(REPLACE(tc_updt_ts, '\t', ' ')) >= '2025-03-01-00.00.00'" in q
    assert "TRIM(REPLACE(tc_updt_ts, '\t', ' ')) <= '2025-03-21-23.59.59.999999'" in q
    assert q.endswith(") feed_window")
