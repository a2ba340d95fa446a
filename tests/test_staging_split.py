"""Clean and rejected staging rows against SQL, and the tables written for them."""

from __future__ import annotations

import pytest

from ledgerloom.plans import staging_split
from ledgerloom.plans.staging_checks import STAGING_TABLES
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_split_matches_sql(spark, scale, request, tmp_path):
    folder = request.getfixturevalue(scale)
    tables = {n: read_table(spark, folder, n) for n in STAGING_TABLES}
    warehouse = Warehouse(spark, str(tmp_path))
    found = staging_split.split_staging(tables, warehouse)
    assert_same(found, duck(folder), staging_split.STAGING_SPLIT_SQL)
    for name, table in tables.items():
        written = warehouse.read(f"{name}_split")
        assert "pan" not in written.columns and written.count() == table.distinct().count()
        assert written.filter("clean != (rules = '')").isEmpty()
