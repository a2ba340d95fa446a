"""Shared storage comes from the session; independent jobs run concurrently."""

from __future__ import annotations

from ledgerloom.session import run_concurrently, run_folder, shared_dir


def test_shared_dir_reads_the_session_setting(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert run_folder(spark, "job").startswith(shared_dir(spark) + "/ledgerloom/job-")


def test_run_concurrently_keeps_order_and_raises(spark):
    assert run_concurrently([lambda i=i: spark.range(i).count() for i in (3, 1, 2)], 2) == [3, 1, 2]
    try:
        run_concurrently([lambda: 1 / 0])
    except ZeroDivisionError:
        pass
    else:
        raise AssertionError("the failure was not re-raised")
