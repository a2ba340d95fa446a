"""Session helpers: building a tuned SparkSession and finding shared storage.

Jobs that write intermediate or target tables put them below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be reachable by
every executor (HDFS, object store, NFS); a machine-local folder would lose data
when an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsed feed stamps carry no zone; keep wall-clock values stable.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint
    folder already set on the SparkContext).

    On a cluster, a session that names none is an error: job state in a local
    temporary folder would not survive the loss of an executor.  A local
    session runs every task on this machine and gets a fresh folder instead.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext appends a random child folder; use its parent.
            folder = current.rsplit("/", 1)[0]
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A local session runs every task on this machine, so a local folder is
        # shared storage; set it only because the session names none.
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerloom/{job}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: list, max_workers: int | None = None) -> list:
    """Run independent Spark actions from separate driver threads, at most
    ``max_workers`` at a time; the scheduler interleaves their stages so small
    jobs share the cluster.  Results keep the order of ``tasks``; the first
    failure is re-raised."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
