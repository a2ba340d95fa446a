"""A folder of Parquet tables that jobs write their targets into.

Storage is append-only.  Plain Parquet folders cannot be updated in place, and
Spark refuses to overwrite a folder that the same plan reads, so every
rewrite of a table goes to a new version folder.  A version becomes current
only after its files are complete, by appending one line to the table's
version log; readers follow the newest logged version.  A job that dies
mid-write leaves an unlogged folder that no reader ever sees, and nothing an
earlier run wrote is deleted.  One writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


LOG_SCHEMA = "seq long, version string, note string"


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its path does not exist.  Any other
    error is raised: a log that cannot be read is not an empty log."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Warehouse:
    """Parquet tables below ``root``; each table has versioned folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this object committed; other writers' versions come from the log.
        self._known: dict[str, str] = {}
        # Schemas of tables this object wrote, so partition columns keep their
        # types on read instead of types inferred from folder names.
        self._schemas: dict = {}

    def _log(self, name: str) -> DataFrame | None:
        return read_if_present(lambda: self.spark.read.schema(LOG_SCHEMA).json(self._log_path(name)))

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def _current(self, name: str) -> str | None:
        if name in self._known:
            return self._known[name]
        log = self._log(name)
        row = log.orderBy(F.col("seq").desc()).select("version").first() if log is not None else None
        return row[0] if row else None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def path(self, name: str) -> str:
        current = self._current(name)
        if current is None:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return f"{self.root}/{name}/{current}"

    def read(self, name: str, schema=None) -> DataFrame:
        schema = schema or self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def _commit(self, name: str, version: str, notes: list[str | None]) -> None:
        seq = time.time_ns()
        lines = [F.struct(F.lit(seq + i).alias("seq"), F.lit(version).alias("version"), F.lit(note).cast("string").alias("note"))
                 for i, note in enumerate(notes)]
        # Made from literals, so that one task writes one file without a Python process.
        self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*lines))).write.mode("append").json(self._log_path(name))
        self._known[name] = version

    def notes(self, name: str) -> list[str]:
        """Notes committed with the versions of ``name``, oldest first."""
        log = self._log(name)
        if log is None:
            return []
        return [r["note"] for r in log.orderBy("seq").collect() if r["note"] is not None]

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                  notes: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name``, commit it (with
        optional notes, such as the loads it adds), return it read back."""
        version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{version}")
        self._commit(name, version, notes or [None])
        if partition_by:
            data = [f for f in df.schema if f.name not in partition_by]
            parts = [df.schema[c] for c in partition_by]
            self._schemas[name] = T.StructType(data + parts)
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Add the rows of ``df`` to the current version of ``name`` (new files
        only), creating the table when absent."""
        current = self._current(name)
        if current is None:
            return self.overwrite(df, name, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{current}")
        return self.read(name)
