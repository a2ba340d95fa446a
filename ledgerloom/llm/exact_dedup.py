"""Exact duplicate search by grace hashing.

Every scan task first folds equal texts of its own rows.  The remaining leaders
are partitioned by a hash of their text, and each partition is matched in an
open-addressing table that compares complete contents.  Texts that no longer fit
a table go to spill files and are partitioned again under another hash, until
every bucket has fitted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

#: Content bytes held by one table; a task needs little more memory than this.
TABLE_BYTES = 96 << 20


class ContentTable:
    """Open addressing with linear probing; entries are equal only if their whole
    contents are."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.bytes = max_bytes, 0
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self.slots = [-1] * 1024

    def _slot(self, digest: int, content: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = digest & mask
        while (entry := self.slots[at]) >= 0:
            if content is not None and self.hashes[entry] == digest and self.contents[entry] == content:
                break
            at = (at + 1) & mask
        return at

    def entry(self, digest: int, content: bytes) -> int:
        """Index of the content's entry, added if there is room; -1 if there is none.
        An empty table takes a content of any size."""
        at = self._slot(digest, content)
        if self.slots[at] >= 0:
            return self.slots[at]
        if self.contents and self.bytes + len(content) > self.max_bytes:
            return -1
        self.slots[at] = len(self.contents)
        self.contents.append(content)
        self.hashes.append(digest)
        self.bytes += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for entry, known in enumerate(self.hashes):
                self.slots[self._slot(known, None)] = entry
        return len(self.contents) - 1


def _prefer(best: tuple[int | None, int], other: tuple[int | None, int]) -> tuple[int | None, int]:
    """The (key, row) that stays: the larger key, any key before none, then the first row."""
    rank = lambda pair: (pair[0] is not None, pair[0] or 0, -pair[1])
    return max(best, other, key=rank)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _fold_rows(max_bytes: int):
    """Rows (row_id, id, digest, content) to one row each: copies name their leader;
    leaders carry the content, the row that stays so far and the number of rows."""
    names = ["row_id", "id", "leader", "keep_id", "keep_row", "n", "content"]
    types = [pa.int64()] * 6 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(max_bytes)
        leaders: list[tuple[int, int | None]] = []
        best: list[tuple[int | None, int]] = []
        sizes: list[int] = []
        for batch in batches:
            done = []
            for row_id, key, digest, content in zip(*(c.to_pylist() for c in batch.columns)):
                at = table.entry(digest, content)
                if at < 0:
                    done.append((row_id, key, row_id, key, row_id, 1, content))
                elif at == len(leaders):
                    leaders.append((row_id, key))
                    best.append((key, row_id))
                    sizes.append(1)
                else:
                    done.append((row_id, key, leaders[at][0], None, None, None, None))
                    sizes[at] += 1
                    best[at] = _prefer(best[at], (key, row_id))
            yield _batch(done, names, types)
        for start in range(0, len(leaders), 2000):
            yield _batch([(*leaders[k], leaders[k][0], *best[k], sizes[k], table.contents[k])
                          for k in range(start, min(start + 2000, len(leaders)))], names, types)

    return run


def _match_leaders(max_bytes: int):
    """Leaders (leader, keep_id, keep_row, n, digest, content) of one hash bucket to
    their groups; leaders that find no room keep their content for the next level."""
    names = ["leader", "keep_id", "keep_row", "n", "text_sha256", "content"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(max_bytes)
        members: list[list[int]] = []
        best: list[tuple[int | None, int]] = []
        sizes: list[int] = []
        for batch in batches:
            spilled = []
            for leader, key, row, n, digest, content in zip(*(c.to_pylist() for c in batch.columns)):
                at = table.entry(digest, content)
                if at < 0:
                    spilled.append((leader, key, row, n, None, content))
                elif at == len(members):
                    members.append([leader])
                    best.append((key, row))
                    sizes.append(n)
                else:
                    members[at].append(leader)
                    sizes[at] += n
                    best[at] = _prefer(best[at], (key, row))
            yield _batch(spilled, names, types)
        done = []
        for k, group in enumerate(members):
            digest = hashlib.sha256(table.contents[k]).hexdigest()
            done += [(leader, *best[k], sizes[k], digest, None) for leader in group]
            if len(done) >= 10_000 or k == len(members) - 1:
                yield _batch(done, names, types)
                done = []

    return run


def group_equal_texts(rows: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                      table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per input row: its key, ``keep_id`` (the largest key among rows with
    exactly this text), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty.  Exactly one row of a group is kept: if several
    carry the largest key, the first of them; a row without a key only if no row of
    the group has one.  An empty table gives an empty result.  Keys are whole
    numbers.  Spill files are written below ``folder``."""
    spark = rows.sparkSession
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    numbered = rows.select(F.monotonically_increasing_id().alias("row_id"), F.col(key).cast("long").alias("id"),
                           F.xxhash64(content).alias("digest"), content.alias("content"))
    (numbered.mapInArrow(_fold_rows(table_bytes), "row_id long, id long, leader long, keep_id long, "
                                                  "keep_row long, n long, content binary")
     .write.option("compression", "zstd").parquet(f"{folder}/rows"))
    folded = spark.read.parquet(f"{folder}/rows")
    pending = folded.where(F.col("content").isNotNull())
    groups = None
    level = 0
    while groups is None or not pending.isEmpty():
        out = f"{folder}/level-{level}"
        level += 1
        (pending.select("leader", "keep_id", "keep_row", "n", F.xxhash64("content", F.lit(level)).alias("digest"),
                        "content")
         .repartition("digest")
         .mapInArrow(_match_leaders(table_bytes),
                     "leader long, keep_id long, keep_row long, n long, text_sha256 string, content binary")
         .write.option("compression", "zstd").parquet(out))
        matched = spark.read.parquet(out)
        fitted = matched.where(F.col("content").isNull()).drop("content")
        groups = fitted if groups is None else groups.unionByName(fitted)
        pending = matched.where(F.col("content").isNotNull())
    return (folded.select("row_id", "id", "leader").join(groups, "leader")
            .select(F.col("id").alias(key), "keep_id", F.col("n").alias("group_size"),
                    (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256"))


#: The same result for whole tables that one machine can hold.
EQUAL_TEXTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def run_group_equal_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays; the largest id does."""
    return group_equal_texts(read_table(spark, sf_dir, "documents"), run_folder(spark, "equal-texts"))
