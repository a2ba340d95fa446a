"""Packs token sequences into as few training sequences as possible.

Patterns of a few document lengths that fill a sequence exactly are fitted to the
histogram of lengths by non-negative least squares.  Their repeat counts are
rounded, and what the patterns leave over is packed by best fit.  All of this works
on the histogram, which has one entry per length however large the corpus is; the
resulting plan is a short list of ranges that places every piece by its rank among
the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import arrow_column
from ledgerloom.llm.byte_bpe import tokenizer_file
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 0
#: Python splits words at these control characters, the tokenizer does not.
CONTROLS = re.compile(r"[\x1c-\x1f]")

#: A character that is a token of its own when it stands alone.
SEPARATOR = "|"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space and treats
    the words between it one by one, so that each distinct word is encoded once."""

    def __init__(self, definition: bytes, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.limit = limit

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str], together: int = 500) -> Iterator[bytes]:
        """Ids of each word.  Many words are encoded as one text with a separator between
        them, whose id then parts them again.  If one of them holds the separator itself,
        there are too many parts, and these words are encoded singly."""
        mark = int.from_bytes(self._ids([SEPARATOR])[0], "little")
        for at in range(0, len(words), together):
            some = words[at:at + together]
            ids, = self._ids([f" {SEPARATOR} ".join(some)])
            marks = np.flatnonzero(np.frombuffer(ids, "<u4") == mark) * 4
            if len(marks) == len(some) - 1:
                yield from (ids[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(ids)]))
            else:
                yield from self._ids(some)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers."""
        split = [[] if CONTROLS.search(t) else t.split() for t in texts]
        if len(self.words) > self.limit:
            self.words.clear()
        new = list(set(chain.from_iterable(split)).difference(self.words))
        self.words.update(zip(new, self._word_ids(new)))
        return [b"".join(map(self.words.__getitem__, words)) if words or not CONTROLS.search(t) else self._ids([t])[0]
                for t, words in zip(texts, split)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(rows: DataFrame, definition: bytes, text: str = "text", capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, the packed ``ids``.

    A document is its tokens and a closing id 0, so null and empty texts are one
    token long.  Only documents over ``capacity`` are cut, each piece but the last to
    full length."""
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    def cut(texts: pa.Array) -> pa.Array:
        tokenizer, out = word_tokenizer(shared.value), []
        end = np.array([END_ID], "<u4").tobytes()
        for at in range(0, len(texts), 256):
            for ids in tokenizer.encode([t or "" for t in texts[at:at + 256].to_pylist()]):
                ids += end
                pieces = [ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity)]
                out.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p), "ids": p if with_ids else None}
                            for p in pieces])
        return pa.array(out, pa.list_(pa.struct(
            [("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])))

    cutting = arrow_column(cut, "array<struct<length:long,ids_crc32:long,ids:binary>>", F.col(text))
    kept = [c for c in rows.columns if c not in {text, "piece", "start", "length", "ids_crc32", "ids"}]
    pieces = rows.withColumn("_pieces", cutting).select(*kept, F.posexplode("_pieces").alias("piece", "_piece"))
    return pieces.select(*kept, "piece", (F.col("piece") * capacity).cast("long").alias("start"),
                         "_piece.length", "_piece.ids_crc32", *(["_piece.ids"] if with_ids else []))


def length_patterns(histogram: np.ndarray, limit: int = 40_000) -> np.ndarray:
    """Rows of up to four lengths (0: none) that fill a sequence exactly.

    All pairs are enumerated.  Triples and fours are too many for that, so their
    first lengths are stepped through at even shares of the documents."""
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram[:capacity])
    if not len(present):
        return np.zeros((0, 4), np.int64)
    share = np.cumsum(histogram[present]) / histogram[present].sum()
    spread = lambda n: present[np.minimum(np.searchsorted(share, (np.arange(n) + 0.5) / n), len(present) - 1)]
    found = [np.column_stack([present, capacity - present, 0 * present, 0 * present])]
    n = int((limit / 2) ** 0.5)
    a, b = (x.ravel() for x in np.meshgrid(spread(4 * n), spread(n)))
    found.append(np.column_stack([a, b, capacity - a - b, 0 * a]))
    n = int((limit / 2) ** (1 / 3))
    a, b, c = (x.ravel() for x in np.meshgrid(spread(4 * n), spread(n), spread(n)))
    found.append(np.column_stack([a, b, c, capacity - a - b - c]))
    rows = np.concatenate([f[f.min(axis=1) >= 0] for f in found])
    rows = np.unique(-np.sort(-rows, axis=1), axis=0)
    rows = rows[((histogram[rows] > 0) | (rows == 0)).all(axis=1) & (rows[:, 0] < capacity)]
    return rows[::-(-len(rows) // (2 * limit))] if len(rows) > 2 * limit else rows


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that together they
    come closest to the histogram, by accelerated projected gradient steps."""
    size, used = len(histogram), patterns > 0
    weight = 1 / np.maximum(histogram, 1.0)
    rows = np.repeat(np.arange(len(patterns)), patterns.shape[1])[used.ravel()]
    lengths = patterns[used]
    made = lambda x: np.bincount(lengths, x[rows], size)
    step = 1 / np.maximum(np.bincount(rows, (weight * made(np.ones(len(patterns))))[lengths], len(patterns)), 1e-12)
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        slope = np.bincount(rows, (weight * (histogram - made(y)))[lengths], len(patterns))
        new = np.maximum(0, y + step * slope)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = new, new + (before - 1) / t * (new - x)
    return x


def plan_sequences(histogram: np.ndarray) -> np.ndarray:
    """Ranges (length, first rank, first sequence, offset) that place every piece.

    ``histogram[n]`` is the number of pieces of length n, up to the capacity at its
    last index.  The piece with rank r in a range lies in sequence ``first sequence +
    r - first rank``; a range ends where the next of its length begins."""
    capacity = len(histogram) - 1
    left, taken = histogram.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    ranges: list[tuple[int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        ranges.append((length, int(taken[length]), sequence, offset))
        taken[length] += count
        left[length] -= count

    if left[capacity]:
        sequences = int(left[capacity])
        place(capacity, sequences, 0, 0)
    patterns = length_patterns(left)
    if len(patterns):
        repeats = fit_repeats(patterns, left.astype(float))
        order = np.argsort(-repeats, kind="stable")
        whole = np.diff(np.floor(np.cumsum(repeats[order]) + 0.5), prepend=0).astype(np.int64)
        for pattern, wanted in zip(patterns[order[whole > 0]].tolist(), whole[whole > 0].tolist()):
            lengths = [n for n in pattern if n]
            count = min([wanted, *(int(left[n]) // lengths.count(n) for n in lengths)])
            offset = 0
            for n in lengths if count else []:
                place(n, count, sequences, offset)
                offset += n
            sequences += count
    # Best fit, longest first, on runs of sequences with equal free space.
    runs: list[tuple[int, int, int]] = []  # free space, first sequence, how many
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            at = bisect_left(runs, (length, -1, -1))
            if at < len(runs):
                free, first, many = runs.pop(at)
            else:
                free, first, many = capacity, sequences, -(-int(left[length]) // (capacity // length))
                sequences += many
            each = min(free // length, int(left[length]))
            full = min(many, int(left[length]) // each)
            for k in range(each):
                place(length, full, first, capacity - free + k * length)
            if free - each * length:
                insort(runs, (free - each * length, first, full))
            if many > full:
                insort(runs, (free, first + full, many - full))
    return np.array(sorted(ranges), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, folder: str, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths are 1 to ``capacity``.

    Pieces are ranked within their length from one count per length and partition,
    so a length that most pieces share is never gathered in one task.  An empty
    table gives an empty result.  The pieces are written below ``folder`` first."""
    spark = pieces.sparkSession
    (pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(folder))
    placed = spark.read.parquet(folder)
    counts = placed.groupBy(F.col(length).alias("_length"), "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    histogram = np.zeros(capacity + 1, np.int64)
    for n, count in counts.groupBy("_length").agg(F.sum("n")).toPandas().itertuples(index=False):
        histogram[n] = count
    plan = spark.sparkContext.broadcast(plan_sequences(histogram))
    own = Window.partitionBy("_part", length).orderBy("_row")
    ranked = (placed.withColumn("_rank", F.row_number().over(own) - 1)
              .join(starts, (F.col(length) == F.col("_length")) & (placed["_part"] == starts["_part"]))
              .withColumn("_rank", (F.col("_rank") + F.col("_start")).cast("long")))

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        ranges = plan.value
        at = np.searchsorted((ranges[:, 0] << 48) + ranges[:, 1], (n << 48) + rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(ranges[at, 2] + rank - ranges[at, 1]), pa.array(ranges[at, 3])], ["sequence_id", "offset"])

    spot = arrow_column(place, "sequence_id long, offset long", F.col(length).cast("long"), F.col("_rank"))
    kept = [F.col(c) for c in pieces.columns if c not in {"sequence_id", "offset"}]
    return ranked.select(*kept, spot.alias("_spot")).select(*kept, "_spot.sequence_id", "_spot.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: the packed ``ids`` of each ``sequence_id`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its place in a training sequence."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file(TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces, run_folder(spark, "packing")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document tokenised and packed into sequences of at most 2048 tokens."""
    return pack_documents(spark, read_table(spark, sf_dir, "documents"), sf_dir)
