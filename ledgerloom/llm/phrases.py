"""Phrases whose words occur together far more often than their parts would suggest.

Nearly all phrases of a corpus are rare.  A first pass over the texts therefore counts short
hashes only and finds out which phrases may be frequent; a second one counts these exactly.

For that each task gives the words of its texts ids by frequency.  Pairs of ids are counted in
square tiles: the few busy tiles, made of frequent words, in directly addressed tables, all
others as sorted coordinates.  A longer phrase is a pair again, of a shorter phrase and one
more word, so the same step counts phrases of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

# A tile is 2^8 ids wide.  It is counted in a table if it holds at least 2^13 pairs, an
# eighth of its cells.
TILE_BITS, BUSY = 8, 1 << 13
# Texts are taken together up to this many bytes; the arrays made of them take about 30
# times as much memory.
PIECE_BYTES = 1 << 20
# A task passes on what it counted after so many hashes or words.
HELD_HASHES, HELD_WORDS = 1 << 22, 1 << 21
# A hash has 42 bits.  The upper 10 name its bucket; a bucket is counted by one task.
BUCKET_BITS, HASH_BITS = 10, 42
# Bits of the filter for each phrase that may be frequent, and the most bits for a bucket: 32 MB
# in all.  A phrase that it lets through by chance is counted and dropped later.
FILTER_SHARE, MOST_FILTER_BITS = 16, 18
# Phrases of a language are ranked in so many parts before the best of each are ranked together.
RANKED_PARTS = 64

# What a byte is: part of a word, a blank between words, or the end of a piece of text.
WORD, BLANK, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = BLANK
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Odd factors for hashing, and a random number for each byte.
FACTOR, MIX, PROBE = 0xD6E8FEB86659FD93, np.uint64(0x9E3779B97F4A7C15), np.uint32(0x85EBCA6B)
BYTE_HASH = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def by_frequency(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids`` renamed so that 0 is the most frequent one, the old id behind each new one,
    and how often each occurs; ids that don't occur get no new one."""
    counts = np.bincount(ids, minlength=size)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(len(order))
    return rank[ids], order, counts[order]


def rank_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An id by frequency for every pair, and per id its left and right part and count.
    The parts should themselves be numbered by frequency."""
    side = 1 << TILE_BITS
    # Only where a row and a column of tiles are both busy can a tile be busy.
    rows, columns = (np.bincount(part >> TILE_BITS) >= BUSY for part in (left, right))
    in_table = rows[left >> TILE_BITS] & columns[right >> TILE_BITS]
    at, across = np.flatnonzero(in_table), np.count_nonzero(columns)
    tile = (np.cumsum(rows) - 1)[left[at] >> TILE_BITS] * across + (np.cumsum(columns) - 1)[right[at] >> TILE_BITS]
    busy = np.bincount(tile) >= BUSY
    in_table[at] = busy[tile]
    at, tile = at[busy[tile]], tile[busy[tile]]
    cell = ((np.cumsum(busy) - 1)[tile] << TILE_BITS | (left[at] & (side - 1))) << TILE_BITS | (right[at] & (side - 1))
    used = np.flatnonzero(np.bincount(cell))
    number = np.empty(int(cell.max(initial=-1)) + 1, np.int32)
    number[used] = np.arange(len(used))
    ids = np.empty(len(left), np.int64)
    ids[at] = number[cell]
    row, column = np.divmod(np.flatnonzero(busy)[used >> 2 * TILE_BITS], max(across, 1))
    lefts = np.flatnonzero(rows)[row] << TILE_BITS | used >> TILE_BITS & (side - 1)
    rights = np.flatnonzero(columns)[column] << TILE_BITS | used & (side - 1)
    at = np.flatnonzero(~in_table)
    width = right.max(initial=0) + 1
    cells, number = np.unique(left[at] * width + right[at], return_inverse=True)
    ids[at] = len(used) + number
    lefts, rights = np.concatenate([lefts, cells // width]), np.concatenate([rights, cells % width])
    ids, order, counts = by_frequency(ids, len(lefts))
    return ids, lefts[order], rights[order], counts


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words of ``texts``, where each word begins and the last one ends
    among them, the row of each word, and the piece of text it lies in."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    body = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8)
    ends = ends - ends[0]
    kind = KIND[body]
    inside = kind == WORD
    # A text begins a new word and a new piece even if nothing separates it from the last.
    first = np.zeros(len(body) + 1, bool)
    first[ends[:-1]] = True
    starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1])[:len(body)] | first[:-1]))
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, ends)))
    piece = np.cumsum((kind == BREAK).astype(np.int8) + first[:-1], dtype=np.int32)[starts]
    before = np.cumsum(inside, dtype=np.int32) - inside
    bounds = np.append(before[starts], np.count_nonzero(inside)).astype(np.int64)
    return LOWER[body[inside]], bounds, row, piece


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, base, np.uint64))


def hash_words(letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of every word: the sum of its letters' numbers, each times a power of FACTOR
    that grows with the letter's place in the word."""
    size = max(PIECE_BYTES, 1 << len(letters).bit_length())
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(BYTE_HASH[letters] * powers(FACTOR, size)[:len(letters)], out=sums[1:])
    return np.diff(sums[bounds]) * powers(pow(FACTOR, -1, 1 << 64), size)[bounds[:-1]]


def hash_phrases(langs: pa.Array, letters: np.ndarray, bounds: np.ndarray, row: np.ndarray, piece: np.ndarray,
                 longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: at which words such phrases begin, and their hashes."""
    words = hash_words(letters, bounds) ^ pd.util.hash_array(langs.to_numpy(zero_copy_only=False))[row]
    total = words
    for length in range(1, longest + 1):
        if length > 1:
            total = total[:-1] * MIX
            total ^= total >> np.uint64(32)
            total += words[length - 1:]
        at = np.flatnonzero(piece[length - 1:] == piece[:max(len(piece) - length + 1, 0)])
        found = total[at]
        found ^= found >> np.uint64(32)
        yield at, found * MIX >> np.uint64(64 - HASH_BITS)


def text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts, up to PIECE_BYTES of text at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + PIECE_BYTES, "right")))
            piece = batch.slice(start, stop - start)
            yield piece.column("lang"), piece.column("text")
            start = stop
        pa.default_memory_pool().release_unused()


def by_bucket(held: list[np.ndarray], at_least: int) -> pa.RecordBatch:
    """The hashes of each bucket.  To know that one occurs ``at_least`` times, so many copies do."""
    hashes = np.concatenate(held)
    held.clear()
    hashes.sort()
    hashes = hashes[np.append(np.ones(min(at_least, len(hashes)), bool), hashes[at_least:] != hashes[:-at_least])]
    shift = np.uint64(HASH_BITS - BUCKET_BITS)
    edges = np.searchsorted(hashes, np.arange((1 << BUCKET_BITS) + 1, dtype=np.uint64) << shift)
    filled = np.flatnonzero(np.diff(edges))
    offsets = (np.append(edges[filled], len(hashes)) * 4).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(offsets), pa.py_buffer(hashes.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), data], ["bucket", "hashes"])


def filter_places(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """The two bits that stand for each hash in a filter of 2^width bits per bucket."""
    bucket = hashes >> np.uint64(HASH_BITS - BUCKET_BITS) << np.uint64(width)
    low = hashes.astype(np.uint32)
    return [bucket | part >> np.uint32(32 - width) for part in (low, low * PROBE)]


def frequent_filter(docs: DataFrame, folder: str, longest: int, at_least: int) -> tuple[np.ndarray, int]:
    """Bits that tell which phrases of ``docs`` may occur ``at_least`` times, and their width
    (``filter_places``).  No frequent phrase is missing."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for langs, texts in text_pieces(batches):
            for _, hashes in hash_phrases(langs, *split_words(texts), longest):
                held.append(hashes)
                size += len(hashes)
            if size >= HELD_HASHES:
                yield by_bucket(held, at_least)
                size = 0
        if size:
            yield by_bucket(held, at_least)

    def frequent(bucket: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(h.as_buffer(), np.uint32) for h in bucket["hashes"]]))
        last = hashes[at_least - 1:]
        found = np.unique(last[last == hashes[:len(last)]])
        return pa.table({"bucket": bucket["bucket"][:1], "hashes": pa.array([found.tobytes()], pa.binary())})

    form = "bucket int, hashes binary"
    docs.mapInArrow(hash_texts, form).groupBy("bucket").applyInArrow(frequent, form).write.parquet(f"{folder}/frequent-hashes")
    found = docs.sparkSession.read.schema(form).parquet(f"{folder}/frequent-hashes")
    number = (found.agg(F.sum(F.length("hashes"))).first()[0] or 0) // 4
    width = min(max((number * FILTER_SHARE >> BUCKET_BITS).bit_length(), 3), MOST_FILTER_BITS)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, hashes in zip(*batch.columns):
                bits = np.zeros(1 << width, bool)
                for places in filter_places(np.frombuffer(hashes.as_buffer(), np.uint32).astype(np.uint64), width):
                    bits[places] = True
                yield pa.RecordBatch.from_arrays([pa.array([bucket.as_py()], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["bucket", "bits"])

    bits = np.zeros((1 << BUCKET_BITS, 1 << width - 3), np.uint8)
    for bucket, part in found.mapInArrow(set_bits, "bucket int, bits binary").collect():
        bits[bucket] = np.frombuffer(part, np.uint8)
    return bits.ravel(), width


def has_bit(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (found[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def one_dictionary(parts: list[pa.DictionaryArray]) -> tuple[np.ndarray, pa.Array]:
    """The numbers of all values of ``parts``, and the value behind each number."""
    parts = pa.chunked_array(parts).unify_dictionaries()
    return np.concatenate([part.indices.to_numpy() for part in parts.chunks]), parts.chunk(0).dictionary


def count_phrases(langs: list[pa.DictionaryArray], words: list[pa.DictionaryArray],
                  places: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that begin at ``places`` and lie in the buckets named there: those
    of one word, of two words and so on.  The phrase of no words counts all words of a language."""
    (word, spelled), (lang, named) = one_dictionary(words), one_dictionary(langs)
    in_lang = np.bincount(lang, minlength=len(named))
    yield phrase_batch(named, np.arange(len(named)), np.zeros(len(named), np.int64), pa.array([""] * len(named)), 0, in_lang)
    # A word of two languages is two units.
    both = pa.array(lang.astype(np.int64) * len(spelled) + word).dictionary_encode()
    found = both.dictionary.to_numpy()
    unit, order, _ = by_frequency(both.indices.to_numpy(), len(found))
    text_of, lang_of = spelled.take(pa.array(found[order] % len(spelled))), found[order] // len(spelled)
    for length, (at, buckets) in enumerate(places, 1):
        ids, parts = unit[at], []
        for i in range(1, length):
            ids, left, right, counts = rank_pairs(ids, unit[at + i])
            parts.append((left, right))
        if length == 1:
            ids, left, counts = by_frequency(ids, len(lang_of))
        else:
            left = np.arange(len(counts))
        bucket = np.empty(len(counts), np.int64)
        bucket[ids] = buckets
        # From the last pair back to the first: which unit stands at each place of a phrase.
        units = []
        for lefts, rights in reversed(parts):
            units.append(rights[left])
            left = lefts[left]
        units = [left, *reversed(units)]
        phrase = pc.binary_join_element_wise(*[text_of.take(pa.array(u)) for u in units], pa.scalar(" ", pa.large_string()))
        yield phrase_batch(named, lang_of[left], bucket, phrase, length, counts)


def phrase_batch(named: pa.Array, langs: np.ndarray, buckets: np.ndarray, phrases: pa.Array, words: int, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each language and bucket, with its phrases as lines of one text."""
    group = langs << BUCKET_BITS | buckets
    order = np.argsort(group)
    groups, starts = np.unique(group[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, values.take(pa.array(order))) for values in (phrases.cast(pa.string()), pa.array(counts, pa.int64()))]
    return pa.RecordBatch.from_arrays(
        [pa.array(groups & ((1 << BUCKET_BITS) - 1), pa.int32()), named.take(pa.array(groups >> BUCKET_BITS)).cast(pa.string()),
         pa.array(np.full(len(groups), words, np.int32)), pc.binary_join(lists[0], "\n"), lists[1]], ["bucket", "lang", "words", "phrases", "n"])


def phrase_counts(docs: DataFrame, folder: str, longest: int, at_least: int) -> DataFrame:
    """(lang, phrase, words, f) for the phrases of up to ``longest`` words that occur
    ``at_least`` times in all documents (lang, text), and for the phrase of no words."""
    bits, width = frequent_filter(docs, folder, longest, at_least)
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            return count_phrases(in_lang, words, [tuple(map(np.concatenate, zip(*p))) for p in places])

        in_lang, words, places, size = [], [], [[] for _ in range(longest)], 0
        for langs, texts in text_pieces(batches):
            letters, bounds, row, piece = split_words(texts)
            if not len(row):
                continue
            for begin, (at, hashes) in zip(places, hash_phrases(langs, letters, bounds, row, piece, longest)):
                for bit in range(2):
                    kept = has_bit(known.value, filter_places(hashes, width)[bit])
                    at, hashes = at[kept], hashes[kept]
                begin.append((at + size, (hashes >> np.uint64(HASH_BITS - BUCKET_BITS)).astype(np.int16)))
            words.append(pa.Array.from_buffers(pa.large_string(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode())
            in_lang.append(langs.dictionary_encode().take(pa.array(row)))
            size += len(row)
            if size >= HELD_WORDS:
                yield from counted()
                in_lang, words, places, size = [], [], [[] for _ in range(longest)], 0
        if size:
            yield from counted()

    def add_up(bucket: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(bucket["phrases"].combine_chunks(), "\n")
        row = pc.list_parent_indices(phrases)
        each = pa.table({"lang": bucket["lang"].take(row), "phrase": phrases.flatten(), "words": bucket["words"].take(row),
                         "n": pc.list_flatten(bucket["n"])})
        total = each.group_by(["lang", "phrase", "words"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "words", "f"])
        return total.filter((pc.field("words") == 0) | (pc.field("f") >= at_least))

    return (docs.mapInArrow(count, "bucket int, lang string, words int, phrases string, n array<long>")
            .groupBy("bucket").applyInArrow(add_up, "lang string, phrase string, words int, f long"))


def score_phrases(counts: DataFrame, share: int) -> DataFrame:
    """Scores of the phrases of two or more words in ``counts`` (lang, phrase, words, f)."""
    cut = lambda first, n: F.array_join(F.slice("parts", first, n), " ")
    phrases = counts.filter(F.col("words") > 1).withColumn("parts", F.split("phrase", " "))
    # Phrases inside a longer one that is at least ``share`` percent as frequent.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: cut(at, n))))
    inner = (phrases.filter(F.col("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("f").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = (phrases.join(inner, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(share) * F.col("f"))))
    cuts = free.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), cut(F.lit(1), k).alias("first"), cut(k + 1, F.col("words")).alias("rest")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.expr("(1000000BD * a15 * a15) div (l15 * r15)")
    scored = cuts.withColumns({"a15": exact("a"), "l15": exact("l"), "r15": exact("r")}).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("at"))
    return lowest.select("lang", "phrase", "a", "at.l", "at.r", "at.score")


def mine_phrases(docs: DataFrame, folder: str, longest: int = 3, at_least: int = 10, top: int = 2000, share: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language of ``docs`` (lang, text).

    A phrase occurs ``a`` times.  Cut in two, its parts occur ``l`` and ``r`` times, overlaps
    included, and the cut with the lowest a*a/(l*r), in millionths, gives the ``score``.
    Phrases below ``at_least`` occurrences are left out, as are those inside a longer phrase
    that is at least ``share`` percent as frequent.  ``n`` counts all words of the language.

    A null text counts as empty and a null language as ``und``.  Repeated rows count each.
    An empty table gives an empty result.  What is counted is written below ``folder``."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrase_counts(docs, folder, longest, max(at_least, 1)).write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    totals = counts.filter(F.col("words") == 0).select("lang", F.col("f").alias("n"))
    scored = score_phrases(counts.filter(F.col("words") > 0), share)
    # The best of a language are among the best of each part of it.
    for part in (["lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))], ["lang"]):
        order = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def run_mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language of the documents that hold together most."""
    return mine_phrases(read_table(spark, sf_dir, "documents"), run_folder(spark, "phrases"))
