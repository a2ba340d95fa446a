"""Byte-level BPE encoding by prefix dynamic programming.

The BPE encoding of every byte prefix ends in exactly one token, and a token
sequence is an encoding if and only if each neighbouring pair is one.  Storing
that last token per prefix gives the encoding by walking back from the end,
allows exact appends, and lets an edit re-encode only its surroundings.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import BoundedCache, arrow_column, binary_array
from ledgerloom.sources.tables import read_table

#: How the public rank files split a text before encoding each part on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from the lines of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PrefixEncoder:
    """Encodes byte strings with a rank table that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.made_of: dict[int, tuple[int, int] | None] = {}

    def merge(self, data: bytes, keep: int = 1) -> list[int]:
        """Plain BPE: join the neighbours of the lowest rank, leftmost first, until
        nothing joins or ``keep`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > keep:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        if token not in self.made_of:
            data = self.tokens[token]
            self.made_of[token] = None if len(data) == 1 else tuple(self.merge(data, keep=2))
        return self.made_of[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens apart; ``before`` is -1 at the start.

        Undoing the latest merge on either side, step by step, passes every pair of
        parts that ever meet at the boundary.  One of them merges across it if its
        rank comes before the next merge of its two parts; of equal ranks, the
        leftmost merge goes first."""
        if before < 0:
            return self.merge(self.tokens[token]) == [token]
        left, right, limit = before, token, 1 << 60
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 60) < limit:
                return False
            parts = (self.halves(left) if left > right else None), (self.halves(right) if left <= right else None)
            if parts[0]:
                left, limit = parts[0][1], left
            elif parts[1]:
                right, limit = parts[1][0], right + 1
            else:
                return True

    def _grow(self, data: bytes, last: list[int]) -> Iterator[int]:
        """Append the last token of each further prefix of ``data`` to ``last``, and
        yield it.  The automaton names all tokens that end at a byte, longest first;
        the answers of ``follows`` are remembered for the pairs met lately."""
        pairs, width, end = self.pairs, len(self.tokens), len(last)
        base = max(0, end - self.longest)
        for at, (token, length) in self.endings.iter(data[base:].decode("latin-1")):
            if base + at + 1 == end:
                key = last[end - length] * width + token
                apart = pairs.get(key)
                if apart is None:
                    if len(pairs) >= 600_000:
                        pairs.clear()
                    apart = pairs[key] = self.follows(last[end - length], token)
                if apart:
                    last.append(token)
                    end += 1
                    yield token
        if end <= len(data):
            raise ValueError("the rank table lacks a single byte")

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, which holds the last token of each shorter prefix of
        ``data`` and starts with -1 for the empty one.  Appending to an encoded text
        means calling this again with the longer data."""
        for _ in self._grow(data, last):
            pass
        return last

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]``.  Prefixes are worked out anew from ``start``
        until as many tokens in a row as the longest token has bytes agree with the
        old ones; everything after that is unchanged."""
        edited = data[:start] + new + data[stop:]
        shift, fresh, same = len(new) - (stop - start), last[:start + 1], 0
        for token in self._grow(edited, fresh):
            end = len(fresh) - 1
            same = same + 1 if end > start + len(new) and token == last[end - shift] else 0
            if same >= self.longest:
                return edited, fresh + last[end - shift + 1:]
        return edited, fresh

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding, walked back from the last prefix."""
        out, end = [], len(last) - 1
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        return self.tokens_of(self.extend(data, [-1]))


class TextEncoder:
    """Encodes whole texts, each match of the split pattern separately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = PrefixEncoder(ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.parts = BoundedCache(self._part, limit=400_000)

    def _part(self, part: str) -> bytes:
        return np.array(self.encoder.encode(part.encode("utf-8", "replace")), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.encoder.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def text_encoder(rank_file: bytes) -> TextEncoder:
    """One encoder per Python process and rank file, so its caches outlive a task."""
    return TextEncoder(read_ranks(rank_file))


def with_token_ids(rows: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``rows`` with the token ids of the whole text as packed little-endian unsigned
    32-bit integers.  Null and empty texts have no ids."""
    shared = rows.sparkSession.sparkContext.broadcast(rank_file)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(shared.value)
        return binary_array(encoder.encode(t.as_py() or "") for t in texts)

    return rows.withColumn(ids, arrow_column(encode, "binary", F.col(text)))


def with_decoded_bytes(rows: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that packed token ids stand for; null ids give none."""
    shared = rows.sparkSession.sparkContext.broadcast(rank_file)

    def decode(packed: pa.Array) -> pa.Array:
        encoder = text_encoder(shared.value)
        return binary_array(encoder.decode(p.as_py() or b"") for p in packed)

    return rows.withColumn(decoded, arrow_column(decode, "binary", F.col(ids)))


def with_round_trip(rows: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids",
                    decoded: str = "decoded") -> DataFrame:
    """``with_token_ids`` followed by ``with_decoded_bytes`` in one pass, so that a task
    keeps one Python process and one batch of texts in memory instead of two."""
    shared = rows.sparkSession.sparkContext.broadcast(rank_file)

    def code(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(shared.value)
        packed = binary_array(encoder.encode(t.as_py() or "") for t in texts)
        return pa.StructArray.from_arrays([packed, binary_array(encoder.decode(p.as_py()) for p in packed)],
                                          ["ids", "decoded"])

    coded = rows.withColumn(ids, arrow_column(code, "struct<ids: binary, decoded: binary>", F.col(text)))
    return coded.withColumn(decoded, F.col(ids)["decoded"]).withColumn(ids, F.col(ids)["ids"])


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read on the Spark driver and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    ranks = tokenizer_file(RANK_FILE, tokenizer_dir)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_round_trip(docs, ranks).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
