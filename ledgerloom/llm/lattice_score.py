"""Document probability under a subword lattice.

A word's probability sums over all its segmentations: the arc that spans the whole
word, weighted by the word's count, and every path of vocabulary pieces, weighted
by the pieces' unigram scores.  Both are kept per language.  A document's probability is
the sum over the languages, each weighted by its share of the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import BoundedCache, arrow_column, fold
from ledgerloom.llm.byte_bpe import RANK_FILE, read_ranks, tokenizer_file
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

#: Stands for the end of a document among the words; no word is empty.
END = b""
#: Words sent to every task; rarer ones are looked up by a join.
HEAD_WORDS = 250_000
#: Languages with counts of their own; the others share one set of counts.
MAX_LANGUAGES = 8
PRIOR_PIECES = 1000.0


class PieceLattice:
    """log10 of the summed probability of all ways to spell a word with pieces, for several
    languages.  Each piece has a probability in every language, and so has the end."""

    def __init__(self, probabilities: dict[bytes, tuple[float, ...]], end: tuple[float, ...]):
        self.pieces, self.ends = probabilities, [math.log10(p) for p in end]
        self.longest = max(map(len, probabilities), default=0)
        self.words = BoundedCache(self.forward, limit=200_000)

    def forward(self, word: bytes) -> list[float]:
        """Forward recursion over byte positions.  The pieces in the word are looked up once
        and then summed per language.  Sums are kept relative to a running logarithm, so a
        word of any length stays within range."""
        get, longest = self.pieces.get, self.longest
        into = [[(start, p) for start in range(max(0, end - longest), end) if (p := get(word[start:end])) is not None]
                for end in range(1, len(word) + 1)]
        found = []
        for language, last in enumerate(self.ends):
            sums, scale = [1.0], 0.0
            for pieces in into:
                total = 0.0
                for start, p in pieces:
                    total += sums[start] * p[language]
                sums.append(total)
                if total < 1e-200:
                    low = max(0, len(sums) - 1 - longest)
                    top = max(sums[low:])
                    sums[low:] = [s / top for s in sums[low:]]
                    scale += math.log10(top)
            found.append(math.log10(sums[-1]) + scale + last)
        return found


def _per_word_counts(languages: int):
    """(language number, text) rows to word counts per task, language and word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(languages)]

        def out() -> Iterator[pa.RecordBatch]:
            for number, own in enumerate(counts):
                if own:
                    yield pa.record_batch({"word": pa.array(list(own), pa.binary()),
                                           "language": pa.array([number] * len(own), pa.int32()),
                                           "n": pa.array(list(own.values()), pa.int64())})
                    own.clear()

        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[number].update(data.lower().split())
                counts[number][END] += 1
            if sum(map(len, counts)) > 600_000:
                yield from out()
        yield from out()

    return run


@lru_cache(maxsize=1)
def _segmenter(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=read_ranks(rank_file), special_tokens={})


def piece_lattice(words: DataFrame, rank_file: bytes, languages: int) -> PieceLattice:
    """Per language, unigram scores of the vocabulary's pieces from their use in all
    distinct words of the language.  The use in all languages counts as much as
    ``PRIOR_PIECES`` further pieces."""
    shared = words.sparkSession.sparkContext.broadcast(rank_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, used = _segmenter(shared.value), [Counter() for _ in range(languages)]
        for batch in batches:
            for word, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pieces = [*encoding.encode_ordinary(word.decode("utf-8", "replace")), -1]
                for number, n in enumerate(counts):
                    if n:
                        used[number].update(pieces)
        for number, own in enumerate(used):
            yield pa.record_batch({"language": pa.array([number] * len(own), pa.int32()),
                                   "piece": pa.array(list(own), pa.int64()), "n": pa.array(list(own.values()), pa.int64())})

    counted = (words.select("word", "by_language").mapInArrow(count, "language int, piece long, n long")
               .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas())
    pieces = read_ranks(rank_file)

    def shares(own: dict[int, int], prior: dict[int, float], strength: float) -> dict[int, float]:
        total = sum(own.values()) + strength
        return {rank: (own.get(rank, 0) + strength * prior[rank]) / total for rank in prior}

    even = {rank: 1 / (len(pieces) + 1) for rank in [*pieces.values(), -1]}
    everywhere = shares(counted.groupby("piece")["n"].sum().to_dict(), even, 0.01 * len(even))
    scores = []
    for number in range(languages):
        own = counted[counted["language"] == number]
        scores.append(shares(dict(zip(own["piece"], own["n"])), everywhere, PRIOR_PIECES))
    in_each = lambda rank: tuple(own[rank] for own in scores)
    return PieceLattice({piece: in_each(rank) for piece, rank in pieces.items()}, in_each(-1))


class WordScores:
    """Scores of the most frequent words; the lookup is built once per Python process."""

    def __init__(self, table: pa.Table):
        self.table = table

    @cached_property
    def rows(self) -> dict[bytes, int]:
        return {word: row for row, word in enumerate(self.table.column(0).to_pylist())}

    @cached_property
    def matrix(self) -> np.ndarray:
        return np.column_stack([column.to_numpy() for column in self.table.columns[1:]])


@dataclass
class Totals:
    """Token and distinct-word counts over all training text and per language."""

    tokens: int
    distinct: int
    language_tokens: list[int]
    language_distinct: list[int]
    documents: list[int]
    discount: float

    def backoff(self, tokens: int, distinct: int) -> float:
        return self.discount * distinct / tokens if tokens else 1.0

    def word_score(self, n: Column, by_language: Column, spelled: Column, number: Column) -> Column:
        """log10 probability of a word in the numbered language: its discounted count
        there, then its discounted count anywhere, then its spelling."""
        languages = range(len(self.language_tokens))
        own = [self.backoff(self.language_tokens[k], self.language_distinct[k]) for k in languages]
        of = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), number)
        shared = self.backoff(self.tokens, self.distinct)
        direct = (F.greatest(F.get(by_language, number) - self.discount, F.lit(0.0)) / of(max(t, 1) for t in self.language_tokens)
                  + of(own) * F.greatest(n - self.discount, F.lit(0.0)) / max(self.tokens, 1))
        return (F.when(direct > 0, F.log10(direct + of(own) * shared * F.pow(F.lit(10.0), spelled)))
                .otherwise(spelled + F.log10(of(own) * shared)))


def count_words(docs: DataFrame, languages: list[str], text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per distinct word of ``docs`` with its count ``n`` and its counts per
    language; position 0 is for null and unlisted languages."""
    number = F.coalesce(F.array_position(F.array(*map(F.lit, languages)), F.col(lang)), F.lit(0)) if languages else F.lit(0)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    counted = docs.select(number.cast("int").alias("language"), data.alias("data")).mapInArrow(
        _per_word_counts(len(languages) + 1), "word binary, language int, n long")
    one = lambda k: F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0))
    return counted.groupBy("word").agg(F.sum("n").alias("n"),
                                       F.array(*map(one, range(len(languages) + 1))).alias("by_language"))


def totals_of(words: DataFrame, languages: int) -> Totals:
    row = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2),
        F.array(*[F.coalesce(F.sum(F.col("by_language")[k]), F.lit(0)) for k in range(languages)]),
        F.array(*[F.count_if(F.col("by_language")[k] > 0) for k in range(languages)]),
        F.array(*[F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("by_language")[k])), F.lit(0))
                  for k in range(languages)])).first()
    tokens, distinct, once, twice, by_tokens, by_distinct, documents = row
    return Totals(tokens, distinct, by_tokens, by_distinct, documents, (once + 1) / (once + 2 * twice + 2))


def frequent_words(words: DataFrame, limit: int) -> int:
    """The smallest count that at most ``limit`` words reach."""
    steps = (words.groupBy(F.floor(F.log(F.col("n")) * 10).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
             .orderBy(F.desc("step")).collect())
    reached, least = 0, 1 << 62
    for step in steps:
        reached += step["words"]
        if reached > limit:
            break
        least = step["least"]
    return least


def score_documents(docs: DataFrame, training: DataFrame, rank_file: bytes, folder: str,
                    text: str = "text", lang: str = "lang", head_words: int = HEAD_WORDS) -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word unigram) and ``score`` (this model), both as log10.

    Tokens are the runs of text between ASCII white space, with A-Z lower-cased, and
    one end per document; null and empty texts consist of the end alone.  Counts
    cover all of ``training``.  Tasks hold the ``head_words`` most frequent words;
    the rest of each document is joined with the full word table, written below
    ``folder``.  An empty training table leaves spellings as the only evidence."""
    spark = docs.sparkSession
    found = training.where(F.col(lang).isNotNull()).groupBy(lang).count().orderBy(F.desc("count"), lang).limit(MAX_LANGUAGES)
    languages = [row[0] for row in found.collect()]
    k_all = range(len(languages) + 1)
    count_words(training, languages, text, lang).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = totals_of(counts, len(languages) + 1)
    lattice = spark.sparkContext.broadcast(piece_lattice(counts, rank_file, len(languages) + 1))
    least = frequent_words(counts, head_words)

    def spell(words: pa.Array) -> pa.Array:
        spelled = np.array([lattice.value.words[w] for w in words.to_pylist()]).reshape(-1, len(k_all))
        return pa.StructArray.from_arrays([pa.array(spelled[:, k]) for k in k_all], [f"language_{k}" for k in k_all])

    def scored(rows: DataFrame) -> DataFrame:
        """``rows`` with the baseline's score of each word and its score in every language."""
        kind = ", ".join(f"language_{k} double" for k in k_all)
        n = F.coalesce("n", F.lit(0))
        by_language = F.coalesce("by_language", F.array(*[F.lit(0).cast("long") for _ in k_all]))
        return rows.withColumn("spelled", arrow_column(spell, kind, F.col("word"))).withColumns({
            "base": F.log10(n + 0.1),
            **{f"language_{k}": totals.word_score(n, by_language, F.col(f"spelled.language_{k}"), F.lit(k)) for k in k_all}})

    in_languages = [f"language_{k}" for k in k_all]
    head = spark.sparkContext.broadcast(WordScores(
        scored(counts.where(F.col("n") >= least)).select("word", "base", *in_languages).toArrow()))
    documents = sum(totals.documents)
    prior = np.log10([(n + 0.1) / (documents + 0.1 * len(k_all)) for n in totals.documents])

    def score(texts: pa.Array) -> pa.Array:
        rows, matrix = head.value.rows, head.value.matrix
        out = []
        for data in texts.to_pylist():
            own = data.lower().split()
            own.append(END)
            at = np.fromiter(map(rows.get, own, repeat(-1)), np.int64, len(own))
            sums = matrix[at[at >= 0]].sum(axis=0)
            rest = np.flatnonzero(at < 0)
            out.append((len(own), len(own) - len(rest), sums[0], sums[1:] + prior, [own[i] for i in rest]))
        types = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.binary())]
        columns = list(zip(*out)) or [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["n_tokens", "known", "base", "scores", "rest"])

    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    kind = "n_tokens long, known long, base double, scores array<double>, rest array<binary>"
    (docs.withColumn("_head", arrow_column(score, kind, data))
     .drop(text).withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents"))
    begun = spark.read.parquet(f"{folder}/documents")
    rare = (begun.select("_row", F.explode("_head.rest").alias("word"))
            .join(counts.where(F.col("n") < least), "word", "left"))
    tail = scored(rare).groupBy("_row").agg(
        F.count("n").alias("_known"), F.sum("base").alias("_base"), F.array(*map(F.sum, in_languages)).alias("_scores"))
    # Languages are weighed here, when all words of a document have counted.
    score_in = [F.col("_head.scores")[k] + F.coalesce(F.col("_scores")[k], F.lit(0.0)) for k in k_all]
    likeliest = F.array_max(F.array(*score_in))
    any_language = likeliest + F.log10(sum((F.pow(F.lit(10.0), s - likeliest) for s in score_in), F.lit(0.0)))
    smoothed = math.log10(totals.tokens + 0.1 * (totals.distinct + 1))
    plus = lambda name, more: F.col(f"_head.{name}") + F.coalesce(more, F.lit(0))
    results = {"n_tokens": F.col("_head.n_tokens"), "n_known": plus("known", "_known"),
               "train_tokens": F.lit(totals.tokens).cast("long"),
               "base_score": plus("base", "_base") - F.col("_head.n_tokens") * smoothed, "score": any_language}
    kept = [c for c in docs.columns if c != text and c not in results]
    return begun.join(tail, "_row", "left").select(*kept, *[column.alias(name) for name, column in results.items()])


def run_score_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 10) == 0
    return score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out),
                           tokenizer_file(RANK_FILE, tokenizer_dir), run_folder(spark, "document-scores"))
