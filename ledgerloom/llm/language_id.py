"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import arrow_column, bounded_sample, fold, free_name
from ledgerloom.sources.tables import read_table

BUCKETS = 1 << 16
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
#: n-grams scored at once; bounds the memory of a batch with very long texts.
BLOCK = 1 << 20


def gram_ids(text: str) -> np.ndarray:
    """Hash buckets of all character 1-, 2- and 3-grams of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (codes[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (codes[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
    return np.concatenate((one, two, three)) >> np.uint32(16)


def has_letter(texts: pa.Array) -> pa.Array:
    return pa.array([bool(text and LETTER.search(text)) for text in texts.to_pylist()], pa.bool_())


@dataclass
class LanguageModel:
    """Languages, their log priors, and a (bucket, language) matrix of log probabilities."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, best
        rows: list[int] = []
        parts: list[np.ndarray] = []
        waiting = 0

        def flush() -> None:
            starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
            total = np.add.reduceat(self.weights[np.concatenate(parts)], starts, axis=0, dtype=np.float64)
            total += self.prior
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            for row, choice, p in zip(rows, odds.argmax(axis=1), odds.max(axis=1)):
                names[row], best[row] = self.languages[choice], p

        for row, text in enumerate(texts):
            if text and LETTER.search(text):
                rows.append(row)
                parts.append(gram_ids(text))
                waiting += len(parts[-1])
                if waiting >= BLOCK:
                    flush()
                    rows, parts, waiting = [], [], 0
        if parts:
            flush()
        return names, best


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", max_documents: int = 60_000) -> LanguageModel:
    """Fit the model on rows with a text and a language.

    ``max_documents`` bounds the training sample; larger inputs are sampled by a
    hash of ``key``, each language alike.  Tasks count n-grams per language before the shuffle, and the
    driver receives one count per language and bucket."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sample = bounded_sample(rows.select(key, lang, text), key, max_documents, group=lang).select(lang, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if LETTER.search(body):
                    grams.setdefault(name, np.zeros(BUCKETS, np.int64))
                    grams[name] += np.bincount(gram_ids(body), minlength=BUCKETS)
                    documents[name] = documents.get(name, 0) + 1
        for name, counts in grams.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({
                "lang": pa.array([name] * (len(used) + 1)),
                "bucket": pa.array(np.append(used, -1).astype(np.int32)),
                "n": pa.array(np.append(counts[used], documents[name]))})

    counted = (sample.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    documents = np.zeros(len(languages))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for k, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        documents[k] = own.loc[own["bucket"] < 0, "n"].sum()
        own = own[own["bucket"] >= 0]
        counts[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    prior = np.log(documents / documents.sum()) if languages else documents
    return LanguageModel(languages, prior, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def with_language(rows: DataFrame, model: LanguageModel, text: str = "text",
                  lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``rows`` with the predicted language of the whole text and its posterior.

    Null texts and texts without a letter get ``und`` and score 0, as do all rows
    if the model saw no labelled text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, best = shared.value.score(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best)], ["lang", "score"])

    found = arrow_column(predict, "lang string, score double", F.col(text))
    both = free_name(rows, "_found")
    return (rows.withColumn(both, found)
            .withColumns({lang_pred: F.col(f"{both}.lang"), score: F.col(f"{both}.score")}).drop(both))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents written in some language; those without one go.

    Documents without any label teach no language; then all texts with a letter stay."""
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    if not model.languages:
        return docs.where(arrow_column(has_letter, "boolean", F.col("text")))
    lang, score = free_name(docs, "_lang"), free_name(docs, "_score")
    return with_language(docs, model, lang_pred=lang, score=score).where(F.col(lang) != UNDETERMINED).select(*docs.columns)


def run_identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    return (with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))
