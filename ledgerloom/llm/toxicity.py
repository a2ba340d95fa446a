"""Toxicity scores from weak supervision.

Words and word beginnings that occur mostly in documents labelled toxic become
voters.  A generative model estimates how often each voter fires in toxic and in
clean documents and how far voters repeat each other, and turns their votes into a
posterior label per document.  A linear classifier is trained on those posteriors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import BoundedCache, arrow_column, bounded_sample, fold, free_name
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can vote; they catch inflected and compound forms.
STEMS = range(3, 9)
THRESHOLD = 0.3


def signals(word: str) -> list[str]:
    """What a word can match: itself, and its beginnings as ``stem*``."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n < len(word))]


class ToxicityModel:
    """A linear classifier: weights of the voters' hit counts and an intercept."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.voters = {voter: at for at, voter in enumerate(weights)}
        self.weights, self.intercept = np.array(list(weights.values())), intercept
        self.matches = BoundedCache(self.match)

    def match(self, word: str) -> list[int]:
        return [self.voters[s] for s in signals(word) if s in self.voters]

    def hits(self, text: str | None) -> np.ndarray:
        """How many distinct words match each voter, three at most."""
        counts = np.zeros(len(self.voters))
        for found in map(self.matches.__getitem__, set(WORD.findall((text or "").lower()))):
            for at in found:
                counts[at] += 1
        return np.minimum(counts, 3)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.hits(text) @ self.weights + self.intercept, -30, 30))))


def mine_voters(sample: DataFrame, max_voters: int) -> list[str]:
    """The words and stems most typical of toxic rows in ``sample`` (toxic, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Counter(), Counter()]

        def out() -> Iterator[pa.RecordBatch]:
            for toxic, own in enumerate(found):
                yield pa.record_batch({"toxic": pa.array([toxic] * len(own), pa.int32()),
                                       "signal": pa.array(list(own), pa.string()),
                                       "n": pa.array(list(own.values()), pa.int64())})
                own.clear()

        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {s for word in set(WORD.findall(text.lower())) if len(word) > 2 for s in signals(word)}
                found[toxic].update(own)
                if len(found[0]) + len(found[1]) > 1_000_000:
                    yield from out()
        yield from out()

    clean, toxic = sample.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not toxic:
        return []
    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    counted = (sample.mapInArrow(count, "toxic int, signal string, n long").groupBy("signal")
               .agg(of(1).alias("toxic"), of(0).alias("clean")))
    rate = (F.col("toxic") + 0.5) / (toxic + 1)
    odds = rate / ((F.col("clean") + 0.5) / (clean + 1))
    found = (counted.where((F.col("toxic") >= max(3, toxic // 100)) & (odds >= 12))
             .orderBy(F.desc(rate * F.log(odds)), "signal").limit(max_voters))
    return [row["signal"] for row in found.collect()]


def posterior_labels(votes: np.ndarray, rows: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probability that a document is toxic, per distinct row of a 0/1 matrix of votes;
    ``rows`` says how many documents voted that way.

    Expectation maximisation over each column's firing rates in both classes, begun
    from the first column, the human label.  Voters that agree beyond what the class
    explains share one vote: each counts by the inverse of its summed correlation."""
    posterior = 0.02 + 0.96 * votes[:, 0]
    weight = np.ones(votes.shape[1])
    for step in range(steps):
        prior = np.clip(rows @ posterior / rows.sum(), 1e-4, 1 - 1e-4)
        fires = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (rows * posterior, rows * (1 - posterior))]
        if step == steps // 2:
            rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
            spread = np.sqrt(rows @ rest ** 2 / rows.sum()) + 1e-9
            related = np.abs(rest.T @ (rest * rows[:, None])) / rows.sum() / np.outer(spread, spread)
            weight = 1 / np.maximum(np.where(related > 0.1, related, 0).sum(axis=0), 1)
        present = np.log(fires[0] / fires[1]) * weight
        absent = np.log((1 - fires[0]) / (1 - fires[1])) * weight
        odds = np.log(prior / (1 - prior)) + votes @ present + (1 - votes) @ absent
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(hits: np.ndarray, labels: np.ndarray, rows: np.ndarray, penalty: float = 0.03, steps: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps, each row counted ``rows``
    times; the last weight is the intercept."""
    x = np.column_stack([hits, np.ones(len(hits))])
    ridge = np.diag([penalty] * hits.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (rows * (labels - p)) - ridge @ w
        curve = (x * (rows * (p * (1 - p) + 1e-6))[:, None]).T @ x + ridge
        move = np.linalg.solve(curve, slope)
        w = w + move * min(1, 4 / (np.abs(move).max() + 1e-9))
        if np.abs(move).max() < 1e-4:
            break
    return w


def train_toxicity_model(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
                         max_documents: int = 20_000, max_voters: int = 300) -> ToxicityModel:
    """Fit the model on rows with a text and a 0/1 label.

    ``max_documents`` bounds the training sample, chosen by a hash of ``key``.  Without
    labelled toxic texts the model scores every text close to 0."""
    rows = labelled.where(F.col(toxic).isin(0, 1) & F.col(text).isNotNull())
    sample = bounded_sample(rows.select(key, toxic, text), key, max_documents)
    sample = sample.select(F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text"))
    voters = mine_voters(sample, max_voters)
    if not voters:
        return ToxicityModel({}, -6.0)
    blank = sample.sparkSession.sparkContext.broadcast(ToxicityModel(dict.fromkeys(voters, 0.0), 0.0))

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([blank.value.hits(t).astype(np.uint8).tobytes() for t in texts.to_pylist()], pa.binary())

    # Most documents match no voter, so the driver gets far fewer rows than the sample has.
    found = (sample.select("toxic", arrow_column(count, "binary", F.col("text")).alias("hits"))
             .groupBy("toxic", "hits").agg(F.count("*").alias("rows")).toPandas())
    hits = np.frombuffer(b"".join(found["hits"]), np.uint8).reshape(len(found), -1).astype(float)
    votes, rows = np.column_stack([found["toxic"].to_numpy(), hits > 0]).astype(float), found["rows"].to_numpy(float)
    *weights, intercept = fit_linear(hits, posterior_labels(votes, rows), rows).tolist()
    return ToxicityModel(dict(zip(voters, weights)), intercept)


def with_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``rows`` with the toxicity of the whole text, 0 to 1.  Null and empty texts get
    the score of a text without any toxic word."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(map(shared.value.score, texts.to_pylist()), pa.float64())

    return rows.withColumn(score, arrow_column(predict, "double", F.col(text)))


def train_on_labels(spark: SparkSession, docs: DataFrame, sf_dir: str, max_documents: int = 20_000) -> ToxicityModel:
    """The model learned from three quarters of the labelled documents, ``max_documents``
    at most.

    The sample is drawn from the labels, which bounds the broadcast; its texts are
    written once, so that no text is shuffled and training reads ``docs`` once."""
    labels = (read_table(spark, sf_dir, "labels").where((fold("doc_id", 4) != 2) & F.col("toxic").isin(0, 1))
              .select("doc_id", "toxic").distinct())
    chosen = F.broadcast(bounded_sample(labels, "doc_id", max_documents))
    folder = run_folder(spark, "toxicity-sample")
    docs.select("doc_id", "text").join(chosen, "doc_id").write.parquet(f"{folder}/labelled")
    return train_toxicity_model(spark.read.parquet(f"{folder}/labelled"), max_documents=max_documents)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the model does not find toxic.  Null and empty texts stay."""
    model, score = train_on_labels(spark, docs, sf_dir), free_name(docs, "_toxicity")
    return with_toxicity(docs, model, score=score).where(F.col(score) < THRESHOLD).select(*docs.columns)


def run_score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, train_on_labels(spark, docs, sf_dir))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
