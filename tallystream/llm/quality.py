"""Document quality: averaged subword embeddings with a softmax output, trained in numpy by Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.learning import Hashed, begin, labelled, learn_from_all, packed
from tallystream.llm.text import (
    Adagrad, TrainingWords, WordVectors, fold, in_parts, portions, sums_by, utf8,
)

N_GRAMS = (2, 4)
DIMENSIONS, EPOCHS, BATCH = 16, 3, 32
SPREAD = 0.1  # of the parameters before training
CHUNK = 200_000  # words averaged at a time
AGAIN = b"\x00again"  # stands for a word that repeats the one before it


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, case and punctuation kept; a direct repeat becomes one mark."""
    words = in_parts(text.split())
    return words[:1] + [AGAIN if a == b else b for a, b in zip(words, words[1:])]


@dataclass
class Embeddings(Hashed):
    """Learned vectors of hashed word and character n-gram features, and the softmax layer over them."""

    features: np.ndarray  # by hash bucket
    table: np.ndarray
    out: np.ndarray  # (dimensions, classes)
    bias: np.ndarray
    steps: Adagrad | None = None  # while it learns

    def others(self) -> dict[str, np.ndarray]:
        """All parameters but the word vectors."""
        return {"out": self.out, "bias": self.bias}

    def chances(self, means: np.ndarray) -> np.ndarray:
        values = means @ self.out + self.bias
        grown = np.exp(values - values.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)


def train(sample: list[tuple[str, int]], seed: int = 1) -> Embeddings | float:
    """Fit to (text, 0 or 1) rows by stochastic gradient descent; without both labels, the share of ones."""
    labels = np.array([row[1] for row in sample], np.int64)
    if len(set(labels.tolist())) < 2:
        return float(labels.mean()) if len(labels) else 0.5
    rng = np.random.default_rng(seed)
    words = TrainingWords((words_of(row[0].encode()) for row in sample), N_GRAMS)
    model = Embeddings(
        words.features, rng.normal(0, SPREAD, (words.count + 1, DIMENSIONS)).astype(np.float32),
        rng.normal(0, SPREAD, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32), Adagrad(0.05),
    )
    model.table[0] = 0
    learn(model, words, np.arange(len(labels)), labels, np.ones(len(labels), np.float32), rng, EPOCHS)
    return model


def learn(
    model: Embeddings, words: TrainingWords, fitted: np.ndarray, labels: np.ndarray, weights: np.ndarray,
    rng: np.random.Generator, epochs: int = 1,
) -> None:
    """Gradient steps over the ``fitted`` documents; ``weights`` tell how much each document counts."""
    counted = [np.unique(d, return_counts=True) for d in words.docs]
    steps, order = model.steps, fitted[[len(words.docs[d]) > 0 for d in fitted]]
    for _ in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            used = np.concatenate([counted[d][0] for d in batch])
            share = np.concatenate([counted[d][1] / len(words.docs[d]) for d in batch]).astype(np.float32)
            sizes = np.array([len(counted[d][0]) for d in batch])
            vectors = words.vectors(model.table, used)
            means = np.add.reduceat(vectors * share[:, None], np.cumsum(sizes) - sizes)
            error = (model.chances(means) - np.eye(2)[labels[batch]]) * weights[batch, None] / len(batch)
            back = np.repeat(error @ model.out.T, sizes, axis=0) * share[:, None]
            flat, _ = words.spread(used)
            each = words.sizes[used]
            touched, total = sums_by(flat, np.repeat((back / each[:, None]).astype(np.float32), each, axis=0))
            total[touched == 0] = 0
            steps.step("out", model.out, (means.T @ error).astype(np.float32))
            steps.step("bias", model.bias, error.sum(axis=0).astype(np.float32))
            steps.step("table", model.table, total, touched)


class Scorer:
    """The chance of label 1 for whole texts, a bounded number of words at a time."""

    def __init__(self, model: Embeddings):
        self.model, self.words = model, WordVectors(model.features, model.table, N_GRAMS)

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        sums, sizes = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
        for pieces in portions(texts, words_of, CHUNK):
            if len(self.words) > CHUNK:
                self.words.clear()
            self.words.learn(set().union(*(words for _, words in pieces)))
            for n, words in pieces:
                sums[n] += self.words.matrix[self.words.rows(words)].sum(axis=0)
                sizes[n] += len(words)
        return self.model.chances(sums / np.maximum(sizes, 1)[:, None])[:, 1]


def _scores(sent):
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)
        for texts in batches:
            yield pa.array(scorer(utf8(texts)).astype(float), pa.float64())

    return scores


def score(docs: DataFrame, labels: DataFrame, per_class: int = 3_000) -> DataFrame:
    """``docs`` with quality_score: how likely label 1 is, from 0 to 1, by the whole text alone.

    Learns from every labelled document: it begins with about ``per_class`` of each class, and if there are
    more, Spark tasks go on with all of them. ``docs`` needs doc_id, text and lang (read only while
    learning), ``labels`` doc_id and quality; other columns are kept.
    Null and empty texts get the score of a text without words; without labels of both kinds every
    score is the share of ones (0.5 without any). Repeated rows get equal scores.
    """
    fit = lambda first: train([(text, label) for text, _, label in first])
    model, weights, whole = begin(docs, labels, "quality", per_class, fit)
    if isinstance(model, float):
        return docs.withColumn("quality_score", F.lit(model))
    if not whole:
        known = labelled(docs, labels, "quality", packed("text").alias("text"))
        learn_from_all(model, known, words_of, N_GRAMS, learn, SPREAD, weights)
    sent = docs.sparkSession.sparkContext.broadcast(replace(model, steps=None))
    return docs.withColumn("quality_score", _scores(sent)("text"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one third set aside for tests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    return score(docs, labels).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
