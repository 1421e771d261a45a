"""Toxic documents: a convolutional text classifier over hashed word embeddings, trained in numpy by Spark tasks."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.learning import Hashed, begin, held_back, labelled, learn_from_all, packed
from tallystream.llm.text import (
    Adagrad, TrainingWords, WordVectors, alnum_words, fold, in_parts, portions, sums_by, utf8,
)

WIDTHS = (1, 2, 3)  # words seen by a filter
N_GRAMS = (4, 5)
DIMENSIONS, FILTERS, EPOCHS, BATCH = 16, 16, 6, 32
SPREAD = 0.3  # of the parameters before training
CHUNK = 100_000  # words convolved at a time; longer texts are cut with an overlap and pooled together
DEFAULT_THRESHOLD = 0.7
THRESHOLDS = np.arange(0.3, 0.96, 0.05)  # tried for every language


@dataclass
class Network(Hashed):
    """Filters of several widths over word vectors, the largest response of each, and a logistic output."""

    features: np.ndarray  # by hash bucket
    table: np.ndarray
    filters: dict[int, np.ndarray]  # width: (width, dimensions, filters)
    biases: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    steps: Adagrad | None = None  # while it learns

    def others(self) -> dict[str, np.ndarray]:
        """All parameters but the word vectors."""
        return {f"filter{w}": v for w, v in self.filters.items()} | {"out": self.out, "bias": self.bias, "biases": self.biases}

    def responses(self, x: np.ndarray, gaps: np.ndarray) -> list[np.ndarray]:
        """Every filter at every word. Texts are followed by zero rows, where no filter may start."""
        found = []
        for width, w in self.filters.items():
            z = x @ w[0]
            for k in range(1, width):
                z[:-k] += x[k:] @ w[k]
            z[gaps] = 0
            found.append(z)
        return found

    def pooled(self, x, starts, gaps) -> np.ndarray:
        return np.concatenate([np.maximum.reduceat(z, starts) for z in self.responses(x, gaps)], axis=1)

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(pooled + self.biases, 0) @ self.out + self.bias[0])))


def words_of(text: bytes) -> list[bytes]:
    """The words that the filters read."""
    return in_parts(alnum_words(text))


def _laid_out(docs: list[np.ndarray], none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word rows of several texts in one array, each followed by a gap; text starts; gap places."""
    gap = max(WIDTHS) - 1
    sizes = np.array([len(d) + gap for d in docs])
    starts = np.cumsum(sizes) - sizes
    words = np.concatenate([np.concatenate([d, np.full(gap, none)]) for d in docs])
    return words, starts, np.concatenate([starts + sizes - g for g in range(1, gap + 1)])


def train(sample: list[tuple[str, str | None, int]], seed: int = 1) -> Network | float:
    """Fit a network to (text, language, 0 or 1) rows; without both labels, the share of ones.

    A fifth of the texts (see :func:`learning.held_back`) is left for choosing thresholds.
    """
    labels = np.array([row[2] for row in sample], np.float32)
    if len(set(labels.tolist())) < 2:
        return float(labels.mean()) if len(labels) else 0.0
    rng = np.random.default_rng(seed)
    words = TrainingWords((words_of(row[0].encode()) for row in sample), N_GRAMS)
    normal = lambda *shape: rng.normal(0, SPREAD, shape).astype(np.float32)
    net = Network(
        words.features, normal(words.count + 1, DIMENSIONS), {w: normal(w, DIMENSIONS, FILTERS) for w in WIDTHS},
        np.zeros(FILTERS * len(WIDTHS), np.float32), normal(FILTERS * len(WIDTHS)), np.zeros(1, np.float32), Adagrad(0.05),
    )
    net.table[0] = 0
    fitted = np.flatnonzero([zlib.crc32(row[0].encode()) % 5 != 0 for row in sample])
    learn(net, words, fitted, labels, np.ones(len(labels), np.float32), rng, EPOCHS)
    return net


def learn(
    net: Network, words: TrainingWords, fitted: np.ndarray, labels: np.ndarray, weights: np.ndarray,
    rng: np.random.Generator, epochs: int = 1,
) -> None:
    """Gradient steps over the ``fitted`` documents; ``weights`` tell how much each document counts."""
    none = len(words.sizes)  # the word number of gaps
    words.sizes, words.starts = np.append(words.sizes, 1), np.append(words.starts, len(words.flat))
    words.flat = np.append(words.flat, 0)
    for _ in range(epochs):
        rng.shuffle(fitted)
        for at in range(0, len(fitted), BATCH):
            batch = fitted[at : at + BATCH]
            _step(net, words, none, batch, labels[batch], weights[batch], net.steps)


def _strongest(net: Network, vectors: np.ndarray, laid: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For every filter width, where each filter responds most in each text, CHUNK words at a time."""
    gap, every = max(WIDTHS) - 1, np.arange(FILTERS)
    places = [np.zeros((len(starts), FILTERS), np.int64) for _ in WIDTHS]
    for n, (start, end) in enumerate(zip(starts, np.append(starts[1:], len(laid)))):
        most = [np.full(FILTERS, -np.inf, np.float32) for _ in WIDTHS]
        for at in range(start, end, CHUNK):
            x = vectors.take(laid[at : min(end, at + CHUNK + gap)], axis=0)
            for place, top, z in zip(places, most, net.responses(x, np.arange(max(0, end - gap - at), len(x)))):
                best = z[:CHUNK].argmax(0)
                if end - start <= CHUNK:
                    place[n] = best + at
                    continue
                found = z[best, every]
                place[n] = np.where(found > top, best + at, place[n])
                np.maximum(top, found, out=top)
    return places


def _step(
    net: Network, words: TrainingWords, none: int, batch: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: Adagrad
) -> None:
    """One gradient step. Only the window that wins each maximum passes its gradient on."""
    laid, starts, gaps = _laid_out([words.docs[d] for d in batch], none)
    distinct = np.flatnonzero(np.bincount(laid))
    number = np.zeros(none + 1, np.int32)
    number[distinct] = np.arange(len(distinct))
    place = number[laid]
    vectors = words.vectors(net.table, distinct)
    places = _strongest(net, vectors, place, starts)
    real = [~np.isin(p, gaps) for p in places]
    windows = [[place[np.minimum(p + k, len(place) - 1)] for k in range(width)] for p, width in zip(places, net.filters)]
    best = np.concatenate([
        sum(np.einsum("bfd,df->bf", vectors[v], w[k]) for k, v in enumerate(window)) * r
        for window, r, w in zip(windows, real, net.filters.values())
    ], axis=1)
    hidden = np.maximum(best + net.biases, 0)
    error = ((net.scores(best) - labels) * weights / len(batch)).astype(np.float32)
    back = error[:, None] * net.out * (hidden > 0)
    moved_words, moved = [], []
    for n, (window, r, (width, w)) in enumerate(zip(windows, real, net.filters.items())):
        own = back[:, n * FILTERS : (n + 1) * FILTERS] * r
        for k, v in enumerate(window):
            moved_words.append(v.ravel())
            moved.append((own[:, :, None] * w[k].T).reshape(-1, DIMENSIONS))
        steps.step(f"filter{width}", w, np.stack([np.einsum("bf,bfd->df", own, vectors[v]) for v in window]))
    steps.step("out", net.out, hidden.T @ error)
    steps.step("bias", net.bias, np.array([error.sum()], np.float32))
    steps.step("biases", net.biases, back.sum(0))
    numbers, gradient = np.concatenate(moved_words), np.concatenate(moved)
    inside = np.any(gradient, axis=1)
    if inside.any():
        used, by_word = sums_by(distinct[numbers[inside]], gradient[inside])
        flat, _ = words.spread(used)
        sizes = words.sizes[used]
        touched, total = sums_by(flat, np.repeat((by_word / sizes[:, None]).astype(np.float32), sizes, axis=0))
        total[touched == 0] = 0
        steps.step("table", net.table, total, touched)


def _thresholds(known: DataFrame) -> dict[str | None, float]:
    """For every language with 20 toxic rows (lang, label, score), the threshold with the best F1; under None, that of all.

    Rows are counted by how many of the tried thresholds their scores reach.
    """
    scored = known.select("lang", (F.col("label") > 0).cast("int").alias("toxic"), "score")
    reached = sum((F.col("score") >= float(t)).cast("int") for t in THRESHOLDS)
    counts: dict[str | None, np.ndarray] = {None: np.zeros((2, len(THRESHOLDS) + 1))}
    for r in scored.groupBy("lang", "toxic", reached.alias("reached")).count().collect():
        for lang in {None, r["lang"] or None}:
            counts.setdefault(lang, np.zeros_like(counts[None]))[r["toxic"], r["reached"]] += r["count"]
    return {lang: _best_threshold(n) for lang, n in counts.items() if n[1].sum() >= (20 if lang else 1)}


def _best_threshold(counts: np.ndarray) -> float:
    """``counts`` are rows by label and number of thresholds reached."""
    clean, toxic = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
    f1 = 2 * toxic / np.maximum(1, clean + toxic + counts[1].sum())
    best = np.flatnonzero(f1 == f1.max())
    return float(THRESHOLDS[best[np.abs(THRESHOLDS[best] - DEFAULT_THRESHOLD).argmin()]])


class Scorer:
    """Scores whole texts with a network, a bounded number of words at a time."""

    def __init__(self, net: Network):
        self.net, self.words = net, WordVectors(net.features, net.table, N_GRAMS)

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        pooled = np.full((len(texts), len(self.net.out)), -np.inf, np.float32)
        for pieces in portions(texts, words_of, CHUNK, max(WIDTHS) - 1):
            if len(self.words) > 3 * CHUNK:
                self.words.clear()
            self.words.learn(set().union(*(words for _, words in pieces)))
            laid, starts, gaps = _laid_out([self.words.rows(words) for _, words in pieces], 0)
            # Filters that would start in the overlap with a text's next piece start there.
            later = [np.arange(at + CHUNK, at + len(words)) for at, (_, words) in zip(starts, pieces) if len(words) > CHUNK]
            gaps = np.concatenate([gaps, *later])
            np.maximum.at(pooled, [n for n, _ in pieces], self.net.pooled(self.words.matrix[laid], starts, gaps))
        return self.net.scores(pooled)


def score(docs: DataFrame, labels: DataFrame, per_class: int = 4_000) -> DataFrame:
    """``docs`` with toxic_score (0 to 1), toxic_threshold and toxic (score at or above threshold).

    Learns from every labelled document but a fifth, by which a threshold is chosen for each lang. Learning
    begins with about ``per_class`` documents of each class; if there are more, Spark tasks go on with all of
    them. The score uses the whole text and nothing else. ``docs`` needs doc_id, text and lang, ``labels``
    doc_id and toxic; other columns are kept, the three results are replaced. Null and empty texts get the
    score of a text without words; without labels of both kinds every score is the share of toxic labels.
    Repeated rows get equal scores.
    """
    net, weights, whole = begin(docs, labels, "toxic", per_class, train)
    if isinstance(net, float):
        scored, thresholds = docs.withColumn("toxic_score", F.lit(net)), {None: DEFAULT_THRESHOLD}
    else:
        if not whole:
            known = labelled(docs.filter(~held_back()), labels, "toxic", packed("text").alias("text"))
            learn_from_all(net, known, words_of, N_GRAMS, learn, SPREAD, weights)
        scores = _scores(docs.sparkSession.sparkContext.broadcast(replace(net, steps=None)))
        scored = docs.withColumn("toxic_score", scores("text"))
        judged = lambda some: labelled(some, labels, "toxic", "lang", scores("text").alias("score"))
        thresholds = _thresholds(judged(docs.filter(held_back())))
        if None not in thresholds:  # no toxic document among those held back
            thresholds = _thresholds(judged(docs))
    threshold = F.lit(thresholds.pop(None))
    for lang, value in thresholds.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return scored.withColumn("toxic_threshold", threshold).withColumn("toxic", F.expr("toxic_score >= toxic_threshold"))


def _scores(sent):
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)
        for texts in batches:
            yield pa.array(scorer(utf8(texts)).astype(float), pa.float64())

    return scores


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one third set aside for tests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    return score(docs, labels).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.7).cast("int").alias("predicted"), "toxic_threshold", "toxic",
    )
