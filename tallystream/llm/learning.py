"""Learning from every labelled document: Spark tasks go on from a common model, and what they learned is averaged."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallystream.llm.text import BUCKETS, TrainingWords, first_rows, in_fixed_order, sums_by, utf8

SLICE = 4_000_000  # bytes of text that a task learns from at a time
ROWS = 500  # documents taken out of a batch, and
BLOCK = 1 << 14  # hash buckets whose learned vectors are sent and averaged at a time
LEAST = 3  # (word, document) pairs that a feature must be met in, over all documents


class Hashed:
    """A model whose ``features`` give the table row of every hash bucket. Only buckets in use are pickled."""

    def __getstate__(self) -> dict:
        buckets = np.flatnonzero(self.features).astype(np.int32)
        return self.__dict__ | {"features": (buckets, self.features[buckets])}

    def __setstate__(self, state: dict) -> None:
        buckets, rows = state["features"]
        self.__dict__.update(state, features=np.zeros(BUCKETS, np.int32))
        self.features[buckets] = rows


def held_back() -> Column:
    """Whether a row of labelled documents is one of the fifth that thresholds are chosen by, not learned from."""
    return F.crc32(F.col("text").cast("binary")) % 5 == 0


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Compressed texts, which take two thirds of the space that Spark's own compression leaves when rows are moved."""
    return pa.array([pa.compress(text, "zstd", asbytes=True) for text in utf8(texts)], pa.binary())


def _unpacked(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string array or of :func:`packed` texts."""
    if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type):
        return utf8(texts)
    return [pa.CompressedInputStream(pa.BufferReader(text), "zstd").read() for text in texts.to_pylist()]


def labelled(docs: DataFrame, labels: DataFrame, label: str, *columns: Column | str) -> DataFrame:
    """doc_id, label and ``columns`` of every labelled document; rows lacking an id, a label or a text are skipped.

    The columns are worked out where the documents are, and only they are moved to the labels.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    return docs.dropna(subset=["text"]).select("doc_id", *columns).join(known.hint("merge"), "doc_id")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffled rows on the cluster's disks."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def begin(docs: DataFrame, labels: DataFrame, label: str, per_class: int, train: Callable) -> tuple[object, dict, bool]:
    """What ``train`` makes of the first labelled documents, with the last two results of :func:`first_labelled`.

    One Spark task reads these documents and trains, so the caller's process only receives the model.
    """
    chosen, weights, whole = first_rows(docs, labels, label, per_class)
    if not weights:
        return train([]), weights, True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        first = in_fixed_order(rows)
        yield pa.record_batch([pa.array([pickle.dumps(train(first))], pa.binary()), pa.array([len(first) == len(rows)])], ["model", "short"])

    found = chosen.repartition(1).mapInArrow(run, "model binary, short boolean").toArrow()
    if not len(found):  # Spark runs no task over tables that it knows to be empty
        return train([]), weights, True
    return pickle.loads(found["model"][0].as_buffer()), weights, whole and found["short"][0].as_py()


def first_vectors(buckets: np.ndarray, dimensions: int, spread: float) -> np.ndarray:
    """Random vectors that depend on the bucket alone, so that a new feature starts alike in all tasks."""
    mixed = buckets.astype(np.uint32)[:, None] * np.uint32(0x9E3779B1) + np.arange(1, dimensions + 1, dtype=np.uint32) * np.uint32(0x85EBCA6B)
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        mixed = (mixed ^ (mixed >> np.uint32(shift))) * np.uint32(factor)
    return ((mixed / 2.0**32 - 0.5) * math.sqrt(12) * spread).astype(np.float32)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts and labels, about SLICE bytes at a time."""
    texts, labels, held = [], [], 0
    for some in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
        for text, label in zip(_unpacked(some.column(0)), some.column(1).to_pylist()):
            texts.append(text)
            labels.append(label)
            held += len(text)
            if held >= SLICE:
                yield texts, np.array(labels)
                texts, labels, held = [], [], 0
    if texts:
        yield texts, np.array(labels)


def _take_up(model, words: TrainingWords, uses: np.ndarray, spread: float) -> np.ndarray:
    """Give the words' features rows in the model's table, new ones included; returns the uses of every row."""
    new, size, used = words.kept[model.features[words.kept] == 0], model.table.shape[1], len(uses)
    seen = model.steps.seen.setdefault("table", np.full_like(model.table, 1e-6))
    if used + len(new) > len(model.table):  # room for half as many again, so that tables are rarely copied
        room = ((used + len(new)) * 3 // 2 - len(model.table), size)
        model.steps.seen["table"] = np.concatenate([seen, np.full(room, 1e-6, np.float32)])
        model.table = np.concatenate([model.table, np.zeros(room, np.float32)])
    model.features[new] = np.arange(used, used + len(new))
    model.table[used : used + len(new)] = first_vectors(new, size, spread)
    rows = model.features[words.kept]
    words.flat = np.append(np.int32(0), rows)[words.flat]
    uses = np.append(uses, np.zeros(len(new), np.int64))
    uses[rows] += words.uses.astype(np.int64)
    return uses


def learn_from_all(
    model, documents: DataFrame, words_of: Callable, n_grams: tuple[int, int], learn: Callable, spread: float,
    weights: dict[int, float],
) -> None:
    """Go on learning from all ``documents`` (text, as it is or :func:`packed`, and label), each met once.

    Every task starts from ``model`` and calls ``learn`` with its own copy, one slice of its documents after
    the other. The model then becomes the average of the copies: a feature counts by how often a task met it,
    everything else by the task's documents. ``weights`` tell how much a document of each label counts.
    There are no more tasks than the cluster runs at once: each sends all features that it met, so what is
    shuffled grows with the tasks and the vocabulary, not with the documents.

    A model has ``features`` (table rows by hash bucket), ``table``, ``steps`` and ``others()``, its further
    parameters by name. Its size is bounded by the number of buckets, however many documents there are.
    """
    spark = documents.sparkSession
    size, sent = model.table.shape[1], spark.sparkContext.broadcast(pickle.dumps(model))

    def sent_rows(block: int, keys: np.ndarray, met: np.ndarray, learned: np.ndarray) -> pa.RecordBatch:
        columns = [keys.astype(np.int32), met.astype(np.int64), learned.astype(np.float32).ravel()]
        return pa.record_batch([pa.array([block], pa.int32()), *(pa.array([c]) for c in columns)], ["block", "keys", "met", "learned"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, read, uses = None, np.random.default_rng(1), 0, None
        for texts, labels in _slices(batches):
            if own is None:
                own = pickle.loads(sent.value)
                uses = np.zeros(len(own.table), np.int64)
            words = TrainingWords(map(words_of, texts), n_grams, 1)
            uses = _take_up(own, words, uses, spread)
            counts = np.array([weights[label] for label in labels.tolist()], np.float32)
            learn(own, words, np.arange(len(texts)), labels, counts, rng)
            read += len(texts)
        if own is not None:
            flat = np.concatenate([v.ravel() for v in own.others().values()])
            flat = np.pad(flat, (0, -len(flat) % size)).reshape(-1, size)
            yield sent_rows(-1, np.arange(len(flat)), np.full(len(flat), read), flat)
            buckets = np.flatnonzero(own.features)
            buckets = buckets[uses[own.features[buckets]] > 0]
            for block, some in enumerate(np.split(buckets, np.searchsorted(buckets, range(BLOCK, BUCKETS, BLOCK)))):
                if len(some):
                    rows = own.features[some]
                    yield sent_rows(block, some, uses[rows], own.table[rows])

    def average(copies: pa.Table) -> pa.Table:
        block = copies["block"][0].as_py()
        keys, met, learned = (pc.list_flatten(copies[name]).to_numpy() for name in ("keys", "met", "learned"))
        keys, sums = sums_by(keys, np.column_stack([met, learned.reshape(-1, size) * met[:, None].astype(float)]))
        kept = (sums[:, 0] >= LEAST) | (block < 0)
        means = (sums[kept, 1:] / sums[kept, :1]).astype(np.float32)
        return pa.table({"block": pa.array([block], pa.int32()), "keys": pa.array([keys[kept]]), "learned": pa.array([means.ravel()])})

    with _shuffles_removed(spark):
        parts = documents.select("text", "label").coalesce(spark.sparkContext.defaultParallelism)
        learned = parts.mapInArrow(run, "block int, keys array<int>, met array<long>, learned array<float>")
        found = learned.groupBy("block").applyInArrow(average, "block int, keys array<int>, learned array<float>").toArrow()
    sent.destroy()
    if len(found):
        found = found.sort_by("block")
        keys, rows = (pc.list_flatten(found[name]).to_numpy() for name in ("keys", "learned"))
        first, rows, at = len(found["keys"][0]), rows.reshape(-1, size), 0
        for part in model.others().values():
            part[...] = rows[:first].ravel()[at : at + part.size].reshape(part.shape)
            at += part.size
        model.features = np.zeros(BUCKETS, np.int32)
        model.features[keys[first:]] = np.arange(1, len(keys) - first + 1)
        model.table = np.concatenate([np.zeros((1, size), np.float32), rows[first:]])
