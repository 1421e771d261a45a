"""Language identification with string kernels, Nyström landmarks and kernel ridge regression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.text import first_labelled, fold, utf8

CHUNK = 1 << 22  # bytes whose n-grams are looked up at a time
ROWS = 256  # texts judged at a time
CELLS = 1 << 24  # presence values held at a time
UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")  # also finds numbers such as ½, which are no letters
_ASCII_TO_SPACE = {c: " " for c in range(128) if not chr(c).isalpha()}


def letters(text: bytes | None) -> bytes | None:
    """A text in lower case with runs of ASCII non-letters as one space; None if it has no letter."""
    plain = text.decode("utf-8", "replace").lower() if text else ""
    if not any(char.isalpha() for found in _LETTERS.finditer(plain) for char in found[0]):
        return None
    return f" {' '.join(plain.translate(_ASCII_TO_SPACE).split(' '))} ".encode()


def n_grams(text: bytes) -> Iterator[np.ndarray]:
    """Numbers of a text's n-grams of two and of three UTF-8 bytes, a bounded part at a time."""
    for at in range(0, len(text), CHUNK):
        one = np.frombuffer(text[at : at + CHUNK + 2], np.uint8).astype(np.int32)
        two = (one[:-1] << 8) + one[1:]
        yield two
        yield (two[:-1] << 8) + one[2:] + (1 << 16)


@dataclass
class Classifier:
    """Kernel values against the landmarks, mapped to one regression value per language."""

    langs: list[str]
    grams: np.ndarray  # numbers of the n-grams that count, sorted
    landmarks: np.ndarray  # (n-grams, landmarks): presence, each landmark scaled to length 1
    weights: np.ndarray  # (landmarks, languages)
    offset: np.ndarray  # (languages)

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """Which n-grams each text has, scaled to length 1, so that products are kernel values."""
        if not hasattr(self, "place"):
            self.place = np.zeros((1 << 24) + (1 << 16), np.uint32)
            self.place[self.grams] = np.arange(1, len(self.grams) + 1)
        has = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(has, texts):
            for part in n_grams(text):
                row[self.place[part]] = 1
        has = has[:, 1:]
        return has / np.maximum(1, np.sqrt(has.sum(axis=1, keepdims=True)))

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Kernel values of the texts against the landmarks, a few texts at a time if there are many n-grams."""
        rows = max(1, CELLS // (len(self.grams) + 1))
        return np.concatenate([self.presence(texts[at : at + rows]) @ self.landmarks for at in range(0, len(texts), rows)])

    def values(self, texts: list[bytes]) -> np.ndarray:
        return self.kernel(texts) @ self.weights + self.offset


def landmark_kernel(sample: list[tuple[str, str]], landmarks: int = 128) -> Classifier | None:
    """A classifier without weights yet, from (text, language) rows; None if no row has a letter.

    Landmarks are taken from the languages in turn. n-grams of a single landmark are left out of the
    kernel: they say more about that text than about its language.
    """
    rows = [(t, lang) for text, lang in sample if (t := letters(text.encode())) is not None]
    if not rows:
        return None
    turn, order = {}, []
    for n, (_, lang) in enumerate(rows):
        turn[lang] = turn.get(lang, 0) + 1
        order.append((turn[lang], lang, n))
    chosen = [rows[n][0] for *_, n in sorted(order)[:landmarks]]
    found = np.concatenate([np.unique(np.concatenate(list(n_grams(t)))) for t in chosen])
    grams, texts_with = np.unique(found, return_counts=True)
    shared = grams[texts_with > 1] if len(chosen) > 2 else grams
    model = Classifier([], shared, np.empty(0), np.empty(0), np.empty(0))
    model.landmarks = model.presence(chosen).T
    del model.place  # every worker makes its own
    return model


def fit(model: Classifier, labelled: DataFrame, weights: dict[str, float], ridge: float = 1e-3) -> None:
    """Solve one regression per language against the others, over all rows of ``labelled`` (text, lang).

    Tasks add up the products of the texts' features in the landmarks' space; only these sums, whose size
    depends on the landmarks and languages alone, reach the driver. ``weights`` tell how much a text of
    each language counts.
    """
    size, turned = np.linalg.eigh((model.landmarks.T @ model.landmarks).astype(float))
    good = size > 1e-6 * size.max()
    to_features = turned[:, good] / np.sqrt(size[good])
    width = to_features.shape[1] + 1  # with a constant
    sent = labelled.sparkSession.sparkContext.broadcast((model, to_features))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, features = sent.value
        products, sums = np.zeros((width, width)), {}
        for batch in batches:
            rows = [(t, lang) for t, lang in zip(map(letters, utf8(batch.column(0))), batch.column(1).to_pylist()) if t is not None]
            for at in range(0, len(rows), ROWS):
                part = rows[at : at + ROWS]
                x = np.concatenate([own.kernel([t for t, _ in part]) @ features, np.ones((len(part), 1))], axis=1)
                weighted = x * np.array([weights[lang] for _, lang in part])[:, None]
                products += x.T @ weighted
                for row, (_, lang) in zip(weighted, part):
                    sums[lang] = sums.get(lang, 0) + row
        for lang, values in {None: products.ravel(), **sums}.items():
            yield pa.record_batch([pa.array([lang] * len(values), pa.string()), pa.array(range(len(values)), pa.int32()), pa.array(values)], ["lang", "cell", "value"])

    found = (
        labelled.select("text", "lang").dropna().mapInArrow(add_up, "lang string, cell int, value double")
        .groupBy("lang", "cell").agg(F.sum("value").alias("value")).collect()
    )
    model.langs = sorted({r["lang"] for r in found} - {None})
    place = {lang: n for n, lang in enumerate(model.langs)}
    products, targets = np.zeros(width * width), np.zeros((width, len(model.langs)))
    for lang, cell, value in found:
        if lang is None:
            products[cell] = value
        else:
            targets[cell, place[lang]] = value
    products = products.reshape(width, width)
    solved = np.linalg.solve(products + ridge * products[-1, -1] * np.eye(width), targets)
    model.weights, model.offset = (to_features @ solved[:-1]).astype(np.float32), solved[-1]


def _predict(sent):
    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        for texts in batches:
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            plain = [(n, t) for n, t in enumerate(map(letters, utf8(texts))) if t is not None]
            for at in range(0, len(plain) if model else 0, ROWS):
                part = plain[at : at + ROWS]
                values = model.values([t for _, t in part])
                for (n, _), best, value in zip(part, values.argmax(axis=1), values.max(axis=1)):
                    langs[n], scores[n] = model.langs[best], min(1.0, max(0.0, value))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict


def identify(docs: DataFrame, labelled: DataFrame, per_language: int = 500) -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1), judged from the whole text alone.

    Learns from every row of ``labelled`` (doc_id, text, lang) with a text and a language, each language
    counting as ``per_language`` rows at most. The landmarks are among that many rows of each. A null text, a text without letters, and every
    text when nothing could be learned, is ``und`` with score 0. ``docs`` needs text; its other
    columns are kept, the two results are replaced. Repeated rows get equal results.
    """
    first, weights, _ = first_labelled(labelled, labelled.select("doc_id", "lang"), "lang", per_language)
    model = landmark_kernel([(text, lang) for text, _, lang in first])
    if model:
        fit(model, labelled.dropna(subset=["doc_id"]), weights)
    model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("_found", _predict(model)("text")).withColumns(
        {"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}
    ).drop("_found")


def run_identify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds not set aside for tests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), docs.filter(fold("doc_id", 3) != 1))
    return found.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
