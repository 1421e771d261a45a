"""Word splitting, labelled documents and hashed word features shared by the text operators."""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.session import run_dir, shared_dir

# ASCII letters in lower case, everything else that is not an ASCII letter, digit or part of a
# non-ASCII character turned into a space.
_ALNUM_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

BUCKETS = 1 << 22  # places that word features are hashed to; 0 is not used
SLICE = 20_000  # words whose features are worked out at a time


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def own_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened so that no column of ``df`` is called the same."""
    return name + "_" * max(map(len, df.columns))


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """The rows of ``df``, written once to the cluster's shared folder in buckets of ``key``.

    Later grouping by ``key`` reads the buckets as they are, without a shuffle. The table's name is dropped
    from the catalog again; its files stay.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    table = f"{name}_{path[-12:]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))  # with fewer, Spark would shuffle all the same
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string array."""
    return texts.cast(pa.binary()).to_pylist()


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_ALNUM_LOWER).split()


def in_parts(words: list[bytes]) -> list[bytes]:
    """The words, with those of over 64 bytes as overlapping parts of 20 characters.

    Texts without spaces between words are one long word each; cut like this, a phrase of up to ten
    characters lies whole in some part.
    """
    if not words or max(map(len, words)) <= 64:
        return words
    parts = []
    for word in words:
        if len(word) <= 64:
            parts.append(word)
        else:
            chars = word.decode("utf-8", "replace")
            parts += [chars[at : at + 20].encode() for at in range(0, len(chars) - 10, 10)]
    return parts


def fold(key: str, parts: int) -> Column:
    """A stable part number of a row, from the CRC-32 of its key written as text (null: -1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(-1))


def first_rows(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 50_000
) -> tuple[DataFrame, dict[object, float], bool]:
    """Where learning begins: about ``per_class`` rows (doc_id, text, lang, label) of every label value.

    They are chosen by a hash of doc_id; texts of over ``max_chars`` characters are null, so their size is
    bounded. Also returns how much a document of each label counts when learning goes on with all of them (1 on
    average), so that common labels don't drown rare ones, and whether every labelled document was chosen.
    ``docs`` needs doc_id, text and lang, ``labels`` doc_id and the label column; rows lacking an id, a label
    or a text are skipped.
    """
    known = labels.select("doc_id", F.col(label).alias("_label")).dropna()
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share, shares = F.lit(0.0), {value: min(1.0, per_class / size) for value, size in sizes.items()}
    for value, part in shares.items():
        share = F.when(F.col("_label") == F.lit(value), part).otherwise(share)
    picked = known.filter(chance < share)
    rows = (
        docs.dropna(subset=["text"])
        .select("doc_id", F.when(F.length("text") <= max_chars, F.col("text")).alias("text"), F.col("lang").alias("_lang"))
        .join(F.broadcast(picked), "doc_id")
    )
    mean = sum(sizes[value] * part for value, part in shares.items()) / max(1, sum(sizes.values()))
    return rows, {v: part / mean for v, part in shares.items()}, min(shares.values(), default=1) == 1


def in_fixed_order(rows: list) -> list[tuple[str, str | None, object]]:
    """(text, lang, label) of the rows of :func:`first_rows` that have a text, in the same order in every run."""
    short = [r for r in rows if r["text"] is not None]
    short.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"], r["text"]))
    return [(r["text"], r["_lang"], r["_label"]) for r in short]


def first_labelled(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int
) -> tuple[list[tuple[str, str | None, object]], dict[object, float], bool]:
    """The (text, lang, label) rows of :func:`first_rows`, the weights, and whether these rows are all there are."""
    chosen, weights, whole = first_rows(docs, labels, label, per_class)
    rows = chosen.collect() if weights else []
    first = in_fixed_order(rows)
    return first, weights, whole and len(first) == len(rows)


def portions(
    texts: Iterable[bytes | None], split: Callable[[bytes], list[bytes]], size: int, overlap: int = 0
) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The words of all texts in lists of about ``size`` words, as (number of the text, words) pieces.

    Texts of more than ``size`` words are cut; a piece then also has the first ``overlap`` words of
    the next one. Every text has at least one piece.
    """
    waiting, held = [], 0
    for n, text in enumerate(texts):
        words = split(text or b"")
        for at in range(0, max(1, len(words)), size):
            waiting.append((n, words[at : at + size + overlap]))
            held += len(waiting[-1][1])
            if held >= size:
                yield waiting
                waiting, held = [], 0
    if waiting:
        yield waiting


def hashed_features(words: list[bytes], n_grams: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the features of all words, one word after the other, and the word of each.

    A word's features are the word itself and its character n-grams, with marks at both ends. Words
    contain no line breaks; those of texts without spaces are cut before (see :func:`in_parts`).
    """
    marked = b"".join(b"<%b>\n" % w for w in words)
    chars = np.frombuffer(marked.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(chars == ord("\n"))
    sizes = np.diff(ends, prepend=-1)  # with the line break
    owner = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    left = ends[owner] - np.arange(len(chars))  # characters from here to the word's end
    grid = np.zeros((len(chars), n_grams[1] - n_grams[0] + 1), np.uint32)  # by first character and length
    running = np.zeros(len(chars), np.uint32)
    for n in range(1, n_grams[1] + 1):
        running = running[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :]
        if n >= n_grams[0]:
            mixed = (running ^ (running >> 15)) * np.uint32(0x2C1B3C6D + 2 * n)
            fits = (left[: len(running)] >= n) & (sizes[owner[: len(running)]] > n + 1)
            grid[: len(running), n - n_grams[0]] = np.where(fits, (mixed >> 8) % (BUCKETS - 1) + 1, 0)
    grid[ends, 0] = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % (BUCKETS - 1) + 1
    at, _ = np.nonzero(grid)
    return grid[grid > 0].astype(np.int32), owner[at]


def feature_means(table: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The mean of each word's feature vectors. A word's ``sizes`` table rows begin at ``starts`` in ``rows``.

    The first features of all words are added up, then the second ones, and so on.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    sums = table.take(rows[starts], axis=0)
    for n, having in enumerate(len(sizes) - np.bincount(sizes).cumsum()[1:-1], 1):
        sums[:having] += table.take(rows[starts[:having] + n], axis=0)
    means = np.empty_like(sums)
    means[order] = sums / sizes[:, None].astype(np.float32)
    return means


class WordVectors:
    """Vectors of the words met so far, as rows of a growing matrix; each is computed once.

    A word's vector is the mean of the learned vectors of its hashed features. Features never met
    in training are left out. Row 0 is the zero vector, which the empty word has.
    """

    def __init__(self, features: np.ndarray, table: np.ndarray, n_grams: tuple[int, int]):
        self.features, self.table, self.n_grams = features, table, n_grams
        self.clear()

    def __len__(self) -> int:
        return len(self.index)

    def clear(self) -> None:
        self.index, self.matrix = {b"": 0}, np.zeros((1024, self.table.shape[1]), np.float32)

    def learn(self, words: set[bytes]) -> None:
        """Work out the vectors of all words that have none yet."""
        new = list(words.difference(self.index))
        while len(self.index) + len(new) > len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        for at in range(0, len(new), SLICE):
            some = new[at : at + SLICE]
            buckets, owner = hashed_features(some, self.n_grams)
            rows = self.features[buckets]
            rows, owner = rows[rows > 0], owner[rows > 0]
            if len(rows):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sizes = np.diff(first, append=len(owner))
                self.matrix[len(self.index) + owner[first]] = feature_means(self.table, rows, first, sizes)
            self.index.update(zip(some, range(len(self.index), len(self.index) + len(some))))

    def rows(self, words: list[bytes]) -> np.ndarray:
        """Matrix rows of words learned before."""
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


class TrainingWords:
    """Training documents as word numbers, and the hashed features of each word.

    Features met fewer than ``least`` times over (word, document) pairs, or whose buckets are not
    ``known``, are dropped; feature 0 stands for "none of them" and keeps the zero vector. ``features``
    maps hash buckets to features, ``kept`` features to buckets, and ``uses`` counts their pairs.
    """

    def __init__(
        self, docs: Iterable[list[bytes]], n_grams: tuple[int, int], least: int = 3, known: np.ndarray | None = None
    ):
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__  # a new word gets the next number
        self.docs = [np.fromiter(map(index.__getitem__, d), np.int32, len(d)) for d in docs]
        met = np.zeros(len(index) + 1, np.int32)
        for doc in self.docs:
            met[np.unique(doc)] += 1
        words, found = list(index), [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
        for at in range(0, len(words), SLICE):
            buckets, owner = hashed_features(words[at : at + SLICE], n_grams)
            found.append((buckets, owner + np.int32(at)))
        distinct, place = np.unique(np.concatenate([buckets for buckets, _ in found]), return_inverse=True)
        uses = np.bincount(place, np.concatenate([met[owner] for _, owner in found]), len(distinct))
        wanted = uses >= least
        if known is not None:
            wanted &= np.isin(distinct, known)
        self.kept, self.uses, self.count = distinct[wanted], uses[wanted], int(wanted.sum())
        numbers = np.where(wanted, np.cumsum(wanted), 0).astype(np.int32)[place]
        found = [owner for _, owner in found[1:]]
        flat, self.sizes = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64)
        for n, owner in enumerate(found):
            rows, numbers = numbers[: len(owner)], numbers[len(owner) :]
            none = np.setdiff1d(np.arange(n * SLICE, min(len(words), (n + 1) * SLICE), dtype=np.int32), owner[rows > 0])
            owner = np.concatenate([owner[rows > 0], none])
            rows = np.concatenate([rows[rows > 0], np.zeros(len(none), np.int32)])
            flat.append(rows[np.argsort(owner, kind="stable")])
            self.sizes += np.bincount(owner, minlength=len(words))
            found[n] = None
        self.flat = np.concatenate(flat)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @property
    def features(self) -> np.ndarray:
        features = np.zeros(BUCKETS, np.int32)
        features[self.kept] = np.arange(1, self.count + 1)
        return features

    def spread(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The feature rows of the given words, one word after the other, and where each word begins."""
        sizes = self.sizes[words]
        begins = np.cumsum(sizes) - sizes
        return self.flat[np.arange(sizes.sum()) + np.repeat(self.starts[words] - begins, sizes)], begins

    def vectors(self, table: np.ndarray, words: np.ndarray) -> np.ndarray:
        return feature_means(table, self.flat, self.starts[words], self.sizes[words])


def sums_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the value rows of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


class Adagrad:
    """Gradient steps with a rate per parameter that shrinks with the gradients it has seen."""

    def __init__(self, rate: float):
        self.rate, self.seen = rate, {}

    def step(self, name: str, values: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        if name not in self.seen:
            self.seen[name] = np.full_like(values, 1e-6)
        seen = self.seen[name][rows] + gradient**2
        self.seen[name][rows] = seen
        values[rows] -= self.rate * gradient / np.sqrt(seen)
