"""Finding benchmark passages in documents: a set join on word windows, filtered by their rarest word."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.text import alnum_words, checkpointed, own_name, utf8
from tallystream.sources.tables import stage

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
MARKS = 1 << 22  # places that texts with a passage are hashed to, which bounds what is sent to all workers
_FOUND = pa.schema([("text_key", pa.string()), ("spans", _SPAN), ("numbers", pa.list_(pa.int64()))])


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(window, item_id): every run of ``size`` words of each item; a shorter item is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for item_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = alnum_words(text or b"")
                for at in range(max(1, len(words) - size + 1) if words else 0):
                    rows.add((b" ".join(words[at : at + size]), item_id))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["window", "item_id"])

    plain = items.select(F.col("item_id").cast("string"), "text").dropna(subset=["item_id"])
    return plain.mapInArrow(cut, "window binary, item_id string").distinct()


def _word_counts(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                found.update(filter(sent.value.__contains__, alnum_words(text or b"")))
        yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    totals = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in totals.collect()}


class WindowIndex:
    """Windows listed under their rarest word, with that word's place in the window.

    Every word of a window must occur, so one word is prefix enough; the rarest gives the fewest
    candidates.
    """

    def __init__(self, windows: dict[bytes, int], counts: dict[bytes, int]):
        self.by_word: dict[bytes, list] = defaultdict(list)
        for window, number in windows.items():
            words = window.split(b" ")
            at = min(range(len(words)), key=lambda k: (counts.get(words[k], 0), words[k], k))
            self.by_word[words[at]].append((at, words, number))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word spans covered by any window, in order and merged, and the numbers of these windows."""
        found, numbers, index = [], set(), self.by_word
        for place, word in enumerate(words):
            if word in index:
                for at, window, number in index[word]:
                    start, stop = place - at, place - at + len(window)
                    # Length and position bounds first, then the exact words.
                    if start >= 0 and stop <= len(words) and words[start:stop] == window:
                        found.append((start, stop))
                        numbers.add(number)
        return merged(found), numbers


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _search(docs: DataFrame, windows: dict[bytes, int]) -> DataFrame:
    """(text_key, spans, numbers) for every text that has any of the numbered windows."""
    counts = _word_counts(docs, {word for window in windows for word in window.split(b" ")})
    index = docs.sparkSession.sparkContext.broadcast(WindowIndex(windows, counts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                spans, numbers = index.value.find(alnum_words(text or b""))
                if spans:
                    rows.append({"text_key": key, "spans": [{"start": a, "stop": b} for a, b in spans], "numbers": list(numbers)})
            yield pa.RecordBatch.from_pylist(rows, _FOUND)

    return docs.select(_text_key(), "text").mapInArrow(search, f"text_key string, spans {SPANS.simpleString()}, numbers array<long>")


def _text_key() -> Column:
    return F.sha2("text", 256).alias("text_key")


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS))


@F.arrow_udf(SPANS)
def _merged_spans(found: pa.Array) -> pa.Array:
    rows = [merged([(s["start"], s["stop"]) for spans in row for s in spans]) for row in found.to_pylist()]
    return pa.array([[{"start": a, "stop": b} for a, b in row] for row in rows], _SPAN)


@F.arrow_udf(T.LongType())
def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(alnum_words(text or b"")) for text in utf8(texts)], pa.int64())


def passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_windows: int = 200_000) -> DataFrame:
    """(text_key, spans, items) for every different text of ``docs`` that repeats a benchmark window.

    text_key is the SHA-256 of the text. The benchmark is handled in blocks of about ``block_windows``
    distinct windows, each small enough for every worker's memory, so a benchmark of any size works. Only
    windows and their numbers are sent to the workers; which items have them is joined afterwards, as a
    window may belong to any number of items. Between blocks only what was found is kept, not the texts.
    """
    owned = checkpointed(_windows(benchmark, window_words))
    windows = checkpointed(owned.select("window").distinct().withColumn("number", F.monotonically_increasing_id()))
    blocks = windows.count() // block_windows + 1
    found = None
    for block in range(blocks):
        held = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        part = _search(docs, {bytes(r["window"]): r["number"] for r in held})
        # Copies of a text have equal results, of which one stays.
        part = checkpointed(part.groupBy("text_key").agg(F.first("spans").alias("spans"), F.first("numbers").alias("numbers")))
        found = part if found is None else found.union(part)
    items = (
        found.select("text_key", F.explode("numbers").alias("number")).join(windows, "number").join(owned, "window")
        .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    spans = found.groupBy("text_key").agg(F.collect_list("spans").alias("spans"))  # one list for each block
    return spans.join(items, "text_key").select("text_key", _merged_spans("spans").alias("spans"), "items")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_windows: int = 200_000
) -> DataFrame:
    """``docs`` with spans (word ranges that repeat a benchmark window), items (their ids) and n_words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. They are
    ranked by how often they occur in all documents. :func:`passages` says how the search runs.

    ``docs`` needs text and keeps its other columns, except that spans, items and n_words are
    replaced. Null and empty texts have no words and no hits. Items without an id or words match
    nothing; an empty benchmark leaves every document clean. Repeated rows stay repeated.
    """
    hits = stage(passages(docs, benchmark, window_words, block_windows), "benchmark-passages")
    key, found = own_name(docs, "text_key"), own_name(docs, "found")
    hits = hits.select(F.col("text_key").alias(key), F.struct("spans", "items").alias(found))
    # Only texts that share a mark with one that has a passage are moved for the join; all others stay in place.
    mark = own_name(docs, "mark")
    marked = docs.withColumn(key, _text_key()).withColumn(mark, _mark(key))
    marks = F.broadcast(hits.select(_mark(key).alias(mark)).distinct())
    moved = marked.join(marks, mark, "left_semi").join(hits, key, "left")
    clean = marked.join(marks, mark, "left_anti").withColumn(found, F.lit(None).cast(hits.schema[found].dataType))
    return moved.unionByName(clean).withColumns({
        "n_words": _count_words("text"),
        "spans": F.coalesce(F.col(found)["spans"], F.array().cast(SPANS)),
        "items": F.coalesce(F.col(found)["items"], F.array().cast("array<string>")),
    }).drop(key, found, mark)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat ten-word windows of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
