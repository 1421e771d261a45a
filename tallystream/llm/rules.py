"""Quality rules by compression: repetitive and incompressible texts fall outside the usual zstandard ratios."""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.text import own_name, utf8

CHUNK = 4_096  # bytes of a chunk
# Ratios that no corpus makes acceptable lie outside these limits of plain to compressed size for texts up to so many bytes. Short texts hardly
# shrink, long prose shrinks two- to fourfold; listings and loops shrink far more, noise hardly.
LIMITS = (
    (64, 0.0, 3.0), (256, 0.7, 3.0), (1_024, 1.15, 3.2), (4_096, 1.4, 4.0), (16_384, 1.5, 5.0), (float("inf"), 1.55, 6.0),
)
# Within them, a ratio may differ from the median of its length class by so many times the spread, half
# the distance between the quartiles: 6 are four standard deviations of a normal distribution.
MOST_SPREADS = 6.0
LEAST_SPREAD = 0.01  # share of the median that counts as spread at least, where many texts are copies
LEAST_TEXTS = 100  # classes of fewer texts or chunks are judged together with those of the nearest lengths
DRIFT = 0.03  # usual ratios differ by about this share from one length class to the next
STEPS = 1_000  # ratios are counted in steps of a thousandth of their natural logarithm, a tenth of a percent
# A text is also rejected if more than this share of its chunks is outside the band for their length.
BAD_CHUNKS = 0.5
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that continue a character
FOUND = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_bad_chunks long, in_band boolean"
)


Usual = dict[tuple[bool, int], tuple[float, float]]  # limits by (whole text or chunk, length class)


LARGEST_CLASS = 64  # that of texts of 4 GB


def length_class(size: int) -> int:
    """Two classes for each doubling of the size."""
    return (size * size).bit_length()


def ratios(text: bytes, compressor: zstandard.ZstdCompressor) -> list[tuple[bool, int, float]]:
    """(whole, bytes, ratio) of a text and then of each of its chunks."""
    parts = [text[at : at + CHUNK] for at in range(0, len(text), CHUNK)]
    chunks = [(False, len(part), len(part) / len(compressor.compress(part))) for part in parts]
    whole = chunks[0][2] if len(chunks) == 1 else len(text) / len(compressor.compress(text))
    return [(True, len(text), whole), *chunks]


def outside(whole: bool, size: int, ratio: float, usual: Usual) -> bool:
    low, high = next((low, high) for most, low, high in LIMITS if size <= most)
    least, most = usual.get((whole, length_class(size)), (low, high))
    return not max(low, least) <= ratio <= min(high, most)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[k:] for k in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, reached = 0, 0  # words before ``reached`` are counted
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + size - max(at, reached)
            reached = at + size
    return total


def measure(text: bytes | None, compressor: zstandard.ZstdCompressor, usual: Usual) -> tuple:
    """The values of :data:`FOUND` for one text."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip(_SPACES)]
    whole, *chunks = ratios(text, compressor) if text else [(True, 0, 1.0)]
    bad = sum(outside(*chunk, usual) for chunk in chunks)
    return (
        len(words), len(text.translate(None, _SPACES + _CONTINUED)), len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), whole[2], len(chunks), bad,
        not text or not (outside(*whole, usual) or bad > BAD_CHUNKS * len(chunks)),
    )


def _measures(usual: Usual):
    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        kinds = {"double": pa.float64(), "boolean": pa.bool_(), "long": pa.int64()}
        names, types = zip(*(f.split() for f in FOUND.split(", ")))
        for texts in batches:
            columns = zip(*(measure(text, compressor, usual) for text in utf8(texts))) if len(texts) else [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)

    return found


def usual_ratios(docs: DataFrame, min_words: int, max_repeated: float) -> Usual:
    """The limits of usual ratios, from all texts that have enough words and not too many repeated ones."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        for batch in batches:
            found = []
            for text in utf8(batch.column(0)):
                words = (text or b"").split()
                if words and len(words) >= min_words and repeated_words(words) <= max_repeated * len(words):
                    found += ((whole, length_class(size), ratio) for whole, size, ratio in ratios(text, compressor))
            columns = list(zip(*found)) or [[]] * 3
            kinds = [pa.bool_(), pa.int64(), pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["whole", "class", "ratio"])

    step = F.round(F.log("ratio") * STEPS).cast("int").alias("step")
    counts: dict[bool, dict[int, Counter]] = {True: {}, False: {}}
    # One row per length class and step: bounded by the range of lengths and ratios, whatever the number of texts.
    measures = docs.select("text").mapInArrow(measured, "whole boolean, class long, ratio double")
    for r in measures.groupBy("whole", "class", step).count().collect():
        counts[r["whole"]].setdefault(r["class"], Counter())[r["step"]] += r["count"]
    return {(whole, size): limits(*near(classes, size)) for whole, classes in counts.items() if classes for size in range(LARGEST_CLASS + 1)}


def near(classes: dict[int, Counter], size: int) -> tuple[Counter, int]:
    """The counts of a length class, with those of the nearest others until there are enough, and how far these are."""
    found, furthest = Counter(), 0
    for distance in range(LARGEST_CLASS + 1):
        for other in {size - distance, size + distance} & classes.keys():
            found.update(classes[other])
            furthest = distance
        if found.total() >= LEAST_TEXTS:
            break
    return found, furthest


def limits(steps: Counter, distance: int = 0) -> tuple[float, float]:
    """The least and the largest usual ratio, from counted ratios of texts up to ``distance`` length classes away."""
    ordered = sorted(steps)
    reached = list(accumulate(steps[s] for s in ordered))
    low, median, high = (math.exp(ordered[bisect_left(reached, q * reached[-1])] / STEPS) for q in (0.25, 0.5, 0.75))
    most = MOST_SPREADS * max((high - low) / 2, LEAST_SPREAD * median)
    wider = (1 + DRIFT) ** distance
    return (median - most) / wider, (median + most) * wider


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``docs`` with the measures of :data:`FOUND`, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated`` of them in repeated
    three-word windows. kept: neither that nor a compression ratio unusual among the texts of ``docs``
    of similar length, for the whole text or for most of its chunks. All texts are measured in a first
    pass for what is usual; lengths that few texts have are judged by the nearest lengths too. Whole texts
    are measured; words are separated by ASCII white space. ``docs`` needs text and keeps its other
    columns, except that the named results are replaced. A null text counts as empty: no words, so base_failed. Repeated rows
    get equal results.
    """
    column = own_name(docs, "found")
    found = docs.withColumn(column, _measures(usual_ratios(docs, min_words, max_repeated))("text"))
    names = [f.split()[0] for f in FOUND.split(", ")]
    return (
        found.withColumns({name: F.col(column)[name] for name in names}).drop(column)
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
    )


def run_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "n_chunks", "n_bad_chunks",
    )
