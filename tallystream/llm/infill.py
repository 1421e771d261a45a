"""Fill-in-the-middle examples: documents cut at line ends, with the middle moved to the end."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
EXAMPLES = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output string"


def rotate(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange ``text[start:cut]`` and ``text[cut:end]`` in place: turn both around, then the whole."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """0 and the position after each line; a last line need not end with a line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    last = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def chars(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend only on the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[4 * i : 4 * i + 4], "big") for i in range(4)]


def rearrange(text: bytes, numbers: list[int], share: int, suffix_first: int) -> tuple:
    """(lines, form, prefix_chars, middle_chars, output) of one document."""
    ends = line_ends(text)
    n = len(ends) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= share:
        return n, "plain", None, None, text
    first, second = sorted(int(ends[h % (n + 1)]) for h in numbers[:2])
    sizes = chars(text[:first]), chars(text[first:second])
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    if numbers[3] % 100 < suffix_first:
        rotate(out, 0, suffix, len(out))  # the suffix goes before the prefix and the middle
        return n, "spm", *sizes, bytes(out)
    rotate(out, middle, suffix, len(out))  # the suffix goes before the middle
    return n, "psm", *sizes, bytes(out)


def restored(output: bytes, form: str) -> bytes:
    """The document that :func:`rearrange` made ``output`` from."""
    if form == "plain":
        return output
    text = bytearray(output)
    if form == "spm":
        rotate(text, 0, text.index(PREFIX), len(text))
    else:
        start = text.index(SUFFIX)
        rotate(text, start, text.index(MIDDLE), len(text))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(mark)
        del text[at : at + len(mark)]
    return bytes(text)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): one training example per document.

    A document is cut at two of its line ends, chosen by a hash of ``seed`` and doc_id, into prefix,
    middle and suffix. The output is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form psm) or
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (spm, for ``suffix_first`` percent of the examples).
    ``share`` percent of the documents are rearranged; the others stay plain, as do empty texts and
    texts that hold one of the marks. n is the number of lines; the sizes are code points, null for
    plain ones. :func:`restore` gives the exact text back.

    Needs doc_id and text; other columns are ignored. A null text is empty. Rows without a doc_id are
    all cut by the same numbers; repeated rows give equal examples. An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema(
        [("doc_id", pa.string()), ("n", pa.int64()), ("form", pa.string()),
         ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    )

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = batch.column(1).cast(pa.binary())
            for some in range(0, len(ids), 256):  # outputs of a few documents at a time
                rows = [
                    (key, *rearrange(text.as_py() or b"", draws(key, seed), share, suffix_first))
                    for key, text in zip(ids[some : some + 256], texts[some : some + 256])
                ]
                *columns, outputs = zip(*rows)
                arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
                yield pa.record_batch([*arrays, pa.array(outputs, pa.binary()).cast(pa.string())], schema=schema)

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(examples, EXAMPLES)
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


@F.arrow_udf(T.StringType())
def restore(output: pa.Array, form: pa.Array) -> pa.Array:
    """The documents behind the columns output and form of :func:`fill_in_middle`."""
    texts = [restored(o.as_py(), f.as_py()) for o, f in zip(output.cast(pa.binary()), form)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as an example, with digests of the example and of the text restored from it."""
    examples = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore("output", "form"), 256).alias("restored_sha256"),
    )
