"""Packing tokenized documents into fixed-length training sequences with little padding."""

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm.text import checkpointed

END_OF_DOCUMENT = 0
END_OF_TEXT = "<|endoftext|>"
CACHE = 1_000_000  # words whose ids a worker remembers
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long, ids binary"
_WORDS = re.compile(r"\s*\S+|\s+")
_WIDE_SPACE = re.compile(r"\s\s")
# Latin letters with one white space before them at most, then sentence marks: two pre-tokens.
_PLAIN = re.compile(r"( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F]+)([.,;:!?]*)")
# The byte-level alphabet: printable Latin-1 characters stand for their own byte, the others follow from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: b for b in _PRINTABLE} | {
    b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class Remembered(dict):
    """Results of a function by argument, computed at first use."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        self[key] = found = self.find(key)
        return found


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A byte-level BPE never merges across the start of white space, so a text's ids are those of its
    words in turn, each with the white space before it; a distinct word is tokenized once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.exact: dict[str, bytes] = Remembered(self.ids)
        self.spaced: dict[str, bytes] = Remembered(lambda w: self.ids(w if w[:1] == "\n" else " " + w))

    def ids(self, text: str) -> bytes:
        if plain := _PLAIN.fullmatch(text):
            model = self.tokenizer.model
            parts = [p.encode().decode("latin-1").translate(_ALPHABET) for p in plain.groups() if p]
            ids = [token.id for part in parts for token in model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        for known in (self.exact, self.spaced):
            if len(known) > CACHE:
                known.clear()
        if END_OF_TEXT in text:
            return self.ids(text)
        if _WIDE_SPACE.search(text):
            return b"".join([self.exact[w] for w in _WORDS.findall(text)])
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.ids(first) + b"".join([self.spaced[w] for w in rest])


_word_ids: dict[str, WordIds] = {}


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and cut them every ``size`` tokens; number pieces of a length within the task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    words = _word_ids.setdefault(path, None) or WordIds(path)
    _word_ids[path] = words
    task, seen = TaskContext.get().partitionId(), [0] * (size + 1)
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in re.findall(r"(\w+) (?:long|binary)", PIECES)])
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids = words.encode(text or "") + end
            total = len(ids) // 4
            for start in range(0, total, size):
                piece = ids[4 * start : 4 * (start + size)]
                length = len(piece) // 4
                rows.append((doc_id, start, length, zlib.crc32(piece), total, task, seen[length], piece if keep_ids else None))
                seen[length] += 1
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first over a length histogram: where the pieces of each length go.

    Lengths are placed longest first; each goes to the emptiest packs so far if it fits there, else
    to new ones. Equal packs are handled together as one pattern with a count, so the work depends
    on the number of lengths, not of pieces. Returns (length, first, last, sequence, offset): the
    pieces numbered first..last of that length go to ``offset`` of the sequences from ``sequence`` on.
    """
    by_space: dict[int, list[tuple[int, int]]] = {}  # free space: [(first sequence, number of sequences)]
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            space = max((s for s in by_space if s >= length), default=None)
            left = counts[length] - done
            if space is None:
                n = -(-left // (size // length))  # the rest joins them in the next turns
                first, space = sequences, size
                sequences += n
            else:
                first, n = by_space[space].pop()
                if n > left:
                    by_space[space].append((first + left, n - left))
                    n = left
                if not by_space[space]:
                    del by_space[space]
            slots.append((length, done, done + n - 1, first, size - space))
            if space > length:
                by_space.setdefault(space - length, []).append((first, n))
            done += n
    return slots


def pack(docs: DataFrame, tokenizer_path: str, size: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Pack every document, with an end mark, into sequences of at most ``size`` tokens.

    Documents are cut every ``size`` tokens; the rest is packed by length. One row per piece:
    doc_id, start (the document's tokens before it), length, ids_crc32 (over its ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset, and with ``keep_ids``
    also ids, those numbers themselves. ``tokenizer_path`` must exist on every executor.

    Only counts by length reach the driver. Pieces are numbered per length from counts by task, so
    no task sees all pieces of a common length.

    Needs doc_id and text; other columns are ignored. A null or empty text is the end mark alone.
    A null doc_id stays null; repeated rows are packed as often as they occur. An empty table gives
    no pieces.
    """
    pieces = checkpointed(
        docs.select("doc_id", "text").mapInArrow(lambda b: _pieces(b, tokenizer_path, size, keep_ids), PIECES)
    )
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = per_task.select(
        "length", "task", F.expr("sum(n) OVER (PARTITION BY length ORDER BY task) - n").alias("before")
    )
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        pack_lengths(counts, size), "length long, first long, last long, sequence long, offset long"
    )
    nth = F.col("nth") + F.col("before")
    return (
        pieces.join(before, ["length", "task"])
        .join(F.broadcast(slots), "length")  # a few slots for each of the ``size`` lengths
        .filter(nth.between(F.col("first"), F.col("last")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("sequence") + nth - F.col("first")).alias("sequence_id"), "offset",
            *["ids"] * keep_ids,
        )
    )


def run_pack(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens of the 50k byte-level vocabulary."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
