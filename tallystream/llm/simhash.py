"""Near-duplicate documents by SimHash fingerprints and an inverted index on their bytes."""

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.components import connected_components
from tallystream.llm.text import checkpointed, utf8

SEED = 42
CHUNK = 1 << 20  # shingles hashed at a time, which bounds memory on very long texts
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# For every byte value, which of its eight bits are set.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority of that bit over all shingles.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes, hashed = np.zeros((8, 8), np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans], "<u8").view(np.uint8)
        for k in range(8):
            votes[k] += np.bincount(hashes[k::8], minlength=256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """:func:`simhash` of a string column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in utf8(texts)], pa.int64())

    return of(text)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 joined by pairs (a, b): the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of the fingerprints in each posting list; input is sorted by posting key.

    Pairs of a list are tallied by the byte positions they share; those with enough shared bytes
    are verified bit by bit. A list can't hold more fingerprints than its free bytes have values.
    """
    kept = np.empty((0, 2), np.int64)
    for batch in chain(batches, [None]):
        rows = kept
        if batch is not None:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            rows = np.concatenate([kept, new])
            cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            rows, kept = rows[:cut], rows[cut:]
        key, value = rows[:, 0], rows[:, 1]
        left, right, step, at = [], [], 1, np.arange(len(rows))
        while len(at):
            at = at[at + step < len(rows)]
            at = at[key[at] == key[at + step]]
            differing = value[at] ^ value[at + step]
            shared = 8 - np.count_nonzero(differing.view(np.uint8).reshape(-1, 8), axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing.view(np.uint64)) <= max_bits)
            left.append(at[near])
            right.append(at[near] + step)
            step += 1
        if left and sum(map(len, left)):
            root = _forest(np.concatenate(left), np.concatenate(right), len(rows))
            linked = np.flatnonzero(root != np.arange(len(rows)))
            yield pa.record_batch({"a": value[linked], "b": value[root[linked]]})


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: the near-duplicate group it belongs to.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits (0 to 3);
    component_id is the smallest doc_id reachable over links. The index lists every distinct
    fingerprint under each choice of ``8 - max_bits`` of its bytes: fingerprints that close must
    share at least so many positional bytes, so every link lies in some list, and no list can grow
    with a group of copies beyond the values of its free bytes.

    Needs doc_id and text; other columns are ignored. Repeated rows are returned as often as they
    occur. Null and empty texts have fingerprint 0 and are linked like any other. A null doc_id is
    returned and never names a group. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    masks = [
        sum(255 << 8 * k for k in range(8) if k not in free) for free in combinations(range(8), max_bits)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(F.lit(m))) for n, m in enumerate(signed)])
    postings = distinct.select(F.explode(keys).alias("key"), "fp").repartition("key").sortWithinPartitions("key")
    links = postings.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(named, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 2)
