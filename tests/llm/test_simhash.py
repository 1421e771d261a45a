"""SimHash fingerprints and near-duplicate groups against a brute-force version."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallystream.llm import simhash

SCHEMA = "extra string, doc_id long, text string, fp string, key long"


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(rows: list[tuple]) -> dict:
    prints = {i: slow_fingerprint(t) for i, t in rows if i is not None}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def made_up_texts() -> list[tuple]:
    """Random word sequences invented for the test, with copies, edited copies and odd rows."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(60)] + ["Ünï", "ÀB"]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 400]))) for _ in range(25)]
    texts = list(base)
    for text in base:
        for _ in range(6):
            copy = text.split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    texts += [None, "", " \t\n", base[4], base[4], "one", "one two"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[n]) for i, n in enumerate(order)]


def test_fingerprint_matches_definition():
    for _, text in made_up_texts():
        expected = slow_fingerprint(text)
        assert simhash.simhash(text.encode() if text is not None else None, 3) % (1 << 64) == expected


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    table = [("x", i, t, "y", 1) for i, t in rows] + [("x", 3, rows[3][1], "y", 1), (None, None, "one", None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(table, SCHEMA)).collect()
    assert len(got) == len(table)
    expected = slow_groups(rows)
    for row in got:
        if row.doc_id is not None:
            assert row.component_id == expected[row.doc_id]
            assert row.fingerprint == f"{slow_fingerprint(dict(rows)[row.doc_id]):016x}"


def test_dense_group_of_close_fingerprints():
    values = np.arange(1, 600, dtype=np.int64)
    batches = [pa.record_batch({"key": np.full(len(v), 7), "fp": v}) for v in np.array_split(values, 7)]
    links = [(r["a"], r["b"]) for b in simhash._links(iter(batches), 2) for r in b.to_pylist()]
    assert len(links) < len(values)
    assert all(b == 1 for _, b in links) and len(links) == len(values) - 1


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_refuses_distances_without_index(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([], SCHEMA), max_bits=9)
