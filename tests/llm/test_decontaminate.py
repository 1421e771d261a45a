"""Benchmark passages in documents against a brute-force search."""

import hashlib
import random
import re

import pytest

from tallystream.llm import decontaminate


def words_of(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_hits(text, items, size=10):
    words, hit, owners = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for a in range(max(1, len(own) - size + 1) if own else 0):
            window = own[a : a + size]
            for b in range(len(words) - len(window) + 1):
                if words[b : b + len(window)] == window:
                    hit.update(range(b, b + len(window)))
                    owners.add(str(item_id))
    return len(words), len(hit), sorted(owners)


@pytest.mark.parametrize("block_windows", [200_000, 30])
def test_matches_brute_force(spark, tmp_path, block_windows):
    rng = random.Random(2)
    pick = lambda n: " ".join(rng.choices(["a", "b", "of", "né", "x1", "the,", "Über."], k=n))
    items = [(n, pick(rng.choice([2, 5, 9, 10, 11, 30]))) for n in range(12)] + [(12, None), (13, ""), (14, "!!"), (None, "a"), (2, "zz")]
    docs = [(n, pick(rng.randrange(300)), 7) for n in range(30)]
    docs += [(100 + n, f"{pick(5)}\n{text}? {pick(8)}", None) for n, (_, text) in enumerate(items) if text]
    docs += [(200, None, 1), (201, "", 1), (202, "A", 1), (202, "A", 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(table, bench, block_windows=block_windows).collect()
    assert len(got) == len(docs)
    texts = {d[0]: d[1] for d in docs}
    for row in got:
        hit = sum(s.stop - s.start for s in row["spans"])
        expected = slow_hits(texts[row.doc_id], [i for i in items if i[0] is not None])
        assert (row.n_words, hit, row["items"]) == expected


def test_report_columns_and_empty_benchmark(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = sorted(decontaminate.run_contamination(spark, str(tmp_path)).collect())
    none = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in rows] == [(1, 2, 0, 0, none, False), (2, 0, 0, 0, none, False)]
