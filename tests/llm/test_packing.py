"""Packing: ids equal the tokenizer's, every id lies in one piece, sequences have no gaps."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallystream.llm import packing

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
# Odd white space, special marks and scripts, made up for the test.
ODD = [
    "", " ", "a  b", "a   b c", " lead", "trail ", "x\n y", "x\n \ny", "a \n b", "a\t \tb", "it's  we'll 12 34",
    "a<|endoftext|>b <|endoftext|>", "é ü ñ 中文 字", "  x  ", "one", "x" * 5000, "\r\n\r\n  z",
]


def ids_of(text: str | None) -> list[int]:
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, 0]


def test_word_wise_ids_equal_whole_text_ids():
    words, rng = packing.WordIds(PATH), random.Random(3)
    glyphs = ["a", "B", "'s", " ", " ", " ", "\n", "\t", "7", ".", "é", " ", " ", "word"]
    texts = ODD + ["".join(rng.choices(glyphs, k=rng.randrange(1, 30))) for _ in range(2000)]
    whole = Tokenizer.from_file(PATH)
    for text in texts:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected, repr(text)


def test_round_trip(spark):
    rng = random.Random(1)
    texts = [None, *ODD, *[" ".join(rng.choices(["the", "of", "zq"], k=rng.randrange(3000))) for _ in range(60)]]
    rows = [(i, t, 5, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, task string").repartition(5)
    got = packing.pack(docs, PATH, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        joined = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert joined == ids_of(text)
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(joined)}
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) <= 1024


def test_packing_leaves_little_padding():
    rng = np.random.default_rng(0)
    lengths, n = np.unique(rng.integers(1, 1024, 20_000), return_counts=True)
    slots = packing.pack_lengths(dict(zip(lengths.tolist(), n.tolist())), 1024)
    used = max(s + last - first for _, first, last, s, _ in slots) + 1
    assert (lengths * n).sum() / (used * 1024) > 0.98


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert packing.pack(spark.createDataFrame([], schema), PATH).count() == 0
    got = packing.pack(spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], schema), PATH).collect()
    assert sorted((r.offset, r.length) for r in got) == [(0, 2), (2, 2), (4, 2)]
