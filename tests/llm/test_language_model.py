"""The n-gram automaton: exact word counts, chances that sum to one, and better scores than single words."""

import math
import random
import re
from collections import Counter

import pytest

from tallystream.llm import language_model as lm

END = object()


def words_of(text: str | None) -> list:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def made_up(n: int) -> list[tuple]:
    """Sentences in which each word suggests the next one, invented for the test."""
    rng, rows = random.Random(7), []
    for doc_id in range(n):
        word, words = 0, []
        for _ in range(rng.randrange(60)):
            word = (word * 3 + rng.randrange(2)) % 50 if rng.random() < 0.9 else rng.randrange(400)
            words.append(f"W{word}" if rng.random() < 0.1 else f"w{word}")
        rows.append((doc_id, " ".join(words), 1))
    return rows + [(n, None, 1), (n + 1, "", 1), (n + 2, "w1\tnever-seen É", 1), (n + 2, "w1\tnever-seen É", 1), (None, "w1", 1)]


@pytest.mark.parametrize("block, part", [(1_000_000, 2_000_000), (500, 1_000)])
def test_matches_plain_counts(spark, monkeypatch, block, part):
    monkeypatch.setattr(lm, "BLOCK", block)
    monkeypatch.setattr(lm, "PART", part)
    rows = made_up(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(4)
    got = lm.score(docs, docs.filter("doc_id % 7 <> 2")).collect()
    counts = Counter(w for i, t, _ in rows if i is not None and i % 7 != 2 for w in words_of(t))
    total, texts = sum(counts.values()), {i: t for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        tokens = words_of(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.doc_id is not None and r.doc_id % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.9


def test_scores_equal_a_plain_backoff_model(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK", 700)
    rows = made_up(200)
    learned = [[*words_of(t)] for i, t, _ in rows if i is not None and i % 7 != 2]
    grams = Counter(tuple(t[i : i + n]) for t in learned for n in (1, 2, 3) for i in range(len(t) - n + 1))
    followed = Counter()
    for gram, n in grams.items():
        followed[gram[:-1]] += n
    words = sum(len(g) == 1 for g in grams)

    def chance(context: tuple, word) -> float:
        if not context:
            known = grams[(word,)]
            return (known - lm.DISCOUNT if known else lm.DISCOUNT * words) / followed[()]
        return (grams[(*context, word)] + lm.PRIOR * chance(context[1:], word)) / (followed[context] + lm.PRIOR)

    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    got = lm.score(docs, docs.filter("doc_id % 7 <> 2")).collect()
    texts = {i: words_of(t) for i, t, _ in rows}
    for r in got:
        text = texts[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(tuple(text[max(0, i - 2) : i]), w)) for i, w in enumerate(text)))


def test_chances_after_any_history_sum_to_one():
    rng = random.Random(2)
    texts = [[rng.choice([1, 2, 3, 4, 5, 5, 5]) for _ in range(30)] for _ in range(40)]
    common = Counter(w for t in texts for w in t)
    grams = Counter(tuple(t[i : i + n]) for t in texts for n in (2, 3) for i in range(len(t) - n + 1))
    frequent = {g: n for g, n in grams.items() if n > 5}
    total = sum(common.values())
    model = lm.build(common, frequent, total)
    unseen = math.log10(lm.DISCOUNT * len(common) / total)
    for history in ([], [1], [5, 5], [2, 5], [3, 4, 1]):
        before, _ = model.read(history)
        chances = []
        for word in [*common, 99]:
            after, unread = model.read([*history, word])
            chances.append(10 ** (after - before + unseen * len(unread)))
        assert sum(chances) == pytest.approx(1)


def test_rare_n_grams_count_in_a_large_corpus(spark):
    """Two texts of the same words differ only in the order, which was met twice among 600,000 other tokens."""
    rng = random.Random(4)
    filler = [(n, " ".join(f"f{rng.randrange(3000)}" for _ in range(3000))) for n in range(200)]
    names = [f"f{n}" for n in range(20)]
    shuffled = names[::2] + names[1::2][::-1]
    training = spark.createDataFrame([*filler, (200, " ".join(names)), (201, " ".join(names))], "doc_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(names)), (2, " ".join(shuffled))], "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score(docs, training).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score)
    assert got[1].score > got[2].score + 10


def test_condition_equals_table(spark):
    docs = spark.createDataFrame(made_up(60), "doc_id long, text string, n int").repartition(3)
    learned = lm.F.col("doc_id") % 7 != 2
    rows = [sorted(map(repr, lm.score(docs, t).selectExpr("doc_id", "n_known", "round(score, 6) s").collect())) for t in (learned, docs.filter(learned))]
    assert rows[0] == rows[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score(docs.limit(0), docs).count() == 0
    row = lm.score(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
