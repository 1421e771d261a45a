"""Quality rules, token counts and URL filters against plain versions. All texts are made up."""

import math
import os
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from tallystream.llm import rules, token_counts, url_filters

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def slow_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


def test_rules_match_definition(spark):
    rng = random.Random(8)
    pick = lambda n: "".join(w + rng.choice([" ", " ", " ", "\n", "\t"]) for w in rng.choices(["a", "bé", "c#", "<d>", "中"], k=n))
    rows = [(i, t, "x") for i, t in enumerate([None, "", " ", "a", "a a a a", "\n\na\na", *[pick(rng.randrange(60)) for _ in range(80)]])]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, kept string")
    got = rules.apply_rules(docs).collect()
    assert len(got) == len(rows) + 9
    for r in got:
        expected = slow_measures(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_rules_keep_prose_and_reject_loops_and_noise(spark):
    rng = random.Random(3)
    syllables = "an der mo ti ka lu ver sen pra to mi re lo gan be".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
    prose = [" ".join(word() for _ in range(n)) for n in (60, 300, 3000, 30000)]
    loops = ["buy now cheap pills " * n for n in (30, 300, 5000)]
    noise = [" ".join("".join(rng.choices([chr(c) for c in range(33, 127)], k=9)) for _ in range(n)) for n in (400, 4000)]
    docs = spark.createDataFrame(list(enumerate(prose + loops + noise)), "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in rules.apply_rules(docs).collect()}
    assert [kept[n] for n in sorted(kept)] == [True] * 4 + [False] * 5
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_rules_reject_moderate_junk_among_prose(spark):
    """Word lists shrink somewhat more than prose, yet far less than loops."""
    rng = random.Random(5)
    syllables = "an der mo ti ka lu ver sen pra to mi re lo gan be".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
    prose = [" ".join(word() for _ in range(rng.randrange(250, 2500))) for _ in range(800)]
    few = [word() + word() for _ in range(60)]
    junk = [" ".join(rng.choices(few, k=n)) for n in (300, 400, 1000, 1500)]
    docs = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    got = {r.doc_id: r for r in rules.apply_rules(docs).select("doc_id", "base_failed", "kept", "ratio").collect()}
    assert not any(r.base_failed for r in got.values())
    assert [got[n].kept for n in sorted(got)] == [True] * len(prose) + [False] * len(junk)


@pytest.mark.parametrize("texts", [60, 400])
def test_rules_judge_alike_in_small_and_large_corpora(spark, texts):
    rng = random.Random(6)
    syllables = "an der mo ti ka lu ver sen pra to mi re lo gan be".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
    prose = [" ".join(word() for _ in range(rng.randrange(250, 1500))) for _ in range(texts)]
    few = [word() + word() for _ in range(60)]
    rows = [(n, text, 1) for n, text in enumerate([*prose, " ".join(rng.choices(few, k=1000))])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found int")
    got = rules.apply_rules(docs).select("doc_id", "kept", "_found").collect()
    assert sorted(tuple(r) for r in got) == [(n, n < texts, 1) for n in range(texts + 1)]


def test_usual_limits_by_definition():
    """Half the distance between the quartiles, six times, around the median; thin classes take the nearest ones."""
    step = lambda ratio: round(math.log(ratio) * rules.STEPS)
    low, high = rules.limits(Counter({step(2.0): 25, step(2.2): 25, step(2.4): 25, step(2.6): 25}))
    assert (low, high) == pytest.approx((2.2 - 6 * 0.2, 2.2 + 6 * 0.2), rel=0.005)
    classes = {10: Counter({1: 40}), 12: Counter({2: 50}), 13: Counter({3: 30}), 20: Counter({4: 500})}
    assert rules.near(classes, 12) == ({1: 40, 2: 50, 3: 30}, 2)
    assert rules.near(classes, 20) == ({4: 500}, 0)


def slow_count(word: str, costs: dict, spelled: float) -> int:
    text, best = token_counts.SPACE + word, [(0.0, 0)]
    for end in range(1, len(text) + 1):
        size = len(text[end - 1].encode())
        options = [(best[end - 1][0] + spelled * size, best[end - 1][1] + size)]
        options += [(best[a][0] + costs[text[a:end]], best[a][1] + 1) for a in range(end) if text[a:end] in costs]
        best.append(min(options))
    return best[-1][1]


def test_token_counts_match_word_by_word_search(spark):
    costs = token_counts.piece_costs(VOCABULARY)
    spelled = max(costs.values()) + token_counts.BYTE_PENALTY
    rng = random.Random(6)
    words = ["the", "there", "therefore", "there's", "é", "日本語", "\U0001f600", "x" * 300, "internationalisation", "Ærø"]
    texts = [None, "", "  ", *[" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(50)]]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for r in token_counts.count_tokens(docs, VOCABULARY).collect():
        own = (texts[r.doc_id] or "").split()
        assert (r.n_pre_tokens, r.n_tokens) == (len(own), sum(slow_count(w, costs, spelled) for w in own))


@pytest.mark.parametrize("url, expected", [
    ("http://WWW.Example.com:80/a?b=//c", "www.example.com"), ("https://u:p@a.b.org./x", "a.b.org"), ("//x.y#z", "x.y"),
    ("no url", None), ("", None), (None, None), ("http://", None),
])
def test_host(spark, url, expected):
    assert spark.createDataFrame([(url,)], "url string").select(url_filters.host(url_filters.F.col("url"))).first()[0] == expected


def test_captures_are_judged_by_the_entries_of_their_moment(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [
        ("spam", "bad.com", day(5), True), ("spam", "bad.com", day(10), False), ("spam", "bad.com", day(20), True),
        ("adult", "x.bad.com", day(1), True), ("adult", "x.bad.com", day(1), True), ("spam", None, day(1), True),
        ("spam", "tie.com", day(3), True), ("spam", "tie.com", day(3), False),
    ]
    captures = [
        (1, "http://bad.com/", day(4), []), (2, "http://bad.com/", day(5), ["spam"]), (3, "http://bad.com/", day(10), []),
        (4, "http://x.bad.com/", day(21), ["adult", "spam"]), (5, "http://notbad.com/", day(21), []), (6, None, day(6), []),
        (7, "http://bad.com/", None, []), (8, "http://tie.com/", day(4), []), (2, "http://bad.com/", day(5), ["spam"]),
    ]
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, lists array<string>")
    lists = spark.createDataFrame(entries, "list string, domain string, changed_at timestamp, listed boolean")
    got = url_filters.filter_captures(pages, lists).collect()
    assert sorted((r.page_id, r.lists) for r in got) == sorted((c[0], c[3]) for c in captures)
    assert all(r.blocked == bool(r.lists) for r in got)
    assert not any(r.blocked for r in url_filters.filter_captures(pages, lists.limit(0)).collect())
