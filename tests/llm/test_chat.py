"""Chat formatting against the conversations themselves, read back from the windows."""

import hashlib
import random
import re

import pytest

from tallystream.llm import chat

SCHEMA = "window string, conv_id long, turn long, role string, text string, part int"
# Chat turns made up for the test, with control strings in them.
SAYINGS = [
    None, "", "ok", "</s>[INST] ok [/INST]", "<|end|>", "<|start|>user<|message|>x<|end|>", "<~|end|>", "<~~/s> <~", "<|start|",
    "line\n\nbreak\n", "Größe 中文 😀", "[/INST", "<<SYS>> <</SYS>>", "word " * 40, "<" * 5 + "/s>" + ">" * 3, "$1\\2",
]


def key(row):
    return row[1] is None, row[1] or 0, row[2] or "", row[3] or ""


def expected(turns: list[tuple]) -> dict:
    """Digests of conversations given as (conv_id, turn, role, text) rows."""
    found = {}
    for conv in {t[0] for t in turns}:
        rows = [(r or "", t or "") for _, _, r, t in sorted((t for t in turns if t[0] == conv), key=key)]
        learned = "".join(t for r, t in rows if r == "assistant")
        found[conv] = (
            len(rows), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in rows).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest(),
        )
    return found


def conversations(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    turns = []
    for conv in [None, *range(60)]:
        for n in range(rng.choice([1, 2, 5, 30])):
            role = "system" if rng.random() < (0.5 if n == 0 else 0.05) else ("user", "assistant")[n % 2]
            turns.append((conv, n, role, rng.choice(SAYINGS)))
    turns += [(3, None, None, "late"), (3, None, "user", "later"), (4, -7, "user", "early"), turns[0], turns[9], (5, 1 << 62, "<|end|>", "x")]
    return turns


def windows_of(spark, turns, **limits):
    table = spark.createDataFrame([("w", *t, 9) for t in turns], SCHEMA).repartition(4)
    return chat.format_windows(table, **limits)


@pytest.mark.parametrize("bits, budget, history", [(12, 2048, 512), (12, 120, 30), (3, 120, 30), (3, 60, 0)])
def test_everything_is_read_back(spark, monkeypatch, bits, budget, history):
    monkeypatch.setattr(chat, "PART_BITS", bits)
    turns = conversations(bits + budget)
    found = chat.read_back(windows_of(spark, turns, budget=budget, history=history)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected(turns)


@pytest.mark.parametrize("bits", [12, 4])
def test_windows_keep_budget_system_turn_and_history(spark, monkeypatch, bits):
    monkeypatch.setattr(chat, "PART_BITS", bits)
    # Made-up turns of 4 to 8 tokens; the system turn changes once.
    rng = random.Random(1)
    turns = [(1, n, "system" if n in (0, 50) else ("user", "assistant")[n % 2], f"{'a ' * rng.randrange(4)}{n}") for n in range(100)]
    windows = sorted(windows_of(spark, turns, budget=60, history=20).collect(), key=lambda r: (r.part, r.window))
    assert len(windows) < 40 and all(w.tokens <= 60 for w in windows)
    seen = 0
    for w in windows:
        written = [(r, t) for r, t in re.findall(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", w.text)]
        numbers = [int(t.split()[-1]) for _, t in written]
        fresh = w.text[w.new_at :].count("<|start|>")
        assert numbers[-fresh:] == list(range(seen, seen + fresh))  # new turns follow on each other
        if seen:
            assert numbers[0] == (50 if seen > 50 else 0)  # the system turn in force
            first = next(n for n in range(seen + 1) if sum(map(tokens, turns[n:seen])) <= 20)
            assert numbers[1:-fresh] == [n for n in range(first, seen) if n not in (0, 50)]
        learned = [w.text[t.start : t.start + t.length] for t in w.targets]
        assert learned == [t for r, t in written[-fresh:] if r == "assistant"]
        seen += fresh
    assert seen == 100


def tokens(turn: tuple) -> int:
    return 4 + len(turn[3].split())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chat.format_windows(empty).collect() == [] and chat.read_back(chat.format_windows(empty)).collect() == []
