"""Fill-in-the-middle examples against a plain version, and their exact round trip."""

import hashlib
import random
import re

from tallystream.llm import infill

# Made up for the test: no final line break, only breaks, marks inside the text, wide characters.
ODD = [
    None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\n中文\n\n😀 x\nend", "<P>\na\n", "a <M> b\nc", "<\n<S\nP>\n<",
    "line\n" * 3000 + "x" * 200_000,
]
SCHEMA = "output string, doc_id long, text string, n long, form string"


def slow_example(doc_id, text: str | None, seed: int = 7) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def order(row):
    return str(row[0]), row[5]


def test_examples_and_round_trip(spark):
    rng = random.Random(4)
    texts = ODD * 4 + ["".join(rng.choices(["a", "é", "\n", "<", "S>", "P", "😀"], k=rng.randrange(60))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "a\nb"), (3, "a\nb"), (None, "a\nb\nc"), (None, None)]
    docs = spark.createDataFrame([("x", i, t, 5, "y") for i, t in rows], SCHEMA).repartition(3)
    got = infill.fill_in_middle(docs).withColumn("restored", infill.restore("output", "form")).collect()
    expected = sorted((slow_example(*r) for r in rows), key=order)
    assert sorted((tuple(r)[:6] for r in got), key=order) == expected
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in got) == sorted(t or "" for _, t in rows)


def test_rotation_exchanges_blocks():
    for cut in range(8):
        text = bytearray(b"-0123456=")
        infill.rotate(text, 1, 1 + min(cut, 7), 8)
        assert text == b"-" + b"0123456"[cut:] + b"0123456"[:cut] + b"="


def test_shares_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(2000)], "doc_id long, text string")
    forms = dict(infill.fill_in_middle(docs, share=50, suffix_first=20).groupBy("form").count().collect())
    assert abs(forms["plain"] - 1000) < 150 and abs(forms["spm"] - 200) < 80
    assert infill.fill_in_middle(docs.limit(0)).collect() == []
