"""Stages of the corpus pipeline on small tables. All texts are made up."""

import contextlib
import io
import random
import re

import pytest

import corpus_pipeline
from tallystream.session import run_dir

SCHEMA = "doc_id long, text string, lang string, toxic string, lang_pred int, spans string, items int, n_words long, _row string, _hits int"
OWN = ("own", 7, "mine", 8, 9, "r", 5)  # columns named like the stages' results


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(7)]
    rows = [
        (None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]),  # all different
        (9, texts[4]), (8, texts[4]), (None, texts[4]), (7, texts[5]), (7, texts[5]), (None, texts[6]), (None, texts[6]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    expected = [*rows[:4], (8, texts[4]), (7, texts[5]), (None, texts[6])]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)


def test_choosing_one_of_each_group_moves_no_texts(spark):
    docs = spark.createDataFrame([(n, f"text {n // 2}") for n in range(40)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept, plan = corpus_pipeline.drop_near_copies(spark, docs, ""), io.StringIO()
        with contextlib.redirect_stdout(plan):
            kept.explain("formatted")
        moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
        assert moved and not [columns for columns in moved if "text#" in columns]
        assert kept.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.fixture(scope="module")
def corpus(spark):
    """Tables with toxic, letterless, repeated, contaminated, empty and very long documents."""
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("", "n", "st", "ll")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = "one quite peculiar question that nobody else would ever ask twice"
    rows, labels = [], []
    for n in range(400):
        text = prose(rng.randrange(20, 60))
        if n % 4 == 0:
            text += " nastyish nasty fool"
        rows.append((n, text, "xx"))
        labels.append((n, int(n % 4 == 0)))
    special = {1001: prose(60_000), 1002: None, 1003: "", 1004: "½ 12 !", 1005: prose(30) + f" {passage.upper()} " + prose(9)}
    rows += [(k, t, "xx") for k, t in special.items()] + [(1006, rows[1][1], None), (1006, rows[1][1], None), (None, prose(40), None)]
    folder = run_dir(spark, "test-corpus")
    docs = spark.createDataFrame([(*r, *OWN) for r in rows], SCHEMA).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_own_and_keeps_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    every = {r.doc_id for r in docs.collect()}
    toxic = {n for n in range(0, 400, 4)}
    gone = {"toxicity": toxic, "language": {1002, 1003, 1004}, "near_duplicates": {1003, 1004, 1006}, "decontamination": {1005}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert all(tuple(r)[3:] == OWN for r in rows), name
        if name == "near_duplicates":  # texts without words are one group, and so are the three copies
            assert every - {r.doc_id for r in rows} == {1003, 1006}
        else:
            assert every - {r.doc_id for r in rows} == gone[name], name
        assert stage(spark, docs.limit(0), corpus).collect() == []


def test_all_stages_together(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    kept = {r.doc_id for r in pieces}
    assert kept == {None, 1001, *range(400)} - set(range(0, 400, 4))
    sizes = {}
    for r in pieces:
        sizes.setdefault(r.doc_id, [r.doc_tokens, 0])[1] += r.length
    assert all(total == found for total, found in sizes.values())
