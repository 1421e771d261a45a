"""Ranges of equal row counts, long retention curves and messages with text after their object."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallystream.functions.sequence import even_buckets
from tallystream.operators import audit
from tallystream.operators.replication import message_decode
from tallystream.operators.retention import retention_curve


def test_an_outlying_key_does_not_fill_one_range(spark):
    keys = spark.range(1000).union(spark.range(10**9, 10**9 + 1))
    sizes = [r["count"] for r in even_buckets(keys, "id", 100, "part").groupBy("part").count().collect()]
    assert sum(sizes) == 1001 and max(sizes) <= 200
    assert even_buckets(keys.limit(0), "id", 100, "part").count() == 0


def test_replay_is_the_same_for_any_number_of_ranges(spark, monkeypatch):
    accounts = spark.createDataFrame([(1, "a", None, "user"), (2, "b", "x", None)], "id long, name string, email string, role string")
    setting = "struct<value:string>"
    rows = [(n if n < 60 else 10**9, 1 + n % 2, datetime(2025, 8, 1), "r", (f"n{n // 4}",) if n % 3 else None, None, ("q",)) for n in range(61)]
    changes = spark.createDataFrame(
        rows, f"change_id long, user_id long, changed_at timestamp, changed_by string, name {setting}, email {setting}, role {setting}")
    found = []
    for size in (1_000_000, 7):
        monkeypatch.setattr(audit, "CHUNK_ROWS", size)
        found.append(sorted(map(str, audit.replay(accounts, changes).drop("chunk").collect())))
    assert found[0] == found[1] and len(found[0]) == 61


@pytest.mark.parametrize("longest", [1, 31, 32, 60])
def test_retention_curve_matches_brute_force(spark, longest):
    start = datetime(2025, 1, 5, 23)
    active = {(u, d) for u in range(6) for d in range(0, 100) if (u * 37 + d * d) % 11 < 4}
    events = spark.createDataFrame([(u, start + timedelta(days=d)) for u, d in active], "user_id long, event_date timestamp")
    got = {(r.day_0, r.day_offset): (r.cohort_users, r.returned_users)
           for r in retention_curve(events, "2025-04-10 00:00:00", longest).collect()}
    expected = {}
    for day in {d for _, d in active}:
        for k in range(1, longest + 1):
            if start + timedelta(days=day + k) < datetime(2025, 4, 11):
                cohort = [u for u, d in active if d == day]
                expected[(start + timedelta(days=day)).date(), k] = (len(cohort), sum((u, day + k) in active for u in cohort))
    assert got == expected


def test_text_after_the_object_is_malformed(spark):
    good = '{"id": 1, "user": "u", "event": "login", "timestamp": 1.5}'
    values = [good, f" {good}\n", f"{good} trailing", f"{good}{good}", f"{good}}}", f"{good},{good}", f'{good},"end-of-message"]', f"[{good}]", "", "1"]
    messages = spark.createDataFrame([(0, n, v) for n, v in enumerate(values)], "partition int, offset long, value string")
    messages = messages.withColumn("value", F.col("value").cast("binary"))
    got = {r.offset: r.well_formed for r in message_decode(messages).collect()}
    assert [got[n] for n in range(len(values))] == [True, True] + [False] * (len(values) - 2)
