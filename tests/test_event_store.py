"""The event store over many runs, against plain Python over the same rows."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.plans import event_store
from tallystream.session import run_dir
from tallystream.sources.tables import load

from .conftest import rows_of

DAY = dt.timedelta(days=1)


def arrivals(seed: int) -> list[tuple]:
    """Events of 80 days, made up: a third by one user, a few very late, some stored twice."""
    rng, start = random.Random(seed), dt.datetime(2025, 1, 1)
    rows = []
    for _ in range(600):
        at = start + dt.timedelta(seconds=rng.randrange(80 * 86400))
        late = rng.choice([0, 0, 0, 0, 60, 3 * 86400, 30 * 86400])
        user = 7 if rng.random() < 0.33 else rng.randrange(50)
        rows.append((user, rng.choice(["login", " login", "view"]), rng.randrange(100), at, at + dt.timedelta(seconds=late)))
    return rows + rows[:20]


def expected(rows, compact_upto, as_of, raw_days=30, state_days=180):
    found = defaultdict(lambda: [set(), set(), 0, 0, 0])
    for user, kind, spent, at, received in rows:
        runs, users, *_ = entry = found[at.date(), kind]
        runs.add(max(received.date(), compact_upto))
        users.add(user)
        entry[2] += spent
        entry[3] += 1
        entry[4] += at > as_of - raw_days * DAY
    return sorted((*k, len(r), len(u), s, n, raw) for k, (r, u, s, n, raw) in found.items()
                  if dt.datetime.combine(k[0], dt.time()) + state_days * DAY > as_of)


def test_runs_day_by_day_with_repeats(spark):
    rows, root = arrivals(1), run_dir(spark, "test-store")
    table = spark.createDataFrame(rows, schemas.ACTIVITY_EVENTS)
    upto, as_of = dt.date(2025, 2, 10), dt.datetime(2025, 4, 5, 6)
    days = sorted({r[4].date() for r in rows})
    weeks = [days[n : n + 20] for n in range(0, len(days), 20)]
    for week in weeks:
        part = table.where(F.to_date("received_at").isin(week))
        cut = [part.where(F.to_date("received_at") <= upto), part.where(F.to_date("received_at") > upto)]
        event_store.load_arrivals(spark, root, cut[0])
        if week[0] <= upto <= week[-1]:
            event_store.compact(spark, root, upto)
            event_store.compact(spark, root, upto)
            event_store.load_arrivals(spark, root, cut[0])  # a run repeated after the compaction
        event_store.load_arrivals(spark, root, cut[1])
    event_store.load_arrivals(spark, root, table.where(F.to_date("received_at") == days[-1]))
    for _ in range(2):
        event_store.expire(spark, root, str(as_of), state_days=60)
        assert sorted(rows_of(event_store.report(spark, root))) == expected(rows, upto, as_of, state_days=60)
    event_store.load_arrivals(spark, root, table.where(F.to_date("received_at") == days[40]), expired_as_of=str(as_of))
    assert sorted(rows_of(event_store.report(spark, root))) == expected(rows, upto, as_of, state_days=60)


def test_bundled_run(spark, sf_dir):
    events = load(spark, sf_dir, "activity_events")
    got = sorted(rows_of(event_store.run_event_store(spark, sf_dir)))
    rows = rows_of(events.select("user_id", "event_type", "spent_points", "event_date", "received_at"))
    want = expected(rows, event_store.COMPACT_UPTO, dt.datetime.fromisoformat(event_store.EXPIRE_AS_OF))
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    assert all(abs(g[3] - w[3]) <= 0.02 * w[3] * (w[3] >= 100) for g, w in zip(got, want))
