"""Sessions, weekly growth, undone updates, archive runs and delays against plain Python, each with one hot key."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tallystream import schemas
from tallystream.operators import activity, archive, audit, replication

from .conftest import rows_of

START = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


def user(rng: random.Random) -> int:
    return 7 if rng.random() < 0.34 else rng.randrange(8)


def events(rng: random.Random, days: int, count: int) -> list[tuple]:
    steps = [0, 1, 1800, 1801, 3600, 7200]  # seconds; half an hour and one second more decide about sessions
    rows, last = [], defaultdict(lambda: START)
    for _ in range(count):
        who = user(rng)
        at = last[who] + dt.timedelta(seconds=rng.choice(steps)) if rng.random() < 0.8 else START + rng.randrange(days * 24) * DAY / 24
        last[who] = at
        rows.append((who, "view", rng.randrange(9), at, at))
    return rows + rows[:5]


@pytest.mark.parametrize("seed", range(3))
def test_sessions(spark, seed):
    rows = events(random.Random(seed), 4, 400)
    found = []
    for who, at, spent in sorted((r[0], r[3], r[2]) for r in rows):
        if found and found[-1][0] == who and at - found[-1][2] <= dt.timedelta(minutes=30):
            found[-1][2:] = [at, found[-1][3] + 1, found[-1][4] + spent]
        else:
            found.append([who, at, at, 1, spent])
    got = rows_of(activity.user_sessions(spark.createDataFrame(rows, schemas.ACTIVITY_EVENTS)))
    assert sorted(got) == [tuple(f) for f in found]


@pytest.mark.parametrize("seed", range(3))
def test_weekly_growth(spark, seed):
    rng = random.Random(seed)
    at = [START + rng.choice([3, 10, 17, 24, 45, 52, 80]) * DAY for _ in range(25)]
    rows = [(user(rng), "view", 0, a, a) for a in at]
    weeks = defaultdict(set)
    for r in rows:
        weeks[r[3].date() - r[3].weekday() * DAY].add(r[0])
    expected, earlier, week = [], set(), min(weeks)
    while week <= max(weeks):
        now, before = weeks.get(week, set()), weeks.get(week - 7 * DAY, set())
        expected.append((week, len(now), len(now - earlier), len(now & before), len((now & earlier) - before), len(before - now)))
        earlier |= now
        week += 7 * DAY
    table = spark.createDataFrame(rows, schemas.ACTIVITY_EVENTS)
    assert rows_of(activity.weekly_user_growth(table)) == expected
    assert rows_of(activity.weekly_user_growth(table.limit(0))) == []


@pytest.mark.parametrize("seed", range(3))
def test_undo(spark, seed):
    rng = random.Random(seed)
    accounts = [(n, "a", None, "", START) for n in range(8)]
    pick = lambda: (rng.choice([None, "", "a", "A", "b"]),) if rng.random() < 0.4 else None
    changes = [(n, user(rng), START, rng.choice(["job", "Job", "ann"]), pick(), pick(), pick()) for n in range(60)]
    changes += changes[:9] + [(100, 99, START, "job", ("x",), None, None)]

    def after(skip):
        state = {a[0]: list(a[1:4]) for a in accounts}
        for _, who, _, by, *sets in sorted(set(changes), key=lambda c: c[0]):
            if who in state and by != skip:
                state[who] = [old if new is None else new[0] for old, new in zip(state[who], sets)]
        return state

    now, without = after(None), after("job")
    expected = {(k, f, now[k][i], without[k][i]) for k in now for i, f in enumerate(audit.FIELDS) if now[k][i] != without[k][i]}
    rng.shuffle(changes)
    compared = audit.snapshot_without(spark.createDataFrame(accounts, schemas.USER_ACCOUNTS),
                                      spark.createDataFrame(changes, schemas.ACCOUNT_CHANGES), "job")
    assert set(rows_of(audit.undo_corrections(compared))) == expected


@pytest.mark.parametrize("seed", range(2))
def test_archive_runs_on_every_morning(spark, seed):
    rng = random.Random(seed)
    docs = [(f"{n:024x}", user(rng), "view", rng.choice([None, *[START + rng.randrange(60 * 4) * DAY / 4] * 9]),
             ("e", rng.choice([None, START - 20 * DAY, START - 90 * DAY]))) for n in range(60)]
    archived = [(3, START, START)]
    first, last = START + 20 * DAY, START + 70 * DAY
    expected, reports, run = {3: (None, START, START)}, {}, first
    while run <= last:
        dormant = []
        for who in {d[1] for d in docs}:
            seen = sorted((d[3], d[0], d[4][1]) for d in docs if d[1] == who and d[3] and d[3] < run)
            if seen and seen[0][2] and seen[0][2] < run - 30 * DAY and seen[-1][0] < run - 14 * DAY:
                dormant.append(who)
                expected.setdefault(who, (run.date(), seen[-1][0], seen[0][2]))
        reports[str(run.date())] = (len(dormant), tuple(sorted(dormant)))
        run += DAY
    gaps = archive.activity_gaps(spark.createDataFrame(docs, schemas.EVENT_DOCUMENTS), str(last.date()), 30, 14)
    days = str(first.date()), str(last.date())
    got = archive.archive_backfill(gaps, spark.createDataFrame(archived, schemas.USER_ARCHIVE), *days)
    assert {r[0]: r[1:] for r in rows_of(got)} == expected and len(expected) > 3
    assert {r[0]: r[1:] for r in rows_of(archive.archive_reports(gaps, *days))} == reports


def test_delays(spark):
    rng = random.Random(5)
    sent = [START + (0 if rng.random() < 0.34 else rng.randrange(5)) * DAY + rng.randrange(80_000) * dt.timedelta(seconds=1) for _ in range(300)]
    rows = [(n, s, s - dt.timedelta(milliseconds=rng.choice([-1500, 0, 999, 1000, 60_500, rng.randrange(10**7)]))) for n, s in enumerate(sent)]
    days = defaultdict(list)
    for _, s, at in rows:
        days[s.date()].append(math.floor((s - at) / dt.timedelta(seconds=1)))
    expected = sorted((d, len(v), sorted(v)[-(-len(v) * 50 // 100) - 1], sorted(v)[-(-len(v) * 95 // 100) - 1], max(v))
                      for d, v in days.items())
    table = spark.createDataFrame(rows, "id long, sent_at timestamp, event_time timestamp")
    assert sorted(rows_of(replication.delivery_delays(table))) == expected
