"""Active-user windows, retention and the dormancy trend against brute force on random inputs."""

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallystream import schemas
from tallystream.operators import activity, archive, retention

from .conftest import rows_of

START = datetime(2025, 1, 1)

events_strategy = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=70),
              st.integers(min_value=0, max_value=86399)),
    min_size=1, max_size=40)


def frame(spark, rows):
    data = [(u, "login", 0, START + timedelta(days=d, seconds=s), START) for u, d, s in rows]
    return spark.createDataFrame(data, schemas.ACTIVITY_EVENTS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(events_strategy)
def test_rolling_and_retention_match_brute_force(spark, rows):
    active = {(START.date() + timedelta(days=d), u) for u, d, _ in rows}
    days = sorted({d for d, _ in active})
    got = {r[0]: r[1:] for r in rows_of(activity.rolling_active_users(frame(spark, rows)))}
    approx = {r[0]: r[1:] for r in rows_of(activity.rolling_active_users_approx(frame(spark, rows)))}
    day = days[0]
    while day <= days[-1]:
        def users(width):
            return len({u for d, u in active if day - timedelta(days=width - 1) <= d <= day})
        assert got[day] == approx[day] == (users(1), users(7), users(30))
        day += timedelta(days=1)
    assert len(got) == (days[-1] - days[0]).days + 1
    as_of = "2025-03-15 00:00:00"
    last = date(2025, 3, 15)
    report = {r[0]: (r[1], r[2]) for r in rows_of(retention.retention_report(frame(spark, rows), as_of))}
    for d in days:
        if d <= last - timedelta(days=7):
            cohort = {u for dd, u in active if dd == d}
            back = sorted(u for u in cohort if (d + timedelta(days=7), u) in active)
            assert report[d] == (len(cohort), tuple(back))
    curve = {(r[0], r[1]): r[3] for r in rows_of(retention.retention_curve(frame(spark, rows), as_of))}
    for (d, k), returned in curve.items():
        cohort = {u for dd, u in active if dd == d}
        assert returned == len({u for u in cohort if (d + timedelta(days=k), u) in active})


docs_strategy = st.lists(
    st.tuples(st.integers(min_value=1, max_value=5), st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
              st.integers(min_value=0, max_value=80)),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(docs_strategy)
def test_trend_matches_rule_each_day(spark, rows):
    data = []
    for i, (u, day, reg) in enumerate(rows):
        t = None if day is None else START + timedelta(days=day, hours=i % 24)
        data.append((f"{i:024x}", u, "login", t, ("x@y", START - timedelta(days=reg))))
    docs = spark.createDataFrame(data, schemas.EVENT_DOCUMENTS)
    trend = {r[0]: r[1:] for r in rows_of(archive.dormancy_trend(docs, "2025-01-10", "2025-03-20"))}
    run = date(2025, 1, 10)
    while run <= date(2025, 3, 20):
        cut = datetime(run.year, run.month, run.day)
        seen = [r for r in data if r[3] is not None and r[3] < cut]
        users = {}
        for r in sorted(seen, key=lambda r: (r[3], r[0])):
            last, reg = users.get(r[1], (None, r[4][1]))
            users[r[1]] = (r[3] if last is None or r[3] > last else last, reg)
        dormant = sum(1 for last, reg in users.values()
                      if reg < cut - timedelta(days=30) and last < cut - timedelta(days=14))
        assert trend[run] == (len(users), dormant), run
        run += timedelta(days=1)
