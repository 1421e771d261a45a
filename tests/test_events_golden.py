"""Event analytics on the published seed and on edge cases."""

from datetime import datetime, timedelta

from tallystream import schemas
from tallystream.operators import activity, retention, rollup

from .conftest import rows_of

AS_OF = "2025-11-03 12:00:00"
NOW = datetime(2025, 11, 3, 10, 0, 0)

# (days ago, user, type, points): the twenty seed events.
SEED = [
    (10, 1, "login", 0), (10, 2, "signup", 0), (10, 3, "login", 0),
    (7, 1, "login", 0), (7, 2, "login", 0), (7, 3, "purchase", 30),
    (5, 1, "purchase", 50), (5, 2, "logout", 0), (5, 4, "login", 0),
    (3, 1, "login", 0), (3, 3, "purchase", 70), (3, 5, "signup", 0),
    (1, 2, "purchase", 20), (1, 4, "logout", 0), (1, 5, "login", 0),
    (0, 1, "purchase", 25), (0, 2, "login", 0), (0, 3, "logout", 0), (0, 6, "signup", 0), (0, 6, "purchase", 100),
]


def seed_events(spark, rows=SEED):
    data = [(u, t, p, NOW - timedelta(days=d), NOW - timedelta(days=d)) for d, u, t, p in rows]
    return spark.createDataFrame(data, schemas.ACTIVITY_EVENTS)


def test_seed_totals(spark):
    assert rows_of(rollup.rollup_totals(seed_events(spark))) == [(6, 295, 20)]
    assert rows_of(rollup.state_totals(rollup.build_states(seed_events(spark)))) == [(6, 295, 20)]


def test_seed_daily_rollup(spark):
    got = {(str(r[0]), r[1]): r[2:] for r in rows_of(rollup.daily_event_rollup(seed_events(spark)))}
    assert got[("2025-10-24", "login")] == (2, 0, 2)
    assert got[("2025-10-24", "signup")] == (1, 0, 1)
    assert got[("2025-10-27", "purchase")] == (1, 30, 1)
    assert got[("2025-11-03", "purchase")] == (2, 125, 2)
    assert len(got) == 17


def test_totals_whatever_the_split(spark):
    events = seed_events(spark)
    halves = [events.where("user_id % 2 = 0"), events.where("user_id % 2 = 1")]
    states = rollup.build_states(halves[0]).unionByName(rollup.build_states(halves[1]))
    assert rows_of(rollup.state_totals(states)) == [(6, 295, 20)]
    assert sorted(rows_of(rollup.finalize_states(states))) == sorted(rows_of(rollup.daily_event_rollup(events)))
    compacted = rollup.compact_states(states)
    assert sorted(rows_of(rollup.finalize_states(compacted))) == sorted(rows_of(rollup.finalize_states(states)))
    assert sorted(rows_of(rollup.finalize_states(rollup.compact_states(compacted)))) == sorted(
        rows_of(rollup.finalize_states(states)))


def test_seed_retention_report(spark):
    got = rows_of(retention.retention_report(seed_events(spark), AS_OF))
    assert [(str(r[0]),) + r[1:] for r in got] == [
        ("2025-10-24", 3, (1, 3), 2, 66.67, "3|2|66.67%"),
        ("2025-10-27", 3, (1, 2, 3), 3, 100.0, "3|3|100%"),
    ]


def test_retention_edges(spark):
    # Day 0 has 32 users; one of them returns exactly 7 days later, others on day 6 or 8 only.
    rows = [(20, u, "login", 0) for u in range(100, 132)] + [(20, 4294967295, "login", 0)]
    rows += [(13, 100, "view", 0), (14, 101, "view", 0), (12, 102, "view", 0), (13, 4294967295, "view", 0)]
    rows += [(30, 7, "login", 0)]  # a day with nobody on day + 7
    got = {str(r[0]): r for r in rows_of(retention.retention_report(seed_events(spark, rows), AS_OF))}
    day = str((NOW - timedelta(days=20)).date())
    assert got[day][1:] == (33, (100, 4294967295), 2, 6.06, "33|2|6.06%")
    lonely = got[str((NOW - timedelta(days=30)).date())]
    assert lonely[1:] == (1, (), 0, 0.0, "1|0|0%")
    one_of_32 = [(20, u, "login", 0) for u in range(200, 232)] + [(13, 200, "view", 0)]
    row = rows_of(retention.retention_report(seed_events(spark, one_of_32), AS_OF))[0]
    assert row[4:] == (3.12, "32|1|3.12%")
    eighth = [(20, u, "login", 0) for u in range(8)] + [(13, 0, "view", 0)]
    assert rows_of(retention.retention_report(seed_events(spark, eighth), AS_OF))[0][5] == "8|1|12.5%"


def test_empty_input_totals_are_zero(spark):
    empty = spark.createDataFrame([], schemas.ACTIVITY_EVENTS)
    assert rows_of(rollup.rollup_totals(empty)) == [(0, 0, 0)]
    assert rows_of(rollup.state_totals(rollup.build_states(empty))) == [(0, 0, 0)]


def test_expiry_is_strict(spark):
    as_of = datetime(2025, 11, 3, 12, 0, 0)
    data = [(1, "login", 0, as_of - timedelta(days=30), as_of),
            (2, "login", 0, as_of - timedelta(days=30) + timedelta(microseconds=1), as_of),
            (3, "login", 0, as_of + timedelta(days=1), as_of)]
    events = spark.createDataFrame(data, schemas.ACTIVITY_EVENTS)
    kept = sorted(r[0] for r in rows_of(rollup.expire_events(events, AS_OF).select("user_id")))
    assert kept == [2, 3]


def test_rolling_windows_are_nested(spark):
    got = rows_of(activity.rolling_active_users(seed_events(spark)))
    assert len(got) == 11  # every calendar day from the first to the last
    assert all(r[1] <= r[2] <= r[3] for r in got)
    assert got[-1][1:] == (4, 6, 6)


def test_late_delay_floors_negative_seconds(spark):
    t = datetime(2025, 10, 1, 12, 0, 0)
    data = [(1, "login", 0, t, t - timedelta(seconds=1, microseconds=500000))]
    got = rows_of(activity.late_event_stats(spark.createDataFrame(data, schemas.ACTIVITY_EVENTS)))
    assert got[0][1:] == (1, 0, -2)


def test_rolling_windows_across_a_long_gap(spark):
    rows = [(50, 1, "login", 0), (50, 2, "login", 0), (45, 2, "login", 0), (5, 3, "login", 0)]
    exact = {str(r[0]): r[1:] for r in rows_of(activity.rolling_active_users(seed_events(spark, rows)))}
    approx = {str(r[0]): r[1:] for r in rows_of(activity.rolling_active_users_approx(seed_events(spark, rows)))}
    assert exact == approx
    assert len(exact) == 46
    first = str((NOW - timedelta(days=50)).date())
    assert exact[first] == (2, 2, 2)
    assert exact[str((NOW - timedelta(days=44)).date())] == (0, 2, 2)
    assert exact[str((NOW - timedelta(days=39)).date())] == (0, 1, 2)
    assert exact[str((NOW - timedelta(days=38)).date())] == (0, 0, 2)
    assert exact[str((NOW - timedelta(days=10)).date())] == (0, 0, 0)
    assert exact[str((NOW - timedelta(days=5)).date())] == (1, 1, 1)
