"""Event analytics jobs against reference SQL over the sample tables."""

import pytest

from tallystream.plans import event_cleanup, events

from .conftest import assert_same

CASES = [
    ("run_daily_event_rollup", events.DAILY_EVENT_ROLLUP_SQL, True),
    ("run_rollup_totals", events.ROLLUP_TOTALS_SQL, False),
    ("run_rollup_sketch_daily", events.DAILY_EVENT_ROLLUP_SQL, True),
    ("run_rollup_sketch_totals", events.ROLLUP_TOTALS_SQL, False),
    ("run_weekly_event_rollup", events.WEEKLY_EVENT_ROLLUP_SQL, False),
    ("run_rollup_ttl_expire", events.ROLLUP_TTL_EXPIRE_SQL, False),
    ("run_event_ttl_expire", events.EVENT_TTL_EXPIRE_SQL, False),
    ("run_events_ingest", events.EVENTS_INGEST_SQL, False),
    ("run_daily_active_users_approx", events.DAILY_ACTIVE_USERS_COUNT_SQL, False),
    ("run_daily_active_user_rows", events.DAILY_ACTIVE_USER_ROWS_SQL, False),
    ("run_rolling_active_users", events.ROLLING_ACTIVE_USERS_SQL, True),
    ("run_rolling_active_users_approx", events.ROLLING_ACTIVE_USERS_SQL, True),
    ("run_user_activity_rollup", events.USER_ACTIVITY_ROLLUP_SQL, False),
    ("run_late_event_stats", events.LATE_EVENT_STATS_SQL, False),
    ("run_top_spenders", events.TOP_SPENDERS_SQL, True),
    ("run_user_sessions", events.USER_SESSIONS_SQL, False),
    ("run_weekly_user_growth", events.WEEKLY_USER_GROWTH_SQL, True),
    ("run_signup_funnel", events.SIGNUP_FUNNEL_SQL, True),
    ("run_retained_users", events.RETAINED_USERS_SQL, False),
    ("run_first_seen_retention", events.FIRST_SEEN_RETENTION_SQL, True),
    ("run_retention_curve", events.RETENTION_CURVE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same(getattr(events, job)(spark, sf_dir), duck, sql, ordered)


def test_retry_cleanup_matches_reference_sql(spark, sf_dir, duck):
    assert_same(event_cleanup.run_event_retry_cleanup(spark, sf_dir), duck, event_cleanup.EVENT_RETRY_CLEANUP_SQL)
