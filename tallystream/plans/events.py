"""Event analytics jobs over ``activity_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators import activity, retention, rollup
from tallystream.session import job, run_dir
from tallystream.sources.expiry import expire_months
from tallystream.sources.tables import load, month_key, read_table, write_partitioned_sorted

# Reporting moment of the nightly analytics run over the bundled tables.
REPORT_AS_OF = "2025-11-03 12:00:00"
# Moment at which daily states are expired.
STATE_EXPIRY_AS_OF = "2026-03-01 00:00:00"
RAW_LIFETIME_DAYS = 30
STATE_LIFETIME_DAYS = 180
UINT32_MAX = 4294967295

EVENT_TABLE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("spent_points", T.LongType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("event_month", T.IntegerType()),
])

STATE_TABLE = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("users_sketch", T.BinaryType()),
    T.StructField("spent_points", T.LongType()),
    T.StructField("actions", T.LongType()),
    T.StructField("event_month", T.IntegerType()),
])


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "activity_events")


def _out_of_range(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > UINT32_MAX)


def ingest_invalid() -> F.Column:
    """True for raw rows failing the range checks; simple enough to reach the Parquet scan."""
    return _out_of_range("user_id") | _out_of_range("spent_points") | F.col("event_date").isNull()


def ingest_reason() -> F.Column:
    """Why a raw event row is rejected, or null when it is valid."""
    return (F.when(_out_of_range("user_id"), "user_id_out_of_range")
            .when(_out_of_range("spent_points"), "spent_points_out_of_range")
            .when(F.col("event_date").isNull(), "missing_event_date"))


def ingest_events(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append valid rows to a month-partitioned event table sorted by time and user.

    Rows failing the range checks go to the quarantine with their reason;
    that pass pushes the checks into the scan, so row groups whose
    statistics show only valid values are skipped. ``received_at`` is not stored.
    """
    raw.where(ingest_invalid()).withColumn("reject_reason", ingest_reason()) \
        .write.mode("append").parquet(quarantine_path)
    valid = raw.where(~ingest_invalid()).select(
        "user_id", "event_type", "spent_points", "event_date", month_key("event_date").alias("event_month"))
    write_partitioned_sorted(valid, table_path, "event_month", ["event_date", "user_id"])


@job
def run_events_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``activity_events`` into a new event table and return its rows."""
    out = run_dir(spark, "events-ingest")
    ingest_events(_events(spark, tables_dir), f"{out}/events", f"{out}/quarantine")
    return read_table(spark, f"{out}/events", EVENT_TABLE)


def expire_event_table(spark: SparkSession, table_path: str, as_of: str,
                       lifetime_days: int = RAW_LIFETIME_DAYS) -> DataFrame:
    """Remove expired rows from an event table where it lies, and return the table."""
    expire_months(spark, table_path, EVENT_TABLE, rollup.event_alive(as_of, lifetime_days),
                  rollup.month_bounds(as_of, lifetime_days))
    return read_table(spark, table_path, EVENT_TABLE)


@job
def run_event_ttl_expire(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Ingest ``activity_events``, expire raw rows at ``as_of`` and return what remains."""
    out = run_dir(spark, "events-expire")
    ingest_events(_events(spark, tables_dir), f"{out}/events", f"{out}/quarantine")
    return expire_event_table(spark, f"{out}/events", as_of)


def write_states(states: DataFrame, path: str, mode: str = "append") -> None:
    """Store state rows partitioned by month of their day; large months are split over several tasks."""
    (states.select(*[f.name for f in STATE_TABLE.fields])
     .hint("rebalance", F.col("event_month")).write.mode(mode).partitionBy("event_month").parquet(path))


def read_states(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, STATE_TABLE)


def build_state_table(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    """Build per-(day, type) states from all events and store them; return path and table."""
    path = f"{run_dir(spark, name)}/states"
    write_states(rollup.build_states(_events(spark, tables_dir)), path)
    return path, read_states(spark, path)


@job
def run_daily_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.daily_event_rollup(_events(spark, tables_dir))


@job
def run_rollup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.rollup_totals(_events(spark, tables_dir))


@job
def run_rollup_sketch_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store mergeable states per day and type, then finalize them."""
    _, states = build_state_table(spark, tables_dir, "rollup-states")
    return rollup.finalize_states(states)


@job
def run_rollup_sketch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, states = build_state_table(spark, tables_dir, "rollup-totals")
    return rollup.state_totals(states)


@job
def run_weekly_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, states = build_state_table(spark, tables_dir, "rollup-weekly")
    return rollup.weekly_rollup(states)


def compact_state_table(spark: SparkSession, states: DataFrame, out_path: str) -> DataFrame:
    """Write committed state rows as a new table version with one row per (day, type); returns it.

    New versions go to a new path; an existing path is never overwritten.
    """
    write_states(rollup.compact_states(states), out_path, mode="errorifexists")
    return read_states(spark, out_path)


def expire_state_table(spark: SparkSession, states_path: str, as_of: str,
                       lifetime_days: int = STATE_LIFETIME_DAYS) -> DataFrame:
    """Remove expired states from a state table where it lies, and return the table."""
    expire_months(spark, states_path, STATE_TABLE, rollup.state_alive(as_of, lifetime_days),
                  rollup.month_bounds(as_of, lifetime_days))
    return read_states(spark, states_path)


@job
def run_rollup_ttl_expire(spark: SparkSession, tables_dir: str, as_of: str = STATE_EXPIRY_AS_OF) -> DataFrame:
    """Build states from all events, expire them at ``as_of`` and finalize the survivors."""
    path, _ = build_state_table(spark, tables_dir, "rollup-expire")
    return rollup.finalize_states(expire_state_table(spark, path, as_of))


@job
def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(_events(spark, tables_dir))


@job
def run_daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users_approx(_events(spark, tables_dir))


@job
def run_daily_active_user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_user_rows(_events(spark, tables_dir))


@job
def run_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_users(_events(spark, tables_dir))


@job
def run_rolling_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_users_approx(_events(spark, tables_dir))


@job
def run_user_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_activity_rollup(_events(spark, tables_dir))


@job
def run_late_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_event_stats(_events(spark, tables_dir))


@job
def run_top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_spenders(_events(spark, tables_dir), k=100)


@job
def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_sessions(_events(spark, tables_dir), gap_minutes=30)


@job
def run_weekly_user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_user_growth(_events(spark, tables_dir))


@job
def run_signup_funnel(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return activity.signup_funnel(_events(spark, tables_dir), as_of, window_days=7)


@job
def run_retention_report(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return retention.retention_report(_events(spark, tables_dir), as_of, n=7)


@job
def run_retained_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retained_users(_events(spark, tables_dir), n=7)


@job
def run_retention_curve(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return retention.retention_curve(_events(spark, tables_dir), as_of, max_offset=30)


@job
def run_first_seen_retention(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return retention.first_seen_retention(_events(spark, tables_dir), as_of, n=7)


# Reference SQL (DuckDB) over the same tables, stating what the jobs above
# return. Times are stored with a zone, so days are taken in UTC explicitly.
_DAY = "CAST(event_date AT TIME ZONE 'UTC' AS DATE)"
_PAIRS = f"SELECT DISTINCT {_DAY} AS d, user_id FROM activity_events"

DAILY_EVENT_ROLLUP_SQL = f"""
SELECT {_DAY} AS event_date, event_type, COUNT(DISTINCT user_id) AS uniq_users,
       CAST(SUM(spent_points) AS BIGINT) AS total_spent, COUNT(*) AS actions_count
FROM activity_events GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

ROLLUP_TOTALS_SQL = """
SELECT COUNT(DISTINCT user_id) AS total_unique_users,
       CAST(COALESCE(SUM(spent_points), 0) AS BIGINT) AS overall_spent_points,
       COUNT(*) AS overall_actions
FROM activity_events
"""

WEEKLY_EVENT_ROLLUP_SQL = f"""
SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, event_type,
       COUNT(DISTINCT user_id) AS uniq_users, CAST(SUM(spent_points) AS BIGINT) AS total_spent,
       COUNT(*) AS actions_count
FROM activity_events GROUP BY 1, 2
"""

ROLLUP_TTL_EXPIRE_SQL = f"""
SELECT * FROM ({DAILY_EVENT_ROLLUP_SQL})
WHERE CAST(event_date AS TIMESTAMP) + INTERVAL {STATE_LIFETIME_DAYS} DAY > TIMESTAMP '{STATE_EXPIRY_AS_OF}'
"""

EVENT_TTL_EXPIRE_SQL = f"""
SELECT user_id, event_type, spent_points, event_date AT TIME ZONE 'UTC' AS event_date,
       CAST(strftime(event_date AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS event_month
FROM activity_events
WHERE event_date AT TIME ZONE 'UTC' > TIMESTAMP '{REPORT_AS_OF}' - INTERVAL {RAW_LIFETIME_DAYS} DAY
"""

EVENTS_INGEST_SQL = f"""
SELECT user_id, event_type, spent_points, event_date AT TIME ZONE 'UTC' AS event_date,
       CAST(strftime(event_date AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS event_month
FROM activity_events
WHERE user_id BETWEEN 0 AND {UINT32_MAX} AND spent_points BETWEEN 0 AND {UINT32_MAX} AND event_date IS NOT NULL
"""

DAILY_ACTIVE_USERS_COUNT_SQL = f"""
SELECT {_DAY} AS date, COUNT(DISTINCT user_id) AS daily_uniq_users FROM activity_events GROUP BY 1
"""

DAILY_ACTIVE_USER_ROWS_SQL = f"""
SELECT {_DAY} AS date, user_id, COUNT(*) AS actions, CAST(SUM(spent_points) AS BIGINT) AS spent
FROM activity_events GROUP BY 1, 2
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH p AS ({_PAIRS}),
cal AS (SELECT CAST(x AS DATE) AS day
        FROM generate_series((SELECT CAST(MIN(d) AS TIMESTAMP) FROM p), (SELECT CAST(MAX(d) AS TIMESTAMP) FROM p),
                             INTERVAL 1 DAY) AS t(x))
SELECT day, COUNT(DISTINCT CASE WHEN d = day THEN user_id END) AS dau,
       COUNT(DISTINCT CASE WHEN d > day - 7 THEN user_id END) AS wau,
       COUNT(DISTINCT user_id) AS mau
FROM cal LEFT JOIN p ON p.d BETWEEN cal.day - 29 AND cal.day
GROUP BY day ORDER BY day
"""

USER_ACTIVITY_ROLLUP_SQL = f"""
SELECT user_id, MIN(event_date) AT TIME ZONE 'UTC' AS first_event_at, MAX(event_date) AT TIME ZONE 'UTC' AS last_event_at,
       COUNT(DISTINCT {_DAY}) AS active_days, COUNT(*) AS actions, CAST(SUM(spent_points) AS BIGINT) AS total_spent
FROM activity_events GROUP BY user_id
"""

LATE_EVENT_STATS_SQL = f"""
SELECT {_DAY} AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) > {_DAY}) AS late_events,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(event_date)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM activity_events GROUP BY 1
"""

TOP_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, user_id) AS INTEGER) AS rank, user_id, total_spent, actions
FROM (SELECT user_id, CAST(SUM(spent_points) AS BIGINT) AS total_spent, COUNT(*) AS actions
      FROM activity_events GROUP BY user_id)
ORDER BY total_spent DESC, user_id LIMIT 100
"""

RETAINED_USERS_SQL = f"""
WITH p AS ({_PAIRS})
SELECT a.d AS day_0, a.user_id FROM p a JOIN p b ON a.user_id = b.user_id AND b.d = a.d + 7
"""

FIRST_SEEN_RETENTION_SQL = f"""
WITH p AS ({_PAIRS}),
f AS (SELECT user_id, MIN(d) AS first_day FROM p GROUP BY user_id)
SELECT f.first_day, COUNT(*) AS new_users, COUNT(b.user_id) AS returned_users,
       round_even(100.0 * COUNT(b.user_id) / COUNT(*), 2)::DOUBLE AS retention_percent
FROM f LEFT JOIN p b ON b.user_id = f.user_id AND b.d = f.first_day + 7
WHERE f.first_day <= CAST(TIMESTAMP '{REPORT_AS_OF}' AS DATE) - 7
GROUP BY f.first_day ORDER BY f.first_day
"""

RETENTION_CURVE_SQL = f"""
WITH p AS ({_PAIRS}),
c AS (SELECT d, COUNT(*) AS cohort_users FROM p GROUP BY d),
k AS (SELECT CAST(x AS INTEGER) AS k FROM range(1, 31) AS t(x)),
r AS (SELECT a.d, CAST(b.d - a.d AS INTEGER) AS k, COUNT(*) AS returned
      FROM p a JOIN p b ON a.user_id = b.user_id AND b.d > a.d AND b.d <= a.d + 30 GROUP BY 1, 2)
SELECT c.d AS day_0, k.k AS day_offset, c.cohort_users, COALESCE(r.returned, 0) AS returned_users,
       round_even(100.0 * COALESCE(r.returned, 0) / c.cohort_users, 2)::DOUBLE AS retention_percent
FROM c JOIN k ON c.d + k.k <= CAST(TIMESTAMP '{REPORT_AS_OF}' AS DATE)
LEFT JOIN r ON r.d = c.d AND r.k = k.k
ORDER BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, COALESCE(event_date > lag(event_date) OVER w + INTERVAL 30 MINUTE, TRUE) AS opens
  FROM activity_events WINDOW w AS (PARTITION BY user_id ORDER BY event_date)),
numbered AS (SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_date) AS run FROM marked)
SELECT user_id, MIN(event_date) AT TIME ZONE 'UTC' AS session_start, MAX(event_date) AT TIME ZONE 'UTC' AS session_end,
       COUNT(*) AS actions, CAST(SUM(spent_points) AS BIGINT) AS total_spent
FROM numbered GROUP BY user_id, run
"""

WEEKLY_USER_GROWTH_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS w FROM activity_events),
firsts AS (SELECT user_id, MIN(w) AS f FROM p GROUP BY user_id),
weeks AS (SELECT CAST(x AS DATE) AS w FROM generate_series((SELECT MIN(w) FROM p), (SELECT MAX(w) FROM p), INTERVAL 7 DAY) AS t(x)),
was AS (SELECT p.w, p.user_id, f = p.w AS is_new, b.user_id IS NOT NULL AS was_there
        FROM p JOIN firsts USING (user_id) LEFT JOIN p b ON b.user_id = p.user_id AND b.w = p.w - 7)
SELECT weeks.w AS week_start, COUNT(was.user_id) AS active_users, COUNT(*) FILTER (WHERE is_new) AS new_users,
       COUNT(*) FILTER (WHERE was_there) AS retained_users, COUNT(*) FILTER (WHERE NOT is_new AND NOT was_there) AS returned_users,
       (SELECT COUNT(*) FROM p a WHERE a.w = weeks.w - 7
          AND NOT EXISTS (SELECT 1 FROM p b WHERE b.user_id = a.user_id AND b.w = weeks.w)) AS lost_users
FROM weeks LEFT JOIN was ON was.w = weeks.w GROUP BY weeks.w ORDER BY weeks.w
"""

SIGNUP_FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, event_type, event_date AT TIME ZONE 'UTC' AS t FROM activity_events),
s AS (SELECT user_id, MIN(t) AS opens FROM e WHERE event_type = 'signup' GROUP BY user_id),
l AS (SELECT s.user_id, MIN(t) AS login FROM s JOIN e USING (user_id)
      WHERE event_type = 'login' AND t >= opens AND t < opens + INTERVAL 7 DAY GROUP BY s.user_id)
SELECT CAST(opens AS DATE) AS signup_day, COUNT(*) AS signed_up, COUNT(login) AS logged_in,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.user_id = s.user_id AND event_type = 'purchase'
                                        AND t >= login AND t < opens + INTERVAL 7 DAY)) AS purchased
FROM s LEFT JOIN l USING (user_id)
WHERE CAST(opens AS DATE) + INTERVAL 8 DAY <= TIMESTAMP '{REPORT_AS_OF}'
GROUP BY 1 ORDER BY 1
"""
