"""Daily event rollups: exact finals and mergeable partial states.

A state row holds, for one (day, event type), a distinct-user sketch, a
partial sum of points and a partial row count. States from any split of
the input (micro-batches, loads, arrival days) merge into the same
answer, so they can be built incrementally, compacted and expired
independently of the raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import sketch
from tallystream.sources.tables import month_key

STATE_KEYS = ("event_date", "event_type")


def event_day(col: str = "event_date") -> F.Column:
    """UTC calendar day of an event timestamp (the session runs in UTC)."""
    return F.to_date(F.col(col))


def daily_event_rollup(events: DataFrame) -> DataFrame:
    """Exact per (day, event type) distinct users, points and actions, newest day first."""
    return (events
            .groupBy(event_day().alias("event_date"), F.col("event_type"))
            .agg(F.count_distinct("user_id").alias("uniq_users"),
                 F.sum("spent_points").alias("total_spent"),
                 F.count(F.lit(1)).alias("actions_count"))
            .orderBy(F.desc("event_date"), F.asc("event_type")))


def rollup_totals(events: DataFrame) -> DataFrame:
    """One row: distinct users overall, points spent and actions; 0s for no input."""
    return events.agg(
        F.count_distinct("user_id").cast("long").alias("total_unique_users"),
        F.coalesce(F.sum("spent_points"), F.lit(0)).cast("long").alias("overall_spent_points"),
        F.count(F.lit(1)).cast("long").alias("overall_actions"))


def build_states(events: DataFrame, dims: Sequence[str] = ("event_type",)) -> DataFrame:
    """Partial states per (UTC day, *dims): sketch of users, partial sum, partial count."""
    return (events
            .groupBy(event_day().alias("event_date"), *dims)
            .agg(sketch.build("user_id").alias("users_sketch"),
                 F.sum("spent_points").alias("spent_points"),
                 F.count(F.lit(1)).alias("actions"))
            .withColumn("event_month", month_key("event_date")))


def merge_states(states: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Collapse any number of state rows per key into one, still mergeable."""
    out = (states.groupBy(*keys)
           .agg(sketch.merge("users_sketch").alias("users_sketch"),
                F.sum("spent_points").alias("spent_points"),
                F.sum("actions").alias("actions")))
    if "event_date" in keys:
        out = out.withColumn("event_month", month_key("event_date"))
    return out


def finalize_states(states: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Finalized rollup rows from stored states, newest day first."""
    merged = merge_states(states, keys)
    out = merged.select(
        *keys,
        sketch.estimate("users_sketch").alias("uniq_users"),
        F.col("spent_points").cast("long").alias("total_spent"),
        F.col("actions").cast("long").alias("actions_count"))
    order = [F.desc(k) if k in ("event_date", "week_start") else F.asc(k) for k in keys]
    return out.orderBy(*order)


def compact_states(states: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """One state row per key; finalizing before or after gives the same answers."""
    return merge_states(states, keys)


def finalize_with_row_counts(states: DataFrame, keys: Sequence[str] = STATE_KEYS) -> DataFrame:
    """Finalized rollup plus ``state_rows``: how many stored state rows each key has."""
    counts = states.groupBy(*keys).agg(F.count(F.lit(1)).alias("state_rows"))
    final = finalize_states(states, keys)
    return (final.join(counts, list(keys))
            .select(*keys, "state_rows", "uniq_users", "total_spent", "actions_count"))


def state_totals(states: DataFrame) -> DataFrame:
    """One row of totals from stored states; users are merged, never added."""
    return states.agg(
        sketch.estimate(sketch.merge("users_sketch")).alias("total_unique_users"),
        F.coalesce(F.sum("spent_points"), F.lit(0)).cast("long").alias("overall_spent_points"),
        F.coalesce(F.sum("actions"), F.lit(0)).cast("long").alias("overall_actions"))


def weekly_rollup(states: DataFrame) -> DataFrame:
    """Merge daily states into ISO weeks (starting Monday) per event type."""
    weekly = states.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("event_date"))))
    return finalize_states(weekly, keys=("week_start", "event_type"))


def day_states(events: DataFrame) -> DataFrame:
    """States per UTC day over all event types together."""
    return build_states(events, dims=())


def range_unique_users(states_by_day: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct users and exact actions for each closed [from_date, to_date].

    Each requested range is spread over its days (a size set by the request,
    not by the data) and joined to the one-row-per-day states on the day,
    then the day sketches of each range are merged. Ranges without rows give 0.
    """
    days = ranges.select(
        "from_date", "to_date",
        F.explode(F.sequence(F.col("from_date"), F.col("to_date"))).alias("event_date"))
    joined = days.join(states_by_day.select("event_date", "users_sketch", "actions"), "event_date", "left")
    return (joined.groupBy("from_date", "to_date")
            .agg(sketch.estimate(sketch.merge("users_sketch")).alias("unique_users"),
                 F.coalesce(F.sum("actions"), F.lit(0)).cast("long").alias("actions_count")))


def state_alive(as_of: str, lifetime_days: int = 180) -> F.Column:
    """True for a state whose day, plus the lifetime, is still later than ``as_of``."""
    return F.col("event_date").cast("timestamp") > _cutoff(as_of, lifetime_days)


def event_alive(as_of: str, lifetime_days: int = 30) -> F.Column:
    """True for a raw event younger than its lifetime at ``as_of``; exactly that old is expired."""
    return F.col("event_date") > _cutoff(as_of, lifetime_days)


def _cutoff(as_of: str, lifetime_days: int) -> F.Column:
    return F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(lifetime_days))


def expire_states(states: DataFrame, as_of: str, lifetime_days: int = 180) -> DataFrame:
    """States still within their lifetime at ``as_of``."""
    return states.where(state_alive(as_of, lifetime_days))


def expire_events(events: DataFrame, as_of: str, lifetime_days: int = 30) -> DataFrame:
    """Raw events still within their lifetime at ``as_of``."""
    return events.where(event_alive(as_of, lifetime_days))


def month_bounds(as_of: str, lifetime_days: int) -> F.Column:
    """The month key of the oldest instant that survives expiry."""
    return month_key(_cutoff(as_of, lifetime_days))
