"""Active users per day and over trailing windows, per-user activity, arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions import sketch
from tallystream.functions.numbers import whole_seconds
from tallystream.operators.rollup import event_day


def active_pairs(events: DataFrame) -> DataFrame:
    """Distinct (day, user_id) pairs: the unit every active-user count is built on.

    The distinct is pre-aggregated on the map side, so a user with a huge
    share of the rows contributes one row per day and task to the shuffle.
    """
    return events.select(event_day().alias("date"), "user_id").distinct()


def daily_active_user_rows(events: DataFrame) -> DataFrame:
    """One row per (day, user) with the user's actions and points that day."""
    return (events.groupBy(event_day().alias("date"), "user_id")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.sum("spent_points").alias("spent")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day: distinct users and their ids in ascending order.

    The id list of a day is one value and grows with that day's users;
    ``daily_active_user_rows`` is the form that scales without limit.
    """
    return (active_pairs(events).groupBy("date")
            .agg(F.count(F.lit(1)).alias("daily_uniq_users"),
                 F.sort_array(F.collect_list("user_id")).alias("users")))


def daily_active_users_approx(events: DataFrame) -> DataFrame:
    """Per day: an estimate of distinct users from a mergeable sketch."""
    return (events.groupBy(event_day().alias("date"))
            .agg(sketch.estimate(sketch.build("user_id")).alias("daily_uniq_users")))


def _fill_calendar(per_day: DataFrame, values: list[str], gaps_repeat: bool = True) -> DataFrame:
    """Expand a small per-day table (only days with rows) to every calendar day.

    ``per_day`` holds ``values`` and an ``active`` flag; a day between two
    rows repeats the earlier row's values (``gaps_repeat``) or reads 0, and
    the result spans the first to the last active day. The table has one
    row per day, so its single ordered window is small.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy("day")
    spans = per_day.select(
        "day", *values,
        F.lead("day").over(ordered).alias("_next"),
        F.min(F.when(F.col("active"), F.col("day"))).over(everything).alias("_first"),
        F.max(F.when(F.col("active"), F.col("day"))).over(everything).alias("_last"))
    end = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    filled = spans.select(F.posexplode(F.sequence("day", end)).alias("_gap", "_day"), *values, "_first", "_last")
    kept = [F.col(v) if gaps_repeat else F.when(F.col("_gap") == 0, F.col(v)).otherwise(F.lit(0)).cast("long").alias(v)
            for v in values]
    return (filled.where(F.col("_day").between(F.col("_first"), F.col("_last")))
            .select(F.col("_day").alias("day"), *kept))


def rolling_active_users(events: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Exact dau, trailing-``short``-day and trailing-``long``-day distinct users per calendar day.

    A user active on day d is counted by a trailing window ending at t when d
    is their latest active day at or before t and t - d < window. Each
    (user, day) pair therefore covers [d, min(d + window, next active day)),
    and the counts are running sums of +1/-1 marks over the calendar. The
    per-user window runs over distinct active days only, so it is bounded by
    the number of days, whatever a user's share of the events; the events
    are read once.
    """
    pairs = active_pairs(events)
    spans = pairs.withColumn("next_day", F.lead("date").over(Window.partitionBy("user_id").orderBy("date")))

    def stop(width: int) -> F.Column:
        end = F.date_add("date", width)
        return F.when(F.col("next_day").isNull() | (F.col("next_day") > end), end).otherwise(F.col("next_day"))

    def mark(day, a, w, m):
        return F.struct(day.alias("day"), F.lit(a).alias("a"), F.lit(w).alias("w"), F.lit(m).alias("m"))

    marks = spans.select(F.explode(F.array(
        mark(F.col("date"), 1, 1, 1), mark(F.date_add("date", 1), -1, 0, 0),
        mark(stop(short), 0, -1, 0), mark(stop(long), 0, 0, -1))).alias("k")).select("k.*")
    per_day = marks.groupBy("day").agg(F.sum("a").alias("a"), F.sum("w").alias("w"), F.sum("m").alias("m"),
                                       F.max(F.col("a") == 1).alias("active"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("day", "active", *[F.sum(c).over(running).cast("long").alias(n)
                                               for c, n in (("a", "dau"), ("w", "wau"), ("m", "mau"))])
    return _fill_calendar(totals, ["dau", "wau", "mau"]).orderBy("day")


def rolling_active_users_approx(events: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Estimated dau / wau / mau from one mergeable sketch per day.

    Each day's sketch is offered to the ``long`` windows that contain it;
    that fan-out is bounded by days x window length, independent of events.
    Days no sketch reaches (gaps of more than ``long`` days) read as 0.
    """
    daily = (events.groupBy(event_day().alias("date"))
             .agg(sketch.build("user_id").alias("users_sketch")))
    spread = daily.select(
        "users_sketch", "date",
        F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("lag"))
    spread = spread.select("users_sketch", "lag", F.date_add("date", F.col("lag")).alias("day"))
    windows = (spread.groupBy("day")
               .agg(sketch.merge(F.when(F.col("lag") == 0, F.col("users_sketch"))).alias("d"),
                    sketch.merge(F.when(F.col("lag") < short, F.col("users_sketch"))).alias("w"),
                    sketch.merge("users_sketch").alias("m"),
                    F.max(F.col("lag") == 0).alias("active")))
    per_day = windows.select("day", "active", sketch.estimate("d").alias("dau"), sketch.estimate("w").alias("wau"),
                             sketch.estimate("m").alias("mau"))
    return _fill_calendar(per_day, ["dau", "wau", "mau"], gaps_repeat=False).orderBy("day")


def user_activity_rollup(events: DataFrame) -> DataFrame:
    """Per user: first and last event, distinct active days, actions and points."""
    return (events.groupBy("user_id")
            .agg(F.min("event_date").alias("first_event_at"),
                 F.max("event_date").alias("last_event_at"),
                 F.count_distinct(event_day()).cast("long").alias("active_days"),
                 F.count(F.lit(1)).alias("actions"),
                 F.sum("spent_points").alias("total_spent")))


def late_event_stats(events: DataFrame) -> DataFrame:
    """Per event day: rows, rows received on a later day, and the largest delay in seconds."""
    late = F.to_date("received_at") > F.to_date("event_date")
    out = (events.groupBy(event_day().alias("event_date"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.count(F.when(late, True)).alias("late_events"),
                F.max(whole_seconds("event_date", "received_at")).alias("max_delay_seconds")))
    return out


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of one user's events in which each follows the one before within ``gap_minutes``.

    Sessions are first built within single hours, so a user with a huge share of the events is spread over
    all hours; those that touch at an hour's border are then merged, in a window over a few rows per hour.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Rows with ``run``: it rises where a row starts later than ``gap`` after all before it have ended."""
        order = Window.partitionBy(*keys).orderBy(start, end)
        before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        opened = rows.withColumn("_opens", F.coalesce(F.col(start) > before + gap, F.lit(True)).cast("int"))
        return opened.withColumn("run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")

    moments = events.groupBy("user_id", F.col("event_date").alias("at")).agg(
        F.count(F.lit(1)).alias("actions"), F.sum("spent_points").alias("total_spent"))
    total = [F.sum("actions").alias("actions"), F.sum("total_spent").alias("total_spent")]
    parts = (numbered(moments.withColumn("hour", F.date_trunc("hour", "at")), ["user_id", "hour"], "at", "at")
             .groupBy("user_id", "hour", "run")
             .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"), *total).drop("hour", "run"))
    return (numbered(parts, ["user_id"], "session_start", "session_end").groupBy("user_id", "run")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *total)
            .drop("run"))


def weekly_user_growth(events: DataFrame) -> DataFrame:
    """Per ISO week: active users, split into new, retained and returned ones, and users lost since the week before.

    Each user's active weeks are put in order once; every week then adds to its own counts and, if the user
    stays away the week after, to that week's lost users. Weeks without events are included.
    """
    pairs = events.select("user_id", F.to_date(F.date_trunc("week", event_day())).alias("week")).distinct()
    order = Window.partitionBy("user_id").orderBy("week")
    seen = pairs.select("week", F.lag("week").over(order).alias("last"), F.lead("week").over(order).alias("next"))
    after, retained = F.date_add("week", 7), F.col("last") == F.date_sub("week", 7)

    def mark(week: F.Column, **counts: F.Column) -> F.Column:
        names = ("active", "new", "retained", "returned", "lost")
        return F.struct(week.alias("week_start"), *[
            F.coalesce(counts.get(n, F.lit(False)), F.lit(False)).cast("long").alias(f"{n}_users") for n in names])

    here = mark(F.col("week"), active=F.lit(True), new=F.col("last").isNull(), retained=retained,
                returned=F.col("last").isNotNull() & ~retained)
    away = F.when(F.col("next").isNull() | (F.col("next") > after), mark(after, lost=F.lit(True)))
    counts = seen.select(F.inline(F.array_compact(F.array(here, away)))).groupBy("week_start")
    names = ["active_users", "new_users", "retained_users", "returned_users", "lost_users"]
    per_week = counts.agg(*[F.sum(n).alias(n) for n in names])
    span = per_week.where("active_users > 0").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = span.dropna().select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    return (weeks.join(per_week, "week_start", "left")
            .select("week_start", *[F.coalesce(n, F.lit(0)).alias(n) for n in names]).orderBy("week_start"))


def signup_funnel(events: DataFrame, as_of: str, window_days: int = 7) -> DataFrame:
    """Per signup day: new users, those who logged in within the window, and those who then purchased in it.

    A user's window opens with their first signup. It is laid out as one row per user and day, which spreads
    a user with a huge share of the events over those days; only the first login and the last purchase inside
    the window are kept, since some purchase follows the login exactly if the last one does. Days whose
    windows had not all ended at ``as_of`` are left out.
    """
    length = F.make_dt_interval(F.lit(window_days))
    signups = (events.where(F.col("event_type") == "signup").groupBy("user_id").agg(F.min("event_date").alias("opens"))
               .withColumn("signup_day", F.to_date("opens"))
               .where(F.date_add("signup_day", window_days + 1).cast("timestamp") <= F.to_timestamp(F.lit(as_of))))
    days = signups.select("user_id", "opens", F.explode(F.sequence(
        "signup_day", F.date_add("signup_day", window_days))).alias("day"))
    inside = (F.col("event_date") >= F.col("opens")) & (F.col("event_date") < F.col("opens") + length)
    steps = (events.where(F.col("event_type").isin("login", "purchase")).withColumn("day", event_day())
             .join(days, ["user_id", "day"]).where(inside).groupBy("user_id")
             .agg(F.min(F.when(F.col("event_type") == "login", F.col("event_date"))).alias("login"),
                  F.max(F.when(F.col("event_type") == "purchase", F.col("event_date"))).alias("purchase")))
    return (signups.join(steps, "user_id", "left").groupBy("signup_day")
            .agg(F.count(F.lit(1)).alias("signed_up"), F.count("login").alias("logged_in"),
                 F.count_if(F.col("purchase") >= F.col("login")).alias("purchased"))
            .orderBy("signup_day"))


def top_spenders(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most points, ties by user id, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition; only those final k rows are numbered.
    """
    per_user = (events.groupBy("user_id")
                .agg(F.sum("spent_points").alias("total_spent"),
                     F.count(F.lit(1)).alias("actions")))
    top = per_user.orderBy(F.desc("total_spent"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_spent"), F.asc("user_id")))
    return top.select(rank.alias("rank"), "user_id", "total_spent", "actions")
