"""Dormant users: activity summaries, the dormancy rule, archive copy and move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lift_user_info(docs: DataFrame) -> DataFrame:
    """Documents with the nested user fields as plain columns; missing parts read as null."""
    return docs.select("_id", "user_id", "event_type", "event_time",
                       F.col("user_info.email").alias("email"),
                       F.col("user_info.registration_date").alias("registration_date"))


def user_activity_summary(docs: DataFrame) -> DataFrame:
    """Per user: latest event time and the registration date of the earliest document.

    The earliest document is the smallest (event_time, _id) among documents
    with an event time; its registration date is kept even when null.
    Documents without a user id cannot be attributed to anyone and are left out.
    """
    timed = F.when(F.col("event_time").isNotNull(), F.struct("event_time", "_id"))
    return (docs.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.max("event_time").alias("last_activity"),
                 F.min_by(F.col("user_info.registration_date"), timed).alias("registration_date")))


def _before(as_of: str, days: int) -> F.Column:
    return F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(days))


def dormant_users(summary: DataFrame, as_of: str, min_age_days: int = 30, idle_days: int = 14) -> DataFrame:
    """Users registered before as_of - min_age and last active before as_of - idle (both strict).

    ``inactive_days`` counts whole 24-hour periods from the last activity to as_of.
    """
    idle_us = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("last_activity")
    return (summary
            .where((F.col("registration_date") < _before(as_of, min_age_days))
                   & (F.col("last_activity") < _before(as_of, idle_days)))
            .select("user_id", "last_activity", "registration_date",
                    F.floor(idle_us / F.lit(86_400_000_000)).cast("long").alias("inactive_days")))


def archive_entries(dormant: DataFrame) -> DataFrame:
    """Archive rows (keyed by _id) for dormant users."""
    return dormant.select(F.col("user_id").alias("_id"), "last_activity", "registration_date")


def archive_copy(archive: DataFrame, dormant: DataFrame) -> DataFrame:
    """Rows to append: dormant users not archived yet. Earlier entries are never replaced."""
    return archive_entries(dormant).join(archive.select("_id"), "_id", "left_anti")


def mark_restored(archive: DataFrame, docs: DataFrame, as_of: str, idle_days: int = 14) -> DataFrame:
    """The archive with each user's latest document (``last_seen``) and whether they are active again.

    ``restored`` is true for users seen since as_of - idle (that moment included), whom the dormancy rule
    would not archive again. Users without timed documents stay archived.
    """
    seen = docs.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_id")).agg(
        F.max("event_time").alias("last_seen"))
    return (archive.join(seen, "_id", "left")
            .withColumn("restored", F.coalesce(F.col("last_seen") >= _before(as_of, idle_days), F.lit(False))))


def archive_report(dormant: DataFrame, as_of: str) -> DataFrame:
    """Exactly one row: the date, how many users are dormant and their ids ascending.

    The id list is one value that grows with the dormant population; the
    dormant table itself is the unbounded form.
    """
    return dormant.agg(
        F.count(F.lit(1)).alias("archived_users_count"),
        F.sort_array(F.collect_list("user_id")).alias("archived_user_ids"),
    ).select(F.date_format(F.to_timestamp(F.lit(as_of)), "yyyy-MM-dd").alias("date"),
             "archived_users_count",
             F.coalesce("archived_user_ids", F.array().cast("array<bigint>")).alias("archived_user_ids"))


def mark_archived(docs: DataFrame, dormant: DataFrame) -> DataFrame:
    """Every document with ``archived`` true when its user is dormant."""
    flags = dormant.select("user_id", F.lit(True).alias("archived"))
    return (docs.join(flags, "user_id", "left")
            .withColumn("archived", F.coalesce("archived", F.lit(False))))


def activity_gaps(docs: DataFrame, last_run: str, min_age_days: int, idle_days: int) -> DataFrame:
    """For each active day of a user: the run days (00:00 UTC) on which they are dormant before they are next seen.

    Seen from a run day R, a user's registration date is that of their earliest document, and they are
    dormant when registered before R - min_age and no document falls in [R - idle, R) while one precedes
    it. Between two consecutive active days a and b of a user (b = infinity after the last), that holds
    exactly for run days in (max(last(a) + idle, reg + min_age), first(b)]: ``dormant_from`` to
    ``dormant_to``, which is earlier if there are none. The documents are read once, reduced to one row
    per (user, active day), and each user's window runs over their active days only.
    """
    timed = docs.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    days = (timed.groupBy("user_id", F.to_date("event_time").alias("day"))
            .agg(F.min("event_time").alias("t_first"), F.max("event_time").alias("t_last"),
                 F.min_by(F.col("user_info.registration_date"), F.struct("event_time", "_id")).alias("reg")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    gaps = days.select("user_id", "t_first", F.col("t_last").alias("last_activity"),
                       F.lead("t_first").over(by_day).alias("next_first"),
                       F.first("reg").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("registration_date"),
                       (F.row_number().over(by_day) == 1).alias("is_first"))
    lower = F.greatest(F.col("last_activity") + F.make_dt_interval(F.lit(idle_days)),
                       F.col("registration_date") + F.make_dt_interval(F.lit(min_age_days)))
    # Run days are midnights: the first one strictly after `lower`, the last one at or before next_first.
    end = F.when(F.col("next_first").isNull(), F.to_date(F.lit(last_run))).otherwise(F.to_date(F.col("next_first")))
    start = F.when(F.col("registration_date").isNotNull(), F.date_add(F.to_date(lower), 1))
    return gaps.select("user_id", "t_first", "last_activity", "registration_date", "is_first",
                       start.alias("dormant_from"), end.alias("dormant_to"))


def archive_backfill(gaps: DataFrame, archive: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """The archive after a run on every morning of a range: each user as on the first morning they were dormant.

    Earlier entries stay as they are, with a null ``archived_on``. ``gaps`` comes from :func:`activity_gaps`.
    """
    morning = F.greatest("dormant_from", F.to_date(F.lit(first_run)))
    due = gaps.where((F.col("dormant_from") <= F.col("dormant_to")) & (morning <= F.least("dormant_to", F.to_date(F.lit(last_run)))))
    first = (due.groupBy(F.col("user_id").alias("_id"))
             .agg(F.min(F.struct(morning.alias("archived_on"), "last_activity", "registration_date")).alias("e"))
             .select("_id", "e.*").join(archive.select("_id"), "_id", "left_anti"))
    earlier = archive.select("_id", F.lit(None).cast("date").alias("archived_on"), "last_activity", "registration_date")
    return earlier.unionByName(first)


def archive_reports(gaps: DataFrame, first_run: str, last_run: str) -> DataFrame:
    """The report of :func:`archive_report` for every morning of a range."""
    first, last = F.to_date(F.lit(first_run)), F.to_date(F.lit(last_run))
    start, stop = F.greatest("dormant_from", first), F.least("dormant_to", last)
    daily = gaps.where((F.col("dormant_from") <= F.col("dormant_to")) & (start <= stop)).select("user_id", F.explode(F.sequence(start, stop)).alias("run"))
    listed = daily.groupBy("run").agg(F.sort_array(F.collect_list("user_id")).alias("archived_user_ids"))
    runs = gaps.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("run"))
    ids = F.coalesce("archived_user_ids", F.array().cast("array<bigint>"))
    return runs.join(listed, "run", "left").select(
        F.date_format("run", "yyyy-MM-dd").alias("date"), F.size(ids).cast("long").alias("archived_users_count"),
        ids.alias("archived_user_ids"))


def dormancy_trend(docs: DataFrame, first_run: str, last_run: str,
                   min_age_days: int = 30, idle_days: int = 14) -> DataFrame:
    """For each run day R (00:00 UTC) in range: users known before R and users dormant at R.

    Each gap in a user's activity (see :func:`activity_gaps`) yields one +1/-1 pair of marks, and running
    sums over the run days give the counts, so no user is paired with every day.
    """
    gaps = activity_gaps(docs, last_run, min_age_days, idle_days)
    first = F.to_date(F.lit(first_run))
    dormant = F.col("dormant_from") <= F.col("dormant_to")

    def mark(day: F.Column, k: int, d: int) -> F.Column:
        # Marks before the first run day all count towards it.
        return F.struct(F.greatest(day, first).alias("run_date"), F.lit(k).alias("k"), F.lit(d).alias("d"))

    marks = gaps.select(F.explode(F.array_compact(F.array(
        F.when(F.col("is_first"), mark(F.date_add(F.to_date("t_first"), 1), 1, 0)),
        F.when(dormant, mark(F.col("dormant_from"), 0, 1)),
        F.when(dormant, mark(F.date_add("dormant_to", 1), 0, -1))))).alias("m")).select("m.*")
    per_day = marks.groupBy("run_date").agg(F.sum("k").alias("k"), F.sum("d").alias("d"))
    runs = (docs.sparkSession.range(1)
            .select(F.explode(F.sequence(first, F.to_date(F.lit(last_run)))).alias("run_date")))
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return (runs.join(per_day, "run_date", "left")
            .select("run_date",
                    F.sum(F.coalesce("k", F.lit(0))).over(running).cast("long").alias("known_users"),
                    F.sum(F.coalesce("d", F.lit(0))).over(running).cast("long").alias("dormant_users"))
            .orderBy("run_date"))
