"""Day-N retention.

"Returned" means active again exactly N days later; the cohort of a day is
everyone active that day. Every form reads the events once: each event is
offered to the days it can answer for, and grouped bit operations combine
the answers, so no self-join of the activity table and no one-array-per-day
intermediate is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.numbers import compact_number, percent
from tallystream.operators.rollup import event_day


def _last_mature_day(as_of: str, n: int) -> F.Column:
    return F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), n)


def _day_flags(events: DataFrame, n: int) -> DataFrame:
    """(day_0, user_id, flags): bit 1 when active on day_0, bit 2 when active on day_0 + n.

    Each event is offered to its own day and to the day n earlier, and one
    grouped ``bit_or`` (combined on the map side) answers both questions in a
    single pass over the events, without a self-join.
    """
    day = event_day()
    offered = events.select("user_id", F.explode(F.array(
        F.struct(day.alias("day_0"), F.lit(1).alias("f")),
        F.struct(F.date_sub(day, n).alias("day_0"), F.lit(2).alias("f")))).alias("o"))
    return (offered.select("user_id", "o.day_0", "o.f")
            .groupBy("day_0", "user_id").agg(F.bit_or("f").alias("flags")))


def retained_users(events: DataFrame, n: int = 7) -> DataFrame:
    """One row per (day_0, user) active on day_0 and again on day_0 + n."""
    return _day_flags(events, n).where(F.col("flags") == 3).select("day_0", "user_id")


def retention_report(events: DataFrame, as_of: str, n: int = 7) -> DataFrame:
    """Per mature day: cohort size, returned ids, count, percent and a 't|r|p%' label."""
    flags = _day_flags(events, n).where(F.col("flags").bitwiseAND(F.lit(1)) == 1)
    out = (flags.where(F.col("day_0") <= _last_mature_day(as_of, n))
           .groupBy("day_0")
           .agg(F.count(F.lit(1)).alias("total_users_day_0"),
                F.sort_array(F.collect_list(F.when(F.col("flags") == 3, F.col("user_id")))).alias("returned_users"))
           .withColumn("returned_in_7_days", F.size("returned_users").cast("long"))
           .withColumn("retention_7d_percent", percent("returned_in_7_days", "total_users_day_0")))
    label = F.concat_ws("|", F.col("total_users_day_0").cast("string"),
                        F.col("returned_in_7_days").cast("string"),
                        F.concat(compact_number("retention_7d_percent"), F.lit("%")))
    return out.withColumn("result_format", label).orderBy("day_0")


def first_seen_retention(events: DataFrame, as_of: str, n: int = 7) -> DataFrame:
    """Day-n retention of new users, grouped by each user's first active day.

    A user's distinct active days (at most the number of days in the data)
    are gathered in one pass; the first day and whether day first + n is
    among them follow without a join.
    """
    day = event_day()
    per_user = events.groupBy("user_id").agg(F.min(day).alias("first_day"), F.collect_set(day).alias("days"))
    back = F.array_contains("days", F.date_add("first_day", n))
    return (per_user.where(F.col("first_day") <= _last_mature_day(as_of, n))
            .groupBy("first_day")
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count(F.when(back, True)).alias("returned_users"))
            .withColumn("retention_percent", percent("returned_users", "new_users"))
            .orderBy("first_day"))


BLOCK = 32  # days per activity bit mask


def retention_curve(events: DataFrame, as_of: str, max_offset: int = 30) -> DataFrame:
    """Retention for every (day, offset k in 1..max_offset) with day + k <= as_of's date.

    Each user's activity is packed into words of 32 days. Each event is
    offered to its own block of days and to the earlier blocks that look as
    far ahead, as bit d of the j-th word; a grouped ``bit_or`` per word builds
    them in one pass, and per-offset counts are sums of single bits per day.
    No join and no per-offset pass are needed.
    """
    if max_offset < 1:
        raise ValueError("max_offset must be at least 1")
    idx = F.datediff(event_day(), F.lit("1970-01-01"))
    block = F.floor(idx / BLOCK).cast("long")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(idx, F.lit(BLOCK)))
    ahead = range(-(-max_offset // BLOCK) + 1)  # a day late in its block reads one word more
    offered = events.select("user_id", F.explode(F.array(*[
        F.struct((block - j).alias("block"), F.lit(j).alias("j"), mask.alias("m")) for j in ahead])).alias("o"))
    words = offered.select("user_id", "o.*").groupBy("user_id", "block").agg(
        *[F.bit_or(F.when(F.col("j") == j, F.col("m")).otherwise(F.lit(0).cast("long"))).alias(f"w{j}") for j in ahead])

    def active(place: F.Column) -> F.Column:
        """1 if the user was active ``place`` days after the block's start, else 0."""
        word = F.element_at(F.array(*[F.col(f"w{j}") for j in ahead]), (F.floor(place / BLOCK) + 1).cast("int"))
        return F.call_function("shiftright", word, F.pmod(place, F.lit(BLOCK))).bitwiseAND(F.lit(1))

    days = words.where(F.col("w0") != 0).select(
        "*", F.explode(F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda r: active(r) == 1)).alias("r"))
    per_day = days.groupBy(
        F.date_add(F.lit("1970-01-01").cast("date"), (F.col("block") * BLOCK + F.col("r")).cast("int")).alias("day_0")
    ).agg(F.count(F.lit(1)).alias("cohort_users"),
          *[F.sum(active(F.col("r") + k)).alias(f"r{k}") for k in range(1, max_offset + 1)])
    returned = F.array(*[F.col(f"r{k}") for k in range(1, max_offset + 1)])
    last = F.to_date(F.to_timestamp(F.lit(as_of)))
    curve = per_day.select("day_0", "cohort_users", F.posexplode(returned).alias("pos", "returned_users"))
    return (curve.select("day_0", (F.col("pos") + 1).cast("int").alias("day_offset"), "cohort_users",
                         F.col("returned_users").cast("long").alias("returned_users"))
            .where(F.date_add("day_0", F.col("day_offset")) <= last)
            .withColumn("retention_percent", percent("returned_users", "cohort_users"))
            .orderBy("day_0", "day_offset"))
