"""Removal of retried inserts from stored events, and from the daily rollup that they inflated.

A sender that gets no answer inserts its rows again, so equal rows are one action. Below the store's folder:

* ``events``: events as they arrived, by month
* ``rollup``: the exact daily rollup of those events, by month
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream import schemas
from tallystream.operators import rollup
from tallystream.session import job, run_dir
from tallystream.sources.tables import load, month_key, read_table, stage

MONTH = T.StructField("event_month", T.IntegerType())
EVENTS = T.StructType([*schemas.ACTIVITY_EVENTS.fields, MONTH])
ROLLUP = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("uniq_users", T.LongType()),
    T.StructField("total_spent", T.LongType()),
    T.StructField("actions_count", T.LongType()),
    MONTH,
])
DAY_AND_TYPE = ["event_date", "event_type"]


def _write_months(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as the whole content of the months they belong to; other months stay as they are."""
    (rows.withColumn("event_month", month_key("event_date")).hint("rebalance", F.col("event_month"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_month").parquet(path))


def store(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Store whole months of events and their daily rollup."""
    _write_months(events.select(*schemas.ACTIVITY_EVENTS.names), f"{root}/events")
    _write_months(rollup.daily_event_rollup(events), f"{root}/rollup")


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup as stored."""
    return read_table(spark, f"{root}/rollup", ROLLUP).drop("event_month")


def remove_retries(spark: SparkSession, root: str) -> DataFrame:
    """Keep one of each set of equal events; return removed_spent and removed_rows per day and type.

    Only months with retries are written again. Their rollup comes first and is worked out from the rows
    that stay, so a run that was interrupted can simply be repeated. A second run finds nothing to remove.
    """
    columns = schemas.ACTIVITY_EVENTS.names
    events = read_table(spark, f"{root}/events", EVENTS)
    tried = stage(events.groupBy("event_month", *columns).agg(F.count(F.lit(1)).alias("tries")), "events-tried")
    extra = F.col("tries") - 1
    removed = stage(tried.where("tries > 1 AND event_month IS NOT NULL")
                    .groupBy(rollup.event_day().alias("event_date"), "event_type")
                    .agg(F.sum(F.col("spent_points") * extra).alias("removed_spent"), F.sum(extra).alias("removed_rows")),
                    "events-removed")
    months = [r[0] for r in removed.select(month_key("event_date")).distinct().collect()]
    if months:
        once = tried.where(F.col("event_month").isin(months))
        _write_months(rollup.daily_event_rollup(once), f"{root}/rollup")
        _write_months(once.select(*columns), f"{root}/events")
    return removed


@job
def run_event_retry_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all events, remove retried ones, and return the corrected rollup with what was removed."""
    root = run_dir(spark, "event-cleanup")
    store(spark, root, load(spark, tables_dir, "activity_events"))
    removed = remove_retries(spark, root)
    zero = F.lit(0).cast("long")
    return (read_rollup(spark, root).join(removed, DAY_AND_TYPE, "left")
            .withColumns({c: F.coalesce(c, zero) for c in ("removed_spent", "removed_rows")}))


# Reference SQL (DuckDB) over the same tables.
EVENT_RETRY_CLEANUP_SQL = """
WITH once AS (SELECT user_id, event_type, spent_points, event_date, received_at, COUNT(*) - 1 AS extra
              FROM activity_events GROUP BY ALL)
SELECT CAST(event_date AT TIME ZONE 'UTC' AS DATE) AS event_date, event_type, COUNT(DISTINCT user_id) AS uniq_users,
       CAST(SUM(spent_points) AS BIGINT) AS total_spent, COUNT(*) AS actions_count,
       CAST(SUM(spent_points * extra) AS BIGINT) AS removed_spent, CAST(SUM(extra) AS BIGINT) AS removed_rows
FROM once GROUP BY 1, 2
"""
