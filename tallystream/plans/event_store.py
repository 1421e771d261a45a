"""The event store: raw events and a live rollup that daily runs extend, compact and expire.

Layout below the store's folder:

* ``events``: raw events by month of the event and by run, the UTC day on which they arrived
* ``states-<generation>``: mergeable rollup states by month and run; one state per run, day and type
* ``compactions``: the last run that each compaction covers; the latest names the generation in use

Every run writes under its own day, so a repeated run replaces its own output and changes nothing.
Expiry of raw events leaves the rollup alone: its states live longer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators import rollup
from tallystream.plans.events import (
    EVENT_TABLE, RAW_LIFETIME_DAYS, STATE_LIFETIME_DAYS, STATE_TABLE, ingest_invalid, ingest_reason,
)
from tallystream.session import job, run_dir
from tallystream.sources.expiry import expire_months
from tallystream.sources.tables import load, month_key, read_table

RUN = T.StructField("run", T.DateType())
EVENTS = T.StructType([*EVENT_TABLE.fields, RUN])
STATES = T.StructType([*STATE_TABLE.fields, RUN])
COMPACTIONS = T.StructType([T.StructField("upto", T.DateType())])

# The last run that the bundled run compacts, and the moment at which it expires old data.
COMPACT_UPTO = dt.date(2025, 9, 30)
EXPIRE_AS_OF = "2025-11-24 00:00:00"


def compacted_upto(spark: SparkSession, root: str) -> dt.date | None:
    """The last run whose states have been compacted."""
    return read_table(spark, f"{root}/compactions", COMPACTIONS).agg(F.max("upto")).first()[0]


def _states_path(root: str, generation: dt.date | None) -> str:
    return f"{root}/states-{generation or 'start'}"


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw events of the store, with the run that loaded each."""
    return read_table(spark, f"{root}/events", EVENTS)


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """The rollup states of the store: compacted ones, and those of the runs since."""
    return read_table(spark, _states_path(root, compacted_upto(spark, root)), STATES)


def _write_by_run(rows: DataFrame, path: str) -> None:
    """Store rows by month and run, replacing what the same runs stored before."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_month", "run").parquet(path))


def load_arrivals(spark: SparkSession, root: str, arrivals: DataFrame, expired_as_of: str | None = None) -> None:
    """Store the rows that arrived, and one rollup state per day and type and run that they belong to.

    ``arrivals`` holds all rows of one or more UTC days of ``received_at``; each day is a run of its own,
    so a store that is behind catches up in one call. Rows out of range go to ``quarantine``. To repeat a
    run after raw events have expired, name the moment: rows expired then are not stored again. Runs up to
    the last compaction already count in its states and get no new ones.
    """
    rows = arrivals.withColumn("run", F.to_date("received_at"))
    invalid = rows.where(ingest_invalid()).withColumn("reject_reason", ingest_reason())
    (invalid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run")
     .parquet(f"{root}/quarantine"))
    valid = rows.where(~ingest_invalid())

    events = valid if expired_as_of is None else rollup.expire_events(valid, expired_as_of, RAW_LIFETIME_DAYS)
    keys = ["event_month", "run", "event_date", "user_id"]
    laid_out = events.withColumn("event_month", month_key("event_date")).select(*EVENTS.names)
    _write_by_run(laid_out.repartitionByRange(*keys).sortWithinPartitions(*keys), f"{root}/events")

    upto = compacted_upto(spark, root)
    fresh = valid if upto is None else valid.where(F.col("run") > F.lit(upto))
    states = rollup.build_states(fresh, dims=("event_type", "run")).select(*STATES.names)
    _write_by_run(states.hint("rebalance", F.col("event_month"), F.col("run")), _states_path(root, upto))


def compact(spark: SparkSession, root: str, upto: dt.date) -> None:
    """Merge the states of all runs up to ``upto`` into one per day and type; later runs keep theirs.

    The merged states form a new generation, which readers use from the moment it is recorded as
    complete; the old one is then emptied. A repeated compaction does nothing.
    """
    before = compacted_upto(spark, root)
    if before is not None and upto <= before:
        return
    old = read_states(spark, root)
    covered = F.col("run") <= F.lit(upto)
    merged = rollup.compact_states(old.where(covered)).withColumn("run", F.lit(upto)).select(*STATES.names)
    (merged.unionByName(old.where(~covered)).hint("rebalance", F.col("event_month"), F.col("run"))
     .write.mode("overwrite").partitionBy("event_month", "run").parquet(_states_path(root, upto)))
    spark.createDataFrame([(upto,)], COMPACTIONS).coalesce(1).write.mode("append").parquet(f"{root}/compactions")
    spark.createDataFrame([], STATES).write.mode("overwrite").parquet(_states_path(root, before))


def expire(spark: SparkSession, root: str, as_of: str, raw_days: int = RAW_LIFETIME_DAYS,
           state_days: int = STATE_LIFETIME_DAYS) -> None:
    """Remove raw events and rollup states that are past their lifetimes at ``as_of`` from the store."""
    expire_months(spark, f"{root}/events", EVENTS, rollup.event_alive(as_of, raw_days),
                  rollup.month_bounds(as_of, raw_days), ["run"])
    expire_months(spark, _states_path(root, compacted_upto(spark, root)), STATES, rollup.state_alive(as_of, state_days),
                  rollup.month_bounds(as_of, state_days), ["run"])


def report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and type: stored states, the finalized rollup, and the raw events still stored."""
    events = read_events(spark, root)
    raw = events.groupBy(rollup.event_day().alias("event_date"), "event_type").agg(F.count(F.lit(1)).alias("raw_rows"))
    return (rollup.finalize_with_row_counts(read_states(spark, root))
            .join(raw, ["event_date", "event_type"], "left")
            .withColumn("raw_rows", F.coalesce("raw_rows", F.lit(0))))


@job
def run_event_store(spark: SparkSession, tables_dir: str, compact_upto: dt.date = COMPACT_UPTO,
                    as_of: str = EXPIRE_AS_OF) -> DataFrame:
    """Load all arrivals day by day, compact the rollup midway, expire old data and report what is stored."""
    root = run_dir(spark, "event-store")
    arrivals = load(spark, tables_dir, "activity_events")
    midway = F.to_timestamp(F.lit(compact_upto + dt.timedelta(days=1)))
    load_arrivals(spark, root, arrivals.where(F.col("received_at") < midway))
    compact(spark, root, compact_upto)
    load_arrivals(spark, root, arrivals.where(F.col("received_at") >= midway))
    expire(spark, root, as_of)
    return report(spark, root)
