"""Streaming event rollups and exact daily active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators import rollup
from tallystream.operators.activity import active_pairs
from tallystream.sources.tables import create_batch_table, read_batches, read_table, write_batch

STATE_COLUMNS = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("users_sketch", T.BinaryType()),
    T.StructField("spent_points", T.LongType()),
    T.StructField("actions", T.LongType()),
])
_MONTH = [T.StructField("event_month", T.IntegerType())]
COMPACTED = T.StructType([*STATE_COLUMNS.fields, T.StructField("upto_batch", T.LongType()), *_MONTH])

PAIR_COLUMNS = T.StructType([T.StructField("user_id", T.LongType())])
_DATE = [T.StructField("date", T.DateType())]
COUNT_COLUMNS = T.StructType([T.StructField("date", T.DateType()), T.StructField("new_users", T.LongType())])


def rollup_batch(spark: SparkSession, states_path: str):
    """foreachBatch function: one set of partial states per micro-batch, by month of day."""
    create_batch_table(spark, states_path, STATE_COLUMNS, _MONTH)

    def batch(df: DataFrame, batch_id: int) -> None:
        states = rollup.build_states(df)
        write_batch(states.select(*STATE_COLUMNS.names, "event_month"), states_path, batch_id, ["event_month"])
    return batch


def arrivals_batch(events: DataFrame, states_path: str):
    """foreachBatch function over announced days: adds the rows of ``events`` received on them to the rollup.

    An ingest job announces a UTC day (column ``day``) when all that day's arrivals are stored. The rollup then
    follows the event table by day, however its files are cut, and reads only that day's rows.
    """
    store = rollup_batch(events.sparkSession, states_path)

    def batch(announced: DataFrame, batch_id: int) -> None:
        arrived = F.lit(False)
        for day, in announced.select("day").distinct().collect():  # the days announced since the last batch
            start = F.to_timestamp(F.lit(day))
            arrived = arrived | ((F.col("received_at") >= start) & (F.col("received_at") < start + F.make_dt_interval(F.lit(1))))
        store(events.where(arrived), batch_id)
    return batch


def read_rollup_batches(spark: SparkSession, states_path: str) -> DataFrame:
    """The finalized rollup, and from how many batches each row comes."""
    states = read_batches(spark, states_path, STATE_COLUMNS, _MONTH)
    return rollup.finalize_with_row_counts(states).withColumnRenamed("state_rows", "batches")


def read_rollup(spark: SparkSession, states_path: str, compacted_path: str | None = None) -> DataFrame:
    """Finalized rollup over the stored states.

    With a table written by :func:`compact_committed`, the batches it covers
    are read from there and only later ones from the stream's own states.
    """
    states = read_batches(spark, states_path, STATE_COLUMNS, _MONTH)
    if compacted_path is not None:
        compacted = read_table(spark, compacted_path, COMPACTED)
        covered = compacted.agg(F.max("upto_batch")).first()[0]
        if covered is not None:
            states = (states.where(F.col("batch_id") > covered).select(*STATE_COLUMNS.names)
                      .unionByName(compacted.select(*STATE_COLUMNS.names)))
    return rollup.finalize_states(states)


def compact_committed(spark: SparkSession, states_path: str, out_path: str, upto_batch: int) -> DataFrame:
    """Rewrite the states of batches 0..``upto_batch`` as one row per (day, type).

    Only batches the stream has committed are passed in, so a batch still
    being written (and possibly replayed) is never folded into the result.
    The compacted table is written as a new version at ``out_path``; its
    column ``upto_batch`` tells readers which batches it covers.
    """
    committed = read_batches(spark, states_path, STATE_COLUMNS, _MONTH).where(F.col("batch_id") <= upto_batch)
    (rollup.compact_states(committed)
     .select(*STATE_COLUMNS.names, F.lit(upto_batch).cast("long").alias("upto_batch"), "event_month")
     .hint("rebalance", F.col("event_month")).write.partitionBy("event_month").parquet(out_path))
    return read_table(spark, out_path, COMPACTED).drop("upto_batch")


def active_users_batch(spark: SparkSession, pairs_path: str, counts_path: str):
    """foreachBatch function keeping exact daily distinct users.

    Each batch stores only the (day, user) pairs not stored by an earlier
    batch, and per day how many those are; the day's count is the sum over
    batches. The anti-join reads earlier batches only, so a replayed batch
    recomputes the same pairs. Pairs are stored by day, and only the days the
    batch touches are read back.
    """
    create_batch_table(spark, pairs_path, PAIR_COLUMNS, _DATE)
    create_batch_table(spark, counts_path, COUNT_COLUMNS)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        pairs = active_pairs(df)
        days = [r[0] for r in pairs.select("date").distinct().collect()]  # the days of one batch
        earlier = (read_batches(spark, pairs_path, PAIR_COLUMNS, _DATE)
                   .where(F.col("date").isin(days) & (F.col("batch_id") < batch_id)))
        fresh = pairs.join(earlier.select("date", "user_id"), ["date", "user_id"], "left_anti")
        write_batch(fresh.select("user_id", "date"), pairs_path, batch_id, ["date"])
        stored = read_batches(spark, pairs_path, PAIR_COLUMNS, _DATE).where(F.col("batch_id") == batch_id)
        counts = stored.groupBy("date").agg(F.count(F.lit(1)).alias("new_users"))
        write_batch(counts, counts_path, batch_id)
    return batch


def read_active_users(spark: SparkSession, counts_path: str) -> DataFrame:
    """Exact distinct users per day over every processed batch."""
    counts = read_batches(spark, counts_path, COUNT_COLUMNS)
    return counts.groupBy("date").agg(F.sum("new_users").cast("long").alias("daily_uniq_users")).orderBy("date")
