"""Topic consumers: the append-only replica and the keyed, de-duplicated replica.

Both decode and validate each message once; rejected messages go to the
consumer's quarantine with their reason, and per-batch metrics record
messages read, the last offset and rows stored for every partition.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream import schemas
from tallystream.operators import replication
from tallystream.sources.tables import create_batch_table, month_key, read_batches, read_table, write_batch

APPEND_STORED = T.StructType(list(schemas.APPEND_REPLICA.fields) + [
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_partition", T.IntegerType())])
_MONTH = [T.StructField("event_month", T.IntegerType())]

# The keyed replica's rows with the broker time of their message, in blocks of 2**BLOCK_BITS ids.
KEYED_STORED = T.StructType(list(schemas.LOGIN_REPLICA.fields) + [T.StructField("sent_at", T.TimestampType())])
_BLOCK = [T.StructField("id_block", T.IntegerType())]
BLOCK_BITS = 24

METRICS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("messages_read", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("stored", T.LongType()),
    T.StructField("duplicates", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
])


def _stored_at() -> F.Column:
    return F.date_trunc("second", F.current_timestamp())


def _metrics(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Per partition: messages read, last offset, rejected, accepted, stored, and accepted but not stored."""
    read = checked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages_read"), F.max("offset").alias("last_offset"),
        F.count(F.when(~F.col("accepted"), True)).alias("rejected"),
        F.count(F.when(F.col("accepted"), True)).alias("accepted"))
    kept = stored.groupBy(F.col("kafka_partition").alias("partition")).agg(F.count(F.lit(1)).alias("stored"))
    joined = read.join(kept, "partition", "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
    return joined.select(
        F.col("partition").cast("int"), "messages_read", "last_offset", "rejected", "accepted",
        F.col("stored").cast("long"), (F.col("accepted") - F.col("stored")).cast("long").alias("duplicates"))


def _quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted")).select(*QUARANTINE.names)


def _create_outputs(spark: SparkSession, quarantine_path: str, metrics_path: str) -> None:
    create_batch_table(spark, quarantine_path, QUARANTINE)
    create_batch_table(spark, metrics_path, METRICS)


def append_batch(spark: SparkSession, replica_path: str, quarantine_path: str, metrics_path: str):
    """foreachBatch function of the append-only consumer.

    Stores every message that decodes with an id, user, event and time and
    an id within 32 bits (lengths are not checked), with the event time cut
    to whole seconds; redeliveries are stored again. Files are laid out by
    month of event time and sorted by event time, then id.
    """
    create_batch_table(spark, replica_path, APPEND_STORED, _MONTH)
    _create_outputs(spark, quarantine_path, metrics_path)

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = replication.validate_messages(df, check_length=False).persist()
        try:
            stored = checked.where(F.col("accepted")).select(
                "id", F.col("user").alias("username"), F.col("event").alias("event_type"),
                F.date_trunc("second", "event_time").alias("event_time"), _stored_at().alias("processed_at"),
                F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"),
                month_key("event_time").alias("event_month"))
            write_batch(stored.sortWithinPartitions("event_month", "event_time", "id"), replica_path, batch_id,
                        ["event_month"])
            write_batch(_quarantine(checked), quarantine_path, batch_id)
            write_batch(_metrics(checked, stored), metrics_path, batch_id)
        finally:
            checked.unpersist()
    return batch


def read_append_replica(spark: SparkSession, replica_path: str) -> DataFrame:
    return read_batches(spark, replica_path, APPEND_STORED, _MONTH)


def _id_block() -> F.Column:
    return F.shiftright("id", BLOCK_BITS).cast("int")


def _block_ids(blocks: list[int]) -> F.Column:
    """Ids of the given blocks, as ranges that a scan can use to skip files."""
    ranges = [F.col("id").between(b << BLOCK_BITS, ((b + 1) << BLOCK_BITS) - 1) for b in blocks]
    return reduce(or_, ranges, F.lit(False))


def _delivery(rows: str) -> F.Column:
    """What orders the deliveries of an id: broker time, then partition and offset."""
    return F.struct(*[F.col(f"{rows}.{c}") for c in ("sent_at", "kafka_partition", "kafka_offset")])


def keyed_batch(spark: SparkSession, base_replica: DataFrame, replica_path: str, quarantine_path: str,
                metrics_path: str):
    """foreachBatch function of the keyed consumer: each id stored once, first delivery wins.

    A batch stores its earliest accepted message of an id when the id is
    unseen, or when that message came before the one stored, as happens
    when a partition lags behind. Readers take the earliest row per id, so
    the replica is the same whatever the batch boundaries. Ids of the base
    replica are never stored again.

    Rows are kept by block of ids, and a batch reads only the blocks it
    touches. Only earlier batches are consulted, so a replay of batch N
    reproduces its own rows.
    """
    create_batch_table(spark, replica_path, KEYED_STORED, _BLOCK)
    _create_outputs(spark, quarantine_path, metrics_path)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        checked = replication.validate_messages(df).persist()
        try:
            winners = replication.earliest_per_id(checked.where(F.col("accepted"))).withColumn("id_block", _id_block())
            blocks = [r[0] for r in winners.select("id_block").distinct().collect()]  # ids have 32 bits: 256 at most
            earlier = (read_batches(spark, replica_path, KEYED_STORED, _BLOCK)
                       .where(F.col("id_block").isin(blocks) & (F.col("batch_id") < batch_id)))
            fresh = (winners.join(base_replica.where(_block_ids(blocks)).select("id"), "id", "left_anti").alias("new")
                     .join(earlier.alias("old"), (F.col("new.id") == F.col("old.id"))
                           & (_delivery("old") <= _delivery("new")), "left_anti")
                     .withColumn("processed_at", _stored_at()).select(*KEYED_STORED.names, "id_block"))
            write_batch(fresh.hint("rebalance", F.col("id_block")).sortWithinPartitions("id_block", "id"), replica_path,
                        batch_id, ["id_block"])
            stored = (read_batches(spark, replica_path, KEYED_STORED, _BLOCK)
                      .where(F.col("id_block").isin(blocks) & (F.col("batch_id") == batch_id)))
            write_batch(_quarantine(checked), quarantine_path, batch_id)
            write_batch(_metrics(checked, stored), metrics_path, batch_id)
        finally:
            checked.unpersist()
    return batch


def first_deliveries(spark: SparkSession, replica_path: str) -> DataFrame:
    """The earliest delivery of every id stored by the keyed consumer, with the batch that stored it."""
    stored = read_batches(spark, replica_path, KEYED_STORED, _BLOCK)
    columns = [c for c in KEYED_STORED.names if c != "id"] + ["batch_id"]
    order = F.struct("sent_at", "kafka_partition", "kafka_offset")
    return stored.groupBy("id").agg(F.min_by(F.struct(*columns), order).alias("m")).select("id", "m.*")


def read_keyed_replica(spark: SparkSession, base_replica: DataFrame, replica_path: str) -> DataFrame:
    """The base replica plus the first delivery of every id stored by the consumer."""
    return base_replica.unionByName(first_deliveries(spark, replica_path).select(*schemas.LOGIN_REPLICA.names))


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Per batch and partition, as counted when the batch ran."""
    return read_batches(spark, metrics_path, METRICS)


def read_keyed_metrics(spark: SparkSession, metrics_path: str, replica_path: str) -> DataFrame:
    """Metrics of the keyed consumer, with rows replaced by an earlier delivery counted as duplicates."""
    kept = (first_deliveries(spark, replica_path).groupBy("batch_id", F.col("kafka_partition").alias("partition"))
            .agg(F.count(F.lit(1)).alias("_kept")))
    return (read_metrics(spark, metrics_path).join(kept, ["batch_id", "partition"], "left")
            .withColumn("stored", F.coalesce("_kept", F.lit(0)).cast("long"))
            .withColumn("duplicates", F.col("accepted") - F.col("stored"))
            .select(*METRICS.names, "batch_id"))


def per_partition_report(consumer: str, metrics: DataFrame) -> DataFrame:
    """Per partition: messages read, last offset and rows stored over all batches."""
    return (metrics.groupBy("partition")
            .agg(F.sum("messages_read").cast("long").alias("messages_read"),
                 F.max("last_offset").alias("last_offset"),
                 F.sum("stored").cast("long").alias("stored"))
            .select(F.lit(consumer).alias("consumer"), "partition", "messages_read", "last_offset", "stored"))


def read_base_replica(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOGIN_REPLICA)
