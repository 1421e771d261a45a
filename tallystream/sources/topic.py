"""The message topic: a Kafka topic or a folder of files with Kafka's columns.

Spark's Kafka source yields (partition, offset, value, timestamp, ...).
Without a broker the same columns are kept in Parquet files under a
folder, read by the file stream source; a publish adds files after the
existing ones, with offsets continuing each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.functions.sequence import even_buckets, number_rows
from tallystream.sources.tables import read_table

# Rows per id range when numbering new offsets.
OFFSET_BUCKET_ROWS = 1_000_000


def read_topic_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Stream every message from the earliest offset.

    ``fmt="kafka"`` subscribes to the topic named by ``location`` with the
    given Kafka options; otherwise ``location`` is a folder (or glob) of
    files with the Kafka columns.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", location)
                  .option("startingOffsets", "earliest").options(**(options or {})))
        return reader.load().select("partition", "offset", "value", "timestamp")
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(location)


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Every message of a file-backed topic, as a batch."""
    return read_table(spark, location, schemas.TOPIC_MESSAGES)


def assign_offsets(topic: DataFrame, values: DataFrame, partitions: int) -> DataFrame:
    """Place keyless messages (id, value) on partitions and number their offsets.

    A message goes to partition ``pmod(xxhash64(id), partitions)``; offsets
    continue after the partition's current last offset in id order. Both
    numbers are computed without moving a partition into one task.
    """
    last = topic.groupBy("partition").agg(F.max("offset").alias("_last"))
    placed = values.withColumn("partition", F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int"))
    ranged = even_buckets(placed, "id", OFFSET_BUCKET_ROWS, "_range")
    numbered = number_rows(ranged, F.col("_range"), [F.col("id")], out="_n", groups=["partition"])
    return (numbered.join(last, "partition", "left")
            .select("partition", (F.coalesce("_last", F.lit(-1)) + F.col("_n")).alias("offset"),
                    F.col("value").cast("binary").alias("value"),
                    F.date_trunc("millisecond", F.current_timestamp()).alias("timestamp"), "id"))


def publish(messages: DataFrame, location: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append messages without a key to the topic.

    For Kafka, ``location`` is the topic name and (partition, offset) are
    chosen by the broker; for a file-backed topic the rows must already
    carry them (see :func:`assign_offsets`).
    """
    if fmt == "kafka":
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("topic", location).options(**(options or {})).save())
        return
    messages.select("partition", "offset", "value", "timestamp").write.mode("append").format(fmt).save(location)
