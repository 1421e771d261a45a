"""Outbox replication jobs over ``login_outbox``, ``topic_messages`` and ``login_replica``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.operators import replication
from tallystream.session import job, run_dir
from tallystream.sources import jdbc
from tallystream.sources import topic as topics
from tallystream.sources.tables import file_glob, load, read_table, table_path
from tallystream.streaming import replicas
from tallystream.streaming.runner import run_to_end

# Parallel ranges in which the outbox is read from its database.
READ_RANGES = 8
# Partitions of the topic that new messages are spread over.
TOPIC_PARTITIONS = 6


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "topic_messages")


@job
def run_outbox_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.outbox_pending(load(spark, tables_dir, "login_outbox"))


@job
def run_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.message_encode(load(spark, tables_dir, "login_outbox"))


@job
def run_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.message_decode(_topic(spark, tables_dir)).drop("timestamp")


@job
def run_validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every message; rejected ones go to a quarantine with their reason."""
    checked = replication.validate_messages(_topic(spark, tables_dir))
    path = f"{run_dir(spark, 'validate')}/checked"
    checked.select("partition", "offset", "value", "id", "accepted", "reject_reason").write.parquet(path)
    stored = spark.read.parquet(path)
    stored.where(~F.col("accepted")).select("partition", "offset", "value", "reject_reason") \
        .write.parquet(path.rsplit("/", 1)[0] + "/quarantine")
    return stored.select("partition", "offset", "id", "accepted", "reject_reason")


@job
def run_outbox_read_ranges(spark: SparkSession, tables_dir: str, ranges: int = READ_RANGES) -> DataFrame:
    """Every outbox row, with the range of ids in which a parallel read of its database table fetches it."""
    outbox = load(spark, tables_dir, "login_outbox")
    bounds = outbox.agg(F.min("id"), F.max("id")).first()
    return jdbc.rows_by_range(outbox, jdbc.range_conditions("id", *bounds, ranges))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted messages of the topic, decoded once.

    All decoded messages are stored, and only then filtered and read as often as needed: a filter on top of
    the decoding would decode again, and so would every further use.
    """
    path = f"{run_dir(spark, 'accepted')}/checked"
    replication.validate_messages(_topic(spark, tables_dir)).select(
        "partition", "offset", "id", "user", "event", "event_time", "sent_at", "accepted").write.parquet(path)
    return spark.read.parquet(path).where("accepted").drop("accepted")


@job
def run_replica_write_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the keyed replica's database table does with every accepted message: insert it, or skip it and why."""
    accepted = _accepted(spark, tables_dir).withColumnsRenamed({"user": "username", "event": "event_type"})
    return jdbc.keyed_actions(accepted, load(spark, tables_dir, "login_replica"), "id",
                              ["sent_at", "partition", "offset"]).select(
        "partition", "offset", "id", "username", "event_type", "event_time", "action")


@job
def run_delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first delivery: how many ids, and their median, 95th percentile and longest delay."""
    fresh = replication.earliest_per_id(_accepted(spark, tables_dir)).join(
        load(spark, tables_dir, "login_replica"), "id", "left_anti")
    return replication.delivery_delays(fresh)


@job
def run_outbox_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.outbox_backlog(load(spark, tables_dir, "login_outbox"))


@job
def run_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.redelivery_report(_topic(spark, tables_dir))


def relay(spark: SparkSession, outbox: DataFrame, topic_location: str, outbox_out: str,
          partitions: int = TOPIC_PARTITIONS, fmt: str = "parquet",
          options: dict | None = None) -> tuple[DataFrame, dict]:
    """Publish every pending row with an event time, then write the outbox with those rows flagged.

    ``outbox`` should be one immutable version of the table. The messages
    are materialized once next to the new version; the topic receives
    exactly those rows and only their ids are flagged, so rows that appear
    or change meanwhile are neither published nor flagged. Rows without an
    event time are counted as failed and stay pending. With ``fmt="kafka"``
    the broker chooses partitions and offsets, which then read as null in
    the messages kept here; a file-backed topic gets them here. Returns the
    published messages (decoded back from what was written) and the counts
    of sent, failed and total pending rows.
    """
    pending = replication.outbox_pending(outbox)
    encoded = replication.message_encode(pending)
    batch_path = f"{outbox_out}.published"
    if fmt == "kafka":
        addressed = encoded.select(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
                                   F.col("value").cast("binary").alias("value"), "id")
    else:
        addressed = topics.assign_offsets(topics.read_topic(spark, topic_location), encoded, partitions)
    addressed.write.parquet(batch_path)
    published = spark.read.parquet(batch_path)
    topics.publish(published, topic_location, fmt, options)
    replication.mark_sent(outbox, published.select("id")).write.parquet(outbox_out)
    sent = published.count()
    failed = pending.where(F.col("event_time").isNull()).count()
    report = {"sent": sent, "failed": failed, "total": sent + failed}
    spark.createDataFrame([(sent, failed, sent + failed)], "sent long, failed long, total long") \
        .write.parquet(f"{outbox_out}.report")
    decoded = replication.message_decode(published).select(
        "id", "user", "event", F.col("timestamp").cast("decimal(18,6)").alias("timestamp"))
    return decoded, report


def _seed_topic(spark: SparkSession, tables_dir: str, location: str) -> None:
    """Start a file-backed topic holding the messages of ``topic_messages``."""
    _topic(spark, tables_dir).write.parquet(location)


@job
def run_outbox_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "relay")
    decoded, _ = relay(spark, load(spark, tables_dir, "login_outbox"), f"{out}/topic", f"{out}/outbox/v1")
    return decoded


@job
def run_outbox_mark_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "mark-sent")
    relay(spark, load(spark, tables_dir, "login_outbox"), f"{out}/topic", f"{out}/outbox/v1")
    return read_table(spark, f"{out}/outbox/v1", schemas.LOGIN_OUTBOX)


def consume_keyed(spark: SparkSession, topic_location: str, base_replica: DataFrame, out: str,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """Run the keyed consumer over everything on the topic (files or Kafka); return the final replica."""
    stream = topics.read_topic_stream(spark, topic_location, fmt, max_files_per_trigger, options)
    run_to_end(stream, replicas.keyed_batch(spark, base_replica, f"{out}/replica", f"{out}/quarantine", f"{out}/metrics"),
               f"{out}/checkpoint")
    return replicas.read_keyed_replica(spark, base_replica, f"{out}/replica")


def consume_append(spark: SparkSession, topic_location: str, out: str,
                   max_files_per_trigger: int | None = None, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Run the append-only consumer over everything on the topic (files or Kafka); return the replica."""
    stream = topics.read_topic_stream(spark, topic_location, fmt, max_files_per_trigger, options)
    run_to_end(stream, replicas.append_batch(spark, f"{out}/replica", f"{out}/quarantine", f"{out}/metrics"),
               f"{out}/checkpoint")
    return replicas.read_append_replica(spark, f"{out}/replica")


def _topic_glob(tables_dir: str) -> str:
    """The topic table of a data folder as a source the file stream can watch."""
    return file_glob(table_path(tables_dir, "topic_messages"))


@job
def run_append_replica_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "append-replica")
    replica = consume_append(spark, _topic_glob(tables_dir), out)
    return replica.select(*schemas.APPEND_REPLICA.names)


@job
def run_keyed_replica_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "keyed-replica")
    return consume_keyed(spark, _topic_glob(tables_dir), load(spark, tables_dir, "login_replica"), out)


@job
def run_replica_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both consumers on one topic, each with its own checkpoint; per consumer and partition report."""
    out = run_dir(spark, "fanout")
    consume_append(spark, _topic_glob(tables_dir), f"{out}/append")
    consume_keyed(spark, _topic_glob(tables_dir), load(spark, tables_dir, "login_replica"), f"{out}/keyed")
    appended = replicas.read_metrics(spark, f"{out}/append/metrics")
    keyed = replicas.read_keyed_metrics(spark, f"{out}/keyed/metrics", f"{out}/keyed/replica")
    return (replicas.per_partition_report("append", appended)
            .unionByName(replicas.per_partition_report("keyed", keyed)))


@job
def run_outbox_to_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay pending outbox rows onto the topic, then consume the whole topic into the keyed replica."""
    out = run_dir(spark, "outbox-to-replica")
    _seed_topic(spark, tables_dir, f"{out}/topic")
    relay(spark, load(spark, tables_dir, "login_outbox"), f"{out}/topic", f"{out}/outbox/v1")
    return consume_keyed(spark, f"{out}/topic", load(spark, tables_dir, "login_replica"), f"{out}/keyed")


def delivery_counts(outbox: DataFrame, topic: DataFrame, base_replica: DataFrame) -> DataFrame:
    """Counts of delivered, duplicate and failed rows for the relay and both consumers.

    The topic is decoded once: per id, how many messages each consumer
    accepts; a second aggregate over the ids gives both consumers' rows,
    with the keyed consumer storing one row per accepted id it did not
    already hold.
    """
    pending = replication.outbox_pending(outbox)
    relay_row = pending.agg(
        F.lit("relay").alias("stage"),
        F.count(F.when(F.col("event_time").isNotNull(), True)).alias("ok"),
        F.lit(0).cast("long").alias("duplicates"),
        F.count(F.when(F.col("event_time").isNull(), True)).alias("failed"),
        F.count(F.lit(1)).alias("total"))
    checked = replication.validate_messages(topic)
    loose_ok = F.col("accepted") | (F.col("reject_reason") == F.lit(replication.TOO_LONG))
    per_id = checked.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("accepted"), True)).alias("accepted"),
        F.count(F.when(loose_ok, True)).alias("append_ok"))
    held = base_replica.select("id", F.lit(True).alias("held"))
    totals = (per_id.join(held, "id", "left")
              .agg(F.sum("messages").alias("total"), F.sum("accepted").alias("accepted"),
                   F.sum("append_ok").alias("append_ok"),
                   F.count(F.when((F.col("accepted") > 0) & F.col("held").isNull(), True)).alias("new_ids")))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    accepted = F.coalesce(F.col("accepted"), F.lit(0)).cast("long")
    append_ok = F.coalesce(F.col("append_ok"), F.lit(0)).cast("long")
    consumers = totals.select(F.explode(F.array(
        F.struct(F.lit("append").alias("stage"), append_ok.alias("ok"), F.lit(0).cast("long").alias("duplicates"),
                 (total - append_ok).alias("failed"), total.alias("total")),
        F.struct(F.lit("keyed").alias("stage"), F.col("new_ids").cast("long").alias("ok"),
                 (accepted - F.col("new_ids")).alias("duplicates"), (total - accepted).alias("failed"),
                 total.alias("total")))).alias("r")).select("r.*")
    return relay_row.unionByName(consumers)


@job
def run_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_counts(load(spark, tables_dir, "login_outbox"), _topic(spark, tables_dir),
                           load(spark, tables_dir, "login_replica"))


@job
def run_replication_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every id of the outbox and the final keyed replica."""
    out = run_dir(spark, "reconcile")
    final = consume_keyed(spark, _topic_glob(tables_dir), load(spark, tables_dir, "login_replica"), out)
    return replication.reconcile(load(spark, tables_dir, "login_outbox"), final)


# Reference SQL (DuckDB) over the same tables.
OUTBOX_PENDING_SQL = """
SELECT id, username, event_type, event_time AT TIME ZONE 'UTC' AS event_time
FROM login_outbox WHERE sent_to_kafka = FALSE ORDER BY id
"""

OUTBOX_BACKLOG_SQL = """
SELECT COUNT(*) FILTER (WHERE sent_to_kafka = FALSE) AS pending_rows,
       COUNT(*) FILTER (WHERE sent_to_kafka = FALSE AND event_time IS NULL) AS unpublishable_rows,
       COUNT(*) FILTER (WHERE sent_to_kafka IS NULL) AS unknown_rows,
       MIN(event_time) FILTER (WHERE sent_to_kafka = FALSE) AT TIME ZONE 'UTC' AS oldest_pending_event_time
FROM login_outbox
"""

OUTBOX_MARK_SENT_SQL = """
SELECT id, username, event_type, event_time AT TIME ZONE 'UTC' AS event_time,
       CASE WHEN sent_to_kafka = FALSE AND event_time IS NOT NULL THEN TRUE ELSE sent_to_kafka END AS sent_to_kafka
FROM login_outbox
"""

OUTBOX_RELAY_SQL = """
SELECT id, username AS "user", event_type AS event,
       CAST(CAST(epoch_us(event_time) AS DECIMAL(24, 0)) / 1000000 AS DECIMAL(18, 6)) AS "timestamp"
FROM login_outbox WHERE sent_to_kafka = FALSE AND event_time IS NOT NULL
"""

_DECODED = """
SELECT "partition", "offset", "timestamp" AS sent_at, ok AS well_formed,
       CASE WHEN ok AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
       CASE WHEN ok AND json_type(j, '$.user') = 'VARCHAR' THEN json_extract_string(j, '$.user') END AS "user",
       CASE WHEN ok AND json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
       CASE WHEN ok AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN make_timestamp(CAST(round(TRY_CAST(CAST(json_extract(j, '$.timestamp') AS VARCHAR) AS DECIMAL(38, 9))
                                           * 1000000) AS BIGINT)) END AS event_time
FROM (SELECT *, ok_text AND COALESCE(json_type(CASE WHEN ok_text THEN s END) = 'OBJECT', FALSE) AS ok,
             CASE WHEN ok_text THEN s END AS j
      FROM (SELECT *, COALESCE(json_valid(s), FALSE) AS ok_text
            FROM (SELECT *, decode(value) AS s FROM topic_messages)))
"""

MESSAGE_DECODE_SQL = f"""
SELECT "partition", "offset", well_formed, id, "user", event, event_time FROM ({_DECODED})
"""

_CHECKED = f"""
SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
               WHEN id IS NULL OR "user" IS NULL OR event IS NULL OR event_time IS NULL THEN 'missing_field'
               WHEN id < -2147483648 OR id > 2147483647 THEN 'id_out_of_range'
               WHEN length("user") > 100 OR length(event) > 50 THEN 'too_long' END AS reject_reason
FROM ({_DECODED})
"""

VALIDATE_MESSAGES_SQL = f"""
SELECT "partition", "offset", id, reject_reason IS NULL AS accepted, reject_reason FROM ({_CHECKED})
"""

REDELIVERY_REPORT_SQL = f"""
SELECT id, COUNT(*) AS deliveries, COUNT(DISTINCT "partition") AS partitions,
       COUNT(DISTINCT {{'u': "user", 'e': event, 't': event_time}}) AS payload_variants
FROM ({_DECODED}) WHERE well_formed AND id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
"""

_NEW_IDS = f"""
SELECT id, arg_min({{'u': "user", 'e': event, 't': event_time, 'o': "offset", 'p': "partition"}},
                   {{'s': sent_at, 'p': "partition", 'o': "offset"}}) AS m
FROM ({_CHECKED}) WHERE reject_reason IS NULL AND id NOT IN (SELECT id FROM login_replica) GROUP BY id
"""

KEYED_REPLICA_CONTENT_SQL = f"""
SELECT id, username, event_type, event_time AT TIME ZONE 'UTC' AS event_time, kafka_offset, kafka_partition
FROM login_replica
UNION ALL
SELECT id, m.u, m.e, m.t, m.o, m.p FROM ({_NEW_IDS})
"""

DELIVERY_COUNTS_SQL = f"""
SELECT 'relay' AS stage, COUNT(*) FILTER (WHERE event_time IS NOT NULL) AS ok, CAST(0 AS BIGINT) AS duplicates,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS failed, COUNT(*) AS total
FROM login_outbox WHERE sent_to_kafka = FALSE
UNION ALL
SELECT 'append', COUNT(*) FILTER (WHERE reject_reason IS NULL OR reject_reason = 'too_long'), 0,
       COUNT(*) FILTER (WHERE reject_reason IS NOT NULL AND reject_reason <> 'too_long'), COUNT(*)
FROM ({_CHECKED})
UNION ALL
SELECT 'keyed', (SELECT COUNT(*) FROM ({_NEW_IDS})),
       COUNT(*) FILTER (WHERE reject_reason IS NULL) - (SELECT COUNT(*) FROM ({_NEW_IDS})),
       COUNT(*) FILTER (WHERE reject_reason IS NOT NULL), COUNT(*)
FROM ({_CHECKED})
"""

REPLICATION_RECONCILE_SQL = f"""
WITH r AS ({KEYED_REPLICA_CONTENT_SQL}),
o AS (SELECT id, username, event_type, event_time AT TIME ZONE 'UTC' AS event_time, sent_to_kafka FROM login_outbox)
SELECT COALESCE(r.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'orphan'
            WHEN r.id IS NOT NULL AND NOT COALESCE(o.sent_to_kafka, FALSE) THEN 'not_flagged'
            WHEN r.id IS NULL THEN 'missing'
            WHEN o.username IS NOT DISTINCT FROM r.username AND o.event_type IS NOT DISTINCT FROM r.event_type
                 AND o.event_time IS NOT DISTINCT FROM r.event_time THEN 'match'
            ELSE 'mismatch' END AS status
FROM r FULL OUTER JOIN o ON r.id = o.id
WHERE r.id IS NOT NULL OR o.sent_to_kafka = TRUE
"""

REPLICA_WRITE_ACTIONS_SQL = f"""
SELECT "partition", "offset", id, "user" AS username, event AS event_type, event_time,
       CASE WHEN id IN (SELECT id FROM login_replica) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY id ORDER BY sent_at, "partition", "offset") = 1 THEN 'insert'
            ELSE 'duplicate' END AS action
FROM ({_CHECKED}) WHERE reject_reason IS NULL
"""

DELIVERY_DELAYS_SQL = f"""
WITH first AS (SELECT * FROM ({_CHECKED}) WHERE reject_reason IS NULL AND id NOT IN (SELECT id FROM login_replica)
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, "partition", "offset") = 1),
delays AS (SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  CAST(floor((epoch_us(sent_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay FROM first)
SELECT day, COUNT(*) AS deliveries, quantile_disc(delay, 0.5) AS median_seconds,
       quantile_disc(delay, 0.95) AS p95_seconds, MAX(delay) AS max_seconds
FROM delays GROUP BY day
"""
