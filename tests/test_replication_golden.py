"""Outbox relay, message codec and both replica consumers on hand-made messages."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.operators import replication
from tallystream.plans import replication as jobs
from tallystream.session import run_dir
from tallystream.streaming import replicas

from .conftest import rows_of

# Hand-made topic messages, all on partition 0: (batch, offset, value).
MESSAGES = [
    (0, 0, '{"id":1,"user":"ann","event":"login","timestamp":1704067200.25}'),
    (0, 1, '{"id":2,"user":"Юля","event":"signup","timestamp":1704067260.0}'),
    (0, 2, '{"id":1,"user":"ann","event":"login","timestamp":1704067200.25}'),
    (1, 3, '{"id":2,"user":"other","event":"logout","timestamp":1704067320.0}'),
    (1, 4, '{"id":3,"user":"bo","event":"login"}'),
    (1, 5, '{bad'),
    (1, 6, '{"id":4,"user":"cy","event":"login","timestamp":1600000000.0}'),
]


def topic_rows(spark, batch=None):
    data = [(0, off, v.encode("utf-8"), datetime(2024, 1, 1, 0, 0, off)) for b, off, v in MESSAGES
            if batch is None or b == batch]
    return spark.createDataFrame(data, schemas.TOPIC_MESSAGES)


def write_topic(spark, folder, batches=(0, 1)):
    for b in batches:
        topic_rows(spark, b).coalesce(1).write.mode("append").parquet(folder)


def test_validation_reasons(spark):
    checked = rows_of(replication.validate_messages(topic_rows(spark)).orderBy("offset")
                      .select("offset", "id", "accepted", "reject_reason"))
    assert [r[3] for r in checked] == [None, None, None, None, "missing_field", "malformed", None]
    decoded = rows_of(replication.message_decode(topic_rows(spark)).orderBy("offset")
                      .select("user", "event_time"))
    assert decoded[0] == ("ann", datetime(2024, 1, 1, 0, 0, 0, 250000))
    assert decoded[1][0] == "Юля"


def test_decode_types(spark):
    # Made-up malformed and mistyped messages.
    values = ['{"id": "5", "user": "a", "event": "e", "timestamp": 1}', '{"id": 1.5, "user": "a", "event": "e", "timestamp": 1}',
              '{"id": 5, "user": 7, "event": "e", "timestamp": 1}', '{"id": 5, "user": "a", "event": "e", "timestamp": "1"}',
              '{"id": 2147483648, "user": "a", "event": "e", "timestamp": 1}', '[1]', '',
              '{"id": 6, "user": "' + "x" * 101 + '", "event": "e", "timestamp": 1}',
              '{\n "id": 7,\n "user": "\\u0431",\n "event": "e",\n "timestamp": 1.0000005, "extra": true\n}']
    data = [(0, i, v.encode("utf-8"), datetime(2024, 1, 1)) for i, v in enumerate(values)]
    data.append((0, 99, b"\xff\xfe", datetime(2024, 1, 1)))
    df = spark.createDataFrame(data, schemas.TOPIC_MESSAGES)
    got = rows_of(replication.validate_messages(df).orderBy("offset").select("id", "user", "event_time", "reject_reason"))
    reasons = [r[3] for r in got]
    assert reasons == ["missing_field", "missing_field", "missing_field", "missing_field", "id_out_of_range",
                       "malformed", "malformed", "too_long", None, "malformed"]
    assert got[8][:3] == (7, "б", datetime(1970, 1, 1, 0, 0, 1, 1))


def test_encode_round_trip(spark, sf_dir):
    outbox = jobs.load(spark, sf_dir, "login_outbox")
    encoded = replication.message_encode(outbox)
    got = {r["id"]: json.loads(r["value"]) for r in encoded.collect()}
    for r in outbox.where(F.col("event_time").isNotNull()).collect():
        msg = got[r["id"]]
        assert set(msg) == {"id", "user", "event", "timestamp"}
        assert (msg["id"], msg["user"], msg["event"]) == (r["id"], r["username"], r["event_type"])
        micros = round(msg["timestamp"] * 1_000_000)
        expect = int((r["event_time"] - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert abs(micros - expect) <= 1
    decoded = replication.message_decode(encoded.select(F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                                        F.col("value").cast("binary").alias("value")))
    source = outbox.select(F.col("id").alias("offset"), F.col("event_time").alias("source_time"))
    joined = decoded.join(source, "offset")
    assert joined.count() == len(got)
    assert joined.where(~F.col("event_time").eqNullSafe(F.col("source_time"))).count() == 0


def test_consumers_with_restart_and_replay(spark):
    out = run_dir(spark, "test-consumers")
    topic = f"{out}/topic"
    write_topic(spark, topic, batches=(0,))
    base = spark.createDataFrame([], schemas.LOGIN_REPLICA)
    jobs.consume_keyed(spark, topic, base, f"{out}/keyed", max_files_per_trigger=1)
    write_topic(spark, topic, batches=(1,))
    keyed = jobs.consume_keyed(spark, topic, base, f"{out}/keyed", max_files_per_trigger=1)
    assert sorted(rows_of(keyed.select("id", "username", "kafka_offset"))) == [(1, "ann", 0), (2, "Юля", 1),
                                                                             (4, "cy", 6)]
    metrics = replicas.read_metrics(spark, f"{out}/keyed/metrics").agg(
        F.sum("stored"), F.sum("duplicates"), F.sum("rejected")).first()
    assert tuple(metrics) == (3, 2, 2)
    # A replayed batch writes the same rows again, no more and no fewer.
    again = replicas.keyed_batch(spark, base, f"{out}/keyed/replica", f"{out}/keyed/quarantine",
                                 f"{out}/keyed/metrics")
    again(topic_rows(spark, 1), 1)
    assert replicas.read_keyed_replica(spark, base, f"{out}/keyed/replica").count() == 3
    appended = jobs.consume_append(spark, topic, f"{out}/append", max_files_per_trigger=1)
    got = sorted(rows_of(appended.select("id", "event_time")))
    assert len(got) == 5 and got[0] == (1, datetime(2024, 1, 1, 0, 0, 0))
    again = replicas.append_batch(spark, f"{out}/append/replica", f"{out}/append/quarantine", f"{out}/append/metrics")
    again(topic_rows(spark, 0), 0)
    assert jobs.replicas.read_append_replica(spark, f"{out}/append/replica").count() == 5


def test_relay_publishes_once(spark):
    out = run_dir(spark, "test-relay")
    t = datetime(2024, 1, 1, 12, 0, 0, 123456)
    outbox = spark.createDataFrame(
        [(1, "ann", "login", t, False), (2, None, "login", t, False), (3, "bo", "login", None, False),
         (4, "cy", "login", t, True), (5, "dee", "login", t, None)], schemas.LOGIN_OUTBOX)
    write_topic(spark, f"{out}/topic")
    decoded, report = jobs.relay(spark, outbox, f"{out}/topic", f"{out}/outbox/v1")
    assert report == {"sent": 2, "failed": 1, "total": 3}
    assert sorted(rows_of(decoded.select("id", "user"))) == [(1, "ann"), (2, None)]
    assert str(rows_of(decoded.where("id = 1").select("timestamp"))[0][0]) == "1704110400.123456"
    flags = dict(rows_of(spark.read.parquet(f"{out}/outbox/v1").select("id", "sent_to_kafka")))
    assert flags == {1: True, 2: True, 3: False, 4: True, 5: None}
    _, second = jobs.relay(spark, spark.read.parquet(f"{out}/outbox/v1"), f"{out}/topic", f"{out}/outbox/v2")
    assert second == {"sent": 0, "failed": 1, "total": 1}
    offsets = rows_of(spark.read.parquet(f"{out}/topic").groupBy("partition", "offset").count().where("count > 1"))
    assert offsets == []


def test_whole_run_twice_changes_nothing(spark, sf_dir):
    out = run_dir(spark, "test-twice")
    outbox = jobs.load(spark, sf_dir, "login_outbox")
    base = jobs.load(spark, sf_dir, "login_replica")
    jobs._seed_topic(spark, sf_dir, f"{out}/topic")
    jobs.relay(spark, outbox, f"{out}/topic", f"{out}/outbox/v1")
    first = sorted(rows_of(jobs.consume_keyed(spark, f"{out}/topic", base, f"{out}/keyed").drop("processed_at")))
    topic_size = spark.read.parquet(f"{out}/topic").count()
    _, report = jobs.relay(spark, spark.read.parquet(f"{out}/outbox/v1"), f"{out}/topic", f"{out}/outbox/v2")
    assert report["sent"] == 0
    assert spark.read.parquet(f"{out}/topic").count() == topic_size
    second = sorted(rows_of(jobs.consume_keyed(spark, f"{out}/topic", base, f"{out}/keyed").drop("processed_at")))
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_keyed_replica_does_not_depend_on_batches(spark):
    """A partition that lags delivers the earlier message of an id in a later batch."""
    def message(partition, offset, id_, user, second):
        value = f'{{"id": {id_}, "user": "{user}", "event": "login", "timestamp": 1704110400.5}}'
        return partition, offset, bytearray(value.encode()), datetime(2024, 1, 1, 12, 0, second)

    messages = [message(0, 0, 1, "late", 9), message(0, 1, 2**31 - 1, "only", 9), message(1, 0, 1, "early", 1),
                message(0, 2, 1, "last", 20), message(1, 1, 7, "held again", 2)]
    base = spark.createDataFrame([(7, "held", "login", None, None, 0, 0)], schemas.LOGIN_REPLICA)
    for batches in ([messages], [messages[:2], messages[2:]], [[m] for m in messages], [[m] for m in messages[::-1]]):
        out = run_dir(spark, "test-lag")
        paths = f"{out}/replica", f"{out}/quarantine", f"{out}/metrics"
        batch = replicas.keyed_batch(spark, base, *paths)
        for number, rows in enumerate(batches):
            for _ in range(2):  # every batch is replayed once
                batch(spark.createDataFrame(rows, schemas.TOPIC_MESSAGES), number)
        found = replicas.read_keyed_replica(spark, base, paths[0]).select("id", "username", "kafka_partition")
        assert sorted(rows_of(found)) == [(1, "early", 1), (7, "held", 0), (2**31 - 1, "only", 0)]
        metrics = replicas.read_keyed_metrics(spark, paths[2], paths[0])
        report = rows_of(replicas.per_partition_report("keyed", metrics).orderBy("partition"))
        assert report == [("keyed", 0, 3, 2, 1), ("keyed", 1, 2, 1, 1)]
        assert tuple(metrics.agg(F.sum("stored"), F.sum("duplicates")).first()) == (2, 3)
