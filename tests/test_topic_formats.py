"""The relay and the consumers pass a topic's format on; no broker or database is needed to see that."""

import datetime as dt
from unittest.mock import MagicMock

from tallystream import schemas
from tallystream.plans import replication
from tallystream.session import run_dir
from tallystream.sources import topic

SERVERS = {"kafka.bootstrap.servers": "broker:9092"}


def test_kafka_reader_and_writer_arguments(spark):
    session = MagicMock()
    topic.read_topic_stream(session, "logins", "kafka", options=SERVERS)
    reader = session.readStream.format
    reader.assert_called_once_with("kafka")
    reader.return_value.option.assert_called_once_with("subscribe", "logins")
    reader.return_value.option.return_value.option.assert_called_once_with("startingOffsets", "earliest")
    reader.return_value.option.return_value.option.return_value.options.assert_called_once_with(**SERVERS)
    messages = MagicMock()
    topic.publish(messages, "logins", "kafka", SERVERS)
    writer = messages.select.return_value.write.format
    writer.assert_called_once_with("kafka")
    writer.return_value.option.assert_called_once_with("topic", "logins")
    writer.return_value.option.return_value.options.assert_called_once_with(**SERVERS)


def test_relay_to_kafka_leaves_offsets_to_the_broker(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(topic, "publish", lambda rows, *target: sent.append((rows.collect(), target)))
    at = dt.datetime(2025, 1, 1)
    outbox = spark.createDataFrame([(1, "ann", "login", at, False), (2, "bob", "login", None, False),
                                    (3, "cy", "login", at, True)], schemas.LOGIN_OUTBOX)
    out = f"{run_dir(spark, 'test-kafka-relay')}/v1"
    decoded, report = replication.relay(spark, outbox, "logins", out, fmt="kafka", options=SERVERS)
    (rows, target), = sent
    assert target == ("logins", "kafka", SERVERS)
    assert [(r.id, r.partition, r.offset) for r in rows] == [(1, None, None)]
    assert [(r.id, r.user) for r in decoded.collect()] == [(1, "ann")]
    assert report == {"sent": 1, "failed": 1, "total": 2}
    assert {r.id: r.sent_to_kafka for r in spark.read.parquet(out).collect()} == {1: True, 2: False, 3: True}


def test_consumers_read_the_given_format(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(topic, "read_topic_stream", lambda _, *source: seen.append(source))
    monkeypatch.setattr(replication, "run_to_end", lambda *_: None)
    out = run_dir(spark, "test-kafka-consumers")
    replication.consume_append(spark, "logins", f"{out}/a", fmt="kafka", options=SERVERS)
    replica = spark.createDataFrame([], schemas.LOGIN_REPLICA)
    replication.consume_keyed(spark, "logins", replica, f"{out}/k", fmt="kafka", options=SERVERS)
    assert seen == [("logins", "kafka", None, SERVERS)] * 2
