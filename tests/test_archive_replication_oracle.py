"""Archiving and replication jobs against reference SQL over the sample tables."""

import pytest

from tallystream.plans import archive, replication

from .conftest import assert_same

CASES = [
    (archive, "run_user_activity_summary", archive.USER_ACTIVITY_SUMMARY_SQL, False),
    (archive, "run_dormant_users", archive.DORMANT_USERS_SQL, False),
    (archive, "run_archive_copy", archive.ARCHIVE_COPY_SQL, False),
    (archive, "run_archive_restore", archive.ARCHIVE_RESTORE_SQL, False),
    (archive, "run_archive_move", archive.ARCHIVE_MOVE_SQL, False),
    (archive, "run_document_load", archive.DOCUMENT_LOAD_SQL, False),
    (archive, "run_dormancy_trend", archive.DORMANCY_TREND_SQL, True),
    (archive, "run_archive_backfill", archive.ARCHIVE_BACKFILL_SQL, False),
    (replication, "run_replica_write_actions", replication.REPLICA_WRITE_ACTIONS_SQL, False),
    (replication, "run_delivery_delays", replication.DELIVERY_DELAYS_SQL, False),
    (replication, "run_outbox_pending", replication.OUTBOX_PENDING_SQL, True),
    (replication, "run_outbox_backlog", replication.OUTBOX_BACKLOG_SQL, False),
    (replication, "run_outbox_mark_sent", replication.OUTBOX_MARK_SENT_SQL, False),
    (replication, "run_outbox_relay", replication.OUTBOX_RELAY_SQL, False),
    (replication, "run_message_decode", replication.MESSAGE_DECODE_SQL, False),
    (replication, "run_validate_messages", replication.VALIDATE_MESSAGES_SQL, False),
    (replication, "run_redelivery_report", replication.REDELIVERY_REPORT_SQL, False),
    (replication, "run_delivery_counts", replication.DELIVERY_COUNTS_SQL, False),
    (replication, "run_replication_reconcile", replication.REPLICATION_RECONCILE_SQL, False),
]


@pytest.mark.parametrize("module,job,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, module, job, sql, ordered):
    assert_same(getattr(module, job)(spark, sf_dir), duck, sql, ordered)


def test_keyed_replica_content(spark, sf_dir, duck):
    replica = replication.run_keyed_replica_stream(spark, sf_dir).drop("processed_at")
    assert_same(replica, duck, replication.KEYED_REPLICA_CONTENT_SQL)


def test_outbox_to_replica_content(spark, sf_dir, duck):
    replica = replication.run_outbox_to_replica(spark, sf_dir)
    ids = {r["id"] for r in replica.select("id").collect()}
    assert replica.count() == len(ids)
    base = {r[0] for r in duck.execute("SELECT id FROM login_replica").fetchall()}
    assert base <= ids


def test_messages_are_decoded_once(spark, sf_dir, capsys):
    """Decisions read stored messages; none is decoded again while they are worked out."""
    def decodes(rows):
        rows.explain()
        return "json" in capsys.readouterr().out.lower()

    assert decodes(replication.replication.validate_messages(replication.load(spark, sf_dir, "topic_messages")))
    assert not decodes(replication.run_replica_write_actions(spark, sf_dir))
    assert not decodes(replication.run_delivery_delays(spark, sf_dir))
