"""Event loading, expiry by month and rollups over compacted states, on small rows made up for the tests."""

import datetime as dt

from tallystream import schemas
from tallystream.operators import activity, rollup
from tallystream.plans import events
from tallystream.session import run_dir
from tallystream.sources.expiry import replace_month
from tallystream.streaming import rollup as rollup_stream

from .conftest import rows_of


def event(user, day, spent=1, kind="login"):
    at = day and dt.datetime.fromisoformat(f"{day} 10:00:00")
    return user, kind, spent, at, at


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ACTIVITY_EVENTS)


def test_rows_out_of_range_are_quarantined(spark):
    out = run_dir(spark, "test-ingest")
    good = [event(0, "2025-01-31"), event(events.UINT32_MAX, "2025-02-01", 0)]
    bad = [event(None, "2025-01-01"), event(-1, "2025-01-01"), event(events.UINT32_MAX + 1, "2025-01-01"),
           event(1, "2025-01-01", -5), event(1, "2025-01-01", None), event(2, None)]
    events.ingest_events(frame(spark, good + bad), f"{out}/events", f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/events").select("user_id", "event_month")
    assert sorted(tuple(r) for r in stored.collect()) == [(0, 202501), (events.UINT32_MAX, 202502)]
    reasons = sorted(r[0] for r in spark.read.parquet(f"{out}/quarantine").select("reject_reason").collect())
    assert reasons == ["missing_event_date"] + ["spent_points_out_of_range"] * 2 + ["user_id_out_of_range"] * 3


def test_expiry_lasts_and_writes_only_the_months_it_must(spark):
    out = run_dir(spark, "test-expiry")
    days = ["2025-08-20", "2025-09-10", "2025-09-20", "2025-10-05", "2025-11-01"]
    events.ingest_events(frame(spark, [event(n, d) for n, d in enumerate(days)]), f"{out}/events", f"{out}/bad")
    events.write_states(rollup.build_states(frame(spark, [event(n, d) for n, d in enumerate(days)])), f"{out}/states")
    for table, expire in ((f"{out}/events", events.expire_event_table), (f"{out}/states", events.expire_state_table)):
        before = set(spark.read.parquet(table).inputFiles())
        kept = expire(spark, table, "2025-10-15 12:00:00", lifetime_days=30)
        fresh = spark.read.parquet(table)
        assert sorted(str(r[0])[:10] for r in fresh.select("event_date").collect()) == days[2:]
        assert fresh.count() == kept.count()
        after = set(fresh.inputFiles())
        assert {f for f in before if "=202510" in f or "=202511" in f} < after and not {f for f in before if "=202508" in f} & after
        expire(spark, table, "2025-10-15 12:00:00", lifetime_days=30)
        assert set(spark.read.parquet(table).inputFiles()) == after  # a repeated run writes nothing


def test_interrupted_expiry_is_finished(spark):
    out = run_dir(spark, "test-interrupted")
    days = ["2025-09-10", "2025-09-20", "2025-10-05"]
    events.ingest_events(frame(spark, [event(n, d) for n, d in enumerate(days)]), f"{out}/events", f"{out}/bad")
    # The state after a stop between copying the month's remaining rows and writing them back.
    september = spark.read.schema(events.EVENT_TABLE).parquet(f"{out}/events").where("event_month = 202509")
    september.where("user_id = 1").write.parquet(f"{out}/events-kept")
    replace_month(spark.createDataFrame([], events.EVENT_TABLE), f"{out}/events", 202509)
    kept = events.expire_event_table(spark, f"{out}/events", "2025-10-15 12:00:00", lifetime_days=30)
    assert sorted(r.user_id for r in kept.collect()) == [1, 2]


def test_rollup_reads_compacted_states_while_batches_arrive(spark):
    out = run_dir(spark, "test-compacted")
    store = rollup_stream.rollup_batch(spark, f"{out}/states")
    batches = [[event(1, "2025-01-01"), event(2, "2025-01-01")], [event(1, "2025-01-01"), event(3, "2025-02-01")],
               [event(4, "2025-01-01"), event(3, "2025-02-01", 7)]]
    for n, rows in enumerate(batches[:2]):
        store(frame(spark, rows), n)
    before = rows_of(rollup_stream.read_rollup(spark, f"{out}/states"))
    rollup_stream.compact_committed(spark, f"{out}/states", f"{out}/compacted", 1)
    assert rows_of(rollup_stream.read_rollup(spark, f"{out}/states", f"{out}/compacted")) == before
    store(frame(spark, batches[2]), 2)
    after = rollup_stream.read_rollup(spark, f"{out}/states", f"{out}/compacted").collect()
    assert [(str(r.event_date), r.uniq_users, r.total_spent, r.actions_count) for r in after] == [
        ("2025-02-01", 1, 8, 2), ("2025-01-01", 3, 4, 4)]


def test_daily_active_users_lists_each_user_once(spark):
    rows = [event(3, "2025-01-01"), event(1, "2025-01-01"), event(3, "2025-01-01"), event(3, "2025-01-02")]
    got = {str(r.date): (r.daily_uniq_users, r.users) for r in activity.daily_active_users(frame(spark, rows)).collect()}
    assert got == {"2025-01-01": (2, [1, 3]), "2025-01-02": (1, [3])}
