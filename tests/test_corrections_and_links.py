"""Late changes, retried inserts, restored users, signup steps and linked accounts: odd rows, laws and repeated runs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.functions.graph import connected_components
from tallystream.operators import activity, archive, audit
from tallystream.plans import archive as archive_jobs
from tallystream.plans import audit as audit_jobs
from tallystream.plans import event_cleanup, events
from tallystream.session import run_dir
from tallystream.sources.tables import load, stage

from .conftest import assert_same, duck_for, rows_of

START = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("job,sql", [
    (audit_jobs.run_account_field_origin, audit_jobs.ACCOUNT_FIELD_ORIGIN_SQL),
    (audit_jobs.run_linked_accounts, audit_jobs.LINKED_ACCOUNTS_SQL),
    (audit_jobs.run_audit_late_corrections, audit_jobs.AUDIT_LATE_CORRECTIONS_SQL),
    (events.run_signup_funnel, events.SIGNUP_FUNNEL_SQL),
    (event_cleanup.run_event_retry_cleanup, event_cleanup.EVENT_RETRY_CLEANUP_SQL),
    (archive_jobs.run_archive_restore, archive_jobs.ARCHIVE_RESTORE_SQL),
])
def test_odd_tables_match_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_retries_are_removed_once_and_other_months_stay(spark):
    at = lambda month: dt.datetime(2025, month, 3, 4)
    rows = [(1, "view", 5, at(1), at(1))] * 3 + [(1, "view", 5, at(1), at(2)), (2, "view", 1, at(2), at(2))]
    root = run_dir(spark, "test-cleanup")
    event_cleanup.store(spark, root, spark.createDataFrame(rows, schemas.ACTIVITY_EVENTS))
    february = spark.read.parquet(f"{root}/events/event_month=202502").inputFiles()
    assert rows_of(event_cleanup.remove_retries(spark, root)) == [(dt.date(2025, 1, 3), "view", 10, 2)]
    for _ in range(2):
        assert sorted(rows_of(event_cleanup.read_rollup(spark, root))) == [
            (dt.date(2025, 1, 3), "view", 1, 10, 2), (dt.date(2025, 2, 3), "view", 1, 1, 1)]
        assert event_cleanup.remove_retries(spark, root).isEmpty()
    assert spark.read.parquet(f"{root}/events/event_month=202502").inputFiles() == february


def test_retries_are_looked_for_once(spark, monkeypatch):
    moment = dt.datetime(2025, 1, 3, 4)
    # Made-up events with gaps. Those without a time belong to no month and stay as they are.
    rows = [(1, "view", 5, moment, moment), (1, None, None, moment, None), (None, "view", 2, moment, moment), (1, "view", 5, None, moment)]
    root, staged = run_dir(spark, "test-cleanup"), []
    event_cleanup.store(spark, root, spark.createDataFrame(rows * 2, schemas.ACTIVITY_EVENTS))
    monkeypatch.setattr(event_cleanup, "stage", lambda df, name: staged.append(df) or stage(df, name))
    removed = event_cleanup.remove_retries(spark, root)
    day = moment.date()
    assert sorted(rows_of(removed), key=str) == [(day, "view", 7, 2), (day, None, None, 1)]
    assert sum(f"{root}/events" in file for df in [*staged, removed] for file in df.inputFiles()) == len(staged[0].inputFiles())
    assert "/events-tried-" in staged[1].inputFiles()[0] and "/events-removed-" in removed.inputFiles()[0]
    assert spark.read.parquet(f"{root}/events").count() == 3 + 2


def test_signup_windows_close_exactly(spark):
    week = 7 * DAY
    steps = {  # user: (type, time after signup); the counts each should add are in the name of the case
        "all three": [("login", 0 * DAY), ("purchase", 0 * DAY)],
        "login only": [("purchase", DAY), ("login", 2 * DAY), ("purchase", week)],
        "none": [("login", week), ("login", -DAY), ("purchase", DAY), ("SignUp", DAY)],
        "all": [("login", week - DAY / 86400), ("purchase", week - DAY / 86400), ("signup", 3 * DAY)],
    }
    rows = [(n, kind, 0, START + DAY / 2 + after, START) for n, case in enumerate(steps.values())
            for kind, after in [("signup", 0 * DAY), *case]]
    table = spark.createDataFrame(rows * 2, schemas.ACTIVITY_EVENTS)
    assert rows_of(activity.signup_funnel(table, "2025-01-09 00:00:00")) == [(START.date(), 4, 3, 2)]
    assert rows_of(activity.signup_funnel(table, "2025-01-08 23:59:59")) == []


def test_restored_users_are_not_archived_again(spark, sf_dir):
    as_of = archive_jobs.ARCHIVE_AS_OF
    docs, stored = load(spark, sf_dir, "event_documents"), load(spark, sf_dir, "user_archive")
    marked = archive.mark_restored(stored, docs, as_of)
    restored, kept = marked.where("restored"), marked.where("NOT restored").select(*stored.columns)
    assert archive.mark_restored(kept, docs, as_of).where("restored").isEmpty()
    dormant = archive.dormant_users(archive.user_activity_summary(docs), as_of)
    assert archive.archive_copy(kept, dormant).join(restored, "_id", "left_semi").isEmpty()


@pytest.mark.parametrize("seed", range(2))
def test_components_of_chains_and_stars(spark, seed):
    nodes = random.Random(seed).sample(range(1000), 400)
    links = list(zip(nodes[:150], nodes[1:150])) + [(n, nodes[200]) for n in nodes[201:]] + [(nodes[5], nodes[5])] * 2
    groups = [nodes[:150], nodes[200:]]
    want = sorted((n, min(g)) for g in groups for n in g if n != min(g))
    assert sorted(rows_of(connected_components(spark.createDataFrame(links, "a long, b long")))) == want


def test_accounts_linked_by_earlier_addresses(spark):
    accounts = [(n, None, mail, None, START) for n, mail in enumerate(["A@x", "b@x", "c@x", "none", "none", None, "É@x", "é@x"])]
    # Made-up changes: account 1 once held the address of account 0, account 2 one that account 1 held.
    sets = [(1, 1, "a@X"), (1, 1, "a@X"), (2, 1, "d@x"), (3, 2, "D@x"), (4, 99, "c@x")]
    changes = [(cid, who, START, "app", None, (mail,), None) for cid, who, mail in sets]
    got = audit.linked_accounts(spark.createDataFrame(accounts, schemas.USER_ACCOUNTS),
                                spark.createDataFrame(changes, schemas.ACCOUNT_CHANGES))
    assert sorted(rows_of(got)) == [(0, 0, 3), (1, 0, 3), (2, 0, 3), *[(n, n, 1) for n in range(3, 8)]]


def test_late_corrections_rewrite_the_exports_they_change(spark, tmp_path):
    on = lambda day: START + day * DAY
    accounts = [(1, "Ann", "a@x", "user", START), (2, "Bo", "b@x", "user", START)]
    changes = [  # made-up updates; those of sync_job arrive late
        (1, 1, on(1), "app", None, None, ("admin",)), (2, 1, on(2), "sync_job", ("Anna",), None, ("guest",)),
        (3, 1, on(3), "app", None, None, ("guest",)), (4, 1, on(4), "app", None, ("z@x",), None),
        (5, 2, on(5), "app", None, ("y@x",), None)]
    spark.createDataFrame(accounts, schemas.USER_ACCOUNTS).write.parquet(f"{tmp_path}/user_accounts.parquet")
    spark.createDataFrame(changes, schemas.ACCOUNT_CHANGES).write.parquet(f"{tmp_path}/account_changes.parquet")
    found = audit_jobs.run_audit_late_corrections(spark, str(tmp_path))
    assert sorted(rows_of(found.select("change_id", "field_changed", "action", "logged_old_value", "correct_old_value"))) == [
        (2, "name", "added", None, "Ann"), (2, "role", "added", None, "admin"), (3, "role", "withdrawn", "admin", None)]
    root = found.inputFiles()[0].split("/tallystream/")[0] + "/tallystream"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "users_audit_export_202501*.csv").option(
        "recursiveFileLookup", "true").load(root).select("path").where(F.contains("path", F.lit("/audit-late-")))
    # Day 4 has a row of the renamed user; nothing changed for days 1 and 5.
    assert sorted(r[0][-12:-4] for r in files.collect()) == ["20250103", "20250104", "20250105"]


def plan_of(df) -> str:
    """The plan that ran, with what was reused."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_replay_reads_and_partitions_the_changes_once(spark, sf_dir):
    accounts, changes = load(spark, sf_dir, "user_accounts"), load(spark, sf_dir, "account_changes")
    plan = plan_of(audit.replay(accounts, changes))
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") == 1


def test_changes_without_keys_are_not_replayed(spark):
    accounts = spark.createDataFrame([(1, "Ann", None, None, START), (2, "Bo", None, None, START)], schemas.USER_ACCOUNTS)
    # Made-up changes: the second names no account, the third has no place in the order, the last comes twice.
    rows = [(1, 1, None, None, ("Anna",), None, None), (2, None, START, "app", ("x",), None, None),
            (None, 2, START, "app", ("y",), None, None), *[(4, 1, START, None, (None,), None, None)] * 2]
    got = audit.replay(accounts, spark.createDataFrame(rows, schemas.ACCOUNT_CHANGES))
    assert sorted(rows_of(got.select("change_id", "version", "name_old", "name_new"))) == [(1, 1, "Ann", "Anna"), (4, 2, "Anna", None)]


def test_names_at_day_end_read_the_asked_days_once(spark, tmp_path):
    accounts = spark.createDataFrame([(1, "Ann", None, None, START), (2, None, None, None, START)], schemas.USER_ACCOUNTS)
    rows = [(cid, 1, START + day * DAY, "app", (name,), None, None) for cid, day, name in [(1, 1, "Anna"), (2, 1, "An"), (3, 3, None)]]
    days = [(user, (START + day * DAY).date()) for user in (1, 2, 3) for day in (0, 1, 2, 3)] * 2 + [(1, None), (None, START.date())]
    spark.createDataFrame(days, "user_id long, day date").write.parquet(f"{tmp_path}/asked")
    got = audit.names_at_day_end(accounts, spark.createDataFrame(rows, schemas.ACCOUNT_CHANGES), spark.read.parquet(f"{tmp_path}/asked"))
    assert [r[2] for r in sorted(rows_of(got), key=lambda r: r[:2])] == ["Ann", "An", "An", None] + [None] * 4
    assert plan_of(got).count("FileScan parquet") == 1
