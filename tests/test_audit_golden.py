"""Change audit on the published seed, edge cases and the CSV export format."""

import csv
import io
import os
from datetime import datetime

from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.operators import audit
from tallystream.plans import audit as audit_jobs
from tallystream.session import run_dir

from .conftest import rows_of

# Seed accounts and updates (names are invented sample people).
ACCOUNTS = [
    (1, "Иван Иванов", "ivan@test.com", "user", datetime(2025, 10, 1)),
    (2, "Петр Петров", "petr@test.com", "admin", datetime(2025, 10, 1)),
    (3, "Мария Сидорова", "maria@test.com", "user", datetime(2025, 10, 1)),
]


def change(cid, uid, at, name=None, email=None, role=None, by="user"):
    def wrap(v):
        return None if v is None else (v[0],)
    return (cid, uid, at, by, wrap(name), wrap(email), wrap(role))


UPDATES = [
    change(1, 1, datetime(2025, 10, 25, 19, 57, 6, 225), name=("Иван Сидоров",)),
    change(2, 2, datetime(2025, 10, 25, 19, 58, 56, 998633), role=("manager",)),
    change(3, 1, datetime(2025, 10, 25, 20, 2, 24, 503375), email=("ivan.sidorov@newmail.com",)),
    change(4, 2, datetime(2025, 10, 25, 20, 5, 16, 218423), name=("Петр Николаев",),
           email=("petr.nicko@company.com",), role=("director",)),
    change(5, 1, datetime(2025, 10, 26, 20, 59, 23, 839026), name=("Ручной тест 20:59:23.839026",)),
]

EXPECTED = [
    (1, 1, "name", "Иван Иванов", "Иван Сидоров"),
    (2, 2, "role", "admin", "manager"),
    (3, 1, "email", "ivan@test.com", "ivan.sidorov@newmail.com"),
    (4, 2, "name", "Петр Петров", "Петр Николаев"),
    (5, 2, "email", "petr@test.com", "petr.nicko@company.com"),
    (6, 2, "role", "manager", "director"),
]


def frames(spark, updates=UPDATES, accounts=ACCOUNTS):
    return (spark.createDataFrame(accounts, schemas.USER_ACCOUNTS),
            spark.createDataFrame(updates, schemas.ACCOUNT_CHANGES))


def test_seed_audit_rows(spark):
    accounts, changes = frames(spark, UPDATES[:4])
    got = rows_of(audit.audit_log(accounts, changes).orderBy("id")
                  .select("id", "user_id", "field_changed", "old_value", "new_value"))
    assert got == EXPECTED


def test_replay_does_not_depend_on_chunks(spark):
    accounts, changes = frames(spark)
    whole = rows_of(audit.audit_log(accounts, changes).orderBy("id"))
    for width in (1, 2, 3):
        assert rows_of(audit.audit_log(accounts, changes, chunk_width=width).orderBy("id")) == whole
        assert sorted(rows_of(audit.account_versions(accounts, changes, chunk_width=width)), key=str) == sorted(
            rows_of(audit.account_versions(accounts, changes)), key=str)


def test_replay_chunks_on_sample_tables(spark, sf_dir):
    accounts, changes = audit_jobs._inputs(spark, sf_dir)
    whole = rows_of(audit.audit_log(accounts, changes).orderBy("id"))
    chunked = rows_of(audit.audit_log(accounts, changes, chunk_width=97).orderBy("id"))
    assert len(whole) > 1000 and chunked == whole


def test_edge_cases(spark):
    accounts = [(10, None, "a@x", "user", datetime(2025, 1, 1)), (11, "Bo", None, "admin", datetime(2025, 1, 1))]
    t = datetime(2025, 10, 25, 0, 0, 0)
    updates = [
        change(1, 10, t, name=("Ann",)),                    # null -> value: logged
        change(2, 10, t, name=(None,)),                     # value -> null: logged
        change(3, 10, t, name=(None,)),                     # null -> null: not logged
        change(4, 11, t, role=("admin",)),                  # no-op: not logged
        change(5, 11, t, email=("",)),                      # '' versus null: logged
        change(6, 99, t, name=("Ghost",)),                  # unknown account: nothing
        change(7, 11, datetime(2025, 10, 25, 23, 59, 59, 999999), role=("Admin",)),  # case matters
        change(7, 11, datetime(2025, 10, 25, 23, 59, 59, 999999), role=("Admin",)),  # delivered twice
        change(8, 11, t, name=("Bo ",)),                    # edge space matters
    ]
    acc, ch = frames(spark, updates, accounts)
    got = rows_of(audit.audit_log(acc, ch).orderBy("id").select("id", "user_id", "field_changed", "old_value",
                                                                 "new_value"))
    assert got == [(1, 10, "name", None, "Ann"), (2, 10, "name", "Ann", None), (3, 11, "email", None, ""),
                   (4, 11, "role", "admin", "Admin"), (5, 11, "name", "Bo", "Bo ")]
    checks = dict((r[0], r[3]) for r in rows_of(audit.change_feed_check(acc, ch)))
    assert checks == {1: "applied", 2: "applied", 3: "no_op", 4: "no_op", 5: "applied", 6: "unknown_account",
                      7: "applied", 8: "applied"}
    copies = dict((r[0], r[2]) for r in rows_of(audit.change_feed_check(acc, ch)))
    assert copies[7] == 2
    snap = dict((r[0], r[1:4]) for r in rows_of(audit.snapshot(acc, ch)))
    assert snap == {10: (None, "a@x", "user"), 11: ("Bo ", "", "Admin")}


def test_replaying_the_log_rebuilds_the_snapshot(spark, sf_dir):
    accounts, changes = audit_jobs._inputs(spark, sf_dir)
    log = audit.audit_log(accounts, changes)
    last = (log.groupBy("user_id", "field_changed").agg(F.max_by("new_value", "id").alias("v"))
            .groupBy("user_id").pivot("field_changed", list(audit.FIELDS)).agg(F.first("v")))
    rebuilt = {}
    touched = {(r["user_id"], r["field_changed"]) for r in log.select("user_id", "field_changed").distinct().collect()}
    for r in last.collect():
        rebuilt[r["user_id"]] = r
    for row in audit.snapshot(accounts, changes).collect():
        for f in audit.FIELDS:
            if (row["id"], f) in touched:
                assert rebuilt[row["id"]][f] == row[f]


def store(spark, accounts, changes, folder):
    """Tables in ``folder`` as a job finds them; changes are added to those stored before, as new files."""
    accounts.write.mode("ignore").parquet(f"{folder}/user_accounts.parquet")
    changes.coalesce(1).write.mode("append").parquet(f"{folder}/account_changes.parquet")


def logged_rows(table):
    return rows_of(table.orderBy("id").select("id", "change_id", "field_changed", "old_value", "new_value"))


def test_late_change_corrects_logged_rows(spark):
    # Made up: change 2 arrives last, sets a name that change 3 replaces, and makes change 4's update a repeat.
    t = datetime(2025, 10, 25)
    accounts = [(1, "a", "x", "user", t), (2, "b", "y", "user", t)]
    known = [change(1, 1, t, name=("b",)), change(3, 1, t, name=("c",), email=("z",)), change(4, 1, t, role=("admin",)),
             change(5, 2, t, name=("q",))]
    late = change(2, 1, t, name=("late",), role=("admin",))
    out = run_dir(spark, "test-late")
    store(spark, *frames(spark, known, accounts), out)
    before = logged_rows(audit_jobs.update_audit(spark, out, f"{out}/audit"))
    store(spark, *frames(spark, [late], accounts), out)
    after = logged_rows(audit_jobs.update_audit(spark, out, f"{out}/audit"))
    assert (2, 3, "name", "b", "c") in before and (2, 3, "name", "late", "c") in after  # same id, corrected old value
    whole = logged_rows(audit.audit_log(*frames(spark, [*known, late], accounts)))
    assert sorted(r[1:] for r in after) == sorted(r[1:] for r in whole)
    assert [r for r in after if r[1] == 2] == [(6, 2, "name", "b", "late"), (7, 2, "role", "user", "admin")]


def read_export(path):
    with open(path, encoding="utf-8", newline="") as fh:
        return fh.read()


def test_export_matches_saved_format(spark):
    accounts, changes = frames(spark)
    out = run_dir(spark, "test-export")
    ledger = spark.createDataFrame([], schemas.EXPORT_LEDGER)
    store(spark, accounts, changes, out)
    logged = audit_jobs.update_audit(spark, out, f"{out}/audit")
    rows = audit_jobs.export_day(spark, accounts, changes, logged, ledger, f"{out}/exports", f"{out}/history",
                                 "2025-10-26 21:00:00")
    assert rows.count() == 6
    text = read_export(f"{out}/exports/users_audit_export_20251025.csv")
    lines = text.splitlines()
    assert lines[0] == "id,user_id,user_name,changed_at,changed_by,field_changed,old_value,new_value"
    assert lines[1] == "1,1,Ручной тест 20:59:23.839026,2025-10-25 19:57:06.000225,user,name,Иван Иванов,Иван Сидоров"
    assert len(lines) == 7
    history = rows_of(spark.read.parquet(f"{out}/history").select("id", "file_path", "rows_exported", "status"))
    assert history[0][0] == 1 and history[0][1].endswith("users_audit_export_20251025.csv")
    assert history[0][2:] == (6, "success")


def test_export_quoting_and_empty_day(spark):
    # Made-up account names holding commas, quotes, line breaks and edge spaces.
    accounts = [(1, 'Ann, "A"', "a@x", "user", datetime(2025, 1, 1)), (2, " Bo ", None, "user", datetime(2025, 1, 1))]
    t = datetime(2025, 10, 25, 0, 0, 0)
    updates = [change(1, 1, t, email=("line\nbreak",)), change(2, 2, t, email=("",))]
    acc, ch = frames(spark, updates, accounts)
    out = run_dir(spark, "test-quoting")
    ledger = spark.createDataFrame([(4, "/x/users_audit_export_20251024.csv", 3, "success", t)],
                                   schemas.EXPORT_LEDGER)
    store(spark, acc, ch, out)
    logged = audit_jobs.update_audit(spark, out, f"{out}/audit")
    audit_jobs.export_day(spark, acc, ch, logged, ledger, f"{out}/exports", f"{out}/history", "2025-10-26 00:00:00")
    text = read_export(f"{out}/exports/users_audit_export_20251025.csv")
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[1][2] == 'Ann, "A"' and parsed[1][7] == "line\nbreak"
    assert parsed[2][2] == " Bo " and parsed[2][6] == "" and parsed[2][7] == ""
    assert '""' in text.splitlines()[-1]  # the empty string is quoted, the null is not
    audit_jobs.export_day(spark, acc, ch, logged, ledger, f"{out}/exports", f"{out}/history2", "2025-10-28 00:00:00")
    assert read_export(f"{out}/exports/users_audit_export_20251027.csv").strip() == (
        "id,user_id,user_name,changed_at,changed_by,field_changed,old_value,new_value")
    second = rows_of(spark.read.parquet(f"{out}/history2").orderBy("id").select("id", "rows_exported"))
    assert second == [(4, 3), (5, 0)]


def test_automatic_chunking_matches_one_chunk(spark, sf_dir, monkeypatch):
    accounts, changes = audit_jobs._inputs(spark, sf_dir)
    whole = rows_of(audit.audit_log(accounts, changes).orderBy("id"))
    versions = sorted(rows_of(audit.account_versions(accounts, changes)), key=str)
    monkeypatch.setattr(audit, "CHUNK_ROWS", 700)
    assert rows_of(audit.audit_log(accounts, changes).orderBy("id")) == whole
    assert sorted(rows_of(audit.account_versions(accounts, changes)), key=str) == versions


def test_append_with_defaults(spark):
    from tallystream.sources.tables import append_with_defaults, read_table

    path = f"{run_dir(spark, 'test-defaults')}/outbox"
    rows = spark.createDataFrame([(7, "ann", "login", datetime(2024, 1, 1))], "id long, username string, "
                                 "event_type string, event_time timestamp")
    append_with_defaults(rows, path, schemas.LOGIN_OUTBOX, {"sent_to_kafka": F.lit(False)})
    append_with_defaults(rows.drop("event_time"), path, schemas.LOGIN_OUTBOX)
    got = sorted(rows_of(read_table(spark, path, schemas.LOGIN_OUTBOX)), key=str)
    assert got == [(7, "ann", "login", None, None), (7, "ann", "login", datetime(2024, 1, 1), False)]


def test_backfill_leaves_one_file_per_day(spark):
    accounts, changes = frames(spark)
    out = run_dir(spark, "test-backfill-files")
    rows = audit.audit_log(accounts, changes)
    first, last = (str(d)[:10] for d in rows.agg(F.min("changed_at"), F.max("changed_at")).first())
    after = str(spark.sql(f"SELECT date_add('{last}', 1)").first()[0])  # a day without changes
    ledger = spark.createDataFrame([], schemas.EXPORT_LEDGER)
    for run in ("first", "second"):  # the second run replaces every file
        counts = dict(rows_of(audit_jobs.export_range(spark, accounts, changes, rows, ledger, f"{out}/exports",
                                                      f"{out}/{run}", first, after)))
        written = {r["file_path"]: r["rows_exported"] for r in spark.read.parquet(f"{out}/{run}").collect()}
        assert len(written) == len(counts) and sum(counts.values()) == rows.count()
        assert sorted(os.path.join(out, "exports", f) for f in os.listdir(f"{out}/exports") if f[0] != ".") == sorted(written)
        for path, count in written.items():
            assert len(list(csv.reader(io.StringIO(read_export(path))))) == count + 1
