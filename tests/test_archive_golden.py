"""Dormant-user archiving on the published seed and its boundary cases."""

from datetime import datetime

from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.operators import archive
from tallystream.plans import archive as archive_jobs
from tallystream.session import run_dir

from .conftest import rows_of

AS_OF = "2024-02-08 00:00:00"

# The ten seed documents: (user, type, event time, email, registration date); the addresses are invented.
SEED = [
    (123, "purchase", datetime(2024, 1, 20, 10, 0), "user1@example.com", datetime(2023, 12, 1, 10, 0)),
    (124, "login", datetime(2024, 1, 21, 9, 30), "user2@example.com", datetime(2023, 12, 2, 12, 0)),
    (125, "signup", datetime(2024, 1, 19, 14, 15), "user3@example.com", datetime(2023, 12, 3, 11, 45)),
    (126, "purchase", datetime(2024, 1, 20, 16, 0), "user4@example.com", datetime(2023, 12, 4, 9, 0)),
    (127, "login", datetime(2024, 1, 22, 10, 0), "user5@example.com", datetime(2023, 12, 5, 10, 0)),
    (128, "signup", datetime(2024, 1, 22, 11, 30), "user6@example.com", datetime(2023, 12, 6, 13, 0)),
    (129, "purchase", datetime(2024, 1, 23, 15, 0), "user7@example.com", datetime(2023, 12, 7, 8, 0)),
    (130, "login", datetime(2024, 1, 23, 16, 45), "user8@example.com", datetime(2023, 12, 8, 10, 0)),
    (131, "purchase", datetime(2024, 1, 24, 12, 0), "user9@example.com", datetime(2023, 12, 9, 14, 0)),
    (132, "signup", datetime(2024, 1, 24, 18, 30), "user10@example.com", datetime(2023, 12, 10, 10, 0)),
]

# Boundary cases, none of which is dormant on 2024-02-08.
EDGES = [
    (200, "login", datetime(2024, 1, 25, 0, 0), "e@x", datetime(2023, 12, 1)),      # last active exactly at the cut-off
    (201, "login", datetime(2024, 1, 20, 0, 0), "e@x", datetime(2024, 1, 9, 0, 0)),  # registered exactly at the cut-off
    (202, "login", datetime(2023, 12, 20, 0, 0), "e@x", datetime(2023, 12, 1)),     # one old event ...
    (202, "login", datetime(2024, 2, 1, 0, 0), "e@x", datetime(2023, 12, 1)),       # ... and one recent
    (203, "login", datetime(2024, 1, 1, 0, 0), None, None),                         # no user_info
]


def docs(spark, rows):
    data = []
    for i, (u, t, at, email, reg) in enumerate(rows):
        info = None if email is None and reg is None else (email, reg)
        data.append((f"{i:024x}", u, t, at, info))
    return spark.createDataFrame(data, schemas.EVENT_DOCUMENTS)


def test_seed_all_dormant(spark):
    dormant = archive.dormant_users(archive.user_activity_summary(docs(spark, SEED)), AS_OF)
    got = dict((r[0], r[3]) for r in rows_of(dormant))
    assert sorted(got) == list(range(123, 133))
    assert got[123] == 18 and got[127] == 16 and got[131] == 14
    report = rows_of(archive.archive_report(dormant, AS_OF))
    assert report == [("2024-02-08", 10, tuple(range(123, 133)))]


def test_boundaries_are_not_dormant(spark):
    dormant = archive.dormant_users(archive.user_activity_summary(docs(spark, EDGES)), AS_OF)
    assert dormant.count() == 0
    assert rows_of(archive.archive_report(dormant, AS_OF)) == [("2024-02-08", 0, ())]


def test_earliest_document_gives_registration(spark):
    rows = [(1, "login", datetime(2024, 1, 2), "a", datetime(2023, 1, 1)),
            (1, "login", datetime(2024, 1, 1), "a", None),
            (1, "login", None, "a", datetime(2022, 1, 1))]
    summary = rows_of(archive.user_activity_summary(docs(spark, rows)))
    assert summary == [(1, datetime(2024, 1, 2), None)]


def test_archive_job_is_idempotent(spark):
    out = run_dir(spark, "test-archive")
    seed = docs(spark, SEED + EDGES)
    spark.createDataFrame([(123, datetime(2024, 1, 1), datetime(2023, 1, 1))], schemas.USER_ARCHIVE) \
        .write.parquet(f"{out}/archive")
    first = rows_of(archive_jobs.archive_dormant(spark, seed, f"{out}/archive", f"{out}/reports", AS_OF))
    stored = sorted(rows_of(spark.read.parquet(f"{out}/archive")))
    second = rows_of(archive_jobs.archive_dormant(spark, seed, f"{out}/archive", f"{out}/reports", AS_OF))
    assert first == second == [("2024-02-08", 10, tuple(range(123, 133)))]
    assert sorted(rows_of(spark.read.parquet(f"{out}/archive"))) == stored
    assert len(stored) == 10 and (123, datetime(2024, 1, 1), datetime(2023, 1, 1)) in stored
    with open(f"{out}/reports/2024-02-08.json", encoding="utf-8") as fh:
        assert fh.read().strip().startswith('{"date":"2024-02-08","archived_users_count":10')


def test_move_loses_nothing(spark, sf_dir):
    out = run_dir(spark, "test-move")
    all_docs = archive_jobs._docs(spark, sf_dir)
    dormant = archive_jobs._dormant(spark, sf_dir, AS_OF)
    flags = archive_jobs.move_documents(all_docs, dormant, f"{out}/archived", f"{out}/live")
    moved, live = spark.read.parquet(f"{out}/archived"), spark.read.parquet(f"{out}/live")
    assert moved.count() + live.count() == all_docs.count() == flags.count()
    assert moved.join(live, "_id").count() == 0
    per_user = flags.groupBy("user_id").agg(F.countDistinct("archived").alias("n"))
    assert per_user.where("n > 1").count() == 0


def test_trend_matches_daily_rule(spark, sf_dir):
    all_docs = archive_jobs._docs(spark, sf_dir)
    trend = {r[0]: r[1:] for r in rows_of(archive.dormancy_trend(all_docs, "2024-01-01", "2024-02-08"))}
    for day in ("2024-01-01", "2024-01-17", "2024-02-08"):
        seen = all_docs.where(F.col("event_time") < F.to_timestamp(F.lit(day)))
        summary = archive.user_activity_summary(seen)
        expect = (summary.count(), archive.dormant_users(summary, day).count())
        assert trend[datetime.strptime(day, "%Y-%m-%d").date()] == expect
