"""Dormant-user archiving jobs over ``event_documents`` and ``user_archive``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import schemas
from tallystream.operators import archive
from tallystream.session import job, run_dir
from tallystream.sources.documents import read_documents
from tallystream.sources.files import drop_staging, move_part, staging_folder, write_file
from tallystream.sources.tables import load, read_table, stage, table_path

# Moment of the archiving run over the bundled tables.
ARCHIVE_AS_OF = "2024-02-08 00:00:00"
MIN_AGE_DAYS, IDLE_DAYS = 30, 14
# Run days replayed by ``run_dormancy_trend``.
TREND_FIRST_DAY, TREND_LAST_DAY = "2024-01-01", "2024-02-08"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, _ = read_documents(spark, table_path(tables_dir, "event_documents"))
    return docs


def _dormant(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    summary = archive.user_activity_summary(_docs(spark, tables_dir))
    return archive.dormant_users(summary, as_of, MIN_AGE_DAYS, IDLE_DAYS)


@job
def run_document_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their nested user fields lifted; unreadable ones go to a quarantine."""
    docs, quarantine = read_documents(spark, table_path(tables_dir, "event_documents"))
    quarantine.write.mode("append").parquet(f"{run_dir(spark, 'documents')}/quarantine")
    return archive.lift_user_info(docs)


@job
def run_user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.user_activity_summary(_docs(spark, tables_dir))


@job
def run_dormant_users(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF) -> DataFrame:
    return _dormant(spark, tables_dir, as_of)


@job
def run_archive_copy(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF) -> DataFrame:
    """The archive after a run: earlier entries plus newly dormant users."""
    existing = load(spark, tables_dir, "user_archive")
    return existing.unionByName(archive.archive_copy(existing, _dormant(spark, tables_dir, as_of)))


def archive_dormant(spark: SparkSession, docs: DataFrame, archive_path: str, reports_dir: str,
                    as_of: str) -> DataFrame:
    """Append newly dormant users to the archive and write reports/YYYY-MM-DD.json.

    The report lists every dormant user, archived now or before; a rerun
    appends nothing and rewrites the same report.
    """
    dormant = stage(archive.dormant_users(archive.user_activity_summary(docs), as_of, MIN_AGE_DAYS, IDLE_DAYS),
                    "dormant")
    stored = read_table(spark, archive_path, schemas.USER_ARCHIVE)
    archive.archive_copy(stored, dormant).write.mode("append").parquet(archive_path)
    report = archive.archive_report(dormant, as_of)
    path = f"{reports_dir}/{as_of[:10]}.json"
    write_file(report.coalesce(1), path, "json", {"encoding": "UTF-8"})
    return spark.read.schema(report.schema).json(path)


@job
def run_archive_job(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF) -> DataFrame:
    """Archive dormant users into a copy of ``user_archive`` and return the report."""
    out = run_dir(spark, "archive")
    load(spark, tables_dir, "user_archive").write.parquet(f"{out}/archive_users")
    return archive_dormant(spark, _docs(spark, tables_dir), f"{out}/archive_users", f"{out}/reports", as_of)


def move_documents(docs: DataFrame, dormant: DataFrame, archive_path: str, live_path: str) -> DataFrame:
    """Write documents of dormant users, whole, to the archive store and the rest as the new live version.

    Each document is written once. The users are staged, so both writes agree on who is dormant.
    """
    flagged = archive.mark_archived(docs, stage(dormant.select("user_id"), "dormant"))
    flagged.where(F.col("archived")).drop("archived").write.mode("append").parquet(archive_path)
    flagged.where(~F.col("archived")).drop("archived").write.parquet(live_path)
    return flagged.select("_id", "user_id", "archived")


@job
def run_archive_move(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF) -> DataFrame:
    docs = _docs(spark, tables_dir)
    dormant = archive.dormant_users(archive.user_activity_summary(docs), as_of, MIN_AGE_DAYS, IDLE_DAYS)
    out = run_dir(spark, "archive-move")
    return move_documents(docs, dormant, f"{out}/archived_documents", f"{out}/event_documents/v1")


@job
def run_archive_restore(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF) -> DataFrame:
    """Write the archive anew without users who are active again, and return every entry with its verdict."""
    marked = stage(archive.mark_restored(load(spark, tables_dir, "user_archive"), _docs(spark, tables_dir), as_of,
                                         IDLE_DAYS), "archive-marked")
    path = f"{run_dir(spark, 'archive-restore')}/archive_users"
    marked.where(~F.col("restored")).select(*schemas.USER_ARCHIVE.names).write.parquet(path)
    return marked


@job
def run_dormancy_trend(spark: SparkSession, tables_dir: str, first_day: str = TREND_FIRST_DAY,
                       last_day: str = TREND_LAST_DAY) -> DataFrame:
    return archive.dormancy_trend(_docs(spark, tables_dir), first_day, last_day, MIN_AGE_DAYS, IDLE_DAYS)


def write_reports(reports: DataFrame, reports_dir: str) -> None:
    """Write each report as <date>.json, replacing an earlier one; all are computed in one job."""
    parts = staging_folder(f"{reports_dir}/runs")
    dates = [r[0] for r in reports.select("date").collect()]  # one per run
    named = reports.withColumn("run", F.col("date"))
    named.repartition("run").write.partitionBy("run").option("encoding", "UTF-8").json(parts)
    for date in dates:
        move_part(reports.sparkSession, f"{parts}/run={date}", f"{reports_dir}/{date}.json")
    drop_staging(reports.sparkSession, parts)


@job
def run_archive_backfill(spark: SparkSession, tables_dir: str, first_day: str = TREND_FIRST_DAY,
                         last_day: str = TREND_LAST_DAY) -> DataFrame:
    """Archive dormant users as if a run had taken place every morning of a range, with each run's report."""
    out = run_dir(spark, "archive-backfill")
    gaps = stage(archive.activity_gaps(_docs(spark, tables_dir), last_day, MIN_AGE_DAYS, IDLE_DAYS)
                 .where("dormant_from <= dormant_to"), "dormant-spans")
    write_reports(archive.archive_reports(gaps, first_day, last_day), f"{out}/reports")
    after = archive.archive_backfill(gaps, load(spark, tables_dir, "user_archive"), first_day, last_day)
    after.write.parquet(f"{out}/archive_users")
    return spark.read.schema(after.schema).parquet(f"{out}/archive_users")


# Reference SQL (DuckDB) over the same tables.
_SUMMARY = """
SELECT user_id, MAX(event_time) AT TIME ZONE 'UTC' AS last_activity,
       struct_extract(arg_min({'r': user_info.registration_date}, {'t': event_time, 'i': _id})
                      FILTER (WHERE event_time IS NOT NULL), 'r') AT TIME ZONE 'UTC' AS registration_date
FROM event_documents WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ACTIVITY_SUMMARY_SQL = _SUMMARY

_DORMANT = f"""
SELECT user_id, last_activity, registration_date,
       CAST(floor((epoch_us(TIMESTAMP '{ARCHIVE_AS_OF}') - epoch_us(last_activity)) / 86400000000.0) AS BIGINT)
         AS inactive_days
FROM ({_SUMMARY})
WHERE registration_date < TIMESTAMP '{ARCHIVE_AS_OF}' - INTERVAL {MIN_AGE_DAYS} DAY
  AND last_activity < TIMESTAMP '{ARCHIVE_AS_OF}' - INTERVAL {IDLE_DAYS} DAY
"""

DORMANT_USERS_SQL = _DORMANT

ARCHIVE_COPY_SQL = f"""
SELECT _id, last_activity AT TIME ZONE 'UTC' AS last_activity, registration_date AT TIME ZONE 'UTC' AS registration_date
FROM user_archive
UNION ALL
SELECT user_id, last_activity, registration_date FROM ({_DORMANT}) WHERE user_id NOT IN (SELECT _id FROM user_archive)
"""

ARCHIVE_RESTORE_SQL = f"""
SELECT _id, last_activity AT TIME ZONE 'UTC' AS last_activity, registration_date AT TIME ZONE 'UTC' AS registration_date,
       last_seen, COALESCE(last_seen >= TIMESTAMP '{ARCHIVE_AS_OF}' - INTERVAL {IDLE_DAYS} DAY, FALSE) AS restored
FROM user_archive LEFT JOIN (SELECT user_id, MAX(event_time) AT TIME ZONE 'UTC' AS last_seen
                             FROM event_documents GROUP BY user_id) ON user_id = _id
"""

ARCHIVE_MOVE_SQL = f"""
SELECT _id, user_id, COALESCE(user_id IN (SELECT user_id FROM ({_DORMANT})), FALSE) AS archived FROM event_documents
"""

DOCUMENT_LOAD_SQL = """
SELECT _id, user_id, event_type, event_time AT TIME ZONE 'UTC' AS event_time, user_info.email AS email,
       user_info.registration_date AT TIME ZONE 'UTC' AS registration_date
FROM event_documents
"""

DORMANCY_TREND_SQL = f"""
WITH runs AS (SELECT d AS r FROM generate_series(TIMESTAMP '{TREND_FIRST_DAY}', TIMESTAMP '{TREND_LAST_DAY}',
                                                 INTERVAL 1 DAY) AS t(d)),
seen AS (
  SELECT r, user_id, MAX(event_time AT TIME ZONE 'UTC') AS last_activity,
         struct_extract(arg_min({{'g': user_info.registration_date AT TIME ZONE 'UTC'}}, {{'t': event_time, 'i': _id}}), 'g')
           AS registration_date
  FROM runs JOIN event_documents ON event_time AT TIME ZONE 'UTC' < r AND user_id IS NOT NULL
  GROUP BY r, user_id)
SELECT CAST(r AS DATE) AS run_date, COUNT(*) AS known_users,
       COUNT(*) FILTER (WHERE registration_date < r - INTERVAL {MIN_AGE_DAYS} DAY
                          AND last_activity < r - INTERVAL {IDLE_DAYS} DAY) AS dormant_users
FROM seen GROUP BY r ORDER BY r
"""

ARCHIVE_BACKFILL_SQL = f"""
WITH runs AS (SELECT d AS r FROM generate_series(TIMESTAMP '{TREND_FIRST_DAY}', TIMESTAMP '{TREND_LAST_DAY}',
                                                 INTERVAL 1 DAY) AS t(d)),
seen AS (
  SELECT r, user_id, MAX(event_time AT TIME ZONE 'UTC') AS last_activity,
         struct_extract(arg_min({{'g': user_info.registration_date AT TIME ZONE 'UTC'}}, {{'t': event_time, 'i': _id}}), 'g')
           AS registration_date
  FROM runs JOIN event_documents ON event_time AT TIME ZONE 'UTC' < r AND user_id IS NOT NULL
  GROUP BY r, user_id)
SELECT _id, CAST(NULL AS DATE) AS archived_on, last_activity AT TIME ZONE 'UTC' AS last_activity,
       registration_date AT TIME ZONE 'UTC' AS registration_date FROM user_archive
UNION ALL
(SELECT user_id, CAST(r AS DATE), last_activity, registration_date FROM seen
 WHERE registration_date < r - INTERVAL {MIN_AGE_DAYS} DAY AND last_activity < r - INTERVAL {IDLE_DAYS} DAY
   AND user_id NOT IN (SELECT _id FROM user_archive)
 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY r) = 1)
"""
