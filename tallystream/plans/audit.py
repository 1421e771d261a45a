"""Change-audit jobs over ``user_accounts`` and ``account_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream import schemas
from tallystream.operators import audit
from tallystream.plans.streams import stream_audit
from tallystream.session import job, run_dir
from tallystream.sources.files import drop_staging, move_part, staging_folder, write_file
from tallystream.sources.tables import file_glob, load, month_key, read_table, stage, table_path, with_defaults
from tallystream.streaming.audit import audit_batch, read_audit, read_latest_values, read_rewritten

# Moment of the nightly export run over the bundled tables (exports the day before).
EXPORT_AS_OF = "2025-10-26 00:00:00"
# Moment at which the account table is rebuilt by ``run_accounts_as_of``.
ACCOUNTS_AT = "2025-09-15 00:00:00"
# The database role whose updates ``run_account_undo`` takes back.
UNDONE_ACTOR = "sync_job"
# The database role whose updates reach ``run_audit_late_corrections`` after all others.
LATE_SOURCE = "sync_job"
# Days re-exported by ``run_audit_export_backfill``.
BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY = "2025-08-01", "2025-11-02"

# CSV layout of an export: header, RFC 4180 quoting (quotes doubled), edge
# spaces kept, microsecond times; an empty string is written as "" and null as nothing.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

EXPORT_COLUMNS = ["id", "user_id", "user_name", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "user_accounts"), load(spark, tables_dir, "account_changes")


def update_audit(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Bring the audit log under ``root`` up to date and return it.

    Only change files that appeared since the last run are read; ids continue above the largest.
    """
    return stream_audit(spark, load(spark, tables_dir, "user_accounts"),
                        file_glob(table_path(tables_dir, "account_changes")), root)


@job
def run_audit_log_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the committed updates into a new audit log and return its rows."""
    return update_audit(spark, tables_dir, run_dir(spark, "audit")).select(*audit.AUDIT_COLUMNS)


@job
def run_account_snapshot_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every committed update and write the result as a new account table version."""
    accounts, changes = _inputs(spark, tables_dir)
    path = f"{run_dir(spark, 'accounts')}/users/v1"
    audit.snapshot(accounts, changes).write.parquet(path)
    return read_table(spark, path, schemas.USER_ACCOUNTS)


@job
def run_account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts, changes = _inputs(spark, tables_dir)
    return audit.account_versions(accounts, changes)


@job
def run_accounts_as_of(spark: SparkSession, tables_dir: str, at: str = ACCOUNTS_AT) -> DataFrame:
    accounts, changes = _inputs(spark, tables_dir)
    return audit.snapshot(accounts, changes, before=at)


@job
def run_account_undo(spark: SparkSession, tables_dir: str, actor: str = UNDONE_ACTOR) -> DataFrame:
    """Undo one actor's updates: write the corrected account table and return the fields that it corrects."""
    path = f"{run_dir(spark, 'account-undo')}/users/v2"
    compared = stage(audit.snapshot_without(*_inputs(spark, tables_dir), actor), "account-undo")
    compared.select("id", *[F.col(f"{f}.restored").alias(f) for f in audit.FIELDS], "updated_at").write.parquet(path)
    return audit.undo_corrections(compared)


@job
def run_account_field_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.field_origins(*_inputs(spark, tables_dir))


@job
def run_linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.linked_accounts(*_inputs(spark, tables_dir))


@job
def run_change_feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every committed change; changes for unknown accounts go to a quarantine."""
    accounts, changes = _inputs(spark, tables_dir)
    path = f"{run_dir(spark, 'change-check')}/checked"
    audit.change_feed_check(accounts, changes).write.parquet(path)
    checked = spark.read.parquet(path)
    unknown = checked.where(F.col("status") == "unknown_account").select("change_id")
    (changes.join(unknown, "change_id", "left_semi").withColumn("reason", F.lit("unknown_account"))
     .write.parquet(path.rsplit("/", 1)[0] + "/quarantine"))
    return checked


@job
def run_audit_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.change_counts(audit.audit_rows(*_inputs(spark, tables_dir)))


@job
def run_role_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.role_transitions(audit.audit_rows(*_inputs(spark, tables_dir)))


@job
def run_latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = audit.audit_log(*_inputs(spark, tables_dir))
    return audit.latest_changes(rows.select(*audit.AUDIT_COLUMNS), k=5)


@job
def run_audit_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole audit log with each user's current name, by changed_at then id."""
    accounts, changes = _inputs(spark, tables_dir)
    rows = audit.audit_log(accounts, changes)
    names = audit.snapshot(accounts, changes).select("id", "name")
    return audit.with_user_names(rows, names).orderBy("changed_at", "id")


def listing(ledger: DataFrame) -> DataFrame:
    """Every export, newest first, with its rank; the ledger holds one row per run."""
    rank = F.row_number().over(Window.orderBy(F.desc("exported_at"), F.desc("id")))
    return ledger.withColumn("listing_rank", rank).orderBy("listing_rank")


@job
def run_export_history_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing(load(spark, tables_dir, "export_ledger"))


def export_file_name(day: F.Column) -> F.Column:
    """users_audit_export_YYYYMMDD.csv for an exported day."""
    return F.concat(F.lit("users_audit_export_"), F.date_format(day, "yyyyMMdd"), F.lit(".csv"))


def day_export_rows(accounts: DataFrame, changes: DataFrame, audit_rows: DataFrame, as_of: str,
                    latest: DataFrame | None = None) -> DataFrame:
    """The day before ``as_of``: audit rows with the user's name as of ``as_of``.

    On the stored audit log the day predicate also prunes to one ``change_month``, and ``latest`` may
    give the values now in force (user_id, name). Changes before ``as_of`` are then read only for users
    who were renamed since, so a run at night reads none.
    """
    start, end = audit.day_window(as_of)
    day = audit_rows.where((F.col("changed_at") >= start) & (F.col("changed_at") < end))
    if "change_month" in audit_rows.columns:
        day = day.where(F.col("change_month") == month_key(start))
    if latest is None:
        return audit.with_user_names(day, audit.snapshot(accounts, changes, before=as_of))
    since = changes.where((F.col("changed_at") >= F.to_timestamp(F.lit(as_of))) & F.col("name").isNotNull())
    renamed = stage(since.join(day, "user_id", "left_semi").select("user_id").distinct(), "renamed-since")
    now = latest.select(F.col("user_id").alias("id"), "name")  # every user with audit rows has values here
    if not renamed.isEmpty():
        ids = renamed.select(F.col("user_id").alias("id"))
        then = audit.snapshot(accounts.join(ids, "id", "left_semi"), changes.join(renamed, "user_id", "left_semi"),
                              before=as_of)
        now = now.join(ids, "id", "left_anti").unionByName(then.select("id", "name"))
    return audit.with_user_names(day, now)


def write_export(rows: DataFrame, path: str) -> None:
    """Write one CSV file ordered by changed_at, id, with a header (header only for no rows).

    The day's rows are brought into one task after the parallel work, which
    the single output file requires.
    """
    write_file(rows.select(*EXPORT_COLUMNS).repartition(1).sortWithinPartitions("changed_at", "id"), path, "csv",
               CSV_OPTIONS)


def ledger_entries(spark: SparkSession, ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """New ledger rows (file_path, rows_exported, order) numbered above the ledger's largest id."""
    top = ledger.agg(F.max("id")).first()[0] or 0
    order = F.row_number().over(Window.orderBy("_order"))
    numbered = entries.select((F.lit(top) + order).alias("id"), "file_path", "rows_exported")
    return with_defaults(numbered, schemas.EXPORT_LEDGER,
                         {"status": F.lit("success"), "exported_at": F.current_timestamp()})


def export_day(spark: SparkSession, accounts: DataFrame, changes: DataFrame, audit_rows: DataFrame,
               ledger: DataFrame, exports_dir: str, ledger_out: str, as_of: str,
               latest: DataFrame | None = None) -> DataFrame:
    """Nightly export of the day before ``as_of``; writes the CSV and a new ledger version.

    The day's rows are staged once as Parquet next to the export, so the
    replay runs once for the file, the count and the returned rows.
    """
    rows = day_export_rows(accounts, changes, audit_rows, as_of, latest)
    name = spark.range(1).select(export_file_name(F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), 1))).first()[0]
    path = f"{exports_dir}/{name}"
    staging = f"{ledger_out}.rows"
    rows.write.parquet(staging)
    rows = spark.read.parquet(staging)
    write_export(rows, path)
    count = rows.count()
    entry = spark.createDataFrame([(path, count, 1)], "file_path string, rows_exported long, _order int")
    ledger.unionByName(ledger_entries(spark, ledger, entry)).write.parquet(ledger_out)
    return rows.orderBy("changed_at", "id")


@job
def run_audit_daily_export(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Log the committed updates, export yesterday's audit rows to CSV, record the run, return the rows."""
    accounts, changes = _inputs(spark, tables_dir)
    out = run_dir(spark, "audit-export")
    logged = update_audit(spark, tables_dir, f"{out}/audit")
    return export_day(spark, accounts, changes, logged, load(spark, tables_dir, "export_ledger"),
                      f"{out}/exports", f"{out}/export_history", as_of,
               read_latest_values(spark, f"{out}/audit"))


@job
def run_audit_export_ledger(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Run the nightly export and return the ledger it leaves behind."""
    accounts, changes = _inputs(spark, tables_dir)
    out = run_dir(spark, "audit-ledger")
    logged = update_audit(spark, tables_dir, f"{out}/audit")
    export_day(spark, accounts, changes, logged, load(spark, tables_dir, "export_ledger"),
               f"{out}/exports", f"{out}/export_history", as_of,
               read_latest_values(spark, f"{out}/audit"))
    return read_table(spark, f"{out}/export_history", schemas.EXPORT_LEDGER)


def export_range(spark: SparkSession, accounts: DataFrame, changes: DataFrame, audit_rows: DataFrame,
                 ledger: DataFrame, exports_dir: str, ledger_out: str, first_day: str, last_day: str,
                 only: DataFrame | None = None) -> DataFrame:
    """Export every day of [first_day, last_day], or those of them in ``only`` (day), one file and ledger row each.

    All non-empty days are written by one job, one file per day, each
    then renamed to its final name (replacing that day's earlier file);
    days without rows get a header-only file. Names are those in force at
    the end of each day.
    """
    rows = audit_rows.withColumn("day", F.to_date("changed_at"))
    rows = rows.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    if "change_month" in audit_rows.columns:
        rows = rows.where(F.col("change_month").between(month_key(F.to_date(F.lit(first_day))),
                                                        month_key(F.to_date(F.lit(last_day)))))
    rows = rows.select(*audit.AUDIT_COLUMNS, "day")
    if only is not None:
        rows = rows.join(only, "day", "left_semi")
    names = audit.names_at_day_end(accounts, changes, rows.select("user_id", "day"))
    staging = f"{ledger_out}.rows"
    (rows.join(names, ["user_id", "day"], "left").withColumn("file", export_file_name(F.col("day")))
     .write.parquet(staging))
    named = spark.read.parquet(staging)
    parts = staging_folder(f"{exports_dir}/days")
    (named.select(*EXPORT_COLUMNS, "file").repartition("file").sortWithinPartitions("file", "changed_at", "id")
     .write.partitionBy("file").options(**CSV_OPTIONS).csv(parts))
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("export_day"))
    if only is not None:
        days = days.join(only.select(F.col("day").alias("export_day")), "export_day", "left_semi")
    counts = named.groupBy(F.col("day").alias("export_day")).agg(F.count(F.lit(1)).alias("rows_exported"))
    per_day = (days.join(counts, "export_day", "left")
               .select("export_day", F.coalesce("rows_exported", F.lit(0)).cast("long").alias("rows_exported"),
                       F.concat(F.lit(f"{exports_dir}/"), export_file_name(F.col("export_day"))).alias("file_path")))
    per_day = stage(per_day, "exported-counts").orderBy("export_day")
    per_day_rows = per_day.collect()  # one row per day of the requested range
    empty = spark.createDataFrame([], T.StructType([f for f in named.schema.fields if f.name in EXPORT_COLUMNS]))
    for r in per_day_rows:
        if r["rows_exported"] == 0:
            write_export(empty.select(*EXPORT_COLUMNS), r["file_path"])
        else:
            move_part(spark, f"{parts}/file={r['file_path'].rsplit('/', 1)[1]}", r["file_path"])
    drop_staging(spark, parts)
    entries = per_day.withColumn("_order", F.datediff("export_day", F.lit("1970-01-01")))
    ledger.unionByName(ledger_entries(spark, ledger, entries)).write.parquet(ledger_out)
    return per_day.select("export_day", "rows_exported")


@job
def run_audit_export_backfill(spark: SparkSession, tables_dir: str, first_day: str = BACKFILL_FIRST_DAY,
                              last_day: str = BACKFILL_LAST_DAY) -> DataFrame:
    accounts, changes = _inputs(spark, tables_dir)
    out = run_dir(spark, "audit-backfill")
    logged = update_audit(spark, tables_dir, f"{out}/audit")
    return export_range(spark, accounts, changes, logged, load(spark, tables_dir, "export_ledger"),
                        f"{out}/exports", f"{out}/export_history", first_day, last_day)


def changed_export_days(accounts: DataFrame, on_time: DataFrame, late: DataFrame, logged: DataFrame,
                        found: DataFrame) -> DataFrame:
    """The days (day) whose exports late changes alter: by the corrections ``found``, or by a user's name that day.

    ``logged`` holds the audit rows of the accounts with late changes.
    """
    keys = stage(logged.select("user_id", F.to_date("changed_at").alias("day")).distinct(), "exported-days")
    new_names = late.where(F.col("name").isNotNull())
    renamed = new_names.select("user_id")
    old_names = stage(on_time.where(F.col("name").isNotNull()).join(renamed, "user_id", "left_semi")
                      .select("user_id", "change_id", "changed_at", "name"), "earlier-names")
    named = keys.join(renamed, "user_id", "left_semi")
    then = audit.names_at_day_end(accounts, old_names, named)
    every = old_names.unionByName(new_names.select(*old_names.columns))
    now = audit.names_at_day_end(accounts, every, named).withColumnRenamed("user_name", "new_name")
    differ = then.join(now, ["user_id", "day"]).where(~F.col("user_name").eqNullSafe(F.col("new_name")))
    return found.select(F.to_date("changed_at").alias("day")).union(differ.select("day")).distinct()


@job
def run_audit_late_corrections(spark: SparkSession, tables_dir: str, source: str = LATE_SOURCE) -> DataFrame:
    """Log all changes but those of one source, let these arrive, and return how they correct the log.

    The log corrects itself batch by batch; exports that the late changes alter are written again.
    """
    accounts, changes = _inputs(spark, tables_dir)
    out = run_dir(spark, "audit-late")
    is_late = F.col("changed_by").eqNullSafe(source)
    on_time, late = changes.where(~is_late), changes.where(is_late)
    late = stage(late, "late-changes")
    for number, arrived in enumerate((on_time, late)):
        audit_batch(accounts, f"{out}/audit")(arrived, number)
    logged = read_audit(spark, f"{out}/audit", before_batch=1).join(late.select("user_id"), "user_id", "left_semi")
    correct = read_audit(spark, f"{out}/audit")
    found = stage(audit.corrections(*read_rewritten(spark, f"{out}/audit", 1)), "corrections")
    days = stage(changed_export_days(accounts, on_time, late, logged, found), "changed-days")
    first, last = days.select(F.min("day").cast("string"), F.max("day").cast("string")).first()
    if first is not None:
        export_range(spark, accounts, changes, correct, load(spark, tables_dir, "export_ledger"), f"{out}/exports",
                     f"{out}/export_history", first, last, only=days)
    return found


# Reference SQL (DuckDB) over the same tables. The replay walks each
# account's distinct changes in change_id order with windowed
# last-non-null values; a struct separates "set to null" from "not set".
def _replay_sql(change_filter: str = "TRUE") -> str:
    sets = ",\n         ".join(f"CASE WHEN {f} IS NOT NULL THEN {{'v': {f}.value}} END AS s_{f}" for f in audit.FIELDS)
    starts = ", ".join(f"{{'v': {f}}} AS s_{f}" for f in audit.FIELDS)
    prev = ", ".join(f"last_value(s_{f} IGNORE NULLS) OVER prev AS o_{f}" for f in audit.FIELDS)
    upto = ", ".join(f"last_value(s_{f} IGNORE NULLS) OVER upto AS n_{f}" for f in audit.FIELDS)
    fields = "\n  UNION ALL\n  ".join(
        f"SELECT user_id, change_id, changed_at, changed_by, {i} AS pos, '{f}' AS field_changed, "
        f"o_{f}.v AS old_value, s_{f}.v AS new_value FROM rep "
        f"WHERE step = 1 AND s_{f} IS NOT NULL AND o_{f}.v IS DISTINCT FROM s_{f}.v"
        for i, f in enumerate(audit.FIELDS))
    return f"""
WITH ch AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn
                                        FROM account_changes) WHERE rn = 1 AND ({change_filter})),
known AS (SELECT * FROM ch WHERE user_id IN (SELECT id FROM user_accounts)),
seq AS (
  SELECT id AS user_id, 0 AS step, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS TIMESTAMP) AS changed_at,
         CAST(NULL AS VARCHAR) AS changed_by, {starts}
  FROM user_accounts
  UNION ALL
  SELECT user_id, 1, change_id, changed_at AT TIME ZONE 'UTC', changed_by,
         {sets}
  FROM known),
rep AS (
  SELECT *, {prev}, {upto},
         row_number() OVER (PARTITION BY user_id ORDER BY step, change_id) - 1 AS version
  FROM seq
  WINDOW prev AS (PARTITION BY user_id ORDER BY step, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         upto AS (PARTITION BY user_id ORDER BY step, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
fields AS (
  {fields}),
audit AS (SELECT row_number() OVER (ORDER BY change_id, pos) AS id, * FROM fields)
"""


def _snapshot_sql(change_filter: str = "TRUE") -> str:
    last = ", ".join(f"arg_max({{'v': {f}.value}}, change_id) FILTER (WHERE {f} IS NOT NULL) AS l_{f}"
                     for f in audit.FIELDS)
    cols = ", ".join(f"CASE WHEN l_{f} IS NOT NULL THEN l_{f}.v ELSE a.{f} END AS {f}" for f in audit.FIELDS)
    return f"""
SELECT a.id, {cols}, a.updated_at AT TIME ZONE 'UTC' AS updated_at
FROM user_accounts a LEFT JOIN (
  SELECT user_id, {last}
  FROM (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id) c
  WHERE {change_filter} GROUP BY user_id) l ON l.user_id = a.id
"""


_AUDIT_COLS = "id, user_id, changed_at, changed_by, field_changed, old_value, new_value"

AUDIT_LOG_BUILD_SQL = _replay_sql() + f"SELECT {_AUDIT_COLS} FROM audit"

ACCOUNT_VERSIONS_SQL = _replay_sql() + """
SELECT user_id, CAST(version AS INTEGER) AS version, change_id, changed_at,
       n_name.v AS name, n_email.v AS email, n_role.v AS role FROM rep
"""

ACCOUNT_SNAPSHOT_APPLY_SQL = _snapshot_sql()

ACCOUNTS_AS_OF_SQL = _snapshot_sql(f"changed_at < TIMESTAMPTZ '{ACCOUNTS_AT}+00'")

CHANGE_FEED_CHECK_SQL = _replay_sql() + """
SELECT change_id, user_id, COUNT(*) AS copies,
       CASE WHEN user_id NOT IN (SELECT id FROM user_accounts) THEN 'unknown_account'
            WHEN change_id IN (SELECT change_id FROM fields) THEN 'applied' ELSE 'no_op' END AS status
FROM account_changes GROUP BY change_id, user_id
"""

AUDIT_CHANGE_COUNTS_SQL = _replay_sql() + """
SELECT CAST(changed_at AS DATE) AS change_date, field_changed, COUNT(*) AS changes, COUNT(DISTINCT user_id) AS users
FROM audit GROUP BY 1, 2
"""

ROLE_TRANSITIONS_SQL = _replay_sql() + """
SELECT old_value AS old_role, new_value AS new_role, COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS users
FROM audit WHERE field_changed = 'role' GROUP BY 1, 2
"""

LATEST_CHANGES_SQL = AUDIT_LOG_BUILD_SQL + " ORDER BY changed_at DESC, id DESC LIMIT 5"

AUDIT_WITH_NAMES_SQL = _replay_sql() + f"""
SELECT audit.id, audit.user_id, s.name AS user_name, changed_at, changed_by, field_changed, old_value, new_value
FROM audit LEFT JOIN ({_snapshot_sql()}) s ON s.id = audit.user_id
ORDER BY changed_at, audit.id
"""

EXPORT_HISTORY_LISTING_SQL = """
SELECT id, file_path, rows_exported, status, exported_at AT TIME ZONE 'UTC' AS exported_at,
       CAST(row_number() OVER (ORDER BY exported_at DESC, id DESC) AS INTEGER) AS listing_rank
FROM export_ledger ORDER BY listing_rank
"""

AUDIT_DAILY_EXPORT_SQL = _replay_sql() + f"""
SELECT audit.id, audit.user_id, s.name AS user_name, changed_at, changed_by, field_changed, old_value, new_value
FROM audit LEFT JOIN ({_snapshot_sql(f"changed_at < TIMESTAMPTZ '{EXPORT_AS_OF}+00'")}) s ON s.id = audit.user_id
WHERE changed_at >= TIMESTAMP '{EXPORT_AS_OF}' - INTERVAL 1 DAY AND changed_at < TIMESTAMP '{EXPORT_AS_OF}'
ORDER BY changed_at, audit.id
"""

AUDIT_EXPORT_BACKFILL_SQL = _replay_sql() + f"""
SELECT CAST(d AS DATE) AS export_day, COUNT(audit.id) AS rows_exported
FROM generate_series(TIMESTAMP '{BACKFILL_FIRST_DAY}', TIMESTAMP '{BACKFILL_LAST_DAY}', INTERVAL 1 DAY) AS t(d)
LEFT JOIN audit ON CAST(audit.changed_at AS DATE) = CAST(d AS DATE)
GROUP BY 1 ORDER BY 1
"""

AUDIT_STREAM_SQL = _replay_sql() + """
SELECT change_id, user_id, changed_at, changed_by, field_changed, old_value, new_value FROM audit
"""

_SNAPSHOT_VALUES = """
SELECT a.id, f.field, CASE f.field WHEN 'name' THEN a.name WHEN 'email' THEN a.email ELSE a.role END AS start,
       (SELECT arg_max({{'v': CASE f.field WHEN 'name' THEN c.name.value WHEN 'email' THEN c.email.value ELSE c.role.value END}},
                       c.change_id)
        FROM account_changes c WHERE c.user_id = a.id AND {condition}
          AND CASE f.field WHEN 'name' THEN c.name IS NOT NULL WHEN 'email' THEN c.email IS NOT NULL ELSE c.role IS NOT NULL END) AS s
FROM user_accounts a, (VALUES ('name'), ('email'), ('role')) f(field)
"""

ACCOUNT_UNDO_SQL = f"""
WITH b AS ({_SNAPSHOT_VALUES.format(condition="TRUE")}),
r AS ({_SNAPSHOT_VALUES.format(condition=f"c.changed_by IS DISTINCT FROM '{UNDONE_ACTOR}'")}),
v AS (SELECT b.id AS user_id, b.field, CASE WHEN b.s IS NULL THEN b.start ELSE b.s.v END AS current_value,
             CASE WHEN r.s IS NULL THEN r.start ELSE r.s.v END AS restored_value
      FROM b JOIN r ON b.id = r.id AND b.field = r.field)
SELECT * FROM v WHERE current_value IS DISTINCT FROM restored_value
"""

ACCOUNT_FIELD_ORIGIN_SQL = _replay_sql() + f"""
, s AS (UNPIVOT (SELECT id, COALESCE(name, chr(0)) AS name, COALESCE(email, chr(0)) AS email, COALESCE(role, chr(0)) AS role
                 FROM ({_snapshot_sql()})) ON name, email, role INTO NAME field VALUE value)
SELECT s.id AS user_id, s.field, NULLIF(s.value, chr(0)) AS value, MAX(a.change_id) AS change_id,
       arg_max(a.changed_at, a.change_id) AS changed_at,
       (arg_max({{'v': a.changed_by}}, a.change_id)).v AS changed_by, COUNT(a.change_id) AS changes
FROM s LEFT JOIN audit a ON a.user_id = s.id AND a.field_changed = s.field GROUP BY s.id, s.field, s.value
"""

LINKED_ACCOUNTS_SQL = _replay_sql() + """
, held AS (SELECT DISTINCT user_id, translate(n_email.v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
           FROM rep WHERE n_email.v LIKE '%@%'),
linked AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM held a JOIN held b USING (email)),
reached AS (WITH RECURSIVE r AS (SELECT id AS a, id AS b FROM user_accounts
                                 UNION SELECT r.a, linked.b FROM r JOIN linked ON r.b = linked.a)
            SELECT * FROM r)
SELECT a AS user_id, MIN(b) AS group_id, COUNT(*) AS group_size FROM reached GROUP BY a
"""


def _audit_query(change_filter: str) -> str:
    return _replay_sql(change_filter) + "SELECT * FROM audit"


AUDIT_LATE_CORRECTIONS_SQL = f"""
WITH l AS ({_audit_query(f"changed_by IS DISTINCT FROM '{LATE_SOURCE}'")}), c AS ({_audit_query("TRUE")})
SELECT change_id, field_changed,
       CASE WHEN l.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'withdrawn' ELSE 'amended' END AS action,
       COALESCE(c.user_id, l.user_id) AS user_id, COALESCE(c.changed_at, l.changed_at) AS changed_at,
       COALESCE(c.changed_by, l.changed_by) AS changed_by, l.old_value AS logged_old_value,
       c.old_value AS correct_old_value, CASE WHEN c.id IS NULL THEN l.new_value ELSE c.new_value END AS new_value
FROM l FULL JOIN c USING (change_id, field_changed)
WHERE l.id IS NULL OR c.id IS NULL OR l.old_value IS DISTINCT FROM c.old_value
"""
