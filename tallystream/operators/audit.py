"""Field-level audit of account updates.

Input is a change feed: one row per updated account per committed UPDATE,
``change_id`` giving commit order and each tracked column a struct that is
null when the column was not set and holds the new value (possibly null)
when it was. Changes are applied per account in ``change_id`` order.

The replay is a segmented scan that does not put one account into one task:
changes are cut into ranges of ``change_id`` ("chunks"); each chunk is
summarised per account (last value set per field, number of changes); a
small window over the chunk summaries of an account carries the values in
force at each chunk's start; and the per-row scan then runs inside
(account, chunk) groups, whose size is bounded by the rows of a chunk. An
account holding a third of all updates is spread over every chunk.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.graph import connected_components
from tallystream.functions.sequence import even_buckets, number_rows
from tallystream.sources.tables import stage

FIELDS = ("name", "email", "role")

# Rows per change_id range when the replay splits the change feed.
CHUNK_ROWS = 1_000_000


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per committed change; delivered copies share change_id and content."""
    return changes.dropDuplicates(["change_id"])


def applicable_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changes aimed at existing accounts; the others change nothing."""
    known = accounts.select(F.col("id").alias("user_id"))
    return distinct_changes(changes).join(known, "user_id", "left_semi")


def _set_value(f: str) -> Column:
    """struct(v) when the change sets field f (v may be null), else null."""
    return F.when(F.col(f).isNotNull(), F.struct(F.col(f)["value"].alias("v")))


def replay(accounts: DataFrame, changes: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Every applicable change with the values before and after it.

    Columns: user_id, change_id, changed_at, changed_by, chunk, version and,
    per field f, ``f_set`` (bool), ``f_old`` and ``f_new`` (values before and
    after the change; unset fields keep their value).

    The change feed is hash-partitioned once on (user_id, chunk); the
    de-duplication of delivered copies, the chunk summaries, the join with
    the carried-in values and the per-row scan all reuse that partitioning.
    Changes of unknown accounts find no starting row and drop out at the join.
    """
    if chunk_width is None:
        ranged = even_buckets(changes, "change_id", CHUNK_ROWS, "chunk")
    else:
        ranged = changes.withColumn("chunk", F.floor(F.col("change_id") / F.lit(chunk_width)).cast("long"))
    # The join below drops rows without keys. Left to it, the filter would reach only one of the two
    # branches that read ``ch``, and the changes would be read and partitioned once for each.
    ranged = ranged.where(F.col("user_id").isNotNull() & F.col("chunk").isNotNull())
    # Delivered copies of a change are identical rows, so a plain distinct
    # (a hash aggregate inside the partitions just made) removes them.
    ch = ranged.repartition("user_id", "chunk").distinct()
    for f in FIELDS:
        ch = ch.withColumn(f"_s_{f}", _set_value(f))

    # Values set last inside each (account, chunk), and the chunk's size.
    summary = ch.groupBy("user_id", "chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.lit(False).alias("_start"),
        *[F.max_by(F.col(f"_s_{f}"), F.when(F.col(f).isNotNull(), F.col("change_id"))).alias(f"_l_{f}")
          for f in FIELDS])
    start = accounts.select(
        F.col("id").alias("user_id"), F.lit(None).cast("long").alias("chunk"), F.lit(0).cast("long").alias("_n"),
        F.lit(True).alias("_start"), *[F.struct(F.col(f).alias("v")).alias(f"_l_{f}") for f in FIELDS])
    prior = Window.partitionBy("user_id").orderBy(F.col("chunk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (summary.unionByName(start)
             .select("user_id", "chunk",
                     F.sum("_n").over(prior).alias("_before"),
                     F.max(F.col("_start").cast("int")).over(prior).alias("_known"),
                     *[F.last(f"_l_{f}", ignorenulls=True).over(prior).alias(f"_c_{f}") for f in FIELDS])
             .where(F.col("chunk").isNotNull() & (F.col("_known") == 1))
             .drop("_known"))

    return _scan(ch, carry)


def _scan(ch: DataFrame, carry: DataFrame) -> DataFrame:
    """Per-row values before and after each change inside its (account, chunk) group."""
    scan = Window.partitionBy("user_id", "chunk").orderBy("change_id")
    upto_prev = scan.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = scan.rowsBetween(Window.unboundedPreceding, 0)
    rows = ch.join(carry, ["user_id", "chunk"])
    cols = [F.col("user_id"), F.col("change_id"), F.col("changed_at"), F.col("changed_by"), F.col("chunk"),
            (F.col("_before") + F.row_number().over(scan)).cast("int").alias("version")]
    for f in FIELDS:
        before = F.coalesce(F.last(f"_s_{f}", ignorenulls=True).over(upto_prev), F.col(f"_c_{f}"))
        after = F.coalesce(F.last(f"_s_{f}", ignorenulls=True).over(upto_here), F.col(f"_c_{f}"))
        cols += [F.col(f).isNotNull().alias(f"{f}_set"), before["v"].alias(f"{f}_old"), after["v"].alias(f"{f}_new")]
    return rows.select(*cols)


def field_changes(replayed: DataFrame) -> DataFrame:
    """One row per set field whose new value is distinct from the old, null-safely.

    Fields come in the order name, email, role (``field_pos`` 0, 1, 2).
    """
    entries = F.array(*[
        F.struct(F.lit(i).alias("field_pos"), F.lit(f).alias("field_changed"),
                 F.col(f"{f}_set").alias("is_set"),
                 F.col(f"{f}_old").alias("old_value"), F.col(f"{f}_new").alias("new_value"))
        for i, f in enumerate(FIELDS)])
    changed = F.filter(entries, lambda e: e["is_set"] & ~e["old_value"].eqNullSafe(e["new_value"]))
    return (replayed.select("user_id", "change_id", "changed_at", "changed_by", "chunk", F.inline(changed))
            .drop("is_set"))


def audit_rows(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The audit rows of all changes without numbers, for reports that only count them."""
    return field_changes(replay(accounts, changes)).drop("chunk", "field_pos")


def audit_log(accounts: DataFrame, changes: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Audit rows numbered 1, 2, 3 ... by change_id, then field order; ``change_id`` comes last."""
    rows = field_changes(replay(accounts, changes, chunk_width))
    # Numbering reads the rows twice (counts per chunk, then the rows), so the
    # replayed rows are staged in the shared folder instead of replayed twice.
    rows = stage(rows, "audit-rows")
    numbered = number_rows(rows, F.col("chunk"), [F.col("change_id"), F.col("field_pos")], out="id")
    return numbered.select("id", "user_id", "changed_at", "changed_by", "field_changed",
                           "old_value", "new_value", "change_id")


AUDIT_COLUMNS = ["id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]


def account_versions(accounts: DataFrame, changes: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Version 0 (the starting row) and one version per applied change of every account."""
    replayed = replay(accounts, changes, chunk_width)
    start = accounts.select(F.col("id").alias("user_id"), F.lit(0).alias("version"),
                            F.lit(None).cast("long").alias("change_id"),
                            F.lit(None).cast("timestamp").alias("changed_at"), *FIELDS)
    later = replayed.select("user_id", "version", "change_id", "changed_at",
                            *[F.col(f"{f}_new").alias(f) for f in FIELDS])
    return start.unionByName(later)


def snapshot(accounts: DataFrame, changes: DataFrame, before: str | None = None) -> DataFrame:
    """The account table after every change (or every change with changed_at < ``before``).

    The value of a field is the one set by the largest change_id that set it,
    which a grouped ``max_by`` finds with map-side partial aggregation; no
    per-row ordering of an account's history is needed. Delivered copies
    carry the same change_id and values, so they need no removal here, and
    the time filter reaches the scan.
    """
    if before is not None:
        changes = changes.where(F.col("changed_at") < F.to_timestamp(F.lit(before)))
    return with_changes(accounts, changes, "left").drop("last_change")


def with_changes(accounts: DataFrame, changes: DataFrame, how: str = "inner") -> DataFrame:
    """Accounts with their values after ``changes`` and the last of these, ``last_change``; by default only those changed."""
    last = changes.groupBy(F.col("user_id").alias("id")).agg(
        F.max("change_id").alias("last_change"),
        *[F.max_by(_set_value(f), F.when(F.col(f).isNotNull(), F.col("change_id"))).alias(f"_l_{f}")
          for f in FIELDS])
    return accounts.join(last, "id", how).select(
        "id", *[F.when(F.col(f"_l_{f}").isNotNull(), F.col(f"_l_{f}")["v"]).otherwise(F.col(f)).alias(f) for f in FIELDS],
        "updated_at", "last_change")


def snapshot_without(accounts: DataFrame, changes: DataFrame, actor: str) -> DataFrame:
    """The account table as it is, and as it would be without the changes that ``actor`` made.

    Both histories come from one aggregate: per field, the last value set, and the last one set by others.
    Columns: id, updated_at and per field f a struct (current, restored).
    """
    others = ~F.col("changed_by").eqNullSafe(actor)

    def last(f: str, counts: Column) -> Column:
        return F.max_by(_set_value(f), F.when(F.col(f).isNotNull() & counts, F.col("change_id")))

    sets = changes.groupBy(F.col("user_id").alias("id")).agg(
        *[F.struct(last(f, F.lit(True)).alias("current"), last(f, others).alias("restored")).alias(f"_l_{f}") for f in FIELDS])

    def value(f: str, which: str) -> Column:
        found = F.col(f"_l_{f}.{which}")
        return F.when(found.isNull(), F.col(f)).otherwise(found["v"]).alias(which)

    return accounts.join(sets, "id", "left").select(
        "id", "updated_at", *[F.struct(value(f, "current"), value(f, "restored")).alias(f) for f in FIELDS])


def undo_corrections(compared: DataFrame) -> DataFrame:
    """The fields of :func:`snapshot_without` that differ, one row each."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}.current").alias("current_value"),
                                F.col(f"{f}.restored").alias("restored_value")) for f in FIELDS])
    differing = F.filter(fields, lambda e: ~e["current_value"].eqNullSafe(e["restored_value"]))
    return compared.select(F.col("id").alias("user_id"), F.inline(differing))


def field_origins(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per account and field: the present value, the change that set it, and how often the field was altered.

    A change that set the value already there does not count. The last alteration holds the present value,
    so the replay gives both; a field never altered keeps its starting value and has no change.
    """
    last = F.max_by(F.struct("change_id", "changed_at", "changed_by", "new_value"), "change_id")
    altered = (audit_rows(accounts, changes).groupBy("user_id", F.col("field_changed").alias("field"))
               .agg(last.alias("_last"), F.count(F.lit(1)).alias("changes")))
    starts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("_start")) for f in FIELDS])
    value = F.when(F.col("_last").isNull(), F.col("_start")).otherwise(F.col("_last.new_value"))
    return (accounts.select(F.col("id").alias("user_id"), F.inline(starts)).join(altered, ["user_id", "field"], "left")
            .select("user_id", "field", value.alias("value"), "_last.change_id", "_last.changed_at", "_last.changed_by",
                    F.coalesce("changes", F.lit(0)).cast("long").alias("changes")))


def linked_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Groups of accounts that have held the same email address, now or earlier, directly or through others.

    Every value an account held is its starting one or one that a change set, so nothing is replayed.
    Addresses are compared with A-Z in lower case; values without @ link nobody. All holders of an address
    are linked to the smallest of them, so a shared address costs one link per account and not one per pair.
    """
    ids = accounts.select(F.col("id").alias("user_id"))
    held = (accounts.select(F.col("id").alias("user_id"), "email")
            .unionByName(changes.select("user_id", F.col("email.value").alias("email")).join(ids, "user_id", "left_semi")))
    held = stage(held.where(F.contains("email", F.lit("@")))
                 .select("user_id", F.translate("email", string.ascii_uppercase, string.ascii_lowercase).alias("email"))
                 .distinct(), "addresses-held")
    first = held.groupBy("email").agg(F.min("user_id").alias("first_id"), F.count(F.lit(1)).alias("holders"))
    links = held.join(first.where("holders > 1"), "email").select("user_id", "first_id")
    roots = connected_components(links).withColumnRenamed("node", "user_id")
    grouped = ids.join(roots, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def corrections(logged: DataFrame, correct: DataFrame) -> DataFrame:
    """What to change in ``logged`` audit rows to make them the ``correct`` ones: rows added, withdrawn or amended."""
    key = ["change_id", "field_changed"]
    rest = ["user_id", "changed_at", "changed_by", "new_value"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct("old_value", *rest).alias(name))

    was, now = F.col("_was"), F.col("_now")
    action = (F.when(was.isNull(), "added").when(now.isNull(), "withdrawn")
              .when(~was["old_value"].eqNullSafe(now["old_value"]), "amended"))
    row = F.coalesce(now, was)
    return (side(logged, "_was").join(side(correct, "_now"), key, "full").withColumn("action", action)
            .where("action IS NOT NULL")
            .select(*key, "action", *[row[c].alias(c) for c in rest[:3]], was["old_value"].alias("logged_old_value"),
                    now["old_value"].alias("correct_old_value"), row["new_value"].alias("new_value")))


def change_feed_check(accounts: DataFrame, changes: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Each distinct change_id: target, delivered copies and applied / no_op / unknown_account."""
    feed = changes.groupBy("change_id").agg(F.first("user_id").alias("user_id"),
                                           F.count(F.lit(1)).alias("copies"))
    replayed = replay(accounts, changes, chunk_width)
    differs = F.lit(False)
    for f in FIELDS:
        differs = differs | (F.col(f"{f}_set") & ~F.col(f"{f}_old").eqNullSafe(F.col(f"{f}_new")))
    outcome = replayed.select("change_id", differs.alias("_applied"))
    return (feed.join(outcome, "change_id", "left")
            .select("change_id", "user_id", "copies",
                    F.when(F.col("_applied").isNull(), "unknown_account")
                     .when(F.col("_applied"), "applied").otherwise("no_op").alias("status")))


def with_user_names(audit: DataFrame, names: DataFrame) -> DataFrame:
    """Audit rows with ``user_name`` from an (id, name) table; unknown or unnamed gives null."""
    n = names.select(F.col("id").alias("_uid"), F.col("name").alias("user_name"))
    joined = audit.join(n, audit["user_id"] == n["_uid"], "left")
    return joined.select("id", "user_id", "user_name", "changed_at", "changed_by",
                         "field_changed", "old_value", "new_value")


def latest_changes(audit: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest audit rows by changed_at, then id."""
    return audit.orderBy(F.desc("changed_at"), F.desc("id")).limit(k)


def change_counts(audit: DataFrame) -> DataFrame:
    """Per UTC day and field: audit rows and distinct users."""
    return (audit.groupBy(F.to_date("changed_at").alias("change_date"), "field_changed")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_distinct("user_id").cast("long").alias("users")))


def role_transitions(audit: DataFrame) -> DataFrame:
    """How often each role became each other role; null is its own value."""
    return (audit.where(F.col("field_changed") == "role")
            .groupBy(F.col("old_value").alias("old_role"), F.col("new_value").alias("new_role"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("user_id").cast("long").alias("users")))


def day_window(as_of: str) -> tuple[Column, Column]:
    """[start, end) of the UTC calendar day before ``as_of``'s date, as timestamps."""
    end = F.to_timestamp(F.to_date(F.to_timestamp(F.lit(as_of))))
    start = end - F.make_dt_interval(F.lit(1))
    return start, end


def names_at_day_end(accounts: DataFrame, changes: DataFrame, keys: DataFrame) -> DataFrame:
    """For each (user_id, day) of ``keys``: the name in force at the end of that UTC day.

    The name at a moment is the one set by the largest change_id among
    changes before it. Name changes are first reduced to one row per
    (user, day); a running ``max_by`` over each user's days then gives the
    name at every day end. That window is bounded by the number of days, and
    its frame holds all rows of a day, so a change counts on its own day.
    """
    ch = changes.where(F.col("name").isNotNull())  # copies do not change a max_by
    per_day = ch.groupBy("user_id", F.to_date("changed_at").alias("day")).agg(
        F.max_by(F.struct(F.col("change_id").alias("cid"), F.col("name")["value"].alias("v")),
                 F.col("change_id")).alias("_last"))
    asked = keys.select("user_id", "day").distinct().withColumns(
        {"_last": F.lit(None).cast(per_day.schema["_last"].dataType), "_asked": F.lit(True)})
    both = per_day.withColumn("_asked", F.lit(False)).unionByName(asked)
    upto = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = (both.select("user_id", "day", "_asked", F.max_by("_last", F.col("_last")["cid"]).over(upto).alias("_in_force"))
               .where(F.col("_asked") & F.col("day").isNotNull()))
    start = accounts.select(F.col("id").alias("user_id"), F.col("name").alias("_start"))
    return (running.join(start, "user_id", "inner")
            .select("user_id", "day",
                    F.when(F.col("_in_force").isNotNull(), F.col("_in_force")["v"]).otherwise(F.col("_start"))
                     .alias("user_name")))
