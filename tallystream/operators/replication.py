"""Outbox replication: pending rows, JSON messages, validation and replica selection.

Messages carry ``{"id", "user", "event", "timestamp"}`` with the time in
epoch seconds and a microsecond fraction. Decoding parses each value once
into a VARIANT and reads typed fields from it, so a quoted number is not an
integer and a number is not a string; everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.numbers import whole_seconds

# Column limits of the keyed replica: username VARCHAR(100), event_type VARCHAR(50).
USER_MAX_CHARS = 100
EVENT_MAX_CHARS = 50
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Rejection reasons, in the order the rules are checked.
MALFORMED, MISSING_FIELD, ID_OUT_OF_RANGE, TOO_LONG = "malformed", "missing_field", "id_out_of_range", "too_long"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Epoch seconds a timestamp can hold: years 0001 to 9999.
_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS = -62135596800, 253402300799


def outbox_pending(outbox: DataFrame) -> DataFrame:
    """Rows not yet published (flag false), by id; a null flag is not pending."""
    return (outbox.where(F.col("sent_to_kafka") == F.lit(False))
            .select("id", "username", "event_type", "event_time").orderBy("id"))


def epoch_seconds(ts: str | Column) -> Column:
    """A timestamp as exact epoch seconds with six decimals."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_micros(c).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")


def message_body(rows: DataFrame) -> DataFrame:
    """(id, user, event, timestamp) of each row with an event time."""
    return rows.where(F.col("event_time").isNotNull()).select(
        "id", F.col("username").alias("user"), F.col("event_type").alias("event"),
        epoch_seconds("event_time").alias("timestamp"))


def message_encode(rows: DataFrame) -> DataFrame:
    """(id, value): the JSON message of each row with an event time; nulls written as null."""
    body = message_body(rows)
    value = F.to_json(F.struct("id", "user", "event", "timestamp"), {"ignoreNullFields": "false"})
    return body.select("id", value.alias("value"))


def message_decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of every message, with partition and offset as lineage.

    ``well_formed`` requires valid UTF-8 holding exactly one JSON object.
    id must be a JSON integer, user and event JSON strings and timestamp a
    JSON number; anything else reads as null. ``event_time`` is the
    timestamp rounded to the microsecond. Each value is parsed once and
    each field's type is looked up once, in successive projections.
    """
    lineage = ["partition", "offset", *keep]
    # The parser stops after the first value. As the first of two elements, with a hash of the
    # message as the second, a value followed by other text no longer parses to these two.
    mark = F.xxhash64("value").cast("string")
    text = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(',"'), mark, F.lit('"]'))
    parsed = messages.select(
        *lineage, F.when(F.is_valid_utf8(F.col("value")), F.try_parse_json(text)).alias("_v"), mark.alias("_mark"))
    alone = (F.startswith(F.schema_of_variant(F.try_variant_get("_v", "$[0]", "variant")), F.lit("OBJECT"))
             & (F.try_variant_get("_v", "$[1]", "string") == F.col("_mark")))
    fields = parsed.select(
        *lineage, F.coalesce(alone, F.lit(False)).alias("well_formed"),
        *[F.try_variant_get("_v", f"$[0].{k}", "variant").alias(f"_{k}") for k in ("id", "user", "event", "timestamp")])
    typed = fields.select(
        *lineage, "well_formed", *[f"_{k}" for k in ("id", "user", "event", "timestamp")],
        *[F.schema_of_variant(f"_{k}").alias(f"_t_{k}") for k in ("id", "user", "event", "timestamp")])
    ts_type = F.col("_t_timestamp")
    numeric = (ts_type.isin(*_INTEGER_TYPES) | ts_type.startswith("DECIMAL") | (ts_type == "DOUBLE")
               | (ts_type == "FLOAT"))
    values = typed.select(
        *lineage, "well_formed",
        F.when(F.col("well_formed") & F.col("_t_id").isin(*_INTEGER_TYPES),
               F.try_variant_get("_id", "$", "bigint")).alias("id"),
        F.when(F.col("well_formed") & (F.col("_t_user") == "STRING"),
               F.try_variant_get("_user", "$", "string")).alias("user"),
        F.when(F.col("well_formed") & (F.col("_t_event") == "STRING"),
               F.try_variant_get("_event", "$", "string")).alias("event"),
        F.when(F.col("well_formed") & numeric,
               F.try_variant_get("_timestamp", "$", "decimal(38,9)")).alias("timestamp"))
    in_range = F.col("timestamp").between(F.lit(_MIN_EPOCH_SECONDS), F.lit(_MAX_EPOCH_SECONDS))
    micros = F.when(in_range, F.round(F.col("timestamp") * F.lit(1_000_000), 0).cast("long"))
    return values.select(*lineage[:2], "well_formed", "id", "user", "event", "timestamp",
                         F.timestamp_micros(micros).alias("event_time"), *keep)


def reject_reason(check_length: bool = True) -> Column:
    """The first rule a decoded message breaks, or null."""
    reason = (F.when(~F.col("well_formed"), F.lit(MALFORMED))
              .when(F.col("id").isNull() | F.col("user").isNull() | F.col("event").isNull()
                    | F.col("event_time").isNull(), F.lit(MISSING_FIELD))
              .when((F.col("id") < INT32_MIN) | (F.col("id") > INT32_MAX), F.lit(ID_OUT_OF_RANGE)))
    if check_length:
        reason = reason.when((F.char_length("user") > USER_MAX_CHARS) | (F.char_length("event") > EVENT_MAX_CHARS),
                             F.lit(TOO_LONG))
    return reason


def validate_messages(messages: DataFrame, check_length: bool = True) -> DataFrame:
    """Decoded messages with ``reject_reason`` and ``accepted``.

    The broker append time is kept as ``sent_at`` and the raw ``value`` for
    quarantining rejected messages.
    """
    decoded = message_decode(messages.withColumnRenamed("timestamp", "sent_at"), keep=("sent_at", "value"))
    return (decoded.withColumn("reject_reason", reject_reason(check_length))
            .withColumn("accepted", F.col("reject_reason").isNull()))


def earliest_per_id(accepted: DataFrame) -> DataFrame:
    """For each id, its earliest accepted message by (broker time, partition, offset).

    A grouped ``min_by`` combines on the map side, so an id delivered many
    times adds one row per task to the shuffle.
    """
    order = F.struct("sent_at", "partition", "offset")
    return (accepted.groupBy("id")
            .agg(F.min_by(F.struct("user", "event", "event_time", "partition", "offset", "sent_at"), order).alias("m"))
            .select("id", F.col("m.user").alias("username"), F.col("m.event").alias("event_type"),
                    F.col("m.event_time").alias("event_time"),
                    F.col("m.offset").alias("kafka_offset"), F.col("m.partition").alias("kafka_partition"),
                    F.col("m.sent_at").alias("sent_at")))


def delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Per UTC day of ``sent_at``: deliveries and the median, 95th percentile and longest delay in whole seconds.

    A percentile is the smallest delay that so many do not exceed. Equal delays are counted first, so a
    day's order is worked out over its distinct delays, not its deliveries.
    """
    counts = (deliveries.groupBy(F.to_date("sent_at").alias("day"), whole_seconds("event_time", "sent_at").alias("delay"))
              .agg(F.count(F.lit(1)).alias("n")))
    of_day = Window.partitionBy("day")
    reached = counts.select("day", "delay", "n", F.sum("n").over(of_day.orderBy("delay")).alias("upto"),
                            F.sum("n").over(of_day).alias("all"))

    def percentile(share: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * share, F.col("delay")))

    return reached.groupBy("day").agg(
        F.sum("n").alias("deliveries"), percentile(50).alias("median_seconds"), percentile(95).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Ids carried by two or more well-formed messages: deliveries, partitions, payload variants."""
    decoded = message_decode(messages).where(F.col("well_formed") & F.col("id").isNotNull())
    payload = F.struct("user", "event", "event_time")
    return (decoded.groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("partition").cast("long").alias("partitions"),
                 F.count_distinct(payload).cast("long").alias("payload_variants"))
            .where(F.col("deliveries") >= 2))


def outbox_backlog(outbox: DataFrame) -> DataFrame:
    """One row: pending, unpublishable (pending without time), unknown-state rows, oldest pending time."""
    pending = F.col("sent_to_kafka") == F.lit(False)
    return outbox.agg(
        F.count(F.when(pending, True)).alias("pending_rows"),
        F.count(F.when(pending & F.col("event_time").isNull(), True)).alias("unpublishable_rows"),
        F.count(F.when(F.col("sent_to_kafka").isNull(), True)).alias("unknown_rows"),
        F.min(F.when(pending, F.col("event_time"))).alias("oldest_pending_event_time"))


def mark_sent(outbox: DataFrame, sent_ids: DataFrame) -> DataFrame:
    """The outbox with published ids flagged; every other row unchanged (null stays null)."""
    sent = sent_ids.select("id").distinct().withColumn("_sent", F.lit(True))
    return (outbox.join(sent, "id", "left")
            .select("id", "username", "event_type", "event_time",
                    F.when(F.col("_sent"), F.lit(True)).otherwise(F.col("sent_to_kafka")).alias("sent_to_kafka")))


def reconcile(outbox: DataFrame, replica: DataFrame) -> DataFrame:
    """Every id in the replica or flagged sent: match, mismatch, missing, not_flagged or orphan."""
    o = outbox.select(F.col("id"), F.col("username").alias("o_user"), F.col("event_type").alias("o_event"),
                      F.col("event_time").alias("o_time"), F.col("sent_to_kafka").alias("flag"),
                      F.lit(True).alias("in_outbox"))
    r = replica.select("id", F.col("username").alias("r_user"), F.col("event_type").alias("r_event"),
                       F.col("event_time").alias("r_time"), F.lit(True).alias("in_replica"))
    j = o.join(r, "id", "full_outer")
    same = (F.col("o_user").eqNullSafe(F.col("r_user")) & F.col("o_event").eqNullSafe(F.col("r_event"))
            & F.col("o_time").eqNullSafe(F.col("r_time")))
    status = (F.when(F.col("in_replica") & F.col("in_outbox").isNull(), "orphan")
              .when(F.col("in_replica") & ~F.coalesce(F.col("flag"), F.lit(False)), "not_flagged")
              .when(F.col("in_replica").isNull() & (F.col("flag") == F.lit(True)), "missing")
              .when(F.col("in_replica") & same, "match")
              .when(F.col("in_replica"), "mismatch"))
    return j.select("id", status.alias("status")).where(F.col("status").isNotNull())
