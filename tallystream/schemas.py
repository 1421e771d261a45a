"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql import types as T

_value = T.StructType([T.StructField("value", T.StringType())])

ACTIVITY_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("spent_points", T.LongType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

USER_ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# One row per updated row of a committed UPDATE. A null struct means the
# column was not set; a struct holding null means it was set to null.
ACCOUNT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("changed_by", T.StringType()),
    T.StructField("name", _value),
    T.StructField("email", _value),
    T.StructField("role", _value),
])

EXPORT_LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("rows_exported", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

USER_INFO = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.TimestampType()),
])

EVENT_DOCUMENTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_info", USER_INFO),
])

USER_ARCHIVE = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("last_activity", T.TimestampType()),
    T.StructField("registration_date", T.TimestampType()),
])

LOGIN_OUTBOX = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("sent_to_kafka", T.BooleanType()),
])

# The columns of a message topic, as Spark's Kafka source presents them.
TOPIC_MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

LOGIN_REPLICA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
])

APPEND_REPLICA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("changed_by", T.StringType()),
    T.StructField("field_changed", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
])

# Tables of a data folder, by name.
TABLES = {
    "activity_events": ACTIVITY_EVENTS,
    "user_accounts": USER_ACCOUNTS,
    "account_changes": ACCOUNT_CHANGES,
    "export_ledger": EXPORT_LEDGER,
    "event_documents": EVENT_DOCUMENTS,
    "user_archive": USER_ARCHIVE,
    "login_outbox": LOGIN_OUTBOX,
    "topic_messages": TOPIC_MESSAGES,
    "login_replica": LOGIN_REPLICA,
}
