"""Expiry of rows from stored tables that are partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.sources.tables import read_table

MONTH = "event_month"


def replace_month(rows: DataFrame, path: str, month: int, partition_cols: Sequence[str] = ()) -> None:
    """Make ``rows`` the whole content of one month of the table at ``path``; other months stay as they are."""
    (rows.drop(MONTH).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(f"{path}/{MONTH}={month}"))


def expire_months(spark: SparkSession, path: str, schema: T.StructType, keep: Column, boundary: Column,
                  partition_cols: Sequence[str] = ()) -> None:
    """Take the rows that fail ``keep`` out of a table partitioned by month, for every later reader.

    ``boundary`` is the month in which lifetimes end: earlier months are emptied, that month is written
    again without its expired rows, and later ones are not read. Without expired rows nothing is written.

    The boundary month's other rows are first copied to ``<path>-kept``. If a run ends while it
    replaces the month, the next one finds them there and finishes its work before its own.
    """
    kept_path = f"{path}-kept"
    nothing = spark.createDataFrame([], schema)

    def finish() -> None:
        kept = read_table(spark, kept_path, schema)
        month = kept.agg(F.max(MONTH)).first()[0]
        if month is not None:
            replace_month(kept, path, month, partition_cols)
            nothing.write.mode("overwrite").parquet(kept_path)

    finish()
    table = read_table(spark, path, schema)
    last = spark.range(1).select(boundary.cast("int")).first()[0]
    expired = table.where((F.col(MONTH) <= last) & ~keep).select(MONTH).distinct()
    for month in [r[0] for r in expired.collect()]:  # those whose lifetime ended since the last run
        rest = table.where((F.col(MONTH) == month) & keep)
        if month < last or rest.isEmpty():
            replace_month(nothing, path, month, partition_cols)
        else:
            rest.write.mode("overwrite").parquet(kept_path)
            finish()
