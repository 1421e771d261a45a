"""Relational tables over JDBC: parallel range reads, and keyed writes that insert nothing twice.

The conditions and decisions used against a database are plain functions of DataFrames or text, so they
can also be applied to any copy of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The keyed replica: an id is stored once, and every message it accepts fits these columns.
REPLICA_COLUMNS = """
    id BIGINT NOT NULL PRIMARY KEY,
    username VARCHAR(100) NOT NULL,
    event_type VARCHAR(50) NOT NULL,
    event_time TIMESTAMP NOT NULL,
    processed_at TIMESTAMP,
    kafka_offset BIGINT,
    kafka_partition INTEGER
"""

# What becomes of a row offered to a keyed table.
INSERT, EXISTS, DUPLICATE = "insert", "exists", "duplicate"


def range_conditions(column: str, lowest: int | None, highest: int | None, ranges: int) -> list[str]:
    """One SQL condition per range; every row meets exactly one of them, whatever its value.

    The borders split [lowest, highest] evenly. The outer ranges are open, so rows that arrive after the
    bounds were read are not lost, and the first takes rows without a value.
    """
    low, high = int(lowest or 0), int(highest or 0)
    borders = [low + (high - low + 1) * n // ranges for n in range(1, ranges)]
    if not borders:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(borders, borders[1:])]
    return [f"{column} < {borders[0]} OR {column} IS NULL", *between, f"{column} >= {borders[-1]}"]


def rows_by_range(rows: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Each row once per condition that it meets, with the condition's number from 1 as ``read_range``."""
    met = F.array_compact(F.array(*[F.when(F.expr(c), F.lit(n)) for n, c in enumerate(conditions, 1)]))
    return rows.withColumn("read_range", F.explode(met))


def read_in_ranges(spark: SparkSession, url: str, table: str, split_column: str,
                   num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of a whole-number column.

    The bounds come from one MIN/MAX query in the database. Column names come out in lower case, as
    databases differ in how they report them.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
                             properties=props).first()
    found = spark.read.jdbc(url, table, predicates=range_conditions(split_column, *bounds, max(1, num_partitions)),
                            properties=props)
    return found.toDF(*[c.lower() for c in found.columns])


def keyed_actions(offered: DataFrame, stored: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``offered`` with ``action``: what a table that holds the keys of ``stored`` does with each row.

    A stored key's rows are ``exists``. Of the others, each key's first row by ``order``, whose columns
    must tell its rows apart, is ``insert`` and the rest are ``duplicate``.
    """
    first = offered.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    taken = stored.select(key, F.lit(True).alias("_stored")).distinct()
    action = (F.when(F.col("_stored"), EXISTS)
              .when(F.struct(*order).eqNullSafe(F.col("_first")), INSERT).otherwise(DUPLICATE))
    decided = first.join(taken, key, "left")
    return offered.join(decided, key).withColumn("action", action).drop("_first", "_stored")


def create_if_missing(spark: SparkSession, url: str, table: str, columns: str, properties: dict | None = None) -> None:
    """Create a table with its key and constraints unless it exists.

    Spark's own writer creates tables without either, so the statement runs when a reader opens its session.
    """
    props = {**(properties or {}), "sessionInitStatement": f"CREATE TABLE IF NOT EXISTS {table} ({columns})"}
    spark.read.jdbc(url, "(SELECT 1 AS ready) r", properties=props).collect()


def write_keyed(offered: DataFrame, url: str, table: str, key: str, order: Sequence[str],
                columns: str = REPLICA_COLUMNS, properties: dict | None = None) -> None:
    """Insert the rows whose key the table lacks, one per key; the table is created first if it is missing.

    ``columns`` defines the table and names what is written of ``offered``. A rerun inserts nothing. Rows
    must satisfy the table's constraints (see ``validate_messages``).
    """
    spark, props = offered.sparkSession, dict(properties or {})
    create_if_missing(spark, url, table, columns, props)
    stored = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", properties=props).toDF(key)
    inserts = keyed_actions(offered, stored, key, order).where(F.col("action") == INSERT)
    names = [line.split()[0] for line in columns.strip().splitlines()]
    inserts.select(*[n for n in names if n in offered.columns]).write.mode("append").jdbc(url, table, properties=props)
