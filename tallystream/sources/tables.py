"""Typed table scans and the table layouts the jobs write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream import schemas
from tallystream.session import run_dir


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table under an explicit schema.

    A table that has not been created yet reads as empty, the way a declared
    but never filled table does.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str] = ()) -> None:
    """Create an empty table at ``path`` unless something is already stored there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_cols).parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables of a data folder."""
    return read_table(spark, table_path(tables_dir, name), schemas.TABLES[name])


def file_glob(path: str) -> str:
    """A one-file glob for ``path``.

    Spark's file stream source watches a folder or a glob; a single file is
    watched through a glob that matches only that file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def with_defaults(rows: DataFrame, schema: T.StructType, defaults: dict[str, F.Column] | None = None) -> DataFrame:
    """``rows`` laid out as ``schema``: columns it lacks take their default, or null.

    Defaults are column expressions, for example ``F.current_timestamp()``
    for an insert time or ``F.lit(False)`` for a not-yet-sent flag.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def append_with_defaults(rows: DataFrame, path: str, schema: T.StructType,
                         defaults: dict[str, F.Column] | None = None, partition_cols: Sequence[str] = ()) -> None:
    """Bulk insert: append ``rows`` to the table at ``path``, filling omitted columns with defaults."""
    (with_defaults(rows, schema, defaults).write.mode("append").partitionBy(*partition_cols).parquet(path))


def month_key(ts: str | F.Column) -> F.Column:
    """year * 100 + month of a timestamp or date, in the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def write_partitioned_sorted(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str],
    mode: str = "append",
    num_partitions: int | None = None,
) -> None:
    """Lay a table out by ``partition_col``, each folder sorted by ``sort_cols``.

    Range partitioning on (partition, sort keys) keeps every task writing
    a contiguous key range, so each file holds a narrow min/max span and
    Parquet statistics can skip it; no task receives a whole hot key.
    Without ``num_partitions`` the number of ranges follows the shuffle
    settings and adaptive execution sizes them from the data.
    """
    keys = [partition_col, *sort_cols]
    ranged = df.repartitionByRange(*keys) if num_partitions is None else df.repartitionByRange(num_partitions, *keys)
    laid_out = ranged.sortWithinPartitions(*keys)
    laid_out.write.mode(mode).partitionBy(partition_col).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared location and read it back.

    Used where a result is read more than once, so it is computed once and
    its lineage is cut; executors lost later re-read the files instead of
    recomputing the plan.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Write the output of one micro-batch under ``batch_id=N``.

    Only that batch's folders are replaced, so a replayed batch swaps its
    own earlier output and never touches other batches.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols, "batch_id")
       .parquet(path))


def batch_schema(schema: T.StructType, partition_cols: Sequence[T.StructField] = ()) -> T.StructType:
    """Columns of a batch-partitioned table: the data, its partition columns, then batch_id."""
    return T.StructType(list(schema.fields) + list(partition_cols) + [T.StructField("batch_id", T.LongType())])


def create_batch_table(spark: SparkSession, path: str, schema: T.StructType,
                       partition_cols: Sequence[T.StructField] = ()) -> None:
    """Create an empty batch-partitioned table unless one exists."""
    full = batch_schema(schema, partition_cols)
    create_table(spark, path, full, [f.name for f in partition_cols] + ["batch_id"])


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: Sequence[T.StructField] = ()) -> DataFrame:
    """Read a batch-partitioned table written by :func:`write_batch`."""
    return read_table(spark, path, batch_schema(schema, partition_cols))
