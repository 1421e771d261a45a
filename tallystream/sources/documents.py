"""Event documents from a document store export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream import schemas

CORRUPT = "_corrupt_record"


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read event documents under the explicit nested schema.

    Returns (documents, quarantine). For JSON exports a document that does
    not fit the schema is kept whole in the quarantine with its raw text;
    Parquet files already carry a schema, and a row without a usable key
    (no ``_id``) is quarantined instead. Missing sub-documents or fields
    read as null.
    """
    if fmt == "json":
        schema = T.StructType(list(schemas.EVENT_DOCUMENTS.fields) + [T.StructField(CORRUPT, T.StringType())])
        raw = (spark.read.schema(schema).option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", CORRUPT).json(path))
        bad = F.col(CORRUPT).isNotNull() | F.col("_id").isNull()
        docs = raw.where(~bad).drop(CORRUPT)
        quarantine = raw.where(bad).select(F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[
            c for c in raw.columns if c != CORRUPT]))).alias("raw"), F.lit("schema_mismatch").alias("reason"))
        return docs, quarantine
    raw = spark.read.schema(schemas.EVENT_DOCUMENTS).parquet(path)
    bad = F.col("_id").isNull()
    quarantine = raw.where(bad).select(F.to_json(F.struct(*raw.columns)).alias("raw"),
                                       F.lit("missing_id").alias("reason"))
    return raw.where(~bad), quarantine
