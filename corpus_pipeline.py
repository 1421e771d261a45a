"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return the
columns of the documents. :func:`run` writes every stage's result as Parquet below the cluster's
shared folder and hands it to the next, so a lost executor or a restart never repeats the chain.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import decontaminate, language, packing, simhash, toxicity
from tallystream.llm.text import fold, stored_by
from tallystream.session import run_dir


def _judged(docs: DataFrame, needs: list[str], judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """The rows of ``docs`` whose result of ``judge`` meets the condition ``keep``.

    Only the columns in ``needs`` are shown to ``judge``; the others travel in one column of their own, so
    none is replaced by a result of the same name.
    """
    others = [c for c in docs.columns if c not in needs]
    packed = F.struct(*others).alias("_document") if others else F.lit(None).alias("_document")
    kept = judge(docs.select(*needs, packed)).filter(keep)
    return kept.select(*[F.col(c) if c in needs else F.col("_document")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language; null and empty texts are not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    return _judged(docs, ["doc_id", "text", "lang"], lambda d: toxicity.score(d, labels), "NOT toxic")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has letters; null and letterless texts go.

    A text in a language that the corpus is not labelled with counts as the most similar one and stays.
    """
    known = spark.read.parquet(f"{tables_dir}/documents.parquet").filter(fold("doc_id", 3) != 1)
    return _judged(docs, ["text"], lambda d: language.identify(d, known), f"lang_pred <> '{language.UNDETERMINED}'")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so texts without a doc_id, or with one that other
    texts have too, stay as well. A row without a doc_id represents a group only if all rows lack it.
    """
    row = "_row" + "_" * max(map(len, docs.columns))  # unlike any column of the documents
    numbered = stored_by(docs.withColumn(row, F.monotonically_increasing_id()), row, "documents")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.select(rank.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    first = groups.filter("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row))
    return numbered.join(first.hint("shuffle_hash"), row, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no ten-word window of a benchmark item; null and empty texts repeat none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _judged(docs, ["text"], lambda d: decontaminate.contamination(d, benchmark), "size(spans) = 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
