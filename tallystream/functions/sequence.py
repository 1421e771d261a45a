"""Dense sequence numbers without a single-partition window.

A global ``row_number()`` moves every row into one task. Here rows are
first split into ordered buckets of bounded size (for example ranges of
a commit number); each bucket is numbered inside its own task and shifted
by the number of rows in the buckets before it. Only the per-bucket counts
(one row per bucket) pass through a single small window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Points of the key's distribution that ranges are cut by; their number and the sketch behind them are fixed.
GRID = [n / 1024 for n in range(1025)]
SKETCH = 10_000


def even_buckets(df: DataFrame, key: str, rows_per_bucket: int, out: str) -> DataFrame:
    """``df`` with ``out``, the number of the row's range of ``key``; ranges hold about ``rows_per_bucket`` rows.

    The ranges are cut at quantiles of the key, so gaps and outlying keys do
    not put most rows into one range; between two quantiles keys count as evenly
    spread. There are always at least two; rows with equal keys share a range.
    """
    count, points = df.agg(F.count(F.lit(1)), F.percentile_approx(key, GRID, SKETCH)).first()
    buckets = max(2, -(-count // rows_per_bucket))
    cuts = np.interp(np.arange(1, buckets) / buckets, GRID, [float(p) for p in points or [0] * len(GRID)])
    splits = [-math.inf, *sorted(set(cuts.tolist())), math.inf]
    found = Bucketizer(splits=splits, inputCol="_key", outputCol="_found", handleInvalid="keep").transform(
        df.withColumn("_key", F.col(key).cast("double")))
    return found.withColumn(out, F.col("_found").cast("long")).drop("_key", "_found")


def number_rows(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    out: str = "seq",
    start: int | Column = 1,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... (plus ``start - 1``) in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group. The
    per-bucket count table holds one row per (group, bucket); it is built
    from the data's bucket keys, so its size is bounded by the bucket count,
    and the join back to the rows is left to adaptive execution.
    """
    staged = df.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    counts = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys).orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (staged.join(offsets, keys, "inner")
            .withColumn(out, (F.col("_offset") + F.row_number().over(within) + start_col - 1).cast("long"))
            .drop("_bucket", "_offset"))
