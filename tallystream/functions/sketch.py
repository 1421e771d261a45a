"""Mergeable distinct-count states (HyperLogLog sketches).

Precision 2^16 registers keeps the relative error near 0.4%; small sets
stay in the sketch's exact coupon mode, so counts below a few thousand are
exact. States built with one precision can only be merged with states of
the same precision, so every state in the library uses ``LG_K``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LG_K = 16


def build(col: str | Column) -> Column:
    """Aggregate: a sketch of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, LG_K)


def merge(col: str | Column) -> Column:
    """Aggregate: the union of stored sketches."""
    return F.hll_union_agg(col)


def estimate(col: str | Column) -> Column:
    """Distinct count of a sketch; an absent sketch counts as 0."""
    return F.coalesce(F.hll_sketch_estimate(col), F.lit(0)).cast("long")
