"""Percentages and their labels, and whole seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """100 * part / whole as a double, rounded half to even; 0.0 for an empty whole."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    ratio = p.cast("double") * F.lit(100.0) / w.cast("double")
    return F.when(w > 0, F.bround(ratio, digits)).otherwise(F.lit(0.0))


def compact_number(col: str | Column) -> Column:
    """A rounded number printed without trailing zeros or point: 66.67, 100, 12.5."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("format_number", c, F.lit("0.##"))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds from one timestamp to another, rounded down, also below zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
