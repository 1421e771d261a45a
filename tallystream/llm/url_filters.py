"""URL filtering against lists that change over time: each capture is judged by the entries of its moment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31 00:00:00"


def host(url: Column) -> Column:
    """The lower-case host of a URL without user, port, or final dots; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+?)\.*(?:[:/?#\s]|$)", 1)
    return F.nullif(found, F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_to): when each domain was on each list.

    ``entries`` are dated changes: list, domain, changed_at and listed (true: put on, false: taken
    off). A change holds until the next one for the same list and domain; of changes at one moment,
    taking off wins. Rows lacking a value are ignored.
    """
    changes = (
        entries.select("list", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
        .groupBy("list", "domain", "changed_at").agg(F.min("listed").alias("listed"))
    )
    history = Window.partitionBy("list", "domain").orderBy("changed_at")
    until = F.coalesce(F.lead("changed_at").over(history), F.lit(FOREVER).cast("timestamp"))
    return (
        changes.withColumn("valid_to", until).filter("listed")
        .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, host, lists, blocked) for every capture.

    A capture is blocked if its host, or a domain above it, was on a list when it was fetched; lists
    names those lists in order. Entries are matched to the distinct hosts first, so the join with the
    captures is on the whole host and a host with many captures can be split between tasks.

    ``captures`` needs page_id, url and fetched_at, other columns are ignored. Captures without a
    host or a fetch time are not blocked. Repeated rows are returned as often as they occur; an empty
    list blocks nothing.
    """
    pages = captures.select("page_id", "url", "fetched_at").withColumn("host", host(F.col("url")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    active = (
        pages.select("host").dropna().distinct()
        .withColumn("domain", F.explode(above))
        .join(validity(entries), "domain")
        .select("host", "list", "valid_from", "valid_to")
    )
    moments = pages.select("host", "fetched_at").dropna().distinct().withColumn("day", F.to_date("fetched_at"))
    # Entries are first put to the days on which a host was fetched, so a host's many captures are split by day.
    by_day = (
        moments.select("host", "day").distinct().join(active, "host")
        .filter("valid_from < day + INTERVAL 1 DAY AND valid_to > day")
    )
    verdicts = (
        moments.join(by_day, ["host", "day"])
        .filter("valid_from <= fetched_at AND fetched_at < valid_to")
        .groupBy("host", "day", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists")).drop("day")
    )
    lists = F.coalesce("lists", F.expr("cast(array() as array<string>)"))
    return pages.join(verdicts, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", lists.alias("lists"), (F.size(lists) > 0).alias("blocked")
    )
