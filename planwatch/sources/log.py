"""Reading the event-log export feeds and resolving them into one log (no day twice).

The export writes a final ``daily`` feed, a provisional ``intraday`` feed and,
on some properties, a ``fresh`` feed. ``event_date`` is the ``yyyyMMdd`` day in
the property's own time zone; every audit works on that day, never on the UTC
date of the timestamp.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_text(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def parse_day(c="event_date"):
    """``yyyyMMdd`` text to a date; malformed text becomes NULL instead of failing the job."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, "yyyyMMdd")


def days_between(log: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Keep rows whose raw ``event_date`` lies in ``[start, end]`` (inclusive).

    The filter compares the raw text, which orders like the date, so it reaches
    the parquet scan as a pushed filter (and prunes ``event_date`` partitions
    when the log is partitioned by day).
    """
    if start is not None:
        log = log.where(F.col("event_date") >= F.lit(day_text(start)))
    if end is not None:
        log = log.where(F.col("event_date") <= F.lit(day_text(end)))
    return log


def with_day(log: DataFrame) -> DataFrame:
    """Replace the raw ``event_date`` text by a ``DATE``."""
    return log.withColumn("event_date", parse_day("event_date"))


def read_event_log(spark, path: str, start: dt.date | None = None, end: dt.date | None = None,
                   streaming: bool = False) -> DataFrame:
    """Read one feed of the export, keeping days in ``[start, end]``, with ``event_date`` parsed."""
    if streaming:
        # A file stream watches a folder; a single-file table is watched through
        # its folder with a name filter.
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = os.path.dirname(path)
        raw = reader.parquet(path)
    else:
        raw = spark.read.parquet(path)
    raw = raw.withColumn("event_date", F.col("event_date").cast("string"))
    return with_day(days_between(raw, start, end))


def feed_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Row counts per feed, property and day present in that feed.

    ``feeds`` maps a feed label to its raw (unparsed) log. A day held by two
    feeds appears once per feed. Only ``property_id`` and ``event_date`` are
    read from each feed.
    """
    out = None
    for name, df in feeds.items():
        part = (df.groupBy("property_id", "event_date").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("feed"), "property_id",
                        parse_day("event_date").alias("event_date"), "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def resolve_feeds(daily: DataFrame, intraday: DataFrame | None, as_of: dt.date, start: dt.date,
                  fresh: DataFrame | None = None) -> DataFrame:
    """One log for ``[start, as_of]`` in which no property-day comes from two feeds.

    Inputs are raw feeds (``event_date`` as text). The daily feed is read through yesterday,
    the intraday feed for today, and the intraday feed for yesterday only for
    properties whose daily export of yesterday is missing. Older intraday days
    (stale copies superseded by the daily export) are never read. With a fresh
    feed, properties that it holds on any day are read from it alone.

    The tests whether a property has a feed are distinct lists of property
    ids; the planner broadcasts them when their measured size is small and
    shuffles otherwise.
    """
    yesterday = as_of - dt.timedelta(days=1)
    out = days_between(daily, start, yesterday)
    if intraday is not None:
        if start <= as_of:
            out = out.unionByName(days_between(intraday, max(start, as_of), as_of))
        if start <= yesterday:
            out = out.unionByName(late_properties(daily, intraday, yesterday))
    if fresh is not None:
        out = out.join(fresh.select("property_id").distinct(), "property_id", "left_anti").select(*out.columns)
        out = out.unionByName(days_between(fresh, start, as_of))
    return with_day(out)


def late_properties(daily: DataFrame, intraday: DataFrame, day: dt.date) -> DataFrame:
    """The provisional rows of ``day`` for properties whose daily export of it is missing."""
    have = days_between(daily, day, day).select("property_id").distinct()
    return days_between(intraday, day, day).join(have, "property_id", "left_anti")


def latest_day(*feeds: DataFrame) -> dt.date:
    """The latest ``event_date`` held by any feed (the default ``as_of``).

    Reads that column of every feed, so scheduled runs name their day instead.
    """
    best = None
    for f in feeds:
        v = f.agg(F.max("event_date")).first()[0]
        if v is not None and (best is None or v > best):
            best = v
    if best is None:
        raise ValueError("the feeds hold no rows")
    return dt.datetime.strptime(best, "%Y%m%d").date()
