"""Counts of the log by property and day, made once for all the runs of a replay.

Each run of a replay covers other days of the same log. Read by every run, the log costs its whole size
a day. Here each export is counted once, over all the days, and stored by day: a run reads its own days.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.session import new_run_dir
from planwatch.sources.log import day_text, days_between, with_day
from planwatch.sources.tables import AuditTables

# What a run takes a day's counts for: a past day of the daily export, today's provisional rows, and
# yesterday's provisional rows of the properties whose daily export of that day is missing.
PAST, TODAY, LATE = "past", "today", "late"

# So that several tasks share the reading of a large day.
ROWS_PER_FILE = 100_000


class DayCounts:
    """Counts of the days ``[start, end]``, which runs of any of these days can share."""

    def __init__(self, tables: AuditTables, start: dt.date, end: dt.date):
        self.tables = tables
        self.start = start
        self.end = end
        self._folder = new_run_dir(tables.spark, "day-counts")
        self._stored: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    def covers(self, start: dt.date, end: dt.date) -> bool:
        return self.start <= start and end <= self.end

    def _days_of(self, feed: DataFrame) -> DataFrame:
        return days_between(feed, self.start, self.end)

    @cached_property
    def _exported(self) -> DataFrame:
        """The property-days that the daily export holds."""
        path = f"{self._folder}/exported"
        self._days_of(self.tables.event_log).select("property_id", "event_date").distinct().write.parquet(path)
        return self.tables.spark.read.parquet(path)

    def _late(self, provisional: DataFrame) -> DataFrame:
        return provisional.join(self._exported, ["property_id", "event_date"], "left_anti").select(*provisional.columns)

    @cached_property
    def _late_days(self) -> set[str]:
        if self.tables.intraday_log is None:
            return set()
        held = self._days_of(self.tables.intraday_log).select("property_id", "event_date").distinct()
        return {r.event_date for r in self._late(held).select("event_date").distinct().collect()}

    def is_late(self, day: dt.date) -> bool:
        """Whether a property has provisional rows of ``day``, but no daily export of it."""
        with self._lock:
            return day_text(day) in self._late_days

    def _all(self, name: str, count: Callable[[DataFrame], DataFrame]) -> DataFrame:
        with self._lock:                       # counted once even when steps ask from several threads
            if name not in self._stored:
                rows = count(self._days_of(self.tables.event_log)).withColumn("taken_for", F.lit(PAST))
                if self.tables.intraday_log is not None:
                    provisional = count(self._days_of(self.tables.intraday_log))
                    rows = (rows.unionByName(provisional.withColumn("taken_for", F.lit(TODAY)))
                            .unionByName(self._late(provisional).withColumn("taken_for", F.lit(LATE))))
                path = f"{self._folder}/{name}"
                (rows.hint("rebalance", "taken_for", "event_date").write.option("maxRecordsPerFile", ROWS_PER_FILE)
                 .partitionBy("taken_for", "event_date").parquet(path))
                self._stored[name] = self.tables.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
            return self._stored[name]

    def of_run(self, name: str, count: Callable[[DataFrame], DataFrame], start: dt.date, as_of: dt.date) -> DataFrame:
        """``count`` of the log that a run of the day ``as_of`` reads from ``start`` on.

        ``count`` groups a log by property and day, among others; ``name`` stands for it.
        """
        yesterday = day_text(as_of - dt.timedelta(days=1))
        day, taken_for = F.col("event_date"), F.col("taken_for")
        rows = days_between(self._all(name, count), start, as_of).where(
            ((taken_for == PAST) & (day <= yesterday)) | ((taken_for == TODAY) & (day == day_text(as_of)))
            | ((taken_for == LATE) & (day == yesterday)))
        return with_day(rows.drop("taken_for"))

    def of_days(self, name: str, count: Callable[[DataFrame], DataFrame], days: list[dt.date]) -> DataFrame:
        """``count`` of the daily export of ``days``."""
        rows = self._all(name, count).where((F.col("taken_for") == PAST) & F.col("event_date").isin([day_text(d) for d in days]))
        return with_day(rows.drop("taken_for"))
