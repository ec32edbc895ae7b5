"""Stored result tables: plain Parquet, partitioned by the run that wrote the rows.

A run writes its own partition ``run`` with Spark's dynamic partition overwrite. A repeated run thus
replaces what it wrote before, a failed one changes nothing, and earlier runs stay readable: a run of a
day starts from what the days before it stored. Daily runs are numbered by their day (``20261230``),
others count up. Readers take the newest run, in tables by day the newest run of each day.

A run also writes a mark, in tables by day one for each day that it covers. So a result without rows
counts as well, and takes the place of an older one. Remove old partitions by your own rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Before any day of a table: nothing is left out.
EARLIEST = dt.date(1900, 1, 1)

_OWN_COLUMNS = ("run", "is_mark", "is_final", "kept_from")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` has rows for."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def days_from(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


class ResultStore:
    """The tables under ``root``; with a ``day``, as they stand at the end of that day's run."""

    def __init__(self, spark: SparkSession, root: str, day: dt.date | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = None if day is None else int(f"{day:%Y%m%d}")
        self._earlier_days: dict[str, list[Row]] = {}           # a run changes nothing that earlier ones wrote

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _runs(self, name: str, earlier: bool = False) -> DataFrame | None:
        """The rows of all runs up to the store's own one (``earlier``: before it)."""
        rows = read_stored(self.spark, self._path(name))
        if rows is None or self.run is None:
            return rows
        return rows.where(F.col("run") < self.run if earlier else F.col("run") <= self.run)

    def _next(self, name: str) -> int:
        if self.run is not None:
            return self.run
        rows = self._runs(name)
        return 1 if rows is None else (rows.agg(F.max("run")).first()[0] or 0) + 1

    # ---- tables that every run writes whole
    def read(self, name: str, earlier: bool = False) -> DataFrame | None:
        """What the newest run wrote."""
        rows = self._runs(name, earlier)
        newest = None if rows is None else rows.where("is_mark").agg(F.max("run")).first()[0]
        return None if newest is None else self._of_run(rows, newest)

    def read_previous(self, name: str) -> DataFrame | None:
        """What the newest run before the store's day wrote: what a run of that day starts from."""
        return self.read(name, earlier=True)

    def _of_run(self, rows: DataFrame, run: int) -> DataFrame:
        return rows.where((F.col("run") == run) & ~F.col("is_mark")).drop(*_OWN_COLUMNS)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the table anew and return it read back from storage, which cuts lineage."""
        run = self._next(name)
        mark = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema], F.lit(True).alias("is_mark"))
        rows = df.withColumn("is_mark", F.lit(False)).unionByName(mark).withColumn("run", F.lit(run))
        overwrite_partitions(rows, self._path(name), "run")
        return self._of_run(self.spark.read.schema(rows.schema).parquet(self._path(name)), run)

    # ---- tables by day: a run writes the days that it covers, the others stay as they are
    def write_days(self, name: str, df: DataFrame, days: list[dt.date], sort_by: list[str],
                   final_before: dt.date = dt.date.max, kept_from: dt.date = EARLIEST) -> None:
        """Replace ``days`` by their rows in ``df``; readers no longer see days before ``kept_from``.

        Days from ``final_before`` on are provisional: :meth:`missed_days` names them until a later run
        stores them again. Spark splits large days over several files; ``sort_by`` lets readers skip parts.
        """
        marks = self.spark.createDataFrame([(d, True, d < final_before, kept_from) for d in days],
                                           "event_date date, is_mark boolean, is_final boolean, kept_from date")
        rows = df.where(F.col("event_date").isin(days)).withColumn("is_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        overwrite_partitions(rows.withColumn("run", F.lit(self._next(name))).hint("rebalance", "event_date")
                             .sortWithinPartitions("event_date", *sort_by), self._path(name), "run", "event_date")

    def _days(self, name: str, earlier: bool) -> list[Row]:
        """The newest run of every stored day, whether any stored it for good, and the first day still kept."""
        if earlier and name in self._earlier_days:
            return self._earlier_days[name]
        rows = self._runs(name, earlier)
        days = [] if rows is None else rows.where("is_mark").groupBy("event_date").agg(
            F.max("run").alias("run"), F.max("is_final").alias("is_final"), F.max("kept_from").alias("kept_from")).collect()
        if earlier:
            self._earlier_days[name] = days
        return days

    def read_days(self, name: str, earlier: bool = False) -> DataFrame | None:
        """Each day as the newest run that covers it wrote it."""
        days = self._days(name, earlier)
        if not days:
            return None
        kept_from = max(d.kept_from for d in days)
        newest = self.spark.createDataFrame([(d.event_date, d.run) for d in days if d.event_date >= kept_from], "event_date date, run int")
        return (self._runs(name, earlier).where(~F.col("is_mark")).join(F.broadcast(newest), ["event_date", "run"], "left_semi")
                .drop(*_OWN_COLUMNS))

    def missed_days(self, name: str, before: dt.date) -> list[dt.date]:
        """The days from the first stored one to ``before`` that no earlier run has stored for good."""
        days = self._days(name, earlier=True)
        if not days:
            return []
        final = {d.event_date for d in days if d.is_final}
        first = max(min(d.event_date for d in days), max(d.kept_from for d in days))
        return [d for d in days_from(first, before - dt.timedelta(days=1)) if d not in final]
