"""Access to the input tables of an audit by name, from one folder of parquet files."""

from __future__ import annotations

import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.sources.plan import parse_plan_events, parse_plan_parameters


class AuditTables:
    """Lazily opened input tables (``<folder>/<name>.parquet``).

    Raw log feeds keep ``event_date`` as ``yyyyMMdd`` text so day filters reach
    the parquet scan; the parsed plan tables share one load time per instance.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Frames derived from these inputs alone, shared by the runs that read them.
        self.derived: dict = {}
        self.lock = threading.RLock()

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Whether the table is there, on whatever file system the folder is."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def feed(self, name: str) -> DataFrame:
        """A log feed. ``event_date`` is text, also where day folders made Spark take it for a number."""
        log = self.read(name)
        return log.withColumn("event_date", F.col("event_date").cast("string"))

    @cached_property
    def event_log(self) -> DataFrame:
        return self.feed("event_log")

    @cached_property
    def intraday_log(self) -> DataFrame | None:
        return self.feed("intraday_log") if self.has("intraday_log") else None

    @cached_property
    def fresh_log(self) -> DataFrame | None:
        return self.feed("fresh_log") if self.has("fresh_log") else None

    @cached_property
    def settings(self) -> DataFrame:
        return self.read("audit_settings")

    @cached_property
    def plan_events(self) -> DataFrame:
        return parse_plan_events(self.read("plan_events"))

    @cached_property
    def plan_parameters(self) -> DataFrame:
        return parse_plan_parameters(self.read("plan_parameters"))
