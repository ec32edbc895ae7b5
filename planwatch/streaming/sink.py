"""What micro-batches add to a stored table, so that a replayed batch changes nothing.

The table is Parquet partitioned by batch. A batch overwrites its own partition only, so its cost follows
its size, and readers unite the rows of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.sources.store import overwrite_partitions, read_stored


def summed(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Add up the other columns of rows with equal keys."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])
    return merge


class Increments:
    """The table at ``path`` with the columns ``fields`` (DDL); ``merge`` unites rows of equal keys."""

    def __init__(self, spark: SparkSession, path: str, fields: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark = spark
        self.path = path
        self.empty = spark.createDataFrame([], fields)
        self.merge = merge

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, in place of those of an earlier attempt."""
        overwrite_partitions(rows.select(*self.empty.columns).withColumn("batch", F.lit(batch_id)), self.path, "batch")

    def since(self, batch_id: int) -> DataFrame:
        """The rows of the batches after ``batch_id``, as they were added, with their ``batch``."""
        rows = read_stored(self.spark, self.path)
        return (self.empty.withColumn("batch", F.lit(0)) if rows is None else rows).where(F.col("batch") > batch_id)

    def read(self) -> DataFrame:
        """The whole table."""
        return self.merge(self.since(-1).drop("batch"))
