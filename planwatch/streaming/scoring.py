"""Scoring event counts for spikes and drops as days close on a stream.

A day ``d`` is scored against the closed days before it: each event's series
is zero-filled from the stream's first day for every event seen by ``d``,
restricted to platform-days with sessions, and judged with the batch test
(trailing ``W`` rows, traffic multiplier, eligibility of ``min_days`` days up
to ``d``). Because every quantity only looks backwards, scoring several closed
days in one pass gives the same rows as scoring them one by one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.config import AuditConfig
from planwatch.operators import anomaly as an
from planwatch.operators.counts import densify

SCORE_COLS = ("property_id", "event_date", "platform", "name", "type", "actual_count", "expected_count",
              "net_change_percentage", "upper_bound", "lower_bound")


def score_days(counts: DataFrame, sessions: DataFrame, first_day: dt.date, days: tuple[dt.date, dt.date],
               cfg: AuditConfig) -> DataFrame:
    """Anomaly rows for the closed days in ``days`` (inclusive), from stored counts and sessions.

    Of the counts before them, only the days that their baselines span are filled and judged.
    """
    lo, hi = days
    keys = ["property_id", "event_name"]
    seen = counts.where(F.col("event_date") <= F.lit(hi)).groupBy(*keys).agg(
        F.min("event_date").alias("_first_seen"))
    have = sessions.select("property_id", "platform", "event_date").distinct()
    newest = Window.partitionBy("property_id", "platform").orderBy(F.desc("event_date"))
    spanned = (have.where(F.col("event_date") < F.lit(lo)).withColumn("_before", F.row_number().over(newest))
               .where(F.col("_before") <= max(cfg.rolling_rows, cfg.min_days)).agg(F.min("event_date")).first()[0])
    start = max(first_day, min(spanned or lo, lo))
    dense = densify(counts.where(F.col("event_date").between(F.lit(start), F.lit(hi))), seen, keys, start, hi)
    long = an.unpivot_platforms(dense, [*keys, "event_date"])
    long = long.join(have, ["property_id", "platform", "event_date"], "left_semi")
    running = Window.partitionBy(*keys, "platform").orderBy("event_date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    long = long.withColumn("_days", F.count(F.lit(1)).over(running))
    base = an.rolling_baseline(long, keys, cfg)
    traffic = an.traffic_factors(sessions, replace(cfg, as_of=hi + dt.timedelta(days=1)))
    base = (base.where(F.col("event_date").between(F.lit(lo), F.lit(hi)) & (F.col("_days") >= cfg.min_days))
            .join(seen, keys).where(F.col("event_date") >= F.col("_first_seen"))
            .join(traffic.select("property_id", "platform", "event_date", "traffic_factor"),
                  ["property_id", "platform", "event_date"], "left"))
    s = an.score(base, cfg, F.col("traffic_factor")).where("is_outlier")
    return s.select("property_id", "event_date", "platform", F.col("event_name").alias("name"),
                    F.lit("event").alias("type"), "actual_count", "expected_count", "net_change_percentage",
                    "upper_bound", "lower_bound")
