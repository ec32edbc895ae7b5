"""Spike, drop and new-name detection over daily count series.

A series is ``(property, event, platform)`` or ``(property, event, name, scope,
platform)``, one row per day. Baselines are trailing window aggregates over
row frames (``rowsBetween(-W, -1)``). A series partition holds at most the
history horizon of rows, so no window partition can grow with the log or skew.

For a count ``x`` on day ``t`` with trailing ``mean`` and ``sd`` and the
clamped traffic multiplier ``m`` of that platform and day::

    expected = mean * m;  band = k * sd * sqrt(m)
    outlier  = mean >= min_expected and |x - expected| > band
               and |x - expected| > min_change * expected
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.config import PLATFORMS, AuditConfig
from planwatch.functions.text import strip_ws
from planwatch.operators.counts import PLATFORM_COLS

ANOMALY_COLS = ("property_id", "event_date", "platform", "name", "type", "actual_count",
                "expected_count", "net_change_percentage", "parameter_scope", "event_name",
                "upper_bound", "lower_bound")


def unpivot_platforms(wide: DataFrame, key_cols: list[str], value: str = "actual_count") -> DataFrame:
    """Three rows (``WEB``, ``ANDROID``, ``IOS``) per wide count row."""
    return wide.select(*key_cols, F.inline(F.array(*[
        F.struct(F.lit(p).alias("platform"), F.col(c).cast("bigint").alias(value))
        for p, c in PLATFORM_COLS.items()])))


def _partition(cols: list[str], cfg: AuditConfig) -> list[Column]:
    part = [F.col(c) for c in cols]
    if cfg.model == "dayofweek":
        part.append(F.dayofweek("event_date"))
    return part


def traffic_factors(sessions: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Per property, platform and day before ``as_of``: session mean, instability and multiplier.

    ``session_mean`` averages the previous ``W`` session rows of the platform
    (same weekday under the weekday model); ``session_delta`` is the relative
    distance to it; ``traffic_factor`` is ``s / mean`` (1 when undefined)
    clamped to ``[clamp_low, clamp_high]``.
    """
    s = sessions.where(F.col("platform").isin(*PLATFORMS) & (F.col("event_date") < F.lit(cfg.as_of)))
    w = (Window.partitionBy(*_partition(["property_id", "platform"], cfg)).orderBy("event_date")
         .rowsBetween(-cfg.rolling_rows, -1))
    mean = F.avg("session_count").over(w)
    out = s.withColumn("session_mean", mean)
    ratio = F.try_divide(F.col("session_count").cast("double"), F.col("session_mean"))
    delta = F.when(F.col("session_mean") != 0,
                   F.abs(F.col("session_count") - F.col("session_mean")) / F.col("session_mean"))
    factor = F.least(F.greatest(F.coalesce(ratio, F.lit(1.0)), F.lit(cfg.clamp_low)),
                     F.lit(cfg.clamp_high))
    return out.select("property_id", "platform", "event_date", "session_count", "session_mean",
                      delta.alias("session_delta"), factor.alias("traffic_factor"))


def detection_series(daily: DataFrame, sessions: DataFrame, key_cols: list[str],
                     excluded_events: DataFrame | None, cfg: AuditConfig) -> DataFrame:
    """Long-form daily counts from ``as_of - horizon`` on, on platform-days that have sessions.

    ``daily`` is a dense wide count table; events in ``excluded_events`` are dropped.
    """
    start = cfg.as_of - dt.timedelta(days=cfg.horizon_days)
    d = daily.where(F.col("event_date").between(F.lit(start), F.lit(cfg.as_of)))
    if excluded_events is not None:
        d = d.join(excluded_events.select("property_id", "event_name"),
                   ["property_id", "event_name"], "left_anti")
    long = unpivot_platforms(d, [*key_cols, "event_date"])
    have = sessions.select("property_id", "platform", "event_date").distinct()
    return long.join(have, ["property_id", "platform", "event_date"], "left_semi")


def eligible(series: DataFrame, key_cols: list[str], cfg: AuditConfig) -> DataFrame:
    """Series with at least ``min_days`` distinct days (today and zero days included)."""
    w = Window.partitionBy(*key_cols, "platform")
    return (series.withColumn("_days", F.count(F.lit(1)).over(w))
            .where(F.col("_days") >= cfg.min_days).drop("_days"))


def rolling_baseline(series: DataFrame, key_cols: list[str], cfg: AuditConfig) -> DataFrame:
    """Trailing count, mean and sample sd over the previous ``W`` rows (days) of each series.

    The frame counts rows, so missing days are skipped; with one prior row the
    sd is NULL and nothing can fire.
    """
    w = (Window.partitionBy(*_partition([*key_cols, "platform"], cfg)).orderBy("event_date")
         .rowsBetween(-cfg.rolling_rows, -1))
    x = F.col("actual_count").cast("double")
    return (series.withColumn("prior_rows", F.count(x).over(w))
            .withColumn("baseline_mean", F.avg(x).over(w))
            .withColumn("baseline_sd", F.stddev_samp(x).over(w)))


def baseline_for(daily: DataFrame, sessions: DataFrame, key_cols: list[str],
                 excluded_events: DataFrame | None, cfg: AuditConfig) -> DataFrame:
    """Eligible series without today's partial row, with their trailing baseline."""
    series = detection_series(daily, sessions, key_cols, excluded_events, cfg)
    ok = eligible(series, key_cols, cfg).where(F.col("event_date") < F.lit(cfg.as_of))
    return rolling_baseline(ok, key_cols, cfg)


def score(base: DataFrame, cfg: AuditConfig, factor: Column | None = None) -> DataFrame:
    """Add ``expected``, bounds, change and the ``is_outlier`` verdict to baseline rows."""
    m = F.coalesce(factor, F.lit(1.0)) if factor is not None else F.lit(1.0)
    x = F.col("actual_count").cast("double")
    mean, sd = F.col("baseline_mean"), F.col("baseline_sd")
    expected = mean * m
    band = F.lit(cfg.k) * sd * F.sqrt(m)
    outlier = F.coalesce(
        (mean >= F.lit(cfg.min_expected))
        & ((x > expected + band) | (x < expected - band))
        & (F.abs(x - expected) > F.lit(cfg.min_change) * expected), F.lit(False))
    return base.select(
        "*", expected.alias("expected_count"),
        F.round(expected + band, 2).alias("upper_bound"),
        F.greatest(F.round(expected - band, 2), F.lit(0.0)).alias("lower_bound"),
        F.round(F.try_divide(x - expected, expected), 2).alias("net_change_percentage"),
        outlier.alias("is_outlier"))


def detection_days(cfg: AuditConfig) -> tuple[dt.date, dt.date]:
    return cfg.as_of - dt.timedelta(days=cfg.detection_days), cfg.as_of - dt.timedelta(days=1)


def event_anomalies(event_base: DataFrame, factors: DataFrame, cfg: AuditConfig,
                    emit: str = "window") -> DataFrame:
    """Traffic-adjusted spikes and drops of event series on the detection days.

    ``emit="history"`` scores every baseline day instead. No session-stability
    gate applies to events.
    """
    b = event_base
    if emit == "window":
        lo, hi = detection_days(cfg)
        b = b.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
    j = b.join(factors.select("property_id", "platform", "event_date", "traffic_factor"),
               ["property_id", "platform", "event_date"], "left")
    s = score(j, cfg, F.col("traffic_factor")).where("is_outlier")
    return s.select("property_id", "event_date", "platform", F.col("event_name").alias("name"),
                    F.lit("event").alias("type"), "actual_count", "expected_count",
                    "net_change_percentage", F.lit(None).cast("string").alias("parameter_scope"),
                    "event_name", "upper_bound", "lower_bound")


def count_days_fired(anomalies: DataFrame) -> DataFrame:
    """Add ``days_fired``: the days with an anomaly of the same event and platform."""
    series = Window.partitionBy("property_id", "event_name", "platform")
    return anomalies.withColumn("days_fired", F.count(F.lit(1)).over(series))


def parameter_anomalies(param_base: DataFrame, event_base: DataFrame, event_series: DataFrame,
                        factors: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Spikes and drops of parameter series, minus those explained elsewhere.

    A candidate is dropped when (a) the platform-day's session instability is
    at least ``parameter_stability``; (b) its event is an (unadjusted) outlier
    that day while sessions are stable; or (c) its count is within
    ``consistency_tolerance`` of its event's count (an event count of 0 drops
    too). A NULL instability or a missing event row never drops.
    """
    lo, hi = detection_days(cfg)
    pkeys = ["property_id", "platform", "event_date"]
    fac = factors.select(*pkeys, "traffic_factor", "session_delta")
    b = param_base.where(F.col("event_date").between(F.lit(lo), F.lit(hi))).join(fac, pkeys, "left")
    cand = score(b, cfg, F.col("traffic_factor")).where("is_outlier")
    ev = (score(event_base.where(F.col("event_date").between(F.lit(lo), F.lit(hi))), cfg)
          .join(fac, pkeys, "left")
          .where(F.col("is_outlier") & (F.col("session_delta") < F.lit(cfg.event_stability)))
          .select("property_id", "event_name", "platform", "event_date", F.lit(True).alias("_ev_flag")))
    evc = event_series.select("property_id", "event_name", "platform", "event_date",
                              F.col("actual_count").alias("_ev_count"))
    ekeys = ["property_id", "event_name", "platform", "event_date"]
    j = cand.join(ev, ekeys, "left").join(evc, ekeys, "left")
    x = F.col("actual_count").cast("double")
    consistent = F.when(F.col("_ev_count") == 0, F.lit(True)).otherwise(
        F.col("_ev_count").isNotNull()
        & (F.abs(x - F.col("_ev_count")) / F.col("_ev_count") <= F.lit(cfg.consistency_tolerance)))
    drop = (F.coalesce(F.col("session_delta") >= F.lit(cfg.parameter_stability), F.lit(False))
            | F.coalesce(F.col("_ev_flag"), F.lit(False))
            | F.coalesce(consistent, F.lit(False)))
    return j.where(~drop).select(
        "property_id", "event_date", "platform", F.col("parameter_name").alias("name"),
        F.lit("parameter").alias("type"), "actual_count", "expected_count", "net_change_percentage",
        "parameter_scope", "event_name", "upper_bound", "lower_bound")


def _new_rows(df: DataFrame, name_col: str, kind: str, scope: Column, event: Column) -> DataFrame:
    return df.select("property_id", "event_date", "platform", F.col(name_col).alias("name"),
                     F.lit(kind).alias("type"), F.col("actual_count").cast("bigint").alias("actual_count"),
                     F.lit(0.0).alias("expected_count"), F.lit(1.0).alias("net_change_percentage"),
                     scope.alias("parameter_scope"), event.alias("event_name"),
                     F.lit(None).cast("double").alias("upper_bound"),
                     F.lit(None).cast("double").alias("lower_bound"))


def new_events(event_series: DataFrame, ledger: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Events reported on their first-seen day per platform, within the new-name look-back."""
    lo = cfg.as_of - dt.timedelta(days=cfg.new_name_days)
    s = event_series.where(F.col("event_date").between(F.lit(lo), F.lit(cfg.as_of))
                           & (F.col("actual_count") > 0))
    led = ledger.select("property_id", "event_name", "platform",
                        F.col("first_seen_date").alias("event_date"))
    j = s.join(led, ["property_id", "event_name", "platform", "event_date"], "inner")
    return _new_rows(j, "event_name", "event", F.lit(None).cast("string"), F.col("event_name"))


def new_parameters(rollup: DataFrame, ledger: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Parameter names reported on their first-seen day per scope and platform."""
    lo = cfg.as_of - dt.timedelta(days=cfg.new_name_days)
    s = rollup.where(F.col("event_date").between(F.lit(lo), F.lit(cfg.as_of))
                     & (F.col("parameter_count") > 0)).withColumnRenamed("parameter_count", "actual_count")
    led = ledger.select("property_id", "parameter_name", "parameter_scope", "platform",
                        F.col("first_seen_date").alias("event_date"))
    j = s.join(led, ["property_id", "parameter_name", "parameter_scope", "platform", "event_date"], "inner")
    return _new_rows(j, "parameter_name", "parameter", F.col("parameter_scope"),
                     F.lit(None).cast("string"))


def describe(df: DataFrame) -> DataFrame:
    """Add a readable ``description`` for the six kinds (spike, drop, new; event or parameter)."""
    is_new = (F.col("expected_count") == 0) & F.col("upper_bound").isNull()
    subject = F.when(F.col("type") == "event", F.concat(F.lit("event '"), F.col("name"), F.lit("'"))) \
        .otherwise(F.concat(F.lit("parameter '"), F.col("name"), F.lit("' ("),
                            F.coalesce(F.col("parameter_scope"), F.lit("")), F.lit(")"),
                            F.when(F.col("event_name").isNotNull(),
                                   F.concat(F.lit(" on event '"), F.col("event_name"), F.lit("'")))
                            .otherwise(F.lit(""))))
    diff = F.col("actual_count") - F.col("expected_count")
    kind = F.when(diff > 0, F.lit("Spike")).otherwise(F.lit("Drop"))
    expected_whole = F.round(F.col("expected_count"), 0).cast("bigint").cast("string")
    change = F.format_string("%+.2f", F.round(diff, 2))
    pct = F.format_string("%+.2f%%", F.round(F.col("net_change_percentage") * 100, 2))
    msg = F.when(is_new, F.concat(F.lit("New "), subject, F.lit(" on "), F.col("platform"),
                                  F.lit(": first seen with "), F.col("actual_count").cast("string"),
                                  F.lit(" events."))) \
        .otherwise(F.concat(kind, F.lit(" in "), subject, F.lit(" on "), F.col("platform"),
                            F.lit(": actual "), F.col("actual_count").cast("string"),
                            F.lit(", expected "), expected_whole, F.lit(", change "), change,
                            F.lit(" ("), F.coalesce(pct, F.lit("n/a")), F.lit(").")))
    return df.withColumn("description", msg)


def combine(*dfs: DataFrame, collapse: bool = True) -> DataFrame:
    """Union anomaly rows; with ``collapse`` keep one whole row per day, platform, name and type.

    The kept row has the largest ``|actual - expected|``, then the smallest
    scope, then the smallest event name (NULLs first).
    """
    out = None
    for d in dfs:
        d = d.select(*ANOMALY_COLS)
        out = d if out is None else out.unionByName(d)
    if not collapse:
        return out
    w = Window.partitionBy("property_id", "event_date", "platform", "name", "type").orderBy(
        F.abs(F.col("actual_count") - F.col("expected_count")).desc(),
        F.col("parameter_scope").asc_nulls_first(), F.col("event_name").asc_nulls_first())
    return out.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dismiss(anomalies: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Remove anomalies a user dismissed (same day, type, platform, name; scope for parameters).

    A parameter dismissal without a scope matches every scope.
    """
    d = dismissals.select(
        F.col("property_id").alias("_p"), F.col("event_date").alias("_d"), F.col("type").alias("_t"),
        F.col("platform").alias("_pl"), F.col("name").alias("_n"),
        F.upper(strip_ws(F.col("parameter_scope"))).alias("_s"))
    cond = ((anomalies["property_id"] == d["_p"]) & (anomalies["event_date"] == d["_d"])
            & (anomalies["type"] == d["_t"]) & (anomalies["platform"] == d["_pl"])
            & (anomalies["name"] == d["_n"])
            & ((anomalies["type"] != "parameter") | d["_s"].isNull()
               | (d["_s"] == anomalies["parameter_scope"])))
    return anomalies.join(d, cond, "left_anti")
