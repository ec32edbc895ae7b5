"""Incremental maintenance: each operator maps (stored table, new rows) to the next table.

They are pure DataFrame functions; :class:`planwatch.sources.store.ResultStore`
saves the result as a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.config import NOT_DOCUMENTED

_PLATFORM_SEEN = (("WEB", "web"), ("ANDROID", "android"), ("IOS", "ios"))


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows replace target rows with the same key; other target rows stay."""
    if target is None:
        return source
    kept = target.join(source.select(*keys), keys, "left_anti").select(*source.columns)
    return kept.unionByName(source)


def sync_snapshot(target: DataFrame | None, source: DataFrame, keys: list[str],
                  label: str = "change_status") -> DataFrame:
    """Source rows labelled ``added`` (new key) or ``updated`` (stored key, even if unchanged),
    plus a key-only ``deleted`` row for each stored key the source lacks."""
    if target is None:
        return source.withColumn(label, F.lit("added"))
    stored = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
    cur = (source.join(stored, keys, "left")
           .withColumn(label, F.when(F.col("_stored"), F.lit("updated")).otherwise(F.lit("added")))
           .drop("_stored"))
    gone = target.select(*keys).distinct().join(source.select(*keys), keys, "left_anti")
    for c in source.columns:
        if c not in keys:
            gone = gone.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    return cur.unionByName(gone.withColumn(label, F.lit("deleted")))


def replace_range(target: DataFrame | None, source: DataFrame, start: dt.date, end: dt.date,
                  date_col: str = "event_date") -> DataFrame:
    """Drop target rows dated in ``[start, end]`` and insert the recomputed rows."""
    if target is None:
        return source
    keep = target.select(*source.columns).where(~F.col(date_col).between(F.lit(start), F.lit(end)))
    return keep.unionByName(source)


def apply_retention(df: DataFrame, as_of: dt.date, days: int, date_col: str = "event_date") -> DataFrame:
    """Drop rows dated before ``as_of - days``; the boundary day stays."""
    return df.where(F.col(date_col) >= F.lit(as_of - dt.timedelta(days=days)))


def carry_seen_dates(current: DataFrame, previous: DataFrame | None, keys: list[str]) -> DataFrame:
    """Keep seen dates across runs: first seen is the earlier, last seen the later (NULLs ignored).

    Only current keys are kept (rows absent from this run leave the snapshot). Where the stored table
    repeats a key, all its dates count.
    """
    if previous is None:
        return current
    cols = [c for c in current.columns if c.startswith("first_seen_") or c.startswith("last_seen_")]
    prev = previous.groupBy(*keys).agg(*[(F.min if c.startswith("first_seen_") else F.max)(c).alias("_p_" + c) for c in cols])
    j = current.join(prev, keys, "left")
    for c in cols:
        fn = F.least if c.startswith("first_seen_") else F.greatest
        j = j.withColumn(c, fn(F.col(c), F.col("_p_" + c)))
    return j.select(*current.columns)


def event_ledger_rows(status: DataFrame) -> DataFrame:
    """``(property_id, event_name, platform, first_seen_date)`` for declared platforms with data."""
    rows = status.select("property_id", "event_name", F.inline(F.array(*[
        F.struct(F.lit(p).alias("platform"), F.col("platform_" + s).alias("_flag"),
                 F.col("first_seen_" + s).alias("first_seen_date")) for p, s in _PLATFORM_SEEN])))
    return (rows.where(F.coalesce(F.col("_flag"), F.lit(False)) & F.col("first_seen_date").isNotNull())
            .select("property_id", "event_name", "platform", "first_seen_date"))


def parameter_ledger_rows(status: DataFrame) -> DataFrame:
    """``(property_id, parameter_name, parameter_scope, platform, first_seen_date)``, earliest over events."""
    rows = status.select("property_id", "parameter_name", "parameter_scope", F.inline(F.array(*[
        F.struct(F.lit(p).alias("platform"), F.col("first_seen_" + s).alias("first_seen_date"))
        for p, s in _PLATFORM_SEEN])))
    return (rows.where(F.col("first_seen_date").isNotNull())
            .groupBy("property_id", "parameter_name", "parameter_scope", "platform")
            .agg(F.min("first_seen_date").alias("first_seen_date")))


def update_first_seen(ledger: DataFrame | None, new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only ledger: add keys not yet stored, never update stored ones."""
    if ledger is None:
        return new_rows
    return ledger.select(*new_rows.columns).unionByName(
        new_rows.join(ledger.select(*keys), keys, "left_anti"))


def restore_first_seen(status: DataFrame, ledger: DataFrame | None, previous: DataFrame | None) -> DataFrame:
    """For undocumented parameters, prefer the ledger's first-seen date, per platform and over all.

    A date already held by the stored snapshot wins, so a parameter that
    vanishes and returns keeps its age.
    """
    if ledger is None:
        return status
    keys = ["property_id", "event_name", "parameter_name", "parameter_scope"]
    pkeys = ["property_id", "parameter_name", "parameter_scope"]
    piv = ledger.groupBy(*pkeys).agg(*[
        F.min(F.when(F.col("platform") == p, F.col("first_seen_date"))).alias("_l_" + s)
        for p, s in _PLATFORM_SEEN], F.min("first_seen_date").alias("_l_total"))
    dates = [s for _, s in _PLATFORM_SEEN] + ["total"]
    j = status.join(piv, pkeys, "left")
    if previous is not None:
        prev = previous.select(*keys, *[F.col("first_seen_" + s).alias("_s_" + s) for s in dates])
        j = j.join(prev, keys, "left")
    else:
        for s in dates:
            j = j.withColumn("_s_" + s, F.lit(None).cast("date"))
    undoc = F.col("status") == NOT_DOCUMENTED
    for s in dates:
        c = "first_seen_" + s
        j = j.withColumn(c, F.when(undoc & F.col("_s_" + s).isNull() & F.col("_l_" + s).isNotNull(),
                                   F.col("_l_" + s)).otherwise(F.col(c)))
    return j.select(*status.columns)
