"""Operators on the streamed event log: plan enforcement, enrichment and new names.

Each function takes a streaming DataFrame of the event log (``event_date``
parsed) plus static tables, and returns a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.config import PLATFORMS

DOCUMENTED, UNDOCUMENTED = "documented", "undocumented"


def _flag_join(stream: DataFrame, static: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Stream-static left join that adds a boolean ``flag`` for keys present in ``static``."""
    s = static.select(*keys).distinct().withColumn(flag, F.lit(True))
    return stream.join(s, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def enforce_plan(events: DataFrame, lookup: DataFrame, mode: str = "route") -> DataFrame:
    """Flag, block or route events the plan lookup does not document.

    ``route`` adds ``route`` = ``documented``/``undocumented``; ``flag`` adds a
    boolean ``documented``; ``block`` keeps documented rows only. NULL names
    are undocumented. Works on batch and streaming DataFrames alike.
    """
    j = _flag_join(events, lookup.where(F.col("event_name").isNotNull()), ["property_id", "event_name"],
                   "documented")
    if mode == "flag":
        return j
    if mode == "block":
        return j.where("documented").drop("documented")
    if mode == "route":
        return j.withColumn("route", F.when(F.col("documented"), F.lit(DOCUMENTED))
                            .otherwise(F.lit(UNDOCUMENTED))).drop("documented")
    raise ValueError(f"unknown mode {mode!r}")


def enrich_events(events: DataFrame, lookup: DataFrame, key: str = "event_group",
                  missing: str = "not-documented") -> DataFrame:
    """Add (or replace) an ``event_group`` event parameter from the lookup; unknown events get ``missing``."""
    groups = lookup.select("property_id", "event_name", F.col("event_group").alias("_group"))
    j = events.join(groups, ["property_id", "event_name"], "left")
    value = F.struct(F.coalesce(F.col("_group"), F.lit(missing)).alias("string_value"),
                     F.lit(None).cast("bigint").alias("int_value"), F.lit(None).cast("double").alias("float_value"),
                     F.lit(None).cast("double").alias("double_value"))
    kept = F.filter(F.coalesce(F.col("event_params"), F.array().cast(events.schema["event_params"].dataType)),
                    lambda p: ~p["key"].eqNullSafe(F.lit(key)))
    return j.withColumn("event_params", F.array_append(kept, F.struct(F.lit(key).alias("key"), value.alias("value")))) \
        .drop("_group")


def _kept_events(events: DataFrame, excluded: DataFrame) -> DataFrame:
    out = events.where(F.col("event_name").isNotNull() & F.col("platform").isin(*PLATFORMS))
    return _flag_join(out, excluded, ["property_id", "event_name"], "_excluded").where(~F.col("_excluded"))


def stream_new_names(events: DataFrame, excluded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each ``(property, event, platform)`` once when it first arrives and the ledger lacks it.

    The deduplication state holds one entry per distinct name and platform.
    """
    rows = _kept_events(events, excluded)
    rows = _flag_join(rows, ledger, ["property_id", "event_name", "platform"], "_known").where(~F.col("_known"))
    return rows.select("property_id", "event_name", "platform", "event_date") \
        .dropDuplicates(["property_id", "event_name", "platform"])
