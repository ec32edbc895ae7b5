"""The data behind each audit view: coverage, listings, searches, trends and summaries.

Every report reads result tables (status snapshots, daily counts, anomalies),
which are aggregates, never the raw log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.config import NOT_DOCUMENTED
from planwatch.functions.text import contains_ci, form_encode

CHECK_MARK = "✔"
MULTIPLE_EVENTS = "Multiple Event Names Selected"


def event_coverage(status: DataFrame) -> DataFrame:
    """Events and volume per property and status, plus one all-status row (status NULL)."""
    per = status.groupBy("property_id", "status").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("count_total").cast("bigint").alias("volume"))
    total = status.groupBy("property_id").agg(
        F.lit(None).cast("string").alias("status"), F.count(F.lit(1)).alias("event_count"),
        F.sum("count_total").cast("bigint").alias("volume"))
    return per.unionByName(total)


def parameter_coverage(status: DataFrame) -> DataFrame:
    """Distinct (name, scope) pairs per property, scope and rolled-up status, plus all scopes."""
    pair = F.count_distinct("parameter_name", "parameter_scope").alias("parameter_count")
    per = status.groupBy("property_id", "parameter_scope", "status_aggregated").agg(pair)
    total = status.groupBy("property_id", "status_aggregated").agg(pair) \
        .withColumn("parameter_scope", F.lit(None).cast("string"))
    return per.unionByName(total).select("property_id", "parameter_scope", "status_aggregated",
                                         "parameter_count")


def audit_search(status: DataFrame, text: str, statuses=None, seen_from: dt.date | None = None,
                 seen_to: dt.date | None = None) -> DataFrame:
    """Case-insensitive literal search in event name, group and description, with filters."""
    hit = (contains_ci("event_name", text) | contains_ci("event_group", text)
           | contains_ci("event_description", text))
    out = status.where(hit)
    if statuses:
        out = out.where(F.col("status").isin(*statuses))
    if seen_from is not None:
        out = out.where(F.col("last_seen_total") >= F.lit(seen_from))
    if seen_to is not None:
        out = out.where(F.col("last_seen_total") <= F.lit(seen_to))
    return out.select("property_id", "event_name", "event_group", "status", "count_total", "last_seen_total")


def _ago(last_seen, as_of: dt.date):
    days = F.datediff(F.lit(as_of), last_seen)
    label = F.concat(days.cast("string"), F.when(days == 1, F.lit(" day")).otherwise(F.lit(" days")),
                     F.lit(" ago"))
    return days, label


def event_catalog(status: DataFrame, as_of: dt.date) -> DataFrame:
    """Event listing with platform check marks, volume and how long ago it was last seen."""
    mark = lambda c: F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(CHECK_MARK)).otherwise(F.lit(""))
    days, label = _ago(F.col("last_seen_total"), as_of)
    return status.select("property_id", "event_name", "status", mark("platform_web").alias("web_mark"),
                         mark("platform_android").alias("android_mark"), mark("platform_ios").alias("ios_mark"),
                         "count_total", days.alias("days_since_seen"), label.alias("last_seen_label"))


def parameter_catalog(status: DataFrame, as_of: dt.date) -> DataFrame:
    """Parameters across events: summed counts, earliest and latest seen, event label."""
    agg = status.groupBy("property_id", "parameter_name", "parameter_scope").agg(
        F.sum("count_total").cast("bigint").alias("count_total"),
        F.min("first_seen_total").alias("first_seen"), F.max("last_seen_total").alias("last_seen"),
        F.count_distinct("event_name").alias("event_count"), F.min("event_name").alias("_one"))
    _, label = _ago(F.col("last_seen"), as_of)
    return agg.select("property_id", "parameter_name", "parameter_scope", "count_total", "first_seen",
                      "last_seen", label.alias("last_seen_label"), "event_count",
                      F.when(F.col("event_count") > 1, F.lit(MULTIPLE_EVENTS))
                      .otherwise(F.concat(F.lit("Event Name: "), F.col("_one"))).alias("event_label"))


def event_parameter_view(events: DataFrame, params: DataFrame) -> DataFrame:
    """Each audited event with its parameters; events without parameters keep one row."""
    e = events.select("property_id", "event_name", F.col("status").alias("event_status"),
                      F.col("count_total").alias("event_count_total"))
    p = params.select("property_id", "event_name", "parameter_name", "parameter_scope",
                      F.col("status").alias("parameter_status"),
                      F.col("count_total").alias("parameter_count_total"))
    return e.join(p, ["property_id", "event_name"], "left")


def event_image_view(images: DataFrame, events: DataFrame) -> DataFrame:
    """Images of events present in the event audit, with their status."""
    return images.join(events.select("property_id", "event_name", "status"), ["property_id", "event_name"])


def event_trend(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Daily event counts with each event's status and platform flags."""
    return daily.join(events.select("property_id", "event_name", "status", "platform_web",
                                    "platform_android", "platform_ios"), ["property_id", "event_name"]) \
        .select("property_id", "event_date", "event_name", "count_total", "count_web", "count_android",
                "count_ios", "status", "platform_web", "platform_android", "platform_ios")


def parameter_trend(daily: DataFrame, params: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Daily parameter counts with status, and the day's anomalies of that parameter as a list.

    Anomalies are gathered per (property, day, name, scope) before the join, so
    count rows are never repeated.
    """
    keys = ["property_id", "event_name", "parameter_name", "parameter_scope"]
    an = (anomalies.where(F.col("type") == "parameter")
          .groupBy("property_id", "event_date", F.col("name").alias("parameter_name"), "parameter_scope")
          .agg(F.array_sort(F.collect_list(F.struct(
              "platform", "event_name", "actual_count", "expected_count", "upper_bound",
              "lower_bound"))).alias("anomalies")))
    base = daily.join(params.select(*keys, "status"), keys)
    out = base.join(an, ["property_id", "event_date", "parameter_name", "parameter_scope"], "left")
    return out.select("property_id", "event_date", "event_name", "parameter_name", "parameter_scope",
                      "count_total", "count_web", "count_android", "count_ios", "status",
                      F.coalesce("anomalies", F.array().cast(an.schema["anomalies"].dataType)).alias("anomalies"))


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Rows, mean change and sums of actual, expected and bounds per property, day and name."""
    return (anomalies.groupBy("property_id", "event_date", "name").agg(
        F.count(F.lit(1)).alias("anomaly_rows"), F.avg("net_change_percentage").alias("mean_change"),
        F.sum("actual_count").cast("bigint").alias("actual_sum"), F.sum("expected_count").alias("expected_sum"),
        F.sum("upper_bound").alias("upper_sum"), F.sum("lower_bound").alias("lower_sum"))
        .orderBy("event_date", F.col("anomaly_rows").desc(), "name"))


def with_links(params: DataFrame, event_tpl: str, pair_tpl: str, parameter_tpl: str) -> DataFrame:
    """Drill-down links from templates with ``{event}``, ``{name}`` and ``{scope}`` placeholders."""
    enc = {"event": form_encode(F.col("event_name")), "name": form_encode(F.col("parameter_name")),
           "scope": form_encode(F.col("parameter_scope"))}

    def fill(tpl: str):
        parts, rest = [], tpl
        while rest:
            starts = [(rest.find("{" + k + "}"), k) for k in enc if rest.find("{" + k + "}") >= 0]
            if not starts:
                parts.append(F.lit(rest))
                break
            i, k = min(starts)
            if i:
                parts.append(F.lit(rest[:i]))
            parts.append(F.coalesce(enc[k], F.lit("")))
            rest = rest[i + len(k) + 2:]
        return F.concat(*parts) if parts else F.lit("")

    return params.select("property_id", "event_name", "parameter_name", "parameter_scope",
                         fill(event_tpl).alias("event_link"), fill(pair_tpl).alias("pair_link"),
                         fill(parameter_tpl).alias("parameter_link"))


def property_health(events: DataFrame, params: DataFrame, anomalies: DataFrame, gaps: DataFrame,
                    days: tuple[dt.date, dt.date]) -> DataFrame:
    """One overview row per property with any audit row; zeros where nothing applies."""
    ev = events.groupBy("property_id").agg(
        F.count_if(F.col("status") == "Documented and Data").alias("events_documented_data"),
        F.count_if(F.col("status") == "Documented no Data").alias("events_documented_no_data"),
        F.count_if(F.col("status") == NOT_DOCUMENTED).alias("events_not_documented"))
    pa = params.where(F.col("status_aggregated") == NOT_DOCUMENTED).groupBy("property_id").agg(
        F.count_distinct("parameter_name", "parameter_scope").alias("parameters_not_documented"))
    an = anomalies.where(F.col("event_date").between(F.lit(days[0]), F.lit(days[1]))) \
        .groupBy("property_id").agg(F.count(F.lit(1)).alias("anomalies_today"))
    ga = gaps.groupBy("property_id").agg(F.count_distinct("event_name").alias("gap_events"))
    props = events.select("property_id").unionByName(params.select("property_id")).distinct()
    out = props.join(ev, "property_id", "left").join(pa, "property_id", "left") \
        .join(an, "property_id", "left").join(ga, "property_id", "left")
    cols = ["events_documented_data", "events_documented_no_data", "events_not_documented",
            "parameters_not_documented", "anomalies_today", "gap_events"]
    return out.select("property_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def documentation_search(parameters: DataFrame, anomalies: DataFrame, notes: DataFrame, text: str,
                         start: dt.date, end: dt.date) -> DataFrame:
    """Records of ``[start, end]`` that contain ``text`` in any letter case, one row each.

    Parameters are dated by the day they were last seen.
    """
    def hits(df: DataFrame, source: str, fields: list[str], name: str, date: str) -> DataFrame:
        found = [F.coalesce(F.contains(F.lower(F.col(f)), F.lower(F.lit(text))), F.lit(False)) for f in fields]
        own = lambda c: (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
        return df.where(F.array_contains(F.array(*found), True) & F.col(date).between(F.lit(start), F.lit(end))).select(
            F.lit(source).alias("source"), "property_id", F.col(name).alias("name"), own("event_name"), own("parameter_scope"),
            own("platform"), F.col(date).alias("hit_date"))

    return (hits(parameters, "parameter", ["parameter_name", "parameter_display_name", "event_name"], "parameter_name", "last_seen_total")
            .unionByName(hits(anomalies, "anomaly", ["name", "event_name"], "name", "event_date"))
            .unionByName(hits(notes, "annotation", ["description"], "annotation_id", "start_date")))
