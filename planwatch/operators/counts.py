"""Aggregations over the event log: events, parameters and sessions per day.

Counts stay in long form keyed by ``(property_id, event_date, ...)`` with one
column per platform. Every aggregate is a plain ``groupBy`` so Spark runs a
partial (map-side) aggregation before the shuffle: a hot event name or key is
reduced to one row per task before it crosses the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.config import COMMERCE_EVENTS, ITEM_FIELDS, NOT_SET, PLATFORMS, SCOPES
from planwatch.functions.text import strip_ws
from planwatch.functions.values import has_value, session_id, text_is_valued

PLATFORM_COLS = {"WEB": "count_web", "ANDROID": "count_android", "IOS": "count_ios"}
COUNT_COLS = ("count_total", "count_web", "count_android", "count_ios")

# Parts into which a join with the log splits each property.
SALTS = 64

_OCC = "array<struct<parameter_name:string,parameter_scope:string,standard:boolean>>"
_KV = ("array<struct<key:string,value:struct<string_value:string,int_value:bigint,"
       "float_value:double,double_value:double>>>")


def filter_events(log: DataFrame, excluded: DataFrame | None, platforms=PLATFORMS) -> DataFrame:
    """Drop rows with a NULL name, an excluded ``(property_id, event_name)``, or another platform.

    ``platforms=None`` keeps every platform. The exclusion list is joined as a
    ``left_anti``; it is one small row set per property, which the planner
    broadcasts after checking its size.
    """
    out = log.where(F.col("event_name").isNotNull())
    if platforms is not None:
        out = out.where(F.col("platform").isin(*platforms))
    if excluded is not None:
        out = out.join(excluded.select("property_id", "event_name"),
                       ["property_id", "event_name"], "left_anti")
    return out


def _platform_sums(weight: Column, prefix: str = "") -> list[Column]:
    return [F.sum(F.when(F.col("platform") == p, weight).otherwise(0)).alias(prefix + c)
            for p, c in PLATFORM_COLS.items()]


def event_daily_counts(log: DataFrame, *more: Column) -> DataFrame:
    """Rows per property, day and event, one column per platform; ``count_total`` is their sum.

    Expects a log already restricted to the three platforms (``filter_events``). ``more`` aggregates
    follow as further columns.
    """
    one = F.lit(1).cast("bigint")
    keys = ["property_id", "event_date", "event_name"]
    agg = log.groupBy(*keys).agg(*_platform_sums(one), *more)
    return agg.select(*keys, (F.col("count_web") + F.col("count_android") + F.col("count_ios")).alias("count_total"),
                      *agg.columns[len(keys):])


def densify(counts: DataFrame, keys: DataFrame, key_cols: list[str], start: dt.date, end: dt.date,
            measures=COUNT_COLS) -> DataFrame:
    """Give every key a row for every day of ``[start, end]``, with 0 where nothing was counted.

    The day spine is generated per key (``explode(sequence)``), not by a cross
    join, so it is partitioned with the keys.
    """
    spine = keys.select(*key_cols).distinct().select(
        *key_cols, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))
    out = spine.join(counts, [*key_cols, "event_date"], "left")
    return out.select(*key_cols, "event_date",
                      *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures])


def seen_range(daily: DataFrame, key_cols: list[str]) -> DataFrame:
    """Window totals and first/last day with a count above 0, overall and per platform."""
    aggs = [F.sum(c).cast("bigint").alias(c) for c in COUNT_COLS]
    for kind, fn in (("first_seen", F.min), ("last_seen", F.max)):
        for c in COUNT_COLS:
            suffix = c.split("_", 1)[1]
            aggs.append(fn(F.when(F.col(c) > 0, F.col("event_date"))).alias(f"{kind}_{suffix}"))
    return daily.groupBy(*key_cols).agg(*aggs)


# ---------------------------------------------------------------- parameters

def _empty(type_str: str) -> Column:
    return F.array().cast(type_str)


def _key_occurrences(arr_col: str, scope: str) -> Column:
    arr = F.coalesce(F.col(arr_col), _empty(_KV))
    return F.transform(F.filter(arr, lambda p: p["key"].isNotNull()),
                       lambda p: F.struct(p["key"].alias("parameter_name"),
                                          F.lit(scope).alias("parameter_scope"),
                                          F.lit(False).alias("standard")))


# Numeric item fields: any non-NULL number is a value.
_NUMERIC_ITEM_FIELDS = ("price", "quantity")


def _field_valued(field: str):
    if field in _NUMERIC_ITEM_FIELDS:
        return lambda item: item[field].isNotNull()
    return lambda item: text_is_valued(item[field])


def parameter_occurrences(log: DataFrame, commerce_events=COMMERCE_EVENTS, item_fields=ITEM_FIELDS,
                          slots=("string_value", "int_value", "float_value")) -> DataFrame:
    """One row per event row and counted parameter, read in a single pass over the log.

    * ``EVENT`` / ``USER``: every key occurrence in ``event_params`` /
      ``user_properties`` (repeats count, values are not inspected).
    * ``ITEM``: once per distinct ``item_params`` key that has a value in any
      item, on every event; and, on commerce events only, once per standard
      item field that has a value in any item (``standard`` is true).

    The four sources are concatenated into one array per row and exploded once.
    """
    items = F.col("items")
    custom = F.array_distinct(F.flatten(F.transform(
        items,
        lambda it: F.transform(
            F.filter(F.coalesce(it["item_params"], _empty(_KV)),
                     lambda p: p["key"].isNotNull() & has_value(p["value"], slots)),
            lambda p: p["key"]))))
    custom_occ = F.transform(custom, lambda k: F.struct(k.alias("parameter_name"),
                                                        F.lit("ITEM").alias("parameter_scope"),
                                                        F.lit(False).alias("standard")))
    std = F.array_compact(F.array(*[
        F.when(F.coalesce(F.exists(items, _field_valued(f)), F.lit(False)),
               F.struct(F.lit(f).alias("parameter_name"), F.lit("ITEM").alias("parameter_scope"),
                        F.lit(True).alias("standard")))
        for f in item_fields]))
    std_occ = F.when(F.col("event_name").isin(*commerce_events), std)
    occ = F.concat(
        _key_occurrences("event_params", "EVENT"),
        _key_occurrences("user_properties", "USER"),
        F.coalesce(custom_occ, _empty(_OCC)),
        F.coalesce(std_occ, _empty(_OCC)),
    )
    return log.select("property_id", "event_date", "event_name", "platform",
                      F.inline(occ))


def drop_parameters(log: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The log with excluded parameter keys removed from its nested arrays; every event row stays.

    ``exclusions`` is ``(property_id, parameter_name, parameter_scope)``: ``EVENT``
    names leave ``event_params``, ``USER`` names ``user_properties`` and ``ITEM``
    names the ``item_params`` of every item. The exclusions become one short
    list per property and scope (bounded by the settings text). That side grows
    with the number of properties, not with the log, so the planner broadcasts
    it if its measured size is small. Otherwise the rows are shuffled: each
    property in ``SALTS`` parts, so that one with most of the log does not end
    up in one task. The audits themselves apply exclusions to aggregates; this
    is for consumers that need the cleaned rows.
    """
    lists = exclusions.groupBy("property_id").agg(*[
        F.collect_set(F.when(F.col("parameter_scope") == s, F.col("parameter_name"))).alias(f"_x_{s}")
        for s in SCOPES]).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = (F.monotonically_increasing_id() % SALTS).cast("int")
    j = log.withColumn("_salt", salt).join(lists, ["property_id", "_salt"], "left")

    def kept(scope: str):
        names = F.coalesce(F.col(f"_x_{scope}"), F.array().cast("array<string>"))
        return lambda p: ~F.coalesce(F.array_contains(names, p["key"]), F.lit(False))

    out = (j.withColumn("event_params", F.filter("event_params", kept("EVENT")))
           .withColumn("user_properties", F.filter("user_properties", kept("USER")))
           .withColumn("items", F.transform(
               "items", lambda it: it.withField("item_params", F.filter(it["item_params"], kept("ITEM"))))))
    return out.select(*log.columns)


def _apply_exclusions(agg: DataFrame, exclusions: DataFrame | None, keys: list[str]) -> DataFrame:
    if exclusions is None:
        return agg.withColumn("_excluded", F.lit(False))
    ex = exclusions.select("property_id", "parameter_name", "parameter_scope").distinct() \
        .withColumn("_excluded", F.lit(True))
    return (agg.join(ex, ["property_id", "parameter_name", "parameter_scope"], "left")
            .withColumn("_excluded", F.coalesce("_excluded", F.lit(False))))


def parameter_daily_counts(log: DataFrame, exclusions: DataFrame | None = None, **kw) -> DataFrame:
    """Occurrences per property, day, event, parameter name and scope, with platform columns.

    ``count_total`` counts every platform (NULL and unknown included); the
    platform columns only their own. Excluded names are ignored in their scope,
    except that exclusions never remove standard item fields. The exclusion
    join runs on the aggregate, not on the log. Only rows with a count above 0.
    """
    occ = parameter_occurrences(log, **kw)
    one = F.lit(1).cast("bigint")
    keys = ["property_id", "event_date", "event_name", "parameter_name", "parameter_scope"]
    sums = []
    for kind, cond in (("c_", ~F.col("standard")), ("s_", F.col("standard"))):
        w = F.when(cond, one).otherwise(0)
        sums.append(F.sum(w).alias(kind + "count_total"))
        sums += [F.sum(F.when((F.col("platform") == p) & cond, one).otherwise(0)).alias(kind + c)
                 for p, c in PLATFORM_COLS.items()]
    agg = _apply_exclusions(occ.groupBy(*keys).agg(*sums), exclusions, keys)
    out = agg.select(*keys, *[
        (F.col("s_" + c) + F.when(F.col("_excluded"), 0).otherwise(F.col("c_" + c))).alias(c)
        for c in COUNT_COLS])
    return out.where(F.col("count_total") > 0)


def parameter_inventory(log: DataFrame, exclusions: DataFrame | None = None,
                        item_fields=ITEM_FIELDS) -> DataFrame:
    """Period total and platforms per parameter name and scope, counting item parameters per item.

    ``EVENT``/``USER`` count key occurrences; ``ITEM`` counts every key
    occurrence in each item's ``item_params`` plus, per item, each standard
    field that is not NULL and not ``(not set)`` (empty text counts), on all
    events. Exclusions remove keys in their scope but never standard fields.
    ``platforms`` is the sorted set of non-empty platform values of
    contributing rows.
    """
    items = F.coalesce(F.col("items"), F.array().cast(log.schema["items"].dataType.simpleString()))

    def per_item(it):
        params = F.coalesce(it["item_params"], _empty(_KV))
        custom = F.transform(F.filter(params, lambda p: p["key"].isNotNull()),
                             lambda p: F.struct(p["key"].alias("parameter_name"),
                                                F.lit("ITEM").alias("parameter_scope"),
                                                F.lit(False).alias("standard")))
        std = F.array_compact(F.array(*[
            F.when(it[f].isNotNull() & (strip_ws(it[f].cast("string")) != NOT_SET),
                   F.struct(F.lit(f).alias("parameter_name"), F.lit("ITEM").alias("parameter_scope"),
                            F.lit(True).alias("standard")))
            for f in item_fields]))
        return F.concat(custom, std)

    occ = F.concat(_key_occurrences("event_params", "EVENT"),
                   _key_occurrences("user_properties", "USER"),
                   F.flatten(F.transform(items, per_item)))
    rows = log.select("property_id", "platform", F.inline(occ))
    plat = F.when(F.col("platform") != "", F.col("platform"))
    keys = ["property_id", "parameter_name", "parameter_scope"]
    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(~F.col("standard"), 1).otherwise(0)).cast("bigint").alias("c_total"),
        F.sum(F.when(F.col("standard"), 1).otherwise(0)).cast("bigint").alias("s_total"),
        F.collect_set(F.when(~F.col("standard"), plat)).alias("c_platforms"),
        F.collect_set(F.when(F.col("standard"), plat)).alias("s_platforms"))
    agg = _apply_exclusions(agg, exclusions, keys)
    out = agg.select(
        *keys,
        (F.col("s_total") + F.when(F.col("_excluded"), 0).otherwise(F.col("c_total"))).alias("total_count"),
        F.array_sort(F.array_union(
            F.col("s_platforms"),
            F.when(F.col("_excluded"), _empty("array<string>")).otherwise(F.col("c_platforms"))
        )).alias("platforms"))
    return out.where(F.col("total_count") > 0)


def event_inventory(log: DataFrame) -> DataFrame:
    """Period row count and sorted set of non-empty platforms per property and event."""
    plat = F.when(F.col("platform") != "", F.col("platform"))
    return log.groupBy("property_id", "event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.array_sort(F.collect_set(plat)).alias("platforms"))


# ------------------------------------------------------------------ sessions

def session_keys(log: DataFrame) -> DataFrame:
    """``(property_id, event_date, platform, user_pseudo_id, session_id)`` of rows that carry a session.

    Rows without a device id, without an integer ``ga_session_id`` or with a
    NULL or empty platform are ignored. Event exclusions do not apply.
    """
    return (log.select("property_id", "event_date", "platform", "user_pseudo_id",
                       session_id().alias("session_id"))
            .where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
                   & F.col("platform").isNotNull() & (F.col("platform") != "")))


def session_daily_counts(log: DataFrame) -> DataFrame:
    """Exact distinct ``(user_pseudo_id, ga_session_id)`` pairs per property, day and platform.

    Spark plans the exact distinct as two aggregations: the first shuffles on
    the full session key (well spread even when one property or day is hot),
    the second is a partial count per group.
    """
    return (session_keys(log).groupBy("property_id", "event_date", "platform")
            .agg(F.count_distinct("user_pseudo_id", "session_id").alias("session_count")))


def approx_session_daily_counts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`session_daily_counts`.

    Only one fixed-size sketch per group and task is shuffled, instead of every
    distinct session key. With ``rsd=0.01`` the relative standard error is 1%.
    """
    key = F.struct("user_pseudo_id", "session_id")
    return (session_keys(log).groupBy("property_id", "event_date", "platform")
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("session_count_estimate")))


# Registers of a session sketch, as a power of two: a standard error of 0.8 % in at most 16 KB.
SKETCH_BITS = 14


def session_sketches(log: DataFrame) -> DataFrame:
    """One mergeable summary of the sessions of each property, platform and day."""
    key = F.concat_ws("\n", F.col("session_id").cast("string"), "user_pseudo_id")
    return session_keys(log).groupBy("property_id", "event_date", "platform").agg(F.hll_sketch_agg(key, SKETCH_BITS).alias("sessions"))


def sessions_over(sketches: DataFrame, periods: tuple[int, ...]) -> DataFrame:
    """Estimated distinct sessions of the ``periods`` (in days) that end on each day of ``sketches``.

    Each day's sketch goes to the days whose periods hold it, so a period costs its number of days per
    property and platform, however many sessions they had.
    """
    keys = ["property_id", "platform", "event_date"]
    spread = sketches.select("property_id", "platform", "sessions", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(max(periods) - 1)), lambda n: F.date_add("event_date", n))).alias("age", "event_date"))
    # Only a day that has sessions itself ends a period.
    merged = spread.groupBy(*keys).agg(F.min("age").alias("newest"), *[
        F.hll_union_agg(F.when(F.col("age") < n, F.col("sessions"))).alias(f"last_{n}") for n in periods]).where("newest = 0")
    return merged.select(*keys, *[F.hll_sketch_estimate(f"last_{n}").cast("double").alias(f"sessions_{n}_days") for n in periods])


def parameter_rollup(parameter_daily: DataFrame) -> DataFrame:
    """Parameter counts summed over events per day, name, scope and platform (long form)."""
    long = parameter_daily.select(
        "property_id", "event_date", "parameter_name", "parameter_scope",
        F.inline(F.array(*[F.struct(F.lit(p).alias("platform"), F.col(c).alias("parameter_count"))
                           for p, c in PLATFORM_COLS.items()])))
    out = long.groupBy("property_id", "event_date", "parameter_name", "parameter_scope", "platform") \
        .agg(F.sum("parameter_count").cast("bigint").alias("parameter_count"))
    return out.where(F.col("parameter_count") > 0)


def repeated_rows(log: DataFrame) -> DataFrame:
    """Per property, day and event with rows that equal another in every column: how many there are.

    Rows are compared by a digest of all their values, so that only digests are shuffled.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    written = F.to_json(F.struct(*log.columns), {"ignoreNullFields": "false", "timestampFormat": micros + "XXX",
                                                 "timestampNTZFormat": micros})
    keys = ["property_id", "event_date", "event_name"]
    rows = log.select("property_id", F.to_date("event_date", "yyyyMMdd").alias("event_date"), "event_name",
                      F.unhex(F.sha2(written, 256)).alias("digest"))
    return (rows.groupBy(*keys, "digest").agg(F.count(F.lit(1)).alias("times"))
            .groupBy(*keys).agg(F.sum("times").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                                F.max("times").alias("largest_repeat"))
            .where("largest_repeat > 1")
            .select(*keys, "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                    "largest_repeat"))
