"""Reconciling the published plan with observed counts: event and parameter status.

The plan never meets raw log rows: the log is aggregated first and the plan is
joined to the aggregates, which are small (one row per key and day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.config import DOCUMENTED_AND_DATA, DOCUMENTED_NO_DATA, NOT_DOCUMENTED
from planwatch.functions.text import unescape_newlines
from planwatch.operators.counts import COUNT_COLS, PLATFORM_COLS, seen_range

SEEN_COLS = tuple(f"{k}_{p}" for k in ("first_seen", "last_seen")
                  for p in ("total", "web", "android", "ios"))
FLAG_COLS = {"WEB": "platform_web", "ANDROID": "platform_android", "IOS": "platform_ios"}


def status_of(documented, count_total) -> F.Column:
    return (F.when(documented & (count_total > 0), F.lit(DOCUMENTED_AND_DATA))
            .when(documented, F.lit(DOCUMENTED_NO_DATA))
            .otherwise(F.lit(NOT_DOCUMENTED)))


def event_status(daily: DataFrame, published: DataFrame) -> DataFrame:
    """One status row per published (pseudo-event excluded) or observed event.

    ``daily`` is the dense daily event count of the window; ``published`` is
    one plan row per property and event. A plan platform flag that is not NULL
    wins even when false; otherwise the flag says whether the platform sent
    data, and stays NULL for an event with no data in the window.
    """
    keys = ["property_id", "event_name"]
    seen = seen_range(daily, keys)
    plan = published.select(*keys, "event_group", "event_description",
                            *[F.col(c).alias("_plan_" + c) for c in FLAG_COLS.values()],
                            F.lit(True).alias("_published"))
    j = seen.join(plan, keys, "full")
    pub = F.coalesce(F.col("_published"), F.lit(False))
    counts = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in COUNT_COLS]
    observed = F.coalesce(F.col("count_total"), F.lit(0)) > 0
    flags = []
    for p, fc in FLAG_COLS.items():
        cc = PLATFORM_COLS[p]
        flags.append(F.when(pub & F.col("_plan_" + fc).isNotNull(), F.col("_plan_" + fc))
                     .when(observed, F.coalesce(F.col(cc), F.lit(0)) > 0).alias(fc))
    return j.select(
        *keys,
        F.when(pub, unescape_newlines(F.col("event_group"))).alias("event_group"),
        F.when(pub, unescape_newlines(F.col("event_description")))
        .otherwise(F.lit(NOT_DOCUMENTED)).alias("event_description"),
        status_of(pub, F.coalesce(F.col("count_total"), F.lit(0))).alias("status"),
        *flags,
        *counts,
        *[F.col(c) for c in ("first_seen_total", "first_seen_web", "first_seen_android",
                             "first_seen_ios", "last_seen_total", "last_seen_web",
                             "last_seen_android", "last_seen_ios")],
    )


def platform_gaps(status: DataFrame, published: DataFrame) -> DataFrame:
    """Declared-but-silent and sending-but-undeclared platforms of published events.

    The flags are those of the plan: in ``status`` a missing flag already follows the data.
    """
    keys = ["property_id", "event_name"]
    declared = published.select(*keys, *[F.col(c).alias("_plan_" + c) for c in FLAG_COLS.values()])
    rows = status.where(F.col("status") != NOT_DOCUMENTED).join(declared, keys).select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(p).alias("platform"), F.col("_plan_" + FLAG_COLS[p]).alias("flag"),
                                    F.col(PLATFORM_COLS[p]).alias("event_count"))
                           for p in FLAG_COLS])))
    gap = (F.when(F.coalesce(F.col("flag"), F.lit(False)) & (F.col("event_count") == 0),
                  F.lit("declared_silent"))
           .when(~F.coalesce(F.col("flag"), F.lit(False)) & (F.col("event_count") > 0),
                 F.lit("undeclared_data")))
    return (rows.select("property_id", "event_name", "platform", gap.alias("gap"), "event_count")
            .where(F.col("gap").isNotNull()))


def expected_vs_observed(expected: DataFrame, observed_daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Line up expected edges and observed daily parameter counts.

    Observed rows keep their day and counts with ``expected`` true or false;
    each expected triple never observed gets one zero row dated ``as_of``.
    """
    keys = ["property_id", "event_name", "parameter_name", "parameter_scope"]
    exp = expected.select(*keys, "is_global").withColumn("expected", F.lit(True))
    obs = (observed_daily.join(exp, keys, "left")
           .select("property_id", "event_date", "event_name", "parameter_name", "parameter_scope",
                   F.coalesce("expected", F.lit(False)).alias("expected"),
                   F.coalesce("is_global", F.lit(False)).alias("is_global"), *COUNT_COLS))
    unseen = (exp.join(observed_daily.select(*keys).distinct(), keys, "left_anti")
              .select("property_id", F.lit(as_of).alias("event_date"), "event_name", "parameter_name",
                      "parameter_scope", "expected", "is_global",
                      *[F.lit(0).cast("bigint").alias(c) for c in COUNT_COLS]))
    return obs.unionByName(unseen)


def parameter_status(observed_daily: DataFrame, expected: DataFrame, dictionary: DataFrame,
                     direct_edges: DataFrame) -> DataFrame:
    """One status row per property, event, parameter and scope.

    * candidates: observed or expected ``(event, name, scope)``;
    * documented: the published dictionary has a display name for the name and
      scope, whichever event lists it;
    * kept: some platform count above 0, or no data at all for a documented
      parameter whose dictionary row declares a platform, and (outside the
      ``ITEM`` scope, or listed by its event directly);
    * platform flags: the dictionary flag when not NULL, else "sent data";
    * ``status_aggregated``: the same verdict on totals over all events of the
      name and scope.
    """
    keys = ["property_id", "event_name", "parameter_name", "parameter_scope"]
    pkeys = ["property_id", "parameter_name", "parameter_scope"]
    obs = seen_range(observed_daily, keys)
    cand = obs.join(expected.select(*keys, "is_global"), keys, "full")
    dic = dictionary.select(*pkeys, "parameter_display_name",
                            *[F.col(c).alias("_d_" + c) for c in FLAG_COLS.values()])
    direct = direct_edges.select(*keys).distinct().withColumn("_direct", F.lit(True))
    globs = expected.where("is_global").select(*pkeys).distinct().withColumn("_glob", F.lit(True))
    j = (cand.drop("is_global").join(dic, pkeys, "left").join(direct, keys, "left")
         .join(globs, pkeys, "left"))
    c = {k: F.coalesce(F.col(k), F.lit(0).cast("bigint")) for k in COUNT_COLS}
    documented = F.col("parameter_display_name").isNotNull()
    any_dict_platform = (F.coalesce(F.col("_d_platform_web"), F.lit(False))
                         | F.coalesce(F.col("_d_platform_android"), F.lit(False))
                         | F.coalesce(F.col("_d_platform_ios"), F.lit(False)))
    keep = ((c["count_web"] > 0) | (c["count_android"] > 0) | (c["count_ios"] > 0)
            | ((c["count_total"] == 0) & documented & any_dict_platform
               & ((F.col("parameter_scope") != "ITEM") | F.coalesce(F.col("_direct"), F.lit(False)))))
    # Totals count rows that are not kept, too.
    total = F.sum(c["count_total"]).over(Window.partitionBy(*pkeys))
    rows = j.withColumn("status_aggregated", status_of(documented, total)).where(keep).select(
        *keys, "parameter_display_name",
        F.coalesce(F.col("_glob"), F.lit(False)).alias("is_global"),
        status_of(documented, c["count_total"]).alias("status"), "status_aggregated",
        *[F.coalesce(F.col("_d_" + FLAG_COLS[p]), c[PLATFORM_COLS[p]] > 0).alias(FLAG_COLS[p])
          for p in ("WEB", "ANDROID", "IOS")],
        *[c[k].alias(k) for k in COUNT_COLS],
        *SEEN_COLS_ORDERED)
    return rows


SEEN_COLS_ORDERED = ("first_seen_total", "first_seen_web", "first_seen_android", "first_seen_ios",
                     "last_seen_total", "last_seen_web", "last_seen_android", "last_seen_ios")
