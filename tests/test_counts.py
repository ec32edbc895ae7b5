"""Parameter and session counting rules, checked against a brute-force count in Python."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from planwatch.config import COMMERCE_EVENTS, ITEM_FIELDS
from planwatch.operators.counts import (drop_parameters, event_inventory, filter_events, parameter_daily_counts, parameter_inventory,
                                        parameter_rollup, session_daily_counts, session_sketches, sessions_over)
from planwatch.sources.log import with_day
from tests.rows import event, found, item, kv, log_df


def valued_text(v):
    return v is not None and str(v).strip() not in ("", "(not set)")


def brute_daily(rows, excluded):
    out = Counter()
    for r in rows:
        prop, day, _, name, params, _, user, platform, _, items = r
        occ = []
        occ += [(p[0], "EVENT", False) for p in params if p[0] is not None]
        occ += [(p[0], "USER", False) for p in (user or []) if p[0] is not None]
        custom = set()
        for it in items or []:
            for p in it[-1] or []:
                val = p[1]
                first = next((x for x in (val[0], val[1], val[2]) if x is not None), None)
                if p[0] is not None and valued_text(first):
                    custom.add(p[0])
        occ += [(k, "ITEM", False) for k in custom]
        if name in COMMERCE_EVENTS:
            for i, f in enumerate(ITEM_FIELDS):
                if any(valued_text(it[i]) for it in items or []):
                    occ.append((f, "ITEM", True))
        for key, scope, std in occ:
            if not std and (key, scope) in excluded:
                continue
            k = (prop, day, name, key, scope)
            out[k + ("total",)] += 1
            if platform in ("WEB", "ANDROID", "IOS"):
                out[k + (platform,)] += 1
    return out


# Made-up events: repeated keys, a NULL platform, '(not set)' values, a custom item key named like a
# standard field, NULL items and item_params, and an excluded key that is also a standard field.
ROWS = [
    event("20261201", "purchase", "WEB",
          params=[kv("currency", s="EUR"), kv("currency", s="USD"), kv("value", f=0.0)],
          user=[kv("tier", s="gold")],
          items=[item(item_id="A", price=1.5, item_brand=" (not set) ",
                      params=[kv("color", s="red"), kv("item_id", s="dup")]),
                 item(item_id=None, coupon="  ", params=[kv("color", s="blue"), kv("size", s="(not set)")])]),
    event("20261201", "purchase", None, params=[kv("currency", s="EUR")], items=None),
    event("20261201", "page_view", "IOS", params=[kv("page", s="/")],
          items=[item(item_id="X", params=None)]),
    event("20261202", "page_view", "ANDROID", params=[kv("page", i=0), kv("ignored", s="x")],
          items=[item(item_name="n", params=[kv("color", i=0)])]),
]
EXCLUDED = {("ignored", "EVENT"), ("item_id", "ITEM")}


def test_parameter_daily_counts_match_brute_force(spark):
    log = with_day(log_df(spark, ROWS))
    ex = spark.createDataFrame([(1, n, s) for n, s in EXCLUDED],
                               "property_id bigint, parameter_name string, parameter_scope string")
    got = parameter_daily_counts(log, ex).collect()
    exp = brute_daily(ROWS, EXCLUDED)
    keys = {k[:5] for k in exp}
    assert len(got) == len(keys)
    for r in got:
        k = (r.property_id, r.event_date.strftime("%Y%m%d"), r.event_name, r.parameter_name, r.parameter_scope)
        assert r.count_total == exp[k + ("total",)], k
        assert (r.count_web, r.count_android, r.count_ios) == (exp[k + ("WEB",)], exp[k + ("ANDROID",)],
                                                               exp[k + ("IOS",)]), k
    by = {(r.event_name, r.parameter_name, r.parameter_scope): r.count_total for r in got}
    assert by[("purchase", "currency", "EVENT")] == 3       # repeats count, NULL platform counts in total
    assert by[("purchase", "item_id", "ITEM")] == 1          # standard field kept though the key is excluded
    assert ("page_view", "item_id", "ITEM") not in by        # standard fields only on commerce events
    assert by[("purchase", "color", "ITEM")] == 1            # once per event, not per item
    assert ("page_view", "ignored", "EVENT") not in by


def test_parameter_inventory_counts_per_item(spark):
    log = with_day(log_df(spark, ROWS))
    got = {(r.parameter_name, r.parameter_scope): (r.total_count, r.platforms)
           for r in parameter_inventory(log, None).collect()}
    assert got[("color", "ITEM")] == (3, ["ANDROID", "WEB"])
    assert got[("item_id", "ITEM")][0] == 3  # two standard values (A, X) plus one custom key
    assert got[("coupon", "ITEM")][0] == 1   # blank text counts here, NULL does not
    assert got[("currency", "EVENT")] == (3, ["WEB"])


def test_session_counts_ignore_rows_without_ids(spark):
    def sess(day, dev, sid, platform="WEB"):
        params = [kv("ga_session_id", i=sid)] if sid is not None else []
        return event(day, "page_view", platform, params=params, device=dev)
    rows = [sess("20261201", "d1", 1), sess("20261201", "d1", 1), sess("20261201", "d1", 2),
            sess("20261201", None, 3), sess("20261201", "d2", None), sess("20261201", "d3", 1, platform=""),
            sess("20261202", "d1", 2)]
    got = {(str(r.event_date), r.platform): r.session_count
           for r in session_daily_counts(with_day(log_df(spark, rows))).collect()}
    assert got == {("2026-12-01", "WEB"): 2, ("2026-12-02", "WEB"): 1}


def test_drop_parameters_removes_keys_per_scope_and_keeps_rows(spark):
    from planwatch.operators.counts import drop_parameters
    kv = "array<struct<key:string,value:struct<string_value:string,int_value:bigint," \
         "float_value:double,double_value:double>>>"
    schema = (f"property_id bigint, event_name string, event_params {kv}, user_properties {kv}, "
              f"items array<struct<item_id:string,item_params:{kv}>>")
    v = ("x", None, None, None)
    log = spark.createDataFrame([
        (1, "a", [("drop_me", v), ("keep", v), ("drop_me", v), (None, v)], [("drop_me", v), ("u", v)],
         [("i1", [("drop_me", v), ("ip", v)]), ("i2", None)]),
        (1, "b", None, None, None),                                  # NULL arrays stay NULL
        (2, "a", [("drop_me", v)], [("drop_me", v)], [("i1", [("drop_me", v)])]),   # other property
    ], schema)
    ex = spark.createDataFrame([(1, "drop_me", "EVENT"), (1, "ip", "ITEM")],
                               "property_id bigint, parameter_name string, parameter_scope string")
    got = {(r.property_id, r.event_name): r for r in drop_parameters(log, ex).collect()}
    assert len(got) == 3
    a = got[(1, "a")]
    assert [p.key for p in a.event_params] == ["keep", None]
    assert [p.key for p in a.user_properties] == ["drop_me", "u"]          # USER scope not excluded
    assert [p.key for p in a.items[0].item_params] == ["drop_me"] and a.items[1].item_params is None
    assert got[(1, "b")].event_params is None and got[(1, "b")].items is None
    assert [p.key for p in got[(2, "a")].event_params] == ["drop_me"]


def test_cleaned_event_log_keeps_every_row_and_no_excluded_key(spark, sf0001):
    from planwatch.plans import jobs
    from planwatch.plans.audit import AuditRun
    run = AuditRun.open(spark, sf0001)
    out = jobs.cleaned_event_log(spark, sf0001)
    assert out.count() == run.log.count()
    ex = {(r.property_id, r.parameter_name, r.parameter_scope) for r in run.parameter_excluded.collect()}
    for r in out.select("property_id", "event_params", "user_properties", "items").collect():
        for arr, scope in ((r.event_params, "EVENT"), (r.user_properties, "USER")):
            assert not any((r.property_id, p.key, scope) in ex for p in arr or [])
        for it in r.items or []:
            assert not any((r.property_id, p.key, "ITEM") in ex for p in it.item_params or [])


def test_session_estimates_of_overlapping_periods_come_from_daily_sketches(spark):
    first, days = dt.date(2026, 12, 1), 12
    # Device d visits on every (d % 5 + 1)th day, always in the session of its week.
    rows = [(1, first + dt.timedelta(days=n), "WEB", f"d{d}", n // 7) for n in range(days) for d in range(3000) if n % (d % 5 + 1) == 0 and n != 8]
    keys = spark.createDataFrame(rows, "property_id bigint, event_date date, platform string, device string, session bigint")
    log = keys.select("property_id", "event_date", "platform", F.col("device").alias("user_pseudo_id"), F.expr(
        "array(struct('ga_session_id' AS key, struct(string(null) AS string_value, session AS int_value, double(null) AS float_value, double(null) AS double_value) AS value))").alias("event_params"))
    sketches = session_sketches(log.union(log))
    found = {r.event_date: r for r in sessions_over(sketches, (3, 7)).collect()}
    assert len(found) == days - 1                           # a day without sessions ends no period
    for day, row in found.items():
        for period, estimate in ((3, row.sessions_3_days), (7, row.sessions_7_days)):
            exact = len({r[3:] for r in rows if 0 <= (day - r[1]).days < period})
            assert abs(estimate - exact) <= 0.05 * exact


def test_one_property_with_most_of_the_log_is_cleaned_by_many_tasks(spark):
    rows = spark.range(20_000).select(F.lit(1).cast("long").alias("property_id"), F.timestamp_seconds("id").alias("event_timestamp"),
                                      F.concat(F.lit("d"), F.col("id") % 7).alias("user_pseudo_id"))
    log = rows.join(log_df(spark, [event("20261201", "a", params=[kv("secret", "x"), kv("open", "y")])]).drop(*rows.columns))
    excluded = spark.createDataFrame([(1, "secret", "EVENT")], "property_id bigint, parameter_name string, parameter_scope string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        cleaned = drop_parameters(log, excluded)
        tasks = cleaned.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in tasks) < 5000 and sum(r["count"] for r in tasks) == 20_000
        assert {tuple(p.key for p in r.event_params) for r in cleaned.select("event_params").distinct().collect()} == {("open",)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_events_without_a_name_or_platform_are_left_out(spark):
    log = log_df(spark, [event("20261201", "a"), event("20261201", "a", "IOS"), event("20261201", "a", "TV"), event("20261201", "a", None), event("20261201", "a", ""),
                         event("20261201", None), event("20261201", "out"), event("20261201", "out", prop=2)])
    excluded = spark.createDataFrame([(1, "out"), (1, "out")], "property_id bigint, event_name string")
    assert found(filter_events(log, excluded), "property_id", "event_name", "platform") == [(1, "a", "IOS"), (1, "a", "WEB"), (2, "out", "WEB")]
    assert filter_events(log, None, platforms=None).count() == 7
    assert found(event_inventory(log), "property_id", "event_name", "event_count", "platforms") == [
        (1, None, 1, ["WEB"]), (1, "a", 5, ["IOS", "TV", "WEB"]), (1, "out", 1, ["WEB"]), (2, "out", 1, ["WEB"])]


def test_parameters_are_summed_over_events(spark):
    day = dt.date(2026, 12, 1)
    daily = spark.createDataFrame([(1, day, e, "p", s, 9, w, 0, i) for e, s, w, i in (("a", "EVENT", 2, 1), ("b", "EVENT", 3, 0), ("b", "USER", 0, 4))],
                                  "property_id bigint, event_date date, event_name string, parameter_name string, parameter_scope string, "
                                  "count_total bigint, count_web bigint, count_android bigint, count_ios bigint")
    assert found(parameter_rollup(daily), "event_date", "parameter_name", "parameter_scope", "platform", "parameter_count") == [
        (day, "p", "EVENT", "IOS", 1), (day, "p", "EVENT", "WEB", 5), (day, "p", "USER", "IOS", 4)]
