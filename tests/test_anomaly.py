"""Detection formula and suppression rules on hand-computed series."""

import datetime as dt
import math

from pyspark.sql import functions as F

from planwatch.config import AuditConfig
from planwatch.operators import anomaly as an
from tests.rows import found

AS_OF = dt.date(2026, 12, 30)
CFG = AuditConfig(as_of=AS_OF)


def days(n):
    return [AS_OF - dt.timedelta(days=n - i) for i in range(n)]


def series_df(spark, counts, event="e"):
    rows = [(1, event, "WEB", d, c) for d, c in zip(days(len(counts)), counts)]
    return spark.createDataFrame(rows, "property_id bigint, event_name string, platform string, "
                                       "event_date date, actual_count bigint")


def test_baseline_and_spike(spark):
    hist = [20, 22] * 15                  # 30 days of history before the scored day
    s = series_df(spark, hist + [60])     # scored day = as_of - 1
    base = an.rolling_baseline(s, ["property_id", "event_name"], CFG)
    factors = spark.createDataFrame([(1, "WEB", AS_OF - dt.timedelta(days=1), 1.0)],
                                    "property_id bigint, platform string, event_date date, traffic_factor double")
    rows = an.event_anomalies(base, factors, CFG).collect()
    assert len(rows) == 1
    r = rows[0]
    mean = sum(hist) / len(hist)
    sd = math.sqrt(sum((x - mean) ** 2 for x in hist) / (len(hist) - 1))
    assert abs(r.expected_count - mean) < 1e-9
    assert r.upper_bound == round(mean + 3 * sd, 2)
    assert r.lower_bound == max(round(mean - 3 * sd, 2), 0)
    assert r.net_change_percentage == round((60 - mean) / mean, 2)


def test_floor_and_min_change_block(spark):
    low = series_df(spark, [5, 6] * 15 + [30])        # mean below the floor of 10
    base = an.rolling_baseline(low, ["property_id", "event_name"], CFG)
    f = spark.createDataFrame([], "property_id bigint, platform string, event_date date, traffic_factor double")
    assert an.event_anomalies(base, f, CFG).count() == 0
    flat = series_df(spark, [100] * 30 + [105])       # sd 0, but change is only 5%
    base = an.rolling_baseline(flat, ["property_id", "event_name"], CFG)
    assert an.event_anomalies(base, f, CFG).count() == 0


def test_traffic_factor_clamp_and_delta(spark):
    sess = spark.createDataFrame([(1, d, "WEB", c) for d, c in zip(days(4), [10, 100, 1, 10])],
                                 "property_id bigint, event_date date, platform string, session_count bigint")
    got = [(r.traffic_factor, r.session_delta) for r in an.traffic_factors(sess, CFG).orderBy("event_date").collect()]
    assert got[0] == (1.0, None)
    assert got[1][0] == 3.0 and abs(got[1][1] - 9.0) < 1e-9
    assert got[2][0] == 0.5


def test_parameter_suppression_rules(spark):
    scored_day = AS_OF - dt.timedelta(days=1)
    hist = [20, 22] * 15
    rows = []
    for ev, name in (("e1", "p_unstable"), ("e2", "p_event_flagged"), ("e3", "p_same_as_event"),
                     ("e4", "p_kept"), ("e5", "p_zero_event")):
        for d, c in zip(days(31), hist + [60]):
            rows.append((1, ev, name, "EVENT", "WEB", d, c))
    ps = spark.createDataFrame(rows, "property_id bigint, event_name string, parameter_name string, "
                                     "parameter_scope string, platform string, event_date date, actual_count bigint")
    pbase = an.rolling_baseline(ps, ["property_id", "event_name", "parameter_name", "parameter_scope"], CFG)
    ev_rows = []
    for ev, last in (("e1", 21), ("e2", 80), ("e3", 60), ("e4", 23), ("e5", 0)):
        for d, c in zip(days(31), hist + [last]):
            ev_rows.append((1, ev, "WEB", d, c))
    es = spark.createDataFrame(ev_rows, "property_id bigint, event_name string, platform string, "
                                        "event_date date, actual_count bigint")
    ebase = an.rolling_baseline(es, ["property_id", "event_name"], CFG)
    # Sessions stable except for e1's property-day? Instability is per platform-day, so test it apart.
    stable = spark.createDataFrame([(1, "WEB", scored_day, 1.0, 0.05)],
                                   "property_id bigint, platform string, event_date date, "
                                   "traffic_factor double, session_delta double")
    kept = {r.event_name for r in an.parameter_anomalies(pbase, ebase, es, stable, CFG).collect()}
    # e2 flagged event, e3 within 1%, e5 event count 0; e4 event (23) inside its band and not within 1%
    assert kept == {"e1", "e4"}
    unstable = stable.withColumn("session_delta", F.lit(0.5))
    assert an.parameter_anomalies(pbase, ebase, es, unstable, CFG).count() == 0
    unknown = stable.withColumn("session_delta", F.lit(None).cast("double"))
    kept_null = {r.event_name for r in an.parameter_anomalies(pbase, ebase, es, unknown, CFG).collect()}
    assert kept_null == {"e1", "e2", "e4"}   # a NULL instability neither drops nor lets the event flag apply


def test_combine_keeps_largest_change_then_smallest_scope(spark):
    cols = ", ".join(f"{c} {t}" for c, t in zip(an.ANOMALY_COLS, (
        "bigint", "date", "string", "string", "string", "bigint", "double", "double", "string", "string",
        "double", "double")))
    d = AS_OF
    df = spark.createDataFrame([(1, d, "WEB", "p", "parameter", 50, 10.0, 4.0, "USER", "e1", 1.0, 0.0),
                                (1, d, "WEB", "p", "parameter", 50, 10.0, 4.0, "EVENT", "e2", 1.0, 0.0),
                                (1, d, "WEB", "p", "parameter", 20, 10.0, 1.0, "EVENT", "e0", 1.0, 0.0)], cols)
    rows = an.combine(df).collect()
    assert len(rows) == 1 and rows[0].parameter_scope == "EVENT" and rows[0].event_name == "e2"
    assert an.combine(df, collapse=False).count() == 3


COUNTS = "property_id bigint, event_date date, event_name string, count_total bigint, count_web bigint, count_android bigint, count_ios bigint"
SESSIONS = "property_id bigint, event_date date, platform string, session_count bigint"


def test_series_hold_the_days_with_sessions_within_the_horizon(spark):
    cfg = AuditConfig(as_of=AS_OF, horizon_days=2, min_days=2)
    d3, d2, d1, today = days(3) + [AS_OF]
    daily = spark.createDataFrame([(1, d, e, 3, 2, 0, 1) for d in (d3, d2, d1, today) for e in ("a", "out")], COUNTS)
    sessions = spark.createDataFrame([(1, d, "WEB", 5) for d in (d3, d2, today)] + [(1, d1, "IOS", 5), (2, d1, "WEB", 5)], SESSIONS)
    excluded = spark.createDataFrame([(1, "out"), (2, "a")], "property_id bigint, event_name string")
    series = an.detection_series(daily, sessions, ["property_id", "event_name"], excluded, cfg)
    assert found(series, "event_name", "platform", "event_date", "actual_count") == [("a", "IOS", d1, 1), ("a", "WEB", d2, 2), ("a", "WEB", today, 2)]
    # Today counts towards the least number of days, but isn't judged.
    assert found(an.eligible(series, ["property_id", "event_name"], cfg), "platform") == [("WEB",), ("WEB",)]
    assert found(an.baseline_for(daily, sessions, ["property_id", "event_name"], excluded, cfg), "platform", "event_date", "prior_rows") == [("WEB", d2, 0)]


def test_the_weekday_model_compares_a_day_with_its_own_weekday(spark):
    cfg = AuditConfig(as_of=AS_OF, model="dayofweek")
    counts = [100 if d.weekday() == 0 else 10 for d in days(90)]
    rows = an.rolling_baseline(series_df(spark, counts), ["property_id", "event_name"], cfg).where("prior_rows > 0").collect()
    assert {r.baseline_mean == r.actual_count for r in rows} == {True} and max(r.prior_rows for r in rows) == 12
    sessions = spark.createDataFrame([(1, d, "WEB", c) for d, c in zip(days(90), counts)], SESSIONS)
    assert {r.traffic_factor for r in an.traffic_factors(sessions, cfg).collect()} == {1.0}
    assert {r.traffic_factor for r in an.traffic_factors(sessions, CFG).collect()} != {1.0}


def test_new_names_are_reported_on_their_first_day_only(spark):
    yesterday, before = AS_OF - dt.timedelta(days=1), AS_OF - dt.timedelta(days=2)
    series = spark.createDataFrame([(1, e, p, d, c) for e, p, d, c in (
        ("a", "WEB", yesterday, 4), ("a", "WEB", AS_OF, 5), ("a", "IOS", AS_OF, 6), ("old", "WEB", before, 7), ("zero", "WEB", AS_OF, 0), ("unlisted", "WEB", AS_OF, 1))],
        "property_id bigint, event_name string, platform string, event_date date, actual_count bigint")
    ledger = spark.createDataFrame([(1, "a", "WEB", yesterday), (1, "a", "IOS", AS_OF), (1, "old", "WEB", before), (1, "zero", "WEB", AS_OF)],
                                   "property_id bigint, event_name string, platform string, first_seen_date date")
    columns = ("event_date", "platform", "name", "type", "actual_count", "expected_count", "net_change_percentage", "parameter_scope", "event_name")
    assert found(an.new_events(series, ledger, CFG), *columns) == [
        (yesterday, "WEB", "a", "event", 4, 0.0, 1.0, None, "a"), (AS_OF, "IOS", "a", "event", 6, 0.0, 1.0, None, "a")]
    rollup = series.selectExpr("property_id", "event_date", "event_name parameter_name", "'USER' parameter_scope", "platform", "actual_count parameter_count")
    names = ledger.selectExpr("property_id", "event_name parameter_name", "IF(platform = 'IOS', 'EVENT', 'USER') parameter_scope", "platform", "first_seen_date")
    assert found(an.new_parameters(rollup, names, CFG), *columns) == [(yesterday, "WEB", "a", "parameter", 4, 0.0, 1.0, "USER", None)]


ANOMALIES = ("property_id bigint, event_date date, platform string, name string, type string, actual_count bigint, expected_count double, "
             "net_change_percentage double, parameter_scope string, event_name string, upper_bound double, lower_bound double")


def test_messages_tell_spikes_drops_and_new_names_apart(spark):
    rows = [("a", "event", 60, 20.6, 1.91, None, "a", 30.0), ("a", "event", 0, 20.0, -1.0, None, "a", 30.0), ("a", "event", 3, 0.0, 1.0, None, "a", None),
            ("p", "parameter", 60, 20.0, 2.0, "USER", "a", 30.0), ("p", "parameter", 3, 0.0, 1.0, "ITEM", None, None)]
    table = spark.createDataFrame([(1, AS_OF, "WEB", n, t, x, e, c, s, ev, u, None) for n, t, x, e, c, s, ev, u in rows], ANOMALIES)
    assert [r.description for r in an.describe(table).collect()] == [
        "Spike in event 'a' on WEB: actual 60, expected 21, change +39.40 (+191.00%).",
        "Drop in event 'a' on WEB: actual 0, expected 20, change -20.00 (-100.00%).", "New event 'a' on WEB: first seen with 3 events.",
        "Spike in parameter 'p' (USER) on event 'a' on WEB: actual 60, expected 20, change +40.00 (+200.00%).",
        "New parameter 'p' (ITEM) on WEB: first seen with 3 events."]


def test_dismissals_match_the_scope_unless_they_have_none(spark):
    table = spark.createDataFrame([(p, AS_OF, w, n, t, 9, 1.0, 8.0, s, "e", 2.0, 0.0) for p, w, n, t, s in (
        (1, "WEB", "p", "parameter", "USER"), (1, "WEB", "p", "parameter", "EVENT"), (1, "WEB", "q", "parameter", "ITEM"), (1, "WEB", "p", "event", None),
        (1, "IOS", "p", "event", None), (2, "WEB", "p", "event", None))], ANOMALIES)
    dismissals = spark.createDataFrame([(1, AS_OF, "parameter", "WEB", "p", " user "), (1, AS_OF, "parameter", "WEB", "q", None), (1, AS_OF, "event", "WEB", "p", "USER"),
                                        (1, AS_OF, "event", "IOS", "P", None), (1, days(1)[0], "event", "IOS", "p", None)],
                                       "property_id bigint, event_date date, type string, platform string, name string, parameter_scope string")
    assert found(an.dismiss(table, dismissals), "property_id", "platform", "name", "type", "parameter_scope") == [
        (1, "IOS", "p", "event", None), (1, "WEB", "p", "parameter", "EVENT"), (2, "WEB", "p", "event", None)]
