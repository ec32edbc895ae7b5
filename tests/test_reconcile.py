"""Event status flags and statuses on hand-built counts and plan rows."""

import datetime as dt

from planwatch.operators.reconcile import event_status, expected_vs_observed, parameter_status, platform_gaps
from tests.rows import found

D1, D2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
DAILY = "property_id bigint, event_date date, event_name string, count_total bigint, count_web bigint, " \
        "count_android bigint, count_ios bigint"
PLAN = "property_id bigint, event_name string, event_group string, event_description string, " \
       "platform_web boolean, platform_android boolean, platform_ios boolean"


def test_event_status_rules(spark):
    daily = spark.createDataFrame([
        (1, D1, "a", 3, 3, 0, 0), (1, D2, "a", 1, 0, 1, 0),   # published, web flag false in plan
        (1, D1, "b", 0, 0, 0, 0), (1, D2, "b", 0, 0, 0, 0),   # published, silent, NULL android flag
        (1, D1, "u", 2, 0, 0, 2), (1, D2, "u", 0, 0, 0, 0),   # unpublished
    ], DAILY)
    plan = spark.createDataFrame([(1, "a", "G", "line\\nnext", False, True, None),
                                  (1, "b", "G", "d", True, None, False)], PLAN)
    got = {r.event_name: r for r in event_status(daily, plan).collect()}
    a, b, u = got["a"], got["b"], got["u"]
    assert a.status == "Documented and Data" and a.event_description == "line\nnext"
    assert (a.platform_web, a.platform_android, a.platform_ios) == (False, True, False)   # NULL flag: sent data?
    assert (a.first_seen_web, a.last_seen_total, a.first_seen_ios) == (D1, D2, None)
    assert b.status == "Documented no Data" and (b.platform_web, b.platform_android, b.platform_ios) == (True, None, False)
    assert b.count_total == 0 and b.first_seen_total is None
    assert u.status == "Not Documented" and u.event_group is None and u.event_description == "Not Documented"
    assert (u.platform_web, u.platform_android, u.platform_ios) == (False, False, True)
    gaps = {(r.event_name, r.platform, r.gap) for r in platform_gaps(event_status(daily, plan), plan).collect()}
    assert gaps == {("a", "WEB", "undeclared_data"), ("b", "WEB", "declared_silent")}


def test_data_without_a_plan_flag_is_undeclared(spark):
    daily = spark.createDataFrame([(1, D1, "a", 3, 0, 0, 3)], DAILY)
    plan = spark.createDataFrame([(1, "a", "G", "d", None, False, None)], PLAN)
    gaps = platform_gaps(event_status(daily, plan), plan).collect()
    assert [(r.platform, r.gap, r.event_count) for r in gaps] == [("IOS", "undeclared_data", 3)]


def test_line_breaks_of_group_and_description_are_unescaped(spark):
    daily = spark.createDataFrame([(1, D1, "a", 1, 1, 0, 0)], DAILY)
    plan = spark.createDataFrame([(1, "a", "Shop\\nCart", "one\\r\\ntwo\\nthree", True, None, None)], PLAN)
    row = event_status(daily, plan).first()
    assert (row.event_group, row.event_description) == ("Shop\nCart", "one\ntwo\nthree")


def test_the_status_over_all_events_counts_rows_that_are_not_kept(spark):
    """The parameter's only values come without a platform, so the event that has them gets no row."""
    keys = "property_id bigint, event_name string, parameter_name string, parameter_scope string"
    counts = ", ".join(f"count_{c} bigint" for c in ("total", "web", "android", "ios"))
    observed = spark.createDataFrame([(1, D1, "nowhere", "p", "EVENT", 5, 0, 0, 0), (1, D1, "silent", "q", "EVENT", 1, 1, 0, 0)],
                                     keys.replace("event_name", "event_date date, event_name") + ", " + counts)
    expected = spark.createDataFrame([(1, "silent", "p", "EVENT", False)], keys + ", is_global boolean")
    dictionary = spark.createDataFrame([(1, "p", "EVENT", "P", True, None, None)],
                                       "property_id bigint, parameter_name string, parameter_scope string, parameter_display_name string, "
                                       "platform_web boolean, platform_android boolean, platform_ios boolean")
    rows = parameter_status(observed, expected, dictionary, expected)
    assert {(r.event_name, r.parameter_name, r.status, r.status_aggregated) for r in rows.collect()} == {
        ("silent", "p", "Documented no Data", "Documented and Data"), ("silent", "q", "Not Documented", "Not Documented")}


KEYS = "property_id bigint, event_name string, parameter_name string, parameter_scope string"
COUNTS = "count_total bigint, count_web bigint, count_android bigint, count_ios bigint"


def test_expected_parameters_without_data_get_one_row(spark):
    expected = spark.createDataFrame([(1, "a", "seen", "EVENT", True), (1, "a", "silent", "EVENT", False)], KEYS + ", is_global boolean")
    observed = spark.createDataFrame([(1, D1, "a", "seen", "EVENT", 2, 2, 0, 0), (1, D2, "a", "seen", "EVENT", 1, 1, 0, 0), (1, D1, "a", "seen", "USER", 3, 3, 0, 0)],
                                     f"{KEYS.replace('event_name', 'event_date date, event_name')}, {COUNTS}")
    assert found(expected_vs_observed(expected, observed, D2), "parameter_name", "parameter_scope", "event_date", "expected", "is_global", "count_total") == [
        ("seen", "EVENT", D1, True, True, 2), ("seen", "EVENT", D2, True, True, 1), ("seen", "USER", D1, False, False, 3), ("silent", "EVENT", D2, True, False, 0)]


def test_silent_parameters_are_kept_if_a_platform_is_documented_and_item_ones_if_listed(spark):
    silent = [("p", "EVENT"), ("no_flag", "EVENT"), ("unknown", "EVENT"), ("own", "ITEM"), ("global", "ITEM")]
    expected = spark.createDataFrame([(1, "a", n, s, n == "global") for n, s in silent], KEYS + ", is_global boolean")
    observed = spark.createDataFrame([(1, D1, "a", "global", "USER", 2, 0, 2, 0)], f"{KEYS.replace('event_name', 'event_date date, event_name')}, {COUNTS}")
    dictionary = spark.createDataFrame([(1, n, s, n, None if n == "no_flag" else True, None, None) for n, s in [*silent, ("global", "USER")] if n != "unknown"],
                                       "property_id bigint, parameter_name string, parameter_scope string, parameter_display_name string, "
                                       "platform_web boolean, platform_android boolean, platform_ios boolean")
    rows = parameter_status(observed, expected, dictionary, expected.where("NOT is_global"))
    assert found(rows, "parameter_name", "parameter_scope", "status", "is_global", "platform_web", "platform_android", "platform_ios") == [
        ("global", "USER", "Documented and Data", False, True, True, False), ("own", "ITEM", "Documented no Data", False, True, False, False),
        ("p", "EVENT", "Documented no Data", False, True, False, False)]
