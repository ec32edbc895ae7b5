"""Kinds of parameter values, misspelled events and corrected counts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from planwatch.operators.profile import count_corrections, misspelled_events, parameter_values
from planwatch.sources.log import with_day
from tests.rows import event, item, kv, log_df


def test_values_are_told_apart_by_kind(spark):
    values = [kv("p", " 12.5 "), kv("p", "-3"), kv("p", "1e3"), kv("p", "1e3"), kv("p", " (not set)"), kv("p", "\t"), kv("p"),
              kv("p", "text beside a number", i=1), kv("p", d=0.0), kv(None, "x")]
    log = log_df(spark, [event("20261201", None, params=values, items=[item([kv("p", "٣")]), item()])])
    dictionary = spark.createDataFrame([(1, "p", "EVENT", "Metric"), (2, "p", "ITEM", "Metric")],
                                       "property_id bigint, parameter_name string, parameter_scope string, parameter_type string")
    found = {r.parameter_scope: tuple(r)[3:] for r in parameter_values(log, dictionary).collect()}
    assert found == {"EVENT": ("Metric", 9, 2, 4, 3, 2, 3, 2), "ITEM": (None, 1, 0, 1, 0, 0, 1, 0)}


def test_misspelled_events_differ_in_case_and_separators_only(spark):
    day = dt.date(2026, 12, 1)
    status = spark.createDataFrame(
        [(1, "add_to_cart", "Documented no Data", 0, None), (1, "addToCart", "Not Documented", 5, day),
         (1, "Add-To Cart\n", "Not Documented", 2, day), (1, "add_to_cárt", "Not Documented", 9, day), (2, "addtocart", "Not Documented", 9, day),
         (1, "_", "Not Documented", 1, day), (1, "--", "Documented and Data", 1, day)],
        "property_id bigint, event_name string, status string, count_total bigint, last_seen_total date")
    assert sorted(tuple(r) for r in misspelled_events(status).collect()) == [
        (1, "Add-To Cart\n", "add_to_cart", 2, 0, day), (1, "addToCart", "add_to_cart", 5, 0, day)]


def test_only_days_in_both_feeds_are_corrected(spark):
    early = with_day(log_df(spark, [event("20261201", "a"), event("20261201", "gone"), event("20261202", "a"), event("20261201", "x")]))
    final = with_day(log_df(spark, [event("20261201", "a"), event("20261201", "a"), event("20261203", "a"), event("20261201", "b", platform="IOS")]))
    excluded = spark.createDataFrame([(1, "x")], "property_id bigint, event_name string")
    day = dt.date(2026, 12, 1)
    assert sorted(tuple(r) for r in count_corrections(early, final, excluded).collect()) == [
        (1, day, "a", "WEB", 1, 2, 1), (1, day, "b", "IOS", 0, 1, 1), (1, day, "gone", "WEB", 1, 0, -1)]
