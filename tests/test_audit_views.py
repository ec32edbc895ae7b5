"""Reports over audit results, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from planwatch.config import DOCUMENTED_AND_DATA, DOCUMENTED_NO_DATA, NOT_DOCUMENTED
from planwatch.operators import reports as rp
from tests.rows import found

D1, D2, D3 = (dt.date(2026, 12, d) for d in (1, 2, 3))
EVENTS = ("property_id bigint, event_name string, status string, count_total bigint, platform_web boolean, platform_android boolean, "
          "platform_ios boolean, last_seen_total date")
PARAMETERS = ("property_id bigint, event_name string, parameter_name string, parameter_scope string, status string, status_aggregated string, "
              "count_total bigint, first_seen_total date, last_seen_total date")
COUNTS = "count_total bigint, count_web bigint, count_android bigint, count_ios bigint"


def audited_events(spark):
    return spark.createDataFrame([
        (1, "a", DOCUMENTED_AND_DATA, 5, True, False, None, D3), (1, "b", DOCUMENTED_AND_DATA, 7, None, True, True, D2),
        (1, "c", DOCUMENTED_NO_DATA, 0, True, True, True, None), (2, "a", NOT_DOCUMENTED, 1, True, False, False, D1)], EVENTS)


def audited_parameters(spark):
    return spark.createDataFrame([
        (1, "a", "p", "EVENT", DOCUMENTED_AND_DATA, DOCUMENTED_AND_DATA, 5, D2, D2), (1, "b", "p", "EVENT", DOCUMENTED_NO_DATA, DOCUMENTED_AND_DATA, 2, D1, D3),
        (1, "a", "p", "ITEM", NOT_DOCUMENTED, NOT_DOCUMENTED, 1, D2, D2), (1, "a", "pI", "TEM", NOT_DOCUMENTED, NOT_DOCUMENTED, 0, None, None),
        (1, "gone", "q", "EVENT", NOT_DOCUMENTED, NOT_DOCUMENTED, 1, D1, D1), (2, "a", "p", "EVENT", NOT_DOCUMENTED, NOT_DOCUMENTED, 4, D1, D1)], PARAMETERS)


def test_coverage_counts_events_volume_and_pairs(spark):
    assert found(rp.event_coverage(audited_events(spark)), "property_id", "status", "event_count", "volume") == [
        (1, None, 3, 12), (1, DOCUMENTED_AND_DATA, 2, 12), (1, DOCUMENTED_NO_DATA, 1, 0), (2, None, 1, 1), (2, NOT_DOCUMENTED, 1, 1)]
    # A name and scope that read alike when written together are different pairs.
    assert found(rp.parameter_coverage(audited_parameters(spark)).where("property_id = 1"), "parameter_scope", "status_aggregated", "parameter_count") == [
        (None, DOCUMENTED_AND_DATA, 1), (None, NOT_DOCUMENTED, 3), ("EVENT", DOCUMENTED_AND_DATA, 1), ("EVENT", NOT_DOCUMENTED, 1),
        ("ITEM", NOT_DOCUMENTED, 1), ("TEM", NOT_DOCUMENTED, 1)]


def test_catalogs_show_marks_ages_and_labels(spark):
    assert found(rp.event_catalog(audited_events(spark), D3), "property_id", "event_name", "web_mark", "android_mark", "ios_mark", "days_since_seen", "last_seen_label") == [
        (1, "a", "✔", "", "", 0, "0 days ago"), (1, "b", "", "✔", "✔", 1, "1 day ago"), (1, "c", "✔", "✔", "✔", None, None), (2, "a", "✔", "", "", 2, "2 days ago")]
    listed = rp.parameter_catalog(audited_parameters(spark), D3).where("property_id = 1")
    assert found(listed, "parameter_name", "parameter_scope", "count_total", "first_seen", "last_seen", "last_seen_label", "event_count", "event_label") == [
        ("p", "EVENT", 7, D1, D3, "0 days ago", 2, "Multiple Event Names Selected"), ("p", "ITEM", 1, D2, D2, "1 day ago", 1, "Event Name: a"),
        ("pI", "TEM", 0, None, None, None, 1, "Event Name: a"), ("q", "EVENT", 1, D1, D1, "2 days ago", 1, "Event Name: gone")]


def test_events_stand_beside_their_parameters_and_images(spark):
    view = rp.event_parameter_view(audited_events(spark), audited_parameters(spark))
    assert found(view, "property_id", "event_name", "event_count_total", "parameter_name", "parameter_scope", "parameter_count_total") == [
        (1, "a", 5, "p", "EVENT", 5), (1, "a", 5, "p", "ITEM", 1), (1, "a", 5, "pI", "TEM", 0), (1, "b", 7, "p", "EVENT", 2), (1, "c", 0, None, None, None),
        (2, "a", 1, "p", "EVENT", 4)]
    images = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "A", "x"), (2, "b", "x")], "property_id bigint, event_name string, image_url string")
    assert found(rp.event_image_view(images, audited_events(spark)), "event_name", "image_url", "status") == [
        ("a", "x", DOCUMENTED_AND_DATA), ("a", "y", DOCUMENTED_AND_DATA)]


def test_trends_keep_one_row_a_day(spark):
    daily = spark.createDataFrame([(1, D1, "a", 2, 1, 1, 0), (1, D2, "a", 0, 0, 0, 0), (1, D1, "new", 1, 1, 0, 0)], "property_id bigint, event_date date, event_name string, " + COUNTS)
    assert found(rp.event_trend(daily, audited_events(spark)), "event_date", "event_name", "count_total", "count_android", "status", "platform_web") == [
        (D1, "a", 2, 1, DOCUMENTED_AND_DATA, True), (D2, "a", 0, 0, DOCUMENTED_AND_DATA, True)]
    counts = spark.createDataFrame([(1, D1, "a", "p", "EVENT", 2, 2, 0, 0), (1, D1, "b", "p", "EVENT", 1, 1, 0, 0), (1, D2, "a", "p", "EVENT", 9, 9, 0, 0), (1, D1, "b", "q", "EVENT", 1, 1, 0, 0)],
                                   "property_id bigint, event_date date, event_name string, parameter_name string, parameter_scope string, " + COUNTS)
    trend = rp.parameter_trend(counts, audited_parameters(spark), anomalies(spark))
    assert found(trend, "event_date", "event_name", "parameter_name", "count_total", "anomalies.platform", "anomalies.event_name") == [
        (D1, "a", "p", 2, ["IOS", "WEB", "WEB"], ["b", "a", "b"]), (D1, "b", "p", 1, ["IOS", "WEB", "WEB"], ["b", "a", "b"]), (D2, "a", "p", 9, [], [])]


def anomalies(spark):
    row = lambda day, platform, name, event, kind="parameter", scope="EVENT", upper=3.0: (1, day, platform, name, kind, 4, 2.0, 1.0 if event == "a" else 0.5, scope, event, upper, 1.0)
    return spark.createDataFrame(
        [row(D1, "WEB", "p", "b"), row(D1, "WEB", "p", "a"), row(D1, "IOS", "p", "b"), row(D2, "WEB", "p", "a", scope="USER"),
         row(D2, "WEB", "p", "p", "event", None, None), row(D1, "WEB", "a", "a", "event", None, None)],
        "property_id bigint, event_date date, platform string, name string, type string, actual_count bigint, expected_count double, net_change_percentage double, "
        "parameter_scope string, event_name string, upper_bound double, lower_bound double")


def test_anomaly_sums_take_both_types_of_a_name_together(spark):
    rows = [tuple(r)[1:] for r in rp.anomaly_summary(anomalies(spark)).collect()]
    assert rows == [(D1, "p", 3, 2 / 3, 12, 6.0, 9.0, 3.0), (D1, "a", 1, 1.0, 4, 2.0, None, 1.0), (D2, "p", 2, 0.75, 8, 4.0, 3.0, 2.0)]


def test_the_audit_is_searched_as_plain_text_with_filters(spark):
    rows = audited_events(spark).selectExpr("*", "IF(event_name = 'c', '100% Shop', NULL) event_group", "concat('About ', event_name, '.') event_description")
    hits = lambda text, **kw: found(rp.audit_search(rows, text, **kw), "property_id", "event_name")
    assert hits("ABOUT A.") == [(1, "a"), (2, "a")] and hits("% s") == [(1, "c")] and hits("_") == []
    assert hits("about", statuses=[NOT_DOCUMENTED, DOCUMENTED_NO_DATA]) == [(1, "c"), (2, "a")]
    assert hits("about", seen_from=D2) == [(1, "a"), (1, "b")] and hits("about", seen_from=D1, seen_to=D2) == [(1, "b"), (2, "a")]


def test_links_encode_names_like_a_form(spark):
    rows = spark.createDataFrame([(1, "a b&é~*", "p/+", None)], "property_id bigint, event_name string, parameter_name string, parameter_scope string")
    row = rp.with_links(rows, "https://r.example/e?event={event}", "{name}&{scope}&{event}", "fixed").first()
    assert (row.event_link, row.pair_link, row.parameter_link) == ("https://r.example/e?event=a+b%26%C3%A9%7E*", "p%2F%2B&&a+b%26%C3%A9%7E*", "fixed")


def test_the_health_of_a_property_counts_each_parameter_once(spark):
    gaps = spark.createDataFrame([(1, "a", "WEB"), (1, "a", "IOS"), (1, "b", "WEB")], "property_id bigint, event_name string, platform string")
    rows = rp.property_health(audited_events(spark), audited_parameters(spark), anomalies(spark), gaps, (D2, D3))
    assert found(rows, "*") == [(1, 2, 1, 0, 3, 2, 2), (2, 0, 0, 1, 1, 0, 0)]
