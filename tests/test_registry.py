"""Naming rules, and merging the plan with what is registered or observed, on made-up rows."""

from __future__ import annotations

from planwatch.operators.registry import (
    DISPLAY_NAME_LANGUAGES, definition_changes, display_name_mismatches, event_name_violations, key_event_changes, merge_definitions,
    merge_key_events, parameter_violations, refresh_plan)
from tests.rows import found

SHEET = "row_id bigint, property_id bigint, parameter_name string, parameter_scope string, parameter_display_name string, parameter_description string"


def test_display_names_follow_the_pattern_of_their_language(spark):
    names = ["Item Id", "Størrelse", "Value (€)", "a_ b\t c", "été", "tail ", "new\n", "_" * 5000 + "!", None]
    rows = spark.createDataFrame([(i, 1, "p", "EVENT", n, None) for i, n in enumerate(names)], SHEET)
    found = {(r.row_id, r.pattern) for r in display_name_mismatches(rows, DISPLAY_NAME_LANGUAGES).collect()}
    assert {i for i, p in found if p == "english"} == {1, 2, 4, 5, 6, 7}
    assert {i for i, p in found if p == "any_language"} == {2, 5, 6, 7}
    rule = {r.row_id for r in parameter_violations(rows, DISPLAY_NAME_LANGUAGES["any_language"]).collect() if r.rule == "display_name_pattern"}
    assert rule == {2, 5, 6, 7}


def test_registration_rules(spark):
    rows = spark.createDataFrame([(1, 1, "a" * 24, "USER", "A", None), (2, 1, "a" * 25, "USER", "A", "x" * 151), (3, 1, "a" * 25, "EVENT", "A", "x" * 150),
                                  (4, 1, "1st", "EVENT", "A" * 83, None), (5, 1, None, "ITEM", None, None)], SHEET)
    assert {(r.row_id, r.rule) for r in parameter_violations(rows).collect()} == {
        (2, "name_length"), (2, "description_length"), (4, "name_pattern"), (4, "display_name_length"), (5, "name_missing"), (5, "display_name_missing")}


def test_event_names(spark):
    names = ["ok_1", "ok_1", "Shop", "", None, None, "a" * 40, "a" * 41, "été"]
    rows = spark.createDataFrame([*((i, 1, n) for i, n in enumerate(names)), (20, 2, "ok_1")], "row_id bigint, property_id bigint, event_name string")
    long = [(3, "name_length"), (4, "name_length"), (5, "name_length"), (7, "name_length")]
    copies = [(0, "duplicate_name"), (1, "duplicate_name")]
    assert found(event_name_violations(rows), "row_id", "rule") == sorted([*long, *copies, (2, "not_snake_case"), (3, "not_snake_case"), (8, "not_snake_case")])
    assert found(event_name_violations(rows, snake_case=False), "row_id", "rule") == sorted([*long, *copies])


DICTIONARY = ("row_id bigint, property_id bigint, parameter_name string, parameter_scope string, parameter_type string, parameter_display_name string, "
              "parameter_description string, parameter_format string, restricted_metric_type string, disallow_ads_personalization boolean, "
              "resource_name string, selected boolean")
DEFINITIONS = ("property_id bigint, kind string, parameter_name string, parameter_scope string, resource_name string, display_name string, "
               "description string, measurement_unit string, disallow_ads_personalization boolean")


def test_registered_definitions_are_merged_into_the_dictionary(spark):
    rows = spark.createDataFrame([
        (1, 1, "p", "EVENT", "Dimension", "Plan", "plan", "text", None, False, "old", True),
        (2, 1, "p", "EVENT", "Dimension", "Plan", "plan", "text", None, False, "old", False),
        (3, 1, "p", "USER", "Dimension", "Plan", "plan", "text", None, None, "mine", True),
        (4, 1, "p", "EVENT", "Metric", "Plan", "plan", "text", None, None, None, None),
        (5, 2, "p", "EVENT", "Dimension", "Plan", "plan", "text", None, None, None, True)], DICTIONARY)
    registry = spark.createDataFrame([(1, "customDimension", "p", "EVENT", "r/1", "Registered", None, None, True),
                                      (1, "customMetric", "m", "EVENT", "r/2", "Metric", "m", "CURRENCY", None)], DEFINITIONS)
    merged = merge_definitions(rows, registry)
    assert found(merged, "row_id", "origin", "parameter_type", "parameter_display_name", "parameter_description", "parameter_format",
                 "disallow_ads_personalization", "resource_name") == [
        (None, "registry", "Metric", "Metric", "m", "CURRENCY", None, "r/2"),
        (1, "plan", "Dimension", "Registered", None, None, True, "r/1"), (2, "plan", "Dimension", "Plan", "plan", "text", False, "r/1"),
        (3, "plan", "Dimension", "Plan", "plan", "text", None, "mine"), (4, "plan", "Metric", "Plan", "plan", "text", None, None),
        (5, "plan", "Dimension", "Plan", "plan", "text", None, None)]


def test_requests_for_selected_dictionary_rows(spark):
    row = lambda i, name, kind="Dimension", unit=None, display="Name", selected=True: (
        i, 1, name, "EVENT", kind, display, "d", unit, "COST_DATA, REVENUE_DATA", None, None, selected)
    rows = spark.createDataFrame([
        row(1, "fresh"), row(2, "known"), row(3, "1bad"), row(4, "known_bad", display=None), row(5, "known", selected=False),
        row(6, "price", "Metric", "CURRENCY"), row(7, "cost", "Metric", "CURRENCY"), row(8, "size", "Metric", "FEET"), row(9, "tax", "Metric", "CURRENCY")], DICTIONARY)
    registry = spark.createDataFrame([(1, k, n, "EVENT", "r/" + n, n, None, u, None) for k, n, u in (
        ("customDimension", "known", None), ("customDimension", "known_bad", None), ("customMetric", "cost", "CURRENCY"),
        ("customMetric", "tax", "STANDARD"), ("customDimension", "size", None))], DEFINITIONS)
    both = ["COST_DATA", "REVENUE_DATA"]
    assert found(definition_changes(rows, registry), "action", "row_id", "resource_name", "parameter_scope", "measurement_unit", "restricted_metric_type") == [
        ("archive", 2, "r/known", "EVENT", None, None), ("archive", 4, "r/known_bad", "EVENT", None, None), ("archive", 7, "r/cost", "EVENT", None, None),
        ("archive", 9, "r/tax", "EVENT", None, None), ("create", 1, None, "EVENT", None, None), ("create", 6, None, "EVENT", "CURRENCY", both),
        ("create", 8, None, "EVENT", "FEET", None), ("update", 2, "r/known", "EVENT", None, None), ("update", 7, "r/cost", None, None, None),
        ("update", 9, "r/tax", "EVENT", "CURRENCY", both)]


def test_key_events_are_merged_and_requested(spark):
    rows = spark.createDataFrame([
        (1, 1, "a", None, None, "old", True), (2, 1, "b", False, "ONCE_PER_EVENT", None, False), (3, 1, "c", True, None, None, True),
        (4, 1, "d", True, "ONCE_PER_SESSION", None, True), (5, 2, "a", None, None, None, True), (6, 1, None, True, None, None, None)],
        "row_id bigint, property_id bigint, event_name string, key_event boolean, key_event_counting string, resource_name string, selected boolean")
    registry = spark.createDataFrame([(1, n, "k/" + n, "ONCE_PER_SESSION") for n in "abdz"],
                                     "property_id bigint, event_name string, resource_name string, counting_method string")
    assert found(merge_key_events(rows, registry), "row_id", "origin", "event_name", "key_event", "key_event_counting", "resource_name") == [
        (None, "registry", "z", True, "ONCE_PER_SESSION", "k/z"), (1, "plan", "a", True, "ONCE_PER_SESSION", "k/a"),
        (2, "plan", "b", False, "ONCE_PER_EVENT", "k/b"), (3, "plan", "c", True, None, None), (4, "plan", "d", True, "ONCE_PER_SESSION", "k/d"),
        (5, "plan", "a", None, None, None), (6, "plan", None, True, None, None)]
    assert found(key_event_changes(rows, registry), "action", "row_id", "resource_name", "counting_method") == [
        ("create", 3, None, "ONCE_PER_EVENT"), ("delete", 1, "k/a", None), ("delete", 4, "k/d", None), ("unmark", 1, "k/a", None),
        ("unmark", 4, "k/d", None), ("update", 4, "k/d", "ONCE_PER_SESSION")]


def test_observed_totals_and_platforms_return_to_the_plan(spark):
    flags = ("platform_web", "platform_android", "platform_ios")
    rows = spark.createDataFrame([(1, 1, "a", True, True, None, None), (2, 1, "a", False, False, None, True), (3, 1, "b", True, True, False, None)],
                                 "row_id bigint, property_id bigint, event_name string, selected boolean, " + ", ".join(f"{c} boolean" for c in flags))
    inventory = spark.createDataFrame([(1, "a", 7, ["IOS"]), (1, "new", 2, ["ANDROID", "WEB"]), (2, "b", 1, [])],
                                      "property_id bigint, event_name string, event_count bigint, platforms array<string>")
    assert found(refresh_plan(rows, inventory), "row_id", "property_id", "event_name", "observed_count", *flags) == [
        (None, 1, "new", 2, True, True, False), (None, 2, "b", 1, False, False, False),
        (1, 1, "a", 7, False, False, True), (2, 1, "a", 7, False, None, True), (3, 1, "b", None, True, False, None)]
