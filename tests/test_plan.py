"""Operators on the tracking plan alone, on small made-up sheets."""

from __future__ import annotations

import pytest

from planwatch.config import GLOBAL_EVENT
from planwatch.operators import plan as pl
from planwatch.operators.registry import lookup_records
from tests.rows import found

EVENTS = ("row_id bigint, property_id bigint, event_name string, event_group string, event_description string, "
          "platform_web boolean, platform_android boolean, platform_ios boolean, event_parameters array<string>, "
          "item_parameters array<string>, user_parameters array<string>, image_urls array<string>, edited_at timestamp")
PARAMETERS = ("row_id bigint, property_id bigint, parameter_name string, parameter_scope string, parameter_group string, "
              "parameter_display_name string, parameter_description string, platform_web boolean, platform_android boolean, platform_ios boolean")
EDGE = ("property_id", "event_name", "parameter_name", "parameter_scope")


def events(spark, *rows):
    """Complete web events unless a row says otherwise."""
    base = {"property_id": 1, "event_group": "g", "event_description": "d", "platform_web": True, "event_parameters": [],
            "item_parameters": [], "user_parameters": [], "image_urls": []}
    names = [c.split()[0] for c in EVENTS.split(", ")]
    return spark.createDataFrame([tuple({"row_id": i, **base, **r}.get(c) for c in names) for i, r in enumerate(rows, 1)], EVENTS)


def dictionary(spark, *rows):
    """Complete web parameters of scope EVENT unless a row says otherwise."""
    base = {"property_id": 1, "parameter_scope": "EVENT", "parameter_group": "g", "parameter_display_name": "n",
            "parameter_description": "d", "platform_web": True}
    names = [c.split()[0] for c in PARAMETERS.split(", ")]
    return spark.createDataFrame([tuple({"row_id": i, **base, **r}.get(c) for c in names) for i, r in enumerate(rows, 1)], PARAMETERS)


@pytest.fixture(scope="module")
def sheet(spark):
    return events(
        spark, {"event_name": "a", "event_parameters": ["p", "gone", "q", "p"], "item_parameters": ["p"]},
        {"event_name": "a", "event_parameters": ["later"]},
        {"event_name": GLOBAL_EVENT, "event_parameters": ["q", "all"], "user_parameters": ["u"]},
        {"event_name": "b", "platform_web": False}, {"event_name": "c", "event_description": None, "event_parameters": ["p"]},
        {"event_name": "a", "property_id": 2, "event_parameters": ["p"]}, {"event_name": None, "event_parameters": ["x"]})


@pytest.fixture(scope="module")
def known(spark):
    return dictionary(spark, {"parameter_name": "q"}, {"parameter_name": "p"}, {"parameter_name": "all"},
                      {"parameter_name": "u", "parameter_scope": "USER"}, {"parameter_name": "unused"}, {"parameter_name": "later"},
                      {"parameter_name": "x"}, {"parameter_name": "P"})


def test_references_need_a_dictionary_row_of_the_same_name_scope_and_property(sheet, known):
    assert found(pl.dangling_references(sheet, known), *EDGE) == [(1, "a", "gone", "EVENT"), (1, "a", "p", "ITEM"), (2, "a", "p", "EVENT")]
    kept = {r.row_id: (r.event_parameters, r.item_parameters, r.user_parameters) for r in pl.prune_references(sheet, known).collect()}
    assert kept == {1: (["p", "q", "p"], [], []), 2: (["later"], [], []), 3: (["q", "all"], [], ["u"]), 4: ([], [], []), 5: (["p"], [], []),
                    6: ([], [], []), 7: (["x"], [], [])}


def test_only_complete_rows_are_published_and_the_first_copy_of_a_name_counts(sheet, known):
    published = pl.publish_plan(sheet, known)
    assert found(published, "row_id") == [(1,), (2,), (3,), (6,)]
    assert found(pl.published_events(published), "row_id") == [(1,), (6,)]
    assert found(pl.plan_edges(published), *EDGE) == [
        (1, "a", "p", "EVENT"), (1, "a", "q", "EVENT"), (1, GLOBAL_EVENT, "all", "EVENT"), (1, GLOBAL_EVENT, "q", "EVENT"), (1, GLOBAL_EVENT, "u", "USER")]


def test_global_parameters_belong_to_every_event_of_their_property(spark, sheet, known):
    seen = spark.createDataFrame([(1, "a"), (1, "z"), (1, "z"), (2, "a"), (1, GLOBAL_EVENT)], "property_id bigint, event_name string")
    expanded = pl.expand_globals(pl.plan_edges(pl.publish_plan(sheet, known)), seen)
    assert found(expanded, *EDGE, "is_global") == [
        (1, "a", "all", "EVENT", True), (1, "a", "p", "EVENT", False), (1, "a", "q", "EVENT", True), (1, "a", "u", "USER", True),
        (1, "z", "all", "EVENT", True), (1, "z", "q", "EVENT", True), (1, "z", "u", "USER", True)]


def test_the_matrix_marks_as_global_only_what_an_event_does_not_list_itself(sheet, known):
    assert found(pl.plan_matrix(sheet, known), *EDGE, "is_global") == [
        (1, "a", "all", "EVENT", True), (1, "a", "p", "EVENT", False), (1, "a", "q", "EVENT", False), (1, "a", "u", "USER", True),
        (1, "b", "all", "EVENT", True), (1, "b", "q", "EVENT", True), (1, "b", "u", "USER", True),
        (1, "c", "all", "EVENT", True), (1, "c", "p", "EVENT", False), (1, "c", "q", "EVENT", True), (1, "c", "u", "USER", True)]


def test_an_incomplete_first_copy_publishes_no_copy_of_a_parameter(spark):
    listed = spark.createDataFrame([(1, "a", n, "EVENT") for n in ("p", "q", "r", "s")], "property_id bigint, event_name string, parameter_name string, parameter_scope string")
    rows = dictionary(spark, {"parameter_name": "p"}, {"parameter_name": "p", "parameter_display_name": "second"},
                      {"parameter_name": "q", "parameter_group": None}, {"parameter_name": "q"}, {"parameter_name": "r", "platform_web": None},
                      {"parameter_name": "s", "platform_web": None, "platform_ios": True}, {"parameter_name": "p", "parameter_scope": "ITEM"},
                      {"parameter_name": "p", "property_id": 2}, {"parameter_name": "t"})
    assert found(pl.publishable_parameters(rows, listed), "row_id") == [(1,), (6,)]
    assert found(pl.unused_parameters(rows, listed), "row_id") == [(7,), (8,), (9,)]


def test_nested_lists_hold_each_name_once_by_code_point(spark):
    listed = spark.createDataFrame([(1, "a", n, s) for n, s in (("b", "EVENT"), ("B", "EVENT"), ("b", "EVENT"), ("é", "EVENT"), ("u", "USER"))],
                                   "property_id bigint, event_name string, parameter_name string, parameter_scope string")
    row, = pl.nest_edges(listed).collect()
    assert (row.event_parameters, row.item_parameters, row.user_parameters) == (["B", "b", "é"], [], ["u"])


def test_share_links_become_image_links(spark):
    host = "https://files.example.org"
    links = [f"{host}/file/d/ID1/view?usp=sharing", f"{host}/file/d/ID1/view", f"{host}/file/d/ID2", "https://x.example/file/d/ID3/view"]
    sheet = events(spark, {"event_name": "a", "image_urls": links}, {"event_name": "b", "image_urls": links[:1]}, {"event_name": "c"})
    assert found(pl.event_images(sheet, host + "/"), "event_name", "image_url") == [
        ("a", f"{host}/file/d/ID2"), ("a", f"{host}/uc?id=ID1"), ("a", links[3]), ("b", f"{host}/uc?id=ID1")]


def test_lookup_records_take_the_first_row_of_a_name_complete_or_not(sheet):
    assert found(lookup_records(sheet), "property_id", "event_name", "event_parameters") == [
        (1, "a", ["p", "gone", "q", "p"]), (1, "b", []), (1, "c", ["p"]), (1, GLOBAL_EVENT, ["q", "all"]), (2, "a", ["p"])]
