"""Change details, text search over all documentation, repeated rows and enriched events."""

from __future__ import annotations

import datetime as dt

from planwatch.operators.anomaly import count_days_fired
from planwatch.operators.counts import repeated_rows
from planwatch.operators.reports import documentation_search
from planwatch.streaming.jobs import enriched_events
from tests.rows import event, kv, log_df

CHANGES = ("property_id bigint, id string, changeTime string, userActorEmail string, "
           "changes array<struct<action:string,resource:string,resourceBeforeChange:string,resourceAfterChange:string>>")


def test_search_finds_each_record_once_in_any_letter_case(spark):
    day, early = dt.date(2026, 12, 5), dt.date(2026, 11, 5)
    parameters = spark.createDataFrame(
        [(1, "ÉTÉ_id", "été", "été", "EVENT", day), (1, "other", None, None, "EVENT", day), (1, "été", None, None, "USER", early)],
        "property_id bigint, parameter_name string, parameter_display_name string, event_name string, parameter_scope string, last_seen_total date")
    anomalies = spark.createDataFrame([(1, "x", "l'été", None, "WEB", day)],
                                      "property_id bigint, name string, event_name string, parameter_scope string, platform string, event_date date")
    notes = spark.createDataFrame([(1, "n1", "Soldes d'ÉTÉ", day), (1, "n2", None, day), (1, "n3", "%", day)],
                                  "property_id bigint, annotation_id string, description string, start_date date")
    found = lambda text: sorted((r.source, r.name) for r in documentation_search(
        parameters, anomalies, notes, text, dt.date(2026, 12, 1), dt.date(2026, 12, 30)).collect())
    assert found("Été") == found("éTÉ") == [("annotation", "n1"), ("anomaly", "x"), ("parameter", "ÉTÉ_id")]
    assert found("%") == [("annotation", "n3")]


def test_repeated_rows_differ_in_no_column(spark):
    same = event("20261201", "a", params=[kv("k", "x"), kv("l", i=1)])
    rows = [same, same, same, event("20261201", "a", params=[kv("l", i=1), kv("k", "x")]), event("20261201", "b"),
            event("20261201", "b", device=None), event("20261201", None), event("20261201", None)]
    found = {r.event_name: tuple(r)[3:] for r in repeated_rows(log_df(spark, rows)).collect()}
    assert found == {"a": (4, 2, 2, 3), None: (2, 1, 1, 2)}


def test_days_fired_counts_one_event_on_one_platform(spark):
    rows = spark.createDataFrame([(1, "a", "WEB", 1), (1, "a", "WEB", 2), (1, "a", "IOS", 2)],
                                 "property_id bigint, event_name string, platform string, day int")
    assert sorted((r.platform, r.day, r.days_fired) for r in count_days_fired(rows).collect()) == [("IOS", 2, 1), ("WEB", 1, 2), ("WEB", 2, 2)]


def test_enrichment_goes_on_where_it_ended(spark, sf0001, tmp_path):
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    spark.read.parquet(f"{sf0001}/plan_events.parquet").write.parquet(str(tables / "plan_events.parquet"))
    for names in (["a", None], ["a"]):
        log_df(spark, [event("20261201", n) for n in names]).write.mode("append").parquet(str(tables / "event_log.parquet"))
        rows = enriched_events(spark, str(tables), state).collect()
    assert [(r.event_group, r.event_params[-1].key) for r in rows] == [("not-documented", "event_group")] * 3
