"""Log feeds in day folders and behind file URLs, the audit day, first-seen days and enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from planwatch.operators.incremental import restore_first_seen
from planwatch.plans.audit import audit_day
from planwatch.sources.tables import AuditTables
from planwatch.streaming.operators import enrich_events
from tests.rows import event, kv, log_df


def test_day_folders_and_file_urls_give_the_same_feeds(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("PLANWATCH_AS_OF", raising=False)
    rows = log_df(spark, [event("20261227", "a"), event("20261228", "b")])
    rows.write.partitionBy("event_date").parquet(str(tmp_path / "event_log.parquet"))
    log_df(spark, [event("20261229", "c")]).write.parquet(str(tmp_path / "intraday_log.parquet"))
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        tables = AuditTables(spark, folder)
        assert {r.event_date for r in tables.event_log.collect()} == {"20261227", "20261228"}
        assert tables.intraday_log is not None and tables.fresh_log is None
        assert audit_day(tables) == dt.date(2026, 12, 29)
    monkeypatch.setenv("PLANWATCH_AS_OF", "2026-12-30")
    assert audit_day(tables) == dt.date(2026, 12, 30)


def test_a_returning_parameter_keeps_its_first_day_over_all_platforms(spark):
    names = "property_id bigint, event_name string, parameter_name string, parameter_scope string, "
    days = ", ".join(f"first_seen_{p} date" for p in ("total", "web", "android", "ios"))
    new, old = dt.date(2026, 12, 29), dt.date(2026, 11, 5)
    status = spark.createDataFrame([(1, "e", "p", "EVENT", "Not Documented", new, new, None, None)], names + "status string, " + days)
    ledger = spark.createDataFrame([(1, "p", "EVENT", "WEB", old)],
                                   "property_id bigint, parameter_name string, parameter_scope string, platform string, first_seen_date date")
    row = restore_first_seen(status, ledger, None).first()
    assert (row.first_seen_total, row.first_seen_web, row.first_seen_android) == (old, old, None)


def test_enriched_events_keep_parameters_without_a_key(spark):
    events = log_df(spark, [event("20261220", "a", params=[kv(None, "x"), kv("event_group", "old")])])
    lookup = spark.createDataFrame([(1, "a", "Shop")], "property_id bigint, event_name string, event_group string")
    params = enrich_events(events, lookup).first().event_params
    assert [(p.key, p.value.string_value) for p in params] == [(None, "x"), ("event_group", "Shop")]
