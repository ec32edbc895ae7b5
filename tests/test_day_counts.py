"""Counts shared by the runs of a replay, on made-up log rows."""

from __future__ import annotations

import datetime as dt

import pytest

from planwatch.operators import counts as ct
from planwatch.plans.day_counts import DayCounts
from planwatch.sources.log import resolve_feeds
from planwatch.sources.tables import AuditTables
from tests.rows import event, found, kv, log_df


def day(d: int) -> dt.date:
    return dt.date(2026, 12, d)


@pytest.fixture
def folder(spark, tmp_path):
    """Property 2 has no daily export of the third; the provisional rows of property 1 up to then are stale."""
    def visits(*rows):
        return log_df(spark, [event(f"2026120{d}", "visit", params=[kv("ga_session_id", i=7), kv(device, s="x")], device=device, prop=p)
                              for d, p, device in rows])

    visits((1, 1, "a"), (2, 1, "a"), (2, 2, "a"), (3, 1, "a")).write.parquet(str(tmp_path / "event_log.parquet"))
    visits((2, 1, "b"), (2, 1, "c"), (3, 1, "b"), (3, 1, "c"), (3, 2, "b"), (4, 1, "b"), (4, 1, "c")).write.parquet(
        str(tmp_path / "intraday_log.parquet"))
    spark.createDataFrame([(1, None, None, None)], "property_id bigint, events_exclusion string, parameters_exclusion string, "
                          "events_anomaly_exclusion string").write.parquet(str(tmp_path / "audit_settings.parquet"))
    return str(tmp_path)


def test_a_run_finds_the_counts_of_the_log_that_it_would_read(spark, folder):
    tables = AuditTables(spark, folder)
    shared = DayCounts(tables, day(1), day(5))
    for as_of in map(day, (2, 3, 4, 5)):
        start = as_of - dt.timedelta(days=1)
        log = resolve_feeds(tables.event_log, tables.intraday_log, as_of, start)
        for name, count in (("events", ct.event_daily_counts), ("parameters", ct.parameter_daily_counts)):
            once, each = shared.of_run(name, count, start, as_of), count(log)
            assert found(once, *each.columns) == found(each, *each.columns) != []
    assert [d for d in range(1, 6) if shared.is_late(day(d))] == [3, 4]
    past = shared.of_days("events", ct.event_daily_counts, [day(2), day(3)])
    assert found(past, "property_id", "event_date", "count_total") == [(1, day(2), 1), (1, day(3), 1), (2, day(2), 1)]
