"""Streamed counts: equal to the counts of all rows, whatever the order, split and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from planwatch.sources.log import read_event_log
from planwatch.sources.store import ResultStore
from planwatch.streaming import jobs, sink
from planwatch.streaming.operators import enforce_plan
from tests.rows import event, found, kv, log_df


@pytest.fixture
def feed(spark, sf0001, tmp_path):
    """A folder of tables without settings for property 1, and a function that adds rows to its log."""
    folder = tmp_path / "tables"
    spark.read.parquet(f"{sf0001}/audit_settings.parquet").where("false").write.parquet(str(folder / "audit_settings.parquet"))

    def arrive(*rows):
        log_df(spark, list(rows)).coalesce(1).write.mode("append").parquet(str(folder / "event_log.parquet"))
    return str(folder), arrive


def visit(day, session, device="d1", **kw):
    return event(day, "a", params=[kv("ga_session_id", i=session)], device=device, **kw)


def test_rows_months_late_count_once_after_a_restart(spark, feed, tmp_path):
    tables, arrive = feed
    state = {job: str(tmp_path / job.__name__) for job in (jobs.stream_event_daily_counts, jobs.stream_session_counts,
                                                           jobs.stream_parameter_daily_counts, jobs.stream_new_names)}
    found = lambda job: sorted(tuple(r) for r in job(spark, tables, folder=state[job]).collect())
    new, old = dt.date(2026, 12, 20), dt.date(2026, 9, 1)
    arrive(visit("20261220", 1), visit("20261220", 1), visit("20260901", 7))
    assert found(jobs.stream_event_daily_counts) == [(1, old, "a", 1, 1, 0, 0), (1, new, "a", 2, 2, 0, 0)]
    assert found(jobs.stream_session_counts) == [(1, old, "WEB", 1), (1, new, "WEB", 1)]
    assert len(found(jobs.stream_new_names)) == 1
    arrive(visit("20260901", 7), visit("20260901", 8, platform="IOS"), event("20260901", None))
    for _ in range(2):                                              # the second call finds nothing new
        assert found(jobs.stream_event_daily_counts) == [(1, old, "a", 3, 2, 0, 1), (1, new, "a", 2, 2, 0, 0)]
        assert found(jobs.stream_session_counts) == [(1, old, "IOS", 1), (1, old, "WEB", 1), (1, new, "WEB", 1)]
        assert found(jobs.stream_parameter_daily_counts) == [(1, old, "a", "ga_session_id", "EVENT", 3, 2, 0, 1),
                                                             (1, new, "a", "ga_session_id", "EVENT", 2, 2, 0, 0)]
        assert [r[:3] for r in found(jobs.stream_new_names)] == [(1, "a", "IOS"), (1, "a", "WEB")]


def test_late_rows_take_back_an_anomaly(spark, feed, tmp_path):
    tables, arrive = feed
    day = lambda n: (dt.date(2026, 9, 1) + dt.timedelta(days=n)).strftime("%Y%m%d")
    rows = [visit(day(n), 1) for n in range(40) for _ in range(20 + n % 2)]
    scored = lambda: [(r.event_date, r.actual_count) for r in jobs.stream_score_closed_days(spark, tables, str(tmp_path / "s")).collect()]
    arrive(*rows, *[visit(day(40), 1)] * 2)
    assert scored() == [(dt.date(2026, 10, 11), 2)]
    arrive(*[visit(day(40), 1)] * 18)
    assert scored() == [] and scored() == []


def test_a_replayed_batch_takes_the_place_of_its_first_attempt(spark, tmp_path):
    table = sink.Increments(spark, str(tmp_path / "t"), "k string, n bigint", sink.summed(["k"]))
    assert table.read().count() == 0
    for batch in (0, 1, 1, 2):
        table.add(spark.createDataFrame([("a", 10 ** batch)], "k string, n bigint"), batch)
    assert [tuple(r) for r in table.read().collect()] == [("a", 111)]
    assert table.since(1).first().n == 100


def test_a_changed_plan_holds_for_the_rows_after_it(spark, tmp_path):
    store, arrivals = ResultStore(spark, str(tmp_path / "plan")), str(tmp_path / "log")
    plan = lambda *names: store.write("lookup", spark.createDataFrame([(1, n, "shop") for n in names], "property_id bigint, event_name string, event_group string"))
    arrive = lambda *rows: log_df(spark, list(rows)).write.mode("append").parquet(arrivals)
    found = lambda: sorted(map(tuple, table.read().select("event_name", "documented", "event_group", "event_count").collect()), key=str)
    plan("a")
    arrive(event("20261201", "a"), event("20261201", "b"), event("20261201", None))
    query, table = jobs.count_by_plan(read_event_log(spark, arrivals, streaming=True), store, str(tmp_path / "out"))
    try:
        query.processAllAvailable()
        plan("a", "b")
        arrive(event("20261201", "b"), event("20261201", "a"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert found() == sorted([("a", True, "shop", 2), ("b", False, None, 1), ("b", True, "shop", 1), (None, False, None, 1)], key=str)


def test_undocumented_events_are_flagged_blocked_or_routed(spark):
    rows = log_df(spark, [event("20261201", "a"), event("20261201", "a"), event("20261201", "A"), event("20261201", None), event("20261201", "a", prop=2)])
    lookup = spark.createDataFrame([(1, "a"), (1, None)], "property_id bigint, event_name string")
    keys = ("property_id", "event_name")
    assert found(enforce_plan(rows, lookup), *keys, "route") == [
        (1, None, "undocumented"), (1, "A", "undocumented"), (1, "a", "documented"), (1, "a", "documented"), (2, "a", "undocumented")]
    assert found(enforce_plan(rows, lookup, "flag").where("documented"), *keys) == found(enforce_plan(rows, lookup, "block"), *keys) == [(1, "a"), (1, "a")]
