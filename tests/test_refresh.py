"""Stored runs: a repeated run changes nothing, and synced tables go on from what is stored."""

from __future__ import annotations

import datetime as dt
import os

from planwatch.plans.jobs import annotation_sync, lookup_sync
from planwatch.sources.store import ResultStore


BY_DAY = ("anomalies", "event_daily", "parameter_daily", "session_daily")


def contents(spark, folder: str) -> dict:
    store = ResultStore(spark, folder)
    read = lambda name: store.read_days(name) if name in BY_DAY else store.read(name)
    return {name: sorted(map(repr, read(name).drop("loaded_at").collect())) for name in sorted(os.listdir(folder))}


def test_a_store_of_a_day_reads_no_later_day(spark, tmp_path):
    one, two = (ResultStore(spark, str(tmp_path), dt.date(2026, 12, d)) for d in (1, 2))
    one.write("t", spark.range(1))
    two.write("t", spark.range(2))
    one.write("t", spark.range(3))
    assert (one.read("t").count(), two.read("t").count(), two.read_previous("t").count()) == (3, 2, 3)
    assert one.read_previous("t") is None and one.read("other") is None
    two.write("t", spark.range(0))
    assert two.read("t").count() == 0                       # an empty result takes the place of an older one


def test_a_write_by_day_leaves_the_files_of_other_days(spark, tmp_path):
    day = lambda d: dt.date(2026, 12, d)
    days = lambda *found: [day(d) for d in found]
    rows = lambda *found: spark.createDataFrame([(day(d), n) for d, n in found], "event_date date, n int")
    held = lambda store: sorted((r.event_date.day, r.n) for r in store.read_days("t").collect())
    one, two = (ResultStore(spark, str(tmp_path), day(d)) for d in (3, 4))
    one.write_days("t", rows((1, 1), (2, 1), (3, 1)), days(1, 2, 3), ["n"])
    files = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    two.write_days("t", rows((4, 2), (1, 9)), days(3, 4), ["n"], kept_from=day(2))
    assert held(two) == [(2, 1), (4, 2)] and held(one) == [(1, 1), (2, 1), (3, 1)]        # the third is empty now
    two.write_days("t", rows((4, 3)), days(3, 4), ["n"])
    assert held(two) == [(1, 1), (2, 1), (4, 3)]
    assert all(f.stat().st_mtime_ns == at for f, at in files.items())


def test_provisional_days_and_gaps_are_missed_until_stored_for_good(spark, tmp_path):
    day = lambda d: dt.date(2026, 12, d)
    empty = spark.createDataFrame([], "event_date date, n int")
    ResultStore(spark, str(tmp_path), day(4)).write_days("t", empty, [day(2), day(3), day(4)], ["n"], final_before=day(4))
    later = ResultStore(spark, str(tmp_path), day(8))
    assert later.missed_days("t", day(7)) == [day(4), day(5), day(6)]
    later.write_days("t", empty, [day(d) for d in (4, 5, 6, 7, 8)], ["n"], final_before=day(8))
    assert later.missed_days("t", day(7)) == [day(4), day(5), day(6)]                     # a repeated run does the same
    assert ResultStore(spark, str(tmp_path), day(9)).missed_days("t", day(9)) == [day(8)]


def test_synced_tables_go_on_from_the_stored_ones(spark, sf0001, tmp_path):
    labels = [{r.change_status for r in lookup_sync(spark, sf0001, str(tmp_path)).collect()} for _ in range(2)]
    assert labels == [{"added"}, {"updated"}]
    first, again = (sorted(map(repr, annotation_sync(spark, sf0001, str(tmp_path)).collect())) for _ in range(2))
    assert first == again
