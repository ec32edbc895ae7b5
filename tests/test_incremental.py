"""Incremental maintenance operators."""

import datetime as dt

from planwatch.operators import incremental as inc

D = dt.date


def test_upsert_and_sync_labels(spark):
    old = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], "p bigint, k string, v bigint")
    new = spark.createDataFrame([(1, "b", 5), (1, "c", 3)], "p bigint, k string, v bigint")
    assert sorted(tuple(r) for r in inc.upsert(old, new, ["p", "k"]).collect()) == \
        [(1, "a", 1), (1, "b", 5), (1, "c", 3)]
    labels = {r.k: (r.v, r.change_status) for r in inc.sync_snapshot(old, new, ["p", "k"]).collect()}
    assert labels == {"a": (None, "deleted"), "b": (5, "updated"), "c": (3, "added")}
    rerun = {r.k: r.change_status for r in inc.sync_snapshot(new, new, ["p", "k"]).collect()}
    assert rerun == {"b": "updated", "c": "updated"}


def test_carry_seen_dates_and_first_seen_ledger(spark):
    cur = spark.createDataFrame([(1, "a", D(2026, 12, 5), D(2026, 12, 6)), (1, "n", None, None)],
                                "p bigint, k string, first_seen_total date, last_seen_total date")
    prev = spark.createDataFrame([(1, "a", D(2026, 11, 1), D(2026, 11, 2)), (1, "gone", D(2026, 1, 1), None)],
                                 "p bigint, k string, first_seen_total date, last_seen_total date")
    got = {r.k: (r.first_seen_total, r.last_seen_total) for r in inc.carry_seen_dates(cur, prev, ["p", "k"]).collect()}
    assert got == {"a": (D(2026, 11, 1), D(2026, 12, 6)), "n": (None, None)}
    ledger = spark.createDataFrame([(1, "a", "WEB", D(2026, 1, 1))], "p bigint, k string, platform string, first_seen_date date")
    new = spark.createDataFrame([(1, "a", "WEB", D(2026, 12, 1)), (1, "a", "IOS", D(2026, 12, 2))],
                                "p bigint, k string, platform string, first_seen_date date")
    got = sorted(tuple(r) for r in inc.update_first_seen(ledger, new, ["p", "k", "platform"]).collect())
    assert got == [(1, "a", "IOS", D(2026, 12, 2)), (1, "a", "WEB", D(2026, 1, 1))]


def test_replace_range_and_retention(spark):
    t = spark.createDataFrame([(D(2026, 12, 1), 1), (D(2026, 12, 2), 2), (D(2026, 12, 3), 3)], "event_date date, v bigint")
    s = spark.createDataFrame([(D(2026, 12, 3), 9)], "event_date date, v bigint")
    got = sorted(tuple(r) for r in inc.replace_range(t, s, D(2026, 12, 2), D(2026, 12, 3)).collect())
    assert got == [(D(2026, 12, 1), 1), (D(2026, 12, 3), 9)]
    kept = inc.apply_retention(t, D(2026, 12, 3), 1).collect()
    assert sorted(r.v for r in kept) == [2, 3]
