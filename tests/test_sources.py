"""Settings lists and feed resolution."""

import datetime as dt

from planwatch.config import AuditConfig
from planwatch.sources.plan import EVENT_SHEET, read_event_sheets, read_sheets
from planwatch.sources.log import feed_coverage, resolve_feeds
from planwatch.sources.settings import event_exclusions, parameter_exclusions
from tests.rows import event, found, log_df


def settings(spark, rows):
    return spark.createDataFrame(rows, "property_id bigint, events_exclusion string, "
                                       "parameters_exclusion string, events_anomaly_exclusion string")


def test_parameter_exclusions_scopes(spark):
    s = settings(spark, [(1, None, "a, b|user, c|bogus, |event, d|", None), (2, None, None, None)])
    got = {tuple(r) for r in parameter_exclusions(s).collect()}
    assert got == {(1, "a", "EVENT"), (1, "a", "USER"), (1, "a", "ITEM"), (1, "b", "USER"),
                   (1, "d", "EVENT"), (1, "d", "USER"), (1, "d", "ITEM")}


def test_event_exclusions_anomaly_includes_audit(spark):
    s = settings(spark, [(1, " x ,,y", None, "z, x"), (2, "", None, None)])
    got = {tuple(r) for r in event_exclusions(s).collect()}
    assert got == {(1, "audit", "x"), (1, "audit", "y"), (1, "anomaly", "x"), (1, "anomaly", "y"),
                   (1, "anomaly", "z")}


def test_resolve_feeds_takes_no_day_twice(spark):
    daily = log_df(spark, [event("20261227", "a"), event("20261228", "a"),
                           event("20261228", "a", prop=2)])
    intraday = log_df(spark, [event("20261228", "stale"), event("20261229", "late"),
                              event("20261229", "late2", prop=2), event("20261230", "today")])
    # Property 2 has no daily export of 12-29 either; property 1 neither. Both take intraday 12-29.
    got = resolve_feeds(daily, intraday, dt.date(2026, 12, 30), dt.date(2026, 12, 28))
    names = sorted((r.property_id, str(r.event_date), r.event_name) for r in got.collect())
    assert names == [(1, "2026-12-28", "a"), (1, "2026-12-29", "late"), (1, "2026-12-30", "today"),
                     (2, "2026-12-28", "a"), (2, "2026-12-29", "late2")]
    # When the daily export of yesterday exists for a property, its intraday copy is not read.
    daily2 = daily.unionByName(log_df(spark, [event("20261229", "final")]))
    got2 = resolve_feeds(daily2, intraday, dt.date(2026, 12, 30), dt.date(2026, 12, 29))
    names2 = sorted((r.property_id, str(r.event_date), r.event_name) for r in got2.collect())
    assert names2 == [(1, "2026-12-29", "final"), (1, "2026-12-30", "today"), (2, "2026-12-29", "late2")]


def test_event_sheets_keep_every_cell_whatever_the_column_order(spark, tmp_path):
    names = list(EVENT_SHEET)
    cells = {"row_id": "1", "property_id": "7", "event_name": '"a ""b"", c"', "event_description": r'"C:\\new\tx\n\"',
             "event_comment": r'"x\\n\ny"', "event_parameters": '""'}
    for number, order in enumerate((names, names[::-1])):
        row = ",".join(cells.get(n, "") for n in order)
        (tmp_path / f"{number}.csv").write_text(f"{','.join(order)}\n{row}\nonly,two\n", encoding="utf-8")
    rows, broken = read_event_sheets(spark, str(tmp_path))
    first, second = rows.collect()
    assert first == second and (first.row_id, first.property_id, first.event_name) == (1, 7, 'a "b", c')
    assert first.event_comment == "x\\n\ny" and first.event_group is None
    assert first.event_description == r"C:\\new\tx\n" + "\\"        # a stray backslash: the cell stays as written
    assert sorted(r.file[-5:] for r in broken.collect()) == ["0.csv", "1.csv"]


def test_a_fresh_export_takes_the_place_of_both_others_for_its_properties(spark):
    daily = log_df(spark, [event("20261228", "d", prop=1), event("20261228", "d", prop=2)])
    intraday = log_df(spark, [event("20261230", "i", prop=1), event("20261230", "i", prop=2)])
    fresh = log_df(spark, [event("20261229", "f", prop=2), event("20261101", "old", prop=3)])
    got = resolve_feeds(daily, intraday, dt.date(2026, 12, 30), dt.date(2026, 12, 28), fresh)
    assert sorted((r.property_id, r.event_name) for r in got.collect()) == [(1, "d"), (1, "i"), (2, "f")]


def test_sheets_keep_line_breaks_within_cells(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'id,text,note\n1,"a\r\nb ""c"" \\n",\n"2","x,y","z\n"\n"broken","record"\n')
    (tmp_path / "two.csv").write_bytes(b'note,id,text\n"",3,"\n"\n')
    rows, broken = read_sheets(spark, str(tmp_path), {"id": "bigint", "text": "string", "note": "string"})
    assert sorted(map(tuple, rows.collect())) == [(1, 'a\r\nb "c" \\n', None), (2, "x,y", "z\n"), (3, "\n", None)]
    assert [(r.file.endswith("one.csv"), r.cells) for r in broken.collect()] == [(True, ["broken", "record"])]


def test_coverage_counts_a_day_once_for_each_feed(spark):
    day = lambda d, prop=1: event(d, "a", prop=prop)
    feeds = {"daily": log_df(spark, [day("20261201"), day("20261201"), day("20261202"), day("20261201", 2)]), "intraday": log_df(spark, [day("20261202")])}
    first, second = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    assert found(feed_coverage(feeds), "feed", "property_id", "event_date", "row_count") == [
        ("daily", 1, first, 2), ("daily", 1, second, 1), ("daily", 2, first, 1), ("intraday", 1, second, 1)]


def test_a_first_run_looks_back_further():
    cfg = AuditConfig(as_of=dt.date(2026, 12, 30))
    assert (cfg.window_start(True), cfg.window_start(False)) == (dt.date(2026, 12, 2), dt.date(2026, 12, 29))
