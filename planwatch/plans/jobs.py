"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Unless a job says
otherwise it audits the day that ``PLANWATCH_AS_OF`` names, or else the latest
day present in the feeds, as a first run (28-day look-back). Jobs that store results write them under the
session's shared checkpoint folder (``spark.checkpoint.dir``) in a folder of
their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.config import AuditConfig
from planwatch.operators import anomaly as an
from planwatch.operators import annotations as ann
from planwatch.operators import counts as ct
from planwatch.operators import incremental as inc
from planwatch.operators import plan as pl
from planwatch.operators import profile as pf
from planwatch.operators import reconcile as rc
from planwatch.operators import registry as rg
from planwatch.operators import reports as rp
from planwatch.plans import refresh
from planwatch.plans.audit import AuditRun, audit_day
from planwatch.session import new_run_dir
from planwatch.sources import settings as st
from planwatch.sources.log import days_between, parse_day, with_day
from planwatch.sources.log import feed_coverage as _feed_coverage
from planwatch.sources.plan import ANNOTATION_SHEET, PARAMETER_SHEET, parse_plan_events, parse_plan_parameters, read_event_sheets, read_sheets
from planwatch.sources.schema import RESULT_LAYOUTS, conform_schema
from planwatch.sources.store import ResultStore, days_from
from planwatch.sources.tables import AuditTables

STATUS_COLS = ("property_id", "event_name", "event_group", "event_description", "status",
               "platform_web", "platform_android", "platform_ios", *ct.COUNT_COLS,
               "first_seen_total", "first_seen_web", "first_seen_android", "first_seen_ios",
               "last_seen_total", "last_seen_web", "last_seen_android", "last_seen_ios")


def _run(spark: SparkSession, tables_dir: str, **kw) -> AuditRun:
    return AuditRun.open(spark, tables_dir, **kw)


# ------------------------------------------------------------------ sources

def feed_coverage(spark: SparkSession, tables_dir: str, fresh: bool = False) -> DataFrame:
    """Which export feed holds which property-days, with row counts; with ``fresh``, also the fresh export."""
    t = AuditTables(spark, tables_dir)
    feeds = {"daily": t.event_log}
    if t.intraday_log is not None:
        feeds["intraday"] = t.intraday_log
    if fresh and t.fresh_log is not None:
        feeds["fresh"] = t.fresh_log
    return _feed_coverage(feeds)


def parsed_plan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event sheet as typed rows."""
    return AuditTables(spark, tables_dir).plan_events


def parsed_plan_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameter dictionary sheet as typed rows."""
    return AuditTables(spark, tables_dir).plan_parameters


def import_event_sheets(spark: SparkSession, sheets_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed event-sheet rows from exported text files; other lines are stored as ``broken_lines``."""
    store = ResultStore(spark, store_dir or new_run_dir(spark, "sheet-import"))
    rows, broken = read_event_sheets(spark, sheets_dir)
    store.write("broken_lines", broken)
    return store.write("plan_events", parse_plan_events(rows).drop("loaded_at"))


def import_dictionary_sheets(spark: SparkSession, sheets_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed dictionary rows from exported text files; broken records are stored as ``broken_parameter_records``."""
    store = ResultStore(spark, store_dir or new_run_dir(spark, "sheet-import"))
    rows, broken = read_sheets(spark, sheets_dir, PARAMETER_SHEET)
    store.write("broken_parameter_records", broken)
    return store.write("plan_parameters", parse_plan_parameters(rows).drop("loaded_at"))


def import_annotation_sheets(spark: SparkSession, sheets_dir: str, store_dir: str | None = None) -> DataFrame:
    """Timeline rows from exported text files; broken records are stored as ``broken_annotation_records``."""
    store = ResultStore(spark, store_dir or new_run_dir(spark, "sheet-import"))
    rows, broken = read_sheets(spark, sheets_dir, ANNOTATION_SHEET)
    store.write("broken_annotation_records", broken)
    return store.write("annotations", rows)


def event_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event names left out of the audits and of anomaly detection, per property."""
    return st.event_exclusions(AuditTables(spark, tables_dir).settings)


def parameter_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter names and scopes the parameter audit ignores, per property."""
    return st.parameter_exclusions(AuditTables(spark, tables_dir).settings)


# ------------------------------------------------------------------- counts

def event_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense daily event counts of the audit window, one column per platform."""
    return _run(spark, tables_dir).event_daily


def parameter_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily parameter occurrence counts from one pass over the nested log."""
    return _run(spark, tables_dir).parameter_daily


def session_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct sessions per property, day and platform."""
    return _run(spark, tables_dir).session_daily


def repeated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that the daily feed holds more than once, which every count takes for real ones."""
    return ct.repeated_rows(AuditTables(spark, tables_dir).event_log)


def cleaned_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved log of the audit window with each property's excluded parameter keys removed.

    Every event row stays; only the excluded keys leave ``event_params``,
    ``user_properties`` and the items' ``item_params``.
    """
    r = _run(spark, tables_dir)
    return ct.drop_parameters(r.log, r.parameter_excluded)


def approx_session_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per property, day and platform (HyperLogLog++)."""
    return ct.approx_session_daily_counts(_run(spark, tables_dir).log)


# Days that the rolling session estimates go back: the whole log of one season.
SESSION_HISTORY_DAYS = 120


def rolling_session_estimates(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Estimated distinct sessions of the last 7 and 28 days, for every day, property and platform.

    The log is read once for one small summary per day, stored as ``session_sketches`` in ``store_dir`` (a new
    folder if none is given). A later run adds the days that no run has stored for good; all periods are
    estimated from the summaries.
    """
    t = AuditTables(spark, tables_dir)
    as_of = audit_day(t)
    store = ResultStore(spark, store_dir or new_run_dir(spark, "session-sketches"), as_of)
    first_run = store.read_days("session_sketches", earlier=True) is None
    r = AuditRun(t, AuditConfig(as_of=as_of, extended_days=SESSION_HISTORY_DAYS), first_run=first_run)
    sketches, days = ct.session_sketches(r.log), days_from(r.start, as_of)
    missed = store.missed_days("session_sketches", r.start)
    if missed:
        sketches, days = sketches.unionByName(ct.session_sketches(AuditRun(t, r.cfg, days=missed).log)), missed + days
    store.write_days("session_sketches", sketches, days, ["property_id"], r.final_before)
    return ct.sessions_over(store.read_days("session_sketches"), (7, 28))


def event_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period total and platform set of every observed event."""
    return _run(spark, tables_dir).event_inventory


def parameter_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period total and platforms per parameter, item parameters counted per item."""
    return _run(spark, tables_dir).parameter_inventory


def parameter_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter counts summed over events per day, name, scope and platform."""
    return _run(spark, tables_dir).parameter_rollup


def parameter_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collected parameter: numbers, texts and missing values, and texts where the plan has a metric."""
    r = _run(spark, tables_dir)
    return pf.parameter_values(r.tables.event_log, r.dictionary)


def late_export_correction(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """What the final export changes in counts taken from the provisional feed.

    The table ``platform_counts`` in ``store_dir`` (a new folder if none is given) first gets the
    provisional counts of days that it lacks; then the days that the final export holds are replaced.
    """
    t = AuditTables(spark, tables_dir)
    store = ResultStore(spark, store_dir or new_run_dir(spark, "late-export"))
    excluded, keys = st.audit_excluded_events(t.settings), ["property_id", "event_name", "platform"]
    day = parse_day("event_date")
    first, last = (None, None) if t.intraday_log is None else t.intraday_log.agg(F.min(day), F.max(day)).first()
    if first is None:
        return pf.count_corrections(with_day(t.event_log.where("false")), with_day(t.event_log.where("false")), excluded)
    provisional = with_day(t.intraday_log)
    final = with_day(days_between(t.event_log, first, last))
    days = days_from(first, last)
    counts = pf.platform_counts(provisional, excluded)
    stored = store.read_days("platform_counts")
    if stored is not None:
        counts = stored.unionByName(counts.join(stored, ["property_id", "event_date"], "left_anti"))
    store.write_days("platform_counts", counts, days, keys)
    changes = store.write("count_corrections", pf.count_corrections(provisional, final, excluded))
    changed = [r.event_date for r in changes.select("event_date").distinct().collect()]       # at most those of the provisional feed
    if changed:
        corrected = changes.select("property_id", "event_date", "event_name", "platform", F.col("final_count").alias("event_count"))
        held = store.read_days("platform_counts")
        corrected = corrected.unionByName(held.join(corrected, ["property_id", "event_date"], "left_anti"))
        store.write_days("platform_counts", corrected, changed, keys)
    return changes


def fresh_export_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Daily event counts of the audit window, from the fresh export where a property has one.

    Today's events then show hours earlier. The counts are upserted into the table ``fresh_event_daily``
    in ``store_dir`` (a new folder if none is given), and returned with the feed and the latest event.
    """
    r = _run(spark, tables_dir, fresh=True)
    store = ResultStore(spark, store_dir or new_run_dir(spark, "fresh-export"))
    keys = ["property_id", "event_date", "event_name"]
    counts = ct.event_daily_counts(r.event_rows, F.max("event_timestamp").alias("last_event"))
    feeds = F.lit("standard")
    if r.tables.fresh_log is not None:
        have = r.tables.fresh_log.select("property_id").distinct().withColumn("is_fresh", F.lit(True))
        counts, feeds = counts.join(have, "property_id", "left"), F.when(F.col("is_fresh"), "fresh").otherwise("standard")
    new = counts.select(*keys, feeds.alias("feed"), *ct.COUNT_COLS, "last_event")
    days = days_from(r.start, r.as_of)
    stored = store.read_days("fresh_event_daily")
    if stored is not None:
        # The days of a property are counted anew as a whole.
        new = new.unionByName(stored.where(F.col("event_date").isin(days)).join(new, ["property_id", "event_date"], "left_anti"))
    store.write_days("fresh_event_daily", new, days, ["property_id", "event_name"])
    return store.read_days("fresh_event_daily").where(F.col("event_date").isin(days)).select(*new.columns)


def missed_days_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored event counts after a schedule that stood still for ten days; ``filled`` marks the days caught up.

    Runs the daily counts ten days before the latest day and on it, as a scheduler would after an outage. The
    second run finds the missed days in what is stored, and fills event, parameter and session counts.
    """
    tables = AuditTables(spark, tables_dir)
    last = audit_day(tables)
    folder = store_dir or new_run_dir(spark, "missed-days")
    for day in (last - dt.timedelta(days=10), last):
        refresh.daily_refresh(spark, tables_dir, folder, day, steps=("events", "parameters", "sessions"), tables=tables)
    store = ResultStore(spark, folder, last)
    missed = store.missed_days("event_daily", AuditConfig(as_of=last).window_start(first_run=False))
    return store.read_days("event_daily").where("count_total > 0").select(
        "property_id", "event_date", "event_name", *ct.COUNT_COLS, F.col("event_date").isin(missed).alias("filled"))


# ------------------------------------------------------------------- audits

def event_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event status snapshot of a first run (computed, not stored)."""
    return _run(spark, tables_dir).event_status.select(*STATUS_COLS)


def parameter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameter status snapshot of a first run (computed, not stored)."""
    return _run(spark, tables_dir).parameter_status


def platform_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-but-silent and sending-but-undeclared platforms of published events."""
    r = _run(spark, tables_dir)
    return rc.platform_gaps(r.event_status, r.published_events)


def misspelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undocumented events that are spelled almost like a documented one, with the volume it loses."""
    return pf.misspelled_events(_run(spark, tables_dir).event_status)


def event_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documentation image URLs per planned event, share links made direct."""
    return _run(spark, tables_dir).event_images


def plan_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per published event, parameter and scope."""
    return _run(spark, tables_dir).plan_edges


def global_parameter_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected event-parameter pairs with the global parameters attached."""
    return _run(spark, tables_dir).expected_edges


def expected_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and observed event-parameter-scope triples per day."""
    r = _run(spark, tables_dir)
    return rc.expected_vs_observed(r.expected_edges, r.parameter_daily, r.as_of)


def publishable_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows that are published."""
    return _run(spark, tables_dir).dictionary.select(
        "row_id", "property_id", "parameter_name", "parameter_scope", "parameter_display_name",
        "parameter_group", "parameter_type", "platform_web", "platform_ios", "platform_android")


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed parameters the property's dictionary does not define in that scope."""
    t = AuditTables(spark, tables_dir)
    return pl.dangling_references(t.plan_events, t.plan_parameters)


def unused_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows no event lists in their scope."""
    t = AuditTables(spark, tables_dir)
    return pl.unused_parameters(t.plan_parameters, pl.edges(t.plan_events))


def nested_plan_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned event's lists rebuilt from its edges, sorted and distinct."""
    return pl.nest_edges(_run(spark, tables_dir).plan_edges)


def plan_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-by-parameter documentation from the plan alone."""
    t = AuditTables(spark, tables_dir)
    return pl.plan_matrix(t.plan_events, t.plan_parameters)


def plan_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published event sheet: dangling references pruned, complete rows kept."""
    return _run(spark, tables_dir).published_plan.select(
        "row_id", "property_id", "event_group", "event_name", "event_description",
        "event_parameters", "item_parameters", "user_parameters", "image_urls", "key_event",
        "platform_web", "platform_ios", "platform_android", "edited_at", "loaded_at")


# ---------------------------------------------------------------- detection

def session_traffic_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic multiplier and session instability per property, platform and day."""
    return _run(spark, tables_dir).traffic


def event_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing mean and spread of every eligible event series per day."""
    return _run(spark, tables_dir).event_baseline.select(
        "property_id", "event_name", "platform", "event_date", "actual_count", "prior_rows",
        "baseline_mean", "baseline_sd")


def _anomaly_cols(df: DataFrame) -> DataFrame:
    return df.select("property_id", "event_date", "platform", "name", "type", "actual_count",
                     "expected_count", "net_change_percentage", "parameter_scope", "event_name",
                     "upper_bound", "lower_bound")


def event_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-adjusted event spikes and drops on the detection day."""
    return _anomaly_cols(_run(spark, tables_dir).event_anomalies)


def event_anomalies_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event spikes and drops under the day-of-week model."""
    r = _run(spark, tables_dir)
    r.cfg = replace(r.cfg, model="dayofweek")
    return _anomaly_cols(r.event_anomalies)


def parameter_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter spikes and drops not explained by traffic, the event or its count."""
    return _anomaly_cols(_run(spark, tables_dir).parameter_anomalies)


def parameter_anomalies_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter spikes and drops under the day-of-week model."""
    r = _run(spark, tables_dir)
    r.cfg = replace(r.cfg, model="dayofweek")
    return _anomaly_cols(r.parameter_anomalies)


def event_anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event spikes and drops on every day of the last 90, and how often each series fired.

    Each day is judged against earlier days only. Series that fire often need other limits.
    """
    t = AuditTables(spark, tables_dir)
    cfg = AuditConfig(as_of=audit_day(t))
    r = AuditRun(t, replace(cfg, extended_days=cfg.horizon_days))
    return an.count_days_fired(_anomaly_cols(an.event_anomalies(r.event_baseline, r.traffic, r.cfg, emit="history")))


def new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events reported on their first-seen day per platform."""
    return _anomaly_cols(_run(spark, tables_dir).new_events)


def new_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter names reported on their first-seen day per scope and platform."""
    return _anomaly_cols(_run(spark, tables_dir).new_parameters)


def anomaly_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anomaly of the run with its readable message."""
    return _run(spark, tables_dir).anomalies.select(
        "property_id", "event_date", "platform", "name", "type", "parameter_scope", "event_name",
        "actual_count", "expected_count", "net_change_percentage", "description")


def event_first_seen_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each event was seen on each declared platform (first run)."""
    return _run(spark, tables_dir).event_ledger


def parameter_first_seen_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each parameter name and scope was seen on each platform (first run)."""
    return _run(spark, tables_dir).parameter_ledger


# ------------------------------------------------------------- stored runs

def event_audit_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First daily event audit, stored: status snapshot, daily counts, ledger, images."""
    out = refresh.fresh_refresh(spark, tables_dir, "event-audit", steps=("events",))
    return out["event_status"].select(*STATUS_COLS)


PARAM_STATUS_COLS = ("property_id", "event_name", "parameter_name", "parameter_scope",
                     "parameter_display_name", "is_global", "status", "status_aggregated",
                     "platform_web", "platform_android", "platform_ios", *ct.COUNT_COLS,
                     "first_seen_total", "first_seen_web", "first_seen_android", "first_seen_ios",
                     "last_seen_total", "last_seen_web", "last_seen_android", "last_seen_ios")


def parameter_audit_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First daily parameter audit, stored: status snapshot, daily counts, ledger."""
    out = refresh.fresh_refresh(spark, tables_dir, "parameter-audit", steps=("parameters",))
    return out["parameter_status"].select(*PARAM_STATUS_COLS)


def anomaly_detection_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First daily anomaly run, stored: sessions and collapsed anomalies."""
    out = refresh.fresh_refresh(spark, tables_dir, "anomalies", steps=("events", "parameters", "anomalies"))
    return out["anomalies"]


def daily_audit_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain for the latest day, stored; returns one row per stored table and property."""
    out = refresh.fresh_refresh(spark, tables_dir, "daily-audit",
                                steps=("publish", "events", "parameters", "anomalies"))
    parts = [df.groupBy("property_id").count().select(F.lit(name).alias("table_name"), "property_id",
                                                       F.col("count").alias("row_count"))
             for name, df in sorted(out.items())]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


REPLAY_START = dt.timedelta(days=28)


def daily_replay_event_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event audit replayed day by day over the four weeks before the latest day, snapshot carried."""
    end = AuditRun.open(spark, tables_dir).as_of
    store = refresh.replay(spark, tables_dir, end - REPLAY_START, end, steps=("events",))
    return store.read("event_status").select(
        "property_id", "event_name", "status", *ct.COUNT_COLS, "first_seen_total", "first_seen_web",
        "first_seen_android", "first_seen_ios", "last_seen_total", "last_seen_web", "last_seen_android",
        "last_seen_ios")


def daily_replay_parameter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter audit replayed day by day, seen dates and first-seen ledger carried."""
    end = AuditRun.open(spark, tables_dir).as_of
    store = refresh.replay(spark, tables_dir, end - REPLAY_START, end, steps=("parameters",))
    return store.read("parameter_status").select(
        "property_id", "event_name", "parameter_name", "parameter_scope", "status", *ct.COUNT_COLS,
        "first_seen_total", "first_seen_web", "first_seen_android", "first_seen_ios", "last_seen_total",
        "last_seen_web", "last_seen_android", "last_seen_ios")


def audit_after_upgrade(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Both audits continued on the stored results of an older release, so that its seen dates survive.

    The old tables are brought to the current layout and stored in ``store_dir`` (a new folder if none is given)
    as the results of the day before; the new snapshots take their place. Events come with null parameters.
    """
    t = AuditTables(spark, tables_dir)
    as_of, folder = audit_day(t), store_dir or new_run_dir(spark, "upgraded-audit")
    earlier, store = ResultStore(spark, folder, as_of - dt.timedelta(days=1)), ResultStore(spark, folder, as_of)
    previous = {name: earlier.write(name, conform_schema(t.read(f"old_{name}"), RESULT_LAYOUTS[name]))
                for name in ("event_status", "parameter_status")}
    r = AuditRun(t, AuditConfig(as_of=as_of), previous=previous, store=store)
    columns = ["property_id", "event_name", "parameter_name", "parameter_scope", "status", "count_total", *rc.SEEN_COLS_ORDERED]
    nothing = F.lit(None).cast("string")
    return r.event_status.withColumns({"parameter_name": nothing, "parameter_scope": nothing}).select(*columns).unionByName(
        r.parameter_status.select(*columns))


def dismissed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored anomalies minus those users dismissed as false alarms."""
    anomalies = anomaly_detection_refresh(spark, tables_dir)
    dismissals = AuditTables(spark, tables_dir).read("anomaly_dismissals")
    return _anomaly_cols(an.dismiss(anomalies, dismissals))


# ------------------------------------------------------- plan and registry

def parameter_definition_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary rows breaking the registration naming and length rules."""
    return rg.parameter_violations(AuditTables(spark, tables_dir).plan_parameters)


def display_name_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names that break the English pattern, or the one that allows the letters of any language."""
    return rg.display_name_mismatches(AuditTables(spark, tables_dir).plan_parameters, rg.DISPLAY_NAME_LANGUAGES)


def event_name_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rows whose names break length, uniqueness or snake_case rules."""
    return rg.event_name_violations(AuditTables(spark, tables_dir).plan_events)


def registry_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary merged with registered custom dimensions and metrics."""
    t = AuditTables(spark, tables_dir)
    return rg.merge_definitions(t.plan_parameters, t.read("definition_registry"))


def merged_key_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event sheet merged with registered key events."""
    t = AuditTables(spark, tables_dir)
    return rg.merge_key_events(t.plan_events, t.read("key_event_registry"))


def definition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, update and archive requests for selected dictionary rows."""
    t = AuditTables(spark, tables_dir)
    return rg.definition_changes(t.plan_parameters, t.read("definition_registry"))


def key_event_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, update, unmark and delete requests for selected plan events."""
    t = AuditTables(spark, tables_dir)
    return rg.key_event_changes(t.plan_events, t.read("key_event_registry"))


def plan_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed totals and platforms written back onto plan rows, with stubs for new events."""
    r = _run(spark, tables_dir)
    return rg.refresh_plan(r.plan_events, r.event_inventory)


def lookup_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Lookup records labelled against the lookup in ``store_dir``, then stored there.

    Without ``store_dir`` it is a first run into a new folder: all records are added.
    """
    t = AuditTables(spark, tables_dir)
    store = ResultStore(spark, store_dir or new_run_dir(spark, "lookup"))
    labelled = inc.sync_snapshot(store.read("lookup"), rg.lookup_records(t.plan_events),
                                 ["property_id", "event_name"])
    out = store.write("lookup_changes", labelled)
    store.write("lookup", out.where(F.col("change_status") != "deleted").drop("change_status"))
    return out


# ------------------------------------------------------------- annotations

ANNOTATIONS_SINCE = dt.date(2026, 1, 1)


def manual_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw annotation records as timeline rows."""
    return ann.manual_annotations(AuditTables(spark, tables_dir).read("raw_annotations"), ANNOTATIONS_SINCE)


def change_history_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin change records rendered as timeline rows with masked actors."""
    return ann.change_history_annotations(AuditTables(spark, tables_dir).read("change_history"))


def change_history_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single admin change with its kind, action, masked actor and fields."""
    return ann.change_details(AuditTables(spark, tables_dir).read("change_history"))


def changed_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting that an admin change altered, with old and new value."""
    return ann.changed_settings(AuditTables(spark, tables_dir).read("change_history"))


def container_version_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest two versions per tag container as timeline rows."""
    return ann.container_version_annotations(AuditTables(spark, tables_dir).read("container_versions"))


def _timeline_parts(spark: SparkSession, tables_dir: str):
    return (manual_annotations(spark, tables_dir), change_history_annotations(spark, tables_dir),
            container_version_annotations(spark, tables_dir))


def annotation_sync(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """One annotation timeline merged by id with the one in ``store_dir``, then stored there.

    Without ``store_dir`` it is a first run into a new folder.
    """
    store = ResultStore(spark, store_dir or new_run_dir(spark, "annotations"))
    notes, changes, versions = _timeline_parts(spark, tables_dir)
    return store.write("annotations", ann.merge_annotations(store.read("annotations"), notes, changes, versions))


def annotation_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations per property, day and category."""
    notes, changes, versions = _timeline_parts(spark, tables_dir)
    return ann.annotation_timeline(ann.merge_annotations(None, notes, changes, versions))


def annotations_after_edits(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The notes after the users' edits; edits that can't apply are stored as ``rejected_edits`` with a reason."""
    t = AuditTables(spark, tables_dir)
    store = ResultStore(spark, store_dir or new_run_dir(spark, "annotation-edits"))
    raw = t.read("raw_annotations")
    checked = ann.check_edits(raw, t.read("annotation_edits"))
    store.write("rejected_edits", checked.where("reason IS NOT NULL"))
    return store.write("edited_annotations", ann.apply_edits(raw, checked))


def anomaly_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anomaly beside the notes, admin changes and container versions of the week before it."""
    timeline = ann.merge_annotations(None, *_timeline_parts(spark, tables_dir))
    return ann.anomaly_context(_run(spark, tables_dir).anomalies, timeline)


# ----------------------------------------------------------------- reports

def event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and volume per documentation status."""
    return rp.event_coverage(_run(spark, tables_dir).event_status)


def parameter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parameters per scope and rolled-up status."""
    return rp.parameter_coverage(_run(spark, tables_dir).parameter_status)


SEARCH_TEXT = "cart"


def audit_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matching a text, last seen during the month before the latest day."""
    r = _run(spark, tables_dir)
    return rp.audit_search(r.event_status, SEARCH_TEXT, None, r.as_of - dt.timedelta(days=29), r.as_of)


DOCUMENTATION_SEARCH_TEXT = "Purchase"


def documentation_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters, anomalies and annotations of the last 30 days that mention a text."""
    r = _run(spark, tables_dir)
    notes = manual_annotations(spark, tables_dir).unionByName(container_version_annotations(spark, tables_dir))
    return rp.documentation_search(r.parameter_status, r.anomalies, notes, DOCUMENTATION_SEARCH_TEXT,
                                   r.as_of - dt.timedelta(days=29), r.as_of)


def event_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event listing with check marks and days since last seen."""
    r = _run(spark, tables_dir)
    return rp.event_catalog(r.event_status, r.as_of)


def parameter_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter listing across events."""
    r = _run(spark, tables_dir)
    return rp.parameter_catalog(r.parameter_status, r.as_of)


def event_parameter_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited events side by side with their parameters."""
    r = _run(spark, tables_dir)
    return rp.event_parameter_view(r.event_status, r.parameter_status)


def event_image_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images of audited events with their status."""
    r = _run(spark, tables_dir)
    return rp.event_image_view(r.event_images, r.event_status)


def event_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event counts with status and platform flags."""
    r = _run(spark, tables_dir)
    return rp.event_trend(r.event_daily, r.event_status)


def parameter_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily parameter counts with status and the day's anomalies as a list."""
    r = _run(spark, tables_dir)
    return rp.parameter_trend(r.parameter_daily, r.parameter_status, r.anomalies)


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly rows, mean change and sums per property, day and name."""
    return rp.anomaly_summary(_run(spark, tables_dir).anomalies)


# Report link templates used by the drill-down job.
LINK_TEMPLATES = ("https://reports.example.com/e?event={event}",
                  "https://reports.example.com/p?event={event}&name={name}&scope={scope}",
                  "https://reports.example.com/p?name={name}&scope={scope}")


def event_drilldown_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down links for every audited parameter row."""
    return rp.with_links(_run(spark, tables_dir).parameter_status, *LINK_TEMPLATES)


def property_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per property."""
    r = _run(spark, tables_dir)
    return rp.property_health(r.event_status, r.parameter_status, r.anomalies,
                              rc.platform_gaps(r.event_status, r.published_events),
                              (r.as_of - dt.timedelta(days=1), r.as_of))
