"""Streaming jobs over the event-log feed: each takes ``(spark, tables_dir)``.

Each job reads ``event_log`` as a file stream, runs until the available input
is processed (``availableNow``), and returns its stored result as a batch
DataFrame. Checkpoints and results live in a new folder under the session's
shared checkpoint folder, or in ``folder``: a later call with the same folder
goes on where the last one ended, without losing or repeating rows. Counts are
those of the batch audit, taken per micro-batch and added up, so they hold for
rows in any order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planwatch.config import AuditConfig
from planwatch.operators import counts as ct
from planwatch.operators.registry import lookup_records
from planwatch.session import new_run_dir
from planwatch.sources import settings as st
from planwatch.sources.log import read_event_log
from planwatch.sources.store import ResultStore, days_from
from planwatch.sources.tables import AuditTables
from planwatch.streaming import operators as so
from planwatch.streaming import sink
from planwatch.streaming.scoring import SCORE_COLS, score_days

# Takes the rows of a micro-batch and its id.
Batches = Callable[[DataFrame, int], None]

COUNTS = ", ".join(f"{c} bigint" for c in ct.COUNT_COLS)

SCORE_SCHEMA = ("property_id bigint, event_date date, platform string, name string, type string, actual_count bigint, "
                "expected_count double, net_change_percentage double, upper_bound double, lower_bound double")


def _events(spark: SparkSession, t: AuditTables) -> DataFrame:
    return read_event_log(spark, t.path("event_log"), streaming=True)


def _run_available(df: DataFrame, folder: str, name: str, fn: Batches) -> None:
    q = (df.writeStream.foreachBatch(fn)
         .option("checkpointLocation", os.path.join(folder, "checkpoints", name))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_plan_enforcement(spark: SparkSession, tables_dir: str, mode: str = "route",
                            folder: str | None = None) -> DataFrame:
    """Route every streamed event to ``documented`` or ``undocumented`` folders by the plan lookup."""
    t = AuditTables(spark, tables_dir)
    folder = folder or new_run_dir(spark, "enforcement")
    routed = so.enforce_plan(_events(spark, t), lookup_records(t.plan_events), mode).select(
        "property_id", F.date_format("event_date", "yyyyMMdd").alias("event_date"), "event_timestamp",
        "event_name", "platform", "user_pseudo_id", "route")
    out = os.path.join(folder, "routed")
    q = (routed.writeStream.format("parquet").partitionBy("route")
         .option("checkpointLocation", os.path.join(folder, "checkpoints", "routed"))
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return spark.read.parquet(out).select("property_id", "event_date", "event_timestamp", "event_name",
                                          "platform", "user_pseudo_id", "route")


def enriched_events(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every event with its documented group, also as its last parameter, as the stream brings it."""
    t = AuditTables(spark, tables_dir)
    folder = folder or new_run_dir(spark, "enriched")
    rows = so.enrich_events(_events(spark, t), lookup_records(t.plan_events)).select(
        "property_id", F.date_format("event_date", "yyyyMMdd").alias("event_date"), "event_timestamp", "event_name",
        "platform", "user_pseudo_id", F.element_at("event_params", -1)["value"]["string_value"].alias("event_group"), "event_params")
    out = os.path.join(folder, "enriched")
    (rows.writeStream.format("parquet").option("checkpointLocation", os.path.join(folder, "checkpoints", "enriched"))
     .trigger(availableNow=True).start(out).awaitTermination())
    return spark.read.schema(rows.schema).parquet(out)


def _count_events(spark: SparkSession, t: AuditTables, folder: str) -> sink.Increments:
    """Add what has arrived to the event counts stored in ``folder``."""
    excluded = st.audit_excluded_events(t.settings)
    keys = ["property_id", "event_date", "event_name"]
    table = sink.Increments(spark, f"{folder}/event_counts", "property_id bigint, event_date date, event_name string, " + COUNTS, sink.summed(keys))
    _run_available(_events(spark, t), folder, "event_counts",
                   lambda batch, i: table.add(ct.event_daily_counts(ct.filter_events(batch, excluded)), i))
    return table


def _count_sessions(spark: SparkSession, t: AuditTables, folder: str) -> sink.Increments:
    """Add the sessions that are new among what has arrived to the counts stored in ``folder``.

    The state store holds the key of every session, without a time limit, so a session counts once
    however far apart its rows arrive, and a batch costs what it brings.
    """
    keys = ["property_id", "event_date", "platform"]
    table = sink.Increments(spark, f"{folder}/session_counts", "property_id bigint, event_date date, platform string, session_count bigint",
                            sink.summed(keys))
    _run_available(ct.session_keys(_events(spark, t)).dropDuplicates(), folder, "session_counts",
                   lambda batch, i: table.add(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("session_count")), i))
    return table


def stream_event_daily_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running daily event counts; rows that arrive late, by any time, correct their day."""
    return _count_events(spark, AuditTables(spark, tables_dir), folder or new_run_dir(spark, "stream-event-counts")).read()


def stream_parameter_daily_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running daily parameter counts; rows that arrive late, by any time, correct their day."""
    t = AuditTables(spark, tables_dir)
    folder = folder or new_run_dir(spark, "stream-parameter-counts")
    excluded, ignored = st.audit_excluded_events(t.settings), st.parameter_exclusions(t.settings)
    keys = ["property_id", "event_date", "event_name", "parameter_name", "parameter_scope"]
    fields = "property_id bigint, event_date date, event_name string, parameter_name string, parameter_scope string, " + COUNTS
    counts = sink.Increments(spark, f"{folder}/parameter_counts", fields, sink.summed(keys))

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = ct.filter_events(batch, excluded, platforms=None)
        counts.add(ct.parameter_daily_counts(rows, ignored), batch_id)
    _run_available(_events(spark, t), folder, "parameter_counts", add)
    return counts.read().select(*keys, *ct.COUNT_COLS)


def stream_session_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running exact distinct-session counts per day and platform."""
    return _count_sessions(spark, AuditTables(spark, tables_dir), folder or new_run_dir(spark, "stream-sessions")).read()


def stream_new_names(spark: SparkSession, tables_dir: str, ledger: DataFrame | None = None,
                     folder: str | None = None) -> DataFrame:
    """Each event name once per property and platform when it first arrives and the ledger lacks it."""
    t = AuditTables(spark, tables_dir)
    folder = folder or new_run_dir(spark, "stream-new-names")
    names = sink.Increments(spark, f"{folder}/new_names", "property_id bigint, event_name string, platform string, event_date date")
    if ledger is None:
        ledger = spark.createDataFrame([], "property_id bigint, event_name string, platform string")
    _run_available(so.stream_new_names(_events(spark, t), st.audit_excluded_events(t.settings), ledger), folder,
                   "new_names", names.add)
    return names.read().select("property_id", "event_name", "platform", "event_date")


def stream_score_closed_days(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             cfg: AuditConfig | None = None) -> DataFrame:
    """Spikes and drops of every day so far, each judged against the days before it.

    A call counts what has arrived since the last one with the same ``folder``. It then scores again
    the earliest day that got rows and all later ones, whose baselines it changes; other days keep
    their stored scores.
    """
    t = AuditTables(spark, tables_dir)
    folder = folder or new_run_dir(spark, "stream-scoring")
    counts, sessions = _count_events(spark, t, folder), _count_sessions(spark, t, folder)

    store = ResultStore(spark, folder)
    done = store.read("scored_batches")
    done = (-1, -1) if done is None else tuple(done.first())
    news = [table.since(batch).agg(F.min("event_date"), F.max("batch")).first() for table, batch in zip((counts, sessions), done, strict=True)]
    changed = min((day for day, _ in news if day is not None), default=None)
    if changed is not None:
        by_day = sessions.read()
        first_day, last_day = by_day.agg(F.min("event_date"), F.max("event_date")).first()
        if first_day is not None and changed <= last_day:
            cfg = cfg or AuditConfig(as_of=last_day)
            rows = score_days(counts.read().join(st.anomaly_excluded_events(t.settings), ["property_id", "event_name"], "left_anti"),
                              by_day, first_day, (changed, last_day), cfg)
            store.write_days("scored", rows, days_from(changed, last_day), ["property_id"])
        batches = [old if new is None else new for old, (_, new) in zip(done, news, strict=True)]
        store.write("scored_batches", spark.createDataFrame([batches], "counts int, sessions int"))
    out = store.read_days("scored")
    return spark.createDataFrame([], SCORE_SCHEMA) if out is None else out.select(*SCORE_COLS)


def count_by_plan(events: DataFrame, lookup: ResultStore, folder: str) -> tuple[StreamingQuery, sink.Increments]:
    """A running query that counts events per day by whether the plan documents them, and its table.

    Every micro-batch reads the table ``lookup`` of the store anew, so a change of the plan takes effect
    without a restart, for the rows that arrive after it. Events are found by exactly equal names; null
    names are undocumented.
    """
    keys = ["property_id", "event_date", "event_name", "documented", "event_group"]
    table = sink.Increments(events.sparkSession, f"{folder}/plan_counts", "property_id bigint, event_date date, event_name string, "
                            "documented boolean, event_group string, event_count bigint", sink.summed(keys))

    def add(batch: DataFrame, batch_id: int) -> None:
        # The names of a batch are counted first, so the plan meets one row per name.
        counted = batch.groupBy(*keys[:3]).agg(F.count(F.lit(1)).alias("event_count"))
        groups = lookup.read("lookup").select("property_id", "event_name", "event_group", F.lit(True).alias("found"))
        table.add(counted.join(groups, ["property_id", "event_name"], "left")
                  .withColumn("documented", F.coalesce("found", F.lit(False))), batch_id)
    query = events.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(folder, "checkpoints", "plan_counts")).start()
    return query, table
