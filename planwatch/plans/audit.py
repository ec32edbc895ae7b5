"""One audit run: the input tables, the settings and every derived DataFrame, built lazily.

``AuditRun`` composes the operators in the order the daily audit needs them.
Each attribute is a lazy DataFrame built once per run, so jobs that need the
same intermediate (say, parameter daily counts) share its plan; Spark reuses
identical exchanges within one query.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.config import GLOBAL_EVENT, AuditConfig
from planwatch.operators import anomaly as an
from planwatch.operators import counts as ct
from planwatch.operators import incremental as inc
from planwatch.operators import plan as pl
from planwatch.operators import reconcile as rc
from planwatch.plans.day_counts import DayCounts
from planwatch.session import new_run_dir
from planwatch.sources import settings as st
from planwatch.sources.log import day_text, late_properties, latest_day, resolve_feeds, with_day
from planwatch.sources.store import ResultStore
from planwatch.sources.tables import AuditTables

def input_derived(fn=None, *, written: bool = False):
    """A run property that depends on the input tables alone (plan, settings), not on the day.

    It is built once per :class:`AuditTables` and shared by every run over
    those tables, so a replay of many days analyses the plan once. With
    ``written`` the frame is also written out like a run aggregate: plans
    that use it several times then read one small table instead of
    re-deriving it from the raw sheets at each use.
    """
    if fn is None:
        return lambda f: input_derived(f, written=written)
    name = fn.__name__

    @functools.wraps(fn)
    def get(self):
        key = (name, self.share_host)
        cache = self.tables.derived
        with self.tables.lock:             # built once even when run steps ask from several threads
            if key not in cache:
                df = fn(self)
                cache[key] = self._k(df, name) if written else df
            return cache[key]
    return property(get)


AS_OF_VARIABLE = "PLANWATCH_AS_OF"

# Run results that a stored refresh keeps as they are computed.
STORED_SNAPSHOTS = ("event_status", "parameter_status")

# Host of the file-share links written in plan image cells.
DEFAULT_SHARE_HOST = "https://files.example.org"


def audit_day(tables: AuditTables) -> dt.date:
    """The day that ``PLANWATCH_AS_OF`` names, or else the latest in the feeds."""
    named = os.environ.get(AS_OF_VARIABLE)
    if named:
        return dt.date.fromisoformat(named)
    return latest_day(*[f for f in (tables.event_log, tables.intraday_log) if f is not None])


class AuditRun:
    """Everything one daily run derives from the inputs, for ``cfg.as_of``.

    ``first_run`` selects the extended look-back. ``previous`` may hold the
    stored tables of the last run (``event_status``, ``parameter_status``,
    ``event_first_seen``, ``parameter_first_seen``). With ``fresh``, properties
    that have a fresh export are read from it. ``days`` takes the place of the
    window: a run that only counts these past days, from the daily export.
    Runs of several days may share ``counts``, so that they don't each read the log.
    """

    def __init__(self, tables: AuditTables, cfg: AuditConfig, first_run: bool = True,
                 share_host: str = DEFAULT_SHARE_HOST, previous: dict | None = None,
                 store: ResultStore | None = None, fresh: bool = False, days: list[dt.date] | None = None,
                 counts: DayCounts | None = None):
        self.tables = tables
        self.fresh = fresh
        self.days = days
        self.cfg = cfg
        self.first_run = first_run
        self.share_host = share_host
        self.previous = previous or {}
        self.start = cfg.window_start(first_run) if days is None else min(days)
        self.counts = counts if counts is not None and not fresh and counts.covers(self.start, cfg.as_of) else None
        # Daily tables detection reads; a stored refresh points these at the
        # stored history (365 days), a single run uses its own window.
        self.history: dict[str, DataFrame] = {}
        # Aggregates of the log that several results share are computed once
        # and written as parquet to a folder of this run under the shared
        # checkpoint folder. Later plans read the files: lineage is cut, the
        # files survive executor loss, and the planner sees their real size.
        # A plain parquet write is one job; an eager RDD checkpoint of an
        # unpersisted plan would compute it twice. Only aggregates are
        # written, never the log. Tables derived from the plan alone are
        # written once per set of inputs (see ``input_derived``).
        self.materialize = True
        # A stored refresh passes its result store: the snapshots it keeps
        # (``event_status``, ``parameter_status``) are then written once, as
        # the stored version, instead of once here and again in the store.
        self.store = store
        self._run_dir: str | None = None
        self._lock = threading.Lock()

    def _k(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        if self.store is not None and name in STORED_SNAPSHOTS:
            return self.store.write(name, df)
        spark = df.sparkSession
        with self._lock:
            if self._run_dir is None:
                self._run_dir = new_run_dir(spark, "run")
        path = f"{self._run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    def prepare(self) -> None:
        """Build the lazy log inputs (no Spark job runs) before steps use them from several threads."""
        for name in ("log", "event_rows", "parameter_rows"):
            getattr(self, name)

    @classmethod
    def open(cls, spark, tables_dir: str, as_of: dt.date | None = None, **kw) -> "AuditRun":
        """A run over the tables in ``tables_dir``.

        Without ``as_of``, the day to audit comes from the environment variable
        ``PLANWATCH_AS_OF`` (``yyyy-MM-dd``), which schedulers set, or else is
        the latest day in the feeds.
        """
        tables = AuditTables(spark, tables_dir)
        if as_of is None:
            as_of = audit_day(tables)
        return cls(tables, AuditConfig(as_of=as_of), **kw)

    @property
    def as_of(self) -> dt.date:
        return self.cfg.as_of

    # ------------------------------------------------------------ inputs
    @cached_property
    def final_before(self) -> dt.date:
        """The first day of the window whose final export isn't there for every property."""
        t, yesterday = self.tables, self.as_of - dt.timedelta(days=1)
        if self.counts is not None:
            return yesterday if self.counts.is_late(yesterday) else self.as_of
        late = t.intraday_log is not None and not late_properties(t.event_log, t.intraday_log, yesterday).isEmpty()
        return yesterday if late else self.as_of

    @cached_property
    def log(self) -> DataFrame:
        """The resolved log of ``[start, as_of]``: no property-day from two feeds."""
        t = self.tables
        if self.days is not None:
            return with_day(t.event_log.where(F.col("event_date").isin([day_text(d) for d in self.days])))
        return resolve_feeds(t.event_log, t.intraday_log, self.as_of, self.start, fresh=t.fresh_log if self.fresh else None)

    def _counted(self, name: str, count: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``count`` of the log, by property and day among others: shared with other runs, or written for this one."""
        if self.counts is None:
            return self._k(count(self.log), name)
        if self.days is not None:
            return self.counts.of_days(name, count, self.days)
        return self.counts.of_run(name, count, self.start, self.as_of)

    @input_derived
    def audit_excluded(self) -> DataFrame:
        return st.audit_excluded_events(self.tables.settings)

    @input_derived
    def anomaly_excluded(self) -> DataFrame:
        return st.anomaly_excluded_events(self.tables.settings)

    @input_derived
    def parameter_excluded(self) -> DataFrame:
        return st.parameter_exclusions(self.tables.settings)

    @property
    def plan_events(self) -> DataFrame:
        return self.tables.plan_events

    @property
    def plan_parameters(self) -> DataFrame:
        return self.tables.plan_parameters

    # -------------------------------------------------------------- plan
    @input_derived(written=True)
    def published_plan(self) -> DataFrame:
        return pl.publish_plan(self.plan_events, self.plan_parameters)

    @input_derived
    def published_events(self) -> DataFrame:
        return pl.published_events(pl.complete_events(self.plan_events))

    @input_derived
    def plan_edges(self) -> DataFrame:
        return pl.plan_edges(self.published_plan)

    @input_derived
    def listed_edges(self) -> DataFrame:
        """Edges of every parsed plan row (no completeness filter)."""
        return pl.edges(self.plan_events)

    @input_derived(written=True)
    def dictionary(self) -> DataFrame:
        return pl.publishable_parameters(self.plan_parameters, self.listed_edges)

    # ------------------------------------------------------------ events
    @cached_property
    def event_rows(self) -> DataFrame:
        return ct.filter_events(self.log, self.audit_excluded)

    @cached_property
    def event_counts(self) -> DataFrame:
        """Daily counts of the events that occur: the one pass over the log's event columns."""
        return self._counted("event_counts", lambda log: ct.event_daily_counts(ct.filter_events(log, self.audit_excluded)))

    @cached_property
    def event_keys(self) -> DataFrame:
        # Observed keys come from the stored counts, so the log is scanned once.
        observed = self.event_counts.select("property_id", "event_name").distinct()
        planned = self.published_events.select("property_id", "event_name")
        return observed.unionByName(planned).distinct()

    @cached_property
    def event_daily(self) -> DataFrame:
        return ct.densify(self.event_counts, self.event_keys, ["property_id", "event_name"], self.start,
                          self.as_of).select("property_id", "event_date", "event_name", *ct.COUNT_COLS)

    @cached_property
    def event_status(self) -> DataFrame:
        cur = rc.event_status(self.event_daily, self.published_events)
        return self._k(inc.carry_seen_dates(cur, self.previous.get("event_status"), ["property_id", "event_name"]),
                       "event_status")

    @cached_property
    def event_ledger(self) -> DataFrame:
        return inc.update_first_seen(self.previous.get("event_first_seen"),
                                     inc.event_ledger_rows(self.event_status),
                                     ["property_id", "event_name", "platform"])

    @input_derived
    def event_images(self) -> DataFrame:
        return pl.event_images(self.plan_events, self.share_host)

    @cached_property
    def event_inventory(self) -> DataFrame:
        return ct.event_inventory(ct.filter_events(self.log, self.audit_excluded, platforms=None))

    # -------------------------------------------------------- parameters
    @cached_property
    def parameter_rows(self) -> DataFrame:
        """Resolved log rows counted by the parameter audit (platform unfiltered)."""
        return ct.filter_events(self.log, self.audit_excluded, platforms=None)

    @cached_property
    def parameter_daily(self) -> DataFrame:
        return self._counted("parameter_daily", lambda log: ct.parameter_daily_counts(
            ct.filter_events(log, self.audit_excluded, platforms=None), self.parameter_excluded,
            commerce_events=self.cfg.commerce_events, item_fields=self.cfg.item_fields))

    @cached_property
    def parameter_inventory(self) -> DataFrame:
        return ct.parameter_inventory(self.parameter_rows, self.parameter_excluded,
                                      item_fields=self.cfg.item_fields)

    @cached_property
    def expected_edges(self) -> DataFrame:
        events = self.parameter_daily.select("property_id", "event_name").distinct()
        return self._k(pl.expand_globals(self.plan_edges, events), "expected_edges")

    @cached_property
    def parameter_status(self) -> DataFrame:
        direct = self.plan_edges.where(F.col("event_name") != GLOBAL_EVENT)
        cur = rc.parameter_status(self.parameter_daily, self.expected_edges, self.dictionary, direct)
        keys = ["property_id", "event_name", "parameter_name", "parameter_scope"]
        prev = self.previous.get("parameter_status")
        cur = inc.carry_seen_dates(cur, prev, keys)
        return self._k(inc.restore_first_seen(cur, self.previous.get("parameter_first_seen"), prev),
                       "parameter_status")

    @cached_property
    def parameter_daily_dense(self) -> DataFrame:
        """Daily parameter counts zero-filled over the kept status rows."""
        keys = ["property_id", "event_name", "parameter_name", "parameter_scope"]
        return ct.densify(self.parameter_daily, self.parameter_status.select(*keys), keys,
                          self.start, self.as_of) \
            .select("property_id", "event_date", "event_name", "parameter_name", "parameter_scope",
                    *ct.COUNT_COLS)

    @cached_property
    def parameter_ledger(self) -> DataFrame:
        return inc.update_first_seen(self.previous.get("parameter_first_seen"),
                                     inc.parameter_ledger_rows(self.parameter_status),
                                     ["property_id", "parameter_name", "parameter_scope", "platform"])

    @cached_property
    def parameter_rollup(self) -> DataFrame:
        return ct.parameter_rollup(self.parameter_daily)

    # ---------------------------------------------------------- sessions
    @cached_property
    def session_daily(self) -> DataFrame:
        return self._counted("session_daily", ct.session_daily_counts)

    @property
    def history_sessions(self) -> DataFrame:
        return self.history.get("session_daily", self.session_daily)

    @property
    def history_event_daily(self) -> DataFrame:
        return self.history.get("event_daily", self.event_daily)

    @property
    def history_parameter_daily(self) -> DataFrame:
        return self.history.get("parameter_daily", self.parameter_daily_dense)

    @cached_property
    def traffic(self) -> DataFrame:
        return an.traffic_factors(self.history_sessions, self.cfg)

    # --------------------------------------------------------- detection
    @cached_property
    def event_series(self) -> DataFrame:
        """Long-form event counts (today included, no eligibility test)."""
        return an.detection_series(self.history_event_daily, self.history_sessions,
                                   ["property_id", "event_name"], self.anomaly_excluded, self.cfg)

    @cached_property
    def event_baseline(self) -> DataFrame:
        return an.baseline_for(self.history_event_daily, self.history_sessions,
                               ["property_id", "event_name"], self.anomaly_excluded, self.cfg)

    @cached_property
    def parameter_baseline(self) -> DataFrame:
        return an.baseline_for(self.history_parameter_daily, self.history_sessions,
                               ["property_id", "event_name", "parameter_name", "parameter_scope"],
                               self.anomaly_excluded, self.cfg)

    @cached_property
    def event_anomalies(self) -> DataFrame:
        return an.event_anomalies(self.event_baseline, self.traffic, self.cfg)

    @cached_property
    def parameter_anomalies(self) -> DataFrame:
        # The event-count consistency test uses the event series of the same days.
        return an.parameter_anomalies(self.parameter_baseline, self.event_baseline,
                                      self.event_series, self.traffic, self.cfg)

    @cached_property
    def new_events(self) -> DataFrame:
        return an.new_events(self.event_series, self.event_ledger, self.cfg)

    @cached_property
    def new_parameters(self) -> DataFrame:
        return an.new_parameters(self.parameter_rollup, self.parameter_ledger, self.cfg)

    @cached_property
    def anomalies(self) -> DataFrame:
        merged = an.combine(self.event_anomalies, self.parameter_anomalies, self.new_events,
                            self.new_parameters)
        return an.describe(merged).select("property_id", "event_date", "platform", "name", "type", "actual_count",
                    "expected_count", "description", "net_change_percentage", "parameter_scope",
                    "event_name", "upper_bound", "lower_bound")
