"""Each job with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from planwatch.plans import jobs
from planwatch.plans.reference_sql import reference_sql
from tests.compare import diff

TABLES = ("event_log", "intraday_log", "plan_events", "plan_parameters", "audit_settings",
          "definition_registry", "key_event_registry", "change_history", "raw_annotations",
          "container_versions", "anomaly_dismissals")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def check(spark, folder, name):
    cols, expected = duck(folder, reference_sql()[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols, (df.columns, cols)
    problem = diff(expected, df.collect())
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)
