"""Jobs whose answer plain SQL can state, checked against DuckDB on the raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import rows_of
from ledgerlake.plans import extraction as E
from ledgerlake.plans import loads as L
from ledgerlake.plans import reports as Rp
from ledgerlake.plans.reference_sql import ORACLES

JOBS = {
    "merge_run_log": L.merge_run_log,
    "merge_checkpoints": L.merge_checkpoints,
    "summarize_outcomes": Rp.summarize_outcomes,
    "recent_run_status": Rp.recent_run_status,
    "checkpoint_lag": Rp.checkpoint_lag,
    "archive_payloads": E.archive_payloads,
    "find_repeated_payloads": Rp.find_repeated_payloads,
    "retain_latest_payloads": Rp.retain_latest_payloads,
    "upgrade_table_schema": E.upgrade_table_schema,
    "classify_feed_health": Rp.classify_feed_health,
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("payloads", "load_events", "probe_log", "legacy_vouchers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = JOBS[name](spark, folder)
    cols = got.columns
    expected, ecols = duck(folder, ORACLES[name])
    assert set(cols) == set(ecols)
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of(expected, cols)
