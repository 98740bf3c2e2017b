"""Signal-table scans and reports against DuckDB, plus missing-table behaviour."""

from __future__ import annotations

import pytest

from trendscope import jobs
from trendscope.schemas import SIGNAL_SCHEMA
from trendscope.sources import signals as sig

from .oracle import assert_same, duck

TABLE_JOBS = ["read_signals", "processed_dates", "signal_count", "date_bounds", "duplicate_signal_keys"]


@pytest.mark.parametrize("name", TABLE_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), jobs.reference_query(name))


def test_missing_table_reads_empty(spark, tmp_path):
    df = sig.read_signals(spark, str(tmp_path / "absent"))
    assert df.schema == SIGNAL_SCHEMA
    assert df.count() == 0
    assert sig.signal_count(df).collect()[0]["n_rows"] == 0
    bounds = sig.date_bounds(df).collect()[0]
    assert bounds["min_date"] is None and bounds["max_date"] is None
    assert sig.processed_dates(df).count() == 0
