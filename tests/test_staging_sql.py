"""Staged-row reports and the latest-version table against DuckDB statements."""

from __future__ import annotations

import pytest

from snaplog.plans import staging as S

from .compare import assert_same, duck

CASES = [
    (S.stage_clean, S.STAGE_CLEAN_SQL),
    (S.newest_download, S.NEWEST_DOWNLOAD_SQL),
    (S.stage_quarantine, S.STAGE_QUARANTINE_SQL),
    (S.incident_summary, S.INCIDENT_SUMMARY_SQL),
    (S.duplicate_latest_keys, S.DUPLICATE_LATEST_KEYS_SQL),
    (S.partition_scan, S.PARTITION_SCAN_SQL),
    (S.external_tables, S.EXTERNAL_TABLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_root, query, sql):
    assert_same(query(spark, medium_root), duck(medium_root, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), duck(odd_root, sql))


def test_stage_report_order(spark, medium_root):
    rows = S.stage_report(spark, medium_root).select("download_date", "incident_number", "unit_number").collect()
    keys = [(r[0], r[1].encode("utf-8"), r[2].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
