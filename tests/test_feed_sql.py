"""Snapshot-archive jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from snaplog.plans import feed as P

from .compare import assert_same, duck

CASES = [
    (P.snapshot_manifest, P.SNAPSHOT_MANIFEST_SQL),
    (P.previous_snapshot, P.PREVIOUS_SNAPSHOT_SQL),
    (P.snapshot_scan, P.SNAPSHOT_SCAN_SQL),
    (P.snapshot_dedup, P.SNAPSHOT_DEDUP_SQL),
    (P.snapshot_adds, P.SNAPSHOT_ADDS_SQL),
    (P.snapshot_deletes, P.SNAPSHOT_DELETES_SQL),
    (P.snapshot_updates, P.SNAPSHOT_UPDATES_SQL),
    (P.snapshot_diff, P.SNAPSHOT_DIFF_SQL),
    (P.change_union, P.CHANGE_UNION_SQL),
    (P.change_stamp, P.CHANGE_STAMP_SQL),
    (P.snapshot_change_log, P.SNAPSHOT_CHANGE_LOG_SQL),
    (P.row_fingerprint, P.ROW_FINGERPRINT_SQL),
    (P.address_normalize, P.ADDRESS_NORMALIZE_SQL),
    (P.distinct_addresses, P.DISTINCT_ADDRESSES_SQL),
    (P.geocode_requests, P.GEOCODE_REQUESTS_SQL),
    (P.status_transitions, P.STATUS_TRANSITIONS_SQL),
    (P.snapshot_gaps, P.SNAPSHOT_GAPS_SQL),
    (P.change_counts, P.CHANGE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_root, query, sql):
    assert_same(query(spark, medium_root), duck(medium_root, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), duck(odd_root, sql))


def test_rejects(spark, medium_root):
    got = P.snapshot_rejects(spark, medium_root).drop("entry_json")
    assert_same(got, duck(medium_root, P.SNAPSHOT_REJECTS_SQL))
