"""Change-history reports against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from snaplog.plans import history as H

from .compare import assert_same, duck

CASES = [
    (H.never_deleted, H.NEVER_DELETED_SQL),
    (H.non_delete_changes, H.NON_DELETE_CHANGES_SQL),
    (H.change_history_dedup, H.CHANGE_HISTORY_DEDUP_SQL),
    (H.change_history_typed, H.CHANGE_HISTORY_TYPED_SQL),
    (H.call_durations, H.CALL_DURATIONS_SQL),
    (H.call_durations_zoned, H.CALL_DURATIONS_ZONED_SQL),
    (H.ttl_expiry, H.TTL_EXPIRY_SQL),
    (H.call_versions, H.CALL_VERSIONS_SQL),
    (H.reopened_calls, H.REOPENED_CALLS_SQL),
    (H.calls_by_division_day, H.CALLS_BY_DIVISION_DAY_SQL),
    (H.address_enrich, H.ADDRESS_ENRICH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_root, query, sql):
    assert_same(query(spark, medium_root), duck(medium_root, sql))


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_small(spark, small_root, query, sql):
    assert_same(query(spark, small_root), duck(small_root, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), duck(odd_root, sql))
