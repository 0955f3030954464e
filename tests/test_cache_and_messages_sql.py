"""Cache jobs, the change stream and notifications against DuckDB statements."""

from __future__ import annotations

import pytest

from snaplog.plans import addresses as A
from snaplog.plans import messages as M

from .compare import assert_same, duck

CASES = [
    (A.address_cache_live, A.ADDRESS_CACHE_LIVE_SQL),
    (A.address_cache_hits, A.ADDRESS_CACHE_HITS_SQL),
    (A.address_cache_misses, A.ADDRESS_CACHE_MISSES_SQL),
    (A.geocode_addresses, A.GEOCODE_ADDRESSES_SQL),
    (A.address_cache_refresh, A.ADDRESS_CACHE_REFRESH_SQL),
    (M.insert_routing, M.INSERT_ROUTING_SQL),
    (M.tagged_item_import, M.TAGGED_ITEM_IMPORT_SQL),
    (M.tagged_address_import, M.TAGGED_ADDRESS_IMPORT_SQL),
    (M.change_export, M.CHANGE_EXPORT_SQL),
    (M.keyed_upsert, M.KEYED_UPSERT_SQL),
    (M.notification_unnest, M.NOTIFICATION_UNNEST_SQL),
    (M.raw_object_filter, M.RAW_OBJECT_FILTER_SQL),
    (M.notification_ingest, M.NOTIFICATION_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_root, query, sql):
    assert_same(query(spark, medium_root), duck(medium_root, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), duck(odd_root, sql))
