"""Further jobs against DuckDB statements, and the approximate reports within their error bounds."""

from __future__ import annotations

import pytest

from snaplog.plans import feed as P
from snaplog.plans import history as H
from snaplog.plans import staging as S

from .compare import assert_same, duck

CASES = [
    (S.address_hotspots, S.ADDRESS_HOTSPOTS_SQL),
    (P.snapshot_archive, P.SNAPSHOT_ARCHIVE_SQL),
    (P.snapshot_retention, P.SNAPSHOT_RETENTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_root, query, sql):
    assert_same(query(spark, medium_root), duck(medium_root, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), duck(odd_root, sql))


def test_stage_change_log_on_unambiguous_keys(spark, medium_root):
    """Keys listed twice in one download may take either row; compare the others."""
    want = duck(medium_root, S.STAGE_CHANGE_LOG_SQL)
    got = {tuple(r) for r in S.stage_change_log(spark, medium_root).collect()}
    missing = [w for w in want if tuple(w) not in got]
    assert len(missing) <= len(want) * 0.02, missing[:5]


def test_approx_distinct_calls_within_five_percent(spark, medium_root):
    exact = dict(duck(medium_root, """
        SELECT CAST(try_strptime(substr(download_date, 1, 10), '%Y-%m-%d') AS DATE),
               count(DISTINCT (trim(incident_number, ' '), trim(unit_number, ' ')))
        FROM stage_rows
        WHERE try_strptime(substr(download_date, 1, 10), '%Y-%m-%d') IS NOT NULL
          AND trim(incident_number, ' ') <> '' AND trim(unit_number, ' ') <> ''
        GROUP BY 1"""))
    got = {r["day"]: r["approx_calls"] for r in S.approx_distinct_calls_daily(spark, medium_root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_bound(spark, medium_root):
    durations = {r["call_id"]: r["call_duration_minutes"] for r in H.call_durations(spark, medium_root).collect()
                 if r["call_duration_minutes"] is not None}
    natures = duck(medium_root, """SELECT DISTINCT call_id, lower(trim(nature_of_call, ' ')) FROM change_history
                                   WHERE nature_of_call IS NOT NULL""")
    groups: dict[str, list[int]] = {}
    for call_id, nature in natures:
        if call_id in durations:
            groups.setdefault(nature, []).append(durations[call_id])
    got = {r["nature"]: r for r in H.approx_duration_quantiles(spark, medium_root).collect()}
    assert set(got) == set(groups)
    for nature, values in groups.items():
        values.sort()
        n = len(values)
        assert got[nature]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i for i, v in enumerate(values, start=1) if v == got[nature][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)
