"""Reports of newest rows, checked by going through all rows in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from snaplog.plans import history, staging
from snaplog.schemas import LATEST_COLUMNS
from snaplog.sources.tables import read_table


@pytest.fixture(params=["medium_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def _time(text, pattern):
    try:
        return dt.datetime.strptime(text, pattern)
    except (TypeError, ValueError):
        return None


def _count(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _newest(rows, key, when):
    """The rows at the greatest time of their key; rows without a key or time are out."""
    top = {}
    usable = [r for r in rows if None not in key(r) and when(r) is not None]
    for r in usable:
        top[key(r)] = max(top.get(key(r), when(r)), when(r))
    return [r for r in usable if when(r) == top[key(r)]]


@pytest.mark.parametrize("reopened", [False, True])
def test_current_calls(spark, root, reopened):
    calls = defaultdict(list)
    for row in read_table(spark, root, "change_history").collect():
        calls[row.call_id].append(row)
    expected = Counter()
    for rows in calls.values():
        newest = max(r.update_date for r in rows)
        last = [r for r in rows if r.update_date == newest]
        if not any(r.change_type == "delete" for r in (last if reopened else rows)):
            expected.update((r.call_id, r.update_date, r.change_type, r.status, 1) for r in last)
    query = history.current_active_calls_reopened if reopened else history.current_active_calls
    assert _count(query(spark, root), ["call_id", "update_date", "change_type", "status", "r"]) == expected


def _versions(spark, root):
    trim = lambda x: None if x is None else x.strip(" ")
    rows = []
    for r in read_table(spark, root, "stage_rows").collect():
        downloaded = _time(r.download_date, "%Y-%m-%d %H:%M")
        number = int(trim(r.priority)) if re.fullmatch(r"[+-]?[0-9]+", trim(r.priority) or "") else None
        rows.append((trim(r.incident_number), trim(r.unit_number), downloaded, number, trim(r.status)))
    return _newest(rows, lambda r: r[:2], lambda r: r[2])


def test_latest_versions(spark, root):
    columns = ["incident_number", "unit_number", "download_datetime", "priority", "status"]
    versions = _versions(spark, root)
    assert _count(staging.latest_version(spark, root), columns) == Counter(versions)
    assert _count(staging.stage_full_refresh(spark, root), columns) == Counter(versions)
    recent = [r for r in versions if r[2].date() >= dt.date(2024, 11, 3)]
    assert _count(staging.recent_updates(spark, root), columns) == Counter(recent)


def test_incremental_merge_keys(spark, root):
    """Merged keys are there once with their new time; all other rows stay as they were."""
    new = {r[:2]: r[2] for r in _versions(spark, root) if r[2].date() >= dt.date(2024, 11, 3)}
    old = [tuple(r) for r in read_table(spark, root, "latest_calls").select(*LATEST_COLUMNS).collect()]
    key = [LATEST_COLUMNS.index(c) for c in ("incident_number", "unit_number")]
    got = [tuple(r) for r in staging.stage_incremental_merge(spark, root).select(*LATEST_COLUMNS).collect()]
    time = LATEST_COLUMNS.index("download_datetime")
    of = lambda r: (r[key[0]], r[key[1]])
    assert Counter(r for r in got if of(r) not in new) == Counter(r for r in old if of(r) not in new)
    assert Counter((of(r), r[time]) for r in got if of(r) in new) == Counter(new.items())


def test_latest_stage_rows(spark, root):
    rows = []
    for r in read_table(spark, root, "stage_rows").collect():
        utc = _time(r.download_date, "%Y-%m-%d %H:%M")
        local = utc and utc.replace(tzinfo=dt.UTC).astimezone(ZoneInfo("America/Chicago")).replace(tzinfo=None) + dt.timedelta(hours=5)
        rows.append((r.incident_number, r.unit_number, local, r.priority, r.status))
    columns = ["incident_number", "unit_number", "download_date", "priority", "status"]
    assert _count(staging.stage_localize(spark, root), columns) == Counter(rows)
    expected = Counter(_newest(rows, lambda r: r[:2], lambda r: r[2]))
    assert _count(staging.latest_stage_rows(spark, root), columns) == expected
    assert _count(staging.stage_report(spark, root), columns) == expected
