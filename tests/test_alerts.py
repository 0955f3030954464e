"""Streamed alerts against a plain reading of the rules, for any split into batches."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from snaplog.streaming.alerts import ALERT_SCHEMA, stream_waiting_alerts

from .compare import duck
from .test_streaming import staged


def alerts_by_hand(root):
    """The alerts of the on-time documents in stored order; times in microseconds."""
    newest, snapshots = {}, defaultdict(list)
    for key, at, payload in duck(root, "SELECT object_key, epoch_us(fetched_at), payload FROM feed_snapshots"):
        feed = re.match(r"raw/([^/]+)/", key)
        feed = feed and feed[1]
        if feed in newest and at <= newest[feed]:
            continue
        newest[feed] = at
        try:
            body = json.loads(payload)["body"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(body, list):
            calls = {(c.get("incident_number"), c.get("unit_number")): c for c in body}
            snapshots[feed].append((at, {k: c for k, c in calls.items() if None not in k}))
    found = set()
    for feed, listed in snapshots.items():
        stays = {}
        for at, calls in listed:
            present = {incident for incident, _ in calls}
            stays = {i: s for i, s in stays.items() if i in present}
            for incident in present:
                since, arrived, decided = stays.get(incident, (at, False, False))
                units = [c for (i, _), c in calls.items() if i == incident]
                arrived = arrived or any((c.get("status") or "").lower() in ("at scene", "report writing") for c in units)
                due = at - since >= 300_000_000
                if due and not decided and not arrived:
                    found.add((feed, incident, since, at, len(units)))
                stays[incident] = since, arrived, decided or due
    return found


@pytest.mark.parametrize("parts", [1, 5])
def test_alerts(spark, medium_root, tmp_path, parts):
    source, release, n = staged(medium_root, "feed_snapshots", tmp_path, parts)
    folder = str(tmp_path / "job")
    for count in (max(1, n // 2), n):  # the second run restarts from the checkpoint
        release(count)
        stream_waiting_alerts(spark, source, folder, max_files_per_trigger=1)
    rows = spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts").selectExpr(
        "feed", "incident_number", "unix_micros(waiting_since)", "unix_micros(alerted_at)", "units").collect()
    want = alerts_by_hand(medium_root)
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want
