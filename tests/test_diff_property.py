"""Random feeds (made up for the test) diffed by Spark and by a plain Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snaplog.operators import diff as diff_ops
from snaplog.plans.feed import FeedFrames
from snaplog.schemas import CALL_FIELDS, VALUE_FIELDS

from .scenario import feed_frame, utc

KEYS = [("24-1", "A1"), ("24-1", "a1"), ("24-2", "B2"), ("24-3", " C3")]
STATUS = ["Dispatched", "DISPATCHED", "At Scene", "At Scene ", None]

entry = st.tuples(st.sampled_from(KEYS), st.sampled_from(STATUS), st.sampled_from(["1", "2", None]))
document = st.one_of(
    st.lists(entry, max_size=5).map(lambda es: ("valid", es)),
    st.sampled_from(["", '{"body": "down"}', '{"body": [']).map(lambda p: ("broken", p)),
)


def to_call(e):
    (inc, unit), status, priority = e
    fields = dict.fromkeys(CALL_FIELDS)
    fields.update(incident_number=inc, unit_number=unit, status=status, priority=priority, division="D")
    return fields


def expected(docs):
    """The rules read plainly: valid snapshots in order; last entry per key wins."""
    out, prev = set(), None
    seq = 0
    for i, (kind, content) in enumerate(docs):
        if kind != "valid":
            continue
        seq += 1
        cur = {}
        for e in content:
            c = to_call(e)
            cur[(c["incident_number"], c["unit_number"])] = c
        before = prev or {}
        for k, c in cur.items():
            if k not in before:
                out.add((seq, "add", k))
            elif any((c[f] or "").lower() != (before[k][f] or "").lower() or (c[f] is None) != (before[k][f] is None)
                     for f in VALUE_FIELDS):
                out.add((seq, "update", k))
        for k in before:
            if k not in cur:
                out.add((seq, "delete", k))
        prev = cur
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(document, min_size=1, max_size=5))
def test_random_feeds(spark, docs):
    rows = []
    for i, (kind, content) in enumerate(docs):
        payload = json.dumps({"body": [to_call(e) for e in content]}) if kind == "valid" else content
        rows.append((f"raw/p/active_calls_2024090110{i:02d}.json", utc(dt.datetime(2024, 9, 1, 15, i)), payload))
    frames = FeedFrames(feed_frame(spark, rows))
    got = {(r["snapshot_seq"], r["change_type"], (r["incident_number"], r["unit_number"]))
           for r in frames.diff.collect()}
    assert got == expected(docs)
    union = {(r["snapshot_seq"], r["change_type"], (r["incident_number"], r["unit_number"]))
             for r in diff_ops.change_union(frames.pairs).collect()}
    assert union == got
