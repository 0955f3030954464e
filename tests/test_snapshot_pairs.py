"""Long feeds (made up for the tests): each call beside its state in the snapshot before, in one light shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snaplog.operators import diff as diff_ops
from snaplog.schemas import CALL_FIELDS

from .scenario import utc

LENGTH = 3 * diff_ops.SNAPSHOTS_PER_SPAN + 2
#: Status of each call by snapshot: always listed, every other time, in pairs, and once.
CALLS = {
    "steady": {seq: f"s{seq // 5}" for seq in range(1, LENGTH + 1)},
    "odd": {seq: "o" for seq in range(1, LENGTH + 1, 2)},
    "pairs": {seq: f"p{seq}" for seq in range(1, LENGTH + 1) if seq % 3},
    "border": {diff_ops.SNAPSHOTS_PER_SPAN - 1: None},
}


def _time(seq):
    return utc(dt.datetime(2024, 9, 1) + dt.timedelta(minutes=2 * seq))


def _entries(spark, calls, copies=1):
    """Snapshot entries; of the copies in a snapshot, only the last in array order has the call's status."""
    rows = [
        ("f", f"k{seq}", _time(seq), seq, _time(seq + 1) if seq < LENGTH else None, pos,
         *[{"incident_number": call, "unit_number": "U", "status": status if pos == copies - 1 else "zz"}.get(f) for f in CALL_FIELDS])
        for call, listed in calls.items() for seq, status in listed.items() for pos in range(copies)
    ]
    schema = "feed string, object_key string, snapshot_ts timestamp, snapshot_seq int, next_snapshot_ts timestamp, pos int, "
    return spark.createDataFrame(rows, schema + ", ".join(f"{f} string" for f in CALL_FIELDS))


def _expected(calls):
    return sorted(
        (call, seq, seq in listed, str(listed.get(seq)), seq - 1 in listed, str(listed.get(seq - 1)), int(_time(seq).timestamp()))
        for call, listed in calls.items() for seq in range(1, LENGTH + 1) if seq in listed or seq - 1 in listed
    )


def _found(pairs):
    status = [[F.col(side).isNotNull(), F.coalesce(f"{side}.status", F.lit("None"))] for side in ("cur", "prev")]
    return sorted(map(tuple, pairs.select("incident_number", "snapshot_seq", *status[0], *status[1], F.unix_seconds("_ts")).collect()))


def _shuffled_rows(node):
    """Rows written by the exchanges of a plan that has run."""
    own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_calls_are_paired_across_long_feeds(spark):
    for copies in (1, 3):
        assert _found(diff_ops.pair_snapshots(_entries(spark, CALLS, copies))) == _expected(CALLS)


def test_entries_are_shuffled_about_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan itself keeps the counts
    pairs = diff_ops.pair_snapshots(_entries(session, {"steady": CALLS["steady"]}))
    assert len(pairs.collect()) == LENGTH
    assert LENGTH <= _shuffled_rows(pairs._jdf.queryExecution().executedPlan()) <= LENGTH + 4
