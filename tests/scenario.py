"""A small hand-worked feed: three snapshots of four calls (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from snaplog.schemas import FEED_SNAPSHOTS_SCHEMA

DAY = "2024-09-01T00:00:00.000"


def call(incident, unit, time, block, location, status="Dispatched", priority="2"):
    return {
        "incident_number": incident,
        "division": "Central",
        "nature_of_call": "Disturbance",
        "priority": priority,
        "date": DAY,
        "time": time,
        "unit_number": unit,
        "block": block,
        "location": location,
        "beat": "100",
        "reporting_area": "1000",
        "status": status,
    }


A = ("24-001", "A101", "09:50:30", "100", "Main St")
B = ("24-001", "B202", "09:50:30", "100", "MAIN ST")
C = ("24-002", "C303", "09:55:00", None, "Elm St / Oak Ave")
D = ("24-003", "D404", "10:01:00", "200", "Pine Rd")

SNAPSHOTS = [
    ("raw/golden/active_calls_202409011000.json", dt.datetime(2024, 9, 1, 15, 0),
     [call(*A), call(*B), call(*C)]),
    ("raw/golden/active_calls_202409011002.json", dt.datetime(2024, 9, 1, 15, 2),
     [call(*A, status="At Scene"), call(*B, status="DISPATCHED"), call(*D, priority="3"), call(*D, priority="1")]),
    ("raw/golden/active_calls_202409011004.json", dt.datetime(2024, 9, 1, 15, 4),
     [call(*B, status="DISPATCHED"), call(*C), call(D[0], D[1], D[2], None, D[4], priority="1")]),
]

CALL_IDS = {
    "A": "8767490425bca5292541218b0bf1a2f99721a9ac",
    "B": "5c5c707b44b83ce0933c87684f299cff2922e912",
    "C": "18851ead0556fbba139e632dca1842167b02c322",
    "D": "9ee77657e165167864fc93736868f90b2279a8e8",
}

ADDRESS_IDS = {
    "exact|100|main st|dallas|tx": "16e3a7f82220712c78a91172ccc346f6b68d18d6",
    "intersection||elm st,oak ave|dallas|tx": "eb47b447db0cf09a871cd9d6906c7cee6d59eb3c",
    "exact|200|pine rd|dallas|tx": "7c5cc8a663f9cd40c706290be18df8acdde4c2d9",
    "intersection||pine rd|dallas|tx": "c8a9d3032611134c5218aa7da48df9986fe636e0",
}


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc)


def snapshot_rows(snapshots=SNAPSHOTS, extra=()):
    rows = [(key, utc(ts), json.dumps({"body": body})) for key, ts, body in snapshots]
    return rows + list(extra)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, FEED_SNAPSHOTS_SCHEMA)

