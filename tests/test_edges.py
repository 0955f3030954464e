"""Edge cases of parsing, diffing, typing, addresses and expiry (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from snaplog.functions.address import address_columns
from snaplog.functions.text import epoch_from_text, int_from_text
from snaplog.operators import diff as diff_ops
from snaplog.operators import history as hist
from snaplog.operators import staging as stg
from snaplog.plans.feed import FeedFrames
from snaplog.schemas import STAGE_SCHEMA

from .scenario import call, feed_frame, utc

T0 = dt.datetime(2024, 9, 1, 15, 0)


def doc(minute: int, payload: str, feed: str = "f1"):
    return (f"raw/{feed}/active_calls_2024090110{minute:02d}.json", utc(T0.replace(minute=minute)), payload)


def body(*calls):
    return json.dumps({"body": list(calls)})


X = call("24-9", "X1", "10:00:00", "100", "Main St")


def types_by_seq(frames):
    out = {}
    for r in frames.diff.collect():
        out.setdefault(r["snapshot_seq"], []).append((r["change_type"], r["unit_number"]))
    return out


def test_broken_documents_delete_nothing(spark):
    rows = [doc(0, body(X)), doc(2, ""), doc(4, '{"body": [{"incident_number"'), doc(6, '{"error": 1}'),
            doc(8, '{"body": "Service Unavailable"}'), doc(10, body(X))]
    frames = FeedFrames(feed_frame(spark, rows))
    states = {r["object_key"][-9:-5]: (r["state"], r["snapshot_seq"]) for r in frames.manifest.collect()}
    assert [v[0] for k, v in sorted(states.items())] == ["valid", "broken", "broken", "broken", "broken", "valid"]
    assert states["1010"][1] == 2
    assert types_by_seq(frames) == {1: [("add", "X1")]}


def test_empty_snapshot_deletes_everything(spark):
    frames = FeedFrames(feed_frame(spark, [doc(0, body(X)), doc(2, body()), doc(4, body(X))]))
    assert types_by_seq(frames) == {1: [("add", "X1")], 2: [("delete", "X1")], 3: [("add", "X1")]}


def test_reordered_members_and_trailing_blank(spark):
    reordered = json.dumps({"body": [dict(reversed(list(X.items())))]})
    padded = dict(X, status="Dispatched ")
    frames = FeedFrames(feed_frame(spark, [doc(0, body(X)), doc(2, reordered), doc(4, body(padded))]))
    assert types_by_seq(frames) == {1: [("add", "X1")], 3: [("update", "X1")]}


def test_key_case_and_null_key(spark):
    lower = dict(X, unit_number="x1")
    no_key = dict(X, incident_number=None)
    frames = FeedFrames(feed_frame(spark, [doc(0, body(X)), doc(2, body(lower, no_key))]))
    assert sorted(types_by_seq(frames)[2]) == [("add", "x1"), ("delete", "X1")]
    rejects = diff_ops.snapshot_rejects(frames.manifest, frames.entries).collect()
    assert [(r["reason"], r["pos"]) for r in rejects] == [("null_key", 1)]


def test_exact_copies_of_a_document_count_once(spark):
    rows = [doc(0, body(X)), doc(0, body(X)), doc(2, body(X))]
    frames = FeedFrames(feed_frame(spark, rows))
    assert frames.manifest.count() == 2
    assert types_by_seq(frames) == {1: [("add", "X1")]}


def test_priority_and_times(spark):
    rows = [
        ("1", None, None, " 2 ", "2024-09-01T00:00:00.000", None, "U", None, "L", None, None, None, "2024-09-01 10:00"),
        ("2", None, None, "n/a", "09/01/2024", "10:00:00", "U", None, "L", None, None, None, "bad"),
        ("3", None, None, "2.7", "2024-09-01T00:00:00.000", "10:00:00", "U", None, "L", None, None, None, None),
    ]
    clean = {r["incident_number"]: r for r in stg.stage_clean(spark.createDataFrame(rows, STAGE_SCHEMA)).collect()}
    assert clean["1"]["priority"] == 2 and clean["2"]["priority"] is None and clean["3"]["priority"] is None
    assert clean["1"]["incident_datetime"] == dt.datetime(2024, 9, 1, 0, 0)  # no time: midnight
    assert clean["2"]["incident_datetime"] is None and clean["2"]["download_datetime"] is None
    q = {r["incident_number"]: r["reasons"] for r in stg.stage_quarantine(spark.createDataFrame(rows, STAGE_SCHEMA)).collect()}
    assert q == {"2": ["bad_download_date", "bad_incident_time", "bad_priority"],
                 "3": ["bad_download_date", "bad_priority"]}


def test_text_numbers(spark):
    df = spark.createDataFrame([("1725000000.0", " 7 "), ("", "+3"), (None, "-0"), ("x", "1e3")], "e string, p string")
    got = df.select(epoch_from_text(F.col("e")), int_from_text(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [(1725000000, 7), (None, 3), (None, 0), (None, None)]


def test_address_rules(spark):
    df = spark.createDataFrame(
        [(" ", "Main St"), (None, "A / B"), (None, "B / A"), (None, "A/"), ("X", " Tab\tSt\t"), ("1", None)],
        "block string, location string",
    )
    cols = address_columns(F.col("block"), F.col("location"), "dallas", "tx")
    got = df.select(*[cols[c].alias(c) for c in ["address_type", "block", "location", "address_id"]]).collect()
    assert got[0]["address_type"] == "exact" and got[0]["block"] == " "
    assert got[1]["location"] == "a,b" and got[2]["location"] == "b,a"
    assert got[1]["address_id"] != got[2]["address_id"]
    assert got[3]["location"] == "a,"
    assert got[4]["location"] == "tab\tst" and got[4]["block"] == "x"
    assert got[5]["location"] is None and got[5]["address_id"] is None


def _history(spark, rows):
    cols = ["call_id", "update_date", "change_type", "expires_on"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for c in ["address_id", "beat", "block", "date", "division", "incident_number", "location", "nature_of_call",
              "priority", "reporting_area", "status", "time", "unit_number"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_expiry_boundary(spark):
    df = _history(spark, [("a", "2024-09-01 10:00:00", "add", "100.0"), ("b", "2024-09-01 10:00:00", "add", "101"),
                          ("c", "2024-09-01 10:00:00", "add", None)])
    assert sorted(r["call_id"] for r in hist.ttl_expiry(df, 100).collect()) == ["b", "c"]


def test_ties_are_kept_in_the_flagship_view(spark):
    df = _history(spark, [("a", "2024-09-01 10:00:00", "add", "1"), ("a", "2024-09-01 10:05:00", "update", "1"),
                          ("a", "2024-09-01 10:05:00", "update", "2"), ("b", "nope", "add", "1"),
                          ("b", "nope", "update", "1")])
    got = sorted((r["call_id"], r["expires_on"]) for r in hist.current_active_calls(df).collect())
    assert got == [("a", "1"), ("a", "2"), ("b", "1"), ("b", "1")]


def test_january_duration_is_an_hour_longer_with_fixed_offset(spark):
    df = _history(spark, [("a", "2024-01-10 16:30:00", "add", "1")])
    df = df.withColumn("date", F.lit("2024-01-10T00:00:00.000")).withColumn("time", F.lit("10:00:00"))
    fixed = hist.call_durations(df).first()["call_duration_minutes"]
    zoned = hist.call_durations(df, zoned=True).first()["call_duration_minutes"]
    assert fixed - zoned == 60
