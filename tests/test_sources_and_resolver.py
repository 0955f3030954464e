"""Text readers, the resolver hook and clock edge cases (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt

from snaplog.operators import addresses as addr_ops
from snaplog.schemas import STAGE_COLUMNS
from snaplog.sinks.archive import archive_by_minute
from snaplog.sources.text_tables import read_stage_text

from .compare import assert_same
from .scenario import feed_frame, utc


def test_unquoted_stage_text(spark, tmp_path):
    lines = ["|".join(STAGE_COLUMNS),
             '24-1|North|Say "hi"| 2 |2024-09-01T00:00:00.000|10:00:00|A1||Main St|100|1000|Dispatched|2024-09-01 10:00',
             "24-2|South|x|n/a||||  |A / B|||At Scene|bad"]
    (tmp_path / "part-0.txt").write_text("\n".join(lines) + "\n")
    got = read_stage_text(spark, str(tmp_path))
    want = [tuple(line.split("|")) for line in lines[1:]]
    assert_same(got, want)


def test_resolver_hook(spark):
    requests = spark.createDataFrame([("a1", "dallas tx 100 main st"), ("a2", "nowhere"), ("a3", "explode")],
                                     "address_id string, query string")

    def resolver(query):
        if query == "explode":
            raise RuntimeError("lookup failed")
        if query == "nowhere":
            return []
        return [{"label": "100 Main St", "latitude": 32.7, "longitude": -96.8}]

    resolved = addr_ops.geocode_with_resolver(requests, resolver, 1_000, partitions=2, requests_per_second=100)
    out = {r["address_id"]: r for r in resolved.collect()}
    assert out["a1"]["failed"] is False and out["a1"]["addresses"][0]["label"] == "100 Main St"
    assert out["a1"]["expires_on"] == 1_000 + 129_600
    assert out["a2"]["addresses"] == [] and out["a2"]["failed"] is False
    assert out["a3"]["failed"] is True and out["a3"]["addresses"] is None


def test_repeated_autumn_hour_keeps_both_fetches(spark):
    # 01:30 local on 2024-11-03 happens twice: 06:30 and 07:30 UTC.
    rows = [("raw/f/active_calls_202411030130.json", utc(dt.datetime(2024, 11, 3, 6, 30, 5)), '{"body": []}'),
            ("raw/f/active_calls_202411030130.json", utc(dt.datetime(2024, 11, 3, 7, 30, 5)), '{"body": []}')]
    archived = archive_by_minute(feed_frame(spark, rows)).collect()
    assert len(archived) == 2
    assert {r["local_label"] for r in archived} == {"202411030130"}


def test_last_fetch_in_a_minute_wins(spark):
    rows = [("raw/f/active_calls_202409011000.json", utc(dt.datetime(2024, 9, 1, 15, 0, 5)), "first"),
            ("raw/f/active_calls_202409011000.json", utc(dt.datetime(2024, 9, 1, 15, 0, 50)), "second")]
    archived = archive_by_minute(feed_frame(spark, rows)).collect()
    assert [r["payload"] for r in archived] == ["second"]
