"""Incidents linked to events, against a comparison of all pairs (incidents made up for the tests)."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from snaplog.operators.linked import linked_incidents
from snaplog.plans.archive_reports import incident_facts
from snaplog.plans.archive_reports import linked_incidents as linked_of_archive

from .compare import assert_same

SCHEMA = "feed string, incident_number string, nature_of_call string, address_id string, reported_at timestamp, latitude double, longitude double"
START = datetime(2024, 5, 1, 12)


def metres(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in r[5:7]] for r in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def all_pairs(rows: list[tuple]) -> list[tuple]:
    """The same result by comparing every incident with every other."""
    event = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if None in (a[2], b[2], a[4], b[4]) or a[2].lower() != b[2].lower() or abs(a[4] - b[4]) > timedelta(minutes=30):
                continue
            if a[3] is not None and a[3] == b[3] or None not in (*a[5:7], *b[5:7]) and metres(a, b) <= 500:
                event = [event[j] if e == event[i] else e for e in event]
    out = []
    for e in set(event):
        members = [r for r, x in zip(rows, event, strict=True) if x == e]
        if len(members) > 1:
            lead = min(members, key=lambda r: (r[4], r[0] is not None, r[0] or "", r[1]))
            out += [(r[0], r[1], lead[0], lead[1], len(members)) for r in members]
    return out


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    # Around a city, the 180th meridian and a pole.
    for lat, lon, spread in ((32.78, -96.8, 0.02), (10.0, 180.0, 0.02), (89.99, 0.0, 0.01)):
        places = {f"a{i}": (lat + rng.uniform(-spread, spread), (lon + rng.uniform(-spread, spread) * (9000 if lat > 80 else 1) + 180) % 360 - 180)
                  for i in range(40)}
        places |= {"unplaced": (None, None), None: (None, None)}
        rows = []
        for i in range(300):
            address = rng.choice([*places])
            time = None if i % 40 == 7 else START + timedelta(minutes=rng.randrange(0, 600, 5))
            rows.append((rng.choice(["north", "south", None]), f"i{i:03}", rng.choice(["Fire", "FIRE", "Theft", None]), address, time, *places[address]))
        expected = all_pairs(rows)
        assert 20 < len(expected) < 290
        assert_same(linked_incidents(spark.createDataFrame(rows, SCHEMA)), expected)


def test_long_chains_and_busy_addresses_are_one_event(spark):
    chain = [("north", f"c{i:03}", "Fire", "chain", START + timedelta(minutes=30 * i), None, None) for i in range(60)]
    busy = [("north", f"b{i:05}", "Theft", "busy", START + timedelta(seconds=i % 1000), 32.0, -96.0) for i in range(20_000)]
    apart = [("north", "x1", "Fire", "apart", START, 1.0, 1.0), ("north", "x2", "Fire", "apart", START + timedelta(minutes=30, seconds=1), 1.0, 1.0)]
    found = linked_incidents(spark.createDataFrame(chain + busy + apart, SCHEMA)).groupBy("lead_incident", "incidents").count()
    assert_same(found, [("c000", 60, 60), ("b00000", 20_000, 20_000)])


def test_no_incidents(spark):
    assert linked_incidents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_archive(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        rows = [tuple(r) for r in incident_facts(spark, root).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
        assert_same(linked_of_archive(spark, root), all_pairs(rows))
