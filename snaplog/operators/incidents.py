"""Facts about incidents and the fields that describe them, from snapshots in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.address import address_id
from ..functions.clock import CHANGE_TIME_FORMAT
from ..functions.text import strip_blanks
from ..spec import CALL_FEED, FeedSpec

#: Statuses of a unit that has arrived, in lower case.
ARRIVED = ("at scene", "report writing")


def local_instant(text: Column, not_after: Column, zone: str) -> Column:
    """The instant of local time ``yyyy-MM-dd HH:mm:ss``; null if unreadable or skipped in spring.

    Of the two instants in the hour that autumn repeats, the later one, unless it is past ``not_after``.
    """
    wall = F.try_to_timestamp(text, F.lit(CHANGE_TIME_FORMAT))
    first = F.to_utc_timestamp(wall, zone)
    second = first + F.expr("INTERVAL 1 HOUR")
    repeated = (F.from_utc_timestamp(second, zone) == wall) & (second <= not_after)
    return F.when(repeated, second).when(F.from_utc_timestamp(first, zone) == wall, first)


def incident_facts(dedup: DataFrame, gazetteer: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """One row per feed and incident: what it was, when it was reported, reached and closed, and where.

    ``dedup`` has one entry per snapshot and call. Descriptions come from the first snapshot
    that lists the incident, from its unit with the smallest number there.
    """
    described = F.struct("division", "nature_of_call", "block", "location", F.concat(F.substring("date", 1, 10), F.lit(" "), "time").alias("reported"))
    arrived = F.lower("status").isin(*ARRIVED)
    incidents = dedup.groupBy("feed", "incident_number").agg(
        F.min("snapshot_ts").alias("first_listed"), F.min_by(described, F.struct("snapshot_seq", "unit_number")).alias("_first"),
        F.min(F.when(arrived, F.col("snapshot_ts"))).alias("arrived_at"),
        F.max_by(F.struct("next_snapshot_ts"), "snapshot_seq").alias("_last"), F.count_distinct("unit_number").alias("units"))
    place = address_id(F.col("_first.block"), F.col("_first.location"), spec.city, spec.state)
    best = gazetteer.where("candidate_rank = 1").groupBy("address_id").agg(F.min(F.struct("latitude", "longitude")).alias("_at"))
    return incidents.withColumn("address_id", place).join(best, "address_id", "left").select(
        "feed", "incident_number", "_first.division", "_first.nature_of_call", "address_id",
        local_instant(F.col("_first.reported"), F.col("first_listed"), spec.zone).alias("reported_at"), "first_listed", "arrived_at",
        F.col("_last.next_snapshot_ts").alias("closed_at"), "units", "_at.latitude", "_at.longitude")


def feed_fields(docs: DataFrame) -> DataFrame:
    """Which fields the entries of each feed carry, how often they are filled, since when and until when.

    ``docs`` are parsed documents. All objects in a valid snapshot count, with or without a
    call's key; a name that an entry repeats counts once, with its last value. Copies of a
    document count once.
    """
    entries = docs.withColumn("_copy", F.monotonically_increasing_id()).select("feed", "object_key", "snapshot_ts", "_copy", F.explode("body").alias("_entry"))
    members = F.map_entries(F.from_json("_entry", "map<string,string>"))
    names = F.transform("_members", lambda m: m["key"])
    last = F.filter("_members", lambda m, i: F.array_position(F.slice(names, i + 2, F.size(names)), m["key"]) == 0)
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), F.col("_members")).otherwise(last)
    document = ["feed", "object_key", "snapshot_ts"]
    filled = F.col("value").isNotNull() & (strip_blanks(F.col("value")) != "")
    carried = entries.withColumn("_members", members).where("_members is not null").select(*document, "_copy", F.inline_outer(once))
    counted = carried.groupBy(*document, "_copy", F.col("key").alias("field")).agg(F.count("*").alias("n"), F.count_if(filled).alias("filled"))
    snapshots = counted.groupBy(*document, "field").agg(F.max("n").alias("n"), F.max("filled").alias("filled"))
    at = F.struct("snapshot_ts", "object_key")
    fields = snapshots.groupBy("feed", "field").agg(
        F.sum("n").alias("entries"), F.sum("filled").alias("filled"), F.min("snapshot_ts").alias("first_seen"), F.max(at).alias("_last"))
    # Entries without any member give a row without a field, which only tells that the snapshot has entries.
    newest = fields.groupBy(F.col("feed").alias("_feed")).agg(F.max("_last").alias("_newest"))
    return fields.where("field is not null").join(newest, F.col("feed").eqNullSafe(F.col("_feed"))).select(
        "feed", "field", "entries", "filled", "first_seen", F.col("_last.snapshot_ts").alias("last_seen"), (F.col("_last") == F.col("_newest")).alias("in_newest"))
