"""How long things last in a snapshot archive: statuses, calls and the time of units.

A snapshot holds from its fetch until the feed's next valid one, so a feed's last
snapshot adds no time and whatever it lists is unfinished. Stretches are numbered by
running counts of their starts, which need no task to hold all changes of a busy feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import CALL_FEED, FeedSpec
from .sequence import running_count


def _stretches(events: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Join each start with the end that follows it, by key.

    ``events`` has ``snapshot_seq``, its time ``at``, and the flags ``starts`` and ``ends``;
    one that does both ends the stretch before its own. Returns the keys, ``carry`` as at the
    start, ``start`` and ``end`` (null while unfinished).
    """
    numbered = running_count(
        events.select(F.struct(*keys).alias("_key"), "snapshot_seq", "at", "starts", "ends", F.struct(F.lit(1).alias("_"), *carry).alias("_first")),
        "_key", ["snapshot_seq"], F.col("starts"), "_n")
    roles = F.array(
        F.when(F.col("starts"), F.struct(F.col("_n"), F.lit(True).alias("_start"))),
        F.when(F.col("ends"), F.struct((F.col("_n") - F.col("starts").cast("long")).alias("_n"), F.lit(False).alias("_start"))),
    )
    told = numbered.select("_key", "at", "_first", F.explode(F.array_compact(roles)).alias("_role"))
    starting = F.col("_role._start")
    return told.groupBy("_key", F.col("_role._n").alias("_n")).agg(
        F.max(F.when(starting, F.col("_first"))).alias("_first"),
        F.max(F.when(starting, F.col("at"))).alias("start"),
        F.max(F.when(~starting, F.col("at"))).alias("end"),
    ).select(*[F.col("_key")[k].alias(k) for k in keys], *[F.col("_first")[c].alias(c) for c in carry], "start", "end")


def _seconds(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def status_dwell_times(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Per feed, division and status: how often calls stayed in the status, and for how long.

    A stay lasts until the first snapshot in which the call has another status, regardless
    of case, or is gone. It counts for the division that the call had at its start.
    """
    now, before = F.lower("cur.status"), F.lower("prev.status")
    listed, was_listed = F.col("cur").isNotNull(), F.col("prev").isNotNull()
    moved = ~(listed & was_listed & now.eqNullSafe(before))
    events = pairs.where(moved).select(
        "feed", *spec.keys, "snapshot_seq", F.col("_ts").alias("at"), listed.alias("starts"), was_listed.alias("ends"),
        F.col("cur.division").alias("division"), now.alias("status"))
    stays = _stretches(events, ["feed", *spec.keys], ["division", "status"]).where(F.col("end").isNotNull())
    return stays.withColumn("_s", _seconds("start", "end")).groupBy("feed", "division", "status").agg(
        F.count("*").alias("stays"), F.median("_s").alias("median_seconds"), F.max("_s").alias("longest_seconds"))


def snapshot_churn(diff: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Per feed and UTC day: calls opened and closed, and the median lifetime of the closed ones."""
    events = diff.where(F.col("change_type") != "update").select(
        "feed", *spec.keys, "snapshot_seq", F.date_trunc("second", "_ts").alias("at"),
        (F.col("change_type") == "add").alias("starts"), (F.col("change_type") == "delete").alias("ends"))
    calls = _stretches(events, ["feed", *spec.keys], [])
    closed = F.col("end").isNotNull()
    days = F.array(
        F.struct(F.to_date("start").alias("day"), F.lit(None).cast("double").alias("lifetime")),
        F.when(closed, F.struct(F.to_date("end").alias("day"), _seconds("start", "end").alias("lifetime"))),
    )
    return calls.select("feed", F.explode(F.array_compact(days)).alias("_d")).groupBy("feed", F.col("_d.day").alias("day")).agg(
        F.count(F.when(F.col("_d.lifetime").isNull(), 1)).alias("opened"), F.count("_d.lifetime").alias("closed"),
        F.median("_d.lifetime").alias("median_lifetime_seconds"))


def unit_workload(entries: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Per feed, unit and UTC day: the seconds it was on calls, and on how many incidents.

    A unit on several incidents at once is busy once. The incidents of a unit in one
    snapshot all come from one document, so gathering them is bounded.
    """
    held = entries.where(F.col("incident_number").isNotNull() & F.col("unit_number").isNotNull() & (F.col("next_snapshot_ts") > F.col("snapshot_ts")))
    busy = held.groupBy("feed", "unit_number", "snapshot_seq", "snapshot_ts", "next_snapshot_ts").agg(F.collect_set("incident_number").alias("_incidents"))
    last_day = F.to_date(F.col("next_snapshot_ts") - F.expr("INTERVAL '0.000001' SECOND"))
    by_day = busy.withColumn("day", F.explode(F.sequence(F.to_date("snapshot_ts"), last_day)))
    midnight, next_midnight = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    spent = F.unix_micros(F.least("next_snapshot_ts", next_midnight)) - F.unix_micros(F.greatest("snapshot_ts", midnight))
    # The time goes with the first incident of each snapshot alone.
    told = by_day.select("feed", "unit_number", "day", spent.alias("_spent"), F.posexplode("_incidents").alias("_i", "_incident"))
    return told.groupBy("feed", "unit_number", "day").agg(
        (F.sum(F.when(F.col("_i") == 0, F.col("_spent")).otherwise(0)) / 1e6).alias("busy_seconds"),
        F.count_distinct("_incident").alias("incidents"))
