"""Incidents that are probably one event reported several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .graph import connected_components

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two places on the globe."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cubes(reach_m: float) -> tuple[Column, Column]:
    """The cube of space that holds a place, and all cubes within ``reach_m`` of it.

    Cubes of twice the reach are cut from the space around the globe, not from degrees, so
    they are as wide at any latitude and have no seam at the 180th meridian.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    at = lambda axis, off: F.floor((axis * EARTH_RADIUS_M + off) / (2 * reach_m))
    near = [F.array_distinct(F.array(at(a, -reach_m), at(a, reach_m))) for a in axes]
    cubes = F.flatten(F.transform(near[0], lambda x: F.flatten(F.transform(
        near[1], lambda y: F.transform(near[2], lambda z: F.concat_ws(" ", x, y, z))))))
    return F.concat_ws(" ", *[at(a, 0.0) for a in axes]), cubes


def linked_incidents(incidents: DataFrame, minutes: int = 30, reach_m: float = 500.0) -> DataFrame:
    """The incidents of every event that was reported at least twice, with the event's first incident.

    Two incidents are linked if their kind is the same but for case, their reports are at most
    ``minutes`` apart, and they have the same address or lie at most ``reach_m`` apart. Links
    chain. Incidents without a time, kind or address are linked to none.

    Time is cut into spans of ``minutes``. All reports of a kind from one address within a
    span are linked, and of two neighbouring spans the last report of one and the first of the
    other tell whether they are. So only addresses are compared, once for each span, however
    many incidents they have.
    """
    shared_dir(incidents.sparkSession)
    width = minutes * 60_000_000
    time = F.unix_micros("reported_at")
    usable = incidents.where("reported_at is not null and nature_of_call is not null and address_id is not null").select(
        "feed", "incident_number", "reported_at", "latitude", "longitude",
        F.struct(F.lower("nature_of_call").alias("kind"), "address_id", F.floor(time / width).alias("span")).alias("node")).checkpoint()

    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    own, near = _cubes(reach_m)
    nodes = usable.groupBy("node").agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"),
                                       F.min(time).alias("first"), F.max(time).alias("last"))
    # An address without a place is compared with itself only.
    alone = F.concat(F.lit("address "), F.col("node.address_id"))
    earlier = nodes.select("*", F.explode(F.when(placed, near).otherwise(F.array(alone))).alias("cube")).select(
        "*", F.col("node.kind").alias("kind"), F.explode(F.array(F.col("node.span"), F.col("node.span") + 1)).alias("span")).alias("e")
    later = nodes.select("*", F.col("node.kind").alias("kind"), F.col("node.span").alias("span"), F.when(placed, own).otherwise(alone).alias("cube")).alias("l")
    col = F.col
    close = (col("e.node.address_id") == col("l.node.address_id")) | (
        great_circle_m(col("e.latitude"), col("e.longitude"), col("l.latitude"), col("l.longitude")) <= reach_m)
    # Within a span, each pair of addresses is looked at from one side.
    in_time = F.when(col("e.node.span") == col("l.node.span"), col("e.node.address_id") < col("l.node.address_id")).otherwise(
        col("l.first") - col("e.last") <= width)
    same = [col(f"e.{c}") == col(f"l.{c}") for c in ("kind", "span", "cube")]
    edges = earlier.join(later, same[0] & same[1] & same[2] & in_time & close).select(col("e.node").alias("a"), col("l.node").alias("b"))

    events = usable.join(connected_components(edges), "node", "left").select(
        "feed", "incident_number", F.coalesce("component", "node").alias("event"), F.struct("reported_at", "feed", "incident_number").alias("_at"))
    sizes = events.groupBy("event").agg(F.count("*").alias("incidents"), F.min("_at").alias("_lead")).where("incidents > 1")
    return events.join(sizes, "event").select(
        "feed", "incident_number", F.col("_lead.feed").alias("lead_feed"), F.col("_lead.incident_number").alias("lead_incident"), "incidents")
