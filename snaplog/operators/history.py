"""Reports over the change history (17 text columns, one row per change).

Top-1-per-call selections are written as an aggregate of the latest time per
call joined back on ``(call_id, time)``: the aggregate merges map-side, and the
join key includes the time, so a call with very many rows does not put them all
in one task the way a window partitioned by call would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import (
    CHANGE_TIME_FORMAT,
    flag_of,
    incident_datetime,
    local_wall_clock,
    max_with_flag,
    micros_of,
    ordering_micros,
    parse_instant,
    parse_ntz,
    shift_hours,
)
from ..functions.text import epoch_from_text, int_from_text
from ..schemas import CHANGE_COLUMNS
from ..spec import CALL_FEED, FeedSpec
from .sequence import link_neighbours, running_count


def _is_delete(column: str = "change_type") -> Column:
    return F.col(column).eqNullSafe(F.lit("delete"))


def _update_ts() -> Column:
    return parse_instant(F.col("update_date"), CHANGE_TIME_FORMAT)


def dedup_changes(changes: DataFrame) -> DataFrame:
    """Exact repeated rows once (all 17 columns equal, null equal to null)."""
    return changes.select(*CHANGE_COLUMNS).distinct()


def never_deleted(changes: DataFrame) -> DataFrame:
    """Rows of calls that have no ``delete`` row at all."""
    deleted = changes.where(_is_delete()).select("call_id").distinct()
    return changes.join(deleted, "call_id", "left_anti").select(*changes.columns)


def non_delete_changes(changes: DataFrame) -> DataFrame:
    """Rows whose change type is not exactly ``delete``."""
    return changes.where(~_is_delete())


def is_live(expires_on_text: Column, as_of_epoch: int) -> Column:
    """A change is live when its expiry is after ``as_of``, or has no readable expiry."""
    e = epoch_from_text(expires_on_text)
    return e.isNull() | (e > F.lit(as_of_epoch))


def ttl_expiry(changes: DataFrame, as_of_epoch: int) -> DataFrame:
    """Rows still alive at ``as_of``; a row expiring exactly then is gone."""
    return changes.where(is_live(F.col("expires_on"), as_of_epoch))


def _rows_at_latest(changes: DataFrame, drop_calls_with_delete: str) -> DataFrame:
    """Rows at each call's latest readable ``update_date``, ties and repeats kept.

    ``drop_calls_with_delete`` is ``"ever"`` (drop calls with any delete row) or
    ``"latest"`` (drop calls with a delete among the rows at the latest time).
    A call with no readable time keeps all its rows.
    """
    ts = _update_ts()
    deleted = _is_delete()
    latest = changes.groupBy("call_id").agg(
        max_with_flag(ts, deleted).alias("_packed"),
        F.max(deleted.cast("int")).alias("_ever"),
    )
    if drop_calls_with_delete == "ever":
        latest = latest.where(F.col("_ever") == 0)
    else:
        latest = latest.where(~flag_of(F.col("_packed")))
    latest = latest.select("call_id", micros_of(F.col("_packed")).alias("_latest"))
    rows = changes.withColumn("_ts", ts)
    joined = rows.join(
        latest,
        (rows["call_id"] == latest["call_id"]) & rows["_ts"].eqNullSafe(latest["_latest"]),
        "inner",
    )
    return joined.select(*[rows[c] for c in changes.columns])


def current_active_calls(changes: DataFrame) -> DataFrame:
    """The newest change of every call never deleted; ties stay, with ``r = 1``.

    A call deleted once stays hidden even if it is added again later.
    """
    out = _rows_at_latest(changes.select(*CHANGE_COLUMNS), "ever")
    return out.withColumn("r", F.lit(1))


def current_active_calls_reopened(changes: DataFrame) -> DataFrame:
    """Like :func:`current_active_calls`, but only a delete at the latest time closes a call."""
    out = _rows_at_latest(changes.select(*CHANGE_COLUMNS), "latest")
    return out.withColumn("r", F.lit(1))


def call_durations(changes: DataFrame, spec: FeedSpec = CALL_FEED, zoned: bool = False) -> DataFrame:
    """Per call: last change time in local time and whole minutes since the incident.

    By default the change time is shifted back by the fixed offset (five hours)
    whatever the season; ``zoned=True`` converts it by the zone's rules.
    """
    upd = parse_ntz(F.col("update_date"), CHANGE_TIME_FORMAT)
    start = incident_datetime(F.col("date"), F.col("time"), midnight_if_no_time=False)
    agg = changes.groupBy("call_id").agg(F.max(upd).alias("_last"), F.min(start).alias("_start"))
    if zoned:
        local = local_wall_clock(F.col("_last"), spec.zone)
    else:
        local = shift_hours(F.col("_last"), -spec.fixed_offset_hours)
    return agg.select(
        "call_id",
        local.alias("update_datetime"),
        F.timestamp_diff("MINUTE", F.col("_start"), local).cast("long").alias("call_duration_minutes"),
    )


def current_calls_enriched(changes: DataFrame, cache: DataFrame, as_of_epoch: int,
                           drop_closed: bool = False) -> DataFrame:
    """The live-calls view: one newest non-delete live change per call, with geocode.

    Expired changes (``expires_on`` at or before ``as_of``) are ignored. Deletes
    are removed before picking, so a closed call still shows its newest other
    row, unless ``drop_closed`` removes calls whose newest live change is a delete.
    The candidate list comes from the cache entry live at ``as_of``.
    """
    ts = _update_ts()
    live = changes.select(*CHANGE_COLUMNS).where(is_live(F.col("expires_on"), as_of_epoch))
    picked = (
        live.where(~_is_delete())
        .groupBy("call_id")
        .agg(F.max(F.struct(ordering_micros(ts).alias("_order"), *CHANGE_COLUMNS)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in CHANGE_COLUMNS])
    )
    if drop_closed:
        closed = (
            live.groupBy("call_id")
            .agg(max_with_flag(ts, _is_delete()).alias("_packed"))
            .where(flag_of(F.col("_packed")))
            .select("call_id")
        )
        picked = picked.join(closed, "call_id", "left_anti")
    live_cache = cache.where(F.col("expires_on") > F.lit(as_of_epoch)).select(
        "address_id", F.col("addresses").alias("address")
    )
    out = picked.join(live_cache, "address_id", "left")
    return out.select(*CHANGE_COLUMNS, "address")


def geocode_coverage(changes: DataFrame, cache: DataFrame, as_of_epoch: int) -> DataFrame:
    """Per division and UTC day: live calls, and how many have an address in the live cache.

    A call counts where its newest live changes are, all of them if several tie. Changes
    without a readable time are ignored. An entry without candidates covers its address.
    """
    live = changes.where(is_live(F.col("expires_on"), as_of_epoch) & ~_is_delete()).select(
        "call_id", "division", "address_id", _update_ts().alias("_ts")).where(F.col("_ts").isNotNull())
    newest = live.groupBy("call_id").agg(F.max("_ts").alias("_ts"))
    cached = cache.where(F.col("expires_on") > as_of_epoch).select("address_id", F.lit(True).alias("_cached"))
    calls = live.join(newest, ["call_id", "_ts"], "left_semi").join(cached, "address_id", "left").groupBy(
        "division", F.to_date("_ts").alias("day"), "call_id").agg(F.count("_cached").alias("_hits"))
    return calls.groupBy("division", "day").agg(
        F.count("*").alias("live_calls"), F.count(F.when(F.col("_hits") > 0, 1)).alias("covered_calls")
    ).withColumn("coverage", F.col("covered_calls") / F.col("live_calls"))


def open_calls_as_of(changes: DataFrame, at: str) -> DataFrame:
    """Calls open at a past instant, rebuilt from the change history alone.

    Rows after ``at`` are ignored; a call is open when none of its rows at its
    latest remaining time is a delete.
    """
    ts = _update_ts()
    rows = changes.withColumn("_ts", ts).where(F.col("_ts") <= parse_instant(F.lit(at)))
    agg = rows.groupBy("call_id").agg(
        max_with_flag(F.col("_ts"), _is_delete()).alias("_packed"),
        F.max(F.struct(F.unix_micros(F.col("_ts")).alias("t"), "update_date", "status", "location")).alias("_row"),
        F.count_distinct(F.col("update_date"), F.col("change_type")).alias("changes_so_far"),
    )
    return agg.where(~flag_of(F.col("_packed"))).select(
        "call_id",
        F.col("_row.update_date").alias("last_change"),
        F.col("_row.status").alias("status"),
        F.col("_row.location").alias("location"),
        "changes_so_far",
    )


def call_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals: each add or update lasts until the call's next change.

    ``closed`` tells whether that next change includes a delete. Each call's
    distinct change times are numbered with range-partitioned running counts and
    linked to their successor by an aggregate on ``(call_id, number)``, so a call
    with a very long history is not handled by one task.
    """
    rows = dedup_changes(changes).withColumn("_ts", _update_ts()).where(F.col("_ts").isNotNull())
    times = rows.groupBy("call_id", "_ts").agg(F.max(_is_delete().cast("int")).alias("_del"))
    numbered = running_count(times, "call_id", ["_ts"], F.lit(True), "_n")
    linked = link_neighbours(numbered, "call_id", "_n", ["_ts", "_del"]).select(
        "call_id", "_ts", F.col("next__ts").alias("valid_to"), (F.col("next__del") == 1).alias("_next_del")
    )
    versions = rows.where(F.col("change_type").isin("add", "update"))
    out = versions.join(linked, ["call_id", "_ts"], "inner")
    return out.select(
        "call_id",
        F.col("_ts").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
        F.coalesce(F.col("_next_del"), F.lit(False)).alias("closed"),
        "change_type",
        "status",
        "priority",
        "address_id",
    )


def _type_rank() -> Column:
    """Delete over add over update, for picking the type reported at a time."""
    c = F.col("change_type")
    return F.when(c == "delete", 3).when(c == "add", 2).when(c == "update", 1).otherwise(0)


def reopened_calls(changes: DataFrame) -> DataFrame:
    """Calls added again after a delete, with how often and how they end now."""
    rows = changes.withColumn("_ts", _update_ts()).where(F.col("_ts").isNotNull())
    per_call = rows.groupBy("call_id").agg(
        F.min(F.when(_is_delete(), F.col("_ts"))).alias("_first_delete"),
        F.max(F.when(F.col("change_type") == "add", F.col("_ts"))).alias("_last_add"),
        F.max(F.unix_micros(F.col("_ts")) * 4 + _type_rank()).alias("_packed"),
    ).where(F.col("_last_add") > F.col("_first_delete"))
    adds = rows.where(F.col("change_type") == "add").select("call_id", "_ts").distinct()
    counted = (
        adds.join(per_call.select("call_id", "_first_delete"), "call_id")
        .where(F.col("_ts") > F.col("_first_delete"))
        .groupBy("call_id")
        .agg(F.count("*").alias("reopenings"))
    )
    rank = F.col("_packed").bitwiseAND(F.lit(3))
    last_type = (
        F.when(rank == 3, "delete").when(rank == 2, "add").when(rank == 1, "update").otherwise(F.lit(None))
    )
    return counted.join(per_call, "call_id").select("call_id", "reopenings", last_type.alias("last_change_type"))


def calls_by_division_day(changes: DataFrame) -> DataFrame:
    """Distinct calls added, updated and deleted per UTC day and division."""
    rows = (
        dedup_changes(changes)
        .withColumn("_ts", _update_ts())
        .where(F.col("_ts").isNotNull())
        .select(F.to_date("_ts").alias("day"), "division", "change_type", "call_id")
        .distinct()
    )

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("change_type") == kind, True)).cast("long").alias(kind + "s")

    return rows.groupBy("day", "division").agg(n("add"), n("update"), n("delete"))


def change_history_typed(changes: DataFrame) -> DataFrame:
    """Typed view of the text history: change time, expiry, priority, incident time."""
    return changes.select(
        "call_id",
        parse_ntz(F.col("update_date"), CHANGE_TIME_FORMAT).alias("update_ts"),
        "change_type",
        "address_id",
        epoch_from_text(F.col("expires_on")).alias("expires_on"),
        int_from_text(F.col("priority")).alias("priority"),
        incident_datetime(F.col("date"), F.col("time"), midnight_if_no_time=False).alias("incident_datetime"),
        "status",
    )


def address_enrich(changes: DataFrame, cache: DataFrame) -> DataFrame:
    """Each change row with its cached candidate list, whatever the entry's expiry."""
    entries = cache.select("address_id", F.col("addresses").alias("address"))
    out = changes.join(entries, "address_id", "left")
    return out.select("call_id", "update_date", "change_type", "address_id", "address")


def approx_duration_quantiles(changes: DataFrame, durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of call duration per nature of call.

    A call counts once in each nature it has had. Percentiles use Spark's
    mergeable quantile summaries (relative rank error ``1/accuracy``).
    """
    natures = (
        changes.select("call_id", F.lower(F.trim(F.col("nature_of_call"))).alias("nature"))
        .where(F.col("nature").isNotNull())
        .distinct()
    )
    d = durations.where(F.col("call_duration_minutes").isNotNull()).select("call_id", "call_duration_minutes")
    q = F.percentile_approx("call_duration_minutes", [0.5, 0.9], accuracy)
    return (
        natures.join(d, "call_id")
        .groupBy("nature")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("nature", "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
    )
