"""Snapshot diffs: adds, updates and deletes between consecutive valid snapshots.

Consecutive snapshots are paired in a single shuffle of the entries, instead of
a self-join that would parse and reduce the snapshots twice. The snapshots of a
feed are cut into short spans. A task gets a call's entries of one span, keeps
the last in array order for each snapshot, and sets each beside the one before
it. Only entries at the end of a span are sent twice, as the next span starts
with a comparison to them. Keys include the span *and* the call, so neither a
long-lived call nor a huge snapshot concentrates rows in one task. Adds,
deletes and updates are filters of the same pairs.

Equality ignores letter case and treats null as equal to null; blanks count.
A delete carries the previous values and belongs to the next snapshot; the last
snapshot of a feed produces no deletes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import address_columns
from ..functions.text import joined, sha1_hex
from ..schemas import CALL_FIELDS, CHANGE_COLUMNS
from ..spec import CALL_FEED, FeedSpec
from .joins import join_null_safe
from .sequence import link_neighbours, running_count

_LINK_COLUMNS = ["object_key", "snapshot_ts", "next_snapshot_ts"]


def _keys_present(spec: FeedSpec) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])


def dedup_entries(entries: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """One entry per ``(feed, snapshot_seq, key)``; the largest array position wins.

    Entries with a null key part are left out (see :func:`null_key_entries`).
    Output keeps ``object_key``, ``snapshot_ts`` and ``next_snapshot_ts``.
    """
    others = [c for c in spec.fields if c not in spec.keys]
    keep = F.struct(*_LINK_COLUMNS, *others)
    group = ["feed", "snapshot_seq", *spec.keys]
    # Entries tied on position (rows without one) are told apart by their values.
    order = F.struct("pos", F.struct(*spec.value_fields))
    agg = entries.where(_keys_present(spec)).groupBy(*group).agg(F.max_by(keep, order).alias("_e"))
    return agg.select(*group, *[F.col("_e")[c].alias(c) for c in [*_LINK_COLUMNS, *others]])


def null_key_entries(entries: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    return entries.where(~_keys_present(spec))


def _differs(cur: str, prev: str, spec: FeedSpec) -> Column:
    tests = [~F.lower(F.col(f"{cur}.{c}")).eqNullSafe(F.lower(F.col(f"{prev}.{c}"))) for c in spec.value_fields]
    return reduce(lambda a, b: a | b, tests)


#: Entries that one task pairs: some hundred MB.
ENTRIES_PER_TASK = 250_000

#: Consecutive snapshots whose comparisons share a task for each call. One entry in so many is
#: shuffled twice; a call's rows in a task grow with it.
SNAPSHOTS_PER_SPAN = 16


def _span(snapshot_seq: Column) -> Column:
    """The span that the comparison of a snapshot with the previous one belongs to."""
    return F.floor(snapshot_seq / SNAPSHOTS_PER_SPAN)


def pair_snapshots(entries: DataFrame, spec: FeedSpec = CALL_FEED, n_entries: int | None = None) -> DataFrame:
    """Each key's entry in a snapshot beside its entry in the previous valid snapshot.

    Columns: feed, snapshot_seq, key, ``cur`` and ``prev`` structs of the value
    fields (null when absent), and ``_ts``, the snapshot's time. A key that is
    missing from the next snapshot has a row there without ``cur``.

    If the number of entries is known, ``n_entries`` keeps the rows of a task few,
    however many there are in all.
    """
    seq, has_next = F.col("snapshot_seq"), F.col("next_snapshot_ts").isNotNull()
    # An entry takes part in its own snapshot's comparison and, when there is a next snapshot, in that one's.
    spans = F.when(has_next, F.array_distinct(F.array(_span(seq), _span(seq + 1)))).otherwise(F.array(_span(seq)))
    rows = entries.where(_keys_present(spec)).select(
        "feed", *spec.keys, "snapshot_seq", "snapshot_ts", "next_snapshot_ts",
        F.struct("pos", F.struct(*spec.value_fields).alias("v")).alias("_e"), F.explode(spans).alias("_span"),
    )
    least = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = -(-(n_entries or 0) // ENTRIES_PER_TASK)
    # Without the feed: Spark drops a constant one from the groups and would then shuffle again.
    dealt = [*spec.keys, "_span"]
    rows = rows.repartition(tasks, *dealt) if tasks > least else rows.repartition(*dealt)

    calls = Window.partitionBy("feed", *dealt)
    # The largest (pos, values) of a snapshot wins: the last entry in array order, ties told apart by values.
    after = F.lead("snapshot_seq").over(calls.orderBy("snapshot_seq", "_e"))
    listed = rows.withColumn("_after", after).where(~F.col("_after").eqNullSafe(seq))
    before = F.lag(F.struct("snapshot_seq", "next_snapshot_ts", "_e")).over(calls.orderBy("snapshot_seq"))
    # An entry stands in its own snapshot (0) and, if its key is missing from the next one, there, too (1).
    placed = listed.withColumn("_before", before).withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1))))
    is_cur = F.col("_later") == 0
    is_gone = has_next & ~F.col("_after").eqNullSafe(seq + 1)
    follows = (F.col("_before.snapshot_seq") == seq - 1) & F.col("_before.next_snapshot_ts").isNotNull()
    return placed.where((is_cur | is_gone) & (_span(seq + F.col("_later")) == F.col("_span"))).select(
        "feed", (seq + F.col("_later")).alias("snapshot_seq"), *spec.keys,
        F.when(is_cur, F.col("_e.v")).alias("cur"),
        F.when(~is_cur, F.col("_e.v")).when(follows, F.col("_before._e.v")).alias("prev"),
        F.when(is_cur, F.col("snapshot_ts")).otherwise(F.col("next_snapshot_ts")).alias("_ts"),
    )


def _flatten(df: DataFrame, side: str, spec: FeedSpec) -> DataFrame:
    return df.select(
        "feed", "snapshot_seq", *spec.keys, *[F.col(f"{side}.{c}").alias(c) for c in spec.value_fields], "_ts"
    )


def snapshot_adds(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Keys in a snapshot that were not in the previous valid one (all keys of the first)."""
    return _flatten(pairs.where(F.col("prev").isNull() & F.col("cur").isNotNull()), "cur", spec)


def snapshot_deletes(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Keys of the previous valid snapshot missing from the current one, previous values."""
    return _flatten(pairs.where(F.col("cur").isNull() & F.col("prev").isNotNull()), "prev", spec)


def update_pairs(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Keys in both snapshots whose values differ ignoring case, with both versions."""
    both = pairs.where(F.col("cur").isNotNull() & F.col("prev").isNotNull())
    return both.where(_differs("cur", "prev", spec))


def snapshot_updates(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    return _flatten(update_pairs(pairs, spec), "cur", spec)


def change_union(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Tagged deletes, adds and updates concatenated without removing duplicates."""
    def tag(df: DataFrame, t: str) -> DataFrame:
        return df.withColumn("change_type", F.lit(t))

    parts = [
        tag(snapshot_deletes(pairs, spec), "delete"),
        tag(snapshot_adds(pairs, spec), "add"),
        tag(snapshot_updates(pairs, spec), "update"),
    ]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("feed", "snapshot_seq", "change_type", *spec.keys, *spec.value_fields, "_ts")


def snapshot_diff(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Every changed key of each consecutive pair, classified in one projection.

    Columns: feed, snapshot_seq, change_type, key, values, and ``_ts`` (the
    time of the snapshot the change belongs to).
    """
    change = (
        F.when(F.col("prev").isNull(), F.lit("add"))
        .when(F.col("cur").isNull(), F.lit("delete"))
        .when(_differs("cur", "prev", spec), F.lit("update"))
    )
    is_delete = F.col("cur").isNull()
    return pairs.select(
        "feed",
        "snapshot_seq",
        change.alias("change_type"),
        *spec.keys,
        *[F.when(is_delete, F.col(f"prev.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in spec.value_fields],
        "_ts",
    ).where(F.col("change_type").isNotNull())


def change_stamp(diff: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Adds call id, address id, change time (UTC text) and expiry to diff rows.

    Stamps depend only on the row and its snapshot, so a rerun gives identical rows.
    """
    addr = address_columns(F.col("block"), F.col("location"), spec.city, spec.state)
    return diff.select(
        "*",
        sha1_hex(joined("|", *[F.col(k) for k in spec.keys])).alias("call_id"),
        addr["address_id"].alias("address_id"),
        F.date_format(F.col("_ts"), "yyyy-MM-dd HH:mm:ss").alias("update_date"),
        (F.unix_seconds(F.col("_ts")) + F.lit(spec.ttl_seconds)).alias("expires_on"),
    )


CHANGE_LOG_COLUMNS = ["feed", *CHANGE_COLUMNS]


def change_log(diff: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Stamped changes in the change-history layout, with the feed first."""
    return change_stamp(diff, spec).select(*CHANGE_LOG_COLUMNS)


def log_repair(log: DataFrame, complete: DataFrame) -> DataFrame:
    """What turns the change log ``log`` into ``complete``: its columns after ``action``, ``remove`` or ``insert``.

    Records are the same when all columns are equal, null equal to null; repeated ones count once.
    """
    sides = log.withColumn("action", F.lit("remove")).unionByName(complete.withColumn("action", F.lit("insert")))
    actions = sides.groupBy(*log.columns).agg(F.min("action").alias("action"), F.max("action").alias("_other"))
    return actions.where(F.col("action") == F.col("_other")).select("action", *log.columns)


def snapshot_replay(diff: DataFrame, dedup: DataFrame, manifest: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The open calls after each snapshot, rebuilt by applying the changes in order.

    Each add or update holds its values until the key's next change (or the
    feed's last snapshot); the result is checked against the snapshot itself:
    ``matches_snapshot`` is true when the key is there with equal values,
    ignoring case.
    """
    # Each key's events in order, numbered without gathering a key in one task,
    # then linked to the key's next event.
    key = F.struct("feed", *spec.keys)
    events = diff.select(key.alias("_key"), "snapshot_seq", "change_type", F.struct(*spec.value_fields).alias("_v"))
    numbered = running_count(events, "_key", ["snapshot_seq"], F.lit(True), "_n")
    linked = link_neighbours(numbered, "_key", "_n", ["snapshot_seq", "change_type", "_v"])
    events = linked.select(
        *[F.col(f"_key.{c}").alias(c) for c in ["feed", *spec.keys]],
        "snapshot_seq",
        "change_type",
        *[F.col(f"_v.{c}").alias(c) for c in spec.value_fields],
        F.col("next_snapshot_seq").alias("_next"),
    )
    last = manifest.where(F.col("state") == "valid").groupBy("feed").agg(F.max("snapshot_seq").alias("_last"))
    held = join_null_safe(events.where(F.col("change_type") != "delete"), last, ["feed"])
    held = held.select(
        "feed",
        F.explode(F.sequence(F.col("snapshot_seq"), F.coalesce(F.col("_next") - 1, F.col("_last")))).alias(
            "snapshot_seq"
        ),
        *spec.keys,
        F.struct(*spec.value_fields).alias("cur"),
    )
    snap = dedup.select("feed", "snapshot_seq", *spec.keys, F.struct(*spec.value_fields).alias("prev"))
    out = join_null_safe(held, snap, ["feed", "snapshot_seq", *spec.keys], "left")
    matches = F.col("prev").isNotNull() & ~_differs("cur", "prev", spec)
    return out.select(
        "feed",
        "snapshot_seq",
        *spec.keys,
        F.col("cur.status").alias("status"),
        F.col("cur.priority").alias("priority"),
        F.col("cur.location").alias("location"),
        matches.alias("matches_snapshot"),
    )


def status_transitions(pairs: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """How statuses change between consecutive snapshots, case ignored."""
    pairs = update_pairs(pairs, spec).select(
        F.lower(F.col("prev.status")).alias("from_status"), F.lower(F.col("cur.status")).alias("to_status")
    )
    return (
        pairs.where(
            F.col("from_status").isNotNull()
            & F.col("to_status").isNotNull()
            & (F.col("from_status") != F.col("to_status"))
        )
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
    )


DEDUP_COLUMNS = ["feed", "object_key", "snapshot_ts", *CALL_FIELDS]


def snapshot_rejects(manifest: DataFrame, entries: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Broken documents and entries without a full key, each with a reason."""
    broken = manifest.where(F.col("state") == "broken").select(
        "object_key",
        "snapshot_ts",
        F.lit(None).cast("int").alias("pos"),
        F.lit("broken_document").alias("reason"),
        F.lit(None).cast("string").alias("entry_json"),
    )
    unkeyed = null_key_entries(entries, spec).select(
        "object_key",
        "snapshot_ts",
        "pos",
        F.lit("null_key").alias("reason"),
        F.to_json(F.struct(*spec.fields), {"ignoreNullFields": "false"}).alias("entry_json"),
    ).distinct()
    return broken.unionByName(unkeyed)


def snapshot_gaps(manifest: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Consecutive valid snapshots further apart than the poll interval plus a margin.

    ``broken_between`` counts the feed's broken documents fetched strictly
    between the two: each broken document already knows the valid snapshot
    that follows it (``following_seq``), so this is an equi-join on
    ``(feed, snapshot_seq)`` and a count.
    """
    limit = spec.poll_seconds + spec.gap_margin_seconds
    gap_micros = F.unix_micros(F.col("snapshot_ts")) - F.unix_micros(F.col("prev_snapshot_ts"))
    gaps = manifest.where(
        (F.col("state") == "valid") & F.col("prev_snapshot_ts").isNotNull() & (gap_micros > F.lit(limit * 1_000_000))
    ).select("feed", "snapshot_seq", "prev_snapshot_ts", "snapshot_ts", gap_micros.alias("_gap"))
    broken = manifest.where(F.col("state") == "broken").select(
        "feed", F.col("following_seq").alias("snapshot_seq"), F.col("snapshot_ts").alias("_b")
    )
    strictly_inside = (F.col("_b") > F.col("prev_snapshot_ts")) & (F.col("_b") < F.col("snapshot_ts"))
    counted = join_null_safe(gaps, broken, ["feed", "snapshot_seq"], "left").groupBy(
        "feed", "snapshot_seq", "prev_snapshot_ts", "snapshot_ts", "_gap"
    ).agg(F.count(F.when(strictly_inside, True)).alias("broken_between"))
    return counted.select(
        "feed",
        "snapshot_seq",
        "prev_snapshot_ts",
        "snapshot_ts",
        F.floor(F.col("_gap") / F.lit(1_000_000)).cast("long").alias("gap_seconds"),
        "broken_between",
    )


def change_counts(manifest: DataFrame, diff: DataFrame, dedup: DataFrame, cache: DataFrame,
                  spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Adds, updates, deletes and uncached addresses per valid snapshot, zeros included."""
    snaps = manifest.where(F.col("state") == "valid").select("feed", "snapshot_seq", "snapshot_ts")

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("change_type") == kind, True)).alias(kind + "s")

    changes = diff.groupBy("feed", "snapshot_seq").agg(n("add"), n("update"), n("delete"))
    addr = address_columns(F.col("block"), F.col("location"), spec.city, spec.state)["address_id"]
    seen = dedup.select("feed", "snapshot_seq", addr.alias("address_id")).where(F.col("address_id").isNotNull())
    uncached = (
        seen.distinct()
        .join(cache.select("address_id"), "address_id", "left_anti")
        .groupBy("feed", "snapshot_seq")
        .agg(F.count("*").alias("new_addresses"))
    )
    snapshot = ["feed", "snapshot_seq"]
    out = join_null_safe(join_null_safe(snaps, changes, snapshot, "left"), uncached, snapshot, "left")
    return out.select(
        "feed",
        "snapshot_seq",
        "snapshot_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["adds", "updates", "deletes", "new_addresses"]],
    )
