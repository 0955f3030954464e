"""Streaming jobs: the batch operators applied to arriving data.

Every job runs with ``availableNow`` triggers, so it processes what has arrived
and stops; scheduled again, it resumes from its checkpoint. Outputs and state
live under one folder per job (a shared path on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import diff as diff_ops
from ..operators import messages as msg_ops
from ..operators.joins import join_null_safe
from ..schemas import (
    CALL_FIELDS,
    CHANGE_COLUMNS,
    FEED_SNAPSHOTS_SCHEMA,
    OBJECT_NOTICES_SCHEMA,
    STORE_CHANGES_SCHEMA,
)
from ..sinks.change_log import changes_of, compared_snapshots
from ..sinks.text import write_pipe_text
from ..sources import notifications as notes
from ..sources import snapshots as snap
from ..spec import CALL_FEED, FeedSpec
from .common import (
    FEED_MAX_SCHEMA,
    first_seen,
    in_stored_order,
    newest_by_feed,
    read_state,
    run_to_end,
    split_late,
    table_stream,
    with_newest_seen,
    write_batch,
    write_state,
)


# --- snapshot entries to independent consumers ------------------------------------


def scan_batch(fetches: DataFrame) -> DataFrame:
    """Entries of the valid snapshots among fetched documents."""
    docs = snap.parse_documents(fetches)
    exploded = docs.select("feed", "object_key", "snapshot_ts", F.posexplode("body").alias("pos", "_e"))
    exploded = exploded.withColumn("_e", snap.call_of(F.col("_e")))
    return exploded.select(
        "feed", "object_key", "snapshot_ts", F.col("pos").cast("int").alias("pos"),
        *[F.col("_e")[c].alias(c) for c in CALL_FIELDS],
    )


def stream_snapshots(spark: SparkSession, source: str, folder: str,
                     consumers: tuple[str, ...] = ("changes", "addresses")) -> None:
    """Deliver snapshot entries to each consumer, each with its own checkpoint.

    A document is delivered once, however late it or a copy of it arrives.
    """
    for name in consumers:
        own = f"{folder}/{name}"

        def deliver(batch: DataFrame, batch_id: int, own: str = own) -> None:
            write_batch(scan_batch(batch), f"{own}/rows", batch_id)

        q = (
            first_seen(table_stream(spark, source, "feed_snapshots", FEED_SNAPSHOTS_SCHEMA), ["object_key", "fetched_at"])
            .writeStream.foreachBatch(deliver)
            .option("checkpointLocation", f"{own}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(q)


# --- the stateful snapshot diff ---------------------------------------------------

_ENTRY_COLUMNS = ["feed", "object_key", "snapshot_ts", "snapshot_seq", "next_snapshot_ts", "pos", *CALL_FIELDS]
STATE_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in CALL_FIELDS],
    ]
)
LAST_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("object_key", T.StringType()), T.StructField("snapshot_ts", T.TimestampType())]
)


def _batch_snapshots(on_time: DataFrame):
    docs = snap.parse_documents(on_time)
    manifest = snap.manifest_from_documents(docs)
    return docs, manifest, snap.snapshot_entries(docs, manifest)


def change_log_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str,
                     spec: FeedSpec = CALL_FEED) -> None:
    """One batch of the streaming diff: late rows aside, diff against the stored snapshot.

    Changes are stored as a change log, so that a later update can put late documents in their place.
    """
    prior_entries = read_state(spark, f"{folder}/state/entries", STATE_ENTRY_SCHEMA, batch_id - 1)
    prior_last = read_state(spark, f"{folder}/state/last", LAST_SNAPSHOT_SCHEMA, batch_id - 1)
    prior_max = read_state(spark, f"{folder}/state/max", FEED_MAX_SCHEMA, batch_id - 1)
    on_time, late, maxima = split_late(batch, prior_max)
    write_batch(late, f"{folder}/late", batch_id)
    docs, manifest, entries = _batch_snapshots(on_time)
    valid = manifest.where(F.col("state") == "valid")
    first = valid.where(F.col("snapshot_seq") == 1).select("feed", F.col("snapshot_ts").alias("_first"))
    if prior_entries is not None:
        carried = join_null_safe(prior_entries, first, ["feed"], "left").select(
            "feed", "object_key", "snapshot_ts", F.lit(0).alias("snapshot_seq"),
            F.col("_first").alias("next_snapshot_ts"), "pos", *CALL_FIELDS,
        )
        entries = entries.select(*_ENTRY_COLUMNS).unionByName(carried)
    diff = diff_ops.snapshot_diff(diff_ops.pair_snapshots(entries, spec), spec)
    write_batch(changes_of(diff, valid, 0, spec), f"{folder}/changes", batch_id)
    if prior_last is not None:  # a feed's first snapshot of the batch follows the stored one
        stored = prior_last.select("feed", F.struct("object_key", "snapshot_ts").alias("_stored"))
        follows = (F.col("snapshot_seq") == 1) & F.col("_stored").isNotNull()
        manifest = join_null_safe(manifest, stored, ["feed"], "left").withColumns({
            "prev_object_key": F.when(follows, F.col("_stored.object_key")).otherwise(F.col("prev_object_key")),
            "prev_snapshot_ts": F.when(follows, F.col("_stored.snapshot_ts")).otherwise(F.col("prev_snapshot_ts"))})
    write_batch(compared_snapshots(manifest, 0), f"{folder}/snapshots", batch_id)
    # New state: each feed's last valid snapshot, or the stored one if the batch had none.
    last = valid.groupBy("feed").agg(F.max("snapshot_seq").alias("snapshot_seq"))
    newest = join_null_safe(entries, last, ["feed", "snapshot_seq"]).select(*STATE_ENTRY_SCHEMA.fieldNames())
    newest_last = join_null_safe(valid, last, ["feed", "snapshot_seq"]).select(*LAST_SNAPSHOT_SCHEMA.fieldNames())
    if prior_entries is not None:
        newest = newest.unionByName(join_null_safe(prior_entries, last, ["feed"], "left_anti"))
    if prior_last is not None:
        newest_last = newest_last.unionByName(join_null_safe(prior_last, last, ["feed"], "left_anti"))
    write_state(newest.where(F.col("incident_number").isNotNull() & F.col("unit_number").isNotNull()),
                f"{folder}/state/entries", batch_id)
    write_state(newest_last, f"{folder}/state/last", batch_id)
    write_state(maxima, f"{folder}/state/max", batch_id)


def stream_change_log(spark: SparkSession, source: str, folder: str, spec: FeedSpec = CALL_FEED,
                      max_files_per_trigger: int | None = None, table: str = "feed_snapshots") -> None:
    """Diff arriving snapshots against the last processed one of each feed.

    A document not newer than an earlier one of its feed (an exact repeat, or
    one fetched before something already processed) is set aside as late.
    """
    fetches = table_stream(spark, source, table, FEED_SNAPSHOTS_SCHEMA, max_files_per_trigger)
    fetches = fetches.select("*", "_metadata")
    q = (
        fetches.writeStream.foreachBatch(lambda df, bid: change_log_batch(spark, df, bid, folder, spec))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


# --- documents that come late -------------------------------------------------------

LATE_SCHEMA = "feed string, object_key string, fetched_at timestamp, newest_seen timestamp, behind_seconds long"


def late_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    prior_max = read_state(spark, f"{folder}/state/max", FEED_MAX_SCHEMA, batch_id - 1)
    rows = in_stored_order(batch).drop("payload")
    late = with_newest_seen(rows, prior_max).where(F.col("fetched_at") <= F.col("newest_seen"))
    behind = F.floor((F.unix_micros("newest_seen") - F.unix_micros("fetched_at")) / 1_000_000).cast("long")
    write_batch(late.select("feed", "object_key", "fetched_at", "newest_seen", behind.alias("behind_seconds")), f"{folder}/late", batch_id)
    write_state(newest_by_feed(rows, prior_max), f"{folder}/state/max", batch_id)


def stream_late_snapshots(spark: SparkSession, source: str, folder: str, table: str = "feed_snapshots",
                          max_files_per_trigger: int | None = None) -> None:
    """List the documents that :func:`stream_change_log` would set aside, with how far behind they are."""
    fetches = table_stream(spark, source, table, FEED_SNAPSHOTS_SCHEMA, max_files_per_trigger)
    q = (
        fetches.select("*", "_metadata")
        .writeStream.foreachBatch(lambda df, bid: late_batch(spark, df, bid, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


# --- open calls per division in each feed's newest snapshot ------------------------

DIVISION_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("open_calls", T.LongType()),
    ]
)


def open_calls_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str,
                     spec: FeedSpec = CALL_FEED) -> None:
    prior = read_state(spark, f"{folder}/state/counts", DIVISION_SCHEMA, batch_id - 1)
    prior_max = read_state(spark, f"{folder}/state/max", FEED_MAX_SCHEMA, batch_id - 1)
    on_time, late, maxima = split_late(batch, prior_max)
    write_batch(late, f"{folder}/late", batch_id)
    docs, manifest, entries = _batch_snapshots(on_time)
    valid = manifest.where(F.col("state") == "valid")
    last = valid.groupBy("feed").agg(F.max("snapshot_seq").alias("snapshot_seq"))
    newest = diff_ops.dedup_entries(join_null_safe(entries, last, ["feed", "snapshot_seq"]), spec)
    counts = newest.groupBy("feed", "division").agg(F.count("*").alias("open_calls"))
    if prior is not None:
        counts = counts.unionByName(join_null_safe(prior, last, ["feed"], "left_anti"))
    write_state(counts, f"{folder}/state/counts", batch_id)
    write_state(maxima, f"{folder}/state/max", batch_id)


def stream_open_calls_by_division(spark: SparkSession, source: str, folder: str, spec: FeedSpec = CALL_FEED,
                                  max_files_per_trigger: int | None = None) -> None:
    fetches = table_stream(spark, source, "feed_snapshots", FEED_SNAPSHOTS_SCHEMA, max_files_per_trigger)
    q = (
        fetches.select("*", "_metadata")
        .writeStream.foreachBatch(lambda df, bid: open_calls_batch(spark, df, bid, folder, spec))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


# --- the change stream routed to archives and the outbox ---------------------------

UNMATCHED_SCHEMA = T.StructType([T.StructField("unmatched", T.LongType())])


def change_export_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    routed = batch.where(F.col("event_name") == "INSERT").select(
        "event_id", "sequence_number", msg_ops.route_of(F.col("event_source_arn")).alias("route"), "new_image"
    ).cache()
    calls = msg_ops.decode_call_images(routed)
    cache_rows = msg_ops.decode_address_images(routed)
    write_pipe_text(calls.select(*CHANGE_COLUMNS), f"{folder}/changes/batch_id={batch_id}", mode="overwrite")
    text = cache_rows.select(
        "address_id",
        F.coalesce(F.to_json("addresses"), F.lit("")).alias("addresses"),
        F.col("expires_on").cast("string").alias("expires_on"),
    )
    write_pipe_text(text, f"{folder}/addresses/batch_id={batch_id}", mode="overwrite")
    write_batch(msg_ops.event_outbox(calls, cache_rows).select("event", "payload"), f"{folder}/outbox", batch_id)
    write_batch(routed.where(F.col("route") == "unmatched").agg(F.count("*").alias("unmatched")),
                f"{folder}/unmatched", batch_id)
    routed.unpersist()


def stream_change_export(spark: SparkSession, source: str, folder: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Route inserted records to the change archive, the address archive and the outbox.

    Redelivered records (same ``event_id``) are dropped however late they come;
    each batch writes its outputs under its own id, so a retried
    batch replaces rather than repeats them.
    """
    records = table_stream(spark, source, "store_changes", STORE_CHANGES_SCHEMA, max_files_per_trigger)
    q = (
        first_seen(records, ["event_id"])
        .writeStream.foreachBatch(lambda df, bid: change_export_batch(df, bid, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


# --- the notification queue ---------------------------------------------------------


def stream_notifications(spark: SparkSession, source: str, folder: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Announced snapshot documents, each message once across batches and restarts."""
    notices = table_stream(spark, source, "object_notices", OBJECT_NOTICES_SCHEMA, max_files_per_trigger)

    def announce(batch: DataFrame, batch_id: int) -> None:
        write_batch(notes.raw_object_filter(notes.unnest_messages(batch)), f"{folder}/rows", batch_id)

    q = (
        first_seen(notices, ["message_id"]).writeStream.foreachBatch(announce)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


# --- change rates per window --------------------------------------------------------

RATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def rate_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    prior = read_state(spark, f"{folder}/counts", RATE_SCHEMA, batch_id - 1)
    keys = ["window_start", "route", "event_name"]
    updated = batch.select(F.col("window.start").alias("window_start"), "route", "event_name",
                           F.col("count").alias("records"))
    if prior is not None:
        updated = prior.join(updated.select(*keys), keys, "left_anti").unionByName(updated)
    write_state(updated, f"{folder}/counts", batch_id)


def stream_change_rate_windows(spark: SparkSession, source: str, folder: str, delay: str = "30 minutes",
                               width: str = "10 minutes", max_files_per_trigger: int | None = None) -> None:
    """Records per window, route and event type, with a watermark on creation time.

    Windowed counts live in the stream's state store and are emitted in update
    mode; each batch folds its updated windows into the counts table. Records
    more than ``delay`` behind the newest seen may be dropped.
    """
    records = table_stream(spark, source, "store_changes", STORE_CHANGES_SCHEMA, max_files_per_trigger)
    timed = records.withWatermark("approx_created", delay).dropDuplicatesWithinWatermark(["event_id"])
    counts = timed.groupBy(
        F.window("approx_created", width), msg_ops.route_of(F.col("event_source_arn")).alias("route"), "event_name"
    ).count()
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: rate_batch(spark, df, bid, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
