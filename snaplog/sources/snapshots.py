"""Snapshot documents: parsing, the manifest, and call entries.

A snapshot document is ``{"body": [call, ...]}`` stored as text with its object
key (``raw/<feed>/active_calls_<yyyyMMddHHmm>.json``) and fetch time. A document
is *valid* when it is one JSON object whose ``body`` is an array, possibly empty,
whatever its elements are; anything else (empty text, a cut-off document, text or a
second object after the first, no ``body``, a ``body`` that is not an array) is *broken*. Broken documents are listed in the
manifest but never take part in diffs, so they cannot delete calls. Empty
valid snapshots do take part: they close every open call.

Scale: payloads are never shuffled for deduplication. The manifest holds one
light row per document (no payload), deduplicated and numbered on its own;
entries come from joining each parsed document to its manifest row (one row per
document on both sides, so a very large snapshot is never a hot join key) and
only then exploding. Copies of a document are absorbed by the per-call
reductions that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_null_safe
from ..operators.sequence import link_neighbours, running_count
from ..schemas import CALL_FIELDS, CALL_SCHEMA, DOCUMENTS_SCHEMA


# Up to this many valid snapshots (about 80 bytes each) the manifest is broadcast
# to the document scan; beyond it the join shuffles both sides by document.
BROADCAST_SNAPSHOTS = 250_000


def feed_of(object_key: Column) -> Column:
    """The object-key segment between ``raw/`` and the next ``/``."""
    f = F.regexp_extract(object_key, r"^raw/([^/]+)/", 1)
    return F.when(f != "", f)


def local_label_of(object_key: Column) -> Column:
    """The ``yyyyMMddHHmm`` local-minute part of an object key."""
    label = F.regexp_extract(object_key, r"(\d{12})\.json$", 1)
    return F.when(label != "", label)


def body_of(payload: Column) -> Column:
    """The calls of a valid document as JSON texts; null for a broken one.

    A parser stops after the first object of a text; set in an array, whatever
    follows that object shows.
    """
    documents = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), DOCUMENTS_SCHEMA)
    return F.when(F.size(documents) == 1, documents[0]["body"])


def call_of(element: Column) -> Column:
    """The fields of one call; all null if the element is not an object."""
    return F.from_json(element, CALL_SCHEMA)


def parse_documents(feed_snapshots: DataFrame) -> DataFrame:
    """Each fetched document with its parsed body (null when broken).

    Columns: feed, object_key, snapshot_ts, body. Exact copies of a document
    are kept here: deduplicating payloads would shuffle every document, while
    the light manifest and the per-call reductions below absorb copies cheaply.
    """
    return feed_snapshots.select(
        feed_of(F.col("object_key")).alias("feed"),
        "object_key",
        F.col("fetched_at").alias("snapshot_ts"),
        body_of(F.col("payload")).alias("body"),
    )


def documents_listed(docs: DataFrame) -> DataFrame:
    """A light row for each document: its feed, identity, validity and number of calls."""
    valid = F.col("body").isNotNull()
    return docs.select(
        "feed",
        "object_key",
        "snapshot_ts",
        F.when(valid, F.lit("valid")).otherwise(F.lit("broken")).alias("state"),
        F.when(valid, F.size("body")).alias("n_calls"),
    ).distinct()


def manifest_from_documents(docs: DataFrame) -> DataFrame:
    """The manifest of parsed documents (see :func:`ordered_manifest`)."""
    return ordered_manifest(documents_listed(docs))


def ordered_manifest(light: DataFrame) -> DataFrame:
    """Every listed document with its order, plus links between snapshots.

    Valid snapshots of a feed are numbered 1, 2, ... by fetch time (then object
    key). Each valid row also carries the previous valid snapshot
    (``prev_object_key``, ``prev_snapshot_ts``) and the next one's time
    (``next_snapshot_ts``), which is how diffs find their pairs; each broken row
    carries ``following_seq``, the number of the next valid snapshot. Numbering
    is range-partitioned, so a feed with very many documents is not numbered by
    one task.
    """
    is_valid = F.col("state") == "valid"
    numbered = running_count(light, "feed", ["snapshot_ts", "object_key"], is_valid, "_valid_upto")
    valid_rows = link_neighbours(
        numbered.where(is_valid).select("feed", F.col("_valid_upto").cast("int").alias("snapshot_seq"),
                                        "object_key", "snapshot_ts", "n_calls"),
        "feed",
        "snapshot_seq",
        ["object_key", "snapshot_ts", "n_calls"],
    ).select(
        "feed",
        "object_key",
        "snapshot_ts",
        F.lit("valid").alias("state"),
        "n_calls",
        "snapshot_seq",
        local_label_of(F.col("object_key")).alias("local_label"),
        "prev_object_key",
        "prev_snapshot_ts",
        "next_snapshot_ts",
        F.lit(None).cast("int").alias("following_seq"),
    )
    broken_rows = numbered.where(~is_valid).select(
        "feed",
        "object_key",
        "snapshot_ts",
        "state",
        F.lit(None).cast("int").alias("n_calls"),
        F.lit(None).cast("int").alias("snapshot_seq"),
        local_label_of(F.col("object_key")).alias("local_label"),
        F.lit(None).cast("string").alias("prev_object_key"),
        F.lit(None).cast("timestamp").alias("prev_snapshot_ts"),
        F.lit(None).cast("timestamp").alias("next_snapshot_ts"),
        (F.col("_valid_upto") + 1).cast("int").alias("following_seq"),
    )
    return valid_rows.unionByName(broken_rows)


MANIFEST_COLUMNS = ["feed", "object_key", "snapshot_ts", "state", "n_calls", "snapshot_seq", "local_label"]


def snapshot_entries(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per body element of every valid snapshot, keys null or not.

    Columns: feed, object_key, snapshot_ts, snapshot_seq, next_snapshot_ts, pos
    (0-based array position) and the twelve call fields as text. Copies of a
    document give copies of its entries; reduce with :func:`distinct_entries`
    or by key. The join to the manifest is one row per document on each side,
    and broken documents drop out through it, so the body is parsed once here.
    """
    valid = manifest.where(F.col("state") == "valid").select(
        "object_key", "snapshot_ts", "snapshot_seq", "next_snapshot_ts"
    )
    # Broadcasting the manifest spares shuffling every document; it is done only
    # when the count of valid snapshots keeps the broadcast small.
    if valid.count() <= BROADCAST_SNAPSHOTS:
        valid = F.broadcast(valid)
    paired = docs.join(valid, ["object_key", "snapshot_ts"], "inner")
    exploded = paired.select(
        "feed",
        "object_key",
        "snapshot_ts",
        "snapshot_seq",
        "next_snapshot_ts",
        F.posexplode_outer("body").alias("pos", "_entry"),
    ).where(F.col("pos").isNotNull()).withColumn("_entry", call_of(F.col("_entry")))
    return exploded.select(
        "feed",
        "object_key",
        "snapshot_ts",
        "snapshot_seq",
        "next_snapshot_ts",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_entry")[c].alias(c) for c in CALL_FIELDS],
    )


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Entries with copies of a document counted once."""
    return entries.distinct()


SCAN_COLUMNS = ["feed", "object_key", "snapshot_ts", "pos", *CALL_FIELDS]


def entries_from_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Entries from a flat table of snapshot rows plus a manifest of snapshots.

    For feeds whose snapshots arrive as rows (Parquet or JSON lines) rather than
    one document each: ``rows`` holds ``feed, snapshot_seq`` and the call
    fields; ``manifest`` lists every valid snapshot ``(feed, snapshot_seq,
    snapshot_ts)``, empty ones included, because an empty snapshot has no rows
    to say it exists. Sequence numbers must be consecutive per feed.
    """
    linked = link_neighbours(
        manifest.select("feed", F.col("snapshot_seq").cast("int").alias("snapshot_seq"), "snapshot_ts"),
        "feed",
        "snapshot_seq",
        ["snapshot_ts"],
    ).select("feed", "snapshot_seq", "snapshot_ts", "next_snapshot_ts")
    joined = join_null_safe(rows.withColumn("snapshot_seq", F.col("snapshot_seq").cast("int")), linked, ["feed", "snapshot_seq"])
    return joined.select(
        "feed",
        F.concat_ws("/", F.lit("rows"), F.col("feed"), F.col("snapshot_seq").cast("string")).alias("object_key"),
        "snapshot_ts",
        "snapshot_seq",
        "next_snapshot_ts",
        F.lit(0).alias("pos"),
        *CALL_FIELDS,
    )
