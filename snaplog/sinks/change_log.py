"""The change log of a snapshot archive, kept current as documents arrive, early or late.

A log is a folder of two tables that only grow. ``snapshots`` has a light row for each
document, with the snapshot that it was compared with; ``changes`` has what differed. A
snapshot is compared again when another one turns up between it and its predecessor. Both
tables then get rows of a higher ``revision``, and only a snapshot's newest revision counts.
So an update reads new documents and their neighbours, never leaves stale changes, and
changes nothing for readers until its last write. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diff as diff_ops
from ..operators.joins import join_null_safe
from ..session import shared_dir
from ..sources import snapshots as snap
from ..spec import CALL_FEED, FeedSpec
from .tables import append_new, exists

DOCUMENT = ["object_key", "snapshot_ts"]
COMPARED = ["compared_key", "compared_ts"]
SNAPSHOT_COLUMNS = ["feed", *DOCUMENT, "state", "n_calls", *COMPARED, "revision"]
SNAPSHOT_SCHEMA = ("feed string, object_key string, snapshot_ts timestamp, state string, n_calls int, "
                   "compared_key string, compared_ts timestamp, revision int")

CHANGES_SCHEMA = ", ".join(f"`{c}` {'bigint' if c == 'expires_on' else 'string'}" for c in diff_ops.CHANGE_LOG_COLUMNS) + ", object_key string, snapshot_ts timestamp, revision int"


def compared_snapshots(manifest: DataFrame, revision: int) -> DataFrame:
    """Manifest rows as rows of ``snapshots``, each compared with its predecessor."""
    return manifest.select("feed", *DOCUMENT, "state", "n_calls", F.col("prev_object_key").alias("compared_key"),
                           F.col("prev_snapshot_ts").alias("compared_ts"), F.lit(revision).alias("revision"))


def changes_of(diff: DataFrame, snapshots: DataFrame, revision: int, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The stamped changes of the given snapshots (``feed, snapshot_seq`` and document), as rows of ``changes``."""
    named = snapshots.select("feed", "snapshot_seq", *DOCUMENT)
    stamped = diff_ops.change_stamp(join_null_safe(diff, named, ["feed", "snapshot_seq"]), spec)
    return stamped.select(*diff_ops.CHANGE_LOG_COLUMNS, *DOCUMENT, F.lit(revision).alias("revision"))


def known_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The newest row of each document in the log."""
    if not exists(spark, f"{folder}/snapshots"):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{folder}/snapshots")
    others = [c for c in SNAPSHOT_COLUMNS if c not in DOCUMENT]
    newest = rows.groupBy(*DOCUMENT).agg(F.max_by(F.struct(*others), "revision").alias("_r"))
    return newest.select(*DOCUMENT, "_r.*").select(*SNAPSHOT_COLUMNS)


def read_change_log(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The changes that count, with their document and revision.

    With ``before``, only what revision ``before`` replaced: the earlier changes of its snapshots.
    """
    stored = exists(spark, f"{folder}/changes")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{folder}/changes") if stored else spark.createDataFrame([], CHANGES_SCHEMA)
    newest = known_snapshots(spark, folder).where("state = 'valid'")
    if before is not None:
        newest = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{folder}/snapshots").where(F.col("revision") < before)
        again = known_snapshots(spark, folder).where(F.col("revision") == before)
        newest = join_null_safe(newest, again.select(*DOCUMENT), DOCUMENT, "left_semi").groupBy(*DOCUMENT).agg(F.max("revision").alias("revision"))
    return join_null_safe(changes, newest.select(*DOCUMENT, "revision"), [*DOCUMENT, "revision"], "left_semi")


def out_of_date(manifest: DataFrame, known: DataFrame) -> DataFrame:
    """The valid snapshots of a manifest that the log hasn't compared with their present predecessor."""
    current = manifest.where("state = 'valid'")
    compared = known.where("state = 'valid'").select(*DOCUMENT, *COMPARED, F.lit(True).alias("_compared"))
    same = F.col("_compared") & F.col("prev_object_key").eqNullSafe(F.col("compared_key")) & F.col("prev_snapshot_ts").eqNullSafe(F.col("compared_ts"))
    return join_null_safe(current, compared, DOCUMENT, "left").where(~F.coalesce(same, F.lit(False))).drop(*COMPARED, "_compared")


def documents_to_read(stale: DataFrame) -> DataFrame:
    """The documents that a comparison of the given snapshots needs: their own and their predecessors'."""
    previous = stale.where(F.col("prev_snapshot_ts").isNotNull()).select(F.col("prev_object_key").alias("object_key"), F.col("prev_snapshot_ts").alias("snapshot_ts"))
    return stale.select(*DOCUMENT).union(previous).distinct()


def _fetched(archive: DataFrame, documents: DataFrame) -> DataFrame:
    """The archive's rows of some documents; the span of their times prunes the scan.

    A short list goes to where the archive is read, so that no payload is shuffled.
    """
    first, last, n_documents = documents.agg(F.min("snapshot_ts"), F.max("snapshot_ts"), F.count("*")).first()
    wanted = documents.withColumnRenamed("snapshot_ts", "fetched_at")
    wanted = F.broadcast(wanted) if n_documents <= snap.BROADCAST_SNAPSHOTS else wanted
    return join_null_safe(archive.where(F.col("fetched_at").between(F.lit(first), F.lit(last))), wanted, ["object_key", "fetched_at"], "left_semi")


def update_change_log(archive: DataFrame, folder: str, spec: FeedSpec = CALL_FEED) -> int | None:
    """Compare what is new in ``archive`` (``object_key, fetched_at, payload``) and what it affects.

    ``archive`` holds all documents, old ones too, as neighbours are read again. Returns
    the number of the new revision, or None if the log was up to date. Broken documents are
    listed but never compared, so they delete nothing; they and entries without a key go to
    the table ``rejects``. Documents without a fetch time are ignored.
    """
    spark = archive.sparkSession
    shared_dir(spark)
    known = known_snapshots(spark, folder).checkpoint()
    revision = (known.agg(F.max("revision")).first()[0] or 0) + 1
    dated = archive.where(F.col("fetched_at").isNotNull())
    listed = dated.select("object_key", F.col("fetched_at").alias("snapshot_ts")).distinct()
    fresh = join_null_safe(listed, known, DOCUMENT, "left_anti").checkpoint()
    arrived = snap.parse_documents(_fetched(dated, fresh))
    light = ["feed", *DOCUMENT, "state", "n_calls"]
    # Without new documents there can still be snapshots that were compared before a late one was known.
    manifest = snap.ordered_manifest(known.select(*light).unionByName(snap.documents_listed(arrived)) if not fresh.isEmpty() else known.select(*light))
    stale = out_of_date(manifest, known).checkpoint()
    broken = join_null_safe(manifest.where("state = 'broken'"), fresh, DOCUMENT, "left_semi")
    if fresh.isEmpty() and stale.isEmpty():
        return None

    needed = documents_to_read(stale)
    entries = snap.snapshot_entries(snap.parse_documents(_fetched(dated, needed)), join_null_safe(manifest, needed, DOCUMENT, "left_semi"))
    # A predecessor is only read to compare with; its own changes stand unless it is stale, too.
    diff = diff_ops.snapshot_diff(diff_ops.pair_snapshots(entries, spec), spec)
    changes_of(diff, stale, revision, spec).write.mode("overwrite").parquet(f"{folder}/changes/batch_id=revision-{revision}")
    new_entries = join_null_safe(entries, fresh, DOCUMENT, "left_semi")
    append_new(spark, diff_ops.snapshot_rejects(broken, new_entries, spec), f"{folder}/rejects", [*DOCUMENT, "pos", "reason"])
    compared_snapshots(stale.unionByName(broken), revision).write.mode("overwrite").parquet(f"{folder}/snapshots/batch_id=revision-{revision}")
    return revision
