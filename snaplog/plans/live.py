"""The live path in one job: from announced documents to the calls that clients see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import addresses as addr_ops
from ..operators.messages import event_outbox
from ..schemas import ADDRESS_CACHE_SCHEMA, CANDIDATES, CHANGE_COLUMNS
from ..session import job_dir, use_utc
from ..sinks.change_log import known_snapshots, read_change_log, update_change_log
from ..sinks.tables import exists
from ..sources.tables import read_table
from .messages import notification_ingest

LIVE_COLUMNS = ["feed", "call_id", "update_date", "incident_number", "unit_number", "division", "nature_of_call", "priority",
                "status", "block", "location", "address_id"]


def newest_entries(cache: DataFrame) -> DataFrame:
    """One entry for each address, the one that expires last."""
    others = F.struct("expires_on", "addresses")
    return cache.groupBy("address_id").agg(F.max_by(others, "expires_on").alias("_r")).select("address_id", "_r.addresses", "_r.expires_on")


def live_calls(changes: DataFrame, cache: DataFrame, as_of: int) -> DataFrame:
    """The newest change of each call that isn't a delete and hasn't expired, with its place.

    Closed calls stay until they expire; ``is_open`` tells them apart.
    """
    deleted = F.col("change_type") == "delete"
    shown = F.when(~deleted & (F.col("expires_on") > as_of), F.struct("update_date", *[c for c in LIVE_COLUMNS if c not in ("feed", "call_id", "update_date")]))
    calls = changes.groupBy("feed", "call_id").agg(F.max_by(shown, F.when(shown.isNotNull(), F.col("update_date"))).alias("_shown"),
                                                   F.max_by(deleted, "update_date").alias("_deleted")).where("_shown is not null")
    listed = cache.select("address_id", F.col("addresses").alias("_addresses"))
    known = F.when(F.col("address_id").isNotNull(), F.coalesce("_addresses", F.array().cast(CANDIDATES)))
    return calls.select("feed", "call_id", "_shown.*", (~F.col("_deleted")).alias("is_open")).join(listed, "address_id", "left").select(
        *LIVE_COLUMNS, "is_open", known.alias("address"))


def live_calls_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Process the documents that notifications announce, and return the current calls.

    In ``folder``, changes are added to the change log, addresses without a live cache entry
    are looked up and kept in ``resolved``, and both are put in the ``outbox`` as messages.
    Run again, the job takes up new documents only, and finishes what a failed run left.
    """
    use_utc(spark)
    folder = folder or job_dir(spark, "live_calls_refresh")
    announced = notification_ingest(spark, root).select("object_key").distinct()
    update_change_log(read_table(spark, root, "feed_snapshots").join(announced, "object_key", "left_semi"), folder)
    snapshots = known_snapshots(spark, folder)
    revision, as_of = snapshots.agg(F.max("revision"), F.max(F.when(F.col("state") == "valid", F.unix_seconds("snapshot_ts")))).first()
    changes = read_change_log(spark, folder)
    if as_of is None:
        return live_calls(changes, spark.createDataFrame([], ADDRESS_CACHE_SCHEMA), 0)

    resolved = f"{folder}/resolved"
    columns = ADDRESS_CACHE_SCHEMA.fieldNames()
    cache = read_table(spark, root, "address_cache").select(*columns)
    stored = lambda: newest_entries(cache.unionByName(spark.read.parquet(resolved).select(*columns)) if exists(spark, resolved) else cache)
    seen = changes.where("address_id is not null").select("address_id").distinct()
    misses = addr_ops.cache_misses(seen, addr_ops.live_cache(stored(), as_of))
    # Results are written once, before anything reads them: a resolver may be an outside service.
    found = addr_ops.geocode_from_gazetteer(misses, read_table(spark, root, "gazetteer"), as_of).select(*columns, F.lit(revision).alias("revision")).checkpoint()
    if not found.isEmpty():
        found.write.mode("append").parquet(resolved)
    if not exists(spark, f"{folder}/outbox/revision={revision}/_SUCCESS"):
        new = lambda rows: rows.where(F.col("revision") == revision)
        addresses = new(spark.read.parquet(resolved)) if exists(spark, resolved) else found
        event_outbox(new(changes).select(*CHANGE_COLUMNS), addresses.select(*columns)).write.mode("overwrite").parquet(f"{folder}/outbox/revision={revision}")
    return live_calls(changes, stored(), as_of)
