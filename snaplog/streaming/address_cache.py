"""The geocode cache kept current while snapshots stream in, in any order.

An entry that has expired when its address is seen is fetched again and lives from that
sighting. So a document that comes late can shift all later fetches. Sightings are stored by
day, and so is the expiry that each address had when a day began. A batch folds only the
sightings since the first day that it touches, which for documents on time is the present one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import address_id
from ..operators import diff as diff_ops
from ..schemas import ADDRESS_CACHE_SCHEMA, CANDIDATES, FEED_SNAPSHOTS_SCHEMA
from ..session import shared_dir
from ..sources import snapshots as snap
from ..spec import CALL_FEED, FeedSpec
from .common import last_batch, read_state, run_to_end, table_stream, write_batch, write_state

VISITS = "address_id string, seen long, day date, batch_id long"
STARTS = "address_id string, expires_on long, day date, batch_id long"
#: Batches after which changed entries are merged into the whole cache.
MERGED_EVERY = 50


def candidates_by_address(gazetteer: DataFrame) -> DataFrame:
    """Each gazetteer address's candidates ordered by rank."""
    cands = gazetteer.select("address_id", "candidate_rank", "label", "latitude", "longitude").distinct()
    ranked = F.sort_array(F.collect_list(F.struct("candidate_rank", "label", "latitude", "longitude")))
    return cands.groupBy("address_id").agg(
        F.transform(ranked, lambda c: F.struct(c["label"].alias("label"), c["latitude"].alias("latitude"),
                                               c["longitude"].alias("longitude"))).alias("candidates")
    )


def _write_days(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's rows to their days; a retry of the batch replaces them."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.partitionBy("day", "batch_id").option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def _read_days(spark: SparkSession, path: str, schema: str, first: date) -> DataFrame:
    """The rows of ``first`` and later days; other days aren't even listed."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    paths = [f"{path}/{day}" for day in days if day.startswith("day=") and day >= f"day={first}"]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_cache(spark: SparkSession, folder: str, initial_cache: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The cache after a batch, the last one by default: the last merged cache with what changed since."""
    batch_id = last_batch(spark, f"{folder}/checkpoint") if batch_id is None else batch_id
    if batch_id < 0:
        return initial_cache.select(*ADDRESS_CACHE_SCHEMA.fieldNames())
    merged = batch_id // MERGED_EVERY
    whole = read_state(spark, f"{folder}/cache", ADDRESS_CACHE_SCHEMA, merged)
    since = range(merged * MERGED_EVERY + 1, batch_id + 1)
    if not since:
        return whole
    changed = None
    for batch in since:
        rows = spark.read.schema(ADDRESS_CACHE_SCHEMA).parquet(f"{folder}/changed/batch_id={batch}").withColumn("_batch", F.lit(batch))
        changed = rows if changed is None else changed.unionByName(rows)
    newest = changed.groupBy("address_id").agg(F.max_by(F.struct("addresses", "expires_on"), "_batch").alias("_r")).select("address_id", "_r.*")
    return whole.join(newest, "address_id", "left_anti").unionByName(newest)


def sightings(batch: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """When each address is listed by the valid snapshots among fetched documents: ``address_id, seen, day``."""
    docs = snap.parse_documents(batch.select("object_key", "fetched_at", "payload"))
    entries = diff_ops.dedup_entries(snap.snapshot_entries(docs, snap.manifest_from_documents(docs)), spec)
    return entries.select(
        address_id(F.col("block"), F.col("location"), spec.city, spec.state).alias("address_id"),
        F.unix_seconds("snapshot_ts").alias("seen"), F.to_date("snapshot_ts").alias("day"),
    ).where(F.col("address_id").isNotNull()).distinct()


def fold_sightings(seen: DataFrame, starts: DataFrame, ttl_seconds: int) -> DataFrame:
    """Let the entries of ``starts`` (``address_id, expires_on``) live through the sightings in ``seen``.

    Returns ``address_id, expires_on``, ``fetched``, the time of the last fetch or null, and
    ``days``, with the expiry at the beginning of each day that has a sighting.
    """
    ttl = F.lit(ttl_seconds).cast("long")
    none = F.lit(None).cast("long")
    start = F.struct(F.col("expires_on").alias("e"), none.alias("fetched"), F.lit(None).cast("date").alias("day"),
                     F.array().cast("array<struct<day: date, expires_on: bigint>>").alias("days"))

    def visit(entry, sighting):
        begins = F.array(F.struct(sighting["day"].alias("day"), entry["e"].alias("expires_on")))
        days = F.when(entry["day"].eqNullSafe(sighting["day"]), entry["days"]).otherwise(F.concat(entry["days"], begins))
        expired = entry["e"].isNull() | (entry["e"] <= sighting["seen"])
        return F.struct(F.when(expired, sighting["seen"] + ttl).otherwise(entry["e"]).alias("e"),
                        F.when(expired, sighting["seen"]).otherwise(entry["fetched"]).alias("fetched"), sighting["day"].alias("day"), days.alias("days"))

    each = seen.groupBy("address_id").agg(F.sort_array(F.collect_set(F.struct("seen", "day"))).alias("_times"))
    folded = each.join(starts, "address_id", "left").select("address_id", F.aggregate("_times", start, visit).alias("_f"))
    return folded.select("address_id", F.col("_f.e").alias("expires_on"), "_f.fetched", "_f.days")


def address_cache_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, initial_cache: DataFrame,
                        gazetteer: DataFrame, spec: FeedSpec = CALL_FEED) -> None:
    """Fold a batch's sightings into the cache, and write the entries that change."""
    shared_dir(spark)
    cache = read_cache(spark, folder, initial_cache, batch_id - 1)
    seen = sightings(batch, spec).checkpoint()
    first = seen.agg(F.min("day")).first()[0]
    if first is not None:
        _write_days(seen, f"{folder}/visits", batch_id)
        since = seen.groupBy("address_id").agg(F.min("day").alias("_since"))
        from_then = lambda rows: rows.join(since, "address_id").where(F.col("day") >= F.col("_since"))
        # Nothing happened between the first touched day and the next one that has a start.
        known = from_then(_read_days(spark, f"{folder}/starts", STARTS, first)).groupBy("address_id").agg(
            F.min_by(F.struct("expires_on"), F.struct("day", -F.col("batch_id"))).alias("_start"))
        current = cache.select("address_id", F.col("expires_on").alias("_now"))
        starts = since.join(known, "address_id", "left").join(current, "address_id", "left").select(
            "address_id", F.when(F.col("_start").isNotNull(), F.col("_start.expires_on")).otherwise(F.col("_now")).alias("expires_on"))
        folded = fold_sightings(from_then(_read_days(spark, f"{folder}/visits", VISITS, first)), starts, spec.ttl_seconds).checkpoint()
        _write_days(folded.select("address_id", F.inline("days")), f"{folder}/starts", batch_id)
        changed = folded.where("fetched is not null").join(current, "address_id", "left").where(~F.col("expires_on").eqNullSafe(F.col("_now")))
        changed = changed.join(candidates_by_address(gazetteer), "address_id", "left").select(
            "address_id", F.coalesce("candidates", F.array().cast(CANDIDATES)).alias("addresses"), "expires_on")
    else:
        changed = spark.createDataFrame([], ADDRESS_CACHE_SCHEMA)
    write_batch(changed, f"{folder}/changed", batch_id)
    if batch_id % MERGED_EVERY == 0:
        changed = spark.read.schema(ADDRESS_CACHE_SCHEMA).parquet(f"{folder}/changed/batch_id={batch_id}")
        write_state(cache.join(changed, "address_id", "left_anti").unionByName(changed), f"{folder}/cache", batch_id // MERGED_EVERY)


def stream_address_cache(spark: SparkSession, source: str, folder: str, initial_cache: DataFrame,
                         gazetteer: DataFrame, spec: FeedSpec = CALL_FEED,
                         max_files_per_trigger: int | None = None, table: str = "feed_snapshots") -> None:
    fetches = table_stream(spark, source, table, FEED_SNAPSHOTS_SCHEMA, max_files_per_trigger)
    q = (
        fetches.writeStream.foreachBatch(
            lambda df, bid: address_cache_batch(spark, df, bid, folder, initial_cache, gazetteer, spec)
        )
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
