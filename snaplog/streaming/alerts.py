"""Alerts for incidents that wait too long for a first unit on scene, raised as snapshots stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import diff as diff_ops
from ..operators.incidents import ARRIVED
from ..operators.joins import join_null_safe
from ..schemas import FEED_SNAPSHOTS_SCHEMA
from ..sources import snapshots as snap
from ..spec import CALL_FEED, FeedSpec
from .common import FEED_MAX_SCHEMA, read_state, run_to_end, split_late, table_stream, write_batch, write_state

#: Seconds after which an incident without a unit on scene raises an alert.
PATIENCE = 300
ALERT_SCHEMA = "feed string, incident_number string, waiting_since timestamp, alerted_at timestamp, units long"
STAY_SCHEMA = "feed string, incident_number string, since timestamp, arrived boolean, decided boolean"


def follow_stays(listed: DataFrame, stays: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Add to each listing since when its incident is listed without a break, and whether it is due.

    ``listed`` has ``feed, incident_number, snapshot_seq, at, units, arrived``; ``stays`` are those
    open before the snapshot with number 1. A stay is ``due`` once, at the first snapshot after
    ``patience`` seconds; ``arrived`` tells whether a unit has been on scene until then.
    """
    carried = stays.select("feed", "incident_number", F.lit(0).alias("snapshot_seq"), F.col("since").alias("at"), F.lit(0).cast("long").alias("units"), "arrived", "decided")
    rows = listed.withColumn("decided", F.lit(False)).unionByName(carried)
    incident = Window.partitionBy("feed", "incident_number").orderBy("snapshot_seq")
    begins = ~(F.lag("snapshot_seq").over(incident).eqNullSafe(F.col("snapshot_seq") - 1))
    stay = Window.partitionBy("feed", "incident_number", "_stay").orderBy("snapshot_seq")
    late = F.col("at") >= F.col("since") + F.make_dt_interval(secs=F.lit(patience))
    return (
        rows.withColumn("_begins", begins.cast("int")).withColumn("_stay", F.sum("_begins").over(incident))
        .withColumn("since", F.first("at").over(stay)).withColumn("arrived", F.max("arrived").over(stay))
        .withColumn("decided", F.max(F.col("decided") | late).over(stay))
        .withColumn("due", F.col("decided") & ~F.coalesce(F.lag("decided").over(stay), F.lit(False)))
        .where("snapshot_seq > 0").drop("_begins", "_stay")
    )


def waiting_alerts_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, spec: FeedSpec = CALL_FEED) -> None:
    """One batch: late documents aside, the stays of the batch before carried on."""
    prior = read_state(spark, f"{folder}/state/stays", STAY_SCHEMA, batch_id - 1)
    prior_max = read_state(spark, f"{folder}/state/max", FEED_MAX_SCHEMA, batch_id - 1)
    stays = spark.createDataFrame([], STAY_SCHEMA) if prior is None else prior
    on_time, late, maxima = split_late(batch, prior_max)
    write_batch(late, f"{folder}/late", batch_id)
    docs = snap.parse_documents(on_time)
    manifest = snap.manifest_from_documents(docs)
    entries = diff_ops.dedup_entries(snap.snapshot_entries(docs, manifest), spec)
    listed = entries.groupBy("feed", "incident_number", "snapshot_seq").agg(
        F.max("snapshot_ts").alias("at"), F.count("*").alias("units"),
        F.coalesce(F.bool_or(F.lower("status").isin(*ARRIVED)), F.lit(False)).alias("arrived"))
    followed = follow_stays(listed, stays).checkpoint()
    write_batch(followed.where("due and not arrived").select("feed", "incident_number", F.col("since").alias("waiting_since"), F.col("at").alias("alerted_at"), "units"),
                f"{folder}/alerts", batch_id)
    last = manifest.where("state = 'valid'").groupBy("feed").agg(F.max("snapshot_seq").alias("snapshot_seq"))
    running = join_null_safe(followed, last, ["feed", "snapshot_seq"], "left_semi").select("feed", "incident_number", "since", "arrived", "decided")
    write_state(running.unionByName(join_null_safe(stays, last, ["feed"], "left_anti")), f"{folder}/state/stays", batch_id)
    write_state(maxima, f"{folder}/state/max", batch_id)


def stream_waiting_alerts(spark: SparkSession, source: str, folder: str, spec: FeedSpec = CALL_FEED,
                          max_files_per_trigger: int | None = None, table: str = "feed_snapshots") -> None:
    """Write one alert for each stay of an incident that waits in vain, with the batch that brings its snapshot."""
    fetches = table_stream(spark, source, table, FEED_SNAPSHOTS_SCHEMA, max_files_per_trigger)
    q = (
        fetches.select("*", "_metadata")
        .writeStream.foreachBatch(lambda df, bid: waiting_alerts_batch(spark, df, bid, folder, spec))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
