"""Pieces shared by the streaming jobs.

Tables arrive as file streams. Stateful jobs that need a whole snapshot as
state (a key that vanishes from a snapshot gets no input row, so per-key state
cannot notice it) use ``foreachBatch``: each batch reads the state that the
batch before it left, writes its output and its new state under its own batch
id, and a retried batch overwrites its own folders. Together with the
stream checkpoint this gives each output row once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.sequence import max_before
from ..sources.snapshots import feed_of


#: States kept of each job: the newest, the one being written, and some for readers that are slow.
STATES_KEPT = 8
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table``, as they arrive in ``folder``.

    Files and folders named ``<table>*.parquet`` belong to the table; of a folder, every file in it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows; a retry of the same batch replaces them."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def write_state(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the state that a batch leaves, over that of a batch long done."""
    df.write.mode("overwrite").parquet(f"{root}/slot={batch_id % STATES_KEPT}")


def read_state(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """The state that a batch has left, None if there was no such batch.

    Batches are numbered without gaps, so nothing needs to be listed or searched.
    """
    return spark.read.schema(schema).parquet(f"{root}/slot={batch_id % STATES_KEPT}") if batch_id >= 0 else None


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last committed batch of a stream, -1 if there is none.

    Spark keeps only the newest entries of its commit log, so this takes the same time
    after years as on the first day.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def latest_state(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest committed state ``name`` of the job in ``folder``; empty if it has never run."""
    state = read_state(spark, f"{folder}/{name}", schema, last_batch(spark, f"{folder}/checkpoint"))
    return spark.createDataFrame([], schema) if state is None else state


def first_seen(stream: DataFrame, key: list[str]) -> DataFrame:
    """The rows of a stream whose key didn't come before, however long ago.

    Keys stay for good in a state store on disk, split by hash. A batch looks up its
    own keys there, and doesn't read the others. Nulls in a key are equal.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return stream.dropDuplicates(key)


FEED_MAX_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("max_fetched_at", T.TimestampType())]
)


def in_stored_order(batch: DataFrame) -> DataFrame:
    """Fetched documents with their feed and their place in stored order: file time, file, row."""
    return batch.select(
        "object_key",
        "fetched_at",
        "payload",
        feed_of(F.col("object_key")).alias("feed"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def with_newest_seen(rows: DataFrame, prior_max: DataFrame | None) -> DataFrame:
    """Add ``newest_seen``: the greatest ``fetched_at`` among the feed's earlier rows, null for its first.

    ``prior_max`` holds each feed's greatest ``fetched_at`` of earlier batches.
    """
    seen = max_before(rows, "feed", ["_mtime", "_file", "_row"], "fetched_at", "newest_seen")
    if prior_max is None:
        return seen
    prior = prior_max.select(F.col("feed").alias("_feed"), "max_fetched_at")
    return seen.join(prior, F.col("feed").eqNullSafe(F.col("_feed")), "left").withColumn(
        "newest_seen", F.greatest("newest_seen", "max_fetched_at")).drop("_feed", "max_fetched_at")


def newest_by_feed(rows: DataFrame, prior_max: DataFrame | None) -> DataFrame:
    """``prior_max`` brought up to date with the rows of a batch."""
    times = rows.select("feed", F.col("fetched_at").alias("max_fetched_at"))
    times = times if prior_max is None else times.unionByName(prior_max)
    return times.groupBy("feed").agg(F.max("max_fetched_at").alias("max_fetched_at"))


def split_late(batch: DataFrame, prior_max: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Separate late rows: those not newer than an earlier row of the same feed.

    Returns (on-time rows, late rows, new per-feed maxima).
    """
    rows = in_stored_order(batch)
    # Lateness is decided on light rows (no payload), then joined back by row identity.
    light = with_newest_seen(rows.select("feed", "fetched_at", "_mtime", "_file", "_row"), prior_max)
    late = F.coalesce(F.col("fetched_at") <= F.col("newest_seen"), F.lit(False))
    rows = rows.join(light.select("_file", "_row", late.alias("_late")), ["_file", "_row"])
    on_time = rows.where(~F.col("_late")).select("object_key", "fetched_at", "payload")
    late_rows = rows.where(F.col("_late")).select("object_key", "fetched_at", "payload")
    return on_time, late_rows, newest_by_feed(rows, prior_max)
