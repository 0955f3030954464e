"""A table with one row per key that takes small writes without being rewritten.

Each write puts its rows into a folder of its own, ``changes/write=<n>``. Readers put the
newest change of each key in place of its row in the whole table. After a number of writes
both are merged into a new whole table, ``whole/write=<n>``, from which later reads start.

A write counts once Spark has marked its folder as complete, so readers never see half of
one, and a failed write is done again under its number. One job at a time may write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import exists

#: Writes after which changes are merged into the whole table.
MERGED_EVERY = 50


def _complete(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the completed writes under ``path``, in order."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(jvm_path(f"{path}/write=*/_SUCCESS"))
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in done or [])


def _state(spark: SparkSession, folder: str) -> tuple[int, list[int]]:
    """The write that the newest whole table includes, and the completed writes since."""
    whole = max(_complete(spark, f"{folder}/whole"), default=None)
    if whole is None:
        raise ValueError(f"no table in {folder}")
    return whole, [n for n in _complete(spark, f"{folder}/changes") if n > whole]


def create_keyed_table(rows: DataFrame, folder: str) -> None:
    """Start a table in ``folder`` with ``rows``, one per key, unless there is one already."""
    if not exists(rows.sparkSession, f"{folder}/whole/write=0/_SUCCESS"):
        rows.write.mode("overwrite").parquet(f"{folder}/whole/write=0")


def read_keyed_table(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The table as the last completed write left it."""
    whole, since = _state(spark, folder)
    rows = spark.read.parquet(f"{folder}/whole/write={whole}")
    if not since:
        return rows
    changes = spark.read.schema(f"{rows.schema.toDDL()}, write INT").option("basePath", f"{folder}/changes").parquet(
        *[f"{folder}/changes/write={n}" for n in since])
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "write").alias("_r")).select("_r.*")
    return rows.join(newest, key, "left_anti").unionByName(newest)


def upsert(writes: DataFrame, folder: str, key: str) -> DataFrame:
    """Replace or add whole rows by ``key``; ``writes`` has one row per key.

    Returns the written keys with ``replaced``, which tells whether the key was there before.
    Of the table, only the keys are read, except when changes are due to be merged.
    """
    spark = writes.sparkSession
    whole, since = _state(spark, folder)
    before = read_keyed_table(spark, folder, key)
    number = max([whole, *since]) + 1
    known = before.select(key, F.lit(True).alias("_known"))
    path = f"{folder}/changes/write={number}"
    writes.select(*before.columns).join(known, key, "left").withColumn("replaced", F.coalesce("_known", F.lit(False))).drop("_known").write.mode(
        "overwrite").parquet(path)
    if number - whole >= MERGED_EVERY:
        read_keyed_table(spark, folder, key).write.mode("overwrite").parquet(f"{folder}/whole/write={number}")
    return spark.read.schema(f"`{key}` {before.schema[key].dataType.simpleString()}, replaced BOOLEAN").parquet(path)
