"""Appending to Parquet tables without duplicating rows on a rerun."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose ``key`` is not yet in the table at ``path``.

    Rerunning with the same input appends nothing. The anti-join reads only the
    key columns of the existing table; a null in the key equals a null.
    """
    if exists(spark, path):
        existing = spark.read.parquet(path).select(*[F.col(k).alias(f"_old_{k}") for k in key])
        same = reduce(Column.__and__, [rows[k].eqNullSafe(existing[f"_old_{k}"]) for k in key])
        rows = rows.join(existing, same, "left_anti")
    rows.write.mode("append").parquet(path)
