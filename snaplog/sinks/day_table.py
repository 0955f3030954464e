"""Tables kept by day whose changes appear all at once.

Files are never changed: every write puts its rows into a folder of its own,
``version=<id>/<day column>=<day>``. A catalog table lists the folders that hold the current
rows, and the view that users query shows that table. A change makes the next such table,
which shares the folders of all days that stay as they are, and then points the view at it.
That last step is a single catalog operation. So a reader sees the table as it was before a
change or after it, also if the job fails halfway, and a query that has begun keeps its files.

One job at a time may change a table. Tables live in the session's catalog, so a table that
outlasts the session needs a persistent one. Folders that no current table lists stay in
storage: ``listed_folders`` tells which ones must be kept when old ones are cleared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def _listing(spark: SparkSession, name: str) -> str:
    """The catalog table behind the view ``name``."""
    return _details(spark, name)["View Text"].rsplit(" ", 1)[1]


def _folders(spark: SparkSession, listing: str) -> list[tuple[str, str]]:
    """``(version, day)`` of every folder that a catalog table lists."""
    parts = [r["partition"].split("/") for r in spark.sql(f"SHOW PARTITIONS {listing}").collect()]
    return [(version.split("=", 1)[1], day.split("=", 1)[1]) for version, day in parts]


def _new_listing(spark: SparkSession, name: str, schema: T.StructType, day: str, location: str, folders: list[tuple[str, str]]) -> str:
    listing = f"{name}_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {listing} ({columns}, version STRING) USING parquet PARTITIONED BY (version, {day}) LOCATION '{location}'")
    if folders:
        added = " ".join(f"PARTITION (version = '{v}', {day} = DATE'{d}')" for v, d in folders)
        spark.sql(f"ALTER TABLE {listing} ADD {added}")
    return listing


def _selection(schema: T.StructType, listing: str) -> str:
    return f"SELECT {', '.join(f'`{f.name}`' for f in schema.fields)} FROM {listing}"


def create_day_table(spark: SparkSession, name: str, schema: T.StructType, day: str, location: str) -> None:
    """An empty table ``name`` (``database.table``) with files under ``location``, kept by the date column ``day``."""
    listing = _new_listing(spark, name, schema, day, location, [])
    spark.sql(f"CREATE VIEW {name} AS {_selection(schema, listing)}")


def days_of(spark: SparkSession, name: str) -> set[str]:
    """The days that have rows, as ``yyyy-MM-dd``, from the catalog alone."""
    return {day for _, day in _folders(spark, _listing(spark, name))}


def listed_folders(spark: SparkSession, name: str) -> list[str]:
    """The folders that hold the table's current rows."""
    listing = _listing(spark, name)
    location, day = _details(spark, listing)["Location"], spark.table(listing).columns[-1]
    return [f"{location}/version={v}/{day}={d}" for v, d in _folders(spark, listing)]


def change_days(spark: SparkSession, name: str, rows: DataFrame | None = None, dropped: Iterable[str] = ()) -> None:
    """Drop whole days and add rows, in one step for readers.

    ``rows`` may come from the table itself and belong to any days, dropped ones included;
    their day must not be null. Other days are neither read nor written.
    """
    listing = _listing(spark, name)
    schema, day = spark.table(name).schema, spark.table(listing).columns[-1]
    location = _details(spark, listing)["Location"]
    dropped = set(dropped)
    folders = [(v, d) for v, d in _folders(spark, listing) if d not in dropped]
    if rows is not None:
        version = uuid.uuid4().hex
        path = f"{location}/version={version}"
        rows.select(*schema.fieldNames()).hint("rebalance", day).write.partitionBy(day).parquet(path)
        written = spark.read.schema(schema).parquet(path).select(day).distinct().collect()
        folders += [(version, r[0].isoformat()) for r in written]
    spark.sql(f"ALTER VIEW {name} AS {_selection(schema, _new_listing(spark, name, schema, day, location, folders))}")
