"""Pipe-delimited text archives and JSON-lines exports.

The text format quotes values that need it (a ``|``, a quote, a line break),
doubles quotes inside quoted values, keeps outer blanks, and writes null as an
empty field. Spark reads an empty field back as null, so readers fill nulls
with ``''``: the archive cannot tell null from empty text, and its readers
must not pretend otherwise. Every file starts with a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import strings

PIPE_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_pipe_text(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (by default) ``df`` as pipe-delimited files with a header per file."""
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode(mode).options(**PIPE_OPTIONS).csv(path)


def read_pipe_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read pipe-delimited files with the given header columns, all as text."""
    df = spark.read.schema(strings(columns)).options(**PIPE_OPTIONS).option("multiLine", "true").csv(path)
    return df.na.fill("", columns)


def write_json_lines(df: DataFrame, column: str, path: str, mode: str = "append") -> None:
    """Write one JSON document per line from a text column holding JSON."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)
