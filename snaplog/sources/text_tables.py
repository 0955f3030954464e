"""Readers of the pipe-delimited text tables.

The staged rows are plain text: ``|`` between fields, no quoting, one header line
per file. The change history is written by :mod:`snaplog.sinks.text`, with
quotes around values that need them. Both are read with declared all-text
schemas, and empty fields (which Spark reads as null) become ``''``, the value
the files actually hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CHANGE_COLUMNS, STAGE_COLUMNS, strings
from ..sinks.text import read_pipe_text

# No quoting at all: a quote character is ordinary text in these files.
UNQUOTED = {
    "sep": "|",
    "header": "true",
    "quote": "\u0000",
    "escape": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_stage_text(spark: SparkSession, path: str) -> DataFrame:
    """Staged rows from unquoted pipe-delimited files with a header line each."""
    df = spark.read.schema(strings(STAGE_COLUMNS)).options(**UNQUOTED).csv(path)
    return df.na.fill("", STAGE_COLUMNS)


def read_change_history_text(spark: SparkSession, path: str) -> DataFrame:
    """The exported change history (17 text columns, quoted where needed)."""
    return read_pipe_text(spark, path, CHANGE_COLUMNS)


# --- archives kept as a table of whole files: path, content -------------------------

# One field and what ends it. Within double quotes a backslash escapes the next character.
_FIELD = r'(?s)(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^|\n]*+)(?:[|\n]|\z)'


def changes_of_files(files: DataFrame, prefix: str = "updates/active_calls/", keep: tuple[str, ...] = ()) -> DataFrame:
    """Call changes from whole files whose values may stand in double quotes.

    A quoted value may hold ``|`` and line breaks, and quotes and backslashes after
    a backslash. Every record has all 17 fields, so fields are cut first and counted
    off into records; the first is the header. Empty fields are ``''``. Columns of
    ``files`` named in ``keep`` come first.
    """
    width = len(CHANGE_COLUMNS)
    fields = files.where(F.col("path").startswith(prefix)).select(*keep, F.regexp_extract_all("content", F.lit(_FIELD), F.lit(0)).alias("f"))
    records = fields.select(*keep, "f", F.floor(F.size("f") / width).cast("int").alias("n")).where(F.col("n") > 1).select(
        *keep, F.explode(F.transform(F.sequence(F.lit(1), F.col("n") - 1), lambda i: F.slice("f", i * width + 1, width))).alias("r"))

    def value(i: int):
        raw = F.regexp_replace(F.col("r")[i], r"[|\n]\z", "")
        quoted = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), r'\\(["\\])', "$1")
        return F.when(raw.startswith('"'), quoted).otherwise(raw)

    return records.select(*keep, *[value(i).alias(c) for i, c in enumerate(CHANGE_COLUMNS)])


def stage_rows_of_files(files: DataFrame, prefix: str = "stage/", keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows from whole files without quoting, a record a line after the header.

    Fields missing at the end of a broken line are null, surplus ones are left out.
    Columns of ``files`` named in ``keep`` come first.
    """
    lines = files.where(F.col("path").startswith(prefix)).select(
        *keep, F.posexplode(F.split(F.regexp_replace("content", r"\n\z", ""), "\n", -1)).alias("line", "text")).where("line > 0")
    return lines.select(*keep, F.split("text", r"\|", -1).alias("f")).select(*keep, *[F.get("f", F.lit(i)).alias(c) for i, c in enumerate(STAGE_COLUMNS)])
