"""The two text archives moved into typed tables, with a report for each file.

Files are parsed once. Records that can't be keyed or dated go to a quarantine table with
the reason, a record that occurs several times is loaded once, and both typed tables are
replaced in one step each. So the job can be run again at any time, after a failure too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import CHANGE_TIME_FORMAT, DOWNLOAD_FORMAT, incident_datetime, parse_ntz
from ..functions.text import epoch_from_text, int_from_text
from ..operators.staging import stage_clean
from ..schemas import CHANGE_COLUMNS, STAGE_COLUMNS
from ..session import job_dir, use_utc
from ..sinks.day_table import change_days, create_day_table, days_of
from ..sources.catalog import run_database
from ..sources.tables import read_table
from ..sources.text_tables import changes_of_files, stage_rows_of_files


def typed_changes(changes: DataFrame) -> DataFrame:
    """Call changes with times, numbers and the day of the change, beside the ``path`` of their file."""
    texts = [c for c in CHANGE_COLUMNS if c not in ("update_date", "expires_on", "priority", "date", "time")]
    changed = parse_ntz(F.col("update_date"), CHANGE_TIME_FORMAT)
    return changes.select(
        "path", *texts, changed.alias("changed_at"), epoch_from_text(F.col("expires_on")).alias("expires_on"),
        int_from_text(F.col("priority")).alias("priority"),
        incident_datetime(F.col("date"), F.col("time"), midnight_if_no_time=False).alias("incident_datetime"),
        F.to_date(changed).alias("day"))


def typed_stage_rows(stage: DataFrame) -> DataFrame:
    """Cleaned staged rows with the day of their download, beside the ``path`` of their file."""
    return stage_clean(stage, keep=["path"]).withColumn("day", F.to_date("download_datetime"))


def _problem_of_change() -> Column:
    unreadable = parse_ntz(F.col("update_date"), CHANGE_TIME_FORMAT).isNull()
    return F.when(F.coalesce("call_id", F.lit("")) == "", "no_call_id").when(unreadable, "bad_update_date")


def _problem_of_stage_row() -> Column:
    blank = lambda c: F.coalesce(F.trim(c), F.lit("")) == ""
    unreadable = parse_ntz(F.col("download_date"), DOWNLOAD_FORMAT).isNull()
    return F.when(blank("incident_number") | blank("unit_number"), "no_call_key").when(unreadable, "bad_download_date")


def _load(records: DataFrame, columns: list[str], problem: Column, typed, folder: str, table: str) -> DataFrame:
    """Load one archive's records into ``table``; returns ``path, records, loaded, rejected`` of files with records."""
    spark = records.sparkSession
    records.withColumn("reason", problem).write.mode("overwrite").parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    rejected = parsed.where("reason is not null").select("path", "reason", F.to_json(F.struct(*columns)).alias("record"))
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    # A record belongs to the first file that holds it.
    once = parsed.where("reason is null").groupBy(*columns).agg(F.min("path").alias("path"))
    rows = typed(once)
    if not spark.catalog.tableExists(table):
        create_day_table(spark, table, rows.schema, "day", f"{folder}/table")
    change_days(spark, table, rows, dropped=days_of(spark, table))
    found = parsed.groupBy("path").agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
    return found.join(spark.table(table).groupBy("path").agg(F.count("*").alias("loaded")), "path", "left")


def migrate_archives(files: DataFrame, folder: str, database: str) -> DataFrame:
    """Load whole files (``path, content``) into ``database.call_changes`` and ``database.stage_rows``.

    Returns one row per file of either archive, also without records; other files are
    ignored. What ``folder`` and the tables hold from an earlier run is replaced.
    """
    kind = F.when(F.col("path").startswith("updates/active_calls/"), "changes").when(F.col("path").startswith("stage/"), "stage")
    changes = _load(changes_of_files(files, keep=("path",)), CHANGE_COLUMNS, _problem_of_change(), typed_changes,
                    f"{folder}/changes", f"{database}.call_changes")
    stage = _load(stage_rows_of_files(files, keep=("path",)), STAGE_COLUMNS, _problem_of_stage_row(), typed_stage_rows,
                  f"{folder}/stage", f"{database}.stage_rows")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    counted = files.select("path", kind.alias("kind")).where("kind is not null").join(changes.unionByName(stage), "path", "left")
    return counted.select(
        "path", "kind", count("records").alias("records"), count("loaded").alias("loaded"),
        (count("records") - count("loaded") - count("rejected")).alias("repeated"), count("rejected").alias("rejected"))


def archive_migration(spark: SparkSession, root: str, folder: str | None = None, database: str | None = None) -> DataFrame:
    """Move both text archives into typed tables and report on every file."""
    use_utc(spark)
    folder = folder or job_dir(spark, "archive_migration")
    return migrate_archives(read_table(spark, root, "archive_files"), folder, database or run_database(spark, folder))
