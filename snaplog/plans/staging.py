"""Jobs over the staged rows (``stage_rows``) and the latest-version table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diff as diff_ops
from ..operators import staging as ops
from ..schemas import CHANGE_SCHEMA, LATEST_COLUMNS, LATEST_SCHEMA, STAGE_SCHEMA
from ..session import job_dir, use_utc
from ..sinks import latest_table as latest
from ..sources import text_tables
from ..sources.catalog import register_external, run_database
from ..sources.tables import read_table, table_path

# Day whose merge window (that day and the one before) the packaged reports use.
RUN_DATE = "2024-11-04"


def _stage(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "stage_rows")


def stage_clean(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_clean(_stage(spark, root))


def newest_download(spark: SparkSession, root: str) -> DataFrame:
    return ops.newest_download(ops.stage_clean(_stage(spark, root)))


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_version(ops.stage_clean(_stage(spark, root)))


def recent_updates(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    out = ops.recent_updates(ops.latest_version(ops.stage_clean(_stage(spark, root))), run_date)
    return out.select("incident_number", "unit_number", "priority", "status", "download_datetime", "partition_key")


def stage_localize(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_localize(_stage(spark, root))


def latest_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_stage_rows(ops.stage_localize(_stage(spark, root)))


def stage_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.stage_report(ops.stage_localize(_stage(spark, root)))


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.incident_summary(ops.stage_clean(_stage(spark, root)))


def address_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return ops.address_hotspots(_stage(spark, root))


def approx_distinct_calls_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_calls_daily(_stage(spark, root))


def stage_change_log(spark: SparkSession, root: str) -> DataFrame:
    entries = ops.stage_snapshots(_stage(spark, root))
    diff = diff_ops.snapshot_diff(diff_ops.pair_snapshots(entries))
    return diff.select(
        F.date_format("_ts", "yyyy-MM-dd HH:mm").alias("download"),
        "change_type",
        "incident_number",
        "unit_number",
        "status",
        "priority",
        "location",
    )


def duplicate_latest_keys(spark: SparkSession, root: str) -> DataFrame:
    latest = read_table(spark, root, "latest_calls")
    return (
        latest.groupBy("incident_number", "unit_number")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("partition_key").alias("partitions"),
            F.max("download_datetime").alias("newest"),
        )
        .where(F.col("row_count") > 1)
    )


def stage_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside staged rows the latest-version job cannot use, in their own table."""
    out = out or job_dir(spark, "stage_quarantine")
    ops.stage_quarantine(_stage(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def coalesce_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all staged latest versions into the existing table, column by column."""
    old = latest.one_per_key(read_table(spark, root, "latest_calls"))
    new = latest.one_per_key(ops.latest_version(ops.stage_clean(_stage(spark, root))))
    return latest.coalesce_merge(old, new)


def _existing_latest_table(spark: SparkSession, root: str, folder: str) -> str:
    """The latest-version table as earlier runs left it, registered by name."""
    name = f"{run_database(spark, folder)}.transformed"
    latest.create_latest_table(spark, name, f"{folder}/transformed", read_table(spark, root, "latest_calls"))
    return name


def stage_incremental_merge(spark: SparkSession, root: str, run_date: str = RUN_DATE, full_refresh: bool = False,
                            folder: str | None = None) -> DataFrame:
    """The latest-version job: merge recent staged versions, or rebuild with ``full_refresh``.

    Incremental runs take staged latest versions from the day before
    ``run_date`` on and write only the days they touch; a full refresh replaces
    the whole table. Returns the table as it is afterwards.
    """
    folder = folder or job_dir(spark, "stage_incremental_merge")
    name = _existing_latest_table(spark, root, folder)
    versions = ops.latest_version(ops.stage_clean(_stage(spark, root)))
    if full_refresh:
        latest.full_refresh(spark, name, versions)
    else:
        recent = ops.recent_updates(versions, run_date)
        latest.incremental_merge(spark, name, recent)
    return spark.table(name).select(*LATEST_COLUMNS)


def stage_full_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return stage_incremental_merge(spark, root, full_refresh=True,
                                   folder=folder or job_dir(spark, "stage_full_refresh"))


def partition_scan(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Rows of the run date's and the previous day's partitions, partition column kept.

    The two days are a filter on the table's own scan, so nothing else is read,
    and a day without rows is simply empty.
    """
    day = datetime.date.fromisoformat(run_date)
    rows = read_table(spark, root, "latest_calls").where(F.col("partition_key").between(day - datetime.timedelta(days=1), day))
    return rows.select("incident_number", "unit_number", "status", "download_datetime", "partition_key")


def stage_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows from the unquoted text files of the archive."""
    return text_tables.stage_rows_of_files(read_table(spark, root, "archive_files"))


def external_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Register stage, change_history and transformed by name (if absent) and count through the names."""
    folder = folder or job_dir(spark, "external_tables")
    db = run_database(spark, folder)
    location = f"{folder}/transformed"
    latest.write_partitioned(read_table(spark, root, "latest_calls"), location)
    specs = [
        ("stage", table_path(root, "stage_rows"), STAGE_SCHEMA, []),
        ("change_history", table_path(root, "change_history"), CHANGE_SCHEMA, []),
        ("transformed", location, LATEST_SCHEMA, ["partition_key"]),
    ]
    for _ in range(2):  # registering again must change nothing
        for name, path, schema, parts in specs:
            register_external(spark, f"{db}.{name}", schema, path, parts)
    rows = []
    for name, _, _, parts in specs:
        cols = spark.catalog.listColumns(f"{db}.{name}")
        rows.append((name, spark.table(f"{db}.{name}").count(), [c.name for c in cols if c.isPartition]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, partition_columns array<string>")


# Results stated in DuckDB SQL over tables registered under their names, for tests.

_CLEAN_CTE = """
clean AS (
  SELECT trim(incident_number, ' ') AS incident_number, trim(division, ' ') AS division,
    trim(nature_of_call, ' ') AS nature_of_call,
    CASE WHEN regexp_full_match(trim(priority, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(priority, ' ') AS INTEGER) END
      AS priority,
    trim(unit_number, ' ') AS unit_number, trim(block, ' ') AS block, trim(location, ' ') AS location,
    trim(beat, ' ') AS beat, trim(reporting_area, ' ') AS reporting_area, trim(status, ' ') AS status,
    CASE WHEN time IS NULL THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')
         ELSE try_strptime(substr(date, 1, 10) || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS incident_datetime,
    try_strptime(download_date, '%Y-%m-%d %H:%M') AS download_datetime
  FROM stage_rows
)"""

STAGE_CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

NEWEST_DOWNLOAD_SQL = f"""
WITH {_CLEAN_CTE}
SELECT incident_number, unit_number, max(download_datetime) AS download_datetime
FROM clean GROUP BY incident_number, unit_number
"""

STAGE_QUARANTINE_SQL = """
WITH flagged AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN incident_number IS NULL OR trim(incident_number, ' ') = '' OR unit_number IS NULL
              OR trim(unit_number, ' ') = '' THEN 'null_key' END,
    CASE WHEN try_strptime(download_date, '%Y-%m-%d %H:%M') IS NULL THEN 'bad_download_date' END,
    CASE WHEN priority IS NOT NULL AND trim(priority, ' ') <> ''
              AND NOT regexp_full_match(trim(priority, ' '), '[+-]?[0-9]+') THEN 'bad_priority' END,
    CASE WHEN (CASE WHEN time IS NULL THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')
                    ELSE try_strptime(substr(date, 1, 10) || ' ' || time, '%Y-%m-%d %H:%M:%S') END) IS NULL
         THEN 'bad_incident_time' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM stage_rows
)
SELECT * FROM flagged WHERE len(reasons) > 0
"""

INCIDENT_SUMMARY_SQL = f"""
WITH {_CLEAN_CTE}
SELECT incident_number,
  CAST(count(DISTINCT CASE WHEN unit_number <> '' THEN unit_number END) AS BIGINT) AS units,
  min(download_datetime) AS first_seen, max(download_datetime) AS last_seen, CAST(count(*) AS BIGINT) AS row_count
FROM clean WHERE incident_number IS NOT NULL AND incident_number <> '' GROUP BY incident_number
"""

DUPLICATE_LATEST_KEYS_SQL = """
SELECT incident_number, unit_number, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT partition_key) AS BIGINT) AS partitions, max(download_datetime) AS newest
FROM latest_calls GROUP BY incident_number, unit_number HAVING count(*) > 1
"""

PARTITION_SCAN_SQL = """
SELECT incident_number, unit_number, status, download_datetime, partition_key FROM latest_calls
WHERE partition_key BETWEEN DATE '2024-11-03' AND DATE '2024-11-04'
"""

EXTERNAL_TABLES_SQL = """
SELECT 'stage' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST([] AS VARCHAR[]) AS partition_columns
FROM stage_rows
UNION ALL SELECT 'change_history', CAST(count(*) AS BIGINT), CAST([] AS VARCHAR[]) FROM change_history
UNION ALL SELECT 'transformed', CAST(count(*) AS BIGINT), ['partition_key'] FROM latest_calls
"""

ADDRESS_HOTSPOTS_SQL = """
WITH keyed AS (
  SELECT CASE WHEN location IS NOT NULL THEN sha1(
      (CASE WHEN block IS NOT NULL AND length(block) > 0 THEN 'exact' ELSE 'intersection' END) || '|' ||
      coalesce(lower(block), '') || '|' ||
      array_to_string(list_transform(string_split(location, '/'), lambda s: lower(regexp_replace(s,
        '^[\\s\\x{0085}\\x{00a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{000b}\\x{001c}-\\x{001f}]+|[\\s\\x{0085}\\x{00a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{000b}\\x{001c}-\\x{001f}]+$',
        '', 'g'))), ',') || '|dallas|tx') END AS address_id,
    trim(incident_number, ' ') AS i, trim(unit_number, ' ') AS u
  FROM stage_rows
), usable AS (
  SELECT * FROM keyed WHERE address_id IS NOT NULL AND i IS NOT NULL AND i <> '' AND u IS NOT NULL AND u <> ''
), per AS (
  SELECT address_id, CAST(count(DISTINCT (i, u)) AS BIGINT) AS calls, CAST(count(*) AS BIGINT) AS row_count
  FROM usable GROUP BY address_id
)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, address_id ASC) AS INTEGER) AS rank, address_id, calls, row_count
FROM per ORDER BY calls DESC, address_id ASC LIMIT 20
"""

STAGE_CHANGE_LOG_SQL = """
WITH t AS (
  SELECT *, try_strptime(download_date, '%Y-%m-%d %H:%M') AS ts FROM stage_rows
  WHERE try_strptime(download_date, '%Y-%m-%d %H:%M') IS NOT NULL
    AND incident_number IS NOT NULL AND unit_number IS NOT NULL
), snaps AS (
  SELECT ts, row_number() OVER (ORDER BY ts) AS seq FROM (SELECT DISTINCT ts FROM t)
), e AS (
  SELECT t.*, snaps.seq FROM t JOIN snaps ON t.ts = snaps.ts
), one AS (
  SELECT * FROM e QUALIFY count(*) OVER (PARTITION BY seq, incident_number, unit_number) = 1
), last AS (SELECT max(seq) AS m FROM snaps),
pairs AS (
  SELECT coalesce(c.seq, p.seq + 1) AS seq, coalesce(c.incident_number, p.incident_number) AS incident_number,
    coalesce(c.unit_number, p.unit_number) AS unit_number,
    CASE WHEN p.seq IS NULL THEN 'add' WHEN c.seq IS NULL THEN 'delete'
      WHEN lower(c.division) IS DISTINCT FROM lower(p.division) OR lower(c.nature_of_call) IS DISTINCT FROM lower(p.nature_of_call)
        OR lower(c.priority) IS DISTINCT FROM lower(p.priority) OR lower(c.date) IS DISTINCT FROM lower(p.date)
        OR lower(c.time) IS DISTINCT FROM lower(p.time) OR lower(c.block) IS DISTINCT FROM lower(p.block)
        OR lower(c.location) IS DISTINCT FROM lower(p.location) OR lower(c.beat) IS DISTINCT FROM lower(p.beat)
        OR lower(c.reporting_area) IS DISTINCT FROM lower(p.reporting_area) OR lower(c.status) IS DISTINCT FROM lower(p.status)
      THEN 'update' END AS change_type,
    CASE WHEN c.seq IS NULL THEN p.status ELSE c.status END AS status,
    CASE WHEN c.seq IS NULL THEN p.priority ELSE c.priority END AS priority,
    CASE WHEN c.seq IS NULL THEN p.location ELSE c.location END AS location
  FROM one c FULL OUTER JOIN (SELECT * FROM one WHERE seq < (SELECT m FROM last)) p
    ON c.seq = p.seq + 1 AND c.incident_number = p.incident_number AND c.unit_number = p.unit_number
)
SELECT strftime(s.ts, '%Y-%m-%d %H:%M') AS download, change_type, incident_number, unit_number, status, priority,
  location
FROM pairs JOIN snaps s ON pairs.seq = s.seq WHERE change_type IS NOT NULL
"""
