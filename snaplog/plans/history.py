"""Jobs over the change history table: each takes a session and a data root.

The reporting instants below are the defaults of the packaged reports; pass
another value to report at a different time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import address_columns
from ..functions.clock import epoch_of
from ..operators import addresses as addr_ops
from ..operators import history as ops
from ..session import job_dir, use_utc
from ..sources import text_tables
from ..sources.tables import read_table
from ..spec import CALL_FEED

# Instant at which the live views and expiry reports are evaluated (UTC).
REPORT_AS_OF = "2024-11-04 12:00:00"
# Past instant at which open calls are reconstructed (UTC).
RECONSTRUCT_AT = "2024-11-01 18:00:00"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "change_history")


def ttl_expiry(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Drop expired change rows and write the survivors back as the live change table."""
    out = out or job_dir(spark, "ttl_expiry")
    ops.ttl_expiry(_changes(spark, root), epoch_of(as_of)).write.mode("overwrite").parquet(out)
    live = spark.read.parquet(out)
    return live.select("call_id", "update_date", "change_type", "expires_on", "incident_number", "unit_number",
                       "status")


def current_active_calls(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_active_calls(_changes(spark, root))


def current_active_calls_reopened(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_active_calls_reopened(_changes(spark, root))


def never_deleted(spark: SparkSession, root: str) -> DataFrame:
    return ops.never_deleted(_changes(spark, root))


def non_delete_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.non_delete_changes(_changes(spark, root))


def change_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_changes(_changes(spark, root))


def change_history_typed(spark: SparkSession, root: str) -> DataFrame:
    return ops.change_history_typed(_changes(spark, root))


def call_durations(spark: SparkSession, root: str) -> DataFrame:
    return ops.call_durations(_changes(spark, root))


def call_durations_zoned(spark: SparkSession, root: str) -> DataFrame:
    return ops.call_durations(_changes(spark, root), zoned=True)


def current_calls_enriched(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    cache = read_table(spark, root, "address_cache")
    return ops.current_calls_enriched(_changes(spark, root), cache, epoch_of(as_of))


def address_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Places known under several address ids, each id with a geocode that any of them has."""
    changes = read_table(spark, root, "change_history").where("location is not null").select("block", "location").distinct()
    normal = address_columns(F.col("block"), F.col("location"), CALL_FEED.city, CALL_FEED.state)
    return addr_ops.address_aliases(changes.select(*[normal[c].alias(c) for c in ("address_id", "block", "location")]), read_table(spark, root, "address_cache"))


def geocode_coverage(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return ops.geocode_coverage(_changes(spark, root), read_table(spark, root, "address_cache"), epoch_of(as_of))


def current_calls_open_only(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    cache = read_table(spark, root, "address_cache")
    out = ops.current_calls_enriched(_changes(spark, root), cache, epoch_of(as_of), drop_closed=True)
    return out.select("call_id", "update_date", "address_id", "change_type", "status", "incident_number",
                      "unit_number", "address")


def open_calls_as_of(spark: SparkSession, root: str, at: str = RECONSTRUCT_AT) -> DataFrame:
    return ops.open_calls_as_of(_changes(spark, root), at)


def call_versions(spark: SparkSession, root: str) -> DataFrame:
    return ops.call_versions(_changes(spark, root))


def reopened_calls(spark: SparkSession, root: str) -> DataFrame:
    return ops.reopened_calls(_changes(spark, root))


def calls_by_division_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.calls_by_division_day(_changes(spark, root))


def address_enrich(spark: SparkSession, root: str) -> DataFrame:
    return ops.address_enrich(_changes(spark, root), read_table(spark, root, "address_cache"))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    changes = _changes(spark, root)
    return ops.approx_duration_quantiles(changes, ops.call_durations(changes))


def change_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Call changes from the quoted text files of the archive."""
    return text_tables.changes_of_files(read_table(spark, root, "archive_files"))


# Results stated in DuckDB SQL over tables registered under their names, for tests.

_TS = "try_strptime(update_date, '%Y-%m-%d %H:%M:%S')"
_CHANGE_COLS = (
    "call_id, update_date, address_id, beat, block, change_type, date, division, expires_on, incident_number, "
    "location, nature_of_call, priority, reporting_area, status, time, unit_number"
)
_EPOCH = "trunc(TRY_CAST(expires_on AS DECIMAL(38,9)))"

NEVER_DELETED_SQL = f"""
SELECT {_CHANGE_COLS} FROM change_history
WHERE call_id NOT IN (SELECT call_id FROM change_history WHERE change_type = 'delete')
"""

NON_DELETE_CHANGES_SQL = f"""
SELECT {_CHANGE_COLS} FROM change_history WHERE change_type IS DISTINCT FROM 'delete'
"""

CHANGE_HISTORY_DEDUP_SQL = f"SELECT DISTINCT {_CHANGE_COLS} FROM change_history"

CHANGE_HISTORY_TYPED_SQL = f"""
SELECT call_id, {_TS} AS update_ts, change_type, address_id,
  CAST({_EPOCH} AS BIGINT) AS expires_on,
  CASE WHEN regexp_full_match(trim(priority, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(priority, ' ') AS INTEGER) END
    AS priority,
  try_strptime(substr(date, 1, 10) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS incident_datetime,
  status
FROM change_history
"""

_DURATIONS = """
WITH per_call AS (
  SELECT call_id, max({ts}) AS last_ts,
         min(try_strptime(substr(date, 1, 10) || ' ' || time, '%Y-%m-%d %H:%M:%S')) AS start_ts
  FROM change_history GROUP BY call_id
), local AS (SELECT call_id, {local} AS update_datetime, start_ts FROM per_call)
SELECT call_id, update_datetime, CAST(date_sub('minute', start_ts, update_datetime) AS BIGINT) AS call_duration_minutes
FROM local
"""

CALL_DURATIONS_SQL = _DURATIONS.format(ts=_TS, local="last_ts - INTERVAL 5 HOUR")
CALL_DURATIONS_ZONED_SQL = _DURATIONS.format(
    ts=_TS, local="(last_ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/Chicago'"
)

TTL_EXPIRY_SQL = f"""
SELECT call_id, update_date, change_type, expires_on, incident_number, unit_number, status
FROM change_history WHERE {_EPOCH} IS NULL OR {_EPOCH} > 1730721600
"""

CALL_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM change_history),
t AS (SELECT *, {_TS} AS ts FROM d WHERE {_TS} IS NOT NULL),
times AS (
  SELECT call_id, ts, max(CASE WHEN change_type = 'delete' THEN 1 ELSE 0 END) AS del FROM t GROUP BY call_id, ts
),
nxt AS (
  SELECT call_id, ts, lead(ts) OVER (PARTITION BY call_id ORDER BY ts) AS valid_to,
         lead(del) OVER (PARTITION BY call_id ORDER BY ts) AS next_del
  FROM times
)
SELECT t.call_id, t.ts AS valid_from, nxt.valid_to, coalesce(nxt.next_del = 1, false) AS closed,
       t.change_type, t.status, t.priority, t.address_id
FROM t JOIN nxt ON t.call_id = nxt.call_id AND t.ts = nxt.ts
WHERE t.change_type IN ('add', 'update')
"""

REOPENED_CALLS_SQL = f"""
WITH t AS (SELECT call_id, change_type, {_TS} AS ts FROM change_history WHERE {_TS} IS NOT NULL),
fd AS (SELECT call_id, min(ts) AS fd FROM t WHERE change_type = 'delete' GROUP BY call_id),
re AS (
  SELECT t.call_id, count(DISTINCT t.ts) AS n FROM t JOIN fd ON t.call_id = fd.call_id
  WHERE t.change_type = 'add' AND t.ts > fd.fd GROUP BY t.call_id
),
lt AS (SELECT call_id, max(ts) AS mts FROM t GROUP BY call_id),
lc AS (
  SELECT t.call_id,
    CASE WHEN bool_or(change_type = 'delete') THEN 'delete' WHEN bool_or(change_type = 'add') THEN 'add'
         WHEN bool_or(change_type = 'update') THEN 'update' END AS last_change_type
  FROM t JOIN lt ON t.call_id = lt.call_id AND t.ts = lt.mts GROUP BY t.call_id
)
SELECT re.call_id, CAST(re.n AS BIGINT) AS reopenings, lc.last_change_type FROM re JOIN lc ON re.call_id = lc.call_id
"""

CALLS_BY_DIVISION_DAY_SQL = f"""
WITH t AS (
  SELECT CAST({_TS} AS DATE) AS day, division, change_type, call_id
  FROM (SELECT DISTINCT * FROM change_history) WHERE {_TS} IS NOT NULL
)
SELECT day, division,
  CAST(count(DISTINCT CASE WHEN change_type = 'add' THEN call_id END) AS BIGINT) AS adds,
  CAST(count(DISTINCT CASE WHEN change_type = 'update' THEN call_id END) AS BIGINT) AS updates,
  CAST(count(DISTINCT CASE WHEN change_type = 'delete' THEN call_id END) AS BIGINT) AS deletes
FROM t GROUP BY day, division
"""

ADDRESS_ENRICH_SQL = """
SELECT h.call_id, h.update_date, h.change_type, h.address_id, c.addresses AS address
FROM change_history h LEFT JOIN address_cache c ON h.address_id = c.address_id
"""
