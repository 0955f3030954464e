"""Jobs over the snapshot archive (``feed_snapshots``): manifest, scan, diffs.

Each job takes a session and a data root and returns a DataFrame. The parsing
and numbering steps are shared through :class:`FeedFrames`, which builds them
lazily from the archive table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import addresses as addr_ops
from ..operators import diff as diff_ops
from ..schemas import CALL_FIELDS, DIFF_COLUMNS
from ..session import job_dir, use_utc
from ..sinks.archive import apply_retention, archive_by_minute, write_archive
from ..sinks.change_log import read_change_log, update_change_log
from ..sinks.tables import append_new
from ..sources import snapshots as snap
from ..sources.catalog import run_database
from ..sources.snapshots import feed_of, local_label_of
from ..sources.tables import read_table
from ..spec import CALL_FEED, FeedSpec
from .history import REPORT_AS_OF


class FeedFrames:
    """The archive's derived frames: documents, manifest, entries, reduced entries."""

    def __init__(self, feed_snapshots: DataFrame, spec: FeedSpec = CALL_FEED):
        self.raw = feed_snapshots
        self.spec = spec

    @classmethod
    def load(cls, spark: SparkSession, root: str, spec: FeedSpec = CALL_FEED) -> "FeedFrames":
        use_utc(spark)
        return cls(read_table(spark, root, "feed_snapshots"), spec)

    @cached_property
    def docs(self) -> DataFrame:
        return snap.parse_documents(self.raw)

    @cached_property
    def manifest(self) -> DataFrame:
        return snap.manifest_from_documents(self.docs)

    @cached_property
    def entries(self) -> DataFrame:
        return snap.snapshot_entries(self.docs, self.manifest)

    @cached_property
    def dedup(self) -> DataFrame:
        return diff_ops.dedup_entries(self.entries, self.spec)

    @cached_property
    def pairs(self) -> DataFrame:
        return diff_ops.pair_snapshots(self.entries, self.spec)

    @cached_property
    def diff(self) -> DataFrame:
        return diff_ops.snapshot_diff(self.pairs, self.spec)


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    return FeedFrames.load(spark, root).manifest.select(*snap.MANIFEST_COLUMNS)


def previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    m = FeedFrames.load(spark, root).manifest
    return m.where(F.col("state") == "valid").select(
        "feed", "snapshot_seq", "object_key", "snapshot_ts", "prev_object_key", "prev_snapshot_ts"
    )


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    return snap.distinct_entries(FeedFrames.load(spark, root).entries.select(*snap.SCAN_COLUMNS))


def snapshot_dedup(spark: SparkSession, root: str) -> DataFrame:
    return FeedFrames.load(spark, root).dedup.select(*diff_ops.DEDUP_COLUMNS)


def snapshot_adds(spark: SparkSession, root: str) -> DataFrame:
    return diff_ops.snapshot_adds(FeedFrames.load(spark, root).pairs).select(*DIFF_COLUMNS)


def snapshot_deletes(spark: SparkSession, root: str) -> DataFrame:
    return diff_ops.snapshot_deletes(FeedFrames.load(spark, root).pairs).select(*DIFF_COLUMNS)


def snapshot_updates(spark: SparkSession, root: str) -> DataFrame:
    return diff_ops.snapshot_updates(FeedFrames.load(spark, root).pairs).select(*DIFF_COLUMNS)


_TYPED_DIFF = ["feed", "snapshot_seq", "change_type", "incident_number", "unit_number", *DIFF_COLUMNS[4:]]


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return FeedFrames.load(spark, root).diff.select(*_TYPED_DIFF)


def change_union(spark: SparkSession, root: str) -> DataFrame:
    return diff_ops.change_union(FeedFrames.load(spark, root).pairs).select(*_TYPED_DIFF)


def change_stamp(spark: SparkSession, root: str) -> DataFrame:
    stamped = diff_ops.change_stamp(FeedFrames.load(spark, root).diff)
    return stamped.select(
        "feed", "snapshot_seq", "change_type", "call_id", "address_id", "update_date", "expires_on",
        "incident_number", "unit_number",
    )


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.text import sha1_hex

    d = FeedFrames.load(spark, root).dedup
    text = F.concat_ws("|", *[F.coalesce(F.lower(F.col(c)), F.lit("")) for c in CALL_FIELDS])
    return d.select("object_key", "snapshot_ts", "incident_number", "unit_number", sha1_hex(text).alias("fingerprint"))


def address_normalize(spark: SparkSession, root: str) -> DataFrame:
    return addr_ops.address_normalize(FeedFrames.load(spark, root).dedup)


def distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return addr_ops.distinct_addresses(addr_ops.address_normalize(FeedFrames.load(spark, root).dedup))


def geocode_requests(spark: SparkSession, root: str) -> DataFrame:
    return addr_ops.geocode_requests(distinct_addresses(spark, root))


def snapshot_replay(spark: SparkSession, root: str) -> DataFrame:
    f = FeedFrames.load(spark, root)
    return diff_ops.snapshot_replay(f.diff, f.dedup, f.manifest)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return diff_ops.status_transitions(FeedFrames.load(spark, root).pairs)


def snapshot_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write unreadable documents and unkeyed entries to the rejects table."""
    out = out or job_dir(spark, "snapshot_rejects")
    f = FeedFrames.load(spark, root)
    diff_ops.snapshot_rejects(f.manifest, f.entries).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return diff_ops.snapshot_gaps(FeedFrames.load(spark, root).manifest)


def change_counts(spark: SparkSession, root: str) -> DataFrame:
    f = FeedFrames.load(spark, root)
    return diff_ops.change_counts(f.manifest, f.diff, f.dedup, read_table(spark, root, "address_cache"))


def snapshot_change_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The feed's main job: bring the change log in ``folder`` up to date with the archive.

    Run again, it compares only new documents and those that follow them, and sets
    unreadable documents and unkeyed entries aside.
    """
    use_utc(spark)
    folder = folder or job_dir(spark, "snapshot_change_log")
    update_change_log(read_table(spark, root, "feed_snapshots"), folder)
    return read_change_log(spark, folder).select(*diff_ops.CHANGE_LOG_COLUMNS)


def snapshot_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive every fetch under its feed and UTC minute, partitioned by UTC day."""
    use_utc(spark)
    out = out or job_dir(spark, "snapshot_archive")
    name = f"{run_database(spark, out)}.archive"
    write_archive(archive_by_minute(read_table(spark, root, "feed_snapshots")), name, f"{out}/archive")
    return spark.table(name).select(
        "feed", "minute_utc", "local_label", "archive_day", "fetched_at", "payload"
    )


def snapshot_retention(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, days: int = 3,
                       folder: str | None = None) -> DataFrame:
    """Keep the archive's last ``days`` days before ``as_of``; expired days are removed.

    Distinct fetches are archived by fetch day, then whole days are dropped and only
    the days at both ends are written anew.
    """
    use_utc(spark)
    folder = folder or job_dir(spark, "snapshot_retention")
    fetches = read_table(spark, root, "feed_snapshots").select("object_key", "fetched_at", "payload").distinct()
    by_day = fetches.select(
        feed_of(F.col("object_key")).alias("feed"),
        "object_key",
        local_label_of(F.col("object_key")).alias("local_label"),
        F.date_trunc("minute", "fetched_at").alias("minute_utc"),
        "fetched_at",
        "payload",
        F.to_date("fetched_at").alias("archive_day"),
    )
    name = f"{run_database(spark, folder)}.archive"
    write_archive(by_day, name, f"{folder}/archive")
    apply_retention(spark, name, as_of, days)
    return spark.table(name).select("object_key", "fetched_at", "payload")


def change_log_from_rows(rows: DataFrame, manifest: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Stamped changes of a feed given as snapshot rows plus a manifest of snapshots."""
    entries = snap.entries_from_rows(rows, manifest)
    pairs = diff_ops.pair_snapshots(entries, spec, n_entries=rows.count())
    return diff_ops.change_log(diff_ops.snapshot_diff(pairs, spec), spec)


def active_calls_from_rows(rows: DataFrame, manifest: DataFrame, folder: str,
                           spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Current active calls of a feed given as snapshot rows.

    Diffs and stamps the snapshots, appends the changes to the change table in
    ``folder`` (new rows only), and reports from that table, which the report
    reads twice (newest time per call, then the rows at it).
    """
    from ..operators.history import current_active_calls

    spark = rows.sparkSession
    changes = change_log_from_rows(rows, manifest, spec)
    append_new(spark, changes, f"{folder}/changes", ["feed", "call_id", "update_date", "change_type"])
    table = spark.read.parquet(f"{folder}/changes").drop("feed")
    return current_active_calls(table).select(
        "call_id", "update_date", "change_type", "incident_number", "unit_number", "status", "address_id", "r"
    )


# The same results stated in DuckDB SQL over tables registered under their names.
# Tests compare the Spark plans above with them.

_FIELDS = (
    "incident_number", "division", "nature_of_call", "priority", "date", "time", "unit_number", "block",
    "location", "beat", "reporting_area", "status",
)
_VALUES = [f for f in _FIELDS if f not in ("incident_number", "unit_number")]
_FIELD_SELECT = ", ".join(f"v->>'{f}' AS {f}" for f in _FIELDS)
# Blanks a general-purpose string strip removes: Unicode white space and U+001C..U+001F.
_BLANKS = r"[\s\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{000b}\x{001c}-\x{001f}]"


def _address_sql(block: str, location: str) -> tuple[str, str, str, str]:
    a_type = f"CASE WHEN {block} IS NOT NULL AND length({block}) > 0 THEN 'exact' ELSE 'intersection' END"
    a_block = f"coalesce(lower({block}), '')"
    a_loc = (
        f"array_to_string(list_transform(string_split({location}, '/'), "
        f"lambda s: lower(regexp_replace(s, '^{_BLANKS}+|{_BLANKS}+$', '', 'g'))), ',')"
    )
    a_id = f"CASE WHEN {location} IS NOT NULL THEN sha1({a_type} || '|' || {a_block} || '|' || {a_loc} || '|dallas|tx') END"
    return a_type, a_block, a_loc, a_id


_FEED_CTES = f"""
docs AS (SELECT DISTINCT object_key, fetched_at, payload FROM feed_snapshots),
parsed AS (
  SELECT nullif(regexp_extract(object_key, '^raw/([^/]+)/', 1), '') AS feed, object_key, fetched_at, payload,
    CASE WHEN coalesce(try(json_type(payload, '$.body')), '') = 'ARRAY'
              AND coalesce(try(json_type(payload)), '') = 'OBJECT' THEN 'valid' ELSE 'broken' END AS state
  FROM docs
),
manifest AS (
  SELECT feed, object_key, fetched_at AS snapshot_ts, state,
    CASE WHEN state = 'valid' THEN CAST(json_array_length(payload, '$.body') AS INTEGER) END AS n_calls,
    CASE WHEN state = 'valid' THEN CAST(row_number() OVER (PARTITION BY feed, state ORDER BY fetched_at, object_key)
      AS INTEGER) END AS snapshot_seq,
    nullif(regexp_extract(object_key, '(\\d{{12}})\\.json$', 1), '') AS local_label, payload
  FROM parsed
),
valid AS (SELECT * FROM manifest WHERE state = 'valid'),
scan AS (
  SELECT m.feed, m.object_key, m.snapshot_ts, m.snapshot_seq, CAST(j.key AS INTEGER) AS pos, {_FIELD_SELECT}
  FROM valid m, json_each(m.payload, '$.body') j(key, v)
),
dedup AS (
  SELECT * FROM scan WHERE incident_number IS NOT NULL AND unit_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, snapshot_seq, incident_number, unit_number ORDER BY pos DESC) = 1
),
last_seq AS (SELECT feed, max(snapshot_seq) AS last_seq FROM valid GROUP BY feed),
prev AS (
  SELECT d.*, d.snapshot_seq + 1 AS target FROM dedup d JOIN last_seq l ON d.feed = l.feed
  WHERE d.snapshot_seq < l.last_seq
),
adds AS (
  SELECT c.* FROM dedup c LEFT JOIN prev p ON c.feed = p.feed AND c.snapshot_seq = p.target
    AND c.incident_number = p.incident_number AND c.unit_number = p.unit_number
  WHERE p.feed IS NULL
),
deletes AS (
  SELECT p.* REPLACE (p.target AS snapshot_seq) FROM prev p LEFT JOIN dedup c ON c.feed = p.feed
    AND c.snapshot_seq = p.target AND c.incident_number = p.incident_number AND c.unit_number = p.unit_number
  WHERE c.feed IS NULL
),
updates AS (
  SELECT c.* FROM dedup c JOIN prev p ON c.feed = p.feed AND c.snapshot_seq = p.target
    AND c.incident_number = p.incident_number AND c.unit_number = p.unit_number
  WHERE {" OR ".join(f"lower(c.{v}) IS DISTINCT FROM lower(p.{v})" for v in _VALUES)}
),
diff AS (
  SELECT 'add' AS change_type, * FROM adds
  UNION ALL SELECT 'delete', * EXCLUDE (target) FROM deletes
  UNION ALL SELECT 'update', * FROM updates
)"""

_DIFF_OUT = "feed, snapshot_seq, change_type, incident_number, unit_number, " + ", ".join(_VALUES)
_KEYED_OUT = "feed, snapshot_seq, incident_number, unit_number, " + ", ".join(_VALUES)
_A_TYPE, _A_BLOCK, _A_LOC, _A_ID = _address_sql("block", "location")

SNAPSHOT_MANIFEST_SQL = f"""WITH {_FEED_CTES}
SELECT feed, object_key, snapshot_ts, state, n_calls, snapshot_seq, local_label FROM manifest"""

PREVIOUS_SNAPSHOT_SQL = f"""WITH {_FEED_CTES}
SELECT c.feed, c.snapshot_seq, c.object_key, c.snapshot_ts, p.object_key AS prev_object_key,
       p.snapshot_ts AS prev_snapshot_ts
FROM valid c LEFT JOIN valid p ON c.feed = p.feed AND p.snapshot_seq = c.snapshot_seq - 1"""

SNAPSHOT_SCAN_SQL = f"""WITH {_FEED_CTES}
SELECT feed, object_key, snapshot_ts, pos, {", ".join(_FIELDS)} FROM scan"""

SNAPSHOT_DEDUP_SQL = f"""WITH {_FEED_CTES}
SELECT feed, object_key, snapshot_ts, {", ".join(_FIELDS)} FROM dedup"""

SNAPSHOT_ADDS_SQL = f"WITH {_FEED_CTES} SELECT {_KEYED_OUT} FROM adds"
SNAPSHOT_DELETES_SQL = f"WITH {_FEED_CTES} SELECT {_KEYED_OUT} FROM deletes"
SNAPSHOT_UPDATES_SQL = f"WITH {_FEED_CTES} SELECT {_KEYED_OUT} FROM updates"
SNAPSHOT_DIFF_SQL = f"WITH {_FEED_CTES} SELECT {_DIFF_OUT} FROM diff"
CHANGE_UNION_SQL = SNAPSHOT_DIFF_SQL

CHANGE_STAMP_SQL = f"""WITH {_FEED_CTES}
SELECT d.feed, d.snapshot_seq, d.change_type, sha1(d.incident_number || '|' || d.unit_number) AS call_id,
  {_A_ID.replace("block", "d.block").replace("location", "d.location")} AS address_id,
  strftime(v.snapshot_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS update_date,
  CAST(epoch(v.snapshot_ts) AS BIGINT) + 129600 AS expires_on, d.incident_number, d.unit_number
FROM diff d JOIN valid v ON d.feed = v.feed AND d.snapshot_seq = v.snapshot_seq"""

SNAPSHOT_CHANGE_LOG_SQL = f"""WITH {_FEED_CTES}
SELECT d.feed, sha1(d.incident_number || '|' || d.unit_number) AS call_id,
  strftime(v.snapshot_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS update_date,
  {_A_ID.replace("block", "d.block").replace("location", "d.location")} AS address_id,
  d.beat, d.block, d.change_type, d.date, d.division, CAST(epoch(v.snapshot_ts) AS BIGINT) + 129600 AS expires_on,
  d.incident_number, d.location, d.nature_of_call, d.priority, d.reporting_area, d.status, d.time, d.unit_number
FROM diff d JOIN valid v ON d.feed = v.feed AND d.snapshot_seq = v.snapshot_seq"""

ROW_FINGERPRINT_SQL = f"""WITH {_FEED_CTES}
SELECT object_key, snapshot_ts, incident_number, unit_number,
  sha1({" || '|' || ".join(f"coalesce(lower({f}), '')" for f in _FIELDS)}) AS fingerprint
FROM dedup"""

ADDRESS_NORMALIZE_SQL = f"""WITH {_FEED_CTES}
SELECT object_key, snapshot_ts, incident_number, unit_number, {_A_TYPE} AS address_type, {_A_BLOCK} AS block,
  {_A_LOC} AS location, 'dallas' AS city, 'tx' AS state, {_A_ID} AS address_id
FROM dedup"""

DISTINCT_ADDRESSES_SQL = f"""WITH {_FEED_CTES},
addresses AS (
  SELECT DISTINCT {_A_ID} AS address_id, {_A_TYPE} AS address_type, {_A_BLOCK} AS block, {_A_LOC} AS location,
    'dallas' AS city, 'tx' AS state
  FROM dedup
)
SELECT * FROM addresses WHERE address_id IS NOT NULL"""

GEOCODE_REQUESTS_SQL = f"""WITH a AS ({DISTINCT_ADDRESSES_SQL})
SELECT address_id, CASE WHEN address_type = 'exact' THEN concat_ws(' ', city, state, block, location)
  ELSE concat_ws(' ', city, state, replace(location, ',', ' and ')) END AS query
FROM a"""

STATUS_TRANSITIONS_SQL = f"""WITH {_FEED_CTES},
pairs AS (
  SELECT lower(p.status) AS from_status, lower(c.status) AS to_status
  FROM updates c JOIN prev p ON c.feed = p.feed AND c.snapshot_seq = p.target
    AND c.incident_number = p.incident_number AND c.unit_number = p.unit_number
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM pairs
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status"""

SNAPSHOT_REJECTS_SQL = f"""WITH {_FEED_CTES}
SELECT object_key, snapshot_ts, CAST(NULL AS INTEGER) AS pos, 'broken_document' AS reason FROM manifest
WHERE state = 'broken'
UNION ALL
SELECT object_key, snapshot_ts, pos, 'null_key' FROM scan WHERE incident_number IS NULL OR unit_number IS NULL"""

SNAPSHOT_GAPS_SQL = f"""WITH {_FEED_CTES},
pairs AS (
  SELECT c.feed, c.snapshot_seq, p.snapshot_ts AS prev_snapshot_ts, c.snapshot_ts
  FROM valid c JOIN valid p ON c.feed = p.feed AND p.snapshot_seq = c.snapshot_seq - 1
  WHERE epoch_us(c.snapshot_ts) - epoch_us(p.snapshot_ts) > 180000000
)
SELECT feed, snapshot_seq, prev_snapshot_ts, snapshot_ts,
  CAST((epoch_us(snapshot_ts) - epoch_us(prev_snapshot_ts)) // 1000000 AS BIGINT) AS gap_seconds,
  CAST((SELECT count(*) FROM manifest b WHERE b.state = 'broken' AND b.feed = pairs.feed
        AND b.snapshot_ts > pairs.prev_snapshot_ts AND b.snapshot_ts < pairs.snapshot_ts) AS BIGINT) AS broken_between
FROM pairs"""

CHANGE_COUNTS_SQL = f"""WITH {_FEED_CTES},
counts AS (
  SELECT feed, snapshot_seq, count(*) FILTER (WHERE change_type = 'add') AS adds,
    count(*) FILTER (WHERE change_type = 'update') AS updates,
    count(*) FILTER (WHERE change_type = 'delete') AS deletes
  FROM diff GROUP BY feed, snapshot_seq
),
fresh AS (
  SELECT feed, snapshot_seq, count(DISTINCT a) AS new_addresses FROM (
    SELECT feed, snapshot_seq, {_A_ID} AS a FROM dedup
  ) WHERE a IS NOT NULL AND a NOT IN (SELECT address_id FROM address_cache) GROUP BY feed, snapshot_seq
)
SELECT v.feed, v.snapshot_seq, v.snapshot_ts, CAST(coalesce(adds, 0) AS BIGINT) AS adds,
  CAST(coalesce(updates, 0) AS BIGINT) AS updates, CAST(coalesce(deletes, 0) AS BIGINT) AS deletes,
  CAST(coalesce(new_addresses, 0) AS BIGINT) AS new_addresses
FROM valid v LEFT JOIN counts c ON v.feed = c.feed AND v.snapshot_seq = c.snapshot_seq
LEFT JOIN fresh f ON v.feed = f.feed AND v.snapshot_seq = f.snapshot_seq"""

SNAPSHOT_ARCHIVE_SQL = """
WITH rows AS (
  SELECT nullif(regexp_extract(object_key, '^raw/([^/]+)/', 1), '') AS feed,
    date_trunc('minute', fetched_at) AS minute_utc, fetched_at, object_key, payload
  FROM feed_snapshots
), last AS (
  SELECT feed, minute_utc, max(fetched_at) AS fetched_at FROM rows GROUP BY feed, minute_utc
)
SELECT DISTINCT r.feed, r.minute_utc,
  strftime(r.minute_utc AT TIME ZONE 'America/Chicago', '%Y%m%d%H%M') AS local_label,
  CAST(r.minute_utc AT TIME ZONE 'UTC' AS DATE) AS archive_day, r.fetched_at, r.payload
FROM rows r JOIN last l ON r.feed = l.feed AND r.minute_utc = l.minute_utc AND r.fetched_at = l.fetched_at
"""

SNAPSHOT_RETENTION_SQL = """
SELECT DISTINCT object_key, fetched_at, payload FROM feed_snapshots
WHERE fetched_at > TIMESTAMPTZ '2024-11-04 12:00:00+00' - INTERVAL 72 HOUR
  AND fetched_at <= TIMESTAMPTZ '2024-11-04 12:00:00+00'
"""
