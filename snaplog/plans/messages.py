"""Jobs over the live tables' change stream (``store_changes``) and the notification queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as ops
from ..schemas import CHANGE_COLUMNS
from ..session import job_dir, use_utc
from ..sinks.keyed_table import create_keyed_table, read_keyed_table, upsert
from ..sinks.text import read_json_lines, read_pipe_text, write_json_lines, write_pipe_text
from ..sources import notifications as notes
from ..sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "store_changes")


def insert_routing(spark: SparkSession, root: str) -> DataFrame:
    return ops.insert_routing(_records(spark, root))


def tagged_item_import(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_call_images(ops.insert_routing(_records(spark, root)))


def tagged_address_import(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_address_images(ops.insert_routing(_records(spark, root)))


def tagged_item_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cache as type-tagged JSON lines and return the items read back."""
    out = out or job_dir(spark, "tagged_item_export")
    items = ops.encode_cache_items(read_table(spark, root, "address_cache"))
    write_json_lines(items, "item", out)
    back = read_json_lines(spark, out)
    return back.select(F.get_json_object("value", "$.address_id.S").alias("address_id"), F.col("value").alias("item"))


def export_calls(calls: DataFrame, path: str) -> None:
    """Append decoded call changes to the change archive (17 text columns)."""
    write_pipe_text(calls.select(*CHANGE_COLUMNS), path)


def export_addresses(cache_rows: DataFrame, path: str) -> None:
    """Append cache rows to the address archive, candidates as one JSON cell."""
    text = cache_rows.select(
        "address_id",
        F.coalesce(F.to_json("addresses"), F.lit("")).alias("addresses"),
        F.col("expires_on").cast("string").alias("expires_on"),
    )
    write_pipe_text(text, path)


def change_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_dir(spark, "change_export")
    export_calls(tagged_item_import(spark, root), out)
    return read_pipe_text(spark, out, CHANGE_COLUMNS)


def address_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_dir(spark, "address_export")
    export_addresses(tagged_address_import(spark, root), out)
    return read_pipe_text(spark, out, ["address_id", "addresses", "expires_on"])


def event_outbox(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pack inserted rows into bounded messages and append them to the outbox table."""
    out = out or job_dir(spark, "event_outbox")
    routed = ops.insert_routing(_records(spark, root))
    msgs = ops.event_outbox(ops.decode_call_images(routed), ops.decode_address_images(routed))
    msgs.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("event", "payload")


def keyed_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply cache images (inserts and modifies) to the cache table in ``out`` by address id.

    The table starts with the stored cache. Only the changed rows are written.
    """
    out = out or job_dir(spark, "keyed_upsert")
    records = ops.unique_records(_records(spark, root)).where(F.col("event_name").isin("INSERT", "MODIFY"))
    routed = records.select("event_id", "sequence_number", ops.route_of(F.col("event_source_arn")).alias("route"),
                            "new_image")
    decoded = ops.decode_address_images(routed).join(routed.select("event_id", "sequence_number"), "event_id")
    newest = decoded.groupBy("address_id").agg(
        F.max_by(F.struct("addresses", "expires_on"), "sequence_number").alias("_w")
    ).select("address_id", "_w.addresses", "_w.expires_on")
    create_keyed_table(read_table(spark, root, "address_cache").select("address_id", "addresses", "expires_on"), out)
    written = upsert(newest, out, "address_id")
    op = F.when(F.col("replaced"), "MODIFY").when(~F.col("replaced"), "INSERT")
    return read_keyed_table(spark, out, "address_id").join(written, "address_id", "left").select(
        "address_id", "addresses", "expires_on", op.alias("op"))


def _notices(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "object_notices")


def notification_unnest(spark: SparkSession, root: str) -> DataFrame:
    return notes.notification_unnest(_notices(spark, root))


def raw_object_filter(spark: SparkSession, root: str) -> DataFrame:
    return notes.raw_object_filter(notes.notification_unnest(_notices(spark, root)))


def notification_ingest(spark: SparkSession, root: str) -> DataFrame:
    return notes.notification_ingest(notes.raw_object_filter(notes.notification_unnest(_notices(spark, root))))


# The same results stated in DuckDB SQL over tables registered under their names.
# Tests compare the Spark plans above with them.

_ROUTE = """CASE WHEN contains(event_source_arn, 'active_calls') THEN 'calls'
  WHEN contains(event_source_arn, 'address_cache') THEN 'addresses' ELSE 'unmatched' END"""

INSERT_ROUTING_SQL = f"""
SELECT DISTINCT event_id, sequence_number, {_ROUTE} AS route, new_image FROM store_changes
WHERE event_name = 'INSERT'
"""


def _tag_text(attr: str) -> str:
    return f"coalesce(j->'{attr}'->>'S', j->'{attr}'->>'N', j->'{attr}'->>'BOOL')"


_EPOCH_TAG = "CAST(trunc(TRY_CAST(coalesce(j->'expires_on'->>'N', j->'expires_on'->>'S') AS DECIMAL(38,9))) AS BIGINT)"

TAGGED_ITEM_IMPORT_SQL = f"""
WITH r AS ({INSERT_ROUTING_SQL}), i AS (
  SELECT event_id, CAST(new_image AS JSON) AS j FROM r WHERE route = 'calls' AND new_image IS NOT NULL
)
SELECT event_id, {", ".join(
    (_EPOCH_TAG + " AS expires_on") if c == "expires_on" else f"{_tag_text(c)} AS {c}" for c in CHANGE_COLUMNS
)} FROM i
"""

CHANGE_EXPORT_SQL = f"""
WITH t AS ({TAGGED_ITEM_IMPORT_SQL})
SELECT {", ".join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in CHANGE_COLUMNS)} FROM t
"""

TAGGED_ADDRESS_IMPORT_SQL = f"""
WITH r AS ({INSERT_ROUTING_SQL}), i AS (
  SELECT event_id, CAST(new_image AS JSON) AS j FROM r WHERE route = 'addresses' AND new_image IS NOT NULL
)
SELECT event_id, {_tag_text("address_id")} AS address_id,
  list_transform(CAST(j->'addresses'->'L' AS JSON[]), lambda x: {{
    'label': coalesce(x->'M'->'label'->>'S', x->'M'->'label'->>'N'),
    'latitude': TRY_CAST(coalesce(x->'M'->'latitude'->>'N', x->'M'->'latitude'->>'S') AS DOUBLE),
    'longitude': TRY_CAST(coalesce(x->'M'->'longitude'->>'N', x->'M'->'longitude'->>'S') AS DOUBLE)}}) AS addresses,
  {_EPOCH_TAG} AS expires_on
FROM i
"""

KEYED_UPSERT_SQL = f"""
WITH r AS (
  SELECT DISTINCT event_id, sequence_number, {_ROUTE} AS route, new_image FROM store_changes
  WHERE event_name IN ('INSERT', 'MODIFY')
), d AS (
  SELECT t.*, r.sequence_number FROM ({TAGGED_ADDRESS_IMPORT_SQL.replace(INSERT_ROUTING_SQL, "SELECT * FROM r")}) t
  JOIN r ON t.event_id = r.event_id
), w AS (SELECT address_id, arg_max(addresses, sequence_number) AS addresses,
                arg_max(expires_on, sequence_number) AS expires_on FROM d GROUP BY address_id)
SELECT address_id, addresses, expires_on, CAST(NULL AS VARCHAR) AS op FROM address_cache
WHERE address_id NOT IN (SELECT address_id FROM w)
UNION ALL
SELECT address_id, addresses, expires_on,
  CASE WHEN address_id IN (SELECT address_id FROM address_cache) THEN 'MODIFY' ELSE 'INSERT' END FROM w
"""

NOTIFICATION_UNNEST_SQL = """
WITH first AS (
  SELECT message_id, min(received_at) AS received_at, arg_min(body, received_at) AS body
  FROM object_notices GROUP BY message_id
), m AS (
  SELECT message_id, received_at, try(json_extract_string(body, '$.Message')) AS msg FROM first
)
SELECT message_id, CAST(r.key AS INTEGER) AS record_pos, received_at, r.value->>'eventName' AS event_name,
  TRY_CAST(r.value->>'eventTime' AS TIMESTAMPTZ) AS event_time, r.value->'s3'->'bucket'->>'name' AS bucket,
  r.value->'s3'->'object'->>'key' AS object_key, TRY_CAST(r.value->'s3'->'object'->>'size' AS BIGINT) AS object_size
FROM m, json_each(m.msg, '$.Records') r
WHERE try(json_valid(m.msg))
"""

RAW_OBJECT_FILTER_SQL = f"""
SELECT message_id, record_pos, event_time, bucket, object_key FROM ({NOTIFICATION_UNNEST_SQL})
WHERE starts_with(event_name, 'ObjectCreated') AND starts_with(object_key, 'raw/') AND ends_with(object_key, '.json')
"""

NOTIFICATION_INGEST_SQL = f"""
SELECT bucket, object_key, min(event_time) AS first_event_time, CAST(count(*) AS BIGINT) AS announcements
FROM ({RAW_OBJECT_FILTER_SQL}) GROUP BY bucket, object_key
"""
