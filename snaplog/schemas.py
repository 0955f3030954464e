"""Column lists and Spark schemas of the feed's tables.

Every reader in the package declares its schema from here; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of one call entry, in the feed's declared order.
CALL_FIELDS = [
    "incident_number",
    "division",
    "nature_of_call",
    "priority",
    "date",
    "time",
    "unit_number",
    "block",
    "location",
    "beat",
    "reporting_area",
    "status",
]

# A call is one unit on one incident.
CALL_KEY = ["incident_number", "unit_number"]

# The ten non-key fields, compared (ignoring letter case) to detect updates.
VALUE_FIELDS = [c for c in CALL_FIELDS if c not in CALL_KEY]

# Column order of diff results: feed, snapshot, key, then the values.
DIFF_COLUMNS = ["feed", "snapshot_seq", *CALL_KEY, *VALUE_FIELDS]

# The staged text table: the call fields plus the local download minute.
STAGE_COLUMNS = [*CALL_FIELDS, "download_date"]

# The exported change history: 17 text columns in this fixed order.
CHANGE_COLUMNS = [
    "call_id",
    "update_date",
    "address_id",
    "beat",
    "block",
    "change_type",
    "date",
    "division",
    "expires_on",
    "incident_number",
    "location",
    "nature_of_call",
    "priority",
    "reporting_area",
    "status",
    "time",
    "unit_number",
]

# Columns of the typed latest-version table, partition column last.
LATEST_COLUMNS = [
    "incident_number",
    "division",
    "nature_of_call",
    "priority",
    "unit_number",
    "block",
    "location",
    "beat",
    "reporting_area",
    "status",
    "incident_datetime",
    "download_datetime",
    "partition_key",
]

# Columns of the normalised address.
ADDRESS_COLUMNS = ["address_id", "address_type", "block", "location", "city", "state"]


def strings(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CALL_SCHEMA = strings(CALL_FIELDS)
STAGE_SCHEMA = strings(STAGE_COLUMNS)
CHANGE_SCHEMA = strings(CHANGE_COLUMNS)

# A snapshot document, {"body": [call, ...]}, with each call as it is written, in an array of its own.
DOCUMENTS_SCHEMA = T.ArrayType(T.StructType([T.StructField("body", T.ArrayType(T.StringType(), True), True)]))

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)
CANDIDATES = T.ArrayType(CANDIDATE_SCHEMA, True)

ADDRESS_CACHE_SCHEMA = T.StructType(
    [
        T.StructField("address_id", T.StringType(), True),
        T.StructField("addresses", CANDIDATES, True),
        T.StructField("expires_on", T.LongType(), True),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("incident_number", T.StringType(), True),
        T.StructField("division", T.StringType(), True),
        T.StructField("nature_of_call", T.StringType(), True),
        T.StructField("priority", T.IntegerType(), True),
        T.StructField("unit_number", T.StringType(), True),
        T.StructField("block", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("beat", T.StringType(), True),
        T.StructField("reporting_area", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("incident_datetime", T.TimestampNTZType(), True),
        T.StructField("download_datetime", T.TimestampNTZType(), True),
        T.StructField("partition_key", T.DateType(), True),
    ]
)

FEED_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

STORE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("event_source_arn", T.StringType(), True),
        T.StructField("sequence_number", T.LongType(), True),
        T.StructField("approx_created", T.TimestampType(), True),
        T.StructField("new_image", T.StringType(), True),
    ]
)

OBJECT_NOTICES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
