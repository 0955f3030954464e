"""Storage notifications from a queue: JSON whose ``Message`` is JSON text again.

Each queued body holds ``Message``, itself JSON with ``Records[]`` of object
events (``eventName``, ``eventTime``, ``s3.bucket.name``, ``s3.object.key``,
``s3.object.size``). Both layers are parsed with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([T.StructField("Message", T.StringType())])
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventName", T.StringType()),
                        T.StructField("eventTime", T.StringType()),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                                    T.StructField(
                                        "object",
                                        T.StructType(
                                            [
                                                T.StructField("key", T.StringType()),
                                                T.StructField("size", T.LongType()),
                                            ]
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def unnest_messages(messages: DataFrame) -> DataFrame:
    """One row per record of each message (message_id, received_at, body given)."""
    message = F.from_json(F.col("body"), ENVELOPE_SCHEMA)["Message"]
    records = F.from_json(message, RECORDS_SCHEMA)["Records"]
    exploded = messages.select("message_id", "received_at", F.posexplode(records).alias("record_pos", "_r"))
    return exploded.select(
        "message_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "received_at",
        F.col("_r.eventName").alias("event_name"),
        F.col("_r.eventTime").try_cast("timestamp").alias("event_time"),
        F.col("_r.s3.bucket.name").alias("bucket"),
        F.col("_r.s3.object.key").alias("object_key"),
        F.col("_r.s3.object.size").alias("object_size"),
    )


def notification_unnest(notices: DataFrame) -> DataFrame:
    """Records of each message once; a redelivered message keeps its earliest delivery."""
    first = notices.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", "received_at").alias("body"),
    )
    return unnest_messages(first)


def is_new_snapshot(event_name, object_key):
    return event_name.startswith("ObjectCreated") & object_key.startswith("raw/") & object_key.endswith(".json")


def raw_object_filter(unnested: DataFrame) -> DataFrame:
    """Created events for snapshot documents: keys under ``raw/`` ending in ``.json``."""
    kept = unnested.where(is_new_snapshot(F.col("event_name"), F.col("object_key")))
    return kept.select("message_id", "record_pos", "event_time", "bucket", "object_key")


def notification_ingest(filtered: DataFrame) -> DataFrame:
    """The documents to process, each object once, with its first announcement."""
    return filtered.groupBy("bucket", "object_key").agg(
        F.min("event_time").alias("first_event_time"), F.count("*").alias("announcements")
    )
