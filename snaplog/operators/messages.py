"""The live tables' change stream and the messages built from it.

Records carry ``event_name`` (INSERT, MODIFY, REMOVE), the source table in
``event_source_arn`` and a type-tagged ``new_image``. Inserted records are
routed by source, decoded by target schema, exported, and packed into outbox
messages bounded in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import tagged
from ..schemas import CHANGE_COLUMNS

# Messages may not exceed this many UTF-8 bytes.
MAX_MESSAGE_BYTES = 60_000


def route_of(source: Column) -> Column:
    return (
        F.when(source.contains("active_calls"), F.lit("calls"))
        .when(source.contains("address_cache"), F.lit("addresses"))
        .otherwise(F.lit("unmatched"))
    )


def unique_records(records: DataFrame) -> DataFrame:
    """Each ``event_id`` once.

    Redelivered records are exact copies, so a hash aggregate over whole rows
    removes them and merges copies map-side before the shuffle.
    """
    return records.distinct()


def insert_routing(records: DataFrame) -> DataFrame:
    inserts = unique_records(records).where(F.col("event_name") == "INSERT")
    return inserts.select("event_id", "sequence_number", route_of(F.col("event_source_arn")).alias("route"),
                          "new_image")


_CALL_TEXT = [c for c in CHANGE_COLUMNS if c != "expires_on"]
CALL_ITEM_SCHEMA = tagged.item_schema(CHANGE_COLUMNS)
ADDRESS_ITEM_SCHEMA = tagged.item_schema(
    ["address_id", "expires_on"], {"addresses": tagged.LIST_OF_CANDIDATES_TAGS}
)


def decode_call_images(routed: DataFrame) -> DataFrame:
    """Call images into the 17 change columns (``expires_on`` as a whole number)."""
    rows = routed.where((F.col("route") == "calls") & F.col("new_image").isNotNull())
    item = F.from_json(F.col("new_image"), CALL_ITEM_SCHEMA)
    parsed = rows.select("event_id", item.alias("_i"))
    cols = [
        tagged.decode_epoch(F.col("_i")[c]).alias(c) if c == "expires_on" else tagged.decode_text(F.col("_i")[c]).alias(c)
        for c in CHANGE_COLUMNS
    ]
    return parsed.select("event_id", *cols)


def decode_address_images(routed: DataFrame) -> DataFrame:
    """Cache images into ``(event_id, address_id, addresses, expires_on)``."""
    rows = routed.where((F.col("route") == "addresses") & F.col("new_image").isNotNull())
    item = F.from_json(F.col("new_image"), ADDRESS_ITEM_SCHEMA)
    parsed = rows.select("event_id", item.alias("_i"))
    return parsed.select(
        "event_id",
        tagged.decode_text(F.col("_i.address_id")).alias("address_id"),
        tagged.decode_candidates(F.col("_i.addresses")).alias("addresses"),
        tagged.decode_epoch(F.col("_i.expires_on")).alias("expires_on"),
    )


def encode_cache_items(cache: DataFrame) -> DataFrame:
    """Cache rows as type-tagged JSON items, nested candidates included."""
    item = F.struct(
        tagged.encode_text(F.col("address_id")).alias("address_id"),
        tagged.encode_number(F.col("expires_on")).alias("expires_on"),
        tagged.encode_candidates(F.col("addresses")).alias("addresses"),
    )
    # Null members are left out, so a null value is written as {"NULL": true} alone.
    return cache.select("address_id", F.to_json(item, {"ignoreNullFields": "true"}).alias("item"))


def event_outbox(calls: DataFrame, addresses: DataFrame, limit: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Pack call rows (``call_changes``) and cache rows (``address_changes``) into messages.

    Returns ``event, payload, rows``. Every input row lands in exactly one message of
    its event, together with rows of the same input partition, so that no task packs
    more than a partition. Messages have at most ``limit`` UTF-8 bytes; only a row that
    is too long by itself makes a longer one, as every row must be sent.
    """
    opts = {"ignoreNullFields": "false"}
    as_json = lambda event, df: df.select(F.lit(event).alias("event"), F.to_json(F.struct(*df.columns), opts).alias("json"))
    head, separator, tail = F.concat(F.lit('{"event": "'), "event", F.lit('", "data": [')), ", ", "]}"
    rows = as_json("call_changes", calls).unionByName(as_json("address_changes", addresses)).select(
        "event", "json", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
        (F.octet_length("json") + len(separator)).cast("long").alias("size"),
        (limit - F.octet_length(head) - len(tail) + len(separator)).alias("room"),
    )
    # Rows over half a message travel alone. The others are cut where their running length
    # passes a multiple of the room less the longest of them, so the last one always fits.
    part = Window.partitionBy("event", "part")
    short = F.when(2 * F.col("size") <= F.col("room"), F.col("size"))
    before = F.coalesce(F.sum(short).over(part.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    message = F.when(short.isNotNull(), F.floor(before / (F.col("room") - F.max(short).over(part)))).otherwise(-1 - F.col("row"))
    return rows.withColumn("message", message).groupBy("event", "part", "message").agg(
        F.array_join(F.collect_list("json"), separator).alias("data"), F.count("*").cast("int").alias("rows")
    ).select("event", F.concat(head, "data", F.lit(tail)).alias("payload"), "rows")
