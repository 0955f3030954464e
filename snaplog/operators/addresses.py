"""Addresses: normalisation, the geocode cache, and resolving misses.

The cache is keyed by ``address_id``; an entry is live while its
``expires_on`` (epoch seconds) is after the reporting instant. Cache work is
done set-wise: the snapshot addresses are deduplicated and checked against the
live cache first, so only misses are resolved, and the results are upserted by
key. Resolving is a left join to a gazetteer table by default; a caller's own
resolver can run instead through Arrow batches (:func:`geocode_with_resolver`).
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.address import address_columns, geocode_query
from ..functions.text import strip_blanks
from ..schemas import ADDRESS_COLUMNS, CANDIDATES
from ..spec import CALL_FEED, FeedSpec


def address_normalize(dedup: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Each deduplicated snapshot entry's address, with its hashed id."""
    addr = address_columns(F.col("block"), F.col("location"), spec.city, spec.state)
    return dedup.select(
        "object_key",
        "snapshot_ts",
        *spec.keys,
        *[addr[c].alias(c) for c in ["address_type", "block", "location", "city", "state", "address_id"]],
    )


def distinct_addresses(normalized: DataFrame) -> DataFrame:
    """Distinct non-null addresses; equal ids always carry equal columns."""
    return normalized.where(F.col("address_id").isNotNull()).select(*ADDRESS_COLUMNS).distinct()


def geocode_requests(addresses: DataFrame) -> DataFrame:
    q = geocode_query(F.col("address_type"), F.col("block"), F.col("location"), F.col("city"), F.col("state"))
    return addresses.select("address_id", q.alias("query"))


def live_cache(cache: DataFrame, as_of_epoch: int) -> DataFrame:
    """Entries valid at ``as_of``; one expiring exactly then is gone."""
    return cache.where(F.col("expires_on") > F.lit(as_of_epoch))


def cache_hits(cache_live: DataFrame, addresses: DataFrame) -> DataFrame:
    ids = addresses.select("address_id").where(F.col("address_id").isNotNull())
    return cache_live.join(ids, "address_id", "left_semi")


def cache_misses(addresses: DataFrame, cache_live: DataFrame) -> DataFrame:
    """Addresses without a live entry (expired entries count as misses)."""
    return addresses.join(cache_live.select("address_id"), "address_id", "left_anti")


def geocode_from_gazetteer(misses: DataFrame, gazetteer: DataFrame, resolved_at_epoch: int,
                           spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Resolve addresses to their ranked candidate lists from a gazetteer table.

    An address without candidates gets an empty list (an empty answer is still
    cached). Columns: address_id, addresses, expires_on, failed.
    """
    cands = gazetteer.select("address_id", "candidate_rank", "label", "latitude", "longitude").distinct()
    ids = misses.select("address_id").distinct()
    j = ids.join(cands, "address_id", "left")
    ranked = F.sort_array(
        F.collect_list(
            F.when(
                F.col("candidate_rank").isNotNull(),
                F.struct("candidate_rank", "label", "latitude", "longitude"),
            )
        )
    )
    agg = j.groupBy("address_id").agg(ranked.alias("_c"))
    return agg.select(
        "address_id",
        F.transform("_c", lambda c: F.struct(c["label"].alias("label"), c["latitude"].alias("latitude"),
                                             c["longitude"].alias("longitude"))).alias("addresses"),
        F.lit(resolved_at_epoch + spec.ttl_seconds).cast("long").alias("expires_on"),
        F.lit(False).alias("failed"),
    )


GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("address_id", T.StringType()),
        T.StructField("addresses", CANDIDATES),
        T.StructField("expires_on", T.LongType()),
        T.StructField("failed", T.BooleanType()),
    ]
)


def geocode_with_resolver(requests: DataFrame, resolver: Callable[[str], list[dict]], resolved_at_epoch: int,
                          spec: FeedSpec = CALL_FEED, partitions: int | None = None,
                          requests_per_second: float | None = None) -> DataFrame:
    """Resolve ``(address_id, query)`` rows with a caller's resolver function.

    The resolver maps one query to a list of ``{label, latitude, longitude}``
    dicts. It runs inside Arrow batches on the executors; spreading requests
    over ``partitions`` tasks bounds the number of concurrent calls, and with
    ``requests_per_second`` each task keeps to its share of that rate. A
    failing lookup is recorded per row (``failed = true``, null ``addresses``)
    and must not be cached. Write the result once before reusing it: Spark may
    recompute a partition, and every recomputation calls the resolver again.
    """
    expires = resolved_at_epoch + spec.ttl_seconds
    tasks = partitions or requests.rdd.getNumPartitions()
    gap = tasks / requests_per_second if requests_per_second else 0.0

    def resolve(batches):
        last = 0.0
        for pdf in batches:
            out, failed = [], []
            for q in pdf["query"]:
                if gap:
                    wait = last + gap - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                try:
                    found = resolver(q) or []
                    out.append([{"label": c.get("label"), "latitude": c.get("latitude"),
                                 "longitude": c.get("longitude")} for c in found])
                    failed.append(False)
                except Exception:
                    out.append(None)
                    failed.append(True)
            yield pd.DataFrame(
                {
                    "address_id": pdf["address_id"],
                    "addresses": out,
                    "expires_on": [expires if not f else None for f in failed],
                    "failed": failed,
                }
            )

    src = requests.repartition(partitions) if partitions else requests
    return src.mapInPandas(resolve, GEOCODE_SCHEMA)


def address_aliases(addresses: DataFrame, cache: DataFrame) -> DataFrame:
    """Addresses that name one place differently, each with a geocode that any of them has.

    ``addresses`` are normalised. Two of them are one place if they have the same block and
    the same streets in any order, however they are spaced. An address without an own,
    non-empty list of candidates borrows the one of its place that expires last.
    """
    tidy = lambda text: F.regexp_replace(strip_blanks(text), r"(?U)\s+", " ")
    streets = F.array_sort(F.array_distinct(F.array_remove(F.transform(F.split("location", ",", -1), tidy), "")))
    placed = addresses.select("address_id", tidy(F.col("block")).alias("_block"), streets.alias("_streets")).where(F.size("_streets") > 0).distinct()
    own = cache.where(F.size("addresses") > 0).groupBy("address_id").agg(F.max_by(F.struct("addresses", "expires_on"), "expires_on").alias("_own"))
    known = placed.join(own, "address_id", "left")
    lender = F.when(F.col("_own").isNotNull(), F.struct((-F.col("_own.expires_on")).alias("e"), "address_id"))
    places = known.groupBy("_block", "_streets").agg(
        F.min("address_id").alias("place_id"), F.count("*").alias("_ids"), F.min_by("_own", lender).alias("_lent")).where("_ids > 1")
    return known.join(places, ["_block", "_streets"]).select(
        "address_id", "place_id", F.coalesce("_own.addresses", "_lent.addresses", F.array().cast(CANDIDATES)).alias("addresses"),
        (F.col("_own").isNull() & F.col("_lent").isNotNull()).alias("borrowed"))
