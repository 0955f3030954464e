"""The address job and cache reports: normalised snapshot addresses against the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import epoch_of
from ..operators import addresses as ops
from ..session import job_dir
from ..sinks.keyed_table import create_keyed_table, read_keyed_table, upsert
from ..sources.tables import read_table
from .feed import DISTINCT_ADDRESSES_SQL, FeedFrames
from .history import REPORT_AS_OF


def _addresses(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_addresses(ops.address_normalize(FeedFrames.load(spark, root).dedup))


def address_cache_live(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return ops.live_cache(read_table(spark, root, "address_cache"), epoch_of(as_of))


def address_cache_hits(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return ops.cache_hits(address_cache_live(spark, root, as_of), _addresses(spark, root))


def address_cache_misses(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return ops.cache_misses(_addresses(spark, root), address_cache_live(spark, root, as_of))


def geocode_addresses(spark: SparkSession, root: str, resolved_at: str = REPORT_AS_OF) -> DataFrame:
    misses = address_cache_misses(spark, root, resolved_at)
    return ops.geocode_from_gazetteer(misses, read_table(spark, root, "gazetteer"), epoch_of(resolved_at))


def address_cache_refresh(spark: SparkSession, root: str, resolved_at: str = REPORT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """The address job: resolve live-cache misses and upsert them into the cache table.

    Resolved rows are written once before they are reused (a resolver is an
    outside call and must not run again when Spark recomputes a partition).
    Failed lookups stay in that output but are not cached.
    """
    out = out or job_dir(spark, "address_cache_refresh")
    resolved = geocode_addresses(spark, root, resolved_at)
    resolved.write.mode("overwrite").parquet(f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    good = resolved.where(~F.col("failed")).select("address_id", "addresses", "expires_on")
    cache = f"{out}/cache"
    create_keyed_table(read_table(spark, root, "address_cache").select("address_id", "addresses", "expires_on"), cache)
    written = upsert(good, cache, "address_id")
    return read_keyed_table(spark, cache, "address_id").join(written, "address_id", "left").select(
        "address_id", "addresses", "expires_on", F.coalesce(~F.col("replaced"), F.lit(False)).alias("inserted"))


# The same results stated in DuckDB SQL over tables registered under their names.
# Tests compare the Spark plans above with them.

_ADDRESSES = f"({DISTINCT_ADDRESSES_SQL})"
_LIVE = "(SELECT * FROM address_cache WHERE expires_on > 1730721600)"

ADDRESS_CACHE_LIVE_SQL = f"SELECT * FROM {_LIVE}"

ADDRESS_CACHE_HITS_SQL = f"""
SELECT * FROM {_LIVE} WHERE address_id IN (SELECT address_id FROM {_ADDRESSES})
"""

ADDRESS_CACHE_MISSES_SQL = f"""
SELECT * FROM {_ADDRESSES} WHERE address_id NOT IN (SELECT address_id FROM {_LIVE})
"""

GEOCODE_ADDRESSES_SQL = f"""
WITH misses AS ({ADDRESS_CACHE_MISSES_SQL}),
g AS (SELECT DISTINCT address_id, candidate_rank, label, latitude, longitude FROM gazetteer)
SELECT m.address_id,
  coalesce(list({{'label': g.label, 'latitude': g.latitude, 'longitude': g.longitude}} ORDER BY g.candidate_rank)
           FILTER (WHERE g.candidate_rank IS NOT NULL), []) AS addresses,
  CAST(1730851200 AS BIGINT) AS expires_on, false AS failed
FROM misses m LEFT JOIN g ON m.address_id = g.address_id
GROUP BY m.address_id
"""

ADDRESS_CACHE_REFRESH_SQL = f"""
WITH resolved AS ({GEOCODE_ADDRESSES_SQL})
SELECT address_id, addresses, expires_on, false AS inserted FROM address_cache
WHERE address_id NOT IN (SELECT address_id FROM resolved)
UNION ALL
SELECT address_id, addresses, expires_on, address_id NOT IN (SELECT address_id FROM address_cache) FROM resolved
"""
