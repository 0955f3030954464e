"""URL filtering: a listed address decides for itself and everything below it.

A blocked Bloom filter of the listed addresses passes the few addresses that may
be listed to an exact join, which removes false hits. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import maybe_among


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: str) -> Column:
    """How many parts a host has between its dots."""
    return F.length(host) - F.length(F.replace(F.col(host), F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to each page.

    ``listed`` has ``host, path, verdict``. An entry fits its host and all
    subdomains where the page's path starts with the entry's; of several the
    longest wins, then the one with the longer host, then ``block``. Pages that
    no entry fits get ``default`` and a null rule, as do null and malformed
    addresses. Columns of ``pages`` with these four names are replaced;
    repeated pages are all kept. Entries with a null are ignored.
    """
    own = ("host", "path", "rule", "verdict")
    parsed = pages.select(*[c for c in pages.columns if c not in own], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    entries = listed.select("host", "path", "verdict").dropna().withColumn("key", F.xxhash64("host", "path"))
    # An address is tried with as many labels of its host and characters of its path as some entry has.
    n, labels, lengths = entries.agg(F.count("*"), F.collect_set(_labels("host")), F.collect_set(F.length("path"))).first()
    if not n:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    above = F.transform(
        F.filter(F.array(*[F.lit(k) for k in sorted(labels)]), lambda k: k <= _labels("host")), lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    starts = F.transform(
        F.filter(F.array(*[F.lit(x) for x in sorted(lengths)]), lambda x: x <= F.length("path")), lambda x: F.substring(F.col("path"), F.lit(1), x))
    tried = (
        parsed.select("host", "path", F.explode(above).alias("listed_host"), starts.alias("starts"))
        .select("host", "path", "listed_host", F.explode("starts").alias("listed_path"))
        .withColumn("key", F.xxhash64("listed_host", "listed_path"))
    )
    possible = maybe_among(tried, entries, "key", n)
    exact = entries.select(F.col("host").alias("listed_host"), F.col("path").alias("listed_path"), "verdict")
    found = possible.join(exact, ["listed_host", "listed_path"]).groupBy("host", "path").agg(F.max(F.struct(
        F.length(F.concat("listed_host", "listed_path")).alias("length"),
        F.length("listed_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("listed_host", "listed_path").alias("rule"),
        F.col("verdict").alias("verdict"),
    )).alias("best"))
    return parsed.join(found, ["host", "path"], "left").select(
        *[F.col(c) for c in parsed.columns], F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
