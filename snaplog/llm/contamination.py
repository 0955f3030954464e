"""Benchmark decontamination: which documents contain a test item.

An item is short and a document long, so their resemblance says little; what counts
is how much of the item the document contains. Items are partitioned by size, and
each gives its smallest shingle hashes, its MinHash sketch. Documents that have
enough of a sketch are then checked exactly, on all shingles. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .bloom import maybe_among
from .text import SHORT_TERM, shingles

#: Candidate lists up to this many texts are sent to every task; longer ones are joined by a shuffle.
BROADCAST_TEXTS = 500_000
#: Items of fewer terms are too common to tell anything.
LEAST_TERMS = 3


def sketches(items: DataFrame, sketch: int) -> DataFrame:
    """``item, hash, needed, cut`` for rows of ``item, shingles``.

    Within a size partition, items whose shingle counts have the same power of two
    above them, all sketches are equally deep: ``cut`` is the largest hash that any
    of them reaches, and a quarter of a sketch makes a candidate.
    """
    own = items.select("item", F.ceil(F.log2(F.size("shingles"))).alias("partition"), F.slice(F.sort_array("shingles"), 1, sketch).alias("least"))
    cuts = own.groupBy("partition").agg(F.max(F.element_at("least", -1)).alias("cut"))
    return own.join(cuts, "partition").select("item", F.explode("least").alias("hash"), F.ceil(F.size("least") / 4).alias("needed"), "cut")


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5, sketch: int = 8,
               doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs ``doc_id, item_id, n_shared, containment`` of a document and a test item in it.

    ``containment`` is the share of the item's distinct shingles that the document
    has, ``threshold`` at least; case and punctuation don't count. An item shorter than a
    shingle is one shingle of its own length. In scripts that don't part words each
    character is a term. Texts and items of fewer than three terms, null ones among them,
    are in no pair. Repeated rows of either side give repeated pairs, and null ids are
    kept. Other columns are ignored.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("doc"))
    found = leaking_texts(docs, items, threshold, shingle, sketch, text)
    named = items.select(F.col(item_id).alias("item_id"), F.xxhash64(F.col(text)).alias("item"))
    return own.select("doc_id", "doc").join(found, "doc").join(named, "item").select("doc_id", "item_id", "n_shared", "containment")


def leaking_texts(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5, sketch: int = 8, text: str = "text") -> DataFrame:
    """Pairs ``doc, item, n_shared, containment`` of different texts, each named by its ``xxhash64``."""
    shared_dir(docs.sparkSession)
    sized = [(size, shingles(F.col(text), size, SHORT_TERM)) for size in range(shingle, min(shingle, LEAST_TERMS) - 1, -1)]
    own = F.coalesce(*[F.when(F.size(runs) > 0, F.struct(F.lit(size).alias("size"), runs.alias("shingles"))) for size, runs in sized])
    tests = items.select(F.xxhash64(F.col(text)).alias("item"), own.alias("own")).where("own is not null").select(
        "item", "own.*").dropDuplicates(["item"]).checkpoint()
    least = sketches(tests, sketch).checkpoint()
    cut, n_least = least.agg(F.max("cut"), F.count("*")).first()
    if not n_least:
        return docs.select(F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("item"), F.lit(0).alias("n_shared"), F.lit(0.0).alias("containment")).limit(0)
    sizes = sorted(r[0] for r in tests.select("size").distinct().collect())
    whole_text = F.flatten(F.array(*[shingles(F.col(text), size, SHORT_TERM) for size in sizes]))
    hashed = docs.select(F.xxhash64(F.col(text)).alias("doc"), F.explode(F.filter(whole_text, lambda h: h <= cut)).alias("hash"))
    # Either way, only shingles of some sketch leave the task that reads them.
    hashed = hashed.join(F.broadcast(least), "hash") if n_least <= BROADCAST_TEXTS else maybe_among(hashed, least, "hash", n_least).join(least, "hash")
    candidates = hashed.groupBy("doc", "item", "needed").agg(F.count_distinct("hash").alias("n")).where(
        F.col("n") >= F.col("needed")).select("doc", "item").checkpoint()
    texts = candidates.select("doc").distinct()
    texts = F.broadcast(texts) if candidates.count() <= BROADCAST_TEXTS else texts
    whole = docs.select(F.xxhash64(F.col(text)).alias("doc"), F.col(text).alias("text")).join(texts, "doc", "left_semi")
    whole = whole.select("doc", F.flatten(F.array(*[shingles(F.col("text"), size, SHORT_TERM) for size in sizes])).alias("has")).dropDuplicates(["doc"])
    return (
        whole.join(candidates, "doc").join(tests, "item")
        .withColumn("n_shared", F.size(F.array_intersect("shingles", "has")))
        .withColumn("containment", F.col("n_shared") / F.size("shingles"))
        .where(F.col("containment") >= threshold)
        .select("doc", "item", "n_shared", "containment")
    )


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, text: str = "text") -> DataFrame:
    """The documents that contain no test item, with their columns as they were."""
    leaks = leaking_texts(docs, items, threshold, text=text).select("doc").distinct().checkpoint()
    leaks = F.broadcast(leaks) if leaks.count() <= BROADCAST_TEXTS else leaks
    return docs.join(leaks, F.xxhash64(docs[text]) == leaks["doc"], "left_anti")
