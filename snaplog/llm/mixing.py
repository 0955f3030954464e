"""Mixing sources to target weights with Sainte-Laguë apportionment.

A source's documents are dealt into shards and, in a seeded order, cut into blocks
of nearly equal length. Highest quotients share the blocks of the whole mix among
sources, and those of a source among its shards; a shard then gives its first
blocks, whole passes first. Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .text import SPACE, words

#: Source tables up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Parts of a source that are counted on their own; a shard is one or more of them.
LOTS = 65_536


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: float = 3) -> DataFrame:
    """Add ``source_no, weight, target`` to rows of ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and share the
    total size. A target stops at ``limit`` times its source's size; the excess goes
    to the others by weight until none is above. One row per source is light enough
    for the windows without partitions.
    """
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))).withColumn(
        "weight", F.array(*[F.lit(float(w)) for w in weights])[(F.col("source_no") - 1) % len(weights)])
    # Taken in the order in which they reach their limit, the level that a source leaves
    # to the rest rises as long as sources stop below it, and falls from then on.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * F.lit(float(limit))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return numbered.withColumn("_level", left / open_weight).withColumn(
        "target", F.least(most, F.col("weight") * F.max("_level").over(everything))).drop("_level")


def highest_quotients(parts: DataFrame, group: Sequence[str], part: str, votes: str, seats: str, out: str) -> DataFrame:
    """Add ``out``: the seats of each part by the Sainte-Laguë method.

    The ``seats`` of a group go one by one to the part with the highest
    ``votes / (2 * held + 1)``, ties to the lower ``part``. Seats that a part holds
    for certain are given at once, and quotients compared for the rest only, about
    three a part however many seats there are.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum(votes).over(whole), F.count("*").over(whole)
    shared = parts.withColumn("_share", F.when(total > 0, F.col(seats) * F.col(votes) / total).otherwise(0.0)).withColumn(
        "_doubt", F.when(F.col(seats) > 0, F.ceil(F.col("_share") * n / (2 * F.col(seats)))).otherwise(0) + 1)
    shared = shared.withColumn("_sure", F.greatest(F.lit(0), F.floor("_share") - F.col("_doubt")).cast("long"))
    rest = shared.withColumn("_rest", F.col(seats) - F.sum("_sure").over(whole)).select(
        *group, part, votes, "_rest",
        F.explode(F.sequence(F.col("_sure"), (F.ceil("_share") + F.col("_doubt")).cast("long"))).alias("_held"))
    by_quotient = Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (2 * F.col("_held") + 1)), part)
    won = rest.where(F.col(votes) > 0).withColumn("_rank", F.row_number().over(by_quotient)).where(
        F.col("_rank") <= F.col("_rest")).groupBy(*group, part).agg(F.count("*").alias("_won"))
    return shared.join(won, [*group, part], "left").withColumn(out, F.col("_sure") + F.coalesce("_won", F.lit(0))).drop(
        "_share", "_doubt", "_sure", "_won")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: int = 3, block_words: int = 16, seed: int = 17,
                text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Add ``size, source_size, target, passes, part, taken`` to every document.

    ``size`` counts words; a null text has none. The mix takes a document ``passes``
    times whole and then its first ``part`` words: ``taken`` words in all, ``limit``
    times its size at most. The same rows and seed give the same mix whatever their
    order; of repeated rows some may be taken and others not. Documents without a
    source form a source of their own. Columns of ``docs`` with these names are replaced.
    """
    own = ("size", "source_size", "target", "passes", "part", "taken")
    kept = [c for c in docs.columns if c not in own]
    shared_dir(docs.sparkSession)
    sized = docs.select(*kept, F.size(words(F.col(text))).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("_order")).withColumn("_lot", F.pmod("_order", F.lit(LOTS)))
    # One pass counts the words of all texts; sources and shards are sums of these lots.
    lots = sized.groupBy(F.col(source).alias("source"), "_lot").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).checkpoint()
    sources = source_targets(lots.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("docs").alias("_docs")), weights, limit)
    sources = sources.withColumn("_all", F.lit(0)).withColumn("_seats", F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long"))
    # Shards grow with the root of a source, so that neither a shard nor a source's list of shards gets long.
    sources = highest_quotients(sources, ["_all"], "source_no", "target", "_seats", "_source_seats").select(
        F.col("source").alias("_source"), "source_no", "source_size", "target", "_source_seats",
        F.ceil(F.sqrt("_docs") / 4).alias("_shards")).checkpoint()
    few = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    shard = F.pmod("_lot", "_shards").alias("_shard")
    shards = lots.join(few, lots["source"].eqNullSafe(F.col("_source"))).groupBy("source_no", shard, "_source_seats").agg(F.sum("words").alias("_words"))
    dealt = sized.join(few, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_shard", shard)
    quotas = highest_quotients(shards, ["source_no"], "_shard", "_words", "_source_seats", "_quota").select(
        "source_no", "_shard", "_words", F.greatest(F.round(F.col("_words") / block_words), F.lit(1)).cast("long").alias("_blocks"), "_quota")
    before = Window.partitionBy("source_no", "_shard").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, -1)
    quota = F.least("_quota", F.col("_blocks") * limit)
    given = F.round((quota % F.col("_blocks")) * F.col("_words") / F.col("_blocks")).cast("long")
    return (
        dealt.join(quotas, ["source_no", "_shard"])
        .withColumn("passes", F.floor(quota / F.col("_blocks")).cast("int"))
        .withColumn("part", F.greatest(F.lit(0), F.least("size", given - F.coalesce(F.sum("size").over(before), F.lit(0)))).cast("long"))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))
        .select(*kept, *own)
    )


def whole_documents(mixed: DataFrame, most_off: float = 0.1) -> DataFrame:
    """The mix with documents taken in part taken whole or not at all, whichever is nearer.

    At most one document a shard is taken in part. It stays so only if it is so long that
    the source would miss its target by more than the share ``most_off`` otherwise.
    """
    size, part = F.col("size"), F.col("part")
    near = F.least(part, size - part) <= F.lit(most_off) * F.col("target")
    return mixed.withColumn("part", F.when(near, F.when(2 * part >= size, size).otherwise(F.lit(0))).otherwise(part).cast("long")).withColumn(
        "taken", F.col("passes") * size + F.col("part"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it was."""
    pieces = F.regexp_extract_all(text, F.lit(rf"{SPACE[:-1]}*[^{SPACE[1:-2]}]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def written_out(mixed: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The mix as rows to train on: one for each pass over a document, the last perhaps cut to its first words.

    A column ``n_chars``, if there is one, has the length of what is left of a cut text.
    """
    copies = F.when(F.col("part") > 0, F.col("passes") + 1).otherwise(F.col("passes"))
    repeated = mixed.where(F.col("taken") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    cut = (F.col("copy") > F.col("passes")) & (F.col("part") < F.col("size"))
    written = repeated.withColumn(text, F.when(cut, first_words(F.col(text), F.col("part"))).otherwise(F.col(text)))
    return written.withColumn(n_chars, F.when(cut, F.length(text)).otherwise(F.col(n_chars))) if n_chars in mixed.columns else written
