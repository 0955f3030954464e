"""Jaccard join of documents on word shingles, by chosen paths.

Every text gets a MinHash sketch: a small set of tokens that two texts share as often
as their shingles. Texts that chose the same token meet in a bucket; a large bucket is
split again on further tokens, a small one compared pair by pair on the sketches, and
the whole is repeated until a similar pair has met with the wanted probability. Texts
that may be linked, directly or through others, are then compared exactly, each pair once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import shared_dir
from .text import shingles

#: Tokens of a sketch.
SKETCH = 128
#: Members of a bucket or group that are compared in one go.
TILE = 2048
#: Levels at which a bucket is split.
LEVELS = 3
#: Lists of texts up to this length are sent to every task; longer ones are joined by a shuffle.
BROADCAST_TEXTS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(0, 2**31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes."""
    high = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH, 2**32 - 1, np.uint32)
    for i in range(0, len(high), 512):
        np.minimum(least, np.multiply.outer(_FACTORS, high[i : i + 512]).min(axis=1), out=least)
    return least


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        some = batch[batch["shingles"].str.len() > 0]
        sketches = [minhash(s) for s in some["shingles"]]
        # The last byte of every token is enough to compare two texts that have met.
        yield pd.DataFrame({"text_key": some["text_key"], "sketch": [s.tobytes() for s in sketches], "brief": [s.astype(np.uint8).tobytes() for s in sketches]})


def choose(sketches: np.ndarray, paths: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The paths on which each row of ``sketches`` goes on from its own, as row numbers and new paths.

    About ``1 / similarity`` of a sketch's tokens are chosen, by a hash of path and token.
    """
    tokens = (sketches + np.arange(1, SKETCH + 1, dtype=np.uint64) * _MIX) ^ paths.view(np.uint64)[:, None]
    for shift in (31, 29, 32):
        tokens ^= tokens >> np.uint64(shift)
        tokens *= np.uint64(0xBF58476D1CE4E5B9)
    rows, columns = np.nonzero(tokens < np.uint64(2**64 / (similarity * SKETCH)))
    return rows, tokens[rows, columns].view(np.int64)


def _split(similarity: float, runs: int):
    """Rows ``text_key, bucket`` on the next level: from the bucket of each text, or from the start of each run."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sketches = np.frombuffer(b"".join(batch["sketch"]), np.uint32).reshape(-1, SKETCH).astype(np.uint64)
            texts = batch["text_key"].to_numpy()
            for start in [batch["bucket"].to_numpy()] if "bucket" in batch else [np.full(len(texts), r) for r in range(1, runs + 1)]:
                rows, paths = choose(sketches, start, similarity)
                yield pd.DataFrame({"text_key": texts[rows], "bucket": paths})

    return split


def runs_needed(recall: float, levels: int = LEVELS) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, even on the deepest level."""
    met = 1.0
    for _ in range(levels):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _grouped(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches sorted by key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        cuts = np.flatnonzero(batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            part = batch.iloc[start:end]
            if held and len(part) and held[0][key].iloc[0] != part[key].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric matrix of links connects, one fewer than members."""
    left, edges = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start], queue = False, [start]
        while queue:
            i = queue.pop()
            new = np.flatnonzero(linked[i] & left)
            left[new] = False
            edges += [(i, int(j)) for j in new]
            queue += new.tolist()
    return edges


def _likely_links(least: float):
    """Pairs of a bucket whose sketches agree in a share of ``least`` or more, thinned to what connects them."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in _grouped(batches, "bucket"):
            texts = bucket["text_key"].to_numpy()
            sketches = np.frombuffer(b"".join(bucket["brief"]), np.uint8).reshape(len(texts), SKETCH)
            if len(texts) == 2:
                edges = [(0, 1)] if (sketches[0] == sketches[1]).mean() >= least else []
            else:
                agree = np.zeros((len(texts), len(texts)), np.uint8)
                for column in sketches.T:
                    agree += column[:, None] == column
                edges = _forest(agree >= least * SKETCH)
            if edges:
                yield pd.DataFrame({"a": [texts[i] for i, _ in edges], "b": [texts[j] for _, j in edges]})

    return compare


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share; the elements of a set are distinct."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)  # what one set alone has is shared with none
    place = np.full(len(values), -1)
    place[common] = np.arange(len(common))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(common), 2048):
        own = slice(*np.searchsorted(column, [start, start + 2048]))
        has = np.zeros((len(sets), min(2048, len(common) - start)), np.float32)
        has[owner[own], column[own] - start] = 1
        shared += has @ has.T
    return shared


def _exact_links(similarity: float):
    """For each text of a tile its linked texts and documents, and edges that connect what is linked."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _grouped(batches, "tile"):
            texts, side, copies = (tile[c].to_numpy() for c in ("text_key", "side", "copies"))
            sets = [np.asarray(s) for s in tile["shingles"]]
            size = np.array([len(s) for s in sets])
            shared = shared_counts(sets)
            linked = shared >= similarity * (size[:, None] + size - shared) - 1e-3
            np.fill_diagonal(linked, False)
            if side.any():  # pairs within one side belong to that side's own tile
                linked &= side[:, None] != side
            if linked.any():
                edges = np.array(_forest(linked))
                other = texts.copy()
                other[edges[:, 1]] = texts[edges[:, 0]]
                yield pd.DataFrame({"text_key": texts, "other": other, "links": linked @ copies, "similar_texts": linked.sum(axis=1)})

    return compare


def _tiled(rows: DataFrame, group: str, size: Column) -> DataFrame:
    """Add ``tile, side``: groups over ``TILE`` members are dealt into parts, and each two parts share a tile."""
    parts = F.ceil(size / TILE).cast("int")
    own = F.when(size <= TILE, F.lit(0)).otherwise(F.pmod(F.xxhash64("text_key"), parts).cast("int"))
    return rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn(
        "tile", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).withColumn(
        "side", (F.col("_own") > F.col("_other")).cast("int")).drop("_own", "_other")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_TEXTS else rows


def likely_links(sketches: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Edges ``a, b`` between texts whose sketches are nearly as similar as asked, from rows of ``text_key, sketch, brief``."""
    split, members_of = _split(similarity, runs_needed(recall)), "text_key long, bucket long"
    # Four standard deviations of a sketch's estimate below the threshold.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SKETCH)
    met = sketches.mapInPandas(split, members_of)
    edges = None
    for level in range(1, LEVELS + 1):
        met = met.checkpoint()
        sizes = met.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1)
        members = met.join(sizes, "bucket").checkpoint()
        ready = members if level == LEVELS else members.where(F.col("n") <= TILE)
        sorted_tiles = _tiled(ready.join(sketches.select("text_key", "brief"), "text_key"), "bucket", F.col("n")).drop("bucket").withColumnRenamed("tile", "bucket").select(
            "bucket", "text_key", "brief").repartition("bucket").sortWithinPartitions("bucket")
        found = sorted_tiles.mapInPandas(_likely_links(least), "a long, b long")
        edges = found if edges is None else edges.union(found)
        large = members.where(F.col("n") > TILE)
        if level == LEVELS or large.isEmpty():
            return edges.distinct()
        met = large.join(sketches, "text_key").select("text_key", "bucket", "sketch").mapInPandas(split, members_of)
    return edges


def text_key(text: Column) -> Column:
    """Names a text by its hash; null for texts without a letter or digit."""
    return F.when(text.rlike(r"[\p{L}\p{N}]"), F.xxhash64(text))


def text_classes(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, recall: float = 0.999,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text_key, component, first_id, copies, n_links, n_similar_texts`` for every different text.

    ``component`` is the class, named by one of its texts; ``first_id`` the smallest id
    of a document with this text, of which there are ``copies``.
    """
    shared_dir(docs.sparkSession)
    sets = docs.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text")).where(F.col("text_key").isNotNull())
    hashed = sets.select("text_key", shingles(F.col("text"), shingle).alias("shingles"))
    sketches = hashed.mapInPandas(_sketched, "text_key long, sketch binary, brief binary").distinct().checkpoint()
    groups = connected_components(likely_links(sketches, similarity, recall)).checkpoint()

    texts = docs.select(text_key(F.col(text)).alias("text_key"), F.col(doc_id).alias("doc_id")).where(F.col("text_key").isNotNull()).groupBy(
        "text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    wanted = groups.join(sizes, "component").join(texts, F.col("node") == F.col("text_key")).select("text_key", "component", "n", "copies").checkpoint()
    chosen = sets.join(_small(wanted), "text_key").select("text_key", "component", "n", "copies", "text").distinct()
    tiles = _tiled(chosen, "component", F.col("n")).select("tile", "side", "text_key", "copies", "text")
    # Texts are shuffled rather than their shingles, whose hashes are longer and don't compress.
    hashed_tiles = tiles.repartition("tile").sortWithinPartitions("tile").select(
        "tile", "side", "text_key", "copies", shingles(F.col("text"), shingle).alias("shingles"))
    links = hashed_tiles.mapInPandas(
        _exact_links(similarity), "text_key long, other long, links long, similar_texts long").checkpoint()

    classes = connected_components(links.select(F.col("text_key").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("text_key").agg(F.sum("links").alias("links"), F.sum("similar_texts").alias("similar_texts"))
    return texts.join(classes, F.col("text_key") == F.col("node"), "left").join(counts, "text_key", "left").select(
        "text_key", F.coalesce("component", "text_key").alias("component"), "first_id", "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("similar_texts", F.lit(0)).alias("n_similar_texts"))


def similar_documents(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, recall: float = 0.999,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``doc_id, class_id, n_links, n_similar_texts`` for every document.

    Two documents are linked if their texts are equal or the Jaccard similarity of
    their distinct shingles, runs of ``shingle`` terms regardless of case and
    punctuation, is ``similarity`` or more. ``n_links`` counts the other documents linked
    to this one, ``n_similar_texts`` the different texts among them. ``class_id`` is the
    smallest id among the documents connected by links. Texts without a letter or digit,
    null ones among them, are linked to none; texts of fewer terms than a shingle to equal
    texts only. Repeated rows count as documents; other columns are ignored.
    """
    classes = text_classes(docs, similarity, shingle, recall, doc_id, text).checkpoint()
    names = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"))
    return named.join(classes.join(names, "component"), "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_similar_texts", F.lit(0)).alias("n_similar_texts"))


def without_copies(docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of near copies, with its columns as they were.

    The document with the smallest id stays, once if its row is repeated. Documents
    that are linked to no other stay, and so do all without a letter or digit.
    """
    classes = text_classes(docs, similarity, doc_id=doc_id, text=text).checkpoint()
    first = classes.groupBy("component").agg(F.min(F.struct("first_id", "text_key"))["text_key"].alias("_stays"))
    several = classes.join(first, "component").where((F.col("copies") > 1) | (F.col("text_key") != F.col("_stays"))).select(
        F.col("text_key").alias("_key"), "_stays", F.col("first_id").alias("_first")).checkpoint()
    marked = docs.join(_small(several), text_key(F.col(text)) == F.col("_key"), "left")
    alone = marked.where(F.col("_key").isNull())
    firsts = marked.where((F.col("_key") == F.col("_stays")) & F.col(doc_id).eqNullSafe(F.col("_first"))).dropDuplicates(["_key"])
    return alone.union(firsts).select(*docs.columns)
