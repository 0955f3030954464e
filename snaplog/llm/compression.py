"""Classifying texts by how well labelled examples compress them.

A zstandard raw-content dictionary holds examples of one class. A text costs fewer
bytes with the dictionary of its own class, whose words and phrases it can refer to.
"""

from __future__ import annotations

from collections.abc import Sequence

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are encoded in pieces, so that a dictionary counts throughout a long text.
PIECE_BYTES = 2048


class Dictionaries:
    """Compressed sizes of a text with each of several dictionaries."""

    def __init__(self, contents: Sequence[bytes], level: int):
        self._compressors = []
        for content in contents:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=words, level=level, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        data = text.encode("utf-8", "replace")
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        return [sum(len(c.compress(p)) for p in pieces) for c in self._compressors]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, seed: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``per_label`` different texts of each label, as rows ``label, text``.

    ``labels`` has ``doc_id, label``; nulls in either are left out. Each label has
    ``per_label`` slots, and the text with the smallest hash takes its slot, so every
    document may be chosen, reruns agree and no label is gathered in one task. Only
    hashes are joined; the texts of the chosen are read afterwards.
    """
    hashed = docs.where(F.length(text) > 0).select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.lit(seed), F.col(text)).alias("hash"))
    chosen = (
        labels.dropna().join(hashed, "doc_id").groupBy("label", F.pmod("hash", F.lit(per_label)).alias("slot"))
        .agg(F.min("hash").alias("hash")).select("label", "hash")
    )
    # At most per_label rows a label.
    return docs.select(F.xxhash64(F.lit(seed), F.col(text)).alias("hash"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "hash").select("label", "hash", "text").dropDuplicates(["label", "hash"])


def example_bytes(sample: DataFrame, example_chars: int) -> dict:
    """A passage from anywhere in every sampled text, joined into the content of one dictionary a label."""
    places = F.greatest(F.length("text") - example_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("hash"), places) + 1).cast("int")
    rows = sample.select("label", "hash", F.substring("text", start, F.lit(example_chars)).alias("text")).orderBy("label", "hash").collect()
    contents: dict = {}
    for row in rows:
        contents.setdefault(row["label"], []).append(row["text"])
    return {label: "\n".join(texts).encode("utf-8", "replace") for label, texts in contents.items()}
