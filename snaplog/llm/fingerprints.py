"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each component modulo a power of two. So the order of paragraphs doesn't
matter, and a paragraph is put in or taken out of a fingerprint without the rest of the text.
The vectors consist of signs, so unrelated ones are almost at right angles, and the product
of two fingerprints tells how much their documents have in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components of a fingerprint, each a little-endian number modulo 2**16.
WIDTH, COMPONENT = 256, np.dtype("<i2")
#: Digests added up at a time.
BATCH_PARTS = 4096

SENTENCE_END = re.compile(r"(?<=[.!?。！？])\s*(?=\S)")


def _parts(text: str) -> Iterator[str]:
    """What is hashed: every line, and its sentences if it has several."""
    for paragraph in text.split("\n") if text else ():
        yield paragraph
        sentences = SENTENCE_END.split(paragraph)
        if len(sentences) > 1:
            yield from sentences


def vector(text: str | None) -> np.ndarray:
    """The sum of the vectors of a text's paragraphs."""
    total = np.zeros(WIDTH, dtype=np.int64)
    for parts in batched(_parts(text or ""), BATCH_PARTS):
        digests = b"".join([blake2b(p.encode("utf-8", "surrogatepass"), digest_size=WIDTH // 8).digest() for p in parts])
        signs = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, WIDTH)
        total += 2 * signs.sum(axis=0, dtype=np.int64) - len(parts)
    return total.astype(COMPONENT)


@F.pandas_udf(T.BinaryType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([vector(t).tobytes() for t in texts], dtype=object)


def _vectors(fingerprints: pd.Series) -> np.ndarray:
    empty = bytes(WIDTH * COMPONENT.itemsize)
    return np.frombuffer(b"".join(empty if f is None else f for f in fingerprints), dtype=COMPONENT).reshape(-1, WIDTH)


def _binary(vectors: np.ndarray) -> pd.Series:
    return pd.Series([v.tobytes() for v in vectors], dtype=object)


@F.pandas_udf(T.BinaryType())
def _added(a: pd.Series, b: pd.Series) -> pd.Series:
    return _binary(_vectors(a) + _vectors(b))


@F.pandas_udf(T.BinaryType())
def _removed(a: pd.Series, b: pd.Series) -> pd.Series:
    return _binary(_vectors(a) - _vectors(b))


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = _vectors(a).astype(float), _vectors(b).astype(float)
    larger = np.maximum((x * x).sum(axis=1), (y * y).sum(axis=1))
    shared = (x * y).sum(axis=1) / np.where(larger == 0, 1, larger)
    return pd.Series(np.where((x == y).all(axis=1), 1.0, shared.clip(0, 1)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, 512 bytes.

    Texts with the same lines in any order have the same fingerprint. Null and empty texts
    have no lines, and a fingerprint of zeros. Lines are compared exactly, and a repeated line
    counts each time.
    """
    return _fingerprint(text)


def added(fingerprint: Column, lines: Column) -> Column:
    """The fingerprint of a document after putting in the lines with the fingerprint ``lines``; null stands for no lines."""
    return _added(fingerprint, lines)


def removed(fingerprint: Column, lines: Column) -> Column:
    """The fingerprint of a document after taking out lines that it has; null stands for no lines."""
    return _removed(fingerprint, lines)


def likeness(a: Column, b: Column) -> Column:
    """How much two documents have in common by their fingerprints, from 0 to 1.

    What their counts of lines and sentences share, as a part of the larger one: 1 for equal
    fingerprints, near 0 for unrelated documents, with an error of some 0.06. A document
    without lines is like no other but its equals. Null counts as a document without lines.
    """
    return _likeness(a, b)
