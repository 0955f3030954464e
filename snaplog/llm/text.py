"""Column expressions over whole texts that the operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, which alone separates words.
SPACE = r"[\x20\x09-\x0D]+"
#: A run of letters and digits; texts that differ in case and punctuation alone have the same terms.
TERM = r"[\p{L}\p{N}]+"
#: The same, but each character by itself in scripts that don't part words.
SHORT_TERM = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]|[\p{L}\p{N}&&[^\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression named inside a lambda is evaluated again for every element;
    a lambda's own argument is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def shingles(text: Column, size: int, term: str = TERM) -> Column:
    """The distinct 64-bit hashes of all runs of ``size`` terms, ignoring case and punctuation.

    Texts of fewer terms, null among them, have none.
    """
    terms = F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(term), F.lit(0)), lambda t: F.xxhash64(t))
    return let(terms, lambda t: F.when(F.size(t) >= size, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(t) - size, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(size)]),
    ))).otherwise(F.array().cast("array<bigint>")))
