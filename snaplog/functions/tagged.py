"""Type-tagged JSON items, as key-value stores export and import them.

Every attribute value is an object with one tag: ``S`` (text), ``N`` (a number
written as text), ``BOOL``, ``NULL``, ``L`` (a list of tagged values) or ``M``
(a map of tagged values). Decoding is driven by the target schema: the item is
parsed with ``from_json`` against a tagged schema derived from the target
columns, so attribute order and extra attributes do not matter. Encoding builds
the tagged structure with column expressions and ``to_json``; a null becomes
``{"NULL": true}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import epoch_from_text

SCALAR_TAGS = T.StructType(
    [
        T.StructField("S", T.StringType()),
        T.StructField("N", T.StringType()),
        T.StructField("BOOL", T.BooleanType()),
        T.StructField("NULL", T.BooleanType()),
    ]
)

CANDIDATE_TAGS = T.StructType(
    [
        T.StructField(
            "M",
            T.StructType(
                [
                    T.StructField("label", SCALAR_TAGS),
                    T.StructField("latitude", SCALAR_TAGS),
                    T.StructField("longitude", SCALAR_TAGS),
                ]
            ),
        ),
        T.StructField("NULL", T.BooleanType()),
    ]
)

LIST_OF_CANDIDATES_TAGS = T.StructType(
    [
        T.StructField("L", T.ArrayType(CANDIDATE_TAGS)),
        T.StructField("NULL", T.BooleanType()),
    ]
)


def item_schema(text_columns: list[str], extra: dict[str, T.DataType] | None = None) -> T.StructType:
    """Tagged schema for an item whose listed attributes are scalars."""
    fields = [T.StructField(c, SCALAR_TAGS) for c in text_columns]
    for name, dtype in (extra or {}).items():
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def decode_text(v: Column) -> Column:
    """Text of a scalar: ``S`` as is, ``N`` as its text, ``BOOL`` as true/false; else null."""
    return F.coalesce(v["S"], v["N"], v["BOOL"].cast("string"))


def decode_double(v: Column) -> Column:
    return F.coalesce(v["N"], v["S"]).try_cast("double")


def decode_epoch(v: Column) -> Column:
    """A whole number from ``N`` (decimal text truncated, ``1730000000.0`` gives 1730000000)."""
    return epoch_from_text(F.coalesce(v["N"], v["S"]))


def decode_candidates(v: Column) -> Column:
    """A list of candidate maps into ``ARRAY<STRUCT<label, latitude, longitude>>``."""
    return F.transform(
        v["L"],
        lambda e: F.struct(
            decode_text(e["M"]["label"]).alias("label"),
            decode_double(e["M"]["latitude"]).alias("latitude"),
            decode_double(e["M"]["longitude"]).alias("longitude"),
        ),
    )


def _null_tag() -> Column:
    return F.lit(True)


def encode_text(c: Column) -> Column:
    return F.struct(c.alias("S"), F.when(c.isNull(), _null_tag()).alias("NULL"))


def encode_number(c: Column) -> Column:
    """``N`` with the number's text; doubles use their shortest round-trip text."""
    return F.struct(c.cast("string").alias("N"), F.when(c.isNull(), _null_tag()).alias("NULL"))


def encode_candidates(c: Column) -> Column:
    items = F.transform(
        c,
        lambda e: F.struct(
            F.struct(
                encode_text(e["label"]).alias("label"),
                encode_number(e["latitude"]).alias("latitude"),
                encode_number(e["longitude"]).alias("longitude"),
            ).alias("M")
        ),
    )
    return F.struct(items.alias("L"), F.when(c.isNull(), _null_tag()).alias("NULL"))
