"""Address normalisation expressions.

An address is typed ``exact`` when the call lists a block (a single blank
counts) and ``intersection`` otherwise. The block is lower-cased but not
stripped; the location is split on ``/``, each street stripped of outer blanks
and lower-cased, and the streets joined with ``,`` in their original order, so
``A / B`` and ``B / A`` stay different addresses. The id is the hex SHA-1 of
``type|block|location|city|state``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import sha1_hex, strip_blanks


def address_type(block: Column) -> Column:
    return F.when(block.isNotNull() & (F.length(block) > 0), F.lit("exact")).otherwise(F.lit("intersection"))


def address_block(block: Column) -> Column:
    return F.coalesce(F.lower(block), F.lit(""))


def address_location(location: Column) -> Column:
    streets = F.split(location, "/", -1)
    return F.array_join(F.transform(streets, lambda s: F.lower(strip_blanks(s))), ",")


def address_columns(block: Column, location: Column, city: str, state: str) -> dict[str, Column]:
    """The six address columns for a call's block and location.

    A null location gives a null location and a null ``address_id``.
    """
    a_type = address_type(block)
    a_block = address_block(block)
    a_loc = address_location(location)
    a_id = F.when(
        location.isNotNull(),
        sha1_hex(F.concat_ws("|", a_type, a_block, a_loc, F.lit(city), F.lit(state))),
    )
    return {
        "address_type": a_type,
        "block": a_block,
        "location": a_loc,
        "city": F.lit(city),
        "state": F.lit(state),
        "address_id": a_id,
    }


def address_id(block: Column, location: Column, city: str, state: str) -> Column:
    return address_columns(block, location, city, state)["address_id"]


def geocode_query(a_type: Column, block: Column, location: Column, city: Column, state: Column) -> Column:
    """One plain-text lookup per address, space separated, no URL encoding.

    Exact addresses give ``city state block location``; intersections give
    ``city state`` and the streets joined by `` and ``.
    """
    exact = F.concat_ws(" ", city, state, block, location)
    crossing = F.concat_ws(" ", city, state, F.replace(location, F.lit(","), F.lit(" and ")))
    return F.when(a_type == "exact", exact).otherwise(crossing)
