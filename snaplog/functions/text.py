"""Text expressions: blank stripping, hex digests and integer-text guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as outer blanks when normalising addresses: Unicode
# white space (tabs, line breaks, no-break spaces) plus the ASCII information
# separators U+001C..U+001F, which general-purpose string strippers also drop.
_BLANK_CLASS = r"[\s\x1c-\x1f]"
_OUTER_BLANKS = rf"(?U)^{_BLANK_CLASS}+|{_BLANK_CLASS}+$"

# Optional sign followed by decimal digits: the only text read as an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only U+0020)."""
    return F.regexp_replace(c, _OUTER_BLANKS, "")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(c)


def sha1_hex(text: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of ``text``; null stays null."""
    return F.sha1(text.cast("binary"))


def joined(sep: str, *parts: Column) -> Column:
    """Join parts with ``sep``; any null part makes the result null."""
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out


def int_from_text(c: Column, trim: bool = True) -> Column:
    """A 32-bit integer when the (space-trimmed) text is a sign and digits.

    Anything else, including decimals like ``2.7``, empty text and values out
    of range, gives null.
    """
    t = F.trim(c) if trim else c
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def epoch_from_text(c: Column) -> Column:
    """Epoch seconds from decimal text such as ``1730000000.0``, truncated.

    Null when the text is null, empty or not a number.
    """
    return c.try_cast("decimal(38,18)").try_cast("bigint")
