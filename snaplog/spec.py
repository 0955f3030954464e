"""Feed settings shared by the operators.

A feed is described by its call key, the fields compared for updates, the time
to live stamped on change and cache rows, the city and state added to every
address, and the local zone of its wall-clock fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from .schemas import CALL_FIELDS, CALL_KEY, VALUE_FIELDS


@dataclass(frozen=True)
class FeedSpec:
    keys: tuple[str, ...] = tuple(CALL_KEY)
    fields: tuple[str, ...] = tuple(CALL_FIELDS)
    value_fields: tuple[str, ...] = tuple(VALUE_FIELDS)
    # Change rows and cache entries live for 36 hours after they are written.
    ttl_seconds: int = 129_600
    city: str = "dallas"
    state: str = "tx"
    zone: str = "America/Chicago"
    # The staging and duration reports shift times by a fixed five hours.
    fixed_offset_hours: int = 5
    # Seconds between polls; gaps longer than this plus a margin are reported.
    poll_seconds: int = 120
    gap_margin_seconds: int = 60


CALL_FEED = FeedSpec()
