"""snaplog: change tracking for feeds that publish repeated full snapshots.

Batch and streaming jobs on Spark DataFrames that turn snapshot documents into
add / update / delete history, report current and past state, normalise and
geocode addresses through an expiring cache, and maintain a partitioned
latest-version table by incremental merge.
"""

from .spec import CALL_FEED, FeedSpec

__all__ = ["CALL_FEED", "FeedSpec"]
