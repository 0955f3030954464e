"""The staged text rows (one row per call per download) and the latest-version table.

Two readings of the staged rows exist. The *clean* reading trims the text
columns, makes ``priority`` an integer and parses local wall-clock timestamps;
it feeds the typed latest-version table. The *localized* reading is the
staging report's projection: untrimmed text, an incident date, and a download
time shifted through Central time by a fixed five hours.

Newest-per-key selections keep ties, so they are an aggregate of the newest time
per key joined back on ``(key, time)``; the aggregate merges map-side and the
join key includes the time, so no single call's rows gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.address import address_id
from ..functions.clock import DAY_FORMAT, DOWNLOAD_FORMAT, incident_datetime, local_wall_clock, parse_ntz, shift_hours
from ..functions.text import INTEGER_TEXT, int_from_text, trim_spaces
from .sequence import link_neighbours, running_count
from ..schemas import LATEST_COLUMNS, STAGE_COLUMNS
from ..spec import CALL_FEED, FeedSpec

# Text columns the clean reading trims of spaces (U+0020 only).
TRIMMED = [
    "incident_number",
    "division",
    "nature_of_call",
    "unit_number",
    "block",
    "location",
    "beat",
    "reporting_area",
    "status",
]

CLEAN_COLUMNS = LATEST_COLUMNS[:-1]


def stage_clean(stage: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed staged rows: trimmed text, integer priority, local timestamps; columns in ``keep`` stay as they are."""
    def typed(c: str) -> Column:
        if c == "priority":
            return int_from_text(F.col("priority")).alias("priority")
        if c == "incident_datetime":
            return incident_datetime(F.col("date"), F.col("time"), midnight_if_no_time=True).alias(c)
        if c == "download_datetime":
            return parse_ntz(F.col("download_date"), DOWNLOAD_FORMAT).alias(c)
        return trim_spaces(F.col(c)).alias(c)

    return stage.select(*keep, *[typed(c) for c in CLEAN_COLUMNS])


def newest_download(clean: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The newest download time per call key (a null key part is one value)."""
    return clean.groupBy(*spec.keys).agg(F.max("download_datetime").alias("download_datetime"))


def _at_newest(rows: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Rows whose time equals their key's newest; null keys and null times drop out."""
    usable = rows.where(F.col(time_col).isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    newest = usable.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return usable.join(newest, [*keys, time_col], "left_semi").select(*rows.columns)


def latest_version(clean: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Cleaned rows at each key's newest download, with the partition date; ties stay."""
    out = _at_newest(clean, list(spec.keys), "download_datetime")
    return out.withColumn("partition_key", F.to_date("download_datetime")).select(*LATEST_COLUMNS)


def recent_updates(latest: DataFrame, run_date: str) -> DataFrame:
    """Latest-version rows from the day before ``run_date`` on, no upper bound."""
    return latest.where(F.col("partition_key") >= F.date_sub(F.to_date(F.lit(run_date)), 1))


def stage_localize(stage: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The staging report's projection; other columns are copied as they are.

    ``download_date`` is read as a UTC wall clock, converted to the feed's zone
    and shifted forward by the fixed offset, so it equals the text's time until
    the autumn clock change and an hour less after it.
    """
    t = parse_ntz(F.col("download_date"), DOWNLOAD_FORMAT)
    return stage.select(
        "incident_number",
        "division",
        "nature_of_call",
        "priority",
        F.to_date(F.col("date").try_cast("timestamp_ntz")).alias("incident_date"),
        F.col("time").alias("incident_time"),
        "unit_number",
        "block",
        "location",
        "beat",
        "reporting_area",
        "status",
        shift_hours(local_wall_clock(t, spec.zone), spec.fixed_offset_hours).alias("download_date"),
    )


def latest_stage_rows(localized: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Localized rows at their untrimmed key's newest shifted download time."""
    return _at_newest(localized, list(spec.keys), "download_date")


def stage_report(localized: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The staging report: latest localized row per call, oldest download first."""
    return latest_stage_rows(localized, spec).orderBy("download_date", *spec.keys)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def stage_quarantine(stage: DataFrame) -> DataFrame:
    """Staged rows the latest-version job cannot use, with every reason that applies."""
    p = F.trim(F.col("priority"))
    reasons = F.array(
        F.when(_blank(F.col("incident_number")) | _blank(F.col("unit_number")), F.lit("null_key")),
        F.when(parse_ntz(F.col("download_date"), DOWNLOAD_FORMAT).isNull(), F.lit("bad_download_date")),
        F.when(p.isNotNull() & (p != "") & ~p.rlike(INTEGER_TEXT), F.lit("bad_priority")),
        F.when(
            incident_datetime(F.col("date"), F.col("time"), midnight_if_no_time=True).isNull(),
            F.lit("bad_incident_time"),
        ),
    )
    flagged = stage.select(*STAGE_COLUMNS, F.array_sort(F.array_compact(reasons)).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def incident_summary(clean: DataFrame) -> DataFrame:
    """Per incident: distinct units, first and last download seen, row count."""
    rows = clean.where(F.col("incident_number").isNotNull() & (F.col("incident_number") != ""))
    unit = F.when(F.col("unit_number") != "", F.col("unit_number"))
    return rows.groupBy("incident_number").agg(
        F.count_distinct(unit).alias("units"),
        F.min("download_datetime").alias("first_seen"),
        F.max("download_datetime").alias("last_seen"),
        F.count("*").alias("row_count"),
    )


def address_hotspots(stage: DataFrame, top: int = 20, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The addresses with the most distinct calls, ``top`` of them, ranked.

    Distinct counting is a two-level aggregate (address and call first, then
    address), so an address holding a large share of the rows is merged
    map-side; the top list is a per-partition top-k merged at the end.
    """
    keyed = stage.select(
        address_id(F.col("block"), F.col("location"), spec.city, spec.state).alias("address_id"),
        *[F.trim(F.col(k)).alias(k) for k in spec.keys],
    ).where(F.col("address_id").isNotNull())
    for k in spec.keys:
        keyed = keyed.where(F.col(k).isNotNull() & (F.col(k) != ""))
    per_call = keyed.groupBy("address_id", *spec.keys).agg(F.count("*").alias("_rows"))
    per_addr = per_call.groupBy("address_id").agg(
        F.count("*").alias("calls"), F.sum("_rows").cast("long").alias("row_count")
    )
    best = per_addr.orderBy(F.desc("calls"), F.asc("address_id")).limit(top)
    w = Window.orderBy(F.desc("calls"), F.asc("address_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "address_id", "calls", "row_count")


def approx_distinct_calls_daily(stage: DataFrame, rsd: float = 0.01, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Estimated distinct calls per download day (HyperLogLog++, mergeable)."""
    day = F.try_to_date(F.substring(F.col("download_date"), 1, 10), DAY_FORMAT)
    keys = [F.trim(F.col(k)) for k in spec.keys]
    rows = stage.select(day.alias("day"), *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    rows = rows.where(F.col("day").isNotNull())
    for i in range(len(keys)):
        rows = rows.where(F.col(f"_k{i}").isNotNull() & (F.col(f"_k{i}") != ""))
    call = F.struct(*[F.col(f"_k{i}") for i in range(len(keys))])
    return rows.groupBy("day").agg(F.approx_count_distinct(call, rsd).alias("approx_calls"))


def stage_snapshots(stage: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Staged rows as snapshot entries: each distinct download time is one snapshot.

    Returns entries shaped like the archive's (feed, snapshot_seq, snapshot_ts,
    next_snapshot_ts, pos, call fields) so the snapshot diff applies unchanged.
    The download text stays in ``object_key``.
    """
    t = parse_ntz(F.col("download_date"), DOWNLOAD_FORMAT)
    rows = stage.withColumn("_t", t).where(F.col("_t").isNotNull())
    times = rows.groupBy("_t").agg(F.min("download_date").alias("_text")).withColumn("feed", F.lit("stage"))
    numbered = running_count(times, "feed", ["_t"], F.lit(True), "snapshot_seq")
    snaps = link_neighbours(
        numbered.select("feed", F.col("snapshot_seq").cast("int").alias("snapshot_seq"), "_t", "_text"),
        "feed",
        "snapshot_seq",
        ["_t", "_text"],
    ).select("_t", "_text", "snapshot_seq", F.col("next__t").alias("next_snapshot_ts"))
    joined = rows.join(snaps, "_t")
    return joined.select(
        F.lit("stage").alias("feed"),
        F.col("_text").alias("object_key"),
        F.col("_t").alias("snapshot_ts"),
        "snapshot_seq",
        "next_snapshot_ts",
        F.lit(0).alias("pos"),
        *spec.fields,
    )
