"""Ordered numbering within groups, without gathering a group in one task.

A window partitioned by a group sends all of that group's rows to one task; a
feed that holds a large share of all documents would then be numbered by a
single task. When the largest group is small enough that this is harmless, a
window is used; otherwise rows are range-partitioned by ``(group, order)`` so a
large group spreads over many contiguous ranges, each range numbers its own
rows, and each range's offset is the total of the ranges before it (a table
with one row per range and group). Inputs are light rows (one per document or
per change time), never entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


# Groups up to this many rows are numbered by a plain window: one task per group
# is then a proven, modest amount of work.
WINDOW_GROUP_LIMIT = 2_000_000


def _join_ranges(rows: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    """Attach each range's totals to its rows; rows without a group form one."""
    named = totals.withColumnsRenamed({"_range": "_total_range", group: "_total_group"})
    return rows.join(named, (F.col("_range") == F.col("_total_range")) & F.col(group).eqNullSafe(F.col("_total_group")))


def running_count(df: DataFrame, group: str, order: list[str], flag: Column, out: str,
                  partitions: int | None = None, window_group_limit: int = WINDOW_GROUP_LIMIT) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including each row.

    Rows are ordered by ``order`` within ``group``; the order must be total. The
    input is computed once (a reliable checkpoint in the shared folder) and the
    largest group is counted: groups no larger than ``window_group_limit`` are
    numbered by a window per group, larger ones by range-partitioned running
    counts over ``partitions`` ranges (the session's shuffle partitions by default).
    """
    spark = df.sparkSession
    shared_dir(spark)
    flagged = df.withColumn("_flag", flag.cast("long")).checkpoint(eager=True)
    largest = flagged.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if largest <= window_group_limit:
        w = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return flagged.select(*df.columns, F.sum("_flag").over(w).alias(out))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = flagged.repartitionByRange(n, group, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Range bounds come from a random sample, so the range of each row is fixed
    # once, by a second checkpoint, before totals and rows are joined back.
    local = ranged.withColumn("_local", F.sum("_flag").over(within)).checkpoint(eager=True)
    totals = local.groupBy("_range", group).agg(F.sum("_flag").alias("_total"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", group, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    numbered = _join_ranges(local, offsets, group)
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(out))


def link_neighbours(rows: DataFrame, group: str, seq: str, carry: list[str]) -> DataFrame:
    """Attach the previous and next row of each group by consecutive ``seq`` numbers.

    Adds ``prev_<c>`` and ``next_<c>`` for each carried column. Every row is
    emitted for itself and for its two neighbours, and one aggregate by
    ``(group, seq)`` collects the three roles: keys are unique per row, so no
    group concentrates in a task.
    """
    payload = F.struct(*carry)
    roles = F.array(
        F.struct(F.col(seq).alias("s"), F.lit(0).alias("role")),
        F.struct((F.col(seq) + 1).alias("s"), F.lit(1).alias("role")),
        F.struct((F.col(seq) - 1).alias("s"), F.lit(2).alias("role")),
    )
    spread = rows.select(group, payload.alias("_p"), F.explode(roles).alias("_r"))
    role = F.col("_r.role")
    linked = spread.groupBy(group, F.col("_r.s").alias(seq)).agg(
        F.max(F.when(role == 0, F.col("_p"))).alias("_self"),
        F.max(F.when(role == 1, F.col("_p"))).alias("_prev"),
        F.max(F.when(role == 2, F.col("_p"))).alias("_next"),
    ).where(F.col("_self").isNotNull())
    return linked.select(
        group,
        seq,
        *[F.col(f"_self.{c}").alias(c) for c in carry],
        *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry],
        *[F.col(f"_next.{c}").alias(f"next_{c}") for c in carry],
    )


def max_before(df: DataFrame, group: str, order: list[str], value: str, out: str,
               partitions: int | None = None, window_group_limit: int = WINDOW_GROUP_LIMIT) -> DataFrame:
    """Add ``out``: the largest ``value`` among the rows before each row of its group.

    Null for a group's first row. Same strategy as :func:`running_count`: a window
    per group when the largest group is small, otherwise range-partitioned
    running maxima combined with the maxima of the ranges before.
    """
    spark = df.sparkSession
    shared_dir(spark)
    light = df.checkpoint(eager=True)
    largest = light.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if largest <= window_group_limit:
        w = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return light.select(*df.columns, F.max(value).over(w).alias(out))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = light.repartitionByRange(n, group, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(within)).checkpoint(eager=True)
    tops = local.groupBy("_range", group).agg(F.max(value).alias("_top"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = tops.select("_range", group, F.max("_top").over(before).alias("_prefix"))
    joined = _join_ranges(local, prefix, group)
    return joined.select(*df.columns, F.greatest(F.col("_local"), F.col("_prefix")).alias(out))
