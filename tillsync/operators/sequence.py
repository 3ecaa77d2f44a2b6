"""Ordered computations per source that do not put a whole source in one task.

A flagship store may hold a third of all journal rows, so a window partitioned
only by ``source_id`` would run that third in a single task. The helpers here
split each group into ranges of the ordering key, work inside each range with a
bounded window, and carry what a range needs from the ranges before it through a
small per-range summary (one row per group and range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.functions.keys import per_source
from tillsync.sources.storage import cut_lineage

# Rows of one group handled by one window partition at most (ids are unique per
# source, so an id range of this width holds at most this many entries).
DEFAULT_RANGE_WIDTH = 1 << 16


def running_max(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value: Column,
    out_col: str,
    inclusive: bool = True,
    range_width: int = DEFAULT_RANGE_WIDTH,
    adaptive: bool = False,
) -> DataFrame:
    """Add ``out_col``: the largest ``value`` over the rows of the same group whose
    integer ``order_col`` is smaller (or equal, when ``inclusive``); NULLs ignored.

    ``order_col`` must be unique within a group. Work is split into ranges of
    ``range_width`` consecutive order values. With ``adaptive`` each group gets
    its own width, about the square root of its span (at least 1,024), from a
    small per-group table: then both the windows inside ranges and the window
    over a group's ranges hold about that many rows, whatever the group's size.
    """
    base = df.withColumn("_val", value)
    if adaptive:
        span = base.groupBy(*group_cols).agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"))
        width = F.greatest(F.lit(1024), F.ceil(F.sqrt(F.col("_hi") - F.col("_lo") + 1))).cast("long")
        base = base.join(per_source(span.select(*group_cols, "_lo", width.alias("_w"))), group_cols)
        rng = F.floor((F.col(order_col) - F.col("_lo")) / F.col("_w")).cast("long")
    else:
        rng = F.floor(F.col(order_col) / F.lit(range_width)).cast("long")
    base = base.withColumn("_rng", rng)
    # Inside each range, a bounded window.
    upper = 0 if inclusive else -1
    inside = Window.partitionBy(*group_cols, "_rng").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upper)
    local = base.withColumn("_local", F.max("_val").over(inside))
    # What each range hands to the ranges after it, read from the same windowed
    # rows, so the input is computed and shuffled once.
    per_range = local.groupBy(*group_cols, "_rng").agg(F.max("_val").alias("_range_max"))
    before = Window.partitionBy(*group_cols).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(*group_cols, "_rng", F.max("_range_max").over(before).alias("_carry"))
    out = (
        local.join(carry, [*group_cols, "_rng"], "left")
        .withColumn(out_col, F.greatest("_local", "_carry"))
        .drop("_val", "_rng", "_local", "_carry")
    )
    return out.drop("_lo", "_w") if adaptive else out


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    out_col: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 1, 2, ... per group in the order of ``order_cols``, which must
    be unique within a group.

    The rows are range-partitioned on (group, order), so a huge group spreads over
    many partitions. Each partition numbers its rows locally and a per-partition
    count (one row per group and partition) gives the offset to add. The ranged
    frame is checkpointed, so both passes see the same partitions even if a task
    is retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df
    order_names = []
    for i, c in enumerate(order_cols):
        name = f"_o{i}"
        keyed = keyed.withColumn(name, c)
        order_names.append(name)
    ranged = keyed.repartitionByRange(n, *group_cols, *order_names).withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_part").orderBy(*order_names)
    return (
        ranged.withColumn("_local", F.row_number().over(local))
        .join(offsets, [*group_cols, "_part"], "left")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset", *order_names)
    )
