"""Digests of ranges of a snapshot, so that the next capture joins only what changed.

A row's place is a hash of its key, and a range is all places that begin with the same
``depth`` bits. Digests are sums over rows, so those of a range are the sums of its two
halves: the table of the finest ranges stands for the whole tree above it, and snapshots
that were digested at different depths are compared at the lesser one.

Two ranges with different rows have equal digests about once in 2^64 cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.operators.capture import compare_snapshots
from tillsync.schemas import TableSpec

#: Rows that a range of the finest level holds on average.
RANGE_ROWS = 64
LOW_BITS = 0xFFFFFFFF


def depth_for(rows: int) -> int:
    """The depth at which ranges of a table with so many rows hold about ``RANGE_ROWS``."""
    return max(0, (rows // RANGE_ROWS).bit_length() - 1)


def _range(spec: TableSpec, depth: int) -> Column:
    place = F.xxhash64("source_id", *spec.key_columns)
    return F.shiftrightunsigned(F.shiftrightunsigned(place, 1), 63 - depth)


def digest_ranges(snapshot: DataFrame, spec: TableSpec, depth: int | None = None) -> DataFrame:
    """``depth``, ``range``, ``rows`` and two sums over the hashes of its rows, for each range
    that has rows. Only these few numbers of a row are shuffled."""
    depth = depth_for(snapshot.count()) if depth is None else depth
    columns = sorted(snapshot.columns)
    # The hash function passes over NULL, so it is told where they are.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    rows = snapshot.select(_range(spec, depth).alias("range"), F.xxhash64(nulls, *columns).alias("_hash"))
    low, high = F.col("_hash").bitwiseAND(LOW_BITS), F.shiftrightunsigned("_hash", 32)
    digests = rows.groupBy("range").agg(F.count("*").alias("rows"), F.sum(low).alias("low"), F.sum(high).alias("high"))
    return digests.select(F.lit(depth).alias("depth"), "range", "rows", "low", "high")


def changed_ranges(before: DataFrame, after: DataFrame) -> tuple[int, DataFrame]:
    """The ranges whose digests differ, and the depth they are meant at."""
    depths = [d.agg(F.min("depth")).first()[0] for d in (before, after)]
    depth = min((d for d in depths if d is not None), default=0)

    def at_depth(digests: DataFrame, sign: int) -> DataFrame:
        up = F.expr(f"shiftrightunsigned(range, depth - {depth})")
        return digests.select(up.alias("range"), *[(F.col(c) * sign).alias(c) for c in ("rows", "low", "high")])

    both = at_depth(before, 1).unionByName(at_depth(after, -1)).groupBy("range")
    sums = both.agg(*[F.sum(c).alias(c) for c in ("rows", "low", "high")])
    return depth, sums.filter("rows != 0 or low != 0 or high != 0").select("range")


def rows_in(snapshot: DataFrame, spec: TableSpec, depth: int, ranges: DataFrame) -> DataFrame:
    """The rows of a snapshot that lie in ``ranges``."""
    placed = snapshot.withColumn("_range", _range(spec, depth))
    return placed.join(ranges.select(F.col("range").alias("_range")), "_range", "left_semi").select(*snapshot.columns)


def compare_digested(before: DataFrame, after: DataFrame, before_digests: DataFrame, after_digests: DataFrame, spec: TableSpec) -> DataFrame:
    """The changes that :func:`compare_snapshots` finds, from the ranges whose digests differ.
    Rows that repeat a key within a snapshot must be alike."""
    depth, ranges = changed_ranges(before_digests, after_digests)
    return compare_snapshots(rows_in(before, spec, depth, ranges), rows_in(after, spec, depth, ranges), spec)
