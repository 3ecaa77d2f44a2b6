"""Captures that join only the ranges of a snapshot whose digests differ."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, folder, rows_of_spark
from tillsync.operators import digests
from tillsync.operators.capture import compare_snapshots
from tillsync.plans import capture
from tillsync.sources import read_table, table_path

LINES = capture.LINES
COLUMNS = ["source_id", "ticket", "line", "otype"]


@pytest.mark.parametrize("depths", [(None, None), (0, 5), (9, 6)])
def test_same_changes_as_a_whole_comparison(spark, depths):
    before, after = read_table(spark, folder("sf0.01"), "ticketlines_prev"), read_table(spark, folder("sf0.01"), "ticketlines")
    kept = [digests.digest_ranges(t, LINES, d) for t, d in zip((before, after), depths, strict=True)]
    found = digests.compare_digested(before, after, *kept, LINES)
    expected = compare_snapshots(before, after, LINES)
    assert expected.count() > 0
    assert_same_rows(rows_of_spark(found, COLUMNS), rows_of_spark(expected, COLUMNS))


def test_only_changed_ranges_are_joined(spark):
    before = read_table(spark, folder("sf0.01"), "ticketlines").dropDuplicates(["source_id", "ticket", "line"])
    first = before.orderBy("source_id", "ticket", "line").first()
    one = (F.col("source_id") == first.source_id) & (F.col("ticket") == first.ticket) & (F.col("line") == first.line)
    after = before.withColumn("units", F.when(one, F.col("units") + 1).otherwise(F.col("units")))
    depth, ranges = digests.changed_ranges(digests.digest_ranges(before, LINES), digests.digest_ranges(after, LINES))
    assert ranges.count() == 1
    assert 0 < digests.rows_in(before, LINES, depth, ranges).count() < 4 * digests.RANGE_ROWS


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    schema = "source_id string, ticket string, line int, a string, b string"
    before = spark.createDataFrame([("s", "t", 1, "x", None), ("s", "t", 2, None, None)], schema)
    after = spark.createDataFrame([("s", "t", 1, None, "x"), ("s", "t", 2, None, None)], schema)
    found = digests.compare_digested(before, after, digests.digest_ranges(before, LINES), digests.digest_ranges(after, LINES), LINES)
    assert [tuple(r) for r in found.select("line", "otype").collect()] == [(1, "U")]


def test_empty_snapshots(spark):
    full = spark.createDataFrame([("s", "t", 1, 2.0)], "source_id string, ticket string, line int, units double")
    none = full.limit(0)
    for before, after, expected in ((none, none, []), (none, full, ["I"]), (full, none, ["D"])):
        found = digests.compare_digested(before, after, digests.digest_ranges(before, LINES), digests.digest_ranges(after, LINES), LINES)
        assert [r.otype for r in found.collect()] == expected


def test_captures_that_follow_each_other(spark):
    """The second run finds what changed since the first by the digests that it left."""
    f, root = folder("sf0.001"), tempfile.mkdtemp(prefix="run-digests-")
    old, new = table_path(f, "ticketlines_prev"), table_path(f, "ticketlines")
    first, second, plain = (os.path.join(root, name) for name in ("first", "second", "plain"))
    capture.run_capture(spark, table_path(f, "outbox"), old, old, first, keep_digests=True)
    capture.run_capture(spark, table_path(first, "outbox"), old, new, second, digests_path=table_path(first, "ticketline_digests"))
    capture.run_capture(spark, table_path(first, "outbox"), old, new, plain)
    columns = ["source_id", "id", "otype", "key1_val", "key2_val"]
    found, expected = (rows_of_spark(read_table(spark, d, "outbox"), columns) for d in (second, plain))
    assert len(found) > read_table(spark, first, "outbox").count()
    assert_same_rows(found, expected)
