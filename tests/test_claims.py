"""Ids of captured entries stay unique after purges and between runs at the same time."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tests.conftest import folder
from tillsync.operators import replica
from tillsync.plans import all_tables
from tillsync.sources import read_table
from tillsync.sources.claims import claim_ids

MARKS = "source_id string, last_id long"


def ranges(claimed, new):
    counts = {r["source_id"]: r["count"] for r in new.groupBy("source_id").count().collect()}
    return {r["source_id"]: range(r["last_id"] + 1, r["last_id"] + 1 + counts.get(r["source_id"], 0)) for r in claimed.collect()}


def test_runs_at_once_never_share_an_id(spark):
    claims = os.path.join(tempfile.mkdtemp(prefix="run-claims-"), "claims")
    present = spark.createDataFrame([("a", 10), ("c", 3)], MARKS)
    new = spark.createDataFrame([("a",), ("a",), ("b",)], "source_id string")
    with ThreadPoolExecutor(4) as pool:
        found = [ranges(c, new) for c in pool.map(lambda _: claim_ids(new, present, claims), range(4))]
    assert sorted(i for f in found for i in f["a"]) == list(range(11, 19))
    assert sorted(i for f in found for i in f["b"]) == list(range(1, 5))
    assert all(list(f["c"]) == [] for f in found)


def test_a_replica_takes_changes_captured_after_a_purge(spark):
    root, given = tempfile.mkdtemp(prefix="run-claims-"), folder("sf0.001")
    claims, tables = os.path.join(root, "claims"), os.path.join(root, "tables")
    first = all_tables.capture_tables(spark, given, out_dir=os.path.join(root, "first"), claims_dir=claims)

    # The day's entries reach the replica, then retention removes the whole journal.
    os.mkdir(tables)
    for name in os.listdir(given):
        if name != "outbox.parquet":
            os.symlink(os.path.join(given, name), os.path.join(tables, name))
    read_table(spark, given, "outbox").limit(0).write.parquet(os.path.join(tables, "outbox.parquet"))
    second = all_tables.capture_tables(spark, tables, out_dir=os.path.join(root, "second"), claims_dir=claims)
    assert second.count() == first.count() > 0
    assert second.join(first, ["source_id", "id"], "left_semi").isEmpty()

    def shipped(entries, value):
        return entries.select("source_id", "id", "table_name", F.lit("U").alias("otype"), "key1_val", F.col("key2_val").cast("int").alias("line"), F.create_map(F.lit("V"), F.lit(value)).alias("payload"))

    start = spark.createDataFrame([], "source_id string, table_name string, key1_val string, line int, payload map<string,string>, attributes binary, last_id long")
    rows = replica.apply_shipped(replica.apply_shipped(start, shipped(first, "old")), shipped(second, "new"))
    assert {r["v"] for r in rows.select(F.col("payload")["V"].alias("v")).distinct().collect()} == {"new"}
