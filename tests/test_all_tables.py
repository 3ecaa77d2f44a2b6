"""Replication of every tracked table, and delivery that repeats a failed queue head."""

from __future__ import annotations

import itertools
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsync.operators import replica
from tillsync.plans import all_tables
from tillsync.schemas import POS_STORE_TABLES
from tillsync.sources import read_table
from tillsync.sources.publish import deliver_queue

KEY = ["source_id", "table_name", "key1_val", "line"]
CHANGE = "source_id string, id long, table_name string, otype string, key1_val string, line int, payload map<string,string>"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replica_has_the_source_rows_but_for_the_writes_of_the_sync(spark, scale):
    path, out = folder(scale), tempfile.mkdtemp(prefix="run-replicate-")
    found = all_tables.replicate_tables(spark, path, out_dir=os.path.join(out, "run"))
    rows = {tuple(r[c] for c in KEY): r for r in found.collect()}
    assert len(rows) == found.count() > 0
    captured = {(r["source_id"], r["table_name"], r["key1_val"], r["line"]): r["otype"]
                for r in read_table(spark, os.path.join(out, "run"), "shipped").collect()}
    expected, attributes = {}, {}
    for spec in POS_STORE_TABLES:
        before = replica.as_replica(all_tables.earlier(spark, path, spec.table), spec).collect()
        now = replica.as_replica(read_table(spark, path, spec.table), spec).collect()
        for r in before:
            attributes[tuple(r[c] for c in KEY)] = r["attributes"]
        expected |= {k: r["payload"] for r in before if (k := tuple(r[c] for c in KEY)) not in captured}
        expected |= {k: r["payload"] for r in now if captured.get(k := tuple(r[c] for c in KEY)) in ("I", "U")}
    assert {k: r["payload"] for k, r in rows.items()} == expected
    assert all(r["attributes"] == attributes.get(k) for k, r in rows.items())
    journal = read_table(spark, os.path.join(out, "run", "acknowledged"), "outbox")
    assert journal.join(read_table(spark, os.path.join(out, "run"), "new_entries"), ["source_id", "id"], "left_semi").filter("status = 1").count() == len(captured)


def test_shipped_changes_give_one_replica_in_any_order(spark):
    # Made-up rows for the test: one updated, one deleted and entered again, one deleted, one new.
    start = spark.createDataFrame(
        [("s", "T", k, None, {"A": "0"}, bytearray(b"x"), None) for k in ("updated", "again", "gone", "same")],
        "source_id string, table_name string, key1_val string, line int, payload map<string,string>, attributes binary, last_id long",
    )
    changes = [(5, "U", "updated", {"A": None}), (3, "U", "updated", {"A": "old"}), (6, "D", "again", None), (7, "I", "again", {"A": ""}),
               (4, "U", "gone", {"A": "1"}), (8, "D", "gone", None), (9, "I", "new", {"A": "2"}), (10, "U", "same", None)]
    frames = [spark.createDataFrame([("s", i, "T", o, k, None, p) for i, o, k, p in part], CHANGE) for part in (changes[::2], changes[1::2])]
    expected = {"updated": ({"A": None}, b"x"), "again": ({"A": ""}, None), "new": ({"A": "2"}, None), "same": ({"A": "0"}, b"x")}
    whole = frames[0].union(frames[1])
    for batches in [*itertools.permutations(frames), [whole], [whole, frames[0]]]:
        rows = start
        for batch in batches:
            rows = replica.apply_shipped(rows, batch)
        got = {r["key1_val"]: (r["payload"], r["attributes"] and bytes(r["attributes"])) for r in rows.filter("payload is not null").collect()}
        assert got == expected


def test_a_failed_head_is_repeated_and_a_dead_receiver_is_left_alone(spark):
    requests = spark.createDataFrame(
        [(s, i, i * 10, json.dumps([s, i])) for s in ("dead", "flaky", "fine") for i in range(1, 5)], "source_id string, seq long, id long, request string"
    )
    seen = set()

    def send(request: str):
        # A made-up receiver for the test: one store is cut off, one gets an error on each first request.
        source, _ = json.loads(request)
        if source == "dead":
            raise ConnectionError("refused")
        if source == "flaky" and request not in seen:
            seen.add(request)
            return "application/json", '{"error": "busy"}'
        return "application/json", '{"error": null, "resultItem": {"STATE": "1"}}'

    out = os.path.join(tempfile.mkdtemp(prefix="run-queue-"), "answers")
    log = deliver_queue(requests, send, out, "apply", 7, 2).groupBy("source_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("attempt_no", "id"))), lambda x: x.id).alias("ids"))
    assert {r["source_id"]: r["ids"] for r in log.collect()} == {
        "dead": [10, 10], "flaky": [10, 10, 20, 20, 30, 30, 40], "fine": [10, 20, 30, 40]}
