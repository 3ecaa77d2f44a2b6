"""The streamed cycle against a plain loop over the same entries. The service and its answers
are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tillsync.plans.outbound import source_names, store_tables
from tillsync.sources import read_table
from tillsync.streaming import cycle

NOW = dt.datetime(2024, 4, 1)


class Service:
    """Refuses every third entry once per phase, never applies ids that end in 7, and has one
    change for each store."""

    def __init__(self):
        self.seen = set()

    def __call__(self, request):
        body = json.loads(request)
        kind, store = body["syncServiceClientRequestType"], body["POS_Name"]
        entry = int(body["SyncDataOut"]["ID"]) if "SyncDataOut" in body else None
        again = (kind, store, entry) in self.seen
        self.seen.add((kind, store, entry))
        if entry is None:
            item = {"CHID": f"C-{store}", "TABLENAME": "APP.PRODUCTS", "KEYNAME": "ID", "KEYVAL": "new", "VALUES": {"NAME": "Tea"}}
            return "application/json", json.dumps({"error": None, "item": None if again else item})
        if kind.startswith("store"):
            return "application/json", json.dumps({"error": "busy"} if entry % 3 == 0 and not again else {"resultItem": {"STATE": "0", "MSG": "kept"}})
        return "application/json", json.dumps({"resultItem": {"STATE": "-1" if entry % 10 == 7 else "1", "MSG": "done"}})


def after_loop(journal, named, max_failures):
    """Status and attempts of every entry after a loop that serves each queue's head."""
    entries = {(r["source_id"], r["id"]): [r["status"], r["attempts"]] for r in journal}
    for source in named:
        for phase in ("store", "apply"):
            failures = 0
            for key in sorted(k for k in entries if k[0] == source):
                entry, tried = entries[key], 0
                waits = entry[0] is None if phase == "store" else entry[0] is not None and entry[0] <= 0
                while waits and failures < max_failures:
                    tried += 1
                    entry[1] += 1
                    if phase == "store":
                        entry[0] = None if key[1] % 3 == 0 and tried == 1 else 0
                        waits = entry[0] is None
                    else:
                        entry[0] = -1 if key[1] % 10 == 7 else 1
                        waits = entry[0] <= 0
                    failures = failures + 1 if waits else 0
    return {k: tuple(v) for k, v in entries.items()}


@pytest.fixture(scope="module")
def stores(spark):
    f = folder("sf0.001")
    few = F.col("source_id").isin(*[r["source_id"] for r in read_table(spark, f, "resources").select("source_id").distinct().orderBy("source_id").limit(12).collect()])
    return f, few


def run(spark, stores, root):
    f, few = stores
    out = os.path.join(root, "out")
    cycle.sync_stream(spark, os.path.join(root, "in", "*"), store_tables(spark, f), read_table(spark, f, "resources").filter(few), Service(), out,
                      os.path.join(root, "checkpoint"), "host", budget=100_000, max_files_per_trigger=1)
    return out


def test_cycle_with_a_stop_equals_a_plain_loop(spark, stores):
    f, few = stores
    root = tempfile.mkdtemp(prefix="run-cycle-")
    # Ids that the service never applies would block their queue, which the loop below shows.
    journal = read_table(spark, f, "outbox").filter(few & (F.col("id") % 10 != 7))
    part = F.pmod(F.xxhash64("source_id", "id"), F.lit(2))
    journal.filter(part == 0).coalesce(1).write.parquet(os.path.join(root, "in", "1"))
    run(spark, stores, root)
    journal.coalesce(1).write.parquet(os.path.join(root, "in", "2"))
    out = run(spark, stores, root)

    resources = read_table(spark, f, "resources").filter(few)
    got = cycle.cycle_results(spark, out, resources, read_table(spark, f, "inbox"), read_table(spark, f, "products"), NOW, os.path.join(root, "results"))
    named = [r["source_id"] for r in source_names(spark, f).filter(few & F.col("problem").isNull()).collect()]
    want = after_loop(journal.select("source_id", "id", "status", "attempts").distinct().collect(), named, 10)
    assert {(r["source_id"], r["id"]): (r["status"], r["attempts"]) for r in got.collect()} == want
    inbox = read_table(spark, os.path.join(root, "results"), "inbox").filter("change_id like 'C-%'")
    assert sorted(r["source_id"] for r in inbox.collect()) == sorted(named)
    new = read_table(spark, os.path.join(root, "results"), "products").filter("id = 'new'")
    assert {(r["source_id"], r["name"]) for r in new.collect()} == {(s, "Tea") for s in named}


def test_a_blocked_queue_is_tried_again_after_a_while(spark):
    root = tempfile.mkdtemp(prefix="run-cycle-")
    rows = [("a", None, None, json.dumps({"syncServiceClientRequestType": "poll", "POS_Name": "A"}), None)]
    for i in (6, 7, 8):
        request = [json.dumps({"syncServiceClientRequestType": kind, "POS_Name": "A", "SyncDataOut": {"ID": str(i)}}) for kind in ("store", "apply")]
        rows.append(("a", i, None, *request))
    spark.createDataFrame([*rows, rows[1]], cycle.REQUESTS).write.parquet(os.path.join(root, "requests", "1"))
    answers = os.path.join(root, "answers")
    query = cycle.start_delivery(cycle.read_requests(spark, root), Service(), answers, os.path.join(root, "checkpoint"), 50, 3, retry_seconds=0.5)
    try:
        for _ in range(120):
            time.sleep(1)
            log = spark.read.schema(cycle.RESPONSES_SCHEMA).parquet(answers) if os.path.isdir(answers) else None
            if log is not None and log.filter("phase = 'apply'").count() >= 7:
                break
    finally:
        query.stop()
    tried = [r["id"] for r in log.filter("phase = 'apply'").orderBy("attempt_no").collect()]
    assert tried[:7] == [6, 7, 7, 7, 7, 7, 7]
    assert [r["id"] for r in log.filter("phase = 'store'").orderBy("attempt_no").collect()] == [6, 6, 7, 8]


def test_a_send_function_may_carry_much_data(spark):
    root = tempfile.mkdtemp(prefix="run-cycle-")
    spark.createDataFrame([("a", None, None, "{}", None)], cycle.REQUESTS).write.parquet(os.path.join(root, "requests", "1"))
    # Made up for the test: 3 MB that the function needs for its answer.
    data = "x" * 3_000_000

    def send(request):
        return "application/json", json.dumps({"error": None, "item": None, "size": len(data)})

    answers = os.path.join(root, "answers")
    cycle.start_delivery(cycle.read_requests(spark, root), send, answers, os.path.join(root, "checkpoint"), 50, 3).awaitTermination()
    assert [json.loads(r["body"])["size"] for r in spark.read.parquet(answers).collect()] == [3_000_000]
