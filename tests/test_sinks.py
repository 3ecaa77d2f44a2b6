"""Request sinks and JDBC statements."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from tests.conftest import folder
from tillsync.plans import outbound
from tillsync.schemas import POS_TABLES
from tillsync.sources.jdbc import merge_statements
from tillsync.sources.publish import deliver, publish, read_published


def test_publish_writes_a_folder_per_source_in_order(spark):
    requests = outbound.ordered_store_requests(spark, folder("sf0.001"))
    sink = os.path.join(tempfile.mkdtemp(prefix="run-sink-"), "requests")
    publish(requests, sink)
    written = read_published(spark, sink)
    assert written.count() == requests.count()
    for d in glob.glob(os.path.join(sink, "source_id=*")):
        seqs = []
        for f in sorted(glob.glob(os.path.join(d, "*.json"))):
            with open(f, encoding="utf-8") as fh:
                seqs += [json.loads(line)["seq"] for line in fh]
        assert seqs == sorted(seqs)


def test_deliver_sends_in_id_order_and_keeps_answers(spark):
    requests = outbound.ordered_store_requests(spark, folder("sf0.001"))

    def send(request: str):
        # Answers made up for the test: every store is accepted.
        entry = json.loads(request)["SyncDataOut"]["ID"]
        return "application/json", json.dumps({"error": None, "resultItem": {"STATE": "0", "MSG": entry}})

    out = os.path.join(tempfile.mkdtemp(prefix="run-deliver-"), "responses")
    answers = deliver(requests, send, out)
    rows = answers.collect()
    assert len(rows) == requests.count()
    assert all(json.loads(r["body"])["resultItem"]["MSG"] == str(r["id"]) for r in rows)


def test_merge_statements_cover_each_operation():
    spec = next(s for s in POS_TABLES if s.table == "ticketlines")
    stmts = merge_statements(spec, "APP.TICKETLINES", "APP.TL_STAGE", ["ticket", "line", "units"])
    assert stmts[0].startswith("UPDATE APP.TICKETLINES") and "s.otype IN ('I', 'U')" in stmts[0]
    assert stmts[1].startswith("DELETE FROM APP.TICKETLINES AS t") and "s.otype = 'D'" in stmts[1]
    assert stmts[2].startswith("INSERT INTO APP.TICKETLINES") and "NOT EXISTS" in stmts[2]
    assert "t.line = s.line" in stmts[0]


def test_sync_cycle_stores_then_applies(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tillsync.plans.cycle import sync_cycle
    from tillsync.sources import read_table

    f = folder("sf0.001")

    def send(request: str):
        # A made-up service for the test: stores and applies everything.
        kind = json.loads(request)["syncServiceClientRequestType"]
        state = "0" if kind == "storeSyncOutData" else "1"
        return "application/json", json.dumps({"error": None, "resultItem": {"STATE": state, "MSG": "ok", "APPLIED_DATE": ""}})

    journal = read_table(spark, f, "outbox")
    before = outbound.next_store_batch(spark, f).select("source_id", "id")
    out_dir = tempfile.mkdtemp(prefix="run-cycle-")
    after = sync_cycle(spark, journal, outbound.store_tables(spark, f), read_table(spark, f, "resources"), send,
                       out_dir, dt.datetime(2024, 4, 1), "sync-host-01", budget=500)
    sent = after.join(before, ["source_id", "id"])
    assert sent.count() == before.count() > 0
    assert sent.filter((F.col("status") != 1) | (F.col("attempts") != 2)).count() == 0


def test_tag_source_fails_for_unusable_names(spark):
    import pytest as _pytest

    from tillsync.sources.resources import source_names, tag_source

    content = "id string, source_id string, name string, restype int, content binary"
    # Made-up resource rows for the test: one good name, one empty.
    res = spark.createDataFrame(
        [("r1", "s1", "POS.clientSyncName", 0, bytearray(b"NORTH-1")), ("r2", "s2", "POS.clientSyncName", 0, bytearray(b""))],
        content,
    )
    rows = spark.createDataFrame([("s1", 1), ("s2", 2)], "source_id string, id long")
    names = source_names(res)
    loose = {r["source_id"]: r["pos_name"] for r in tag_source(rows, names, strict=False).collect()}
    assert loose == {"s1": "NORTH-1", "s2": None}
    assert tag_source(rows.filter("source_id = 's1'"), names).first()["pos_name"] == "NORTH-1"
    with _pytest.raises(Exception, match="no usable sync name"):
        tag_source(rows, names).collect()


def test_sync_cycle_polls_until_empty(spark):
    import datetime as dt

    from tillsync.plans.cycle import sync_cycle
    from tillsync.sources import read_table

    f = folder("sf0.001")
    server_dir = tempfile.mkdtemp(prefix="run-server-")

    def send(request: str):
        # A made-up service for the test: two new products per source, then
        # nothing. It counts polls in files, as senders run in worker processes.
        import uuid

        body = json.loads(request)
        kind, who = body["syncServiceClientRequestType"], body["POS_Name"]
        if kind == "getSyncIncData":
            seen = os.path.join(server_dir, who.strip() or "blank")
            os.makedirs(seen, exist_ok=True)
            n = len(os.listdir(seen))
            open(os.path.join(seen, uuid.uuid4().hex), "w").close()
            if n < 2:
                item = {"CHID": f"{who}-{n}", "TABLENAME": "APP.PRODUCTS", "KEYNAME": "ID", "KEYVAL": f"new-{n}",
                        "CRDATE": "2024-03-31 10:00:00", "VALUES": {"NAME": f"item {n}", "PRICESELL": "1.50"}}
                return "application/json", json.dumps({"error": None, "item": item})
            return "application/json", json.dumps({"error": None, "item": None})
        state = "0" if kind == "storeSyncOutData" else "1"
        return "application/json", json.dumps({"error": None, "resultItem": {"STATE": state, "MSG": "ok"}})

    out_dir = tempfile.mkdtemp(prefix="run-cycle-")
    sync_cycle(spark, read_table(spark, f, "outbox"), outbound.store_tables(spark, f), read_table(spark, f, "resources"),
               send, out_dir, dt.datetime(2024, 4, 1), "sync-host-01", budget=20,
               inbox_df=read_table(spark, f, "inbox"), products=read_table(spark, f, "products"))
    named = outbound.source_names(spark, f).filter("problem IS NULL").count()
    polls = spark.read.parquet(os.path.join(out_dir, "poll_responses"))
    assert polls.count() == 3 * named
    products = read_table(spark, out_dir, "products")
    assert products.filter("id IN ('new-0', 'new-1') AND pricesell = 1.5").count() == 2 * named
    marked = read_table(spark, out_dir, "inbox").filter("msg = 'Data applied.'")
    assert marked.count() == 2 * named


def test_latest_change_per_key_is_staged(spark):
    from tillsync.sources.jdbc import latest_per_key

    ch = spark.createDataFrame(
        [("t1", 0, "U", 5, 1.0), ("t1", 0, "D", 9, None), ("t1", 1, "I", 3, 2.0), ("t1", 1, "U", 4, 2.5)],
        "ticket string, line int, otype string, id long, units double",
    )
    got = {(r["ticket"], r["line"]): (r["otype"], r["units"]) for r in latest_per_key(ch, ["ticket", "line"], "id").collect()}
    assert got == {("t1", 0): ("D", None), ("t1", 1): ("U", 2.5)}


def test_merge_statements_upsert_and_delete_when_run():
    import duckdb

    spec = next(s for s in POS_TABLES if s.table == "ticketlines")
    con = duckdb.connect()
    con.execute("CREATE TABLE tl (ticket VARCHAR, line INTEGER, units DOUBLE)")
    con.execute("INSERT INTO tl VALUES ('t1', 0, 1.0), ('t1', 1, 2.0), ('t2', 0, 3.0)")
    con.execute("CREATE TABLE st (ticket VARCHAR, line INTEGER, units DOUBLE, otype VARCHAR)")
    con.execute("INSERT INTO st VALUES ('t1', 0, 9.0, 'U'), ('t1', 1, NULL, 'D'), ('t3', 0, 4.0, 'I'), ('t2', 0, 5.0, 'I')")
    for statement in merge_statements(spec, "tl", "st", ["ticket", "line", "units"]):
        con.execute(statement)
    assert sorted(con.execute("SELECT * FROM tl").fetchall()) == [("t1", 0, 9.0), ("t2", 0, 5.0), ("t3", 0, 4.0)]
