"""Worked cases of the sync rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.functions.text import double_text, timestamp_text
from tillsync.operators import capture, payloads, replica
from tillsync.schemas import OUTBOX_SCHEMA, RESPONSES_SCHEMA, TableSpec

TS = dt.datetime


def _outcomes(spark, pattern: str):
    rows = [("s1", "store", i + 1, i + 1, c == "+") for i, c in enumerate(pattern)]
    return spark.createDataFrame(rows, "source_id string, phase string, attempt_no long, id long, ok boolean")


def _responses(spark, bodies, phase):
    rows = [("s1", phase, i + 1, 100 + i, TS(2024, 3, 1), ct, b) for i, (ct, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


# Answers made up for the test, one per rule of the acknowledgement table,
# including deliberately broken ones (HTML, empty, truncated JSON).
ANSWERS = [
    ("text/html", "<html>502</html>"),
    ("application/json", ""),
    ("application/json", '{"error": "", "resultItem": null}'),
    ("application/json", '{"error": "lock timeout"}'),
    ("application/json", '{"error": null, "resultItem": null}'),
    ("application/json", '{"error": null, "resultItem": {"MSG": "no state"}}'),
    ("application/json", '{"error": null, "resultItem": {"STATE": "0", "APPLIED_DATE": ""}}'),
    ("application/json;charset=UTF-8", '{"error": null, "resultItem": {"STATE": "1", "MSG": "ok", "APPLIED_DATE": "2024-03-01 10:00:00.5"}}'),
    ("application/json", '{"error": null, "resultItem": {"STATE": "2", "MSG": "odd"}}'),
    ("application/json", '{"error": null, "resultItem": {"STATE": 1, "MSG": "number"}}'),
    ("application/json", '{"error": null, "resultItem": {"STATE": "1", "APPLIED_DATE": "yesterday"}}'),
    ("application/json", '{"error": null, "resultItem": {"STATE": "0", "MSG": "trunc'),
]


def _journal(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(["id", "table_name", "otype", "key1_name", "key1_val", "key2_name", "key2_val", "status", "updated_at"], r))
        full.append(("s1", d["id"], d["table_name"], d["otype"], d["key1_name"], d["key1_val"], d["key2_name"], d["key2_val"],
                     TS(2024, 1, 1), d["updated_at"], d["status"], 0, None, None))
    return spark.createDataFrame(full, OUTBOX_SCHEMA)


LINES = TableSpec("APP.TICKETLINES", "ticketlines", (("TICKET", "ticket"), ("LINE", "line")))


def test_capture_and_payload_golden_case(spark):
    schema = "ticket string, line int, source_id string, note string, attributes binary"
    before = spark.createDataFrame([("t1", 0, "s1", None, None), ("t1", 1, "s1", "x", None), ("t1", 2, "s1", "y", None)], schema)
    after = spark.createDataFrame([("t1", 0, "s1", None, None), ("t1", 1, "s1", None, None), ("t2", 0, "s1", "z", bytearray(b"<p/>"))], schema)
    ch = {(r["ticket"], r["line"]): r["otype"] for r in capture.compare_snapshots(before, after, LINES).collect()}
    assert ch == {("t1", 1): "U", ("t1", 2): "D", ("t2", 0): "I"}
    entries = capture.to_journal(capture.compare_snapshots(before, after, LINES), LINES, TS(2024, 4, 1))
    numbered = capture.append_journal(spark.createDataFrame([], OUTBOX_SCHEMA), entries)
    got = {(r["otype"], r["key1_val"], r["key2_val"]): r["id"] for r in numbered.collect()}
    assert got == {("I", "t2", "0"): 1, ("U", "t1", "1"): 2, ("D", "t1", "2"): 3}
    h = {r["id"]: (r["row_found"], dict(r["payload"])) for r in payloads.hydrate(numbered, {"ticketlines": after}, (LINES,)).collect()}
    assert h[1] == (True, {"TICKET": "t2", "LINE": "0", "NOTE": "z"})
    assert h[2] == (True, {"TICKET": "t1", "LINE": "1", "NOTE": ""})
    assert h[3] == (False, {})


def test_apply_staged_turns_before_into_after(spark):
    schema = "ticket string, line int, source_id string, note string"
    before = spark.createDataFrame([("t1", 0, "s1", "a"), ("t1", 1, "s1", "b"), ("t1", 2, "s1", None)], schema)
    after = spark.createDataFrame([("t1", 0, "s1", "a"), ("t1", 1, "s1", None), ("t3", 5, "s1", "n")], schema)
    entries = capture.append_journal(
        spark.createDataFrame([], OUTBOX_SCHEMA), capture.to_journal(capture.compare_snapshots(before, after, LINES), LINES, TS(2024, 4, 1))
    )
    rows, _ = replica.apply_staged(before, after, entries, LINES)
    assert sorted(rows.collect()) == sorted(after.collect())
    again, _ = replica.apply_staged(rows, after, entries, LINES)
    assert sorted(again.collect()) == sorted(after.collect())


def test_text_forms(spark):
    d = spark.createDataFrame([(2.87,), (1.0,), (-3.5,), (12345678.5,), (0.0001,), (None,)], "x double")
    assert [r[0] for r in d.select(double_text(F.col("x"))).collect()] == ["2.87", "1.0", "-3.5", "12345678.5", "0.0001", None]
    t = spark.createDataFrame([(TS(2024, 1, 1, 16, 24, 7, 778000),), (TS(2024, 1, 1, 16, 24, 7),)], T.StructType([T.StructField("t", T.TimestampNTZType())]))
    assert [r[0] for r in t.select(timestamp_text(F.col("t"))).collect()] == ["2024-01-01 16:24:07.778", "2024-01-01 16:24:07.0"]


def test_suppress_echo_drops_the_sync_login_case_blind(spark):
    # Made-up logins for the test; the sync login appears in mixed case.
    ch = spark.createDataFrame(
        [("s1", "t1", 0, "U", "SYNCUSER"), ("s1", "t1", 1, "U", "SyncUser"), ("s1", "t2", 0, "I", "cashier"), ("s1", "t3", 0, "D", None)],
        "source_id string, ticket string, line int, otype string, actor string",
    )
    kept = {(r["ticket"], r["line"]) for r in capture.suppress_echo(ch, "actor", "syncuser").collect()}
    assert kept == {("t2", 0), ("t3", 0)}


def test_changes_the_sync_wrote_itself_are_dropped_by_the_write_log(spark):
    # Made-up writes for the test.
    changes = spark.createDataFrame(
        [("s1", "T", otype, key, line) for otype, key, line in [
            ("D", "purged", 0), ("D", "purged then voided", 0), ("U", "applied", None), ("U", "applied and edited", None), ("I", "unlogged", 1)]],
        "source_id string, table_name string, otype string, key1_val string, line int",
    )
    writes = spark.createDataFrame(
        [("s1", seq, login, "T", otype, key, line) for seq, login, otype, key, line in [
            (1, "till", "U", "purged", 0), (2, "Sync", "D", "purged", 0), (2, "Sync", "D", "purged", 0),
            (3, "SYNC", "D", "purged then voided", 0), (4, "till", "D", "purged then voided", 0),
            (5, "sync", "U", "applied", None), (6, "sync", "U", "applied and edited", None), (7, "till", "U", "applied and edited", None)]],
        "source_id string, seq long, login string, table_name string, otype string, key1_val string, line int",
    )
    kept = capture.drop_logged_writes(changes, writes, "sync")
    assert {r["key1_val"] for r in kept.collect()} == {"purged then voided", "applied and edited", "unlogged"}
