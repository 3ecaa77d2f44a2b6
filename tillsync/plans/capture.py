"""Capture jobs on ticket lines: compare yesterday's and today's snapshots, turn
the net changes into journal entries and number them after the journal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions.keys import line_key, per_source
from tillsync.operators import capture, digests
from tillsync.schemas import OUTBOX_COLUMNS, POS_TABLES
from tillsync.sources import read_table
from tillsync.sources.tables import table_path
from tillsync.sources.storage import new_run_dir, write_table, written

NOW = dt.datetime(2024, 4, 1)
LINES = next(s for s in POS_TABLES if s.table == "ticketlines")
TICKETS = next(s for s in POS_TABLES if s.table == "tickets")
MIN_TICKETID = 100
#: Database login that the sync itself writes with.
SYNC_LOGIN = "APPSYNCSRV"

ENTRY_COLUMNS = [c for c in OUTBOX_COLUMNS if c != "id"]


def _snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "ticketlines_prev"), read_table(spark, folder, "ticketlines")


def capture_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines present now and absent from the previous snapshot."""
    return capture.capture_inserts(*_snapshots(spark, folder), LINES)


def capture_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines in both snapshots whose non-key values changed."""
    return capture.capture_updates(*_snapshots(spark, folder), LINES)


def capture_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines of the previous snapshot that are gone now."""
    return capture.capture_deletes(*_snapshots(spark, folder), LINES)


def _entries(before: DataFrame, after: DataFrame, now: dt.datetime) -> DataFrame:
    return capture.to_journal(capture.compare_snapshots(before, after, LINES), LINES, now)


def journal_entries(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    """Captured ticket-line changes as journal entries, not yet numbered."""
    return _entries(*_snapshots(spark, folder), now).select(*ENTRY_COLUMNS)


def append_journal(spark: SparkSession, folder: str, now: dt.datetime = NOW, out_dir: str | None = None) -> DataFrame:
    """The journal with the captured entries appended and numbered, written as a new version."""
    new = _entries(*_snapshots(spark, folder), now)
    journal = capture.append_journal(read_table(spark, folder, "outbox"), new)
    return written(journal, out_dir or new_run_dir(spark, "append_journal"), "outbox")


def capture_ticketlines(spark: SparkSession, folder: str, now: dt.datetime = NOW, out_dir: str | None = None) -> DataFrame:
    """The numbered entries of one capture run, which also writes the journal with them
    appended and the new high-water marks to ``out_dir`` (by default a new folder)."""
    out_dir = out_dir or new_run_dir(spark, "capture_ticketlines")
    paths = (table_path(folder, name) for name in ("outbox", "ticketlines_prev", "ticketlines"))
    run_capture(spark, *paths, out_dir, now=now)
    marks = capture.high_water_marks(read_table(spark, folder, "outbox")).select("source_id", "last_id")
    appended = read_table(spark, out_dir, "outbox").join(per_source(marks), "source_id", "left")
    return appended.filter(F.col("last_id").isNull() | (F.col("id") > F.col("last_id"))).select(
        "source_id", "id", "table_name", "otype", "key1_name", "key1_val", "key2_name", "key2_val",
        "created_at", "status", "attempts",
    )


def run_capture(
    spark: SparkSession, journal_path: str, before_path: str, after_path: str, out_dir: str,
    marks_path: str | None = None, now: dt.datetime = NOW, digests_path: str | None = None, keep_digests: bool = False,
) -> str:
    """Run a capture for good: read both snapshots with their own schemas, append
    the entries to the journal and write the new journal and the high-water marks
    (which outlive purges, so ids are never reused) under ``out_dir``.

    ``keep_digests`` also writes ``ticketline_digests`` of the later snapshot there. The next
    run takes them as ``digests_path`` and joins only ranges of lines that changed."""
    journal = spark.read.parquet(journal_path)
    before, after = spark.read.parquet(before_path), spark.read.parquet(after_path)
    if keep_digests or digests_path:
        kept = written(digests.digest_ranges(after, LINES), out_dir, "ticketline_digests")
    if digests_path:
        changes = digests.compare_digested(before, after, spark.read.parquet(digests_path), kept, LINES)
        new = capture.to_journal(changes, LINES, now)
    else:
        new = _entries(before, after, now)
    marks = capture.high_water_marks(journal).select("source_id", "last_id")
    if marks_path is not None:
        marks = marks.unionByName(spark.read.parquet(marks_path).select("source_id", "last_id")).groupBy(
            "source_id"
        ).agg(F.max("last_id").alias("last_id"))
    out = capture.append_journal(journal, new, marks)
    write_table(out, out_dir, "outbox")
    appended = read_table(spark, out_dir, "outbox")
    write_table(
        capture.high_water_marks(appended).select("source_id", "last_id").unionByName(marks)
        .groupBy("source_id").agg(F.max("last_id").alias("last_id")),
        out_dir,
        "high_water_marks",
    )
    return out_dir


def suppress_echo(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-line changes without the sync's own: those that the log of row writes
    shows to come from applying or purging under the sync login."""
    changes = _entries(*_snapshots(spark, folder), NOW).withColumn("line", line_key(F.col("key2_val")))
    kept = capture.drop_logged_writes(changes, read_table(spark, folder, "writes"), SYNC_LOGIN)
    return kept.select("source_id", F.col("key1_val").alias("ticket"), "line", "otype")


def backfill_ticket_entries(
    spark: SparkSession, folder: str, min_ticketid: int = MIN_TICKETID, now: dt.datetime = NOW
) -> DataFrame:
    """Insert entries for existing tickets above ``min_ticketid`` that have a receipt."""
    e = capture.backfill(
        read_table(spark, folder, "tickets"),
        read_table(spark, folder, "receipts"),
        TICKETS,
        now,
        predicate=F.col("ticketid") > min_ticketid,
        keep=("ticketid",),
    )
    return e.select("source_id", "key1_val", "ticketid", "table_name", "otype", "key1_name", "created_at", "attempts", "status")


_CHANGES_CTE = """
ch AS (
  SELECT a.source_id, a.ticket, a.line, 'I' AS otype FROM ticketlines a
    WHERE NOT EXISTS (SELECT 1 FROM ticketlines_prev b WHERE b.source_id = a.source_id AND b.ticket = a.ticket AND b.line = a.line)
  UNION ALL
  SELECT a.source_id, a.ticket, a.line, 'U' FROM ticketlines a JOIN ticketlines_prev b
    ON b.source_id = a.source_id AND b.ticket = a.ticket AND b.line = a.line
    WHERE (a.product, a.attributesetinstance_id, a.units, a.price, a.taxid, a.attributes)
          IS DISTINCT FROM (b.product, b.attributesetinstance_id, b.units, b.price, b.taxid, b.attributes)
  UNION ALL
  SELECT b.source_id, b.ticket, b.line, 'D' FROM ticketlines_prev b
    WHERE NOT EXISTS (SELECT 1 FROM ticketlines a WHERE b.source_id = a.source_id AND b.ticket = a.ticket AND b.line = a.line))
"""

_ENTRY_SELECT = """
SELECT source_id, 'APP.TICKETLINES' AS table_name, otype, 'TICKET' AS key1_name, ticket AS key1_val,
       'LINE' AS key2_name, CAST(line AS VARCHAR) AS key2_val, TIMESTAMP '2024-04-01 00:00:00' AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS INTEGER) AS status, 0 AS attempts,
       CAST(NULL AS TIMESTAMP) AS applied_at, CAST(NULL AS VARCHAR) AS msg
"""

_NUMBERED_CTE = """,
m AS (SELECT source_id, max(id) AS last_id FROM outbox GROUP BY source_id),
n AS (SELECT ch.*, coalesce(m.last_id, 0) + row_number() OVER (PARTITION BY ch.source_id
        ORDER BY CASE otype WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END, ticket, line) AS id
      FROM ch LEFT JOIN m USING (source_id))
"""

# Ticket lines inserted between the snapshots.
INSERTED_LINES_SQL = "WITH " + _CHANGES_CTE + "SELECT source_id, ticket, line FROM ch WHERE otype = 'I'"

# Ticket lines updated between the snapshots.
UPDATED_LINES_SQL = "WITH " + _CHANGES_CTE + "SELECT source_id, ticket, line FROM ch WHERE otype = 'U'"

# Ticket lines deleted between the snapshots.
DELETED_LINES_SQL = "WITH " + _CHANGES_CTE + "SELECT source_id, ticket, line FROM ch WHERE otype = 'D'"

# Captured changes as unnumbered journal entries.
LINE_ENTRIES_SQL = "WITH " + _CHANGES_CTE + _ENTRY_SELECT + " FROM ch"

# The journal with the captured entries appended.
APPENDED_JOURNAL_SQL = (
    "WITH " + _CHANGES_CTE + _NUMBERED_CTE
    + """
SELECT source_id, id, table_name, otype, key1_name, key1_val, key2_name, key2_val, created_at, updated_at,
       status, attempts, applied_at, msg FROM (SELECT DISTINCT ON (source_id, id) * FROM outbox)
UNION ALL
SELECT source_id, id, 'APP.TICKETLINES', otype, 'TICKET', ticket, 'LINE', CAST(line AS VARCHAR),
       TIMESTAMP '2024-04-01 00:00:00', NULL, NULL, 0, NULL, NULL FROM n
"""
)

# The numbered entries of one capture run.
NUMBERED_LINE_ENTRIES_SQL = (
    "WITH " + _CHANGES_CTE + _NUMBERED_CTE
    + """
SELECT source_id, id, 'APP.TICKETLINES' AS table_name, otype, 'TICKET' AS key1_name, ticket AS key1_val,
       'LINE' AS key2_name, CAST(line AS VARCHAR) AS key2_val, TIMESTAMP '2024-04-01 00:00:00' AS created_at,
       CAST(NULL AS INTEGER) AS status, 0 AS attempts FROM n
"""
)

# Insert entries for tickets above number 100 that have a receipt.
BACKFILL_SQL = """
SELECT t.source_id, t.id AS key1_val, t.ticketid, 'APP.TICKETS' AS table_name, 'I' AS otype, 'ID' AS key1_name,
       TIMESTAMP '2024-04-01 00:00:00' AS created_at, 0 AS attempts, CAST(NULL AS INTEGER) AS status
FROM tickets t WHERE t.ticketid > 100 AND EXISTS (SELECT 1 FROM receipts r WHERE r.source_id = t.source_id AND r.id = t.id)
"""


# Per written row: whether its last write is a delete by the sync login, and whether all are that login's.
LOGGED_WRITES_CTE = """
w AS (SELECT source_id, table_name, key1_val, line, arg_max(upper(login) = 'APPSYNCSRV' AND otype = 'D', seq) AS purged,
             bool_and(upper(login) = 'APPSYNCSRV') AS own FROM writes GROUP BY ALL)
"""

# Captured ticket-line changes without the sync's own.
SUPPRESSED_CHANGES_SQL = "WITH " + _CHANGES_CTE + "," + LOGGED_WRITES_CTE + """
SELECT ch.* FROM ch LEFT JOIN w ON w.source_id = ch.source_id AND w.table_name = 'APP.TICKETLINES'
  AND w.key1_val = ch.ticket AND w.line = ch.line
WHERE NOT coalesce(CASE ch.otype WHEN 'D' THEN w.purged ELSE w.own END, false)
"""
