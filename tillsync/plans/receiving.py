"""Receiving-side jobs: stage what store requests carried, bring a ticket-line
replica up to date, and the net operation per named row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.operators import replica
from tillsync.operators.capture import compare_snapshots
from tillsync.plans.capture import LINES
from tillsync.sources import read_table
from tillsync.sources.inbound import distinct_attempts
from tillsync.sources.storage import new_run_dir, written


def _sent(spark: SparkSession, folder: str) -> DataFrame:
    """One row per store attempt of the run (the requests that were sent)."""
    r = read_table(spark, folder, "responses").filter(F.col("phase") == "store")
    return distinct_attempts(r).select("source_id", "id")


def stage_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Entries staged by the run's store requests, with the number of sends."""
    return replica.stage_changes(_sent(spark, folder), read_table(spark, folder, "outbox"))


def apply_staged(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ticket-line replica after applying the journal's entries. It and the
    acknowledgements, also those of entries whose row is gone, are written to
    ``out_dir`` (by default a new folder)."""
    rows, acks = replica.apply_staged(
        read_table(spark, folder, "ticketlines_prev"),
        read_table(spark, folder, "ticketlines"),
        read_table(spark, folder, "outbox"),
        LINES,
    )
    out_dir = out_dir or new_run_dir(spark, "apply_staged")
    written(acks, out_dir, "acknowledgements")
    return written(rows, out_dir, "ticketlines")


def apply_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledgement per applied key: entries whose row is gone are
    acknowledged without being applied."""
    _, acks = replica.apply_staged(
        read_table(spark, folder, "ticketlines_prev"),
        read_table(spark, folder, "ticketlines"),
        read_table(spark, folder, "outbox"),
        LINES,
    )
    return acks


def latest_entry_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per row ever named in the journal, its latest entry and entry count."""
    return replica.latest_per_key(read_table(spark, folder, "outbox"))


# Latest entry per named row.
LATEST_ENTRY_PER_KEY_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) *, TRY_CAST(trim(key2_val) AS INTEGER) AS line FROM outbox),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id, table_name, key1_val, line ORDER BY id DESC) AS rn,
             count(*) OVER (PARTITION BY source_id, table_name, key1_val, line) AS entries FROM e)
SELECT source_id, table_name, key1_val, line, id AS last_id, otype, status, entries FROM r WHERE rn = 1
"""

# Entries staged by the run's store requests.
STAGED_ENTRIES_SQL = """
WITH s AS (SELECT DISTINCT ON (source_id, phase, attempt_no) source_id, id FROM responses WHERE phase = 'store'),
c AS (SELECT source_id, id, count(*) AS sends FROM s GROUP BY ALL),
e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
SELECT e.source_id, e.id, e.table_name, e.otype, e.key1_val, e.key2_val, 0 AS status, c.sends
FROM e JOIN c USING (source_id, id)
"""

# The ticket-line replica after applying the journal.
REPLICA_AFTER_APPLY_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox WHERE table_name = 'APP.TICKETLINES'),
l AS (SELECT source_id, key1_val AS ticket, TRY_CAST(trim(key2_val) AS INTEGER) AS line, arg_max(otype, id) AS op
      FROM e GROUP BY ALL),
d AS (SELECT l.*, EXISTS (SELECT 1 FROM ticketlines a WHERE a.source_id = l.source_id AND a.ticket = l.ticket
                          AND a.line = l.line) AS present FROM l),
x AS (SELECT * FROM d WHERE op = 'D' OR (op IN ('I', 'U') AND present))
SELECT * FROM ticketlines_prev p
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.source_id = p.source_id AND x.ticket = p.ticket AND x.line = p.line)
UNION ALL
SELECT a.* FROM ticketlines a
WHERE EXISTS (SELECT 1 FROM x WHERE x.op IN ('I', 'U') AND x.source_id = a.source_id AND x.ticket = a.ticket AND x.line = a.line)
"""


def replica_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where a replica brought up to date from the journal still differs from
    the source: ``missing`` (in the source, not the replica), ``extra`` (in the
    replica only) or ``changed`` (values differ). An empty result means the
    journal carried every change."""
    rows = apply_staged(spark, folder)
    current = read_table(spark, folder, "ticketlines")
    d = compare_snapshots(rows, current, LINES)
    drift = F.when(F.col("otype") == "I", "missing").when(F.col("otype") == "D", "extra").otherwise("changed")
    return d.select("source_id", "ticket", "line", drift.alias("drift"))


# Replica rows that still differ from the source after applying the journal.
REPLICA_DRIFT_SQL = (
    "WITH rep AS (" + REPLICA_AFTER_APPLY_SQL + """)
SELECT a.source_id, a.ticket, a.line, 'missing' AS drift FROM ticketlines a
  WHERE NOT EXISTS (SELECT 1 FROM rep b WHERE b.source_id = a.source_id AND b.ticket = a.ticket AND b.line = a.line)
UNION ALL
SELECT b.source_id, b.ticket, b.line, 'extra' FROM rep b
  WHERE NOT EXISTS (SELECT 1 FROM ticketlines a WHERE b.source_id = a.source_id AND b.ticket = a.ticket AND b.line = a.line)
UNION ALL
SELECT a.source_id, a.ticket, a.line, 'changed' FROM ticketlines a JOIN rep b
  ON b.source_id = a.source_id AND b.ticket = a.ticket AND b.line = a.line
  WHERE (a.product, a.attributesetinstance_id, a.units, a.price, a.taxid, a.attributes)
        IS DISTINCT FROM (b.product, b.attributesetinstance_id, b.units, b.price, b.taxid, b.attributes)
"""
)
