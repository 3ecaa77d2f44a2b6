"""Capture, replication and its verification for every tracked table at once.

The earlier snapshots are one table per tracked table, except for sales:
``sales_prev`` holds a sale's receipt and ticket side by side.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions.keys import entries_of, line_key
from tillsync.functions.text import ntz
from tillsync.operators import capture, payloads, replica
from tillsync.plans.capture import LOGGED_WRITES_CTE, NOW, SYNC_LOGIN
from tillsync.schemas import OUTBOX_COLUMNS, POS_STORE_TABLES, STATUS_APPLIED, TableSpec
from tillsync.sources import read_table
from tillsync.sources.claims import claim_ids
from tillsync.sources.storage import cut_lineage, new_run_dir, write_table, write_version, written

#: Journal names of the tables, each after those it refers to.
PARENTS_FIRST = ["APP.CLOSEDCASH", "APP.RECEIPTS", "APP.TICKETS", "APP.TICKETLINES", "APP.PAYMENTS"]

WITH_LINES = [s.journal_name for s in POS_STORE_TABLES if s.composite]


def earlier(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A tracked table as it was one snapshot ago."""
    if table not in ("receipts", "tickets"):
        return read_table(spark, folder, f"{table}_prev")
    sales = read_table(spark, folder, "sales_prev")
    if table == "receipts":
        return sales.filter("money is not null").select("id", "source_id", "money", "datenew", F.col("receipt_attributes").alias("attributes"))
    return sales.filter("tickettype is not null").select(
        "id", "source_id", "tickettype", "ticketid", "person", "customer", "status", F.col("ticket_attributes").alias("attributes")
    )


def captured_changes(spark: SparkSession, folder: str, now: dt.datetime) -> DataFrame:
    """Entries, not yet numbered, for the changes of every tracked table, without the sync's
    own writes."""
    changes = functools.reduce(DataFrame.unionByName, [
        capture.to_journal(capture.compare_snapshots(earlier(spark, folder, s.table), read_table(spark, folder, s.table), s), s, now)
        for s in POS_STORE_TABLES
    ])
    changes = changes.withColumn("line", line_key(F.col("key2_val")))
    return capture.drop_logged_writes(changes, read_table(spark, folder, "writes"), SYNC_LOGIN)


def number_and_append(changes: DataFrame, journal: DataFrame, marks: DataFrame, out_dir: str, claims_dir: str | None = None) -> DataFrame:
    """Number ``changes`` after ``marks`` and append them to ``journal``.

    Writes ``new_entries``, ``outbox`` and ``high_water_marks`` to ``out_dir`` and returns the new
    entries. With ``claims_dir`` their ids are claimed there, so that no other run gives them
    and none returns after a purge."""
    if claims_dir is not None:
        changes = cut_lineage(changes)
        marks = claim_ids(changes, marks, claims_dir)
    numbered = capture.number_entries(changes, marks, capture.sale_order(PARENTS_FIRST))
    new = written(numbered.select(*OUTBOX_COLUMNS), out_dir, "new_entries")
    written(entries_of(journal).select(*OUTBOX_COLUMNS).unionByName(new), out_dir, "outbox")
    last = new.groupBy("source_id").agg(F.max("id").alias("last_id")).unionByName(marks.select("source_id", "last_id"))
    write_table(last.groupBy("source_id").agg(F.max("last_id").alias("last_id")), out_dir, "high_water_marks")
    return new


#: What reports of new entries show.
NEW_ENTRY_COLUMNS = ["source_id", "id", "table_name", "otype", "key1_name", "key1_val", "key2_name", "key2_val", "created_at", "status", "attempts"]


def capture_tables(
    spark: SparkSession, folder: str, now: dt.datetime = NOW, out_dir: str | None = None, claims_dir: str | None = None
) -> DataFrame:
    """The numbered entries of a capture run over every tracked table, without the sync's
    own writes. They, the journal with them appended and the new high-water marks are
    written to ``out_dir`` (by default a new folder) as ``new_entries``, ``outbox`` and
    ``high_water_marks``. Runs that share a ``claims_dir`` never give an id twice, even if they
    run at once or the journal was purged in between."""
    journal = read_table(spark, folder, "outbox")
    changes = captured_changes(spark, folder, now)
    new = number_and_append(changes, journal, capture.high_water_marks(journal), out_dir or new_run_dir(spark, "capture_tables"), claims_dir)
    return new.select(*NEW_ENTRY_COLUMNS)


def replicate_tables(
    spark: SparkSession, folder: str, now: dt.datetime = NOW, out_dir: str | None = None, claims_dir: str | None = None
) -> DataFrame:
    """Capture a day's changes, ship each with its row, and bring a replica that started
    as the earlier snapshots up to date from the shipped changes alone.

    Everything is kept in ``out_dir`` (by default a new folder): what :func:`capture_tables`
    writes, the ``shipped`` changes before they are applied, the ``replica`` (a folder per
    table; deleted rows stay with their last applied id and no payload), and the journal
    with the applied entries acknowledged in ``acknowledged/outbox``."""
    out_dir = out_dir or new_run_dir(spark, "replicate_tables")
    capture_tables(spark, folder, now, out_dir, claims_dir)
    entries = read_table(spark, out_dir, "new_entries")
    current = {s.table: read_table(spark, folder, s.table) for s in POS_STORE_TABLES}
    rows = payloads.hydrate(
        entries, payloads.rows_named(entries, current), keep=("table_name", "otype", "key1_val", "key2_val"), preserve_nulls=True
    )
    payload = F.when((F.col("otype") != "D") & F.col("row_found"), F.col("payload"))
    shipped = rows.select("source_id", "id", "table_name", "otype", "key1_val", line_key(F.col("key2_val")).alias("line"), payload.alias("payload"))
    shipped = written(shipped, out_dir, "shipped")

    start = functools.reduce(DataFrame.unionByName, [replica.as_replica(earlier(spark, folder, s.table), s) for s in POS_STORE_TABLES])
    applied = replica.apply_shipped(start, shipped)
    applied = spark.read.parquet(write_version(applied, os.path.join(out_dir, "replica"), ["table_name"]))

    done = shipped.filter(replica.is_applicable()).select("source_id", "id", F.lit(True).alias("_done"))
    journal = read_table(spark, out_dir, "outbox").join(done, ["source_id", "id"], "left")
    for name, value in {"status": F.lit(STATUS_APPLIED), "attempts": F.col("attempts") + 1, "updated_at": ntz(now), "applied_at": ntz(now)}.items():
        journal = journal.withColumn(name, F.when(F.col("_done"), value).otherwise(F.col(name)))
    write_table(journal.select(*OUTBOX_COLUMNS), os.path.join(out_dir, "acknowledged"), "outbox")
    return applied.filter("payload is not null").select("source_id", "table_name", "key1_val", "line", "payload", "attributes")


def replica_drift_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every tracked table where a replica brought up to date from the journal
    still differs from the source: ``missing`` (in the source only), ``extra`` (in the
    replica only) or ``changed``. An empty result means the journal carried every change."""
    matched = functools.reduce(DataFrame.unionByName, [
        capture.match_snapshots(earlier(spark, folder, s.table), read_table(spark, folder, s.table), s).select(
            "source_id", F.lit(s.journal_name).alias("table_name"), F.col(s.key_columns[0]).alias("key1_val"),
            (F.col("line") if s.composite else F.lit(None).cast("int")).alias("line"), "otype",
        )
        for s in POS_STORE_TABLES
    ])
    return replica.drift(matched, read_table(spark, folder, "outbox"), [s.journal_name for s in POS_STORE_TABLES if s.composite])


def compared(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row of two states of a table, named as in the journal, with its change ``otype``
    (NULL if equal). Attributes are never shipped, so they don't count."""
    return capture.match_snapshots(before.drop("attributes"), after.drop("attributes"), spec).select(
        "source_id", F.lit(spec.journal_name).alias("table_name"), F.col(spec.key_columns[0]).alias("key1_val"),
        (F.col("line") if spec.composite else F.lit(None).cast("int")).alias("line"), "otype",
    )


def repair_replica(
    spark: SparkSession, folder: str, now: dt.datetime = NOW, out_dir: str | None = None, claims_dir: str | None = None
) -> DataFrame:
    """Entries that put the centre's replica right where the journal failed to.

    The replica starts as the earlier snapshots and follows the journal. Rows that it lacks,
    has wrongly or has too many of give an insert, update or delete, except that it keeps what
    retention removed at the store. Written to ``out_dir`` (by default a new folder): what
    :func:`number_and_append` writes, and the ``replica``, a table each, after the new entries were
    delivered. Fails if a second comparison still finds something to repair."""
    out_dir = out_dir or new_run_dir(spark, "repair_replica")
    journal, writes = read_table(spark, folder, "outbox"), read_table(spark, folder, "writes")
    source = {s: read_table(spark, folder, s.table) for s in POS_STORE_TABLES}

    def followed(name: str, states: dict[TableSpec, DataFrame], entries: DataFrame) -> dict[TableSpec, DataFrame]:
        usable = entries.filter(F.col("otype").isin("I", "U", "D") & (~F.col("table_name").isin(WITH_LINES) | line_key(F.col("key2_val")).isNotNull()))
        return {s: written(replica.apply_staged(df, source[s], usable, s)[0], os.path.join(out_dir, name), s.table) for s, df in states.items()}

    def repairs(states: dict[TableSpec, DataFrame]) -> DataFrame:
        found = functools.reduce(DataFrame.unionByName, [compared(df, source[s], s) for s, df in states.items()]).filter("otype is not null")
        # Only deletes are echoes here: what else the sync wrote is missing all the same.
        return capture.drop_logged_writes(found.filter("otype = 'D'"), writes, SYNC_LOGIN).unionByName(found.filter("otype != 'D'"))

    states = followed("replica_before", {s: earlier(spark, folder, s.table) for s in POS_STORE_TABLES}, journal)
    found = cut_lineage(repairs(states))
    entries = functools.reduce(DataFrame.unionByName, [
        capture.to_journal(found.filter(F.col("table_name") == s.journal_name).withColumnRenamed("key1_val", s.key_columns[0]), s, now) for s in POS_STORE_TABLES
    ])
    new = number_and_append(entries, journal, capture.high_water_marks(journal), out_dir, claims_dir)
    if not repairs(followed("replica", states, new)).isEmpty():
        raise RuntimeError(f"the replica in {out_dir} still differs after its repair")
    return new.select(*NEW_ENTRY_COLUMNS)


def _matched_sql(rows: str, name: str, key: str, before: str, line: str = "CAST(NULL AS INTEGER)", more: str = "") -> str:
    return f"""
SELECT coalesce(a.source_id, b.source_id) AS source_id, 'APP.{name.upper()}' AS table_name, coalesce(a.{key}, b.{key}) AS key1_val,
       {line} AS line, CASE WHEN b.source_id IS NULL THEN 'I' WHEN a.source_id IS NULL THEN 'D' WHEN a IS DISTINCT FROM b THEN 'U' END AS otype
FROM {rows.format(name)} a FULL JOIN {rows.format(before)} b ON a.source_id = b.source_id AND a.{key} = b.{key} {more}"""


def _matched_cte(rows: str) -> str:
    """Rows of both states of every table side by side; ``rows`` picks the columns to compare."""
    return """
rp AS (SELECT id, source_id, money, datenew, receipt_attributes AS attributes FROM sales_prev WHERE money IS NOT NULL),
tp AS (SELECT id, source_id, tickettype, ticketid, person, customer, status, ticket_attributes AS attributes
       FROM sales_prev WHERE tickettype IS NOT NULL),
m AS (""" + " UNION ALL ".join([
        _matched_sql(rows, "receipts", "id", "rp"),
        _matched_sql(rows, "tickets", "id", "tp"),
        _matched_sql(rows, "payments", "id", "payments_prev"),
        _matched_sql(rows, "closedcash", "money", "closedcash_prev"),
        _matched_sql(rows, "ticketlines", "ticket", "ticketlines_prev", "coalesce(a.line, b.line)", "AND a.line = b.line"),
    ]) + ")"


_MATCHED_CTE = _matched_cte("{}")

# Entries of ``k``, numbered after the journal.
_NUMBERED_SQL = """,
p AS (SELECT *, list_position(['APP.CLOSEDCASH', 'APP.RECEIPTS', 'APP.TICKETS', 'APP.TICKETLINES', 'APP.PAYMENTS'], table_name) AS place FROM k),
marks AS (SELECT source_id, max(id) AS last_id FROM outbox GROUP BY source_id)
SELECT p.source_id, coalesce(last_id, 0) + row_number() OVER (PARTITION BY p.source_id ORDER BY list_position(['I', 'U', 'D'], otype),
         CASE otype WHEN 'D' THEN -place ELSE place END, key1_val, line) AS id,
       table_name, otype, CASE table_name WHEN 'APP.CLOSEDCASH' THEN 'MONEY' WHEN 'APP.TICKETLINES' THEN 'TICKET' ELSE 'ID' END AS key1_name,
       key1_val, CASE table_name WHEN 'APP.TICKETLINES' THEN 'LINE' END AS key2_name, CAST(line AS VARCHAR) AS key2_val,
       TIMESTAMP '2024-04-01 00:00:00' AS created_at, CAST(NULL AS INTEGER) AS status, 0 AS attempts
FROM p LEFT JOIN marks USING (source_id)
"""

# Numbered entries of a capture run over every tracked table, without the sync's own writes.
CAPTURED_TABLES_SQL = "WITH " + _MATCHED_CTE + "," + LOGGED_WRITES_CTE + """,
k AS (SELECT m.* FROM m LEFT JOIN w ON w.source_id = m.source_id AND w.table_name = m.table_name AND w.key1_val = m.key1_val
        AND w.line IS NOT DISTINCT FROM m.line
      WHERE m.otype IS NOT NULL AND NOT coalesce(CASE m.otype WHEN 'D' THEN w.purged ELSE w.own END, false))""" + _NUMBERED_SQL

# How each row of ``m`` differs after applying the journal to the earlier snapshots.
_DRIFT_CTE = """,
e AS (SELECT source_id, id, table_name, otype, key1_val, CASE table_name WHEN 'APP.TICKETLINES' THEN TRY_CAST(trim(key2_val) AS INTEGER) END AS line
      FROM outbox WHERE otype IN ('I', 'U', 'D')),
l AS (SELECT source_id, table_name, key1_val, line, arg_max(otype, id) AS op FROM e
      WHERE table_name <> 'APP.TICKETLINES' OR line IS NOT NULL GROUP BY ALL),
d AS (SELECT m.source_id, m.table_name, m.key1_val, m.line,
        CASE WHEN op = 'D' THEN CASE WHEN otype IS DISTINCT FROM 'D' THEN 'missing' END
             WHEN op IS NOT NULL AND otype IS DISTINCT FROM 'D' THEN NULL
             ELSE CASE otype WHEN 'I' THEN 'missing' WHEN 'D' THEN 'extra' WHEN 'U' THEN 'changed' END END AS drift
      FROM m LEFT JOIN l ON l.source_id = m.source_id AND l.table_name = m.table_name AND l.key1_val = m.key1_val
        AND l.line IS NOT DISTINCT FROM m.line)
"""

# Rows of every tracked table that differ after applying the journal to the earlier snapshots.
DRIFT_OF_TABLES_SQL = "WITH " + _MATCHED_CTE + _DRIFT_CTE + "SELECT * FROM d WHERE drift IS NOT NULL"

# Entries for what still differs, attributes aside, but no deletes of rows that the sync removed last.
REPAIRS_SQL = "WITH " + _matched_cte("(SELECT COLUMNS(lambda c: c <> 'attributes') FROM {})") + _DRIFT_CTE + "," + LOGGED_WRITES_CTE + """,
k AS (SELECT d.source_id, d.table_name, d.key1_val, d.line, CASE drift WHEN 'missing' THEN 'I' WHEN 'changed' THEN 'U' ELSE 'D' END AS otype
      FROM d LEFT JOIN w ON w.source_id = d.source_id AND w.table_name = d.table_name AND w.key1_val = d.key1_val
        AND w.line IS NOT DISTINCT FROM d.line
      WHERE drift IS NOT NULL AND NOT (drift = 'extra' AND coalesce(w.purged, false)))""" + _NUMBERED_SQL
