"""Journal health jobs: queue depth, failures, oddities of an extract, and loading
an extract with validation and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions.keys import entries_of
from tillsync.operators import capture, health
from tillsync.schemas import OUTBOX_COLUMNS
from tillsync.sources import read_table
from tillsync.sources.storage import new_run_dir, write_table

AS_OF = dt.date(2024, 4, 1)


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outbox")


def queue_depth_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: entries waiting to be stored or applied, failed, applied."""
    return health.queue_depth(_outbox(spark, folder))


def failed_entries(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Entries the server failed to apply, with attempts, message and age in days."""
    return health.failed_entries(_outbox(spark, folder), as_of)


def unknown_status_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with a status the protocol does not define."""
    return health.unknown_status_entries(_outbox(spark, folder))


def duplicate_journal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Journal ids held by more than one row of the extract."""
    return health.duplicate_rows(_outbox(spark, folder))


def journal_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing ids between present ones, per source."""
    return health.id_gaps(_outbox(spark, folder))


def clock_skew_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries stamped earlier than an entry written before them."""
    return health.clock_skew(_outbox(spark, folder))


def most_changed_rows(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` store rows per source named by the most entries."""
    return health.most_changed_rows(_outbox(spark, folder), top).withColumn("rank", F.col("rank").cast("int"))


def daily_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per source, day, table and operation."""
    return health.daily_volume(_outbox(spark, folder))


def delivery_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of change-to-applied delay."""
    return health.latency_percentiles(_outbox(spark, folder))


def approx_changed_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct store rows changed per source and day."""
    return health.changed_keys_per_day(_outbox(spark, folder))


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Largest journal id and number of entries per source."""
    return capture.high_water_marks(_outbox(spark, folder))


def load_outbox(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The valid entries of an outbox extract, once each, columns unchanged. They, the
    quarantined rows and the counts of both are written to ``out_dir`` (by default a
    new folder)."""
    out_dir = out_dir or new_run_dir(spark, "load_outbox")
    counts = run_load_outbox(spark, folder, out_dir)
    write_table(spark.createDataFrame([counts]), out_dir, "counts")
    return read_table(spark, out_dir, "outbox").select(*OUTBOX_COLUMNS)


def run_load_outbox(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Load an extract for good: write the clean journal and the quarantined rows
    (with their reason) as new tables under ``out_dir``, and return the counts of
    rows read, quarantined and dropped as repeats."""
    checked = health.validate_journal(_outbox(spark, folder))
    bad = checked.filter(F.col("reason").isNotNull())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    clean = entries_of(good).select(*OUTBOX_COLUMNS)
    write_table(bad, out_dir, "quarantine")
    write_table(clean, out_dir, "outbox")
    stats = (
        checked.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        )
        .crossJoin(read_table(spark, out_dir, "outbox").agg(F.count(F.lit(1)).alias("clean")))
        .first()
    )
    return {
        "rows": stats["rows"],
        "quarantined": stats["quarantined"],
        "repeats_dropped": stats["rows"] - stats["quarantined"] - stats["clean"],
        "clean": stats["clean"],
    }


# Per-source queue depth.
QUEUE_DEPTH_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
SELECT source_id,
       count(*) FILTER (WHERE status IS NULL) AS unsent,
       count(*) FILTER (WHERE status = 0) AS stored,
       count(*) FILTER (WHERE status < 0) AS failed,
       count(*) FILTER (WHERE status > 0) AS applied,
       min(created_at) FILTER (WHERE status IS NULL) AS oldest_unsent,
       min(created_at) FILTER (WHERE status <= 0) AS oldest_unapplied
FROM e GROUP BY source_id
"""

# Entries the server failed to apply, aged at 2024-04-01.
FAILED_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
SELECT source_id, id, table_name, status, attempts, msg,
       CAST(date_diff('day', CAST(updated_at AS DATE), DATE '2024-04-01') AS INTEGER) AS age_days
FROM e WHERE status < 0
"""

# Entries whose status is outside the protocol.
UNKNOWN_STATUS_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
SELECT source_id, id, status, CASE WHEN status > 0 THEN 'applied' ELSE 'apply_queue' END AS treated_as
FROM e WHERE status IS NOT NULL AND status NOT IN (-1, 0, 1)
"""

# Ids held by more than one row.
DUPLICATE_IDS_SQL = """
WITH c AS (SELECT source_id, id, count(*) AS copies FROM outbox GROUP BY source_id, id HAVING count(*) > 1),
v AS (SELECT source_id, id, count(*) AS variants FROM (SELECT DISTINCT * FROM outbox) GROUP BY source_id, id)
SELECT c.source_id, c.id, c.copies, v.variants = 1 AS identical FROM c JOIN v USING (source_id, id)
"""

# Missing id ranges per source.
ID_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source_id, id FROM outbox),
l AS (SELECT source_id, id, lag(id) OVER (PARTITION BY source_id ORDER BY id) AS prev FROM d)
SELECT source_id, prev AS after, id AS before, id - prev - 1 AS missing FROM l WHERE id - prev > 1
"""

# Entries stamped before an earlier-written entry.
CLOCK_SKEW_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) source_id, id, created_at FROM outbox),
m AS (SELECT *, max(created_at) OVER (PARTITION BY source_id ORDER BY id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM e)
SELECT source_id, id, created_at, prior_max,
       (epoch_us(prior_max) - epoch_us(created_at)) / 1e6 AS behind_seconds
FROM m WHERE created_at < prior_max
"""

# Ten most-named rows per source.
MOST_CHANGED_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox),
c AS (SELECT source_id, table_name, key1_val, TRY_CAST(trim(key2_val) AS INTEGER) AS line, count(*) AS entries
      FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id
        ORDER BY entries DESC, table_name, key1_val, line NULLS FIRST) AS rank FROM c)
SELECT source_id, CAST(rank AS INTEGER) AS rank, table_name, key1_val, line, entries FROM r WHERE rank <= 10
"""

# Entries per source, day, table and operation.
DAILY_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
SELECT source_id, CAST(created_at AS DATE) AS day, table_name, otype, count(*) AS entries FROM e GROUP BY ALL
"""

# Largest id and entries per source.
HIGH_WATER_MARKS_SQL = """
SELECT source_id, max(id) AS last_id, count(DISTINCT id) AS entries FROM outbox GROUP BY source_id
"""

# Entries that pass every journal rule, once each.
VALID_ENTRIES_SQL = """
WITH k(t, k1, k2) AS (VALUES ('APP.TICKETS', 'ID', NULL), ('APP.RECEIPTS', 'ID', NULL), ('APP.PAYMENTS', 'ID', NULL),
       ('APP.RECEIPT_PURPOSES', 'ID', NULL), ('APP.RECEIPTS_PURPOSES', 'RECEIPT_ID', NULL),
       ('APP.CLOSEDCASH', 'MONEY', NULL), ('APP.TICKETLINES', 'TICKET', 'LINE')),
e AS (SELECT DISTINCT ON (source_id, id) o.* FROM outbox o JOIN k ON o.table_name = k.t
      WHERE o.otype IN ('I', 'U', 'D')
        AND o.key1_name = k.k1 AND o.key2_name IS NOT DISTINCT FROM k.k2
        AND o.key1_val IS NOT NULL AND o.key1_val <> ''
        AND (o.key2_val IS NULL) = (o.key2_name IS NULL)
        AND (o.key2_name IS NULL OR TRY_CAST(trim(o.key2_val) AS INTEGER) IS NOT NULL)
        AND o.attempts IS NOT NULL AND o.attempts >= 0)
SELECT source_id, id, table_name, otype, key1_name, key1_val, key2_name, key2_val, created_at, updated_at,
       status, attempts, applied_at, msg FROM e
"""
