"""Journal health: what waits, what fails, what is odd about an extract.

These reports read the journal as it is exported: repeated rows, purge gaps,
till clocks set back, statuses the protocol does not define.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.functions.keys import entries_of, line_key
from tillsync.functions.text import ntz
from tillsync.operators.queues import in_apply_queue
from tillsync.operators.sequence import running_max
from tillsync.schemas import OUTBOX_COLUMNS, POS_TABLES

# Journal key names of every tracked table (case matters).
TRACKED_KEYS = {s.journal_name: s.key_names for s in POS_TABLES}


def queue_depth(journal: DataFrame) -> DataFrame:
    """Per source: unsent, stored, failed and applied entries and the oldest waits."""
    s = F.col("status")
    return entries_of(journal).groupBy("source_id").agg(
        F.count_if(s.isNull()).alias("unsent"),
        F.count_if(s == 0).alias("stored"),
        F.count_if(s < 0).alias("failed"),
        F.count_if(s > 0).alias("applied"),
        F.min(F.when(s.isNull(), F.col("created_at"))).alias("oldest_unsent"),
        F.min(F.when(in_apply_queue(s), F.col("created_at"))).alias("oldest_unapplied"),
    )


def failed_entries(journal: DataFrame, as_of: dt.date) -> DataFrame:
    """Entries the server failed to apply, with whole days since their last update."""
    return entries_of(journal.filter(F.col("status") < 0)).select(
        "source_id", "id", "table_name", "status", "attempts", "msg",
        F.datediff(ntz(as_of), F.to_date("updated_at")).alias("age_days"),
    )


def unknown_status_entries(journal: DataFrame) -> DataFrame:
    """Entries with a status outside NULL, -1, 0 and 1, and which queue treats them how."""
    s = F.col("status")
    return entries_of(journal.filter(s.isNotNull() & ~s.isin(-1, 0, 1))).select(
        "source_id", "id", "status",
        F.when(s > 0, F.lit("applied")).otherwise(F.lit("apply_queue")).alias("treated_as"),
    )


def duplicate_rows(journal: DataFrame) -> DataFrame:
    """Ids held by more than one row, and whether all copies are identical.

    Two aggregations, both with partial map-side passes: distinct full rows per
    id, then per id. A very large group of copies never lands in one task."""
    variants = journal.groupBy(*OUTBOX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("source_id", "id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_id.filter(F.col("copies") > 1).select(
        "source_id", "id", F.col("copies").cast("long"), (F.col("_variants") == 1).alias("identical")
    )


def id_gaps(journal: DataFrame) -> DataFrame:
    """Runs of missing ids between present ones, per source."""
    ids = journal.select("source_id", "id").distinct()
    prev = running_max(ids, ["source_id"], "id", F.col("id"), "after", inclusive=False, adaptive=True)
    return prev.filter(F.col("id") - F.col("after") > 1).select(
        "source_id", "after", F.col("id").alias("before"), (F.col("id") - F.col("after") - 1).alias("missing")
    )


def seconds_between(start: str, end: str) -> Column:
    """Elapsed seconds between two times without a zone, whatever the session's zone."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / 1e6


def clock_skew(journal: DataFrame) -> DataFrame:
    """Entries stamped earlier than some entry written before them."""
    e = entries_of(journal).select("source_id", "id", "created_at")
    m = running_max(e, ["source_id"], "id", F.col("created_at"), "prior_max", inclusive=False, adaptive=True)
    return m.filter(F.col("created_at") < F.col("prior_max")).select(
        "source_id", "id", "created_at", "prior_max",
        seconds_between("created_at", "prior_max").alias("behind_seconds"),
    )


def row_keys(journal: DataFrame) -> DataFrame:
    return entries_of(journal).withColumn("line", line_key(F.col("key2_val")))


def most_changed_rows(journal: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rows per source named by the most entries.

    Counting is a partial aggregate; the ranking keeps ``top`` rows per source in
    every task before the shuffle (WindowGroupLimit)."""
    counts = row_keys(journal).groupBy("source_id", "table_name", "key1_val", "line").agg(
        F.count(F.lit(1)).alias("entries")
    )
    w = Window.partitionBy("source_id").orderBy(
        F.col("entries").desc(), F.col("table_name").asc(), F.col("key1_val").asc(), F.col("line").asc_nulls_first()
    )
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        "source_id", "rank", "table_name", "key1_val", "line", "entries"
    )


def daily_volume(journal: DataFrame) -> DataFrame:
    return entries_of(journal).groupBy(
        "source_id", F.to_date("created_at").alias("day"), "table_name", "otype"
    ).agg(F.count(F.lit(1)).alias("entries"))


def latency_percentiles(journal: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of change-to-applied delay (seconds)."""
    e = entries_of(journal.filter((F.col("status") > 0) & F.col("created_at").isNotNull() & F.col("applied_at").isNotNull()))
    q = e.withColumn("_lat", seconds_between("created_at", "applied_at")).groupBy("source_id", "table_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_lat", [0.5, 0.95], accuracy).alias("_q")
    )
    return q.select("source_id", "table_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def changed_keys_per_day(journal: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct changed rows per source and day.

    DataSketches HLL sketches keep small sets exactly and switch to an estimate
    (about 1% error at ``lg_config_k`` 14) only when a group grows; the sketches
    merge, so partial aggregation happens before the shuffle."""
    e = journal.filter(F.col("created_at").isNotNull())
    key = F.concat_ws("\u0001", F.col("table_name"), F.col("key1_val"), F.coalesce(F.trim(F.col("key2_val")), F.lit("\u0002")))
    return e.groupBy("source_id", F.to_date("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias("keys")
    )


def validate_journal(journal: DataFrame) -> DataFrame:
    """Add ``reason``: why a row breaks the journal rules (NULL for a valid row).

    Rules: operation I, U or D; a tracked table; that table's key names; a
    non-empty first key; a second key value exactly when a second key name; an
    integer line number; a non-negative attempt count. Case matters throughout.
    """
    names = F.create_map(*[x for t, k in TRACKED_KEYS.items() for x in (F.lit(t), F.lit(k[0]))])
    second = F.create_map(*[x for t, k in TRACKED_KEYS.items() if len(k) > 1 for x in (F.lit(t), F.lit(k[1]))])
    t = F.col("table_name")
    k2n, k2v = F.col("key2_name"), F.col("key2_val")
    expected2 = F.element_at(second, t)
    reason = (
        F.when(~F.coalesce(F.col("otype").isin("I", "U", "D"), F.lit(False)), F.lit("operation"))
        .when(F.element_at(names, t).isNull(), F.lit("table"))
        .when(~F.col("key1_name").eqNullSafe(F.element_at(names, t)) | ~k2n.eqNullSafe(expected2), F.lit("key_name"))
        .when(F.col("key1_val").isNull() | (F.col("key1_val") == ""), F.lit("key_value"))
        .when(k2v.isNull() != k2n.isNull(), F.lit("second_key"))
        .when(k2n.isNotNull() & line_key(k2v).isNull(), F.lit("line"))
        .when(F.col("attempts").isNull() | (F.col("attempts") < 0), F.lit("attempts"))
    )
    return journal.withColumn("reason", reason)
