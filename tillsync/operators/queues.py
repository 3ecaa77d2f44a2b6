"""Delivery queues of the outbox journal.

Each source has two queues, both served oldest id first:

* store: entries never stored on the server (status NULL -- never read as 0);
* apply: entries stored but not applied (status 0 or below, failures included).

An entry that stays in its queue is picked again on the next attempt, so a head
that keeps failing blocks everything behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.functions.keys import entries_of

DEFAULT_BATCH = 500
#: Parts that a source's waiting entries are ranked in before they are ranked together.
QUEUE_PARTS = 64


def in_store_queue(status: Column) -> Column:
    return status.isNull()


def in_apply_queue(status: Column) -> Column:
    return status.isNotNull() & (status <= 0)


def _oldest(journal: DataFrame, queue: Column, limit: int) -> DataFrame:
    """Per source the ``limit`` smallest ids of a queue, numbered by ``queue_pos``.

    The queue filter runs in the scan. Copies of an entry share their id, so
    ``dense_rank() <= limit`` counts each entry once; Spark turns it into a
    WindowGroupLimit that keeps at most ``limit`` ids per group in every task
    before the shuffle, so the journal itself is never shuffled. Spark does so up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` rows; set it for the session
    where larger batches are sent.

    Every scan task may hand on ``limit`` ids of a store with a huge backlog, so
    entries are ranked within ``QUEUE_PARTS`` parts of a source first and only their
    oldest within the source.
    """
    part = Window.partitionBy("source_id", F.pmod(F.xxhash64("id"), F.lit(QUEUE_PARTS))).orderBy("id")
    oldest = journal.filter(queue).withColumn("queue_pos", F.dense_rank().over(part)).filter(F.col("queue_pos") <= limit)
    whole = Window.partitionBy("source_id").orderBy("id")
    return entries_of(oldest).withColumn("queue_pos", F.row_number().over(whole)).filter(F.col("queue_pos") <= limit)


def pending_store(journal: DataFrame, limit: int = DEFAULT_BATCH) -> DataFrame:
    """Oldest entries not yet stored on the server, per source, up to ``limit``."""
    return _oldest(journal, in_store_queue(F.col("status")), limit)


def pending_apply(journal: DataFrame, limit: int = DEFAULT_BATCH) -> DataFrame:
    """Oldest stored but unapplied entries (status 0 or below), per source."""
    return _oldest(journal, in_apply_queue(F.col("status")), limit)


def queue_of(status: Column) -> Column:
    return F.when(in_store_queue(status), F.lit("store")).when(in_apply_queue(status), F.lit("apply"))


def blocked_queue_heads(journal: DataFrame) -> DataFrame:
    """Queue heads already tried (attempts above 0) that still wait, with the
    number of entries queued behind them."""
    waiting = in_store_queue(F.col("status")) | in_apply_queue(F.col("status"))
    e = entries_of(journal.filter(waiting)).withColumn("queue", queue_of(F.col("status")))
    heads = e.groupBy("source_id", "queue").agg(
        F.min_by(F.struct("id", "attempts", "msg"), "id").alias("head"),
        F.count(F.lit(1)).alias("_n"),
    )
    return heads.filter(F.col("head.attempts") > 0).select(
        "source_id",
        "queue",
        F.col("head.id").alias("id"),
        F.col("head.attempts").alias("attempts"),
        F.col("head.msg").alias("msg"),
        (F.col("_n") - 1).alias("behind"),
    )
