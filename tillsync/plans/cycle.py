"""A live sync cycle: poll, store and apply through a caller's send function.

Poll, then store, then apply, each phase with its own budget; each runs even if
the one before gave up, and apply sees what store just wrote. Requests go out in
id order per source through ``send`` on the executors (``sources.publish``), a failed
one again until it succeeds or its source reaches the budget or too many failures in a
row; the answers are written once, then classified and applied to the journal. Each phase's journal is written
as a new version before the next phase reads it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions.keys import per_source
from tillsync.operators import acks, inbox, payloads, queues
from tillsync.plans.acks import inbox_run
from tillsync.schemas import RESPONSES_SCHEMA
from tillsync.sources.inbound import read_inbound
from tillsync.sources.publish import deliver, deliver_queue
from tillsync.sources.resources import source_names, unusable_names, usable_names
from tillsync.sources.storage import write_table, write_version


def _phase(journal: DataFrame, answers: DataFrame, now: dt.datetime) -> DataFrame:
    """The journal after a phase, whose limits were kept while sending."""
    return acks.update_journal(journal, acks.classify_acks(acks.parse_acks(answers)), now)


def poll_phase(
    spark: SparkSession, names: DataFrame, send: Callable[[str], tuple[str, str]], out_dir: str, host: str,
    budget: int = acks.DEFAULT_BUDGET, max_failures: int = acks.DEFAULT_MAX_FAILURES,
) -> DataFrame:
    """Poll every source for inbound changes until it answers empty, fails
    ``max_failures`` times in a row or uses up its budget.

    The server hands out one change per poll, so polling goes in rounds: each
    round sends one poll for every source still active, all sources in
    parallel, and writes the answers; the sources that go on are those the poll
    cut-off has not stopped yet. Returns the poll log of all rounds."""
    polls = payloads.poll_requests(names, host)
    root = os.path.join(out_dir, "poll_responses")
    active = polls
    for round_no in range(1, budget + 1):
        requests = active.select(
            "source_id", F.lit(round_no).cast("long").alias("seq"), F.lit(None).cast("long").alias("id"), "request"
        )
        deliver(requests, send, os.path.join(root, f"round={round_no:05d}"), "poll")
        log = spark.read.schema(RESPONSES_SCHEMA).parquet(os.path.join(root, "round=*"))
        cuts = inbox.cut_polls(read_inbound(log), budget, max_failures)
        going = cuts.filter((F.col("reason") == "input") & (F.col("total") < budget)).select("source_id")
        active = polls.join(going, "source_id", "left_semi")
        if active.isEmpty():
            break
    return spark.read.schema(RESPONSES_SCHEMA).parquet(os.path.join(root, "round=*"))


def sync_cycle(
    spark: SparkSession,
    journal: DataFrame,
    tables: dict[str, DataFrame],
    resources: DataFrame,
    send: Callable[[str], tuple[str, str]],
    out_dir: str,
    now: dt.datetime,
    host: str,
    budget: int = acks.DEFAULT_BUDGET,
    max_failures: int = acks.DEFAULT_MAX_FAILURES,
    inbox_df: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Run the poll phase (when an inbox and products are given), then one store
    phase and one apply phase; returns the journal after both. The new inbox,
    products and inbound receipts are written under ``out_dir``, and so are the answers
    of each phase and the ``unusable_sources``, which have no sync name to send under."""
    named = source_names(resources)
    write_table(unusable_names(named), out_dir, "unusable_sources")
    names = per_source(usable_names(named))
    if inbox_df is not None and products is not None:
        polled = poll_phase(spark, names, send, out_dir, host, budget, max_failures)
        inbox_run(read_inbound(polled), inbox_df, products, now, max_failures, out_dir)
    store = queues.pending_store(journal, budget).join(names, "source_id", "left_semi")
    store = spark.read.parquet(write_version(store, os.path.join(out_dir, "store_queue")))
    hydrated = payloads.hydrate(store, payloads.rows_named(store, tables), keep=tuple(store.columns)).join(names, "source_id")
    requests = payloads.store_requests(hydrated, host, keep=("queue_pos",)).withColumnRenamed("queue_pos", "seq")
    answers = deliver_queue(requests, send, os.path.join(out_dir, "store_responses"), "store", budget, max_failures)
    stored = _phase(journal, answers, now)
    write_version(stored, os.path.join(out_dir, "journal_after_store"))
    stored = spark.read.parquet(os.path.join(out_dir, "journal_after_store"))

    waiting = queues.pending_apply(stored, budget).join(names, "source_id")
    apply_reqs = payloads.apply_requests(waiting, host).join(
        waiting.select("source_id", "id", F.col("queue_pos").cast("long").alias("seq")), ["source_id", "id"]
    )
    answers = deliver_queue(apply_reqs, send, os.path.join(out_dir, "apply_responses"), "apply", budget, max_failures)
    applied = _phase(stored, answers, now)
    write_version(applied, os.path.join(out_dir, "journal"))
    return spark.read.parquet(os.path.join(out_dir, "journal"))


def delivery_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every store and apply request that a cycle kept in ``out_dir`` sent, in sending
    order, and whether it succeeded."""
    answers = spark.read.schema(RESPONSES_SCHEMA).parquet(*[os.path.join(out_dir, f"{phase}_responses") for phase in ("store", "apply")])
    return acks.classify_acks(acks.parse_acks(answers)).select("source_id", "phase", "attempt_no", "id", "ok")
