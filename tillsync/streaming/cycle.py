"""The sync cycle as a stream: poll, store and apply for every source as entries arrive.

Journal extracts arrive as files. A first stream turns each batch's open entries into
requests with the rows they name now. A second one holds each source's queue in its state
and talks to the service: it polls for inbound changes, stores, then applies, repeating a
failed queue head, and gives up on a phase after too many failures in a row. All three
phases thus go on from one checkpoint. Only what arrives and what waits is read, never the
journal or the log of earlier answers.

A batch that fails after sending is sent again, so every entry is delivered at least once.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import pickle
import uuid
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tillsync.functions.keys import entries_of, per_source
from tillsync.operators import acks, payloads, queues
from tillsync.plans.acks import take_deliveries
from tillsync.schemas import OUTBOX_SCHEMA, RESPONSES_SCHEMA
from tillsync.sources.inbound import answered_item, read_inbound
from tillsync.sources.publish import answered_state, ask
from tillsync.sources.resources import source_names, unusable_names, usable_names
from tillsync.sources.storage import new_run_dir, write_table, write_version, written
from tillsync.streaming.versions import commit_version, read_committed

#: Entries of one block of a source's queue, by id. Only a queue's first blocks are read.
BLOCK = 512
REQUESTS = "source_id string, id long, status int, store string, apply string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SharedSend:
    """A send function of any size, broadcast to the tasks.

    Spark also loads a stateful processor where no broadcast is at hand, to see which state it
    has. So the broadcast is looked up at the first request. Each task has a copy of its own."""

    def __init__(self, spark: SparkSession, send: Callable[[str], tuple[str, str]]):
        self.shared, self.send = spark.sparkContext.broadcast(cloudpickle.dumps(send)), None

    def __getstate__(self) -> bytes:
        return pickle.dumps(self.shared)

    def __setstate__(self, reference: bytes) -> None:
        self.reference, self.send = reference, None

    def __call__(self, request: str) -> tuple[str, str]:
        if self.send is None:
            self.send = pickle.loads(pickle.loads(self.reference).value)
        return self.send(request)


class SourceCycle(StatefulProcessor):
    """One source's part of the cycle.

    State: the waiting entries by block of ids; which ids of each block were ever queued, a
    bit each, so repeated entries are known; the attempts of each phase; the poll request.
    """

    def __init__(self, send: Callable[[str], tuple[str, str]], budget: int, max_failures: int, retry_seconds: float | None):
        self.send, self.budget, self.max_failures, self.retry_seconds = send, budget, max_failures, retry_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "block long", "entries string")
        self.queued = handle.getMapState("queued", "block long", "ids binary")
        self.attempts = handle.getMapState("attempts", "phase string", "n long")
        self.poll = handle.getValueState("poll", "request string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[int, list] = {}
        for r in rows:
            if r.id is None:
                self.poll.update((r.store,))
            else:
                new.setdefault(r.id // BLOCK, []).append([r.id, r.status, r.store, r.apply])
        for block, entries in new.items():
            self.enqueue(block, entries)
        yield from self.visit(key[0], timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self.visit(key[0], timerValues)

    def close(self) -> None:
        pass

    def enqueue(self, block: int, entries: list) -> None:
        """Add the entries that were never queued before."""
        known = int.from_bytes(self.queued.getValue((block,))[0] if self.queued.containsKey((block,)) else b"", "little")
        waiting = json.loads(self.waiting.getValue((block,))[0]) if self.waiting.containsKey((block,)) else []
        for entry in entries:
            bit = 1 << entry[0] % BLOCK
            if not known & bit:
                known |= bit
                waiting.append(entry)
        self.queued.updateValue((block,), (known.to_bytes(BLOCK // 8, "little"),))
        if waiting:
            self.waiting.updateValue((block,), (json.dumps(sorted(waiting, key=lambda e: e[0])),))

    def visit(self, source: str, timer) -> Iterator[Row]:
        yield from self.ask_for_changes(source)
        for phase in ("store", "apply"):
            yield from self.deliver(source, phase)
        if self.retry_seconds is not None and (self.waiting.exists() or self.poll.exists()):
            for old in list(self.handle.listTimers()):
                self.handle.deleteTimer(old)
            self.handle.registerTimer(timer.getCurrentProcessingTimeInMs() + int(self.retry_seconds * 1000))

    def sent(self, source: str, phase: str, entry: int | None, request: str) -> Row:
        """Send a request; its row in the log of answers."""
        number = (self.attempts.getValue((phase,))[0] if self.attempts.containsKey((phase,)) else 0) + 1
        self.attempts.updateValue((phase,), (number,))
        content_type, body = ask(self.send, request)
        return Row(source_id=source, phase=phase, attempt_no=number, id=entry, sent_at=dt.datetime.now(), content_type=content_type, body=body)

    def ask_for_changes(self, source: str) -> Iterator[Row]:
        """Poll until the service has nothing more, the budget is used or polls keep failing."""
        polls = failures = 0
        while self.poll.exists() and polls < self.budget and failures < self.max_failures:
            answer = self.sent(source, "poll", None, self.poll.get()[0])
            yield answer
            item = answered_item(answer.content_type, answer.body)
            polls, failures = polls + 1, failures + 1 if item is None else 0
            if item is False:
                return

    def deliver(self, source: str, phase: str) -> Iterator[Row]:
        """Send the oldest waiting entry until its queue is empty or the phase gives up."""
        sent = failures = 0
        for block in sorted(b[0] for b in self.waiting.keys()):
            entries, left = json.loads(self.waiting.getValue((block,))[0]), []
            for entry in entries:
                number, status, store, apply = entry
                waits = (status is None) == (phase == "store")
                while waits and sent < self.budget and failures < self.max_failures:
                    answer = self.sent(source, phase, number, store if phase == "store" else apply)
                    yield answer
                    state = answered_state(answer.content_type, answer.body)
                    waits = state is None or (phase == "apply" and state <= 0)
                    accepted = state == 1 or (phase == "store" and state == 0)
                    sent, failures = sent + 1, 0 if accepted else failures + 1
                    status = status if state is None else state
                if status is None or status <= 0:
                    left.append([number, status, store, apply])
            if not left:
                self.waiting.removeKey((block,))
            elif left != entries:
                self.waiting.updateValue((block,), (json.dumps(left),))
            if sent >= self.budget or failures >= self.max_failures:
                return


def start_delivery(
    requests: DataFrame, send: Callable[[str], tuple[str, str]], answers_dir: str, checkpoint: str, budget: int, max_failures: int,
    retry_seconds: float | None = None,
) -> StreamingQuery:
    """Start the delivery of a stream of ``requests``; answers are appended to ``answers_dir``.

    Without ``retry_seconds`` it ends when all requests that are there were taken up. With it,
    it goes on until it is stopped, and visits each source again after so many seconds."""
    timed = retry_seconds is not None
    conf, provider = requests.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider, None)
    conf.set(provider, ROCKSDB)
    try:
        answers = requests.groupBy("source_id").transformWithState(
            SourceCycle(SharedSend(requests.sparkSession, send), budget, max_failures, retry_seconds), RESPONSES_SCHEMA, outputMode="Append", timeMode="ProcessingTime" if timed else "None"
        )
        writer = answers.writeStream.format("parquet").option("path", answers_dir).option("checkpointLocation", checkpoint)
        return (writer.trigger(processingTime="0 seconds") if timed else writer.trigger(availableNow=True)).start()
    finally:
        conf.unset(provider) if before is None else conf.set(provider, before)


def read_requests(spark: SparkSession, out_root: str) -> DataFrame:
    """The requests that :func:`sync_stream` prepares, as a stream."""
    return spark.readStream.schema(REQUESTS).parquet(os.path.join(out_root, "requests", "*"))


def sync_stream(
    spark: SparkSession, journal_path: str, tables: dict[str, DataFrame], resources: DataFrame, send: Callable[[str], tuple[str, str]],
    out_root: str, checkpoint: str, host: str, budget: int = acks.DEFAULT_BUDGET, max_failures: int = acks.DEFAULT_MAX_FAILURES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take up the journal files that arrived and run the cycle for every source with a sync
    name. Entries, requests and answers are kept under ``out_root``; see :func:`cycle_results`."""
    names = per_source(usable_names(source_names(resources)))
    requests_root = os.path.join(out_root, "requests")
    reader = spark.readStream.schema(OUTBOX_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def prepare(batch: DataFrame, batch_id: int) -> None:
        commit_version(spark, entries_of(batch), os.path.join(out_root, "entries"), batch_id)
        waits = queues.in_store_queue(F.col("status")) | queues.in_apply_queue(F.col("status"))
        entries = entries_of(batch.filter(waits)).join(names, "source_id", "left_semi")
        # Written first, so that only the rows it names are taken from the store tables.
        entries = spark.read.parquet(write_version(entries, new_run_dir(spark, "sync_stream")))
        rows = payloads.hydrate(entries, payloads.rows_named(entries, tables), keep=tuple(entries.columns)).join(names, "source_id")
        store = payloads.store_requests(rows, host, keep=("status",)).withColumnRenamed("request", "store")
        apply = payloads.apply_requests(entries.join(names, "source_id"), host).withColumnRenamed("request", "apply")
        store.join(apply, ["source_id", "id"]).write.mode("overwrite").parquet(os.path.join(requests_root, f"batch-{batch_id:010d}"))

    arriving = reader.parquet(journal_path).writeStream.foreachBatch(prepare)
    arriving.option("checkpointLocation", os.path.join(checkpoint, "requests")).trigger(availableNow=True).start().awaitTermination()

    # Every run polls for every source, and so takes up what waits from earlier runs.
    polls = payloads.poll_requests(names, host).select(
        "source_id", F.lit(None).cast("long").alias("id"), F.lit(None).cast("int").alias("status"), F.col("request").alias("store"), F.lit(None).cast("string").alias("apply")
    )
    write_version(polls, os.path.join(requests_root, f"run-{uuid.uuid4().hex}"))
    answers_dir, at = os.path.join(out_root, "answers"), os.path.join(checkpoint, "delivery")
    start_delivery(read_requests(spark, out_root), send, answers_dir, at, budget, max_failures).awaitTermination()


def cycle_results(spark: SparkSession, out_root: str, resources: DataFrame, inbox: DataFrame, products: DataFrame, now: dt.datetime, out_dir: str) -> DataFrame:
    """The journal after all that the stream did so far. Written to ``out_dir`` with the
    ``inbox``, ``products``, ``inbound_receipts`` and ``unusable_sources``."""
    answers = spark.read.schema(RESPONSES_SCHEMA).parquet(os.path.join(out_root, "answers"))
    take_deliveries(read_inbound(answers), inbox, products, now, out_dir)
    write_table(unusable_names(source_names(resources)), out_dir, "unusable_sources")
    entries = read_committed(spark, os.path.join(out_root, "entries"), OUTBOX_SCHEMA)
    return written(acks.update_journal(entries, acks.classify_acks(acks.parse_acks(answers)), now), out_dir, "outbox")
