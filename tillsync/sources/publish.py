"""Delivering requests: to files, or to a receiver through a send function.

Within a source, no request may go out before one with a smaller id. Requests
are therefore grouped by source and sorted by their sequence number; a batch
holds at most the batch size per source, so no group grows with the data.
Answers are written once, before anything reads them, so a retried task never
acts on an answer twice.

A queue's head blocks the entries behind it: ``deliver_queue`` repeats it until it
leaves the queue, and gives up on the source at its limits.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillsync.schemas import RESPONSES_SCHEMA
from tillsync.sources.inbound import JSON_CONTENT_TYPE

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("request", T.StringType()),
    ]
)


def publish(requests: DataFrame, sink_dir: str) -> str:
    """Write requests as JSON lines, one folder per source, in ``seq`` order."""
    (
        requests.repartition("source_id")
        .sortWithinPartitions("source_id", "seq")
        .write.mode("errorifexists")
        .partitionBy("source_id")
        .json(sink_dir)
    )
    return sink_dir


def read_published(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Requests written by :func:`publish`: ``source_id, seq, id, request``."""
    schema = T.StructType([*REQUEST_LOG_SCHEMA.fields, T.StructField("source_id", T.StringType())])
    df = spark.read.schema(schema).json(sink_dir)
    return df.select("source_id", "seq", "id", "request")


def ask(send: Callable[[str], tuple[str, str]], request: str) -> tuple[str | None, str]:
    """The answer to a request: its content type and body."""
    try:
        return send(request)
    except Exception as exc:
        # No answer: logged as a transport failure, as a broken connection is,
        # rather than failing and resending the task.
        return None, f"{type(exc).__name__}: {exc}"[:1024]


def _log_answers(requests: DataFrame, responses_dir: str, phase: str, attempts: Callable) -> DataFrame:
    """Run ``attempts`` over each task's requests, sorted by source and ``seq``, and log
    the ``(source_id, attempt_no, id, content_type, body)`` that it yields."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answer = attempts()
        for pdf in batches:
            rows = []
            for source_id, seq, id_, request in pdf[["source_id", "seq", "id", "request"]].itertuples(index=False):
                entry = None if pd.isna(id_) else int(id_)
                for number, content_type, body in answer(source_id, int(seq), request):
                    rows.append((source_id, phase, number, entry, dt.datetime.now(), content_type, body))
            if rows:
                out = pd.DataFrame(rows, columns=RESPONSES_SCHEMA.names)
                yield out.astype({"attempt_no": "int64", "id": "Int64"})

    answers = requests.repartition("source_id").sortWithinPartitions("source_id", "seq").mapInPandas(run, RESPONSES_SCHEMA)
    answers.write.mode("errorifexists").parquet(responses_dir)
    return requests.sparkSession.read.schema(RESPONSES_SCHEMA).parquet(responses_dir)


def deliver(
    requests: DataFrame,
    send: Callable[[str], tuple[str, str]],
    responses_dir: str,
    phase: str = "store",
) -> DataFrame:
    """Send each request once through ``send(request) -> (content_type, body)`` in id
    order per source, write the answers as a response log to ``responses_dir``
    and return that log as written.

    ``send`` runs on the executors, one source after another within a task;
    Arrow batches carry the requests in and the answers out. A ``send`` that
    raises is logged as an unreadable answer, which the acknowledgement rules
    count as a failed attempt.
    """
    return _log_answers(requests, responses_dir, phase, lambda: lambda source, seq, request: [(seq, *ask(send, request))])


def answered_state(content_type: str | None, body: str | None) -> int | None:
    """The state that an answer gives its entry; None for errors and unreadable answers."""
    if JSON_CONTENT_TYPE not in (content_type or ""):
        return None
    try:
        answer = json.loads(body or "")
        item = answer["resultItem"] if answer.get("error") is None else None
        state = item.get("STATE")
    except (ValueError, KeyError, AttributeError):
        return None
    return int(state) if isinstance(state, str) and re.fullmatch("-?[0-9]{1,9}", state) else None


def deliver_queue(
    requests: DataFrame, send: Callable[[str], tuple[str, str]], responses_dir: str, phase: str, budget: int, max_failures: int
) -> DataFrame:
    """Like :func:`deliver`, for the ``store`` or ``apply`` queue of each source.

    A request is repeated until its entry leaves the queue: any state does that for
    ``store``, one above 0 for ``apply``. Nothing more is sent for a source after
    ``budget`` requests, or after ``max_failures`` in a row that were not accepted.
    Attempts are numbered from 1 per source."""

    def attempts():
        source, sent, failures = None, 0, 0

        def answer(source_id, seq, request):
            nonlocal source, sent, failures
            if source_id != source:
                source, sent, failures = source_id, 0, 0
            waits = True
            while waits and sent < budget and failures < max_failures:
                content_type, body = ask(send, request)
                state = answered_state(content_type, body)
                waits = state is None or (phase == "apply" and state <= 0)
                accepted = state == 1 or (phase == "store" and state == 0)
                sent, failures = sent + 1, 0 if accepted else failures + 1
                yield sent, content_type, body

        return answer

    return _log_answers(requests, responses_dir, phase, attempts)
