"""Inbound changes: the server's answers to poll requests.

A poll answer is ``{"error": ..., "item": {CHID, TABLENAME, KEYNAME, KEYVAL, CRDATE,
VALUES}}``, or ``"item": null`` when the server has nothing more. Each attempt is
classified as ``unreadable`` (not JSON, wrong content type), ``error``, ``empty``
or ``item``; items carry one change addressed to the polling source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions.json import looks_like_object, member, member_text, parse_object
from tillsync.functions.text import parse_strict_timestamp
from tillsync.schemas import RESPONSES_SCHEMA

JSON_CONTENT_TYPE = "application/json"

# Columns of a classified poll answer.
INBOUND_COLUMNS = [
    "source_id",
    "attempt_no",
    "kind",
    "change_id",
    "table_name",
    "key_name",
    "key_val",
    "created_at",
    "payload",
]


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """Repeated log rows of one ``(source_id, phase, attempt_no)`` are one attempt."""
    return responses.dropDuplicates(["source_id", "phase", "attempt_no"])


def readable_body(content_type, body):
    """Parsed body when the answer is a JSON object with a JSON content type, else NULL."""
    ok = F.coalesce(content_type.contains(JSON_CONTENT_TYPE), F.lit(False)) & looks_like_object(body)
    return F.when(ok, parse_object(body))


def answered_item(content_type: str | None, body: str | None) -> bool | None:
    """Whether one poll answer carries a change; None for errors and unreadable answers."""
    if JSON_CONTENT_TYPE not in (content_type or ""):
        return None
    try:
        answer = json.loads(body or "")
        return None if answer.get("error") is not None else answer.get("item") is not None
    except (ValueError, AttributeError):
        return None


def classify_polls(polls: DataFrame) -> DataFrame:
    """Classify poll attempts (one row per attempt) and extract their changes."""
    v = F.col("_v")
    item = member(v, "$.item")
    error = member_text(v, "$.error")
    kind = (
        F.when(v.isNull(), F.lit("unreadable"))
        .when(error.isNotNull(), F.lit("error"))
        .when(item.isNull() | (F.to_json(item) == "null"), F.lit("empty"))
        .otherwise(F.lit("item"))
    )
    parsed = polls.select(
        "source_id", "attempt_no", readable_body(F.col("content_type"), F.col("body")).alias("_v")
    ).withColumn("kind", kind)
    is_item = F.col("kind") == "item"
    values = F.coalesce(
        F.try_variant_get(v, "$.item.VALUES", "map<string,string>"),
        F.create_map().cast("map<string,string>"),
    )
    return parsed.select(
        "source_id",
        "attempt_no",
        "kind",
        F.when(is_item, member_text(v, "$.item.CHID")).alias("change_id"),
        F.when(is_item, member_text(v, "$.item.TABLENAME")).alias("table_name"),
        F.when(is_item, member_text(v, "$.item.KEYNAME")).alias("key_name"),
        F.when(is_item, member_text(v, "$.item.KEYVAL")).alias("key_val"),
        F.when(is_item, parse_strict_timestamp(member_text(v, "$.item.CRDATE"))).alias("created_at"),
        F.when(is_item, values).alias("payload"),
    )


def read_inbound(responses: DataFrame) -> DataFrame:
    """All poll attempts of a response log, classified: one row per attempt."""
    polls = distinct_attempts(responses.filter(F.col("phase") == "poll"))
    return classify_polls(polls)


def read_inbound_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read response logs from parquet files; a stream when ``streaming``."""
    if streaming:
        raw = spark.readStream.schema(RESPONSES_SCHEMA).parquet(path)
        return classify_polls(raw.filter(F.col("phase") == "poll"))
    return read_inbound(spark.read.schema(RESPONSES_SCHEMA).parquet(path))
