"""Change capture by comparing two snapshots of a tracked table.

Databases log every write with triggers; a snapshot pair gives the net change
instead: rows only in ``after`` are inserts, rows only in ``before`` deletes, and
rows in both whose non-key values differ (NULL equal to NULL, exact comparison)
updates. One full outer join on (source, keys) finds all three. Changes become
journal entries (keys as text, creation time, no attempts, NULL status) and are
numbered after each source's high-water mark, so ids are never reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.functions.keys import entries_of, line_key, per_source
from tillsync.functions.text import ntz
from tillsync.operators.sequence import number_rows
from tillsync.schemas import OUTBOX_COLUMNS, TableSpec


def _keys(spec: TableSpec) -> list[str]:
    return ["source_id", *spec.key_columns]


def _value_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    keys = set(_keys(spec))
    return [c for c in df.columns if c not in keys]


def match_snapshots(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """All keys of both snapshots with their change type ``otype`` (I, U or D), NULL
    where the rows are equal."""
    keys = _keys(spec)
    values = _value_columns(after, spec)
    b = before.select(*keys, F.struct(*values).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full_outer")
    otype = (
        F.when(F.col("_in_b").isNull(), F.lit("I"))
        .when(F.col("_in_a").isNull(), F.lit("D"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("U"))
    )
    return j.select(*keys, otype.alias("otype"))


def compare_snapshots(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys with their change type ``otype`` (I, U or D); unchanged keys dropped."""
    return match_snapshots(before, after, spec).filter(F.col("otype").isNotNull())


def capture_inserts(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    keys = _keys(spec)
    return after.select(*keys).join(before.select(*keys), keys, "left_anti")


def capture_deletes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    keys = _keys(spec)
    return before.select(*keys).join(after.select(*keys), keys, "left_anti")


def capture_updates(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    keys = _keys(spec)
    values = _value_columns(after, spec)
    b = before.select(*keys, F.struct(*values).alias("_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"))
    return b.join(a, keys).filter(~F.col("_a").eqNullSafe(F.col("_b"))).select(*keys)


def to_journal(changes: DataFrame, spec: TableSpec, now: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Journal entry form of captured changes, not yet numbered: keys as text
    (line numbers unpadded), created at ``now``, 0 attempts, NULL status."""
    (k1_name, k1_col) = spec.keys[0]
    if spec.composite:
        (k2_name, k2_col) = spec.keys[1]
        k2n, k2v = F.lit(k2_name), F.col(k2_col).cast("string")
    else:
        k2n, k2v = F.lit(None).cast("string"), F.lit(None).cast("string")
    return changes.select(
        "source_id",
        F.lit(spec.journal_name).alias("table_name"),
        "otype",
        F.lit(k1_name).alias("key1_name"),
        F.col(k1_col).cast("string").alias("key1_val"),
        k2n.alias("key2_name"),
        k2v.alias("key2_val"),
        ntz(now).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("int").alias("status"),
        F.lit(0).cast("int").alias("attempts"),
        F.lit(None).cast("timestamp_ntz").alias("applied_at"),
        F.lit(None).cast("string").alias("msg"),
        *keep,
    )


def high_water_marks(journal: DataFrame) -> DataFrame:
    """Largest id and number of entries per source."""
    return entries_of(journal).groupBy("source_id").agg(
        F.max("id").alias("last_id"), F.count(F.lit(1)).alias("entries")
    )


def sale_order(tables: list[str]) -> list[Column]:
    """Numbering order of entries of several tables: like :func:`entry_order`, but within
    each operation table by table, parents first (``tables``); deletes in reverse."""
    place = F.array_position(F.lit(tables), F.col("table_name"))
    operation, *keys = entry_order()
    return [operation, F.when(F.col("otype") == "D", -place).otherwise(place), *keys]


def entry_order() -> list[Column]:
    """Numbering order of new entries: inserts, then updates, then deletes; within
    each, key text in binary order, then line number."""
    rank = F.when(F.col("otype") == "I", 0).when(F.col("otype") == "U", 1).when(F.col("otype") == "D", 2).otherwise(3)
    return [rank, F.col("key1_val"), line_key(F.col("key2_val"))]


def number_entries(new: DataFrame, marks: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Give new entries ids after their source's high-water mark (0 if none), in
    ``order`` (by default :func:`entry_order`, for entries of one table)."""
    seq = number_rows(new, ["source_id"], order or entry_order(), "_seq")
    return seq.join(per_source(marks.select("source_id", "last_id")), "source_id", "left").withColumn(
        "id", (F.coalesce(F.col("last_id"), F.lit(0)) + F.col("_seq")).cast("long")
    ).drop("_seq", "last_id")


def append_journal(journal: DataFrame, new: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """The journal with new entries appended: every entry once, ids increasing
    and never reused. ``marks`` may carry high-water marks that outlive purges;
    by default the largest id present is used."""
    if marks is None:
        marks = high_water_marks(journal)
    numbered = number_entries(new, marks)
    return entries_of(journal).select(*OUTBOX_COLUMNS).unionByName(numbered.select(*OUTBOX_COLUMNS))


def suppress_echo(changes: DataFrame, actor_col: str, sync_actor: str) -> DataFrame:
    """Drop changes made by the sync login itself (logins compare case-blind);
    changes without an actor are kept."""
    return changes.filter(~F.upper(F.col(actor_col)).eqNullSafe(F.upper(F.lit(sync_actor))))


def drop_logged_writes(changes: DataFrame, writes: DataFrame, sync_login: str) -> DataFrame:
    """Drop net changes that the sync itself made, by the log of row writes.

    ``changes`` (``source_id, table_name, otype, key1_val, line``) come from snapshots,
    which carry no login; ``writes`` has one row per write with its ``login`` and ``seq``.
    A delete is dropped when the row's last write is a delete by ``sync_login``, another
    change when that login made every write of the row. Unlogged changes are kept.
    Logins compare case-blind; repeated log rows change nothing."""
    mine = F.upper("login") == sync_login.upper()
    row = ["source_id", "table_name", "key1_val"]
    logged = writes.groupBy(*row, F.col("line").alias("_line")).agg(
        F.max_by(mine & (F.col("otype") == "D"), "seq").alias("_purged"), F.bool_and(mine).alias("_own")
    )
    logged = logged.select(*[F.col(c).alias(f"_{c}") for c in row], "_line", "_purged", "_own")
    same = F.col("line").eqNullSafe(F.col("_line"))
    for c in row:
        same = same & (F.col(c) == F.col(f"_{c}"))
    echo = F.when(F.col("otype") == "D", F.col("_purged")).otherwise(F.col("_own"))
    return changes.join(logged, same, "left").filter(~F.coalesce(echo, F.lit(False))).select(changes.columns)


def backfill(rows: DataFrame, parents: DataFrame, spec: TableSpec, now: dt.datetime, predicate: Column | None = None,
             parent_keys: tuple[str, ...] = ("source_id", "id"), keep: tuple[str, ...] = ()) -> DataFrame:
    """Enqueue existing rows that have a parent row (same source and key) and pass
    ``predicate`` as insert entries; ``keep`` columns of the row ride along."""
    r = rows if predicate is None else rows.filter(predicate)
    r = r.join(parents.select(*parent_keys).distinct(), list(parent_keys), "left_semi")
    return to_journal(r.withColumn("otype", F.lit("I")), spec, now, keep=keep)
