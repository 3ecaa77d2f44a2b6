"""Receiving side: stage what store requests carry, apply what apply requests name.

Resending is always safe. A store request overwrites its staged copy (status 0);
an apply request re-applies its change. A replica row follows the entry with the
largest id for its key, so an older change can never overwrite a newer one, and a
delete removes the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.functions.keys import entries_of, line_key
from tillsync.operators.payloads import payload_of
from tillsync.schemas import TableSpec


def stage_changes(sent: DataFrame, journal: DataFrame) -> DataFrame:
    """Staged entries: one row per (source_id, id) sent at least once, status 0,
    with the number of sends. ``sent`` has one row per attempt (source_id, id)."""
    sends = sent.groupBy("source_id", "id").agg(F.count(F.lit(1)).alias("sends"))
    e = entries_of(journal).select("source_id", "id", "table_name", "otype", "key1_val", "key2_val")
    return e.join(sends, ["source_id", "id"]).select(
        "source_id", "id", "table_name", "otype", "key1_val", "key2_val", F.lit(0).alias("status"), "sends"
    )


def merge_staged(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stage a new batch over earlier ones: the latest copy of an entry wins and
    resent entries add no rows."""
    cols = ["source_id", "id", "table_name", "otype", "key1_val", "key2_val", "status"]
    old = staged.select(*cols).join(incoming.select("source_id", "id"), ["source_id", "id"], "left_anti")
    return old.unionByName(incoming.select(*cols).dropDuplicates(["source_id", "id"]))


def latest_per_key(entries: DataFrame) -> DataFrame:
    """Per named row (source, table, key1_val, integer line): the latest entry's id,
    operation and status, and how many entries name the row."""
    e = entries_of(entries).withColumn("line", line_key(F.col("key2_val")))
    return e.groupBy("source_id", "table_name", "key1_val", "line").agg(
        F.max("id").alias("last_id"),
        F.max_by(F.struct("otype", "status"), "id").alias("_l"),
        F.count(F.lit(1)).alias("entries"),
    ).select(
        "source_id", "table_name", "key1_val", "line", "last_id",
        F.col("_l.otype").alias("otype"), F.col("_l.status").alias("status"), "entries",
    )


def apply_staged(replica: DataFrame, current: DataFrame, entries: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Bring a replica of one table up to date; returns (replica, acks).

    Per key the entry with the largest id decides: ``D`` removes the row, ``I``
    or ``U`` sets it to the current source row, or leaves the replica as it was
    when the source row is gone -- that entry is acknowledged without applying
    it (``acks.applied`` false). Keys without entries keep their row. Copies of an
    entry have its id, so they don't change which one decides.
    """
    keys = ["source_id", *spec.key_columns]
    k1, k2 = spec.key_columns[0], (spec.key_columns[1] if spec.composite else None)
    mine = entries.filter(F.col("table_name") == spec.journal_name)
    named = mine.select(
        "source_id",
        F.col("key1_val").alias(k1),
        *([line_key(F.col("key2_val")).alias(k2)] if k2 else []),
        F.col("id").alias("_entry"),
        "otype",
    )
    last = named.groupBy(*keys).agg(F.max_by("otype", "_entry").alias("_op"), F.max("_entry").alias("_id"))
    present = current.select(*keys).withColumn("_now", F.lit(True))
    decided = last.join(present, keys, "left")
    sets = F.col("_op").isin("I", "U") & F.col("_now").isNotNull()
    removes = F.col("_op") == "D"
    # Semi-joins let Spark see how few rows a small batch of entries can touch; it then
    # leaves the tables where they are.
    wanted = last.filter(F.col("_op").isin("I", "U")).select(*keys)
    replaced = wanted.join(current.select(*keys), keys, "left_semi").unionByName(last.filter(removes).select(*keys))
    kept = replica.join(replaced, keys, "left_anti")
    fresh = current.join(wanted, keys, "left_semi")
    acks = decided.select(
        "source_id", F.col("_id").alias("id"), "_op",
        (removes | sets).alias("applied"),
    ).withColumnRenamed("_op", "otype")
    return kept.select(*replica.columns).unionByName(fresh.select(*replica.columns)), acks


def drift(matched: DataFrame, entries: DataFrame, with_lines: list[str]) -> DataFrame:
    """Rows that still differ after ``entries`` brought a replica up to date.

    ``matched`` has every row of the replica's start and of the source (``source_id,
    table_name, key1_val, line``) with its change ``otype``, NULL if equal. The entry
    with the largest id decides: after ``D`` the replica lacks the row, after ``I`` or
    ``U`` it has the source's row if there is one. Entries with another operation, or of
    the tables ``with_lines`` without an integer line, are ignored."""
    key = ["source_id", "table_name", "key1_val"]
    line = F.when(F.col("table_name").isin(with_lines), line_key(F.col("key2_val")))
    valid = entries.filter(F.col("otype").isin("I", "U", "D") & (~F.col("table_name").isin(with_lines) | line.isNotNull()))
    last = valid.groupBy(*[F.col(c).alias(f"_{c}") for c in key], line.alias("_line")).agg(F.max_by("otype", "id").alias("_op"))
    same = F.col("line").eqNullSafe(F.col("_line"))
    for c in key:
        same = same & (F.col(c) == F.col(f"_{c}"))
    at_source = ~F.col("otype").eqNullSafe("D")
    unsent = F.when(F.col("otype") == "I", "missing").when(F.col("otype") == "D", "extra").when(F.col("otype") == "U", "changed")
    found = F.when(F.col("_op") == "D", F.when(at_source, "missing")).when(F.col("_op").isNull() | ~at_source, unsent)
    return matched.join(last, same, "left").select(*key, "line", found.alias("drift")).filter("drift is not null")


def as_replica(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """A tracked table in the form that :func:`apply_shipped` keeps: the row's key, its
    columns as text (NULL stays NULL), its attributes, and no applied entry yet."""
    return rows.select(
        "source_id",
        F.lit(spec.journal_name).alias("table_name"),
        F.col(spec.key_columns[0]).alias("key1_val"),
        (F.col(spec.key_columns[1]) if spec.composite else F.lit(None)).cast("int").alias("line"),
        payload_of(rows, spec.exclude, preserve_nulls=True).alias("payload"),
        (F.col("attributes") if "attributes" in rows.columns else F.lit(None)).cast("binary").alias("attributes"),
        F.lit(None).cast("long").alias("last_id"),
    )


def is_applicable() -> Column:
    """Deletes, and inserts and updates that carry a row."""
    return (F.col("otype") == "D") | (F.col("otype").isin("I", "U") & F.col("payload").isNotNull())


def apply_shipped(rows: DataFrame, shipped: DataFrame) -> DataFrame:
    """Bring a replica up to date from shipped changes (``source_id, id, table_name,
    otype, key1_val, line, payload``) without looking at the source.

    The change with the largest id decides a row. Deleted rows stay, without payload,
    so that ``last_id`` keeps an older change from bringing them back. Attributes are
    never shipped: a row keeps its own until a delete of it arrives, early or late. So
    batches can be repeated, cut differently or swapped, and the replica is the same."""
    key = ["source_id", "table_name", "key1_val", "line"]
    new = shipped.filter(is_applicable()).groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
        F.max("id").alias("_id"),
        F.max_by(F.when(F.col("otype") != "D", F.col("payload")), "id").alias("_payload"),
        F.bool_or(F.col("otype") == "D").alias("_deleted"),
    )
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    newer = F.col("_id") > F.coalesce("last_id", F.lit(-1))
    return rows.join(new, same, "full_outer").select(
        *[F.coalesce(c, f"_{c}").alias(c) for c in key],
        F.when(newer, F.col("_payload")).otherwise(F.col("payload")).alias("payload"),
        F.when(~F.coalesce("_deleted", F.lit(False)), F.col("attributes")).alias("attributes"),
        F.greatest("last_id", "_id").alias("last_id"),
    )
