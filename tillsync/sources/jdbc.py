"""Source databases over JDBC.

Reads use Spark's JDBC source: a numeric key column and bounds split a table into
parallel range queries, and filters on the result are pushed into the database.
Writes stage the changes in a table of the database in parallel, then apply them
with one set-based statement per operation, which the caller runs through its
own connection (``execute``), since a DataFrame has no way to run DML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.schemas import TableSpec


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a table (or ``(SELECT ...) t``) with its run-time schema.

    With ``column`` and bounds the read is split into ``num_partitions`` range
    queries; ``predicates`` gives one query per predicate instead (for text keys,
    e.g. one per source database or key prefix)."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if column is not None:
        return spark.read.jdbc(
            url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_snapshot(
    spark: SparkSession, url: str, specs: tuple[TableSpec, ...], schema: str = "APP",
    properties: dict | None = None, key_predicate: str | None = None,
) -> dict[str, DataFrame]:
    """Every tracked table of one database, optionally limited by a key predicate."""
    out = {}
    for spec in specs:
        q = f"{schema}.{spec.table.upper()}"
        if key_predicate:
            q = f"(SELECT * FROM {q} WHERE {key_predicate}) t"
        out[spec.table] = read_jdbc(spark, url, q, properties)
    return out


def merge_statements(spec: TableSpec, target: str, staging: str, columns: list[str], op_col: str = "otype") -> list[str]:
    """Set-based statements applying a staging table to ``target`` as upserts:
    keys staged as ``I`` or ``U`` update the row when it exists and insert it when
    it does not; keys staged as ``D`` are deleted. Staged text is cast back to
    ``VARCHAR`` so databases that store staged strings as CLOBs can compare it."""
    keys = list(spec.key_columns)
    match = " AND ".join(f"t.{k} = CAST(s.{k} AS VARCHAR(256))" if i == 0 else f"t.{k} = s.{k}" for i, k in enumerate(keys))
    values = [c for c in columns if c not in keys]
    upsert = f"s.{op_col} IN ('I', 'U')"
    sets = ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE {upsert} AND {match})" for c in values)
    update = f"UPDATE {target} AS t SET {sets} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {upsert} AND {match})"
    delete = f"DELETE FROM {target} AS t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{op_col} = 'D' AND {match})"
    cols = ", ".join(columns)
    insert = (
        f"INSERT INTO {target} ({cols}) SELECT {', '.join('s.' + c for c in columns)} FROM {staging} s "
        f"WHERE {upsert} AND NOT EXISTS (SELECT 1 FROM {target} t WHERE {match})"
    )
    return [update, delete, insert]


def latest_per_key(changes: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One change per key: the one with the largest ``order_col`` (a journal id).
    ``max_by`` aggregates partially before the shuffle, so a key changed very
    often is no hot spot."""
    rest = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_col).alias("_c"))
    return latest.select(*keys, *[F.col(f"_c.{c}").alias(c) for c in rest]).select(*changes.columns)


def write_jdbc(
    changes: DataFrame,
    url: str,
    spec: TableSpec,
    target: str,
    execute: Callable[[str], None],
    staging: str | None = None,
    properties: dict | None = None,
    op_col: str = "otype",
    order_col: str = "id",
) -> list[str]:
    """Write keyed updates, deletes and inserts back into a database.

    ``changes`` holds the target's columns, ``op_col`` and ``order_col``. The
    latest change per key (largest ``order_col``) is staged, so each key gets one
    statement's worth of change and a replayed batch leaves the same rows.
    Returns the statements run."""
    staging = staging or f"{target}_STAGE"
    keys = list(spec.key_columns)
    staged = latest_per_key(changes, keys, order_col).drop(order_col) if order_col in changes.columns else changes
    staged.write.jdbc(url, staging, mode="overwrite", properties=dict(properties or {}))
    statements = merge_statements(spec, target, staging, [c for c in staged.columns if c != op_col], op_col)
    for s in statements:
        execute(s)
    return statements
