"""What an entry ships: the current row it names, as a name-to-text payload, and the
JSON requests that carry entries to the sync service.

The payload is the row at send time, not at change time. An entry whose row is
gone (a delete, or a row removed since) ships its keys with an empty payload and
``row_found = false``; the receiving side acknowledges it without applying it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.functions.keys import entries_of, line_key
from tillsync.functions.text import timestamp_text, value_text
from tillsync.schemas import POS_STORE_TABLES, TableSpec

STORE_REQUEST = "storeSyncOutData"
APPLY_REQUEST = "applySyncOutData"
POLL_REQUEST = "getSyncIncData"


def empty_payload() -> Column:
    return F.create_map().cast("map<string,string>")


def payload_of(df: DataFrame, exclude=("source_id", "attributes"), prefix: str = "", preserve_nulls: bool = False) -> Column:
    """Map of upper-case column name to text for every column of ``df`` except
    ``exclude``. NULL becomes the empty text, as the service expects it, unless
    ``preserve_nulls``: then a receiver can tell NULL and '' apart. ``prefix`` stands
    before the names of the columns that are read."""
    pairs = []
    for f in df.schema.fields:
        if f.name not in exclude:
            text = value_text(F.col(prefix + f.name), f.dataType)
            pairs += [F.lit(f.name.upper()), text if preserve_nulls else F.coalesce(text, F.lit(""))]
    return F.create_map(*pairs) if pairs else empty_payload()


def row_payloads(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row of a tracked table with its payload, keyed by source and key columns."""
    return rows.select(
        "source_id", *spec.key_columns, payload_of(rows, spec.exclude).alias("payload")
    )


def hydrate(
    entries: DataFrame,
    tables: dict[str, DataFrame],
    specs: tuple[TableSpec, ...] = POS_STORE_TABLES,
    keep: tuple[str, ...] = (),
    preserve_nulls: bool = False,
) -> DataFrame:
    """Join every entry to the current row it names: ``source_id, id, row_found,
    payload`` and the entry columns listed in ``keep``.

    One chain of left equi-joins on (table name, source, typed keys), one per
    tracked table. The single-key tables share the same join keys, so the entries
    are shuffled once for all of them; the payload is rendered right after each
    join so rows stay narrow. Entries naming the same row share it; deletes and
    missing rows get an empty payload.
    """
    base = ["source_id", "id", "table_name", "otype", "key1_val"]
    extra = [c for c in keep if c not in base]
    e = entries.select(*base, *extra, line_key(F.col("key2_val")).alias("_line"))
    found, rendered = [], []
    ordered = sorted((s for s in specs if s.table in tables), key=lambda s: s.composite)
    for i, spec in enumerate(ordered):
        p = f"_r{i}_"
        rows = tables[spec.table]
        r = rows.select(*[F.col(c).alias(p + c) for c in rows.columns]).withColumn(p + "table", F.lit(spec.journal_name))
        cond = (
            (e["table_name"] == r[p + "table"])
            & (e["source_id"] == r[p + "source_id"])
            & (e["key1_val"] == r[p + spec.key_columns[0]])
        )
        if spec.composite:
            cond = cond & (e["_line"] == r[p + spec.key_columns[1]])
        hit = F.col(p + spec.key_columns[0]).isNotNull()
        payload = payload_of(rows, spec.exclude, p, preserve_nulls)
        e = e.join(r, cond, "left").select(
            *e.columns,
            hit.alias(f"_found{i}"),
            F.when(hit, payload).alias(f"_payload{i}"),
        )
        found.append(F.col(f"_found{i}"))
        rendered.append(F.col(f"_payload{i}"))
    row_found = F.lit(False)
    for c in found:
        row_found = row_found | c
    payload = F.when(F.col("otype") == "D", empty_payload()).otherwise(F.coalesce(*rendered, empty_payload()))
    out = ["source_id", "id", *[c for c in keep if c not in ("source_id", "id")]]
    return e.select(*out, row_found.alias("row_found"), payload.alias("payload"))


def rows_named(entries: DataFrame, tables: dict[str, DataFrame], specs: tuple[TableSpec, ...] = POS_STORE_TABLES) -> dict[str, DataFrame]:
    """Each table cut down to the rows that ``entries`` name.

    For a batch that is small beside the tables: its keys are broadcast if Spark finds
    them small enough, and then only the named rows are shuffled by :func:`hydrate`."""
    out = {}
    for spec in specs:
        if spec.table in tables:
            keys = [F.col("key1_val").alias(spec.key_columns[0])]
            if spec.composite:
                keys.append(line_key(F.col("key2_val")).alias(spec.key_columns[1]))
            named = entries.filter(F.col("table_name") == spec.journal_name).select("source_id", *keys)
            out[spec.table] = tables[spec.table].join(named, ["source_id", *spec.key_columns], "left_semi")
    return out


def orphans(entries: DataFrame, tables: dict[str, DataFrame], specs=POS_STORE_TABLES) -> DataFrame:
    """Insert and update entries of tracked tables whose row no longer exists."""
    names = [s.journal_name for s in specs if s.table in tables]
    mine = entries_of(entries.filter(F.col("table_name").isin(names) & F.col("otype").isin("I", "U")))
    gone = hydrate(mine, tables, specs).filter(~F.col("row_found")).select("source_id", "id")
    return mine.join(gone, ["source_id", "id"], "left_semi")


def _envelope(kind: str, host: str) -> list[Column]:
    return [
        F.lit(kind).alias("syncServiceClientRequestType"),
        F.col("pos_name").alias("POS_Name"),
        F.lit(host).alias("POS_HOST_Name"),
    ]


def store_requests(entries: DataFrame, host: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Store request per entry. ``entries`` carries the journal columns, ``pos_name``
    and ``payload``; NULL entry fields are left out of the JSON."""
    out = F.struct(
        F.col("id").cast("string").alias("ID"),
        timestamp_text(F.col("created_at")).alias("CRDATE"),
        F.col("table_name").alias("TABLENAME"),
        F.col("otype").alias("OTYPE"),
        F.col("key1_name").alias("TABLEKEY1IDNAME"),
        F.col("key1_val").alias("TABLEKEY1IDVAL"),
        F.col("key2_name").alias("TABLEKEY2IDNAME"),
        F.col("key2_val").alias("TABLEKEY2IDVAL"),
    )
    req = F.struct(*_envelope(STORE_REQUEST, host), out.alias("SyncDataOut"), F.col("payload").alias("SyncDataOutValues"))
    return entries.select("source_id", "id", *keep, F.to_json(req).alias("request"))


def apply_requests(entries: DataFrame, host: str) -> DataFrame:
    """Apply request per entry: only the entry id travels."""
    req = F.struct(*_envelope(APPLY_REQUEST, host), F.struct(F.col("id").cast("string").alias("ID")).alias("SyncDataOut"))
    return entries.select("source_id", "id", F.to_json(req).alias("request"))


def poll_requests(names: DataFrame, host: str) -> DataFrame:
    """One poll request per source with a usable sync name."""
    return names.select("source_id", F.to_json(F.struct(*_envelope(POLL_REQUEST, host))).alias("request"))
