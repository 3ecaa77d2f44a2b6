"""Fixed schemas of the journals and message frames, and the tracked-table specs.

The outbox and inbox journals have fixed layouts; business tables keep their own
run-time schemas and are described only by a :class:`TableSpec` (name, key columns,
excluded columns, cascades).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("otype", T.StringType()),
        T.StructField("key1_name", T.StringType()),
        T.StructField("key1_val", T.StringType()),
        T.StructField("key2_name", T.StringType()),
        T.StructField("key2_val", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("applied_at", T.TimestampNTZType()),
        T.StructField("msg", T.StringType()),
    ]
)
OUTBOX_COLUMNS = [f.name for f in OUTBOX_SCHEMA.fields]

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("change_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("key_val", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("applied_at", T.TimestampNTZType()),
        T.StructField("msg", T.StringType()),
    ]
)
INBOX_COLUMNS = [f.name for f in INBOX_SCHEMA.fields]

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("attempt_no", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

RESOURCES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("restype", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Fixed layouts by table name; other tables are read with their own schema.
FIXED_SCHEMAS = {
    "outbox": OUTBOX_SCHEMA,
    "inbox": INBOX_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "resources": RESOURCES_SCHEMA,
}

# Longest message the journal column holds.
MSG_MAX_CHARS = 1024

# Delivery status of an outbox entry: NULL is "not stored" and is never coalesced.
STATUS_STORED = 0
STATUS_FAILED = -1
STATUS_APPLIED = 1


@dataclass(frozen=True)
class TableSpec:
    """How the journal names rows of one tracked table.

    ``journal_name`` is the name entries carry (``APP.TICKETS``), ``table`` the
    extract the rows live in, ``keys`` pairs of (journal key name, column), at most
    two; a second key is an integer line number that entries may carry padded.
    ``exclude`` columns never travel in payloads. ``children`` are cascades that a
    purge of this table's rows also removes, as (child table, child column).
    """

    journal_name: str
    table: str
    keys: tuple[tuple[str, str], ...]
    exclude: tuple[str, ...] = ("source_id", "attributes")
    children: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    purge: bool = True

    @property
    def key_names(self) -> tuple[str, ...]:
        return tuple(k for k, _ in self.keys)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.keys)

    @property
    def composite(self) -> bool:
        return len(self.keys) == 2


# The point-of-sale preset: the tracked tables and the key names their entries carry.
POS_TABLES: tuple[TableSpec, ...] = (
    TableSpec("APP.TICKETS", "tickets", (("ID", "id"),)),
    TableSpec("APP.TICKETLINES", "ticketlines", (("TICKET", "ticket"), ("LINE", "line"))),
    TableSpec("APP.RECEIPTS", "receipts", (("ID", "id"),), children=(("taxlines", "receipt"),)),
    TableSpec("APP.PAYMENTS", "payments", (("ID", "id"),)),
    TableSpec("APP.CLOSEDCASH", "closedcash", (("MONEY", "money"),)),
    TableSpec("APP.RECEIPTS_PURPOSES", "receipts_purposes", (("RECEIPT_ID", "receipt_id"),)),
    TableSpec("APP.RECEIPT_PURPOSES", "receipt_purposes", (("ID", "id"),)),
)

# Tables whose extracts this project ships; the two purpose tables have none.
POS_STORE_TABLES = tuple(s for s in POS_TABLES if s.table in {"tickets", "ticketlines", "receipts", "payments", "closedcash"})

# Journal name of the table whose inserts close a sale (retention boundaries).
SALE_END_TABLE = "APP.PAYMENTS"

# Product catalogue copy that inbound changes upsert into.
PRODUCTS_TABLE = "APP.PRODUCTS"


def spec_by_name(specs=POS_TABLES) -> dict[str, TableSpec]:
    return {s.journal_name: s for s in specs}
