"""Outbound jobs: what waits in the queues, what each entry ships, the requests.

Store tables and the journal are joined per source and key; requests are built
for sources with a usable sync name only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions.keys import entries_of, per_source
from tillsync.operators import payloads, queues
from tillsync.schemas import POS_STORE_TABLES
from tillsync.sources import read_table
from tillsync.sources.resources import source_names as decode_names
from tillsync.sources.resources import unusable_names, usable_names
from tillsync.sources.publish import publish, read_published
from tillsync.sources.storage import new_run_dir, write_version, written

DEFAULT_HOST = "sync-host-01"


def store_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {s.table: read_table(spark, folder, s.table) for s in POS_STORE_TABLES}


def pending_store(spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH) -> DataFrame:
    """Oldest entries not yet stored on the server, per source, up to ``limit``."""
    q = queues.pending_store(read_table(spark, folder, "outbox"), limit)
    return q.select(
        "source_id", "id", F.col("queue_pos").cast("int"), "created_at", "table_name", "otype",
        "key1_name", "key1_val", "key2_name", "key2_val",
    )


def pending_apply(spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH) -> DataFrame:
    """Oldest stored but unapplied entries (status 0 or below), per source."""
    q = queues.pending_apply(read_table(spark, folder, "outbox"), limit)
    return q.select("source_id", "id", F.col("queue_pos").cast("int"), "status", "attempts", "msg")


def blocked_queue_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Queue heads already tried that still wait and block their queue."""
    return queues.blocked_queue_heads(read_table(spark, folder, "outbox"))


def hydrate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal entry with the current row it names, as a text payload."""
    e = entries_of(read_table(spark, folder, "outbox"))
    return payloads.hydrate(e, store_tables(spark, folder))


def row_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket line as the payload the sync service receives."""
    spec = next(s for s in POS_STORE_TABLES if s.table == "ticketlines")
    return payloads.row_payloads(read_table(spark, folder, "ticketlines"), spec)


def orphan_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and update entries whose row no longer exists."""
    return payloads.orphans(read_table(spark, folder, "outbox"), store_tables(spark, folder)).select("source_id", "id", "table_name", "otype", "status")


def source_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's sync name, or why it is unusable."""
    return decode_names(read_table(spark, folder, "resources"))


def next_store_batch(
    spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH, out_dir: str | None = None
) -> DataFrame:
    """What the next run sends: per source the oldest ``limit`` unsent entries with
    the row each ships. Sources without a usable name give no rows; they are written as
    ``unusable_sources`` to ``out_dir`` (by default a new folder)."""
    out_dir = out_dir or new_run_dir(spark, "next_store_batch")
    written(unusable_names(source_names(spark, folder)), out_dir, "unusable_sources")
    b = _store_batch(spark, folder, limit)
    return b.select(
        "source_id", "id", F.col("queue_pos").cast("int"), "pos_name", "table_name", "otype", "row_found", "payload"
    )


def _store_batch(spark: SparkSession, folder: str, limit: int) -> DataFrame:
    """The next store batch of sources with a usable name, hydrated in one pass. The
    batch is written first, so its size is known when the store tables are joined."""
    names = per_source(usable_names(source_names(spark, folder)))
    q = queues.pending_store(read_table(spark, folder, "outbox"), limit).join(names, "source_id", "left_semi")
    q = spark.read.parquet(write_version(q, new_run_dir(spark, "store_batch")))
    h = payloads.hydrate(q, payloads.rows_named(q, store_tables(spark, folder)), keep=tuple(q.columns))
    return h.join(names, "source_id")


def store_requests(spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH, host: str = DEFAULT_HOST) -> DataFrame:
    """JSON store request for each of the oldest ``limit`` unsent entries per source."""
    return payloads.store_requests(_store_batch(spark, folder, limit), host)


def apply_requests(spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH, host: str = DEFAULT_HOST) -> DataFrame:
    """JSON apply request for each of the oldest ``limit`` unapplied entries per source."""
    q = queues.pending_apply(read_table(spark, folder, "outbox"), limit)
    names = per_source(usable_names(source_names(spark, folder)))
    return payloads.apply_requests(q.join(names, "source_id"), host)


def poll_requests(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """One JSON poll request per source with a usable name."""
    return payloads.poll_requests(usable_names(source_names(spark, folder)), host)


def ordered_store_requests(spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH, host: str = DEFAULT_HOST) -> DataFrame:
    """The store requests of the next batch in delivery order: ``seq`` numbers
    each source's requests from 1 in ascending id."""
    b = _store_batch(spark, folder, limit)
    r = payloads.store_requests(b, host, keep=("queue_pos",))
    return r.select("source_id", F.col("queue_pos").cast("long").alias("seq"), "id", "request")


def publish_store_requests(
    spark: SparkSession, folder: str, limit: int = queues.DEFAULT_BATCH, host: str = DEFAULT_HOST,
    sink_dir: str | None = None,
) -> DataFrame:
    """Deliver the next batch's store requests to a sink of JSON lines, one folder
    per source in id order, and return what was written. Without ``sink_dir`` a
    new folder under the shared checkpoint folder is used."""
    sink = sink_dir or new_run_dir(spark, "published_requests")
    publish(ordered_store_requests(spark, folder, limit, host), sink)
    return read_published(spark, sink)


# Oldest 500 unsent entries per source, as DuckDB states them.
OLDEST_UNSENT_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox),
q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY id) AS queue_pos FROM e WHERE status IS NULL)
SELECT source_id, id, CAST(queue_pos AS INTEGER) AS queue_pos, created_at, table_name, otype,
       key1_name, key1_val, key2_name, key2_val
FROM q WHERE queue_pos <= 500
"""

# Oldest 500 stored-but-unapplied entries per source.
OLDEST_UNAPPLIED_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox),
q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY id) AS queue_pos
      FROM e WHERE status IS NOT NULL AND status <= 0)
SELECT source_id, id, CAST(queue_pos AS INTEGER) AS queue_pos, status, attempts, msg
FROM q WHERE queue_pos <= 500
"""

# Heads of the store and apply queues that were already tried.
BLOCKED_HEADS_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) *,
             CASE WHEN status IS NULL THEN 'store' WHEN status <= 0 THEN 'apply' END AS queue FROM outbox),
q AS (SELECT *, row_number() OVER (PARTITION BY source_id, queue ORDER BY id) AS pos,
             count(*) OVER (PARTITION BY source_id, queue) AS n FROM e WHERE queue IS NOT NULL)
SELECT source_id, queue, id, attempts, msg, n - 1 AS behind FROM q WHERE pos = 1 AND attempts > 0
"""

# Each source's sync name decoded from its resources.
SYNC_NAMES_SQL = """
WITH s AS (SELECT DISTINCT source_id FROM resources),
n AS (SELECT source_id, arg_min(content, id) AS content, true AS has
      FROM resources WHERE name = 'POS.clientSyncName' GROUP BY source_id),
j AS (SELECT s.source_id, n.content, n.has,
        CASE WHEN n.has IS NULL THEN 'missing' WHEN n.content IS NULL THEN 'null'
             WHEN octet_length(n.content) = 0 THEN 'empty'
             WHEN try(decode(n.content)) IS NULL THEN 'invalid' END AS problem
      FROM s LEFT JOIN n USING (source_id))
SELECT source_id, CASE WHEN problem IS NULL THEN decode(content) END AS pos_name, problem FROM j
"""

# Insert and update entries whose named row is gone.
ORPHAN_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
SELECT e.source_id, e.id, e.table_name, e.otype, e.status FROM e
WHERE e.otype IN ('I', 'U') AND (
  (e.table_name = 'APP.RECEIPTS' AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.source_id = e.source_id AND r.id = e.key1_val))
  OR (e.table_name = 'APP.TICKETS' AND NOT EXISTS (SELECT 1 FROM tickets r WHERE r.source_id = e.source_id AND r.id = e.key1_val))
  OR (e.table_name = 'APP.PAYMENTS' AND NOT EXISTS (SELECT 1 FROM payments r WHERE r.source_id = e.source_id AND r.id = e.key1_val))
  OR (e.table_name = 'APP.CLOSEDCASH' AND NOT EXISTS (SELECT 1 FROM closedcash r WHERE r.source_id = e.source_id AND r.money = e.key1_val))
  OR (e.table_name = 'APP.TICKETLINES' AND NOT EXISTS (SELECT 1 FROM ticketlines r WHERE r.source_id = e.source_id
        AND r.ticket = e.key1_val AND r.line = TRY_CAST(trim(e.key2_val) AS INTEGER))))
"""

# Payload text of each tracked table's row, as DuckDB renders it (shared by the
# statements below): NULL as '', doubles shortest, timestamps without trailing zeros.
_TS = "regexp_replace(regexp_replace(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '.0')"


def _t(c: str) -> str:
    return f"coalesce({_TS.format(c=c)}, '')"


def _v(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '')"


_PAYLOADS = {
    "r": "MAP {'ID': %s, 'MONEY': %s, 'DATENEW': %s}" % (_v("r.id"), _v("r.money"), _t("r.datenew")),
    "t": "MAP {'ID': %s, 'TICKETTYPE': %s, 'TICKETID': %s, 'PERSON': %s, 'CUSTOMER': %s, 'STATUS': %s}"
    % (_v("t.id"), _v("t.tickettype"), _v("t.ticketid"), _v("t.person"), _v("t.customer"), _v("t.status")),
    "l": "MAP {'TICKET': %s, 'LINE': %s, 'PRODUCT': %s, 'ATTRIBUTESETINSTANCE_ID': %s, 'UNITS': %s, 'PRICE': %s, 'TAXID': %s}"
    % (_v("l.ticket"), _v("l.line"), _v("l.product"), _v("l.attributesetinstance_id"), _v("l.units"), _v("l.price"), _v("l.taxid")),
    "p": "MAP {'ID': %s, 'RECEIPT': %s, 'PAYMENT': %s, 'TOTAL': %s, 'TRANSID': %s, 'RETURNMSG': %s}"
    % (_v("p.id"), _v("p.receipt"), _v("p.payment"), _v("p.total"), _v("p.transid"), _v("p.returnmsg")),
    "c": "MAP {'MONEY': %s, 'HOST': %s, 'HOSTSEQUENCE': %s, 'DATESTART': %s, 'DATEEND': %s}"
    % (_v("c.money"), _v("c.host"), _v("c.hostsequence"), _t("c.datestart"), _t("c.dateend")),
}

_HYDRATE_FROM = """
FROM e
LEFT JOIN receipts r ON e.table_name = 'APP.RECEIPTS' AND r.source_id = e.source_id AND r.id = e.key1_val
LEFT JOIN tickets t ON e.table_name = 'APP.TICKETS' AND t.source_id = e.source_id AND t.id = e.key1_val
LEFT JOIN ticketlines l ON e.table_name = 'APP.TICKETLINES' AND l.source_id = e.source_id AND l.ticket = e.key1_val
     AND l.line = TRY_CAST(trim(e.key2_val) AS INTEGER)
LEFT JOIN payments p ON e.table_name = 'APP.PAYMENTS' AND p.source_id = e.source_id AND p.id = e.key1_val
LEFT JOIN closedcash c ON e.table_name = 'APP.CLOSEDCASH' AND c.source_id = e.source_id AND c.money = e.key1_val
"""

_FOUND = "(r.id IS NOT NULL OR t.id IS NOT NULL OR l.ticket IS NOT NULL OR p.id IS NOT NULL OR c.money IS NOT NULL)"

_PAYLOAD_CASE = (
    "CASE WHEN e.otype = 'D' THEN MAP {}::MAP(VARCHAR, VARCHAR) "
    + " ".join(f"WHEN {a}.{k} IS NOT NULL THEN {_PAYLOADS[a]}" for a, k in [("r", "id"), ("t", "id"), ("l", "ticket"), ("p", "id"), ("c", "money")])
    + " ELSE MAP {}::MAP(VARCHAR, VARCHAR) END"
)

# Every entry with the current row it names, rendered as a payload.
CURRENT_ROW_PAYLOADS_SQL = (
    "WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)\n"
    f"SELECT e.source_id, e.id, {_FOUND} AS row_found, {_PAYLOAD_CASE} AS payload"
    + _HYDRATE_FROM
)

# Every ticket line as a payload.
TICKETLINE_PAYLOADS_SQL = f"SELECT l.source_id, l.ticket, l.line, {_PAYLOADS['l']} AS payload FROM ticketlines l"

# The next store batch with the rows it ships, for sources with a usable name.
NEXT_STORE_BATCH_SQL = (
    "WITH u AS (SELECT DISTINCT ON (source_id, id) * FROM outbox),\n"
    "q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY id) AS queue_pos FROM u WHERE status IS NULL),\n"
    "e AS (SELECT * FROM q WHERE queue_pos <= 500),\n"
    "n AS (" + SYNC_NAMES_SQL + ")\n"
    f"SELECT e.source_id, e.id, CAST(e.queue_pos AS INTEGER) AS queue_pos, n.pos_name, e.table_name, e.otype, "
    f"{_FOUND} AS row_found, {_PAYLOAD_CASE} AS payload"
    + _HYDRATE_FROM
    + " JOIN n ON n.source_id = e.source_id AND n.problem IS NULL"
)

_REQUEST_HEAD = "'syncServiceClientRequestType', '{kind}', 'POS_Name', n.pos_name, 'POS_HOST_Name', 'sync-host-01'"

_STORE_REQUEST = (
    "json_object(" + _REQUEST_HEAD.format(kind="storeSyncOutData")
    + ", 'SyncDataOut', json_merge_patch('{}', json_object('ID', CAST(e.id AS VARCHAR), 'CRDATE', "
    + _TS.format(c="e.created_at")
    + ", 'TABLENAME', e.table_name, 'OTYPE', e.otype, 'TABLEKEY1IDNAME', e.key1_name, 'TABLEKEY1IDVAL', e.key1_val,"
    " 'TABLEKEY2IDNAME', e.key2_name, 'TABLEKEY2IDVAL', e.key2_val)), 'SyncDataOutValues', to_json("
    + _PAYLOAD_CASE
    + "))"
)

_NEXT_BATCH_CTE = (
    "WITH u AS (SELECT DISTINCT ON (source_id, id) * FROM outbox),\n"
    "q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY id) AS queue_pos FROM u WHERE status IS NULL),\n"
    "e AS (SELECT * FROM q WHERE queue_pos <= 500),\n"
    "n AS (" + SYNC_NAMES_SQL + ")\n"
)

# JSON store request of each entry of the next batch.
STORE_REQUESTS_SQL = (
    _NEXT_BATCH_CTE + f"SELECT e.source_id, e.id, CAST({_STORE_REQUEST} AS VARCHAR) AS request" + _HYDRATE_FROM
    + " JOIN n ON n.source_id = e.source_id AND n.problem IS NULL"
)

# Store requests of the next batch in delivery order.
PUBLISHED_REQUESTS_SQL = (
    _NEXT_BATCH_CTE + f"SELECT e.source_id, CAST(e.queue_pos AS BIGINT) AS seq, e.id, CAST({_STORE_REQUEST} AS VARCHAR) AS request"
    + _HYDRATE_FROM + " JOIN n ON n.source_id = e.source_id AND n.problem IS NULL"
)

# JSON apply request of each of the oldest 500 unapplied entries per source.
APPLY_REQUESTS_SQL = (
    "WITH u AS (SELECT DISTINCT ON (source_id, id) * FROM outbox),\n"
    "q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY id) AS queue_pos\n"
    "      FROM u WHERE status IS NOT NULL AND status <= 0),\n"
    "e AS (SELECT * FROM q WHERE queue_pos <= 500),\n"
    "n AS (" + SYNC_NAMES_SQL + ")\n"
    "SELECT e.source_id, e.id, CAST(json_object(" + _REQUEST_HEAD.format(kind="applySyncOutData")
    + ", 'SyncDataOut', json_object('ID', CAST(e.id AS VARCHAR))) AS VARCHAR) AS request\n"
    "FROM e JOIN n ON n.source_id = e.source_id AND n.problem IS NULL"
)

# One JSON poll request per source with a usable name.
POLL_REQUESTS_SQL = (
    "WITH n AS (" + SYNC_NAMES_SQL + ")\n"
    "SELECT n.source_id, CAST(json_object(" + _REQUEST_HEAD.format(kind="getSyncIncData") + ") AS VARCHAR) AS request\n"
    "FROM n WHERE n.problem IS NULL"
)
