"""Jobs that keep their results: written folders read back as folders of tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import folder
from tillsync.plans import capture, health
from tillsync.sources import read_table, table_path


def test_run_capture_keeps_ids_above_every_mark(spark):
    f = folder("sf0.001")
    out = tempfile.mkdtemp(prefix="run-capture-")
    capture.run_capture(spark, table_path(f, "outbox"), table_path(f, "ticketlines_prev"), table_path(f, "ticketlines"), out)
    journal = read_table(spark, out, "outbox")
    assert journal.groupBy("source_id", "id").count().filter("count > 1").count() == 0
    marks = {r["source_id"]: r["last_id"] for r in read_table(spark, out, "high_water_marks").collect()}
    top = {r["source_id"]: r["m"] for r in journal.groupBy("source_id").agg(F.max("id").alias("m")).collect()}
    assert marks == top


def test_load_outbox_counts_add_up(spark):
    f = folder("odd")
    out = tempfile.mkdtemp(prefix="run-load-")
    stats = health.run_load_outbox(spark, f, out)
    assert stats["rows"] == read_table(spark, f, "outbox").count()
    assert stats["rows"] == stats["quarantined"] + stats["repeats_dropped"] + stats["clean"]
    assert stats["quarantined"] > 0 and stats["repeats_dropped"] > 0
    assert read_table(spark, out, "quarantine").filter(F.col("reason").isNull()).count() == 0
