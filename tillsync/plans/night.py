"""The whole night at every store: retention, capture of the day's changes, then delivery."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsync.operators import capture
from tillsync.plans import all_tables, retention
from tillsync.plans.cycle import sync_cycle
from tillsync.plans.outbound import DEFAULT_HOST, store_tables
from tillsync.sources import read_table


def nightly_run(
    spark: SparkSession, folder: str, send: Callable[[str], tuple[str, str]], out_dir: str, now: dt.datetime = all_tables.NOW,
    days: int = retention.DAYS, host: str = DEFAULT_HOST, claims_dir: str | None = None,
) -> DataFrame:
    """The journal after the night, with every entry's state from the answers of ``send``.

    Changes are found in the tables as they were before retention, so what it removes is not
    captured as deletes. New ids go on from the largest before retention, or from those claimed in
    ``claims_dir``. ``out_dir`` keeps the surviving tables (``retained``), the new entries and
    high-water marks (``captured``), and the delivery with the final journal and the sources
    without a usable name (``delivered``)."""
    retained, captured = os.path.join(out_dir, "retained"), os.path.join(out_dir, "captured")
    retention.purge_applied(spark, folder, now.date(), days, retained)
    marks = capture.high_water_marks(read_table(spark, folder, "outbox"))
    all_tables.number_and_append(all_tables.captured_changes(spark, folder, now), read_table(spark, retained, "outbox"), marks, captured, claims_dir)
    return sync_cycle(
        spark, read_table(spark, captured, "outbox"), store_tables(spark, retained), read_table(spark, folder, "resources"), send,
        os.path.join(out_dir, "delivered"), now, host,
    )
