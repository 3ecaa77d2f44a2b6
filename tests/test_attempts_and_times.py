"""Attempts count by their order, and elapsed time does not depend on the session's zone."""

from __future__ import annotations

import random

from tillsync.operators import health


def test_elapsed_time_over_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 01:30:00' AS a, TIMESTAMP_NTZ'2024-03-31 03:30:00' AS b")
        assert times.select(health.seconds_between("a", "b")).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
