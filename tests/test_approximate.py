"""Approximate reports against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck, folder
from tillsync.plans import health


def _nearest_rank(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[min(k, len(values)) - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_percentiles_within_tolerance(spark, scale):
    path = folder(scale)
    got = {(r["source_id"], r["table_name"]): r for r in health.delivery_latency_percentiles(spark, path).collect()}
    rows = duck(path).sql(
        """WITH e AS (SELECT DISTINCT ON (source_id, id) * FROM outbox)
           SELECT source_id, table_name, (epoch_us(applied_at) - epoch_us(created_at)) / 1e6 AS lat FROM e
           WHERE status > 0 AND created_at IS NOT NULL AND applied_at IS NOT NULL"""
    ).fetchall()
    groups = {}
    for s, t, v in rows:
        groups.setdefault((s, t), []).append(v)
    assert set(groups) == set(got)
    for k, vals in groups.items():
        assert got[k]["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo, hi = _nearest_rank(vals, max(q - 0.01, 0)), _nearest_rank(vals, min(q + 0.01, 1))
            exact = _nearest_rank(vals, q)
            v = got[k][col]
            assert lo <= v <= hi or abs(v - exact) <= 0.05 * abs(exact), (k, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_keys_within_five_percent(spark, scale):
    path = folder(scale)
    got = {(r["source_id"], r["day"]): r["keys"] for r in health.approx_changed_keys_per_day(spark, path).collect()}
    exact = duck(path).sql(
        """SELECT source_id, CAST(created_at AS DATE) AS day,
                  count(DISTINCT (table_name, key1_val, coalesce(trim(key2_val), '\x02'))) AS n
           FROM outbox WHERE created_at IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(exact) == len(got)
    for s, d, n in exact:
        assert abs(got[(s, d)] - n) <= 0.05 * n
