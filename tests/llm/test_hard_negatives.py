"""Hard negatives against a plain search, and the product of tiles against numpy's."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tillsync.llm import hard_negatives as mining

ROWS = "vec_id long, label string, embedding array<double>, score int"


def plain(rows, is_anchor):
    """All rows compared with each anchor, one by one."""
    known = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector) or sum(256 * 256 * x * x for x in vector) >= mining.LONGEST:
            continue
        row = label, [math.floor(256 * x) for x in vector]
        known[i] = min(known.get(i, row), row)
    out = []
    for anchor in filter(is_anchor, known):
        label, vector = known[anchor]
        score = {i: sum(a * b for a, b in zip(vector, v, strict=False)) for i, (_, v) in known.items()}
        best = sorted(known, key=lambda i: (-score[i], i))
        for positive in [i for i in best if i != anchor and known[i][0] == label][:5]:
            near = [i for i in best if known[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            out += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near[:3], 1)]
    return sorted(out)


def found(spark, rows):
    return sorted(map(tuple, mining.mine(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 5 == 0).collect()))


def test_products_of_tiles():
    r = np.random.default_rng(1)
    for m, n, k in [(1, 1, 1), (17, 33, 64), (70, 130, 65), (40, 40, 3), (0, 5, 20)]:
        a, b = r.integers(-(1 << 20), 1 << 20, (m, k)), r.integers(-(1 << 20), 1 << 20, (n, k))
        assert (mining.product(a, b) == a @ b.T).all()


def test_negatives_match_a_plain_search(spark):
    r = random.Random(3)
    # Few distinct values, so that many scores tie.
    rows = [(i, r.choice("aaab"), [r.randint(-1, 4) / 4 for _ in range(20)], 0) for i in range(150)]
    rows += [rows[0], (5, "b", [1.0] * 20, 1), (None, "a", [1.0] * 20, 1), (1000, None, [1.0] * 20, 1), (1005, "a", None, 1)]
    rows += [(1010, "a", [math.nan] * 20, 1), (1015, "a", [None] * 20, 1), (1020, "b", [1e300] * 20, 1), (1025, "a", [], 1), (1030, "b", [1.0, 2.0], 1), (1035, "alone", [1.0] * 20, 1)]
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(want) > 300
    assert found(spark, rows) == want


def test_cells_do_not_change_the_result(spark, monkeypatch):
    r = random.Random(4)
    rows = [(i, r.choice("aab"), [r.randint(-1, 4) / 4 for _ in range(8)], 0) for i in range(60)]
    monkeypatch.setattr(mining, "CELL", 7)
    assert found(spark, rows) == plain(rows, lambda i: i % 5 == 0)


def test_no_rows_and_no_anchors(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, "a", [1.0], 0), (2, "b", [1.0], 0)]) == []
