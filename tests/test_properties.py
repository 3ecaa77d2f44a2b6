"""Distributed ordering helpers and run cut-offs against plain loops on random rows."""

from __future__ import annotations

import random
from pyspark.sql import functions as F
from tillsync.operators.sequence import number_rows, running_max


def _loop_cut(flags, budget, max_failures):
    streak = 0
    for i, ok in enumerate(flags, start=1):
        streak = 0 if ok else streak + 1
        if streak >= max_failures and i <= budget:
            return i, "failures"
        if i == budget:
            return i, "budget"
    return len(flags), "input"


def test_running_max_matches_loop(spark):
    rng = random.Random(7)
    rows = []
    for s in range(3):
        ids = rng.sample(range(1, 5000), 300 if s == 0 else 40)
        rows += [(f"s{s}", i, rng.choice([None, rng.randint(0, 10_000)])) for i in ids]
    df = spark.createDataFrame(rows, "source_id string, id long, v long")
    for out in (
        running_max(df, ["source_id"], "id", F.col("v"), "m", inclusive=False, range_width=64),
        running_max(df, ["source_id"], "id", F.col("v"), "m", inclusive=False, adaptive=True),
    ):
        got = {(r["source_id"], r["id"]): r["m"] for r in out.collect()}
        assert set(out.columns) == {"source_id", "id", "v", "m"}
        for s in {r[0] for r in rows}:
            best = None
            for _, i, v in sorted(r for r in rows if r[0] == s):
                assert got[(s, i)] == best
                if v is not None:
                    best = v if best is None else max(best, v)


def test_number_rows_matches_sort(spark):
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.6 else f"s{rng.randint(0, 5)}", rng.choice("IUD"), f"k{rng.randint(0, 10_000):05d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "source_id string, otype string, key string, line int")
    out = number_rows(df, ["source_id"], [F.col("otype"), F.col("key"), F.col("line")], "seq", num_partitions=7)
    got = {(r["source_id"], r["line"]): r["seq"] for r in out.collect()}
    for s in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == s), key=lambda r: (r[1], r[2], r[3]))
        assert [got[(s, r[3])] for r in mine] == list(range(1, len(mine) + 1))


def test_hot_source_spreads_over_tasks(spark):
    """A source holding most rows is numbered and scanned in many tasks, not one."""
    rows = [("hot", i) for i in range(20_000)] + [(f"s{i % 7}", i) for i in range(2_000)]
    df = spark.createDataFrame(rows, "source_id string, id long")
    numbered = number_rows(df, ["source_id"], [F.col("id")], "seq", num_partitions=8)
    per_task = numbered.filter(F.col("source_id") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) < 20_000 / 2
    out = running_max(df, ["source_id"], "id", F.col("id"), "m", range_width=1024)
    hot = out.filter(F.col("source_id") == "hot")
    assert hot.filter(F.col("m") != F.col("id")).count() == 0
    assert hot.select(F.spark_partition_id()).distinct().count() > 1


def test_numbering_is_the_same_when_recomputed(spark):
    """Ids must not depend on how the input happens to be partitioned, so a
    retried task or a rerun gives every entry the same number."""
    rows = [(f"s{i % 3}", f"k{(i * 7919) % 1000:04d}", i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "source_id string, key string, line int").dropDuplicates()
    order = [F.col("key"), F.col("line")]
    a = number_rows(df.repartition(3), ["source_id"], order, "seq", num_partitions=5)
    b = number_rows(df.repartition(11, "key"), ["source_id"], order, "seq", num_partitions=9)
    assert sorted(a.collect()) == sorted(b.collect())


def test_double_text_reads_back_exactly(spark):
    from tillsync.functions.text import double_text

    rng = random.Random(5)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-7, 13) for _ in range(400)]
    money = [round(rng.uniform(-500, 5000), 2) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values + money], "x double")
    got = [(r["x"], r["t"]) for r in df.select("x", double_text(F.col("x")).alias("t")).collect()]
    for x, t in got:
        assert float(t) == x and "E" not in t and "e" not in t and "." in t, (x, t)
    for x, t in got[len(values):]:
        assert t == repr(x), (x, t)
