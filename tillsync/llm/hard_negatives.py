"""Hard negatives for contrastive training: rows of another label that score nearly as
high against an anchor as its positives do.

Vectors become whole numbers, so scores are exact and ties are real. Anchors and rows are
dealt into cells of a grid, and each cell multiplies its two tiles by Strassen's method.
A cell keeps the few best rows of each anchor; these lists merge into the best of all,
first for the positives (cells within a label), then for the window of scores below each
positive (cells over all labels).

Rows without id or label and vectors that are null, hold a null or non-finite component, or
are very long (``LONGEST``) take no part. Rows that repeat an id are one row: the
one with the smallest label, then vector. Shorter vectors count as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.sources.storage import new_run_dir, write_version

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: The window of negatives, in hundredths of the positive's score.
LEAST, MOST = 50, 95
#: Anchors and rows of one cell, about; anchors multiplied at once; smallest side that is still split.
CELL, TILE, LEAF = 4096, 512, 16
#: Squared length from which vectors take no part; scores stay below it.
LONGEST = 1 << 46
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, by seven products of halves instead of eight."""
    if min(*a.shape, len(b)) <= LEAF:
        return a @ b.T
    rows, columns = len(a), len(b)
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) for x in (a, b))
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    both = product(a11 + a22, b11 + b22)
    left, right = product(a21 + a22, b11), product(a11, b12 - b22)
    low, high = product(a22, b21 - b11), product(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + low - high + product(a12 - a22, b21 + b22)
    out[:i, j:] = right + high
    out[i:, :j] = left + low
    out[i:, j:] = both - left + right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(rows: DataFrame, anchor: Column, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``label``, ``vector``, ``anchor``) of the rows that take part, in whole numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(vector_col, F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") * SCALE, F.lit(2)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    # Tested in turn, since numbers out of range cannot be cast.
    vector = F.when(F.when(finite, square < LONGEST).otherwise(False), whole)
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), anchor.alias("anchor"))
    known = known.dropna(subset=["id", "label", "vector"]).groupBy("id")
    return known.agg(F.min(F.struct("label", "vector")).alias("row"), F.bool_or("anchor").alias("anchor")).select("id", "row.*", "anchor")


def over_cells(anchors: DataFrame, rows: DataFrame, best: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``best`` finds in every cell: each block of anchors with each block of rows of
    the same ``part``, which has ``n_anchors`` and ``n_rows``."""

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        blocks = {"across": F.ceil(F.col("n_anchors") / CELL), "down": F.ceil(F.col("n_rows") / CELL)}
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), blocks[own]))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), blocks[other] - 1))).drop("n_anchors", "n_rows")
        # Both sides come from one table; new names for its columns keep them apart.
        return placed.select(*[F.col(c).alias(c) for c in placed.columns])

    cell = ["part", "across", "down"]
    a, r = dealt(anchors, "across", "down"), dealt(rows, "down", "across")
    return a.groupBy(*cell).cogroup(r.groupBy(*cell)).applyInArrow(best, schema)


def scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Scores of a cell, some of its anchors at a time, as ``score * n + place`` of the ``n``
    rows. Rows come with falling ids, so the greater of two numbers is the better row."""
    if len(anchors) and len(rows):
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, rows))
        theirs = matrix(rows["vector"], width)
        for start in range(0, len(anchors), TILE):
            some = anchors.slice(start, TILE)
            yield some, product(matrix(some["vector"], width), theirs) * len(rows) + np.arange(len(rows))


def found(anchors: pa.Table, rows: pa.Table, at: np.ndarray, keys: np.ndarray, slot: int = 0) -> pa.Table:
    """Rows of the result: the anchors ``at`` with the rows that ``keys`` stand for."""
    scores, places = np.divmod(keys, max(1, len(rows)))
    slots = np.full(len(at), slot, np.int32)
    return pa.table({"anchor": anchors["id"].take(pa.array(at)), "slot": slots, "id": rows["id"].take(pa.array(places)), "score": scores})


def nearest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The rows of a cell with the highest scores for each anchor, itself left out."""
    rows = rows.sort_by([("id", "descending")])
    out = [found(anchors, rows, *np.zeros((2, 0), np.int64))]
    for some, keys in scored(anchors, rows):
        keys[some["id"].to_numpy()[:, None] == rows["id"].to_numpy()] = NONE
        best = np.partition(keys, max(0, len(rows) - POSITIVES), axis=1)[:, -POSITIVES:]
        out.append(found(some, rows, np.nonzero(best != NONE)[0], best[best != NONE]))
    return pa.concat_tables(out)


def below_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The rows of a cell with other labels and the highest scores in the window of each
    positive; ``slot`` tells which positive."""
    rows = rows.sort_by([("id", "descending")])
    out = [found(anchors, rows, *np.zeros((2, 0), np.int64))]
    for some, keys in scored(anchors, rows):
        codes = pa.chunked_array([*some["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        keys[codes[: len(some), None] == codes[len(some) :]] = NONE
        keys.sort(axis=1)
        for slot, score in enumerate(matrix(some["scores"], POSITIVES).T):
            lowest, highest = -(-LEAST * score // 100), MOST * score // 100
            end = (keys < (highest[:, None] + 1) * len(rows)).sum(axis=1)
            for place in range(1, NEGATIVES + 1):
                key = keys[np.arange(len(some)), np.maximum(end - place, 0)]
                at = np.flatnonzero((end >= place) & (key != NONE) & (key >= lowest * len(rows)))
                out.append(found(some, rows, at, key[at], slot))
    return pa.concat_tables(out)


def merged(lists: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of each anchor and slot from the lists of all cells, with
    their ``rank``. Each task merges its own lists first."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine(rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` is true.

    An anchor's positives are the ``POSITIVES`` other rows of its label with the highest inner
    products. For each, up to ``NEGATIVES`` rows of other labels follow that score between
    ``LEAST`` and ``MOST`` hundredths of it, best first; smaller ids win ties. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; anchors and
    positives without such rows are left out."""
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "hard_negatives")
    vectors = spark.read.parquet(write_version(usable(rows, anchor, id_col, label_col, vector_col), f"{folder}/vectors"))
    sizes = vectors.groupBy("label").agg(F.count_if("anchor").alias("n_anchors"), F.count("*").alias("n_rows"))
    by_label = vectors.join(sizes.filter("n_anchors > 0"), "label").withColumnRenamed("label", "part")
    found_schema = "anchor long, slot int, id long, score long"
    positives = merged(over_cells(by_label.filter("anchor"), by_label, nearest, found_schema), POSITIVES)
    positives = spark.read.parquet(write_version(positives.drop("slot"), f"{folder}/positives"))

    total = sizes.agg(F.coalesce(F.sum("n_anchors"), F.lit(0)), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])
    # No score lies in the window below -1, so missing positives find nothing.
    scores = F.slice(F.concat(scores, F.array_repeat(F.lit(-1).cast("long"), POSITIVES)), 1, POSITIVES)
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(scores.alias("scores"))
    whole = vectors.select("*", F.lit(0).alias("part"), F.lit(total[0]).alias("n_anchors"), F.lit(total[1]).alias("n_rows"))
    negatives = merged(over_cells(whole.filter("anchor").join(windows, "id"), whole, below_positives, found_schema), NEGATIVES)
    named = positives.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
