"""All pairs of similar vectors, by dual traversal of cover trees.

Vectors are compared by the distance of their directions. A cover tree lists a set of
vectors in nested levels: at each level every vector lies within a radius of its centre,
and the radius halves from level to level. Two trees are walked down together; a pair of
centres whose distance exceeds both radii and the linking distance cannot have linked
vectors below it and is dropped.

The vectors of a large label are first dealt to centres taken from a sample, the top
level of the tree, and from there into blocks of bounded size. Blocks whose centres are
too far apart never meet; each other pair of blocks is one group of a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.llm.components import components
from tillsync.sources.storage import cut_lineage

SIMILAR = 0.93
#: Vectors of one block, about.
BLOCK = 2048
#: Sampled vectors of a large label, and centres taken from them at most.
SAMPLE, CENTRES = 512, 32
FIRST_RADIUS, LAST_RADIUS = 1.0, 0.125
SLACK = 1e-9


def directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def net(cosines: np.ndarray, radius: float) -> np.ndarray:
    """Rows such that each row is within ``radius`` of one of them and they are not of each
    other, from the cosines of all rows."""
    near = cosines >= 1 - radius**2 / 2
    np.fill_diagonal(near, True)
    chosen = near.sum(axis=1) == 1
    open_ = ~chosen
    while open_.any():
        chosen[i := open_.argmax()] = True
        open_ &= ~near[i]
    return np.flatnonzero(chosen)


class CoverTree:
    """Levels from coarse to fine: (centres, their radii, the parent of each in the level before)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        cosines = vectors @ vectors.T
        radius, chosen = LAST_RADIUS, [np.arange(len(vectors))]
        # Finest first: the centres of a level are chosen among those of the finer one.
        while radius <= FIRST_RADIUS:
            finer = chosen[0]
            chosen.insert(0, finer[net(cosines[np.ix_(finer, finer)], radius)])
            radius *= 2
        self.levels = []
        parents = [np.zeros(len(chosen[0]), np.int64)]
        for coarse, fine in zip(chosen, chosen[1:], strict=False):
            parents.append(np.argmax(cosines[np.ix_(fine, coarse)], axis=1))
        of = np.arange(len(vectors))
        for centres, parent in zip(chosen[::-1], parents[::-1], strict=True):
            # How far the vectors below each centre reach, as measured.
            gaps = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", vectors, vectors[centres[of]])))
            reach = np.zeros(len(centres))
            np.maximum.at(reach, of, gaps)
            self.levels.insert(0, (centres, reach, parent))
            of = parent[of]


def linked(a: CoverTree, b: CoverTree, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``similar``."""
    link = np.sqrt(2 - 2 * similar)
    alive = None
    for (ca, ra, pa_), (cb, rb, pb) in zip(a.levels, b.levels, strict=True):
        rows = np.arange(len(ca)) if alive is None else np.flatnonzero(alive.any(axis=1)[pa_])
        columns = np.arange(len(cb)) if alive is None else np.flatnonzero(alive.any(axis=0)[pb])
        near = distances(a.vectors[ca[rows]], b.vectors[cb[columns]]) <= ra[rows, None] + rb[columns] + link + SLACK
        if alive is not None:
            near &= alive[pa_[rows]][:, pb[columns]]
        alive = np.zeros((len(ca), len(cb)), bool)
        alive[np.ix_(rows, columns)] = near
        if not near.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x, y = np.nonzero(alive)
    cosines = np.concatenate([np.einsum("ij,ij->i", a.vectors[x[i : i + 65536]], b.vectors[y[i : i + 65536]]) for i in range(0, len(x), 65536)])
    return x[cosines >= similar], y[cosines >= similar]


def roots(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``count`` rows is connected to."""
    out = np.arange(count)
    while True:
        new = out.copy()
        np.minimum.at(new, x, out[y])
        np.minimum.at(new, y, out[x])
        new = new[new]
        if (new == out).all():
            return out
        out = new


def links_of_group(group: pd.DataFrame) -> pd.DataFrame:
    """Number of links of each vector of two blocks (or of one with itself), and a
    vector that it is connected to."""
    group = group.sort_values("id")
    first, ids, copies = group["side"].to_numpy() == 0, group["id"].to_numpy(), group["copies"].to_numpy()
    vectors = directions(np.stack(group["vector"].to_numpy()))
    a = np.flatnonzero(first)
    b = np.flatnonzero(~first) if not first.all() else a
    tree = CoverTree(vectors[a])
    x, y = linked(tree, tree if b is a else CoverTree(vectors[b]), SIMILAR)
    x, y = a[x], b[y]
    x, y = x[x != y], y[x != y]
    links = np.bincount(x, copies[y], len(ids)) + (0 if b is a else np.bincount(y, copies[x], len(ids)))
    some = links > 0
    return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[roots(len(ids), x, y)][some]})


def with_blocks(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``vectors`` (id, group, vector, copies) with their block, and the pairs of blocks
    that may hold links."""
    sizes = vectors.groupBy("group").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * SAMPLE) / F.col("n")
    sample = vectors.join(sizes, "group").filter(share).select("group", "id", "vector", "n")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        found = directions(np.stack(group.sort_values("id")["vector"].to_numpy()))
        # A centre for each block's worth of vectors: more would only add pairs of blocks.
        wanted, radius, chosen = min(CENTRES, -(-int(group["n"].iloc[0]) // BLOCK)), 2 * FIRST_RADIUS, np.zeros(1, np.int64)
        while len(chosen) < wanted and radius > LAST_RADIUS:
            radius /= 2
            chosen = net(found @ found.T, radius)
        chosen = chosen[:wanted]
        return pd.DataFrame({"group": group["group"].iloc[0], "node": range(len(chosen)), "centre": list(found[chosen])})

    centres = cut_lineage(sample.groupBy("group").applyInPandas(choose, "group string, node int, centre array<double>"))
    # CENTRES vectors for every label of more than BLOCK: a small part of the vectors themselves.
    known: dict[str, list] = {}
    for r in centres.orderBy("group", "node").toLocalIterator():
        known.setdefault(r["group"], []).append(r["centre"])
    shared = vectors.sparkSession.sparkContext.broadcast({g: np.array(c) for g, c in known.items()})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array(batch.column("group").to_pylist(), object)
            node, gap = np.zeros(len(groups), np.int32), np.full(len(groups), 2.0)
            for g in set(groups) & shared.value.keys():
                rows = np.flatnonzero(groups == g)
                found = directions(np.stack([batch.column("vector")[int(i)].values.to_numpy() for i in rows]))
                away = distances(found, shared.value[g])
                node[rows], gap[rows] = away.argmin(axis=1), away.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node), pa.array(gap)], names=[*batch.schema.names, "node", "gap"])

    schema = "id long, group string, vector array<double>, copies long, node int, gap double"
    dealt = cut_lineage(vectors.select("id", "group", "vector", "copies").mapInArrow(deal, schema))
    nodes = dealt.groupBy("group", "node").agg(F.count("*").alias("n"), F.max("gap").alias("reach"))
    nodes = nodes.withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
    dealt = dealt.join(nodes.select("group", "node", "parts"), ["group", "node"])
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = dealt.select("group", F.struct("node", part.alias("part")).alias("block"), "id", "vector", "copies")

    blocks = nodes.join(centres, ["group", "node"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.select("group", F.struct("node", "part").alias("block"), "centre", "reach")
    pairs = blocks.alias("a").join(blocks.alias("b"), "group").filter("a.block <= b.block")
    squares = F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    meet = apart <= F.col("a.reach") + F.col("b.reach") + float(np.sqrt(2 - 2 * SIMILAR)) + SLACK
    pairs = pairs.filter(F.coalesce(meet, F.lit(True)))
    return dealt, pairs.select("group", F.col("a.block").alias("a"), F.col("b.block").alias("b"))


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(df: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every row: ``n_links``, how many other vectors of the same label have a cosine of
    ``SIMILAR`` or more with it, ``component_id``, the smallest key reachable by links, and
    ``kept``, whether that is its own.

    A row with a null label, or whose vector is null, zero or has a null or non-finite
    component, has no links. Vectors of different lengths are not compared.
    """
    rows = df.select(F.col(key_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    group = F.when(F.col("label").isNotNull() & usable("vector"), F.concat_ws(":", F.size("vector"), F.col("label").cast("string")))
    rows = cut_lineage(rows.withColumn("group", group).drop("label"))
    # Equal vectors are one vector with a number of copies.
    equal = rows.filter("group is not null").groupBy("group", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    equal = cut_lineage(equal)
    vectors, pairs = with_blocks(equal.withColumnRenamed("first", "id"))

    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("block"), F.lit(0).alias("side"))))
    sides = sides.otherwise(F.array(F.struct(F.col("a").alias("block"), F.lit(0).alias("side")), F.struct(F.col("b").alias("block"), F.lit(1).alias("side"))))
    met = pairs.select("group", "a", "b", F.inline(sides)).join(vectors, ["group", "block"])
    # Keys of a pair of blocks: at most two blocks of vectors to a group.
    found = met.withColumn("pair", F.xxhash64("group", "a", "b")).select("pair", "side", "id", "vector", "copies")
    found = cut_lineage(found.groupBy("pair").applyInPandas(links_of_group, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(found.filter("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))

    named = equal.join(links, F.col("first") == F.col("id"), "left").drop("id").join(classes, F.col("first") == F.col("node"), "left")
    named = named.select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = rows.join(named, ["group", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
