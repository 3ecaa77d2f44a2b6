"""How the sources of each language differ in their words.

A source's share of a term is compared with that of every other source of the language
(``pairs``) and with that of the whole language (``terms``), in whole billionths and by
whole-number arithmetic, so results do not depend on the order of additions.

Comparing all sources of a language takes a number for each pair and term. They are worked
out in cells of a cube: a block of sources, another block of sources and a block of terms.
Each cell gets its slices of the term counts and sums its terms; the sums are then added
along the terms.

Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case. Null texts,
languages and sources are empty ones. A source without terms is compared like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.llm.batches import pieces
from tillsync.sources.storage import new_run_dir, write_version

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 3
SHARES = 1_000_000_000
#: Terms reported for each source.
REPORTED = 200
#: Sources and terms of one cell, about.
SOURCES, TERMS = 64, 8192
#: Term counts that a task holds, and bytes of text that it splits at once, about.
HELD, STRETCH = 1 << 18, 1 << 20
#: Parts that a source's terms are ranked in before they are ranked together.
RANKED_PARTS = 32

#: Every byte in lower case, those that are no part of a term as a space.
FOLDED = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a stretch at a time."""
    folded, start = text.translate(FOLDED), 0
    while start < len(folded):
        end = folded.find(b" ", start + STRETCH)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and the documents that have it, by language and source.
    Every source also gets a row with an empty term."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def emptied() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in groups.items():
            terms = pa.array(list(times), pa.binary()).cast(pa.string())
            numbers = [np.fromiter(map(c.__getitem__, times), np.int64, len(times)) for c in (times, documents)]
            names = [pa.array([name] * len(terms)) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, terms, *map(pa.array, numbers)], names=["lang", "source", "term", "times", "documents"])
        groups.clear()

    for batch in batches:
        for start, length in pieces(batch.column("text")):
            part = batch.slice(start, length)
            texts = part.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts, strict=True):
                times, documents = groups.setdefault((lang, source), (Counter({b"": 0}), Counter({b"": 0})))
                before, seen = len(times), set()
                for some in words(text):
                    times.update(some)
                    seen.update(some)
                documents.update(seen)
                held += len(times) - before
            if held > HELD:
                yield from emptied()
                held = 0
    yield from emptied()


def share(times: str, total: str, terms: str) -> Column:
    """Share of a term among ``total`` occurrences of ``terms`` terms, never zero."""
    return F.expr(f"1 + (cast({SHARES} as decimal(10, 0)) * ({times} + 1)) div greatest({total} + {terms}, 1)")


def divergence(cell: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """Divergence of each source on the left from each on the right, over a cell's terms.

    A side has each source's share of the terms that it has, and in a row with an empty term
    its share of every other one and the number of terms of the block."""
    terms = pc.unique(pa.chunked_array([*left["term"].chunks, *right["term"].chunks], pa.string()))
    terms = terms.filter(pc.not_equal(terms, ""))

    def shares(side: pa.Table) -> tuple[pa.Array, np.ndarray, int]:
        own = side.filter(pc.equal(side["term"], ""))
        names = own["source"].combine_chunks()
        # The last column stands for all terms that no source of the cell has.
        table = np.repeat(own["share"].to_numpy()[:, None], len(terms) + 1, axis=1)
        rest = side.filter(pc.not_equal(side["term"], ""))
        table[pc.index_in(rest["source"], names).to_numpy(), pc.index_in(rest["term"], terms).to_numpy()] = rest["share"].to_numpy()
        return names, table, own["in_block"][0].as_py() if len(own) else 0

    (sources, p, in_block), (others, q, _) = shares(left), shares(right)
    times = np.ones(len(terms) + 1, np.int64)
    times[-1] = in_block - len(terms)
    sums = np.array([(row - q) ** 2 // q @ times for row in p], np.int64).reshape(len(p), len(q))
    a, b = (x.ravel() for x in np.indices(sums.shape))
    out = pa.table({"source": sources.take(pa.array(a)), "item": others.take(pa.array(b)), "value": sums.ravel()})
    out = out.filter(pc.not_equal(out["source"], out["item"]))
    return out.add_column(0, "lang", pa.array([cell[0].as_py()] * len(out), pa.string()))


def pairs(groups: DataFrame, kept: DataFrame, terms: DataFrame) -> DataFrame:
    """Divergence of each source from every other one of its language."""
    in_lang = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).alias("source_blocks"), F.ceil(F.first("terms") / TERMS).alias("term_blocks"))
    block = F.pmod(F.xxhash64("term"), F.greatest("term_blocks", F.lit(1)))
    sizes = terms.join(in_lang, "lang").groupBy("lang", block.alias("term_block")).agg(F.count("*").alias("in_block"))
    # Sources of languages without terms still get a cell.
    every = groups.join(sizes, "lang", "left").fillna(0, ["term_block", "in_block"])
    every = every.select("lang", "source", F.lit("").alias("term"), share("0", "total", "terms").alias("share"), "term_block", "in_block")
    own = kept.join(in_lang, "lang").select("lang", "source", "term", "share", block.alias("term_block"), F.lit(0).cast("long").alias("in_block"))
    slices = every.unionByName(own).join(in_lang.select("lang", "source_blocks"), "lang")

    def side(mine: str, other: str) -> DataFrame:
        placed = slices.withColumn(mine, F.pmod(F.xxhash64("source"), "source_blocks"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)))
        return placed.select(*[F.col(c).alias(c) for c in placed.columns])

    cell = ["lang", "across", "down", "term_block"]
    cells = side("across", "down").groupBy(*cell).cogroup(side("down", "across").groupBy(*cell))
    sums = cells.applyInArrow(divergence, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def ranked(df: DataFrame, part: str) -> DataFrame:
    """``df`` with its rank in each source: greatest value first, then by item."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def telling_terms(shares: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does, those that tell most."""
    value = F.expr("((share - lang_share) * (share - lang_share)) div lang_share")
    more = shares.filter("share > lang_share").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    # The best of each part first, so that no task ranks what all tasks hand on of a source.
    part = Window.partitionBy("lang", "source", F.pmod(F.xxhash64("item"), F.lit(RANKED_PARTS))).orderBy(F.desc("value"), "item")
    best = more.withColumn("place", F.row_number().over(part)).filter(F.col("place") <= REPORTED)
    return ranked(best, "term").filter(F.col("rank") <= REPORTED)


def compare_sources(documents: DataFrame) -> DataFrame:
    """Compare the words of all sources of each language (columns ``text``, ``lang`` and ``source``).

    Terms count that ``LEAST_DOCUMENTS`` documents of the language have. Returns ``lang, source,
    part, item, value, rank``: in part ``pair`` the divergence from every other source, in part
    ``term`` the ``REPORTED`` terms that set the source apart from its language."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "source_audit")

    def kept_as(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_version(df, f"{folder}/{name}"))

    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = rows.mapInArrow(count_terms, "lang string, source string, term string, times long, documents long")
    counts = kept_as("counts", counts.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")))
    terms = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("times").alias("in_lang"), F.sum("documents").alias("documents"))
    terms = kept_as("terms", terms.filter(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    kept = kept_as("kept", counts.drop("documents").join(terms, ["lang", "term"]))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = kept_as("groups", groups.fillna(0, ["total", "terms", "lang_total"]))
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("times", "total", "terms").alias("share"), share("in_lang", "lang_total", "terms").alias("lang_share")
    )
    return ranked(pairs(groups, shares, terms), "pair").unionByName(telling_terms(shares))
