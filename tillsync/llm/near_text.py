"""Near-duplicate texts by Order MinHash.

A text is the sequence of its five-word shingles (lower case, letters and digits only).
Repeated shingles are told apart by their occurrence number. Each of ``SKETCHES``
hash functions keeps the ``KEPT`` smallest shingles in the order of the text, so two
texts share a sketch only where they agree in words and in their order. Texts of up to ``SHORT``
shingles have further sketches, of all shingles and of all but one, so none of their
similar pairs is missed.

Texts that share a sketch are candidates. They are verified by a banded alignment: the
longest chain of common shingles in the order of both texts, within the offset that
two similar texts can have. Their similarity is the chain's length over the number of
shingles that either text has; from ``SIMILAR`` on they are linked, and linked texts
form a class.

Texts with the same words are one text here, whatever their case and punctuation; texts
without any word are equal only if they are the same string. A null text is in a class
of its own.
"""

from __future__ import annotations

import functools
import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from tillsync.llm.batches import add_columns
from tillsync.llm.components import components
from tillsync.sources.storage import cut_lineage, new_run_dir, write_version

SHINGLE = 5
SKETCHES = 20
KEPT = 4
#: Up to so many shingles, similar texts are equal once each leaves out one at most.
SHORT = 9
SIMILAR = 0.8
#: Counters that tell common shingles from rare ones; each task and the driver hold one set.
COUNTERS = 1 << 18

MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
POWERS = np.cumprod(np.full(64, 0xBF58476D1CE4E5B9, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


@functools.cache
def word_characters() -> np.ndarray:
    """Which code points are letters or digits."""
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def word_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of each word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    inside = word_characters()[codes]
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.zeros(0, np.int32)
    place = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
    values = np.where(inside, (codes + np.uint64(1)) * POWERS[place % 64], np.uint64(0))
    return (mixed(np.add.reduceat(values, starts)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all shingles in order, repeated ones made different by their occurrence."""
    w = words.view(np.uint32).astype(np.uint64)
    if not len(w):
        return w
    count = max(1, len(w) - SHINGLE + 1)
    keys = np.zeros(count, np.uint64)
    for i in range(min(SHINGLE, len(w))):
        keys = mixed(keys * MIX + w[i : i + count] + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    run = np.r_[True, keys[order][1:] != keys[order][:-1]]
    if run.all():
        return keys
    occurrence = np.arange(count) - np.maximum.accumulate(np.where(run, np.arange(count), 0))
    keys[order] += occurrence.astype(np.uint64) * MIX
    return keys


def sketches(keys: np.ndarray) -> np.ndarray:
    """One value per hash function, from its smallest shingles in text order, and for short
    texts one for all shingles and one for each that is left out."""
    if not len(keys):
        return np.zeros(0, np.int64)
    kept = min(KEPT, len(keys))
    values = mixed(keys[None, :] ^ SEEDS[:, None])
    at = np.sort(np.argpartition(values, kept - 1, axis=1)[:, :kept], axis=1)
    out = SEEDS.copy()
    for i in range(kept):
        out = mixed(out * MIX + keys[at[:, i]])
    if len(keys) <= SHORT:
        # Row i leaves out shingle i, the last row none.
        whole = np.full(len(keys) + 1, len(keys), np.uint64)
        whole[:-1] -= np.uint64(1)
        for i in range(len(keys)):
            whole = np.where(np.arange(len(whole)) == i, whole, mixed(whole * MIX + keys[i]))
        out = np.r_[out, whole[len(keys) == 1 :]]
    return out.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shingles of two texts that a banded alignment matches."""
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # Beyond this offset more shingles are unmatched than similar texts may have.
    near = np.abs(left - right) <= (len(a) + len(b)) * (1 - SIMILAR) / (1 + SIMILAR) + 1e-9
    chain = right[near][np.argsort(left[near])]
    matched = len(chain)
    if matched < SIMILAR / (1 + SIMILAR) * (len(a) + len(b)) - 1e-9:
        return matched / (len(a) + len(b) - matched) if matched else 0.0
    if (np.diff(chain) < 0).any():
        ends: list[int] = []
        for x in chain.tolist():
            if not ends or x > ends[-1]:
                ends.append(x)
            else:
                ends[int(np.searchsorted(ends, x))] = x
        matched = len(ends)
    return matched / (len(a) + len(b) - matched)


def describe(column: pa.Array) -> list[pa.Array]:
    """Digest, words and sketches of each text."""
    digests, words, buckets = [], [], []
    for text in column.to_pylist():
        w = word_hashes(text or "")
        whole = w.tobytes() if len(w) else b"text:" + (text or "").encode()
        digests.append(None if text is None else hashlib.md5(whole, usedforsecurity=False).digest())
        words.append(w)
        buckets.append(sketches(shingles(w)))
    return [pa.array(digests, pa.binary()), pa.array(words, pa.list_(pa.int32())), pa.array(buckets, pa.list_(pa.int64()))]


def verify(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""
    both = pairs.join(words.select(F.col("key").alias("a"), F.col("words").alias("left")), "a")
    both = both.join(words.select(F.col("key").alias("b"), F.col("words").alias("right")), "b")

    def compare(batches):
        of, known = None, None
        for batch in batches:
            a, b, left, right = batch.columns
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                # Rows of one ``b`` mostly follow each other.
                if of is None or b[i] != of:
                    of, known = b[i], shingles(right[i].values.to_numpy())
                linked[i] = similarity(shingles(left[i].values.to_numpy()), known) >= SIMILAR
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(linked))

    return both.select("a", "b", "left", "right").mapInArrow(compare, pairs.schema)


def rare_first(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text (``key``, ``component``, ``words``): so many that two
    similar texts have one of them in common.

    Similar texts differ in less than a fifth of their shingles, so with all shingles in
    one order the first fifth of both overlaps. Any order is right; by rising frequency
    few texts meet, and a passage that many texts quote brings none together. Shingles
    are counted in ``COUNTERS`` bins, whatever the size of the corpus. ``size`` is the
    number of shingles of the text, ``rest`` that from the given one on.
    """
    shift = np.uint64(64 - (COUNTERS.bit_length() - 1))

    def bins(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) >> shift).astype(np.int64)

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for words in batch.column(0):
                np.add.at(total, bins(shingles(words.values.to_numpy())), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bin", "n"])

    counted = texts.select("words").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted["bin"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def first(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                keys = shingles(batch.column(2)[i].values.to_numpy())
                kept = len(keys) - int(np.ceil(SIMILAR * len(keys) - 1e-9)) + 1
                rare = keys[np.lexsort((keys, shared.value[bins(keys)]))[:kept]]
                same = [pa.repeat(batch.column(c)[i], len(rare)) for c in (0, 1)]
                numbers = [pa.array(np.full(len(rare), len(keys), np.int32)), pa.array(len(keys) - np.arange(len(rare), dtype=np.int32))]
                yield pa.RecordBatch.from_arrays([*same, *numbers, pa.array(rare.view(np.int64))], names=["key", "component", "size", "rest", "shingle"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "component", "words").mapInArrow(first, f"key {kind}, component {kind}, size int, rest int, shingle long")


def open_pairs(members: DataFrame, classes: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts that may be similar and are not in one component yet,
    among the texts whose groups hold several components."""
    placed = members.select("sketch", "key").join(classes.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "key"))
    split = placed.groupBy("sketch").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    texts = placed.join(split, "sketch", "left_semi").select("key", "component").distinct().join(words, "key")
    spark = words.sparkSession
    rare = spark.read.parquet(write_version(rare_first(texts), new_run_dir(spark, "near_text")))

    # Of two components that meet at a shingle, one at least is not the largest there.
    parts = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    met = rare.join(largest.filter("parts > 1"), "shingle")
    a, b = met.filter("component != largest").alias("a"), met.alias("b")
    # From the first shingle in common on, both need as many as similar texts of their sizes share.
    alike = F.least("a.rest", "b.rest") >= SIMILAR / (1 + SIMILAR) * (F.col("a.size") + F.col("b.size")) - 1e-9
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & alike)
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def near_duplicates(df: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key_col`` of every row with ``class_id``, the smallest key of its class.

    Copies are set aside first, so only different texts are compared. In each group of
    texts that share a sketch, all are compared with the most connected one. Where that
    leaves a group in several components, every pair across them that has rare shingles
    in common is compared too, so no link that joins two classes is lost there.
    """
    spark = df.sparkSession
    fields = [StructField("digest", BinaryType()), StructField("words", ArrayType(IntegerType())), StructField("sketches", ArrayType(LongType()))]
    described = add_columns(df.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")), "text", fields, lambda: describe)
    described = spark.read.parquet(write_version(described.drop("text"), new_run_dir(spark, "near_text")))

    copies = described.filter("digest is not null and key is not null").groupBy("digest").agg(F.min("key").alias("first"))
    firsts = described.join(copies.select(F.col("first").alias("key")), "key", "left_semi")
    members = firsts.select("key", F.explode("sketches").alias("sketch")).distinct()
    shared = members.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(members.join(shared, "sketch"))
    words = described.select("key", "words").join(members.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    words = spark.read.parquet(write_version(words, new_run_dir(spark, "near_text")))

    weights = members.groupBy("key").agg(F.sum("n").alias("weight"))
    central = members.join(weights, "key").groupBy("sketch").agg(F.min_by("key", F.struct(-F.col("weight"), "key")).alias("b"))
    pairs = members.join(central, "sketch").filter("key != b").select(F.col("key").alias("a"), "b")
    linked = cut_lineage(verify(pairs.distinct(), words))

    found = verify(open_pairs(members, components(linked), words), words)
    classes = components(linked.union(found))

    named = copies.join(classes, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("class_id"))
    out = described.select("key", "digest").join(named, "digest", "left")
    return out.select(F.col("key").alias(key_col), F.coalesce("class_id", "key").alias("class_id"))
