"""Fingerprints of texts from closed syncmers.

A text's words (runs of letters and digits, lower case) are read as k-mers of ``K``
words. A k-mer is an anchor if the smallest hash among its inner pairs of words is the
first or the last one. That depends on the k-mer alone, so an edit changes only the
anchors it touches. A fingerprint lists the anchors in text order, each with the block of
``BLOCK`` words it lies in, and two fingerprints are matched by anchors in the same or
a neighbouring block.

A text with fewer than ``K`` words or without an anchor has one anchor for all of it;
null and empty texts have the empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

K = 5
BLOCK = 1024
NOT_WORD = r"[^\p{L}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column) -> Column:
    """The fingerprint as an array: block number and 32-bit hash of each anchor."""

    def of_pairs(pairs: Column) -> Column:
        def anchor(i: Column) -> Column:
            a, b, c, d = (F.get(pairs, i + j) for j in range(K - 1))
            key = F.xxhash64(a, b, c, d).bitwiseAND(F.lit(0xFFFFFFFF))
            return F.when(F.least(a, d) <= F.least(b, c), F.floor(i / BLOCK) * F.lit(1 << 32) + key)

        places = F.sequence(F.lit(0), F.size(pairs) - (K - 1))
        return F.when(F.size(pairs) >= K - 1, F.array_distinct(F.array_compact(F.transform(places, anchor))))

    def of_words(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))
        return let(F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))), of_pairs)

    whole = F.array(F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF)))
    found = let(F.split(F.lower(text), NOT_WORD), of_words)
    some = let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole))
    return F.when(F.length(text) > 0, some).otherwise(F.array().cast("array<bigint>"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers in text order."""
    return F.array_join(F.transform(fingerprint, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the anchors of both fingerprints that the other one has nearby."""

    def near(x: Column) -> Column:
        return F.concat(x, F.transform(x, lambda v: v + (1 << 32)), F.transform(x, lambda v: v - (1 << 32)))

    shared = F.size(F.array_intersect(a, near(b))) + F.size(F.array_intersect(b, near(a)))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(shared / both)


def with_next(df: DataFrame, key_col: str, text_col: str) -> tuple[DataFrame, Window]:
    """Add ``_next``, the text of the next row by ascending key (after the last: the first),
    and give the window that it was read in.

    Rows are dealt into ranges of keys, each of which also borrows the first row of the
    range after it. Borrowed rows are marked and stay in the frame. Keys are whole numbers; a
    null key comes first, and rows with the same key follow each other by text.
    """
    df = df.withColumn("_key", F.coalesce(F.col(key_col).cast("long"), F.lit(-(1 << 63))))
    key = F.col("_key")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = sorted({int(b) for b in bounds})
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key)) if bounds else F.lit(0)
    # One row per range: its first key.
    firsts = sorted(df.groupBy(part.alias("part")).agg(F.min("_key")).collect())
    lender = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lent = F.lit(None).cast("int")
    if lender:
        lent = F.create_map(*[F.lit(x).cast(t) for pair in lender.items() for x, t in zip(pair, ("long", "int"), strict=True)])[key]
    copies = F.array(F.struct(part.alias("_part"), F.lit(False).alias("_borrowed")), F.struct(lent.alias("_part"), F.lit(True).alias("_borrowed")))
    dealt = df.select("*", F.inline(copies)).filter("_part is not null")
    order = Window.partitionBy("_part").orderBy("_borrowed", "_key", text_col)
    return dealt.withColumn("_next", F.lead(text_col).over(order)), order


def compare_edited(df: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter replaced by the
    beginning of the next one, and tell how alike a text is to its edited form and to
    the next text. Rows with the same key follow each other by text."""
    rows = df.select(F.col(key_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows, order = with_next(rows, key_col, "_text")
    rows = rows.withColumn("_own", anchors(F.col("_text"))).withColumn("_after", F.lead("_own").over(order)).filter("not _borrowed")
    size = F.length("_text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.col("_text").substr(F.lit(1), size - quarter), F.col("_next").substr(F.lit(1), quarter))
    rows = rows.select(key_col, size.cast("long").alias("n_chars"), edited.alias("_edited"), "_own", "_after")
    rows = rows.withColumn("_other", anchors(F.col("_edited")))
    return rows.select(
        key_col,
        "n_chars",
        F.sha2("_edited", 256).alias("edited_sha256"),
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_other")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_other")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_after")).alias("near_next"),
    )
