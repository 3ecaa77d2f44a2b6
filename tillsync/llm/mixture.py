"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight. A source that would
repeat its documents more than ``max_epochs`` times is clamped there, and what it
cannot supply is shared out again by weight until no source is above its limit.

Each source then takes all its documents as often as the target has whole passes over
it. What remains is filled in rounds. A round takes documents in the order of a seeded
hash, of those that are not taken yet and no longer than the gap, and ends before the
first that does not fit. Where it ends is read off a histogram of document sizes over
hash ranges, so no source is ever sorted or gathered as a whole. Rounds go on until no
document fits or a single one closes the gap; the one of the closest size comes last.

A null source is a source of its own and comes last. Null and empty texts have size 0.
Rows of a source with the same key share one decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.sources.storage import cut_lineage, new_run_dir, write_version

#: A word: a run of anything but blanks and the control characters tab to return.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
#: Hash ranges between one power of two and the next.
RANGES = 128


def with_size(df: DataFrame, source_col: str, text_col: str) -> DataFrame:
    """Add each document's source and number of words."""
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return df.select("*", F.col(source_col).alias("_source"), words.alias("_size"))


def place(key: Column, seed: int, turn: int) -> Column:
    """The hash range of a key in a round. Ranges widen by a constant factor, so however
    small a gap is against its source, some of the first ones are small enough for it."""
    positive = F.xxhash64(F.lit(seed), F.lit(turn), key).bitwiseAND(F.lit((1 << 63) - 1))
    return (F.log2(positive + F.lit(1.0)) * RANGES).cast("int")


def chosen(key: Column, seed: int, rounds: int) -> Column:
    """Whether one of the rounds took the key, whose rows have ``_total`` words."""
    taken = F.lit(False)
    for i in range(rounds):
        taken = taken | ((F.col("_total") <= F.col("_gaps")[i]) & (place(key, seed, i) <= F.col("_ends")[i]))
    return taken


def targets(sources: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the words to take from each source.

    ``sources`` has a row per source with ``_source`` and ``source_size``. The sources
    take ``weights`` in turn, in the order of their names. Sorted by how soon they reach
    their limit, the common level is the highest one that the sources still below
    theirs would need to supply the rest.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limited = sources.withColumn("_weight", weight.cast("double")).withColumn("_limit", F.col("source_size") * float(max_epochs))
    earlier = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weights_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    level = F.max("_level").over(everything)
    out = limited.withColumn("_level", rest / weights_left).withColumn("target", F.least("_limit", level * F.col("_weight")))
    return out.select("_source", "source_size", F.greatest("target", F.lit(0.0)).alias("target"))


def fill(units: DataFrame, sources: DataFrame, seed: int, rounds: int) -> DataFrame:
    """``sources`` after one more round: its gap and the range where it ended are added to
    ``_gaps`` and ``_ends``, and ``_gap`` is what it left."""
    same = F.col("_source").eqNullSafe(F.col("_s"))
    left = units.join(F.broadcast(sources.withColumnRenamed("_source", "_s")), same)
    left = left.filter(F.col("_open") & (F.col("_total") > 0) & (F.col("_total") <= F.col("_gap")) & ~chosen(F.col("_key"), seed, rounds))
    counted = left.groupBy("_source", "_gap", place(F.col("_key"), seed, rounds).alias("_range")).agg(F.sum("_total").alias("_sum"))
    up_to = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = counted.withColumn("_sum", F.sum("_sum").over(up_to)).filter("_sum <= _gap")
    ends = sums.groupBy(F.col("_source").alias("_s")).agg(F.max("_range").alias("_end"), F.max("_sum").alias("_sum"))
    return sources.join(ends, same, "left").select(
        *[c for c in sources.columns if c not in ("_gap", "_gaps", "_ends")],
        (F.col("_gap") - F.coalesce("_sum", F.lit(0))).alias("_gap"),
        F.concat("_gaps", F.array("_gap")).alias("_gaps"),
        F.concat("_ends", F.array(F.coalesce("_end", F.lit(-1)))).alias("_ends"),
    )


def close(units: DataFrame, sources: DataFrame, seed: int, rounds: int) -> DataFrame:
    """``sources`` with the key whose size is closest to the gap, if taking it helps, and
    whether another round is needed."""
    same = F.col("_source").eqNullSafe(F.col("_s"))
    left = units.join(F.broadcast(sources.withColumnRenamed("_source", "_s")), same)
    off = F.abs(F.col("_gap") - F.col("_total"))
    left = left.filter(F.col("_open") & (F.col("_total") > 0) & (off < F.col("_gap")) & ~chosen(F.col("_key"), seed, rounds))
    best = left.groupBy(F.col("_source").alias("_s")).agg(
        F.min_by(F.struct("_key"), F.struct(off, place(F.col("_key"), seed, 0), "_key")).alias("_best"),
        ((F.min(off) >= 1) & (F.min("_total") <= F.first("_gap"))).alias("_more"),
    )
    return sources.join(best, same, "left").select(
        *[c for c in sources.columns if c not in ("_open", "_one_more")],
        F.when(F.col("_open"), F.col("_best")).otherwise(F.col("_one_more")).alias("_one_more"),
        F.coalesce("_more", F.lit(False)).alias("_open"),
    )


def plan(units: DataFrame, seed: int, **shares) -> tuple[DataFrame, int]:
    """A row per source: its size and target, the whole passes over it, what each round
    took, and the one key taken besides; and the number of rounds.

    ``units`` has ``_source``, ``_key`` and ``_total``, the words of all rows with them.
    """
    sources = targets(units.groupBy("_source").agg(F.sum("_total").alias("source_size")), **shares)
    sources = sources.withColumn("_passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    key = units.schema["_key"].dataType.simpleString()
    sources = cut_lineage(
        sources.select(
            "*",
            (F.col("target") - F.col("_passes") * F.col("source_size")).alias("_gap"),
            F.array().cast("array<double>").alias("_gaps"),
            F.array().cast("array<int>").alias("_ends"),
            F.lit(None).cast(f"struct<_key:{key}>").alias("_one_more"),
            F.lit(True).alias("_open"),
        )
    )
    rounds = 0
    while not sources.filter("_open").isEmpty():
        sources = cut_lineage(fill(units, sources, seed, rounds))
        rounds += 1
        sources = cut_lineage(close(units, sources, seed, rounds))
    return sources, rounds


def mix(
    df: DataFrame, key_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 17, **shares
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (of the source), ``copies`` (how often the
    mix takes the document) and ``taken`` (its words in the mix). Equal input and seed
    give equal results, however the rows are partitioned."""
    names = ("size", "source_size", "target", "copies", "taken")
    df, spark = df.drop(*names), df.sparkSession
    sized = with_size(df.select(F.col(key_col).alias("_key"), F.col(source_col), F.col(text_col)), source_col, text_col)
    # Later steps need the sizes only, so the texts are read once for them.
    units = cut_lineage(sized.groupBy("_source", "_key").agg(F.sum("_size").alias("_total"), F.count("*").alias("_rows")))
    sources, rounds = plan(units, seed, **shares)
    # Written to be of known size: keys seldom repeat, and then the texts are not shuffled for them.
    repeated = units.filter("_rows > 1").select(F.col("_source").alias("_r"), F.col("_key").alias("_k"), F.col("_total").alias("_all"))
    repeated = spark.read.parquet(write_version(repeated, new_run_dir(spark, "mixture")))

    key = F.col(key_col)
    out = with_size(df, source_col, text_col).join(repeated, F.col("_source").eqNullSafe(F.col("_r")) & key.eqNullSafe(F.col("_k")), "left")
    out = out.withColumn("_total", F.coalesce("_all", "_size"))
    out = out.join(F.broadcast(sources.withColumnRenamed("_source", "_s")), F.col("_source").eqNullSafe(F.col("_s")))
    more = chosen(key, seed, rounds) | (F.col("_one_more").isNotNull() & key.eqNullSafe(F.col("_one_more._key")))
    out = out.withColumn("copies", (F.col("_passes") + more.cast("long")).cast("long"))
    return out.select(
        *df.columns, F.col("_size").alias("size"), "source_size", "target", "copies", (F.col("copies") * F.col("_size")).alias("taken")
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")
