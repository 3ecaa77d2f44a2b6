"""Allow and block rules for urls, by a range join of sorted keys.

A rule names a host and the beginning of a path; it fits the host, all its subdomains
and every path that begins so. With the labels of a host in reverse order, a rule covers
one interval of the sorted keys below its host, and intervals are nested or apart.

First a sweep over the rules alone finds how deep each is nested and which rule becomes
the innermost again where it ends. Then urls and these turning points are sorted
together, and every url takes the rule that the last turning point before it left on
top. Of the rules of different hosts that fit a url, the one of the longest host wins,
then the longest path.

A host with very many urls is dealt over several slices, each with the turning points
of that host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Urls below one host that are sorted together.
SLICE_ROWS = 50_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def reversed_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def turning_points(rules: DataFrame) -> DataFrame:
    """Where the innermost rule changes: ``below`` (a reversed host), ``at`` (the place in
    the order of paths) and ``top``, the rule on top from there on or a null in it."""
    rules = rules.select(F.array_join(reversed_labels("host"), ".").alias("below"), "host", "path", "verdict")
    # Of contradicting rules for the same place, block counts.
    rules = rules.groupBy("below", "host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("rule", F.struct(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("size")))
    start = F.col("path").cast("binary")
    # No UTF-8 text holds the byte FF, so this is past every path with the prefix.
    ends = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(F.concat(start, F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step")))
    events = rules.select("below", "rule", F.inline(ends))
    events = events.withColumn("open", F.sum("step").over(Window.partitionBy("below").orderBy("at")))
    # The rule around one that is nested n deep is the last one before it nested n - 1 deep.
    depth = F.when(F.col("step") > 0, F.col("open")).otherwise(F.col("open") + 1)
    events = events.withColumn("depth", depth)
    levels = F.array(F.struct(F.col("depth").alias("level"), F.when(F.col("step") > 0, F.col("rule")).alias("known")), F.struct((F.col("depth") - 1).alias("level"), F.lit(None).alias("known")))
    asked = events.select("below", "at", "step", "rule", "depth", F.inline(levels))
    before = Window.partitionBy("below", "level").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    asked = asked.withColumn("around", F.last("known", ignorenulls=True).over(before)).filter(F.col("level") == F.col("depth") - 1)
    top = F.when(F.col("step") > 0, F.col("rule")).otherwise(F.col("around"))
    return asked.select("below", "at", F.struct(top.alias("rule")).alias("top"))


def deal(urls: DataFrame, points: DataFrame) -> DataFrame:
    """Urls (``below``, ``_host``, ``_path``) and turning points in one frame, in which each
    slice of a host lies in a task of its own."""
    counts = urls.groupBy("below").agg(F.count("*").alias("urls"))
    turns = points.groupBy("below").agg(F.count("*").alias("turns"))
    slices = F.ceil(F.col("urls") / F.greatest("turns", F.lit(SLICE_ROWS))).cast("int")
    slices = counts.join(turns, "below").select("below", slices.alias("slices"))
    urls = urls.join(slices, "below").withColumn("slice", F.pmod(F.xxhash64("_host", "_path"), F.col("slices")).cast("int"))
    urls = urls.select("below", "slice", F.col("_path").cast("binary").alias("at"), F.lit(None).cast(points.schema["top"].dataType).alias("top"), "_host", "_path")
    points = points.join(slices, "below").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    points = points.select("below", "slice", "at", "top", F.lit(None).cast("string").alias("_host"), F.lit(None).cast("string").alias("_path"))
    # The joins left both dealt by host alone, which a window by slice would accept.
    return urls.union(points).repartition("below", "slice")


def judge(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the rule that decides, else null)
    and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``. Urls that are null or have no
    ``://`` have an empty host and path, which no rule fits; such urls and all others
    without a rule get ``default``. Columns of the new names are replaced.
    """
    df = df.withColumns({"_host": host_of(F.col(url_col)), "_path": path_of(F.col(url_col))})
    df = df.drop("host", "path", "rule", "verdict")
    points = turning_points(rules)
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = reversed_labels("_host")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, most)))), lambda i: F.array_join(F.slice(labels, 1, i), "."))
    urls = df.select("_host", "_path").distinct().withColumn("below", F.explode(hosts))
    urls = urls.join(points.select("below").distinct(), "below", "left_semi")

    dealt = deal(urls, points)
    sweep = Window.partitionBy("below", "slice").orderBy("at", F.col("_path").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = dealt.withColumn("top", F.last("top", ignorenulls=True).over(sweep))
    found = swept.filter("_host is not null and top.rule is not null").select("_host", "_path", F.length("below").alias("n"), "top.rule.*")
    best = found.groupBy("_host", "_path").agg(F.max(F.struct("n", "size", "rule", "verdict")).alias("best"))
    out = df.join(best, ["_host", "_path"], "left")
    kept = [c for c in df.columns if c not in ("_host", "_path")]
    return out.select(
        *kept,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
