"""Source identity: each store database names itself in its resources table.

The row named ``POS.clientSyncName`` holds the name as UTF-8 text. A source whose
row is missing, NULL, empty or not UTF-8 cannot send anything: every request
carries the name, so such sources are reported and left out of request jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions.keys import per_source

SYNC_NAME_RESOURCE = "POS.clientSyncName"


def source_names(resources: DataFrame) -> DataFrame:
    """``source_id, pos_name, problem`` for every source with any resources row.

    ``problem`` is NULL for a usable name, else ``missing``, ``null``, ``empty`` or
    ``invalid``; ``pos_name`` is then NULL. Names are kept exactly, white space and
    case included.
    """
    sources = resources.select("source_id").distinct()
    named = (
        resources.filter(F.col("name") == SYNC_NAME_RESOURCE)
        .groupBy("source_id")
        .agg(F.min_by("content", "id").alias("content"), F.lit(True).alias("_has"))
    )
    text = F.col("content").cast("string")
    problem = (
        F.when(F.col("_has").isNull(), F.lit("missing"))
        .when(F.col("content").isNull(), F.lit("null"))
        .when(F.octet_length("content") == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("invalid"))
    )
    return (
        sources.join(named, "source_id", "left")
        .select(
            "source_id",
            F.when(problem.isNull(), text).alias("pos_name"),
            problem.alias("problem"),
        )
    )


def usable_names(names: DataFrame) -> DataFrame:
    """Sources whose sync name can be sent: ``source_id, pos_name``."""
    return names.filter(F.col("problem").isNull()).select("source_id", "pos_name")


def unusable_names(names: DataFrame) -> DataFrame:
    """Sources no request job may send for, with the reason."""
    return names.filter(F.col("problem").isNotNull()).select("source_id", "problem")


def tag_source(df: DataFrame, names: DataFrame, strict: bool = True) -> DataFrame:
    """Label rows with their database's sync name (``pos_name``).

    With ``strict`` a row of a source whose name is missing or unusable fails
    the job with the reason, as a client without a name must not sync; without
    it such rows get a NULL name. ``names`` is one row per source, so the join
    is a lookup on a per-source table."""
    j = df.join(per_source(names.select("source_id", "pos_name", "problem")), "source_id", "left")
    problem = F.coalesce(F.col("problem"), F.when(F.col("pos_name").isNull(), F.lit("missing")))
    if strict:
        name = F.when(
            problem.isNotNull(),
            F.raise_error(F.concat(F.lit("no usable sync name for source "), F.col("source_id"), F.lit(": "), problem)),
        ).otherwise(F.col("pos_name"))
    else:
        name = F.col("pos_name")
    return j.withColumn("pos_name", name.cast("string")).drop("problem")
