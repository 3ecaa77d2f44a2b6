"""From raw documents to token ids: the stages of a training corpus, each over all that
the one before has kept.

``STAGES`` lists them in order. A stage takes ``(spark, docs, folder)`` and returns a
frame; ``run`` writes each result to the shared folder and hands it to the next one.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsync.llm import bpe, language, mixture, near_text, quality
from tillsync.llm.queries import table, tokenizer_path
from tillsync.sources.storage import new_run_dir, write_version

#: Texts that score less are dropped as bad ones.
LEAST_QUALITY = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages learned."""
    return language.identify(docs, language.fit(docs)).filter("not rejected").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably of bad quality."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    return quality.score(docs, model, score_col="_score").filter(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that no other row has: that of its file and its place there."""
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
    files = files.withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    row = F.shiftleft("_number", 40) + F.col("_index")
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, row.alias("_row"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: that with the smallest id, or
    one without an id if none has any. Ids may be missing or repeated."""
    rows = with_row(docs)
    classes = near_text.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    return rows.join(classes.groupBy("class_id").agg(first.alias("_row")), "_row", "left_semi").select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the target weight of their source says."""
    return mixture.repeat(mixture.mix(docs)).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; ``intact`` tells whether the ids decode to the same text."""
    text = F.coalesce("text", F.lit(""))
    encoded = bpe.encode(docs.select("doc_id", "source", text.alias("text"), F.sha2(text, 256).alias("digest")), tokenizer_path())
    decoded = bpe.decode(encoded.drop("text"), tokenizer_path())
    intact = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mixture", weighted_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        written = write_version(stage(spark, docs, folder), new_run_dir(spark, f"corpus/{name.replace(' ', '_')}"))
        docs = spark.read.parquet(written)
    return docs
