"""Each operation applied to its table of a folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm import bpe, fingerprints, language, licenses, mixture, near_text, near_vectors, packing, quality, source_audit, url_rules, warc
from tillsync.llm.license_texts import known_texts
from tillsync.sources.storage import new_run_dir
from tillsync.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(parts: int):
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Host, path and verdict of each rule for pages.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are or that a line of them names."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    return licenses.find_licenses(table(spark, folder, "documents"), known)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return fingerprints.compare_edited(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, folder, "documents")
    identifier = language.fit(documents.filter(fold(3) != 1))
    found = language.identify(documents.select("doc_id", "text"), identifier)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    documents = table(spark, folder, "documents")
    model = quality.fit(documents, table(spark, folder, "labels").filter(fold(5) != 0))
    scored = quality.score(documents.select("doc_id", "text"), model)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document is in, named by its smallest id."""
    return near_text.near_duplicates(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    mixed = mixture.mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and tell what the archives hold, read back record by record."""
    archives = new_run_dir(spark, "archives")
    index = warc.write_archives(table(spark, folder, "pages"), archives)
    held = warc.summarize(warc.read_records(index, archives), archives)
    return held.select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many similar embeddings each one has, and the component they form."""
    return near_vectors.similar_vectors(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    decoded = bpe.decode(encoded.drop("text"), tokenizer_path())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of the others and of its language."""
    return source_audit.compare_sources(table(spark, folder, "documents"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document lie in training sequences of 1,024 ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
