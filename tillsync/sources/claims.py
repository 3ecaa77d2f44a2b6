"""Journal ids claimed run by run, so that none is ever given twice.

The journal alone cannot tell which ids were used: retention removes entries, and another run
may be numbering at the same time. So every run writes how far its ids will go and then claims
the next place of a log by creating a file that must not exist yet. A run that finds its place
taken reads on from there.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.sources.storage import write_version


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _read(spark: SparkSession, path: str) -> str:
    fs, at = _file_system(spark, path)
    stream = fs.open(at)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with ``text``; false if there is one already."""
    fs, at = _file_system(spark, path)
    try:
        stream = fs.create(at, False)
    except Py4JJavaError as e:
        if "AlreadyExists" in e.java_exception.getClass().getName() or fs.exists(at):
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    # File systems without an atomic create keep the last writer's text.
    return _read(spark, path) == text


def _places(spark: SparkSession, claims_dir: str) -> list[str]:
    fs, at = _file_system(spark, os.path.join(claims_dir, "log"))
    return sorted(f.getPath().getName() for f in fs.listStatus(at)) if fs.exists(at) else []


def claimed_marks(spark: SparkSession, claims_dir: str) -> DataFrame | None:
    """The largest id claimed of each source (``source_id``, ``last_id``), None before the first claim."""
    places = _places(spark, claims_dir)
    if not places:
        return None
    return spark.read.parquet(os.path.join(claims_dir, "marks", _read(spark, os.path.join(claims_dir, "log", places[-1]))))


def claim_ids(new: DataFrame, present: DataFrame, claims_dir: str) -> DataFrame:
    """Claim ids for ``new`` entries: the marks (``source_id``, ``last_id``) after which a run
    may number them.

    ``present`` has the largest id of each source in the journal. A run that claims ids and
    then fails leaves a gap, as a database sequence does."""
    spark = new.sparkSession
    wanted = new.groupBy("source_id").agg(F.count("*").alias("_n"))
    while True:
        place, earlier = len(_places(spark, claims_dir)), claimed_marks(spark, claims_dir)
        marks = present.select("source_id", "last_id")
        marks = marks if earlier is None else marks.unionByName(earlier.select("source_id", "last_id"))
        starts = marks.groupBy("source_id").agg(F.max("last_id").alias("_from")).join(wanted, "source_id", "full_outer")
        starts = starts.fillna(0, ["_from", "_n"])
        ends = starts.select("source_id", (F.col("_from") + F.col("_n")).alias("last_id"), "_from")
        name = uuid.uuid4().hex
        claimed = spark.read.parquet(write_version(ends, os.path.join(claims_dir, "marks", name)))
        if _create(spark, os.path.join(claims_dir, "log", f"{place:012d}"), name):
            return claimed.select("source_id", F.col("_from").alias("last_id"))
