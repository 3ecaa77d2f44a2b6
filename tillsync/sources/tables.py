"""Parquet extracts: one file or folder per table inside a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillsync.schemas import FIXED_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract. Journals and message logs are read with their fixed
    schema, so a stray column type in an extract fails the read instead of
    changing the plan; business tables keep their run-time schema."""
    reader = spark.read
    schema = FIXED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
