"""Readers for the Parquet input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Declaring the schema skips inference and makes a drifted file fail on
    read instead of deep inside a job; projections and filters applied later
    still reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Path, size and time of change of each file of a table; the contents aren't read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(f"{data_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime"))


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """A short name for the table's files as they are now; it changes when one is added, removed or rewritten."""
    key = F.xxhash64("path", "length", "modificationTime")
    row = table_files(spark, data_dir, name).agg(
        F.count("*").alias("files"), F.coalesce(F.bit_xor(key), F.lit(0)).alias("keys")).first()
    return f"{row['files']}-{row['keys'] % 2**64:016x}"


def coupon_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coupon_log")


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_log")


def experiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_rows")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
