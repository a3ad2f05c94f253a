"""Streaming jobs: the coupon log and the rows to score read as file streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redeemkit.session import shared_path
from redeemkit.sources import store, tables
from redeemkit.sources.schemas import COUPON_LOG, SCORING_LOG
from redeemkit.streaming import pairs

# Pair counts kept by the stream cover the whole log period.
STREAM_CUTOFF = date(2016, 6, 30)


def progress_folder(spark: SparkSession, base: str, files: DataFrame) -> str:
    """The folder below ``base`` for a stream's progress and output over these input files.

    It stays the same while files are only added, so that the stream resumes.  Once a file that
    was there before is rewritten or gone, what was made of it no longer holds, and a new folder
    is begun.
    """
    inputs, head = f"{base}/inputs", store.latest(spark, f"{base}/inputs")
    resumes = head is not None and store.read_latest(spark, inputs).join(files, files.columns, "left_anti").isEmpty()
    run = head.tag if resumes else store.new_version()
    store.write_version(files, inputs, tag=run)
    return f"{base}/{run}"


def streaming_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts as of 30 June kept up to date from the coupon-log stream.

    Progress lives in a checkpoint below the shared folder; running the job
    again resumes from it, so rows already counted are not counted again.
    Rewritten files start a new count.
    """
    base = progress_folder(spark, shared_path(spark, "streaming_pair_counts", data_dir),
                           tables.table_files(spark, data_dir, "coupon_log"))
    stream = pairs.read_table_stream(spark, data_dir, "coupon_log", COUPON_LOG)
    pairs.stream_pair_counts(spark, stream, f"{base}/table", f"{base}/checkpoint", STREAM_CUTOFF)
    return pairs.pair_table_features(spark, f"{base}/table")


def streaming_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the rows to score, attached as the rows stream in.

    The job resumes while the history stays the same and rows to score are only added.
    """
    history = tables.fingerprint(spark, data_dir, "coupon_log")
    base = progress_folder(spark, f"{shared_path(spark, 'streaming_scoring_features', data_dir)}/{history}",
                           tables.table_files(spark, data_dir, "scoring_log"))
    stream = pairs.read_table_stream(spark, data_dir, "scoring_log", SCORING_LOG)
    pairs.stream_scoring_features(spark, stream, tables.coupon_log(spark, data_dir),
                                  f"{base}/output", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/output")


def _sql():
    from redeemkit.plans import datasets as dataset_jobs
    from redeemkit.plans import sqlparts as q
    pairs = (f"SELECT user_id, merchant_id, {q.PAIR_COLUMNS} "
             f"FROM ({q.pair_counts(STREAM_CUTOFF)}) p WHERE r + u + n > 0")
    return pairs, dataset_jobs.BUILD_SCORING_SET_SQL


STREAMING_PAIR_COUNTS_SQL, STREAMING_SCORING_FEATURES_SQL = _sql()
