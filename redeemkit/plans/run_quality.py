"""Jobs on the scores of model runs: probabilities from scores, and which run is really better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit.operators import calibration, resampling
from redeemkit.sources import tables


def calibrated_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The use probability that each score of a model run stands for, judged by the outcomes seen."""
    return calibration.calibrate(tables.prediction_log(spark, data_dir), "run_id")


def run_comparison_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The difference in AUC of every two model runs, with its 95% interval over resampled customers."""
    return resampling.auc_differences(tables.prediction_log(spark, data_dir), "run_id", "user_id")
