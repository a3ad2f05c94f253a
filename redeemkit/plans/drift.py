"""How far the features of the rows to score are from those that models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators.datasets import labelled_and_scoring_sets
from redeemkit.operators.events import TRAIN
from redeemkit.operators.metrics import prefix_sums
from redeemkit.plans import datasets
from redeemkit.sources import tables
from redeemkit.sources.schemas import FEATURE_COLUMNS


def distribution_gaps(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, a_rows, b_rows, a_mean, b_mean, max_gap) for each of ``columns``.

    ``max_gap`` is the greatest difference between the two tables' shares of
    values up to any value.  Both tables are reduced to their distinct values
    first; then one running sum over the values serves all columns.  Missing
    values are left out; without any others, means and gap are null.
    """
    def values(df: DataFrame, in_a: int) -> DataFrame:
        wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        return wide.unpivot([], columns, "feature", "value").where("value IS NOT NULL").select(
            "feature", "value", F.lit(in_a).alias("a"), F.lit(1 - in_a).alias("b"))

    counts = values(a, 1).unionByName(values(b, 0)).groupBy("feature", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranked = prefix_sums(counts, ["feature"], "value", ["a", "b"], totals=True)
    gap = F.abs((F.col("a_before") + F.col("a")) / F.nullif("a_total", F.lit(0))
                - (F.col("b_before") + F.col("b")) / F.nullif("b_total", F.lit(0)))
    found = ranked.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in "ab"],
        *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean") for side in "ab"],
        F.max(gap).alias("max_gap"))
    names = a.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", *[F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in "ab"],
        "a_mean", "b_mean", "max_gap")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's distribution in the training rows against that in the rows to score."""
    sets, rows = labelled_and_scoring_sets(tables.coupon_log(spark, data_dir), tables.scoring_log(spark, data_dir),
                                           {"training": TRAIN})
    gaps = distribution_gaps(sets["training"], rows, FEATURE_COLUMNS)
    return gaps.toDF("feature", "train_rows", "scoring_rows", "train_mean", "scoring_mean", "max_gap")


FEATURE_DRIFT_REPORT_SQL = f"""WITH v AS (
  SELECT feature, value, side FROM (
    SELECT 1 AS side, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)}
    FROM ({datasets.BUILD_TRAINING_SET_SQL}) t
    UNION ALL SELECT 0, {", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS)}
    FROM ({datasets.BUILD_SCORING_SET_SQL}) s
  ) w UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))),
n AS (SELECT feature, CAST(sum(side) AS BIGINT) AS t, CAST(sum(1 - side) AS BIGINT) AS s,
    avg(value) FILTER (WHERE side = 1) AS tm, avg(value) FILTER (WHERE side = 0) AS sm FROM v GROUP BY feature),
d AS (SELECT feature, value, sum(side) AS t, sum(1 - side) AS s FROM v GROUP BY feature, value),
g AS (SELECT d.feature, abs(sum(d.t) OVER w / n.t - sum(d.s) OVER w / n.s) AS gap
  FROM d JOIN n USING (feature) WINDOW w AS (PARTITION BY d.feature ORDER BY d.value))
SELECT feature, n.t AS train_rows, n.s AS scoring_rows, n.tm AS train_mean, n.sm AS scoring_mean, max(gap) AS max_gap
FROM n JOIN g USING (feature) GROUP BY ALL"""
