"""Dataset jobs: labelled training and validation sets and the rows to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators import datasets
from redeemkit.operators.events import SCORING, TRAIN, VALIDATION
from redeemkit.plans import sqlparts as q
from redeemkit.sources import tables


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-window sample with the 22 features and the label."""
    return datasets.training_set(tables.coupon_log(spark, data_dir))


BUILD_TRAINING_SET_SQL = q.labelled_set(TRAIN)


def build_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation-window sample, one month later, with the same features."""
    return datasets.validation_set(tables.coupon_log(spark, data_dir))


BUILD_VALIDATION_SET_SQL = q.labelled_set(VALIDATION)


def build_forward_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows received after the cutoff, labelled by use within 15 days."""
    return datasets.forward_only(build_training_set(spark, data_dir), TRAIN)


BUILD_FORWARD_TRAINING_SET_SQL = f"""SELECT * REPLACE (CAST(CASE WHEN purchase_date IS NOT NULL
    AND purchase_date - received_date BETWEEN 0 AND 15 THEN 1 ELSE 0 END AS INTEGER) AS label)
FROM ({BUILD_TRAINING_SET_SQL}) t
WHERE coupon_id IS NOT NULL AND received_date > DATE '2016-04-01'"""


def build_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """July rows to score with features from history up to mid June."""
    return datasets.scoring_set(tables.coupon_log(spark, data_dir),
                                tables.scoring_log(spark, data_dir))


BUILD_SCORING_SET_SQL = q.scoring_set(SCORING)


def route_warm_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to score marked warm when their pair has history in the window."""
    return datasets.route_warm_cold(tables.coupon_log(spark, data_dir),
                                    tables.scoring_log(spark, data_dir))


ROUTE_WARM_COLD_SQL = f"""SELECT s.*, CAST(w.user_id IS NOT NULL AS INTEGER) AS is_warm
FROM scoring_log s LEFT JOIN ({q.warm_pairs(SCORING)}) w
  ON s.user_id = w.user_id AND s.merchant_id = w.merchant_id"""


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for rows to score without pair history in the window."""
    return datasets.cold_start_features(tables.coupon_log(spark, data_dir),
                                        tables.scoring_log(spark, data_dir))


COLD_START_FEATURES_SQL = f"""SELECT * REPLACE (CAST(0 AS BIGINT) AS f1, CAST(0 AS BIGINT) AS f2,
  0.0 AS f3, CAST(0 AS BIGINT) AS f4, 0.0 AS f5, CAST(0 AS BIGINT) AS f6,
  CAST(0 AS INTEGER) AS f7, CAST(0 AS INTEGER) AS f8)
FROM ({BUILD_SCORING_SET_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({q.warm_pairs(SCORING)}) w
                  WHERE w.user_id = s.user_id AND w.merchant_id = s.merchant_id)"""


def history_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose pair is to be scored."""
    return datasets.history_for_pairs(tables.coupon_log(spark, data_dir),
                                      tables.scoring_log(spark, data_dir))


HISTORY_FOR_PAIRS_SQL = """SELECT * FROM coupon_log l WHERE EXISTS (
  SELECT 1 FROM scoring_log s WHERE s.user_id = l.user_id AND s.merchant_id = l.merchant_id)"""


def history_outside_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose pair is never scored."""
    return datasets.history_outside_pairs(tables.coupon_log(spark, data_dir),
                                          tables.scoring_log(spark, data_dir))


HISTORY_OUTSIDE_PAIRS_SQL = """SELECT * FROM coupon_log l WHERE NOT EXISTS (
  SELECT 1 FROM scoring_log s WHERE s.user_id = l.user_id AND s.merchant_id = l.merchant_id)"""


def scoring_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows to score have pair, customer or merchant history.

    The log is reduced to distinct pairs (with an in-window marker),
    customers and merchants; the rows to score are joined to each and all
    measures are summed in one aggregate, then unpivoted to one row each.
    """
    log = tables.coupon_log(spark, data_dir)
    rows = tables.scoring_log(spark, data_dir)
    classified_window = (F.col("coupon_id").isNotNull() | F.col("purchase_date").isNotNull()) & \
        F.coalesce(F.col("purchase_date"), F.col("received_date")).between(
            F.lit(SCORING.start), F.lit(SCORING.cutoff))
    pairs = log.groupBy("user_id", "merchant_id").agg(
        F.max(F.coalesce(classified_window, F.lit(False)).cast("int")).alias("in_window"),
        F.lit(1).alias("in_log"))
    users = log.select("user_id").distinct().withColumn("known_user", F.lit(1))
    merchants = log.select("merchant_id").distinct().withColumn("known_merchant", F.lit(1))
    joined = (rows.select("user_id", "merchant_id")
              .join(pairs, ["user_id", "merchant_id"], "left")
              .join(users, "user_id", "left")
              .join(merchants, "merchant_id", "left"))
    totals = joined.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("in_log") == 1).alias("pair_in_log"),
        F.count_if(F.col("in_window") == 1).alias("pair_in_window"),
        F.count_if(F.col("known_user").isNull()).alias("new_user"),
        F.count_if(F.col("known_merchant").isNull()).alias("new_merchant"))
    totals = totals.withColumn("cold_rows", F.col("total_rows") - F.col("pair_in_window"))
    names = ["total_rows", "pair_in_log", "pair_in_window", "new_user", "new_merchant", "cold_rows"]
    return totals.unpivot([], names, "measure", "rows")


SCORING_COVERAGE_REPORT_SQL = f"""WITH s AS (SELECT * FROM scoring_log),
lp AS (SELECT DISTINCT user_id, merchant_id FROM coupon_log),
wp AS ({q.warm_pairs(SCORING)}),
t AS (SELECT
  count(*) AS total_rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lp WHERE lp.user_id = s.user_id AND lp.merchant_id = s.merchant_id)) AS pair_in_log,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM wp WHERE wp.user_id = s.user_id AND wp.merchant_id = s.merchant_id)) AS pair_in_window,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM coupon_log l WHERE l.user_id = s.user_id)) AS new_user,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM coupon_log l WHERE l.merchant_id = s.merchant_id)) AS new_merchant
  FROM s)
SELECT 'total_rows' AS measure, total_rows AS rows FROM t
UNION ALL SELECT 'pair_in_log', pair_in_log FROM t
UNION ALL SELECT 'pair_in_window', pair_in_window FROM t
UNION ALL SELECT 'new_user', new_user FROM t
UNION ALL SELECT 'new_merchant', new_merchant FROM t
UNION ALL SELECT 'cold_rows', total_rows - pair_in_window FROM t"""
