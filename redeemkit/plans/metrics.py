"""Metric jobs over the log of scores that model runs gave to held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators import metrics
from redeemkit.sources import tables

RUN = ["run_id"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.prediction_log(spark, data_dir)


def _auc_sql(keys: str, where: str = "TRUE") -> str:
    """AUC per group as the share of (positive, negative) pairs the positive
    wins, ties counting one half; pairs are counted over distinct scores."""
    names = [k.strip() for k in keys.split(",")]
    join = " AND ".join(f"a.{k} = b.{k}" for k in names)
    a_keys = ", ".join(f"a.{k}" for k in names)
    g_keys = ", ".join(f"g.{k}" for k in names)
    return f"""WITH t AS (SELECT {keys}, score, count(*) AS n,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM prediction_log WHERE score IS NOT NULL AND {where} GROUP BY {keys}, score),
g AS (SELECT {keys}, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
    sum(neg) AS negatives FROM t GROUP BY {keys}),
w AS (SELECT {a_keys}, sum(a.pos * b.neg * CASE WHEN a.score > b.score THEN 1.0
    WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM t a JOIN t b ON {join} GROUP BY {a_keys})
SELECT {g_keys}, g.rows, g.positives,
  CASE WHEN g.positives > 0 AND g.negatives > 0
       THEN w.wins / (g.positives * g.negatives) END AS auc
FROM g JOIN w USING ({keys})"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and exact AUC per model run."""
    return metrics.auc_by_group(_scores(spark, data_dir), RUN)


ROC_AUC_SQL = _auc_sql("run_id")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score of each run."""
    return metrics.roc_curve(_scores(spark, data_dir), RUN)


ROC_CURVE_SQL = """WITH t AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg
  FROM prediction_log WHERE score IS NOT NULL GROUP BY run_id, score),
c AS (SELECT run_id, score,
    sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
    sum(pos) OVER (PARTITION BY run_id) AS p, sum(neg) OVER (PARTITION BY run_id) AS n FROM t)
SELECT run_id, score AS threshold,
  CASE WHEN n > 0 THEN fp / n END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr FROM c"""


def group_auc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each run within each coupon."""
    scores = _scores(spark, data_dir).filter(F.col("coupon_id").isNotNull())
    return metrics.auc_by_group(scores, ["run_id", "coupon_id"])


GROUP_AUC_TABLE_SQL = _auc_sql("run_id, coupon_id", "coupon_id IS NOT NULL")


def mean_group_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-coupon AUCs per run, skipping one-class coupons."""
    return metrics.mean_group_auc(_scores(spark, data_dir), RUN, "coupon_id")


def _mean_group_auc_sql(group: str) -> str:
    return f"""WITH a AS ({_auc_sql(f"run_id, {group}", f"{group} IS NOT NULL")}),
r AS (SELECT DISTINCT run_id FROM prediction_log WHERE score IS NOT NULL)
SELECT r.run_id, CAST(count(a.auc) AS BIGINT) AS groups, avg(a.auc) AS mean_group_auc
FROM r LEFT JOIN a ON r.run_id = a.run_id GROUP BY r.run_id"""


MEAN_GROUP_AUC_SQL = _mean_group_auc_sql("coupon_id")


def mean_group_auc_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-merchant AUCs per run, skipping one-class merchants."""
    return metrics.mean_group_auc(_scores(spark, data_dir), RUN, "merchant_id")


MEAN_GROUP_AUC_BY_MERCHANT_SQL = _mean_group_auc_sql("merchant_id")


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose predicted class equals the label, per run."""
    return metrics.accuracy(_scores(spark, data_dir), RUN)


ACCURACY_BY_RUN_SQL = """SELECT run_id, count(prediction) AS rows,
  avg(CASE WHEN prediction IS NOT NULL THEN CAST(prediction = label AS DOUBLE) END) AS accuracy
FROM prediction_log GROUP BY run_id"""


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's scores rescaled to [0, 1] by the run's least and greatest score."""
    return metrics.minmax_scale(_scores(spark, data_dir), RUN)


MINMAX_SCORES_SQL = """SELECT p.run_id, p.user_id, p.merchant_id, p.coupon_id, p.received_date,
  p.label, p.prediction, p.score,
  CASE WHEN b.hi = b.lo THEN 0.0 ELSE (p.score - b.lo) / (b.hi - b.lo) END AS scaled
FROM prediction_log p JOIN (SELECT run_id, min(score) AS lo, max(score) AS hi
  FROM prediction_log GROUP BY run_id) b ON p.run_id = b.run_id
WHERE p.score IS NOT NULL"""


def minmax_threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each run when a rescaled score above one half predicts use."""
    scores = _scores(spark, data_dir)
    flagged = metrics.minmax_scale(scores, RUN).withColumn(
        "flag", (F.col("scaled") > 0.5).cast("int"))
    counts = flagged.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("flag") == 1).alias("flagged"),
        F.avg((F.col("flag") == F.col("label")).cast("double")).alias("accuracy"))
    auc = metrics.auc_by_group(scores, RUN).select(*RUN, "auc")
    return counts.join(auc, RUN, "left").select("run_id", "rows", "flagged", "accuracy", "auc")


MINMAX_THRESHOLD_ACCURACY_SQL = f"""WITH m AS ({MINMAX_SCORES_SQL}), a AS ({ROC_AUC_SQL})
SELECT m.run_id, count(*) AS rows, count(*) FILTER (WHERE m.scaled > 0.5) AS flagged,
  avg(CAST(CAST(m.scaled > 0.5 AS INTEGER) = m.label AS DOUBLE)) AS accuracy, any_value(a.auc) AS auc
FROM m LEFT JOIN a ON m.run_id = a.run_id GROUP BY m.run_id"""


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run AUC over at most 1000 equal-frequency score bins."""
    return metrics.binned_auc(_scores(spark, data_dir), RUN, bins=1000)


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scored rows numbered by customer, label and the remaining columns."""
    scores = _scores(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in
             ("user_id", "label", "run_id", "merchant_id", "coupon_id", "received_date",
              "prediction", "score")]
    return metrics.global_positions(scores, order)


SORT_PREDICTIONS_SQL = """SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, label NULLS FIRST,
    run_id NULLS FIRST, merchant_id NULLS FIRST, coupon_id NULLS FIRST,
    received_date NULLS FIRST, prediction NULLS FIRST, score NULLS FIRST) AS position,
  run_id, user_id, merchant_id, coupon_id, received_date, label, prediction, score
FROM prediction_log"""


def union_distinct_scores(spark: SparkSession, data_dir: str,
                          first: str = "logit_c2_v1", second: str = "gbt_d3_v1") -> DataFrame:
    """Two runs' (user, coupon, date, score) rows stacked, each distinct row once."""
    scores = _scores(spark, data_dir)
    cols = ["user_id", "coupon_id", "received_date", "score"]
    a = scores.filter(F.col("run_id") == first).select(*cols)
    b = scores.filter(F.col("run_id") == second).select(*cols)
    return a.unionByName(b).distinct()


UNION_DISTINCT_SCORES_SQL = """SELECT user_id, coupon_id, received_date, score FROM prediction_log
WHERE run_id = 'logit_c2_v1'
UNION
SELECT user_id, coupon_id, received_date, score FROM prediction_log WHERE run_id = 'gbt_d3_v1'"""
