"""Jobs on history as it was known at the time: training rows and a monthly backtest."""

from __future__ import annotations

from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.models import estimators as est
from redeemkit.operators import history, metrics
from redeemkit.plans import sqlparts as q
from redeemkit.session import shared_path, stable
from redeemkit.sources import store, tables, text
from redeemkit.sources.schemas import EXPERIMENT_ROWS

# First receipt of the experiment files, and the last one of each.
EXPERIMENTS_START = date(2016, 3, 16)
EXPERIMENT_ENDS = {"train01": date(2016, 4, 15), "train02": date(2016, 5, 15), "train03": date(2016, 6, 15)}
# Months on which the model is judged.
BACKTEST_MONTHS = [date(2016, month, 1) for month in range(2, 7)]


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coupon receipt with the history known before its day, so that no feature sees its own outcome."""
    return history.point_in_time_set(tables.coupon_log(spark, data_dir))


def _history_sql(grain: str, keys: list[str]) -> str:
    """Counts over the whole log for each key and receipt day, straight from the rows."""
    names = ", ".join(keys)
    same = " AND ".join(f"h.{k} = r.{k}" for k in keys)
    return f"""SELECT {", ".join(f"r.{k}" for k in keys)}, r.received_date,
  count(*) FILTER (WHERE h.coupon_id IS NOT NULL AND h.received_date < r.received_date) AS {grain}_received,
  count(*) FILTER (WHERE h.coupon_id IS NOT NULL AND h.purchase_date < r.received_date) AS {grain}_used,
  count(*) FILTER (WHERE h.coupon_id IS NULL AND h.purchase_date < r.received_date) AS {grain}_plain
FROM (SELECT DISTINCT {names}, received_date FROM r) r JOIN coupon_log h ON {same} GROUP BY ALL"""


POINT_IN_TIME_TRAINING_SET_SQL = f"""WITH r AS (
  SELECT * FROM coupon_log WHERE coupon_id IS NOT NULL AND received_date <= DATE '2016-06-15'),
p AS ({_history_sql("pair", ["user_id", "merchant_id"])}),
u AS ({_history_sql("user", ["user_id"])}),
m AS ({_history_sql("merchant", ["merchant_id"])})
SELECT user_id, merchant_id, coupon_id, discount, distance, received_date, purchase_date,
  pair_received, pair_used, pair_plain, user_received, user_used, user_plain,
  merchant_received, merchant_used, merchant_plain,
  CAST(coalesce(distance, 5) AS INTEGER) AS f9, {q.rate("discount")} AS f10,
  CAST(purchase_date IS NOT NULL AND purchase_date - received_date BETWEEN 0 AND 15 AS INTEGER) AS label
FROM r JOIN p USING (user_id, merchant_id, received_date) JOIN u USING (user_id, received_date)
  JOIN m USING (merchant_id, received_date)"""


def monthly_backtest(spark: SparkSession, data_dir: str, months: list[date] | None = None, c: float = 2.0,
                     label_days: int = 15) -> DataFrame:
    """Logistic regression refitted for each month on the receipts whose outcome was known by
    its first day, and judged on the month's own receipts.

    All fits share their passes over the rows: a row's bits in ``fits`` say
    which months may learn from it.  A month for which either side lacks a
    class has no auc.
    """
    months = months or BACKTEST_MONTHS
    names = [f"x{j}" for j in range(len(history.HISTORY_FEATURES))]
    known = F.date_add("received_date", label_days)
    fits = sum((F.when(known < F.lit(day), F.lit(1 << i)).otherwise(F.lit(0)) for i, day in enumerate(months)), F.lit(0))
    rows = est.persisted(point_in_time_training_set(spark, data_dir).select(
        F.trunc("received_date", "month").alias("month"), "label", fits.cast("long").alias("fits"),
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(x) for f, x in zip(history.HISTORY_FEATURES, names)]))
    member = [F.col("fits").bitwiseAND(1 << i) != 0 for i in range(len(months))]
    sizes = rows.agg(*[F.count_if(m).alias(f"n{i}") for i, m in enumerate(member)],
                     *[F.count_if(m & (F.col("label") == 1)).alias(f"p{i}") for i, m in enumerate(member)]).first()
    usable = [i for i in range(len(months)) if 0 < sizes[f"p{i}"] < sizes[f"n{i}"]]
    models = est.newton_fits(rows, len(names), c, est.logistic_loss, {i: np.zeros(len(names) + 1) for i in usable})
    margin = F.lit(None).cast("double")
    for i, (w, _, _) in models.items():
        terms = sum((F.lit(float(v)) * F.col(x) for v, x in zip(w, names)), F.lit(float(w[-1])))
        margin = F.when(F.col("month") == F.lit(months[i]), terms).otherwise(margin)
    scored = rows.where(F.col("month").isin(months)).select("month", "label", (1 / (1 + F.exp(-margin))).alias("score"))
    auc = metrics.auc_by_group(scored, ["month"]).select("month", "auc")
    judged = scored.groupBy("month").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    trained = spark.createDataFrame([(day, sizes[f"n{i}"]) for i, day in enumerate(months)], "month date, train_rows long")
    report = est.persisted(trained.join(judged, "month", "left").join(auc, "month", "left").select(
        "month", "train_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "positives")], "auc"))
    report.count()
    rows.unpersist()
    return report


def build_experiment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled files that the model experiments read, with a header line in each.

    The rows returned are read back from the committed files; a header that doesn't name the
    expected columns stops the job.
    """
    rows = stable(history.experiment_set(tables.coupon_log(spark, data_dir), EXPERIMENTS_START, EXPERIMENT_ENDS))
    base = shared_path(spark, "experiment_files", data_dir)
    written = []
    for name in EXPERIMENT_ENDS:
        store.write_version(text.mark_null_words(rows.where(F.col("dataset") == name)), f"{base}/{name}", "csv",
                            options={**text.TEXT_OPTIONS, "header": "true"})
        written.append(text.unmark_null_words(store.read_latest(
            spark, f"{base}/{name}", "csv", EXPERIMENT_ROWS, {**text.READ_OPTIONS, "header": "true", "enforceSchema": "false"})))
    return reduce(DataFrame.unionByName, written)


BUILD_EXPERIMENT_FILES_SQL = f"""WITH r AS (
  SELECT * FROM coupon_log WHERE coupon_id IS NOT NULL AND received_date BETWEEN DATE '2016-03-16' AND DATE '2016-06-15'),
p AS ({_history_sql("pair", ["user_id", "merchant_id"])}),
u AS ({_history_sql("user", ["user_id"])}),
m AS ({_history_sql("merchant", ["merchant_id"])}),
c AS (SELECT r.coupon_id, r.received_date, count(h.coupon_id) AS coupon_received
  FROM (SELECT DISTINCT coupon_id, received_date FROM r) r LEFT JOIN coupon_log h
    ON h.coupon_id = r.coupon_id AND h.received_date < r.received_date GROUP BY ALL),
g AS (SELECT r.user_id, r.coupon_id, r.received_date,
    count(*) FILTER (WHERE h.received_date = r.received_date) AS day_user_received,
    max(h.received_date) FILTER (WHERE h.received_date < r.received_date) AS last_any,
    max(h.received_date) FILTER (WHERE h.received_date < r.received_date AND h.coupon_id = r.coupon_id) AS last_same,
    min(h.received_date) FILTER (WHERE h.received_date > r.received_date AND h.coupon_id = r.coupon_id) AS next_same
  FROM (SELECT DISTINCT user_id, coupon_id, received_date FROM r) r
  JOIN coupon_log h ON h.user_id = r.user_id AND h.coupon_id IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN received_date <= DATE '2016-04-15' THEN 'train01' WHEN received_date <= DATE '2016-05-15' THEN 'train02'
    ELSE 'train03' END AS dataset, user_id,
  CAST(purchase_date IS NOT NULL AND purchase_date - received_date BETWEEN 0 AND 15 AS INTEGER) AS label,
  CAST(received_date - last_same AS DOUBLE) AS day_gap_before, CAST(next_same - received_date AS DOUBLE) AS day_gap_after,
  {q.rate("discount")} AS discount_rate,
  CASE WHEN regexp_full_match({q.trimmed("discount")}, '{q.NUMBER}:{q.NUMBER}')
    THEN CAST(split_part({q.trimmed("discount")}, ':', 1) AS DOUBLE) END AS spend_threshold,
  CAST(distance AS DOUBLE) AS distance, CAST(user_received AS DOUBLE) AS user_received, CAST(user_used AS DOUBLE) AS user_used,
  CASE WHEN user_received = 0 THEN 0.0 ELSE user_used / user_received END AS user_use_rate,
  CAST(merchant_received AS DOUBLE) AS merchant_received, CAST(merchant_used AS DOUBLE) AS merchant_used,
  CASE WHEN merchant_received = 0 THEN 0.0 ELSE merchant_used / merchant_received END AS merchant_use_rate,
  CAST(pair_received AS DOUBLE) AS pair_received, CAST(coupon_received AS DOUBLE) AS coupon_received,
  CAST(day_user_received AS DOUBLE) AS day_user_received, CAST(received_date - last_any AS DOUBLE) AS days_since_last_receipt
FROM r JOIN p USING (user_id, merchant_id, received_date) JOIN u USING (user_id, received_date)
  JOIN m USING (merchant_id, received_date) JOIN c USING (coupon_id, received_date)
  JOIN g USING (user_id, coupon_id, received_date)"""
