"""Feature jobs over the coupon log.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.functions.expressions import QUICK_DAYS, discount_rate, redemption_lag
from redeemkit.operators import events, features
from redeemkit.operators.events import TRAIN
from redeemkit.plans import sqlparts as q
from redeemkit.sources import tables


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classified coupon-log event with its class and anchor date."""
    return events.classify_events(tables.coupon_log(spark, data_dir))


CLASSIFY_EVENTS_SQL = f"SELECT * FROM ({q.CLASSIFIED}) c WHERE event_class IS NOT NULL"


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """f1..f8 per customer-merchant pair as of the training cutoff."""
    return features.pair_features(tables.coupon_log(spark, data_dir), TRAIN)


PAIR_FEATURES_SQL = (f"SELECT user_id, merchant_id, {q.PAIR_COLUMNS} "
                     f"FROM ({q.pair_counts(TRAIN.cutoff)}) p WHERE r + u + n > 0")


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """u1..u7 per customer as of the training cutoff."""
    return features.user_features(tables.coupon_log(spark, data_dir), TRAIN)


USER_FEATURES_SQL = f"""SELECT user_id, {q.USER_COLUMNS}
FROM (SELECT user_id, {q.SUMS} FROM ({q.pair_counts(TRAIN.cutoff)}) p GROUP BY user_id)
WHERE r + u + n > 0"""


def merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """m1..m5 per merchant as of the training cutoff."""
    return features.merchant_features(tables.coupon_log(spark, data_dir), TRAIN)


MERCHANT_FEATURES_SQL = f"""SELECT merchant_id, {q.MERCHANT_COLUMNS}
FROM (SELECT merchant_id, {q.SUMS} FROM ({q.pair_counts(TRAIN.cutoff)}) p GROUP BY merchant_id)
WHERE r + u + n > 0"""


def discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every distinct raw discount text found in either log."""
    texts = (tables.coupon_log(spark, data_dir).select("discount")
             .unionByName(tables.scoring_log(spark, data_dir).select("discount"))
             .distinct())
    return texts.select("discount", discount_rate("discount").alias("rate"))


DISCOUNT_RATES_SQL = f"""SELECT discount, {q.rate('discount')} AS rate FROM (
  SELECT discount FROM coupon_log UNION SELECT discount FROM scoring_log) t"""


def window_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation samples of the log, each row with its label."""
    return events.window_samples(tables.coupon_log(spark, data_dir))


def _samples_sql(name, window) -> str:
    cond = q.sample_condition(window.start, window.receipt_end, window.purchase_end)
    return f"""SELECT '{name}' AS window, user_id, merchant_id, coupon_id, discount, distance,
  received_date, purchase_date, event_class,
  CAST(CASE WHEN purchase_date >= {q.d(window.label_start)} THEN 1 ELSE 0 END AS INTEGER) AS label
FROM ({q.CLASSIFIED}) c WHERE {cond}"""


WINDOW_SAMPLES_SQL = (_samples_sql("train", events.TRAIN) + "\nUNION ALL\n"
                      + _samples_sql("validation", events.VALIDATION))


def quick_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions whose purchase came at most 15 days after the receipt."""
    return events.quick_redemptions(tables.coupon_log(spark, data_dir))


QUICK_REDEMPTIONS_SQL = """SELECT *, CAST(purchase_date - received_date AS INTEGER) AS lag_days
FROM coupon_log WHERE coupon_id IS NOT NULL AND purchase_date IS NOT NULL
  AND received_date IS NOT NULL AND purchase_date - received_date <= 15"""


def redemption_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions per day gap between receipt and purchase."""
    log = tables.coupon_log(spark, data_dir)
    return (log.filter(F.col("coupon_id").isNotNull() & F.col("received_date").isNotNull()
                       & F.col("purchase_date").isNotNull())
            .groupBy(redemption_lag("received_date", "purchase_date").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("redemptions"))
            .withColumn("quick", (F.col("lag_days") <= QUICK_DAYS).cast("int")))


REDEMPTION_LAG_HISTOGRAM_SQL = """SELECT CAST(purchase_date - received_date AS INTEGER) AS lag_days,
  count(*) AS redemptions, CAST(purchase_date - received_date <= 15 AS INTEGER) AS quick
FROM coupon_log WHERE coupon_id IS NOT NULL AND received_date IS NOT NULL
  AND purchase_date IS NOT NULL GROUP BY 1, 3"""


def top_merchants_by_redemption(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The merchants with the highest coupon use rate as of the training cutoff.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps
    its best n), so only n rows per task reach the final ranking.
    """
    merchants = features.merchant_features(tables.coupon_log(spark, data_dir), TRAIN)
    best = (merchants.filter(F.col("m3") > 0)
            .orderBy(F.col("m4").desc(), F.col("merchant_id").asc())
            .limit(top))
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("m4").desc(), F.col("merchant_id").asc())).cast("int"))
    return ranked.select("rank", "merchant_id", F.col("m2").alias("used"),
                         F.col("m3").alias("received"), F.col("m4").alias("use_rate"))


TOP_MERCHANTS_BY_REDEMPTION_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY m4 DESC, merchant_id) AS INTEGER) AS rank,
  merchant_id, m2 AS used, m3 AS received, m4 AS use_rate
FROM ({MERCHANT_FEATURES_SQL}) m WHERE m3 > 0 ORDER BY m4 DESC, merchant_id LIMIT 20"""

# Coupon receipts per pair up to the training cutoff, in Spark SQL over a
# named table; the DataFrame argument is bound to the name at run time.
PAIR_RECEIPTS_SPARK_SQL = """SELECT user_id, merchant_id, count(*) AS f1
FROM {coupon_log}
WHERE coupon_id IS NOT NULL AND received_date <= DATE'2016-04-01'
GROUP BY user_id, merchant_id"""


def sql_pair_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per pair up to the training cutoff, written as SQL text."""
    return spark.sql(PAIR_RECEIPTS_SPARK_SQL, coupon_log=tables.coupon_log(spark, data_dir))


SQL_PAIR_RECEIPTS_SQL = """SELECT user_id, merchant_id, count(*) AS f1 FROM coupon_log
WHERE coupon_id IS NOT NULL AND received_date <= DATE '2016-04-01' GROUP BY user_id, merchant_id"""
