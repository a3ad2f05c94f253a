"""Reports that watch the shape of the log: hot merchants, redemption lag
and customer cohorts.

They are meant to be run on every new log.  The concentration report shows
how much of the log the busiest merchants hold (the keys that partial
aggregation, skew-join splitting and broadcast limits must cope with); the
lag profile shows how fast coupons are used, per receipt week and kind of
discount, which is what the 15-day quick-use features assume; the cohort
report shows whether customers who arrive later redeem like earlier ones,
which the fixed training windows take for granted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.functions.expressions import QUICK_DAYS, discount_kind, redemption_lag
from redeemkit.operators import metrics
from redeemkit.plans import sqlparts as q
from redeemkit.sources import tables


def merchant_concentration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows, receipts and redemptions per merchant, busiest first, with
    each merchant's share of all rows and the running share down the list.

    The running share needs a global order over merchants, whose number
    grows with the log; it comes from two-level prefix sums over
    range-partitioned slices, so no single task sorts every merchant.
    """
    log = tables.coupon_log(spark, data_dir)
    coupon, purchase = F.col("coupon_id"), F.col("purchase_date")
    per = log.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(coupon.isNotNull()).alias("receipts"),
        F.count_if(coupon.isNotNull() & purchase.isNotNull()).alias("redemptions"))
    order = F.struct((-F.col("rows")).alias("minus_rows"), F.col("merchant_id").alias("merchant"))
    ranked = metrics.prefix_sums(per.withColumn("_order", order).withColumn("_one", F.lit(1)),
                                 [], "_order", ["rows", "_one"], totals=True)
    total = F.col("rows_total").cast("double")
    return ranked.select(
        (F.col("_one_before") + 1).cast("int").alias("rank"), "merchant_id", "rows", "receipts",
        "redemptions", (F.col("rows") / total).alias("row_share"),
        ((F.col("rows_before") + F.col("rows")) / total).alias("running_share"))


MERCHANT_CONCENTRATION_REPORT_SQL = """SELECT CAST(row_number() OVER w AS INTEGER) AS rank,
  merchant_id, rows, receipts, redemptions,
  rows / sum(rows) OVER () AS row_share,
  sum(rows) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(rows) OVER () AS running_share
FROM (SELECT merchant_id, count(*) AS rows, count(coupon_id) AS receipts,
        count(*) FILTER (WHERE coupon_id IS NOT NULL AND purchase_date IS NOT NULL) AS redemptions
      FROM coupon_log GROUP BY merchant_id) m
WINDOW w AS (ORDER BY rows DESC, merchant_id)"""


def weekly_redemption_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption lag per receipt week (weeks start on Monday) and discount
    kind: redemptions, mean lag, median and 90th-percentile lag (the least
    lag reached by at least half / nine tenths of the redemptions) and the
    share used within the quick limit.  Redemptions dated before their
    receipt are left out.

    Lags are whole days, so each group is first reduced to a histogram of
    (lag, count) with partial aggregation; the percentiles are exact and the
    cumulative window runs over at most one row per distinct lag of a group,
    however many redemptions the group holds.
    """
    log = tables.coupon_log(spark, data_dir)
    lag = redemption_lag("received_date", "purchase_date")
    used = log.filter(F.col("coupon_id").isNotNull() & F.col("received_date").isNotNull()
                      & F.col("purchase_date").isNotNull() & (lag >= 0))
    group = ["receipt_week", "discount_type"]
    hist = (used.groupBy(F.date_trunc("week", "received_date").cast("date").alias("receipt_week"),
                         discount_kind("discount").alias("discount_type"), lag.alias("lag"))
            .agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy(*group).orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("n").over(upto)) \
        .withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
    return cum.groupBy(*group).agg(
        F.sum("n").alias("redemptions"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_lag"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("lag"))).cast("int")
        .alias("median_lag"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("lag"))).cast("int")
        .alias("p90_lag"),
        (F.sum(F.when(F.col("lag") <= QUICK_DAYS, F.col("n")).otherwise(0)) / F.sum("n"))
        .alias("quick_share"))


_KIND_SQL = f"""CASE WHEN discount IS NULL THEN 'missing'
  WHEN regexp_full_match({q.trimmed('discount')}, '{q.NUMBER}:{q.NUMBER}') THEN 'ratio'
  WHEN regexp_full_match({q.trimmed('discount')}, '[+-]?{q.NUMBER}') THEN 'rate'
  ELSE 'unparsable' END"""

WEEKLY_REDEMPTION_LAG_PROFILE_SQL = f"""WITH r AS (
  SELECT CAST(date_trunc('week', received_date) AS DATE) AS receipt_week,
    {_KIND_SQL} AS discount_type, purchase_date - received_date AS lag
  FROM coupon_log
  WHERE coupon_id IS NOT NULL AND received_date IS NOT NULL AND purchase_date IS NOT NULL
    AND purchase_date >= received_date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_week, discount_type ORDER BY lag) AS rn,
    count(*) OVER (PARTITION BY receipt_week, discount_type) AS n
  FROM r)
SELECT receipt_week, discount_type, count(*) AS redemptions, sum(lag) / count(*) AS mean_lag,
  CAST(min(lag) FILTER (WHERE rn * 2 >= n) AS INTEGER) AS median_lag,
  CAST(min(lag) FILTER (WHERE rn * 10 >= n * 9) AS INTEGER) AS p90_lag,
  count(*) FILTER (WHERE lag <= 15) / count(*) AS quick_share
FROM ranked GROUP BY receipt_week, discount_type"""


COHORT_DAYS = (30, 60, 90)


def user_redemption_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the month of their first coupon receipt, with how
    many of each cohort redeemed a coupon within 30, 60 and 90 days of that
    first receipt (purchase on or after it), as counts and shares.

    The first receipt is a per-customer minimum (partial aggregation, so a
    heavy customer costs one row); redemptions are then joined to it on the
    customer key, where adaptive execution splits a skewed customer's rows
    across tasks, and reduced to each customer's earliest gap.
    """
    log = tables.coupon_log(spark, data_dir)
    coupon = F.col("coupon_id").isNotNull()
    first = (log.filter(coupon & F.col("received_date").isNotNull())
             .groupBy("user_id").agg(F.min("received_date").alias("first_receipt")))
    redeemed = log.filter(coupon & F.col("purchase_date").isNotNull()).select("user_id",
                                                                              "purchase_date")
    gap = F.datediff("purchase_date", "first_receipt")
    earliest = (redeemed.join(first, "user_id").filter(gap >= 0)
                .groupBy("user_id").agg(F.min(gap).alias("gap")))
    users = first.join(earliest, "user_id", "left").withColumn(
        "cohort_month", F.trunc("first_receipt", "month"))
    counts = [F.count_if(F.col("gap") <= days).alias(f"redeemed_{days}d") for days in COHORT_DAYS]
    per = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"), *counts)
    return per.select("cohort_month", "customers", *[f"redeemed_{d}d" for d in COHORT_DAYS],
                      *[(F.col(f"redeemed_{d}d") / F.col("customers")).alias(f"share_{d}d")
                        for d in COHORT_DAYS])


USER_REDEMPTION_COHORTS_SQL = """WITH f AS (
  SELECT user_id, min(received_date) AS first_receipt FROM coupon_log
  WHERE coupon_id IS NOT NULL AND received_date IS NOT NULL GROUP BY user_id),
g AS (
  SELECT f.user_id, min(c.purchase_date - f.first_receipt) AS gap
  FROM f JOIN coupon_log c ON c.user_id = f.user_id
  WHERE c.coupon_id IS NOT NULL AND c.purchase_date IS NOT NULL
    AND c.purchase_date >= f.first_receipt
  GROUP BY f.user_id)
SELECT CAST(date_trunc('month', f.first_receipt) AS DATE) AS cohort_month, count(*) AS customers,
  count(*) FILTER (WHERE g.gap <= 30) AS redeemed_30d,
  count(*) FILTER (WHERE g.gap <= 60) AS redeemed_60d,
  count(*) FILTER (WHERE g.gap <= 90) AS redeemed_90d,
  count(*) FILTER (WHERE g.gap <= 30) / count(*) AS share_30d,
  count(*) FILTER (WHERE g.gap <= 60) / count(*) AS share_60d,
  count(*) FILTER (WHERE g.gap <= 90) / count(*) AS share_90d
FROM f LEFT JOIN g ON f.user_id = g.user_id GROUP BY 1"""


def score_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use rate, mean score, lift and share of all uses reached in each tenth of
    a model run's ranking, to choose how many customers to target.

    Band 1 holds the best scores; equal scores share a band.  Ranks come from
    prefix sums over distinct scores, so no task sorts a whole run.
    """
    log = tables.prediction_log(spark, data_dir)
    ranked = metrics.prefix_sums(metrics.score_tallies(log, ["run_id"]), ["run_id"], "score", ["n"], totals=True)
    better = F.col("n_total") - F.col("n_before") - F.col("n")
    bands = (ranked.withColumn("band", (F.floor(better * 10 / F.col("n_total")) + 1).cast("int"))
             .groupBy("run_id", "band").agg(F.sum("n").alias("rows"), F.sum("pos").alias("positives"),
                                            F.sum(F.col("score") * F.col("n")).alias("scores")))
    run = Window.partitionBy("run_id")  # ten rows at most
    used, rows = F.sum("positives").over(run), F.sum("rows").over(run)
    use_rate = F.col("positives") / F.col("rows")
    return bands.select(
        "run_id", "band", "rows", "positives", (F.col("scores") / F.col("rows")).alias("mean_score"),
        use_rate.alias("use_rate"), F.when(used > 0, use_rate / (used / rows)).alias("lift"),
        F.when(used > 0, F.sum("positives").over(run.orderBy("band")) / used).alias("reached"))


SCORE_BAND_REPORT_SQL = """WITH ranked AS (
  SELECT run_id, score, label, rank() OVER (PARTITION BY run_id ORDER BY score DESC) - 1 AS better,
    count(*) OVER (PARTITION BY run_id) AS n
  FROM prediction_log WHERE score IS NOT NULL),
bands AS (
  SELECT run_id, CAST(1 + 10 * better // n AS INTEGER) AS band, count(*) AS rows,
    count(*) FILTER (WHERE label = 1) AS positives, avg(score) AS mean_score
  FROM ranked GROUP BY ALL)
SELECT run_id, band, rows, positives, mean_score, positives / rows AS use_rate,
  CASE WHEN sum(positives) OVER r > 0 THEN (positives / rows) / (sum(positives) OVER r / sum(rows) OVER r) END AS lift,
  CASE WHEN sum(positives) OVER r > 0
    THEN sum(positives) OVER (PARTITION BY run_id ORDER BY band) / sum(positives) OVER r END AS reached
FROM bands WINDOW r AS (PARTITION BY run_id)"""

# Receipts whose days before and after lie within the log.
UPLIFT_FIRST, UPLIFT_LAST = "2016-01-17", "2016-06-15"


def coupon_uplift_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many receipts were followed by a purchase within 15 days, and how many
    went to customers who had bought there in the 16 days before anyway.

    Purchases become one set of days per customer and merchant, which the
    length of the log bounds, so a hot pair is one row in the join.
    """
    log = tables.coupon_log(spark, data_dir)
    pair = ["user_id", "merchant_id"]
    receipts = (log.where(F.col("coupon_id").isNotNull() & F.col("received_date").between(UPLIFT_FIRST, UPLIFT_LAST))
                .groupBy(*pair, "received_date").agg(F.count("*").alias("n")))
    days = (log.where(F.col("purchase_date").isNotNull())
            .groupBy(*pair).agg(F.collect_set("purchase_date").alias("days")))

    def bought(first: int, last: int):
        return F.coalesce(F.exists("days", lambda day: day.between(
            F.date_add("received_date", first), F.date_add("received_date", last))), F.lit(False))
    judged = receipts.join(days, pair, "left").select(
        "merchant_id", "n", bought(-16, -1).alias("before"), bought(0, 15).alias("after"))
    n = F.col("n")
    return judged.groupBy("merchant_id").agg(
        F.sum("n").alias("receipts"), F.sum(F.when(F.col("before"), n).otherwise(0)).alias("bought_before"),
        F.sum(F.when(F.col("after"), n).otherwise(0)).alias("bought_after"),
        F.sum(F.when(F.col("after") & ~F.col("before"), n).otherwise(0)).alias("won")).withColumn(
        "uplift", (F.col("bought_after") - F.col("bought_before")) / F.col("receipts"))


COUPON_UPLIFT_BY_MERCHANT_SQL = """WITH judged AS (
  SELECT r.merchant_id,
    EXISTS (SELECT 1 FROM coupon_log p WHERE p.user_id = r.user_id AND p.merchant_id = r.merchant_id
      AND p.purchase_date BETWEEN r.received_date - 16 AND r.received_date - 1) AS bought_before,
    EXISTS (SELECT 1 FROM coupon_log p WHERE p.user_id = r.user_id AND p.merchant_id = r.merchant_id
      AND p.purchase_date BETWEEN r.received_date AND r.received_date + 15) AS bought_after
  FROM coupon_log r
  WHERE r.coupon_id IS NOT NULL AND r.received_date BETWEEN DATE '2016-01-17' AND DATE '2016-06-15')
SELECT merchant_id, count(*) AS receipts, count(*) FILTER (WHERE bought_before) AS bought_before,
  count(*) FILTER (WHERE bought_after) AS bought_after,
  count(*) FILTER (WHERE bought_after AND NOT bought_before) AS won,
  (count(*) FILTER (WHERE bought_after) - count(*) FILTER (WHERE bought_before)) / count(*) AS uplift
FROM judged GROUP BY merchant_id"""
