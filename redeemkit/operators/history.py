"""History of each coupon receipt as it was known before that day.

A customer's events are brought together once, and all counts that concern the
customer are running sums over them.  Merchants and coupons can have very many
events, so theirs are first counted by day: a hot one has one row a day, and
its running sums cover at most the log's days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from redeemkit.functions.expressions import (QUICK_DAYS, discount_rate, impute_distance, purchase_label, safe_ratio,
                                             spend_threshold)
from redeemkit.operators.features import PAIR_KEYS
from redeemkit.sources.schemas import EXPERIMENT_ROWS, LOG_COLUMNS

EVENTS = ["received", "used", "plain"]
HISTORY_COLUMNS = [f"{grain}_{event}" for grain in ("pair", "user", "merchant") for event in EVENTS]
HISTORY_FEATURES = [*HISTORY_COLUMNS, "f9", "f10"]
# The last receipts whose 15 days lie within the log.
LAST_RECEIPT = date(2016, 6, 15)


def day_events(log: DataFrame) -> DataFrame:
    """A row for each coupon received, coupon used and purchase without coupon, with its day.

    Only receipts keep the other columns of the log; they are the rows with ``received`` = 1.
    """
    def event(day: str, **hits):
        return F.struct(F.col(day).alias("day"), *[hits.get(e, F.lit(0)).alias(e) for e in EVENTS])

    coupon = F.col("coupon_id").isNotNull().cast("int")
    both = F.array(event("received_date", received=coupon), event("purchase_date", used=coupon, plain=1 - coupon))
    return (log.select(*LOG_COLUMNS, F.inline(both)).where("day IS NOT NULL AND received + used + plain > 0")
            .select(*PAIR_KEYS, "day", F.unix_date("day").alias("at"), *EVENTS,
                    *[F.when(F.col("received") == 1, F.col(c)).alias(c) for c in LOG_COLUMNS if c not in PAIR_KEYS]))


def earlier_days(*keys: str) -> WindowSpec:
    """The rows with the same keys on all earlier days."""
    return Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)


def later_days(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)


def sums_before(prefix: str, *keys: str) -> dict[str, Column]:
    return {f"{prefix}_{e}": F.coalesce(F.sum(e).over(earlier_days(*keys)), F.lit(0)) for e in EVENTS}


def with_customer_history(events: DataFrame) -> DataFrame:
    """Add the counts of the customer and of the customer at this merchant on all earlier days."""
    return events.withColumns(sums_before("user", "user_id")).withColumns(sums_before("pair", *PAIR_KEYS))


def with_merchant_history(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Add the counts of the merchant on all earlier days.  A receipt without customer or merchant has no history."""
    daily = events.groupBy("merchant_id", "day", "at").agg(*[F.sum(e).alias(e) for e in EVENTS])
    history = daily.select("merchant_id", "day", *[c.alias(name) for name, c in sums_before("merchant", "merchant_id").items()])
    known = F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull()
    return (receipts.join(history, ["merchant_id", "day"], "left")
            .withColumns({c: F.when(known, F.col(c)).otherwise(0) for c in HISTORY_COLUMNS}))


def point_in_time_set(log: DataFrame, last_receipt: date = LAST_RECEIPT, within_days: int = QUICK_DAYS) -> DataFrame:
    """A row for each coupon receipt up to ``last_receipt``, with the history known before
    that day, and label 1 if the coupon was used within ``within_days``."""
    events = day_events(log)
    rows = with_customer_history(events).where((F.col("received") == 1) & (F.col("day") <= F.lit(last_receipt)))
    return with_merchant_history(rows, events).select(
        *LOG_COLUMNS, *[F.col(c).cast("long").alias(c) for c in HISTORY_COLUMNS],
        impute_distance("distance").alias("f9"), discount_rate("discount").alias("f10"),
        purchase_label("purchase_date", None, within_days, "received_date").alias("label"))


def with_receipt_days(events: DataFrame) -> DataFrame:
    """Add the customer's coupon receipts of the same day, and the days since the last one, also of the
    same coupon, and until the next one of the same coupon.

    The day is a number everywhere, so that the counts of a customer need only one sorting of the rows.
    """
    received = F.when(F.col("received") == 1, F.col("day"))
    same = ["user_id", "coupon_id"]
    return events.withColumns({
        "day_user_received": F.sum("received").over(Window.partitionBy("user_id", "at")),
        "days_since_last_receipt": F.datediff("day", F.max(received).over(earlier_days("user_id"))),
        "day_gap_before": F.datediff("day", F.max(received).over(earlier_days(*same))),
        "day_gap_after": F.datediff(F.min(received).over(later_days(*same)), "day")})


def with_coupon_history(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Add how often anyone received the coupon on all earlier days."""
    daily = events.where("received = 1").groupBy("coupon_id", "day", "at").agg(F.count("*").alias("n"))
    history = daily.select("coupon_id", "day", F.coalesce(F.sum("n").over(earlier_days("coupon_id")), F.lit(0)).alias("coupon_received"))
    return receipts.join(history, ["coupon_id", "day"])


def experiment_set(log: DataFrame, first: date, ends: dict[str, date], within_days: int = QUICK_DAYS) -> DataFrame:
    """The labelled rows of the model experiments: coupons received from ``first`` on, each in the
    first dataset of ``ends`` whose last day isn't over."""
    dataset = F.coalesce(*[F.when(F.col("received_date") <= F.lit(end), F.lit(name)) for name, end in ends.items()])
    events = day_events(log)
    rows = (with_customer_history(with_receipt_days(events))
            .where((F.col("received") == 1) & (F.col("day") >= F.lit(first)) & F.col("user_id").isNotNull()
                   & F.col("merchant_id").isNotNull())
            .withColumn("dataset", dataset).where("dataset IS NOT NULL"))
    joined = with_coupon_history(with_merchant_history(rows, events), events)
    made = joined.withColumns({
        "label": purchase_label("purchase_date", None, within_days, "received_date"),
        "discount_rate": discount_rate("discount"), "spend_threshold": spend_threshold("discount"),
        "user_use_rate": safe_ratio("user_used", "user_received"),
        "merchant_use_rate": safe_ratio("merchant_used", "merchant_received")})
    return made.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXPERIMENT_ROWS.fields])
