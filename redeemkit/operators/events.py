"""Event classes, time windows and window samples of the coupon log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.expressions import QUICK_DAYS, purchase_label, redemption_lag
from redeemkit.sources.schemas import LOG_COLUMNS

REDEEMED, UNREDEEMED, PLAIN = "redeemed", "unredeemed", "plain"


@dataclass(frozen=True)
class FeatureWindow:
    """Dates that cut one feature window out of the log; every bound is inclusive.

    ``start``        earliest anchor date of history and sample rows (None: no bound)
    ``cutoff``       features see receipts and purchases up to this day
    ``receipt_end``  last receipt day of sampled unredeemed rows
    ``purchase_end`` last purchase day of sampled redeemed and plain rows
    ``label_start``  a purchase on or after this day makes the label 1
    """

    cutoff: date
    start: date | None = None
    receipt_end: date | None = None
    purchase_end: date | None = None
    label_start: date | None = None


# The three windows of the coupon model: train on January-May, validate one
# month later, score the July receipts from history up to mid June.
TRAIN = FeatureWindow(cutoff=date(2016, 4, 1), receipt_end=date(2016, 4, 15),
                      purchase_end=date(2016, 5, 15), label_start=date(2016, 4, 15))
VALIDATION = FeatureWindow(cutoff=date(2016, 5, 1), start=date(2016, 2, 1),
                           receipt_end=date(2016, 5, 15), purchase_end=date(2016, 6, 15),
                           label_start=date(2016, 5, 15))
SCORING = FeatureWindow(cutoff=date(2016, 6, 15), start=date(2016, 3, 15))


def event_class() -> Column:
    """'redeemed', 'unredeemed', 'plain' or null, from coupon and purchase presence."""
    coupon, purchase = F.col("coupon_id"), F.col("purchase_date")
    return (F.when(coupon.isNotNull() & purchase.isNotNull(), F.lit(REDEEMED))
            .when(coupon.isNotNull(), F.lit(UNREDEEMED))
            .when(purchase.isNotNull(), F.lit(PLAIN)))


def classify_events(log: DataFrame) -> DataFrame:
    """Tag each event with its class and anchor date; drop rows with no class.

    The anchor is the purchase day when there is one, else the receipt day.
    A narrow projection followed by a filter: it fuses into the scan stage.
    """
    has_class = F.col("coupon_id").isNotNull() | F.col("purchase_date").isNotNull()
    return (log.filter(has_class).withColumn("event_class", event_class())
            .withColumn("anchor_date", F.coalesce("purchase_date", "received_date")))


def in_history(window: FeatureWindow) -> Column:
    """Rows that may feed a window's features (anchor on or after ``start``)."""
    if window.start is None:
        return F.lit(True)
    return F.col("anchor_date") >= F.lit(window.start)


def in_sample(window: FeatureWindow) -> Column:
    """Rows that form a window's sample: each class bounded by its own anchor."""
    unredeemed = F.col("event_class") == UNREDEEMED
    upper = F.when(unredeemed, F.col("received_date") <= F.lit(window.receipt_end)) \
        .otherwise(F.col("purchase_date") <= F.lit(window.purchase_end))
    cond = F.coalesce(upper, F.lit(False))
    if window.start is not None:
        cond = cond & F.coalesce(F.col("anchor_date") >= F.lit(window.start), F.lit(False))
    return cond


def sample_window(classified: DataFrame, window: FeatureWindow) -> DataFrame:
    """Classified rows inside the window's sample, with their label."""
    return (classified.filter(in_sample(window))
            .withColumn("label", purchase_label("purchase_date", window.label_start)))


def window_samples(log: DataFrame, windows: dict[str, FeatureWindow] | None = None) -> DataFrame:
    """Rows of each named window's sample, stacked with the window name.

    A row may belong to several windows; each membership is one output row.
    The classification is computed once and the windows are unioned, so the
    log is scanned once per window without any shuffle.
    """
    windows = windows or {"train": TRAIN, "validation": VALIDATION}
    classified = classify_events(log)
    parts = [sample_window(classified, spec)
             .select(F.lit(name).alias("window"), *LOG_COLUMNS, "event_class", "label")
             for name, spec in windows.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quick_redemptions(log: DataFrame, days: int = QUICK_DAYS) -> DataFrame:
    """Redemptions whose purchase came at most ``days`` after the receipt."""
    lag = redemption_lag("received_date", "purchase_date")
    return (log.filter(F.col("coupon_id").isNotNull() & F.col("purchase_date").isNotNull()
                       & F.col("received_date").isNotNull())
            .withColumn("lag_days", lag)
            .filter(F.col("lag_days") <= days))


def as_of(df: DataFrame, date_col: str, cutoff: date) -> DataFrame:
    """Rows dated on or before ``cutoff``."""
    return df.filter(F.col(date_col) <= F.lit(cutoff))
