"""Declared schemas of the input tables and of the feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, DT = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LOG_FIELDS = [
    ("user_id", L), ("merchant_id", L), ("coupon_id", L), ("discount", S),
    ("distance", I), ("received_date", DT), ("purchase_date", DT),
]
COUPON_LOG = _struct(LOG_FIELDS)
SCORING_LOG = _struct(LOG_FIELDS[:6])
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
SCORING_COLUMNS = LOG_COLUMNS[:6]

EXPERIMENT_ROWS = _struct([
    ("dataset", S), ("user_id", L), ("label", I), ("day_gap_before", D), ("day_gap_after", D),
    ("discount_rate", D), ("spend_threshold", D), ("distance", D), ("user_received", D),
    ("user_used", D), ("user_use_rate", D), ("merchant_received", D), ("merchant_used", D),
    ("merchant_use_rate", D), ("pair_received", D), ("coupon_received", D),
    ("day_user_received", D), ("days_since_last_receipt", D),
])
# Columns an experiment model must never see: keys, the label and the two
# day-gap columns, which are computed from the outcome and leak it.
EXPERIMENT_EXCLUDED = ("dataset", "user_id", "label", "day_gap_before", "day_gap_after")
EXPERIMENT_FEATURES = [f.name for f in EXPERIMENT_ROWS.fields if f.name not in EXPERIMENT_EXCLUDED]

PREDICTION_LOG = _struct([
    ("run_id", S), ("user_id", L), ("merchant_id", L), ("coupon_id", L), ("received_date", DT),
    ("label", I), ("prediction", I), ("score", D),
])

# The 22 model features in vector order, with their types.
PAIR_FEATURES = [("f1", L), ("f2", L), ("f3", D), ("f4", L), ("f5", D), ("f6", L),
                 ("f7", I), ("f8", I)]
ROW_FEATURES = [("f9", I), ("f10", D)]
USER_FEATURES = [("u1", L), ("u2", L), ("u3", D), ("u4", L), ("u5", D), ("u6", L), ("u7", D)]
MERCHANT_FEATURES = [("m1", L), ("m2", L), ("m3", L), ("m4", D), ("m5", D)]
FEATURE_FIELDS = PAIR_FEATURES + ROW_FEATURES + USER_FEATURES + MERCHANT_FEATURES
FEATURE_COLUMNS = [name for name, _ in FEATURE_FIELDS]

TRAINING_TABLE = _struct(LOG_FIELDS + FEATURE_FIELDS + [("label", I)])
SCORING_TABLE = _struct(LOG_FIELDS[:6] + FEATURE_FIELDS)
TRAINING_COLUMNS = TRAINING_TABLE.fieldNames()
SCORING_TABLE_COLUMNS = SCORING_TABLE.fieldNames()

SUBMISSION = _struct([("user_id", L), ("coupon_id", L), ("received_date", DT), ("score", D)])

TABLES = {
    "coupon_log": COUPON_LOG,
    "scoring_log": SCORING_LOG,
    "experiment_rows": EXPERIMENT_ROWS,
    "prediction_log": PREDICTION_LOG,
}
