"""Hand-sized event logs with known features: boundaries, ties, 0/0 and N/0."""

from datetime import date

import pytest
from pyspark.sql import Row

from redeemkit.functions.expressions import discount_rate
from redeemkit.operators import datasets, events, features
from redeemkit.sources.schemas import COUPON_LOG, SCORING_LOG


def d(text):
    return None if text == "null" else date(int(text[:4]), int(text[4:6]), int(text[6:]))


def n(text, kind=int):
    return None if text == "null" else kind(text)


LOG = """1,10,100,20:1,0,20160105,20160120
1,10,100,20:1,0,20160201,20160217
1,10,101,0.8,null,20160401,null
1,10,null,null,0,null,20160401
1,20,200,200:5,3,20160330,20160415
2,10,null,null,null,null,20160301
2,20,201,30:5,10,20160415,null
2,20,201,30:5,10,20160416,null
3,30,null,null,1,null,20160515
3,30,300,0.95,1,20160510,20160516
4,10,null,null,2,null,null"""

SCORING = """1,10,102,100:10,2,20160702
1,30,301,0.95,null,20160703
9,20,201,30:5,1,20160704
9,99,990,0.8,0,20160705"""


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for line in LOG.splitlines():
        u, m, c, disc, dist, rec, pur = line.split(",")
        rows.append((int(u), int(m), n(c), None if disc == "null" else disc, n(dist), d(rec), d(pur)))
    return spark.createDataFrame(rows, COUPON_LOG)


@pytest.fixture(scope="module")
def scoring(spark):
    rows = []
    for line in SCORING.splitlines():
        u, m, c, disc, dist, rec = line.split(",")
        rows.append((int(u), int(m), int(c), disc, n(dist), d(rec)))
    return spark.createDataFrame(rows, SCORING_LOG)


def test_classes_drop_only_classless_rows(log):
    assert events.classify_events(log).count() == 10


def test_train_pair_user_merchant_features(log):
    pairs = {(r.user_id, r.merchant_id): tuple(r[2:]) for r in
             features.pair_features(log, events.TRAIN).collect()}
    assert pairs[(1, 10)] == pytest.approx((3, 2, 2 / 3, 1, 0.5, 1, 1, 1))
    assert pairs[(1, 20)] == (1, 0, 0.0, 0, 0.0, 0, 0, 0)
    assert pairs[(2, 10)] == (0, 0, 0.0, 0, 0.0, 1, 1, 0)
    users = {r.user_id: tuple(r[1:]) for r in features.user_features(log, events.TRAIN).collect()}
    assert users[1] == (4, 2, 0.5, 1, 0.5, 1, 0.5)
    assert users[2] == (0, 0, 0.0, 1, 100.0, 0, 0.0)
    merchants = {r.merchant_id: tuple(r[1:]) for r in
                 features.merchant_features(log, events.TRAIN).collect()}
    assert merchants[10] == pytest.approx((2, 2, 3, 2 / 3, 0.5))
    assert merchants[20] == (0, 0, 1, 0.0, 0.0)


def test_training_labels_and_row_features(log):
    rows = datasets.training_set(log).orderBy("user_id", "merchant_id", "received_date",
                                              "purchase_date").collect()
    got = [(r.user_id, r.merchant_id, r.label, r.f9, r.f10) for r in rows]
    assert (1, 20, 1, 3, 0.98) in got          # label on label_start; exact half-up rounding
    assert (3, 30, 1, 1, 0.91) in got          # plain purchase on purchase_end is positive
    assert (1, 10, 0, 5, 0.8) in got           # receipt on the cutoff, unknown distance
    assert len(rows) == 8                      # rows past receipt_end / purchase_end are out


def test_scoring_rows_one_each(log, scoring):
    out = {(r.user_id, r.merchant_id): r for r in datasets.scoring_set(log, scoring).collect()}
    assert len(out) == 4
    warm = out[(1, 10)]
    assert (warm.f1, warm.f6, warm.f9, warm.f10, warm.u1, warm.m3) == (1, 1, 2, 0.9, 2, 1)
    cold = out[(1, 30)]
    assert (cold.f1, cold.f6, cold.f9, cold.f10, cold.u1, cold.m3) == (0, 0, 5, 0.95, 2, 1)
    new_user = out[(9, 20)]
    assert (new_user.f1, new_user.f9, new_user.f10, new_user.u1, new_user.m3) == (0, 1, 0.83, 0, 3)
    fresh = out[(9, 99)]
    assert (fresh.f1, fresh.f9, fresh.f10, fresh.u1, fresh.m3) == (0, 0, 0.8, 0, 0)


@pytest.mark.parametrize("text,rate", [
    (None, 0.91), ("200:5", 0.98), ("30:5", 0.83), (" \t20:1\n", 0.95), ("0.8", 0.8),
    ("-1", -1.0), ("0:5", None), ("200：5", None), ("free", None), ("", None), ("NULL", None),
    ("20:5;20:5", None), ("5:10", -1.0), ("8:9", -0.13),
])
def test_discount_rate_rules(spark, text, rate):
    got = spark.createDataFrame([(text,)], "discount string").select(
        discount_rate("discount").alias("r")).first().r
    assert got == (pytest.approx(rate) if rate is not None else None)
