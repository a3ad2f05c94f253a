"""Monitoring reports: hot-merchant concentration and redemption lag."""

import os
import tempfile
from datetime import date

import pytest

from redeemkit.plans import monitoring
from redeemkit.sources.schemas import COUPON_LOG
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (monitoring.merchant_concentration_report, monitoring.MERCHANT_CONCENTRATION_REPORT_SQL),
    (monitoring.weekly_redemption_lag_profile, monitoring.WEEKLY_REDEMPTION_LAG_PROFILE_SQL),
    (monitoring.user_redemption_cohorts, monitoring.USER_REDEMPTION_COHORTS_SQL),
    (monitoring.score_band_report, monitoring.SCORE_BAND_REPORT_SQL),
    (monitoring.coupon_uplift_by_merchant, monitoring.COUPON_UPLIFT_BY_MERCHANT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    folder = sf_dir(data)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _log_folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="redeemkit-monitoring-")
    spark.createDataFrame(rows, COUPON_LOG).write.parquet(os.path.join(folder, "coupon_log.parquet"))
    return folder


def test_lag_percentiles_on_built_rows(spark):
    # Made-up rows: one Monday week of "x:y" coupons with lags 0, 1, 1, 2, 10 and
    # 20 days, plus rows that must be left out or fall into other groups.
    week = date(2016, 2, 1)
    rows = [(1, 7, 100 + i, "20:5", 1, week, date.fromordinal(week.toordinal() + lag))
            for i, lag in enumerate([0, 1, 1, 2, 10, 20])]
    rows += [
        (2, 7, 200, "20:5", 1, week, date(2016, 1, 30)),       # purchase before receipt
        (2, 7, 201, "20:5", 1, None, date(2016, 2, 3)),         # no receipt date
        (2, 7, None, None, 1, None, date(2016, 2, 3)),          # purchase without coupon
        (2, 7, 202, "20:5", 1, week, None),                     # never used
        (3, 8, 300, " 0.9\n", None, date(2016, 2, 7), date(2016, 2, 9)),  # Sunday, rate
        (3, 8, 301, "20：5", None, week, date(2016, 2, 2)),    # full-width colon
    ]
    got = {(r.receipt_week, r.discount_type): r for r in
           monitoring.weekly_redemption_lag_profile(spark, _log_folder(spark, rows)).collect()}
    assert set(got) == {(week, "ratio"), (week, "rate"), (week, "unparsable")}
    main = got[(week, "ratio")]
    assert (main.redemptions, main.median_lag, main.p90_lag) == (6, 1, 20)
    assert main.mean_lag == pytest.approx(34 / 6)
    assert main.quick_share == pytest.approx(5 / 6)
    rate = got[(week, "rate")]
    assert (rate.redemptions, rate.median_lag, rate.p90_lag, rate.quick_share) == (1, 2, 2, 1.0)


def test_concentration_ranks_ties_by_merchant(spark):
    # Made-up rows: merchants 9 and 4 tie on three rows each, merchant 5 has one.
    day = date(2016, 3, 1)
    rows = [(1, m, None, None, None, None, day) for m in (9, 9, 9, 4, 4, 4, 5)]
    got = monitoring.merchant_concentration_report(spark, _log_folder(spark, rows)) \
        .orderBy("rank").collect()
    assert [(r.rank, r.merchant_id, r.rows) for r in got] == [(1, 4, 3), (2, 9, 3), (3, 5, 1)]
    assert [r.running_share for r in got] == pytest.approx([3 / 7, 6 / 7, 1.0])


def test_cohorts_on_built_rows(spark):
    # Made-up rows: customer 1 first receives on 5 Jan and redeems 30 days later;
    # customer 2 first receives on 20 Jan and redeems 31 days later; customer 3
    # (February cohort) only has a purchase dated before the first receipt;
    # customer 4 makes plain purchases only and is in no cohort.
    d = date
    rows = [
        (1, 7, 10, "20:5", 1, d(2016, 1, 5), None),
        (1, 7, 11, "20:5", 1, d(2016, 1, 9), d(2016, 2, 4)),
        (2, 7, 12, "0.9", 1, d(2016, 1, 20), None),
        (2, 8, 13, "0.9", 1, d(2016, 1, 25), d(2016, 2, 20)),
        (3, 8, 14, "0.9", None, d(2016, 2, 10), d(2016, 2, 1)),
        (4, 8, None, None, None, None, d(2016, 3, 1)),
    ]
    got = {r.cohort_month: r for r in
           monitoring.user_redemption_cohorts(spark, _log_folder(spark, rows)).collect()}
    assert set(got) == {d(2016, 1, 1), d(2016, 2, 1)}
    jan, feb = got[d(2016, 1, 1)], got[d(2016, 2, 1)]
    assert (jan.customers, jan.redeemed_30d, jan.redeemed_60d, jan.redeemed_90d) == (2, 1, 2, 2)
    assert (jan.share_30d, jan.share_60d) == (0.5, 1.0)
    assert (feb.customers, feb.redeemed_90d, feb.share_90d) == (1, 0, 0.0)
