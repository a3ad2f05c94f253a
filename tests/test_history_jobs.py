"""Histories known at the time, the monthly backtest and drift, against SQL and separate fits."""

from datetime import date, timedelta

import numpy as np
import pytest
from redeemkit.operators import history
from redeemkit.plans import drift
from redeemkit.plans import history as jobs
from redeemkit.sources.schemas import COUPON_LOG
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir

CASES = [(jobs.point_in_time_training_set, jobs.POINT_IN_TIME_TRAINING_SET_SQL),
         (jobs.build_experiment_files, jobs.BUILD_EXPERIMENT_FILES_SQL),
         (drift.feature_drift_report, drift.FEATURE_DRIFT_REPORT_SQL)]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    folder = sf_dir(data)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_history_ends_before_the_day(spark):
    # Made-up events of one customer: ties, copies, and a purchase before its receipt.
    day = date(2016, 3, 10)
    log = [(1, 5, 9, "10:1", None, day, day), (1, 5, 9, "10:1", None, day, day),
           (1, 5, 9, "10:1", 2, day + timedelta(1), day - timedelta(3)), (1, 6, None, None, None, None, day),
           (1, 6, 8, None, None, day + timedelta(1), None), (2, 5, 9, "0.9", 1, day + timedelta(1), day + timedelta(17))]
    rows = history.point_in_time_set(spark.createDataFrame(log, COUPON_LOG))
    found = {(r["user_id"], r["merchant_id"], r["received_date"], r["label"]): [r[c] for c in history.HISTORY_COLUMNS]
             for r in rows.collect()}
    assert rows.count() == 5
    assert found[1, 5, day, 1] == [0, 1, 0, 0, 1, 0, 0, 1, 0]
    assert found[1, 5, day + timedelta(1), 0] == [2, 3, 0, 2, 3, 1, 2, 3, 0]
    assert found[1, 6, day + timedelta(1), 0] == [0, 0, 1, 2, 3, 1, 0, 0, 1]
    assert found[2, 5, day + timedelta(1), 0] == [0, 0, 0, 0, 0, 0, 2, 3, 0]


def test_gaps_of_odd_columns(spark):
    a = spark.createDataFrame([(1.0, None, 2.0), (1.0, None, None), (3.0, None, 2.0)], "x double, y double, z double")
    b = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 1.0, 2.0)], "x double, y double, z double")
    found = {r[0]: r[1:] for r in rows_of_spark(drift.distribution_gaps(a, b, ["x", "y", "z"]))}
    assert found["x"] == (3, 2, round(5 / 3, 9), 1.5, round(1 / 3, 9))
    assert found["y"] == (0, 2, None, 1.0, None) and found["z"] == (2, 2, 2.0, 2.0, 0.0)
    assert np.isclose(found["x"][4], 1 / 3)


def test_few_shuffles_find_the_history(spark):
    # Made-up rows: two receipts of one coupon.
    log = spark.createDataFrame([(1, 5, 9, "10:1", 1, date(2016, 4, 1 + i), None) for i in range(2)], COUPON_LOG)

    def shuffles(rows):
        return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hash")
    assert shuffles(history.point_in_time_set(log)) <= 5
    assert shuffles(history.experiment_set(log, jobs.EXPERIMENTS_START, jobs.EXPERIMENT_ENDS)) <= 9
