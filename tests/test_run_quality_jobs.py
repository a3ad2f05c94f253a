"""Calibrated scores and intervals of AUC differences against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemkit.operators import calibration, resampling
from redeemkit.plans import metrics, run_quality
from redeemkit.sources import tables
from tests.conftest import sf_dir


def isotonic(positives, rows):
    """The greatest over all starts of the least mean over all ends."""
    p, n = np.concatenate([[0], np.cumsum(positives)]), np.concatenate([[0], np.cumsum(rows)])
    best = np.full(len(rows), -1.0)
    for start in range(len(rows)):
        means = (p[start + 1:] - p[start]) / (n[start + 1:] - n[start])
        best[start:] = np.maximum(best[start:], np.minimum.accumulate(means[::-1])[::-1])
    return best


@pytest.mark.parametrize("batch", [10_000, 7])
def test_calibrated_scores_equal_brute_force(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = run_quality.calibrated_run_scores(spark, sf_dir("sf0.001")).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    log = tables.prediction_log(spark, sf_dir("sf0.001")).where("score IS NOT NULL").toPandas()
    assert found["rows"].sum() == len(log)
    for run, group in found.sort_values("score").groupby("run_id"):
        labels = log[log["run_id"] == run].groupby("score")["label"]
        assert group["rows"].tolist() == labels.count().tolist() and group["positives"].tolist() == labels.sum().tolist()
        assert np.allclose(group["calibrated"], isotonic(group["positives"], group["rows"]), atol=1e-12)


def test_calibration_of_odd_runs(spark):
    rows = [("a", 1.0, 1), ("a", 2.0, 0), ("a", 3.0, 1), ("b", 5.0, 0), ("c", None, 1), (None, 1.0, 1)]
    found = calibration.calibrate(spark.createDataFrame(rows, "run string, score double, label int"), "run").collect()
    values = {(r["run"], r["score"]): r["calibrated"] for r in found}
    assert values.pop(("a", 1.0)) == values.pop(("a", 2.0)) == 0.5
    assert values.pop(("a", 3.0)) == 1.0 and values.pop(("b", 5.0)) == 0.0
    assert not values


def auc(labels, scores, weights):
    order = np.argsort(scores, kind="stable")
    labels, scores, weights = labels[order], scores[order], weights[order]
    _, place = np.unique(scores, return_inverse=True)
    pos, neg = (np.bincount(place, weights * (labels == c)) for c in (1, 0))
    return (pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum())


def test_intervals_equal_direct_resampling(spark):
    folder = sf_dir("sf0.01")
    found = {(r["run_a"], r["run_b"]): r for r in run_quality.run_comparison_intervals(spark, folder).collect()}
    aucs = {r["run_id"]: r["auc"] for r in metrics.roc_auc(spark, folder).collect()}
    assert set(found) == {(a, b) for a in aucs for b in aucs if a < b}
    log = tables.prediction_log(spark, folder).where("score IS NOT NULL").toPandas()
    customers, log["customer"] = np.unique(log["user_id"], return_inverse=True)
    rng, samples = np.random.default_rng(7), {run: [] for run in aucs}
    runs = {run: [log.loc[log["run_id"] == run, c].to_numpy() for c in ("label", "score", "customer")] for run in aucs}
    for _ in range(1500):
        times = np.bincount(rng.integers(0, len(customers), len(customers)), minlength=len(customers))
        for run, (labels, scores, customer) in runs.items():
            samples[run].append(auc(labels, scores, times[customer]))
    for (a, b), row in found.items():
        low, high = np.quantile(np.subtract(samples[b], samples[a]), [0.025, 0.975])
        assert row["difference"] == pytest.approx(aucs[b] - aucs[a], abs=1e-12)
        assert abs(row["lower"] - low) < 0.1 * (high - low) and abs(row["upper"] - high) < 0.1 * (high - low)


def test_equal_and_one_class_runs(spark):
    log = tables.prediction_log(spark, sf_dir("sf0.001"))
    one = log.where(F.col("run_id") == log.agg(F.min("run_id")).first()[0])
    runs = (one.withColumn("run_id", F.lit("a")).unionByName(one.withColumn("run_id", F.lit("b")).withColumn("score", F.col("score") * 8))
            .unionByName(one.where("label = 1").withColumn("run_id", F.lit("c"))))
    found = {(r["run_a"], r["run_b"]): r for r in resampling.auc_differences(runs, "run_id", "user_id").collect()}
    assert [found["a", "b"][c] for c in ("difference", "lower", "upper")] == [0, 0, 0]
    for pair in (("a", "c"), ("b", "c")):
        assert found[pair]["auc_a"] is not None
        assert [found[pair][c] for c in ("auc_b", "difference", "lower", "upper")] == [None] * 4
