"""Metric jobs against SQL statements, hand-sized goldens and the exact AUC."""

import pytest
from pyspark.sql import Row

from redeemkit.operators import metrics
from redeemkit.plans import metrics as jobs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
    (jobs.roc_curve, jobs.ROC_CURVE_SQL),
    (jobs.group_auc_table, jobs.GROUP_AUC_TABLE_SQL),
    (jobs.mean_group_auc, jobs.MEAN_GROUP_AUC_SQL),
    (jobs.mean_group_auc_by_merchant, jobs.MEAN_GROUP_AUC_BY_MERCHANT_SQL),
    (jobs.accuracy_by_run, jobs.ACCURACY_BY_RUN_SQL),
    (jobs.minmax_scores, jobs.MINMAX_SCORES_SQL),
    (jobs.minmax_threshold_accuracy, jobs.MINMAX_THRESHOLD_ACCURACY_SQL),
    (jobs.sort_predictions, jobs.SORT_PREDICTIONS_SQL),
    (jobs.union_distinct_scores, jobs.UNION_DISTINCT_SCORES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    folder = sf_dir(data)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _golden(spark):
    rows = [("A", 0.9, 1), ("A", 0.5, 1), ("A", 0.5, 0), ("A", 0.1, 0),
            ("B", 0.2, 1), ("B", 0.7, 0), ("C", 0.6, 1)]
    return spark.createDataFrame([Row(run_id="r", grp=g, score=s, label=y) for g, s, y in rows])


def test_golden_auc_and_group_auc(spark):
    df = _golden(spark)
    overall = metrics.auc_by_group(df, ["run_id"]).collect()[0]
    assert overall.rows == 7 and overall.positives == 4
    assert overall.auc == pytest.approx(0.625)
    per = {r.grp: r.auc for r in metrics.auc_by_group(df, ["run_id", "grp"]).collect()}
    assert per["A"] == pytest.approx(0.875) and per["B"] == 0.0 and per["C"] is None
    mean = metrics.mean_group_auc(df, ["run_id"], "grp").collect()[0]
    assert mean.groups == 2 and mean.mean_group_auc == pytest.approx(0.4375)


def test_prefix_sums_do_not_depend_on_slicing(spark):
    df = _golden(spark)
    tallies = metrics.score_tallies(df, ["grp"])
    one = {(r.grp, r.score): (r.pos_before, r.neg_before) for r in
           metrics.prefix_sums(tallies, ["grp"], "score", ["pos", "neg"], slices=1).collect()}
    many = {(r.grp, r.score): (r.pos_before, r.neg_before) for r in
            metrics.prefix_sums(tallies, ["grp"], "score", ["pos", "neg"], slices=5).collect()}
    assert one == many
    assert one[("A", 0.9)] == (1, 2) and one[("A", 0.1)] == (0, 0)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_binned_auc_close_to_exact(spark, data):
    folder = sf_dir(data)
    exact = {r.run_id: r for r in jobs.roc_auc(spark, folder).collect()}
    binned = {r.run_id: r for r in jobs.binned_roc_auc(spark, folder).collect()}
    assert exact.keys() == binned.keys()
    for run, row in exact.items():
        assert binned[run].rows == row.rows and binned[run].positives == row.positives
        assert abs(binned[run].auc - row.auc) <= 0.005


def test_positions_are_dense(spark):
    folder = sf_dir("sf0.001")
    positions = [r.position for r in jobs.sort_predictions(spark, folder).select("position").collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))
