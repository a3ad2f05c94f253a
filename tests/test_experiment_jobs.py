"""Experiment-table jobs against SQL, plus split properties."""

import pytest
from pyspark.sql import functions as F

from redeemkit.plans import experiments
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (experiments.experiment_missing_report, experiments.EXPERIMENT_MISSING_REPORT_SQL),
    (experiments.leakage_check, experiments.LEAKAGE_CHECK_SQL),
    (experiments.feature_auc_report, experiments.FEATURE_AUC_REPORT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    folder = sf_dir(data)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_split_is_repeatable_and_balanced(spark):
    folder = sf_dir("sf0.1")
    a = experiments.random_split(spark, folder)
    b = experiments.random_split(spark, folder).repartition(7)
    key = [c for c in a.columns if c != "split"]
    joined = a.groupBy(*key, "split").count().join(
        b.groupBy(*key, "split").count(), [*key, "split"], "full_outer")
    assert joined.filter(F.col("split").isNull()).count() == 0
    stats = a.groupBy("split").agg(F.count("*").alias("n"), F.avg("label").alias("rate")).collect()
    total = sum(r.n for r in stats)
    overall = a.agg(F.avg("label")).first()[0]
    assert total >= 10_000
    for r in stats:
        assert abs(r.n / total - 0.5) <= 0.02
        assert abs(r.rate - overall) <= 0.03
    # Equal rows always share a side.
    assert a.groupBy(*key).agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0
