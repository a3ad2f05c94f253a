"""Rules checked against values worked out by hand, or by a plain solver."""

import os
import shutil
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemkit.functions.expressions import discount_rate
from redeemkit.operators import metrics
from redeemkit.plans import streams
from tests.conftest import rows_of_spark, sf_dir


@pytest.mark.parametrize("text, rate", [
    ("200:5", 0.98), ("1000000000000000:1", 1.0), ("0.0000004:0.0000001", 0.75), ("20:5 ", None),
    ("20:5\u0085", None), ("0:5", None), ("0.00:5", None), ("5:20", -3.0), (" 30:1.\n", 0.97), (".5:.25", 0.5),
    ("200:1", 1.0), ("1000:5.000000000000000000001", 0.99), ("1" + "0" * 50 + ":5" + "0" * 49, 0.5), (None, 0.91),
    ("2" + "0" * 39 + ":199" + "0" * 36 + "1", 0.0), ("2" + "0" * 39 + ":199" + "0" * 37, 0.01),
    ("1." + "0" * 40 + "1:2", -1.0), ("3:1" + "0" * 60, -10.0 ** 60 / 3)])
def test_discount_rate(spark, text, rate):
    assert spark.createDataFrame([(text,)], "d string").select(discount_rate("d")).first()[0] == rate


def test_discount_rate_is_computed_in_small_steps(spark):
    """No part of the text is worked out more than a few times, so the expression stays small."""
    plan = spark.createDataFrame([("200:5",)], "d string").select(discount_rate("d"))._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("regexp_extract") <= 12


def coordinate_descent(x, y, l1, l2):
    """Minimise (1/2n)|y - Xw - b|^2 + l1*|w|_1 + l2/2*|w|^2."""
    x, y, w = x - x.mean(0), y - y.mean(), np.zeros(x.shape[1])
    for _ in range(3000):
        for j in range(len(w)):
            rest = x[:, j] @ (y - x @ w + x[:, j] * w[j]) / len(y)
            w[j] = np.sign(rest) * max(abs(rest) - l1, 0) / (x[:, j] @ x[:, j] / len(y) + l2)
    return w


def test_minmax_scores_need_no_shuffle_of_the_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("run"), F.col("id").cast("double").alias("score"))
    plan = metrics.minmax_scale(rows, ["run"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stream_reads_a_table_of_part_files(spark, tmp_path):
    source = os.path.join(sf_dir("odd"), "coupon_log.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "parts" / "coupon_log.parquet"))
    os.makedirs(tmp_path / "single")
    shutil.copy(source, tmp_path / "single" / "coupon_log.parquet")
    parts, single = [sorted(rows_of_spark(streams.streaming_pair_counts(spark, str(tmp_path / name))))
                     for name in ("parts", "single")]
    assert parts == single and parts


def test_short_ratios_round_like_long_ones(spark):
    # With ".0" a text takes the rules for numbers of any length.
    pairs = spark.range(1, 400).select(F.col("id").alias("x")).crossJoin(spark.range(0, 420, 3).select(F.col("id").alias("y")))
    short, long = F.concat_ws(":", "x", "y"), F.concat(F.concat_ws(":", "x", "y"), F.lit(".0"))
    rates = pairs.select("x", "y", discount_rate(short).alias("short"), discount_rate(long).alias("long"))
    assert rates.where("NOT short <=> long").collect() == []


def test_usual_discounts_skip_the_rules_for_long_numbers(spark):
    usual = spark.range(1_000_000).select(F.concat_ws(":", F.col("id") % 300 + 1, F.col("id") % 50).alias("d"))
    unusual = usual.select(F.concat("d", F.lit(".0")).alias("d"))
    seconds = []
    for rows in (usual, unusual):
        start = time.perf_counter()
        rows.select(F.sum(discount_rate("d"))).collect()
        seconds.append(time.perf_counter() - start)
    assert seconds[0] < seconds[1] / 2
