"""Successive windows against SQL, and the report on history lengths against separate counts."""

import pytest
from pyspark.sql import functions as F

from redeemkit.operators.features import packed_counts


def test_two_counts_share_a_number(spark):
    hits = {"even": F.col("id") % 2 == 0, "none": F.lit(None).cast("boolean"), "large": F.col("id") >= 7, "all": F.lit(True),
            "first": F.col("id") == 0}
    sums, counts = packed_counts(hits)
    assert len(sums) == 3
    assert spark.range(10).agg(*sums).select(*counts.values()).first().asDict() == {
        "even": 5, "none": 0, "large": 3, "all": 10, "first": 1}
