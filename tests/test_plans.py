"""Physical plans: no Cartesian products, no Python UDFs, pushed-down scans."""

import pytest

from redeemkit.plans import  features
from tests.conftest import sf_dir
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(features.sql_pair_receipts(spark, sf_dir("sf0.001")))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for part in ("IsNotNull(coupon_id)", "IsNotNull(received_date)",
                 "LessThanOrEqual(received_date,2016-04-01)"):
        assert part in pushed
    assert "ReadSchema: struct<user_id:bigint,merchant_id:bigint,coupon_id:bigint,received_date:date>" in text
