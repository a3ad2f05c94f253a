"""Feature and dataset jobs against their plain-SQL statements in DuckDB."""

import pytest

from redeemkit.plans import datasets, features
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (features.classify_events, features.CLASSIFY_EVENTS_SQL),
    (features.pair_features, features.PAIR_FEATURES_SQL),
    (features.user_features, features.USER_FEATURES_SQL),
    (features.merchant_features, features.MERCHANT_FEATURES_SQL),
    (features.discount_rates, features.DISCOUNT_RATES_SQL),
    (features.window_samples, features.WINDOW_SAMPLES_SQL),
    (features.quick_redemptions, features.QUICK_REDEMPTIONS_SQL),
    (features.redemption_lag_histogram, features.REDEMPTION_LAG_HISTOGRAM_SQL),
    (features.top_merchants_by_redemption, features.TOP_MERCHANTS_BY_REDEMPTION_SQL),
    (features.sql_pair_receipts, features.SQL_PAIR_RECEIPTS_SQL),
    (datasets.build_training_set, datasets.BUILD_TRAINING_SET_SQL),
    (datasets.build_validation_set, datasets.BUILD_VALIDATION_SET_SQL),
    (datasets.build_forward_training_set, datasets.BUILD_FORWARD_TRAINING_SET_SQL),
    (datasets.build_scoring_set, datasets.BUILD_SCORING_SET_SQL),
    (datasets.route_warm_cold, datasets.ROUTE_WARM_COLD_SQL),
    (datasets.cold_start_features, datasets.COLD_START_FEATURES_SQL),
    (datasets.history_for_pairs, datasets.HISTORY_FOR_PAIRS_SQL),
    (datasets.history_outside_pairs, datasets.HISTORY_OUTSIDE_PAIRS_SQL),
    (datasets.scoring_coverage_report, datasets.SCORING_COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    folder = sf_dir(data)
    assert_same_rows(job(spark, folder), duck(folder), sql)
