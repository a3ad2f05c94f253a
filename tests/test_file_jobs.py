"""Jobs that write files: round trips, partition laws and rerun safety."""

from collections import Counter

import pytest

from redeemkit.operators import features
from redeemkit.plans import files
from redeemkit.sources import tables
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir

CASES = [
    (files.write_feature_files, files.WRITE_FEATURE_FILES_SQL),
    (files.feature_table_round_trip, files.FEATURE_TABLE_ROUND_TRIP_SQL),
    (files.ingest_event_log, files.INGEST_EVENT_LOG_SQL),
    (files.upsert_pair_features, files.UPSERT_PAIR_FEATURES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data):
    folder = sf_dir(data)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_text_ingest_sorts_out_unusable_records(spark, tmp_path):
    # Made-up records of a raw export, some of them damaged.
    (tmp_path / "log.csv").write_text('1,2,3,"20:1",null,20160105,null\n1,2,3,\\null,4,20160105,20160106\n'
                                      "1,2,null,null,null,null,null\n1,2,3,0.9,null,null,null\n"
                                      "1,2,3,0.9,near,20160105,null\n1,2,3\n1,2,3,0.9,1,2016-1-5,null\n"
                                      '1,2,3,"line\nbreak, comma",1,20160105,null\n1,2,3,0.9,1,20160105,null,more\n')
    for _ in range(2):  # a rerun leaves the same tables
        kept = files.ingest_text_log(spark, str(tmp_path / "log.csv"))
        assert Counter((r["discount"], r["event_class"], str(r["anchor_date"])) for r in kept.collect()) == Counter(
            [("20:1", "unredeemed", "2016-01-05"), ("null", "redeemed", "2016-01-06"),
             ("line\nbreak, comma", "unredeemed", "2016-01-05")])
        quarantined = files.read_quarantine(spark, str(tmp_path / "log.csv"), "ingest_text").collect()
        assert Counter(r["reason"] for r in quarantined) == {"no_class": 1, "no_anchor_date": 1, "malformed": 4}
        assert all((r["malformed"] is not None) == (r["reason"] == "malformed") for r in quarantined)


def test_ingest_partitions_the_log(spark):
    folder = sf_dir("odd")
    kept = files.ingest_event_log(spark, folder)
    quarantined = files.read_quarantine(spark, folder)
    log = tables.coupon_log(spark, folder)
    both = kept.select(*log.columns).unionByName(quarantined.select(*log.columns))
    assert Counter(rows_of_spark(both)) == Counter(rows_of_spark(log))
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"no_class", "no_anchor_date"}
