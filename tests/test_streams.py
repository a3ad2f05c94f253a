"""Streaming jobs equal their batch results and survive a rerun."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq

from redeemkit.operators import events, features
from redeemkit.plans import datasets, files, streams
from redeemkit.sources import tables
from tests.conftest import rows_of_spark, sf_dir


def test_stream_pair_counts_equal_batch_and_rerun(spark):
    folder = sf_dir("odd")
    first = Counter(rows_of_spark(streams.streaming_pair_counts(spark, folder)))
    again = Counter(rows_of_spark(streams.streaming_pair_counts(spark, folder)))
    batch = Counter(rows_of_spark(features.pair_features(
        tables.coupon_log(spark, folder), events.FeatureWindow(cutoff=date(2016, 6, 30)))))
    assert first == again == batch


def test_stream_scoring_features_equal_batch_and_rerun(spark):
    folder = sf_dir("odd")
    first = Counter(rows_of_spark(streams.streaming_scoring_features(spark, folder)))
    again = Counter(rows_of_spark(streams.streaming_scoring_features(spark, folder)))
    batch = Counter(rows_of_spark(datasets.build_scoring_set(spark, folder)))
    assert first == again == batch


def test_jobs_follow_rewritten_and_added_files(spark, tmp_path):
    folder = str(tmp_path)
    log, rows = tables.coupon_log(spark, sf_dir("sf0.001")), tables.scoring_log(spark, sf_dir("sf0.001"))

    def check():
        whole = tables.coupon_log(spark, folder)
        for job, cutoff in [(streams.streaming_pair_counts, date(2016, 6, 30)),
                            (files.upsert_pair_features, date(2016, 5, 1))]:
            direct = features.pair_features(whole, events.FeatureWindow(cutoff=cutoff))
            assert Counter(rows_of_spark(job(spark, folder))) == Counter(rows_of_spark(direct))
        assert (Counter(rows_of_spark(streams.streaming_scoring_features(spark, folder)))
                == Counter(rows_of_spark(datasets.build_scoring_set(spark, folder))))

    log.limit(300).coalesce(1).write.parquet(f"{folder}/coupon_log.parquet")
    rows.limit(20).coalesce(1).write.parquet(f"{folder}/scoring_log.parquet")
    check()
    log.where("user_id % 2 = 0").write.mode("append").parquet(f"{folder}/coupon_log.parquet")
    rows.where("user_id % 2 = 0").write.mode("append").parquet(f"{folder}/scoring_log.parquet")
    check()
    for path in tmp_path.glob("*/part-*.parquet"):  # the same paths with other rows
        table = rows if path.parent.name.startswith("scoring") else log
        rewritten = table.where("user_id % 3 = 0").limit(500).toArrow()
        pq.write_table(rewritten, path)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    check()


def test_stream_resumes_while_files_are_only_added(spark, tmp_path):
    rows = tables.scoring_log(spark, sf_dir("sf0.001")).limit(5)
    path, base = f"{tmp_path}/scoring_log.parquet", f"{tmp_path}/progress"

    def folder():
        return streams.progress_folder(spark, base, tables.table_files(spark, str(tmp_path), "scoring_log"))

    rows.write.parquet(path)
    first = folder()
    rows.write.mode("append").parquet(path)
    assert folder() == folder() == first
    rows.write.mode("overwrite").parquet(path)
    assert folder() != first
