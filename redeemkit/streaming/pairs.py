"""Structured Streaming versions of the pair counts and the scoring features.

* ``stream_pair_counts`` keeps R, U, K and N per pair up to date while log
  files arrive.  A stateful streaming aggregate (state partitioned by pair
  key across executors) emits the pairs each micro-batch changed; the batch
  is merged into a versioned pair table.  Emitted rows carry full counts, so
  re-running a batch after a restart rewrites the same values.
* ``stream_scoring_features`` attaches features to rows to score as they
  arrive: a stateless stream-static join against feature tables that are
  materialised once from fixed history, written with Spark's exactly-once
  file sink.

Both keep their progress in a checkpoint location, so a stopped query
resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators import datasets, events, features
from redeemkit.operators.events import SCORING, FeatureWindow
from redeemkit.session import stable
from redeemkit.sources import store
from redeemkit.sources.schemas import PAIR_FEATURES, SCORING_TABLE_COLUMNS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


# Files in one micro-batch, so that the first run over a long log takes several.
FILES_PER_BATCH = 1_000


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a stream, be it one file or a folder of part files.

    The path is a pattern because a stream doesn't take the path of a single file.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet"))


def stream_pair_counts(spark: SparkSession, events_stream: DataFrame, table: str,
                       checkpoint: str, cutoff: date) -> None:
    """Run the pair-count stream until every available file is processed."""
    _use_rocksdb_state(spark)
    flags = features.count_flags(FeatureWindow(cutoff=cutoff))
    counts = (events.classify_events(events_stream)
              .groupBy(*features.PAIR_KEYS)
              .agg(*[F.count_if(F.coalesce(flags[c], F.lit(False))).alias(c)
                     for c in features.COUNTS]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = stable(batch.select(*features.PAIR_KEYS, *features.COUNTS))
        head = store.latest(batch.sparkSession, table)
        if head is not None:
            kept = store.read_latest(batch.sparkSession, table).join(
                changed.select(*features.PAIR_KEYS), features.PAIR_KEYS, "left_anti")
            changed = kept.unionByName(changed)
        store.write_version(changed, table, tag=str(batch_id))

    query = (counts.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def pair_table_features(spark: SparkSession, table: str) -> DataFrame:
    """f1..f8 from the latest merged pair counts (pairs with any activity)."""
    counts = store.read_latest(spark, table)
    return (counts.filter((F.col("R") + F.col("U") + F.col("N")) > 0)
            .select(*features.PAIR_KEYS, *[c.cast(k).alias(n) for c, (n, k) in
                                          zip(features.pair_feature_columns(), PAIR_FEATURES)]))


def history_lookups(log: DataFrame, window: FeatureWindow = SCORING) -> tuple[DataFrame, ...]:
    """Pair, customer and merchant feature tables of ``window``, checkpointed
    so that every micro-batch joins the same materialised tables."""
    pairs = stable(features.pair_counts(log, window))
    pair = pairs.select(*features.PAIR_KEYS, *features.pair_feature_columns())
    users = features.rollup_counts(pairs, "user_id").select(
        "user_id", *features.user_feature_columns())
    merchants = features.rollup_counts(pairs, "merchant_id").select(
        "merchant_id", *features.merchant_feature_columns())
    return stable(pair), stable(users), stable(merchants)


def attach_features(rows: DataFrame, pair: DataFrame, users: DataFrame,
                    merchants: DataFrame) -> DataFrame:
    """Rows to score with the 22 features from fixed lookup tables."""
    joined = (rows.join(pair, features.PAIR_KEYS, "left")
              .join(users, "user_id", "left").join(merchants, "merchant_id", "left"))
    return datasets.finish_features(joined, datasets.SCORING_COLUMNS, [])


def stream_scoring_features(spark: SparkSession, rows_stream: DataFrame, log: DataFrame,
                            output: str, checkpoint: str, window: FeatureWindow = SCORING) -> None:
    """Run the scoring-feature stream until every available file is processed."""
    pair, users, merchants = history_lookups(log, window)
    scored = attach_features(rows_stream, pair, users, merchants).select(*SCORING_TABLE_COLUMNS)
    query = (scored.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
