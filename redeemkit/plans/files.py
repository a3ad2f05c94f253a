"""Jobs that write durable tables and files: feature files, the typed event
table with its quarantine, and the incrementally maintained pair table.

Output goes below the shared folder named by ``spark.checkpoint.dir``; each
table is a versioned store (see ``redeemkit.sources.store``), so reruns and
restarts after a stop always leave one complete, committed copy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.functions.expressions import QUICK_DAYS, redemption_lag
from redeemkit.operators import datasets, events, features
from redeemkit.operators.events import PLAIN, REDEEMED, SCORING, TRAIN, VALIDATION
from redeemkit.session import shared_path
from redeemkit.sources import store, tables, text
from redeemkit.sources.schemas import (COUPON_LOG, LOG_COLUMNS, PAIR_FEATURES, SCORING_TABLE,
                                       TRAINING_TABLE)

FEATURE_FILES = {
    "training": TRAINING_TABLE,
    "validation": TRAINING_TABLE,
    "scoring": SCORING_TABLE,
}


def write_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training, validation and scoring feature files.

    One pass over the log counts all three windows.  The returned counts are read back from the committed files, so
    they describe what was written.
    """
    log = tables.coupon_log(spark, data_dir)
    rows = tables.scoring_log(spark, data_dir)
    labelled, scoring = datasets.labelled_and_scoring_sets(log, rows, {"training": TRAIN, "validation": VALIDATION}, SCORING)
    base = shared_path(spark, "feature_files", data_dir)
    summaries = []
    for name, df in {**labelled, "scoring": scoring}.items():
        store.write_version(text.mark_null_words(df), f"{base}/{name}", "csv", options=text.TEXT_OPTIONS)
        written = store.read_latest(spark, f"{base}/{name}", "csv", FEATURE_FILES[name],
                                    text.READ_OPTIONS)
        positives = (F.count_if(F.col("label") == 1) if "label" in written.columns
                     else F.lit(None).cast("long"))
        summaries.append(written.agg(F.count(F.lit(1)).alias("rows"), positives.alias("positives"))
                         .select(F.lit(name).alias("dataset"), "rows", "positives"))
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out


def feature_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set as headerless text and read it back."""
    train = datasets.training_set(tables.coupon_log(spark, data_dir), TRAIN)
    base = shared_path(spark, "round_trip", data_dir)
    store.write_version(text.mark_null_words(train), base, "csv", options=text.TEXT_OPTIONS)
    return text.unmark_null_words(store.read_latest(spark, base, "csv", TRAINING_TABLE, text.READ_OPTIONS))


def write_event_tables(log: DataFrame, base: str) -> DataFrame:
    """Split a raw log into a typed event table and a quarantine table below ``base``.

    Rows without class go to quarantine as 'no_class', classified rows
    without any anchor date as 'no_anchor_date', and records whose text is in
    a column ``malformed`` as 'malformed', together with that text.  Each table
    is written as Parquet in its own pass over the log, and the event table is
    returned as read back from its committed version.
    """
    malformed = F.col("malformed") if "malformed" in log.columns else F.lit(None)
    reason = (F.when(malformed.isNotNull(), F.lit("malformed"))
              .when(events.event_class().isNull(), F.lit("no_class"))
              .when(F.coalesce("purchase_date", "received_date").isNull(), F.lit("no_anchor_date")))
    tagged = log.withColumn("reason", reason)
    good = events.classify_events(tagged.filter(F.col("reason").isNull()))
    store.write_version(good.select(*LOG_COLUMNS, "event_class", "anchor_date"), f"{base}/events")
    text_of = ["malformed"] if "malformed" in log.columns else []
    store.write_version(tagged.filter(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason", *text_of),
                        f"{base}/quarantine")
    return store.read_latest(log.sparkSession, f"{base}/events")


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event table of the raw log; unusable rows are put into quarantine."""
    return write_event_tables(tables.coupon_log(spark, data_dir), shared_path(spark, "ingest", data_dir))


def ingest_text_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed event table of a log in headerless text files at ``path``; unusable records
    are put into quarantine, also those whose fields don't fit the seven columns."""
    log = text.read_table_text(spark, path, COUPON_LOG, malformed="malformed")
    return write_event_tables(log, shared_path(spark, "ingest_text", path))


def read_quarantine(spark: SparkSession, source: str, job: str = "ingest") -> DataFrame:
    """The quarantine table written by the last committed ingest of ``source``, a data folder
    or, for the job ``ingest_text``, a path of text files."""
    return store.read_latest(spark, f"{shared_path(spark, job, source)}/quarantine")


def pair_count_changes(log: DataFrame, after: date, upto: date,
                       quick_days: int = QUICK_DAYS) -> DataFrame:
    """Per pair, how much R, U, K and N grow when the cutoff moves from
    ``after`` to ``upto`` (no window start); only pairs that change."""
    classified = events.classify_events(log)

    def between(col: str):
        return (F.col(col) > F.lit(after)) & (F.col(col) <= F.lit(upto))

    received = F.col("coupon_id").isNotNull() & between("received_date")
    used = (F.col("event_class") == REDEEMED) & between("purchase_date")
    quick = used & F.col("received_date").isNotNull() & (
        redemption_lag("received_date", "purchase_date") <= quick_days)
    plain = (F.col("event_class") == PLAIN) & between("purchase_date")
    conds = {"R": received, "U": used, "K": quick, "N": plain}
    moved = classified.filter(F.coalesce(received | used | plain, F.lit(False)))
    return moved.groupBy(*features.PAIR_KEYS).agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()])


def merge_pair_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Update changed pairs, insert new ones and keep the rest (a full outer
    merge on the pair key), then recompute the ratio features."""
    old = stored.select(*features.PAIR_KEYS, F.col("f1").alias("_R"), F.col("f2").alias("_U"),
                        F.col("f4").alias("_K"), F.col("f6").alias("_N"))
    merged = old.join(changes, features.PAIR_KEYS, "full_outer")
    counts = merged.select(*features.PAIR_KEYS, *[
        (F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))).alias(c)
        for c in features.COUNTS])
    return counts.select(*features.PAIR_KEYS, *features.pair_feature_columns())


def advance_pair_table(spark: SparkSession, base: str, log: DataFrame, upto: date) -> DataFrame:
    """Move the stored pair table at ``base`` forward to cutoff ``upto``.

    The stored cutoff travels in the commit marker.  If the table is already
    at (or past) ``upto`` nothing is written, so a repeated merge is a no-op
    and a merge stopped before its commit is simply redone.
    """
    head = store.latest(spark, base)
    if head is None:
        raise FileNotFoundError(f"no stored pair table under {base}")
    stored_cutoff = date.fromisoformat(head.tag)
    if stored_cutoff < upto:
        merged = merge_pair_counts(store.read_latest(spark, base),
                                   pair_count_changes(log, stored_cutoff, upto))
        store.write_version(merged, base, tag=upto.isoformat())
    return store.read_latest(spark, base)


def upsert_pair_features(spark: SparkSession, data_dir: str,
                         first: date = date(2016, 4, 1), second: date = date(2016, 5, 1)) -> DataFrame:
    """Store pair features as of ``first`` unless a table is there, then merge the log
    forward to ``second``.  A stored table never goes back to an earlier cutoff.

    Each state of the log's files has its own table, since rows that are new or
    changed may lie before the stored cutoff.
    """
    log = tables.coupon_log(spark, data_dir)
    base = f"{shared_path(spark, 'pair_table', data_dir)}/{tables.fingerprint(spark, data_dir, 'coupon_log')}"
    if store.latest(spark, base) is None:
        initial = features.pair_features(log, events.FeatureWindow(cutoff=first))
        store.write_version(initial, base, tag=first.isoformat())
    result = advance_pair_table(spark, base, log, second)
    return result.select(*features.PAIR_KEYS, *[F.col(n).cast(k).alias(n) for n, k in PAIR_FEATURES])


def _sql():
    from redeemkit.plans import datasets as dataset_jobs
    from redeemkit.plans import sqlparts as q
    counts = "\nUNION ALL ".join([
        f"SELECT 'training' AS dataset, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives "
        f"FROM ({dataset_jobs.BUILD_TRAINING_SET_SQL}) t",
        f"SELECT 'validation', count(*), count(*) FILTER (WHERE label = 1) "
        f"FROM ({dataset_jobs.BUILD_VALIDATION_SET_SQL}) v",
        f"SELECT 'scoring', count(*), CAST(NULL AS BIGINT) FROM ({dataset_jobs.BUILD_SCORING_SET_SQL}) s",
    ])
    ingest = f"SELECT * FROM ({q.CLASSIFIED}) c WHERE event_class IS NOT NULL AND anchor_date IS NOT NULL"
    upsert = (f"SELECT user_id, merchant_id, {q.PAIR_COLUMNS} "
              f"FROM ({q.pair_counts(date(2016, 5, 1))}) p WHERE r + u + n > 0")
    return counts, dataset_jobs.BUILD_TRAINING_SET_SQL, ingest, upsert


WRITE_FEATURE_FILES_SQL, FEATURE_TABLE_ROUND_TRIP_SQL, INGEST_EVENT_LOG_SQL, UPSERT_PAIR_FEATURES_SQL = _sql()
