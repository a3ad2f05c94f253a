"""Jobs over the labelled experiment table and the 22-feature training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators import metrics, quality
from redeemkit.plans import datasets as dataset_jobs
from redeemkit.plans import sqlparts as q
from redeemkit.sources import tables
from redeemkit.sources.schemas import EXPERIMENT_ROWS, FEATURE_COLUMNS

EXPERIMENT_COLUMNS = [f.name for f in EXPERIMENT_ROWS.fields]
NUMERIC_SCORES = [c for c in EXPERIMENT_COLUMNS if c not in ("dataset", "user_id", "label")]


def experiment_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) counts per experiment file and column."""
    rows = tables.experiment_rows(spark, data_dir)
    return quality.null_counts(rows, [c for c in EXPERIMENT_COLUMNS if c != "dataset"],
                               group=["dataset"], nan_is_null=True)


def _missing_sql() -> str:
    parts = []
    for f in EXPERIMENT_ROWS.fields:
        if f.name == "dataset":
            continue
        nan = f" OR isnan({f.name})" if f.dataType.typeName() == "double" else ""
        parts.append(f"SELECT dataset, '{f.name}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {f.name} IS NULL{nan}) AS nulls "
                     f"FROM experiment_rows GROUP BY dataset")
    return "\nUNION ALL ".join(parts)


EXPERIMENT_MISSING_REPORT_SQL = _missing_sql()


def columns_as_scores(df: DataFrame, columns: list[str], name: str,
                      label: str = "label") -> DataFrame:
    """Long table (name, score, label): each column in turn taken as a score."""
    wide = df.select(F.col(label).alias("label"), *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(["label"], columns, name, "score")


def leakage_check(spark: SparkSession, data_dir: str, dataset: str = "train02") -> DataFrame:
    """AUC of every numeric experiment column alone; strength = max(auc, 1 - auc).

    All columns are unpivoted into one long table and scored in one pass,
    so the cost is one job whatever the column count.
    """
    rows = tables.experiment_rows(spark, data_dir).filter(F.col("dataset") == dataset)
    aucs = metrics.auc_by_group(columns_as_scores(rows, NUMERIC_SCORES, "column_name"),
                                ["column_name"])
    return aucs.select("column_name", "rows", "auc",
                       F.greatest("auc", 1 - F.col("auc")).alias("strength"))


LEAKAGE_CHECK_SQL = f"""SELECT column_name, rows, auc, greatest(auc, 1 - auc) AS strength FROM (
{q.auc_sql("UNPIVOT (SELECT label, " + ", ".join(NUMERIC_SCORES) + " FROM experiment_rows WHERE dataset = 'train02') ON "
           + ", ".join(NUMERIC_SCORES) + " INTO NAME column_name VALUE score", ["column_name"])}) a"""


def feature_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each of the 22 features alone on the training set, and on its
    forward-only rows with their own label."""
    train = dataset_jobs.build_training_set(spark, data_dir)
    forward = dataset_jobs.build_forward_training_set(spark, data_dir)
    full = metrics.auc_by_group(columns_as_scores(train, FEATURE_COLUMNS, "feature"), ["feature"])
    ahead = metrics.auc_by_group(columns_as_scores(forward, FEATURE_COLUMNS, "feature"),
                                 ["feature"]).select("feature", F.col("auc").alias("forward_auc"))
    return full.join(ahead, "feature", "left").select("feature", "rows", "positives", "auc",
                                                      "forward_auc")


def _feature_long(source: str) -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)
    return (f"UNPIVOT (SELECT label, {cols} FROM ({source}) s) ON {', '.join(FEATURE_COLUMNS)} "
            f"INTO NAME feature VALUE score")


FEATURE_AUC_REPORT_SQL = f"""WITH a AS ({q.auc_sql(_feature_long(dataset_jobs.BUILD_TRAINING_SET_SQL), ["feature"])}),
b AS ({q.auc_sql(_feature_long(dataset_jobs.BUILD_FORWARD_TRAINING_SET_SQL), ["feature"])})
SELECT a.feature, a.rows, a.positives, a.auc, b.auc AS forward_auc
FROM a LEFT JOIN b ON a.feature = b.feature"""


def seeded_split(df: DataFrame, seed: int = 0, test_share: float = 0.5,
                 name: str = "split") -> DataFrame:
    """Tag rows 'train' or 'test' by a hash of their values and the seed.

    The side depends only on the row and the seed - not on partitioning,
    order or other rows - so reruns agree and copies share a side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(10_000))
    side = F.when(bucket < int(round(test_share * 10_000)), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn(name, side)


def random_split(spark: SparkSession, data_dir: str, dataset: str = "train01",
                 seed: int = 0) -> DataFrame:
    """Seeded, repeatable 50/50 split of one experiment file."""
    rows = tables.experiment_rows(spark, data_dir).filter(F.col("dataset") == dataset)
    return seeded_split(rows, seed)
