"""Ranking and classification metrics as distributed DataFrame jobs.

Exact ROC curves and AUC need running sums of label counts in score order.
A window ordered over a whole run would put the run into one task, so the
running sums are built in two levels (``prefix_sums``): rows are first
reduced to one row per distinct (group, score), range-partitioned on
(group, score) into slices of similar size, summed inside each slice, and
offset by the totals of the earlier slices of the same group.  A hot group
(a popular coupon, one model run) thus spreads over many tasks, while many
small groups share one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.session import stable

# Groups whose bounds may be sent to every task: one small row for each.
BROADCAST_GROUPS = 100_000


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sums(df: DataFrame, keys: list[str], order_col: str, values: list[str],
                slices: int | None = None, totals: bool = False) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows of the same ``keys`` group
    with a smaller ``order_col``.  ``order_col`` must be unique within a group.
    With ``totals`` also add ``<v>_total``, the sum over the whole group.

    The range-partitioned table is checkpointed so that the slice number of a
    row reads the same in both consumers and after an executor loss.
    """
    ranged = (df.repartitionByRange(_slices(df, slices), *keys, order_col)
              .withColumn("_slice", F.spark_partition_id()))
    ranged = stable(ranged)
    inside = Window.partitionBy(*keys, "_slice").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(*df.columns, "_slice", *[
        F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_in_{v}") for v in values])
    slice_totals = ranged.groupBy(*keys, "_slice").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = slice_totals.select(*keys, "_slice", *[
        F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(whole).alias(f"{v}_total") for v in values])
    joined = local.join(offsets, [*keys, "_slice"], "inner")
    return joined.select(*df.columns, *[
        (F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(f"{v}_before") for v in values],
        *([f"{v}_total" for v in values] if totals else []))


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     slices: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` without gathering them into one task.

    Rows are range-partitioned and sorted by the order, which is the only
    shuffle.  Their ids then hold the slice and the place in it, and each slice
    is shifted by the row counts of earlier ones.  The offset table has one
    row per slice, so broadcasting it is bounded by the slice count.
    """
    ranged = stable(df.repartitionByRange(_slices(df, slices), *order).sortWithinPartitions(*order)
                    .withColumn("_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_slice", F.shiftright("_id", 33))
    local = ranged.withColumn("_rn", F.col("_id").bitwiseAND((1 << 33) - 1) + 1)
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    joined = local.join(F.broadcast(offsets), "_slice")
    return joined.select((F.col("_off") + F.col("_rn")).cast("long").alias(name), *df.columns)


def score_tallies(df: DataFrame, keys: list[str], score: str = "score",
                  label: str = "label") -> DataFrame:
    """Rows, positives and negatives per group and distinct non-null score."""
    return (df.filter(F.col(score).isNotNull())
            .groupBy(*keys, F.col(score).alias("score"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def auc_from_ranked(ranked: DataFrame, keys: list[str]) -> DataFrame:
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    wins = F.sum(pos * (F.col("neg_before") + neg * 0.5))
    total_pos, total_neg = F.sum("pos"), F.sum("neg")
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("rows"), total_pos.alias("positives"),
        F.when((total_pos > 0) & (total_neg > 0),
               wins / (total_pos.cast("double") * total_neg)).alias("auc"))


def auc_by_group(df: DataFrame, keys: list[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Rows, positives and AUC per group (ties count one half; null if a class
    is absent).  Rows with a null score are left out."""
    ranked = prefix_sums(score_tallies(df, keys, score, label), keys, "score", ["pos", "neg"])
    return auc_from_ranked(ranked, keys)


def roc_curve(df: DataFrame, keys: list[str], score: str = "score",
              label: str = "label") -> DataFrame:
    """False and true positive rates at every distinct score threshold t,
    counting rows with score >= t as predicted positive."""
    joined = prefix_sums(score_tallies(df, keys, score, label), keys, "score", ["pos", "neg"],
                         totals=True).withColumnsRenamed({"pos_total": "_P", "neg_total": "_N"})
    fpr = F.when(F.col("_N") > 0, (F.col("_N") - F.col("neg_before")) / F.col("_N"))
    tpr = F.when(F.col("_P") > 0, (F.col("_P") - F.col("pos_before")) / F.col("_P"))
    return joined.select(*keys, F.col("score").alias("threshold"),
                         fpr.cast("double").alias("fpr"), tpr.cast("double").alias("tpr"))


def mean_group_auc(df: DataFrame, keys: list[str], group: str, score: str = "score",
                   label: str = "label") -> DataFrame:
    """Unweighted mean of per-group AUCs for each key, skipping groups with a
    null key or a single class.  Keys without any such group get 0 and null."""
    scored = df.filter(F.col(score).isNotNull())
    per_group = auc_by_group(scored.filter(F.col(group).isNotNull()), [*keys, group],
                             score, label)
    means = (per_group.filter(F.col("auc").isNotNull()).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("groups"), F.avg("auc").alias("mean_group_auc")))
    present = scored.select(*keys).distinct()
    return (present.join(means, keys, "left")
            .select(*keys, F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
                    "mean_group_auc"))


def binned_auc(df: DataFrame, keys: list[str], bins: int = 1000, score: str = "score",
               label: str = "label") -> DataFrame:
    """AUC per group from at most ``bins`` equal-frequency score bins.

    Distinct scores are assigned to a bin by the number of rows below them,
    so ties never straddle bins and each group's curve has at most ``bins``
    points; the final per-group window therefore holds at most ``bins`` rows.
    """
    tallies = score_tallies(df, keys, score, label)
    ranked = prefix_sums(tallies, keys, "score", ["n"], totals=True)
    binned = (ranked.withColumnRenamed("n_total", "_rows")
              .withColumn("bin", F.floor(F.col("n_before") * bins / F.col("_rows")))
              .groupBy(*keys, "bin")
              .agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    below = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked_bins = binned.withColumn("neg_before", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return auc_from_ranked(ranked_bins, keys)


def accuracy(df: DataFrame, keys: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Rows with a prediction and the share of them equal to the label."""
    has = F.col(prediction).isNotNull()
    hit = F.when(has, (F.col(prediction) == F.col(label)).cast("double"))
    return df.groupBy(*keys).agg(F.count_if(has).alias("rows"), F.avg(hit).alias("accuracy"))


def minmax_scale(df: DataFrame, keys: list[str], score: str = "score",
                 out: str = "scaled") -> DataFrame:
    """Rescale ``score`` to [0, 1] by the least and greatest score of its group;
    a constant group gives 0.  Rows with a null score are dropped."""
    scored = df.filter(F.col(score).isNotNull())
    bounds = stable(scored.groupBy(*keys).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi")))
    if bounds.count() <= BROADCAST_GROUPS:  # then the rows themselves need no shuffle
        bounds = F.broadcast(bounds)
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col(score) - F.col("_lo")) / span)
    return scored.join(bounds, keys).select(*scored.columns, scaled.alias(out))
