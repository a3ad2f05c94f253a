"""Intervals for the difference in AUC between model runs, by resampling customers.

Rows are first counted by run, customer group and band of the ranking.  That table
has a fixed greatest size for a run, however long the log, and all resamples are
drawn from it.  A customer's rows always share a group, so they are drawn
together and in all runs alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.operators import metrics
from redeemkit.session import stable

#: Customers are dealt into so many groups at most, and a run's ranking into so many bands.
GROUPS, BANDS = 8192, 256
RESAMPLES = 2000
#: Resamples that are worked out together.
TOGETHER = 250


def draws(groups: int, resamples: int = RESAMPLES, seed: int = 0) -> np.ndarray:
    """How often each resample holds each group, when as many groups are drawn as there are."""
    rng = np.random.default_rng(seed)
    return rng.multinomial(groups, np.full(groups, 1 / groups), size=resamples).astype(np.int32)


def resampled_auc(times: np.ndarray, positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """AUC of each resample from counts by group and band; NaN if it lacks a class."""
    parts = []
    for start in range(0, len(times), TOGETHER):
        weights = times[start:start + TOGETHER].astype(float)
        pos, neg = weights @ positives, weights @ negatives
        below = np.cumsum(neg, axis=1) - neg / 2
        pairs = pos.sum(axis=1) * neg.sum(axis=1)
        parts.append(np.divide((pos * below).sum(axis=1), pairs, out=np.full(len(pairs), np.nan), where=pairs > 0))
    return np.concatenate(parts)


def auc_differences(df: DataFrame, run: str, customer: str, level: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """run_a, run_b, auc_a, auc_b, difference (b less a), lower and upper for every two runs.

    Rows without a score are left out.  If a run lacks a class, its AUC and what depends on it are null.
    """
    scored = df.where("score IS NOT NULL").select(F.col(run).alias("run"), F.col(customer).alias("customer"), "score", "label")
    ranked = stable(metrics.prefix_sums(metrics.score_tallies(scored, ["run"]), ["run"], "score", ["n", "neg"], totals=True))
    exact = metrics.auc_from_ranked(ranked, ["run"]).select("run", "auc")
    bands = ranked.select("run", "score", F.floor(F.col("n_before") * BANDS / F.col("n_total")).cast("int").alias("band"))
    # Counting by score first leaves a score that many rows share as a few rows in the join.
    by_score = (scored.groupBy("run", "score", F.pmod(F.xxhash64("customer"), F.lit(GROUPS)).cast("int").alias("part"))
                .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    counts = stable(by_score.join(bands, ["run", "score"]).groupBy("run", "part", "band")
                    .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    parts = np.array(sorted(row["part"] for row in counts.select("part").distinct().collect()))

    def shifts(table: pd.DataFrame) -> pd.DataFrame:
        """How far each resample's AUC lies from that of all rows."""
        place = np.searchsorted(parts, table["part"].to_numpy()), table["band"].to_numpy()
        classes = np.zeros((2, len(parts), BANDS))
        classes[0][place], classes[1][place] = table["pos"], table["neg"]
        whole = resampled_auc(np.ones((1, len(parts))), *classes)
        shift = resampled_auc(draws(len(parts), resamples), *classes) - whole
        return pd.DataFrame({"run": table["run"].iloc[0], "resample": np.arange(resamples),
                             "shift": pd.Series(shift).astype(object).where(~np.isnan(shift), None)})

    kind = df.schema[run].dataType.simpleString()
    moved = stable(counts.groupBy("run").applyInPandas(shifts, f"run {kind}, resample int, shift double"))

    def side(name: str) -> DataFrame:
        return moved.join(exact, "run").select("resample", F.col("run").alias(f"run_{name}"), F.col("auc").alias(f"auc_{name}"),
                                               F.col("shift").alias(f"shift_{name}"))
    tail = (1 - level) / 2
    pairs = side("a").join(side("b"), "resample").where("run_a < run_b")
    moves = F.percentile(F.col("shift_b") - F.col("shift_a"), F.array(F.lit(tail), F.lit(1 - tail)))
    difference = F.col("auc_b") - F.col("auc_a")
    return (pairs.groupBy("run_a", "run_b", "auc_a", "auc_b").agg(moves.alias("moves"))
            .select("run_a", "run_b", "auc_a", "auc_b", difference.alias("difference"),
                    (difference + F.col("moves")[0]).alias("lower"), (difference + F.col("moves")[1]).alias("upper")))
