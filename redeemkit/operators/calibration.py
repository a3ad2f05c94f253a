"""Scores turned into probabilities that never fall as the score rises (isotonic regression).

Neighbouring scores whose shares of positives fall are pooled until none do.
Pooling may start anywhere, so each batch of a range-sorted table pools its own
scores first, and only the blocks that are left are pooled again for each group.
A group of n rows ends in fewer than 3 * n ** (2/3) blocks, in practice in far fewer, since
every block needs a share of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.operators.metrics import score_tallies
from redeemkit.session import stable


def pooled(positives: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each entry, the place of the first entry of its block, once the shares never fall."""
    starts: list[int] = []
    sums: list[tuple[int, int]] = []
    for i, (hit, n) in enumerate(zip(positives.tolist(), rows.tolist())):
        start = i
        # Whole numbers are compared crosswise, so that equal shares are seen as equal.
        while sums and sums[-1][0] * n >= hit * sums[-1][1]:
            before = sums.pop()
            start, hit, n = starts.pop(), hit + before[0], n + before[1]
        starts.append(start)
        sums.append((hit, n))
    return np.repeat(starts, np.diff([*starts, len(rows)])) if starts else np.zeros(0, int)


def calibrate(df: DataFrame, key: str, score: str = "score", label: str = "label") -> DataFrame:
    """``key``, score, rows, positives and ``calibrated`` for each distinct score of a group.

    ``calibrated`` has the least squared distance to the labels among all functions that never fall
    as the score rises.  Rows without a score or a group are left out.
    """
    tallies = score_tallies(df.where(F.col(key).isNotNull()), [key], score, label).select(
        F.col(key).alias("key"), "score", F.col("n").alias("rows"), F.col("pos").alias("positives"))
    ranged = tallies.repartitionByRange("key", "score").sortWithinPartitions("key", "score")

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in batch.groupby("key", sort=False):
                first = pooled(group["positives"].to_numpy(), group["rows"].to_numpy())
                yield group.assign(block=group["score"].to_numpy()[first])

    def pool_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        first = pooled(blocks["positives"].to_numpy(), blocks["rows"].to_numpy())
        sums = blocks.groupby(first)[["positives", "rows"]].transform("sum")
        return blocks[["key", "block"]].assign(calibrated=sums["positives"] / sums["rows"])

    kind = df.schema[key].dataType.simpleString()
    scores = stable(ranged.mapInPandas(pool_batches, f"key {kind}, score double, rows long, positives long, block double"))
    blocks = scores.groupBy("key", "block").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    values = blocks.groupBy("key").applyInPandas(pool_blocks, f"key {kind}, block double, calibrated double")
    return scores.join(values, ["key", "block"]).select(F.col("key").alias(key), "score", "rows", "positives", "calibrated")
