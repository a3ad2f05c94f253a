"""Model-ready feature tables: labelled window samples and rows to score.

Each builder aggregates the log once by pair (with a marker for the pairs
it must look up), rolls customer and merchant totals up from that
pair table, and attaches everything to the big row table with one left join
on the pair key.  The row table is therefore shuffled once; all other
shuffles move pre-aggregated pair, customer or merchant rows.  Because the
lookup holds exactly one row per pair, the join never adds or drops rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.expressions import discount_rate, impute_distance, purchase_label
from redeemkit.operators.events import (SCORING, TRAIN, VALIDATION, FeatureWindow,
                                        classify_events, in_sample, sample_window)
from redeemkit.operators.features import (COUNTS, PAIR_KEYS, WANTED, WARM, count_flags,
                                          feature_lookup)
from redeemkit.session import stable
from redeemkit.sources.schemas import (FEATURE_FIELDS, LOG_COLUMNS, PAIR_FEATURES,
                                       SCORING_COLUMNS)

FEATURE_COUNT_COLUMNS = [name for name, _ in FEATURE_FIELDS if name not in ("f9", "f10")]


def window_pairs(log: DataFrame, windows: dict[str, FeatureWindow], marks: dict[str, Column],
                 rows: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """R, U, K, N per pair for each named window, with its ``mark`` bits (looked up, warm).

    One aggregate over the log counts all windows, and one checkpoint holds
    them.  ``marks`` gives the bits of a classified row.  The pairs of ``rows``
    are looked up as well; they are stacked onto the log, so that the same
    shuffle finds them.

    Pair keys are never null in the log; a row without both keys cannot
    belong to a pair.
    """
    columns = []
    for name, window in windows.items():
        flags = count_flags(window)
        columns += [F.coalesce(flags[c], F.lit(False)).cast("int").alias(f"{name}_{c}") for c in COUNTS]
        columns.append(marks[name].alias(f"{name}_mark"))
    stacked = classify_events(log).select(*PAIR_KEYS, *columns)
    for name, keys in (rows or {}).items():
        stacked = stacked.unionByName(keys.select(*PAIR_KEYS, F.lit(WANTED).alias(f"{name}_mark")),
                                      allowMissingColumns=True)
    sums = [F.coalesce(F.sum(f"{name}_{c}"), F.lit(0)).alias(f"{name}_{c}") for name in windows for c in COUNTS]
    bits = [F.coalesce(F.bit_or(f"{name}_mark"), F.lit(0)).alias(f"{name}_mark") for name in windows]
    keyed = stacked.filter(F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull())
    table = stable(keyed.groupBy(*PAIR_KEYS).agg(*sums, *bits))
    return {name: table.select(*PAIR_KEYS, *[F.col(f"{name}_{c}").alias(c) for c in [*COUNTS, "mark"]])
            .where("R + U + N > 0 OR mark <> 0") for name in windows}


def _warm_flag(window: FeatureWindow):
    """1 for a classified row whose anchor lies in [start, cutoff] of ``window``."""
    cond = F.col("anchor_date") <= F.lit(window.cutoff)
    if window.start is not None:
        cond = cond & (F.col("anchor_date") >= F.lit(window.start))
    return F.coalesce(cond, F.lit(False))


def finish_features(joined: DataFrame, leading: list[str], tail: list) -> DataFrame:
    """Select ``leading`` columns, the 22 features and ``tail`` from rows joined
    to their lookups: absent counts become 0, f9 and f10 come from the row."""
    joined = joined.fillna(0, subset=FEATURE_COUNT_COLUMNS)
    features = []
    for name, kind in FEATURE_FIELDS:
        if name == "f9":
            features.append(impute_distance("distance").alias("f9"))
        elif name == "f10":
            features.append(discount_rate("discount").alias("f10"))
        else:
            features.append(F.col(name).cast(kind).alias(name))
    return joined.select(*leading, *features, *tail)


def _sample_mark(window: FeatureWindow) -> Column:
    return F.when(in_sample(window), F.lit(WANTED)).otherwise(F.lit(0))


def _labelled_rows(log: DataFrame, window: FeatureWindow, pairs: DataFrame) -> DataFrame:
    rows = sample_window(classify_events(log), window)
    lookup = feature_lookup(pairs).drop("warm")
    return finish_features(rows.join(lookup, PAIR_KEYS, "left"), LOG_COLUMNS, ["label"])


def labelled_sets(log: DataFrame, windows: dict[str, FeatureWindow]) -> dict[str, DataFrame]:
    """Sampled rows of each named window with the 22 features and the label.

    Features count every classified row of the log that the window admits
    (not only sampled rows), so sampled rows before the cutoff feed their own
    features.  The log is counted once for all windows.
    """
    pairs = window_pairs(log, windows, {name: _sample_mark(window) for name, window in windows.items()})
    return {name: _labelled_rows(log, window, pairs[name]) for name, window in windows.items()}


def labelled_and_scoring_sets(log: DataFrame, rows: DataFrame, windows: dict[str, FeatureWindow],
                              scoring: FeatureWindow = SCORING) -> tuple[dict[str, DataFrame], DataFrame]:
    """``labelled_sets`` and the ``scoring_set`` of ``rows``, with the log counted once for all."""
    marks = {name: _sample_mark(window) for name, window in windows.items()} | {"scoring": _warm_mark(scoring)}
    pairs = window_pairs(log, windows | {"scoring": scoring}, marks, {"scoring": rows})
    return ({name: _labelled_rows(log, window, pairs[name]) for name, window in windows.items()},
            _scored_rows(rows, pairs["scoring"]))


def training_set(log: DataFrame, window: FeatureWindow = TRAIN) -> DataFrame:
    return labelled_sets(log, {"training": window})["training"]


def validation_set(log: DataFrame, window: FeatureWindow = VALIDATION) -> DataFrame:
    return labelled_sets(log, {"validation": window})["validation"]


def forward_only(labelled: DataFrame, window: FeatureWindow, within_days: int = 15) -> DataFrame:
    """Rows whose coupon was received after the cutoff, labelled by use within
    ``within_days`` of receipt.  Such rows cannot feed their own features."""
    return (labelled.filter(F.col("coupon_id").isNotNull()
                            & (F.col("received_date") > F.lit(window.cutoff)))
            .withColumn("label", purchase_label("purchase_date", None, within_days,
                                                "received_date")))


def _warm_mark(window: FeatureWindow) -> Column:
    return F.when(_warm_flag(window), F.lit(WARM)).otherwise(F.lit(0))


def _scored_rows(rows: DataFrame, pairs: DataFrame, keep_warm_flag: bool = False) -> DataFrame:
    tail = [F.coalesce("warm", F.lit(0)).cast("int").alias("is_warm")] if keep_warm_flag else []
    joined = rows.select(*SCORING_COLUMNS).join(feature_lookup(pairs), PAIR_KEYS, "left")
    return finish_features(joined, SCORING_COLUMNS, tail)


def scoring_set(log: DataFrame, rows: DataFrame, window: FeatureWindow = SCORING,
                keep_warm_flag: bool = False) -> DataFrame:
    """Rows to score with the 22 features from history; one output row per input row.

    Warm and cold pairs take the same path: a pair without history simply
    finds zero counts, while its customer and merchant features still apply.
    """
    pairs = window_pairs(log, {"scoring": window}, {"scoring": _warm_mark(window)}, {"scoring": rows})
    return _scored_rows(rows, pairs["scoring"], keep_warm_flag)


def cold_start_features(log: DataFrame, rows: DataFrame, window: FeatureWindow = SCORING) -> DataFrame:
    """Feature rows for rows to score whose pair has no history anchored in the
    window: pair features are zero, distance and discount come from the row,
    customer and merchant features apply where known."""
    scored = scoring_set(log, rows, window, keep_warm_flag=True).filter("is_warm = 0")
    zeros = {name: F.lit(0).cast(kind) for name, kind in PAIR_FEATURES}
    return scored.withColumns(zeros).drop("is_warm")


def route_warm_cold(log: DataFrame, rows: DataFrame, window: FeatureWindow = SCORING) -> DataFrame:
    """Rows to score with ``is_warm`` = 1 when their pair has classified
    history anchored inside the window."""
    warm_pairs = (classify_events(log).filter(_warm_flag(window))
                  .select(*PAIR_KEYS).distinct().withColumn("is_warm", F.lit(1)))
    return (rows.select(*SCORING_COLUMNS).join(warm_pairs, PAIR_KEYS, "left")
            .select(*SCORING_COLUMNS, F.coalesce("is_warm", F.lit(0)).alias("is_warm")))


def _scored_pairs(rows: DataFrame) -> DataFrame:
    """Distinct pair keys of the rows to score.

    Removing repeats shrinks the build side of the semi and anti joins, so
    it is more often broadcast; when it is not, the de-duplicating aggregate
    is already partitioned by the join key and adds no shuffle.
    """
    return rows.select(*PAIR_KEYS).distinct()


def history_for_pairs(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Log rows whose pair is among the rows to score (each log row once)."""
    return log.join(_scored_pairs(rows), PAIR_KEYS, "left_semi").select(*LOG_COLUMNS)


def history_outside_pairs(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Log rows whose pair never occurs among the rows to score."""
    return log.join(_scored_pairs(rows), PAIR_KEYS, "left_anti").select(*LOG_COLUMNS)
