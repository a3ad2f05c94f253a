"""Customer, merchant and customer-merchant features as of a cutoff date.

Four counts are taken over classified log rows that the window admits:

* R - coupons received on or before the cutoff (redeemed or not)
* U - coupons redeemed on or before the cutoff
* K - those redemptions that came at most 15 days after the receipt
* N - purchases without coupon on or before the cutoff

Every feature is a count or a ratio of these counts at pair, customer or
merchant grain.  The log is aggregated once by pair (a partial + final hash
aggregate, so a hot pair or merchant is pre-combined on the map side); the
customer and merchant tables are roll-ups of the much smaller pair table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.expressions import QUICK_DAYS, capped_ratio, redemption_lag, safe_ratio
from redeemkit.operators.events import PLAIN, REDEEMED, FeatureWindow, classify_events, in_history

PAIR_KEYS = ["user_id", "merchant_id"]
COUNTS = ["R", "U", "K", "N"]


def count_flags(window: FeatureWindow, quick_days: int = QUICK_DAYS) -> dict[str, Column]:
    """Per-row 0/1 indicators of the four counts, for a classified row."""
    cutoff = F.lit(window.cutoff)
    hist = in_history(window)
    received = hist & F.col("coupon_id").isNotNull() & (F.col("received_date") <= cutoff)
    used = hist & (F.col("event_class") == REDEEMED) & (F.col("purchase_date") <= cutoff)
    quick = used & F.col("received_date").isNotNull() & (
        redemption_lag("received_date", "purchase_date") <= quick_days)
    plain = hist & (F.col("event_class") == PLAIN) & (F.col("purchase_date") <= cutoff)
    return {"R": received, "U": used, "K": quick, "N": plain}


def pair_counts(log: DataFrame, window: FeatureWindow, keep_all: bool = False) -> DataFrame:
    """R, U, K, N per (user_id, merchant_id) from the raw log.

    Only pairs with R + U + N > 0 are kept unless ``keep_all``.
    """
    flags = count_flags(window)
    counts = (classify_events(log)
              .groupBy(*PAIR_KEYS)
              .agg(*[F.count_if(F.coalesce(flags[c], F.lit(False))).alias(c) for c in COUNTS]))
    if not keep_all:
        counts = counts.filter((F.col("R") + F.col("U") + F.col("N")) > 0)
    return counts


def packed_counts(hits: dict[str, Column]) -> tuple[list[Column], dict[str, Column]]:
    """Aggregates that count the rows of each condition, and the columns that read the counts from them.

    Two counts share one number, so a table of many counts by pair takes half
    the memory.  A group can have up to two thousand million rows.
    """
    names, sums, counts = list(hits), [], {}
    for i in range(0, len(names), 2):
        low, high = names[i], names[i + 1] if i + 1 < len(names) else None
        total = F.when(hits[low], F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
        counts[low] = F.col(f"_{low}").bitwiseAND(2**32 - 1).alias(low)
        if high:
            total = total + F.when(hits[high], F.lit(2**32)).otherwise(F.lit(0).cast("long"))
            counts[high] = F.shiftright(f"_{low}", 32).alias(high)
        sums.append(F.sum(total).alias(f"_{low}"))
    return sums, counts


def rollup_counts(pairs: DataFrame, key: str) -> DataFrame:
    """Sum pair counts up to one key (user_id or merchant_id)."""
    return pairs.groupBy(key).agg(*[F.sum(c).alias(c) for c in COUNTS])


def pair_feature_columns() -> list[Column]:
    r, u, k, n = (F.col(c) for c in COUNTS)
    return [
        r.alias("f1"), u.alias("f2"), safe_ratio(u, r).alias("f3"), k.alias("f4"),
        safe_ratio(k, u).alias("f5"), n.alias("f6"),
        ((u + n) > 0).cast("int").alias("f7"), ((u + n) > 1).cast("int").alias("f8"),
    ]


def user_feature_columns() -> list[Column]:
    r, u, k, n = (F.col(c) for c in COUNTS)
    return [
        r.alias("u1"), u.alias("u2"), safe_ratio(u, r).alias("u3"), n.alias("u4"),
        capped_ratio(n, u).alias("u5"), k.alias("u6"), safe_ratio(k, u).alias("u7"),
    ]


def merchant_feature_columns() -> list[Column]:
    r, u, n = F.col("R"), F.col("U"), F.col("N")
    return [
        n.alias("m1"), u.alias("m2"), r.alias("m3"), safe_ratio(u, r).alias("m4"),
        safe_ratio(u, n + u).alias("m5"),
    ]


def pair_features(log: DataFrame, window: FeatureWindow) -> DataFrame:
    """f1..f8 per (user_id, merchant_id) with any activity in the window."""
    return pair_counts(log, window).select(*PAIR_KEYS, *pair_feature_columns())


def user_features(log: DataFrame, window: FeatureWindow) -> DataFrame:
    """u1..u7 per user_id with any activity in the window."""
    return (rollup_counts(pair_counts(log, window), "user_id")
            .select("user_id", *user_feature_columns()))


def merchant_features(log: DataFrame, window: FeatureWindow) -> DataFrame:
    """m1..m5 per merchant_id with any activity in the window."""
    return (rollup_counts(pair_counts(log, window), "merchant_id")
            .select("merchant_id", *merchant_feature_columns()))


WANTED, WARM = 2, 1


def feature_lookup(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per looked-up pair of ``pairs`` with all twenty count features
    and ``warm``.

    ``pairs`` holds R, U, K, N per pair and an int ``mark`` whose bits say
    that the caller will look the pair up (``WANTED``) and that the pair has
    history in the window (``WARM``).  Customer and merchant totals are
    rolled up from every pair (looked up or not), kept for the keys that
    occur in a looked-up pair, and joined onto the looked-up pairs, so the
    big row table later needs a single join on the pair key.  A key with no
    activity gets zeros, which the ratio rules keep at 0.  With columns ``by``
    (such as the cutoff), each of their values has a history of its own.

    ``pairs`` should come from a checkpoint: its three consumers (looked-up
    pairs, customer and merchant roll-ups) then read the small materialised pair
    table instead of each scanning and shuffling the log again, and a lost
    executor later recomputes from the checkpoint, not from the log.
    """
    wanted_bit = (F.col("mark").bitwiseAND(WANTED)) != 0
    sums = [F.sum(c).alias(c) for c in COUNTS]
    users = (pairs.groupBy(*by, "user_id").agg(*sums, F.bit_or("mark").alias("mark"))
             .filter(wanted_bit).select(*by, "user_id", *user_feature_columns()))
    merchants = (pairs.groupBy(*by, "merchant_id").agg(*sums, F.bit_or("mark").alias("mark"))
                 .filter(wanted_bit).select(*by, "merchant_id", *merchant_feature_columns()))
    warm = ((F.col("mark").bitwiseAND(WARM)) != 0).cast("int").alias("warm")
    wanted = pairs.filter(wanted_bit).select(*by, *PAIR_KEYS, *pair_feature_columns(), warm)
    return (wanted.join(users, [*by, "user_id"], "left")
            .join(merchants, [*by, "merchant_id"], "left"))
