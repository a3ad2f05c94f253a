"""Exact de-duplication of texts, with frequent texts removed before the shuffle.

Texts are equal when they are identical after each run of white space is
replaced by one space.  A Misra-Gries summary (``freqItems``) names the
digests that may hold more than a ``SUPPORT`` share of the rows; there are at
most a few times ``1 / SUPPORT`` of them, whatever the size of the input.
One exact count verifies them, and their winners are broadcast, so rows of
large groups of copies are settled where they are read.  Only the remaining
digests, each with a small share of the rows, are shuffled.

Missing texts count as empty, and all empty texts are equal.  Of equal texts
the row with the smallest doc_id stays; rows without a doc_id come last, and
of repeated rows with the same doc_id one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.llm.texts import read_texts, text_or_empty
from redeemkit.session import stable

#: A text held by more than this share of the rows is settled without a shuffle.
SUPPORT = 0.002


def text_digest() -> Column:
    """SHA-256 of the text with its white space normalised, in lowercase hex."""
    return F.sha2(F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_winners(digests: DataFrame, order: Column, support: float = SUPPORT) -> DataFrame:
    """One row (digest, winner, group_size) for each digest that Misra-Gries finds frequent."""
    candidates = digests.stat.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.min(order).alias("winner"), F.count("*").alias("group_size")))


def duplicate_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the digest of its text."""
    digests = stable(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 text_digest().alias("digest"),
                                 F.monotonically_increasing_id().alias("row")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    winners = stable(frequent_winners(digests, order, support))
    group = Window.partitionBy("digest")
    frequent = digests.join(F.broadcast(winners), "digest")
    others = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .withColumns({"winner": F.min(order).over(group),
                            "group_size": F.count("*").over(group)}))
    return frequent.unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The documents without later copies, all columns unchanged.

    Copies of frequent texts are dropped on the map side.  What is left is
    grouped by digest with a partial step before the shuffle.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    digests = stable(docs.select("doc_id", text_digest().alias("digest")))
    winners = stable(frequent_winners(digests, order, support))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       order.alias("place"), text_digest().alias("digest"))
    return (rows.join(F.broadcast(winners), "digest", "left")
            .where("winner IS NULL OR winner = place")
            .groupBy("digest").agg(F.min_by("document", "place").alias("document"))
            .select("document.*"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return duplicate_groups(read_texts(spark, data_dir))
