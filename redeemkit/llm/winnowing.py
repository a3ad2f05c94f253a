"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed.  In each window of ``WINDOW``
consecutive hashes the least one is kept, the rightmost where several are
equal, together with its position.  So any passage of at least
``GRAM + WINDOW - 1`` characters that two texts share gives both a common mark,
and the marks say where it lies.

A text shorter than a window is one window; one shorter than a gram is one
gram.  Missing texts are empty, and an empty text has no marks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.llm.texts import id_and_text, read_texts, runs
from redeemkit.session import stable

GRAM = 8
WINDOW = 24
#: Text in one partition when documents are compared in order.
PART_BYTES = 16 << 20


def gram_hashes(codes: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` characters, built from runs of half the length."""
    hashes, have, done, result = codes * np.uint64(0x9E3779B97F4A7C15), 1, 0, None
    factor = np.uint64(0x2545F4914F6CDD1D)
    left = min(gram, len(codes))
    while left:
        if left & 1:  # runs of ``have`` characters that start where the result's runs end
            size = len(codes) - done - have + 1
            part = hashes[done:done + size]
            result = part if result is None else result[:size] * factor + part
            done += have
        left >>= 1
        if left:
            hashes = (hashes[:-have] * factor ^ hashes[:-have] >> np.uint64(29)) + hashes[have:]
            have *= 2
    return (result * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a text's marks, in text order."""
    if not text:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashes = gram_hashes(codes, gram)
    last = np.uint64(0xFFFFFFFF)
    least = hashes << np.uint64(32) | last - np.arange(len(hashes), dtype=np.uint64)
    window, have = min(window, len(hashes)), 1
    while have < window:  # minima over doubled windows; the last step overlaps
        shift = min(have, window - have)
        least = np.minimum(least[:-shift], least[shift:])
        have += shift
    marks = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (marks >> np.uint64(32)).astype(np.uint32), (last - (marks & last)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared marks over all marks; texts without marks are alike."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(a) + len(b) - shared)


def mark_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """doc_id with the hashes and positions of the text's marks."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [winnow(text, gram, window) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array([m[0] for m in marks], pa.list_(pa.int64())),
                                   pa.array([m[1] for m in marks], pa.list_(pa.int64()))],
                                  ["doc_id", "hashes", "positions"])
    return id_and_text(docs).mapInArrow(mark, "doc_id long, hashes array<long>, positions array<long>")


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Partitions that hold the table in descending order of doc_id, and after each its next row.

    Returns (part, doc_id, text, borrowed).  Each partition is a range of
    doc_id.  The row that opens one is also sent, as borrowed, to the
    partition before it, so texts are shuffled once.  After the last partition
    comes the first one.  Rows without a doc_id come last; rows that share one
    are ordered by their texts.
    """
    rows = id_and_text(docs)
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))  # for the cuts only: it rounds large ids
    size = rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    parts = size // PART_BYTES + 1
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted({*rows.select(place.alias("place")).approxQuantile("place", shares, 0.1 / parts)}) if shares else []
    ranges = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="place", outputCol="range")
    placed = (ranges.transform(rows.withColumn("place", place))
              .select(F.col("range").cast("int").alias("part"), "doc_id", "text"))
    order = Window.orderBy("part")  # one row for each partition
    openers = placed.groupBy("part").agg(F.max("doc_id").alias("opener"))
    lenders = stable(openers.select(F.col("part").alias("lender"), "opener", F.coalesce(
        F.lead("part").over(order), F.min("part").over(order)).alias("borrower")))
    opens = (F.col("part") == F.col("lender")) & F.col("doc_id").eqNullSafe(F.col("opener"))
    lent = (placed.join(F.broadcast(lenders), opens)
            .select(F.col("borrower").alias("part"), "doc_id", "text", F.lit(True).alias("borrowed")))
    return (placed.withColumn("borrowed", F.lit(False)).unionByName(lent)
            .repartitionById(len(cuts or [0.0]) + 1, F.col("part"))
            .sortWithinPartitions("borrowed", F.desc_nulls_last("doc_id"), "text"))


def compare_with_next(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each text, and the text with its second half taken from the next document."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def against(doc_id, text, marks, places, next_text, next_marks):
            half = len(text) // 2
            edited = text[:len(text) - half] + next_text[:half]
            edited_marks = winnow(edited, gram, window)[0]
            return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                    marks.astype(">u4").tobytes().hex(), edited_marks.astype(">u4").tobytes().hex(),
                    likeness(marks, edited_marks), likeness(marks, next_marks), places)

        before, closed = None, False
        for batch in batches:
            for run in runs(batch):
                rows = []
                for doc_id, text, borrowed in zip(*[run.column(c).to_pylist() for c in ("doc_id", "text", "borrowed")]):
                    if closed:
                        break
                    marks, places = winnow(text, gram, window)
                    if before:
                        rows.append(against(*before, text, marks))
                    before, closed = (doc_id, text, marks, places), borrowed
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                                      zip(zip(*rows), COMPARED.types)], schema=COMPARED)
    return in_order_with_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, positions array<long>")


#: ``positions`` has the place in the text of each mark of its fingerprint.
COMPARED = pa.schema({"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(),
                      "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(),
                      "near_next": pa.float64(), "positions": pa.list_(pa.int64())})


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to those of an edited copy and of the next document."""
    return compare_with_next(read_texts(spark, data_dir))
