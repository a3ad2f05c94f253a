"""A quality classifier for documents: ordinal regression on hashed text.

Ratings are grades 0 < 1 < ... < K.  One weight vector is shared by all grades
and ordered thresholds divide its score, so that
P(grade >= k) = sigmoid(weights . features - threshold[k]).  The features are
hashed shares of what words look like (letters by case, digits, marks), and of
words that repeat, so that a text is judged by its form in any language.  Long
words, such as encoded data, count as several: one for each ``WORD_BYTES``.

The model is fitted on at most ``SAMPLE`` rated documents; every document is
scored on its whole text.  Missing and empty texts have no features and get
the grade that the thresholds alone give.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.texts import as_bytes, id_and_text, read_texts

DIMENSIONS = 1024
#: Rated documents that the model is fitted on, at most.
SAMPLE = 10_000
#: Documents are kept when P(grade >= 1) is at least this.
KEEP_FROM = 0.5

#: Longer words are cut into pieces of this size, each with a shape of its own.
WORD_BYTES = 64

SHAPES = bytes.maketrans(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ123456789" + bytes(range(128, 256)),
                         b"a" * 26 + b"A" * 26 + b"0" * 9 + b"a" * 128)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one column each."""
        return 1 / (1 + np.exp(-np.clip(
            (features @ self.weights).astype(float)[:, None] - self.thresholds, -50, 50)))


def shape_of(word: bytes) -> bytes:
    """A word's look: runs of letters by case and of digits in one sign each, marks as they are."""
    shape = word.translate(SHAPES)
    out = bytearray()
    for sign in shape:
        if not out or out[-1] != sign:
            out.append(sign)
    return bytes(out)


def hashed_features(texts: list[bytes], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row per text: square roots of the shares of its words' hashed shapes."""
    known: dict[bytes, int] = {}
    again = xxhash.xxh64_intdigest(b"again") % dimensions
    rows = np.zeros((len(texts), dimensions), np.float32)
    for i, text in enumerate(texts):
        words = text.split()
        if not words:
            continue
        if max(map(len, words)) > WORD_BYTES:
            words = [word[at:at + WORD_BYTES] for word in words for at in range(0, len(word), WORD_BYTES)]
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(shape_of(word)) % dimensions
        places = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        rows[i] = np.bincount(places, minlength=dimensions)
        rows[i, again] += len(words) - len(set(words))
        rows[i] = np.sqrt(rows[i] / len(words))
        if len(known) > 200_000:
            known.clear()
    return rows


def fit_ordinal(features: np.ndarray, grades: np.ndarray, penalty: float = 1e-4,
                steps: int = 400) -> OrdinalModel:
    """Maximum likelihood of the cumulative logits, by accelerated gradient steps.

    With grades 0..K, row i counts as K yes/no questions "is it at least k?".
    The gaps between thresholds are kept at zero or more.
    """
    top = max(int(grades.max(initial=0)), 1)
    asked = (grades[:, None] >= np.arange(1, top + 1)).astype(np.float32)
    share = np.clip(asked.mean(axis=0), 1e-3, 1 - 1e-3) if len(grades) else np.full(top, 0.5)
    weights, thresholds = np.zeros(features.shape[1], np.float32), np.log(1 / share - 1)
    if not len(grades):
        return OrdinalModel(weights, thresholds)
    ahead, ahead_thresholds = weights.copy(), thresholds.copy()
    rate = 4 / (top * (1 + float(np.square(features).sum(axis=1).max())))
    for step in range(steps):
        error = (OrdinalModel(ahead, ahead_thresholds).tails(features) - asked) / len(grades)
        error = error.astype(np.float32)
        new = ahead - rate * (features.T @ error.sum(axis=1) + penalty * ahead)
        new_thresholds = np.maximum.accumulate(ahead_thresholds + rate * error.sum(axis=0))
        pull = step / (step + 3)
        ahead = (new + pull * (new - weights)).astype(np.float32)
        ahead_thresholds = new_thresholds + pull * (new_thresholds - thresholds)
        weights, thresholds = new.astype(np.float32), new_thresholds
    return OrdinalModel(weights, thresholds)


def rated_sample(docs: DataFrame, ratings: DataFrame, rating: str, most: int = SAMPLE) -> DataFrame:
    """At most about ``most`` rated documents, chosen by a hash of their id: (text, grade)."""
    ratings = ratings.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col(rating).cast("int").alias("grade")).dropna().dropDuplicates(["doc_id"])
    one_in = -(-ratings.count() // most) or 1
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).limit(2 * most)
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "grade")


def train_quality_model(docs: DataFrame, ratings: DataFrame, rating: str = "quality",
                        dimensions: int = DIMENSIONS, most: int = SAMPLE) -> OrdinalModel:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = hashed_features(as_bytes(batch.column("text")), dimensions)
            yield pa.record_batch([batch.column("grade"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                  ["grade", "features"])
    rows = (rated_sample(docs, ratings, rating, most)
            .mapInArrow(features, "grade int, features binary").collect())
    matrix = np.frombuffer(b"".join([r["features"] for r in rows]), np.float32).reshape(-1, dimensions)
    return fit_ordinal(matrix, np.array([r["grade"] for r in rows], np.int64))


def score_quality(docs: DataFrame, model: OrdinalModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """doc_id, expected grade, P(grade >= 1) and whether the document is kept."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                tails = model.tails(hashed_features(as_bytes(part.column("text")), len(model.weights)))
                yield pa.record_batch([part.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, 0]),
                                       pa.array(tails[:, 0] >= keep_from)],
                                      ["doc_id", "expected_grade", "p_at_least_1", "kept"])
    return id_and_text(docs).mapInArrow(
        score, "doc_id long, expected_grade double, p_at_least_1 double, kept boolean")


def keep_good_documents(docs: DataFrame, model: OrdinalModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that the model keeps, all columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                tails = model.tails(hashed_features(as_bytes(part.column(at)), len(model.weights)))
                yield part.filter(pa.array(tails[:, 0] >= keep_from))
    return docs.mapInArrow(keep, docs.schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document and whether it is good enough to train on."""
    docs = read_texts(spark, data_dir)
    return score_quality(docs, train_quality_model(docs, read_texts(spark, data_dir, "labels")))
