"""Language-model scores from word counts held in a log-frequency Bloom filter.

Counts of words and word pairs are quantised to levels that grow by a constant
factor.  A gram of level q enters the filter q times, as (gram, 1) to
(gram, q), so its level is found by probing (gram, 1), (gram, 2), ... until a
probe fails.  Counts are never underestimated by more than a level, and
overestimated only by a false positive.

The probability of a word after another is
(pair count + w * word probability) / (count of the first + w), where w is
WEIGHT times the first word's count to the power of SPREAD, as frequent words
have more words after them.  The counts come from the filter, with the lower end of the pair's level above and the upper end of the first word's
level below, so that the sum over all words stays at most one.  A text ends
with an end token, which is also what comes before its first word.

Grams are dealt by hash into blocks of similar size, and each block is built by
one task.  Blocks are broadcast in segments of at most ``SEGMENT_BYTES``, and a
scoring task holds one segment at a time, so memory doesn't grow with the
corpus.  Words are told apart by 64-bit hashes.  Missing texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.texts import as_bytes, id_and_text, read_texts, remainder_of_id, runs
from redeemkit.session import stable

#: Growth from one level of counts to the next; small counts are exact.
LEVEL_GROWTH = 1.25
BITS_PER_ENTRY, PROBES = 10, 7
#: Pseudo-count of the word probabilities in those of pairs, for a first word seen once; its growth.
WEIGHT, SPREAD = 3.0, 0.9
#: Text counted into one block, and blocks broadcast together.
BLOCK_BYTES, SEGMENT_BYTES = 16 << 20, 48 << 20
#: Tokens that a task works on at a time.
TOKENS = 4_000_000

MIX = np.uint64(0x9E3779B97F4A7C15)
END = xxhash.xxh64_intdigest(b"\n")


def count_levels(growth: float = LEVEL_GROWTH) -> np.ndarray:
    """The least count of each level."""
    levels = [1]
    while levels[-1] < 1 << 50:
        levels.append(max(levels[-1] + 1, int(levels[-1] * growth)))
    return np.array(levels)


LEVELS = count_levels()


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    keys = (keys ^ np.uint64(salt * 0xD1B54A32D192ED03 & 2**64 - 1)) * MIX
    return (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, end tokens included, and the number of tokens of each text."""
    digest, parts, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.lower().split()
        parts += map(digest, words)
        parts.append(END)
        sizes.append(len(words) + 1)
    return np.array(parts, np.uint64), np.array(sizes, np.int64)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; texts follow each other, so an end comes first."""
    before = np.concatenate(([np.uint64(END)], tokens[:-1]))
    return mixed(before, 1) + tokens * MIX


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks are ranges of the hash, so that tables of consecutive blocks stay in order."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def bit_places(keys: np.ndarray, level: np.ndarray | int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit that a probe of (key, level) tests, among ``bits`` bits."""
    salted = keys + np.asarray(level, np.uint64) * np.uint64(0x2545F4914F6CDD1D)
    return (mixed(salted, probe + 2) >> np.uint64(32)) * np.asarray(bits, np.uint64) >> np.uint64(32)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A Bloom filter with one entry for each level of each key; it is a whole number of bytes."""
    levels = np.searchsorted(LEVELS, counts, side="right")
    size = max(8, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8)
    bits = np.zeros(size, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        for probe in range(PROBES):
            bits[bit_places(keys, level, probe, size)] = 1
    return np.packbits(bits).tobytes()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Totals(NamedTuple):
    tokens: int
    words: int
    #: The sum of all words' counts as the filter tells them.
    filtered: float


class Segment(NamedTuple):
    """Consecutive blocks of the filter, and of the exact word counts."""

    first: int
    sizes: list[int]
    bits: bytes
    words: bytes
    counts: bytes

    def levels(self, keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The level of each key, by probing level after level until a probe fails."""
        sizes = np.array(self.sizes, np.uint64)
        starts = np.concatenate(([np.uint64(0)], np.cumsum(sizes)[:-1]))[blocks - self.first]
        sizes, bits = sizes[blocks - self.first] * np.uint64(8), np.frombuffer(self.bits, np.uint8)
        found, alive, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(alive):
            level += 1
            for probe in range(PROBES):
                place = bit_places(keys[alive], level, probe, sizes[alive])
                byte = bits[starts[alive] + (place >> np.uint64(3))]
                alive = alive[(byte >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1]
            found[alive] = level
        return found

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        words, counts = np.frombuffer(self.words, np.uint64), np.frombuffer(self.counts, np.int64)
        if not len(words):
            return np.zeros(len(tokens), np.int64)
        place = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
        return np.where(words[place] == tokens, counts[place], 0)


def gram_counts(docs: DataFrame, blocks: int) -> DataFrame:
    """Counts of words and pairs in each task, packed by block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
            for pairs, keys in ((False, tokens), (True, pair_hashes(tokens))):
                keys, counts = np.unique(keys, return_counts=True)
                edges = np.searchsorted(block_of(keys, blocks), np.arange(blocks + 1))
                for block in np.flatnonzero(np.diff(edges)).tolist():
                    part = slice(edges[block], edges[block + 1])
                    once = counts[part] == 1
                    yield pa.record_batch([pa.array([block], pa.int32()), pa.array([pairs]),
                                           pa.array([keys[part][once].tobytes()]),
                                           pa.array([keys[part][~once].tobytes()]),
                                           pa.array([counts[part][~once].astype(np.int64).tobytes()])],
                                          ["block", "pairs", "once", "keys", "counts"])
        waiting: list[np.ndarray] = []
        for batch in batches:
            for run in runs(batch):
                waiting.append(token_hashes(as_bytes(run.column("text")))[0])
                if sum(map(len, waiting)) > TOKENS:
                    yield from packed(np.concatenate(waiting))
                    waiting = []
        if waiting:
            yield from packed(np.concatenate(waiting))
    return docs.select("text").mapInArrow(
        count, "block int, pairs boolean, once binary, keys binary, counts binary")


def train_filter(docs: DataFrame) -> DataFrame:
    """One row for each block: its filter, its exact word counts and its totals."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size) // BLOCK_BYTES + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: dict[bool, list] = {False: [], True: []}
        counts: dict[bool, list] = {False: [], True: []}
        block = None
        for batch in batches:
            for row in batch.to_pylist():
                block, once = row["block"], np.frombuffer(row["once"], np.uint64)
                keys[row["pairs"]] += [once, np.frombuffer(row["keys"], np.uint64)]
                counts[row["pairs"]] += [np.ones(len(once), np.int64), np.frombuffer(row["counts"], np.int64)]
        if block is None:
            return
        none = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        words, word_counts = summed(np.concatenate(keys[False] or none[0]), np.concatenate(counts[False] or none[1]))
        pairs, pair_counts = summed(np.concatenate(keys[True] or none[0]), np.concatenate(counts[True] or none[1]))
        bits = build_filter(np.concatenate((words, pairs)), np.concatenate((word_counts, pair_counts)))
        filtered = LEVELS[np.searchsorted(LEVELS, word_counts, side="right") - 1].sum() if len(words) else 0
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([bits]), pa.array([words.tobytes()]),
                               pa.array([word_counts.tobytes()]), pa.array([int(word_counts.sum())]),
                               pa.array([len(words)]), pa.array([float(filtered)])],
                              ["block", "bits", "words", "counts", "tokens", "n_words", "filtered"])
    return (gram_counts(docs, blocks).repartitionById(blocks, F.col("block")).mapInArrow(
        build, "block int, bits binary, words binary, counts binary, tokens long, n_words long, filtered double"))


def broadcast_segments(blocks: DataFrame, total: int) -> list[Broadcast]:
    """Broadcast the model in segments of bounded size; the driver holds one at a time."""
    sizes = {r["block"]: r["size"] for r in blocks.select("block", (
        F.octet_length("bits") + F.octet_length("words") + F.octet_length("counts")).alias("size")).collect()}
    segments, first = [], 0
    while first < total:
        last, size = first + 1, sizes.get(first, 0)
        while last < total and size + sizes.get(last, 0) <= SEGMENT_BYTES:
            size += sizes.get(last, 0)
            last += 1
        rows = {r["block"]: r for r in blocks.where(F.col("block").between(first, last - 1)).collect()}
        part = [rows.get(i, {"bits": b"\0", "words": b"", "counts": b""}) for i in range(first, last)]
        segments.append(blocks.sparkSession.sparkContext.broadcast(Segment(
            first, [len(r["bits"]) for r in part], *(b"".join([bytes(r[c]) for r in part])
                                                   for c in ("bits", "words", "counts")))))
        first = last
    return segments


def read_once(segment: Broadcast) -> Segment:
    """The value of a broadcast, without keeping it in the worker's memory afterwards."""
    value = segment.value
    segment.__dict__.pop("_value", None)
    return value


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each document.

    Scores are log10 probabilities of the whole text: ``base_score`` by single
    words with half a count added to each, ``score`` by the filter's pairs.
    """
    model = stable(train_filter(id_and_text(training)))
    sums = model.agg(F.sum("tokens"), F.sum("n_words"), F.sum("filtered"), F.max("block")).first()
    totals = Totals(sums[0] or 0, sums[1] or 0, sums[2] or 0.0)
    size = id_and_text(training).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size) // BLOCK_BYTES + 1
    segments = broadcast_segments(model, blocks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(ids: list[pa.Array], tokens: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
            pairs = pair_hashes(tokens)
            word_block, pair_block = block_of(tokens, blocks), block_of(pairs, blocks)
            exact = np.zeros(len(tokens), np.int64)
            word_level, pair_level = np.zeros(len(tokens), np.uint8), np.zeros(len(tokens), np.uint8)
            for segment in map(read_once, segments):
                last = segment.first + len(segment.sizes)
                here = np.flatnonzero((word_block >= segment.first) & (word_block < last))
                distinct, back = np.unique(tokens[here], return_inverse=True)
                exact[here] = segment.exact(distinct)[back]
                word_level[here] = segment.levels(distinct, block_of(distinct, blocks))[back]
                here = np.flatnonzero((pair_block >= segment.first) & (pair_block < last))
                pair_level[here] = segment.levels(pairs[here], pair_block[here])
            least = np.concatenate(([0], LEVELS))
            unseen = 0.5 * (totals.words + 1)
            word = (least[word_level] + 0.5) / (totals.filtered + unseen)
            before = np.concatenate(([np.uint8(0)], word_level[:-1]))
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            before[starts] = word_level[starts[1] - 1] if len(starts) > 1 else word_level[-1]
            most = np.where(before > 0, LEVELS[before] - 1, 0)
            pair = np.minimum(least[pair_level], most)
            weight = WEIGHT * np.maximum(most, 1) ** SPREAD
            logs = np.log10((pair + weight * word) / (most + weight))
            base = np.log10((exact + 0.5) / (totals.tokens + unseen))
            return pa.record_batch(
                [pa.concat_arrays(ids), pa.array(sizes), pa.array(np.add.reduceat((exact > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(sizes), totals.tokens)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(logs, starts))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        ids, tokens, sizes = [], [], []
        for batch in batches:
            for run in runs(batch):
                found, lengths = token_hashes(as_bytes(run.column("text")))
                ids.append(run.column("doc_id"))
                tokens.append(found)
                sizes.append(lengths)
                if sum(map(len, tokens)) > TOKENS:
                    yield scored(ids, np.concatenate(tokens), np.concatenate(sizes))
                    ids, tokens, sizes = [], [], []
        if ids:
            yield scored(ids, np.concatenate(tokens), np.concatenate(sizes))
    return id_and_text(docs).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document; a fifth of the ids is held out from the counts."""
    docs = read_texts(spark, data_dir)
    held_out = remainder_of_id(5) == 1
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
