"""Language identification by prediction by partial matching.

For each language a tree of byte contexts holds what followed up to
``DEPTH`` bytes in its texts.  A byte's probability comes from the longest
context that the tree has.  If the byte never followed there, the context's
escape probability is paid and the next shorter one asks, without the bytes
that the longer one would have coded itself.  Below the empty context all
bytes are equally likely.

The counts are frozen once learned, so each context's code lengths are worked
out beforehand, and a text's exact code length in every language is a sum of
table entries.  The language that needs the fewest bits is predicted.

Bytes are folded to ``SYMBOLS`` symbols: A-Z as a-z, the other ASCII
characters as one, and the most frequent bytes of other letters as themselves.
Learning uses at most about ``SAMPLE_BYTES`` of text for each language; whole
texts are scored.  Missing texts and those without any letter get ``und`` and
the score 0, as do all texts if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.texts import as_bytes, read_texts, remainder_of_id, runs

DEPTH = 3
SYMBOLS = 64
SAMPLE_BYTES = 8 << 20
#: Contexts of full depth that are kept, the most frequent first; the others end one byte earlier.
CONTEXTS = 30_000
UNKNOWN = "und"


class ContextModel(NamedTuple):
    """``row_of`` maps the last ``DEPTH`` symbols to a row of ``bits``, which has the next symbol's code lengths."""

    languages: list[str]
    symbol_of: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray  # (row * SYMBOLS + symbol, language)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language; every text begins after spaces."""
        sizes = np.array([len(text) + DEPTH for text in texts])
        signs = self.symbol_of[np.frombuffer(b"".join([b" " * DEPTH + text for text in texts]), np.uint8)]
        ends = np.cumsum(sizes)
        out = np.zeros((len(texts), len(self.languages)))
        for first, last, row in zip(ends - sizes, ends, out):
            for at in range(first + DEPTH, last, 1 << 20):  # very long texts in pieces
                stop = min(at + (1 << 20), last)
                key = signs[at - DEPTH:stop - DEPTH].astype(np.int32)
                for back in range(DEPTH - 1, 0, -1):
                    key = key * SYMBOLS + signs[at - back:stop - back]
                seen = np.bincount(self.row_of[key] * SYMBOLS + signs[at:stop], minlength=0) if stop - at > 1 << 18 else None
                row += (seen @ self.bits[:len(seen)] if seen is not None
                        else self.bits[self.row_of[key] * SYMBOLS + signs[at:stop]].sum(0, dtype=np.float64))
        return out


def symbol_table(counts: np.ndarray) -> np.ndarray:
    """The symbol of each byte, given how often each byte occurs."""
    table = np.zeros(256, np.uint8)
    for letter in range(26):
        table[[65 + letter, 97 + letter]] = letter + 1
    others = np.argsort(-counts[128:], kind="stable") + 128
    free = SYMBOLS - 28
    table[128:] = SYMBOLS - 1
    table[others[:free]] = np.arange(27, 27 + free)
    return table


def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after contexts with these symbol counts, given those after the next shorter contexts.

    Of n symbols seen, d different ones, each has its count over n + d.  The
    escape's d / (n + d) is shared by the others as they share the shorter context.
    """
    n, d = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    rest = np.where(counts > 0, 0, shorter)
    share = rest / np.maximum(rest.sum(-1, keepdims=True), 1e-300)
    full = d == counts.shape[-1]  # nothing is left to escape to
    seen = counts / np.maximum(n + np.where(full, 0, d), 1)
    return np.where(n > 0, seen + np.where(full, 0, d) / np.maximum(n + d, 1) * share, shorter)


def build_model(languages: list[str], symbol_of: np.ndarray, keys: np.ndarray, language: np.ndarray,
                counts: np.ndarray) -> ContextModel:
    """The model from counts of ``DEPTH + 1`` symbols in a row, by language.

    A key has its symbols as digits to the base ``SYMBOLS``, the last one lowest.
    """
    size = SYMBOLS ** DEPTH
    total = np.bincount(keys // SYMBOLS, counts, size)
    kept = np.sort(np.argsort(-total, kind="stable")[:min(CONTEXTS, int((total > 0).sum()))])
    shorter = SYMBOLS ** (DEPTH - 1)
    row_of = (np.arange(size) % shorter).astype(np.int32)
    row_of[kept] = shorter + np.arange(len(kept))
    bits = np.empty(((shorter + len(kept)) * SYMBOLS, len(languages)), np.float32)
    for number in range(len(languages)):
        own = language == number
        key, n = keys[own], counts[own]
        likely = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for depth in range(DEPTH):
            grams = np.bincount(key % SYMBOLS ** (depth + 1), n, SYMBOLS ** (depth + 1)).reshape(-1, SYMBOLS)
            likely = _with_escape(grams, np.tile(likely, (len(grams) // len(likely), 1)))
        place = row_of[key // SYMBOLS]
        deep = place >= shorter
        grams = np.bincount((place[deep] - shorter) * SYMBOLS + key[deep] % SYMBOLS, n[deep],
                            len(kept) * SYMBOLS).reshape(-1, SYMBOLS)
        longest = _with_escape(grams, likely[kept % shorter])
        bits[:, number] = -np.log2(np.concatenate((likely, longest)).ravel())
    return ContextModel(languages, symbol_of, row_of, bits)


def learn_languages(docs: DataFrame, most_bytes: int = SAMPLE_BYTES) -> ContextModel | None:
    """Learn from documents (doc_id, text, lang) of known language, or return None without any.

    Documents are drawn by a hash, so that each language has about ``most_bytes`` of text.
    """
    known = docs.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = {row["lang"]: row["size"] for row in
             known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, most_bytes / sizes[name]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(draw < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = np.zeros(256, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column("text")):
                bytes_of += np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        yield pa.record_batch([pa.array(range(256)), pa.array(bytes_of)], ["byte", "n"])

    found = sample.select("text").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(256)
    for row in found:
        counts[row["byte"]] = row["n"]
    symbol_of = symbol_table(counts)
    number_of = {name: number for number, name in enumerate(languages)}

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text, lang in zip(as_bytes(batch.column("text")), batch.column("lang").to_pylist()):
                signs = symbol_of[np.frombuffer(b" " * DEPTH + text, np.uint8)].astype(np.int64)
                key = np.full(len(text), number_of[lang])
                for back in range(DEPTH, -1, -1):
                    key = key * SYMBOLS + signs[DEPTH - back:len(signs) - back]
                parts.append(key)
            keys, n = np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.record_batch([pa.array(keys), pa.array(n)], ["key", "n"])

    table = sample.select("text", "lang").mapInArrow(grams, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, n = table["key"].to_numpy(), table["n"].to_numpy()
    size = SYMBOLS ** (DEPTH + 1)
    return build_model(languages, symbol_of, keys % size, keys // size, n)


def identify_languages(docs: DataFrame, model: ContextModel | None) -> DataFrame:
    """(doc_id, lang_pred, score): each text's language and how likely it is against the others, from 0 to 1."""
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.select("doc_id", F.when(letters, F.col("text")).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContextModel(*shared.value)
        names = np.array(model.languages, object)
        for batch in batches:
            for part in runs(batch):
                bits = model.code_lengths(as_bytes(part.column("text")))
                best = bits.argmin(1)
                score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                known = part.column("text").is_valid().to_numpy(zero_copy_only=False)
                yield pa.record_batch([part.column("doc_id"), pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                                       pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a third of the ids is never learned from."""
    docs = read_texts(spark, data_dir)
    model = learn_languages(docs.where(remainder_of_id(3) != 1))
    return identify_languages(docs, model).select(
        "doc_id", (remainder_of_id(3) == 1).alias("held_out"), "lang_pred", "score")
