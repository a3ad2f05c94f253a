"""Alignment of two tokenizers' tokens over the same text.

A text is encoded by a byte-level vocabulary (A) and by a piece vocabulary
(B).  Where tokens of both end at the same byte, the text is cut; the tokens
between two cuts are a group.  Groups are the connected components of the
tokens that overlap, found by pointer jumping: every token points to the
farthest token to its right that it overlaps, and all pointers are then
replaced by their targets' pointers until each shows its component's last
token.

The last tokens of a group end together and are linked.  Of two linked tokens
one spells the end of the other, so there are no more kinds of links than the
tokens of both vocabularies have endings.  Their counts over all documents
therefore fit into each task, however many documents there are.

Texts that are missing or empty, or that a tokenizer changes, have no tokens.
Special tokens' names inside texts are ordinary text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.bpe import byte_symbols
from redeemkit.llm.texts import id_and_text, read_texts, runs
from redeemkit.session import stable

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text encoded together; a token takes about a hundred bytes while it is worked on.
TEXT_TOGETHER = 1 << 20
#: Bytes of links that are counted together before they are merged with earlier counts.
COUNTED_TOGETHER = 16 << 20


class Vocabulary(NamedTuple):
    """An encoder, and the bytes that each token id stands for."""

    encoder: tiktoken.Encoding | sentencepiece.SentencePieceProcessor
    spelled: list[bytes]
    sizes: np.ndarray


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _vocabulary(encoder, spelled: list[bytes]) -> Vocabulary:
    return Vocabulary(encoder, spelled, np.fromiter(map(len, spelled), np.int64, len(spelled)))


@lru_cache(maxsize=2)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer file, whose token ids are also the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    byte_of = {symbol: value for value, symbol in enumerate(byte_symbols())}
    ranks = {bytes([byte_of[symbol] for symbol in token]): number
             for token, number in content["model"]["vocab"].items() if token not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        spelled[number] = token
    return _vocabulary(tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), spelled)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A piece model; it marks a space by U+2581 and falls back to single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(number) for number in range(model.vocab_size())]
    return _vocabulary(model, [bytes([int(piece[3:5], 16)]) if model.is_byte(number)
                               else piece.replace("▁", " ").encode() for number, piece in enumerate(pieces)])


class Alignment(NamedTuple):
    """Tokens of several texts, one after the other, and the group of each token."""

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray  # tokens of each text
    b_counts: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray


def group_tokens(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of two token sequences over the same bytes, given the tokens' sizes.

    Tokens have at least one byte.  A token of A points to the token of B that
    holds its last byte, and the other way round; a token of B that ends with
    one of A is its component's last and points to itself.
    """
    if not len(a_sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    of_a = np.searchsorted(b_ends, a_ends) + len(a_ends)
    of_b = np.searchsorted(a_ends, b_ends)
    last = a_ends[of_b] == b_ends
    own = np.arange(len(b_ends)) + len(a_ends)
    pointer = np.concatenate((of_a, np.where(last, own, of_b)))
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            break
        pointer = farther
    number = np.cumsum(last) - 1
    groups = number[pointer - len(a_ends)]
    return groups[:len(a_ends)], groups[len(a_ends):]


def align(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> Alignment:
    """Encode texts, each with a space before it, by both vocabularies and group their tokens."""
    pieces = b.encoder.encode([text or "" for text in texts], num_threads=1)
    kept: list[tuple[list[int], list[int]]] = []
    for text, b_ids in zip(texts, pieces):
        a_ids = a.encoder.encode_ordinary(f" {text}") if text else []
        spelled = f" {text}".encode() if text else b""
        same = (b"".join(map(a.spelled.__getitem__, a_ids)) == spelled
                and b"".join(map(b.spelled.__getitem__, b_ids)) == spelled)
        kept.append((a_ids, b_ids) if same else ([], []))
    (a_all, a_counts), (b_all, b_counts) = [
        (np.concatenate([np.array(ids[side], np.int64) for ids in kept] or [np.empty(0, np.int64)]),
         np.array([len(ids[side]) for ids in kept], np.int64)) for side in (0, 1)]
    return Alignment(a_all, b_all, a_counts, b_counts, *group_tokens(a.sizes[a_all], b.sizes[b_all]))


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def align_documents(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """doc_id, the token ids by both vocabularies, and the number of each token's group in its text."""
    paths = [given or default for given, default in zip((byte_level, pieces), default_tokenizers())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_vocabulary(paths[0]), piece_vocabulary(paths[1])
        for batch in batches:
            for part in runs(batch, most=TEXT_TOGETHER):
                found = align(part.column("text").to_pylist(), a, b)
                columns = [part.column("doc_id")]
                for ids, groups, counts in ((found.a, found.a_groups, found.a_counts),
                                            (found.b, found.b_groups, found.b_counts)):
                    at = _starts(counts)
                    first = groups[np.minimum(at[:-1], max(len(groups) - 1, 0))] if len(groups) else np.zeros(len(counts), int)
                    offsets = pa.array(at, pa.int32())
                    columns += [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                                pa.ListArray.from_arrays(offsets, pa.array(groups - np.repeat(first, counts), pa.int32()))]
                yield pa.record_batch(columns, ["doc_id", "a_ids", "a_groups", "b_ids", "b_groups"])
    return id_and_text(docs).mapInArrow(
        run, "doc_id long, a_ids array<int>, a_groups array<int>, b_ids array<int>, b_groups array<int>")


def groups_as_text(found: Alignment, names: tuple[np.ndarray, ...]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, ids in text order.

    ``names`` has each id of A with a comma and with a bar after it, then each
    id of B with a comma and with a semicolon.
    """
    a_inner, a_last, b_inner, b_last = names
    ends = [np.append(groups[1:] != groups[:-1], True)[:len(groups)] for groups in (found.a_groups, found.b_groups)]
    signs = np.empty(len(found.a) + len(found.b), object)
    # A token stands behind its own side's earlier tokens and the other side's of earlier groups.
    a_place = np.arange(len(found.a)) + np.searchsorted(found.b_groups, found.a_groups, "left")
    b_place = np.arange(len(found.b)) + np.searchsorted(found.a_groups, found.b_groups, "right")
    signs[a_place] = np.where(ends[0], a_last[found.a], a_inner[found.a])
    signs[b_place] = np.where(ends[1], b_last[found.b], b_inner[found.b])
    at = _starts(found.a_counts + found.b_counts)
    return ["".join(signs[i:j].tolist())[:-1] for i, j in zip(at[:-1].tolist(), at[1:].tolist())]


def _link_rows(docs: DataFrame, paths: list[str]) -> DataFrame:
    """Each document's numbers of tokens and groups, the digest of its groups, and its links.

    A link is its token id of A times the size of vocabulary B plus that of B;
    a text's links are 64- or, where they fit, 32-bit numbers in one value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_vocabulary(paths[0]), piece_vocabulary(paths[1])
        names = tuple(np.array([f"{number}{sign}" for number in range(len(side.sizes))], object)
                      for side, sign in ((a, ","), (a, "|"), (b, ","), (b, ";")))
        width = link_type(a, b)
        for batch in batches:
            for part in runs(batch, most=TEXT_TOGETHER):
                found = align(part.column("text").to_pylist(), a, b)
                a_ends, b_ends = [np.flatnonzero(np.append(groups[1:] != groups[:-1], True)[:len(groups)])
                                  for groups in (found.a_groups, found.b_groups)]
                links = (found.a[a_ends] * len(b.sizes) + found.b[b_ends]).astype(width)
                at = np.searchsorted(b_ends, _starts(found.b_counts))
                digests = [hashlib.sha256(text.encode()).hexdigest() if text else ""
                           for text in groups_as_text(found, names)]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(found.a_counts), pa.array(found.b_counts), pa.array(np.diff(at)),
                     pa.array(digests, pa.string()),
                     pa.array([links[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def link_type(a: Vocabulary, b: Vocabulary) -> type:
    return np.uint32 if len(a.sizes) * len(b.sizes) <= 1 << 32 else np.uint64


def count_links(rows: DataFrame, width: type) -> DataFrame:
    """(link, n): how often each kind of link occurs in column ``links``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts = np.empty(0, width), np.empty(0, np.int64)
        waiting: list[bytes] = []
        size = 0

        def merge() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.frombuffer(b"".join(waiting), width), return_counts=True)
            both, place = np.unique(np.concatenate((kinds, new)), return_inverse=True)
            return both, np.bincount(place, np.concatenate((counts, n)), len(both)).astype(np.int64)

        for batch in batches:
            for links in batch.column("links").to_pylist():
                waiting.append(links)
                size += len(links)
                if size > COUNTED_TOGETHER:
                    kinds, counts = merge()
                    waiting.clear()
                    size = 0
        kinds, counts = merge()
        for at in range(0, len(kinds), 50_000):
            yield pa.record_batch([pa.array(kinds[at:at + 50_000].astype(np.int64)), pa.array(counts[at:at + 50_000])],
                                  ["link", "n"])
    return (rows.select("links").mapInArrow(run, "link long, n long")
            .groupBy("link").agg(F.sum("n").alias("n")))


def linked_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each document's tokens, groups and links, and how common its links are over all documents.

    ``n_best`` counts the links that are the most frequent ones, ties
    included, of their token of B; ``count_sum`` adds up the links' counts.
    """
    paths = [given or default for given, default in zip((byte_level, pieces), default_tokenizers())]
    a, b = byte_level_vocabulary(paths[0]), piece_vocabulary(paths[1])
    width, b_size = link_type(a, b), len(b.sizes)
    rows = stable(_link_rows(docs, paths))
    table = count_links(rows, width).toArrow()  # bounded by the vocabularies, see above
    kinds, counts = table["link"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(kinds.astype(width))
    kinds, counts = kinds.astype(width)[order], counts[order]
    most = np.zeros(b_size, np.int64)
    np.maximum.at(most, (kinds % b_size).astype(np.int64), counts)
    shared = docs.sparkSession.sparkContext.broadcast((kinds, counts, counts == most[(kinds % b_size).astype(np.int64)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts, best = shared.value
        for batch in batches:
            sums = []
            for links in batch.column("links").to_pylist():
                places = np.searchsorted(kinds, np.frombuffer(links, width))
                sums.append((len(places), int(np.count_nonzero(best[places])), int(counts[places].sum())))
            n_links, n_best, count_sum = [pa.array(column, pa.int64()) for column in zip(*sums)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([*[batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")],
                                   n_links, n_best, count_sum, batch.column("groups_sha256")],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                "count_sum long, groups_sha256 string")


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens by two vocabularies line up."""
    return linked_tokens(read_texts(spark, data_dir))
