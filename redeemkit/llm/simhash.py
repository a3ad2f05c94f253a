"""Near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing.

A fingerprint is cut into ``SEGMENTS`` segments.  Two fingerprints at most
``MAX_BITS`` bits apart must have a segment in which they differ by few bits,
so each fingerprint is entered under its own segment values and under those
of the small Hamming ball around them.  Fingerprints that meet in a table
entry are compared in full.  Copies share one fingerprint and take part once.

Words are runs of anything but ASCII white space, after lower-casing A-Z.  A
text with fewer words than a shingle is one shingle; a text without words has
fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.components import connected_components
from redeemkit.llm.texts import as_bytes, id_and_text, read_texts
from redeemkit.session import stable

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
SEED = 42
#: Up to this size the members of a table entry are compared pair by pair.
SMALL_ENTRY = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-shingle_words] + 1))
        shingles = [joined[i:j] for i, j in zip(starts.tolist(), ends[shingle_words - 1:].tolist())]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    packed = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(packed.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of each document's whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in as_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(values, pa.int64())],
                                  ["doc_id", "fingerprint"])
    return id_and_text(docs).mapInArrow(compute, "doc_id long, fingerprint long")


def table_entries(max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> Column:
    """The table entries of column ``fingerprint``, as an array of numbers.

    With max_bits = segments * radius + rest, a pair within max_bits agrees up
    to ``radius`` bits in one of the first rest + 1 segments or up to
    ``radius - 1`` in one of the others.  Radii 0 and 1 are supported.  Of two
    values one bit apart only the smaller one enters the other's entry.
    """
    radius, rest = divmod(max_bits, segments)
    if radius > 1 or (radius == 1 and segments > 64):
        raise ValueError("choose more segments: at most one bit may differ within a segment")
    edges = [64 * i // segments for i in range(segments + 1)]
    entries: list[Column] = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        if high - low > 56:
            raise ValueError("a segment and its number must fit into 64 bits")
        own = radius if i <= rest else radius - 1
        if own < 0:
            continue
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        tag = F.lit(i << (high - low))
        entries.append(value.bitwiseOR(tag))
        if own == 1:
            entries += [F.when(value.bitwiseAND(F.lit(1 << b)) == 0,
                               value.bitwiseOR(F.lit(1 << b)).bitwiseOR(tag))
                        for b in range(high - low)]
    return F.array_compact(F.array(*entries))


def _spanning_links(members: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect what is connected among ``members``, fewer than one for each member."""
    links, left = [], members
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links.append(np.stack([np.full(len(found), at), found], axis=1))
                queue.extend(found)
                left = left[~near]
    return links


def entry_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among fingerprints that share a table entry; ``keys`` must be sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    links = []
    small = np.repeat(sizes <= SMALL_ENTRY, sizes)
    k, v = keys[small], values[small]
    for gap in range(1, SMALL_ENTRY):
        hit = (k[gap:] == k[:-gap]) & (np.bitwise_count(v[gap:] ^ v[:-gap]) <= max_bits)
        links.append(np.stack([v[:-gap][hit], v[gap:][hit]], axis=1))
    for start, size in zip(starts[sizes > SMALL_ENTRY], sizes[sizes > SMALL_ENTRY]):
        links += _spanning_links(values[start:start + size], max_bits)
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` of each other."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys, values):
            pairs = entry_links(keys, values, max_bits).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        open_keys, open_values = [], []
        for batch in batches:
            keys = batch.column("entry").to_numpy()
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last entry may go on in the next batch
            if last or (open_keys and open_keys[-1][-1] != keys[0]):
                yield out(np.concatenate([*open_keys, keys[:last]]),
                          np.concatenate([*open_values, values[:last]]))
                open_keys, open_values = [], []
            open_keys.append(keys[last:])
            open_values.append(values[last:])
        if open_keys:
            yield out(np.concatenate(open_keys), np.concatenate(open_values))

    entries = distinct.select("fingerprint", F.explode(table_entries(max_bits, segments)).alias("entry"))
    return (entries.repartition("entry").sortWithinPartitions("entry")
            .mapInArrow(link, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """doc_id, fingerprint and the smallest doc_id that links can reach (component_id)."""
    marked = stable(fingerprints(docs, shingle_words))
    groups = stable(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(groups.select("fingerprint"), max_bits, segments))
    rooted = (groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    # Stored first, so that the join may split a partition with a very large class.
    smallest = stable(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that have a near copy with a smaller doc_id in their class.

    Rows without a doc_id stay; rows that repeat a doc_id stay or go together.
    """
    later = (near_duplicate_classes(docs, shingle_words, max_bits)
             .groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
             .where("doc_id <> component_id").select(F.col("doc_id").alias("later_id")))
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate class of each document."""
    classes = near_duplicate_classes(read_texts(spark, data_dir))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
