"""Packing token sequences into as few fixed-size training sequences as possible.

Only lengths matter for packing, and there are at most ``CAPACITY`` of them.
So the corpus is reduced to a histogram of lengths, which is packed on the
driver in runs of equal bins: first the sets that dominate every alternative
are fixed (Martello-Toth reduction), then best-fit handles what is left.  The
plan's size depends on the number of distinct lengths, not on the number of
documents.  Each piece finds its place by its rank among those of its length.

A document is its ids and one end id.  Missing and empty texts are the end id
alone.  Documents over the capacity are cut into full pieces and a rest.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.llm.bpe import default_tokenizer, word_encoder
from redeemkit.llm.texts import id_and_text, read_texts, runs
from redeemkit.session import stable

CAPACITY = 4096
END_ID = 1


class Run(NamedTuple):
    """Pieces of one length, by rank, go to as many consecutive sequences at one offset."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


class LengthPacker:
    """Packs a histogram of lengths; bins that look the same are handled together."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.ranks: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.runs: list[Run] = []

    def place(self, length: int, pieces: int, first_sequence: int, offset: int) -> None:
        self.runs.append(Run(length, self.ranks[length], pieces, first_sequence, offset))
        self.ranks[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.left[length]

    def fix(self, bins: int, *lengths: int) -> None:
        """Close ``bins`` sequences that hold one piece of each of these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, bins, self.sequences, offset)
            offset += length
        self.sequences += bins

    def reduce(self) -> None:
        """Fix sets that are at least as good as any other set with their longest piece.

        That holds for a piece that nothing fits beside, for two pieces that
        fill a sequence, and, where no two others fit beside a piece, for the
        longest one that does.
        """
        changed = True
        while changed:
            changed = False
            order = sorted(self.left)
            for length in reversed(order[:]):
                while self.left.get(length):
                    room, n = self.capacity - length, self.left[length]
                    others = [x for x in order[:3] if self.left.get(x, 0) > (x == length)]
                    if not others or others[0] > room:
                        self.fix(n if length > room or n == 1 else 1, length)
                    else:
                        best = order[bisect_left(order, room + 1) - 1]
                        if best == length and n == 1:
                            at = bisect_left(order, length)
                            best = order[at - 1] if at else 0
                        two = 2 * others[0] if self.left[others[0]] > 1 + (others[0] == length) else (
                            others[0] + others[1] if len(others) > 1 else self.capacity + 1)
                        if best < 1 or (best != room and two <= room):
                            break
                        # Fixing all at once is safe: the shortest pieces left only get longer.
                        self.fix(n // 2 if best == length else min(n, self.left[best]), length, best)
                    changed = True
                    order = [x for x in order if x in self.left]

    def best_fit(self) -> None:
        """Longest first, each piece into the fullest open sequence that has room for it."""
        rooms: list[int] = []
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def put_back(room: int, first: int, bins: int) -> None:
            if bins and room:
                if not open_runs[room]:
                    insort(rooms, room)
                open_runs[room].append((first, bins))

        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, bins = open_runs[room].pop()
                    if not open_runs[room]:
                        del rooms[at]
                    used = min(n, bins)
                    self.place(length, used, first, self.capacity - room)
                    put_back(room, first + used, bins - used)
                    put_back(room - length, first, used)
                else:
                    each = min(n, self.capacity // length)
                    bins = n // each
                    for i in range(each):
                        self.place(length, bins, self.sequences, i * length)
                    put_back(self.capacity - each * length, self.sequences, bins)
                    self.sequences += bins

    def pack(self) -> list[Run]:
        self.reduce()
        self.best_fit()
        return self.runs


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """The pieces of each document, numbered within their length in each task."""
    path = tokenizer or default_tokenizer()
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for run in runs(batch):
                rows = []
                for doc_id, ids in zip(run.column("doc_id").to_pylist(),
                                       encoder.encode(run.column("text").to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE_TYPES)],
                    PIECE_COLUMNS)
    return id_and_text(docs).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long")


PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Each piece of each document with its sequence and its offset there."""
    spark = docs.sparkSession
    pieces = stable(token_pieces(docs, capacity, tokenizer))
    # Ranks over all tasks: a length held by many pieces is numbered from its counts per task.
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stable(per_task.withColumn("base", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))))
    counts = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = spark.createDataFrame(LengthPacker(counts, capacity).pack(),
                                 "run_length long, first_rank long, pieces long, first_sequence long, run_offset long")
    rank = F.col("base") + F.col("rank_in_task")
    return (pieces.join(bases.drop("pieces"), ["length", "task"])
            .withColumn("rank", rank)
            .join(F.broadcast(plan), (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first_rank"))
                  & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    F.col("run_offset").alias("offset")))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_documents(read_texts(spark, data_dir))
