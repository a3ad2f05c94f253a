"""Hard negatives for vectors, by inner product, from cover trees.

For each anchor its positives are the best-scoring vectors of its own label.
For each positive, the hard negatives are the best vectors of other labels
whose score lies within a window given in percent of the positive's score:
close enough to be hard, far enough not to be positives with a wrong label.

Vectors are dealt into blocks, and each task builds a cover tree over one.  A
further component gives all vectors of a block the same norm, which makes the
order by inner product an order by angle.  Each level of the tree halves the
angle that a node covers, and a node's angle bounds the scores of all vectors
below it.  Anchors visit the tree best bound first: nodes whose scores all lie
outside the window, or below the best found so far, are skipped, and the
vectors of the leaves that remain are scored exactly.  A node that a finer
level would only break into single vectors stays a leaf.

Results are exact.  Vectors of unequal length are compared as if filled up
with zeros.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.session import stable

BLOCK_ROWS = 8_192
#: Anchors that descend a tree together.
TOGETHER = 512
#: Nodes up to this size aren't split.
LEAF_ROWS = 64
#: A level is worth its nodes if they hold at least this many vectors on average.
LEAST_SHARE = 4
POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in percent of the positive's score.
WINDOW = (30, 90)


class Node(NamedTuple):
    """Vectors ``rows`` within ``angle`` of a centre."""

    centre: int
    angle: float
    rows: np.ndarray
    children: list


class CoverTree:
    """A cover tree over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors * vectors).sum(1)
        self.vectors, self.norm = vectors, float(np.sqrt(squares.max(initial=0)))
        lifted = np.c_[vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]
        self.lifted = lifted / (self.norm or 1)
        self.root = self._node(np.arange(len(vectors)))
        waiting = [(self.root, self.root.angle / 2)] if len(vectors) else []
        while waiting:
            node, angle = waiting.pop()
            if len(node.rows) <= LEAF_ROWS or node.angle < 1e-6:
                continue
            node.children.extend(self._split(node.rows, angle))
            waiting += [(child, min(angle, child.angle) / 2) for child in node.children]

    def _node(self, rows: np.ndarray) -> Node:
        """All of ``rows`` around the first of them."""
        if not len(rows):
            return Node(0, 0.0, rows, [])
        cosines = self.lifted[rows] @ self.lifted[rows[0]]
        return Node(int(rows[0]), float(np.arccos(np.clip(cosines.min(), -1, 1))), rows, [])

    def _split(self, rows: np.ndarray, angle: float) -> list[Node]:
        """Cover ``rows`` by nodes of at most ``angle``, each around the first row left over.

        Once that only yields small nodes, the rest stays together in one.
        """
        children, left, least = [], rows, np.cos(angle)
        while len(left):
            near = self.lifted[left] @ self.lifted[left[0]] >= least
            near[0] = True
            children.append(self._node(left[near]))
            left = left[~near]
            if len(children) % 16 == 0 and sum(len(c.rows) for c in children[-16:]) < 16 * LEAST_SHARE and len(left):
                small = [c.rows for c in children if len(c.rows) < LEAST_SHARE]
                children = [c for c in children if len(c.rows) >= LEAST_SHARE]
                rest = self._node(np.sort(np.concatenate([*small, left])))
                return [*children, rest] if children else []
        return children if len(children) > 1 else []

    def bounds(self, node: Node, queries: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of the node's vectors for each query."""
        reach = norms * self.norm
        cosines = np.clip(queries @ self.vectors[node.centre] / np.where(reach > 0, reach, 1), -1, 1)
        angles = np.arccos(cosines)
        slack = 1e-6 * reach + 1e-9
        return (reach * np.cos(np.minimum(angles + node.angle, np.pi)) - slack,
                reach * np.cos(np.maximum(angles - node.angle, 0)) + slack)


class Queries(NamedTuple):
    """Vectors to search for, with scores allowed in hundredths, and whose label must or mustn't match."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray


def best_matches(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, queries: Queries, same_label: bool,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``k`` best allowed vectors for each query, ties by the smaller id."""
    count = len(queries.ids)
    norms = np.sqrt((queries.vectors * queries.vectors).sum(1))
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    worst = np.full(count, -np.inf)  # the k-th best score so far
    waiting, turn = [(-np.inf, 0, tree.root, np.arange(count))], 1
    while waiting:
        _, _, node, who = heapq.heappop(waiting)
        low, high = tree.bounds(node, queries.vectors[who], norms[who])
        open_ = (high >= worst[who]) & (100 * high >= queries.least[who]) & (100 * low <= queries.most[who])
        who = who[open_]
        if not len(who):
            continue
        if node.children:
            for child in node.children:
                best = float(tree.bounds(child, queries.vectors[who], norms[who])[1].max())
                heapq.heappush(waiting, (-best, turn, child, who))
                turn += 1
            continue
        scores = queries.vectors[who] @ tree.vectors[node.rows].T
        allowed = ((labels[node.rows] == queries.labels[who, None]) == same_label)
        allowed &= (100 * scores >= queries.least[who, None]) & (100 * scores <= queries.most[who, None])
        allowed &= ids[node.rows] != queries.ids[who, None]
        scores[~allowed] = -np.inf
        enough = worst[who]
        if len(node.rows) > k:
            enough = np.maximum(enough, np.partition(scores, -k, axis=1)[:, -k])
        at, row = np.nonzero((scores >= enough[:, None]) & allowed)
        query = np.concatenate((found[0], who[at]))
        rows = np.concatenate((found[1], node.rows[row]))
        values = np.concatenate((found[2], scores[at, row]))
        order = np.lexsort((ids[rows], -values, query))
        query, rows, values = query[order], rows[order], values[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        worst[query[last]] = values[last]
        kept = place < k
        found = query[kept], rows[kept], values[kept]
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix, shorter lists filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def search(candidates: DataFrame, queries: DataFrame, blocks: int, width: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, match_id, score): the ``k`` best matches in each block of candidates.

    Every query visits every block, one block to a task.  Rows of ``queries``
    come after the block's own, so that a task holds one tree and a few queries.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        tree, at, ids, labels = None, None, None, None
        for batch in batches:
            blocks_of, is_query = batch.column("block").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks_of[1:] != blocks_of[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                part = batch.slice(start, end - start)
                if at != blocks_of[start]:
                    parts, tree, at = [], None, blocks_of[start]
                if not is_query[start]:
                    parts.append(part)
                    continue
                if not parts:
                    continue
                if tree is None:
                    table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
                    tree = CoverTree(_matrix(table.column("vector"), width))
                for first in range(0, len(part), TOGETHER):
                    group = part.slice(first, TOGETHER)
                    asked = Queries(group.column("vec_id").to_numpy(), group.column("label").to_numpy(),
                                    _matrix(group.column("vector"), width),
                                    group.column("least").to_numpy(), group.column("most").to_numpy())
                    query, row, score = best_matches(tree, ids, labels, asked, same_label, k)
                    yield pa.record_batch([group.column("vec_id").take(pa.array(query)),
                                           group.column("positive_id").take(pa.array(query)),
                                           pa.array(ids[row]), pa.array(score)],
                                          ["anchor_id", "positive_id", "match_id", "score"])

    columns = ["block", "is_query", "vec_id", "label", "vector", "positive_id", "least", "most"]
    nothing = F.lit(None)
    own = candidates.withColumns({"is_query": F.lit(False), "positive_id": nothing.cast("long"),
                                  "least": nothing.cast("double"), "most": nothing.cast("double")})
    sent = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("is_query", F.lit(True))
    return (own.select(columns).unionByName(sent.select(columns)).repartitionById(blocks, F.col("block"))
            .sortWithinPartitions("block", "is_query")
            .mapInArrow(run, "anchor_id long, positive_id long, match_id long, score double"))


def _first(matches: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best matches over all blocks, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "match_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, label, vector) where ``is_anchor`` holds.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Rows with a missing id, label, vector or component, or
    a component that isn't finite, take no part.  Rows that share an anchor's
    id aren't its positives.
    """
    valid = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(valid, F.lit(False)))
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    blocks, width = size["rows"] // BLOCK_ROWS + 1, size["width"] or 0
    candidates = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = rows.where(is_anchor)
    everything = anchors.withColumns({"positive_id": F.lit(None).cast("long"), "least": F.lit(float("-inf")),
                                      "most": F.lit(float("inf"))})
    best = stable(_first(search(candidates, everything, blocks, width, True, positives), ["anchor_id"], positives)
                  .select("anchor_id", F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score")))
    asked = (anchors.join(best, anchors["vec_id"] == best["anchor_id"])
             .withColumns({"least": F.col("positive_score") * window[0], "most": F.col("positive_score") * window[1]}))
    found = _first(search(candidates, asked, blocks, width, False, negatives), ["anchor_id", "positive_id"], negatives)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
