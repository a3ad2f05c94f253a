"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words that occur almost only
in toxic ones.  It is kept as a trie, and intersected with Levenshtein
automata: a state is the set of trie nodes that a word's beginning can have
reached, each with the edits spent.  States are built when first needed, so
each word is read by table look-ups, and most words end after a few letters.
A Python worker keeps them from task to task.

Each hit is judged by the words around it.  Quotation marks, or words of
speech and reference nearby, count as quotation; other hits count as abuse,
more so beside another hit.  A logistic model turns these counts into a score.

At most ``SAMPLE`` labelled documents are used.  Missing and empty texts have
no hits and get the score of a document without any.  Without labelled documents
nothing counts as toxic and all scores are near 0.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm.quality import rated_sample
from redeemkit.llm.texts import id_and_text, read_texts, remainder_of_id, runs

SAMPLE = 20_000
#: Terms in the lexicon at most, the most telling first.
TERMS = 1_000
#: A term occurs in at least so many toxic documents of the sample, and so few others.
LEAST_TOXIC, LARGEST_CLEAN_SHARE = 3, 0.2
#: Words on each side that decide whether a hit is quoted.
CONTEXT = 5
TOXIC_FROM = 0.3
#: Distinct words remembered by a Python worker before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Bytes of text that are taken out of a batch together.
TEXT_TOGETHER = 1 << 20

WORD = re.compile(r"[^\W_]+(?:[*@$0-9][^\W_]+)*")
QUOTES = frozenset('"“”„«»‘‚')
#: Words by which a text reports what others said or explains a word (en, de, fr, es).
REPORTING = frozenset("""said says wrote called quote quoted term word slur sagte schrieb nannte zitat wort begriff
dit écrit appelé citation mot terme dijo escribió llamó cita palabra término""".split())


class Lexicon(NamedTuple):
    """Terms and their log-odds of standing in a toxic document."""

    terms: list[str]
    weights: list[float]


class FuzzyMatcher:
    """Finds the lexicon term closest to a word within an edit for each ``letters_per_edit`` letters."""

    def __init__(self, terms: list[str], letters_per_edit: int = 5, most_edits: int = 2):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        self.allowed: list[int] = [0]  # edits that the longest term below a node may have
        for i, term in enumerate(terms):
            edits, node = min(most_edits, len(term) // letters_per_edit), 0
            self.allowed[0] = max(self.allowed[0], edits)
            for sign in term:
                if sign not in self.children[node]:
                    self.children[node][sign] = len(self.children)
                    self.children.append({})
                    self.term.append(-1)
                    self.allowed.append(0)
                node = self.children[node][sign]
                self.allowed[node] = max(self.allowed[node], edits)
            self.term[node] = i
        self.edits_of = [min(most_edits, len(term) // letters_per_edit) for term in terms]
        self.alphabet = {sign for below in self.children for sign in below}
        self.kinds = most_edits + 1
        self.numbers: dict[bytes, int] = {}
        self.states: list[bytes] = []  # node * kinds + edits for each node, which takes little memory
        self.steps: list[dict[str, int]] = []
        self.matches: list[tuple[int, int]] = []
        self.start = self.number_of({0: 0})
        self.known: dict[str, tuple[int, int]] = {}

    def number_of(self, reached: dict[int, int]) -> int:
        """The state for these nodes and edits, after letters that the word may lack."""
        queue = list(reached)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                if reached[node] + 1 <= self.allowed[child] and reached[node] + 1 < reached.get(child, 99):
                    reached[child] = reached[node] + 1
                    queue.append(child)
        state = array("I", sorted(node * self.kinds + edits for node, edits in reached.items())).tobytes()
        if state not in self.numbers:
            self.numbers[state] = len(self.states) if state else -1
            if state:
                self.states.append(state)
                self.steps.append({})
                ends = [(edits, self.term[node]) for node, edits in reached.items()
                        if self.term[node] >= 0 and edits <= self.edits_of[self.term[node]]]
                self.matches.append(min(ends, default=(-1, -1)))
        return self.numbers[state]

    def step(self, number: int, sign: str) -> int:
        """Read a letter: the same one, another one in its place, or one too many."""
        reached: dict[int, int] = {}
        for packed in array("I", self.states[number]):
            node, edits = divmod(packed, self.kinds)
            moves = [(child, edits + (sign != letter)) for letter, child in self.children[node].items()]
            for child, spent in [*moves, (node, edits + 1)]:
                if spent <= self.allowed[child] and spent < reached.get(child, 99):
                    reached[child] = spent
        return self.number_of(reached)

    def match(self, word: str) -> tuple[int, int]:
        """(edits, number of the closest term), or (-1, -1)."""
        state, steps, alphabet = self.start, self.steps, self.alphabet
        for sign in word:
            if sign not in alphabet:
                sign = ""
            after = steps[state].get(sign)
            if after is None:
                after = steps[state][sign] = self.step(state, sign)
            if after < 0:
                return -1, -1
            state = after
        return self.matches[state]

    def closest(self, words: set[str]) -> dict[str, tuple[int, int]]:
        """The best match within each of these words of a text, among others seen before."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = max((self.match(w) for w in WORD.findall(word.lower())), default=(-1, -1),
                                   key=lambda m: (m[0] >= 0, -m[0]))
        return self.known


@lru_cache(maxsize=1)
def matcher_of(terms: tuple[str, ...]) -> FuzzyMatcher:
    """The matcher of a lexicon, kept in this process for the tasks to come."""
    return FuzzyMatcher(list(terms))


class ToxicityScorer:
    """Features of a text's lexicon hits, and their weights."""

    def __init__(self, lexicon: Lexicon, weights: np.ndarray | None = None):
        self.lexicon, self.weights = lexicon, weights
        self.terms = tuple(lexicon.terms)

    def hits(self, text: str) -> list[tuple[int, int, int]]:
        """(place among the words, edits, term) of each hit."""
        words = text.split()
        known = matcher_of(self.terms).closest(set(words))
        return [(i, *known[word]) for i, word in enumerate(words) if known[word][0] >= 0]

    def features(self, text: str) -> list[float]:
        """1, then sums over distinct terms: exact abuse, misspelled abuse, quoted, and pairs of hits."""
        hits = self.hits(text)
        if not hits:
            return [1.0, 0.0, 0.0, 0.0, 0.0]
        words = text.split()
        sums: dict[tuple[int, int], float] = {}
        near = sum(b[0] - a[0] <= CONTEXT for a, b in zip(hits, hits[1:]))
        for place, edits, term in hits:
            around = words[max(0, place - CONTEXT):place + CONTEXT + 1]
            before, after = "".join(around[:CONTEXT + 1]), "".join(around[CONTEXT:])
            quoted = (bool(QUOTES.intersection(before)) and bool(QUOTES.intersection(after))
                      or not REPORTING.isdisjoint(w.lower().strip(".,:;!?") for w in around))
            kind = 3 if quoted else 2 if edits else 1
            sums[kind, term] = self.lexicon.weights[term]
        total = [0.0, 0.0, 0.0]
        for (kind, _), weight in sums.items():
            total[kind - 1] += weight
        return [1.0, *np.log1p(total).tolist(), float(np.log1p(near))]

    def score(self, texts: list[str]) -> np.ndarray:
        rows = np.array([self.features(text) for text in texts]).reshape(-1, 5)
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -50, 50)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Penalised maximum likelihood by Newton steps; hits can't lower a score."""
    weights = np.zeros(rows.shape[1])
    if not len(rows):
        weights[0] = -50.0
        return weights
    weights[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    ridge = np.diag([1e-3, *[penalty] * (rows.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -50, 50)))
        slope = rows.T @ (labels - p) - ridge @ weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    weights[1:] = np.maximum(weights[1:], 0)
    return weights


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words of documents (text, grade) that occur almost only where grade is 1."""
    words = sample.select("grade", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}]{3,40}"), 0))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("grade").alias("toxic"), F.count("*").alias("documents"))
    clean = F.col("documents") - F.col("toxic")
    weight = F.log((F.col("toxic") + 0.5) / (clean + 0.5))
    best = (counted.where((F.col("toxic") >= LEAST_TOXIC) & (clean <= LARGEST_CLEAN_SHARE * F.col("documents")))
            .select("word", weight.alias("weight")).orderBy(F.desc("weight"), "word").limit(TERMS).collect())
    return Lexicon([r["word"] for r in best], [r["weight"] for r in best])


def train_toxicity_scorer(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                          most: int = SAMPLE) -> ToxicityScorer:
    """Learn the lexicon on one half of the labelled sample and the weights on the other."""
    sample = rated_sample(docs, labels, label, most).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)))
    scorer = ToxicityScorer(learn_lexicon(sample.where("half = 0")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scorer.features(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("grade"), pa.array(rows, pa.list_(pa.float64()))],
                                  ["grade", "features"])
    rows = sample.where("half = 1").mapInArrow(features, "grade int, features array<double>").collect()
    matrix = np.array([r["features"] for r in rows]).reshape(-1, 5)
    weights = fit_logistic(matrix, np.array([r["grade"] for r in rows], float))
    return ToxicityScorer(learn_lexicon(sample), weights)


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """doc_id, score from 0 to 1 and the predicted label of each document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, most=TEXT_TOGETHER):
                scores = scorer.score(part.column("text").to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array(scores),
                                       pa.array((scores >= toxic_from).astype(np.int32))],
                                      ["doc_id", "score", "predicted"])
    return id_and_text(docs).mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic_documents(docs: DataFrame, scorer: ToxicityScorer, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents with a lower score, all columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, batch.schema.names[at], TEXT_TOGETHER):
                texts = [text or "" for text in part.column(at).to_pylist()]
                yield part.filter(pa.array(scorer.score(texts) < toxic_from))
    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids is never learned from."""
    docs, labels = read_texts(spark, data_dir), read_texts(spark, data_dir, "labels")
    scorer = train_toxicity_scorer(docs, labels.where(remainder_of_id(4) != 2))
    held_out = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return score_toxicity(held_out, scorer).select(
        "doc_id", (remainder_of_id(4) == 2).alias("held_out"), "score", "predicted")
