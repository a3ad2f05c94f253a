"""Token alignment, language identification and hard negatives against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from redeemkit.llm import hard_negatives, language_id, token_alignment

SCHEMA = "doc_id long, text string, lang string, links int, label string, score string"
TEXTS = [(1, "Stone bridges carry unbelievably slow rivers."), (2, None), (3, ""), (4, " "), (5, "a\tb\n\n c   d"),
         (6, "naïve façade 東京 😀 ½"), (7, "<|endoftext|> and </s> are ordinary here"), (7, "same id, other text"),
         (None, "no id"), (8, "Stone bridges carry unbelievably slow rivers."), (9, "x" * 5000), (10, "slow rivers " * 2000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1, "clash", "clash") for i, t in TEXTS], SCHEMA).repartition(3)


def tokens_by_hand(text):
    """(ids and end of each token) by both vocabularies, read with the libraries."""
    byte_level, pieces = token_alignment.default_tokenizers()
    a = tokenizers.Tokenizer.from_file(byte_level)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=pieces)
    if not text:
        return [], []
    found, end = [], 0
    for number in a.encode(" " + text, add_special_tokens=False).ids:
        end += len(a.id_to_token(number))  # a byte-level token has one sign for each byte
        found.append((number, end))
    other, end = [], 0
    for number in b.encode(text):
        end += 1 if b.is_byte(number) else len(b.id_to_piece(number).replace("▁", " ").encode())
        other.append((number, end))
    assert (found[-1][1] if found else 0) == len((" " + text).encode()) == end
    return found, other


def test_alignment_equals_cutting_at_common_ends(docs, spark):
    expected, links = [], Counter()
    for doc_id, text in TEXTS:
        a, b = tokens_by_hand(text)
        groups, at = [], 0
        for end in sorted({e for _, e in a} & {e for _, e in b}):
            groups.append(([n for n, e in a if at < e <= end], [n for n, e in b if at < e <= end]))
            at = end
        links.update((x[-1], y[-1]) for x, y in groups)
        expected.append((doc_id, a, b, groups))
    best = {}
    for (_, b_id), n in links.items():
        best[b_id] = max(best.get(b_id, 0), n)
    want = []
    for doc_id, a, b, groups in expected:
        ends = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((doc_id, len(a), len(b), len(groups), len(ends), sum(links[e] == best[e[1]] for e in ends),
                     sum(links[e] for e in ends), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    assert Counter(want) == Counter(tuple(row) for row in token_alignment.linked_tokens(docs).collect())
    rows = token_alignment.align_documents(docs.where("doc_id = 6")).first()
    assert rows["a_ids"] == [n for n, _ in tokens_by_hand(TEXTS[5][1])[0]]
    assert max(rows["a_groups"]) == max(rows["b_groups"]) == len(expected[5][3]) - 1
    assert token_alignment.linked_tokens(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_groups_of_random_tokens(seed):
    draw = random.Random(seed)
    length = draw.randrange(1, 60)
    sides = []
    for _ in range(2):
        ends = sorted({length, *[draw.randrange(1, length + 1) for _ in range(draw.randrange(length))]})
        sides.append(np.diff([0, *ends]))
    common = sorted(set(np.cumsum(sides[0])) & set(np.cumsum(sides[1])))
    for groups, side in zip(token_alignment.group_tokens(*sides), sides):
        assert groups.tolist() == np.searchsorted(common, np.cumsum(side)).tolist()


def brute_force_negatives(rows, is_anchor):
    """Sort all vectors for each anchor."""
    rows = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[2])]
    width = max(len(v) for *_, v in rows)
    vectors = np.array([list(v) + [0] * (width - len(v)) for *_, v in rows], float)
    out = []
    for i, (anchor, label, _) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scores = vectors @ vectors[i]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][1] == label and rows[j][0] != anchor][:5]:
            found = [j for j in order if rows[j][1] != label and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(anchor, rows[p][0], rank, rows[j][0], scores[p], scores[j]) for rank, j in enumerate(found[:10], 1)]
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    draw = np.random.default_rng(3)
    centres = draw.integers(-40, 40, (12, 6))
    rows = [(i, int(i % 3), (centres[i % 12] + draw.integers(-4, 5, 6)).astype(float).tolist()) for i in range(500)]
    rows += [(500 + i, i % 2, [7.0] * 6) for i in range(80)]  # ties
    rows += [(600, 1, None), (610, None, [1.0] * 6), (620, 1, [1.0, None, 1.0]), (630, 1, [float("nan")] * 6),
             (640, 2, [float("inf")] * 6), (650, 2, [0.0] * 6), (660, 2, []), (670, 1, [30.0, -20.0]), (680, 9, [5.0] * 6)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, vector array<double>, block string")
    got = hard_negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
    want = brute_force_negatives(rows, lambda i: i % 10 == 0)
    assert want and Counter(map(tuple, got)) == Counter(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_cover_tree_skips_far_nodes():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 16)) * 10
    vectors = np.repeat(centres, 100, axis=0) + draw.normal(size=(4000, 16)) * 0.3
    tree = hard_negatives.CoverTree(vectors)
    waiting, covered = [tree.root], 0
    while waiting:
        node = waiting.pop()
        waiting += node.children
        cosines = tree.lifted[node.rows] @ tree.lifted[node.centre]
        assert np.arccos(np.clip(cosines.min(), -1, 1)) <= node.angle + 1e-9
        assert not node.children or sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        covered += 0 if node.children else len(node.rows)
    assert covered == len(vectors)
    low, high = tree.bounds(tree.root, vectors[:5], np.linalg.norm(vectors[:5], axis=1))
    scores = vectors[:5] @ vectors.T
    assert (low <= scores.min(1)).all() and (high >= scores.max(1)).all()
    # Rows of other groups would win if they were looked at.
    centres_of_nodes, waiting = set(), [tree.root]
    while waiting:
        node = waiting.pop()
        waiting += node.children
        centres_of_nodes.add(node.centre)
    tree.vectors = vectors.copy()
    tree.vectors[[i for i in range(100, 4000) if i not in centres_of_nodes]] = 1e9
    query = hard_negatives.Queries(np.array([0]), np.array([0]), vectors[:1], np.array([-np.inf]), np.array([np.inf]))
    _, found, _ = hard_negatives.best_matches(tree, np.arange(4000), np.zeros(4000), query, True, 5)
    assert found.tolist() == np.argsort(-scores[0])[np.argsort(-scores[0]) != 0][:5].tolist()


def code_length(text, learned, symbol_of, depth=3, symbols=64):
    """Bits of a text after texts, by the definition, symbol by symbol."""
    def signs(value):
        return [int(symbol_of[b]) for b in b" " * depth + value]

    follow = {}
    for value in learned:
        row = signs(value)
        for i in range(depth, len(row)):
            for size in range(depth + 1):
                follow.setdefault(tuple(row[i - size:i]), Counter())[row[i]] += 1

    def chances(context):
        shorter = chances(context[1:]) if context else [1 / symbols] * symbols
        counts = follow.get(context)
        if not counts:
            return shorter
        n, d = sum(counts.values()), len(counts)
        rest = sum(p for s, p in enumerate(shorter) if s not in counts)
        return [counts[s] / (n + d) if s in counts else d / (n + d) * p / rest for s, p in enumerate(shorter)]

    row = signs(text)
    return -sum(np.log2(chances(tuple(row[i - depth:i]))[row[i]]) for i in range(depth, len(row)))


def language_rows():
    english = "the river and the house with other things that she would have thought about there"
    german = "der Fluß und das Haus mit anderen Dingen über die sie schön nachgedacht haben würde"
    draw = random.Random(4)
    return [(i, " ".join(draw.choices((english if i % 2 else german).split(), k=30)), "en" if i % 2 else "de")
            for i in range(60)]


def test_code_lengths_follow_the_definition(spark):
    rows = language_rows()
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    chances = np.exp2(-model.bits.astype(float)).reshape(-1, language_id.SYMBOLS, 2).sum(1)
    assert model.languages == ["de", "en"] and np.allclose(chances, 1, atol=1e-4)
    texts = ["the schöne River, 12 things!", "zzz東", ""]
    found = model.code_lengths([t.encode() for t in texts])
    for number, lang in enumerate(model.languages):
        learned = [t.encode() for _, t, known in rows if known == lang]
        want = [code_length(t.encode(), learned, model.symbol_of) for t in texts]
        assert np.allclose(found[:, number], want, rtol=1e-4)


def test_languages_of_odd_rows(spark):
    rows = [(*r, "x") for r in language_rows()] + [
        (100, None, "en", "x"), (101, "", None, "x"), (102, "12 - 34!", "de", "x"), (103, "the other house", None, "x"),
        (103, "das andere Haus", "en", "x"), (None, "with that river", None, "x"), (105, "und das " * 300_000, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)
    model = language_id.learn_languages(table.where("doc_id < 40"))
    found = Counter((r["doc_id"], r["lang_pred"]) for r in language_id.identify_languages(table, model).collect())
    assert sum(found.values()) == len(rows)
    assert all(found[i, lang] for i, _, lang, _ in rows[40:60])
    assert all(found[i, "und"] for i in (100, 101, 102)) and found[103, "en"] and found[103, "de"]
    assert found[None, "en"] and found[105, "de"]
    nothing = language_id.learn_languages(table.where("lang IS NULL"))
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify_languages(table, nothing).collect()} == {("und", 0.0)}
    assert language_id.identify_languages(table.limit(0), model).count() == 0


def test_languages_of_documents_never_learned_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.language_report(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
