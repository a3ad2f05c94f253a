"""Text operators against brute force, round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
import time

import numpy as np
import pytest
import tokenizers

from redeemkit.llm import (bpe, components, exact_dedup, html_text, ngram_filter, packing, quality,
                           simhash, toxicity, winnowing)

SCHEMA = "doc_id long, text string, lang string, digest string, row int, `place` string, `token` string"
WORDS = "the of and river stone paper green light carries under seven houses walk slowly home again".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join([draw.choice(WORDS) + draw.choice(["", "", "s", "ed", "ly"]) for _ in range(words)])


def odd_texts() -> list[tuple]:
    """Missing, empty and very long texts, copies, near copies and repeated rows."""
    long = prose(1, 3000)
    texts = [(5, None), (6, ""), (7, " \n "), (8, long), (9, long + " end"), (3, prose(2, 60)),
             (4, prose(2, 60).replace(" ", "\n ")), (4, prose(2, 60).replace(" ", "\n ")), (10, "one"), (None, "lost row"),
             (11, "a" * 5000), (12, prose(3, 40) + "\n" + prose(4, 30) + "\n\n" + prose(3, 40)), (13, prose(3, 40) + " x")]
    return [(i, t, "en", "clash", 1, "clash", "clash") for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    def norm(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    rows = exact_dedup.duplicate_groups(docs).collect()
    texts = [(r[0], norm(r[1])) for r in odd_texts()]
    for row in rows:
        digest = row["text_sha256"]
        ids = [i for i, t in texts if hashlib.sha256(t.encode()).hexdigest() == digest]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == min([i for i in ids if i is not None], default=None)
    assert len(rows) == len(texts) and sum(r["kept"] for r in rows) == len({t for _, t in texts})
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({t for _, t in texts})
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert len({roots[i] for i in range(51)}) == len({roots[i] for i in range(100, 140)}) == 1
    assert roots[0] != roots[100]


def brute_classes(values: list[int]) -> list[int]:
    classes = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= simhash.MAX_BITS:
                old, new = classes[i], classes[j]
                classes = [new if c == old else c for c in classes]
    return classes


def test_near_links_match_all_pairs(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(20)]
    values = list({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6)))
                   for c in centres for _ in range(25)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    found = [roots.get(v, v) for v in signed]
    expected = brute_classes(values)
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_near_duplicate_documents(docs, empty):
    classes = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_classes(docs).collect()}
    assert classes[9] == classes[8] == 8 and classes[5] == classes[6] == classes[7] == 5 and classes[4] == 3
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, c in classes.items() if i == c} | {None}
    assert simhash.near_duplicate_classes(empty).count() == 0


def test_encoding_equals_the_library(docs, empty):
    library = tokenizers.Tokenizer.from_file(bpe.default_tokenizer())
    encoder = bpe.word_encoder(bpe.default_tokenizer())
    draw = random.Random(4)
    texts = ["aaaaaaa aaa", "a\x1cb", "ΑΣ Σ İ é", "<|endoftext|>x <|", "日本 １２ ½", "I'll 's''t"]
    texts += ["".join([draw.choice("thein aor's.,é!1") for _ in range(40)]) for _ in range(500)]
    texts += ["".join([chr(draw.randint(1, 0xd7ff)) for _ in range(12)]) for _ in range(500)]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)
    assert bpe.encode_documents(docs).count() == len(odd_texts()) and bpe.encode_documents(empty).count() == 0


def test_packing_places_every_piece_once(docs, empty):
    rows = packing.pack_documents(docs, capacity=256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    tokens = sum(r["length"] for r in rows)
    assert len({r["doc_id"] for r in rows}) == 12 and len(sequences) <= tokens // 256 + 2
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("lengths, bins", [([10] * 4, 4), ([6, 4, 7, 3, 5, 5], 3), ([6, 6, 4, 4, 9, 1], 3),
                                           ([8, 8, 3, 3, 3], 3), ([1] * 25, 3), ([5], 1), ([7, 7, 2, 2, 2], 3), ([], 0)])
def test_length_packer(lengths, bins):
    packer = packing.LengthPacker({x: lengths.count(x) for x in lengths}, 10)
    assert sum(run.length * run.pieces for run in packer.pack()) == sum(lengths)
    assert packer.sequences == bins


def test_ordinal_model_orders_three_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4)).astype(np.float32)
    score = x @ [1.0, -1.0, 0.5, 0.0] + rng.logistic(size=600) * 0.3
    grades = (score > -0.5).astype(int) + (score > 0.8)
    model = quality.fit_ordinal(x[:400], grades[:400])
    tails = model.tails(x[400:])
    assert (np.diff(model.thresholds) >= 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert np.corrcoef(tails.sum(axis=1), grades[400:])[0, 1] > 0.7


def test_quality_filter_drops_junk(spark, docs, empty):
    rows = [(i, "!! ".join(WORDS).upper() if i % 3 == 0 else prose(i, 50) + ".") for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    model = quality.train_quality_model(texts, ratings)
    assert {r["doc_id"] for r in quality.keep_good_documents(texts, model).collect()} == {i for i in range(300) if i % 3}
    assert quality.keep_good_documents(docs, model).columns == docs.columns
    assert quality.score_quality(docs, model).count() == len(odd_texts())
    unrated = quality.train_quality_model(empty, ratings)
    assert quality.score_quality(empty, unrated).count() == 0


def test_quality_reads_long_words_to_their_end():
    start = "aB1+" * 16
    plain, marks, longer = quality.hashed_features([(start + end).encode() for end in ("", "!?" * 200, "!?" * 200 + "x1")])
    assert (plain != marks).any() and (marks != longer).any()
    assert np.allclose(np.square(marks).sum(), 1 + 5 / 8)  # eight pieces, five of which repeat the second


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_fuzzy_matcher_equals_edit_distance():
    terms, draw = ["grumble", "snark", "pest", "worthlessness"], random.Random(1)
    matcher = toxicity.FuzzyMatcher(terms)
    for _ in range(3000):
        word = list(draw.choice(terms))
        for _ in range(draw.randint(0, 3)):
            word[draw.randrange(len(word))] = draw.choice(["", "a", "e", "s", "st"])
        word = "".join(word)
        close = [edits(word, t) for t in terms if edits(word, t) <= min(2, len(t) // 5)]
        assert matcher.match(word)[0] == min(close, default=-1), word


def test_toxicity_tells_abuse_from_quotation(spark, docs, empty):
    rows = [(i, prose(i, 20) + (" you grumbler and snarkling " if i % 4 == 0 else " ") + prose(i + 999, 20)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scorer = toxicity.train_toxicity_scorer(texts, labels)
    abuse, misspelled, quoted, clean = scorer.score(
        ["you grumbler snarkling", "you grumbller snarklin", 'the word "grumbler" is old', prose(5, 30)])
    assert abuse >= misspelled > 0.3 > clean and quoted < abuse
    kept = toxicity.drop_toxic_documents(docs, scorer)
    assert kept.columns == docs.columns and kept.count() == len(odd_texts())
    assert toxicity.score_toxicity(empty, scorer).count() == 0


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain words", "plain words"), ("<p>open <b>bold<p>next &amp; last", "open bold\nnext & last"),
    ("<body><nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>First  part<br>goes on.</p><p>Second.</p>"
     "<aside>See also</aside><form>Mail <input></form></article><div class='ad banner'>Buy</div><footer>c</footer>",
     "Title\nFirst part goes on.\nSecond."),
    ("<div id=comments>Nice</div><div><script>var a='</p>';</script><p>A long enough text of an article.</p></div>",
     "A long enough text of an article.")])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page", [
    "<div class='layout with-sidebar'><div class=sidebar>About us</div>{}</div>",
    "<div class='post ad-free'>{}</div><div id=comments>Nice</div>",
    "<div class='social widget'><div class=share>Share it</div><div>{}</div></div><div class=ad>Buy</div>",
    "<div class=banner><article>{}</article></div><div id=comments><article class=comment>" + "Nice one. " * 5 + "</article></div>",
    "<div id=search role=search><main>{}</main></div><p><a href=x>Next</a></p>"])
def test_main_text_in_wrappers_named_after_other_parts(page):
    text = "<p>The first part of a long enough text.</p><p>The second part of the same long text.</p>"
    assert html_text.main_text(page.format(text)) == (
        "The first part of a long enough text.\nThe second part of the same long text.")


ARTICLE = ("<h2 id='search-and-replace'>On search</h2><p>" + "The first part of a long enough text. " * 4 + "</p><p>"
           + "The second part of the same long text. " * 4 + "</p>")
ARTICLE_TEXT = ("On search\n" + " ".join(["The first part of a long enough text."] * 4) + "\n"
                + " ".join(["The second part of the same long text."] * 4))


@pytest.mark.parametrize("page, text", [
    # Nothing but the densities tells the menu from the article here.
    ("<div><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li><li><a href=c>About us</a></li></ul></div>"
     "<div>{}</div><div><a href=d>Imprint</a> <a href=e>Contact</a></div>", ARTICLE_TEXT),
    ("<header><h1>Site</h1></header><article><header class='entry-header'><h1>Title</h1></header>{}</article>",
     "Title\n" + ARTICLE_TEXT),
    ("<div class=menu>Menu</div><p title='a>b'>Before</p><main>{}</main>", ARTICLE_TEXT)])
def test_main_text_by_density(page, text):
    assert html_text.main_text(page.format(ARTICLE)) == text


@pytest.mark.parametrize("page", ["<a " * 330_000, "<a \"'" * 200_000, "<a b='" * 160_000 + ">", "<!-- " * 200_000])
def test_broken_pages_take_no_longer(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 2


def test_winnowing_finds_shared_passages():
    draw = random.Random(2)
    for _ in range(50):
        shared = prose(draw.random(), 9)[:winnowing.GRAM + winnowing.WINDOW - 1]
        a, b = [winnowing.winnow(prose(draw.random(), 20) + shared + prose(draw.random(), 20))[0] for _ in "ab"]
        assert np.intersect1d(a, b).size
    hashes = winnowing.gram_hashes(np.array([3, 1, 2] * 40, np.uint64), 8).tolist()
    marks, places = winnowing.winnow("\3\1\2" * 40)
    expected = sorted({max(range(i, i + 24), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - 23)})
    assert places.tolist() == expected and marks.tolist() == [hashes[i] for i in expected]


@pytest.mark.parametrize("first_id, part_bytes", [(0, 16 << 20), (2**60, 16 << 20), (2**60, 2_000)])
def test_compare_with_next(docs, empty, spark, monkeypatch, first_id, part_bytes):
    monkeypatch.setattr(winnowing, "PART_BYTES", part_bytes)
    rows = spark.createDataFrame([(i, prose(i, 5 + i)) for i in range(40)], "doc_id long, text string").repartition(4)
    moved = rows.withColumn("doc_id", rows["doc_id"] + first_id)
    found = {r["doc_id"] - first_id: r for r in winnowing.compare_with_next(moved).collect()}
    for i in range(40):
        own, after = prose(i, 5 + i), prose((i - 1) % 40, 5 + (i - 1) % 40)
        edited = own[:len(own) - len(own) // 2] + after[:len(own) // 2]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    marked = {r["doc_id"]: r for r in winnowing.mark_documents(rows).collect()}
    for i in range(40):
        marks, places = winnowing.winnow(prose(i, 5 + i))
        assert marked[i]["hashes"] == marks.tolist()
        assert found[i]["positions"] == marked[i]["positions"] == places.tolist()
    assert winnowing.compare_with_next(docs).count() == len(odd_texts())
    assert winnowing.compare_with_next(empty).count() == 0


def test_language_model(docs, empty, spark):
    rows = spark.createDataFrame([(i, prose(i, 200)) for i in range(60)], "doc_id long, text string")
    scores = ngram_filter.score_texts(rows.where("doc_id >= 50"), rows.where("doc_id < 50")).collect()
    assert len(scores) == 10 and all(r["n_tokens"] == 201 and r["score"] < 0 for r in scores)
    keys = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    counts = np.arange(5000) % 60 + 1
    bits = ngram_filter.build_filter(keys, counts)
    segment = ngram_filter.Segment(0, [len(bits)], bits, b"", b"")
    levels = segment.levels(keys, np.zeros(5000, int))
    exact = np.searchsorted(ngram_filter.LEVELS, counts, side="right")
    assert (levels >= exact).all() and (levels == exact).mean() > 0.97
    assert (segment.levels(keys + np.uint64(1), np.zeros(5000, int)) > 0).mean() < 0.03
    assert ngram_filter.score_texts(docs, docs).count() == len(odd_texts())
    assert ngram_filter.score_texts(empty, empty).count() == 0
