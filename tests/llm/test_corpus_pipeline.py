"""The stages from raw documents to packed sequences, on made-up texts."""

import random

import corpus_pipeline
from redeemkit.llm import toxicity

WORDS = "the of and river stone paper green light carries under seven houses walk slowly home again bright morning".split()


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join([draw.choice(WORDS) + draw.choice(["", "", "s", "ed", "ly"]) for _ in range(words)]) + "."


def junk(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(["".join(draw.choices("#$%0189&*", k=7)) for _ in range(60)])


def write_tables(spark, folder, labels):
    docs = [(i, prose(i)) for i in range(300)]
    docs += [(300 + i, junk(i)) for i in range(100)]
    docs += [(400 + i, prose(1000 + i) + " you blorgface zantwit go away blorgface") for i in range(100)]
    docs += [(500, prose(7)), (501, prose(7).replace(" ", "\n  ")), (502, prose(8, 400)), (503, prose(8, 400) + " end")]
    docs += [(504, None), (505, "")]
    rated = [(i, int(not 300 <= i < 400), int(400 <= i < 500)) for i, _ in docs if i % 3 and i < 500]
    spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(rated if labels else [], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_from_end_to_end(spark, tmp_path):
    write_tables(spark, tmp_path, labels=True)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {row["doc_id"] for row in packed.select("doc_id").distinct().collect()}
    assert set(range(300)) <= kept, "clean documents stay"
    assert not kept & set(range(300, 500)), "junk and abuse go"
    assert not kept & {500, 501} and len(kept & {502, 503}) == 1, "of copies and near copies one stays"
    places = sorted((row["sequence_id"], row["offset"], row["length"]) for row in packed.collect())
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 4096


def test_without_labels_nothing_counts_as_toxic(spark, tmp_path):
    write_tables(spark, tmp_path, labels=False)
    docs, labels = [spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("documents", "labels")]
    scorer = toxicity.train_toxicity_scorer(docs, labels)
    assert toxicity.drop_toxic_documents(docs, scorer).count() == docs.count()
