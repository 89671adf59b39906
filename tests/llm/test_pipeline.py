"""All stages on a small corpus written for the test."""

import random

import corpus_pipeline

WORDS = "the and that with from this would there which about their house nothing think water paper number little great world".split()


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(23)
    good = {k: " ".join(rng.choices(WORDS, k=rng.randrange(80, 200))) for k in range(150)}
    item = "what is the number of little houses with great paper that would think about water"  # made up
    long = " ".join(rng.choices(WORDS, k=900))
    texts = good | {
        200: good[5], 201: good[5],  # copies: the largest doc_id stays
        300: long, 301: long + " house",  # nearly equal
        400: good[9] + " " + item, 500: " ".join(["ZQX!!"] * 100), 600: None, 601: "",
    }
    folder = str(tmp_path)
    rows = [(i, text, "en", "made", len(text or "")) for i, text in texts.items()]
    documents = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, documents).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in good] + [(500, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {5, 200, 301, 400, 500, 600} & set(kept)
    assert {201, 300, 601} <= set(kept)
    assert len(set(good) - set(kept)) <= 4
    assert all(r.ids and r.decoded for i, r in kept.items() if i != 601)


def test_stages_of_an_empty_corpus(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
