"""Stages of the corpus pipeline on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_a_repeated_row_keeps_its_text(spark):
    texts = [" ".join(f"{name}{k}" for k in range(80)) for name in ("a", "b")]
    docs = spark.createDataFrame([(0, texts[0]), (0, texts[0]), (1, texts[1])], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    cut = corpus_pipeline.cut_repeats(spark, kept, "")
    assert sorted(tuple(r) for r in cut.select("doc_id", "text").collect()) == list(enumerate(texts))


def test_cut_texts_keep_other_columns_and_replacement_characters(spark):
    shared = " ".join(f"shared{k}" for k in range(60))
    docs = spark.createDataFrame(
        [(0, "a�b﷐ é" + shared, 1, "x"), (1, "è" + shared, 2, "y"), (2, None, 3, "z"), (3, "", None, None)],
        "doc_id long, text string, kept int, toxicity string",
    )
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert [rows[k].text for k in range(4)] == ["a�b﷐ é", "è", None, ""]
    assert [(rows[k].kept, rows[k].toxicity) for k in range(4)] == [(1, "x"), (2, "y"), (3, "z"), (None, None)]
    assert corpus_pipeline.cut_repeats(spark, docs.limit(0), "").count() == 0


def test_toxic_and_contaminated_documents_go_and_others_stay(spark, tmp_path):
    # Made-up texts: "vile" marks the toxic ones.
    texts = [f"{'vile' if k % 4 == 0 else 'kind'} words about topic{k % 7} and thing{k % 5}" for k in range(200)]
    docs = spark.createDataFrame([(k, t, f"t{k}") for k, t in enumerate(texts)], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    item = " ".join(f"question{k}" for k in range(20))
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {k for k in range(200) if k % 4} and all(r.toxicity == f"t{r.doc_id}" for r in kept)
    docs = spark.createDataFrame([(0, f"see {item} now"), (1, "nothing of it"), (2, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [1, 2]
