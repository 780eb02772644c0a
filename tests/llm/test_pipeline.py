"""The corpus pipeline's stages on a few rows with every odd value."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    fine = [" ".join(f"{name}{i}" for i in range(40)) for name in ("north", "south", "east")]
    rows = [(1, fine[0], "en", "a", 1), (2, fine[0], None, "a", 1), (3, fine[1], "en", None, 1), (4, None, None, None, None), (5, fine[2], "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0), (5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 5], [1, 2, 3, 5], [1, 3, 5]]
    for name, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, scratch)
    assert {r.doc_id for r in docs.collect()} <= {1, 3, 5}


def test_documents_alike_by_four_fifths_are_reduced_to_one(spark, scratch):
    words = [f"word{i}" for i in range(54)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:45])), (3, " ".join(words[:20]))]  # 41 and 16 of 50 shingles
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()) == [1, 3]
