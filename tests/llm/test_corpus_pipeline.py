import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert result.columns == [*docs.columns, "mix_slot", "mix_phase"]
    assert 0.3 * docs.count() < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len({r.text for r in rows}) == len(rows)
    assert not any("@mail" in r.text for r in rows)


def test_leaks_go_and_clean_documents_stay_whatever_their_ids(spark, tmp_path):
    # Made-up texts.
    item = " ".join(f"question{i}" for i in range(20))
    clean = " ".join(f"other{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} it is"), (None, clean), (5, item), (5, clean), (5, clean), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if not r.text or item not in r.text)
