"""The corpus pipeline over a small folder with odd rows."""

import corpus_pipeline


def test_pipeline_runs_over_odd_and_empty_tables(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert out.columns == [*docs.columns, "copies"]
    assert 0 < out.count() < docs.count() and out.filter("copies < 1 OR copies > 3").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_without_an_id_and_clashing_columns(spark, tmp_path):
    item = "which of these seven rivers flows north through the old quarter before it meets the sea at dawn"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    filler = " ".join(f"word{i}" for i in range(40))
    rows = [(None, f"{filler} {item} {filler}", "a", 7), (None, filler, "a", 7), (None, None, None, 7), (3, item, "b", 7), (4, filler[::-1], "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(str(rows[i]) for i in (1, 2, 4))
    assert corpus_pipeline.mix(spark, clean, str(tmp_path)).columns == docs.columns
