"""Every stage of the pipeline on invented odd rows, and the whole pipeline on the documents table."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_clean_rows_and_columns(spark, tmp_path):
    item = "what is the capital city of the country with the longest coast"
    clean = [" ".join(f"term{i}x{j}" for j in range(40)) for i in range(4)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t, "en", None, 1) for i, t in enumerate(clean)] + [
        (10, None, None, None, None), (11, "", "en", "a", 0), (12, "12 34 !", "en", "a", 0), (13, clean[0], None, "b", 0),
        (14, "Ask: " + item.upper() + "?", "en", "b", 0), (15, "mail made.up@example.com now " + clean[1][::-1], "en", "b", 0), (None, clean[2] + " end", "en", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_words"]
        kept.append({r.doc_id for r in docs.collect()})
    ids = {0, 1, 2, 3, None, 15}
    assert kept == [ids | {13, 14}, ids | {14}, ids, ids]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == clean[i] for i in range(4)) and "made.up" not in texts[15]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_whole_pipeline(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert packed.count() > 100 and packed.filter("length <= 0 or offset + length > 4096").count() == 0
