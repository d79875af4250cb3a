"""Held-out accuracy of the language and quality models, and their answers to odd rows."""

import numpy as np
from pyspark.sql import functions as F

from trellis.llm.language import best_paths, document_languages, identify_languages, learn_languages
from trellis.llm.quality_model import document_scores, score_quality
from tests.conftest import data_dir


def test_best_path_equals_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 5, 6, 13])
    scores = rng.normal(0, 2, (13, 3))
    got = best_paths(scores, offsets, 1.5)
    for a, b in zip(offsets[:-1], offsets[1:]):
        def value(path):
            return sum(scores[a + i, s] for i, s in enumerate(path)) - 1.5 * np.count_nonzero(np.diff(path))

        paths = np.array(np.meshgrid(*[range(3)] * (b - a))).reshape(b - a, -1).T if b > a else []
        assert b == a or np.isclose(value(got[a:b]), max(map(value, paths)))


def test_languages(spark):
    folder = data_dir("sf0.01")
    lang = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, folder).filter("held_out").join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_mixed_and_odd_texts(spark):
    words = {"xx": "moro lomo romo", "yy": "tikki pikti kitip", "zz": "жук дом лес"}
    rows = [(i, lang, " ".join(np.random.RandomState(i).choice(text.split(), 30))) for i, (lang, text) in enumerate(list(words.items()) * 5)]
    model = learn_languages(spark.createDataFrame(rows + [(99, None, "a b"), (98, "xx", None)], "doc_id long, lang string, text string"))
    mixed = " ".join([words["xx"]] * 8 + [words["yy"]] * 12)
    odd = [(1, None), (2, ""), (3, "12 !!"), (4, mixed), (5, "дом"), (6, "moro " * 30000)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame([(i, t, "q") for i, t in odd], "doc_id long, text string, lang string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "yy", "zz", "xx"]
    assert [tuple(s) for s in got[4].spans] == [("xx", 0, 24), ("yy", 24, 36)] and got[6].score == 1 and got[1].spans == []
    nothing = learn_languages(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), nothing).filter("lang_pred <> 'und'").count() == 0


def test_quality(spark):
    folder = data_dir("sf0.1")
    scored = document_scores(spark, folder).join(spark.read.parquet(folder + "/labels.parquet"), "doc_id").filter("held_out")
    by = {r.quality: r.p for r in scored.groupBy("quality").agg(F.avg("predicted").alias("p")).collect()}
    assert by[1] > 0.98 and by[0] < 0.1
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100000), (3, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, labels).collect())
    assert score_quality(odd.limit(0), labels).count() == 0
