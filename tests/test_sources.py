"""Text and CSV readers on small files written by the test."""

from __future__ import annotations

from trellis.sources.text_files import read_corpus, read_csv


def test_corpus_keeps_case_and_empty_tokens(spark, tmp_path):
    path = tmp_path / "corpus.txt"
    path.write_text("A b  C\n\nx \n")
    got = [r.tokens for r in read_corpus(spark, str(path)).collect()]
    assert got == [["A", "b", "", "C"], [""], ["x", ""]]


def test_csv_with_header_and_na(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('id,name,score\n1,"a, b",2.5\n2,NA,NA\n')
    rows = read_csv(spark, str(path), "id long, name string, score double").collect()
    assert [tuple(r) for r in rows] == [(1, "a, b", 2.5), (2, None, None)]
    inferred = read_csv(spark, str(path))
    assert dict(inferred.dtypes)["score"] == "double"
