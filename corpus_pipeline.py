"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and works on all documents that the
one before it kept. Its result is written and read again, so a stage never
repeats the work of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trellis.llm.decontaminate import benchmark_overlap
from trellis.llm.language import UNKNOWN, held_out, identify_languages, learn_languages
from trellis.llm.near_dedup import near_duplicates
from trellis.llm.packing import pack_documents
from trellis.llm.pii import pseudonymise, session_key
from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are written first so that Spark knows how few they are."""
    ids = write_table(rejected.select("doc_id").distinct(), fresh_dir(docs.sparkSession, "rejected"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without a letter."""
    model = learn_languages(docs.filter(~held_out(docs["doc_id"])).select("doc_id", "lang", "text"))
    return _without(docs, identify_languages(docs, model).filter(f"lang_pred = '{UNKNOWN}'"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows without an id stay."""
    return _without(docs, near_duplicates(docs).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a span of a benchmark item."""
    return _without(docs, benchmark_overlap(docs, read_table(spark, data_dir, "benchmark")).filter("n_hit > 0"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonymise(docs, session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences; the tokenizer lies in $TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs
