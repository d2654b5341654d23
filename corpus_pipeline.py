"""From raw documents to token ids: language, near copies, benchmark leaks, secrets, encoding.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept. Its result is
written as Parquet and read again, so a lost executor never reaches back beyond one stage.

Stages tell rows apart by id and text together. So ids may be NULL, repeated or shared by several texts, and rows may be
repeated. All columns of the documents are kept, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.llm.bpe_automaton import encode_texts
from stagemart.llm.decontamination import leaked_items
from stagemart.llm.language_id import foreign_texts
from stagemart.llm.ngram_join import similar_groups
from stagemart.llm.saved import saved
from stagemart.llm.secrets import mask_secrets
from stagemart.sources.store import new_run_dir
from stagemart.sources.tables import scan_raw


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a hash of id and text, and the name of that column, which no other column has."""
    key = "row_key"
    while key.lower() in map(str.lower, docs.columns):
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def _without(docs: DataFrame, keyed: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The rows whose key is not among ``gone(doc_id)``."""
    return keyed.join(saved(gone.select(F.col("doc_id").alias(key)).distinct()), key, "left_anti").select(docs.columns)


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus; those without letters and those unlike every language go.

    Where no row names its language, all texts with letters stay.
    """
    keyed, key = _keyed(docs)
    return _without(docs, keyed, key, foreign_texts(keyed.select(F.col(key).alias("doc_id"), "text", "lang")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest id. Rows of equal id and text are copies too."""
    keyed, key = _keyed(docs)
    rows = saved(keyed.groupBy(key, "doc_id").agg(F.count("*").alias("copies")))
    groups = similar_groups(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id").distinct()
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key, "copies")).alias("first")
    first = saved(groups.join(rows, key).groupBy("component_id").agg(least).select(f"first.{key}", "first.copies"))
    once = keyed.join(first.where("copies = 1").select(key), key, "left_semi")
    repeated = keyed.join(first.where("copies > 1").select(key), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    keyed, key = _keyed(docs)
    rows = keyed.select(F.col(key).alias("doc_id"), "text")
    return _without(docs, keyed, key, leaked_items(rows, scan_raw(spark, folder, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text, and the text decoded from them."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", with_language),
    ("near_copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, out = scan_raw(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
