"""From raw documents to packed training sequences.

Drops toxic documents, keeps one of each group of near duplicates, drops what
repeats the benchmark, replaces personal data and packs the rest. Each stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, near_duplicates, packing, surrogates, toxicity
from shoplens.llm.labelled import sample_texts
from shoplens.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without words that are likely toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_tagger(sample_texts(docs, labels, "toxic", toxicity.SAMPLE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares four fifths of its runs of five words."""
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data.

    They are drawn by SURROGATE_KEY, or by a new secret key if it isn't set.
    """
    found = surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
