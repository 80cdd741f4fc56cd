"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last one returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import decontamination, language, near_duplicates, packing, surrogates
from vitrine.llm.tokens import default_tokenizer
from vitrine.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a recognisable language and fill in missing languages."""
    return language.keep_identified(docs, language.train(docs))


def without_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_personal_data(docs, key="documents")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("known language", known_language),
    ("without duplicates", without_duplicates),
    ("without benchmarks", without_benchmarks),
    ("without personal data", without_personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is saved before the next one reads it."""
    target, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
