"""This package's operators with production settings, each over a whole folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    decontamination,
    language,
    licenses,
    line_quality,
    mixing,
    near_duplicates,
    packing,
    secrets,
    surrogates,
    text_quality,
    token_files,
)
from vitrine.llm.tokens import default_tokenizer
from vitrine.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(parts: int) -> Column:
    """One part in ``parts`` of the documents, by their id, that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learned from six sevenths of them."""
    scored = mixing.score_texts(documents(spark, folder), ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their word pairs."""
    return near_duplicates.group_duplicates(documents(spark, folder), size=2).drop("key")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with classifiers that learned from three quarters of them."""
    docs = documents(spark, folder)
    model = language.train(docs, ~held_out(4))
    return language.predict_languages(docs, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def line_cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its lines; the cleaned texts themselves are left out."""
    return line_quality.clean_lines(documents(spark, folder)).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.find_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return licenses.find_licenses(documents(spark, folder))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return surrogates.replace_personal_data(documents(spark, folder), key="documents")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a document's source stands for both its repository and its owner."""
    found = secrets.find_secrets(documents(spark, folder), repository="source", owner="source")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(written(of(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
    )


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and report each document as read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, default_tokenizer())
    return token_files.read_token_counts(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 token ids."""
    return packing.pack_documents(documents(spark, folder), default_tokenizer())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a network that learned from three quarters of the labels."""
    docs = documents(spark, folder)
    model = text_quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(4)))
    scored = text_quality.score_quality(docs, model)
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
