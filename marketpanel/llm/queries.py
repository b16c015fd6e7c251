"""The corpus operators applied to the tables of a data folder.

Each function takes a Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.embeddings import similar_vectors
from marketpanel.llm.languages import document_languages, train_languages
from marketpanel.llm.licenses import license_notices
from marketpanel.llm.lines import without_repeated_runs
from marketpanel.llm.mixing import mixture
from marketpanel.llm.near_duplicates import near_duplicate_groups
from marketpanel.llm.pieces import encoded_texts
from marketpanel.llm.quality import quality_verdicts
from marketpanel.llm.resampling import target_sample
from marketpanel.llm.toxicity import toxicity_scores, train_toxicity
from marketpanel.llm.warc import read_archives, write_archives
from marketpanel.llm.whitening import whitened_vectors
from marketpanel.session import run_dir, table_path

# Shares of the corpus's words by language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def languages_of_labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that were labelled as good, with their language as domain."""
    good = labels.where("quality = 1").select(F.col("doc_id").alias("id"))
    return documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"), "text").join(good, "id", "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out quarter."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, data_dir, "labels").where(~held_out)
    labelled = documents.select(F.col("doc_id").alias("id"), "text").join(
        labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), "id"
    )
    scores = toxicity_scores(documents, train_toxicity(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's SentencePiece ids, and of what they decode to."""
    return encoded_texts(_table(spark, data_dir, "documents"), piece_model_file(), with_ids=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate at which to draw each document so that languages get their target shares."""
    documents = _table(spark, data_dir, "documents")
    labelled = languages_of_labelled_documents(documents, _table(spark, data_dir, "labels"))
    return mixture(documents, labelled, LANGUAGE_TARGETS)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occurred earlier."""
    return without_repeated_runs(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back."""
    folder = run_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among the vectors of each label with a cosine of 0.93 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return license_notices(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its first 32 whitened principal components."""
    return whitened_vectors(_table(spark, data_dir, "embeddings"))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of every document, by a model that has not seen the held-out fifth."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    names, model = train_languages(documents.where(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"), "text"))
    found = document_languages(documents, names, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return target_sample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
