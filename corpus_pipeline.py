"""Prepare a document corpus for training: filter, deduplicate, mix and encode it.

Run with ``python corpus_pipeline.py DATA_DIR OUTPUT`` or ``spark-submit``. ``DATA_DIR`` holds
the tables ``documents`` and ``labels``; ``TOKENIZER_DIR`` names the folder of the SentencePiece model.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.lines import without_repeated_runs
from marketpanel.llm.mixing import mixture
from marketpanel.llm.near_duplicates import near_duplicate_groups
from marketpanel.llm.pieces import encoded_texts
from marketpanel.llm.quality import quality_verdicts
from marketpanel.llm.queries import LANGUAGE_TARGETS, languages_of_labelled_documents, piece_model_file
from marketpanel.llm.stages import free_name, stored
from marketpanel.session import build_session, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects.

    Texts that are null, empty or of a few words are rejected; repeated texts are judged alike.
    """
    kept = quality_verdicts(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occurred earlier; those with nothing else go.

    Null and empty texts have no passages and stay. Of equal texts, that of the smallest id is the earlier one.
    """
    left = without_repeated_runs(docs).where("n_removed_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates. Null and empty texts are in no group and stay."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def languages_on_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and some again, so that languages get their target shares.

    Null and empty texts add no words and stay. Equal texts get equal rates.
    """
    labelled = languages_of_labelled_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    copies = free_name(docs, "copies")
    drawn = mixture(docs, labelled, LANGUAGE_TARGETS, least_rate=1.0).select("doc_id", F.greatest("copies", F.lit(1)).alias(copies))
    return docs.join(drawn, "doc_id").withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def training_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each text, with digests to check them by. A null text is encoded as an empty one."""
    return encoded_texts(docs, piece_model_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_passages),
    ("near-duplicate documents", one_of_each_group),
    ("language mix", languages_on_target),
    ("encoding", training_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
