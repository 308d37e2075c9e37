"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder of the stored tables) and returns a DataFrame, which is
written as Parquet and read again as the documents of the next one. All but the last return the
columns of ``documents``; the last returns where each piece of a document lies in its sequence.
A document that loses all its words to a stage is dropped; one that never had any stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.llm import jaccard, jobs, lines, packing, quality, repeats
from conversio.session import checkpoint_folder
from conversio.sources.tables import read_table


def _with_length(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def _cut_texts(documents: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``cut`` leaves of the documents, without those that had words before and have none after."""
    left = cut(documents.withColumn("_had_words", ~jaccard.is_blank()))
    return _with_length(left.filter(~F.col("_had_words") | ~jaccard.is_blank()).select(*documents.columns))


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept; the line model is fitted on the labelled ones of the stored table."""
    model = quality.fit_line_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("others")
    judged = quality.judge_documents(documents.select("text", others), model)
    return judged.filter("kept").select("text", "others.*").select(*documents.columns)


def drop_like_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line of the corpus is like."""
    return _cut_texts(documents, lines.drop_repeated_lines)


def keep_one_near_copy(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.drop_near_copies(documents)


def cut_repeated_strings(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without the long strings that occur more than once."""
    return _cut_texts(documents, repeats.remove_repeats)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack_documents(documents, jobs.tokenizer_text("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_like_lines),
    ("near_copies", keep_one_near_copy),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is a table in the checkpoint folder."""
    base = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{base}/{name}")
        documents = spark.read.parquet(f"{base}/{name}")
    return documents
