"""Streaming scores against a saved network, one current score per session.

Session records are read as a file stream and their evidence is normalised to state text. A keyed
streaming aggregation keeps the latest delivery per session in the state store (the greatest
``ingested_at``; identical copies give the same value); no row is dropped for lateness. Every
micro-batch scores the sessions that changed and writes them to a folder of its own, and a
session's current score is the one in its latest folder. Progress and state live in the checkpoint folder; a batch that is run
again after a stop replaces its own folder only, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.functions import clean_text_category
from conversio.operators.network import BayesNet
from conversio.schema import FUNNEL_FEATURES, TARGET, TEXT_CATEGORIES
from conversio.session import materialize
from conversio.sources.io import SESSION_SCHEMA


def session_states(stream: DataFrame, features: list[str] = FUNNEL_FEATURES) -> DataFrame:
    """Evidence as state text: integers as decimal text, text categories normalised."""
    cols = [
        (clean_text_category(f) if f in TEXT_CATEGORIES else F.col(f).cast("string")).alias(f) for f in features
    ]
    return stream.select("session_id", "ingested_at", *cols)


def start_scoring(
    spark: SparkSession,
    source: str,
    model: BayesNet,
    table: str,
    checkpoint: str,
    features: list[str] = FUNNEL_FEATURES,
    max_files_per_trigger: int | None = None,
):
    """Start the stream: score arriving records and keep the scores table up to date."""
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    states = session_states(reader.parquet(source), features)
    current = states.groupBy("session_id").agg(F.max(F.struct("ingested_at", *features)).alias("_c"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = materialize(batch.select("session_id", "_c.*"))
        scored = model.score_exact(changed, TARGET, features).select("session_id", "ingested_at", "p_intent")
        scored.write.mode("overwrite").parquet(os.path.join(table, f"epoch={epoch}"))

    return (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per session: its latest score."""
    latest = F.max_by(F.struct("ingested_at", "p_intent"), "epoch").alias("_c")
    return spark.read.parquet(table).groupBy("session_id").agg(latest).select("session_id", "_c.ingested_at", "_c.p_intent")
