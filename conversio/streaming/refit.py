"""A network that stays current while labelled sessions arrive and are corrected.

A network's tables follow from the number of sessions with each combination of states. Each
micro-batch writes the records that are later than their session's earlier ones, together with those
they replace: the old combination loses a session and the new one gains it. These changes are added to
the last counts, and the tables are fitted anew on the counts. Nothing is dropped for lateness.

Records, counts and tables are written to one folder for each micro-batch. A batch that runs again after a
stop starts from the same earlier counts and replaces its own folder, so no record is lost or
counted twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conversio.operators.network import BayesNet, Dag
from conversio.schema import FUNNEL_FEATURES, TARGET
from conversio.sources.io import SESSION_SCHEMA
from conversio.streaming.progress import earlier_rows, newer_records
from conversio.streaming.scoring import session_states

RECORDS = "session_id long, at long, states array<string>"


def latest_epoch(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows of the last micro-batch's folder (of those before ``before``), or None without any."""
    try:
        rows = spark.read.parquet(table)
    except AnalysisException:
        return None
    if before is not None:
        rows = rows.filter(F.col("epoch") < before)
    last = rows.agg(F.max("epoch").alias("e")).first()["e"]
    return None if last is None else rows.filter(F.col("epoch") == last).drop("epoch")


def start_refit(
    spark: SparkSession,
    source: str,
    dag: Dag,
    work: str,
    features: list[str] = FUNNEL_FEATURES,
    alpha: float = 1.0,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream: keep ``<work>/counts`` and ``<work>/tables`` up to date with the sessions."""
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    variables = [*features, TARGET]
    records = session_states(reader.parquet(source), variables).select(
        "session_id",
        F.unix_micros("ingested_at").alias("at"),
        F.when(F.col(TARGET).isin("0", "1"), F.array(*variables)).alias("states"),
    )

    def refit(batch: DataFrame, epoch: int) -> None:
        table = os.path.join(work, "records")
        own = os.path.join(table, f"epoch={epoch}")
        newer_records(batch, earlier_rows(spark, table, epoch, RECORDS), ["states"]).write.mode("overwrite").parquet(own)
        # A record with an unusable label has no states: it replaces others but doesn't count.
        moves = F.array(F.struct("states", F.lit(1).alias("n")), F.struct(F.col("old.states").alias("states"), F.lit(-1).alias("n")))
        changes = spark.read.parquet(own).select(F.inline(moves)).filter("states IS NOT NULL")
        before = latest_epoch(spark, os.path.join(work, "counts"), before=epoch)
        changed = changes if before is None else changes.unionByName(before)
        counts = os.path.join(work, "counts", f"epoch={epoch}")
        # Combinations that have lost all their sessions stay with a count of 0.
        changed.groupBy("states").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(counts)
        rows = spark.read.schema("states array<string>, n long").parquet(counts)
        data = rows.select("n", *[F.col("states")[i].alias(v) for i, v in enumerate(variables)])
        model = BayesNet.fit(data, dag, alpha, weight="n")
        model.cpt_long(spark).write.mode("overwrite").parquet(os.path.join(work, "tables", f"epoch={epoch}"))

    return (
        records.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(refit)
        .trigger(availableNow=True)
        .start()
    )
