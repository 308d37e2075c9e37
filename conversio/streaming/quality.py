"""Daily quality of scores whose labels arrive before or after them, and may be corrected.

Scores and labelled sessions are read as two streams and meet by session. Each micro-batch writes its
new scores and the labels that are later than their session's earlier ones. A score counts once its session has a label; when a later
delivery changes the label or its day, the session's scores are withdrawn from where they counted
and added where they belong now. Nothing is dropped for lateness: the watermark only tells which
days are likely to be complete.

Each micro-batch writes the number of scores that each (model, day, score, label) gained or lost to
a folder of its own; their sums give the metrics.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conversio.functions import valid_probability
from conversio.operators.metrics import join_on_keys, ranking_metrics
from conversio.schema import TARGET
from conversio.streaming.progress import earlier_rows, newer_records

SCORES = "session_id long, pred_id long, model string, p double"
LABELS = "session_id long, at long, y int, day date"


def start_quality(
    spark: SparkSession, scores: DataFrame, sessions: DataFrame, work: str, watermark_delay: str = "1 day"
) -> StreamingQuery:
    """Start the stream over scores (pred_id, session_id, model, p_intent) and labelled sessions
    (session_id, ingested_at, intent); ``<work>/changes`` receives the changes."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    none = {"at": "long", "y": "int", "day": "date", "pred_id": "long", "model": "string", "p": "double"}

    def shaped(rows: DataFrame, **known: F.Column) -> DataFrame:
        return rows.select("session_id", *[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in none.items()])

    labels = shaped(
        sessions.withWatermark("ingested_at", watermark_delay),
        at=F.unix_micros("ingested_at"),
        y=F.when(F.col(TARGET).isin(0, 1), F.col(TARGET)),
        day=utc_day,
    )
    usable = scores.filter(valid_probability("p_intent"))
    arrivals = labels.unionByName(shaped(usable, pred_id=F.col("pred_id"), model=F.col("model"), p=F.col("p_intent")))

    def add(batch: DataFrame, epoch: int) -> None:
        def keep(rows: DataFrame, name: str) -> DataFrame:
            path = os.path.join(work, name, f"epoch={epoch}")
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        held_scores = earlier_rows(spark, os.path.join(work, "scores"), epoch, SCORES)
        held_labels = earlier_rows(spark, os.path.join(work, "labels"), epoch, LABELS)
        known = held_scores.select("session_id", "pred_id", F.lit(True).alias("known"))
        arrived = batch.filter("pred_id IS NOT NULL").select("session_id", "pred_id", "model", "p").dropDuplicates(["session_id", "pred_id"])
        scores = keep(join_on_keys(arrived, known, ["session_id", "pred_id"], "left").filter("known IS NULL").drop("known"), "scores")
        labels = keep(newer_records(batch.filter("pred_id IS NULL"), held_labels, ["y", "day"]), "labels")
        # Earlier scores move with their session's label; new ones are added where it is now.
        moves = F.array(F.struct("day", "y", F.lit(1).alias("n")), F.struct("old.day", "old.y", F.lit(-1).alias("n")))
        moved = join_on_keys(held_scores, labels, ["session_id"]).select("model", "p", F.inline(moves))
        current = held_labels.unionByName(labels.drop("old")).groupBy("session_id").agg(F.max(F.struct("at", "y", "day")).alias("label"))
        added = join_on_keys(scores, current, ["session_id"]).select("model", "p", "label.day", "label.y", F.lit(1).alias("n"))
        changed = moved.unionByName(added).filter("y IS NOT NULL").groupBy("model", "day", "p", "y").agg(F.sum("n").alias("n")).filter("n != 0")
        changed.write.mode("overwrite").parquet(os.path.join(work, "changes", f"epoch={epoch}"))

    return (
        arrivals.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )


def daily_quality(changes: DataFrame) -> DataFrame:
    """n, positives, auroc and brier per model and day, from the summed changes."""
    day = ["model", "day"]
    counts = (
        changes.groupBy(*day, "p")
        .agg(F.sum(F.col("n") * F.col("y")).alias("pos"), F.sum(F.col("n") * (1 - F.col("y"))).alias("neg"))
        .filter("pos > 0 OR neg > 0")
    )
    error = F.col("pos") * F.pow(1 - F.col("p"), 2) + F.col("neg") * F.pow("p", 2)
    brier = counts.groupBy(*day).agg((F.sum(error) / F.sum(F.col("pos") + F.col("neg"))).alias("brier"))
    ranked = ranking_metrics(counts, day, p="p", pos_col="pos", neg_col="neg")
    return join_on_keys(ranked, brier, day).select(*day, "n", "positives", "auroc", "brier")
