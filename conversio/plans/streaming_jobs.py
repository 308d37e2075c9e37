"""Streaming jobs, each run to completion over the data available now.

A job keeps its progress in a folder named after its source, so a later call goes on where the last
one ended; it starts anew if a file that it has read, or the saved model, was replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conversio.operators.network import BayesNet, Dag, funnel_edges
from conversio.schema import FUNNEL_FEATURES, TARGET
from conversio.session import checkpoint_folder
from conversio.sources.io import SESSION_SCHEMA
from conversio.sources.tables import read_table
from conversio.streaming.progress import content_mark, run_folder, source_files, stream_source_folder
from conversio.streaming.quality import daily_quality, start_quality
from conversio.streaming.refit import latest_epoch, start_refit
from conversio.streaming.scoring import current_scores, start_scoring

SAVED_FUNNEL = "bn_funnel_a1"
WATERMARK_DAYS = 1


def _progress_base(spark: SparkSession, job: str, folder: str, work_dir: str | None) -> str:
    name = hashlib.md5(folder.encode()).hexdigest()[:12]
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_folder(spark)
    return work_dir or os.path.join(shared, "streams", f"{job}-{name}")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def stream_bn_scoring(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the session records through the saved funnel network and return the scores
    table: one current purchase probability per session."""
    cells = read_table(spark, folder, "cpt_cells")
    model = BayesNet.from_cells(cells, read_table(spark, folder, "dag_edges"), SAVED_FUNNEL)
    source = stream_source_folder(folder, "shop_sessions")
    inputs = source_files(spark, source).unionByName(content_mark(cells.filter(F.col("model") == SAVED_FUNNEL), SAVED_FUNNEL))
    work = run_folder(spark, _progress_base(spark, "bn-scoring", folder, work_dir), inputs)
    table = os.path.join(work, "scores")
    _finish(start_scoring(spark, source, model, table, os.path.join(work, "checkpoint")))
    return current_scores(spark, table)


def stream_bn_refit(spark: SparkSession, folder: str, work_dir: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Keep the funnel network fitted on all clean sessions as they arrive; return its tables.

    Scoring jobs find the current tables in the last folder of ``tables`` below the run's folder.
    """
    source = stream_source_folder(folder, "shop_sessions")
    work = run_folder(spark, _progress_base(spark, "bn-refit", folder, work_dir), source_files(spark, source))
    dag = Dag.from_edges(funnel_edges([*FUNNEL_FEATURES, TARGET]))
    _finish(start_refit(spark, source, dag, work, max_files_per_trigger=files_at_once))
    return latest_epoch(spark, os.path.join(work, "tables"))


def stream_window_quality(spark: SparkSession, folder: str, work_dir: str | None = None, files_at_once: int = 1000) -> DataFrame:
    """Daily AUROC and Brier score of each model's streamed scores against the sessions' labels.

    The days that the watermark on ``ingested_at`` has passed are printed and written to ``days``
    below the run's folder; corrections still count after that.
    """
    paths = {name: stream_source_folder(folder, name) for name in ("intent_predictions", "shop_sessions")}
    inputs = source_files(spark, paths["intent_predictions"]).unionByName(source_files(spark, paths["shop_sessions"]))
    work = run_folder(spark, _progress_base(spark, "window-quality", folder, work_dir), inputs)
    reader = spark.readStream.option("maxFilesPerTrigger", files_at_once)
    scores = reader.schema("pred_id long, session_id long, model string, p_intent double").parquet(paths["intent_predictions"])
    sessions = reader.schema(SESSION_SCHEMA).parquet(paths["shop_sessions"]).select("session_id", "ingested_at", TARGET)
    query = start_quality(spark, scores, sessions, work, f"{WATERMARK_DAYS} days")
    _finish(query)
    report = daily_quality(spark.read.parquet(os.path.join(work, "changes")))
    _report_passed_days(spark, query, report, os.path.join(work, "days"))
    return report


def _report_passed_days(spark: SparkSession, query: StreamingQuery, report: DataFrame, path: str) -> None:
    """Print and save the days of the report, with whether the watermark has passed their end."""
    seen = [p["eventTime"]["max"] for p in query.recentProgress if "max" in (p["eventTime"] or {})]
    if not seen:  # nothing new arrived: the saved report still holds
        return
    watermark = dt.datetime.fromisoformat(max(seen)) - dt.timedelta(days=WATERMARK_DAYS)
    try:
        before = spark.read.parquet(path).agg(F.max("watermark").alias("w")).first()["w"]
    except AnalysisException:
        before = None
    mark = F.greatest(F.lit(watermark), F.lit(before).cast("timestamp"))
    days = report.select("day").distinct().select("day", mark.alias("watermark"))
    days = days.withColumn("passed", F.date_add("day", 1) <= F.to_date("watermark"))
    rows = spark.createDataFrame(days.collect(), days.schema)
    rows.write.mode("append").parquet(path)
    passed = [r for r in rows.collect() if r["passed"]]
    print(f"watermark {watermark:%Y-%m-%d %H:%M}: passed {len(passed)} of {rows.count()} days")
