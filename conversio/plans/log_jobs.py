"""Jobs over the prediction log: decisions, metrics per model, segment and day, calibration,
targeting lists and the CSV round trip.

The log is deduplicated once by its key and filtered to usable scores and labels; every
metric is then a grouped aggregate (ranking metrics use the bucketed running sums of
``operators.metrics``), so all models are evaluated in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conversio.functions import valid_probability
from conversio.operators import metrics as M
from conversio.operators.calibration import isotonic_apply, isotonic_fit
from conversio.plans import session_jobs as S
from conversio.session import materialize, show_all
from conversio.sources import io
from conversio.sources.tables import read_table

CALIBRATION_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "intent_predictions")


def labelled_log(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction rows once each, with a usable score and a 0/1 label."""
    return M.clean_prediction_log(predictions(spark, folder))


def threshold_classify(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    log = M.clean_prediction_log(predictions(spark, folder), need_label=False)
    return log.select("pred_id", "model", "p_intent", M.decide("p_intent", threshold).alias("y_pred"))


def auroc(spark: SparkSession, folder: str) -> DataFrame:
    return M.ranking_metrics(labelled_log(spark, folder), ["model"]).select("model", "n", "positives", "auroc")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return M.ranking_metrics(labelled_log(spark, folder), ["model"]).select(
        "model", "n", "positives", "average_precision"
    )


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    return M.brier_score(labelled_log(spark, folder), ["model"])


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return M.log_loss(labelled_log(spark, folder), ["model"])


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return M.classification_metrics(labelled_log(spark, folder), ["model"]).select("model", "n", "correct", "accuracy")


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    return M.classification_metrics(labelled_log(spark, folder), ["model"]).select(
        "model", "tp", "fp", "fn", "precision", "recall", "f1"
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_cells(labelled_log(spark, folder), ["model"])


def reliability_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.reliability_curve(labelled_log(spark, folder), ["model"])


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    r = M.probability_report(labelled_log(spark, folder), ["model"])
    return r.select(
        "model",
        "n",
        M.round_half_away("auroc", 4).alias("AUROC"),
        M.round_half_away("average_precision", 4).alias("AUPR"),
        M.round_half_away("brier", 4).alias("Brier"),
    )


def model_comparison_report(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Eight metrics of every logged model side by side; also printed as a labelled table."""
    r = M.full_report(labelled_log(spark, folder), ["model"])
    report = materialize(r.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "log_loss", "brier", "n"))
    if show:
        show_all(M.labelled_report(report))
    return report


def _with_device(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows with the device of their clean session (NULL when none or unknown)."""
    devices = S.clean_sessions(spark, folder, ["device"]).select("session_id", "device")
    return labelled_log(spark, folder).join(devices, "session_id", "left")


def metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    r = M.probability_report(_with_device(spark, folder), ["model", "device"])
    return r.select(
        "model", "device", "n", "positives", "auroc", F.col("average_precision").alias("aupr"), "brier"
    )


def prediction_log_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    # The UTC calendar day, whatever the session's time zone: whole days since the epoch.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    log = labelled_log(spark, folder).withColumn("day", utc_day)
    r = M.probability_report(log, ["model", "day"])
    return r.select(
        "model", "day", "n", "positives", "mean_p", "auroc", F.col("average_precision").alias("aupr"), "brier"
    )


def isotonic_fit_log(spark: SparkSession, folder: str) -> DataFrame:
    return isotonic_fit(labelled_log(spark, folder), ["model"], x="p_intent", y="y")


def isotonic_apply_log(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each model's rows scored on or after the cut-off with a map fitted on the
    rows scored before it."""
    log = predictions(spark, folder)
    cut = F.lit(CALIBRATION_CUTOFF).cast("timestamp")
    # Copies have equal times, so the filters may come first and reach the scan.
    earlier = M.clean_prediction_log(log.filter(F.col("scored_at") < cut))
    knots = materialize(isotonic_fit(earlier, ["model"], x="p_intent", y="y"))  # read several times below
    later = M.clean_prediction_log(log.filter(F.col("scored_at") >= cut)).select("pred_id", "model", "p_intent")
    return isotonic_apply(later, knots, ["model"], x="p_intent").select("pred_id", "model", "p_intent", "p_calibrated")


def current_scores(log: DataFrame) -> DataFrame:
    """Each model's latest usable score of a session (ties to the larger pred_id), from one partial aggregate."""
    latest = F.max_by(F.struct("p_intent", "scored_at"), F.struct("scored_at", "pred_id")).alias("_c")
    return log.filter(valid_probability("p_intent")).groupBy("model", "session_id").agg(latest).select("model", "session_id", "_c.*")


def target_sessions_by_score(spark: SparkSession, folder: str, top: int = 1000) -> DataFrame:
    """Per model, the ``top`` sessions with the highest current score."""
    order = Window.partitionBy("model").orderBy(F.col("p_intent").desc(), F.col("session_id").asc())
    ranked = current_scores(predictions(spark, folder)).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("model", "rank", "session_id", "p_intent", "scored_at")


def paired_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """AUROC and Brier score of each two models on the sessions that both have scored.

    A session has one current score for each model, so its pairs are few however often it was scored.
    """
    labels = S.clean_sessions(spark, folder, []).select("session_id", F.col("intent").alias("y"))
    scores = current_scores(predictions(spark, folder)).groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("model", "p_intent"))).alias("s"))
    couples = F.flatten(F.transform("s", lambda a: F.transform(F.filter("s", lambda b: b["model"] > a["model"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = materialize(
        scores.filter(F.size("s") > 1)
        .join(labels, "session_id")
        .select("y", F.inline(couples))
        .select("y", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), F.col("a.p_intent").alias("p_a"), F.col("b.p_intent").alias("p_b"))
    )
    key = ["model_a", "model_b"]
    error = {side: F.pow(F.col(f"p_{side}") - F.col("y"), 2) for side in "ab"}
    gap = error["a"] - error["b"]
    sums = pairs.groupBy(*key).agg(
        *[F.avg(e).alias(f"brier_{side}") for side, e in error.items()],
        F.round(F.avg(gap), 10).alias("brier_diff"),
        F.round(F.stddev_samp(gap) / F.sqrt(F.count(F.lit(1))), 10).alias("diff_se"),
    )
    ranks = {side: M.ranking_metrics(pairs, key, p=f"p_{side}").withColumnRenamed("auroc", f"auroc_{side}") for side in "ab"}
    joined = ranks["a"].join(ranks["b"].select(*key, "auroc_b"), key).join(sums, key)
    return joined.select(*key, "n", "positives", "auroc_a", "auroc_b", "brier_a", "brier_b", "brier_diff", "diff_se")


def predictions_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each model's rows as a CSV folder with a header, then read them back."""
    rows = predictions(spark, folder).dropDuplicates(["pred_id"]).select("model", "session_id", "p_intent", "y")
    out = out_dir or io.output_folder(spark, "predictions")
    io.write_csv(rows, out, partition_by=["model"])
    return io.read_predictions_csv(spark, out).select("model", "session_id", "p_intent", "y")
