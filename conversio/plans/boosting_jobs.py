"""Boosted-tree jobs on sessions and visits.

A fitted model is kept for the life of the Spark application, keyed by the input folder
and the settings, so the jobs that share "the model of gbt_train" fit it once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.operators import boosting as B
from conversio.operators.calibration import isotonic_apply, isotonic_fit
from conversio.operators.metrics import full_report, probability_report
from conversio.operators.prepare import stratified_split
from conversio.plans import session_jobs as S
from conversio.schema import FUNNEL_FEATURES, TARGET
from conversio.session import materialize
from conversio.sources import io
from conversio.sources.tables import read_table

SESSION_CATEGORICAL = ["traffic_source", "device"]
SESSION_NUMERIC = [f for f in FUNNEL_FEATURES if f not in SESSION_CATEGORICAL]
SESSION_SETTINGS = dict(max_iter=1200, max_depth=6, step_size=0.08)

VISIT_CATEGORICAL = ["traffic_source", "device"]
VISIT_NUMERIC = ["purchase_history", "filtering_actions", "basket_activity", "checkout_behaviour", "shipping_research"]
VISIT_SETTINGS = dict(max_iter=500, max_depth=6, step_size=0.1)

_fitted: dict[tuple, object] = {}


def _key(spark: SparkSession, folder: str, table: str, settings: dict) -> tuple:
    """Names the application, the settings and the table's present files, so that a changed table is fitted anew."""
    files = read_table(spark, folder, table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return (spark.sparkContext.applicationId, *sorted(settings.items()), *sorted(map(tuple, files.collect())))


def session_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sessions (typed as stored) with the seeded split flag."""
    clean = S.clean_sessions(spark, folder, FUNNEL_FEATURES).select("session_id", *FUNNEL_FEATURES, TARGET)
    return materialize(stratified_split(clean, "session_id", TARGET))


def session_model(spark: SparkSession, folder: str):
    """(split sessions, boosted model) for the session table, fitted once per application."""
    k = _key(spark, folder, "shop_sessions", SESSION_SETTINGS)
    if k not in _fitted:
        split = session_split(spark, folder)
        model = B.train_gbt(split.filter(~F.col("is_validation")), SESSION_CATEGORICAL, SESSION_NUMERIC, TARGET, **SESSION_SETTINGS)
        _fitted[k] = (split, model)
    return _fitted[k]


def gbt_train(spark: SparkSession, folder: str) -> DataFrame:
    split, model = session_model(spark, folder)
    valid = split.filter(F.col("is_validation"))
    return B.score(model, valid, keep=["session_id", TARGET]).select("session_id", "p_raw", F.col(TARGET).alias("y"))


def _calibrator(spark: SparkSession, folder: str) -> DataFrame:
    """Isotonic knots fitted on the validation sessions' raw scores."""
    return materialize(isotonic_fit(gbt_train(spark, folder), [], x="p_raw", y="y"))


def gbt_score(spark: SparkSession, folder: str) -> DataFrame:
    split, model = session_model(spark, folder)
    raw = B.score(model, split, keep=["session_id"])
    return isotonic_apply(raw, _calibrator(spark, folder), [], x="p_raw").select("session_id", "p_raw", "p_calibrated")


def gbt_calibration_holdout(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Calibrated scores whose calibrator saw neither the trees' training sessions nor those that judge it.

    The seeded split is applied again to the training sessions: its validation share fits the
    isotonic map, and the rest trains the trees. Prints the validation metrics before and after.
    """
    split = session_split(spark, folder)
    train = materialize(stratified_split(split.filter(~F.col("is_validation")).drop("is_validation"), "session_id", TARGET))
    model = B.train_gbt(train.filter(~F.col("is_validation")), SESSION_CATEGORICAL, SESSION_NUMERIC, TARGET, **SESSION_SETTINGS)
    parts = {"calibration": train.filter("is_validation"), "validation": split.filter("is_validation")}
    scored = [B.score(model, rows, keep=["session_id", TARGET]).withColumn("part", F.lit(part)) for part, rows in parts.items()]
    raw = materialize(scored[0].unionByName(scored[1]).select("session_id", "part", "p_raw", F.col(TARGET).alias("y")))
    knots = materialize(isotonic_fit(raw.filter("part = 'calibration'"), [], x="p_raw", y="y"))
    out = materialize(isotonic_apply(raw, knots, [], x="p_raw").select("session_id", "part", "p_raw", "p_calibrated", "y"))
    if show:
        both = F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).alias("p")) for c in ("p_raw", "p_calibrated")])
        valid = out.filter("part = 'validation'").select("y", F.inline(both))
        probability_report(valid, ["score"], p="p", y="y").select("score", "n", "auroc", "average_precision", "brier").orderBy(F.desc("score")).show()
    return out


def importance_table(spark: SparkSession, model: B.BoostedModel) -> DataFrame:
    rows = sorted(B.feature_importance(model), key=lambda fi: (-fi[1], fi[0]))
    return spark.createDataFrame(
        [(f, v, i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int"
    )


def gbt_feature_importance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    _, model = session_model(spark, folder)
    table = importance_table(spark, model)
    io.write_csv(table.orderBy("rank").coalesce(1), out_dir or io.output_folder(spark, "feature_importance"))
    return table


def gbt_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    split, model = session_model(spark, folder)
    return B.learning_curve(model, split.filter(~F.col("is_validation")), split.filter(F.col("is_validation")))


def _calibrated_validation(spark: SparkSession, folder: str, model: B.BoostedModel, knots: DataFrame) -> DataFrame:
    split, _ = session_model(spark, folder)
    valid = split.filter(F.col("is_validation"))
    raw = B.score(model, valid, keep=["session_id", TARGET])
    return isotonic_apply(raw, knots, [], x="p_raw").select(
        "session_id", F.col("p_calibrated").alias("p_intent"), F.col(TARGET).alias("y")
    )


def gbt_train_calibrate_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train, calibrate on the validation scores, and export predictions, importances, the
    model with its calibrator, and the ranking and calibration metrics."""
    out = out_dir or io.output_folder(spark, "gbt_train_calibrate_export")
    _, model = session_model(spark, folder)
    knots = _calibrator(spark, folder)
    preds = materialize(_calibrated_validation(spark, folder, model, knots))
    io.write_csv(preds, f"{out}/predictions")
    io.write_csv(importance_table(spark, model).orderBy("rank").coalesce(1), f"{out}/feature_importance")
    save_model(model, knots, f"{out}/model")
    report = full_report(preds, [], p="p_intent", y="y").select(
        F.col("roc_auc").alias("AUROC"), F.col("pr_auc").alias("AUPR"), F.col("brier").alias("Brier")
    )
    io.write_csv(report.coalesce(1), f"{out}/metrics")
    return preds


def save_model(model: B.BoostedModel, knots: DataFrame, path: str) -> None:
    """Model and calibrator side by side in one folder."""
    model.save(knots.sparkSession, os.path.join(path, "trees"))
    knots.write.mode("overwrite").parquet(os.path.join(path, "calibrator"))


def load_model(spark: SparkSession, path: str) -> tuple[B.BoostedModel, DataFrame]:
    model = B.BoostedModel.load(spark, os.path.join(path, "trees"))
    return model, spark.read.parquet(os.path.join(path, "calibrator"))


def gbt_model_save(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the model and calibrator, reload them, and score the validation sessions with both
    pairs; the scores agree exactly."""
    path = out_dir or io.output_folder(spark, "gbt_model")
    _, model = session_model(spark, folder)
    knots = _calibrator(spark, folder)
    save_model(model, knots, path)
    model2, knots2 = load_model(spark, path)
    before = _calibrated_validation(spark, folder, model, knots).select("session_id", F.col("p_intent").alias("p_before"))
    after = _calibrated_validation(spark, folder, model2, knots2).select("session_id", F.col("p_intent").alias("p_after"))
    return before.join(after, "session_id")


def visit_model(spark: SparkSession, folder: str):
    k = _key(spark, folder, "shop_visits", VISIT_SETTINGS)
    if k not in _fitted:
        from conversio.plans.network_jobs import _visit_states

        flags = _visit_states(spark, folder).select("visit_id", "is_validation")
        visits = S.clean_visits(spark, folder)
        split = materialize(visits.join(flags, "visit_id"))
        model = B.train_gbt(split.filter(~F.col("is_validation")), VISIT_CATEGORICAL, VISIT_NUMERIC, TARGET, **VISIT_SETTINGS)
        _fitted[k] = (split, model)
    return _fitted[k]


def gbt_predict_class(spark: SparkSession, folder: str) -> DataFrame:
    split, model = visit_model(spark, folder)
    valid = split.filter(F.col("is_validation"))
    return B.score(model, valid, keep=["visit_id", TARGET]).select("visit_id", "y_pred", F.col(TARGET).alias("y"))


def gbt_multiclass_quick_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    pred = gbt_predict_class(spark, folder)
    return pred.agg(
        F.count(F.lit(1)).alias("n_validation"),
        F.avg((F.col("y_pred") == F.col("y")).cast("double")).alias("accuracy"),
    )
