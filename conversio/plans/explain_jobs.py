"""Jobs that explain the saved networks from their probability tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.operators import explain as E
from conversio.operators import metrics as M
from conversio.plans.log_jobs import labelled_log
from conversio.schema import FUNNEL_FEATURES
from conversio.session import show_all
from conversio.sources.tables import read_table

DRILL_DOWN_FEATURE = "reached_checkout"


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cpt_cells")


def cpt_state_expectations(spark: SparkSession, folder: str) -> DataFrame:
    return E.state_expectations(cells(spark, folder))


def cpt_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    return E.mutual_information(cells(spark, folder))


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return E.top_features(E.mutual_information(cells(spark, folder)), 10)


def cpt_marginal_effects(spark: SparkSession, folder: str) -> DataFrame:
    return E.marginal_effects(cells(spark, folder))


def cpt_sensitivity(spark: SparkSession, folder: str, feature: str = DRILL_DOWN_FEATURE) -> DataFrame:
    return E.sensitivity(E.marginal_effects(cells(spark, folder)), feature)


def bn_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    return E.dependencies(cells(spark, folder))


def model_output_scan(spark: SparkSession, folder: str) -> DataFrame:
    return E.saved_target_table(cells(spark, folder), FUNNEL_FEATURES)


def cpt_explain_report(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Per model, parent feature and state: expected probability, effect and the feature's
    mutual information. Also shows the top-ten features, each model's top-feature
    sensitivity table, and the reliability curve and metrics of the logged predictions."""
    c = cells(spark, folder)
    report = E.explain_report(c)
    if show:
        mi = E.mutual_information(c)
        top = E.top_features(mi, 10)
        show_all(top.orderBy("model", "rank"))
        first = top.filter(F.col("drill_down")).select("model", F.col("feature").alias("_top"))
        effects = E.marginal_effects(c).join(first, "model").filter(F.col("feature") == F.col("_top"))
        show_all(effects.orderBy("model", F.col("expected_p_intent_1").desc(), "state"))
        log = labelled_log(spark, folder)
        show_all(M.reliability_curve(log, ["model"]).orderBy("model", "bin_left"))
        show_all(M.probability_report(log, ["model"]).orderBy("model"))
    return report
