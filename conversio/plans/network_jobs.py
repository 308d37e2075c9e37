"""Network jobs: fit the funnel and collider networks, score held-out rows, export tables.

The split session states are materialised once per job (checkpointed to the shared folder,
or persisted when no checkpoint folder is configured), because fitting reads the training
part and scoring reads the validation part of the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.operators.calibration import isotonic_apply, isotonic_fit
from conversio.operators.explain import count_weighted_effects
from conversio.operators.metrics import brier_score, full_report, labelled_report, ranking_metrics
from conversio.operators.network import BayesNet, Dag, dag_from_edge_table, funnel_edges
from conversio.operators.prepare import discrete_sessions, stratified_split
from conversio.plans import session_jobs as S
from conversio.schema import COLLIDER_EVIDENCE, FUNNEL_FEATURES, TARGET
from conversio.session import materialize, show_all
from conversio.sources import io
from conversio.sources.tables import read_table

COLLIDER_MODEL = "bn_collider_a10"


def fit_funnel(train: DataFrame, features: list[str] = FUNNEL_FEATURES, label: str = TARGET, alpha: float = 1.0) -> BayesNet:
    """Fit the funnel network over ``features`` and the label on state-text training rows."""
    dag = Dag.from_edges(funnel_edges(list(features) + [label], label), extra_nodes=[label])
    data = train.select(*features, F.col(label).cast("string").alias(label))
    return BayesNet.fit(data, dag, alpha)


def network_quality(
    sessions: DataFrame,
    features: list[str] = FUNNEL_FEATURES,
    key: str = "session_id",
    label: str = TARGET,
    alpha: float = 1.0,
    share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Split the sessions, fit the funnel network on the training part, score the validation
    part by table lookup and report n_validation, positives_validation, configurations_seen,
    auroc, aupr and brier in one row."""
    states = discrete_sessions(sessions, features, key, label)
    split = materialize(stratified_split(states, key, label, share, seed))
    model = fit_funnel(split.filter(~F.col("is_validation")), features, label, alpha)
    valid = split.filter(F.col("is_validation"))
    scored = model.score_lookup(valid, label).select(F.lit(0).alias("_all"), F.col("p_intent"), F.col(label).alias("y"))
    seen = model.cells.filter((F.col("node") == label) & (F.col("node_state") == model.positive(label))).count()
    rank = ranking_metrics(scored, ["_all"])
    brier = brier_score(scored, ["_all"]).select("_all", "brier")
    return rank.join(brier, "_all").select(
        F.col("n").alias("n_validation"),
        F.col("positives").alias("positives_validation"),
        F.lit(seen).cast("long").alias("configurations_seen"),
        F.col("auroc"),
        F.col("average_precision").alias("aupr"),
        F.col("brier"),
    )


# ---------------------------------------------------------------------------------------
# Funnel network on sessions


def _funnel_setup(spark: SparkSession, folder: str, alpha: float = 1.0):
    split = materialize(S.split_session_states(spark, folder))
    model = fit_funnel(split.filter(~F.col("is_validation")), alpha=alpha)
    return split, model


def intent_table(spark: SparkSession, model: BayesNet, features: list[str] = FUNNEL_FEATURES) -> DataFrame:
    """The fitted intent table: one row per parent configuration and intent state."""
    t = model.cpt_wide(spark, TARGET)
    return t.select(*features, F.col("node_state").alias("intent_state"), "prob", "support")


def bn_fit_funnel(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _funnel_setup(spark, folder)
    return intent_table(spark, model)


def bn_score(spark: SparkSession, folder: str) -> DataFrame:
    split, model = _funnel_setup(spark, folder)
    valid = split.filter(F.col("is_validation"))
    return model.score_lookup(valid, TARGET).select("session_id", "p_intent", F.col(TARGET).alias("y"))


def bn_score_partial(spark: SparkSession, folder: str) -> DataFrame:
    split, model = _funnel_setup(spark, folder)
    valid = split.filter(F.col("is_validation"))
    return model.score_exact(valid, TARGET, FUNNEL_FEATURES).select("session_id", "p_intent", F.col(TARGET).alias("y"))


def bn_score_with_support(spark: SparkSession, folder: str) -> DataFrame:
    """Exact scores with the training support of each fully observed configuration."""
    split, model = _funnel_setup(spark, folder)
    valid = split.filter(F.col("is_validation"))
    scored = model.score_exact(valid, TARGET, FUNNEL_FEATURES)
    support = model.score_lookup(valid.select("session_id", *FUNNEL_FEATURES), TARGET, out_col="_lp", support_col="support")
    out = scored.join(support.select("session_id", "support"), "session_id", "left")
    return out.select("session_id", "p_intent", "support", F.col(TARGET).alias("y"))


def what_if_rescore(spark: SparkSession, folder: str, feature: str = "reached_checkout", state: str = "1") -> DataFrame:
    """Posterior as observed, and with one feature set to a state; the difference."""
    split, model = _funnel_setup(spark, folder)
    valid = split.filter(F.col("is_validation"))
    base = model.score_exact(valid, TARGET, FUNNEL_FEATURES)
    changed = base.withColumnRenamed("p_intent", "_p0").withColumn(feature, F.lit(state))
    rescored = model.score_exact(changed, TARGET, FUNNEL_FEATURES, out_col="p_what_if")
    return rescored.select(
        "session_id", F.col("_p0").alias("p_intent"), "p_what_if", (F.col("p_what_if") - F.col("_p0")).alias("delta")
    )


def missing_as_state_scoring(spark: SparkSession, folder: str, missing: str = "missing") -> DataFrame:
    """Funnel network where a NULL feature is the state 'missing' instead of unobserved."""
    states = S.split_session_states(spark, folder)
    filled = states.select(
        "session_id", *[F.coalesce(F.col(f), F.lit(missing)).alias(f) for f in FUNNEL_FEATURES], TARGET, "is_validation"
    )
    split = materialize(filled)
    model = fit_funnel(split.filter(~F.col("is_validation")))
    valid = split.filter(F.col("is_validation"))
    return model.score_exact(valid, TARGET, FUNNEL_FEATURES).select("session_id", "p_intent", F.col(TARGET).alias("y"))


def cpt_count_weighted_effects(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _funnel_setup(spark, folder)
    pos = model.positive(TARGET)
    table = intent_table(spark, model).filter(F.col("intent_state") == pos)
    return count_weighted_effects(table, FUNNEL_FEATURES)


def bn_root_prior(spark: SparkSession, folder: str, alpha: float = 5.0) -> DataFrame:
    """The label's smoothed marginal over all clean sessions, as a root node."""
    clean = S.clean_sessions(spark, folder, []).select(F.col(TARGET).cast("string").alias(TARGET))
    model = BayesNet.fit(clean, Dag.from_edges([], extra_nodes=[TARGET]), alpha)
    t = model.cpt_wide(spark, TARGET)
    return t.select(F.col("node_state").alias("intent_state"), "prob").join(
        clean.groupBy(F.col(TARGET).alias("intent_state")).agg(F.count(F.lit(1)).alias("n")), "intent_state"
    ).select("intent_state", "n", "prob")


def cpt_export_long(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every node's fitted table in long form with its true parents; also written as CSV."""
    _, model = _funnel_setup(spark, folder)
    cpt = model.cpt_long(spark)
    io.write_csv(io.cpt_long_flat(cpt), out_dir or io.output_folder(spark, "cpt_long"))
    return cpt


def cpt_export_wide(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The intent table as a matrix: a row per intent state, a column per configuration."""
    _, model = _funnel_setup(spark, folder)
    wide = io.cpt_wide(model.cpt_long(spark, [TARGET]), TARGET)
    io.write_csv(wide, out_dir or io.output_folder(spark, "cpt_wide"))
    return wide


def bn_isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Exact network scores (rounded to 10 decimals) calibrated with an isotonic map fitted
    on the training sessions' scores."""
    split, model = _funnel_setup(spark, folder)
    scored = model.score_exact(split, TARGET, FUNNEL_FEATURES).withColumn("p_intent", F.round("p_intent", 10))
    scored = materialize(scored.select("session_id", "p_intent", F.col(TARGET).alias("y"), "is_validation"))
    knots = isotonic_fit(scored.filter(~F.col("is_validation")), [], x="p_intent", y="y")
    valid = scored.filter(F.col("is_validation"))
    return isotonic_apply(valid, knots, [], x="p_intent").select("session_id", "p_intent", "p_calibrated", "y")


def bn_train_score_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole network job: read, validate (quarantining rejected records), split, fit,
    score held-out sessions exactly, and export predictions, tables and metrics."""
    out = out_dir or io.output_folder(spark, "bn_train_score_export")
    S.validate_session_table(spark, folder, quarantine=f"{out}/quarantine")
    split, model = _funnel_setup(spark, folder)
    valid = split.filter(F.col("is_validation"))
    preds = materialize(
        model.score_exact(valid, TARGET, FUNNEL_FEATURES).select("session_id", "p_intent", F.col(TARGET).alias("y"))
    )
    io.write_csv(preds, f"{out}/predictions")
    cpt = model.cpt_long(spark)
    io.write_csv(io.cpt_long_flat(cpt), f"{out}/cpt_long")
    io.write_csv(io.cpt_wide(cpt, TARGET), f"{out}/intent_cpt_wide")
    report = full_report(preds.withColumn("_m", F.lit("BayesNet")), ["_m"], p="p_intent", y="y").select(
        F.col("roc_auc").alias("AUROC"), F.col("pr_auc").alias("AUPR"), F.col("brier").alias("Brier")
    )
    io.write_csv(report.coalesce(1), f"{out}/metrics")
    return preds


# ---------------------------------------------------------------------------------------
# Collider network on visits


def _visit_states(spark: SparkSession, folder: str) -> DataFrame:
    visits = S.clean_visits(spark, folder)
    variables = [c for c in visits.columns if c not in ("visit_id", TARGET)]
    states = discrete_sessions(visits, variables, "visit_id", TARGET)
    return stratified_split(states, "visit_id", TARGET)


def _collider_setup(spark: SparkSession, folder: str):
    split = materialize(_visit_states(spark, folder))
    dag = dag_from_edge_table(read_table(spark, folder, "dag_edges"), COLLIDER_MODEL)
    train = split.filter(~F.col("is_validation")).select(
        *[F.col(v).cast("string").alias(v) for v in dag.nodes]
    )
    return split, BayesNet.fit(train, dag, alpha=10.0)


def bn_fit_cpts(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _collider_setup(spark, folder)
    return model.cpt_long(spark)


def bn_score_any_dag(spark: SparkSession, folder: str) -> DataFrame:
    split, model = _collider_setup(spark, folder)
    valid = split.filter(F.col("is_validation"))
    return model.score_exact(valid, TARGET, COLLIDER_EVIDENCE).select("visit_id", "p_intent", F.col(TARGET).alias("y"))


def bn_attribute_posteriors(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """For each evidence variable and training state alone, P(high) and P(low) intent."""
    _, model = _collider_setup(spark, folder)
    alone = [F.array(*[F.when(F.lit(u == v), F.lit(s)).alias(u) for u in COLLIDER_EVIDENCE]) for v in COLLIDER_EVIDENCE for s in model.states[v]]
    patterns = model.domains.select("_net", F.explode(F.array(*alone)).alias("_a")).select("_net", *[F.col("_a")[i].alias(v) for i, v in enumerate(COLLIDER_EVIDENCE)])
    table = model.posteriors(patterns, TARGET, COLLIDER_EVIDENCE, model.positive(TARGET))
    attr = F.coalesce(*[F.when(F.col(v).isNotNull(), F.lit(v)) for v in COLLIDER_EVIDENCE])
    state = F.coalesce(*[F.col(v) for v in COLLIDER_EVIDENCE])
    value = F.when(state == "0", "No").when(state == "1", "Yes").otherwise(state)
    out = table.select(
        attr.alias("attribute"),
        value.alias("value"),
        F.round(F.col("p"), 2).alias("intent_high"),
        F.round(1.0 - F.col("p"), 2).alias("intent_low"),
    )
    if show:
        titles = {"attribute": "Attribute", "value": "Value", "intent_high": "Intent = High", "intent_low": "Intent = Low"}
        show_all(out.orderBy("attribute", "value").withColumnsRenamed(titles))
    return out


def collider_score_report(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Eight metrics of the collider network's held-out scores, with the confusion counts."""
    scored = bn_score_any_dag(spark, folder).withColumn("model", F.lit("BayesNet"))
    report = full_report(scored, ["model"], p="p_intent", y="y").select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "log_loss", "brier", "tn", "fp", "fn", "tp"
    )
    report = materialize(report)
    if show:
        labelled_report(report).show(truncate=False)
        r = report.first()
        print(f"confusion matrix [[TN, FP], [FN, TP]] = [[{r['tn']}, {r['fp']}], [{r['fn']}, {r['tp']}]]")
    return report
