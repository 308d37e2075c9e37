"""Jobs that test, compare and choose purchase networks before others rely on them.

Networks are fitted for each week or fold in one pass over the sessions, scored on rows that they
never saw, and compared by structure or by held-out quality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conversio.operators import prepare as P
from conversio.operators.metrics import probability_report
from conversio.operators.network import BayesNet, Dag, funnel_edges
from conversio.operators.structure import best_parents, parent_set_scores, structure_scores
from conversio.plans import session_jobs as S
from conversio.plans.network_jobs import fit_funnel
from conversio.schema import FUNNEL_FEATURES, TARGET, VISIT_TO_SESSION
from conversio.session import materialize
from conversio.sources import io
from conversio.sources.tables import read_table

SCORE_DIGITS = 10


def _funnel(features: list[str] = FUNNEL_FEATURES) -> Dag:
    return Dag.from_edges(funnel_edges([*features, TARGET]), extra_nodes=[TARGET])


def pricing_session_weights(spark: SparkSession, folder: str, folds: int = 5, alpha: float = 1.0) -> DataFrame:
    """Every clean session's purchase probability from a network that never saw it.

    The sessions are counted once by fold and states. Each fold's training counts are the total less
    its own, so all networks come from one pass and are applied in another.
    """
    sessions = materialize(P.stratified_folds(S.session_states(spark, folder), folds))
    states = [*FUNNEL_FEATURES, TARGET]
    own = sessions.groupBy("fold", *states).agg(F.count(F.lit(1)).alias("n"))
    total = own.groupBy(*states).agg(F.sum("n").alias("n")).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    others = total.unionByName(own.withColumn("n", -F.col("n"))).withColumn(TARGET, F.col(TARGET).cast("string"))
    model = BayesNet.fit(others, _funnel(), alpha, net="fold", weight="n")
    scored = model.score_exact(sessions, TARGET, FUNNEL_FEATURES, out_col="weight", net="fold", positive="1")
    return scored.select("session_id", "fold", "weight", F.col(TARGET).alias("y"))


def bn_walk_forward_backtest(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Each week's sessions scored by a network fitted on what was known when the week began."""
    raw = S.raw_sessions(spark, folder)
    clean = P.clean_sessions(raw, columns=[*FUNNEL_FEATURES, "session_start"])
    sessions = materialize(P.discrete_sessions(clean, extra=[P.week_number("session_start").alias("week")]))
    last = sessions.agg(F.max("week").alias("w")).first()["w"] or 0
    known = materialize(P.known_by_week(raw, FUNNEL_FEATURES, through=last))
    model = BayesNet.fit(known.select("week", "n", *[F.col(c).cast("string").alias(c) for c in [*FUNNEL_FEATURES, TARGET]]), _funnel(), alpha, net="week", weight="n")
    scored = model.score_exact(sessions, TARGET, FUNNEL_FEATURES, net="week", positive="1")
    scored = scored.select("week", F.round("p_intent", SCORE_DIGITS).alias("p_intent"), F.col(TARGET).alias("y"))
    report = probability_report(materialize(scored.filter("p_intent IS NOT NULL")), ["week"])
    trained = known.groupBy("week").agg(F.sum("n").alias("n_train"))
    return report.join(trained, "week").select(
        P.monday(F.col("week")).alias("week"), "n_train", "n", "positives", "auroc", F.col("average_precision").alias("aupr"), "brier"
    )


def _session_name(visit_name: Column) -> Column:
    """The session column that a saved network's variable stands for."""
    return F.coalesce(F.create_map(*[F.lit(x) for pair in VISIT_TO_SESSION.items() for x in pair])[visit_name], visit_name)


def _session_state(saved: Column) -> Column:
    """The session state that a saved state stands for: flags may have been saved as floats."""
    return F.when(saved == "0.0", "0").when(saved == "1.0", "1").otherwise(saved)


def bn_structure_score(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """BDeu score of every saved network structure on the complete training sessions."""
    edges = read_table(spark, folder, "dag_edges").select("model", _session_name(F.col("parent")).alias("parent"), _session_name(F.col("child")).alias("child"))
    found: dict[str, list[tuple[str, str]]] = {}
    for r in edges.distinct().collect():
        found.setdefault(r["model"], []).append((r["parent"], r["child"]))
    variables = [*FUNNEL_FEATURES, TARGET]
    dags = {m: Dag.from_edges(sorted(e for e in pairs if set(e) <= set(variables)), extra_nodes=variables) for m, pairs in found.items()}
    train = S.split_session_states(spark, folder).filter(~F.col("is_validation")).select(*[F.col(v).cast("string").alias(v) for v in variables])
    return structure_scores(train, dags, alpha)


def bn_structure_learn(spark: SparkSession, folder: str, out_dir: str | None = None, alpha: float = 1.0) -> DataFrame:
    """For every variable, the earlier variables that explain it best on the training sessions.

    The learned edges are written to ``out_dir`` (a new folder unless given) as a saved network
    named "learned", in the form that ``dag_from_edge_table`` reads.
    """
    order = [*FUNNEL_FEATURES, TARGET]
    train = S.split_session_states(spark, folder).filter(~F.col("is_validation")).select(*[F.col(v).cast("string").alias(v) for v in order])
    scores = materialize(parent_set_scores(train, order, alpha))
    dag = _funnel()
    funnel = spark.createDataFrame([(v, [p for p in order if p in dag.parents[v]]) for v in order], "variable string, parents array<string>")
    now = funnel.join(scores, ["variable", "parents"]).select("variable", F.col("family_score").alias("funnel_score"))
    best = materialize(best_parents(scores).join(now, "variable"))
    edges = best.select(F.lit("learned").alias("model"), F.explode("parents").alias("parent"), F.col("variable").alias("child"))
    edges.write.mode("overwrite").parquet(out_dir or io.output_folder(spark, "learned_network"))
    return best


def network_promotion(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Held-out quality of a fresh funnel network and of every saved one; the best is published.

    The promoted network's tables are written in long form to ``out_dir``, a new folder unless given.
    """
    split = materialize(S.split_session_states(spark, folder))
    valid = split.filter("is_validation")
    pair = F.transform("parent_states", lambda p: F.struct(_session_name(p["variable"]).alias("variable"), _session_state(p["state"]).alias("state")))
    saved = materialize(
        read_table(spark, folder, "cpt_cells").select(
            "model", _session_name(F.col("node")).alias("node"), _session_state(F.col("node_state")).alias("node_state"), pair.alias("parent_states"), "prob"
        )
    )
    models = {r["model"]: BayesNet.from_cells(saved, None, r["model"]) for r in saved.select("model").distinct().collect()}
    models["fresh"] = fit_funnel(split.filter(~F.col("is_validation")))
    scored = None
    for name, model in sorted(models.items()):
        own = model.score_exact(valid, TARGET, FUNNEL_FEATURES, positive="1").select(
            F.lit(name).alias("model"), F.round("p_intent", SCORE_DIGITS).alias("p_intent"), F.col(TARGET).alias("y")
        )
        scored = own if scored is None else scored.unionByName(own)
    order = Window.orderBy(F.round("brier", SCORE_DIGITS).asc_nulls_last(), "model")
    report = materialize(
        probability_report(materialize(scored), ["model"])
        .withColumn("promoted", F.row_number().over(order) == 1)
        .select("model", "n", "auroc", F.col("average_precision").alias("aupr"), "brier", "promoted")
    )
    if best := report.filter("promoted").first():
        models[best["model"]].cpt_long(spark).write.mode("overwrite").parquet(out_dir or io.output_folder(spark, "promoted_network"))
    return report


def bn_float_feature_score(spark: SparkSession, folder: str, out_dir: str | None = None, column: str = "browse_value", alpha: float = 1.0) -> DataFrame:
    """Held-out scores of the funnel network with a binned float as a further feature.

    The quartile edges come from the training sessions alone. They are saved with the network's
    tables in ``out_dir`` (a new folder unless given), so that ``io.load_network`` can bin and score
    new sessions alike.
    """
    clean = S.clean_sessions(spark, folder, [*FUNNEL_FEATURES, column])
    split = materialize(P.stratified_split(P.discrete_sessions(clean, extra=[column])))
    edges = P.quantile_edges(split.filter(~F.col("is_validation")), column)
    binned = with_bin_states(split, {column: edges})
    features = [*FUNNEL_FEATURES, column]
    dag = Dag.from_edges([*funnel_edges([*FUNNEL_FEATURES, TARGET]), (column, TARGET)])
    train = binned.filter(~F.col("is_validation")).withColumn(TARGET, F.col(TARGET).cast("string"))
    model = BayesNet.fit(train, dag, alpha)
    io.save_network(model.cpt_long(spark), {column: edges}, out_dir or io.output_folder(spark, "float_feature_network"))
    scored = model.score_exact(binned.filter("is_validation"), TARGET, features, positive="1")
    return scored.select("session_id", F.col(column).cast("int").alias("browse_bin"), "p_intent", F.col(TARGET).alias("y"))


def with_bin_states(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Replace float columns by the text of their bin between saved edges; NULL and NaN stay NULL."""
    for column, own in edges.items():
        df = P.apply_bins(df, column, own).withColumn(column, F.col("bin").cast("string")).drop("bin", "bin_left", "bin_right")
    return df
