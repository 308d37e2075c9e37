"""Explaining saved networks from their probability tables.

The analysis reads the target's table in long form: one row per configuration of the
target's parents, holding P(target = positive | configuration). Parent configurations weigh
the same whatever their support (the count-weighted variant is separate). Everything is an
unpivot of the parent list followed by grouped aggregates, so it runs unchanged for any
number of models and parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conversio.schema import TARGET

POSITIVE_STATES = ["1", "1.0"]  # how the positive state of a binary target is saved


def positive_rows(cells: DataFrame, target: str = TARGET) -> DataFrame:
    """(model, cell, parent_states, prob) for the target's positive-state cells."""
    return cells.filter((F.col("node") == target) & F.col("node_state").isin(*POSITIVE_STATES)).select(
        "model", "parent_states", "prob"
    )


def _unpivoted(pos: DataFrame) -> DataFrame:
    return pos.select("model", "prob", F.explode("parent_states").alias("ps")).select(
        "model", "prob", F.col("ps.variable").alias("feature"), F.col("ps.state").alias("state")
    )


def _model_means(pos: DataFrame) -> DataFrame:
    return pos.groupBy("model").agg(F.count(F.lit(1)).alias("_n_model"), F.avg("prob").alias("_m"))


def state_expectations(cells: DataFrame, target: str = TARGET) -> DataFrame:
    """model, feature, state, n_configs, expected_p_intent_1: overall rows (feature and state
    NULL) and one row per parent feature and state."""
    pos = positive_rows(cells, target)
    overall = pos.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_configs"), F.avg("prob").alias("expected_p_intent_1")
    ).select(
        "model",
        F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("state"),
        "n_configs",
        "expected_p_intent_1",
    )
    per_state = _unpivoted(pos).groupBy("model", "feature", "state").agg(
        F.count(F.lit(1)).alias("n_configs"), F.avg("prob").alias("expected_p_intent_1")
    )
    return overall.unionByName(per_state)


def _state_stats(cells: DataFrame, target: str) -> DataFrame:
    pos = positive_rows(cells, target)
    per_state = _unpivoted(pos).groupBy("model", "feature", "state").agg(
        F.count(F.lit(1)).alias("_n_s"), F.avg("prob").alias("_e")
    )
    return per_state.join(_model_means(pos), "model").withColumn("_w", F.col("_n_s") / F.col("_n_model"))


def _mi_term(e: F.Column, m: F.Column) -> F.Column:
    pos = F.when(e > 0, e * F.log2(e / m)).otherwise(F.lit(0.0))
    neg = F.when(e < 1, (1 - e) * F.log2((1 - e) / (1 - m))).otherwise(F.lit(0.0))
    return pos + neg


def mutual_information(cells: DataFrame, target: str = TARGET) -> DataFrame:
    """model, feature, mi_bits between each parent feature and the target.

    With e_s the mean probability over the rows with state s, w_s their share and
    m = sum w_s e_s: mi = sum w_s (e_s log2(e_s/m) + (1-e_s) log2((1-e_s)/(1-m))).
    """
    st = _state_stats(cells, target)
    m = F.sum(F.col("_w") * F.col("_e")).over(Window.partitionBy("model", "feature"))
    return (
        st.withColumn("_mf", m)
        .groupBy("model", "feature")
        .agg(F.sum(F.col("_w") * _mi_term(F.col("_e"), F.col("_mf"))).alias("mi_bits"))
    )


def top_features(mi: DataFrame, k: int = 10) -> DataFrame:
    """model, rank, feature, mi_bits, drill_down: the k features with the highest MI per
    model (ties by name), the first marked for drill-down."""
    order = Window.partitionBy("model").orderBy(F.col("mi_bits").desc(), F.col("feature").asc())
    ranked = mi.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("model", "rank", "feature", "mi_bits", (F.col("rank") == 1).alias("drill_down"))


def marginal_effects(cells: DataFrame, target: str = TARGET) -> DataFrame:
    """model, feature, state, expected_p_intent_1 and delta_vs_overall (against the model's
    mean over all its rows)."""
    st = _state_stats(cells, target)
    return st.select(
        "model",
        "feature",
        "state",
        F.col("_e").alias("expected_p_intent_1"),
        (F.col("_e") - F.col("_m")).alias("delta_vs_overall"),
    )


def sensitivity(effects: DataFrame, feature: str) -> DataFrame:
    """States of one feature ranked by expected probability in every model that uses it.

    Raises ValueError when the feature is a parent of the target in no model.
    """
    rows = effects.filter(F.col("feature") == feature)
    if rows.limit(1).count() == 0:
        raise ValueError(f"'{feature}' is not a parent of the target in any saved network")
    order = Window.partitionBy("model").orderBy(F.col("expected_p_intent_1").desc(), F.col("state").asc())
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "model", "rank", "state", "expected_p_intent_1", "delta_vs_overall"
    )


def dependencies(cells: DataFrame, target: str = TARGET) -> DataFrame:
    """model, feature, is_parent: every variable of a model other than the target, and
    whether it appears among the target's parents in the model's own tables."""
    variables = cells.filter(F.col("node") != target).select("model", F.col("node").alias("feature")).distinct()
    parents = (
        cells.filter(F.col("node") == target)
        .select("model", F.explode("parent_states").alias("ps"))
        .select("model", F.col("ps.variable").alias("feature"))
        .distinct()
        .withColumn("is_parent", F.lit(True))
    )
    return variables.join(parents, ["model", "feature"], "left").select(
        "model", "feature", F.coalesce(F.col("is_parent"), F.lit(False)).alias("is_parent")
    )


def explain_report(cells: DataFrame, target: str = TARGET) -> DataFrame:
    """Per model, parent feature and state: expected probability, effect against the overall
    mean, the feature's MI and its MI rank within the model."""
    effects = marginal_effects(cells, target)
    mi = mutual_information(cells, target)
    ranked = mi.withColumn(
        "mi_rank",
        F.row_number().over(Window.partitionBy("model").orderBy(F.col("mi_bits").desc(), F.col("feature").asc())).cast("int"),
    )
    return effects.join(ranked, ["model", "feature"]).select(
        "model", "feature", "state", "expected_p_intent_1", "delta_vs_overall", "mi_bits", "mi_rank"
    )


def count_weighted_effects(table: DataFrame, features: list[str]) -> DataFrame:
    """Expected positive probability per feature state, weighting configurations by support.

    ``table`` has one row per configuration: a text column per feature, ``prob`` (positive
    state) and ``support``. Unseen configurations weigh nothing.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("state")) for f in features])
    long = table.select(F.explode(entries).alias("e"), "prob", "support").select(
        "e.feature", "e.state", "prob", "support"
    )
    per = long.groupBy("feature", "state").agg(
        F.sum("support").alias("support"),
        F.sum(F.col("support") * F.col("prob")).alias("_sp"),
    )
    # Every configuration has one state of each feature, so the sums over one feature's
    # states are the sums over all configurations: the support-weighted overall mean.
    every = Window.partitionBy("feature")
    m = F.try_divide(F.sum("_sp").over(every), F.sum("support").over(every).cast("double"))
    e = F.try_divide(F.col("_sp"), F.col("support").cast("double"))
    return per.select(
        "feature", "state", "support", e.alias("expected_p_intent_1"), (e - m).alias("delta_vs_overall")
    )


def saved_target_table(cells: DataFrame, features: list[str], target: str = TARGET) -> DataFrame:
    """The target's cells in flat long form: model, <target>_state, one text column per
    feature (NULL when not a parent) and prob. States stay exactly as saved."""
    t = cells.filter(F.col("node") == target)
    by_var = F.map_from_entries(
        F.transform("parent_states", lambda ps: F.struct(ps["variable"], ps["state"]))
    )
    t = t.withColumn("_m", by_var)
    return t.select(
        "model",
        F.col("node_state").alias(f"{target}_state"),
        *[F.col("_m").getItem(f).alias(f) for f in features],
        "prob",
    )
