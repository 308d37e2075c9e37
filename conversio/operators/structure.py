"""Scores of network structures: how well a set of parents explains a variable.

The BDeu score of a family (a variable and its parents) is the logarithm of the data's marginal
likelihood under that family, so larger is better and needless parents cost. Scores of families
add up to the score of a network.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conversio.operators.network import Dag
from conversio.session import materialize


def log_gamma(x: Column) -> Column:
    """The natural logarithm of the gamma function for x > 0, to double precision.

    Stirling's series is exact enough from 10 on; smaller x are moved there by
    gamma(x + 1) = x gamma(x).
    """
    small = x < 10
    z = F.when(small, x + 10).otherwise(x)
    series = 0.0
    for c in (1 / 156, -691 / 360360, 1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12):
        series = series / (z * z) + c
    rising = x
    for k in range(1, 10):
        rising = rising * (x + k)
    stirling = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series / z
    return stirling - F.when(small, F.log(rising)).otherwise(0.0)


def _complete_counts(data: DataFrame, variables: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Rows without a NULL counted by their states, and the number of states of each variable."""
    counts = materialize(data.dropna(subset=variables).groupBy(*variables).agg(F.count(F.lit(1)).alias("_n")))
    sizes = counts.agg(*[F.count_distinct(v).alias(v) for v in variables]).first()
    return counts, {v: max(1, sizes[v]) for v in variables}


def _log_scores(cells: DataFrame, family: list[str], states: Column, configurations: Column, alpha: float) -> DataFrame:
    """BDeu score of each family from its cells (_config, _state, _n).

    ``states`` and ``configurations`` give the number of states of the variable and of its parents.
    """
    row, cell = alpha / configurations, alpha / (configurations * states)
    total = F.aggregate("_cells", F.lit(0.0), lambda s, n: s + n)
    gain = F.aggregate("_cells", F.lit(0.0), lambda s, n: s + log_gamma(cell + n) - log_gamma(cell))
    return (
        cells.groupBy(*family, "_config", "_state")
        .agg(F.sum("_n").cast("double").alias("_n"))
        .groupBy(*family, "_config")
        .agg(F.collect_list("_n").alias("_cells"))
        .groupBy(*family)
        .agg(F.sum(log_gamma(row) - log_gamma(row + total) + gain).alias("family_score"))
    )


def family_scores(data: DataFrame, families: list[tuple[str, tuple[str, ...]]], alpha: float = 1.0) -> DataFrame:
    """BDeu score of each (variable, parents) family: ``variable``, ``parents``, ``family_score``.

    ``data`` holds state text; rows with a NULL among the families' variables are left out. States
    are those of the remaining rows. Rows are first counted by their states, and each combination
    then adds to one cell of every family, so one shuffle serves all families.
    """
    families = sorted(set(families))
    counts, size = _complete_counts(data, sorted({v for variable, parents in families for v in (variable, *parents)}))

    def names(columns: list[Column]) -> Column:
        return F.array(*columns).cast("array<string>")

    cells = [
        F.struct(
            F.lit(v).alias("variable"),
            names([F.lit(p) for p in parents]).alias("parents"),
            F.lit(float(size[v])).alias("_r"),
            F.lit(math.prod(float(size[p]) for p in parents)).alias("_q"),
            names([F.col(p) for p in parents]).alias("_config"),
            F.col(v).alias("_state"),
        )
        for v, parents in families
    ]
    exploded = counts.select("_n", F.inline(F.array(*cells)))
    return _log_scores(exploded, ["variable", "parents", "_r", "_q"], F.col("_r"), F.col("_q"), alpha).select("variable", "parents", "family_score")


def parent_set_scores(data: DataFrame, order: list[str], alpha: float = 1.0) -> DataFrame:
    """BDeu score of every variable with every set of variables before it in ``order``.

    Returns ``variable``, ``parents`` (in that order) and ``family_score``; a set is a number whose
    bits choose from the order, so there are 2^k sets for the variable in place k.
    """
    counts, size = _complete_counts(data, order)
    own = [F.struct(F.lit(k).alias("_at"), F.col(v).alias("_state")) for k, v in enumerate(order)]
    states = F.array(*order)

    def chosen(values: Column) -> Column:
        return F.filter(values, lambda x, j: F.expr("_set").bitwiseAND(F.call_function("shiftleft", F.lit(1), j)) != 0)

    cells = (
        counts.select("_n", states.alias("_states"), F.inline(F.array(*own)))
        .withColumn("_set", F.explode(F.expr("sequence(0, shiftleft(1, _at) - 1)")))
        .select("_n", "_at", "_set", "_state", chosen(F.col("_states")).alias("_config"))
    )
    sizes = F.array(*[F.lit(float(size[v])) for v in order])
    product = F.aggregate(chosen(sizes), F.lit(1.0), lambda a, b: a * b)
    scores = _log_scores(cells, ["_at", "_set"], F.get(sizes, F.col("_at")), product, alpha)
    names = F.array(*map(F.lit, order))
    return scores.select(F.get(names, F.col("_at")).alias("variable"), chosen(names).alias("parents"), "family_score")


def best_parents(scores: DataFrame, tie: float = 0.001) -> DataFrame:
    """Per variable the parent set with the highest score; of those within ``tie`` of it, the
    smallest set, then the one whose joined names come first."""
    top = scores.groupBy("variable").agg(F.max("family_score").alias("_top"))
    close = scores.join(F.broadcast(top), "variable").filter(F.col("family_score") >= F.col("_top") - tie)
    rank = F.struct(F.size("parents"), F.array_join("parents", ","))
    return close.groupBy("variable").agg(F.min_by(F.struct("parents", "family_score"), rank).alias("_b")).select("variable", "_b.*")


def structure_scores(data: DataFrame, structures: dict[str, Dag], alpha: float = 1.0) -> DataFrame:
    """Per model and variable: ``family_score``, and ``model_score``, the sum over the model."""
    uses = [(model, v, list(dag.parents[v])) for model, dag in sorted(structures.items()) for v in dag.nodes]
    scores = family_scores(data, [(v, tuple(p)) for _, v, p in uses], alpha)
    listed = data.sparkSession.createDataFrame(uses, "model string, variable string, parents array<string>")
    scored = listed.join(scores, ["variable", "parents"])
    total = scored.groupBy("model").agg(F.sum("family_score").alias("model_score"))
    return scored.join(total, "model").select("model", "variable", "family_score", "model_score")
