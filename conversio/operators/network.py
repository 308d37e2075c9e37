"""Discrete Bayesian networks on Spark: structure, BDeu fitting, exact scoring.

A fitted network is two DataFrames: the states of each variable, and the cells of its probability
tables. Only parent configurations that occur in the data are stored; every other one has the same
probability 1 / r for each of the node's r states. The model's size is thus bounded by the data and
not by the product of all states, and nothing of it passes through the driver.

Fitting reads the data once: rows are counted by their states (partial aggregation folds hot
combinations map-side), and each combination adds its count to one cell of every node's table. A
``net`` column fits one network for each of its values in the same pass, for example one for each
fold or week.

Scoring is exact, by variable elimination. Each distinct pattern of evidence becomes a row, an
unobserved variable a row for each of its states; the node tables are joined one after another and
multiplied in, and a variable is summed out as soon as no later table needs it. The work depends on
the patterns that occur and on how many unobserved variables are open at once.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.schema import FUNNEL_CHAIN, FUNNEL_FEATURES, TARGET
from conversio.session import broadcast_if_small, materialize

# Summed posteriors are rounded to this many decimals, so that float noise from the order of
# the sums cannot split scores that are mathematically tied.
POSTERIOR_DIGITS = 12

# The column that tells networks fitted together apart.
NET = "_net"


# ---------------------------------------------------------------------------------------
# Structure


def funnel_edges(columns: list[str], target: str = TARGET) -> list[tuple[str, str]]:
    """Edges of the funnel network for a table with these columns.

    Each link of the funnel chain whose two ends are columns (a missing step is not bridged),
    then every present candidate feature into the target.
    """
    present = set(columns)
    edges = [(a, b) for a, b in zip(FUNNEL_CHAIN, FUNNEL_CHAIN[1:]) if a in present and b in present]
    edges += [(f, target) for f in FUNNEL_FEATURES if f in present]
    return edges


@dataclass(frozen=True)
class Dag:
    """A directed acyclic graph: nodes in topological order, parents sorted by name."""

    nodes: tuple[str, ...]
    parents: dict[str, tuple[str, ...]] = field(hash=False)

    @classmethod
    def from_edges(cls, edges: list[tuple[str, str]], extra_nodes: list[str] = ()) -> "Dag":
        names: list[str] = []
        for p, c in edges:
            for v in (p, c):
                if v not in names:
                    names.append(v)
        for v in extra_nodes:
            if v not in names:
                names.append(v)
        parents = {v: tuple(sorted({p for p, c in edges if c == v})) for v in names}
        order: list[str] = []
        pending = list(names)
        while pending:
            ready = [v for v in pending if all(p in order for p in parents[v])]
            if not ready:
                raise ValueError(f"edges contain a cycle among {pending}")
            order.extend(ready)
            pending = [v for v in pending if v not in ready]
        return cls(tuple(order), parents)

    @property
    def edges(self) -> list[tuple[str, str]]:
        return [(p, c) for c in self.nodes for p in self.parents[c]]

    def family(self, node: str) -> tuple[str, ...]:
        return (node,) + self.parents[node]

    def ancestors_of(self, variables: list[str]) -> list[str]:
        """The variables together with all their ancestors, in topological order."""
        keep = set(variables)
        stack = list(variables)
        while stack:
            for p in self.parents[stack.pop()]:
                if p not in keep:
                    keep.add(p)
                    stack.append(p)
        return [v for v in self.nodes if v in keep]

    def summing_order(self, variables: list[str], keep: str) -> list[tuple[str, list[str]]]:
        """An order in which to multiply the tables of ``variables`` (closed under parents), with the
        variables that can be summed out after each one because no later table needs them.

        Parents come first; among the nodes that are ready, the one that leaves fewest variables
        open is taken. ``keep`` is never summed out.
        """
        waiting = {v: {c for c in variables if v in self.parents[c]} for v in variables}
        left, open_now, steps = list(variables), [], []
        while left:
            ready = [v for v in left if not set(self.parents[v]) & set(left)]

            def closed_by(v: str) -> list[str]:
                return [u for u in [*open_now, v] if u != keep and waiting[u] <= {v}]

            node = max(ready, key=lambda v: len(closed_by(v)))
            closed = closed_by(node)
            steps.append((node, closed))
            left.remove(node)
            open_now = [u for u in [*open_now, node] if u not in closed]
            for u in waiting:
                waiting[u].discard(node)
        return steps


def dag_from_edge_table(edges: DataFrame, model: str) -> Dag:
    """Read one saved network's structure from an edge table (model, parent, child)."""
    rows = edges.filter(F.col("model") == model).select("parent", "child").collect()
    if not rows:
        raise ValueError(f"no edges saved for model '{model}'")
    return Dag.from_edges(sorted((r["parent"], r["child"]) for r in rows))


def positive_state(states: list[str]) -> str:
    """The state read as "positive": '1', else one equal to 1 as a number, else the
    numerically largest, else the last."""
    if "1" in states:
        return "1"
    numeric = []
    for s in states:
        try:
            numeric.append((float(s), s))
        except ValueError:
            pass
    for value, s in numeric:
        if value == 1.0:
            return s
    if numeric:
        return max(numeric)[1]
    return states[-1]


# ---------------------------------------------------------------------------------------
# Fitted model


def _configuration(columns: list[str], prefix: str = "") -> Column:
    return F.array(*[F.col(prefix + c) for c in columns]).cast("array<string>")


@dataclass
class BayesNet:
    """A fitted discrete network, or several with one structure that differ in ``NET``.

    ``domains`` has one row per network with each variable's sorted states. ``cells`` holds NET,
    node, config (the parents' states in ``dag.parents[node]`` order), node_state, prob and support
    (rows with that configuration), for configurations with rows only.
    """

    dag: Dag
    domains: DataFrame
    cells: DataFrame
    many: bool = False

    # ----- construction

    @classmethod
    def fit(cls, data: DataFrame, dag: Dag, alpha: float, net: str | None = None, weight: str | None = None) -> "BayesNet":
        """Fit BDeu-smoothed tables: theta = (N_jk + a/(r q)) / (N_j + a/q).

        ``data`` holds one state-text column per node; NULL is missing. A node's table counts
        the rows where the node and all its parents are present; its states are the distinct
        present values; q is the product of the parents' state counts, so a configuration
        never seen gets 1/r. ``net`` names a column with a network of its own for each value,
        ``weight`` one with the number of rows that a row stands for. A variable without any
        state leaves its children's tables uniform.
        """
        rows = F.sum(weight) if weight else F.count(F.lit(1))
        counts = materialize(
            data.groupBy((F.col(net) if net else F.lit(0)).alias(NET), *dag.nodes).agg(rows.alias("_n")).filter("_n > 0")
        )
        domains = materialize(counts.groupBy(NET).agg(*[F.sort_array(F.collect_set(v)).alias(v) for v in dag.nodes]))

        def parent_states(node: str) -> Column:
            # As doubles: with many parents the product exceeds an integer.
            sizes = [F.greatest(F.size(p), F.lit(1)).cast("double") for p in dag.parents[node]]
            return functools.reduce(lambda a, b: a * b, sizes, F.lit(1.0))

        shape = domains.select(
            NET,
            F.inline(F.array(*[F.struct(F.lit(v).alias("node"), F.col(v).alias("_states"), parent_states(v).alias("_q")) for v in dag.nodes])),
        )
        family = [F.struct(F.lit(v).alias("node"), _configuration(dag.parents[v]).alias("config"), F.col(v).alias("node_state")) for v in dag.nodes]
        present = F.col("node_state").isNotNull() & F.forall("config", lambda s: s.isNotNull())
        n_jk = counts.select(NET, "_n", F.inline(F.array(*family))).filter(present).groupBy(NET, "node", "config", "node_state").agg(F.sum("_n").alias("_n"))
        n_j = n_jk.groupBy(NET, "node", "config").agg(
            F.sum("_n").alias("support"), F.map_from_entries(F.collect_list(F.struct("node_state", "_n"))).alias("_of")
        )
        theta = (F.coalesce(F.col("_of")[F.col("node_state")], F.lit(0)) + alpha / (F.size("_states") * F.col("_q"))) / (
            F.col("support") + alpha / F.col("_q")
        )
        cells = (
            n_j.join(F.broadcast(shape), [NET, "node"])
            .withColumn("node_state", F.explode("_states"))
            .select(NET, "node", "config", "node_state", theta.alias("prob"), "support")
        )
        return cls(dag, domains, materialize(cells), net is not None)

    @classmethod
    def from_cells(cls, cells: DataFrame, edges: DataFrame | None, model: str) -> "BayesNet":
        """Load a saved network from its long-form cells (node, node_state, parent_states, prob).

        The structure is read from the cells' parent lists (their true parents); saved edges,
        when given, must agree with them.
        """
        own = cells.filter(F.col("model") == model)
        families = own.select("node", F.transform("parent_states", lambda p: p["variable"]).alias("parents")).distinct().collect()
        if not families:
            raise ValueError(f"no cells saved for model '{model}'")
        found = sorted({(p, f["node"]) for f in families for p in f["parents"]})
        if edges is not None:
            saved = sorted(tuple(x) for x in edges.filter(F.col("model") == model).select("parent", "child").collect())
            if saved and saved != found:
                raise ValueError(f"saved edges of '{model}' disagree with its tables")
        dag = Dag.from_edges(found, extra_nodes=sorted({f["node"] for f in families}))
        table = materialize(
            own.select(
                F.lit(0).alias(NET),
                "node",
                F.transform(F.array_sort("parent_states"), lambda p: p["state"]).alias("config"),
                "node_state",
                "prob",
                F.lit(None).cast("long").alias("support"),
            )
        )
        states = [F.sort_array(F.collect_set(F.when(F.col("node") == v, F.col("node_state")))).alias(v) for v in dag.nodes]
        return cls(dag, materialize(table.groupBy(NET).agg(*states)), table)

    @functools.cached_property
    def states(self) -> dict[str, list[str]]:
        """The sorted states of each variable of a single network."""
        row = self.domains.first()
        return {v: list(row[v]) if row else [] for v in self.dag.nodes}

    def positive(self, variable: str) -> str:
        return positive_state(self.states[variable])

    # ----- tables as DataFrames

    def cpt_long(self, spark: SparkSession, nodes: list[str] | None = None) -> DataFrame:
        """Every cell, unseen configurations included: node, node_state, parent_states (ascending
        parent names), prob, support; with NET if several networks were fitted together."""
        grids = []
        for node in nodes or self.dag.nodes:
            grid = self.domains.select(NET, F.size(node).alias("_r"), F.explode(node).alias("node_state"), *[F.col(p).alias("_p_" + p) for p in self.dag.parents[node]])
            for p in self.dag.parents[node]:
                grid = grid.withColumn("_p_" + p, F.explode("_p_" + p))
            pairs = [F.struct(F.lit(p).alias("variable"), F.col("_p_" + p).alias("state")) for p in self.dag.parents[node]]
            named = F.array(*pairs).cast("array<struct<variable:string,state:string>>")
            grids.append(grid.select(NET, F.lit(node).alias("node"), "node_state", named.alias("parent_states"), _configuration(self.dag.parents[node], "_p_").alias("config"), "_r"))
        every = functools.reduce(DataFrame.unionByName, grids)
        return every.join(broadcast_if_small(self.cells), [NET, "node", "config", "node_state"], "left").select(
            NET,
            "node",
            "node_state",
            "parent_states",
            F.coalesce("prob", 1.0 / F.col("_r")).alias("prob"),
            F.when(F.col("prob").isNull(), F.lit(0)).otherwise(F.col("support")).cast("long").alias("support"),
        ).drop(*([] if self.many else [NET]))

    def cpt_wide(self, spark: SparkSession, node: str, prefix: str = "") -> DataFrame:
        """One node's table with one text column per parent, node_state, prob and support."""
        parents = self.dag.parents[node]
        return self.cpt_long(spark, [node]).select(
            *[F.col("parent_states")[i]["state"].alias(prefix + p) for i, p in enumerate(parents)],
            *[F.col(c).alias(prefix + c) for c in ("node_state", "prob", "support")],
        )

    # ----- inference

    def posteriors(self, patterns: DataFrame, target: str, evidence: list[str], positive: str) -> DataFrame:
        """``p``, the exact P(target = positive | evidence), for each row of NET and evidence states.

        The patterns must be distinct. A NULL, and a state that the network lacks, is unobserved.
        A positive state that the network lacks has probability 0.
        """
        steps = self.dag.summing_order(self.dag.ancestors_of([target, *evidence]), target)
        variables = [node for node, _ in steps]
        cells = broadcast_if_small(self.cells).select(*[F.col(c).alias("_t_" + c) for c in (NET, "node", "config", "node_state", "prob")])
        domains = F.broadcast(self.domains.select(F.col(NET).alias("_d_net"), F.struct(*variables).alias("_d")))
        keys = [NET, *["_e_" + v for v in evidence]]
        work = patterns.select(NET, *[F.col(v).alias("_e_" + v) for v in evidence]).join(domains, F.col(NET) == F.col("_d_net"))
        weight = F.lit(1.0).alias("_p")
        open_now: list[str] = []
        for node, closed in steps:
            states = F.col("_d")[node]
            if node in evidence:
                states = F.when(F.array_contains(states, F.col("_e_" + node)), F.array("_e_" + node)).otherwise(states)
            work = work.select(*keys, "_d", weight, *["_s_" + v for v in open_now], F.explode_outer(states).alias("_s_" + node)).join(
                cells.filter(F.col("_t_node") == node),
                [
                    F.col(NET) == F.col("_t_" + NET),
                    _configuration(self.dag.parents[node], "_s_") == F.col("_t_config"),
                    F.col("_s_" + node) == F.col("_t_node_state"),
                ],
                "left",
            )
            uniform = F.coalesce(F.try_divide(F.lit(1.0), F.size(F.col("_d")[node])), F.lit(1.0))
            weight = (F.col("_p") * F.coalesce("_t_prob", uniform)).alias("_p")
            open_now = [v for v in [*open_now, node] if v not in closed]
            if closed and node != variables[-1]:
                work = work.groupBy(*keys, *["_s_" + v for v in open_now]).agg(F.sum(weight).alias("_p")).join(domains, F.col(NET) == F.col("_d_net"))
                weight = F.col("_p")
        hit = F.sum(F.when(F.col("_s_" + target) == positive, weight).otherwise(0.0))
        found = work.groupBy(*keys).agg(F.round(F.try_divide(hit, F.sum(weight)), POSTERIOR_DIGITS).alias("p"))
        return found.select(NET, *[F.col("_e_" + v).alias(v) for v in evidence], "p")

    def score_exact(
        self,
        df: DataFrame,
        target: str,
        evidence: list[str],
        out_col: str = "p_intent",
        net: str | None = None,
        positive: str | None = None,
    ) -> DataFrame:
        """Add the exact posterior of the target's positive state given each row's evidence.

        NULL evidence and unseen states are summed out. The distinct patterns of evidence are scored
        once each and meet the rows in a null-safe equi-join, broadcast when their counted number
        allows. ``net`` names the column that tells which of several networks scores a row; a row
        without a network gets NULL.
        """
        evidence = [v for v in evidence if v in self.dag.nodes]
        own = (F.col(net) if net else F.lit(0)).alias(NET)
        patterns = df.select(own, *evidence).distinct()
        found = broadcast_if_small(materialize(self.posteriors(patterns, target, evidence, positive or self.positive(target))))
        keys = [F.col(NET).alias("_q_net"), *[F.col(v).alias("_q_" + v) for v in evidence]]
        same = [(F.col(net) if net else F.lit(0)) == F.col("_q_net"), *[F.col(v).eqNullSafe(F.col("_q_" + v)) for v in evidence]]
        return df.join(found.select(*keys, F.col("p").alias(out_col)), same, "left").drop("_q_net", *["_q_" + v for v in evidence])

    def score_lookup(self, df: DataFrame, target: str, out_col: str = "p_intent", support_col: str | None = None) -> DataFrame:
        """Rows whose target parents are all observed and seen, with the table value of the
        target's positive state at their configuration (other rows are dropped)."""
        parents = self.dag.parents[target]
        table = self.cells.filter((F.col("node") == target) & (F.col("node_state") == self.positive(target)))
        table = table.select(F.col("config").alias("_t_config"), F.col("prob").alias("_t_prob"), F.col("support").alias("_t_support"))
        seen = [F.coalesce(F.col(p).isin(*self.states[p]), F.lit(False)) for p in parents]
        out = df.filter(functools.reduce(lambda a, b: a & b, seen, F.lit(True))).join(
            broadcast_if_small(table), _configuration(parents) == F.col("_t_config"), "left"
        )
        out = out.withColumn(out_col, F.coalesce("_t_prob", F.lit(1.0 / max(1, len(self.states[target])))))
        if support_col:
            out = out.withColumn(support_col, F.coalesce("_t_support", F.lit(0)).cast("long"))
        return out.drop("_t_config", "_t_prob", "_t_support")
