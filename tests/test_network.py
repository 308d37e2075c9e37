import itertools
import random

import pytest
from pyspark.sql import functions as F

from conversio.operators.network import BayesNet, Dag, funnel_edges, positive_state
from conversio.schema import FUNNEL_FEATURES


def tables_of(model, spark):
    """Every table as a dict from (parent states, node state) to (probability, support)."""
    out = {v: {} for v in model.dag.nodes}
    for r in model.cpt_long(spark).collect():
        out[r.node][tuple(p.state for p in r.parent_states), r.node_state] = (r.prob, r.support)
    return out


def test_bdeu_cell(spark):
    # 19 positives in 132 rows of one parent configuration; the parent has 512 configurations
    # when nine binary parents are crossed, so build exactly that: 9 binary parents with a
    # value pattern covering all combinations at least once elsewhere is not needed, as q is
    # the product of the parents' training cardinalities.
    parents = [f"p{i}" for i in range(9)]
    rows = [tuple(["0"] * 9) + ("1",)] * 19 + [tuple(["0"] * 9) + ("0",)] * 113
    rows += [tuple(["1"] * 9) + ("0",)]
    df = spark.createDataFrame(rows, ", ".join(f"{p} string" for p in parents) + ", y string")
    dag = Dag.from_edges([(p, "y") for p in parents])
    model = BayesNet.fit(df, dag, alpha=1.0)
    table = tables_of(model, spark)["y"]
    prob, support = table[(tuple(["0"] * 9), "1")]
    assert support == 132
    assert prob == pytest.approx((19 + 1 / 1024) / (132 + 1 / 512), abs=1e-15)
    unseen = tuple(["0"] * 8 + ["1"])
    assert table[(unseen, "1")] == (0.5, 0)


def test_root_prior(spark):
    df = spark.createDataFrame([(str(v),) for v in [0, 1, 0, 1, 1, 0, 1, 0]], "intent string")
    model = BayesNet.fit(df, Dag.from_edges([], extra_nodes=["intent"]), alpha=5.0)
    probs = {s: p for ((_, s), (p, _)) in tables_of(model, spark)["intent"].items()}
    assert probs == {"0": 0.5, "1": 0.5}


def test_funnel_edges():
    assert len(funnel_edges(FUNNEL_FEATURES + ["intent"])) == 12
    visits = ["visit_id", "traffic_source", "search_use", "device", "intent"]
    assert funnel_edges(visits) == [("traffic_source", "intent"), ("device", "intent")]
    assert funnel_edges(["traffic_source", "applied_filters", "intent"]) == [
        ("traffic_source", "intent"), ("applied_filters", "intent")
    ]


def test_positive_state():
    assert positive_state(["0", "1"]) == "1"
    assert positive_state(["0.0", "1.0"]) == "1.0"
    assert positive_state(["2", "5"]) == "5"
    assert positive_state(["high", "low"]) == "low"


def _brute_force(model, tables, target, evidence):
    """P(target = positive | evidence) by enumerating the full joint."""
    nodes = list(model.dag.nodes)
    pos = model.positive(target)
    num = den = 0.0
    for states in itertools.product(*[[evidence[v]] if v in evidence else model.states[v] for v in nodes]):
        a = dict(zip(nodes, states))
        p = 1.0
        for n in nodes:
            p *= tables[n][(tuple(a[q] for q in model.dag.parents[n]), a[n])][0]
        den += p
        if a[target] == pos:
            num += p
    return num / den


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_scoring_equals_enumeration(spark, seed):
    rnd = random.Random(seed)
    names = ["a", "b", "c", "d", "t"]
    edges = [(p, c) for i, c in enumerate(names) for p in names[:i] if rnd.random() < 0.5]
    card = {"a": 3, "b": 2, "c": 2, "d": 3, "t": 2}
    rows = []
    for _ in range(300):
        rows.append(tuple(str(rnd.randrange(card[v])) for v in names))
    train = spark.createDataFrame(rows, ", ".join(f"{v} string" for v in names))
    model = BayesNet.fit(train, Dag.from_edges(edges, extra_nodes=names), alpha=2.0)
    evidence = ["a", "b", "c", "d"]
    cases = []
    for i in range(40):
        case = [str(rnd.randrange(card[v])) if rnd.random() < 0.6 else None for v in evidence]
        if i % 7 == 0:
            case[0] = "9"  # a state never seen in training counts as unobserved
        cases.append((i, *case))
    cases.append((99, None, None, None, None))
    df = spark.createDataFrame(cases, "id long, a string, b string, c string, d string")
    got = {r.id: r.p_intent for r in model.score_exact(df, "t", evidence).collect()}
    tables = tables_of(model, spark)
    for i, *case in cases:
        ev = {v: s for v, s in zip(evidence, case) if s is not None and s in model.states[v]}
        assert got[i] == pytest.approx(_brute_force(model, tables, "t", ev), abs=1e-10)


def test_a_network_of_24_features_scores_like_enumeration(spark):
    # The joint table of these 25 variables has 33 million cells; none of it is built.
    rnd = random.Random(5)
    names = [f"f{i:02}" for i in range(24)]
    edges = [(names[i - d], names[i]) for i in range(24) for d in (1, 2) if i >= d] + [(v, "t") for v in ("f03", "f11", "f20")] + [("t", "z")]
    rows = [[str(rnd.randrange(2)) for _ in names] for _ in range(400)]
    rows = [(*r, str(int(r[3] == r[11])), r[20]) for r in rows]
    train = spark.createDataFrame(rows, ", ".join(f"{v} string" for v in [*names, "t", "z"]))
    model = BayesNet.fit(train, Dag.from_edges(edges), alpha=2.0)
    cases = []
    for i in range(12):
        missing = set(rnd.sample([*names, "z"], 9))
        cases.append((i, *[None if v in missing else str(rnd.randrange(2)) for v in [*names, "z"]]))
    cases.append((99, *[None] * 25))
    df = spark.createDataFrame(cases, "id long, " + ", ".join(f"{v} string" for v in [*names, "z"]))
    got = {r.id: r.p_intent for r in model.score_exact(df, "t", [*names, "z"]).collect()}
    tables = tables_of(model, spark)
    for i, *case in cases[:-1]:
        ev = {v: s for v, s in zip([*names, "z"], case) if s is not None}
        assert got[i] == pytest.approx(_brute_force(model, tables, "t", ev), abs=1e-10)
    assert 0 < got[99] < 1


def test_lookup_equals_exact_when_observed(spark, small):
    from conversio.plans.network_jobs import _funnel_setup

    split, model = _funnel_setup(spark, small)
    valid = split.filter(F.col("is_validation"))
    look = {r.session_id: r.p_intent for r in model.score_lookup(valid, "intent").collect()}
    exact = {r.session_id: r.p_intent for r in model.score_exact(valid, "intent", FUNNEL_FEATURES).collect()}
    assert look and all(exact[k] == pytest.approx(v, abs=1e-11) for k, v in look.items())


def test_cpt_long_sums_to_one_and_true_parents(spark, small):
    from conversio.plans.network_jobs import _funnel_setup

    _, model = _funnel_setup(spark, small)
    cpt = model.cpt_long(spark)
    sums = cpt.groupBy("node", "parent_states").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    intent_parents = cpt.filter("node = 'intent'").select(F.transform("parent_states", lambda p: p["variable"]).alias("v")).first().v
    assert intent_parents == sorted(FUNNEL_FEATURES) and "intent" not in intent_parents
