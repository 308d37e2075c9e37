"""Contents of exported tables, states, posteriors of single attributes and rounded reports."""

import csv
import glob
import os
from collections import Counter

import brute
import pytest

from conversio.functions import round_half_away
from conversio.operators import metrics
from conversio.operators.network import BayesNet, Dag
from conversio.plans import log_jobs, network_jobs, session_jobs
from conversio.schema import COLLIDER_EVIDENCE, FUNNEL_FEATURES


def test_wide_table_has_a_column_for_each_configuration(spark, small, scratch):
    out = os.path.join(scratch, "wide")
    rows = network_jobs.cpt_export_wide(spark, small, out_dir=out).collect()
    train, _ = brute.split(brute.clean(brute.sessions(small)))
    net = brute.Network(train)
    assert [r.node_state for r in rows] == ["0", "1"]
    assert len(rows[0]) == 1 + len(net.tables["intent"]) // 2
    for (config, state), (prob, _) in net.tables["intent"].items():
        column = "|".join(f"{p}={s}" for p, s in zip(sorted(FUNNEL_FEATURES), config))
        assert rows[int(state)][column] == pytest.approx(prob, abs=1e-12)
    saved = [r for f in glob.glob(f"{out}/*.csv") for r in csv.DictReader(open(f))]
    assert {r["node_state"]: float(r[column]) for r in saved} == {r.node_state: pytest.approx(r[column]) for r in rows}


def test_discrete_states_of_clean_sessions(spark, odd):
    want = {r["session_id"]: r for r in brute.clean(brute.sessions(odd))}
    got = session_jobs.cast_discrete(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        own = want[r.session_id]
        assert [r[f] for f in FUNNEL_FEATURES] == [own[f] for f in FUNNEL_FEATURES] and r.intent == int(own["intent"])
        assert r.logged_in == (None if own["logged_in"] is None else str(int(own["logged_in"])))


def test_state_domains_are_those_of_training_sessions(spark, odd):
    train, _ = brute.split(brute.clean(brute.sessions(odd)))
    counts = {v: Counter(r[v] for r in train if r[v] is not None) for v in [*FUNNEL_FEATURES, "intent"]}
    want = {(v, s, i, n[s]) for v, n in counts.items() for i, s in enumerate(sorted(n))}
    assert set(map(tuple, session_jobs.state_domains(spark, odd).collect())) == want


def test_evidence_below_the_target_reaches_it(spark):
    # rain -> wet <- sprinkler, wet -> slippery; the target is a root and the evidence its descendants.
    rows = [dict(zip(("rain", "sprinkler", "wet", "slippery"), f"{k:04b}")) for k in range(16) for _ in range(1 + k * k % 7)]
    parents = {"rain": [], "sprinkler": [], "wet": ["rain", "sprinkler"], "slippery": ["wet"]}
    net = brute.Network(rows, parents, alpha=3.0)
    names = ", ".join(f"{v} string" for v in parents)
    model = BayesNet.fit(spark.createDataFrame([tuple(r.values()) for r in rows], names), Dag.from_edges([(p, v) for v, ps in parents.items() for p in ps]), 3.0)
    cases = [(a, b, c) for a in ("0", "1", None) for b in ("0", "1", None) for c in ("0", "1", None)]
    table = spark.createDataFrame(cases, "sprinkler string, wet string, slippery string")
    for r in model.score_exact(table, "rain", ["sprinkler", "wet", "slippery"], out_col="p").collect():
        assert r.p == pytest.approx(net.score(r.asDict(), target="rain"), abs=1e-11)


def test_attribute_posteriors_are_those_of_one_observed_value(spark, small):
    _, model = network_jobs._collider_setup(spark, small)
    got = {(r.attribute, r.value): (r.intent_high, r.intent_low) for r in network_jobs.bn_attribute_posteriors(spark, small, show=False).collect()}
    assert len(got) == sum(len(model.states[v]) for v in COLLIDER_EVIDENCE)
    cases = [(v, s) for v in COLLIDER_EVIDENCE for s in model.states[v]]
    rows = [(v, s, *[s if u == v else None for u in COLLIDER_EVIDENCE]) for v, s in cases]
    table = spark.createDataFrame(rows, "attribute string, state string, " + ", ".join(f"{u} string" for u in COLLIDER_EVIDENCE))
    for r in model.score_exact(table, "intent", COLLIDER_EVIDENCE, out_col="p").collect():
        high, low = got[r.attribute, {"0": "No", "1": "Yes"}.get(r.state, r.state)]
        assert high == pytest.approx(r.p, abs=0.005001) and high + low == pytest.approx(1, abs=0.0101)


def test_reports_round_halves_away_from_zero_and_carry_labels(spark, small, capsys):
    table = spark.createDataFrame([(0.00005,), (0.12345,), (-0.00005,)], "x double")
    assert [r.y for r in table.select(round_half_away("x", 4).alias("y")).collect()] == [0.0001, 0.1235, -0.0001]
    exact = {r.model: r for r in metrics.probability_report(log_jobs.labelled_log(spark, small), ["model"]).collect()}
    for r in log_jobs.metrics_report(spark, small).collect():
        own = exact[r.model]
        assert (r.n, r.AUROC, r.AUPR, r.Brier) == (own.n, *[None if x is None else pytest.approx(x, abs=0.0000501) for x in (own.auroc, own.average_precision, own.brier)])
    log_jobs.model_comparison_report(spark, small)
    printed = capsys.readouterr().out
    assert all(label in printed for label in ("|Model", "|Accuracy|Precision|Recall", "|F1", "|ROC AUC|PR AUC|Log Loss|Brier"))
