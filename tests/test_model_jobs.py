"""Networks fitted for weeks, folds and bins, and their selection, against plain enumeration."""

import datetime as dt
import itertools
import math
import os
from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from conversio.operators import prepare as P
from conversio.operators.network import BayesNet, Dag, dag_from_edge_table
from conversio.operators.structure import log_gamma, structure_scores
from conversio.plans import model_jobs as J
from conversio.schema import FUNNEL_FEATURES, TARGET
from conversio.sources import io


@pytest.fixture(scope="module")
def rows(odd):
    return brute.clean(brute.sessions(odd))


def test_weights_come_from_the_other_folds(spark, odd, rows):
    got = {r.session_id: r for r in J.pricing_session_weights(spark, odd).collect()}
    assert len(got) == len(rows)
    fold = {r["session_id"]: i % 5 for c in "01" for i, r in enumerate(brute.ordered(rows, c))}
    nets = [brute.Network([r for r in rows if fold[r["session_id"]] != k]) for k in range(5)]
    for r in rows:
        own = got[r["session_id"]]
        assert (own.fold, own.y) == (fold[r["session_id"]], int(r["intent"]))
        assert own.weight == pytest.approx(nets[own.fold].score(r), abs=1e-10)


def test_walk_forward_uses_only_what_was_known(spark, odd, rows):
    raw = brute.sessions(odd)
    got = {r.week: r for r in J.bn_walk_forward_backtest(spark, odd).collect()}
    weeks = {}
    for r in rows:
        weeks.setdefault(brute.monday(r["session_start"]), []).append(r)
    for week, own in weeks.items():
        known = brute.clean(raw[raw.ingested_at < dt.datetime.combine(week, dt.time(), raw.ingested_at.dt.tz)])
        if not known:
            assert week not in got
            continue
        net = brute.Network(known)
        want = brute.quality([net.score(r) for r in own], [int(r["intent"]) for r in own])
        r = got.pop(week)
        assert (r.n_train, r.n, r.positives) == (len(known), *want[:2])
        assert [r.auroc, r.aupr, r.brier] == [x if x is None else pytest.approx(x, abs=1e-8) for x in want[2:]]
    assert not got


def test_a_correction_counts_from_the_next_monday(spark):
    # Made-up deliveries: session 1 is corrected in the second week and made invalid in the fourth.
    day = lambda d: dt.datetime(2026, 10, d, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame(
        [(1, day(5), "a", 0), (1, day(5), "a", 0), (1, day(14), "b", 1), (1, day(27), "b", -1), (2, day(12), "a", 1)],
        "session_id long, ingested_at timestamp, device string, intent int",
    )
    first = table.select(P.week_number(F.lit(day(5)))).first()[0]
    got = sorted((r.week - first, r.device, r.intent, r.n) for r in P.known_by_week(table, ["device"], through=first + 5).collect())
    assert got == [(1, "a", 0, 1), (2, "a", 1, 1), (2, "b", 1, 1), (3, "a", 1, 1), (3, "b", 1, 1), (4, "a", 1, 1), (5, "a", 1, 1)]
    assert table.select(P.monday(P.week_number(F.lit(day(11))))).first()[0] == dt.date(2026, 10, 5)


def test_log_gamma(spark):
    values = [1e-9, 1 / 1536, 0.3, 1.0, 2.0, 5.5, 9.99, 10.0, 123.25, 1e6, 1e12]
    got = [r.y for r in spark.createDataFrame([(x,) for x in values], "x double").select(log_gamma(F.col("x")).alias("y")).collect()]
    assert got == pytest.approx([math.lgamma(x) for x in values], rel=1e-13, abs=1e-13)


def test_structure_score_of_a_root_and_of_a_child(spark):
    table = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), (None, "x")], "u string, v string")
    got = {(r.model, r.variable): r for r in structure_scores(table, {"m": Dag.from_edges([("u", "v")]), "n": Dag.from_edges([], extra_nodes=["u", "v"])}).collect()}
    assert got["m", "u"].family_score == pytest.approx(-3.2425923514855) and got["n", "u"].family_score == got["m", "u"].family_score

    def branch(counts, cell):
        return math.lgamma(2 * cell) - math.lgamma(2 * cell + sum(counts)) + sum(math.lgamma(cell + n) - math.lgamma(cell) for n in counts)

    assert got["m", "v"].family_score == pytest.approx(branch([2, 1], 0.25) + branch([0, 1], 0.25))
    assert got["m", "v"].model_score == pytest.approx(got["m", "u"].family_score + got["m", "v"].family_score)


def test_structure_scores_cover_every_model(spark, small):
    got = J.bn_structure_score(spark, small).collect()
    assert len(got) == 9 * len({r.model for r in got}) and len({r.model_score for r in got if r.model.startswith("bn_funnel_a1")}) == 1


def test_learned_parents_have_the_best_score(spark, small, scratch):
    out = os.path.join(scratch, "learned")
    got = {r.variable: r for r in J.bn_structure_learn(spark, small, out_dir=out).collect()}
    order = [*FUNNEL_FEATURES, TARGET]
    train, _ = brute.split(brute.clean(brute.sessions(small)))
    rows = [r for r in train if all(r[v] is not None for v in order)]
    size = {v: len({r[v] for r in rows}) for v in order}

    def score(variable, parents):
        q, cells = math.prod(size[p] for p in parents), {}
        for r in rows:
            own = cells.setdefault(tuple(r[p] for p in parents), Counter())
            own[r[variable]] += 1
        a, b = 1 / q, 1 / q / size[variable]
        return sum(math.lgamma(a) - math.lgamma(a + c.total()) + sum(math.lgamma(b + n) - math.lgamma(b) for n in c.values()) for c in cells.values())

    for k, v in enumerate(order):
        sets = {c: score(v, c) for n in range(k + 1) for c in itertools.combinations(order[:k], n)}
        close = [c for c, x in sets.items() if x >= max(sets.values()) - 0.001]
        best = min(close, key=lambda c: (len(c), ",".join(c)))
        assert tuple(got[v].parents) == best and got[v].family_score == pytest.approx(sets[best], abs=1e-8)
        assert got[v].funnel_score == pytest.approx(sets[tuple(p for p in order if p in brute.FUNNEL[v])], abs=1e-8)
    saved = dag_from_edge_table(spark.read.parquet(out), "learned")
    assert all(set(saved.parents[v]) == set(got[v].parents) for v in saved.nodes)


def test_promotion_compares_all_on_the_same_sessions(spark, small, scratch):
    out = os.path.join(scratch, "best")
    got = {r.model: r for r in J.network_promotion(spark, small, out_dir=out).collect()}
    train, valid = brute.split(brute.clean(brute.sessions(small)))
    net = brute.Network(train)
    want = brute.quality([net.score(r) for r in valid], [int(r["intent"]) for r in valid])
    fresh = got["fresh"]
    assert (fresh.n, fresh.auroc, fresh.aupr, fresh.brier) == (want[0], *[pytest.approx(x, abs=1e-8) for x in want[2:]])
    # A saved network with other names and states, scored by its own tables.
    cells = spark.read.parquet(os.path.join(small, "cpt_cells.parquet")).filter("model = 'bn_collider_a10'").collect()
    names = {"search_use": "used_search", "purchase_history": "prior_purchaser", "filtering_actions": "applied_filters", "basket_activity": "added_to_cart", "checkout_behaviour": "reached_checkout", "shipping_research": "viewed_shipping"}
    saved = brute.Network([])
    saved.parents = {names.get(c.node, c.node): sorted(names.get(p.variable, p.variable) for p in c.parent_states) for c in cells}
    saved.states = {v: sorted({c.node_state for c in cells if names.get(c.node, c.node) == v}) for v in saved.parents}
    saved.tables = {v: {} for v in saved.parents}
    for c in cells:
        config = dict((names.get(p.variable, p.variable), p.state) for p in c.parent_states)
        saved.tables[names.get(c.node, c.node)][tuple(config[p] for p in sorted(config)), c.node_state] = (c.prob, 0)
    want = brute.quality([saved.score(r) for r in valid], [int(r["intent"]) for r in valid])
    assert (got["bn_collider_a10"].n, got["bn_collider_a10"].brier) == (want[0], pytest.approx(want[4], abs=1e-8))
    best = min(got.values(), key=lambda r: (round(r.brier, 10), r.model))
    assert [r.model for r in got.values() if r.promoted] == [best.model]
    sums = spark.read.parquet(out).groupBy("node", "parent_states").agg(F.sum("prob").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_float_feature_is_binned_by_training_edges(spark, odd, rows, scratch):
    out = os.path.join(scratch, "net")
    got = {r.session_id: r for r in J.bn_float_feature_score(spark, odd, out_dir=out).collect()}
    train, valid = brute.split(rows)
    values = sorted(r["browse_value"] for r in train if r["browse_value"] == r["browse_value"] and r["browse_value"] is not None)
    at = [q * (len(values) - 1) for q in (0, 0.25, 0.5, 0.75, 1)]
    edges = [values[int(p)] + (p - int(p)) * (values[min(int(p) + 1, len(values) - 1)] - values[int(p)]) for p in at]
    inner = sorted(set(edges))[1:-1]

    def binned(r):
        x = r["browse_value"]
        return r | {"browse_value": None if x is None or x != x else str(sum(e < x for e in inner))}

    net = brute.Network([binned(r) for r in train], brute.FUNNEL | {"browse_value": [], "intent": sorted([*brute.FEATURES, "browse_value"])})
    assert len(got) == len(valid)
    for r in map(binned, valid):
        own = got[r["session_id"]]
        assert (None if own.browse_bin is None else str(own.browse_bin)) == r["browse_value"]
        assert own.p_intent == pytest.approx(net.score(r), abs=1e-10)
    cells, bins = io.load_network(spark, out)
    assert bins["browse_value"] == pytest.approx(edges)
    again = BayesNet.from_cells(cells.withColumn("model", F.lit("m")), None, "m")
    raw = spark.createDataFrame([(None,) * 8 + (1e9,)], ", ".join(f"{f} string" for f in FUNNEL_FEATURES) + ", browse_value double")
    p = again.score_exact(J.with_bin_states(raw, bins), TARGET, [*FUNNEL_FEATURES, "browse_value"]).first().p_intent
    assert p == pytest.approx(net.score({"browse_value": str(len(inner))}), abs=1e-10)


@pytest.mark.parametrize("enough", [1, 7, 10_000])
def test_quantile_edges_equal_the_exact_percentile(spark, odd, enough):
    table = spark.read.parquet(os.path.join(odd, "shop_sessions.parquet"))
    for column, qs in (("browse_value", [0.0, 0.25, 0.5, 0.75, 1.0]), ("added_to_cart", [0.0, 0.1, 0.9])):
        values = table.select(F.col(column).cast("double").alias("x")).filter("NOT isnan(x)")
        want = values.agg(F.percentile("x", F.array(*map(F.lit, qs)))).first()[0]
        assert P.quantile_edges(values, "x", qs, accuracy=50, enough=enough) == want
    assert P.quantile_edges(table.limit(0), "browse_value") == []
