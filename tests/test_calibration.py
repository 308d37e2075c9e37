import random
import time

import pytest
from pyspark.sql import functions as F

from conversio.operators.calibration import isotonic_apply, isotonic_fit

TIED = [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.5, 1), (0.8, 1)]


def _max_min(points):
    xs = sorted({x for x, _ in points})
    out = {}
    for x in xs:
        best = None
        for a in [v for v in xs if v <= x]:
            worst = None
            for b in [v for v in xs if v >= x]:
                ys = [y for p, y in points if a <= p <= b]
                m = sum(ys) / len(ys)
                worst = m if worst is None else min(worst, m)
            best = worst if best is None else max(best, worst)
        out[x] = best
    return out


def test_fixture_values(spark):
    df = spark.createDataFrame([("m", p, y) for p, y in TIED], "model string, p_intent double, y int")
    knots = isotonic_fit(df, ["model"])
    got = {r.p_raw: r.fitted for r in knots.collect()}
    assert got == pytest.approx({0.1: 0.0, 0.2: 1 / 3, 0.3: 1 / 3, 0.5: 1.0, 0.8: 1.0})
    q = spark.createDataFrame([("m", 0.0), ("m", 0.4), ("m", 0.99), ("none", 0.5)], "model string, p_intent double")
    cal = {(r.model, r.p_intent): r.p_calibrated for r in isotonic_apply(q, knots, ["model"]).collect()}
    assert cal == pytest.approx({("m", 0.0): 0.0, ("m", 0.4): 2 / 3, ("m", 0.99): 1.0})


@pytest.mark.parametrize("seed", [0, 1])
def test_matches_max_min_formula_across_buckets(spark, seed):
    rnd = random.Random(seed)
    pts = [(round(rnd.random(), 2), int(rnd.random() < 0.4)) for _ in range(120)]
    df = spark.createDataFrame([("g", p, y) for p, y in pts], "model string, p_intent double, y int")
    got = {r.p_raw: r.fitted for r in isotonic_fit(df, ["model"], rows=7).collect()}
    want = _max_min(pts)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    knots = isotonic_fit(df, ["model"], rows=7)
    q = spark.createDataFrame([("g", rnd.random()) for _ in range(50)], "model string, p_intent double")
    vals = sorted((r.p_intent, r.p_calibrated) for r in isotonic_apply(q, knots, ["model"], buckets=5).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(vals, vals[1:]))


@pytest.mark.parametrize("rates", ["rising", "falling", "waves", "late drop"])
def test_long_groups_are_cut_without_changing_the_fit(spark, rates):
    rnd = random.Random(7)
    rate = {"rising": lambda k: k / 90, "falling": lambda k: 1 - k / 90, "waves": lambda k: k % 15 / 15, "late drop": lambda k: k / 90 if k < 85 else 0}[rates]
    pts = [(k / 90, int(rnd.random() < rate(k))) for k in range(90) for _ in range(40 if k > 84 else 6)]
    df = spark.createDataFrame([(g, p, y) for g in ("a", None) for p, y in pts], "model string, p_intent double, y int")
    want = {r.p_raw: r.fitted for r in isotonic_fit(df.filter("model = 'a'"), []).collect()}
    assert want == pytest.approx(_max_min(pts))
    got = isotonic_fit(df, ["model"], rows=4).collect()
    assert len(got) == 180 and all(r.fitted == pytest.approx(want[r.p_raw], abs=1e-12) for r in got)


def test_many_scores_in_one_bucket_are_looked_up_in_one_pass(spark):
    n = 150_000
    scores = spark.range(n).select(F.lit("m").alias("model"), (F.col("id") / n).alias("p_intent"))
    knots = spark.createDataFrame([("m", 0.0, 0.0), ("m", 1.0, 1.0)], "model string, p_raw double, fitted double")
    begun = time.monotonic()
    wrong = isotonic_apply(scores, knots, ["model"], buckets=1).filter("abs(p_calibrated - p_intent) > 1e-9 OR p_calibrated IS NULL")
    assert wrong.count() == 0
    assert time.monotonic() - begun < 20
