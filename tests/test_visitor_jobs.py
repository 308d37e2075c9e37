"""Visitor history and paired comparisons against plain loops."""

import math
import os
import random

import brute
import numpy as np
import pandas as pd
import pytest

from conversio.plans import log_jobs, visitor_jobs


@pytest.fixture()
def stored(scratch, odd):
    """Sessions of few visitors, some corrected later with another visitor or label (made up from stored rows)."""
    rnd = random.Random(8)
    table = brute.sessions(odd).head(700).copy()
    table["visitor_id"] = pd.array([rnd.choice([None, 1, 1, 1, 2, 3, 4]) for _ in range(len(table))], "Int64")
    again = table.sample(200, random_state=1).copy()
    again["ingested_at"] += pd.to_timedelta([rnd.choice([-90, 1, 5, 40]) for _ in range(200)], "D")
    again["visitor_id"] = pd.array([rnd.choice([None, 1, 2, 3]) for _ in range(200)], "Int64")
    again["intent"] = [rnd.choice([0, 1, 1, -1]) for _ in range(200)]
    table = pd.concat([table, again]).drop_duplicates(["session_id", "ingested_at"])
    flags = ["prior_purchaser", "used_search", "applied_filters", "added_to_cart", "reached_checkout", "viewed_shipping", "intent"]
    table = pd.concat([table, table.head(30)]).astype({c: "Int32" for c in flags})
    table.to_parquet(os.path.join(scratch, "shop_sessions.parquet"), index=False, coerce_timestamps="us")
    return scratch, table


def test_history_holds_only_what_was_known(spark, stored):
    folder, table = stored
    got = {r.session_id: r for r in visitor_jobs.visitor_purchase_history(spark, folder).collect()}
    clean = brute.clean(table)
    assert got.keys() == {r["session_id"] for r in clean}
    rows = table[["session_id", "ingested_at", "visitor_id", "intent"]].sort_values("ingested_at")
    some = 0
    for r in clean:
        own = got[r["session_id"]]
        if pd.isna(r["visitor_id"]):
            assert own[1:] == (None,) * 4
            continue
        known = rows[(rows.ingested_at < r["session_start"]) & (rows.session_id != r["session_id"])].groupby("session_id").tail(1)
        known = known[known.visitor_id.eq(r["visitor_id"]).fillna(False)].drop_duplicates("session_id")
        bought = int(known.intent.eq(1).fillna(False).sum())
        assert own[1:] == (r["visitor_id"], len(known), bought, int(bought > 0))
        some += bought > 0
    assert some > 50


def test_models_are_compared_on_common_sessions(spark, small):
    labels = {r["session_id"]: int(r["intent"]) for r in brute.clean(brute.sessions(small))}
    log = pd.read_parquet(os.path.join(small, "intent_predictions.parquet")).drop_duplicates("pred_id")
    log = log[log.p_intent.between(0, 1)].sort_values(["scored_at", "pred_id"]).drop_duplicates(["model", "session_id"], keep="last")
    scores = {m: dict(zip(g.session_id, g.p_intent)) for m, g in log.groupby("model")}
    want = {}
    for a in scores:
        for b in scores:
            if a < b and (both := [s for s in scores[a] if s in scores[b] and s in labels]):
                y = np.array([labels[s] for s in both])
                p, q = (np.array([scores[m][s] for s in both]) for m in (a, b))
                want[a, b] = (p, q, y)
    got = {(r.model_a, r.model_b): r for r in log_jobs.paired_model_comparison(spark, small).collect()}
    assert got.keys() == want.keys() and got
    for key, (p, q, y) in want.items():
        r, gap = got[key], (p - y) ** 2 - (q - y) ** 2
        assert (r.n, r.positives) == (len(y), y.sum())
        for auroc, brier, scored in ((r.auroc_a, r.brier_a, p), (r.auroc_b, r.brier_b, q)):
            _, _, area, _, error = brute.quality(scored, y)
            assert auroc == (None if area is None else pytest.approx(area)) and brier == pytest.approx(error)
        assert r.brier_diff == pytest.approx(gap.mean(), abs=1e-9)
        assert r.diff_se == (None if len(y) == 1 else pytest.approx(gap.std(ddof=1) / math.sqrt(len(y)), abs=1e-9))
