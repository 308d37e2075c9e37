"""Streams over files that arrive in any order, in several calls, against batch results."""

import os
import random
import shutil

import brute
import numpy as np
import pandas as pd
import pytest

from conversio.operators.network import BayesNet
from conversio.plans import streaming_jobs as J
from conversio.schema import FUNNEL_FEATURES, TARGET
from conversio.streaming.progress import run_folder, source_files


@pytest.fixture()
def stored(scratch, small):
    """A folder of tables, and a function that adds rows to one of its tables as a new file."""
    for name in ("cpt_cells", "dag_edges"):
        shutil.copyfile(os.path.join(small, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))

    def add(name, rows, file):
        os.makedirs(os.path.join(scratch, f"{name}.parquet"), exist_ok=True)
        rows.to_parquet(os.path.join(scratch, f"{name}.parquet", f"{file}.parquet"), index=False, coerce_timestamps="us")

    return scratch, add


def parts(table, n, seed):
    """The rows dealt to n files in random order."""
    order = list(range(len(table)))
    random.Random(seed).shuffle(order)
    return [table.iloc[order[k::n]] for k in range(n)]


def deliveries(folder):
    table = brute.sessions(folder)
    flags = ["prior_purchaser", "used_search", "applied_filters", "added_to_cart", "reached_checkout", "viewed_shipping", "intent"]
    return table.astype({c: "Int32" for c in flags} | {"visitor_id": "Int64"}).head(1500)


def test_refit_equals_a_batch_fit(spark, odd, stored):
    folder, add = stored
    table = deliveries(odd)
    # The first session is corrected again and again and ends without a usable label.
    again = table.head(1).loc[[table.index[0]] * 3].assign(intent=pd.array([1, 0, -1], "Int32"))
    again["ingested_at"] = table.ingested_at.max() + pd.to_timedelta([1, 2, 3], "h")
    table = pd.concat([table, again])
    files = parts(table, 4, 1)
    work = os.path.join(folder, "work")
    for k in (0, 1):
        add("shop_sessions", files[k], f"a{k}")
    J.stream_bn_refit(spark, folder, work, files_at_once=1)
    for k in (2, 3):
        add("shop_sessions", files[k], f"b{k}")
    got = J.stream_bn_refit(spark, folder, work, files_at_once=1).collect()
    net = brute.Network(brute.clean(table))
    want = {(v, c, s): x for v, t in net.tables.items() for (c, s), x in t.items()}
    found = {(r.node, tuple(p.state for p in r.parent_states), r.node_state): (r.prob, r.support) for r in got}
    assert found.keys() == want.keys() and len(got) == len(want)
    assert all(found[k][1] == n and found[k][0] == pytest.approx(p, abs=1e-12) for k, (p, n) in want.items())
    assert sorted(map(str, J.stream_bn_refit(spark, folder, work).collect())) == sorted(map(str, got))


@pytest.mark.parametrize("labels_first", [True, False])
def test_daily_quality_equals_a_batch_run(spark, odd, stored, labels_first):
    folder, add = stored
    table = deliveries(odd)
    scores = pd.read_parquet(os.path.join(odd, "intent_predictions.parquet"))
    scores = scores.assign(session_id=np.random.default_rng(2).choice(table.session_id.unique(), len(scores))).drop_duplicates("pred_id")
    scores = pd.concat([scores, scores.head(50)])
    session_files, score_files = parts(table, 3, 3), parts(scores.astype({"y": "Int32"}), 3, 4)
    work = os.path.join(folder, "work")
    for k, (a, b) in enumerate(zip(session_files, score_files)):
        if labels_first or k:
            add("shop_sessions", a, f"s{k}")
        else:
            add("shop_sessions", a.head(0), "none")
        add("intent_predictions", b, f"p{k}")
        if k == 1:
            J.stream_window_quality(spark, folder, work, files_at_once=1)
    if not labels_first:
        add("shop_sessions", session_files[0], "late")
    got = {(r.model, r.day): r for r in J.stream_window_quality(spark, folder, work, files_at_once=1).collect()}
    labels = {r["session_id"]: (int(r["intent"]), r["ingested_at"].date()) for r in brute.clean(table)}
    cells = {}
    for r in scores.drop_duplicates("pred_id").itertuples():
        if r.session_id in labels and r.p_intent is not None and 0 <= r.p_intent <= 1:
            y, day = labels[r.session_id]
            cells.setdefault((r.model, day), []).append((r.p_intent, y))
    assert got.keys() == cells.keys()
    for key, pairs in cells.items():
        n, positives, auroc, _, brier = brute.quality(*zip(*pairs))
        assert (got[key].n, got[key].positives) == (n, positives)
        assert got[key].auroc == (None if auroc is None else pytest.approx(auroc))
        assert got[key].brier == pytest.approx(brier)
    days = spark.read.parquet(os.path.join(work, "run-0", "days")).collect()
    assert {r.day for r in days} >= {day for _, day in cells} and any(r.passed for r in days)


def test_scores_follow_replaced_files_and_models(spark, odd, stored):
    folder, add = stored
    table = deliveries(odd)
    work = os.path.join(folder, "work")

    def run():
        return {r.session_id: r.p_intent for r in J.stream_bn_scoring(spark, folder, work).collect()}

    add("shop_sessions", table.head(200), "only")
    assert run().keys() == set(table.head(200).session_id)
    add("shop_sessions", table.iloc[200:400], "more")
    assert run().keys() == set(table.head(400).session_id)
    assert os.path.exists(os.path.join(work, "run-0")) and not os.path.exists(os.path.join(work, "run-1"))
    add("shop_sessions", table.iloc[300:900], "only")
    before = run()
    assert before.keys() == set(table.iloc[200:900].session_id)
    cells = spark.read.parquet(os.path.join(folder, "cpt_cells.parquet"))
    batch = BayesNet.from_cells(cells, None, J.SAVED_FUNNEL)
    rows = spark.createDataFrame([(r["session_id"], *[r[f] for f in FUNNEL_FEATURES]) for r in brute.clean(table.iloc[200:900])], "session_id long, " + ", ".join(f"{f} string" for f in FUNNEL_FEATURES))
    assert all(before[r.session_id] == pytest.approx(r.p_intent) for r in batch.score_exact(rows, TARGET, FUNNEL_FEATURES).collect())
    saved = pd.read_parquet(os.path.join(folder, "cpt_cells.parquet"))
    saved.loc[(saved.model == J.SAVED_FUNNEL) & (saved.node == TARGET), "prob"] = 0.5
    saved.to_parquet(os.path.join(folder, "cpt_cells.parquet"))
    assert set(run().values()) == {0.5}


def test_run_folder_changes_with_its_inputs(spark, scratch):
    source, base = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    spark.range(5).coalesce(1).write.parquet(source)
    first = run_folder(spark, base, source_files(spark, source))
    spark.range(7).coalesce(1).write.mode("append").parquet(source)
    assert run_folder(spark, base, source_files(spark, source)) == first
    spark.range(9).coalesce(1).write.mode("overwrite").parquet(source)
    assert run_folder(spark, base, source_files(spark, source)) != first
