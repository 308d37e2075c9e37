"""Plain pandas versions of session cleaning, splitting, network fitting and scoring, for comparison."""

import datetime as dt
import hashlib
import itertools
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd

FEATURES = ["traffic_source", "device", "prior_purchaser", "used_search", "applied_filters", "added_to_cart", "reached_checkout", "viewed_shipping"]
CHAIN = ["traffic_source", "used_search", "applied_filters", "added_to_cart", "reached_checkout"]
FUNNEL = {v: [] for v in FEATURES} | {b: [a] for a, b in zip(CHAIN, CHAIN[1:])} | {"intent": sorted(FEATURES)}


def sessions(folder):
    return pd.read_parquet(os.path.join(folder, "shop_sessions.parquet"))


def _state(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, str):
        return value.strip(" ").lower() or None
    return str(int(value))


def clean(raw):
    """One dict per session whose latest delivery has a usable label; features as state text."""
    latest = {}
    for r in raw.to_dict("records"):
        if r["session_id"] not in latest or r["ingested_at"] > latest[r["session_id"]]["ingested_at"]:
            latest[r["session_id"]] = r
    out = []
    for r in latest.values():
        if r["intent"] in (0, 1):
            out.append(r | {f: _state(r[f]) for f in FEATURES} | {"intent": str(int(r["intent"]))})
    return out


def ordered(rows, label):
    return sorted((r for r in rows if r["intent"] == label), key=lambda r: (hashlib.md5(f"42:split:{r['session_id']}".encode()).hexdigest(), r["session_id"]))


def split(rows):
    """Training and validation sessions of the seeded 80/20 split."""
    sizes = {c: sum(r["intent"] == c for r in rows) for c in ("0", "1")}
    share = {c: Fraction(n, 5) for c, n in sizes.items()}
    quota = {c: math.floor(x) for c, x in share.items()}
    for c in sorted(share, key=lambda c: (-(share[c] % 1), c))[: math.ceil(Fraction(len(rows), 5)) - sum(quota.values())]:
        quota[c] += 1
    parts = [ordered(rows, c) for c in ("0", "1")]
    return [r for c, p in zip("01", parts) for r in p[quota[c] :]], [r for c, p in zip("01", parts) for r in p[: quota[c]]]


class Network:
    def __init__(self, rows, parents=FUNNEL, alpha=1.0):
        self.parents = parents
        self.states = {v: sorted({r[v] for r in rows} - {None}) for v in parents}
        self.tables = {}
        for v, ps in parents.items():
            n = Counter((tuple(r[p] for p in ps), r[v]) for r in rows if None not in [r[v], *(r[p] for p in ps)])
            n_j = Counter()
            for (config, _), k in n.items():
                n_j[config] += k
            r_, q = len(self.states[v]), math.prod(len(self.states[p]) for p in ps)
            self.tables[v] = {
                (c, s): ((n[c, s] + alpha / (r_ * q)) / (n_j[c] + alpha / q), n_j[c])
                for c in itertools.product(*[self.states[p] for p in ps]) for s in self.states[v]
            }
        self.known = {}

    def score(self, row, target="intent"):
        """P(target = '1' | the row's other variables), by enumerating the joint table."""
        seen = {v: row.get(v) for v in self.parents if v != target and row.get(v) in self.states[v]}
        key = tuple(sorted(seen.items()))
        if key not in self.known:
            total = defaultdict(float)
            for values in itertools.product(*[[seen[v]] if v in seen else self.states[v] for v in self.parents]):
                a = dict(zip(self.parents, values))
                total[a[target]] += math.prod(self.tables[v][tuple(a[p] for p in ps), a[v]][0] for v, ps in self.parents.items())
            self.known[key] = total["1"] / sum(total.values())
        return self.known[key]


def quality(scores, labels):
    """n, positives, AUROC with half credit for ties, average precision and Brier score."""
    p, y = np.round(scores, 10), np.array(labels)
    pos, neg = p[y == 1], p[y == 0]
    if not len(pos) or not len(neg):
        auroc = None
    else:
        auroc = ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / len(pos) / len(neg)
    ap = sum((y[p >= t] == 1).mean() * (pos == t).sum() for t in set(pos)) / len(pos) if len(pos) else None
    return len(p), len(pos), auroc, ap, float(((p - y) ** 2).mean())


def monday(moment):
    day = moment.date()
    return day - dt.timedelta(days=day.weekday())
