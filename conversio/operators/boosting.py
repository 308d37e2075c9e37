"""Gradient-boosted trees on a weighted summary of the training rows.

Boosting with log loss looks at a row only through its binned features and its label, and equal rows
have equal gradients. One distributed aggregate therefore turns a table of any size into its distinct
rows with counts, and the trees grown on these are those of the whole table. The summary is bounded
by ``MAX_SUMMARY_ROWS``; a feature set with more combinations is refused, not sampled.

Every level of a tree splits all its leaves by one condition, so a tree is a short list of conditions
and a table of leaf values, and scoring a row is a lookup per tree. Categories split one against the
rest, numbers at quantiles of the training rows; missing and unseen values have a bin of their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.functions import clean_text_category
from conversio.session import broadcast_if_small, materialize

MAX_SUMMARY_ROWS = 2_000_000
QUANTILES = 64
#: Pulls the values of leaves with little weight towards zero.
LEAF_PENALTY = 3.0


@dataclass
class BoostedModel:
    """Bins of the features, conditions (feature, bin), and for each class its trees.

    A condition holds for bins from its own on, or, for a category, for its own bin only. A tree is
    (conditions, leaf values); a model of two classes has the trees of the second one only.
    """

    categorical: list[str]
    numeric: list[str]
    label: str
    bins: dict[str, list]
    conditions: list[list]
    classes: list[int]
    trees: list[list[list]]
    gains: list[float]

    @property
    def features(self) -> list[str]:
        return self.categorical + self.numeric

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON, which keeps every number exactly."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        return cls(**json.loads(spark.read.text(path).first()[0]))

    def holds(self, codes: np.ndarray) -> np.ndarray:
        """Which conditions hold for each row of bin numbers."""
        columns = [codes[:, f] == b if f < len(self.categorical) else codes[:, f] >= b for f, b in self.conditions]
        return np.column_stack(columns) if columns else np.zeros((len(codes), 0), dtype=bool)

    def staged_margins(self, codes: np.ndarray, group: int = 0) -> Iterator[np.ndarray]:
        """Log odds of each row after every tree of a class."""
        holds = self.holds(codes).astype(np.int64)
        margin = np.zeros(len(codes))
        for conditions, values in self.trees[group]:
            leaf = np.zeros(len(codes), dtype=np.int64)
            for c in conditions:
                leaf = 2 * leaf + holds[:, c]
            margin = margin + np.array(values)[leaf]
            yield margin

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the positive class, or of each class against the rest."""
        last = []
        for group in range(len(self.trees)):
            margin = np.zeros(len(codes))
            for margin in self.staged_margins(codes, group):
                pass
            last.append(chance(margin))
        return np.column_stack(last)


def chance(margin: np.ndarray) -> np.ndarray:
    """Probability strictly between 0 and 1 from log odds."""
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _typed(df: DataFrame, categorical: list[str], numeric: list[str]) -> dict[str, Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = {c: clean_text_category(c) if isinstance(types[c], T.StringType) else F.col(c).cast("int").cast("string") for c in categorical}
    return texts | {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in numeric}


def fit_bins(train: DataFrame, categorical: list[str], numeric: list[str]) -> dict[str, list]:
    """Categories in text order, and distinct quantiles with both extremes for numbers."""
    typed = _typed(train, categorical, numeric)
    steps = [k / QUANTILES for k in range(QUANTILES + 1)]
    found = train.agg(
        *(F.sort_array(F.collect_set(typed[c])).alias(c) for c in categorical),
        *(F.array_distinct(F.percentile_approx(typed[c], steps, 10_000)).alias(c) for c in numeric),
    ).first()
    return {c: list(found[c] or []) for c in categorical + numeric}


def bin_columns(df: DataFrame, categorical: list[str], numeric: list[str], bins: dict[str, list]) -> list[Column]:
    """The bin number of every feature; 0 stands for missing, and for unseen categories."""
    typed, out = _typed(df, categorical, numeric), []
    for c in categorical:
        known = F.array(*map(F.lit, bins[c])).cast("array<string>")
        out.append(F.coalesce(F.array_position(known, typed[c]), F.lit(0)).cast("int").alias(c))
    for c in numeric:
        # A number below all that were seen belongs to the lowest bin.
        above = sum((F.when(typed[c] >= F.lit(edge), 1).otherwise(0) for edge in bins[c][1:]), F.lit(1))
        out.append(F.when(typed[c].isNull(), 0).otherwise(above).cast("int").alias(c))
    return out


def summarise(df: DataFrame, model_bins: dict[str, list], categorical: list[str], numeric: list[str], label: str) -> pd.DataFrame:
    """Distinct binned rows and labels with their counts, in a fixed order."""
    names = categorical + numeric
    rows = df.select(*bin_columns(df, categorical, numeric, model_bins), F.col(label).cast("int").alias("_label")).groupBy(*names, "_label").agg(F.count("*").alias("_rows"))
    found = rows.limit(MAX_SUMMARY_ROWS + 1).toPandas()
    if len(found) > MAX_SUMMARY_ROWS:
        raise ValueError(f"more than {MAX_SUMMARY_ROWS} distinct binned rows; use fewer features or bins")
    return found.sort_values([*names, "_label"], ignore_index=True)


def _grow(holds: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int, depth: int, step: float) -> tuple[list[list], np.ndarray]:
    """Trees for a 0/1 target, and the gain of each condition."""
    inside = holds.astype(np.float64)
    margin, gains, trees = np.zeros(len(target)), np.zeros(holds.shape[1]), []
    for _ in range(rounds):
        p = chance(margin)
        slope, bend = weight * (target - p), weight * p * (1 - p)
        both = np.column_stack([slope, bend])
        leaf, chosen = np.zeros(len(target), dtype=np.int64), []
        for level in range(min(depth, holds.shape[1])):
            member = np.zeros((len(target), 1 << level))
            member[np.arange(len(target)), leaf] = 1
            total = member.T @ both
            up, up_bend = (member * slope[:, None]).T @ inside, (member * bend[:, None]).T @ inside
            down, down_bend = total[:, :1] - up, total[:, 1:] - up_bend
            score = (up**2 / (up_bend + LEAF_PENALTY) + down**2 / (np.maximum(down_bend, 0) + LEAF_PENALTY)).sum(axis=0)
            best = int(np.argmax(score))
            gains[best] += max(score[best] - (total[:, 0] ** 2 / (total[:, 1] + LEAF_PENALTY)).sum(), 0)
            chosen.append(best)
            leaf = 2 * leaf + holds[:, best]
        size = 1 << len(chosen)
        value = step * np.bincount(leaf, slope, size) / (np.bincount(leaf, bend, size) + LEAF_PENALTY)
        margin = margin + value[leaf]
        trees.append([chosen, value.tolist()])
    return trees, gains


def train_gbt(train: DataFrame, categorical: list[str], numeric: list[str], label: str, max_iter: int = 1200, max_depth: int = 6, step_size: float = 0.08) -> BoostedModel:
    """Log-loss boosting; with more than two classes, each against the rest."""
    bins = fit_bins(train, categorical, numeric)
    rows = summarise(train, bins, categorical, numeric, label)
    names = categorical + numeric
    conditions = [[f, b] for f, c in enumerate(names) for b in range(1, len(bins[c]) + 1)]
    classes = sorted(rows["_label"].unique().tolist())
    model = BoostedModel(categorical, numeric, label, bins, conditions, classes, [], [])
    holds = model.holds(rows[names].to_numpy())
    gains = np.zeros(len(conditions))
    for positive in classes[1:] if len(classes) <= 2 else classes:
        trees, gain = _grow(holds, (rows["_label"] == positive).to_numpy(float), rows["_rows"].to_numpy(float), max_iter, max_depth, step_size)
        model.trees.append(trees)
        gains += gain
    model.gains = gains.tolist()
    return model


def score(model: BoostedModel, df: DataFrame, keep: list[str], out_col: str = "p_raw") -> DataFrame:
    """Add P(last class) (``out_col``) and the likeliest class (``y_pred``) to the kept columns.

    Equal binned rows have equal scores, so the trees are asked once for each distinct one.
    """

    @F.pandas_udf("p double, y_pred int")
    def predict(codes: pd.DataFrame) -> pd.DataFrame:
        p = model.probabilities(codes.to_numpy())
        if p.shape[1] < 2:
            p = np.column_stack([1 - p, p]) if p.shape[1] else np.ones((len(codes), 1))
        best = np.array(model.classes)[p.argmax(axis=1)]
        return pd.DataFrame({"p": p[:, -1], "y_pred": best})

    names = [f"_bin_{c}" for c in model.features]
    bins = bin_columns(df, model.categorical, model.numeric, model.bins)
    rows = df.select(*keep, *(b.alias(n) for b, n in zip(bins, names, strict=True)))
    found = broadcast_if_small(materialize(rows.select(*names).distinct().select(*names, predict(F.struct(*names)).alias("_found"))))
    return rows.join(found, names).select(*keep, F.col("_found.y_pred").alias("y_pred"), F.col("_found.p").alias(out_col))


def feature_importance(model: BoostedModel) -> list[tuple[str, float]]:
    """(feature, importance) by gain, with importances scaled to sum to 100."""
    by_feature = np.bincount([f for f, _ in model.conditions], model.gains, len(model.features))
    return list(zip(model.features, (100 * by_feature / (by_feature.sum() or 1)).tolist(), strict=True))


def _weighted_auroc(p: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> float:
    """Chance that a positive outranks a negative; ties count half."""
    _, at = np.unique(p, return_inverse=True)
    pos, neg = np.bincount(at, positive), np.bincount(at, negative)
    return float((pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum()))


def learning_curve(model: BoostedModel, train: DataFrame, valid: DataFrame) -> DataFrame:
    """round, train_log_loss and valid_auroc of the model cut to each number of trees."""
    of = (model.bins, model.categorical, model.numeric, model.label)
    fit, held = summarise(train, *of), summarise(valid, *of)
    hit, rows = (fit["_label"] == model.classes[-1]).to_numpy(), fit["_rows"].to_numpy(float)
    held_hit, held_rows = (held["_label"] == model.classes[-1]).to_numpy(), held["_rows"].to_numpy(float)
    stages = zip(model.staged_margins(fit[model.features].to_numpy()), model.staged_margins(held[model.features].to_numpy()), strict=True)
    curve = []
    for k, (fitted, margin) in enumerate(stages, 1):
        p = chance(fitted)
        loss = -(rows * np.log(np.where(hit, p, 1 - p))).sum() / rows.sum()
        curve.append((k, float(loss), _weighted_auroc(chance(margin), held_rows * held_hit, held_rows * ~held_hit)))
    return train.sparkSession.createDataFrame(curve, "round int, train_log_loss double, valid_auroc double")
