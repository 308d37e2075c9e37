"""Quality of probability scores: ranking, calibration and classification metrics.

Every metric takes ``group_by`` columns (model, device, day, ...) and returns one row per
group, so a whole prediction log is evaluated in one job.

Ranking metrics need running sums over scores in descending order. A window over all of
a group's scores would run in one task, so the scores are first reduced to distinct values
with their positive and negative counts (partial aggregation; a score repeated millions of
times becomes one row), then bucketed by score range. Prefix sums over the small bucket
totals give each bucket its starting counts, and the running sums are taken only inside a
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conversio.functions import round_half_away, valid_probability

LOG_LOSS_EPS = 2.220446049250313e-16  # double-precision machine epsilon
SCORE_BUCKETS = 1 << 16


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join two DataFrames on ``keys`` with NULL matching NULL (a NULL group is a group).

    The right side's keys are renamed first, so the join is unambiguous even when both sides
    come from the same input.
    """
    renamed = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col("_r_" + k)) for k in keys]
    return left.join(renamed, cond, how).drop(*["_r_" + k for k in keys])


def clean_prediction_log(preds: DataFrame, key: str = "pred_id", need_label: bool = True) -> DataFrame:
    """Identical rows once (rows equal in ``key`` are copies); only usable scores and labels."""
    out = preds.dropDuplicates([key]).filter(valid_probability("p_intent"))
    if need_label:
        out = out.filter(F.col("y").isin(0, 1))
    return out


def decide(p: str = "p_intent", threshold: float = 0.5) -> F.Column:
    """1 when the score is at least the threshold, else 0."""
    return (F.col(p) >= F.lit(threshold)).cast("int")


def score_counts(
    df: DataFrame,
    group_by: list[str],
    p: str = "p_intent",
    y: str = "y",
    buckets: int = SCORE_BUCKETS,
    pos_col: str | None = None,
    neg_col: str | None = None,
) -> DataFrame:
    """Per group and distinct score: pos, neg and the inclusive running sums TP and FP from
    the highest score down. Rows count once each, or by ``pos_col``/``neg_col`` when the
    input already holds counts."""
    pos = F.col(pos_col) if pos_col else F.when(F.col(y) == 1, 1).otherwise(0)
    neg = F.col(neg_col) if neg_col else F.when(F.col(y) == 0, 1).otherwise(0)
    g = df.groupBy(*group_by, p).agg(
        F.sum(pos).cast("long").alias("_pos"),
        F.sum(neg).cast("long").alias("_neg"),
    )
    g = g.withColumn(
        "_bk", F.least(F.greatest(F.floor(F.col(p) * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    )
    tot = g.groupBy(*group_by, "_bk").agg(F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg"))
    higher = Window.partitionBy(*group_by).orderBy(F.col("_bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(
        *group_by,
        "_bk",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0)).alias("_fp0"),
    )
    running = Window.partitionBy(*group_by, "_bk").orderBy(F.col(p).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keys = [*group_by, "_bk"]
    joined = join_on_keys(g, tot, keys)
    return joined.select(
        *group_by,
        p,
        F.col("_pos").alias("pos"),
        F.col("_neg").alias("neg"),
        (F.col("_tp0") + F.sum("_pos").over(running)).alias("tp"),
        (F.col("_fp0") + F.sum("_neg").over(running)).alias("fp"),
    )


def ranking_metrics(
    df: DataFrame,
    group_by: list[str],
    p: str = "p_intent",
    y: str = "y",
    pos_col: str | None = None,
    neg_col: str | None = None,
) -> DataFrame:
    """n, positives, auroc (ties get half credit) and average precision (step-wise) per group.

    auroc = sum(neg (TP - pos/2)) / (P N); ap = sum(pos TP / (TP + FP)) / P; NULL when a
    denominator is 0.
    """
    c = score_counts(df, group_by, p, y, pos_col=pos_col, neg_col=neg_col)
    agg = c.groupBy(*group_by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("_negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
        F.sum(
            F.when(F.col("pos") > 0, F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
        ).alias("_ap"),
    )
    return agg.select(
        *group_by,
        "n",
        "positives",
        F.try_divide(F.col("_auc"), F.col("positives").cast("double") * F.col("_negatives")).alias("auroc"),
        F.try_divide(F.col("_ap"), F.col("positives").cast("double")).alias("average_precision"),
    )


def brier_score(df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y") -> DataFrame:
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(p) - F.col(y), 2)).alias("brier")
    )


def _log_loss_term(p: str, y: str) -> F.Column:
    q = F.least(F.greatest(F.col(p), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    return F.when(F.col(y) == 1, -F.log(q)).otherwise(-F.log(1.0 - q))


def log_loss(df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y") -> DataFrame:
    """Mean negative natural-log likelihood with p clipped to [eps, 1 - eps]."""
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("n"), F.avg(_log_loss_term(p, y)).alias("log_loss"))


def _confusion_sums(p: str, y: str, threshold: float):
    pred = decide(p, threshold)
    yy = F.col(y)
    return [
        F.sum(F.when((pred == 1) & (yy == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when((pred == 1) & (yy == 0), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when((pred == 0) & (yy == 1), 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when((pred == 0) & (yy == 0), 1).otherwise(0)).cast("long").alias("tn"),
    ]


def _zero_div(a: F.Column, b: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_metrics(
    df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y", threshold: float = 0.5
) -> DataFrame:
    """n, correct, accuracy, tp/fp/fn/tn, precision, recall and f1 of class 1 (0 when a
    denominator is 0)."""
    agg = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("n"), *_confusion_sums(p, y, threshold))
    precision = _zero_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _zero_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        agg.withColumn("correct", F.col("tp") + F.col("tn"))
        .withColumn("accuracy", F.col("correct") / F.col("n"))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _zero_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def confusion_cells(df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y", threshold: float = 0.5) -> DataFrame:
    """Four rows per group, (y, y_pred) in (0,0), (0,1), (1,0), (1,1), with n (0 when empty)."""
    agg = df.groupBy(*group_by).agg(*_confusion_sums(p, y, threshold))
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("y"), F.lit(b).alias("y_pred"), F.col(name).alias("n"))
            for a, b, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return agg.select(*group_by, F.explode(cells).alias("c")).select(*group_by, "c.y", "c.y_pred", "c.n")


def reliability_curve(df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y", bins: int = 10) -> DataFrame:
    """Equal-width bins, bin = min(floor(bins p), bins - 1); empty bins are absent."""
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    return (
        df.withColumn("_bin", b)
        .groupBy(*group_by, "_bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_pred"), F.avg(F.col(y).cast("double")).alias("emp_rate"))
        .select(
            *group_by,
            (F.col("_bin") / F.lit(float(bins))).alias("bin_left"),
            ((F.col("_bin") + 1) / F.lit(float(bins))).alias("bin_right"),
            "n",
            "mean_pred",
            "emp_rate",
        )
    )


def probability_report(df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y") -> DataFrame:
    """Ranking metrics, Brier and log loss per group in one row (not rounded)."""
    if not group_by:
        return probability_report(df.withColumn("_all", F.lit(0)), ["_all"], p, y).drop("_all")
    rank = ranking_metrics(df, group_by, p, y)
    cal = df.groupBy(*group_by).agg(
        F.avg(F.pow(F.col(p) - F.col(y), 2)).alias("brier"),
        F.avg(_log_loss_term(p, y)).alias("log_loss"),
        F.avg(F.col(p)).alias("mean_p"),
    )
    return join_on_keys(rank, cal, group_by)


def full_report(
    df: DataFrame, group_by: list[str], p: str = "p_intent", y: str = "y", threshold: float = 0.5, digits: int | None = 4
) -> DataFrame:
    """Accuracy, precision, recall, f1, roc_auc, pr_auc, log_loss and brier per group, with
    n and the confusion counts; rounded to ``digits`` (halves away from zero)."""
    if not group_by:
        return full_report(df.withColumn("_all", F.lit(0)), ["_all"], p, y, threshold, digits).drop("_all")
    prob = probability_report(df, group_by, p, y)
    cls = classification_metrics(df, group_by, p, y, threshold)
    both = join_on_keys(prob.drop("n"), cls, group_by).select(
        *group_by,
        "n",
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.col("auroc").alias("roc_auc"),
        F.col("average_precision").alias("pr_auc"),
        "log_loss",
        "brier",
        "tn",
        "fp",
        "fn",
        "tp",
    )
    if digits is None:
        return both
    for c in ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "log_loss", "brier"]:
        both = both.withColumn(c, round_half_away(c, digits))
    return both


#: Headings of a printed report, in order.
REPORT_LABELS = {
    "model": "Model",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1",
    "roc_auc": "ROC AUC",
    "pr_auc": "PR AUC",
    "log_loss": "Log Loss",
    "brier": "Brier",
    "tn": "TN",
    "fp": "FP",
    "fn": "FN",
    "tp": "TP",
}


def labelled_report(report: DataFrame) -> DataFrame:
    """The report under its printed headings, by model."""
    return report.orderBy("model").select(*[F.col(c).alias(label) for c, label in REPORT_LABELS.items() if c in report.columns])
