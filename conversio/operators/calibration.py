"""Isotonic calibration: fit a non-decreasing map from score to label rate, then apply it.

Fitting (pool adjacent violators, PAV) never brings all of a group's scores into one task:

1. rows are reduced to distinct (group, score) with their count and label sum (a partial
   aggregate: a score repeated a million times becomes one row), and these are dealt to ranges
   of about equal size;
2. PAV pools the scores inside each range. Pooling inside a contiguous range never has to be
   undone, so what is left is a sequence of blocks;
3. a group with too many blocks for one task is cut where the label sum lies furthest below the
   group's mean rate. The fit is at most the mean before that place and at least the mean after
   it, so both sides can be fitted on their own, and are cut further if need be. If the sum never
   falls below the mean, the whole stretch is one block with the mean as its value.

Applying the map is an as-of lookup: each distinct score needs the nearest knot at or
below it and at or above it. Knots and distinct scores are bucketed by score range; a
window inside each bucket finds neighbours there, and prefix scans over the small per-bucket
summary supply the neighbours in earlier or later buckets. Rows then get their calibrated
score back through an equi-join on (group, score), in which the distinct scores are broadcast if
their counted number allows, so that a very common score isn't shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.operators.metrics import join_on_keys
from conversio.session import broadcast_if_small, materialize

#: Scores or blocks that one task fits.
FIT_ROWS = 100_000
APPLY_BUCKETS = 1024


def _bucket(col: str, buckets: int) -> F.Column:
    return F.least(F.greatest(F.floor(F.col(col) * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def pool_violators(n: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """PAV over points in order: the index of each point's block, and the blocks' mean rates."""
    starts: list[int] = []
    size: list[int] = []
    total: list[int] = []
    for i, (w, s) in enumerate(zip(n.tolist(), positives.tolist())):
        starts.append(i)
        size.append(w)
        total.append(s)
        while len(size) > 1 and total[-2] * size[-1] >= total[-1] * size[-2]:
            w, s = size.pop(), total.pop()
            size[-1] += w
            total[-1] += s
            starts.pop()
    block = np.repeat(np.arange(len(starts)), np.diff([*starts, len(n)]))
    return block, np.array([a / b for a, b in zip(total, size)])


def _fit_pieces(rows: DataFrame, piece: list[str], order: str) -> DataFrame:
    """Fit each piece (the given columns) in a task of its own; adds ``fitted`` and its ``_block``."""
    schema = T.StructType([*rows.schema.fields, T.StructField("_block", T.LongType()), T.StructField("fitted", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, ignore_index=True)
        block, means = pool_violators(pdf["n"], pdf["positives"])
        return pdf.assign(_block=block, fitted=means[block])

    return rows.groupBy(*piece).applyInPandas(fit, schema)


def _cut_long_groups(blocks: DataFrame, group_by: list[str], rows: int) -> DataFrame:
    """Cut groups of blocks until each piece (``_piece``) has at most ``rows`` or is known to be one block.

    The running sums are taken inside the ranges, from prefix sums over the ranges' totals. Counts
    are compared as whole numbers, so rounding can't move a cut.
    """
    blocks = materialize(blocks.withColumn("_piece", F.lit(0).cast("decimal(38,0)")).withColumn("_whole", F.lit(False)))
    key = [*group_by, "_piece"]
    while True:
        totals = blocks.filter("NOT _whole").groupBy(*key).agg(F.count("*").alias("_k"), F.sum("n").alias("_w"), F.sum("positives").alias("_s"))
        long = materialize(totals.filter(F.col("_k") > rows).drop("_k"))
        if long.isEmpty():
            return blocks
        open_rows = join_on_keys(blocks, long, key)
        ranges = open_rows.groupBy(*key, "_range").agg(F.sum("n").alias("_rn"), F.sum("positives").alias("_rs"))
        earlier = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = ranges.select(*key, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_rn", "_rs")])
        upto = Window.partitionBy(*key, "_range").orderBy("_low").rowsBetween(Window.unboundedPreceding, 0)
        exact = "decimal(19,0)"
        gap = (F.col("_rs") + F.sum("positives").over(upto)).cast(exact) * F.col("_w").cast(exact) - F.col("_s").cast(exact) * (
            F.col("_rn") + F.sum("n").over(upto)
        ).cast(exact)
        lowest = (
            join_on_keys(open_rows, offsets, [*key, "_range"])
            .select(*key, F.struct(gap.alias("gap"), F.col("_low").alias("low")).alias("_at"))
            .groupBy(*key)
            .agg(F.min("_at").alias("_at"))
        )
        marked = join_on_keys(blocks, lowest, key, "left")
        after = F.when(F.col("_low") > F.col("_at.low"), 1).otherwise(0)
        blocks = materialize(
            marked.withColumn("_whole", F.col("_whole") | F.coalesce(F.col("_at.gap") >= 0, F.lit(False)))
            .withColumn("_piece", F.when(F.col("_at").isNull() | F.col("_whole"), F.col("_piece") * 2).otherwise(F.col("_piece") * 2 + after).cast("decimal(38,0)"))
            .drop("_at")
        )


def isotonic_fit(df: DataFrame, group_by: list[str], x: str = "p_intent", y: str = "y", rows: int = FIT_ROWS) -> DataFrame:
    """Per group and distinct score: p_raw, n, positives and the isotonic ``fitted`` value.

    fitted(x) = max over a <= x of min over b >= x of the mean label of rows with score in
    [a, b]: the least-squares non-decreasing fit with unit row weights. No task fits more than
    about ``rows`` scores.
    """
    points = materialize(
        df.groupBy(*group_by, F.col(x).alias("p_raw")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("long")).alias("positives"))
    )
    wanted = [*group_by, "p_raw", "n", "positives", "fitted"]
    ranges = -(-points.count() // rows)
    if ranges <= 1:
        return _fit_pieces(points, group_by, "p_raw").select(*wanted)
    dealt = points.repartitionByRange(ranges, *group_by, "p_raw").withColumn("_range", F.spark_partition_id())
    pooled = materialize(_fit_pieces(materialize(dealt), [*group_by, "_range"], "p_raw").drop("fitted"))
    block = [*group_by, "_range", "_block"]
    blocks = pooled.groupBy(*block).agg(F.min("p_raw").alias("_low"), F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    pieces = _cut_long_groups(blocks, group_by, rows)
    piece = [*group_by, "_piece"]
    whole = pieces.filter("_whole")
    means = whole.groupBy(*piece).agg((F.sum("positives") / F.sum("n")).alias("fitted"))
    small = _fit_pieces(pieces.filter("NOT _whole").withColumnRenamed("_block", "_own"), piece, "_low").drop("_block").withColumnRenamed("_own", "_block")
    values = small.select(*block, "fitted").unionByName(join_on_keys(whole, means, piece).select(*block, "fitted"))
    return join_on_keys(pooled, values, block).select(*wanted)


def isotonic_apply(
    df: DataFrame,
    knots: DataFrame,
    group_by: list[str],
    x: str = "p_intent",
    out_col: str = "p_calibrated",
    buckets: int = APPLY_BUCKETS,
) -> DataFrame:
    """Calibrate ``x`` with knots (group, p_raw, fitted): linear between neighbouring knots,
    clipped to the end values outside them. Rows of groups without knots are dropped."""
    q = df.select(*group_by, F.col(x).alias("_v")).distinct()
    q = q.withColumn("_knot", F.lit(None).cast("struct<x:double,f:double>")).withColumn("_is_q", F.lit(1))
    knot = F.struct(F.col("p_raw").alias("x"), F.col("fitted").alias("f"))
    k = knots.select(*group_by, F.col("p_raw").alias("_v"), knot.alias("_knot"), F.lit(0).alias("_is_q"))
    both = q.unionByName(k).withColumn("_bk", _bucket("_v", buckets))

    # Per bucket: its extreme knots; then for every bucket the nearest knot in an earlier and
    # in a later bucket (a scan over at most ``buckets`` rows per group).
    ends = both.filter(F.col("_is_q") == 0).groupBy(*group_by, "_bk").agg(
        F.max("_knot").alias("_bm"), F.min("_knot").alias("_bn")
    )
    used = both.select(*group_by, "_bk").distinct()
    # Later rows are looked up backwards: a frame that runs to the end is summed up anew for every row.
    before = Window.unboundedPreceding
    order, back = (Window.partitionBy(*group_by).orderBy(o).rowsBetween(before, -1) for o in (F.asc("_bk"), F.desc("_bk")))
    neighbours = join_on_keys(used, ends, [*group_by, "_bk"], "left").select(
        *group_by,
        "_bk",
        F.last("_bm", ignorenulls=True).over(order).alias("_prev"),
        F.last("_bn", ignorenulls=True).over(back).alias("_next"),
    )

    # Inside a bucket, knots sort before equal query values so an exact hit is its own knot.
    within = Window.partitionBy(*group_by, "_bk").orderBy("_v", "_is_q").rowsBetween(before, Window.currentRow)
    back = Window.partitionBy(*group_by, "_bk").orderBy(F.desc("_v"), F.desc("_is_q")).rowsBetween(before, Window.currentRow)
    located = both.select(
        *group_by,
        "_v",
        "_bk",
        "_is_q",
        F.last("_knot", ignorenulls=True).over(within).alias("_l"),
        F.last("_knot", ignorenulls=True).over(back).alias("_r"),
    ).filter(F.col("_is_q") == 1)
    located = join_on_keys(located, neighbours, [*group_by, "_bk"], "left")
    left = F.coalesce(F.col("_l"), F.col("_prev"))
    right = F.coalesce(F.col("_r"), F.col("_next"))
    lx, lf, rx, rf = left["x"], left["f"], right["x"], right["f"]
    value = (
        F.when(left.isNull() & right.isNull(), F.lit(None).cast("double"))
        .when(left.isNull(), rf)
        .when(right.isNull(), lf)
        .when(rx == lx, lf)
        .otherwise(lf + (rf - lf) * (F.col("_v") - lx) / (rx - lx))
    )
    mapping = located.select(
        *[F.col(g).alias("_g_" + g) for g in group_by], F.col("_v").alias("_qv"), value.alias(out_col)
    ).filter(F.col(out_col).isNotNull())
    mapping = broadcast_if_small(materialize(mapping))
    cond = [F.col(g).eqNullSafe(F.col("_g_" + g)) for g in group_by] + [F.col(x) == F.col("_qv")]
    return df.join(mapping, cond).drop("_qv", *["_g_" + g for g in group_by])
