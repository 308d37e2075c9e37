"""Preparing a labelled session table: validation, normalisation, projection, typing,
the seeded stratified split, quantile bins and category codes.

All operators are lazy DataFrame transformations. The heavy ones are written so that a
hot key cannot pin a large group on one task: deduplication and "latest delivery" use
partial aggregation (``max_by``), and the split ranks rows only inside small hash buckets.
"""

from __future__ import annotations

import functools
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.functions import clean_text_category, nan_to_null, split_hash, state_text
from conversio.schema import FUNNEL_FEATURES, TARGET, TEXT_CATEGORIES
from conversio.session import broadcast_if_small, materialize


def require_label(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Fail with an error naming ``label`` when the table has no such column."""
    if label not in df.columns:
        raise ValueError(f"label column '{label}' is missing; columns are {df.columns}")
    return df


def normalize_sessions(
    df: DataFrame,
    text_columns: list[str] = TEXT_CATEGORIES,
    float_columns: list[str] | None = None,
) -> DataFrame:
    """Trim and lower-case text categories (empty becomes NULL) and read NaN as NULL.

    Every other column is copied unchanged and the column order is kept. Applying it twice
    gives the same result as once.
    """
    if float_columns is None:
        float_columns = [
            f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        ]
    out = []
    for f in df.schema.fields:
        if f.name in text_columns:
            out.append(clean_text_category(f.name).alias(f.name))
        elif f.name in float_columns:
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def session_status(
    raw: DataFrame,
    key: str = "session_id",
    version: str = "ingested_at",
    label: str = TARGET,
    columns: list[str] | None = None,
) -> DataFrame:
    """Give every delivered record a status: accepted, superseded, duplicate or bad_label.

    The result has the key, the version and the status, or the given ``columns`` and the status.

    Per key, the deliveries with the greatest ``version`` are current and all others are
    superseded. Rows equal in (key, version) are copies: one keeps the status of the group and
    the others are duplicates. The kept current row is accepted when its label is 0 or 1.

    Copies are told apart by a row id taken right after the scan, which is stable when a
    partition is recomputed. Both groupings are partial aggregates, so a key with very many
    deliveries is folded map-side instead of landing whole on one task.
    """
    require_label(raw, label)
    carried = [key, version] if columns is None else columns
    rows = raw.select(*dict.fromkeys([key, version, label, *carried])).withColumn("_row", F.monotonically_increasing_id())
    deliveries = rows.groupBy(key, version).agg(F.min("_row").alias("_keep"))
    latest = deliveries.groupBy(key).agg(F.max(version).alias("_latest"))
    marks = deliveries.join(latest, key)
    status = (
        F.when(F.col("_row") != F.col("_keep"), F.lit("duplicate"))
        .when(F.col(version) < F.col("_latest"), F.lit("superseded"))
        .when(F.col(label).isin(0, 1), F.lit("accepted"))
        .otherwise(F.lit("bad_label"))
    )
    return rows.join(marks, [key, version]).select(*carried, status.alias("status"))


def clean_sessions(
    raw: DataFrame,
    key: str = "session_id",
    version: str = "ingested_at",
    label: str = TARGET,
    columns: list[str] | None = None,
) -> DataFrame:
    """The accepted records, one per key, normalised.

    One aggregation: per key the latest delivery (``max_by`` on ``version``; copies are
    identical, so any of them serves), kept only when its label is 0 or 1. An older delivery
    never stands in for a bad current one. ``columns`` limits the carried columns before the
    shuffle (the aggregated struct is not pruned afterwards, so wide text never travels
    unless asked for).
    """
    require_label(raw, label)
    if columns is not None:
        keep = [key, version, label] + [c for c in columns if c not in (key, version, label)]
        raw = raw.select(*keep)
    cols = [c for c in raw.columns if c != key]
    latest = raw.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
    flat = latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*raw.columns)
    return normalize_sessions(flat.filter(F.col(label).isin(0, 1)))


def select_features(
    df: DataFrame,
    candidates: list[str] = FUNNEL_FEATURES,
    key: str = "session_id",
    label: str = TARGET,
) -> DataFrame:
    """Key, the candidate features that exist (in candidate order) and the label as int."""
    require_label(df, label)
    present = [c for c in candidates if c in df.columns]
    return df.select(key, *present, F.col(label).cast("int").alias(label))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, Spark SQL type, 1-based position, non-NULL count and the row count.

    One aggregation over the table computes every count; NaN counts as present.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).alias("position"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        "e.column_name", "e.data_type", "e.position", "e.non_null", F.col("_rows").alias("row_count")
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by key (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def cast_discrete(
    df: DataFrame,
    columns: list[str],
    key: str = "session_id",
    label: str = TARGET,
) -> DataFrame:
    """Key, the given columns as state text (NULL stays NULL) and the label unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        key, *[state_text(c, types[c]).alias(c) for c in columns], F.col(label).cast("int").alias(label)
    )


def _share_fraction(share: float) -> Fraction:
    return Fraction(str(share)).limit_denominator(10**9)


def split_quotas(class_counts: DataFrame, label: str, share: float) -> DataFrame:
    """Validation places per class: floor(share * n_c), the rest by largest remainder.

    The total is ceil(share * n); remainder ties go to the lower label. Integer arithmetic
    throughout, over one row per class.
    """
    frac = _share_fraction(share)
    num, den = frac.numerator, frac.denominator
    everything = Window.partitionBy()
    by_remainder = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    return (
        class_counts.withColumn("_n", F.sum("_n_c").over(everything))
        .withColumn("_v", F.expr(f"(_n * {num} + {den - 1}) div {den}"))
        .withColumn("_base", F.expr(f"(_n_c * {num}) div {den}"))
        .withColumn("_rem", F.expr(f"(_n_c * {num}) % {den}"))
        .withColumn("_extra", F.col("_v") - F.sum("_base").over(everything))
        .withColumn("_order", F.row_number().over(by_remainder))
        .withColumn(
            "_quota",
            F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0),
        )
        .select(label, "_n_c", "_quota")
    )


def stratified_split(
    df: DataFrame,
    key: str = "session_id",
    label: str = TARGET,
    share: float = 0.2,
    seed: int = 42,
    bucket_hex_digits: int = 4,
) -> DataFrame:
    """Add ``is_validation``: an exact, seeded, partition-independent stratified split.

    Within a class, rows are ordered by md5('<seed>:split:<key>') and then by key; the first
    ``quota`` rows of the class are validation. Instead of ranking a whole class in one task,
    rows are bucketed by the leading hex digits of the hash (16^4 buckets by default). Bucket
    sizes are counted with a partial aggregate, prefix sums over that small table decide most
    buckets outright, and only the one bucket per class that straddles the quota is ranked.
    """
    hash_col = split_hash(seed, key)
    rows = df.withColumn("_h", hash_col).withColumn(
        "_b", F.conv(F.substring("_h", 1, bucket_hex_digits), 16, 10).cast("int")
    )
    bucket_counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    quotas = split_quotas(
        bucket_counts.groupBy(label).agg(F.sum("_cnt").alias("_n_c")), label, share
    )
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        bucket_counts.join(quotas, label)
        .withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
        .withColumn(
            "_kind",
            F.when(F.col("_before") + F.col("_cnt") <= F.col("_quota"), F.lit("all"))
            .when(F.col("_before") >= F.col("_quota"), F.lit("none"))
            .otherwise(F.lit("part")),
        )
        .select(label, "_b", "_before", "_quota", "_kind")
    )
    # At most (classes x 16^digits) rows: a proven bound, so it is broadcast.
    tagged = rows.join(F.broadcast(buckets), [label, "_b"])
    decided = tagged.filter(F.col("_kind") != "part").withColumn(
        "is_validation", F.col("_kind") == "all"
    )
    in_bucket = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = (
        tagged.filter(F.col("_kind") == "part")
        .withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket))
        .withColumn("is_validation", F.col("_rank") <= F.col("_quota"))
        .drop("_rank")
    )
    return decided.unionByName(ranked).drop("_h", "_b", "_before", "_quota", "_kind")


def stratified_folds(
    df: DataFrame, folds: int, key: str = "session_id", label: str = TARGET, seed: int = 42, bucket_hex_digits: int = 4
) -> DataFrame:
    """Add ``fold``: within each class, rows in the order of the seeded split go to the folds in turn.

    As in the split, rows are only ranked inside buckets of their hash; prefix sums of the bucket
    sizes (at most classes x 16^digits rows, so they are broadcast) give each bucket its first place.
    """
    rows = df.withColumn("_h", split_hash(seed, key)).withColumn("_b", F.substring("_h", 1, bucket_hex_digits))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(label, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key)) - 1
    return (
        rows.join(F.broadcast(before), [label, "_b"])
        .withColumn("fold", F.pmod(place, F.lit(folds)).cast("int"))
        .drop("_h", "_b", "_before")
    )


def known_by_week(
    raw: DataFrame,
    columns: list[str],
    through: int,
    key: str = "session_id",
    version: str = "ingested_at",
    label: str = TARGET,
) -> DataFrame:
    """The accepted records as they were known when each week began, counted by ``columns`` and label.

    One row per ``week`` (a ``week_number``), combination and count ``n``, for weeks up to ``through``.
    A record counts from the first Monday 00:00 UTC after it arrived until a later
    delivery of the same key replaces it, even one with an unusable label.

    Per key only the last delivery before each Monday is kept, so the window that finds the
    replacement sees at most one row a week, however often a key is delivered. Arrivals and
    replacements are then added up by combination, and each count is repeated for the weeks in
    which it stays the same.
    """
    record = F.struct(*columns, label)
    latest = (
        normalize_sessions(raw.select(key, version, label, *columns))
        .groupBy(key, (week_number(version) + 1).alias("_from"))
        .agg(F.max_by(record, F.col(version)).alias("_r"))
    )
    replaced = F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    change = F.array(
        F.struct(F.col("_from").alias("_week"), F.lit(1).alias("_d")), F.struct(F.col("_to").alias("_week"), F.lit(-1).alias("_d"))
    )
    changes = (
        latest.withColumn("_to", replaced)
        .filter(F.col("_r")[label].isin(0, 1))
        .select("_r.*", F.inline(change))
        .filter(F.col("_week") <= through)
        .groupBy(*columns, label, "_week")
        .agg(F.sum("_d").alias("_d"))
    )
    over = Window.partitionBy(*columns, label).orderBy("_week")
    until = F.coalesce(F.lead("_week").over(over) - 1, F.lit(through))
    spans = changes.select(*columns, label, "_week", until.alias("_until"), F.sum("_d").over(over).alias("n")).filter("n > 0")
    return spans.select(F.explode(F.sequence("_week", "_until")).alias("week"), *columns, label, "n")


def week_number(c: str | Column) -> Column:
    """Weeks since the epoch's, Monday to Sunday in UTC whatever the session's time zone."""
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000))
    return F.floor((days + 3) / 7).cast("int")


def monday(week: Column) -> Column:
    """The first day of a week of ``week_number``."""
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def quantile_edges(
    df: DataFrame,
    column: str,
    qs: list[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    accuracy: int = 10_000,
    enough: int = 10_000,
) -> list[float]:
    """Exact, linearly interpolated quantiles of the non-NULL, non-NaN values; [] without values.

    The q quantile of m values lies at position q (m - 1), between two ranks. A mergeable sketch
    brackets each rank between two data values, and an exact count tells on which side of them, or
    on which of them, the rank lies. The bracket shrinks to about 4 / accuracy of its rows with each
    pass, so a few passes leave at most ``enough`` values for each rank, and only those are
    sorted. No task ever holds more than the sketches, however many values repeat or differ.
    """
    values = materialize(df.select(nan_to_null(column).alias("x")).filter("x IS NOT NULL"))
    m = values.count()
    if not m:
        return []
    position = [q * (m - 1) for q in qs]
    found: dict[int, float] = {}
    # rank -> (open interval that holds it, rows up to its lower end, rows inside)
    brackets = {k: (None, None, 0, m) for p in position for k in (math.floor(p), math.ceil(p))}

    def inside(low: float | None, high: float | None) -> Column:
        return (F.col("x") > low if low is not None else F.lit(True)) & (F.col("x") < high if high is not None else F.lit(True))

    while wide := {k: b for k, b in brackets.items() if b[3] > enough}:
        cuts = values.agg(
            *[
                F.percentile_approx(
                    F.when(inside(low, high), F.col("x")),
                    [max(0.0, (k - before) / n - 2 / accuracy), min(1.0, (k - before) / n + 2 / accuracy)],
                    accuracy,
                ).alias(str(k))
                for k, (low, high, before, n) in wide.items()
            ]
        ).first()
        ends = sorted({x for k in wide for x in cuts[str(k)]})
        counts = values.agg(*[F.count_if(F.col("x") < x) for x in ends], *[F.count_if(F.col("x") <= x) for x in ends]).first()
        below, up_to = dict(zip(ends, counts)), dict(zip(ends, counts[len(ends) :]))
        for k, (low, high, before, n) in wide.items():
            after = before + n
            for x in cuts[str(k)]:
                if below[x] <= k < up_to[x]:
                    found[k] = x
                elif up_to[x] <= k and up_to[x] > before:
                    low, before = x, up_to[x]
                elif k < below[x] < after:
                    high, after = x, below[x]
            brackets[k] = (low, high, before, after - before)
            if k in found:
                del brackets[k]
    if brackets:
        rest = values.filter(functools.reduce(lambda a, b: a | b, [inside(low, high) for low, high, _, _ in brackets.values()]))
        rest = np.sort([r.x for r in rest.collect()])
        for k, (low, _, before, _) in brackets.items():
            found[k] = float(rest[k - before + (0 if low is None else np.searchsorted(rest, low, side="right"))])
    ends = [(found[math.floor(p)], found[math.ceil(p)], p) for p in position]
    return [a if a == b else (math.ceil(p) - p) * a + (p - math.floor(p)) * b for a, b, p in ends]


def approx_quantile_edges(
    df: DataFrame,
    column: str,
    qs: list[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    relative_error: float = 0.001,
) -> DataFrame:
    """Quantile edges from a mergeable sketch: each edge is a data value whose rank is within
    ``relative_error * m`` of q (m - 1). The 0 and 1 edges are the exact minimum and maximum.
    One partial aggregate; memory per task is bounded by 1 / relative_error.
    """
    accuracy = int(round(1.0 / relative_error))
    v = nan_to_null(column)
    agg = df.agg(
        F.percentile_approx(v, F.array(*[F.lit(float(q)) for q in qs]), accuracy).alias("_a"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    entries = []
    for i, q in enumerate(qs):
        if q <= 0.0:
            edge = F.col("_min")
        elif q >= 1.0:
            edge = F.col("_max")
        else:
            edge = F.least(F.greatest(F.col("_a")[i], F.col("_min")), F.col("_max"))
        entries.append(F.struct(F.lit(float(q)).alias("q"), edge.alias("edge")))
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.q", "e.edge")


def apply_bins(df: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Right-closed bins between fitted edges (repeated edges kept once).

    bin = number of inner edges strictly below the value, so the first bin also holds the
    minimum. Adds ``bin``, ``bin_left`` and ``bin_right``; all NULL when the value is NULL or
    NaN. Values outside the fitted range fall into the open outer bins.
    """
    uniq = sorted(set(edges))
    v = nan_to_null(column)
    if not uniq:
        null_d = F.lit(None).cast("double")
        return df.withColumn(column, v).withColumn("bin", F.lit(None).cast("int")).withColumn(
            "bin_left", null_d).withColumn("bin_right", null_d)
    inner = uniq[1:-1]
    nbelow = sum((F.when(v > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0))
    b = F.when(v.isNull(), F.lit(None).cast("int")).otherwise(nbelow.cast("int"))
    lefts = F.array(*[F.lit(e) for e in uniq])
    rights = F.array(*[F.lit(e) for e in (uniq[1:] if len(uniq) > 1 else uniq)])
    return (
        df.withColumn(column, v)
        .withColumn("bin", b)
        .withColumn("bin_left", F.when(b.isNotNull(), F.element_at(lefts, b + 1)))
        .withColumn("bin_right", F.when(b.isNotNull(), F.element_at(rights, b + 1)))
    )


def label_encode(df: DataFrame, columns: list[str], normalize: list[str] = TEXT_CATEGORIES) -> DataFrame:
    """Codes 0..k-1 per column over its distinct non-NULL values in ascending text order.

    Returns (column_name, value, code, n_rows). One unpivot and one partial aggregate; the
    ranking runs over the distinct values only.
    """
    vals = [
        F.struct(
            F.lit(c).alias("column_name"),
            (clean_text_category(c) if c in normalize else F.col(c).cast("string")).alias("value"),
        )
        for c in columns
    ]
    long = df.select(F.explode(F.array(*vals)).alias("e")).select("e.column_name", "e.value")
    counted = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    order = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return counted.withColumn("code", (F.row_number().over(order) - 1).cast("int")).select(
        "column_name", "value", "code", "n_rows"
    )


def assemble_features(
    df: DataFrame,
    features: list[str] = FUNNEL_FEATURES,
    key: str = "session_id",
    label: str = TARGET,
) -> DataFrame:
    """One row per (key, feature) with a numeric value for tree training.

    Text and boolean columns are categorical: code 0..k-1 over the distinct normalised
    non-NULL values in ascending text order, NULL gets k. Integer columns are numeric (as
    double, NULL stays NULL).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    categorical = [c for c in features if isinstance(types[c], (T.StringType, T.BooleanType))]
    entries = []
    for c in features:
        is_cat = c in categorical
        text = clean_text_category(c) if isinstance(types[c], T.StringType) else F.col(c).cast("int").cast("string")
        entries.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.lit("categorical" if is_cat else "numeric").alias("kind"),
                (text if is_cat else F.lit(None).cast("string")).alias("_text"),
                (F.lit(None).cast("double") if is_cat else F.col(c).cast("double")).alias("_num"),
            )
        )
    long = df.select(key, F.col(label).cast("int").alias(label), F.explode(F.array(*entries)).alias("e")).select(
        key, label, "e.feature", "e.kind", "e._text", "e._num"
    )
    codes = (
        long.filter((F.col("kind") == "categorical") & F.col("_text").isNotNull())
        .select("feature", "_text")
        .distinct()
        .withColumn(
            "_code",
            (F.row_number().over(Window.partitionBy("feature").orderBy(F.col("_text").cast("binary"))) - 1).cast(
                "double"
            ),
        )
    )
    # The distinct categories; broadcast if few, so that a very common one isn't shuffled.
    codes = broadcast_if_small(materialize(codes))
    k = F.broadcast(codes.groupBy("feature").agg(F.count(F.lit(1)).cast("double").alias("_k")))
    out = long.join(codes, ["feature", "_text"], "left").join(k, "feature", "left")
    value = F.when(
        F.col("kind") == "categorical", F.coalesce(F.col("_code"), F.coalesce(F.col("_k"), F.lit(0.0)))
    ).otherwise(F.col("_num"))
    return out.select(key, "feature", "kind", value.alias("value"), label)


def discrete_sessions(
    df: DataFrame,
    features: list[str] = FUNNEL_FEATURES,
    key: str = "session_id",
    label: str = TARGET,
    extra: list[str] = (),
) -> DataFrame:
    """Features as state text plus the label, keeping ``extra`` columns as they are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        key,
        *[state_text(c, types[c]).alias(c) for c in features],
        F.col(label).cast("int").alias(label),
        *extra,
    )
