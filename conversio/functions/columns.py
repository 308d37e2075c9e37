"""Scalar column helpers: normalisation, state text, seeded hashing, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text_category(c: str | Column) -> Column:
    """Trim and lower-case a text category; text that ends up empty becomes NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def nan_to_null(c: str | Column) -> Column:
    """Read a floating NaN as NULL (missing)."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def state_text(c: str | Column, dtype: T.DataType) -> Column:
    """The discrete state of a value as text.

    Integers become their decimal text, booleans '1'/'0', text stays as is. NULL stays NULL.
    """
    x = _col(c)
    if isinstance(dtype, T.BooleanType):
        return x.cast("int").cast("string")
    return x.cast("string")


def split_hash(seed: int, key: str | Column) -> Column:
    """Lower-case hex md5 of '<seed>:split:<key>'; the seeded order of the split."""
    return F.md5(F.concat(F.lit(f"{seed}:split:"), _col(key).cast("string")))


def seeded_uniform(seed: int, tag: str, key: str | Column) -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of md5('<seed>:<tag>:<key>')."""
    h = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), _col(key).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def valid_probability(c: str | Column) -> Column:
    """True when the value is a usable probability: not NULL, not NaN, inside [0, 1]."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (x >= 0.0) & (x <= 1.0)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(c), digits)
