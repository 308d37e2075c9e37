"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation; no Python runs per row.
"""

from conversio.functions.columns import (
    clean_text_category,
    nan_to_null,
    round_half_away,
    seeded_uniform,
    split_hash,
    state_text,
    valid_probability,
)

__all__ = [
    "clean_text_category",
    "nan_to_null",
    "round_half_away",
    "seeded_uniform",
    "split_hash",
    "state_text",
    "valid_probability",
]
