"""Reading labelled tables and saved models; writing predictions, tables and reports.

Writers use Spark's own CSV and Parquet sinks: each task writes its own part files, so no
output passes through the driver. CSV folders carry a header line and NULL as an empty field.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conversio.operators.prepare import require_label
from conversio.session import checkpoint_folder

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("logged_in", T.BooleanType()),
        T.StructField("prior_purchaser", T.IntegerType()),
        T.StructField("used_search", T.IntegerType()),
        T.StructField("applied_filters", T.IntegerType()),
        T.StructField("added_to_cart", T.IntegerType()),
        T.StructField("reached_checkout", T.IntegerType()),
        T.StructField("viewed_shipping", T.IntegerType()),
        T.StructField("browse_value", T.DoubleType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("intent", T.IntegerType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("p_intent", T.DoubleType()),
        T.StructField("y", T.IntegerType()),
    ]
)


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's outputs, below the cluster's shared checkpoint folder."""
    return os.path.join(checkpoint_folder(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def read_labeled(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = SESSION_SCHEMA,
    label: str = "intent",
) -> DataFrame:
    """Read a labelled table, as stored (Parquet) or as CSV with a header and a given schema.

    Fails with an error naming the label when that column is missing. Rows are kept as they
    are: repeats, NULLs, NaN and dirty text included.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        require_label_names(header, label)
        df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    else:
        df = spark.read.parquet(path)
    return require_label(df, label)


def require_label_names(columns: list[str], label: str) -> None:
    if label not in columns:
        raise ValueError(f"label column '{label}' is missing; columns are {columns}")


def write_csv(df: DataFrame, path: str, partition_by: list[str] = ()) -> str:
    """Write a CSV folder with a header (NULL as an empty field); one sub-folder per value of
    ``partition_by``."""
    w = df.write.mode("overwrite").option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_predictions_csv(spark: SparkSession, path: str, partition_col: str = "model") -> DataFrame:
    """Read back a per-model predictions folder; the model comes from the folder name."""
    schema = T.StructType([T.StructField(partition_col, T.StringType())] + PREDICTION_SCHEMA.fields)
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(partition_col, *[f.name for f in PREDICTION_SCHEMA.fields])


def flat_parent_text(col: str = "parent_states") -> F.Column:
    """A parent configuration as one text field: 'variable=state|variable=state'."""
    return F.array_join(F.transform(col, lambda ps: F.concat(ps["variable"], F.lit("="), ps["state"])), "|")


def cpt_long_flat(cpt: DataFrame) -> DataFrame:
    """The long table with its parent list flattened to text, for a single flat CSV header."""
    return cpt.select("node", "node_state", flat_parent_text().alias("parent_states"), "prob", "support")


def cpt_wide(cpt: DataFrame, node: str) -> DataFrame:
    """One node's table as a matrix: a row per node state, a column per parent configuration
    (named 'variable=state|...'; '<no_parents>' for a root)."""
    t = cpt.filter(F.col("node") == node).withColumn("_cfg", flat_parent_text())
    t = t.withColumn("_cfg", F.when(F.col("_cfg") == "", F.lit("<no_parents>")).otherwise(F.col("_cfg")))
    return t.groupBy("node_state").pivot("_cfg").agg(F.first("prob")).orderBy("node_state")


def save_network(cpt: DataFrame, bins: dict[str, list[float]], path: str) -> str:
    """Save a network's long-form tables and the bin edges of its float features."""
    cpt.write.mode("overwrite").parquet(os.path.join(path, "cells"))
    edges = cpt.sparkSession.createDataFrame(sorted(bins.items()), "variable string, edges array<double>")
    edges.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "bins"))
    return path


def load_network(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, list[float]]]:
    """The tables and bin edges that ``save_network`` wrote."""
    bins = spark.read.parquet(os.path.join(path, "bins")).collect()
    return spark.read.parquet(os.path.join(path, "cells")), {r["variable"]: list(r["edges"]) for r in bins}
