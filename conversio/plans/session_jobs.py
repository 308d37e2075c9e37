"""Jobs over the raw session and visit tables: validation, cleaning, typing and splitting.

Each job takes a Spark session and the folder that holds the tables, and returns a lazy
DataFrame; nothing is collected except model-sized results such as bin edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conversio.operators import prepare as P
from conversio.operators.network import funnel_edges
from conversio.schema import FUNNEL_FEATURES, TARGET
from conversio.sources.io import output_folder, read_labeled
from conversio.sources.tables import read_table, table_path


def raw_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_labeled(spark, table_path(folder, "shop_sessions"))


def clean_sessions(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The accepted session records, one per session, normalised; only ``columns`` (plus
    key, delivery time and label) when given."""
    return P.clean_sessions(raw_sessions(spark, folder), columns=columns)


def session_states(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sessions with the funnel features as state text and the label as int."""
    return P.discrete_sessions(clean_sessions(spark, folder, FUNNEL_FEATURES), FUNNEL_FEATURES)


def split_session_states(spark: SparkSession, folder: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Session states with ``is_validation`` from the seeded stratified split."""
    return P.stratified_split(session_states(spark, folder), "session_id", TARGET, share, seed)


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits once each (rows equal in visit_id are copies), labels 0 or 1 only, text normalised."""
    v = read_table(spark, folder, "shop_visits").dropDuplicates(["visit_id"])
    return P.normalize_sessions(v.filter(F.col(TARGET).isin(0, 1)))


def validate_session_table(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Status of every delivered record (accepted, superseded, duplicate, bad_label).

    Records that are not accepted are also written whole, with their status, to a quarantine
    folder (a new one below the shared checkpoint folder unless one is given).
    """
    raw = raw_sessions(spark, folder)
    status = P.session_status(raw)
    target = quarantine or output_folder(spark, "quarantine")
    P.session_status(raw, columns=raw.columns).filter(F.col("status") != "accepted").write.mode("overwrite").parquet(target)
    return status


def normalize_session_values(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalize_sessions(raw_sessions(spark, folder))


def csv_labeled_scan(spark: SparkSession, folder: str) -> DataFrame:
    return read_labeled(spark, table_path(folder, "shop_sessions"))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.select_features(raw_sessions(spark, folder))


def table_profile(spark: SparkSession, folder: str, show_preview: bool = True) -> DataFrame:
    """Per column type and present values; prints the first rows by session_id as a preview."""
    raw = read_table(spark, folder, "shop_sessions")
    if show_preview:
        P.preview(raw, "session_id", 5).show(truncate=40)
    return P.table_profile(raw)


def cast_discrete(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_sessions(spark, folder, FUNNEL_FEATURES + ["logged_in"])
    return P.cast_discrete(clean, FUNNEL_FEATURES + ["logged_in"])


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_session_states(spark, folder).select("session_id", TARGET, "is_validation")


def quantile_bin(spark: SparkSession, folder: str) -> DataFrame:
    """browse_value of clean sessions in four right-closed bins between exact quartiles."""
    clean = clean_sessions(spark, folder, ["browse_value"]).select("session_id", "browse_value")
    edges = P.quantile_edges(clean, "browse_value")
    return P.apply_bins(clean, "browse_value", edges).select("session_id", "browse_value", "bin", "bin_left", "bin_right")


def quantile_bin_approx(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_sessions(spark, folder, ["browse_value"]).select("browse_value")
    return P.approx_quantile_edges(clean, "browse_value", relative_error=0.001)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "shop_visits")
    return P.label_encode(visits, ["traffic_source", "device"])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.assemble_features(clean_sessions(spark, folder, FUNNEL_FEATURES), FUNNEL_FEATURES)


def state_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Each network variable's sorted distinct training states with their training counts."""
    train = split_session_states(spark, folder).filter(~F.col("is_validation"))
    variables = FUNNEL_FEATURES + [TARGET]
    entries = F.array(
        *[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("state")) for v in variables]
    )
    counted = (
        train.select(F.explode(entries).alias("e"))
        .select("e.variable", "e.state")
        .filter(F.col("state").isNotNull())
        .groupBy("variable", "state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("variable").orderBy(F.col("state").cast("binary"))
    return counted.withColumn("state_index", (F.row_number().over(order) - 1).cast("int")).select(
        "variable", "state", "state_index", "n"
    )


def funnel_dag_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel edges each table's columns allow (the schema only; no rows are read)."""
    rows = []
    for name in ["shop_sessions", "shop_visits"]:
        cols = read_table(spark, folder, name).columns
        rows += [(name, p, c) for p, c in funnel_edges(cols, TARGET)]
    return spark.createDataFrame(rows, "table_name string, parent string, child string")
