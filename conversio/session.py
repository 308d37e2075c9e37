"""Session helpers: a local session for tests and scripts, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "conversio") -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it. It must be set by the
    cluster (or, in tests, by the caller); a machine-local fallback would break when an
    executor is lost.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several later stages read."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_folder(spark)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


#: Largest table (rows, counted first) that is broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcast if its counted size allows; no large key is then shuffled."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def show_all(table: DataFrame) -> None:
    """Print every row of a small result, such as one with a row for each model or state."""
    rows = materialize(table)
    rows.show(rows.count(), truncate=False)
