"""Where a stream keeps its progress, and when it has to start anew.

A file stream remembers files by name only. If a file that it has read is replaced, or if the job's
settings (such as a saved model) change, old results would stay. Each run folder therefore comes
with a list of what was read; a later call goes on in the same folder as long as all of that is
unchanged, and begins a new one otherwise.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conversio.operators.metrics import join_on_keys


def stream_source_folder(folder: str, name: str) -> str:
    """The path a file stream watches for a table stored as ``<name>.parquet``.

    A file stream watches a folder; a table kept as a single file is matched by a pattern
    inside its folder instead.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isfile(path):
        return os.path.join(folder, f"{name}.parque[t]")
    return path


def source_files(spark: SparkSession, source: str) -> DataFrame:
    """Name, size and modification time of the files below a path; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").cast("string").alias("modified"))


def content_mark(table: DataFrame, name: str) -> DataFrame:
    """One row that changes when the rows of a small table change, in the form of ``source_files``."""
    marks = table.agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).cast("string").alias("modified"))
    return marks.select(F.lit(name).alias("path"), "size", F.coalesce("modified", F.lit("")).alias("modified"))


def run_folder(spark: SparkSession, base: str, inputs: DataFrame) -> str:
    """The folder below ``base`` in which to go on, or a new one if an input read before has changed."""
    read = os.path.join(base, "inputs")
    inputs = spark.createDataFrame(inputs.collect(), inputs.schema)
    try:
        before = spark.read.parquet(read)
        run = before.agg(F.max("run").alias("run")).first()["run"] or 0
        if not before.filter(F.col("run") == run).select(*inputs.columns).join(inputs, inputs.columns, "left_anti").isEmpty():
            run += 1
    except AnalysisException:
        run = 0
    inputs.coalesce(1).write.mode("append").parquet(os.path.join(read, f"run={run}"))
    return os.path.join(base, f"run-{run}")


def earlier_rows(spark: SparkSession, table: str, epoch: int, schema: str) -> DataFrame:
    """What the micro-batches before ``epoch`` have written to their folders of a table."""
    try:
        return spark.read.schema(f"{schema}, epoch long").parquet(table).filter(F.col("epoch") < epoch).drop("epoch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def newer_records(records: DataFrame, held: DataFrame, values: list[str]) -> DataFrame:
    """Each session's latest record, if it is later than the one held, with the ``old`` one it replaces.

    Both tables have ``session_id``, the time ``at`` and the values.
    """
    latest = F.max(F.struct("at", *values))
    new, old = (rows.groupBy("session_id").agg(latest.alias(name)) for rows, name in ((records, "new"), (held, "old")))
    later = F.col("old").isNull() | (F.col("new.at") > F.col("old.at")) | (F.col("old.at").isNull() & F.col("new.at").isNotNull())
    return join_on_keys(new, old, ["session_id"], "left").filter(later).select("session_id", "new.*", "old")
