import os

from pyspark.sql import functions as F

from conversio.plans import session_jobs, streaming_jobs


def test_quarantine_holds_whole_rejected_records(spark, small, scratch):
    status = session_jobs.validate_session_table(spark, small, quarantine=scratch + "/rejected")
    rejected = spark.read.parquet(scratch + "/rejected")
    raw = spark.read.parquet(os.path.join(small, "shop_sessions.parquet"))
    assert set(rejected.columns) == {*raw.columns, "status"}
    assert rejected.count() == status.filter("status != 'accepted'").count() > 0
    assert rejected.filter("status = 'bad_label' and intent in (0, 1)").count() == 0
    assert rejected.filter("status = 'bad_label' and intent in (-1, 2)").count() > 0


def test_stream_goes_on_where_it_stopped(spark, small, scratch):
    tables = scratch + "/tables"
    for name in ("cpt_cells", "dag_edges"):
        spark.read.parquet(os.path.join(small, name + ".parquet")).write.parquet(f"{tables}/{name}.parquet")
    sessions = spark.read.parquet(os.path.join(small, "shop_sessions.parquet"))
    late = F.col("ingested_at") >= F.lit("2026-12-01").cast("timestamp")
    sessions.filter(~late).coalesce(1).write.parquet(f"{tables}/shop_sessions.parquet")
    first = streaming_jobs.stream_bn_scoring(spark, tables, scratch + "/work").count()
    sessions.filter(late).coalesce(1).write.mode("append").parquet(f"{tables}/shop_sessions.parquet")
    found = streaming_jobs.stream_bn_scoring(spark, tables, scratch + "/work")
    whole = streaming_jobs.stream_bn_scoring(spark, tables, scratch + "/other")
    assert found.count() == whole.count() == sessions.select("session_id").distinct().count() > first
    assert found.exceptAll(whole).count() == 0
    changed = sessions.filter(late).select("session_id").distinct().count()
    assert spark.read.parquet(scratch + "/work/run-0/scores").filter("epoch > 0").count() == changed
