import math
import os

import pytest

from conversio.sources import io


def test_predictions_round_trip(spark, scratch):
    # made-up scores, including NaN, NULL and a repeated session
    rows = [("m1", 1, 0.1, 1), ("m1", 1, 0.1, 1), ("m1", 2, float("nan"), None), ("m2", 3, 1 / 3, 0), ("m2", 4, None, 1)]
    df = spark.createDataFrame(rows, "model string, session_id long, p_intent double, y int")
    out = os.path.join(scratch, "preds")
    io.write_csv(df, out, partition_by=["model"])
    assert {"model=m1", "model=m2"} <= set(os.listdir(out))
    back = io.read_predictions_csv(spark, out).collect()
    def key(r):
        return (r[0], r[1], str(r[2]), str(r[3]))

    assert sorted(map(key, back)) == sorted(map(key, rows))
    assert any(r.p_intent is not None and math.isnan(r.p_intent) for r in back)


def test_csv_scan_keeps_schema_and_refuses_missing_label(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "shop_sessions.parquet"))
    path = os.path.join(scratch, "sessions_csv")
    raw.write.option("header", True).csv(path)
    back = io.read_labeled(spark, path, fmt="csv")
    assert back.schema == io.SESSION_SCHEMA and back.count() == raw.count()
    bad = os.path.join(scratch, "foo_csv")
    spark.createDataFrame([(1,), (2,)], "foo int").write.option("header", True).csv(bad)
    with pytest.raises(ValueError, match="intent"):
        io.read_labeled(spark, bad, fmt="csv")
