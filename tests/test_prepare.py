import os

import pytest
from pyspark.sql import functions as F

from conversio.operators import prepare as P
from conversio.plans import reference_sql, session_jobs
from duck import canon, run_sql


def test_missing_label_is_refused(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "foo int")
    with pytest.raises(ValueError, match="intent"):
        P.require_label(df)


def test_normalize_is_idempotent_and_keeps_rows(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "shop_sessions.parquet"))
    once = P.normalize_sessions(raw)
    twice = P.normalize_sessions(once)
    assert once.count() == raw.count()
    assert once.exceptAll(twice).count() == 0
    assert once.filter(F.col("traffic_source") != F.lower(F.trim("traffic_source"))).count() == 0


def test_session_status_matches_sql_and_laws(spark, odd):
    status = session_jobs.validate_session_table(spark, odd)
    rows = status.collect()
    raw_n = spark.read.parquet(os.path.join(odd, "shop_sessions.parquet")).count()
    assert len(rows) == raw_n
    accepted = [r.session_id for r in rows if r.status == "accepted"]
    assert len(accepted) == len(set(accepted))
    assert canon(rows) == canon(run_sql(odd, reference_sql.SESSION_STATUS))


def test_clean_sessions_are_the_accepted_rows(spark, odd):
    clean = session_jobs.clean_sessions(spark, odd)
    accepted = session_jobs.validate_session_table(spark, odd).filter("status = 'accepted'")
    assert clean.count() == accepted.count()
    assert clean.select("session_id").subtract(accepted.select("session_id")).count() == 0


def test_split_matches_sql_and_is_partition_independent(spark, odd):
    split = session_jobs.stratified_split(spark, odd)
    got = canon(split.collect())
    assert got == canon(run_sql(odd, reference_sql.STRATIFIED_SPLIT))
    states = session_jobs.session_states(spark, odd).repartition(3)
    again = P.stratified_split(states).select("session_id", "intent", "is_validation")
    assert canon(again.collect()) == got


def test_split_quota_rule(spark):
    # 7 negatives and 3 positives: v = ceil(0.2 * 10) = 2; floor shares 1 and 0, the
    # remaining place goes to the larger remainder (positives: 0.6 against 0.4).
    rows = [(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "session_id long, intent int")
    out = P.stratified_split(df).groupBy("intent").agg(F.sum(F.col("is_validation").cast("int")).alias("v"))
    assert {r.intent: r.v for r in out.collect()} == {0: 1, 1: 1}


@pytest.mark.parametrize(
    "values, edges, bins",
    [
        ([0.1, 0.2, 0.9, 0.4, 0.6], [0.1, 0.2, 0.4, 0.6, 0.9], [0, 0, 3, 1, 2]),
        ([0.0, 0.0, 0.0, 0.0, 1.0, 2.0], [0.0, 0.75, 2.0], [0, 0, 0, 0, 1, 1]),
        ([1.0, 1.0, 1.0], [1.0], [0, 0, 0]),
    ],
)
def test_quantile_bins(spark, values, edges, bins):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(99, float("nan")), (98, None)], "id long, x double")
    fitted = P.quantile_edges(df, "x")
    assert sorted(set(fitted)) == pytest.approx(edges)
    out = {r.id: r for r in P.apply_bins(df, "x", fitted).collect()}
    assert [out[i].bin for i in range(len(values))] == bins
    assert out[99].bin is None and out[99].x is None and out[98].bin_left is None


def test_approx_quantiles_within_rank_error(spark, small):
    clean = session_jobs.clean_sessions(spark, small).select("browse_value")
    vals = sorted(v for (v,) in clean.dropna().collect())
    m = len(vals)
    for r in P.approx_quantile_edges(clean, "browse_value", relative_error=0.01).collect():
        below = sum(1 for v in vals if v < r.edge) / m
        at_or_below = sum(1 for v in vals if v <= r.edge) / m
        assert below <= r.q + 0.01 + 1e-12 and at_or_below >= r.q - 0.01 - 1e-12


def test_label_codes_match_sql(spark, odd):
    got = session_jobs.label_encode(spark, odd).collect()
    assert canon(got) == canon(run_sql(odd, reference_sql.LABEL_CODES))


def test_select_features_and_profile(spark, odd):
    sel = session_jobs.select_features(spark, odd)
    assert canon(sel.collect()) == canon(run_sql(odd, reference_sql.SELECT_FEATURES))
    prof = {r.column_name: r for r in session_jobs.table_profile(spark, odd, show_preview=False).collect()}
    raw = spark.read.parquet(os.path.join(odd, "shop_sessions.parquet"))
    assert prof["browse_value"].non_null == raw.filter(F.col("browse_value").isNotNull()).count()
    assert prof["session_id"].position == 1 and prof["intent"].data_type == "int"


def test_normalized_values_match_sql(spark, odd):
    got = session_jobs.normalize_session_values(spark, odd).collect()
    assert canon(got) == canon(run_sql(odd, reference_sql.NORMALIZED_SESSIONS))


def test_assemble_features_codes(spark):
    df = spark.createDataFrame(
        [(1, " Search", 1, 0), (2, "ads", None, 1), (3, None, 0, 0)], "session_id long, traffic_source string, used_search int, intent int"
    )
    out = {(r.session_id, r.feature): r.value for r in P.assemble_features(df, ["traffic_source", "used_search"]).collect()}
    assert out[(1, "traffic_source")] == 1.0 and out[(2, "traffic_source")] == 0.0 and out[(3, "traffic_source")] == 2.0
    assert out[(2, "used_search")] is None and out[(1, "used_search")] == 1.0
