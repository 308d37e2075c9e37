import pytest
from pyspark.sql import functions as F

from conversio.operators import metrics as M
from conversio.plans import log_jobs, reference_sql
from duck import canon, run_sql

TIED = [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.5, 1), (0.8, 1)]


def test_tied_scores(spark):
    df = spark.createDataFrame([("m", p, y) for p, y in TIED], "model string, p_intent double, y int")
    r = M.ranking_metrics(df, ["model"]).first()
    assert r.auroc == pytest.approx(5 / 6) and r.average_precision == pytest.approx(13 / 15)
    rev = df.withColumn("p_intent", 1 - F.col("p_intent"))
    assert M.ranking_metrics(rev, ["model"]).first().auroc == pytest.approx(1 / 6)


def test_small_buckets_give_the_same_running_sums(spark):
    df = spark.createDataFrame([("m", p, y) for p, y in TIED], "model string, p_intent double, y int")
    a = sorted(M.score_counts(df, ["model"], buckets=2).collect())
    b = sorted(M.score_counts(df, ["model"], buckets=1 << 16).collect())
    assert a == b


def test_no_predicted_positives_and_certain_wrong_score(spark):
    df = spark.createDataFrame([("m", 0.1, 1), ("m", 0.2, 0), ("m", 1.0, 0)], "model string, p_intent double, y int")
    c = M.classification_metrics(df.filter("p_intent < 0.5"), ["model"]).first()
    assert (c.precision, c.recall, c.f1) == (0.0, 0.0, 0.0)
    ll = M.log_loss(df, ["model"]).first().log_loss
    assert ll < 50 and ll == ll
    bins = {r.bin_left for r in M.reliability_curve(df, ["model"]).collect()}
    assert 0.9 in bins


@pytest.mark.parametrize(
    "job, sql",
    [
        (log_jobs.auroc, reference_sql.AUROC_PER_MODEL),
        (log_jobs.average_precision, reference_sql.AVERAGE_PRECISION_PER_MODEL),
        (log_jobs.brier_score, reference_sql.BRIER_PER_MODEL),
        (log_jobs.log_loss, reference_sql.LOG_LOSS_PER_MODEL),
        (log_jobs.accuracy, reference_sql.ACCURACY_PER_MODEL),
        (log_jobs.precision_recall_f1, reference_sql.PRECISION_RECALL_F1_PER_MODEL),
        (log_jobs.confusion_matrix, reference_sql.CONFUSION_CELLS_PER_MODEL),
        (log_jobs.reliability_curve, reference_sql.RELIABILITY_PER_MODEL),
        (log_jobs.threshold_classify, reference_sql.THRESHOLD_DECISIONS),
        (log_jobs.target_sessions_by_score, reference_sql.TARGET_SESSIONS),
    ],
)
def test_log_jobs_match_sql(spark, odd, job, sql):
    assert canon(job(spark, odd).collect()) == canon(run_sql(odd, sql))


def test_segment_and_daily_groups_add_up(spark, odd):
    seg = log_jobs.metrics_by_segment(spark, odd).groupBy("model").agg(F.sum("n").alias("n"))
    day = log_jobs.prediction_log_daily_metrics(spark, odd).groupBy("model").agg(F.sum("n").alias("n"))
    tot = log_jobs.brier_score(spark, odd).select("model", "n")
    assert sorted(seg.collect()) == sorted(tot.collect()) == sorted(day.collect())
