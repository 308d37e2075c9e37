import pytest

from conversio.plans import explain_jobs, reference_sql
from duck import canon, run_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (explain_jobs.cpt_state_expectations, reference_sql.CPT_STATE_EXPECTATIONS),
        (explain_jobs.cpt_mutual_information, reference_sql.CPT_MUTUAL_INFORMATION),
        (explain_jobs.cpt_marginal_effects, reference_sql.CPT_MARGINAL_EFFECTS),
        (explain_jobs.bn_dependencies, reference_sql.BN_DEPENDENCIES),
    ],
)
def test_matches_sql(spark, small, job, sql):
    assert canon(job(spark, small).collect()) == canon(run_sql(small, sql))


def test_sensitivity_rejects_unknown_feature(spark, small):
    with pytest.raises(ValueError):
        explain_jobs.cpt_sensitivity(spark, small, feature="no_such_feature")


def test_mi_non_negative_and_top_features(spark, small):
    mi = explain_jobs.cpt_mutual_information(spark, small).collect()
    assert all(r.mi_bits >= -1e-12 for r in mi)
    top = explain_jobs.top_features(spark, small).collect()
    assert all(r.drill_down == (r.rank == 1) for r in top)


def test_saved_states_stay_as_text(spark, small):
    rows = explain_jobs.model_output_scan(spark, small).filter("model = 'bn_funnel_a1_csv'").collect()
    assert rows and all(r.intent_state in ("0.0", "1.0") for r in rows)
