import brute
import numpy as np
import pytest

from conversio.operators import boosting as B
from conversio.plans import boosting_jobs

ROWS = [
    (k, source, device, flag, int((flag == 1 and source != "ads") or k % 11 == 0))
    for k, (source, device, flag) in enumerate([(s, d, f) for s in ("search", "ads", None) for d in ("mobile", None) for f in (0, 1, None)] * 12)
]


def _rows(spark):
    return spark.createDataFrame(ROWS, "id long, source string, device string, flag int, y int")


def test_boosting_keeps_rows_with_missing_values_and_beats_the_base_rate(spark, scratch):
    rows = _rows(spark)
    model = B.train_gbt(rows, ["source", "device"], ["flag"], "y", max_iter=60)
    found = B.score(model, rows, ["id", "y"]).toPandas()
    assert len(found) == len(ROWS)
    assert ((found.p_raw > 0) & (found.p_raw < 1)).all()
    assert ((found.p_raw - found.y) ** 2).mean() < found.y.mean() * (1 - found.y.mean())
    assert abs(sum(v for _, v in B.feature_importance(model)) - 100) < 1e-9

    curve = B.learning_curve(model, rows, rows).toPandas().sort_values("round")
    assert curve["round"].tolist() == list(range(1, 61))
    assert curve.train_log_loss.iloc[-1] < curve.train_log_loss.iloc[0]
    pos, neg = found.p_raw[found.y == 1].to_numpy(), found.p_raw[found.y == 0].to_numpy()
    auroc = np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg))
    assert abs(curve.valid_auroc.iloc[-1] - auroc) < 1e-9

    model.save(spark, scratch + "/model")
    again = B.score(B.BoostedModel.load(spark, scratch + "/model"), rows, ["id", "y"]).toPandas()
    assert (again.sort_values("id").p_raw.to_numpy() == found.sort_values("id").p_raw.to_numpy()).all()


def test_trees_are_asked_once_for_equal_rows(spark):
    rows = _rows(spark)
    model = B.train_gbt(rows, ["source", "device"], ["flag"], "y", max_iter=5)
    found = B.score(model, rows, ["id"])
    # The stored scores of distinct rows are joined, so no row goes through Python again.
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()
    assert found.count() == len(ROWS)


def test_three_classes_are_each_held_against_the_rest(spark):
    rows = spark.createDataFrame([(k, f"c{k % 3}", k % 3) for k in range(60)], "id long, source string, y int")
    model = B.train_gbt(rows, ["source"], [], "y", max_iter=40)
    assert B.score(model, rows, ["y"]).filter("y_pred != y").count() == 0


def test_calibrator_is_fitted_on_its_own_part(spark, small):
    rows = boosting_jobs.gbt_calibration_holdout(spark, small, show=False).collect()
    train, valid = brute.split(brute.clean(brute.sessions(small)))
    _, calibration = brute.split(train)
    for part, own in (("validation", valid), ("calibration", calibration)):
        assert {(r.session_id, r.y) for r in rows if r.part == part} == {(r["session_id"], int(r["intent"])) for r in own}
    assert len(rows) == len(valid) + len(calibration) and all(0 < r.p_raw < 1 for r in rows)
    fitted = [r for r in rows if r.part == "calibration"]
    assert sum(r.p_calibrated for r in fitted) == pytest.approx(sum(r.y for r in fitted))
    xs, at = np.unique([r.p_raw for r in fitted], return_index=True)
    again = np.interp([r.p_raw for r in rows], xs, [fitted[k].p_calibrated for k in at])
    assert again == pytest.approx([r.p_calibrated for r in rows], abs=1e-9)
    assert (np.diff([fitted[k].p_calibrated for k in at]) >= 0).all()
