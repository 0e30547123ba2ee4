"""The classifier against its closed form, and unseen categories."""

import math

import pytest

from twinseek.operators.model import ConverterModel, TrainingSetError, fit, model_table, validate


def test_single_feature_closed_form(spark, scratch):
    train = spark.createDataFrame([("A", 0), ("A", 0), ("B", 0), ("A", 1), ("B", 1)], "f string, label int")
    model = fit(train, features=("f",))
    cands = spark.createDataFrame([("x", "A"), ("y", "B"), ("z", "C")], "agsid string, f string")
    got = {r.agsid: r.p0 for r in model.score(cands).collect()}
    assert set(got) == {"x", "y"}
    assert math.isclose(got["x"], 8 / 13, rel_tol=1e-12)
    assert math.isclose(got["y"], 16 / 31, rel_tol=1e-12)
    via_ml = {r.agsid: r.p0 for r in model.score_with_pipeline(cands).collect()}
    assert set(via_ml) == {"x", "y"} and all(math.isclose(via_ml[k], got[k], rel_tol=1e-12) for k in got)
    unseen = model.unseen(cands).collect()
    assert [(r.agsid, r.feature, r.category) for r in unseen] == [("z", "f", "C")]

    model.save(f"{scratch}/enc", f"{scratch}/clf")
    again = ConverterModel.load(f"{scratch}/enc", f"{scratch}/clf", ("f",))
    assert {r.agsid: r.p0 for r in again.score(cands).collect()} == got

    table = {(r.category): r for r in model_table(model, train).collect()}
    assert table["A"].idx == 0 and table["A"].slot == 0 and table["B"].slot is None
    assert (table["A"].s_0, table["A"].s_1) == (2, 1)
    assert math.isclose(table["A"].theta_0, 3 / 5) and math.isclose(table["A"].prior_0, 4 / 7)


def test_tied_categories_order_by_string(spark):
    train = spark.createDataFrame([(10, 0), (2, 0), (10, 1), (2, 1), (3, 1), (3, 0)], "f bigint, label int")
    model = fit(train, features=("f",))
    assert model.labels() == [["10", "2", "3"]]


def test_training_set_checks(spark):
    one_class = spark.createDataFrame([("A", 1), ("B", 1)], "f string, label int")
    with pytest.raises(TrainingSetError) as err:
        validate(one_class, ("f",))
    assert err.value.failed == ["label"]
    constant = spark.createDataFrame([("A", 1), ("A", 0)], "f string, label int")
    with pytest.raises(TrainingSetError) as err:
        validate(constant, ("f",))
    assert "f" in str(err.value)


def test_training_set_check_job_raises_naming_checks(spark):
    import os
    from twinseek.plans.jobs import training_set_check
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    # The first day draws no background pair at the default fraction.
    with pytest.raises(TrainingSetError) as err:
        training_set_check(spark, folder, day="2025-06-02")
    assert "label" in str(err.value)
    rows = training_set_check(spark, folder, day="2025-06-02", raise_on_failure=False).collect()
    assert {r.check: r.ok for r in rows}["label"] is False
