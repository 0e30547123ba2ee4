"""Physical plan shape: pushed filters, pruned columns, no Python, no Expand."""

import pytest

from compare import data_dir
from twinseek.config import RunConfig
from twinseek.operators.model import fit
from twinseek.plans.campaign import DayInputs
from twinseek.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    return DayInputs(tables, tables.default_day()), tables


def test_candidate_plan_pushes_filters_and_prunes_columns(spark, inputs):
    day_inputs, _ = inputs
    plan = plan_of(day_inputs.candidate_set())
    assert "PushedFilters: [IsNotNull(dt), IsNotNull(app), EqualTo(dt," in plan
    assert "ReadSchema: struct<dt:string,aguserid:string,app:boolean,site:string,time:string>" in plan
    assert "Expand" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_training_plan_scans_bids_once(spark, inputs):
    day_inputs, tables = inputs
    cfg = RunConfig(day=day_inputs.day, cid=tables.default_campaign())
    plan = plan_of(day_inputs.training_set(cfg))
    assert plan.count("bid_log.parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_scoring_is_native_expressions(spark, inputs):
    day_inputs, tables = inputs
    cfg = RunConfig(day=day_inputs.day, cid=tables.default_campaign())
    model = fit(day_inputs.training_set(cfg))
    plan = plan_of(model.score(day_inputs.candidate_set()))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "UDF" not in plan
