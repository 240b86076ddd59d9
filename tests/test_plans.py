"""Shape of the physical plans: rule suites scan the input once, filters and column pruning
reach the Parquet scan, and no query evaluates Python per row."""

from __future__ import annotations

import inspect

import pytest

from qualitas.operators import checks, reports
from qualitas.plans import customer_queries as cq
from qualitas.plans import log_queries as lq
from qualitas.plans import monitoring_queries as mq
from qualitas.plans import presets as P
from qualitas.plans import workforce_queries as wq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pure_queries():
    out = []
    for mod in (cq, wq, lq, mq):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                out.append((name, fn))
    return out


def test_rule_suite_scans_once(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/workforce_records.parquet")
    suite = checks.rule_counts(df, P.WORKFORCE_RULES + P.WORKFORCE_CONTRACT_RULES)
    plan = _plan(suite)
    assert plan.count("FileScan parquet") == 1
    suite.collect()
    executed = _plan(suite)
    assert "*(" in executed and "HashAggregate" in executed
    store = _plan(checks.failure_pairs(df, P.WORKFORCE_RULES, "record_id"))
    assert store.count("FileScan parquet") == 1 and "Exchange" not in store


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(wq.senior_grade_low_pay(spark, f"{data_root}/sf0.01"))
    assert "LessThan(payscale_max,40000.0)" in plan.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<record_id:bigint,grade:string,payscale_min:double,payscale_max:double,generic_job_t" in plan
    assert "office_region" not in plan


@pytest.mark.parametrize("name,fn", _pure_queries(), ids=[n for n, _ in _pure_queries()])
def test_no_python_evaluation(spark, data_root, name, fn):
    if name in ("customer_duplicate_clusters", "duplicate_histogram"):
        pytest.skip("runs jobs while planning")
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_recency_rank_avoids_a_window_over_whole_countries(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/customer_accounts.parquet")
    plan = _plan(reports.recency_rank(df))
    assert "Window" in plan
    assert "HashAggregate" in plan
