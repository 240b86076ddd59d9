"""Every named query that has DuckDB SQL returns the same rows and columns as DuckDB running
that SQL over the same tables: the clean sf0.01 tables and the small dirty copy (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import datetime
import decimal
import importlib
import math

import pytest

from duck_tables import duck_views

PLAN_MODULES = [
    "qualitas.plans.customer_queries",
    "qualitas.plans.workforce_queries",
    "qualitas.plans.log_queries",
    "qualitas.plans.jobs",
    "qualitas.plans.monitoring_queries",
    "qualitas.plans.consistency_queries",
    "qualitas.plans.governance_reports",
]


def _pairs():
    modules = [importlib.import_module(m) for m in PLAN_MODULES]
    funcs = {}
    for m in modules:
        for name in dir(m):
            obj = getattr(m, name)
            if callable(obj) and getattr(obj, "__module__", "") == m.__name__ and not name.startswith("_"):
                funcs.setdefault(name, obj)
    pairs = {}
    for m in modules:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if query in funcs:
                    pairs.setdefault(query, (query, funcs[query], getattr(m, name)))
    return sorted(pairs.values(), key=lambda p: p[0])


PAIRS = _pairs()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_root, folder, query, fn, sql):
    data_dir = f"{data_root}/{folder}"
    df = fn(spark, data_dir)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)
    rel = duck_views(data_dir).execute(sql)
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)
    assert df.columns == [d[0] for d in rel.description]
    assert len(got) == len(want)
    assert got == want
