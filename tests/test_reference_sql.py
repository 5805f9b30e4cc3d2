"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import importlib

import pytest

from casewatch.plans import reference_sql
from tests.compare import assert_same

MODULES = ["attribution", "alerts", "traffic", "devices", "quality", "incremental"]


def job(name):
    for m in [f"casewatch.plans.{m}" for m in MODULES] + ["casewatch.streaming.upkeep"]:
        mod = importlib.import_module(m)
        fn = getattr(mod, name, None)
        if callable(fn) and fn.__module__ == mod.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same(df, sf001, reference_sql()[name])


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows sample")
    df = job(name)(spark, str(odd))
    assert_same(df, str(odd), reference_sql()[name])
