"""Tests for each built-in query against its reference SQL, on sample, edge-case, all-null and empty tables."""

import importlib
import inspect
import pkgutil
import re

import pytest

import skipscan.queries
from tests.support import assert_matches_sql, get_query_plan


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        skipscan.queries.__path__, "skipscan.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if sql := getattr(module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )
