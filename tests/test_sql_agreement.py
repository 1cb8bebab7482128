"""Check that each query with a matching ``*_SQL`` constant returns the same rows as that reference SQL."""

import importlib
import inspect
import pkgutil

import pytest

from tests.support.frames import row_multiset, run_sql
from tillhouse import queries


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module_info.name:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query, sql", list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert row_multiset(result) == row_multiset(expected)
