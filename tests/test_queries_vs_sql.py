"""Every query that has comparison SQL beside it returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import tablecare.jobs
from tests.compare import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tablecare.jobs.__path__):
        module = importlib.import_module(f"tablecare.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_query_matches_sql(spark, data_dir, con, fn, sql):
    assert_same(fn(spark, data_dir), con, sql)
