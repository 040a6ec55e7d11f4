"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import pkgutil

import pytest

import ledgerloom.plans
from ledgerloom.oracle import statements
from tests.compare import check_against_sql

SQL = statements()
# Jobs whose result may legitimately be empty on some table sets.
MAY_BE_EMPTY = {"dimension_search", "income_report_filter", "store_mismatches", "backfill_hierarchy"}


def _jobs():
    found = {}
    for info in pkgutil.iter_modules(ledgerloom.plans.__path__):
        module = importlib.import_module(f"ledgerloom.plans.{info.name}")
        for name in SQL:
            if hasattr(module, name) and name not in found:
                found[name] = getattr(module, name)
    return found


JOBS = _jobs()


@pytest.mark.parametrize("root_name", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    df = JOBS[name](spark, root)
    check_against_sql(df, root, SQL[name], allow_empty=name in MAY_BE_EMPTY)
