"""A one-period report equals the full report filtered to that period."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import income
from ledgerloom.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("report", ["project_income_report", "marketing_income_report"])
def test_period_report_equals_filtered_full_report(spark, request, root_name, report):
    tables = Tables(spark, request.getfixturevalue(root_name))
    job = getattr(income, report)
    full = job(tables)
    periods = sorted(r[0] for r in full.select("report_period").distinct().collect() if r[0])
    assert periods
    for period in periods[:: max(1, len(periods) // 6)] + ["202700", "209912"]:
        got = rows_of_spark(job(tables, period=period))
        want = rows_of_spark(full.where(F.col("report_period") == period))
        assert_same_rows(got, want, allow_empty=True)
