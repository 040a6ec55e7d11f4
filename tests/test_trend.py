"""Suggested targets and projects below target, against plain arithmetic."""

import datetime as dt

import numpy as np
import pytest

from ledgerloom.operators import trend
from ledgerloom.plans import reports
from tests import report_replay
from tests.compare import assert_same_rows, rows_of_spark

MONTHS = ["202510", "202511", "202512"] + [f"2026{m:02d}" for m in range(1, 10)]


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_suggested_targets_follow_a_fitted_line(spark, request, tmp_path, name):
    root = request.getfixturevalue(name)
    shop = report_replay.Shop(root)
    known = {(t["period"], t["target_type"], t["target_id"]) for t in shop.period_target}
    want = []
    for kind in ("project", "account"):
        rows = report_replay.income_report(shop, kind)
        for owner in {r[f"{kind}_id"] for r in rows}:
            by_month = {r["report_period"]: r["total_income"] for r in rows if r[f"{kind}_id"] == owner}
            earned = [by_month.get(m, 0.0) for m in MONTHS]
            if max(earned) > 0:
                slope, start = np.polyfit(range(12), earned, 1)
                for at, period in ((15, "202701"), (16, "202702"), (17, "202703")):
                    target = max(0.0, float(start + slope * at) * 1.1)
                    skipped = target == 0 or (period, kind, owner) in known
                    want.append((period, kind, owner, target, target * 0.2, "skipped" if skipped else "created"))
    got = reports.suggest_period_targets(spark, root, out=str(tmp_path))
    assert_same_rows(rows_of_spark(got), want)
    table = spark.read.parquet(str(tmp_path / "period_target.parquet"))
    assert table.count() == len(shop.period_target) + sum(r[-1] == "created" for r in want)
    assert table.select("id").distinct().count() == table.count()


def test_month_codes_cross_years():
    assert trend.month_codes(dt.date(2026, 1, 31), -2, 4) == ["202511", "202512", "202601", "202602"]


@pytest.mark.parametrize("name", ["sf0001", "sf001", "odd"])
def test_projects_below_target_count_back_to_the_first_gap(spark, request, name):
    root = request.getfixturevalue(name)
    rows = report_replay.income_report(report_replay.Shop(root), "project")
    months = [f"{y}{m:02d}" for y in range(2020, 2027) for m in range(1, 13)]
    months = months[:months.index("202609") + 1][::-1]
    want = []
    for project in {r["project_id"]: r for r in rows}.values():
        own = {r["report_period"]: r for r in rows if r["project_id"] == project["project_id"]}
        run = []
        for month in months:
            row = own.get(month)
            if row is None or row["target_amount"] <= 0 or row["achievement_percent"] >= 70:
                break
            run.append(row)
        if run:
            want.append((project["project_id"], project["project_code"], run[-1]["report_period"], len(run), run[0]["achievement_percent"],
                         sum(r["target_amount"] - r["total_income"] for r in run)))
    assert_same_rows(rows_of_spark(reports.underperforming_projects(spark, root)), want, allow_empty=True)
