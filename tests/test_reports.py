"""Income reports, audits and what derives from them, against plain-Python replays."""

import datetime as dt
from collections import defaultdict

import pytest

from ledgerloom.functions.dates import recency_priority, ts_literal
from ledgerloom.plans import audits, explore, reports
from tests import report_replay as replay
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module", params=["sf0001", "sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shop(root):
    return replay.Shop(root)


@pytest.fixture(scope="module")
def project_rows(shop):
    return replay.income_report(shop, "project")


@pytest.fixture(scope="module")
def marketing_rows(shop):
    return replay.income_report(shop, "account")


@pytest.fixture(scope="module")
def audit_rows(shop):
    return replay.audits(shop)


def same(df, rows, allow_empty=False):
    """Compares with dictionaries that hold at least the frame's columns."""
    assert_same_rows(rows_of_spark(df), [tuple(row[c] for c in df.columns) for row in rows], allow_empty)


def test_income_reports(spark, root, project_rows, marketing_rows):
    same(reports.project_income_report(spark, root), project_rows)
    same(reports.marketing_income_report(spark, root), marketing_rows)


def test_period_achievement_and_periods(spark, root, shop, project_rows):
    assert_same_rows(rows_of_spark(reports.period_achievement(spark, root)), replay.achievement(shop))
    income = {month for _, month in shop.income("project")}
    targets = {t["period"] for t in shop.period_target if t["target_type"] == "project"}
    assert_same_rows(rows_of_spark(reports.report_periods(spark, root)), [(p, p in income, p in targets) for p in income | targets])


def test_order_line_report(spark, root, shop):
    assert_same_rows(rows_of_spark(audits.order_line_report(spark, root)), replay.line_report(shop))


@pytest.mark.parametrize("job, issue", [
    (audits.audit_orphan_details, "orphan_detail"), (audits.audit_missing_products, "missing_product"), (audits.audit_no_project, "no_project"),
    (audits.audit_no_marketing, "no_marketing"), (audits.audit_incomplete_assignment, "incomplete_assignment")], ids=lambda x: x if isinstance(x, str) else "")
def test_single_audits(spark, root, audit_rows, job, issue):
    same(job(spark, root), audit_rows[issue])


def test_combined_audit_and_its_views(spark, root, audit_rows):
    rows = replay.ranked_audit(audit_rows)
    same(audits.data_audit(spark, root), rows)
    same(audits.audit_filter(spark, root), [r for r in rows if r["priority"] == "high" and r["total_order_value"] > 0], allow_empty=True)
    counts = [(issue, *(sum(r["priority"] == p for r in audit_rows[issue]) for p in ("high", "medium", "low")), len(audit_rows[issue]))
              for issue in replay.OFFSETS]
    assert_same_rows(rows_of_spark(audits.audit_crosstab(spark, root)), counts)


def grouped(rows, levels):
    """Rows by each list of columns; columns that a level leaves out are None."""
    columns = max(levels, key=len)
    found = defaultdict(list)
    for level in levels:
        for row in rows:
            found[len(level), tuple(row[c] if c in level else None for c in columns), tuple(level)].append(row)
    return [(size, key, members) for (size, key, _), members in found.items()]


def sums(rows, *columns):
    return [sum(row[c] for row in rows) for c in columns]


def test_pivots(spark, root, project_rows, marketing_rows):
    for job, rows, across in ((explore.project_income_pivot, project_rows, "project_id"), (explore.marketing_income_pivot, marketing_rows, "channel_type")):
        want = []
        for _, key, members in grouped(rows, [["period_year", "period_month", across], ["period_year", "period_month"], ["period_year", across]]):
            income, cost, profit, roi = sums(members, "total_income", "cost_amount", "profit", "roi")
            middle = [income, profit] if across == "project_id" else [income, cost, profit]
            want.append((*key, *middle, roi, replay.percent(income - cost, cost)))
        assert_same_rows(rows_of_spark(job(spark, root)), want)


def test_subtotals(spark, root, project_rows):
    columns = ["period_year", "store_code", "project_id"]
    want = [(size, *key, *sums(members, "total_income", "target_amount", "cost_amount", "profit"), len(members))
            for size, key, members in grouped(project_rows, [columns[:k] for k in range(4)])]
    assert_same_rows(rows_of_spark(explore.report_group_totals(spark, root)), want)


def test_top_rows_and_saved_filters(spark, root, project_rows, marketing_rows):
    best = sorted(project_rows, key=lambda r: (round(-r["roi"], 6), -int(r["report_period"]), -r["total_income"], r["project_id"]))[:10]
    same(explore.report_top_k(spark, root), [row | {"rank": k} for k, row in enumerate(best, 1)])
    kept = [r for r in marketing_rows if r["report_period"] >= "202607" and not 70 <= r["achievement_percent"] < 100
            and r["channel_type"] in ("instagram", "snapchat")]
    same(explore.income_report_filter(spark, root), kept, allow_empty=True)


def test_recency_priority_includes_its_bounds(spark):
    days = {0: "high", 30: "high", 30.01: "medium", 90: "medium", 90.01: "low", None: "low", -5: "high"}
    rows = [(str(d), None if d is None else replay.AS_OF - dt.timedelta(days=d)) for d in days]
    frame = spark.createDataFrame(rows, "name string, at timestamp_ntz")
    found = frame.select("name", recency_priority(frame["at"], ts_literal(replay.AS_OF))).collect()
    assert {name: value for name, value in found} == {str(d): value for d, value in days.items()}
