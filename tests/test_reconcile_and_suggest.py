"""Reconciliation, income trend, section suggestions and mappings on small rows made up for the tests."""

import datetime as dt
import json

import pytest

from ledgerloom.functions.dates import written_date
from ledgerloom.operators.reconcile import reconcile_orders
from ledgerloom.operators.suggest import best_sections, suggest_product_sections
from ledgerloom.operators.trend import project_income_trend
from ledgerloom.plans import connectors
from ledgerloom.sources.database import Mapping
from ledgerloom.tables import Tables


def test_dates_are_taken_as_written(spark):
    day = dt.date(2026, 2, 3)
    cases = {" 2026-02-03 ": day, "03/02/2026": day, "2026-02-03T23:59:00-05:00": day, "03/02/2026 11:30 PM": day, "31/02/2026": None,
             "03-02-2026": None, "2026/02/03": None, "2026-02-03T": None, "soon": None, "": None, "2026-02-03 25:00": None}
    df = spark.createDataFrame([(x,) for x in cases], "raw string")
    assert {r.raw: r.found for r in df.select("raw", written_date(df["raw"]).alias("found")).collect()} == cases


def test_table_columns_are_mapped_and_typed(spark):
    source = spark.createDataFrame([(1, "\xa07 ", "old", None, "03/02/2026 10:05"), (2, None, "old", "new", None)],
                                   "id bigint, code string, a string, b string, at string")
    mappings = (Mapping("key", column="code"), Mapping("name", column="a"), Mapping("name", column="b"), Mapping("unit", column="a"),
                Mapping("unit", constant="SAR"), Mapping("time", column="at"), Mapping("day", column="at"))
    found = connectors.map_table_columns(source, mappings, ("key",), ("time",), ("day",)).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, "7", "old", "SAR", dt.datetime(2026, 2, 3, 10, 5), dt.date(2026, 2, 3)),
                                         (2, None, "new", "SAR", None, None)]


def test_clearing_a_source_keeps_everything_else(spark, tmp_path):
    rows = [("orders", 1, "mysql"), ("orders", 2, None), ("orders", 3, "api"), ("lines", 4, "mysql"), ("lines", 5, None)]
    lineage = spark.createDataFrame(rows, "source_table string, target_id bigint, connector string")
    left = connectors.clear_source_lineage(spark, lineage, "orders", "mysql", str(tmp_path / "first"))
    assert sorted(r.target_id for r in left.collect()) == [3, 4, 5]
    assert tuple(spark.read.parquet(str(tmp_path / "first/removed.parquet")).first()) == (1, 1)
    again = connectors.clear_source_lineage(spark, left, "orders", "mysql", str(tmp_path / "second"))
    assert sorted(r.target_id for r in again.collect()) == [3, 4, 5]


def test_reconciliation_names_each_difference(spark):
    def item(key, status, total):
        return {"id": key, "storeId": " S ", "payment": {"status": status}, "total": total}

    first = {"data": [item("1", "new", 5), item("2", "paid", 10), item("3", "paid", None), item("", "paid", 1)]}
    second = {"data": [item("1", "paid", None)]}
    pages = spark.createDataFrame(
        [("a", "list", 1, 1, None, dt.datetime(2026, 1, day), json.dumps(body)) for day, body in [(1, first), (1, first), (2, second)]],
        "source string, kind string, run_id bigint, page bigint, parent_id string, fetched_at timestamp_ntz, body string")
    orders = spark.createDataFrame([(1, "1", "S", "new", 9.0), (2, "1 ", "S", "paid", 5.004), (3, "3", "S", "Paid", None), (4, "4", "S", None, 2.0),
                                    (5, None, "S", "paid", 2.0)],
                                   "id bigint, order_id string, store_id string, payment_status string, order_total double")
    lines = spark.createDataFrame([("1", "S", 2.0), (" 1", "S", 3.0), ("1", "T", 9.0), ("4", "S", None)],
                                  "order_linked_id string, store_id string, total double")
    found = {r.order_id: tuple(r)[2:] for r in reconcile_orders(pages, orders, lines).collect()}
    assert found == {
        "1": ("paid", "paid", 5.0, 5.004, 5.0, False, False, False, False),
        "2": ("paid", None, 10.0, None, 0.0, True, False, False, False),
        "3": ("paid", "Paid", None, None, 0.0, False, True, False, True),
        "4": (None, None, None, 2.0, 0.0, False, False, False, True)}


def test_trend_fills_missing_months(spark):
    rows = [(1, "202511", "202511", 100.0, 10.0), (1, None, "202512", 0.0, 5.0), (1, "202601", "202601", 50.0, 0.0), (1, None, "202600", 0.0, 99.0),
            (2, "202512", "202512", 30.0, None), (3, None, "202512", 0.0, 7.0)]
    report = spark.createDataFrame(rows, "project_id bigint, period string, report_period string, total_income double, cost_amount double")
    found = {(r.project_id, r.month): r for r in project_income_trend(report).collect()}
    assert sorted(found) == [(p, m) for p in (1, 2) for m in ("202511", "202512", "202601")]
    last = found[1, "202601"]
    assert (last.previous_income, last.change_percent, last.year_to_date_income, last.year_to_date_profit) == (0, 0, 50, 50)
    assert last.average_3_months == pytest.approx(50) and last.year_ago_income is None
    assert (found[1, "202512"].change_percent, found[1, "202512"].year_to_date_profit) == (-100, 85)
    assert found[1, "202511"].change_percent is None
    assert project_income_trend(report.limit(0)).count() == 0


def test_sections_are_suggested_by_products_of_the_same_name(spark):
    products = [(1, "Well 10", None, "A"), (2, "x", "Well  20", "A"), (3, "Well", " ", "B"), (4, "Well 3", None, "A"), (5, "Well", None, "B"),
                (6, "77", None, "A"), (7, "well", None, "A")]
    tables = Tables.of(
        spark,
        shop_product=spark.createDataFrame(products, "id bigint, product_name string, product_name_ar string, store_id string"),
        product_section=spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 20), (3, 30), (3, 99)], "product_id bigint, section_id bigint"),
        shop_section=spark.createDataFrame([(10, 1), (20, None), (30, 2)], "id bigint, project_id bigint"),
        shop_project=spark.createDataFrame([(1, 1), (2, 5)], "id bigint, store_id bigint"),
        shop_store=spark.createDataFrame([(1, "A")], "id bigint, store_code string"))
    found = {r.product_id_int: (r.section_id, r.votes) for r in suggest_product_sections(tables).collect()}
    assert found == {4: (10, 2), 5: (20, 1), 6: (None, 0), 7: (None, 0)}


def test_a_name_with_many_sections_offers_one_a_store(spark):
    votes = spark.createDataFrame([("Well", i, i % 7, "AB"[i % 2] if i % 3 else None, True if i % 3 else None) for i in range(300)],
                                  "name string, section_id bigint, votes bigint, store_code string, known_store boolean")
    in_store, anywhere = best_sections(votes)
    assert sorted(map(tuple, in_store.collect())) == [("Well", "A", (6, -20)), ("Well", "B", (6, -13))]
    assert [tuple(r) for r in anywhere.collect()] == [("Well", (6, -6))]
