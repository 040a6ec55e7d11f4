"""Table-level jobs: one-period reports on the latest paid month, the period calendar's
bounds, and configured / automatic item mapping against a plain-Python reading of the
landed pages."""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import catalog, ingest, reports
from ledgerloom.sources.landed import LIST_ROOT_KEYS
from tests.compare import assert_same_rows, rows_of_spark

ISO_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?$")


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _latest_paid_month(root):
    con = duckdb.connect()
    return con.sql(f"SELECT strftime(max(order_created_at), '%Y%m') FROM read_parquet('{root}/shop_order.parquet') "
                   "WHERE payment_status = 'paid'").fetchall()[0][0]


@pytest.mark.parametrize("job,full", [(reports.project_income_period, reports.project_income_report),
                                      (reports.marketing_income_period, reports.marketing_income_report)])
def test_period_job_defaults_to_latest_paid_month(spark, root, job, full):
    period = _latest_paid_month(root)
    got = rows_of_spark(job(spark, root))
    want = rows_of_spark(full(spark, root).where(F.col("report_period") == period))
    assert_same_rows(got, want)


def test_period_calendar_spans_the_data(spark, root):
    con = duckdb.connect()
    first_order, last_order = con.sql(
        f"SELECT min(year(order_created_at)), max(order_created_at) FROM read_parquet('{root}/shop_order.parquet')"
    ).fetchall()[0]
    first_target = con.sql(
        f"SELECT min(CAST(substr(period, 1, 4) AS INT)) FROM read_parquet('{root}/period_target.parquet') "
        "WHERE regexp_matches(period, '^[0-9]{6}$')").fetchall()[0][0]
    first = min(y for y in (first_order, first_target) if y is not None)
    last = last_order.year + 2
    cal = catalog.period_calendar(spark, root)
    periods = sorted(r[0] for r in cal.select("period").collect())
    assert periods == [f"{y:04d}{m:02d}" for y in range(first, last + 1) for m in range(13)]
    fixed = catalog.period_calendar(spark, root, first_year=2020, as_of=dt.date(2021, 7, 1), years_ahead=0)
    assert fixed.count() == 2 * 13


def _list_items(root):
    """(source, run_id, page, pos, item) of every object item of every parsable list page."""
    con = duckdb.connect()
    pages = con.sql(f"SELECT source, run_id, page, body FROM read_parquet('{root}/landed_page.parquet') "
                    "WHERE kind = 'list'").fetchall()
    out = []
    for source, run_id, page, body in pages:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else None
        if items is None and isinstance(doc, dict):
            items = next((doc[k] for k in LIST_ROOT_KEYS if isinstance(doc.get(k), list)), None)
        for pos, item in enumerate(items or []):
            if isinstance(item, dict):
                out.append((source, run_id, page, pos, item))
    return out


def _at(item, dotted):
    value = item
    for key in dotted.split("."):
        if not isinstance(value, dict):
            return None
        value = value.get(key)
    return value


def _text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _iso_time(value):
    """A plain ISO time as wall clock; ``...`` for other spellings (not compared here)."""
    if not isinstance(value, str):
        return None if value is None else ...
    m = ISO_TIME.match(value.strip())
    if not m:
        return ...
    y, mo, d, h, mi, s = (int(g) if g else 0 for g in m.groups())
    return dt.datetime(y, mo, d, h, mi, s)


def _same_where_known(got, want):
    """The same rows as multisets, where a ``...`` in ``want`` matches any value."""
    assert len(got) == len(want)
    left = list(got)
    for w in want:
        hit = next((i for i, g in enumerate(left) if all(b is ... or a == b for a, b in zip(g, w))), None)
        assert hit is not None, f"no row like {w}"
        left.pop(hit)


def test_map_fields_reads_each_item_like_python(spark, root):
    want = []
    for source, run_id, page, pos, item in _list_items(root):
        created = item.get("createdAt")
        if created is None or (isinstance(created, str) and not created.strip()):
            created = next((item.get(k) for k in ("orderCreatedAt", "order_created_at", "created_at")
                            if isinstance(item.get(k), str) and item.get(k).strip()), None)
        want.append((source, run_id, page, pos, _text(item.get("id")), _text(item.get("storeId")),
                     _text(_at(item, "customer.name")), _text(_at(item, "payment.method.name")),
                     _text(_at(item, "payment.status")), _number(item.get("total")), _iso_time(created)))
    got = [tuple(r) for r in ingest.map_fields(spark, root).collect()]
    assert want
    _same_where_known(got, want)


def _snake(key):
    return re.sub("[ -]", "_", re.sub("([a-z])([A-Z])", r"\1_\2", key)).lower()


def _auto(item, name):
    if name in item:
        return item[name]
    return next((item[k] for k in sorted(item) if _snake(k) == name), None)


def test_auto_map_fields_matches_keys_by_snake_case(spark, root):
    want = []
    for source, run_id, page, pos, item in _list_items(root):
        want.append((source, run_id, page, pos, _text(_auto(item, "id")), _text(_auto(item, "store_id")),
                     _text(_auto(item, "status_name")), _number(_auto(item, "total")),
                     _iso_time(_auto(item, "created_at")), ...))
    got = [tuple(r) for r in ingest.auto_map_fields(spark, root).collect()]
    assert want
    _same_where_known(got, want)


def test_period_job_without_paid_orders_is_empty(spark, sf0001, tmp_path):
    from ledgerloom.tables import TABLE_NAMES

    folder = str(tmp_path / "unpaid")
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "shop_order":
            table = table.withColumn("payment_status", F.lit("pending"))
        table.write.parquet(f"{folder}/{name}.parquet")
    assert reports.project_income_period(spark, folder).count() == 0
    assert reports.marketing_income_period(spark, folder).count() == 0
    chosen = reports.project_income_period(spark, folder, period="202601")
    assert chosen.where(F.col("total_income") != 0).count() == 0
