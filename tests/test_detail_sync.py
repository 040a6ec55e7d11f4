"""The detail-body merge against an element-by-element reading of the landed detail pages."""

import json

import duckdb
import pytest

from ledgerloom.plans import ingest
from tests.compare import assert_same_rows, rows_of_spark

FIELDS = ("store_id", "product_name", "product_sku", "total")


@pytest.fixture(params=["sf0001", "sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _number(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _incoming(root):
    """(landing, order id, uuid, {field: value}) for every element of every parsable body."""
    con = duckdb.connect()
    pages = con.sql(f"SELECT fetched_at, run_id, page, body FROM read_parquet('{root}/landed_page.parquet') "
                    "WHERE kind = 'detail'").fetchall()
    out = []
    for fetched_at, run_id, page, body in pages:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        order = doc.get("order") if isinstance(doc, dict) else None
        products = order.get("products") if isinstance(order, dict) else None
        if not isinstance(products, list):
            continue
        for pos, el in enumerate(products):
            el = el if isinstance(el, dict) else {}
            values = {"store_id": _text(order.get("store_id")), "product_name": _text(el.get("name")),
                      "product_sku": _text(el.get("sku")), "total": _number(el.get("total"))}
            out.append(((fetched_at, run_id, page, pos), _text(order.get("id")), _text(el.get("id")), values))
    return out


def _replay(root):
    con = duckdb.connect()
    stored = {}
    for row_id, order, uuid, *values in con.sql(
            f"SELECT id, order_linked_id, order_detail_uuid, {', '.join(FIELDS)} "
            f"FROM read_parquet('{root}/order_detail.parquet') ORDER BY id").fetchall():
        if order is not None and uuid is not None:
            stored.setdefault((order, uuid), dict(zip(FIELDS, values)))
    latest, rows = {}, []
    for landing, order, uuid, values in _incoming(root):
        if uuid is None or not uuid.strip():
            rows.append((order, uuid, *[values[f] for f in FIELDS], "created"))
        elif (order, uuid) not in latest or landing > latest[(order, uuid)][0]:
            latest[(order, uuid)] = (landing, values)
    for (order, uuid), (_, values) in latest.items():
        known = stored.get((order, uuid)) if order is not None else None
        merged = [values[f] if values[f] is not None or known is None else known[f] for f in FIELDS]
        rows.append((order, uuid, *merged, "updated" if known is not None else "created"))
    return rows


def test_api_detail_sync_equals_replay(spark, root, tmp_path):
    got = rows_of_spark(ingest.api_detail_sync(spark, root, out=str(tmp_path / "run")))
    assert_same_rows(got, _replay(root))


@pytest.mark.parametrize("written", [True, False])
def test_detail_sync_log_counts_failed_bodies(spark, root, tmp_path, written):
    out = str(tmp_path / "run")
    if written:
        ingest.api_detail_sync(spark, root, out=out).count()
        logged = spark.read.parquet(f"{out}/sync_log.parquet")
    else:
        logged = ingest.detail_run_summary(spark, root, out=out)
    log = {(r["source_name"], r["run_id"]): r for r in logged.collect()}
    con = duckdb.connect()
    pages = con.sql(f"SELECT source, run_id, body FROM read_parquet('{root}/landed_page.parquet') "
                    "WHERE kind = 'detail'").fetchall()
    want = {}
    for source, run_id, body in pages:
        run = want.setdefault((source, run_id), {"errors": 0, "elements": 0})
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if doc is None:
            run["errors"] += 1
            continue
        order = doc.get("order") if isinstance(doc, dict) else None
        products = order.get("products") if isinstance(order, dict) else None
        run["elements"] += len(products) if isinstance(products, list) else 0
    assert set(log) == set(want)
    for key, run in want.items():
        row = log[key]
        assert row["errors"] == run["errors"]
        assert row["created"] + row["updated"] == run["elements"]
        wrote = row["created"] + row["updated"] > 0
        assert row["sync_status"] == ("error" if run["errors"] and not wrote else "ok")
