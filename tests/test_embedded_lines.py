"""The embedded-line merge against an element-by-element replay of the landed list pages."""

import json

import duckdb
import pytest

from ledgerloom.plans import ingest
from tests.compare import assert_same_rows, rows_of_spark

ITEM_ROOT_KEYS = ("data", "items", "result")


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


def _elements(root):
    """Every projectList element with its landing place, in no particular order."""
    con = duckdb.connect()
    pages = con.sql(f"SELECT fetched_at, run_id, page, body FROM read_parquet('{root}/landed_page.parquet') "
                    "WHERE kind = 'list'").fetchall()
    out = []
    for fetched_at, run_id, page, body in pages:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else None
        if items is None and isinstance(doc, dict):
            items = next((doc[k] for k in ITEM_ROOT_KEYS if isinstance(doc.get(k), list)), None)
        for pos, item in enumerate(items or []):
            if not isinstance(item, dict) or not isinstance(item.get("projectList"), list):
                continue
            for el_pos, el in enumerate(item["projectList"]):
                el = el if isinstance(el, dict) else {}
                name, sku = _text(el.get("projectName")), _text(el.get("categoryName"))
                uuid = _text(el.get("donationOperationDetailId"))
                if uuid is None:
                    uuid = f"{name or ''}_{sku or ''}"
                line = (_text(item.get("id")), name, sku, _number(el.get("amount")) or 0.0,
                        _number(el.get("quantity")), uuid, _text(item.get("storeId")))
                out.append(((fetched_at, run_id, page, pos, el_pos), line))
    return out


def _replay(root):
    con = duckdb.connect()
    stored = con.sql(f"SELECT order_linked_id, product_name, product_sku, total, quantity "
                     f"FROM read_parquet('{root}/order_detail.parquet')").fetchall()
    by_sku = {(o, n, s) for o, n, s, _, _ in stored if o is not None}
    by_amount = {(o, n, t, q) for o, n, _, t, q in stored if o is not None and t is not None and q is not None}
    elements = _elements(root)
    # One element of each group survives: the last one, also where a page is landed twice at once.
    last = {}
    for k, (landing, line) in enumerate(elements):
        last[line[:3]] = max(last.get(line[:3], ()), (landing, [(v is not None, v) for v in line], k))
    rows = []
    for k, (landing, line) in enumerate(elements):
        order, name, sku, total, qty = line[0], line[1], line[2], line[3], line[4]
        if k != last[line[:3]][2]:
            action = "skipped"
        elif order is not None and ((order, name, sku) in by_sku or (order, name, total, qty) in by_amount):
            action = "updated"
        else:
            action = "created"
        rows.append((*line, action))
    return rows


def test_upsert_embedded_lines_equals_replay(spark, root, tmp_path):
    got = rows_of_spark(ingest.upsert_embedded_lines(spark, root, out=str(tmp_path / "run")))
    assert_same_rows(got, _replay(root))
