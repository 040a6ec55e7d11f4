"""Plain-Python, row-by-row versions of the ingestion jobs, used as the expected results.

They replay the landed pages and sheets one item at a time, the way a sequential
importer would, so comparing them with the Spark jobs checks the set-based rewrites
(one aggregation per key, windows for the page walk).
"""

from __future__ import annotations

import csv
import json
import math
import os
import re

import pyarrow.parquet as pq

LIST_ROOT_KEYS = ("data", "items", "result", "results", "orders", "products")
RECORD_KEYS = ("total", "total_count", "totalRecords", "total_records", "count")
PAGE_KEYS = ("last_page", "total_pages", "totalPages", "pages", "page_count")
WRAPPER_KEYS = ("pagination", "meta", "paging", "paginator")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject(_):
    raise ValueError("not JSON")


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body, object_pairs_hook=_no_dupes, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None


def items_of(doc, root_keys=LIST_ROOT_KEYS):
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        for k in root_keys:
            if isinstance(doc.get(k), list):
                return doc[k]
    return None


def as_text(v):
    """JSON value as text: strings unquoted, numbers in JSON spelling, objects as JSON."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def get_path(obj, path):
    for part in path.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def list_items(pages, root_keys=LIST_ROOT_KEYS):
    out = []
    for p in pages:
        if p["kind"] != "list":
            continue
        arr = items_of(parse(p["body"]), root_keys)
        if arr is None:
            continue
        for pos, item in enumerate(arr):
            if isinstance(item, dict):
                out.append((p, pos, item))
    return out


def json_page_items(root):
    return [(p["source"], p["run_id"], p["page"], pos, as_text(item.get("id")), item)
            for p, pos, item in list_items(table(root, "landed_page"))]


def json_detail_items(root):
    rows = []
    for p in table(root, "landed_page"):
        if p["kind"] != "detail":
            continue
        doc = parse(p["body"])
        order = get_path(doc, "order")
        arr = get_path(doc, "order.products")
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            get = (lambda k: as_text(el.get(k))) if isinstance(el, dict) else (lambda k: None)
            rows.append((p["source"], p["page"], pos, as_text(get_path(order, "id")),
                         as_text(get_path(order, "store_id")), get("id"), get("name"), get("sku"), get("total")))
    return rows


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?\d+", v):
        return int(v)
    return None


def _first_integer(doc, keys):
    for k in keys:
        v = _integer(doc.get(k))
        if v is not None:
            return v
    for w in WRAPPER_KEYS:
        inner = doc.get(w)
        if isinstance(inner, dict):
            for k in keys:
                v = _integer(inner.get(k))
                if v is not None:
                    return v
    return None


def page_metadata(root):
    pages = [p for p in table(root, "landed_page") if p["kind"] == "list"]
    sizes = {}
    for p in pages:
        arr = items_of(parse(p["body"]))
        if p["page"] == 1 and arr:
            key = (p["source"], p["run_id"])
            sizes[key] = max(sizes.get(key, 0), len(arr))
    rows = []
    for p in pages:
        doc = parse(p["body"])
        records = pages_ = None
        if isinstance(doc, dict):
            records = _first_integer(doc, RECORD_KEYS)
            pages_ = _first_integer(doc, PAGE_KEYS)
        size = sizes.get((p["source"], p["run_id"]))
        if pages_ is None and records is not None and size:
            pages_ = math.ceil(records / size)
        rows.append((p["source"], p["run_id"], p["page"], pages_, records))
    return rows


# ---- API merge replays ---------------------------------------------------------------

def as_double(v):
    """A JSON number, or a string holding a decimal number, as float; else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", v):
        return float(v)
    return None


def _strip(v):
    return None if v is None else re.sub(r"^\s+|\s+$", "", v)


def _blank(v):
    return v is None or _strip(v) == ""


def landing_sorted(pages):
    return sorted(pages, key=lambda p: (p["fetched_at"], p["run_id"], p["page"]))


def api_order_sync(root, created_at):
    """Sequential replay: each item patches its key's row with the values it supplies."""
    orders = sorted(table(root, "shop_order"), key=lambda r: r["id"])
    stored = {}
    for o in orders:
        key = (_strip(o["order_id"]), _strip(o["store_id"]))
        stored.setdefault(key, o)
    fields = ["customer_name", "payment_method_name", "payment_status", "order_total", "order_created_at"]
    state, loose = {}, []
    pages = [p for p in table(root, "landed_page") if p["kind"] == "list"]
    items = list_items(landing_sorted(pages), ("data", "items", "result"))
    for p, pos, item in sorted(items, key=lambda t: (t[0]["fetched_at"], t[0]["run_id"], t[0]["page"], t[1])):
        order_id, store_id = _strip(as_text(item.get("id"))), _strip(as_text(item.get("storeId")))
        total = as_double(item.get("total"))
        values = {
            "customer_name": as_text(get_path(item, "customer.name")),
            "payment_method_name": as_text(get_path(item, "payment.method.name")),
            "payment_status": as_text(get_path(item, "payment.status")),
            "order_total": total,
            "order_created_at": created_at(as_text(item.get("createdAt")) if item.get("createdAt") is not None
                                          else as_text(item.get("orderCreatedAt"))),
        }
        if _blank(order_id) or _blank(store_id):
            loose.append((order_id, store_id, *[values[f] for f in fields], "created"))
            continue
        key = (order_id, store_id)
        if key not in state:
            base = stored.get(key)
            state[key] = {"row": {f: (base[f] if base else None) for f in fields},
                          "action": "updated" if base else "created"}
        for f in fields:
            if values[f] is not None:
                state[key]["row"][f] = values[f]
    merged = [(k[0], k[1], *[v["row"][f] for f in fields], v["action"]) for k, v in state.items()]
    return merged + loose


def page_cutoff(root):
    """Sequential page walk per run, with the stop rules applied in page order."""
    orders = table(root, "shop_order")
    known = {(_strip(o["order_id"]), _strip(o["store_id"])) for o in orders}
    runs = {}
    for p in table(root, "landed_page"):
        if p["kind"] == "list":
            key = (p["source"], p["run_id"], p["page"])
            rank = (p["fetched_at"], p["body"] is None, p["body"] or "")
            if key not in runs or rank < runs[key][0]:
                runs[key] = (rank, p)
    by_run = {}
    for (source, run_id, page), (_, p) in runs.items():
        by_run.setdefault((source, run_id), []).append(p)
    meta = {(s, r, pg): tp for s, r, pg, tp, _ in page_metadata_once(runs)}
    out = []
    for (source, run_id), pages in by_run.items():
        pages.sort(key=lambda p: p["page"])
        prev_ids, prev_page = None, None
        empty = update = 0
        total = None
        result = None
        for p in pages:
            arr = items_of(parse(p["body"]), ("data", "items", "result", "results", "orders", "products")) or []
            objs = [i for i in arr if isinstance(i, dict)]
            ids = sorted({_strip(as_text(i.get("id"))) for i in objs if i.get("id") is not None})
            tp = meta.get((source, run_id, p["page"]))
            if total is None and tp is not None and tp > 0:
                total = tp
            if ids and prev_ids is not None and ids == prev_ids:
                result = (prev_page, "repeat")
                break
            prev_ids, prev_page = ids, p["page"]
            empty = empty + 1 if not objs else 0
            all_known = bool(objs) and all(
                (_strip(as_text(i.get("id"))), _strip(as_text(i.get("storeId")))) in known for i in objs)
            update = update + 1 if all_known else 0
            if empty >= 3:
                result = (p["page"], "empty")
                break
            if update >= 3 and total is not None and p["page"] / total >= 0.9:
                result = (p["page"], "update_only")
                break
            if update >= 20 and total is None and p["page"] > 20:
                result = (p["page"], "update_only")
                break
            if p["page"] >= 200:
                result = (p["page"], "cap")
                break
        if result is None:
            result = (pages[-1]["page"], "end")
        out.append((source, run_id, result[0], result[1]))
    return out


def page_metadata_once(runs):
    """page_metadata over the chosen copy of each page (page size from page 1 of the run)."""
    pages = [p for _, p in runs.values()]
    sizes = {}
    for p in pages:
        arr = items_of(parse(p["body"]))
        if p["page"] == 1 and arr:
            sizes[(p["source"], p["run_id"])] = len(arr)
    rows = []
    for p in pages:
        doc = parse(p["body"])
        records = pages_ = None
        if isinstance(doc, dict):
            records = _first_integer(doc, RECORD_KEYS)
            pages_ = _first_integer(doc, PAGE_KEYS)
        size = sizes.get((p["source"], p["run_id"]))
        if pages_ is None and records is not None and size:
            pages_ = math.ceil(records / size)
        rows.append((p["source"], p["run_id"], p["page"], pages_, records))
    return rows


# ---- sheets --------------------------------------------------------------------------

def staged_rows(root):
    return staged(table(root, "sheet_upload"))


def staged(uploads):
    """Row-by-row CSV staging with Python's csv reader, which also says where a row starts."""
    rows = []
    for up in uploads:
        reader = csv.reader(line + "\n" for line in up["csv_text"].removeprefix("\ufeff").split("\n"))
        header, start = None, 1
        for cells in reader:
            if header is None:
                header = [_strip(h) for h in cells] or [""]
            elif len(cells) > 1 or _strip("".join(cells)) != "":
                mapping = {h: cells[j] if j < len(cells) else "" for j, h in enumerate(header)}
                rows.append((up["id"], up["source_id"], start, mapping, len(cells)))
            start = reader.line_num + 1
    return rows


def sync_run_summary(root):
    """Sequential replay of the list runs in run_id order, each up to its cutoff page."""
    known = {(_strip(o["order_id"]), _strip(o["store_id"])) for o in table(root, "shop_order")}
    cut = {(s, r): last for s, r, last, _ in page_cutoff(root)}
    chosen = {}
    for p in table(root, "landed_page"):
        if p["kind"] == "list":
            key = (p["source"], p["run_id"], p["page"])
            rank = (p["fetched_at"], p["body"] is None, p["body"] or "")
            if key not in chosen or rank < chosen[key][0]:
                chosen[key] = (rank, p)
    runs = {}
    for (source, run_id, page), (_, p) in chosen.items():
        if page <= cut[(source, run_id)]:
            runs.setdefault((source, run_id), []).append(p)
    latest = {}
    for p in table(root, "landed_page"):
        if p["kind"] == "list":
            run = (p["source"], p["run_id"])
            latest[run] = max(latest.get(run, p["fetched_at"]), p["fetched_at"])
    out = []
    for (source, run_id), pages in sorted(runs.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        created = updated = skipped = errors = 0
        for p in sorted(pages, key=lambda p: p["page"]):
            doc = parse(p["body"])
            if doc is None:
                errors += 1
            new = set()
            for item in [i for i in (items_of(doc, ("data", "items", "result")) or []) if isinstance(i, dict)]:
                order_id, store_id = _strip(as_text(item.get("id"))), _strip(as_text(item.get("storeId")))
                if _blank(order_id) or (order_id, store_id) in new:
                    skipped += 1
                elif _blank(store_id):
                    created += 1
                elif (order_id, store_id) in known:
                    updated += 1
                else:
                    created += 1
                    new.add((order_id, store_id))
            known |= new
        status = "error" if errors > 0 and created + updated == 0 else "ok"
        out.append((source, run_id, latest[(source, run_id)], created, updated, skipped, errors, status))
    return out
