"""Ingestion jobs against row-by-row replays (tests/brute.py) on every table set."""

import csv
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ingest
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

ROOTS = ["sf0001", "sf001", "odd"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def _spark_wall_clock(spark, values):
    """The Spark parser's answers for a set of raw texts (used by the order replay)."""
    from ledgerloom.functions.dates import parse_wall_clock

    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return {r["raw"]: r["t"] for r in df.select("raw", parse_wall_clock(F.col("raw")).alias("t")).collect()}


def test_json_page_items(spark, root):
    got = [(s, r, p, pos, oid, json.loads(j)) for s, r, p, pos, oid, j in
           rows_of_spark(ingest.json_page_items(spark, root))]
    want = brute.json_page_items(root)
    key = lambda t: (t[0], t[1], t[2], t[3], json.dumps(t[5], sort_keys=True))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_json_detail_items(spark, root):
    assert_same_rows(rows_of_spark(ingest.json_detail_items(spark, root)), brute.json_detail_items(root))


def test_page_metadata(spark, root):
    assert_same_rows(rows_of_spark(ingest.page_metadata(spark, root)), brute.page_metadata(root))


def test_api_order_sync_equals_sequential_replay(spark, root, tmp_path):
    got = rows_of_spark(ingest.api_order_sync(spark, root, out=str(tmp_path)))
    raws = set()
    for p, _, item in brute.list_items(brute.table(root, "landed_page")):
        raws.add(brute.as_text(item.get("createdAt")) if item.get("createdAt") is not None
                 else brute.as_text(item.get("orderCreatedAt")))
    parsed = _spark_wall_clock(spark, sorted(v for v in raws if v is not None))
    want = brute.api_order_sync(root, lambda raw: parsed.get(raw) if raw is not None else None)
    assert_same_rows(got, want)


def test_api_order_sync_writes_next_order_table(spark, sf0001, tmp_path):
    merged = ingest.api_order_sync(spark, sf0001, out=str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "shop_order.parquet"))
    before = spark.read.parquet(f"{sf0001}/shop_order.parquet")
    created = merged.where(F.col("action") == "created").count()
    assert table.count() == before.count() + created
    assert table.select("id").distinct().count() == table.count()
    log = spark.read.parquet(str(tmp_path / "sync_log.parquet"))
    assert log.count() == before.sparkSession.read.parquet(f"{sf0001}/landed_page.parquet") \
        .where("kind = 'list'").select("source", "run_id").distinct().count()


def test_page_cutoff_equals_sequential_walk(spark, root):
    assert_same_rows(rows_of_spark(ingest.page_cutoff(spark, root)), brute.page_cutoff(root))


def test_sheet_row_staging_equals_csv_reader(spark, root):
    got = rows_of_spark(ingest.sheet_row_staging(spark, root))
    want = [(u, s, n, tuple(sorted(m.items())), c) for u, s, n, m, c in brute.staged_rows(root)]
    assert_same_rows(got, want)


def test_sheet_snapshot_merge_keeps_latest_upload(spark, root, tmp_path):
    got = rows_of_spark(ingest.sheet_snapshot_merge(spark, root, out=str(tmp_path)))
    uploads = {u["id"]: u for u in brute.table(root, "sheet_upload")}
    state = {}
    for u, s, n, m, _ in sorted(brute.staged_rows(root), key=lambda t: (uploads[t[0]]["uploaded_at"], t[0])):
        state[(s, n)] = (s, n, u, tuple(sorted(m.items())))
    assert_same_rows(got, list(state.values()))


def test_sheet_snapshot_merge_delete_missing(spark, root, tmp_path):
    got = {(r[0], r[1]) for r in rows_of_spark(
        ingest.sheet_snapshot_merge(spark, root, delete_missing=True, out=str(tmp_path)))}
    uploads = brute.table(root, "sheet_upload")
    latest = {}
    for u in sorted(uploads, key=lambda u: (u["uploaded_at"], u["id"])):
        latest[u["source_id"]] = u["id"]
    want = {(s, n) for u, s, n, _, _ in brute.staged_rows(root) if latest[s] == u}
    assert got == want


def test_parents_missing_details(spark, root):
    orders = sorted(brute.table(root, "shop_order"), key=lambda r: r["id"])
    linked = {brute._strip(d["order_linked_id"]) for d in brute.table(root, "order_detail")
              if d["order_linked_id"] is not None}
    want = {}
    for o in orders:
        oid = brute._strip(o["order_id"])
        if o["payment_status"] == "paid" and oid and oid not in linked and oid not in want:
            want[oid] = o["store_id"]
    assert_same_rows(rows_of_spark(ingest.parents_missing_details(spark, root)), list(want.items()))


def test_recent_sync_runs_is_a_ranked_top_20(spark, root):
    runs = {}
    for p in brute.table(root, "landed_page"):
        t, n = runs.get((p["source"], p["run_id"]), (None, 0))
        runs[(p["source"], p["run_id"])] = (max(t, p["fetched_at"]) if t else p["fetched_at"], n + 1)
    ordered = sorted(runs.items(), key=lambda kv: (-kv[1][0].timestamp(), -kv[0][1], kv[0][0]))[:20]
    want = [(i + 1, s, r, t, n) for i, ((s, r), (t, n)) in enumerate(ordered)]
    got = sorted(rows_of_spark(ingest.recent_sync_runs(spark, root)))
    assert got == want


# Made-up store time texts for the parser, in the formats store APIs send.
TIMES = [
    ("2024-01-03T19:55:45+03:00", dt.datetime(2024, 1, 3, 19, 55, 45)),
    ("2024-01-01T00:00:00.5Z", dt.datetime(2024, 1, 1, 0, 0, 0)),
    ("05/02/2024 07:15 م", dt.datetime(2024, 2, 5, 19, 15)),
    ("05/02/2024 12:10 ص", dt.datetime(2024, 2, 5, 0, 10)),
    ("2024-03-09|10:11", dt.datetime(2024, 3, 9, 10, 11)),
    ("31/02/2024 10:00", None),
    ("yesterday", None),
]


def test_wall_clock_parser(spark):
    from ledgerloom.functions.dates import parse_wall_clock, wall_clock_ok

    df = spark.createDataFrame([(t,) for t, _ in TIMES] + [(None,), ("  ",)], "raw string")
    got = {r["raw"]: (r["t"], r["ok"]) for r in df.select(
        "raw", parse_wall_clock(F.col("raw")).alias("t"),
        wall_clock_ok(F.col("raw"), parse_wall_clock(F.col("raw"))).alias("ok")).collect()}
    for raw, want in TIMES:
        assert got[raw] == (want, want is not None), raw
    assert got[None] == (None, True) and got["  "] == (None, True)


def test_sync_run_summary_equals_sequential_replay(spark, root, tmp_path):
    got = rows_of_spark(ingest.sync_run_summary(spark, root, out=str(tmp_path)))
    assert_same_rows(got, brute.sync_run_summary(root))


def test_resolve_lookup_names_matches_codes_and_name_fragments(spark, root):
    stores = sorted(brute.table(root, "shop_store"), key=lambda r: r["id"])
    values = set()
    for _, _, _, cells, _ in brute.staged_rows(root):
        hits = [v for k, v in cells.items() if re.sub(r"[^a-z0-9_]+", "_", k.strip().lower()).strip("_")
                in ("store", "store_id")]
        if hits:
            values.add(hits[-1].strip())
    want = []
    for v in values:
        if v == "":
            want.append((v, None, "blank"))
        elif v.isdigit():
            want.append((v, int(v), "id"))
        else:
            ids = [s["id"] for s in stores if (s["store_code"] or "").lower() == v.lower()
                   or v.lower() in (s["store_name_ar"] or "").lower()]
            want.append((v, ids[0], "name") if ids else (v, None, "rejected"))
    assert_same_rows(rows_of_spark(ingest.resolve_lookup_names(spark, root)), want)


def _typed_cell(header, cell):
    """(text, number, boolean, ok) of one staged cell by its column's declared type."""
    key = re.sub("[^a-z0-9_]+", "_", re.sub(r"^\s+|\s+$", "", header).lower()).strip("_")
    text = re.sub(r"^\s+|\s+$", "", cell)
    if text == "":
        return text, None, None, True
    if key == "price":
        digits = set(text.lstrip("+-")) <= set("0123456789.") and text.lstrip("+-") not in ("", ".")
        one_sign = len(text) - len(text.lstrip("+-")) <= 1 and text.count(".") <= 1
        number = float(text) if digits and one_sign else None
        return text, number, None, number is not None
    if key in ("is_active", "active"):
        low = text.lower()
        boolean = True if low in ("1", "true", "yes", "y") else False if low in ("0", "false", "no", "n") else None
        return text, None, boolean, boolean is not None
    return text, None, None, True


def test_type_sheet_cells_equals_typing_each_staged_cell(spark, root):
    want = [(upload, number, header, *_typed_cell(header, cell))
            for upload, _, number, mapping, _ in brute.staged_rows(root) for header, cell in mapping.items()]
    assert_same_rows(rows_of_spark(ingest.type_sheet_cells(spark, root)), want)


PRODUCT_ALIASES = {"product_id": ("product_id",), "product_name": ("product_name",),
                   "product_sku": ("product_sku", "sku"), "product_price": ("product_price", "price"),
                   "is_active": ("is_active", "active"), "store_id": ("store_id", "store")}


def _trim(value):
    return None if value is None else re.sub(r"^\s+|\s+$", "", value)


def _header_key(header):
    return re.sub("[^a-z0-9_]+", "_", _trim(header).lower()).strip("_")


def _product_rows(root):
    """Each product-sheet data row mapped to catalog fields, with its apply order."""
    uploads = {u["id"]: u for u in brute.table(root, "sheet_upload")}
    rows = []
    for upload_id, _, number, mapping, _ in brute.staged_rows(root):
        up = uploads[upload_id]
        if up["target_model"] != "product":
            continue
        text = up["csv_text"][1:] if up["csv_text"].startswith("﻿") else up["csv_text"]
        first = re.split(r"\r?\n", text)[0]
        headers = [_trim(h) for h in next(csv.reader([first]))] if first != "" else [""]
        last_at = {h: j for j, h in enumerate(headers)}
        fields = {}
        for field, aliases in PRODUCT_ALIASES.items():
            hits = [h for h in last_at if _header_key(h) in aliases]
            fields[field] = _trim(mapping[max(hits, key=last_at.get)]) if hits else None
        price = fields["product_price"]
        fields["product_price"] = (float(price) if price and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", price)
                                   else None)
        fields["is_active"] = (fields["is_active"] or "").lower() in ("1", "true", "yes", "y")
        rows.append(((up["uploaded_at"], upload_id, number), fields))
    return rows


def test_sheet_product_sync_equals_row_replay(spark, root, tmp_path):
    latest = {}
    for order, fields in sorted(_product_rows(root), key=lambda r: r[0]):
        if fields["product_id"]:
            latest[fields["product_id"]] = fields
    known = {_trim(p["product_id"]) for p in brute.table(root, "shop_product")}
    columns = ["product_id", "product_name", "product_sku", "product_price", "is_active", "store_id"]
    want = [(*[f[c] for c in columns], "updated" if key in known else "created") for key, f in latest.items()]
    got = rows_of_spark(ingest.sheet_product_sync(spark, root, out=str(tmp_path / "run")))
    assert_same_rows(got, want)


ISO_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.\d+)?(?:Z|[+-]\d{2}:?\d{2})?$")


def test_normalize_timestamps_reads_each_item(spark, root):
    """Raw text per item as in the pages; plain ISO times parse to their written wall clock."""
    want = {}
    for page in brute.table(root, "landed_page"):
        if page["kind"] != "list" or page["body"] is None:
            continue
        try:
            doc = json.loads(page["body"])
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else None
        if items is None and isinstance(doc, dict):
            items = next((doc[k] for k in ("data", "items", "result", "results", "orders", "products")
                          if isinstance(doc.get(k), list)), None)
        for pos, item in enumerate(items or []):
            if isinstance(item, dict):
                raw = item.get("createdAt")
                raw = item.get("orderCreatedAt") if raw is None else raw
                text = None if raw is None else raw if isinstance(raw, str) else json.dumps(raw)
                key = (page["source"], page["run_id"], page["page"], pos)
                want.setdefault(key, []).append(text)
    got = ingest.normalize_timestamps(spark, root).collect()
    assert sum(len(v) for v in want.values()) == len(got) > 0
    for row in got:
        assert row["raw"] in want[(row["source"], row["run_id"], row["page"], row["pos"])]
        blank = row["raw"] is None or row["raw"].strip() == ""
        assert row["ok"] == (blank or row["parsed"] is not None)
        m = ISO_TIME.match(row["raw"].strip()) if row["raw"] else None
        if m:
            try:
                expected = dt.datetime(*(int(g) if g else 0 for g in m.groups()))
            except ValueError:
                expected = None
            if expected is not None:
                assert row["parsed"] == expected, row


def test_normalize_item_keys_equals_python_forms(spark, root):
    want = set()
    for page in brute.table(root, "landed_page"):
        if page["kind"] != "list" or page["body"] is None:
            continue
        try:
            doc = json.loads(page["body"])
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else None
        if items is None and isinstance(doc, dict):
            items = next((doc[k] for k in ("data", "items", "result", "results", "orders", "products")
                          if isinstance(doc.get(k), list)), None)
        for item in items or []:
            if isinstance(item, dict):
                for key in item:
                    snake = re.sub("[ -]", "_", re.sub("([a-z])([A-Z])", r"\1_\2", key)).lower()
                    want.add(("json", key, snake))
    for up in brute.table(root, "sheet_upload"):
        text = up["csv_text"][1:] if up["csv_text"].startswith("﻿") else up["csv_text"]
        first = re.split(r"\r?\n", text)[0]
        for header in ([_trim(h) for h in next(csv.reader([first]))] if first != "" else [""]):
            want.add(("header", header, _header_key(header)))
    assert_same_rows(rows_of_spark(ingest.normalize_item_keys(spark, root)), sorted(want))
