"""The raw page archive as an exact round trip, and source status against a plain-Python
reading of the landed pages and uploads."""

import json
import re

import duckdb
import pytest

from ledgerloom.plans import ingest
from ledgerloom.sources import landed
from tests.compare import assert_same_rows, rows_of_spark

LANDED = ["source", "kind", "run_id", "page", "parent_id", "fetched_at", "body"]


@pytest.fixture(params=["sf0001", "sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _landed(root):
    con = duckdb.connect()
    return con.sql(f"SELECT {', '.join(LANDED)} FROM read_parquet('{root}/landed_page.parquet')").fetchall()


def test_archive_replays_every_landed_row(spark, root, tmp_path):
    path = str(tmp_path / "archive")
    reported = rows_of_spark(ingest.raw_page_archive(spark, root, out=path))
    rows = _landed(root)
    want = [(re.sub(r"[^A-Za-z0-9._-]+", "_", source), run_id, page, fetched_at, None if body is None else len(body))
            for source, _, run_id, page, _, fetched_at, body in rows]
    assert_same_rows(reported, want)
    replayed = ingest.replay_archive(spark, path).select(*LANDED)
    assert_same_rows(rows_of_spark(replayed), [tuple(r) for r in rows])
    items = landed.json_page_items(replayed)
    assert_same_rows(rows_of_spark(items), rows_of_spark(ingest.json_page_items(spark, root)))


def _strict_json(body):
    """True when Spark's JSON parser would accept ``body``: no duplicate keys, no NaN."""
    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(kv)

    def no_constants(name):
        raise ValueError(name)

    if body is None:
        return False
    try:
        json.loads(body, object_pairs_hook=pairs, parse_constant=no_constants)
    except ValueError:
        return False
    return True


def test_sync_status_equals_python_reading(spark, root):
    runs = {}
    for source, _, run_id, _, _, fetched_at, body in _landed(root):
        run = runs.setdefault((source, run_id), {"time": fetched_at, "pages": 0, "bad": 0})
        run["time"] = max(run["time"], fetched_at)
        run["pages"] += 1
        run["bad"] += 0 if _strict_json(body) else 1
    want = []
    for source in {s for s, _ in runs}:
        mine = [(r["time"], run_id, r) for (s, run_id), r in runs.items() if s == source]
        latest = max(mine, key=lambda m: (m[0], m[1]))[2]
        want.append(("api", source, max(m[0] for m in mine), "error" if latest["bad"] else "ok",
                     f"{latest['pages']} pages"))
    con = duckdb.connect()
    uploads = con.sql(f"SELECT source_id, uploaded_at, id, file_name FROM read_parquet('{root}/sheet_upload.parquet')"
                      ).fetchall()
    for source_id in {u[0] for u in uploads}:
        mine = [u for u in uploads if u[0] == source_id]
        last = max(mine, key=lambda u: (u[1], u[2]))
        want.append(("sheet", str(source_id), last[1], "ok", last[3]))
    assert_same_rows(rows_of_spark(ingest.sync_status(spark, root)), want)
