"""The streamed store income equals a replay of all order versions, across batches, stops and restarts."""

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq

from ledgerloom.plans import reports
from ledgerloom.streaming.store_income import IncomeState
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark


def replay(orders):
    newest = {}
    for row in orders:
        order, store = ((row[c] or "").strip() for c in ("order_id", "store_id"))
        key = (order, store) if order and store else row["id"]
        if key not in newest or row["id"] > newest[key]["id"]:
            newest[key] = row
    found = defaultdict(lambda: [0, 0, 0.0])
    for row in newest.values():
        cell = found[(row["store_id"] or "").strip() or None, row["order_created_at"] and row["order_created_at"].date()]
        paid = row["payment_status"] == "paid"
        cell[0] += 1
        cell[1] += paid
        cell[2] += (row["order_total"] or 0.0) if paid else 0.0
    return [(store, day and dt.datetime(day.year, day.month, day.day), *cell) for (store, day), cell in found.items()]


def test_whole_table(spark, odd):
    assert_same_rows(rows_of_spark(reports.live_store_income(spark, odd)), replay(brute.table(odd, "shop_order")))


def test_versions_in_any_batches_with_restarts(spark, sf0001, tmp_path):
    table = pq.read_table(os.path.join(sf0001, "shop_order.parquet"))
    # Any order of arrival, some rows twice.
    places = [*range(table.num_rows), *range(0, table.num_rows, 7)]
    random.Random(1).shuffle(places)
    folder = tmp_path / "orders"
    folder.mkdir()
    for k in range(5):
        part = places[k * len(places) // 5:(k + 1) * len(places) // 5]
        pq.write_table(table.take(part), folder / f"part-{k}.parquet")
        if k in (1, 4):
            got = reports.live_store_income(spark, sf0001, out=str(tmp_path / "job"), orders_path=str(folder), max_files_per_trigger=1)
            seen = pq.read_table(folder).to_pylist()
            assert_same_rows(rows_of_spark(got), replay(seen))
            IncomeState(spark, str(tmp_path / "job" / "income_state")).compact()


def test_replayed_batch_takes_nothing_back_twice(spark, odd, tmp_path):
    state = IncomeState(spark, str(tmp_path / "state"))
    orders = spark.read.parquet(f"{odd}/shop_order.parquet")
    early, late = orders.where("id % 2 = 0"), orders.where("id % 2 = 1")
    for rows, batch in ((early, 0), (late, 1), (late, 1), (early, 2)):
        state.write_delta(rows, batch)
    assert_same_rows(rows_of_spark(state.income()), replay(brute.table(odd, "shop_order")))
