"""Order histories, donors and misspelt names against plain-Python versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import spelling, versions
from ledgerloom.plans import customers
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

REPORT = "order_id string, store_id string, payment_status string, order_total double, reported_at timestamp_ntz, report_id bigint"


def test_versions_have_no_gaps_and_ignore_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(4)
    day = dt.datetime(2025, 1, 1)
    reports = [(rng.choice(["A", " A ", "B", "C", None, " "]), rng.choice(["S1", "S2", ""]), rng.choice(["paid", "pending", None]),
                rng.choice([1.0, 2.0, None]), rng.choice([day + dt.timedelta(hours=k) for k in range(30)] + [None]), k) for k in range(400)]
    latest = {}
    for order, store, status, total, at, k in reports:
        if (order or "").strip() and (store or "").strip() and at:
            key = (order.strip(), store.strip(), at)
            latest[key] = max(latest.get(key, (-1,)), (k, status, total), key=lambda r: r[0])
    want = []
    for order, store in {key[:2] for key in latest}:
        states = [(at, latest[order, store, at][1:]) for at in sorted(a for o, s, a in latest if (o, s) == (order, store))]
        starts = [s for k, s in enumerate(states) if k == 0 or s[1] != states[k - 1][1]]
        for k, (at, state) in enumerate(starts):
            want.append((order, store, k + 1, *state, at, starts[k + 1][0] if k + 1 < len(starts) else None))
    again = reports + reports[:100]
    rng.shuffle(again)
    got = customers.order_history(spark, spark.createDataFrame(again, REPORT), out=str(tmp_path))
    assert_same_rows(rows_of_spark(got), want)
    at = day + dt.timedelta(hours=12)
    known = customers.orders_as_known(spark, str(tmp_path), F.lit(at).cast("timestamp_ntz"))
    assert_same_rows(rows_of_spark(known), [r for r in want if r[5] <= at and (r[6] is None or r[6] > at)])
    assert versions.order_history(spark.createDataFrame([], REPORT)).count() == 0


def donations(root):
    newest = {}
    for row in brute.table(root, "shop_order"):
        order, store = ((row[c] or "").strip() for c in ("order_id", "store_id"))
        key = (order, store) if order and store else row["id"]
        if key not in newest or row["id"] > newest[key]["id"]:
            newest[key] = row
    return [((r["customer_id"] or "").strip(), (r["store_id"] or "").strip() or None, r["order_created_at"].strftime("%Y%m"), r["order_total"] or 0.0)
            for r in newest.values() if r["payment_status"] == "paid" and (r["customer_id"] or "").strip() and r["order_created_at"]]


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_donors_by_period_from_summaries(spark, request, tmp_path, name):
    root = request.getfixturevalue(name)
    exact = defaultdict(list)
    for donor, store, month, _ in donations(root):
        for period in (month, month[:4] + "00"):
            for place in {store, None}:
                exact[period, place].append(donor)
    got = {(r.period, r.store_id): (r.donations, r.donors) for r in customers.distinct_donors(spark, root, out=str(tmp_path)).collect()}
    assert got.keys() == exact.keys()
    for key, donors in exact.items():
        assert got[key][0] == len(donors) and abs(got[key][1] - len(set(donors))) <= 0.05 * len(set(donors))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_returning_donors(spark, request, name):
    root = request.getfixturevalue(name)
    rows = donations(root)
    first = {}
    for donor, _, month, _ in rows:
        first[donor] = min(first.get(donor, month), month)
    months = [f"{y}{m:02d}" for y in range(2020, 2030) for m in range(1, 13)]
    last = max(r[2] for r in rows)
    want = []
    for start in set(first.values()):
        new = {d for d, m in first.items() if m == start}
        for since, month in enumerate(months[months.index(start):months.index(last) + 1]):
            given = [(d, total) for d, _, m, total in rows if m == month and d in new]
            back = len({d for d, _ in given})
            want.append((start, since, len(new), back, back / len(new) * 100, sum(total for _, total in given)))
    assert_same_rows(rows_of_spark(customers.donor_retention(spark, root)), want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_misspelt_names_equal_comparing_all_names(spark):
    rng = random.Random(8)
    letters = "abA1٣ ح😀"

    def word(low, high):
        return "".join(rng.choices(letters, k=rng.randrange(low, high))).strip()

    products = [(k, rng.choice(["S1", "S2", None]), word(0, 9), rng.choice([None, word(1, 4)])) for k in range(300)]
    typed = [(k, rng.choice(["S1", "S2", "S3"]), word(1, 9)) for k in range(500)]
    catalog = spark.createDataFrame(products, "id bigint, store_id string, product_name string, product_name_ar string")
    lines = spark.createDataFrame(typed + typed[:5], "line_id bigint, store_id string, typed_name string")
    names = [(r.store_id, r.name, r.product_ref_id) for r in spelling.catalog_names(catalog).collect()]

    def digits(text):
        return [c for c in text if c.isdecimal()]

    want = []
    for line, store, name in typed + typed[:5]:
        near = [(edits(name, other), ref) for s, other, ref in names if s == store and digits(name) == digits(other)]
        distance, ref = min((pair for pair in near if pair[0] <= 2), default=(None, None))
        want.append((line, store, name, ref, distance))
    assert_same_rows(rows_of_spark(spelling.match_misspelt_products(lines, catalog)), want)
    assert any(row[-1] == 2 for row in want) and any(row[-1] is None for row in want)
