"""Laws the jobs promise: idempotent name cleaning, one pair per product and account."""

import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_product_name, name_key

# Made-up product-name fragments: words, quotes, campaign dashes, odd white space.
PIECES = st.sampled_from(["Water", "Wells", "سهم", "50", " ", "  ", " - ", " – ", " — ", "-", '"', "'", " ",
                          "ـ", "عرض", "campaign", "\t"])
NAMES = st.lists(PIECES, max_size=12).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(NAMES, min_size=1, max_size=40))
def test_cleaning_twice_equals_cleaning_once(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select(clean_product_name(F.col("name")).alias("c"))
    rows = once.select("c", clean_product_name(F.col("c")).alias("cc"), name_key(F.col("c")).alias("k"),
                       name_key(name_key(F.col("c"))).alias("kk")).collect()
    assert all(r["c"] == r["cc"] and r["k"] == r["kk"] for r in rows)


def test_cleaning_is_idempotent_on_every_line_name(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "order_detail.parquet"))
    once = lines.select(clean_product_name(F.col("product_name")).alias("c"))
    assert once.where(clean_product_name(F.col("c")) != F.col("c")).count() == 0


def test_bulk_marketing_pairs_occur_once(spark, sf001, tmp_path):
    from ledgerloom.plans import catalog

    products = spark.read.parquet(os.path.join(sf001, "shop_product.parquet"))
    request = products.where(F.col("store_id") == "ST02").select(F.col("id").alias("product_id_int"))
    request = request.unionByName(request)  # every product listed twice
    catalog.bulk_assign_marketing(spark, sf001, request, 1, out=str(tmp_path))
    written = pq.read_table(tmp_path / "product_account.parquet").to_pylist()
    listed = {r["product_id_int"] for r in request.collect()}
    pairs = [(r["product_id"], r["account_id"]) for r in written if r["account_id"] == 1 and r["product_id"] in listed]
    assert len(pairs) == len(set(pairs)) == len(listed)
