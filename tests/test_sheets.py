"""Uploaded sheets: rows with quoted line breaks, and merges by column, against row-by-row replays."""

import datetime as dt
import re

import pytest

from ledgerloom.plans import ingest
from tests.compare import rows_of_spark

UPLOAD = "id bigint, source_id bigint, target_model string, file_name string, uploaded_at timestamp_ntz, csv_text string"
PRODUCT = ["product_id", "product_name", "product_sku", "product_price", "is_active", "store_id"]
# Sheets made up for the tests.
TEXTS = [
    'a,b\r\n1,"two\r\nlines"\r\n\r\n2,"x, y"\r\n',
    '﻿"a\nb", a ,a\n"say ""hi""\n\n\n",2\n"","",3,4\n,\n  \n5',
    'a,b\n"closed"tail,1\nin"side,2\n"one","\n"\nlast,"no end of file line',
    "", "only a header", "\n\n1,2",
]


def uploads(spark, texts, targets=None):
    day = dt.datetime(2025, 1, 1)
    rows = [(k + 1, 7, (targets or {}).get(k, "product"), f"f{k}.csv", day + dt.timedelta(days=k), text) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, UPLOAD)


def key_form(header):
    return re.sub("[^a-z0-9_]+", "_", header.strip().lower()).strip("_")


# A full sheet, a price list without other columns, and Arabic headers; ids in the catalog and new ones.
MERGED = ["product_id,product_name,SKU,Store\nP1,Well,S1,ST01\nN1,New,S9,ST02\n,blank,,\n", "Product ID,Price\nP1,12.5\nN1,abc\nN2,7\n",
          "رقم المنتج,السعر,Is Active\nP1,,yes\nN2,8,\n"]


def test_columns_that_a_later_sheet_lacks_keep_their_values(spark, tmp_path):
    catalog = [(1, "P1", "old", "old sku", 3.0, True, "ST09"), (2, "P1", "copy", None, 4.0, None, None), (3, "P2", "rest", None, 5.0, None, None)]
    schema = "id bigint, product_id string, product_name string, product_sku string, product_price double, is_active boolean, store_id string"
    frame = uploads(spark, MERGED, {})
    spark.createDataFrame(catalog, schema).write.parquet(f"{tmp_path}/in/shop_product.parquet")
    frame.write.parquet(f"{tmp_path}/in/sheet_upload.parquet")
    got = rows_of_spark(ingest.mapped_sheet_sync(spark, f"{tmp_path}/in", out=f"{tmp_path}/mapped"))
    assert sorted(got) == [("product", "N1", "New", "S9", None, None, "ST02", "created"), ("product", "N2", None, None, 8.0, False, None, "created"),
                           ("product", "P1", "Well", "S1", None, True, "ST01", "updated")]
    ingest.sheet_product_sync(spark, f"{tmp_path}/in", out=f"{tmp_path}/plain")
    for job, price in (("mapped", None), ("plain", 12.5)):
        table = {r.id: r for r in spark.read.parquet(f"{tmp_path}/{job}/shop_product.parquet").collect()}
        assert (table[1].product_name, table[1].product_sku, table[1].product_price, table[1].store_id) == ("Well", "S1", price, "ST01")
        assert table[2].product_name == "copy" and table[3].product_name == "rest"
        assert {r.product_id: r.product_name for r in table.values() if r.id > 3}["N1"] == "New"
    assert spark.read.parquet(f"{tmp_path}/mapped/mapped_sheet_rejected.parquet").count() == 1
