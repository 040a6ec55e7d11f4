"""Jobs that change tables write what they return."""

import re
from ledgerloom.plans import audits, catalog


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_deduplicated_tables_are_written(spark, odd, tmp_path):
    kept = audits.deduplicate_orders(spark, odd, out=str(tmp_path))
    assert _ids(kept) == _ids(spark.read.parquet(f"{tmp_path}/shop_order.parquet"))
    lines = spark.read.parquet(f"{tmp_path}/order_detail.parquet")
    keyed = lines.where("order_linked_id is not null")
    assert keyed.count() == keyed.dropDuplicates(["order_linked_id", "product_name", "product_sku", "store_id"]).count() > 0


def test_rejected_rows_go_to_quarantine(spark, odd, tmp_path):
    split = audits.constraint_split(spark, odd, out=str(tmp_path))
    for name in ("shop_order", "order_detail"):
        own = split.where(f"table_name = '{name}'")
        accepted, rejected = (spark.read.parquet(f"{tmp_path}/{at}{name}.parquet") for at in ("", "quarantine/"))
        assert accepted.count() == own.where("ok").count()
        assert sorted(map(tuple, rejected.select("id", "reason").collect())) == sorted(
            map(tuple, own.where("not ok").select("row_id", "reason").collect()))


def test_rows_with_the_same_id_are_written_once_each(spark, tmp_path):
    order, line = (spark.createDataFrame([(1, "a", "S"), (1, "b", "S"), (2, "a", "S")], f"id bigint, {keys}")
                   for keys in ("order_id string, store_id string", "order_linked_id string, order_detail_uuid string"))
    order.write.parquet(f"{tmp_path}/in/shop_order.parquet")
    line.write.parquet(f"{tmp_path}/in/order_detail.parquet")
    audits.constraint_split(spark, f"{tmp_path}/in", out=f"{tmp_path}/out")
    for name in ("shop_order", "order_detail"):
        assert _ids(spark.read.parquet(f"{tmp_path}/out/{name}.parquet")) == [1, 1]
        assert _ids(spark.read.parquet(f"{tmp_path}/out/quarantine/{name}.parquet")) == [2]


def test_tables_can_be_replaced_by_their_accepted_rows(spark, odd, tmp_path):
    for name in ("shop_order", "order_detail"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    split = audits.constraint_split(spark, str(tmp_path), out=f"file:{tmp_path}/")
    for name in ("shop_order", "order_detail"):
        assert spark.read.parquet(f"{tmp_path}/{name}.parquet").count() == split.where(f"ok and table_name = '{name}'").count() > 0


def test_written_links_are_the_returned_ones(spark, odd, tmp_path):
    returned = catalog.link_lines_to_products(spark, odd, out=str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/order_detail.parquet")
    assert {(r[0], r[1]) for r in returned.select("line_id", "product_ref_id").collect()} == {
        (r[0], r[1]) for r in written.select("id", "product_ref_id").collect()}
