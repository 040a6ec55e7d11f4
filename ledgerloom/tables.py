"""Access to the shop tables stored as one Parquet folder or file per table.

Table names:

* fixed dimensions: ``shop_store``, ``shop_project``, ``shop_section``, ``mkt_account``, ``period_target``;
* catalog and relations: ``shop_product``, ``product_section``, ``product_account``;
* facts: ``shop_order``, ``order_detail``;
* raw inputs: ``landed_page`` (API responses as landed), ``sheet_upload`` (uploaded CSV files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "shop_store", "shop_project", "shop_section", "mkt_account", "period_target",
    "shop_product", "product_section", "product_account", "shop_order", "order_detail",
    "landed_page", "sheet_upload",
)

# Stored column names and types of the shop tables. Reading with the declared schema
# skips Parquet footer inference (a small Spark job per table and call); columns a file
# lacks read as NULL. Pass ``schemas={}`` to infer from the files instead.
SCHEMAS = {
    "shop_store": "id BIGINT, store_code STRING, store_name_ar STRING, store_name_en STRING",
    "shop_project": "id BIGINT, project_code STRING, project_name_ar STRING, project_name_en STRING, "
                    "store_id BIGINT, legacy_section_id BIGINT",
    "shop_section": "id BIGINT, section_code STRING, section_name_ar STRING, section_name_en STRING, "
                    "project_id BIGINT",
    "mkt_account": "id BIGINT, account_code STRING, name_ar STRING, name_en STRING, channel_id BIGINT, "
                   "channel_code STRING, channel_type STRING, channel_name_ar STRING, channel_name_en STRING",
    "period_target": "id BIGINT, period STRING, target_type STRING, target_id BIGINT, target DOUBLE, cost DOUBLE",
    "shop_product": "id BIGINT, product_id STRING, product_sku STRING, product_name STRING, product_name_ar STRING, "
                    "product_slug STRING, store_id STRING, section_id BIGINT, product_price DOUBLE, "
                    "donor_count BIGINT, is_active BOOLEAN, created_at TIMESTAMP_NTZ",
    "product_section": "id BIGINT, product_id BIGINT, section_id BIGINT, project_id BIGINT",
    "product_account": "id BIGINT, product_id BIGINT, account_id BIGINT",
    "shop_order": "id BIGINT, order_id STRING, order_code STRING, store_id STRING, store_name STRING, "
                  "customer_id STRING, customer_name STRING, currency_code STRING, order_total DOUBLE, "
                  "payment_status STRING, payment_method_name STRING, transaction_reference STRING, "
                  "source STRING, order_created_at TIMESTAMP_NTZ",
    "order_detail": "id BIGINT, order_linked_id STRING, store_id STRING, product_id STRING, product_sku STRING, "
                    "product_name STRING, product_ref_id BIGINT, total DOUBLE, quantity DOUBLE, "
                    "currency_code STRING, invoice_link STRING, order_detail_uuid STRING, "
                    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "landed_page": "source STRING, kind STRING, run_id BIGINT, page BIGINT, parent_id STRING, "
                   "fetched_at TIMESTAMP_NTZ, body STRING",
    "sheet_upload": "id BIGINT, source_id BIGINT, target_model STRING, file_name STRING, "
                    "uploaded_at TIMESTAMP_NTZ, csv_text STRING",
}


class Tables:
    """Lazily opened tables under ``root``; ``tables["shop_order"]`` is a DataFrame.

    Frames can also be supplied directly (``Tables.of(spark, shop_order=df, ...)``),
    which is how tests and incremental jobs hand in tables that are not on disk.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, schemas: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.schemas = SCHEMAS if schemas is None else schemas

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in self.schemas:
                reader = reader.schema(self.schemas[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where the given tables are replaced (e.g. after a merge)."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.schemas)
