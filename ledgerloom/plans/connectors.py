"""Connector jobs: sync relational tables through lineage, adopt and reset lineage, export
a connector's rows, and add formula columns to mapped sheet rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_ws
from ledgerloom.plans.ingest import write_and_read
from ledgerloom.session import work_dir
from ledgerloom.sources import database, sheets
from ledgerloom.tables import Tables


@dataclass(frozen=True)
class ForeignKey:
    """Resolve ``column`` (a parent source key) to the parent's target id in ``out``,
    through the lineage of the connector that loaded the parent (or ownerless lineage)."""

    column: str
    parent_model: str
    parent_table: str
    parent_target: str
    out: str
    parent_connector_id: int | None = None


@dataclass(frozen=True)
class SyncStep:
    connector: database.Connector
    source: str
    target: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)


def sync_tables(spark: SparkSession, sources: dict[str, DataFrame], targets: dict[str, DataFrame],
                lineage: DataFrame, steps: list[SyncStep], out: str | None = None) -> DataFrame:
    """Run the sync steps in order (parents before children).

    Each step resolves its foreign keys through the lineage written so far, upserts
    through its connector's lineage, and writes the next target table and lineage under
    ``out`` (so later steps read committed tables, not a growing plan). Returns one row
    per synced source key: target_model, source_key, target_id, action, parent_target_id.
    """
    dest = out or work_dir(spark, "database_table_sync")
    current = dict(targets)
    reports = []
    for i, step in enumerate(steps):
        source = sources[step.source]
        for fk in step.foreign_keys:
            source = database.resolve_foreign_keys(source, fk.column, lineage, current[fk.parent_target],
                                                   fk.parent_model, fk.parent_table, fk.parent_connector_id,
                                                   fk.out)
        actions, table, lineage = database.upsert_with_lineage(current[step.target], lineage, source, step.connector)
        current[step.target] = write_and_read(table, f"{dest}/step{i}/{step.target}.parquet")
        lineage = write_and_read(lineage, f"{dest}/step{i}/lineage.parquet")
        parent = step.foreign_keys[0].out if step.foreign_keys else None
        report = actions
        if parent:
            report = actions.join(current[step.target].select(F.col("id").alias("target_id"),
                                                              F.col(parent).alias("parent_target_id")),
                                  "target_id", "left")
        else:
            report = actions.withColumn("parent_target_id", F.lit(None).cast("bigint"))
        reports.append(write_and_read(report, f"{dest}/step{i}/actions.parquet"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def adopt_lineage(spark: SparkSession, lineage: DataFrame, connectors: DataFrame, out: str | None = None) -> DataFrame:
    """Give ownerless lineage to sole connectors; the new lineage is written under ``out``."""
    dest = out or work_dir(spark, "adopt_lineage")
    return write_and_read(database.adopt_lineage(lineage, connectors), f"{dest}/lineage.parquet")


def reset_source(spark: SparkSession, root: str, lineage: DataFrame, connector: database.Connector,
                 delete_rows: bool = True, out: str | None = None) -> DataFrame:
    """Reset a product connector; writes the changed tables and returns per-table counts:
    rows before, rows after, and rows changed (old rows that are gone or altered, compared
    NULL-safe as whole rows)."""
    t = Tables(spark, root)
    names = ["shop_product", "product_section", "product_account", "order_detail"]
    tables = {n: t[n] for n in names}
    dest = out or work_dir(spark, "reset_source")
    after = database.reset_products(tables, lineage, connector, delete_rows)
    written = {n: write_and_read(df, f"{dest}/{n}.parquet") for n, df in after.items()}
    counts = []
    for name, new in written.items():
        old = lineage if name == "lineage" else tables[name]
        changed = old.select(*new.columns).exceptAll(new)

        def tagged(df: DataFrame, before: int, after: int, gone: int) -> DataFrame:
            return df.select(F.lit(before).alias("b"), F.lit(after).alias("a"), F.lit(gone).alias("c"))

        # The three counts in one aggregation over tagged rows (no join of one-row frames).
        every = tagged(old, 1, 0, 0).unionByName(tagged(new, 0, 1, 0)).unionByName(tagged(changed, 0, 0, 1))
        counts.append(every.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
                                F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"),
                                F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows_changed")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def csv_export(spark: SparkSession, root: str, lineage: DataFrame, connector: database.Connector,
               columns: list[str], path: str | None = None) -> DataFrame:
    """Export the catalog rows one connector loaded as CSV; returns the export read back."""
    dest = path or f"{work_dir(spark, 'csv_export')}/export"
    database.csv_export(Tables(spark, root)["shop_product"], lineage, connector, columns, dest)
    return spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(dest)


SHEET_TEXT_FIELDS = {"product_id": ("product_id",), "price": ("product_price", "price"),
                     "store": ("store_id", "store")}


def formula_columns(spark: SparkSession, root: str, formulas: dict[str, str]) -> DataFrame:
    """Formula columns over the mapped text fields of uploaded product sheet rows.

    Accepted and rejected rows come back together; ``reason`` is NULL for accepted rows.
    """
    rows = sheets.staged_rows(Tables(spark, root)["sheet_upload"].where(F.col("target_model") == "product"))
    mapped = rows.select("upload_id", "row_number",
                         *[strip_ws(sheets.mapped_cell(F.col("cells"), a)).alias(f)
                           for f, a in SHEET_TEXT_FIELDS.items()])
    ok, rejected = database.formula_columns(mapped, formulas, ["price"])
    return ok.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected, allowMissingColumns=True)


def map_table_columns(source: DataFrame, mappings: tuple[database.Mapping, ...], keys: tuple[str, ...] = (),
                      times: tuple[str, ...] = (), dates: tuple[str, ...] = ()) -> DataFrame:
    """A relational source table as target columns, one row per source row with its ``id``."""
    mapped = database.map_table_columns(source, mappings, {"id": F.col("id")})
    typed = database.typed_columns(mapped, keys, times, dates)
    return typed.select("id", *(name for name in typed.columns if name != "id"))


def clear_source_lineage(spark: SparkSession, lineage: DataFrame, source_table: str, connector: str,
                         out: str | None = None) -> DataFrame:
    """Forget what a connector loaded from one source table, so that it can sync afresh.

    Writes the remaining lineage and, as ``removed.parquet``, how many owned and ownerless rows
    went; loaded rows themselves stay. Returns the remaining lineage.
    """
    out = out or work_dir(spark, "clear_source_lineage")
    gone = F.coalesce(database.loaded_from(source_table, connector), F.lit(False))
    removed = lineage.where(gone).agg(F.count("connector").alias("owned"), F.count_if(F.col("connector").isNull()).alias("ownerless"))
    removed.write.mode("overwrite").parquet(f"{out}/removed.parquet")
    return write_and_read(lineage.where(~gone), f"{out}/lineage.parquet")
