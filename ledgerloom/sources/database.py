"""Relational-source connectors: column mapping, formulas, lineage-keyed upserts and exports.

A connector copies one source table into one target table. Lineage rows record which
target row each source key became:

    lineage: connector_id bigint, target_model string, source_table string,
             source_key string, target_id bigint

Identity is the source key within a connector, so a re-sync patches what it loaded
before and inserts only new keys. Everything is a join on the lineage (never a lookup
per row), so a sync costs a few shuffles whatever the table size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_wall_clock
from ledgerloom.functions.text import strip_ws
from ledgerloom.operators.ranking import with_row_number

LINEAGE_SCHEMA = "connector_id bigint, target_model string, source_table string, source_key string, target_id bigint"


@dataclass(frozen=True)
class Mapping:
    """One target column: from a source ``column``, a ``constant``, or a Spark SQL ``formula``."""

    target: str
    column: str | None = None
    constant: object = None
    formula: str | None = None


@dataclass(frozen=True)
class Connector:
    connector_id: int
    target_model: str
    source_table: str
    source_key: str
    mappings: tuple[Mapping, ...] = field(default_factory=tuple)
    order_column: str | None = None


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a source table in ``partitions`` parallel range queries on a numeric column."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def empty_lineage(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LINEAGE_SCHEMA)


def map_table_columns(df: DataFrame, mappings: tuple[Mapping, ...], keep: dict | None = None) -> DataFrame:
    """Target columns from the mappings (plus the ``keep`` columns, name -> Column).

    For one target, a constant or formula beats a column mapping; among several of one
    kind, the last non-NULL value wins."""
    by_target: dict[str, list[Mapping]] = {}
    for m in mappings:
        by_target.setdefault(m.target, []).append(m)
    out = []
    for target, ms in by_target.items():
        fixed = [m for m in ms if m.constant is not None or m.formula is not None]
        chosen = fixed or ms
        exprs = [F.lit(m.constant) if m.constant is not None else F.expr(m.formula) if m.formula is not None
                 else F.col(m.column) for m in reversed(chosen)]
        out.append((F.coalesce(*exprs) if len(exprs) > 1 else exprs[0]).alias(target))
    return df.select(*out, *[c.alias(name) for name, c in (keep or {}).items()])


def typed_columns(df: DataFrame, keys: tuple[str, ...] = (), times: tuple[str, ...] = (),
                  dates: tuple[str, ...] = ()) -> DataFrame:
    """Mapped text columns by their use: ``keys`` trimmed, ``times`` and ``dates`` as the wall clock wrote them."""
    typed = {name: strip_ws(F.col(name)) for name in keys}
    typed |= {name: parse_wall_clock(F.col(name)) for name in times}
    typed |= {name: parse_wall_clock(F.col(name)).cast("date") for name in dates}
    return df.withColumns(typed)


_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def formula_columns(df: DataFrame, formulas: dict[str, str], inputs: list[str]) -> tuple[DataFrame, DataFrame]:
    """Add numeric columns computed by Spark SQL ``formulas`` over the ``inputs`` columns.

    Inputs are read as numbers: blank (NULL or white space) counts as 0; text that is not
    a number rejects the row. Formulas may use any Spark SQL (``if``, ``round``, ``abs``,
    ``least``, ``greatest``, ``try_divide`` ...); a formula giving NULL also rejects the
    row. Returns (accepted rows with the new columns, rejected rows with a ``reason``).
    """
    numeric = {}
    bad = []
    for name in inputs:
        text = strip_ws(F.col(name).cast("string"))
        blank = text.isNull() | (text == "")
        numeric[name] = F.when(blank, F.lit(0.0)).otherwise(F.when(text.rlike(_NUMBER), text.cast("double")))
        bad.append(F.when(~blank & ~text.rlike(_NUMBER), F.lit(f"{name}: not a number")))
    no_error = F.lit(None).cast("string")
    computed = df.select("*", *[numeric[n].alias(f"__n_{n}") for n in inputs],
                         F.coalesce(*bad, no_error).alias("_input_error"))
    for out_name, sql in formulas.items():
        if re.search(r"[/%]", re.sub(r"'[^']*'", "", sql)):
            raise ValueError(f"{out_name}: a zero divisor would stop the job; use try_divide or try_mod")
        expr = sql
        for n in sorted(inputs, key=len, reverse=True):
            expr = _replace_name(expr, n, f"`__n_{n}`")
        computed = computed.withColumn(out_name, F.expr(expr).cast("double"))
    failed = F.coalesce(F.col("_input_error"),
                        *[F.when(F.col(o).isNull(), F.lit(f"{o}: no value")) for o in formulas])
    marked = computed.withColumn("reason", failed)
    keep = [*df.columns, *formulas]
    return (marked.where(F.col("reason").isNull()).select(*keep),
            marked.where(F.col("reason").isNotNull()).select(*df.columns, "reason"))


def _replace_name(expr: str, name: str, replacement: str) -> str:
    """Replace whole-word, case-insensitive uses of a column name in a formula."""
    return re.sub(rf"(?i)(?<![\w`]){re.escape(name)}(?![\w`])", replacement, expr)


def _own(lineage: DataFrame, connector: Connector) -> DataFrame:
    return lineage.where((F.col("connector_id") == connector.connector_id)
                         & (F.col("target_model") == connector.target_model)
                         & (F.col("source_table") == connector.source_table))


def upsert_with_lineage(target: DataFrame, lineage: DataFrame, source: DataFrame,
                        connector: Connector) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sync ``source`` into ``target`` through the connector's lineage.

    Returns (one row per source key with ``target_id`` and action 'updated', 'created'
    or 'recreated'; the next target table; the next lineage). A source key whose lineage
    points at a row that no longer exists is dropped from the lineage and its row
    recreated. Source rows with a blank key are skipped. When a key repeats in the
    source, the row last in the connector's ``order_column`` wins. Deletes in the source
    do not propagate.
    """
    order = F.col(connector.order_column) if connector.order_column else F.lit(0)
    keyed = map_table_columns(source, connector.mappings,
                              {"_key": strip_ws(F.col(connector.source_key).cast("string")), "_ord": order})
    keyed = keyed.where(F.col("_key").isNotNull() & (F.col("_key") != ""))
    cols = list(dict.fromkeys(m.target for m in connector.mappings))
    one = keyed.groupBy("_key").agg(F.max_by(F.struct(*cols), F.col("_ord")).alias("_row")).select("_key", "_row.*")
    own = _own(lineage, connector)
    live = own.join(target.select(F.col("id").alias("target_id")), "target_id", "left_semi")
    stale = own.join(target.select(F.col("id").alias("target_id")), "target_id", "left_anti")
    with_ids = (one.join(live.select(F.col("source_key").alias("_key"), "target_id"), "_key", "left")
                .join(stale.select(F.col("source_key").alias("_key"), F.lit(True).alias("_stale")), "_key", "left"))
    base_id = target.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = with_row_number(with_ids.where(F.col("target_id").isNull()), [F.col("_key").asc()], name="_n")
    planned = (with_ids.where(F.col("target_id").isNotNull()).withColumn("_n", F.lit(None).cast("bigint"))
               .unionByName(new)
               .withColumn("target_id", F.coalesce(F.col("target_id"), F.lit(base_id) + F.col("_n")))
               .withColumn("action", F.when(F.col("_n").isNull(), F.lit("updated"))
                           .when(F.col("_stale").isNotNull(), F.lit("recreated")).otherwise(F.lit("created"))))
    updates = planned.where(F.col("action") == "updated").select(
        F.col("target_id").alias("_u_id"), *[F.col(c).alias(f"_u_{c}") for c in cols])
    patched = target.join(updates, target["id"] == updates["_u_id"], "left").select(*[
        F.when(F.col("_u_id").isNotNull(), F.col(f"_u_{c}").cast(target.schema[c].dataType)).otherwise(target[c])
        .alias(c) if c in cols else target[c] for c in target.columns])
    inserted = planned.where(F.col("action") != "updated").select(*[
        F.col("target_id").alias("id") if c == "id"
        else (F.col(c).cast(target.schema[c].dataType).alias(c) if c in cols
              else F.lit(None).cast(target.schema[c].dataType).alias(c))
        for c in target.columns])
    new_lineage = planned.where(F.col("action") != "updated").select(
        F.lit(connector.connector_id).cast("bigint").alias("connector_id"),
        F.lit(connector.target_model).alias("target_model"), F.lit(connector.source_table).alias("source_table"),
        F.col("_key").alias("source_key"), F.col("target_id").cast("bigint").alias("target_id"))
    kept_lineage = lineage.join(stale.select("connector_id", "target_model", "source_table", "source_key"),
                                ["connector_id", "target_model", "source_table", "source_key"], "left_anti")
    actions = planned.select(F.lit(connector.target_model).alias("target_model"),
                             F.col("_key").alias("source_key"), F.col("target_id").cast("bigint"), "action")
    return actions, patched.unionByName(inserted), kept_lineage.unionByName(new_lineage)


def resolve_foreign_keys(df: DataFrame, column: str, lineage: DataFrame, parent_target: DataFrame,
                         parent_model: str, parent_table: str, connector_id: int | None = None,
                         out: str | None = None) -> DataFrame:
    """Replace the parent source key in ``column`` by the parent's target id (``out``).

    Keys resolve through lineage of the parent table that belongs to ``connector_id`` or to
    no connector, pointing at a parent row that still exists; an unresolved key leaves the
    link NULL and keeps the row.
    """
    owner = F.col("connector_id").isNull()
    if connector_id is not None:
        owner = owner | (F.col("connector_id") == connector_id)
    parents = (lineage.where((F.col("target_model") == parent_model) & (F.col("source_table") == parent_table) & owner)
               .join(parent_target.select(F.col("id").alias("target_id")), "target_id", "left_semi")
               .groupBy(F.col("source_key").alias("_fk"))
               .agg(F.min_by("target_id", F.col("connector_id").isNull()).alias("_parent")))
    joined = df.join(parents, strip_ws(df[column].cast("string")) == parents["_fk"], "left")
    return joined.drop("_fk").withColumnRenamed("_parent", out or f"{column}_target_id")


def adopt_lineage(lineage: DataFrame, connectors: DataFrame) -> DataFrame:
    """Give ownerless lineage rows to the connector that is the only one loading their
    target model and source table; others stay ownerless. Adds ``adopted``."""
    sole = (connectors.groupBy("target_model", "source_table")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("connector_id").alias("_sole"))
            .where(F.col("_n") == 1).drop("_n"))
    joined = lineage.join(sole, ["target_model", "source_table"], "left")
    adopt = F.col("connector_id").isNull() & F.col("_sole").isNotNull()
    return joined.select(F.when(adopt, F.col("_sole")).otherwise(F.col("connector_id")).alias("connector_id"),
                         "target_model", "source_table", "source_key", "target_id", adopt.alias("adopted"))


def clear_lineage(lineage: DataFrame, connector: Connector) -> DataFrame:
    """Lineage without the connector's rows and the ownerless rows of its model and table."""
    same = (F.col("target_model") == connector.target_model) & (F.col("source_table") == connector.source_table)
    mine = F.col("connector_id") == connector.connector_id
    return lineage.where(~(same & (mine | F.col("connector_id").isNull())))


def loaded_from(source_table: str, connector: str) -> Column:
    """True for lineage rows of ``source_table`` that the named connector owns, or nobody."""
    return (F.col("source_table") == source_table) & F.coalesce(F.col("connector") == connector, F.lit(True))


def reset_products(tables: dict[str, DataFrame], lineage: DataFrame, connector: Connector,
                   delete_rows: bool) -> dict[str, DataFrame]:
    """Reset a product connector: drop its lineage and, with ``delete_rows``, the products it
    loaded, the section and account relations of those products, and the product links of
    order lines pointing at them (lines are kept, unlinked)."""
    own = _own(lineage, connector)
    out = {"lineage": lineage.join(own.select("connector_id", "target_model", "source_table", "source_key"),
                                   ["connector_id", "target_model", "source_table", "source_key"], "left_anti")}
    if not delete_rows:
        return out
    gone = own.select(F.col("target_id").alias("_gone")).distinct()
    out["shop_product"] = tables["shop_product"].join(gone, F.col("id") == F.col("_gone"), "left_anti")
    out["product_section"] = tables["product_section"].join(gone, F.col("product_id") == F.col("_gone"), "left_anti")
    out["product_account"] = tables["product_account"].join(gone, F.col("product_id") == F.col("_gone"), "left_anti")
    lines = tables["order_detail"]
    flagged = lines.join(gone, lines["product_ref_id"] == gone["_gone"], "left")
    out["order_detail"] = flagged.select(*[
        F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c)
        if c == "product_ref_id" else F.col(c) for c in lines.columns])
    return out


def rows_loaded_by(target: DataFrame, lineage: DataFrame, connector: Connector) -> DataFrame:
    """Target rows that the connector loaded (a semi join on its lineage)."""
    ids = _own(lineage, connector).select(F.col("target_id").alias("id"))
    return target.join(ids, "id", "left_semi")


def csv_export(target: DataFrame, lineage: DataFrame, connector: Connector, columns: list[str], path: str) -> None:
    """Write the mapped columns of the rows one connector loaded as UTF-8 CSV with a header.

    No rows is an error. The export is split over the tasks' files (one header each),
    as any Spark CSV write; readers take the folder.
    """
    rows = rows_loaded_by(target, lineage, connector).select(*columns)
    if rows.isEmpty():
        raise ValueError(f"connector {connector.connector_id} loaded no rows to export")
    rows.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)

