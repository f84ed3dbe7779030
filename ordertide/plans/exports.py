"""Whole-file JSON exports: loads into a typed raw table, and line-level sales from their nested items."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.columns import utc_wallclock
from ordertide.operators.dedup import latest_per_key
from ordertide.plans.warehouse import staged_sales, valid_staged
from ordertide.session import fresh_dir, load
from ordertide.sources.exports import export_records
from ordertide.sources.tables import append_table, create_table, read_if_exists, write_table

RAW_SCHEMA = "record variant, source_file string, loaded_at timestamp_ntz"
FILE_COLUMNS = ("file_id", "source_file", "arrived_at")


class ExportStore:
    """A raw table of exported records, with the broken files set aside beside it.

    The table stamps each load itself: ``loaded_at`` has the current time as its column default.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        """Create the table, which must not exist yet, with its files below ``root``."""
        self.spark, self.root, self.table = spark, root, table
        create_table(spark, table, StructType.fromDDL(RAW_SCHEMA), f"{root}/raw", {"loaded_at": "localtimestamp()"})

    def broken(self) -> DataFrame | None:
        """Files set aside, with the reason; None before the first load."""
        return read_if_exists(self.spark, f"{self.root}/broken")

    def load(self, files: DataFrame) -> None:
        """Add the records of all files that no earlier load has brought, and set broken files aside.

        The parsed files are kept in a folder of their own, from which records and broken files are taken.  A load
        that stops halfway can be repeated: it goes on with the files that are in neither place.
        """
        known = self.spark.table(self.table).select("source_file")
        broken = self.broken()
        known = known if broken is None else known.union(broken.select("source_file"))
        parsed = f"{self.root}/loads/{uuid.uuid4().hex}"
        write_table(export_records(files.join(known.distinct(), "source_file", "left_anti"), FILE_COLUMNS), parsed)
        rows = self.spark.read.parquet(parsed)
        # a full history in one file would otherwise stay one task's work and one file
        records = rows.where("reason is null").select("record", "source_file").hint("rebalance")
        self.spark.sql(f"INSERT INTO {self.table} (record, source_file) SELECT record, source_file FROM {{records}}", records=records)
        append_table(rows.where("reason is not null").select(*FILE_COLUMNS, "reason"), f"{self.root}/broken")


def sales_lines(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Line-level sales from exported orders, each line with its share of the order's amount.

    ``records`` has the columns of :func:`export_records` and of the files.  Of an order's valid records the last
    exported counts.  An order without items is one line without a product.  Lines share the amount by quantity times
    list price, in whole cents: the first lines together always hold their rounded share, so that all lines add up to
    the amount.  If no line has a price, the last one holds everything.
    """
    raw = records.where("reason is null").withColumn("loaded_at", utc_wallclock("arrived_at"))
    orders = valid_staged(staged_sales(raw, keep=("arrived_at", "file_id", "position", "record"))).select(
        "order_id", "event_date", F.col("amount").cast("decimal(16,2)").alias("total"), "arrived_at", "file_id", "position",
        F.try_variant_get("record", F.lit("$.items"), "array<variant>").alias("items"),
    )
    last = latest_per_key(orders, ["order_id"], ["arrived_at", "file_id", "position"])
    items = F.when(F.size("items") > 0, F.col("items")).otherwise(F.array(F.lit(None).cast("variant")))
    lines = last.select("order_id", "event_date", "total", F.posexplode(items).alias("at", "item")).select(
        "order_id", "event_date", "total", (F.col("at") + 1).alias("line_no"), _text("product_sku").alias("product_sku"), _whole("quantity").alias("quantity")
    )
    products = catalog.select(F.col("product_sku").alias("sku"), F.col("category").alias("product_category"), "list_price")
    priced = lines.join(products, F.col("product_sku") == F.col("sku"), "left")

    # whole numbers of cents, as a quotient of decimals would be rounded twice
    worth = F.coalesce(F.col("quantity") * F.col("list_price") * 100, F.lit(0)).cast("decimal(20,0)")
    order, so_far = Window.partitionBy("order_id"), Window.partitionBy("order_id").orderBy("line_no")
    sums = priced.withColumn("worth", worth).select(
        "*", (F.col("total") * 100).cast("decimal(16,0)").alias("cents"), F.sum("worth").over(order).cast("decimal(20,0)").alias("whole"),
        F.sum("worth").over(so_far).cast("decimal(20,0)").alias("part"), (F.max("line_no").over(order) == F.col("line_no")).alias("is_last"),
    )
    share = F.when(F.col("whole") > 0, F.expr("(2BD * cents * part + whole) div nullif(2BD * whole, 0BD)")).when(F.col("is_last"), F.col("cents")).otherwise(0)
    shares = sums.withColumn("upto", share.cast("decimal(16,0)"))
    own = F.col("upto") - F.coalesce(F.lag("upto").over(so_far), F.lit(0))
    return shares.select(
        "order_id", "line_no", "event_date", "product_sku", "product_category", "quantity", (own / 100).cast("decimal(18,2)").alias("amount")
    )


def _text(field: str) -> Column:
    """An item's field if it is text."""
    value = F.try_variant_get("item", F.lit(f"$.{field}"), "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, F.lit("$"), "string"))


def _whole(field: str) -> Column:
    """An item's field if it is a whole number above 0."""
    value = F.try_variant_get("item", F.lit(f"$.{field}"), "variant")
    number = F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), F.try_variant_get(value, F.lit("$"), "decimal(38,9)"))
    return F.when((number > 0) & (number == F.floor(number)), number.try_cast("bigint"))


def array_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after loading all exports; a second load of the same files adds nothing."""
    store = ExportStore(spark, fresh_dir(spark, "exports"), f"raw_exports_{uuid.uuid4().hex[:8]}")
    files = load(spark, tables_dir, "export_files")
    for _ in range(2):
        store.load(files)
    return spark.table(store.table)


def export_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-level sales of all exports, written as a table; broken files are set aside beside it."""
    root = fresh_dir(spark, "export-lines")
    write_table(export_records(load(spark, tables_dir, "export_files"), FILE_COLUMNS), f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    write_table(records.where("reason is not null").select(*FILE_COLUMNS, "reason"), f"{root}/broken")
    write_table(sales_lines(records, load(spark, tables_dir, "product_catalog")), f"{root}/lines")
    return spark.read.parquet(f"{root}/lines")
