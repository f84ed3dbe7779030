"""Which products are bought in the same order more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import fresh_dir, load
from ordertide.sources.tables import write_table


def order_baskets(lines: DataFrame) -> DataFrame:
    """(order_id, products): each order's different products in order; returns and lines without an order are left out."""
    sold = lines.where("order_id is not null and (amount is null or amount >= 0)")
    return sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_sku")).alias("products"))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their order counts and lift; ``baskets`` is read three times.

    lift is orders_together * all orders / (orders_a * orders_b): above 1 means more often than chance.
    """
    later = lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = baskets.where(F.size("products") > 1).select(F.inline(F.flatten(F.transform("products", later))))
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    all_orders = baskets.agg(F.count("*")).scalar()
    side = lambda name: sold.select(F.col("product").alias(name), F.col("orders").alias(f"orders_{name}"))
    lift = F.col("orders_together") * all_orders / (F.col("orders_a") * F.col("orders_b"))
    return together.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b", lift.cast("double").alias("lift")
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product pairs of ``order_lines``; the baskets are stored first."""
    path = f"{fresh_dir(spark, 'baskets')}/baskets"
    write_table(order_baskets(load(spark, tables_dir, "order_lines")), path)
    return product_pairs(spark.read.parquet(path))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
with sold as (
  select distinct order_id, product_sku from order_lines where order_id is not null and (amount is null or amount >= 0)
), single as (
  select product_sku, count(*) as orders from sold group by 1
)
select a.product_sku as product_a, b.product_sku as product_b, count(*) as orders_together,
       any_value(sa.orders) as orders_a, any_value(sb.orders) as orders_b,
       count(*) * (select count(distinct order_id) from sold) / (any_value(sa.orders) * any_value(sb.orders)) as lift
from sold a join sold b on a.order_id = b.order_id and a.product_sku < b.product_sku
join single sa on sa.product_sku = a.product_sku join single sb on sb.product_sku = b.product_sku
group by 1, 2
"""
