"""Catalog prices for orders: lookup, repricing and audits.

Product ids match byte-exactly, so a mis-cased or padded id finds nothing. The
catalog is a dimension table: it is broadcast after a bounded size check, and
the join falls back to a shuffle join when the catalog is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import cents, cents_sum, line_total
from ..functions.times import utc_date
from ..schema import BRONZE_COLUMNS
from .common import broadcast_if_small


def catalog_prices(products: DataFrame) -> DataFrame:
    """(product_id, catalog_price), one row per catalog product, retired ones included."""
    return products.select("product_id", F.col("unit_price").alias("catalog_price"))


def with_catalog_price(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``catalog_price``; null for unknown or null product ids. Never multiplies rows,
    as the catalog has one row per product id."""
    return orders.join(broadcast_if_small(catalog_prices(products)), "product_id", "left")


def catalog_lookup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, product_id, catalog_price) for every order row."""
    return with_catalog_price(orders, products).select("order_id", "product_id", "catalog_price")


def reprice(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Bronze rows with unit_price from the catalog and total_price recomputed from it."""
    priced = with_catalog_price(orders, products)
    replaced = {
        "unit_price": F.col("catalog_price").alias("unit_price"),
        "total_price": line_total("catalog_price", "quantity").alias("total_price"),
    }
    return priced.select(*[replaced.get(c, F.col(c)) for c in BRONZE_COLUMNS])


def price_mismatches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of known products whose sent price or total disagrees with the catalog, to the cent.

    Only rows with unit_price, quantity and total_price all present are checked.
    """
    complete = orders.where(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_price").isNotNull()
    )
    known = complete.join(broadcast_if_small(catalog_prices(products)), "product_id", "inner")
    checked = known.select(
        "order_id",
        "product_id",
        "unit_price",
        "catalog_price",
        "quantity",
        "total_price",
        line_total("unit_price", "quantity").alias("expected_total"),
    ).select(
        "*",
        F.coalesce(cents("unit_price") == cents("catalog_price"), F.lit(False)).alias("price_ok"),
        F.coalesce(cents("total_price") == cents("expected_total"), F.lit(False)).alias("total_ok"),
    )
    return checked.where(~F.col("price_ok") | ~F.col("total_ok"))


def unknown_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, orders, revenue) for each non-null product id the catalog does not list."""
    catalog_ids = broadcast_if_small(products.select("product_id"))
    unknown = orders.where(F.col("product_id").isNotNull()).join(catalog_ids, "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), cents_sum("total_price").alias("revenue")
    )


def category_daily_kpis(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per (catalog category, UTC date).

    Orders of products the catalog does not list fall in a null category, so
    the categories of a day add up to the day's totals.
    """
    categories = broadcast_if_small(products.select("product_id", "category"))
    return (
        orders.where(F.col("event_ts").isNotNull())
        .join(categories, "product_id", "left")
        .groupBy("category", utc_date("event_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            cents_sum("total_price").alias("revenue_usd"),
        )
    )
