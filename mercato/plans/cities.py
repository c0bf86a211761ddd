"""Marketplace activity per city, with differently spelled names merged."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.ranking import null_safe_join
from mercato.plans.business import order_payment_totals
from mercato.session import ship_package
from mercato.sources.tables import Marketplace

MONEY_SUM = "decimal(22,2)"


@lru_cache(maxsize=100_000)
def plain_name(name: str | None) -> str | None:
    """``name`` in lower case, without accents or surplus white space; None if nothing remains."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split()) or None


def city_key(city: Column) -> Column:
    """One spelling for all spellings of a city."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    return plain(city)


def state_key(state: Column) -> Column:
    trimmed = F.upper(F.regexp_replace(state, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def city_summary(m: Marketplace) -> DataFrame:
    """Persons, orders, payments, sellers and seller revenue per city and state.

    Payments and items are summed per customer and per seller before they meet
    the addresses, so neither multiplies the other.
    """
    ship_package(m.spark)
    orders = m.orders.select("order_id", "customer_id").join(
        order_payment_totals(m).select("order_id", "paid"), "order_id", "left")
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"))
    buyers = m.customers.distinct().join(per_customer, "customer_id", "left").select(
        F.col("customer_city").alias("stored"), F.col("customer_state").alias("state"),
        F.col("customer_unique_id").alias("person"), "orders", "paid", F.lit(0).alias("seller"),
        F.lit(None).cast(MONEY_SUM).alias("revenue"))
    revenue = m.items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    shops = m.sellers.distinct().join(revenue, "seller_id", "left").select(
        F.col("seller_city").alias("stored"), F.col("seller_state").alias("state"), F.lit(None).alias("person"),
        F.lit(None).alias("orders"), F.lit(None).alias("paid"), F.lit(1).alias("seller"), "revenue")
    places = buyers.unionByName(shops).select(
        city_key(F.col("stored")).alias("city"), state_key(F.col("state")).alias("state"), "stored", "person", "orders",
        "paid", "seller", "revenue")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    # Distinct counts apart from the sums: each is then pre-aggregated in its own tasks.
    sums = places.groupBy("city", "state").agg(
        total("orders").alias("orders"), total("paid").cast(MONEY_SUM).alias("total_payments"),
        total("seller").alias("sellers"), total("revenue").cast(MONEY_SUM).alias("seller_revenue"))
    names = places.groupBy("city", "state").agg(
        F.count_distinct("stored").alias("spellings"), F.count_distinct("person").alias("persons"))
    return null_safe_join(sums, names, ["city", "state"]).select(
        "city", "state", "spellings", "persons", "orders", "total_payments", "sellers", "seller_revenue")


# Reference SQL (DuckDB dialect).

CITY_SUMMARY_SQL = r"""
WITH paid AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
o AS (SELECT customer_id, COUNT(*) AS orders, SUM(paid) AS paid FROM shop_orders LEFT JOIN paid USING (order_id) GROUP BY 1),
i AS (SELECT seller_id, SUM(price) AS revenue FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
places AS (
  SELECT customer_city AS stored, customer_state AS state, customer_unique_id AS person, orders, paid, 0 AS seller, 0 AS revenue
  FROM (SELECT DISTINCT * FROM customers) LEFT JOIN o USING (customer_id)
  UNION ALL
  SELECT seller_city, seller_state, NULL, 0, 0, 1, revenue FROM (SELECT DISTINCT * FROM sellers) LEFT JOIN i USING (seller_id))
SELECT NULLIF(TRIM(REGEXP_REPLACE(LOWER(STRIP_ACCENTS(stored)), '[\s\x{00A0}]+', ' ', 'g')), '') AS city,
  NULLIF(UPPER(TRIM(REGEXP_REPLACE(state, '[\s\x{00A0}]+', ' ', 'g'))), '') AS state_name,
  COUNT(DISTINCT stored), COUNT(DISTINCT person), COALESCE(SUM(orders), 0), COALESCE(SUM(paid), 0), SUM(seller),
  COALESCE(SUM(revenue), 0)
FROM places GROUP BY 1, 2
"""
