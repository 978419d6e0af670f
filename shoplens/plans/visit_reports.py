"""Visit and order jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import ads, visits
from shoplens.sources import tables as src


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with its length and what happened in it."""
    return visits.session_facts(src.actions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors go from each page."""
    return visits.page_transitions(src.actions(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who clicked, then ordered, then paid for each product."""
    return visits.product_funnel(src.actions(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Products to show beside each product in the shop."""
    return visits.related_products(src.actions(spark, data_dir), k)


def search_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors search for, and how often a click or an order follows."""
    return visits.search_keyword_report(src.actions(spark, data_dir))


def ad_order_attribution(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Ads compared by the orders that followed a click on them."""
    return visits.ad_order_attribution(
        ads.parse_records(src.ad_records(spark, data_dir)), src.actions(spark, data_dir), window_hours)
