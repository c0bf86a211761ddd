"""Runnable jobs: each takes ``(spark, base)`` where ``base`` is the folder
holding the tables as ``<name>.parquet``, and returns the result DataFrame.

Jobs that store something (summary tables, models, CSV folders, ingest
output) keep it in a fixed place under ``spark.checkpoint.dir``, where a new
run replaces what the last one stored for the same ``base``; the
functions in ``mercato.plans`` take explicit targets instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import approx as _approx
from mercato.plans import business
from mercato.plans import cities as _cities
from mercato.plans import customers as _customers
from mercato.plans import delivery as _delivery
from mercato.plans import orders as _orders
from mercato.plans import products as _products
from mercato.plans import profiling as _profiling
from mercato.plans import sentiment as _sentiment
from mercato.plans import sellers as _sellers
from mercato.plans import web as _web
from mercato.session import table_path_of
from mercato.sources import ingest as _ingest
from mercato.sources.tables import Marketplace, load_marketplace

Job = Callable[[SparkSession, str], DataFrame]


def on_tables(fn: Callable[[Marketplace], DataFrame]) -> Job:
    """Turn a plan over a :class:`Marketplace` into a job over a folder."""

    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(load_marketplace(spark, base))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def with_models(fn: Callable[..., DataFrame], name: str) -> Job:
    """Like :func:`on_tables`, for a plan that keeps fitted models: they lie under the checkpoint root as ``name``."""

    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(load_marketplace(spark, base), models=table_path_of(spark, base, name))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


order_statuses = on_tables(business.order_statuses)
latest_delivered_customers = on_tables(business.latest_delivered_customers)
latest_customers_city_flag = on_tables(business.latest_customers_city_flag)
order_item_categories = on_tables(business.order_item_categories)
period_revenue = on_tables(business.period_revenue)
customer_sales = on_tables(business.customer_sales)
top_sellers = on_tables(business.top_sellers)
payment_mix_by_category = on_tables(business.payment_mix_by_category)
cities_above_average = on_tables(business.cities_above_average)
spend_segments = on_tables(business.spend_segments)
order_span = on_tables(business.order_span)
first_category = on_tables(business.first_category)


order_delivery_metrics = on_tables(_orders.order_delivery_metrics)
order_item_rollup = on_tables(_orders.order_item_rollup)
order_categories = on_tables(_orders.order_categories)
order_payment_rollup = on_tables(_orders.order_payment_rollup)
order_review_rollup = on_tables(_orders.order_review_rollup)
order_location_match = on_tables(_orders.order_location_match)
order_history = on_tables(_orders.order_history)
order_vs_customer_average = on_tables(_orders.order_vs_customer_average)
repeat_seller_purchase = on_tables(_orders.repeat_seller_purchase)
state_comparison = on_tables(_orders.state_comparison)
order_business_categories = on_tables(_orders.order_business_categories)


customer_order_metrics = on_tables(_customers.customer_order_metrics)
purchase_cadence = on_tables(_customers.purchase_cadence)
customer_value = on_tables(_customers.customer_value)
customer_product_mix = on_tables(_customers.customer_product_mix)
customer_payment_behavior = on_tables(_customers.customer_payment_behavior)
customer_review_behavior = on_tables(_customers.customer_review_behavior)
customer_delivery_experience = on_tables(_customers.customer_delivery_experience)
customer_seller_affinity = on_tables(_customers.customer_seller_affinity)
rfm_scores = on_tables(_customers.rfm_scores)
rfm_segments = on_tables(_customers.rfm_segments)
acquisition_cohort = on_tables(_customers.acquisition_cohort)


product_sales = on_tables(_products.product_sales)
product_seller_stats = on_tables(_products.product_seller_stats)
product_customer_reach = on_tables(_products.product_customer_reach)
product_reviews = on_tables(_products.product_reviews)
product_pricing = on_tables(_products.product_pricing)
product_price_trend = on_tables(_products.product_price_trend)
product_monthly_trends = on_tables(_products.product_monthly_trends)
product_category_standing = on_tables(_products.product_category_standing)
product_loyalty = on_tables(_products.product_loyalty)
product_relative_price = on_tables(_products.product_relative_price)
product_delivery = on_tables(_products.product_delivery)
category_names_english = on_tables(_products.category_names_english)


def build_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the customer summary under the checkpoint root,
    replacing the previous one; returns the stored table."""
    return _customers.build_customer_summary(
        load_marketplace(spark, base), table_path_of(spark, base, "customer_summary")
    )


def build_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the order summary; returns the stored table."""
    return _orders.build_order_summary(load_marketplace(spark, base), table_path_of(spark, base, "order_summary"))


def build_product_summary(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the product summary; returns the stored table."""
    return _products.build_product_summary(
        load_marketplace(spark, base), table_path_of(spark, base, "product_summary")
    )


delivery_base = on_tables(_delivery.delivery_base)
delivery_labels = on_tables(_delivery.delivery_labels)
delivery_features = on_tables(_delivery.delivery_features)
delivery_feature_encoding = on_tables(_delivery.delivery_feature_encoding)
linear_delivery_model = on_tables(_delivery.linear_delivery_model)
forest_delivery_model = with_models(_delivery.forest_delivery_model, "delivery_models")
knn_delivery_estimate = on_tables(_delivery.knn_delivery_estimate)
approx_knn_delivery_estimate = on_tables(_delivery.approx_knn_delivery_estimate)
regression_metrics = with_models(_delivery.regression_metrics, "delivery_models")
compare_regressors = with_models(_delivery.compare_regressors, "delivery_models")
actual_vs_predicted_grid = with_models(_delivery.actual_vs_predicted_grid, "delivery_models")


train_delivery_time = with_models(_delivery.train_delivery_time, "delivery_models")
predict_delivery_time = with_models(_delivery.predict_delivery_time, "delivery_models")


null_profile = on_tables(_profiling.null_profile)
value_histogram = on_tables(_profiling.value_histogram)
correlation_matrix = on_tables(_profiling.correlation_matrix)
target_correlations = on_tables(_profiling.target_correlations)
category_delivery_means = on_tables(_profiling.category_delivery_means)
approx_product_top_seller = on_tables(_approx.approx_product_top_seller)
approx_distinct_buyers_by_state = on_tables(_approx.approx_distinct_buyers_by_state)
approx_delivery_time_quantiles = on_tables(_approx.approx_delivery_time_quantiles)


review_sentiment_labels = on_tables(_sentiment.review_sentiment_labels)
preprocess_review_text = on_tables(_sentiment.preprocess_review_text)
review_train_test_split = on_tables(_sentiment.review_train_test_split)
review_vocabulary = on_tables(_sentiment.review_vocabulary)
top_term_matrix = on_tables(_sentiment.top_term_matrix)
review_tfidf = on_tables(_sentiment.review_tfidf)
naive_bayes_sentiment = on_tables(_sentiment.naive_bayes_sentiment)
logistic_sentiment = with_models(_sentiment.logistic_sentiment, "sentiment_models")
forest_sentiment = with_models(_sentiment.forest_sentiment, "sentiment_models")
classification_report = on_tables(_sentiment.classification_report)
confusion_matrix = on_tables(_sentiment.confusion_matrix)
largest_coefficients = with_models(_sentiment.largest_coefficients, "sentiment_models")
top_coefficients = with_models(_sentiment.top_coefficients, "sentiment_models")
forest_importances = with_models(_sentiment.forest_importances, "sentiment_models")
compare_classifiers = with_models(_sentiment.compare_classifiers, "sentiment_models")
negative_review_terms = on_tables(_sentiment.negative_review_terms)
review_sample = on_tables(_sentiment.review_sample)
value_shares = on_tables(_sentiment.value_shares)


train_review_sentiment = with_models(_sentiment.train_review_sentiment, "sentiment_models")
predict_sentiment = with_models(_sentiment.predict_sentiment, "sentiment_models")


latest_page_fetch = on_tables(_web.latest_page_fetch)
extract_page_elements = on_tables(_web.extract_page_elements)
extract_links = on_tables(_web.extract_links)
search_results = on_tables(_web.search_results)
ranked_list = on_tables(_web.ranked_list)
extract_products = on_tables(_web.extract_products)
brand_index = on_tables(_web.brand_index)
scrape_brand_catalog = on_tables(_web.scrape_brand_catalog)
brand_summary = on_tables(_web.brand_summary)


def export_brand_catalog_csv(spark: SparkSession, base: str) -> DataFrame:
    """Scrape the catalogue and write it as CSV folders under the checkpoint root."""
    m = load_marketplace(spark, base)
    return _web.export_brand_catalog_csv(_web.scrape_brand_catalog(m), table_path_of(spark, base, "brand_catalog_csv"))


def ingest_marketplace_tables(spark: SparkSession, base: str) -> DataFrame:
    """Validate and load the marketplace tables of ``base`` under the checkpoint root; returns the load report."""
    return _ingest.ingest_marketplace_tables(spark, base, table_path_of(spark, base, "ingest"))


seller_summary = on_tables(_sellers.seller_summary)
cohort_retention = on_tables(_customers.cohort_retention)
category_monthly_sales = on_tables(_products.category_monthly_sales)
seller_delivery_delays = on_tables(_sellers.seller_delivery_delays)
segment_migration = on_tables(_customers.segment_migration)
also_bought_products = on_tables(_products.also_bought_products)
city_summary = on_tables(_cities.city_summary)
delay_shares = on_tables(_profiling.delay_shares)
review_scores_by_delay = on_tables(_sentiment.review_scores_by_delay)
term_weight_ranking = with_models(_sentiment.term_weight_ranking, "sentiment_models")
crawl_queue = on_tables(_web.crawl_queue)
catalog_gaps = on_tables(_web.catalog_gaps)
