"""Every query that has reference SQL beside its code matches it, on the small
data set and on the copy with NULLs, repeated rows and repeated keys."""

import importlib

import pytest

from mercato.sources.tables import load_marketplace
from tests.oracle import assert_same, duck

MODULES = {
    "mercato.plans.business": [
        "order_statuses", "latest_delivered_customers", "latest_customers_city_flag", "order_item_categories",
        "period_revenue", "customer_sales", "top_sellers", "payment_mix_by_category", "cities_above_average",
        "spend_segments", "order_span", "first_category",
    ],
    "mercato.plans.orders": [
        "order_delivery_metrics", "order_item_rollup", "order_categories", "order_payment_rollup",
        "order_review_rollup", "order_location_match", "order_history", "order_vs_customer_average",
        "repeat_seller_purchase", "state_comparison", "order_business_categories",
    ],
    "mercato.plans.customers": [
        "customer_order_metrics", "purchase_cadence", "customer_value", "customer_product_mix",
        "customer_payment_behavior", "customer_review_behavior", "customer_delivery_experience",
        "customer_seller_affinity", "rfm_scores", "rfm_segments", "acquisition_cohort", "cohort_retention",
        "segment_migration",
    ],
    "mercato.plans.sellers": ["seller_summary", "seller_delivery_delays"],
    "mercato.plans.cities": ["city_summary"],
    "mercato.plans.products": [
        "product_sales", "product_seller_stats", "product_customer_reach", "product_reviews", "product_pricing",
        "product_price_trend", "product_monthly_trends", "product_category_standing", "product_loyalty",
        "product_relative_price", "product_delivery", "category_names_english", "category_monthly_sales",
        "also_bought_products",
    ],
    "mercato.plans.delivery": ["delivery_base", "delivery_labels", "delivery_features", "delivery_feature_encoding"],
    "mercato.plans.profiling": [
        "value_histogram", "null_profile", "category_delivery_means", "correlation_matrix", "target_correlations",
        "delay_shares",
    ],
    "mercato.plans.sentiment": ["review_sentiment_labels", "value_shares", "review_sample", "review_scores_by_delay"],
    "mercato.plans.web": ["latest_page_fetch"],
}

CASES = [(mod, name) for mod, names in MODULES.items() for name in names]


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, request, dataset, module, name):
    base = request.getfixturevalue(dataset)
    mod = importlib.import_module(module)
    df = getattr(mod, name)(load_marketplace(spark, base))
    assert_same(df, duck(base), getattr(mod, name.upper() + "_SQL"))


def test_ingest_report_matches_sql(spark, odd, workdir):
    from mercato.sources import ingest

    report = ingest.ingest_marketplace_tables(spark, odd, workdir)
    assert_same(report, duck(odd), ingest.INGEST_MARKETPLACE_TABLES_SQL)
