"""Profiles and sketches against exact computations on the stored tables."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from mercato.plans import approx
from mercato.sources.tables import load_marketplace, table_path


def test_distinct_buyers_within_five_percent(spark, sf001):
    m = load_marketplace(spark, sf001)
    got = {r["customer_state"]: r["buyers"] for r in approx.approx_distinct_buyers_by_state(m).collect()}
    exact = pd.merge(pq.read_table(table_path(sf001, "shop_orders")).to_pandas(),
                     pq.read_table(table_path(sf001, "customers")).to_pandas(), on="customer_id")
    want = exact.groupby("customer_state", dropna=False)["customer_unique_id"].nunique()
    for state, n in want.items():
        key = None if isinstance(state, float) and math.isnan(state) else state
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    m = load_marketplace(spark, sf001)
    orders = pq.read_table(table_path(sf001, "shop_orders")).to_pandas()
    cust = pq.read_table(table_path(sf001, "customers")).to_pandas()
    j = orders.merge(cust, on="customer_id")
    j = j[j.order_delivered_customer_date.notna() & j.customer_state.notna()]
    j["d"] = (j.order_delivered_customer_date - j.order_purchase_timestamp).dt.total_seconds() / 86400
    for r in approx.approx_delivery_time_quantiles(m).collect():
        vals = j[j.customer_state == r["customer_state"]]["d"].values
        assert r["order_count"] == len(vals)
        for p, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert abs((vals <= v).sum() - math.ceil(p * len(vals))) <= max(1, 0.01 * len(vals))


def test_top_seller_sketch_is_exact_here(spark, sf001):
    from mercato.plans.products import product_seller_stats

    m = load_marketplace(spark, sf001)
    exact = {r["product_id"]: (r["top_seller_id"], r["top_seller_units"])
             for r in product_seller_stats(m).collect() if r["top_seller_id"] is not None}
    got = {r["product_id"]: (r["top_seller_id"], r["top_seller_units"]) for r in approx.approx_product_top_seller(m).collect()}
    assert set(got) == set(exact)
    for pid, (sid, units) in got.items():
        assert units == exact[pid][1]
