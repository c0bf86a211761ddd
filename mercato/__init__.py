"""mercato: marketplace analytics as Spark DataFrame jobs.

Business questions, per-customer/order/product summary tables, review
sentiment models, delivery-time models, stored-page extraction and
streaming counters, all expressed with the DataFrame API so that Catalyst
plans them and the work partitions across a cluster.
"""

__version__ = "0.1.0"
