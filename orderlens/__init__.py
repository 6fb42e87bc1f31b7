"""orderlens: marketplace order analytics on Spark.

Loads raw order, line, payment, customer, seller, product, review and
geolocation tables into a Parquet star schema, derives delivery features,
checks data quality and computes revenue, funnel, retention, payment and
delivery reports, all as DataFrame functions that run on Spark at any scale.
"""

__version__ = "0.1.0"
