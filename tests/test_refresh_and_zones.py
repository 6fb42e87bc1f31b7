"""Refreshing a warehouse, changed raw files, CSV input, and sessions in other time zones."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import run
from orderlens.operators import revenue
from orderlens.plans import etl, reports
from orderlens.schemas import RAW_TABLES
from orderlens.session import fresh_dir
from orderlens.sources.raw import MissingTableError, raw_path, read_raw_table
from orderlens.sources.warehouse import Warehouse


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def copy_tables(spark, source: str, **changed) -> str:
    folder = fresh_dir(spark, "raw")
    for spec in RAW_TABLES:
        changed.get(spec.raw, read_raw_table(spark, source, spec.raw)).write.parquet(raw_path(folder, spec.raw))
    return folder


def test_refresh_equals_a_clean_load(spark, sf0001):
    fewer = copy_tables(spark, sf0001, market_orders=read_raw_table(spark, sf0001, "market_orders").orderBy("order_id").limit(100))
    used, clean = fresh_dir(spark, "used"), fresh_dir(spark, "clean")
    etl.etl_run(spark, sf0001, used)
    etl.ensure_orders_transformed(spark, used)
    for warehouse in (used, clean):
        etl.etl_run(spark, fewer, warehouse)
    funnels = [reports.sql_report_export(spark, warehouse).collect() for warehouse in (used, clean)]
    assert funnels[0] == funnels[1] == run.conversion_funnel(spark, fewer).collect()


def test_a_file_replaced_by_one_without_a_column_fails(spark, sf0001):
    folder = fresh_dir(spark, "raw")
    sellers = read_raw_table(spark, sf0001, "shop_sellers")
    sellers.write.parquet(raw_path(folder, "shop_sellers"))
    assert read_raw_table(spark, folder, "shop_sellers").count() == sellers.count()
    sellers.drop("seller_state").write.mode("overwrite").parquet(raw_path(folder, "shop_sellers"))
    with pytest.raises(MissingTableError, match="seller_state"):
        read_raw_table(spark, folder, "shop_sellers")


def test_control_characters_and_line_breaks_survive_csv(spark, sf0001):
    # Made up: city names that no real table should have.
    customers = read_raw_table(spark, sf0001, "shop_customers").limit(2).withColumn("customer_city", F.lit("sao\npaulo, \"x\" \u0001"))
    control = customers.limit(1).withColumn("customer_city", F.lit("\u0001"))
    warehouse = fresh_dir(spark, "warehouse")
    etl.etl_run(spark, copy_tables(spark, sf0001, shop_customers=customers.unionByName(control)), warehouse)
    etl.csv_reload(spark, f"{warehouse}/_exports", warehouse)
    cities = [r.customer_city for r in Warehouse(spark, warehouse).read("customers").collect()]
    assert sorted(cities) == ["\u0001", "sao\npaulo, \"x\" \u0001", "sao\npaulo, \"x\" \u0001"]


def test_report_parameters_are_only_values(spark, sf0001):
    warehouse = fresh_dir(spark, "warehouse")
    etl.etl_run(spark, sf0001, warehouse)
    sql = "SELECT count(*) AS n FROM orders_transformed WHERE order_id = :id OR order_purchase_timestamp < :day"
    found = reports.sql_report_export(spark, warehouse, sql, "hostile", args={"id": "' OR 1=1; --", "day": date(1999, 1, 1)})
    assert found.first().n == 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        reports.sql_report_export(spark, warehouse, sql, "unbound", args={"id": "x"})
    assert run.sql_report_parameters(spark, sf0001).count() > 0


def test_flows_with_a_dominant_customer_and_missing_ids(spark):
    lines = spark.createDataFrame([(f"o{n}", f"s{n % 3}", Decimal(1), Decimal(1)) for n in range(90)] + [("o1", "s0", Decimal(1), None)],
                                  "order_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)")
    sellers = spark.createDataFrame([("s0", "SP"), ("s1", "SP")], "seller_id string, seller_state string")
    orders = spark.createDataFrame([(f"o{n}", "busy" if n < 60 else None) for n in range(80)], "order_id string, customer_id string")
    customers = spark.createDataFrame([("busy", "RJ"), ("busy", "RJ")], "customer_id string, customer_state string")
    found = {(r.seller_state, r.customer_state): (r.lines, r.orders, r.item_revenue) for r in revenue.seller_state_flows(lines, sellers, orders, customers).collect()}
    assert found == {("SP", "RJ"): (41, 40, 80.0), ("SP", None): (20, 20, 40.0), (None, "RJ"): (20, 20, 40.0), (None, None): (10, 10, 20.0)}
