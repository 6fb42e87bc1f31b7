"""The load job and the batches built on the warehouse, end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import plan_text
from orderlens import run
from orderlens.operators import orders, quality
from orderlens.plans import etl, reports, validation
from orderlens.schemas import RAW_TABLES
from orderlens.session import fresh_dir
from orderlens.sources.raw import MarketData
from orderlens.sources.warehouse import TableNotPublishedError, Warehouse, path_exists


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    root = fresh_dir(spark, "warehouse-test")
    counts = {r["table_name"]: r["row_count"] for r in etl.etl_run(spark, sf0001, root).collect()}
    return root, counts


def test_load_writes_star_schema(spark, sf0001, loaded):
    root, counts = loaded
    data = MarketData(spark, sf0001)
    wh = Warehouse(spark, root)
    assert set(counts) == set(etl.STAR_TABLES)
    for spec in RAW_TABLES:
        if spec.stored in ("orders_fact", "products_dim") or not spec.stored:
            continue
        assert same(wh.read(spec.stored), data.table(spec.key)), spec.stored
        assert counts[spec.stored] == data.table(spec.key).count()
    assert same(wh.read("orders_fact"), orders.order_features(data.orders))
    assert same(wh.read("products_dim"), orders.category_translation(data.products, data.categories))


def test_stopped_write_is_never_published_and_rerun_recovers(spark, sf0001):
    root = fresh_dir(spark, "warehouse-stop")
    etl.etl_run(spark, sf0001, root, tables=etl.STAR_TABLES[:2])
    wh = Warehouse(spark, root)
    lines = MarketData(spark, sf0001).order_items
    failing = lines.repartition(3).withColumn(
        "_stop", F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception):
        wh.write("order_items_fact", failing)
    assert not wh.has("order_items_fact")
    with pytest.raises(TableNotPublishedError):
        wh.read("order_items_fact")
    first = {r["table_name"]: r["row_count"] for r in etl.etl_run(spark, sf0001, root).collect()}
    clean_root = fresh_dir(spark, "warehouse-clean")
    clean = {r["table_name"]: r["row_count"] for r in etl.etl_run(spark, sf0001, clean_root).collect()}
    assert first == clean
    for name in etl.STAR_TABLES:
        assert same(wh.read(name), Warehouse(spark, clean_root).read(name)), name


def test_validated_flow_equals_its_two_checks(spark, sf0001):
    findings = run.validated_etl(spark, sf0001)
    data = MarketData(spark, sf0001)
    tables = {"orders_fact": orders.order_features(data.orders), "customers_dim": data.customers,
              "sellers_dim": data.sellers}
    expected = quality.table_validation(tables).unionByName(
        quality.transform_validation(spark, orders.orders_transformed(data.orders, data.payments)))
    assert same(findings, expected)


def test_failing_check_becomes_error_finding(spark):
    broken = spark.createDataFrame([(1,)], "x int").select(F.raise_error(F.lit("boom")).alias("x"))
    out = validation._run_check(spark, "t", "some_check", lambda: broken).collect()
    assert [(r["table_name"], r["check_name"], r["status"]) for r in out] == [("t", "some_check", "error")]


def test_eda_batch_tables_equal_analyses(spark, sf0001, loaded):
    root, _ = loaded
    counts = {r["analysis"]: r["row_count"] for r in reports.eda_batch(spark, root).collect()}
    assert len(counts) == 10
    assert counts["revenue_by_category_top15"] <= 15
    wh = Warehouse(spark, root)
    assert same(wh.read("delivery_histogram"), run.delivery_histogram(spark, sf0001))
    assert same(wh.read("revenue_by_category_top15"), run.revenue_by_category(spark, sf0001, k=15))
    assert same(wh.read("funnel_stages"), run.funnel_stages(spark, sf0001))


def test_dashboard_snapshot_panels(spark, sf0001, loaded):
    root, _ = loaded
    counts = {r["panel"]: r["row_count"] for r in reports.dashboard_snapshot(spark, sf0001, root).collect()}
    assert len(counts) == 11
    wh = Warehouse(spark, root)
    assert same(wh.read("seller_performance"), run.seller_performance(spark, sf0001))
    assert same(wh.read("product_leaderboard"), run.product_leaderboard(spark, sf0001))


def test_csv_reload_and_absent_export(spark, loaded):
    root, counts = loaded
    got = {r["table_name"]: r["row_count"] for r in etl.csv_reload(spark, f"{root}/_exports", root).collect()}
    assert got == {"orders": counts["orders_fact"], "customers": counts["customers_dim"]}
    wh = Warehouse(spark, root)
    assert same(wh.read("orders"), wh.read("orders_fact"))
    with pytest.raises(FileNotFoundError):
        etl.csv_reload(spark, fresh_dir(spark, "no-exports"), fresh_dir(spark, "untouched"))


def test_products_dim_load_renames_translation(spark, sf0001):
    got = run.products_dim_load(spark, sf0001)
    expected = run.category_translation(spark, sf0001).withColumnRenamed("product_category_name_english", "product_category_name_translation")
    assert got.columns == expected.columns and len(got.columns) == 10 and same(got, expected)


@pytest.mark.parametrize("args,sql", [({"start": "2022-01-01"}, None), ({}, "SELECT no_such_column FROM orders_fact")])
def test_a_report_that_cannot_run_writes_nothing(spark, sf0001, args, sql):
    root = fresh_dir(spark, "warehouse-untouched")
    with pytest.raises(Exception):
        run.sql_report_parameters(spark, sf0001, root, sql or reports.MONTHLY_REVENUE_REPORT_SQL, args=args)
    assert not path_exists(spark, root)


def test_orders_fact_by_month_reads_back_and_prunes(spark, sf0001):
    root = fresh_dir(spark, "warehouse-months")
    counts = etl.orders_fact_by_month(spark, sf0001, root).collect()
    stored = Warehouse(spark, root).read("orders_fact", partition_columns=True)
    fact = orders.order_features(MarketData(spark, sf0001).orders)
    assert same(Warehouse(spark, root).read("orders_fact"), fact)
    assert sum(r["row_count"] for r in counts) == fact.count()
    plan = plan_text(stored.filter(F.col("order_month") == "2022-03"))
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_sql_report_export_default_is_funnel(spark, sf0001):
    got = run.sql_report_export(spark, sf0001)
    assert same(got, run.conversion_funnel(spark, sf0001))


def test_warehouse_roundtrip(spark, sf0001):
    got = run.warehouse_roundtrip(spark, sf0001)
    lines = MarketData(spark, sf0001).order_items.select("order_id", "price", "freight_value")
    assert got.schema == lines.schema
    assert same(got, lines)
