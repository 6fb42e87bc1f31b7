"""Physical plans have the shape the reports are written for."""

from __future__ import annotations

import re

import pytest

from comparing import plan_text
from orderlens import run

BATCH_REPORTS = [
    "orders_over_time", "customer_retention", "conversion_funnel", "funnel_stages", "average_order_value",
    "average_paid_order_value", "repeat_purchase_rate", "repeat_purchase_rate_known", "person_repeat_rate",
    "monthly_payment_revenue", "delivery_metrics", "delivery_summary", "delivery_performance_by_state",
    "late_delivery_distribution", "kpi_cards", "approx_distinct_customers_by_month", "revenue_by_category",
    "top_products", "product_leaderboard", "category_monthly_revenue", "seller_performance",
    "seller_monthly_revenue", "seller_state_flows", "top_states_by_revenue", "monthly_item_revenue",
    "monthly_state_kpis", "payment_method_distribution", "payment_method_share", "order_value_reconciliation",
    "summary_stats", "approx_delivery_percentiles", "approx_median_delivery_days", "flag_distributions",
    "missing_values", "duplicate_rows", "table_profile", "table_preview", "seller_delivery_performance",
    "review_scores_by_delivery", "payment_installments_distribution",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_and_no_cross_join(spark, sf0001, name):
    plan = plan_text(getattr(run, name)(spark, sf0001), "simple")
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan), name
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan), name


@pytest.mark.parametrize("name", ["revenue_by_category", "top_products", "seller_performance",
                                  "top_states_by_revenue", "table_preview"])
def test_top_k_is_a_partial_merge_not_a_full_sort(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(run, name)(spark, sf0001), "simple")


def test_line_scan_reads_only_needed_columns_with_pushed_filter(spark, sf0001):
    plan = plan_text(run.revenue_by_category(spark, sf0001), "simple")
    scan = next(line for line in plan.splitlines() if "order_lines" in line and "FileScan" in line)
    assert "ReadSchema: struct<product_id:string,price:decimal(18,2),freight_value:decimal(18,2)>" in scan
    assert "PushedFilters: [IsNotNull(product_id)]" in scan


def test_current_row_combines_map_side(spark, sf0001):
    plan = plan_text(run.conversion_funnel(spark, sf0001), "simple")
    assert "partial_max(struct(" in plan


def test_order_reports_read_few_columns_and_no_payments(spark, sf0001):
    plan = plan_text(run.orders_over_time(spark, sf0001), "simple")
    assert "order_payments" not in plan and "customer_id" not in plan and "order_status" not in plan
    assert "order_status" not in plan_text(run.customer_retention(spark, sf0001), "simple")


def test_lines_are_aggregated_before_the_product_join(spark, sf0001):
    plan = plan_text(run.revenue_by_category(spark, sf0001), "simple")
    lines = plan.splitlines()
    join = min(i for i, line in enumerate(lines) if "Join" in line)
    assert any("partial_sum((price" in line for line in lines[join:])


def test_reconciliation_shuffles_once(spark, sf0001):
    plan = plan_text(run.order_value_reconciliation(spark, sf0001), "simple")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Join" not in plan
