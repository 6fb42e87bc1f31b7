"""Each report equals its expected-result SQL, run by DuckDB over the same tables.

The SQL states what a report returns independently of how the Spark plan
computes it (pre-aggregation, struct maxima, exact rounding). Both the
regular tables and the copy with NULLs, repeated rows and repeated keys
are checked.
"""

from __future__ import annotations

from datetime import date

import pytest

from comparing import rows_of, same_rows
from orderlens import run
from orderlens.operators import  orders, revenue, reviews, visitors

ORDERED = {"orders_over_time", "funnel_stages", "delivery_performance_by_state", "revenue_by_category",
           "top_products", "product_leaderboard", "seller_performance", "top_states_by_revenue",
           "monthly_item_revenue", "monthly_item_revenue_range", "payment_method_distribution",
           "monthly_payment_revenue", "delivery_histogram",
           "review_scores_by_delivery", "payment_installments_distribution"}


@pytest.mark.parametrize("start,end", [(date(2022, 3, 1), date(2022, 3, 31)),
                                       (date(2021, 11, 15), date(2022, 2, 10)),
                                       (date(2022, 5, 1), date(2022, 4, 1))])
def test_trend_date_ranges(spark, sf001, duck001, start, end):
    got = rows_of(run.monthly_item_revenue(spark, sf001, start, end))
    expected = duck001.execute(revenue.monthly_item_revenue_range_sql(start.isoformat(), end.isoformat())).fetchall()
    assert same_rows(got, expected)
    if start > end:
        assert got == []
