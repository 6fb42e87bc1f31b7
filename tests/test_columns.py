"""Column expressions against plain-Python versions of the same rules."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.columns import floor_days, mask_id, money_label, round_ratio, share_label


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(0, 10**6)), min_size=1, max_size=40))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
        else:
            q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert value == float(q if n >= 0 else -q)


def test_round_ratio_of_money_cents(spark):
    # 1.005 / 1 is a tie in decimal that binary floating point would round down.
    df = spark.createDataFrame([(Decimal("1.005"), 1), (Decimal("-2.675"), 1), (Decimal("10.00"), 3)],
                               "v decimal(18,3), d long")
    got = [r[0] for r in df.select(round_ratio("v", "d", numerator_scale=3)).collect()]
    assert got == [1.01, -2.68, 3.33]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-10 * 86_400_000_000, 10 * 86_400_000_000), min_size=1, max_size=40))
def test_floor_days_matches_python_floor_division(spark, offsets):
    start = datetime(2021, 3, 14, 1, 30)
    rows = [(start, start + timedelta(microseconds=o)) for o in offsets]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floor_days("a", "b")).collect()]
    assert got == [o // 86_400_000_000 for o in offsets]


def test_labels(spark):
    df = spark.createDataFrame([("abc", 1234.5, 74.1234), ("abcdefgh", None, 3.0), ("x1234", 0.0, 3.04)],
                               "id string, money double, share double")
    got = [tuple(r) for r in df.select(mask_id("id"), money_label("money"), share_label("share")).collect()]
    assert got == [("***abc", "R$ 1,234.50", "74.1%"), ("***efgh", None, ""), ("***1234", "R$ 0.00", "3.0%")]
