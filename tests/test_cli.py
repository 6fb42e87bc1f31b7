"""The command line runs an analysis and writes or prints it."""

from __future__ import annotations

from orderlens.__main__ import available, main
from orderlens.session import fresh_dir


def test_lists_every_analysis(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ["revenue_by_category", "etl_run", "orders_over_time", "validated_etl"]:
        assert name in listed
    assert "revenue_by_category" in available()


def test_writes_result(spark, sf0001):
    out = fresh_dir(spark, "cli-out")
    assert main(["revenue_by_category", "--raw", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category", "total_revenue"]
