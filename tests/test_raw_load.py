"""Reading the raw tables: declared types, pass-through columns, and clear failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import run
from orderlens.plans import etl
from orderlens.schemas import RAW_TABLES
from orderlens.session import fresh_dir
from orderlens.sources.raw import MissingTableError, load_raw_dataset, read_raw_table
from orderlens.sources.warehouse import Warehouse


def _copy_tables(spark, src: str, dst: str, skip: str | None = None, drop: tuple[str, str] | None = None,
                 extra: str | None = None) -> None:
    for spec in RAW_TABLES:
        if spec.raw == skip:
            continue
        df = spark.read.parquet(f"{src}/{spec.raw}.parquet")
        if drop and drop[0] == spec.raw:
            df = df.drop(drop[1])
        if extra == spec.raw:
            df = df.withColumn("note", F.lit("kept"))
        df.write.parquet(f"{dst}/{spec.raw}.parquet")


def test_counts_every_table(spark, sf0001):
    got = {r["table_name"]: r["row_count"] for r in run.raw_dataset_load(spark, sf0001).collect()}
    assert got == {spec.raw: spark.read.parquet(f"{sf0001}/{spec.raw}.parquet").count() for spec in RAW_TABLES}


def test_absent_table_fails_naming_it_before_any_write(spark, sf0001):
    root = fresh_dir(spark, "raw-missing")
    _copy_tables(spark, sf0001, root, skip="order_payments")
    with pytest.raises(MissingTableError, match="order_payments"):
        load_raw_dataset(spark, root)
    warehouse = fresh_dir(spark, "warehouse-untouched")
    with pytest.raises(MissingTableError, match="order_payments"):
        etl.etl_run(spark, root, warehouse)
    assert not any(Warehouse(spark, warehouse).has(name) for name in etl.STAR_TABLES)


def test_missing_declared_column_fails_naming_it(spark, sf0001):
    root = fresh_dir(spark, "raw-column")
    _copy_tables(spark, sf0001, root, drop=("order_lines", "freight_value"))
    with pytest.raises(MissingTableError, match="freight_value"):
        load_raw_dataset(spark, root)


def test_undeclared_columns_pass_through(spark, sf0001):
    root = fresh_dir(spark, "raw-extra")
    _copy_tables(spark, sf0001, root, extra="shop_sellers")
    sellers = read_raw_table(spark, root, "shop_sellers")
    assert sellers.columns[-1] == "note"
    assert {r["note"] for r in sellers.select("note").distinct().collect()} == {"kept"}
