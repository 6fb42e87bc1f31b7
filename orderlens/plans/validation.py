"""The orchestrated load-and-validate flow.

Runs the load job, then the table checks on the tables it just wrote, then
the derived-feature checks on the per-order table built from them. Findings
never stop the flow: a check that itself fails becomes a finding with status
``error`` and the flow carries on.

Each check's findings are tiny (a row per column or flag value). They are
materialised one check at a time with a reliable ``checkpoint()`` into the
session's shared checkpoint folder, which both surfaces a failing check at
the point it runs and cuts the lineage of the final union.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality
from orderlens.plans.etl import build_orders_transformed, etl_run
from orderlens.session import fresh_dir, work_root
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger("orderlens.validation")


def _error_finding(spark: SparkSession, table: str, check: str, exc: Exception) -> DataFrame:
    log.error("check %s on %s failed: %s", check, table, exc)
    return spark.createDataFrame([(table, check, None, None, "error")], quality.FINDINGS_SCHEMA)


def _run_check(spark: SparkSession, table: str, check: str, build) -> DataFrame:
    """Evaluate one check now; a failure becomes an error finding."""
    try:
        return build().checkpoint(eager=True)
    except Exception as exc:  # a failing check is reported, never raised
        return _error_finding(spark, table, check, exc)


def validate_tables(spark: SparkSession, warehouse_root: str) -> list[DataFrame]:
    """Missing-value and duplicate-key findings for the stored orders, customers and sellers."""
    wh = Warehouse(spark, warehouse_root)
    out = []
    for name, key in quality.VALIDATED_TABLES:
        out.append(_run_check(spark, name, "missing_values",
                              lambda n=name: quality.missing_value_findings(wh.read(n), n)))
        out.append(_run_check(spark, name, "duplicate_rows",
                              lambda n=name, k=key: quality.duplicate_key_findings(wh.read(n), n, k)))
    return out


def validate_transformed(spark: SparkSession, warehouse_root: str) -> list[DataFrame]:
    """Required-column, flag, rule and summary findings on the stored per-order table."""
    return [_run_check(spark, "orders_transformed", "transform_validation",
                       lambda: quality.transform_validation(spark, build_orders_transformed(spark, warehouse_root)))]


def validated_etl(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load, then check the stored tables, then check the derived features; return all findings."""
    work_root(spark)
    warehouse_root = warehouse_root or fresh_dir(spark, "warehouse")
    etl_run(spark, raw_root, warehouse_root)
    parts = validate_tables(spark, warehouse_root) + validate_transformed(spark, warehouse_root)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
