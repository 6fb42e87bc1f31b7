"""Data-quality checks and table profiling.

Checks never raise on what they find: each returns findings as rows. A
table-level check reads its table once, with a single aggregate that
combines map-side; the findings are built from that one-row result with
array and ``explode`` expressions, so there is no second scan and nothing is
collected.

Findings tables share the columns ``table_name, check_name, column_name,
value, status``; status is ``ok``, ``warning`` or ``error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.frames import sort_bounded
from orderlens.operators.kpis import delivery_summary
from orderlens.schemas import FEATURE_COLUMNS

FINDINGS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

FLAG_COLUMNS = ["approved_flag", "delivered_flag", "late_delivery_flag"]


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _status(value: Column, bad: str = "warning") -> Column:
    return F.when(value > 0, F.lit(bad)).otherwise(F.lit("ok"))


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count per column holding any (NaN counts as NULL), or one all-clear row.

    Columns: ``table_name, column_name, missing, status``.
    """
    counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                        for i, c in enumerate(df.columns)])
    present = F.filter(entries, lambda e: e["missing"] > 0)
    clear = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                             F.lit(0).cast("bigint").alias("missing")))
    chosen = F.when(F.size(present) > 0, present).otherwise(clear)
    return (counts.select(F.explode(chosen).alias("_e"))
            .select(F.lit(table_name).alias("table_name"), F.col("_e.column_name").alias("column_name"),
                    F.col("_e.missing").alias("missing"), _status(F.col("_e.missing")).alias("status")))


def duplicate_rows(df: DataFrame, table_name: str, keys: list[str] | None = None) -> DataFrame:
    """Rows beyond the first per key tuple (whole row by default); NULLs compare equal.

    One grouped count by the key (combined map-side, so a hot key costs one
    row per task), then one global sum.
    """
    cols = list(keys) if keys else list(df.columns)
    label = ",".join(keys) if keys else "*"
    extra = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates")))
    return extra.select(F.lit(table_name).alias("table_name"), F.lit(label).alias("key_columns"),
                        "duplicates", _status(F.col("duplicates")).alias("status"))


def absent_columns(df: DataFrame, required: list[str] | None = None) -> list[str]:
    """Required derived columns missing from ``df`` (schema only; no rows read)."""
    return [c for c in (required or FEATURE_COLUMNS) if c not in df.columns]


def required_columns(spark: SparkSession, df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """One error row per absent required column, or one ok row with a NULL name."""
    missing = absent_columns(df, required)
    rows = [(c, "error") for c in missing] or [(None, "ok")]
    return spark.createDataFrame(rows, "column_name string, status string")


def flag_distributions(ot: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Orders per value (0, 1 or NULL) of each flag present; one pass over the table."""
    flags = [f for f in (flags or FLAG_COLUMNS) if f in ot.columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("value"))
                                for f in flags]))
    return (ot.select(pairs.alias("_p"))
            .groupBy(F.col("_p.flag").alias("flag"), F.col("_p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .transform(sort_bounded, "flag", F.col("count").desc(), F.col("value").asc_nulls_first()))


def late_requires_delivered(ot: DataFrame) -> DataFrame:
    """Orders flagged late but not delivered; a rule violation when above zero."""
    bad = F.count_if((F.col("late_delivery_flag") == 1) & (F.col("delivered_flag") == 0))
    return ot.agg(bad.alias("violations")).select("violations", _status(F.col("violations")).alias("status"))


def undelivered_orders(orders: DataFrame) -> DataFrame:
    """Order rows without a customer-delivery time (status text not consulted)."""
    return (orders.agg(F.count_if(F.col("order_delivered_customer_date").isNull()).alias("undelivered"))
            .select("undelivered", _status(F.col("undelivered")).alias("status")))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Each column's position, name, SQL type and non-NULL count, with the row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"_c{i}").alias("non_null"))
                        for i, f in enumerate(df.schema.fields)])
    return (counts.select("_rows", F.explode(entries).alias("_e"))
            .select(F.lit(table_name).alias("table_name"), F.col("_e.position").alias("position"),
                    F.col("_e.column_name").alias("column_name"), F.col("_e.data_type").alias("data_type"),
                    F.col("_e.non_null").alias("non_null"), F.col("_rows").alias("row_count"))
            .sortWithinPartitions("position"))


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows sorted by every column ascending, NULL first, numbered from 1.

    Planned as a per-partition top-n merge; the numbering window then spans
    at most ``n`` rows.
    """
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("row_number", *df.columns).sortWithinPartitions("row_number")


# --------------------------------------------------------------------------
# Findings reports
# --------------------------------------------------------------------------

def missing_value_findings(df: DataFrame, table_name: str) -> DataFrame:
    return missing_values(df, table_name).select(
        "table_name", F.lit("missing_values").alias("check_name"), "column_name",
        F.col("missing").cast("double").alias("value"), "status")


def duplicate_key_findings(df: DataFrame, table_name: str, key: str) -> DataFrame:
    return duplicate_rows(df, table_name, [key]).select(
        "table_name", F.lit("duplicate_rows").alias("check_name"), F.lit(key).alias("column_name"),
        F.col("duplicates").cast("double").alias("value"), "status")


# Stored tables checked by the table validation, with the key each must not repeat.
VALIDATED_TABLES = [("orders_fact", "order_id"), ("customers_dim", "customer_id"), ("sellers_dim", "seller_id")]


def table_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing-value and duplicate-key findings for the stored orders, customers and sellers.

    ``tables`` maps stored names (``orders_fact``, ``customers_dim``,
    ``sellers_dim``) to DataFrames.
    """
    parts = []
    for name, key in VALIDATED_TABLES:
        df = tables[name]
        parts.append(missing_value_findings(df, name))
        parts.append(duplicate_key_findings(df, name, key))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def transform_validation(spark: SparkSession, ot: DataFrame, table_name: str = "orders_transformed") -> DataFrame:
    """Findings on the per-order table: required columns, flag distributions,
    late-but-undelivered orders and the five summary delivery measures.

    Checks that need an absent column are skipped.
    """
    missing = absent_columns(ot)
    required = spark.createDataFrame(
        [(table_name, "required_columns", None, float(len(missing)), "error" if missing else "ok")],
        FINDINGS_SCHEMA)
    parts = [required]
    flags = [f for f in FLAG_COLUMNS if f in ot.columns]
    if flags:
        dist = flag_distributions(ot, flags)
        parts.append(dist.select(
            F.lit(table_name).alias("table_name"), F.lit("flag_distribution").alias("check_name"),
            F.concat(F.col("flag"), F.lit("="), F.coalesce(F.col("value").cast("string"), F.lit("NULL")))
            .alias("column_name"),
            F.col("count").cast("double").alias("value"), F.lit("ok").alias("status")))
    if {"late_delivery_flag", "delivered_flag"} <= set(ot.columns):
        parts.append(late_requires_delivered(ot).select(
            F.lit(table_name).alias("table_name"), F.lit("late_requires_delivered").alias("check_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("violations").cast("double").alias("value"), "status"))
    if not missing:
        summary = delivery_summary(ot).select(F.explode(F.array(
            *[F.struct(F.lit(label).alias("m"), F.col(src).alias("v")) for label, src in [
                ("avg_delivery_days", "avg_delivery_time"), ("median_delivery_days", "median_delivery_time"),
                ("late_pct", "late_percentage"), ("delivered_pct", "delivered_percentage"),
                ("approved_pct", "approved_percentage")]])).alias("_e"))
        parts.append(summary.select(
            F.lit(table_name).alias("table_name"), F.lit("delivery_summary").alias("check_name"),
            F.col("_e.m").alias("column_name"), F.col("_e.v").cast("double").alias("value"),
            F.lit("ok").alias("status")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

