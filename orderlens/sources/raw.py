"""Reading the raw marketplace tables under their declared schemas.

A raw table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Reading keeps every row and column: nothing is filtered, cleaned or
deduplicated. Declared columns are cast to their declared type (a no-op when
the file already has it), undeclared columns pass through, and a table that
is absent or lacks a declared column fails with an error naming it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import EVENTS, ORDER_FEED, RAW_TABLES, SPEC_BY_KEY, SPEC_BY_RAW, TableSpec


class MissingTableError(RuntimeError):
    """A raw table is absent or lacks a declared column."""


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Cast declared columns to their types; keep undeclared ones as they are."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingTableError(f"table {table} lacks declared column(s): {', '.join(missing)}")
    declared = {f.name: f.dataType for f in schema.fields}
    current = dict(df.dtypes)
    to_cast = {name for name, dtype in declared.items() if current[name] != dtype.simpleString()}
    if not to_cast:
        return df
    return df.select(*[F.col(name).cast(declared[name]).alias(name) if name in to_cast else F.col(name)
                       for name in df.columns])


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by its raw name (e.g. ``market_orders``)."""
    return _read(spark, root, name, SPEC_BY_RAW[name].schema)


def read_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Read the order feed, ``order_feed``: order rows with their times of arrival."""
    return _read(spark, root, "order_feed", ORDER_FEED)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Read ``events``: what visitors of the shop did, and when."""
    return _read(spark, root, "events", EVENTS)


def _read(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    path = raw_path(root, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"table {name} is absent under {root}") from exc
    return conform(df, schema, name)


class MarketData:
    """The nine raw tables under one root, read lazily and named by role.

    Attribute access (``data.orders``, ``data.order_items`` ...) returns the
    table as a DataFrame; each is read once per bundle. No data is loaded until
    an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "MarketData":
        """A bundle built from DataFrames already at hand, keyed by role."""
        return cls(spark, "", tables)

    def table(self, key: str) -> DataFrame:
        if key not in self._tables:
            if not self.root:
                raise MissingTableError(f"table {key} was not supplied")
            spec: TableSpec = SPEC_BY_KEY[key]
            self._tables[key] = read_raw_table(self.spark, self.root, spec.raw)
        return self._tables[key]

    def __getattr__(self, key: str) -> DataFrame:
        if key in SPEC_BY_KEY:
            return self.table(key)
        raise AttributeError(key)

    def all_tables(self) -> dict[str, DataFrame]:
        """Every raw table, keyed by role, in the declared order."""
        return {spec.key: self.table(spec.key) for spec in RAW_TABLES}


def load_raw_dataset(spark: SparkSession, root: str) -> MarketData:
    """Read all nine raw tables, failing at once on an absent one.

    Resolving every DataFrame here (schema only, no data) surfaces a missing
    file or column before any job writes anything.
    """
    data = MarketData(spark, root)
    data.all_tables()
    return data


def raw_dataset_summary(data: MarketData) -> DataFrame:
    """One row per raw table: ``table_name`` and ``row_count`` read.

    The nine counts are computed as one union of global aggregates, so each
    table is scanned once, in parallel, reading no column data.
    """
    parts = [
        data.table(spec.key).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.raw).alias("table_name"), "row_count")
        for spec in RAW_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
