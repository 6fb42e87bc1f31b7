"""A Parquet warehouse: one folder per table under a root path.

Writing a table replaces it whole through Spark's output-commit protocol:
tasks write under a hidden staging folder and the job commit moves the
files into place and writes the ``_SUCCESS`` marker last. A table counts as
published only once that marker exists, so a reader never mistakes the
output of a stopped or failed write for a complete table; rerunning the
write replaces whatever the stopped attempt left.

Every table written or read is also registered as a temporary view under its
stored name, so SQL reports can query the warehouse by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableNotPublishedError(RuntimeError):
    """The table has no completed write in the warehouse."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def completed_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern and whose write completed."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


# Columns that only split stored files into folders: by purchase month, or by the batch that brought the rows.
PARTITION_COLUMNS = ["order_month", "load_batch"]


class Warehouse:
    """Parquet tables under ``root``, replaced whole and published on commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """True when the table's last write completed."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df``; return the stored table, registered by name."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str, partition_columns: bool = False) -> DataFrame:
        """The published table ``name``, registered as a view of that name.

        Columns that only split the stored files into folders are left out,
        unless ``partition_columns`` asks for them, to read a few folders only.
        """
        if not self.has(name):
            raise TableNotPublishedError(f"table {name} has no completed write under {self.root}")
        df = self.spark.read.parquet(self.path(name))
        df = df if partition_columns else df.drop(*PARTITION_COLUMNS)
        df.createOrReplaceTempView(name)
        return df

    def add_part(self, name: str, part: str, df: DataFrame) -> None:
        """Add rows to table ``name`` as a named part; adding a part again replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/load_batch={part}")
        self.publish(name)

    def publish(self, name: str) -> None:
        """Let readers see a table that was written folder by folder."""
        self.mark(f"{self.path(name)}/_SUCCESS")

    def mark(self, path: str) -> None:
        """Write an empty file."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` by rows computed from it; return the stored table.

        The rows are written beside the table first. If the job stops while the
        table is replaced, :meth:`recovered` puts that copy in place.
        """
        df.write.mode("overwrite").parquet(self._staged(name))
        stored = self.write(name, self.spark.read.parquet(self._staged(name)))
        self.spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(self._staged(name))
        return stored

    def recovered(self, name: str) -> DataFrame:
        """Table ``name``, after ending a :meth:`rewrite` of it that was stopped."""
        if not self.has(name) and path_exists(self.spark, f"{self._staged(name)}/_SUCCESS"):
            copy = self.spark.read.parquet(self._staged(name))
            if not copy.isEmpty():
                return self.write(name, copy)
        return self.read(name)

    def _staged(self, name: str) -> str:
        return f"{self.root}/_staged/{name}"

    def register(self, *names: str) -> None:
        """Make published tables queryable by name from SQL."""
        for name in names:
            self.read(name)

    def row_counts(self, names: list[str], label: str = "table_name") -> DataFrame:
        """``label, row_count`` for each named table, counted from the stored files."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias(label), "row_count") for n in names]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
