"""Tables kept as numbered snapshots: ``<root>/version=<n>/``.

Each write stores a complete copy of the table as a new snapshot through
Spark's commit protocol; the highest version whose write completed
(``_SUCCESS``) is the table. A stopped write leaves an incomplete snapshot
that readers ignore and that rewriting the same version replaces, so a job
that is stopped and rerun never loses the table or exposes half of it.
Writing a given version again replaces that snapshot, which makes replayed
streaming micro-batches (same epoch, same version) harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.sources.warehouse import path_exists


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        """Completed snapshot versions, ascending."""
        if not path_exists(self.spark, self.root):
            return []
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest_before(self, version: int | None = None) -> int | None:
        """Newest completed version (below ``version`` when given)."""
        found = [v for v in self.versions() if version is None or v < version]
        return found[-1] if found else None

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/version={version}")

    def read(self) -> DataFrame:
        """The newest complete snapshot; empty with ``schema`` before the first write."""
        version = self.latest_before()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no snapshot under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.read_version(version)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Store ``df`` as snapshot ``version`` (default: next); return the version."""
        if version is None:
            latest = self.latest_before()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(f"{self.root}/version={version}")
        return version
