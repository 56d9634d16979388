"""Versioned layer tables.

Each publish writes a new folder ``<root>/<dataset>/<layer>/v=<version>``
and never touches earlier ones, so a reader never sees a half-written table
and a job never overwrites a table it is reading.  The current table of a
layer is its greatest complete version (one with a ``_SUCCESS`` marker).
Layers that belong together are staged first and then shown together, so a
job that fails half-way leaves all of them as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from returnflow.session import list_dir, move_dir, new_run_id, path_exists, work_dir


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession) -> "LayerStore":
        """The store under the session's shared folder."""
        return cls(spark, work_dir(spark, "warehouse"))

    def table_dir(self, dataset: str, layer: str) -> str:
        return f"{self.root}/{dataset}/{layer}"

    def version_path(self, dataset: str, layer: str, version: str) -> str:
        return f"{self.table_dir(dataset, layer)}/v={version}"

    def publish(self, df: DataFrame, dataset: str, layer: str, version: str,
                partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version; fails rather than replace an existing one."""
        path = self.version_path(dataset, layer, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def stage(self, df: DataFrame, dataset: str, layer: str, version: str) -> str:
        """Write ``df`` where no reader looks; :meth:`show` makes it a version."""
        path = f"{self.root}/_staged/{version}/{dataset}/{layer}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def show(self, dataset: str, layers: Sequence[str], version: str) -> list[str]:
        """Make the staged layers of a dataset their new versions; returns the paths."""
        paths = [self.version_path(dataset, layer, version) for layer in layers]
        for layer, path in zip(layers, paths, strict=True):
            move_dir(self.spark, f"{self.root}/_staged/{version}/{dataset}/{layer}", path)
        return paths

    def extend(self, df: DataFrame, dataset: str, layer: str) -> str:
        """Append rows to a layer's current version, or publish the first one."""
        path = self.latest_path(dataset, layer)
        if path is None:
            return self.publish(df, dataset, layer, new_run_id())
        df.write.mode("append").parquet(path)
        return path

    def versions(self, dataset: str, layer: str) -> list[str]:
        base = self.table_dir(dataset, layer)
        found = [name[2:] for name, is_dir in list_dir(self.spark, base)
                 if is_dir and name.startswith("v=")]
        return sorted(v for v in found
                      if path_exists(self.spark, f"{base}/v={v}/_SUCCESS"))

    def latest_path(self, dataset: str, layer: str) -> str | None:
        versions = self.versions(dataset, layer)
        return self.version_path(dataset, layer, versions[-1]) if versions else None

    def read(self, dataset: str, layer: str) -> DataFrame | None:
        path = self.latest_path(dataset, layer)
        return self.spark.read.parquet(path) if path else None

    def append(self, df: DataFrame, name: str) -> str:
        """Append rows to a log-style table (run records, audit lines)."""
        path = f"{self.root}/_{name}"
        df.write.mode("append").parquet(path)
        return path
