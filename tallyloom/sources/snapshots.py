"""A Parquet table with snapshot isolation and atomic commits.

Overwriting plain Parquet in place provides neither. Instead, each commit writes its changed partitions
to a new directory under ``data/``, then publishes a small JSON manifest under ``manifests/`` that maps
every partition to its current directory. Readers use the latest manifest, so unreferenced data is
never read. Only one writer per table is supported at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyloom.session import concurrent_output_writers
from tallyloom.sources import filesystem
from tallyloom.workspace import collect_bounded

MAX_PARTITIONS = 10_000


class SnapshotTable:
    """A versioned table at ``path``. ``partition_by`` is a SQL expression that yields an integer partition key.

    A long-running writer deletes data it wrote once its last ``keep_versions`` versions no longer
    reference it. Data from other runs is retained; see :meth:`unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_versions: int = 10,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._version = 0
        self._own_folders: set[str] = set()
        self._recently_used: deque[set[str]] = deque(maxlen=max(1, keep_versions))

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def partitions(self) -> list[int]:
        """Return the non-empty partitions in ascending order."""
        return sorted(map(int, self._manifest()["folders"]))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to the given partitions."""
        manifest = self._manifest()
        if not manifest["version"]:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._read(manifest, partitions)

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self._commit(self._manifest(), df, partitions)

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[int] | None:
        """Apply ``merge_fn`` to the union of existing and new rows, commit, and return the affected partitions.

        Other partitions are neither read nor written.
        """
        manifest = self._manifest()
        affected_partitions = self._partitions_of(batch_df)
        df = (
            self._read(manifest, affected_partitions).unionByName(batch_df)
            if manifest["version"]
            else batch_df
        )
        self._commit(manifest, merge_fn(df), affected_partitions)
        return affected_partitions

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by the current version, safe to delete once no reader or writer is active."""
        referenced = _data_folders(self._manifest())
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in filesystem.list_names(self.spark, data_dir)
            if name not in referenced
        ]

    def _manifest(self) -> dict:
        """Load the latest manifest. Streams create many, so list them once and then only probe for newer versions."""
        folder = f"{self.path}/manifests"
        if not self._version:
            names = filesystem.list_names(self.spark, folder)
            self._version = int(names[-1].removesuffix(".json")) if names else 0
        while filesystem.exists(
            self.spark, f"{folder}/{_manifest_name(self._version + 1)}"
        ):
            self._version += 1
        if not self._version:
            return {"version": 0, "folders": {}}
        return json.loads(
            filesystem.read_text(
                self.spark, f"{folder}/{_manifest_name(self._version)}"
            )
        )

    def _partitions_of(self, batch_df: DataFrame) -> list[int] | None:
        if self.partition_by is None:
            return None
        partitions_df = batch_df.selectExpr(self.partition_by).distinct()
        partitions = [
            value
            for (value,) in collect_bounded(
                partitions_df, MAX_PARTITIONS, "partitions in a batch"
            )
        ]
        if None in partitions:
            raise ValueError(f"{self.partition_by} is null for some rows")
        return partitions

    def _read(self, manifest: dict, partitions: Collection[int] | None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.path}/data/{folder}"
            for partition, folder in manifest["folders"].items()
            if partitions is None or int(partition) in partitions
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self, manifest: dict, df: DataFrame, partitions: Collection[int] | None
    ) -> None:
        version = manifest["version"] + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/data/{folder}"
        if self.partition_by is None:
            df.write.parquet(target)
            new_folders = {"0": folder}
        else:
            with concurrent_output_writers(df.sparkSession):
                df.withColumn("partition", expr(self.partition_by)).write.partitionBy(
                    "partition"
                ).parquet(target)
            new_folders = {
                name.split("=")[1]: f"{folder}/{name}"
                for name in filesystem.list_names(self.spark, target)
            }
        retained_folders = {
            partition: partition_folder
            for partition, partition_folder in manifest["folders"].items()
            if partitions is not None and int(partition) not in partitions
        }
        manifest = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "folders": retained_folders | new_folders,
        }
        filesystem.publish_text(
            self.spark,
            f"{self.path}/manifests",
            _manifest_name(version),
            json.dumps(manifest),
        )
        self._own_folders.add(folder)
        self._recently_used.append(_data_folders(manifest))
        for expired_folder in self._own_folders.difference(*self._recently_used):
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self.spark, f"{self.path}/data/{expired_folder}"
            )
            fs.delete(hadoop_path, True)
            self._own_folders.remove(expired_folder)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by a streaming query."""
    return SnapshotTable(spark, path).read()


def _data_folders(manifest: dict) -> set[str]:
    return {folder.split("/")[0] for folder in manifest["folders"].values()}


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
