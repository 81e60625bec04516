"""Warehouse tables on Parquet, kept version by version, and the log of every load.

A warehouse is a folder with one sub-folder per layer (staging, quality,
nds, dds, marts, meta) and one table folder per name:

- ``data/load=<id>/`` holds what one write brought, partitioned if the table is;
- ``versions/<version>.json`` says which of these folders make up a version,
  partition by partition, so a write of a few partitions shares all others
  with the version before;
- ``current`` names the version that readers get.

A version is listed only when all its files are written, and ``current`` is
replaced by a rename.  A write that stops changes nothing for readers, a plan
may read the table that it writes, and every earlier version stays readable.
A table has one writer at a time.  Logs are plain folders that rows are
appended to.

Row counts of each write are taken with an ``Observation`` on the written
DataFrame, so counting costs no second pass.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("step", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()), T.StructField("message", T.StringType()),
])


#: How a partition folder names a missing value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class Warehouse:
    """Layered, versioned Parquet tables under one root folder."""

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    # -- writing ------------------------------------------------------------

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None, version: str | None = None) -> int:
        """Replace a table by a new version; returns the number of rows written.

        Partitioned tables are rebalanced on their partition columns first:
        adaptive execution then coalesces small output partitions and splits
        large ones, so each table partition gets a few well-sized files.
        """
        return self.write_counting(df, layer, name, partition_by, version)["n"]

    def write_counting(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None, version: str | None = None,
        rebalance: bool = True, **metrics: Column
    ) -> dict[str, int]:
        """Replace a table and return named counts observed while writing it (``n`` is the row count).

        Without ``rebalance`` each task writes its rows where they are, which
        saves a shuffle when the partition columns have only a few values.
        """
        folder, counts = self._write_data(df, layer, name, partition_by or [], metrics, rebalance)
        parts = {part: [folder] for part in self._parts(layer, name, folder, len(partition_by or []))}
        self._publish(layer, name, df.schema, partition_by or [], parts, version, None)
        return counts

    def write_partitions(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str], version: str | None = None, replaces: Iterable[Any] = (),
        rebalance: bool = True,
    ) -> int:
        """A new version in which the partitions present in ``df`` are replaced; all others stay as they were.

        ``replaces`` names further values of the (single) partition column
        whose rows go even if ``df`` has none for them.  A version written
        again starts from the same version as the first time.  Without
        ``rebalance`` each task writes its rows where they are.
        """
        folder, counts = self._write_data(df, layer, name, partition_by, {}, rebalance)
        written = {part: [folder] for part in self._parts(layer, name, folder, len(partition_by))}
        base = self.base(layer, name, version)
        kept = dict(self._manifest(layer, name, base)["parts"]) if base else {}
        for value in replaces:
            kept.pop(f"{partition_by[0]}={NULL_PARTITION if value is None else value}", None)
        self._publish(layer, name, df.schema, partition_by, kept | written, version, base)
        return counts["n"]

    def append(self, df: DataFrame, layer: str, name: str, partition_by: list[str]) -> int:
        """A new version that has the rows of ``df`` besides those of the current one."""
        folder, counts = self._write_data(df, layer, name, partition_by, {})
        base = self.current(layer, name)
        parts = dict(self._manifest(layer, name, base)["parts"]) if base else {}
        for part in self._parts(layer, name, folder, len(partition_by)):
            parts[part] = [*parts.get(part, []), folder]
        self._publish(layer, name, df.schema, partition_by, parts, None, base)
        return counts["n"]

    def _write_data(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str], metrics: dict[str, Column], rebalance: bool = True
    ) -> tuple[str, dict[str, int]]:
        folder, obs = f"load={uuid.uuid4().hex}", Observation(f"{layer}.{name}")
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        observed = df.observe(obs, F.count(F.lit(1)).alias("n"), *[m.alias(k) for k, m in metrics.items()])
        observed.write.partitionBy(*partition_by).parquet(f"{self.path(layer, name)}/data/{folder}")
        return folder, {k: int(v) for k, v in obs.get.items()}

    def _parts(self, layer: str, name: str, folder: str, depth: int) -> list[str]:
        """Partition folders that a write made; the empty name for a table without partitions."""
        if not depth:
            return [""]
        fs, path = self._file(f"{self.path(layer, name)}/data/{folder}" + "/*=*" * depth)
        return ["/".join(found.getPath().toString().split("/")[-depth:]) for found in fs.globStatus(path)]

    def base(self, layer: str, name: str, version: str | None) -> str | None:
        """The version that a write of some partitions starts from."""
        if version is not None and version in self.versions(layer, name):
            return self._manifest(layer, name, version)["base"]
        return self.current(layer, name)

    def _publish(self, layer: str, name: str, schema: T.StructType, partition_by: list[str], parts: dict[str, list[str]],
                 version: str | None, base: str | None) -> None:
        """List a version whose files are complete, and make it current unless it only replaces an older one."""
        known, current = self.versions(layer, name), self.current(layer, name)
        version = version if version is not None else f"{len(known) + 1:08d}"
        fields = sorted(schema.fields, key=lambda f: f.name in partition_by)
        manifest = {"schema": T.StructType(fields).jsonValue(), "partition_by": partition_by, "parts": parts, "base": base}
        self._put(f"{self.path(layer, name)}/versions/{version}.json", json.dumps(manifest))
        if version not in known or current is None:
            self._put(f"{self.path(layer, name)}/current", version)

    # -- reading ------------------------------------------------------------

    def read(self, layer: str, name: str, schema: T.StructType | None = None, version: str | None = None) -> DataFrame:
        """The current version of a table, or the one named; logs are read with ``schema`` if given."""
        version = version if version is not None else self.current(layer, name)
        if version is None:
            r = self.spark.read
            return (r.schema(schema) if schema is not None else r).parquet(self.path(layer, name))
        manifest = self._manifest(layer, name, version)
        full = T.StructType.fromJson(manifest["schema"])
        data, parts = f"{self.path(layer, name)}/data", manifest["parts"]
        paths = [f"{data}/{folder}/{part}".rstrip("/") for part, folders in parts.items() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], full)
        reader = self.spark.read.schema(full)
        if manifest["partition_by"]:
            reader = reader.option("basePath", data)
        return reader.parquet(*paths).select(*[F.col(f"`{c}`") for c in full.names])

    def versions(self, layer: str, name: str) -> list[str]:
        """Names of all versions of a table, in order."""
        fs, path = self._file(f"{self.path(layer, name)}/versions")
        if not fs.exists(path):
            return []
        names = [found.getPath().getName() for found in fs.listStatus(path)]
        return sorted(n.removesuffix(".json") for n in names if n.endswith(".json") and not n.startswith("."))

    def current(self, layer: str, name: str) -> str | None:
        """The version that readers get; none for a log or a table not written yet."""
        return self._get(f"{self.path(layer, name)}/current")

    def partitions_apart(self, layer: str, name: str, before: str | None, after: str) -> list[str]:
        """Values of the partition column whose rows two versions don't share; the empty string for a missing value."""
        old = self._manifest(layer, name, before)["parts"] if before is not None else {}
        new = self._manifest(layer, name, after)["parts"]
        apart = [part.split("=", 1)[1] for part in sorted({*old, *new}) if old.get(part) != new.get(part)]
        return ["" if value == NULL_PARTITION else value for value in apart]

    def exists(self, layer: str, name: str) -> bool:
        """Whether a table has a complete version, or a log has rows."""
        if self.current(layer, name) is not None:
            return True
        fs, path = self._file(self.path(layer, name))
        return fs.exists(path) and not fs.exists(self._file(f"{self.path(layer, name)}/data")[1])

    def _manifest(self, layer: str, name: str, version: str) -> dict[str, Any]:
        found = self._get(f"{self.path(layer, name)}/versions/{version}.json")
        if found is None:
            raise ValueError(f"{layer}.{name} has no version {version}")
        return json.loads(found)

    # -- small files --------------------------------------------------------

    def _file(self, path: str) -> tuple[Any, Any]:
        """The file system of a path and the path, as the JVM has them."""
        sc = self.spark.sparkContext
        where = sc._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(sc._jsc.hadoopConfiguration()), where

    def _get(self, path: str) -> str | None:
        fs, where = self._file(path)
        if not fs.exists(where):
            return None
        stream = fs.open(where)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put(self, path: str, text: str) -> None:
        """Write a small file so that readers see either the old content or the new one."""
        sc = self.spark.sparkContext
        fs, new = self._file(f"{path}.{uuid.uuid4().hex}")
        stream = fs.create(new)
        stream.write(bytearray(text.encode()))
        stream.close()
        where, rename = self._file(path)[1], sc._jvm.org.apache.hadoop.fs.Options.Rename
        options = sc._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        full = fs.makeQualified(where)
        sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(full.toUri(), sc._jsc.hadoopConfiguration()).rename(fs.makeQualified(new), full, options)

    # -- the load log -------------------------------------------------------

    def append_log(self, rows: list[dict]) -> None:
        """Append step-attempt rows to the load log (meta layer)."""
        df = self.spark.createDataFrame([tuple(r.get(f.name) for f in LOG_SCHEMA.fields) for r in rows], LOG_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path("meta", "load_log"))

    def load_log(self) -> DataFrame:
        if not self.exists("meta", "load_log"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.read("meta", "load_log", LOG_SCHEMA)


def now() -> dt.datetime:
    """Wall-clock time for log rows."""
    return dt.datetime.now().replace(tzinfo=None)
