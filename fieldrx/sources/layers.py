"""Versioned Parquet tables in named layers (raw, curated, quality, app, ...).

Plain Parquet has no transactions and a table cannot overwrite itself, so each
replacement of a table is written to a new version folder::

    <root>/<layer>/<table>/v00000003-<random>/part-*.parquet  (+ _SUCCESS)

Readers take the highest version whose ``_SUCCESS`` marker exists, so a reader
never sees a half-written table and a failed write leaves the previous version
in force. Two jobs that publish at once may take the same number but never the
same folder; the greater folder name is then in force.

A run that replaces a table again and again keeps its own last two versions and
removes its older ones. Versions of other runs may still have readers and are
never removed here; ``superseded`` lists them for the storage's retention job.

Appends that must survive replays (streaming micro-batches, run histories) go
to ``<root>/<layer>/<table>/batch_id=<n>/attempt=<n>-<random>``. Readers take the
last complete attempt of each batch, so a batch written twice counts once and
no file of an earlier run is touched.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")
KEPT_VERSIONS = 2


class Layers:
    """Tables under one root folder, grouped in layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    # -- paths and listing (driver-side metadata only) -----------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return fs.exists(jpath)

    def _committed(self, layer: str, name: str) -> list[tuple[int, str]]:
        """Number and folder of each committed version, the one in force last."""
        base = self.table_dir(layer, name)
        fs, jpath = self._fs(base)
        if not fs.exists(jpath):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(jpath)]
        return [(int(match.group(1)), f"{base}/{n}") for n in sorted(names)
                if (match := _VERSION.match(n)) and self._exists(f"{base}/{n}/_SUCCESS")]

    def versions(self, layer: str, name: str) -> list[int]:
        """Numbers of the committed versions of a table, oldest first."""
        return sorted({number for number, _ in self._committed(layer, name)})

    def version_dir(self, layer: str, name: str, version: int | None = None) -> str:
        """Folder of a committed version, by default the one in force."""
        found = [path for number, path in self._committed(layer, name) if version in (None, number)]
        if not found:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return found[-1]

    def superseded(self, layer: str, name: str) -> list[str]:
        """Folders of the committed versions that are no longer in force."""
        return [path for _, path in self._committed(layer, name)[:-1]]

    # -- whole-table replacement ----------------------------------------------
    def publish(self, df: DataFrame, layer: str, name: str, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version of a table and return a scan of it.

        ``version`` pins the version number (a streaming batch id, for example);
        a replay writes the same rows under the same number.
        """
        if version is None:
            existing = self.versions(layer, name)
            version = (existing[-1] + 1) if existing else 1
        table = self.table_dir(layer, name)
        path = f"{table}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        own = self._written.setdefault(table, [])
        own.append(path)
        while len(own) > KEPT_VERSIONS:
            fs, oldest = self._fs(own.pop(0))
            fs.delete(oldest, True)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, layer: str, name: str) -> DataFrame:
        """Scan the version of a table that is in force."""
        return self.spark.read.parquet(self.version_dir(layer, name))

    # -- replay-safe appends ----------------------------------------------------
    def append(self, df: DataFrame, layer: str, name: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write one batch of rows; writing the same batch id again supersedes it."""
        batch = f"{self.table_dir(layer, name)}/batch_id={int(batch_id)}"
        number = len(self._folders(batch, "attempt=")) + 1
        df.write.partitionBy(*partition_by).parquet(f"{batch}/attempt={number:04d}-{uuid.uuid4().hex[:12]}")

    def _folders(self, parent: str, prefix: str) -> list[str]:
        """Folders under ``parent`` whose name starts with ``prefix``, in order of name."""
        fs, jpath = self._fs(parent)
        if not fs.exists(jpath):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(jpath))
        return [f"{parent}/{n}" for n in names if n.startswith(prefix)]

    def batches(self, layer: str, name: str, first: int = 0, last: int | None = None) -> list[str]:
        """Folder of the last complete attempt of each appended batch, or of those numbered ``first`` to ``last``."""
        attempts = [
            [a for a in self._folders(batch, "attempt=") if self._exists(f"{a}/_SUCCESS")]
            for batch in self._folders(self.table_dir(layer, name), "batch_id=")
            if first <= int(batch.rsplit("=", 1)[1]) and (last is None or int(batch.rsplit("=", 1)[1]) <= last)
        ]
        return [complete[-1] for complete in attempts if complete]

    def read_appended(self, layer: str, name: str, schema=None, first: int = 0, last: int | None = None) -> DataFrame:
        """Scan the appended batches of a table, all or from ``first`` to ``last``; ``batch_id`` is a column."""
        folders = self.batches(layer, name, first, last)
        if not folders:
            raise FileNotFoundError(f"no complete batch of {layer}.{name} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.table_dir(layer, name)).parquet(*folders).drop("attempt")
