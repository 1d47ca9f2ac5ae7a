"""Versioned Parquet tables for job output, using the write-audit-publish pattern.

Overwriting a Parquet directory in place loses the table if the job fails midway. Each write instead
goes to a new directory, such as ``<root>/<table>/v000007``, and becomes visible only once a small
``_PUBLISHED`` manifest is added. The manifest lists the table's directories, so a merge can rewrite
some partitions (e.g. months) and leave the rest in place. Each table has one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from slipgauge.errors import AuditError, InputError
from slipgauge.functions.dates import month_number
from slipgauge.operators.tables import conform_schema, is_unique_id, key_violations
from slipgauge.schemas import Table
from slipgauge.session import new_shared_path, small_splits
from slipgauge.sources.files import Files

_MARKER = "_PUBLISHED"
_PART = "part"
_CODEC = "zstd"


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table.

    ``parts`` maps each partition to its directory, relative to the table root. ``label`` is set by
    the writer to identify the version's inputs, so a restarted job can skip completed work.
    ``basis`` tracks the offset up to which each change feed has since been merged.
    """

    folder: str
    label: str | None = None
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    basis: dict = field(default_factory=dict)


class Warehouse:
    """The tables under ``root``; without one, under a new path in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "output")
        self._files = Files(spark, self.root)

    def path(self, name: str, folder: str) -> str:
        return f"{self.root}/{name}/{folder}"

    def current(self, name: str) -> Version | None:
        """Return the latest published version, if any."""
        return next(
            filter(None, (self._version(name, f) for f in self._folders(name))), None
        )

    def is_labelled(self, name: str, label: str | None) -> bool:
        """Return whether the current version was published with this label."""
        version = self.current(name) if label else None
        return version is not None and version.label == label

    def basis(self, name: str) -> dict:
        """Return the current version's ``basis`` metadata, or an empty dict if unpublished."""
        version = self.current(name)
        return version.basis if version else {}

    def location(self, name: str) -> str:
        """Return the directory of the current version."""
        return self.path(name, self._require(name).folder)

    def read(self, name: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of a table or selected partitions, isolated from new writes."""
        return self._rows(name, self._require(name), parts)

    def draft(self, name: str) -> str:
        """Reserve a version directory, hidden from readers until published, and return its name."""
        latest_version = max(
            (int(folder[1:]) for folder in self._folders(name)), default=0
        )
        folder = f"v{latest_version + 1:06d}"
        self._files.claim(self.path(name, folder))
        return folder

    def publish(self, name: str, version: Version) -> None:
        marker = f"{self.path(name, version.folder)}/{_MARKER}"
        self._files.create_text(marker, json.dumps(asdict(version)))

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        key: str | None = None,
        part: Column | int = 0,
        replacing: Collection[int] | None = None,
        label: str | None = None,
        basis: dict | None = None,
        check_kept: bool = True,
    ) -> DataFrame:
        """Publish ``rows`` as a new version and return the stored table.

        ``part`` is the target partition ID, or an expression that computes it per row. When using
        an expression, repartition by it first to avoid many small files. If ``replacing`` is set,
        only those partitions are overwritten. If ``key`` is set, nothing is published when that
        column has nulls or duplicates anywhere in the table. Disable ``check_kept`` to skip
        scanning the retained partitions when they are known to contain none of the written keys.
        """
        previous = self.current(name) if replacing is not None else None
        replaced = {str(partition_id) for partition_id in replacing or ()}
        retained = (
            {p: path for p, path in previous.parts.items() if p not in replaced}
            if previous
            else {}
        )
        folder = self.draft(name)
        written = self._write_parts(name, folder, rows, part)
        version = Version(
            folder, label, rows.schema.jsonValue(), retained | written, basis or {}
        )
        stored_df = self._rows(name, version)
        audit_df = (
            stored_df
            if check_kept
            else self._rows(name, version, list(map(int, written)))
        )
        if key and not is_unique_id(audit_df, key):
            value, count = key_violations(audit_df, key).first()
            raise AuditError(
                f"{name} was not published: {count} row(s) have {key} = {value}."
            )
        self.publish(name, version)
        return stored_df

    def store(
        self,
        table: Table,
        rows: DataFrame,
        label: str | None = None,
        basis: dict | None = None,
    ) -> DataFrame:
        """Publish a table using its declared schema, key and partitioning."""
        part = month_number(table.month_column) if table.month_column else 0
        df = conform_schema(rows, table)
        with small_splits(self.spark):
            return self.write(
                table.name, df, key=table.key, part=part, label=label, basis=basis
            )

    def extend_basis(self, name: str, basis: dict) -> DataFrame:
        """Publish a metadata-only version that updates ``basis`` after a no-op merge."""
        version = self._require(name)
        self.publish(
            name, replace(version, folder=self.draft(name), basis=version.basis | basis)
        )
        return self._rows(name, version)

    def superseded(self, name: str, keep: int = 1) -> list[str]:
        """Return older version directories not referenced by the latest ``keep`` versions."""
        referenced: set[str] = set()
        folders = self._folders(name)
        while folders and keep:
            if version := self._version(name, folders.pop(0)):
                referenced.update(path.split("/")[0] for path in version.parts.values())
                keep -= 1
        return [
            self.path(name, folder) for folder in folders if folder not in referenced
        ]

    def discard_own_versions(self, name: str, keep: int) -> None:
        """Delete superseded versions written by this instance, leaving those from other runs."""
        for folder in self.superseded(name, keep):
            self._files.release(folder)

    def _write_parts(
        self, name: str, folder: str, rows: DataFrame, part: Column | int
    ) -> dict[str, str]:
        target = self.path(name, folder)
        if isinstance(part, int):
            rows.write.parquet(target, compression=_CODEC)
            return {str(part): folder}
        rows.withColumn(_PART, part).write.partitionBy(_PART).parquet(
            target, compression=_CODEC
        )
        subdirs = (
            entry
            for entry in self._files.names(target)
            if entry.startswith(f"{_PART}=")
        )
        return {subdir.split("=")[1]: f"{folder}/{subdir}" for subdir in subdirs}

    def _rows(
        self, name: str, version: Version, parts: Collection[int] | None = None
    ) -> DataFrame:
        selected = (
            version.parts
            if parts is None
            else {str(partition_id) for partition_id in parts}
        )
        paths = [
            self.path(name, path) for p, path in version.parts.items() if p in selected
        ]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _folders(self, name: str) -> list[str]:
        """List version directories, including unpublished ones, newest first."""
        names = self._files.names(f"{self.root}/{name}")
        folders = (folder for folder in names if re.fullmatch(r"v\d+", folder))
        return sorted(folders, key=lambda folder: int(folder[1:]), reverse=True)

    def _version(self, name: str, folder: str) -> Version | None:
        marker = f"{self.path(name, folder)}/{_MARKER}"
        if not self._files.exists(marker):
            return None
        return Version(**json.loads(self._files.read_text(marker)))

    def _require(self, name: str) -> Version:
        version = self.current(name)
        if version is None:
            raise InputError(f"{name} has not been published in {self.root}.")
        return version
