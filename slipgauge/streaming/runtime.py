"""Read logs as streams and write streams to the warehouse with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from slipgauge.operators.skew import find_heavy_keys
from slipgauge.operators.tables import require_columns
from slipgauge.schemas import Table
from slipgauge.sources.files import Files, working_table
from slipgauge.sources.merging import repartition_for_write, collect_partition_ids
from slipgauge.sources.portfolio import parquet_path
from slipgauge.sources.warehouse import Version, Warehouse

# Late data is always accepted, so state never expires. RocksDB keeps it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An availableNow run splits its backlog into about this many batches to checkpoint its progress.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000

# Number of live table versions retained for in-flight readers.
_RETAINED_VERSIONS = 10

# Session config: the partition count for live tables hash-partitioned by ID. A batch rewrites only
# the affected partitions. The count is fixed when the table is created.
LIVE_PARTS = "spark.slipgauge.liveParts"
_DEFAULT_LIVE_PARTS = "32"


def deduplicate_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side step, so without this every copy of a heavily
    duplicated row would be shuffled to the same Spark task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(keep_first_per_key, stream.schema)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults so that a query captures them at startup."""
    current_conf = spark.conf.getAll
    settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if name not in current_conf
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@dataclass(frozen=True)
class LiveTable:
    """A warehouse table maintained by a streaming query.

    Without ``every``, a run processes the available data and returns. With a trigger interval such
    as ``"1 minute"``, it runs until stopped. Either way, the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None

    def read(self, parts: list[int] | None = None) -> DataFrame:
        return self.warehouse.read(self.name, parts)

    def part_by(self, key: Column | str) -> Column:
        """Return an expression that hashes ``key`` to one of this table's partition IDs."""
        return pmod(F.hash(key), lit(self._layout()["parts"]))

    def open_log(self, data_dir: str, log: Table) -> DataFrame:
        """Open a Parquet log as a streaming source for this table.

        New files in a directory are picked up as they arrive. A single-file log is read once.
        """
        spark = self.warehouse.spark
        source = parquet_path(data_dir, log)
        backlog = spark.read.schema(log.schema).parquet(source)
        max_files = _MAX_FILES_PER_BATCH
        files = Files(spark, source)
        require_columns(files.parquet_columns(backlog), log)
        if files.is_file(source):
            # Spark can stream a single file only if its path is a glob pattern.
            source = f"{source[:-1]}[{source[-1]}]"
        if not self.every:
            max_files = min(
                max_files, math.ceil(len(backlog.inputFiles()) / _BACKLOG_BATCHES) or 1
            )
        reader = spark.readStream.schema(log.schema).option(
            "maxFilesPerTrigger", max_files
        )
        if find_heavy_keys(backlog, log.key) is None:
            return reader.parquet(source)
        return deduplicate_arrow_batches(reader.parquet(source), log.key)

    def begin_with(self, df: DataFrame, partition_expr: Column) -> None:
        """Create the table with ``df`` as its initial rows, if it does not exist."""
        if not self.warehouse.current(self.name):
            partitioned = repartition_for_write(df, partition_expr)
            self.warehouse.write(
                self.name, partitioned, part=partition_expr, basis=self._layout()
            )

    def begin_empty(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like``, if it does not exist."""
        if not self.warehouse.current(self.name):
            folder = self.warehouse.draft(self.name)
            version = Version(
                folder, schema=like.schema.jsonValue(), basis=self._layout()
            )
            self.warehouse.publish(self.name, version)

    def append(self, stream: DataFrame) -> DataFrame:
        """Append every row of the stream through Spark's file sink, and return the table."""
        if not self.warehouse.current(self.name):
            folder = self.warehouse.draft(self.name)
            version = Version(
                folder, schema=stream.schema.jsonValue(), parts={"0": folder}
            )
            self.warehouse.publish(self.name, version)
        target = self.warehouse.location(self.name)
        return self._run(stream.writeStream.format("parquet").option("path", target))

    def follow(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> DataFrame:
        """Call ``batch_fn`` with each micro-batch's changed rows and ID, and return the table.

        ``batch_fn`` must be idempotent, because the last batch may be replayed after a restart.
        """

        def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
            with working_table(self.warehouse.spark, batch) as changes:
                batch_fn(changes, batch_id)

        return self._run(
            stream.writeStream.outputMode("update").foreachBatch(
                materialize_and_process
            )
        )

    def revise(
        self,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` by applying ``merge_fn`` to their rows."""
        if affected := collect_partition_ids(changes, partition_expr):
            merged = repartition_for_write(
                merge_fn(self.read(affected)), partition_expr
            )
            metadata = {"label": label, "basis": self._layout()}
            self.warehouse.write(
                self.name, merged, part=partition_expr, replacing=affected, **metadata
            )
            self.warehouse.discard_own_versions(self.name, _RETAINED_VERSIONS)

    def _layout(self) -> dict:
        num_partitions = int(
            self.warehouse.spark.conf.get(LIVE_PARTS, _DEFAULT_LIVE_PARTS)
        )
        return self.warehouse.basis(self.name) or {"parts": num_partitions}

    def _run(self, writer: DataStreamWriter) -> DataFrame:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.path(self.name, "_stream")
        )
        with _state_settings(self.warehouse.spark):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
