"""Tracks delivered records ingested into the warehouse, so each file is parsed once across jobs.

A load appends one numbered partition to the ``delivered_<input>`` table of each input it covers,
then commits its files to the ledger. If interrupted, the next load of an input reuses the same
number and overwrites that partition, so no file is loaded twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slipgauge.operators.skew import broadcast_if_small
from slipgauge.operators.tables import latest_per_key
from slipgauge.schemas import Table
from slipgauge.session import checkpoint, map_concurrently
from slipgauge.sources import deliveries
from slipgauge.sources.deliveries import DELIVERY_ORDER
from slipgauge.sources.warehouse import Warehouse

LEDGER = "ImportedFiles"
QUARANTINE = "ImportQuarantine"


@dataclass(frozen=True)
class Ledger:
    warehouse: Warehouse

    def load(self, files: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Ingest new files for the given tables and return the summary of all loaded files."""
        warehouse = self.warehouse
        files = deliveries.filter_files_for_tables(files, tables)
        ledger, load_counts = warehouse.current(LEDGER), warehouse.basis(LEDGER)
        if ledger:
            loaded_ids = broadcast_if_small(warehouse.read(LEDGER).select("file_id"))
            files = files.join(loaded_ids, "file_id", "left_anti")
            if all(table.name in load_counts for table in tables) and files.isEmpty():
                return warehouse.read(LEDGER)

        records = deliveries.read_records(files, tables)
        load_id = len(ledger.parts) if ledger else 0
        writes = [
            (
                f"delivered_{t.name}",
                deliveries.accepted_rows(records, t),
                load_counts.get(t.name, 0),
            )
            for t in tables
        ]
        writes.append((QUARANTINE, deliveries.rejected_records(records), load_id))

        def write_partition(
            name: str, df: DataFrame, part: int, basis: dict | None = None
        ) -> DataFrame:
            return warehouse.write(name, df, part=part, replacing=[part], basis=basis)

        map_concurrently(warehouse.spark, lambda args: write_partition(*args), writes)
        load_counts = load_counts | {
            t.name: load_counts.get(t.name, 0) + 1 for t in tables
        }
        return write_partition(
            LEDGER, deliveries.file_summary(files, records), load_id, load_counts
        )

    def loads(self, table: Table) -> int:
        """Return the number of completed loads for an input table."""
        return self.warehouse.basis(LEDGER).get(table.name, 0)

    def rows(self, table: Table, since: int = 0, until: int | None = None) -> DataFrame:
        """Return accepted records from loads ``[since, until)`` with delivery order columns."""
        load_ids = range(since, self.loads(table) if until is None else until)
        return self.warehouse.read(f"delivered_{table.name}", load_ids)

    def winners(self, table: Table, since: int = 0) -> DataFrame:
        """Return the latest delivered record per key, if it came in load ``since`` or later.

        Files can arrive out of order, so earlier loads are checked too, but only for the delivery
        order columns of the affected keys.
        """
        latest = checkpoint(
            latest_per_key(self.rows(table, since), [table.key], DELIVERY_ORDER)
        )
        if not since:
            return latest
        join_keys = [table.key, *DELIVERY_ORDER]
        affected_keys = broadcast_if_small(latest.select(table.key))
        history = (
            self.rows(table)
            .select(*join_keys)
            .join(affected_keys, table.key, "left_semi")
        )
        latest_overall = latest_per_key(history, [table.key], DELIVERY_ORDER)
        return checkpoint(latest.join(latest_overall, join_keys, "left_semi"))
