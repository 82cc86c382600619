"""What every job starts from: the session, the input tables and an output store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import snapshots as snap
from rollbook.operators.subset import default_county
from rollbook.session import apply_defaults, new_run_dir
from rollbook.sources import tables
from rollbook.sources.store import TableStore


class Job:
    """Input tables of one folder, the snapshot catalogue and the job's store."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.name = name
        self._out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or new_run_dir(self.spark, self.name)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.out_dir)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def roll(self) -> DataFrame:
        return tables.roll_snapshots(self.spark, self.tables_dir)

    @cached_property
    def history(self) -> DataFrame:
        return tables.history_snapshots(self.spark, self.tables_dir)

    @cached_property
    def catalog(self) -> snap.SnapshotCatalog:
        return snap.snapshot_catalog(self.roll)

    @cached_property
    def history_catalog(self) -> snap.SnapshotCatalog:
        return snap.snapshot_catalog(self.history)

    @cached_property
    def newest_roll(self) -> DataFrame:
        return snap.newest_snapshot(self.roll, self.catalog)

    @cached_property
    def previous_roll(self) -> DataFrame:
        return snap.previous_snapshot(self.roll, self.catalog)

    @cached_property
    def newest_history(self) -> DataFrame:
        """History rows of the newest roll snapshot's file(s)."""
        return snap.in_files(self.history, self.catalog.newest_files())

    @cached_property
    def newest_history_own(self) -> DataFrame:
        """History rows of the history table's own newest file(s)."""
        return snap.newest_snapshot(self.history, self.history_catalog)

    @cached_property
    def previous_history_own(self) -> DataFrame:
        return snap.previous_snapshot(self.history, self.history_catalog)

    def county(self, county: str | None = None) -> str | None:
        return county if county is not None else default_county(self.newest_roll)
