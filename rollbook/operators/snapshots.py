"""Snapshot selection.

A snapshot is identified by its ``snapshot_file``; its date is the
``YYYYMMDD`` in that name (the load stamp ``extract_date`` can be wrong or
missing, so it is never used to order snapshots).

The catalogue of snapshot files is small - one entry per delivery - so it is
gathered once on the driver and turned into ``snapshot_file IN (...)``
filters, which reach the Parquet scan as pushed filters (and prune partitions
when the store is partitioned by file).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.dates import filename_date


@dataclass(frozen=True)
class SnapshotCatalog:
    """Snapshot files with their dates, oldest first (ties by name)."""

    files: tuple[tuple[str, dt.date | None], ...]

    @property
    def dates(self) -> list[dt.date]:
        return sorted({d for _, d in self.files if d is not None})

    def files_on(self, day: dt.date | None) -> list[str]:
        return [f for f, d in self.files if d == day]

    def newest_files(self) -> list[str]:
        ds = self.dates
        return self.files_on(ds[-1]) if ds else []

    def previous_files(self) -> list[str]:
        ds = self.dates
        return self.files_on(ds[-2]) if len(ds) > 1 else []

    def oldest_files(self) -> list[str]:
        ds = self.dates
        return self.files_on(ds[0]) if ds else []

    def newest_date(self) -> dt.date | None:
        ds = self.dates
        return ds[-1] if ds else None

    def date_of(self, column: str = "snapshot_file"):
        """A column with each row's snapshot date, parsed from its file name.

        The cost per row is the same however many snapshots there are.
        """
        return filename_date(F.col(column))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The catalogue as a small DataFrame with a dense snapshot index."""
        index = {d: i for i, d in enumerate(self.dates)}
        rows = [(f, d, index.get(d)) for f, d in self.files]
        schema = T.StructType(
            [
                T.StructField("snapshot_file", T.StringType()),
                T.StructField("snapshot_date", T.DateType()),
                T.StructField("snapshot_index", T.IntegerType()),
            ]
        )
        return spark.createDataFrame(rows, schema)


def with_snapshot_date(df: DataFrame, name: str = "snapshot_date", catalog: SnapshotCatalog | None = None) -> DataFrame:
    """Add the date taken from ``snapshot_file`` ."""
    date = catalog.date_of() if catalog is not None else filename_date(F.col("snapshot_file"))
    return df.withColumn(name, date)


def snapshot_catalog(df: DataFrame) -> SnapshotCatalog:
    """Gather the distinct snapshot files of a snapshot table with their dates."""
    rows = (
        df.select("snapshot_file")
        .distinct()
        .withColumn("snapshot_date", filename_date(F.col("snapshot_file")))
        .collect()
    )
    files = sorted(
        ((r["snapshot_file"], r["snapshot_date"]) for r in rows),
        key=lambda x: (x[1] is not None, x[1] or dt.date.min, x[0] or ""),
    )
    return SnapshotCatalog(tuple(files))


def in_files(df: DataFrame, files) -> DataFrame:
    """Rows of the given snapshot files (an empty list selects nothing)."""
    files = list(files)
    if not files:
        return df.filter(F.lit(False))
    return df.filter(F.col("snapshot_file").isin(files))


def newest_snapshot(df: DataFrame, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """Rows of the snapshot file(s) with the greatest date."""
    catalog = catalog or snapshot_catalog(df)
    return in_files(df, catalog.newest_files())


def previous_snapshot(df: DataFrame, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """Rows of the snapshot file(s) with the second greatest date."""
    catalog = catalog or snapshot_catalog(df)
    return in_files(df, catalog.previous_files())


def scan_snapshots(df: DataFrame, dates=None, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """Rows whose snapshot date is in ``dates`` (default: the two latest dates)."""
    catalog = catalog or snapshot_catalog(df)
    chosen = set(dates) if dates is not None else set(catalog.dates[-2:])
    return in_files(df, [f for f, d in catalog.files if d in chosen])


def late_file(df: DataFrame) -> str | None:
    """The snapshot file whose rows were loaded last (ties: greatest name)."""
    row = (
        df.groupBy("snapshot_file")
        .agg(F.max("loaded_at").alias("loaded"))
        .orderBy(F.col("loaded").desc_nulls_last(), F.col("snapshot_file").desc())
        .select("snapshot_file")
        .first()
    )
    return row[0] if row else None


def with_snapshot_index(df: DataFrame, catalog: SnapshotCatalog, spark: SparkSession) -> DataFrame:
    """Attach ``snapshot_date`` and a dense ``snapshot_index`` (0 = oldest date).

    The catalogue has one row per snapshot file. It is broadcast on request: Spark does not know
    its size, and would first shuffle all rows by their few file names.
    """
    return df.join(F.broadcast(catalog.to_frame(spark)), "snapshot_file")


def stamp_extract_date(df: DataFrame, day) -> DataFrame:
    """Stamp every parsed row with the date of the delivery it came from."""
    return df.withColumn("extract_date", F.lit(day).cast("date"))
