"""Readers for stored tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open one stored table of ``tables_dir`` by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def roll_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored registration snapshots: 38 fields, extract_date, snapshot_file, loaded_at."""
    return read_table(spark, tables_dir, "roll_snapshots")


def history_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored voting history per snapshot."""
    return read_table(spark, tables_dir, "history_snapshots")


def delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered archive members, with provenance."""
    return read_table(spark, tables_dir, "delivery_lines")


def delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of delivered archives and their members."""
    return read_table(spark, tables_dir, "delivery_files")


def code_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code definitions: lookup, code, definition."""
    return read_table(spark, tables_dir, "code_lookups")


def merge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger of the flat master merge."""
    return read_table(spark, tables_dir, "merge_log")


def action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger of the span master merge."""
    return read_table(spark, tables_dir, "action_log")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched HTML listing pages of the download site."""
    return read_table(spark, tables_dir, "listing_pages")
