"""A folder of versioned and partitioned Parquet tables.

Parquet files cannot be updated in place, and a job cannot overwrite a path
it is reading. Master tables are therefore written as numbered versions,
``<root>/<table>/v=000001/``; a version counts once Spark's ``_SUCCESS``
marker is present, and readers take the highest complete one. A rerun after
a stop simply writes the next version.

Snapshot tables are partitioned by date and written with dynamic partition
overwrite, so re-importing one delivery replaces that partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Versioned tables -------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, ascending."""
        out = []
        for child in list_children(self.spark, self.path(name)):
            if child.startswith(VERSION_PREFIX):
                number = child[len(VERSION_PREFIX):]
                if number.isdigit() and path_exists(
                    self.spark, f"{self.path(name)}/{child}/_SUCCESS"
                ):
                    out.append(int(number))
        return sorted(out)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{VERSION_PREFIX}{version:06d}"

    def drop_version(self, name: str, version: int) -> None:
        """Delete one version; callers only drop versions they wrote in the same run."""
        fs, p = _hadoop_path(self.spark, self.version_path(name, version))
        if fs.exists(p):
            fs.delete(p, True)

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def current(self, name: str) -> DataFrame | None:
        """The latest complete version, or ``None`` when the table is new."""
        vs = self.versions(name)
        if not vs:
            return None
        return self.spark.read.parquet(self.version_path(name, vs[-1]))

    def all_versions(self, name: str) -> DataFrame | None:
        """All complete versions together: a table that grows by one part at a time."""
        vs = self.versions(name)
        return self.spark.read.parquet(*[self.version_path(name, v) for v in vs]) if vs else None

    def write_version(self, name: str, df: DataFrame, partition_by=None) -> int:
        """Write ``df`` as the next version of ``name`` and return its number."""
        vs = self.versions(name)
        version = (vs[-1] + 1) if vs else 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        return version

    # Partitioned tables -----------------------------------------------
    def write_partitions(self, name: str, df: DataFrame, partition_by) -> None:
        """Replace exactly the partitions present in ``df``."""
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))

    def empty_partitions(self, name: str, column: str, values, like: DataFrame) -> None:
        """Replace the stored partitions of ``values`` by empty ones with the columns of ``like``."""
        stored = set(list_children(self.spark, self.path(name)))
        for part in sorted({f"{column}={value}" for value in values} & stored):
            like.drop(column).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{part}")

    def read_partitioned(self, name: str) -> DataFrame | None:
        """The partitioned table, or ``None`` while no partition has been written."""
        if not any("=" in child for child in list_children(self.spark, self.path(name))):
            return None
        return self.spark.read.parquet(self.path(name))

    # Plain tables ------------------------------------------------------
    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        df.write.mode(mode).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def export_csv(df: DataFrame, path: str) -> None:
    """Write an ordered result as CSV with a header.

    Values are written as they are: no whitespace is trimmed and quotes are
    escaped by doubling. A sorted input keeps its order across part files,
    which are numbered in sort order.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def write_snapshot(df: DataFrame, root: str, partition: str = "extract_date") -> None:
    """Store snapshot rows under ``root``, replacing only the dates present in ``df``."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.write.mode("overwrite").partitionBy(partition).parquet(root)
